"""Labelled rows: a fixed fold held out, and a bounded sample to learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(key: Column, folds: int) -> Column:
    """Fold 0 .. folds - 1 of a row by the checksum of its id as text; a null id counts as an empty one."""
    return F.pmod(F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")), F.lit(folds))


def training_texts(docs: DataFrame, labels: DataFrame, label: str, held: Column, rows: int,
                   key: str = "doc_id", text: str = "text") -> DataFrame:
    """(label, text) of at most ``rows`` labelled texts outside the held-out fold.

    The sample is drawn by hash and has the same rows in each run.
    """
    chosen = (labels.where(~held & F.col(label).isNotNull()).select(F.col(key).alias("__key"), F.col(label).cast("double").alias("label"))
              .orderBy(F.xxhash64("__key"), "__key").limit(rows))
    texts = docs.select(F.col(key).alias("__doc"), F.col(text).alias("__text"))
    # At most ``rows`` pairs of an id and a label.
    return texts.join(F.broadcast(chosen), F.col("__doc") == F.col("__key")).select("label", F.col("__text").alias("text"))
