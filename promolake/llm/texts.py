"""Reading document texts and walking them inside Arrow tasks."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession

from promolake.session import new_work_dir


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Id and text of every document of the folder."""
    return spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")


def tokenizer_bytes(name: str, folder: str | None = None) -> bytes:
    """A vocabulary file, read once by the driver (a few MB at most) and shipped to the tasks."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def settled(df: DataFrame, label: str) -> DataFrame:
    """The frame written to the shared work folder and read back.

    Later steps then start from files that survive the loss of an executor,
    and what produced the frame runs once.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def byte_rows(batch: pa.RecordBatch, column: str = "text") -> list[bytes]:
    """UTF-8 bytes of a text column; a null text is empty."""
    values = batch.column(batch.schema.get_field_index(column))
    return [value or b"" for value in values.cast(pa.large_binary()).to_pylist()]


def slices(texts: list[bytes], limit: int = 1 << 20) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts of about ``limit`` bytes; a longer text stands alone."""
    start, size = 0, 0
    for i, text in enumerate(texts):
        if i > start and size + len(text) > limit:
            yield start, i
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield start, len(texts)


def squeezed(df: DataFrame, text: str = "text") -> DataFrame:
    """The table with its text column compressed as binary ``packed``, at half the size for a shuffle; null becomes empty."""
    rest = df.drop(text)
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in rest.schema), "packed binary"])

    def squeeze(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor(level=1).compress
        for batch in batches:
            packed = pa.array(map(pack, byte_rows(batch, text)), pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], packed], [*batch.schema.names[:-1], "packed"])

    return df.select(*rest.columns, text).mapInArrow(squeeze, schema)
