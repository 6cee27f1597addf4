"""Line deduplication that can be taken back: documents may be added and removed at any time.

An index holds which line keys stand in which documents. From them it keeps,
for every key, the exact number of documents and the largest id. Keys that
stand in enough documents are also in cuckoo filters, one for each shard of the
keys. A filter is asked first, so that only lines that are very likely repeated
meet the exact table. When documents go, their references are counted down;
keys that fall below the limit leave the filters, and their lines come back.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promolake.llm.cuckoo import CuckooFilter, Full, filter_of
from promolake.llm.texts import byte_rows, settled

LEAST_CHARS = 20      # of a key that counts
LEAST_DOCUMENTS = 3   # that hold a key before it is dropped
SHARDS = 256          # of the keys, by their first byte
BLANKS = b" \t\n\v\f\r"
FILTER_BYTES = 64 << 20  # of filters that a task holds at once; further shards are asked in further turns
COMMON = 1000            # a key with more than this part of all references is common; so there are fewer than this
UTF8_MOST = 4            # bytes of a character


def line_keys(text: bytes) -> list[bytes | None]:
    """Fingerprint (16 bytes) of each line's key; None if the key is short."""
    out = []
    for line in text.split(b"\n"):
        key = line.strip(BLANKS).lower()
        long = len(key) >= LEAST_CHARS and (len(key) >= UTF8_MOST * LEAST_CHARS or len(key.decode()) >= LEAST_CHARS)
        out.append(xxhash.xxh3_128_digest(key) if long else None)
    return out


def references(docs: DataFrame) -> DataFrame:
    """(shard, key, doc) for each document and line key in it; rows without an id have none."""
    kind = docs.schema["doc"].dataType.simpleString()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [list(set(line_keys(text)) - {None}) for text in byte_rows(batch)]
            flat = [key for some in keys for key in some]
            rows = np.repeat(np.arange(len(keys)), [len(some) for some in keys])
            yield pa.RecordBatch.from_arrays([pa.array([key[0] for key in flat], pa.int32()), pa.array(flat, pa.binary()), batch.column(0).take(pa.array(rows))],
                                             ["shard", "key", "doc"])

    return docs.where("doc is not null").select("doc", "text").mapInArrow(scan, f"shard int, key binary, doc {kind}").distinct()


@dataclass(frozen=True)
class LineIndex:
    """Written tables: ``changes`` (shard, key, doc, change: 1 or -1), ``counts`` (shard, key, n, last) and ``filters`` (shard, slots)."""

    changes: DataFrame
    counts: DataFrame
    filters: DataFrame

    def holders(self) -> DataFrame:
        """(shard, key, doc): what stands in the index now."""
        return self.changes.groupBy("shard", "key", "doc").agg(F.sum("change").alias("held")).where("held > 0").drop("held")


def _names(keys) -> np.ndarray:
    """64-bit fingerprints for the filters, from the keys' last bytes."""
    return np.frombuffer(b"".join(keys), "<u8")[1::2]


def _refilter(filters: DataFrame, counts: DataFrame, moves: DataFrame) -> DataFrame:
    """Filters after keys have come (``change`` 1) or gone (-1); one that gets too full is built anew from the exact table."""
    def update(old: pd.DataFrame, moved: pd.DataFrame) -> pd.DataFrame:
        shard = (moved if len(moved) else old)["shard"].iloc[0]
        if not len(moved):
            return old
        come, gone = (_names(moved.loc[moved["change"] == sign, "key"]) for sign in (1, -1))
        if not len(old):
            return pd.DataFrame({"shard": [shard], "slots": [filter_of(come).to_bytes()]})
        kept = CuckooFilter(data=old["slots"].iloc[0])
        kept.remove(gone)
        try:
            kept.add(come)
        except Full:
            return pd.DataFrame({"shard": [shard], "slots": [b""]})
        return pd.DataFrame({"shard": [shard], "slots": [kept.to_bytes()]})

    after = settled(filters.groupBy("shard").cogroup(moves.groupBy("shard")).applyInPandas(update, "shard int, slots binary"), "line-filters")
    full = after.where("length(slots) = 0").select("shard")
    if full.isEmpty():
        return after

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"shard": [rows["shard"].iloc[0]], "slots": [filter_of(_names(rows["key"])).to_bytes()]})

    anew = counts.join(full, "shard", "left_semi").select("shard", "key").groupBy("shard").applyInPandas(build, "shard int, slots binary")
    return settled(after.where("length(slots) > 0").union(anew), "line-filters")


def _change(index: LineIndex | None, changes: DataFrame, least: int) -> LineIndex:
    """The index after some references have come or gone: only the keys that they name are counted anew."""
    changes = settled(changes, "line-changes")
    if index is None:
        counts = settled(changes.groupBy("shard", "key").agg(F.count("*").alias("n"), F.max("doc").alias("last")).where(F.col("n") >= least), "line-counts")
        empty = counts.sparkSession.createDataFrame([], "shard int, slots binary")
        return LineIndex(changes, counts, _refilter(empty, counts, counts.select("shard", "key", F.lit(1).alias("change"))))
    grown = replace(index, changes=index.changes.union(changes))
    touched = changes.select("shard", "key").distinct()
    now = (grown.holders().join(touched, ["shard", "key"], "left_semi").groupBy("shard", "key")
           .agg(F.count("*").alias("n"), F.max("doc").alias("last")).where(F.col("n") >= least))
    counts = settled(index.counts.join(touched, ["shard", "key"], "left_anti").union(now), "line-counts")
    come = counts.join(index.counts, ["shard", "key"], "left_anti").select("shard", "key", F.lit(1).alias("change"))
    gone = index.counts.join(counts, ["shard", "key"], "left_anti").select("shard", "key", F.lit(-1).alias("change"))
    return replace(grown, counts=counts, filters=_refilter(index.filters, counts, come.union(gone)))


def add_documents(index: LineIndex | None, df: DataFrame, key: str = "doc_id", text: str = "text", least: int = LEAST_DOCUMENTS) -> LineIndex:
    """The index with more documents, or a new one. An id that is in the index already keeps its lines and gains those of the new text."""
    found = references(df.select(F.col(key).alias("doc"), F.col(text).alias("text")))
    if index is not None:
        found = found.join(index.holders(), ["shard", "key", "doc"], "left_anti")
    return _change(index, found.withColumn("change", F.lit(1)), least)


def remove_documents(index: LineIndex, ids: DataFrame, least: int = LEAST_DOCUMENTS) -> LineIndex:
    """The index without the documents named in the only column of ``ids``; unknown ids change nothing."""
    held = index.holders().join(ids.toDF("doc").distinct(), "doc", "left_semi")
    return _change(index, held.select("shard", "key", "doc", F.lit(-1).alias("change")), least)


def _likely(index: LineIndex) -> DataFrame:
    """The references that the filters do not rule out."""
    held, turns, room = index.holders(), [], 0
    for row in index.filters.select("shard", F.length("slots").alias("size")).orderBy("shard").collect():  # SHARDS rows at most
        if not turns or room < row.size:
            turns.append([])
            room = FILTER_BYTES
        turns[-1].append(row.shard)
        room -= row.size

    def ask(shards: list[int]) -> DataFrame:
        slots = {row.shard: bytes(row.slots) for row in index.filters.where(F.col("shard").isin(shards)).collect()}
        shared = held.sparkSession.sparkContext.broadcast(slots)

        def test(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            filters = {shard: CuckooFilter(data=data) for shard, data in shared.value.items()}
            for batch in batches:
                shard, names = batch.column(0).to_numpy(), _names(batch.column(1).to_pylist())
                likely = np.zeros(len(names), bool)
                order = np.argsort(shard, kind="stable")
                for some in np.split(order, np.flatnonzero(np.diff(shard[order])) + 1) if len(order) else []:
                    likely[some] = filters[shard[some[0]]].holds(names[some])
                yield batch.filter(pa.array(likely))

        return held.where(F.col("shard").isin(shards)).mapInArrow(test, held.schema)

    return reduce(DataFrame.union, map(ask, turns)) if turns else held.limit(0)


def dropped_keys(index: LineIndex) -> DataFrame:
    """(doc, keys): the line keys that each document loses."""
    likely = settled(_likely(index), "likely-lines")
    total = likely.count()
    # Fewer than COMMON keys; the others have few enough rows each to meet in one task.
    common = index.counts.where(F.col("n") * COMMON > total)
    rare = index.counts.where(F.col("n") * COMMON <= total)
    many = likely.join(F.broadcast(common), ["shard", "key"])
    few = likely.join(F.broadcast(common.select("shard", "key")), ["shard", "key"], "left_anti").join(rare, ["shard", "key"])
    return many.union(few.select(many.columns)).where("doc < last").groupBy("doc").agg(F.collect_list("key").alias("keys"))


def clean_documents(index: LineIndex, df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_lines, n_dropped, kept): the documents without lines that stand in a later document.

    A line's key is the line without white space at its ends, A-Z as a-z. Keys
    of 20 characters or more that stand in three documents of the index keep
    their lines in the document with the largest id only. ``kept`` holds the
    bytes that are left. A null text is one empty line. Rows without an id
    lose nothing and are not counted; rows that share one count as one
    document. Other columns are left behind.
    """
    drops = settled(dropped_keys(index), "dropped-lines")
    kind = df.schema[key].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, dropped, kept = [], [], []
            for text, keys in zip(byte_rows(batch), batch.column(2).to_pylist()):
                if keys:
                    gone, lines = set(keys), text.split(b"\n")
                    left = [line for line, name in zip(lines, line_keys(text)) if name not in gone]
                    sizes.append(len(lines))
                    dropped.append(len(lines) - len(left))
                    kept.append(b"\n".join(left))
                else:
                    sizes.append(text.count(b"\n") + 1)
                    dropped.append(0)
                    kept.append(text)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(dropped, pa.int64()), pa.array(kept, pa.binary())],
                                             ["doc", "n_lines", "n_dropped", "kept"])

    docs = df.select(F.col(key).alias("doc"), F.col(text).alias("text"))
    return (docs.join(drops, "doc", "left").select("doc", "text", "keys")
            .mapInArrow(cut, f"doc {kind}, n_lines long, n_dropped long, kept binary").withColumnRenamed("doc", key))
