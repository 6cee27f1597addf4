"""Token files: ids by frequency rank in byte-aligned code with separate control bytes.

Each id is replaced by its rank among the corpus' ids, so frequent ones take
one byte. A document's code is two byte strings: control bytes with the byte
lengths of four values each, and the values' bytes without leading zeros.
Reading looks the lengths up in a table and fills all values at once.

A written folder holds ``ranks`` (the ids from most to least frequent) and
``documents`` (one row a document, in ascending key order over its files).
"""

from __future__ import annotations

import json
import re
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from promolake.llm.byte_pairs import INNER_BLANK, SPLIT, Cache, read_ranks
from promolake.llm.texts import byte_rows, settled, slices

PLACES = np.arange(4)
SLICE = 8 << 20  # bytes of text whose ids are held at once
# A run of white space so long that rank merging, which steps back through it, may run out of stack (at a million).
LONG_BLANK = 100_000
LONG_BLANKS = re.compile(rf"(?<!\s)\s{{{LONG_BLANK}}}")
FOUR_BYTES = "I"  # unsigned numbers of this machine's byte order, as numpy's plain "u4"
# Byte lengths of the four values that a control byte describes, two bits each.
LENGTHS = (np.arange(256)[:, None] >> (2 * PLACES) & 3) + 1


def pack(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and value bytes of 32-bit numbers."""
    extra = np.zeros(-(-len(ranks) // 4) * 4, np.uint8)
    extra[: len(ranks)] = (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    control = (extra.reshape(-1, 4) << (2 * PLACES).astype(np.uint8)).sum(axis=1, dtype=np.uint8)
    raw = ranks.astype("<u4").view(np.uint8).reshape(-1, 4)
    return control.tobytes(), raw[PLACES <= extra[: len(ranks), None]].tobytes()


def unpack(control: bytes, data: bytes, n: int) -> np.ndarray:
    """The ``n`` numbers of one document."""
    lengths = LENGTHS[np.frombuffer(control, np.uint8)].reshape(-1)[:n]
    raw = np.zeros((n, 4), np.uint8)
    raw[PLACES < lengths[:, None]] = np.frombuffer(data, np.uint8)
    return raw.reshape(-1).view("<u4")


class Encoder:
    """Ids as the tokenizers library gives them, from a cache of words.

    Unknown words are merged by rank, which is the same encoding and takes a
    fraction of the library's time a word. A text that holds a special
    string or a very long run of white space goes through the library itself.
    """

    def __init__(self, definition: bytes, ranks: bytes):
        self.library = Tokenizer.from_buffer(definition)
        special = [t["content"] for t in json.loads(definition)["added_tokens"]]
        self.special = re.compile("|".join(map(re.escape, special)) or r"(?!)")
        self.merges = tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=read_ranks(ranks), special_tokens={})
        self.words = Cache(lambda word: self._ids(" " + word))

    def _ids(self, text: str) -> bytes:
        return array(FOUR_BYTES, self.merges.encode_ordinary(text)).tobytes()

    def encode(self, text: str) -> bytes:
        """Little-endian 32-bit ids of the whole text."""
        if self.special.search(text) or len(text) >= LONG_BLANK and LONG_BLANKS.search(text):
            return np.array(self.library.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        if INNER_BLANK.search(text):
            return self._ids(text)
        first, *words = text.split(" ")
        return b"".join([self._ids(first), *map(self.words.__getitem__, words)])


_ENCODERS: dict[int, Encoder] = {}  # of this worker, by checksum of the vocabulary


def encode_ids(df: DataFrame, definition: bytes, ranks: bytes, end: int, key: str, text: str) -> DataFrame:
    """(key, ids, counts): the ids of each text and the end id, as compressed 32-bit numbers.

    The first of some rows also holds how often each id occurs in all of them.
    """
    shared = df.sparkSession.sparkContext.broadcast((definition, ranks))
    name, stop = zlib.crc32(definition), np.array([end], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if name not in _ENCODERS:
            _ENCODERS.clear()
            _ENCODERS[name] = Encoder(*shared.value)
        encoder, squeeze = _ENCODERS[name], zstandard.ZstdCompressor(level=1).compress
        for batch in batches:
            texts = byte_rows(batch, text)
            for start, end in slices(texts, SLICE):
                ids = [encoder.encode(value.decode()) + stop for value in texts[start:end]]
                counts = np.bincount(np.frombuffer(b"".join(ids), "<u4")).astype("<i8")
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, end - start), pa.array(map(squeeze, ids), pa.binary()),
                     pa.array([squeeze(counts.tobytes()), *[None] * (len(ids) - 1)], pa.binary())], ["key", "ids", "counts"])

    return df.select(key, text).mapInArrow(encode, f"key {df.schema[key].dataType.simpleString()}, ids binary, counts binary")


def _plain(ids: bytes, kind: str = "<u4") -> np.ndarray:
    return np.frombuffer(zstandard.ZstdDecompressor().decompress(ids), kind)


def _add_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(0, np.int64)
    for batch in batches:
        for packed in batch.column(0).to_pylist():
            counts = _plain(packed, "<i8")
            if len(counts) > len(total):
                counts, total = total, counts.copy()
            total[: len(counts)] += counts
    found = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(found, pa.int64()), pa.array(total[found], pa.int64())], ["id", "n"])


def write_token_files(encoded: DataFrame, path: str) -> None:
    """Write rows of ``encode_ids`` as token files; rows with equal keys stand side by side, null keys first."""
    spark = encoded.sparkSession
    # One row for each id of the vocabulary at most, whatever the corpus' size.
    counts = encoded.where("counts is not null").select("counts").mapInArrow(_add_counts, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    order = [row.id for row in counts.orderBy(F.desc("n"), "id").collect()]
    (spark.createDataFrame([(order,)], "ids array<long>").coalesce(1).write.parquet(f"{path}/ranks"))
    rank_of = np.zeros(max(order, default=0) + 1, np.uint32)
    rank_of[order] = np.arange(len(order))
    shared = spark.sparkContext.broadcast(rank_of)

    def pack_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before, ranks = TaskContext.get().partitionId(), 0, shared.value
        for batch in batches:
            rows = [_plain(ids) for ids in batch.column(1).to_pylist()]
            sizes = np.array([len(ids) for ids in rows], np.int64)
            packed = [pack(ranks[ids]) for ids in rows]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.full(len(rows), part), pa.int32()),
                 pa.array(before + np.cumsum(sizes) - sizes, pa.int64()), pa.array(sizes, pa.int64()),
                 pa.array([c for c, _ in packed], pa.binary()), pa.array([d for _, d in packed], pa.binary())],
                ["key", "part", "before", "n_tokens", "control", "data"])
            before += int(sizes.sum())

    kind = encoded.schema["key"].dataType.simpleString()
    (encoded.select("key", "ids").repartitionByRange("key").sortWithinPartitions("key")
     .mapInArrow(pack_rows, f"key {kind}, part int, before long, n_tokens long, control binary, data binary")
     .write.parquet(f"{path}/documents"))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(key, start, n_tokens, ids): ``start`` counts the ids of all documents before this one.

    ``ids`` holds little-endian unsigned 32-bit numbers.
    """
    rows = spark.read.parquet(f"{path}/documents")
    ids = np.array(spark.read.parquet(f"{path}/ranks").first()[0], np.uint32)
    shared = spark.sparkContext.broadcast(ids)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value
        for batch in batches:
            control, data, sizes = (batch.column(i).to_pylist() for i in (4, 5, 3))
            ids = [table[unpack(c, d, n)].astype("<u4").tobytes() for c, d, n in zip(control, data, sizes)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], pa.array(ids, pa.binary())],
                                             ["key", "part", "before", "n_tokens", "ids"])

    kind = rows.schema["key"].dataType.simpleString()
    decoded = (rows.select("key", "part", "before", "n_tokens", "control", "data")
               .mapInArrow(decode, f"key {kind}, part int, before long, n_tokens long, ids binary"))
    # One row for each file.
    totals = rows.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    offsets = totals.select("part", (F.sum("total").over(Window.orderBy("part")) - F.col("total")).alias("offset"))
    return (decoded.join(F.broadcast(offsets), "part")
            .select("key", (F.col("offset") + F.col("before")).alias("start"), "n_tokens", "ids"))


def document_digests(df: DataFrame, definition: bytes, ranks: bytes, path: str, end: int = 2,
                     key: str = "doc_id", text: str = "text") -> DataFrame:
    """Write token files of the texts at ``path``, read them back and give each document's place and checksum.

    A null text is empty and has the end id only.
    """
    write_token_files(settled(encode_ids(df, definition, ranks, end, key, text), "token-ids"), path)
    return (read_token_files(df.sparkSession, path)
            .select(F.col("key").alias(key), "start", "n_tokens", F.crc32("ids").alias("ids_crc32")))
