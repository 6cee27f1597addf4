"""Short codes for vectors: each of eight parts is named by the nearest entry of a small codebook.

The codebooks are fitted by Lloyd's rounds over all vectors. Each part lives
with the owner of its entry: the partition of its position, entry and salt. In
a round, owners compare their members with the new entries where they lie,
and only parts that are now nearer to another entry are shuffled, to that
entry's owners. Owners then sum up the members they hold for the next entries.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promolake.llm.texts import settled

PARTS = 8
ENTRIES = 16
ROUNDS = 6
SCALE = 4096   # steps of a component's unit
SALTS = 64     # owners that share the members of one entry
CHUNK = 4096   # parts compared at once


def whole_vectors(df: DataFrame, key: str, vector: str, label: str) -> DataFrame:
    """(key, label, vector): components as whole steps, for vectors without null or non-finite components."""
    x = F.col(vector)
    usable = (F.size(x) > 0) & F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < math.inf))
    steps = F.transform(x, lambda v: F.floor(F.greatest(F.least(v.cast("double") * SCALE, F.lit(2.0**62)), F.lit(-2.0**62))))
    return df.where(usable).select(F.col(key).alias("key"), F.col(label).alias("label"), steps.alias("vector"))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def nearest(parts: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest entry of each part, the lower of equals, and its squared distance."""
    index, best = np.zeros(len(parts), np.int64), np.zeros(len(parts), np.int64)
    for start in range(0, len(parts), CHUNK):
        gaps = parts[start:start + CHUNK, None, :] - book[None]
        distance = np.einsum("nij,nij->ni", gaps, gaps)
        index[start:start + CHUNK] = distance.argmin(axis=1)
        best[start:start + CHUNK] = distance.min(axis=1)
    return index, best


def cut_parts(vectors: DataFrame, dims: int) -> DataFrame:
    """(position, salt, home, part) of all vectors' parts, which have no home yet."""
    width = dims // PARTS

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flat = _matrix(batch.column(0), width)
            row = np.arange(len(flat))
            yield pa.RecordBatch.from_arrays(
                [pa.array(row % PARTS, pa.int32()), pa.array(row // PARTS % SALTS, pa.int32()), pa.array(np.full(len(row), -1), pa.int32()),
                 pa.ListArray.from_arrays(np.arange(0, flat.size + 1, width, dtype=np.int32), flat.reshape(-1))],
                ["position", "salt", "home", "part"])

    return vectors.select("vector").mapInArrow(cut, "position int, salt int, home int, part array<long>")


def compared(members: DataFrame, books: np.ndarray) -> DataFrame:
    """The members where they lie, with their nearest ``entry``."""
    shared = members.sparkSession.sparkContext.broadcast(books)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books = shared.value
        for batch in batches:
            position, parts = batch.column(0).to_numpy(), _matrix(batch.column(3), books.shape[2])
            entry = np.zeros(len(parts), np.int32)
            for p in np.unique(position):
                here = position == p
                entry[here] = nearest(parts[here], books[p])[0]
            yield batch.append_column("entry", pa.array(entry))

    return members.select("position", "salt", "home", "part").mapInArrow(
        compare, "position int, salt int, home int, part array<long>, entry int")


def next_books(members: DataFrame, books: np.ndarray) -> np.ndarray:
    """Each entry as the floored mean of the members at home there; an entry without any stays."""
    sums = members.groupBy("position", "home").agg(
        F.count("*").alias("n"), F.array(*(F.sum(F.get("part", F.lit(i))) for i in range(books.shape[2]))).alias("sums"))
    after = books.copy()
    for row in sums.collect():  # one row for each entry
        after[row.position, row.home] = np.array(row.sums) // row.n
    return after


def fit_books(vectors: DataFrame, first: np.ndarray, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks (position, entry, component) after some rounds over all vectors, from the vectors ``first``."""
    books = first.reshape(len(first), PARTS, -1).transpose(1, 0, 2)
    members = cut_parts(vectors, first.shape[1])
    for _ in range(rounds):
        seen = settled(compared(members, books), "members")
        moved = (seen.where("entry != home").repartition("position", "entry", "salt")
                 .select("position", "salt", F.col("entry").alias("home"), "part"))
        members = seen.where("entry = home").select("position", "salt", "home", "part").union(settled(moved, "moved-members"))
        after = next_books(members, books)
        if (after == books).all():  # later rounds would change nothing
            break
        books = after
    return books


def encode_vectors(df: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label",
                   entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """(key, label, code, error) of each usable vector, and the codebooks.

    ``code`` names the nearest entry for each part by two hex digits, and
    ``error`` is the squared distance to them all, in steps of 1/4096. Vectors
    that are null or empty or hold null or non-finite components are left
    out, and so are those of another length than the first vector by key.
    Where the length is no multiple of eight, zeros fill it up. Components are
    held within bounds that let squared distances fit 64 bits (46,000 at 64
    components). Codebooks start from the vectors with the smallest keys, null
    keys last; with fewer vectors than entries they are shorter. Repeated rows
    count each time.
    """
    whole = whole_vectors(df, key, vector, label)
    start = [row.vector for row in whole.orderBy(F.col("key").asc_nulls_last(), "vector").limit(1).collect()]
    length = len(start[0]) if start else PARTS
    fill = -length % PARTS
    bound = math.isqrt(2**63 // (length + fill)) // 2 - 1
    held = F.transform("vector", lambda v: F.greatest(F.least(v, F.lit(bound)), F.lit(-bound)))
    whole = whole.where(F.size("vector") == length).select("key", "label", F.concat(held, F.array_repeat(F.lit(0).cast("long"), fill)).alias("vector"))
    first = [row.vector for row in whole.orderBy(F.col("key").asc_nulls_last(), "vector").limit(entries).collect()]
    books = fit_books(whole, np.array(first, np.int64), rounds) if first else np.zeros((PARTS, 0, 1), np.int64)
    shared = df.sparkSession.sparkContext.broadcast(books)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books = shared.value
        for batch in batches:
            parts = _matrix(batch.column(2), PARTS * books.shape[2]).reshape(-1, PARTS, books.shape[2])
            found = [nearest(parts[:, p], books[p]) for p in range(PARTS)]
            codes = np.stack([index for index, _ in found], axis=1).astype(np.uint8)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array([code.tobytes().hex() for code in codes], pa.string()),
                                              pa.array(sum(best for _, best in found), pa.int64())], ["key", "label", "code", "error"])

    kinds = [whole.schema[name].dataType.simpleString() for name in ("key", "label")]
    out = whole.mapInArrow(encode, f"key {kinds[0]}, label {kinds[1]}, code string, error long")
    return out.select(F.col("key").alias(key), F.col("label").alias(label), "code", "error"), books


def compress(df: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """Codes of all usable vectors: (key, code, error, label_error, codebooks_sha256).

    ``label_error`` sums the errors of all vectors with the same label, nulls
    together. See ``encode_vectors`` for what is left out.
    """
    coded, books = encode_vectors(df, key, vector, label)
    coded = settled(coded.toDF("key", "label", "code", "error"), "vector-codes")
    sums = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.reshape(-1).tolist())).encode()).hexdigest()
    return (coded.join(sums, coded["label"].eqNullSafe(sums["of"]))
            .select(F.col("key").alias(key), "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")))
