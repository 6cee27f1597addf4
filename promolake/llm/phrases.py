"""Collocations: word runs that occur together far more often than their parts apart.

Runs grow by one word a scan. Frequent runs and words are numbered by rank, so
a run of ``k`` words is a pair: the run of its first ``k - 1`` and a word. The
plane of such pairs is cut into tiles. Crowded tiles are counted by direct
address, the others as sorted coordinates. Pairs that prove frequent are
ranked anew and are the first halves of the next scan.

Tasks know the ranks of a bounded number of runs. Beyond it, runs go by their
fingerprints and are counted all the same.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from promolake.llm.texts import byte_rows, settled, slices
from promolake.llm.word_hashes import mix, words_of

LEAST = 30             # occurrences of a candidate
WORDS = 4              # of the longest phrase
INSIDE_PERCENT = 80    # a phrase is dropped if a longer one around it has this part of its occurrences
TOP = 2000             # phrases kept of each language
RANKED = 1 << 20       # runs of each length whose rank the tasks know
SIDE = 1 << 10         # ranks along each side of a tile
CROWDED = SIDE * SIDE // 4  # pairs from which a tile is counted by direct address
SLICE = 4 << 20        # bytes of text counted at once

PIECE_ENDS = np.zeros(256, bool)
PIECE_ENDS[list(b".,;:!?\n\v\f\r")] = True
INSIDE = ~PIECE_ENDS
INSIDE[list(b" \t")] = False
WORD = re.compile(rb"[^ \t.,;:!?\n\v\f\r]+")


def joined_name(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Fingerprint of the run that ``right`` continues."""
    return mix(left * np.uint64(0x9E3779B97F4A7C15) + right)


@dataclass
class Ranking:
    """The most frequent runs of one length; ``complete`` if no other is frequent."""

    names: np.ndarray
    complete: bool

    def __post_init__(self):
        self.order = np.argsort(self.names)
        self.sorted = self.names[self.order]

    def rank(self, names: np.ndarray) -> np.ndarray:
        """Rank of each run, -1 beyond the ranking."""
        if not len(self.sorted):
            return np.full(len(names), -1)
        at = np.minimum(np.searchsorted(self.sorted, names), len(self.sorted) - 1)
        return np.where(self.sorted[at] == names, self.order[at], -1)

    def numbered(self, names: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """A number for each run, and the run of each number: ranks first, then numbers of this call."""
        ranks = self.rank(names)
        others, at = np.unique(names[ranks < 0], return_inverse=True)
        ranks[ranks < 0] = len(self.names) + at
        return ranks, np.concatenate([self.names, others])


def count_pairs(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs of numbers and how often each occurs."""
    across = int(right.max(initial=0)) // SIDE + 1
    tiles = left // SIDE * across + right // SIDE
    numbers, sizes = np.unique(tiles, return_counts=True)
    codes, counts, rest = [], [], np.ones(len(left), bool)
    for tile in numbers[sizes >= CROWDED]:
        here = tiles == tile
        cells = np.bincount(left[here] % SIDE * SIDE + right[here] % SIDE, minlength=SIDE * SIDE)
        full = np.flatnonzero(cells)
        codes.append((tile // across * SIDE + full // SIDE) << 32 | tile % across * SIDE + full % SIDE)
        counts.append(cells[full])
        rest &= ~here
    sparse, times = np.unique(left[rest] << 32 | right[rest], return_counts=True)
    codes, counts = np.concatenate([*codes, sparse]), np.concatenate([*counts, times])
    return codes >> 32, codes & 0xFFFFFFFF, counts


def _words(batch: pa.RecordBatch) -> Iterator[tuple[list[bytes], list[str], np.ndarray, np.ndarray, np.ndarray]]:
    """Texts, their languages, and start, fingerprint (by language) and piece of each word."""
    every, langs = byte_rows(batch, "text"), batch.column(1).to_pylist()
    salts = {lang: int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest(), "little") for lang in set(langs)}
    for start, stop in slices(every, SLICE):
        texts = every[start:stop]
        words = words_of(texts, INSIDE)
        salt = np.array([salts[lang] for lang in langs[start:stop]], np.uint64)
        pieces = np.cumsum(PIECE_ENDS[np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)], dtype=np.int64)[words.starts]
        yield texts, langs[start:stop], words.starts, mix(words.hashes ^ np.repeat(salt, np.diff(words.bounds))), pieces


def count_words(docs: DataFrame) -> DataFrame:
    """(lang, phrase, name, n) of every word."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts, langs, starts, names, _ in _words(batch):
                joined = b"\n".join(texts)
                offsets = np.cumsum([0] + [len(text) + 1 for text in texts])
                found, first, n = np.unique(names, return_index=True, return_counts=True)
                at = starts[first]
                words = [WORD.match(joined, i)[0].lower() for i in at.tolist()]
                of = [langs[i] for i in (np.searchsorted(offsets, at, "right") - 1).tolist()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(of, pa.string()), pa.array(words, pa.binary()).cast(pa.string()), pa.array(found.view(np.int64)), pa.array(n, pa.int64())],
                    ["lang", "phrase", "name", "n"])

    return (docs.mapInArrow(count, "lang string, phrase string, name long, n long")
            .groupBy("lang", "phrase", "name").agg(F.sum("n").alias("n")))


def ranking(frequent: DataFrame, ranked: int) -> Ranking:
    """At most ``ranked`` runs, the most frequent first."""
    top = frequent.orderBy(F.desc("n"), "name").limit(ranked + 1).select("name").toArrow().column(0).to_numpy()
    return Ranking(top[:ranked].view(np.uint64).copy(), len(top) <= ranked)


def count_longer(docs: DataFrame, words: Ranking, runs: Ranking, length: int) -> DataFrame:
    """(head, word, n): runs of ``length`` words, both of whose shorter runs may be frequent."""
    shared = docs.sparkSession.sparkContext.broadcast((words, runs))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, runs = shared.value
        for batch in batches:
            for _, _, _, names, pieces in _words(batch):
                if len(names) < length:
                    continue
                heads = names
                for k in range(1, length - 1):
                    heads = joined_name(heads[:-1], names[k:])
                whole = pieces[: len(pieces) - length + 1] == pieces[length - 1:]
                if runs.complete:
                    known = runs.rank(heads) >= 0
                    whole &= known[:-1] & known[1:]
                left, heads = runs.numbered(heads[:-1][whole])
                right, ends = words.numbered(names[length - 1:][whole])
                left, right, n = count_pairs(left, right)
                yield pa.RecordBatch.from_arrays([pa.array(heads[left].view(np.int64)), pa.array(ends[right].view(np.int64)), pa.array(n, pa.int64())],
                                                 ["head", "word", "n"])

    return docs.mapInArrow(count, "head long, word long, n long").groupBy("head", "word").agg(F.sum("n").alias("n"))


def _named(pairs: DataFrame) -> DataFrame:
    """The pairs (head, word) with the fingerprint ``name`` of the run that they make."""

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            head, word = (batch.column(i).to_numpy().view(np.uint64) for i in (0, 1))
            yield batch.append_column("name", pa.array(joined_name(head, word).view(np.int64)))

    return pairs.select("head", "word", "n").mapInArrow(name, "head long, word long, n long, name long")


def frequent_runs(docs: DataFrame, least: int = LEAST, longest: int = WORDS, ranked: int = RANKED) -> tuple[DataFrame, DataFrame]:
    """Occurrences (lang, phrase, n) of all runs of up to ``longest`` words that occur ``least`` times, and words (lang, n) in all.

    ``docs`` holds ``text`` and ``lang``.
    """
    every = settled(count_words(docs), "words")
    words = settled(every.where(F.col("n") >= least), "frequent-words")
    known = top = ranking(words, ranked)
    levels = [words]
    for length in range(2, longest + 1):
        pairs = _named(count_longer(docs, top, known, length).where(F.col("n") >= least))
        heads = levels[-1].select(F.col("name").alias("head"), "lang", F.col("phrase").alias("first"))
        ends = words.select(F.col("name").alias("word"), F.col("phrase").alias("last"))
        levels.append(settled(pairs.join(heads, "head").join(ends, "word").select("lang", F.concat_ws(" ", "first", "last").alias("phrase"), "name", "n"), "frequent-runs"))
        known = ranking(levels[-1], ranked)
    runs = levels[0].select("lang", "phrase", "n")
    for level in levels[1:]:
        runs = runs.union(level.select("lang", "phrase", "n"))
    return runs, every.groupBy("lang").agg(F.sum("n").alias("n"))


def collocations(df: DataFrame, text: str = "text", lang: str = "lang", least: int = LEAST, top: int = TOP, ranked: int = RANKED) -> DataFrame:
    """The ``top`` phrases of each language: (lang, rank, phrase, a, l, r, n, score).

    A phrase of 2 to 4 words that occurs ``a`` times is cut in two where its
    parts, which occur ``l`` and ``r`` times, hold together least; its score
    is the floor of 2,000,000 a / (l + r). Phrases end at ``.,;:!?`` and line
    ends, words at blanks and tabs, and A-Z count as a-z. ``n`` counts the
    language's words. A null language counts as ``und``; a null text has no
    words. Repeated rows count each time; other columns are left behind.
    """
    docs = df.select(F.col(text).alias("text"), F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"))
    runs, totals = frequent_runs(docs, least, WORDS, ranked)
    phrases = runs.withColumn("words", F.split("phrase", " ")).where(F.size("words") > 1)
    counts = runs.select("lang", "phrase", "n")

    def part(first, length):
        return F.concat_ws(" ", F.slice("words", first, length))

    size = F.size("words")
    cuts = (phrases.select("lang", "phrase", "words", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
            .select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("first"), part(F.col("k") + 1, size - F.col("k")).alias("rest")))
    scored = (cuts.join(counts.toDF("lang", "first", "l"), ["lang", "first"]).join(counts.toDF("lang", "rest", "r"), ["lang", "rest"])
              .withColumn("score", F.expr("cast(2000000 as decimal(7, 0)) * cast(a as decimal(19, 0)) div cast(l + r as decimal(19, 0))"))
              .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")))
    # Every shorter phrase inside a longer one, with the longer one's occurrences.
    inner = (phrases.where(size > 2).select("lang", "words", "n", F.explode(F.sequence(F.lit(2), size - 1)).alias("length"))
             .select("lang", "words", "n", "length", F.explode(F.sequence(F.lit(1), F.size("words") - F.col("length") + 1)).alias("at"))
             .groupBy("lang", part(F.col("at"), F.col("length")).alias("phrase")).agg(F.max("n").alias("around")))
    alone = (scored.join(inner, ["lang", "phrase"], "left")
             .where(F.col("around").isNull() | (F.col("around").cast("decimal(19, 0)") * 100 < F.col("a").cast("decimal(19, 0)") * INSIDE_PERCENT)))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    return (alone.select("lang", "phrase", "a", "cut.*").withColumn("rank", place).where(F.col("rank") <= top)
            .join(totals, "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))
