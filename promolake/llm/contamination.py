"""Benchmark passages in a training corpus, found by a positional inverted index.

The index keeps, for the rare terms of the test windows, every position in the
corpus with the words around it. A window's lists are taken from its rarest
terms, shifted by the terms' offsets and intersected; what stands at a common
start is compared word by word. Common words are never indexed, whatever the
size of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from promolake.llm.texts import byte_rows, settled, slices
from promolake.llm.word_hashes import ALNUM, words_of

WIDTH = 13        # words of a window
SLOP = 3          # words by which the terms of an inexact match may be out of place
RAREST = 2        # terms of a window whose lists are intersected
FILTER_BITS = 23  # size of the term filter sent to all tasks: 8 MB for any number of terms


def test_windows(items: DataFrame, item: str = "item_id", text: str = "text", width: int = WIDTH) -> DataFrame:
    """(item, window, terms): each run of ``width`` words; a shorter item is one run, one without words none."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, rows = batch.column(0).to_pylist(), []
            for name, value in zip(names, byte_rows(batch, text)):
                terms = words_of([value], ALNUM).hashes.view(np.int64)
                if len(terms):
                    rows += [(name, terms[i:i + width].tolist()) for i in range(max(1, len(terms) - width + 1))]
            yield pa.RecordBatch.from_arrays([pa.array([n for n, _ in rows], pa.string()),
                                              pa.array([t for _, t in rows], pa.list_(pa.int64()))], ["item", "terms"])

    windows = items.select(F.col(item).cast("string").alias("item"), text).mapInArrow(cut, "item string, terms array<long>")
    return windows.distinct().withColumn("window", F.xxhash64("item", "terms"))


def _filter(terms: DataFrame) -> np.ndarray:
    """A fixed-size table that is true for every given term, and by chance for few others."""
    slots = terms.select(F.col("term").bitwiseAND(F.lit((1 << FILTER_BITS) - 1)).alias("slot")).distinct()
    table = np.zeros(1 << FILTER_BITS, bool)
    table[[row.slot for row in slots.toLocalIterator()]] = True
    return table


def _passes(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    return table[(hashes & np.uint64((1 << FILTER_BITS) - 1)).astype(np.int64)]


def term_counts(docs: DataFrame, terms: DataFrame, text: str = "text") -> DataFrame:
    """(term, n): how often the given terms occur in the whole corpus."""
    shared = docs.sparkSession.sparkContext.broadcast(_filter(terms))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value
        for batch in batches:
            texts = byte_rows(batch, text)
            for start, stop in slices(texts):
                hashes = words_of(texts[start:stop], ALNUM).hashes
                found, n = np.unique(hashes[_passes(table, hashes)].view(np.int64), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found, pa.int64()), pa.array(n, pa.int64())], ["term", "n"])

    return docs.select(text).mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))


def build_index(docs: DataFrame, terms: DataFrame, key: str = "doc_id", text: str = "text",
                width: int = WIDTH) -> DataFrame:
    """(key, n_words, postings): for each text its words and where the given terms stand.

    A posting has the term, its position and the ``width - 1`` words on
    either side; beyond the text these are 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(_filter(terms))
    posting = pa.struct([("term", pa.int64()), ("position", pa.int64()), ("around", pa.list_(pa.int64()))])
    span = np.arange(2 * width - 1)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value
        for batch in batches:
            texts, counts, postings = byte_rows(batch, text), [], []
            for start, stop in slices(texts):
                words = words_of(texts[start:stop], ALNUM)
                passing = _passes(table, words.hashes)
                for begin, end in zip(words.bounds[:-1], words.bounds[1:]):
                    counts.append(int(end - begin))
                    at = np.flatnonzero(passing[begin:end])
                    if not len(at):
                        postings.append([])
                        continue
                    terms = words.hashes[begin:end].view(np.int64)
                    padded = np.pad(terms, width - 1)
                    postings.append([{"term": t, "position": p, "around": a} for t, p, a in
                                     zip(terms[at].tolist(), at.tolist(), padded[at[:, None] + span].tolist())])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64()),
                                              pa.array(postings, pa.list_(posting))], ["key", "n_words", "postings"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(
        index, f"key {kind}, n_words long, postings array<struct<term:long,position:long,around:array<long>>>")


def rarest_terms(windows: DataFrame, counts: DataFrame, n: int = RAREST) -> DataFrame:
    """(window, item, terms, need, role, offset, term): the ``n`` rarest terms of each window by corpus count."""
    terms = windows.select("*", F.posexplode("terms").alias("offset", "term"))
    ranked = (terms.join(counts, "term", "left").fillna(0, ["n"])
              .withColumn("role", F.row_number().over(Window.partitionBy("window").orderBy("n", "offset")) - 1))
    return ranked.where(F.col("role") < n).withColumn("need", F.least(F.size("terms"), F.lit(n))).drop("n")


def candidate_starts(index: DataFrame, rare: DataFrame) -> DataFrame:
    """Where windows would start by each of their rare terms, and whether all words agree there."""
    middle = F.size("around") / 2 + F.lit(0.5)  # 1-based place of the posting's own term
    there = F.slice("around", (middle - F.col("offset")).cast("int"), F.size("terms"))
    return (index.select("key", F.explode("postings").alias("p")).select("key", "p.*")
            .join(rare, "term")
            .select("key", "item", "window", "need", "role", (F.col("position") - F.col("offset")).alias("start"),
                    F.size("terms").alias("width"), (there == F.col("terms")).alias("equal")))


def window_matches(starts: DataFrame, slop: int = SLOP) -> DataFrame:
    """(key, item, start, width, exact): where windows occur word for word, and where nearly so.

    An exact occurrence is where the lists of all rare terms meet and all
    words agree. Nearly, two rare terms stand within ``slop`` words of their
    places, but other words, or words between them, differ. Where one of the
    two is missing, only other windows of the item can tell.
    """
    order = Window.partitionBy("key", "item", "window").orderBy("start", "role")
    other = (F.lag("role").over(order) != F.col("role")) & ~F.lag("equal").over(order)
    near = other & ~F.col("equal") & (F.col("start") - F.lag("start").over(order) <= slop)
    # Both steps need the rows of a window in a text together, so they are shuffled once.
    return (starts.withColumn("near", F.coalesce(near, F.lit(False)))
            .groupBy("key", "item", "window", "start", "width", "need")
            .agg(F.count_distinct("role").alias("lists"), F.bool_and("equal").alias("equal"), F.bool_or("near").alias("near"))
            .withColumn("exact", (F.col("lists") == F.col("need")) & F.col("equal"))
            .where(F.col("exact") | F.col("near")).select("key", "item", "start", "width", "exact"))


def covered_words(matches: DataFrame) -> DataFrame:
    """(key, n_hit): words inside at least one match."""
    spans = matches.select("key", "start", (F.col("start") + F.col("width")).alias("end")).distinct()
    before = Window.partitionBy("key").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    new = F.col("end") - F.greatest("start", F.coalesce(F.max("end").over(before), F.lit(0)))
    return spans.select("key", F.greatest(new, F.lit(0)).alias("new")).groupBy("key").agg(F.sum("new").alias("n_hit"))


def contamination(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """How much of each text stands in test items, and in which.

    A text is contaminated if a twentieth of its words or more lie in exact
    occurrences of test windows. Null and wordless texts have no words and
    are clean. Rows that share a key are taken for copies of one text.
    ``n_near_items`` counts items of which a window occurs with a few words
    changed, added or left out; this is for review and decides nothing.
    """
    windows = settled(test_windows(items), "test-windows")
    counts = term_counts(docs, windows.select(F.explode("terms").alias("term")), text)
    rare = settled(rarest_terms(windows, counts), "rare-terms")
    index = settled(build_index(docs, rare, key, text), "term-index")
    matches = settled(window_matches(candidate_starts(index, rare)), "matches")
    found = matches.groupBy("key").agg(F.array_sort(F.collect_set(F.when(F.col("exact"), F.col("item")))).alias("items"),
                                       F.count_distinct(F.when(~F.col("exact"), F.col("item"))).alias("n_near_items"))
    hits = found.join(covered_words(matches.where("exact")), "key", "left").withColumnRenamed("key", "__key")
    joined = index.select("key", "n_words").join(hits, F.col("key").eqNullSafe(F.col("__key")), "left")
    n_hit, listed = F.coalesce("n_hit", F.lit(0)).cast("long"), F.coalesce("items", F.array().cast("array<string>"))
    return joined.select(F.col("key").alias(key), "n_words", n_hit.alias("n_hit"),
                         F.size(listed).cast("long").alias("n_items"),
                         F.sha2(F.array_join(listed, ",").cast("binary"), 256).alias("items_sha256"),
                         ((n_hit > 0) & (20 * n_hit >= F.col("n_words"))).alias("contaminated"),
                         F.coalesce("n_near_items", F.lit(0)).cast("long").alias("n_near_items"))
