"""Exact similarity join of texts by their word shingles, over groups of similar texts.

Two texts link if the Jaccard similarity of their shingle sets reaches a
threshold. The join never lists the pairs of a group:

1. A text most of whose shingles stand nowhere else links with nothing. Such
   texts leave after one count over a fixed part of all shingles.
2. The rest are partitioned into groups of similar texts: each is compared
   with the one text that it shares most of its rare shingles with.
3. The token-group matrix holds, for each group, the union of its texts'
   shingles. The number of a text's shingles in the union bounds what it can
   share with any member, so only groups that reach the threshold are opened.

Two similar texts must share one of their few rarest shingles, and every such
pair is either in one group or tested in 3.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promolake.llm.components import components
from promolake.llm.texts import byte_rows, settled, slices, squeezed
from promolake.llm.word_hashes import SPACED, mix, runs, words_of

WORDS = 5              # of a shingle
PERCENT = 80           # least similarity of linked texts
COUNTED = 0.3          # part of all shingles, by fingerprint, whose texts are counted
GROUPING_ROUNDS = 2    # later links are found all the same, through the matrix
BOUNDING = 0.4         # part of a text's shingles, rarest first, that is looked up in the matrix


def shingle_sets(texts: list[bytes]) -> Iterator[np.ndarray]:
    """Sorted fingerprints of each text's distinct shingles; a shorter text is one shingle, a wordless one has none."""
    for start, stop in slices(texts):
        words = words_of(texts[start:stop], SPACED)
        full = runs(words.hashes, WORDS)
        for a, b in zip(words.bounds[:-1], words.bounds[1:]):
            yield np.unique(full[a:b - WORDS + 1] if b - a >= WORDS else runs(words.hashes[a:b], b - a) if b > a else full[:0])


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    flat = np.concatenate([*arrays, np.zeros(0, np.uint64)]).view(np.int64)
    return pa.LargeListArray.from_arrays(np.cumsum([0, *map(len, arrays)]), flat).cast(pa.list_(pa.int64()))


def _scan(df: DataFrame, part: float, packed: bool = False) -> DataFrame:
    """(key, n, name, shingles): size and fingerprint of each set, and its shingles in the lowest ``part`` of all.

    The second column of ``df`` is the text, or with ``packed`` the compressed text.
    """
    top = np.uint64(min(int(part * 2**64), 2**64 - 1))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                rows = batch.slice(at, 1000)
                texts = byte_rows(rows, rows.schema.names[1])
                sets = list(shingle_sets(list(map(unpack, texts)) if packed else texts))
                sums = np.array([mix(s * np.uint64(0x9E3779B97F4A7C15)).sum(dtype=np.uint64) if len(s) else 0 for s in sets], np.uint64)
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), pa.array(map(len, sets), pa.int64()), pa.array(sums.view(np.int64)),
                     _lists([s[: np.searchsorted(s, top, "right")] for s in sets])], ["key", "n", "name", "shingles"])

    return df.mapInArrow(scan, f"key {df.schema['key'].dataType.simpleString()}, n long, name long, shingles array<long>")


def linkable(texts: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """Sizes (key, n) of all texts, and the keys of those with enough shingles that may stand elsewhere."""
    scanned = _scan(texts, COUNTED)
    single = (scanned.select("key", F.explode("shingles").alias("shingle")).groupBy("shingle")
              .agg(F.count("*").alias("texts"), F.min("key").alias("key")).where("texts = 1").groupBy("key").agg(F.count("*").alias("own")))
    sizes = settled(_scan(texts, 0.0).select("key", "n"), "set-sizes")
    left = sizes.where("n > 0").join(single, "key", "left").where((F.col("n") - F.coalesce("own", F.lit(0))) * 100 >= F.col("n") * percent)
    return sizes, left.select("key").distinct()


def rarest_first(sets: DataFrame) -> DataFrame:
    """(key, n, ranked): the shingles of each set, those in the fewest sets first."""
    every = sets.select("key", F.explode("shingles").alias("shingle"))
    counts = settled(every.groupBy("shingle").count(), "shingle-counts")
    return (every.join(counts, "shingle").groupBy("key")
            .agg(F.sort_array(F.collect_list(F.struct("count", "shingle"))).alias("ranked"))
            .select("key", F.size("ranked").alias("n"), F.col("ranked.shingle").alias("ranked")))


def first_shingles(ranked: DataFrame, count: Column) -> DataFrame:
    """(key, n, at, shingle): the ``count`` rarest of each set, ``at`` from 0."""
    return ranked.select("key", "n", F.posexplode(F.slice("ranked", F.lit(1), count.cast("int"))).alias("at", "shingle"))


def prefix(percent: int) -> Column:
    """How many of its rarest shingles a set must share one of with every similar set."""
    return F.col("n") - F.ceil(F.col("n") * percent / 100) + 1


def linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those pairs (a, b) whose whole sets are similar enough."""
    one = sets.select(F.col("key").alias("a"), F.col("shingles").alias("left"))
    other = sets.select(F.col("key").alias("b"), F.col("shingles").alias("right"))
    kind = sets.schema["key"].dataType.simpleString()

    def test(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            same = []
            for left, right in zip(batch.column(2), batch.column(3)):
                both = len(np.intersect1d(left.values.to_numpy(), right.values.to_numpy(), assume_unique=True))
                same.append(100 * both >= percent * (len(left) + len(right) - both))
            yield batch.select([0, 1]).filter(pa.array(same, pa.bool_()))

    sized = pairs.join(one, "a").join(other, "b").where(
        (F.size("left") * 100 >= F.size("right") * percent) & (F.size("right") * 100 >= F.size("left") * percent))
    return sized.select("a", "b", "left", "right").mapInArrow(test, f"a {kind}, b {kind}")


def _grouped(rare: DataFrame, groups: DataFrame | None) -> DataFrame:
    """The rows of ``rare`` with each text's group; a text without links is its own."""
    if groups is None:
        return rare.withColumn("group", F.col("key"))
    return (rare.join(groups.withColumnRenamed("node", "key"), "key", "left")
            .select(*rare.columns, F.coalesce("component", "key").alias("group")))


def partition_similar(rare: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) found by comparing each text with one of another group, in a few rounds."""
    links, groups = None, None
    for turn in range(GROUPING_ROUNDS):
        rows = settled(_grouped(rare, groups), "grouped")
        chance = F.xxhash64("key", F.lit(turn))
        pivots = settled(rows.groupBy("shingle").agg(F.min(F.struct("group", chance.alias("chance"), "key")).alias("pivot"), F.max("group").alias("last"))
                         .where(F.col("pivot.group") < F.col("last"))
                         .select("shingle", F.col("pivot.key").alias("b"), F.col("pivot.group").alias("to")), "pivots")
        pairs = (rows.join(pivots, "shingle").where(F.col("group") != F.col("to")).groupBy(F.col("key").alias("a"), "b").count()
                 .groupBy("a").agg(F.max_by("b", F.struct("count", "b")).alias("b")))
        new = settled(linked(pairs, sets, percent), "links")
        links = new if links is None else links.union(new)
        if new.isEmpty():
            break
        groups = components(links)
    return links


def open_groups(ranked: DataFrame, rare: DataFrame, sets: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """All links between texts of different groups, by the token-group matrix."""
    rows = _grouped(rare, groups)
    between = settled(rows.groupBy("shingle").agg(F.min("group").alias("first"), F.max("group").alias("last"))
                      .where("first < last").select("shingle"), "between-groups")
    # If this is the rarest shingle that two sets share, they have at most the rest of either in common.
    # So a set that is similar all the same has ``reach`` shingles at most.
    reach = F.floor((F.col("n") - F.col("at")) * (100 + percent) / percent) - F.col("n")
    rows = settled(rows.join(between, "shingle", "left_semi").select("key", "n", "group", "shingle", reach.alias("reach")), "grouped")
    columns = rows.groupBy("shingle", F.col("group").alias("to")).agg(F.min("n").alias("low"), F.max("reach").alias("high"))
    alike = (F.col("low") <= F.col("reach")) & (F.col("n") <= F.col("high"))
    asked = settled(rows.join(settled(columns, "matrix-columns"), "shingle").where((F.col("to") < F.col("group")) & alike)
                    .select("key", "to").distinct(), "asked-groups")
    # With fewer of its rarest shingles in the union, a text misses too many whatever the others are.
    bounding = F.greatest(F.ceil(F.col("n") * BOUNDING), prefix(percent))
    some = first_shingles(ranked, bounding)
    inside = _grouped(ranked.select("key"), groups).withColumnRenamed("group", "to").join(asked.select("to").distinct(), "to", "left_semi")
    matrix = ranked.join(inside, "key").select("to", F.explode("ranked").alias("shingle")).distinct()
    held = (some.join(asked, "key").join(matrix, ["to", "shingle"]).groupBy("key", "n", "to").agg(F.count("*").alias("held")))
    open_to = settled(held.where((F.col("held") + F.col("n") - bounding) * 100 >= F.col("n") * percent).select("key", "to"), "open-groups")
    one = rows.join(open_to, "key").select("to", "shingle", F.col("key").alias("a"), "n", "reach").alias("one")
    member = rows.select(F.col("group").alias("to"), "shingle", F.col("key").alias("b"), "n", "reach").alias("member")
    pairs = (one.join(member, (F.col("one.to") == F.col("member.to")) & (F.col("one.shingle") == F.col("member.shingle"))
                      & (F.col("one.n") <= F.col("member.reach")) & (F.col("member.n") <= F.col("one.reach")))
             .select("a", "b").distinct())
    return linked(pairs, sets, percent)


def similar_texts(df: DataFrame, key: str = "doc_id", text: str = "text", percent: int = PERCENT) -> DataFrame:
    """(key, n_shingles, component_id): each text's set size and the smallest key that links lead to.

    Words end at ASCII white space and A-Z count as a-z. Texts without words
    link with nothing; equal ones link. Rows with a null key are counted but
    link with nothing. Of rows that share a key, each is in the component of
    all of them. Other columns are left behind.
    """
    texts = df.select(F.col(key).alias("key"), F.col(text).alias("text"))
    sizes, left = linkable(texts, percent)
    scanned = settled(_scan(squeezed(texts).join(left, "key"), 1.0, packed=True), "shingle-sets")
    # Equal sets are compared once.
    first = settled(scanned.groupBy("name", "n").agg(F.min("key").alias("first")), "equal-sets")
    sets = settled(scanned.join(first.select(F.col("first").alias("key"), "name", "n"), ["key", "name", "n"], "left_semi").select("key", "shingles"), "distinct-sets")
    ranked = settled(rarest_first(sets), "ranked-shingles")
    rare = first_shingles(ranked, prefix(percent))
    shared = settled(rare.groupBy("shingle").count().where("count > 1").select("shingle"), "shared-shingles")
    rare = settled(rare.join(shared, "shingle", "left_semi").select("key", "n", "at", "shingle"), "rare-shingles")
    links = partition_similar(rare, sets, percent)
    links = links.union(open_groups(ranked, rare, sets, components(links), percent))
    copies = scanned.join(first, ["name", "n"]).where("key != first").select(F.col("key").alias("a"), F.col("first").alias("b"))
    found = components(links.union(copies)).withColumnRenamed("node", "key")
    return (sizes.join(found, "key", "left")
            .select(F.col("key").alias(key), F.col("n").alias("n_shingles"), F.coalesce("component", "key").alias("component_id")))
