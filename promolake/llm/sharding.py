"""Sharding by a hierarchical weighted hash tree.

A row descends from region to rack to shard. At each level every child draws
a weighted hash of the key and the lowest draw wins, so a child gets rows in
proportion to its weight, and a child whose weight grows takes rows from its
siblings only. Rows move only where a weight on their path changed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from promolake.llm.texts import settled

SHARDS_PER_RACK = 4
RACKS_PER_REGION = 3
BLOCKS = 256  # parts of a shard that are numbered side by side

Tree = dict[str, dict[str, dict[int, float]]]  # region -> rack -> shard -> weight


def even_tree(shards: int) -> Tree:
    """Equal shards, filled rack by rack and region by region."""
    tree: Tree = {}
    for shard in range(shards):
        rack = shard // SHARDS_PER_RACK
        region = rack // RACKS_PER_REGION
        tree.setdefault(f"region{region}", {}).setdefault(f"rack{rack}", {})[shard] = 1.0
    return tree


def add_shard(tree: Tree, weight: float = 1.0) -> Tree:
    """The tree with one more shard, in a region of its own.

    No weight below the old regions changes, so rows move into the new shard
    and nowhere else. Put into an old rack, it would also draw rows towards
    the shards beside it.
    """
    shard = 1 + max(s for racks in tree.values() for shards in racks.values() for s in shards)
    return tree | {f"region-of-{shard}": {f"rack-of-{shard}": {shard: weight}}}


def _weight(node) -> float:
    return sum(map(_weight, node.values())) if isinstance(node, dict) else node


def draw(key: Column, node) -> Column:
    """Shard of a key below ``node``: at each level the child with the lowest exponential draw.

    Each child's own winner travels with its draw, so the expression holds
    every node of the tree once.
    """
    draws = []
    for name, child in node.items():
        bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(str(name))), 11)
        score = -F.log((bits + F.lit(0.5)) / F.lit(float(1 << 53))) / F.lit(float(_weight(child)))
        winner = draw(key, child) if isinstance(child, dict) else F.lit(int(name))
        draws.append(F.struct(score.alias("score"), winner.alias("shard")))
    return F.array_min(F.array(*draws))["shard"]


def assign(df: DataFrame, tree: Tree, key: str = "doc_id", name: str = "shard") -> DataFrame:
    """Add each row's shard. Rows with equal keys share one; a null key is a key of its own."""
    return df.withColumn(name, draw(F.coalesce(F.col(key).cast("string"), F.lit("null")), tree))


def with_slots(df: DataFrame, shard: str = "shard", key: str = "doc_id") -> DataFrame:
    """Number the rows of each shard 0, 1, 2, ... in ``slot``.

    A shard's rows are dealt into blocks by key hash and numbered block by
    block, so that no task sorts a whole shard. Rows with equal keys get
    adjacent numbers.
    """
    blocks = df.withColumn("__block", F.pmod(F.xxhash64(key, F.lit("slot")), F.lit(BLOCKS)))
    before = (blocks.groupBy(shard, "__block").count()
              .withColumn("__before", F.sum("count").over(Window.partitionBy(shard).orderBy("__block")) - F.col("count"))
              .drop("count"))
    rank = F.row_number().over(Window.partitionBy(shard, "__block").orderBy(key)) - 1
    return (blocks.withColumn("__rank", rank).join(before, [shard, "__block"])
            .withColumn("slot", F.col("__before") + F.col("__rank")).select(*df.columns, "slot"))


def place_documents(df: DataFrame, shards: int) -> DataFrame:
    """Shard, slot and the shard after one more is added, for each document.

    Size is the text's UTF-8 bytes plus 8 for its id. The texts are read
    once; only ids and sizes are shuffled.
    """
    tree = even_tree(shards)
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = df.select("doc_id", (F.octet_length(text) + 8).cast("long").alias("size"),
                     F.crc32(text.cast("binary")).alias("text_crc32"))
    rows = assign(assign(rows, tree), add_shard(tree), name="grown_shard")
    placed = with_slots(settled(rows, "shards"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")
