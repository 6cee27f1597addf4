"""Dense positions and per-key ranks that scale past one task.

A window with no PARTITION BY moves every row into a single task. Instead the
rows are range-partitioned by the sort key (so even one hot key is spread
over many tasks), numbered inside each partition, and shifted by the row
counts of the partitions before them. The per-partition count table has one
row per shuffle partition, so it is always small enough to broadcast.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_PID = "__part"
_MID = "__mono"
_OFF = "__offset"
_FIRST = "__first"


def with_position(df: DataFrame, order: list[Column], name: str = "position",
                  cut_lineage: bool = False) -> DataFrame:
    """Add a 1..n position following ``order``, which must be a total order.

    The sorted, tagged rows are persisted so the per-partition counts and the
    rows come from one partitioning. The plan is deterministic (the order is
    total and range bounds are sampled with fixed seeds), so a partition lost
    with an executor is recomputed identically. ``cut_lineage`` checkpoints
    to the session's checkpoint folder instead, for very long lineages.
    """
    cols = df.columns
    tagged = (df.orderBy(*order)
              .select("*", F.spark_partition_id().alias(_PID),
                      F.monotonically_increasing_id().alias(_MID)))
    if cut_lineage:
        tagged = tagged.checkpoint(eager=True)
    else:
        tagged = tagged.persist(StorageLevel.MEMORY_AND_DISK)
    counts = tagged.groupBy(_PID).agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(_PID, F.coalesce(F.sum("__n").over(before), F.lit(0)).alias(_OFF))
    local = F.col(_MID) - F.shiftleft(F.col(_PID).cast("long"), 33)
    return (tagged.join(F.broadcast(offsets), _PID)
            .select(*[F.col(c) for c in cols], (F.col(_OFF) + local + 1).alias(name)))


def with_small_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """``row_number`` over the whole table, for bounded dimension tables only.

    Campaigns and staff are one shared set that does not grow with the fact
    data, so a single sorted task is cheaper than the distributed numbering.
    """
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("long"))


def null_safe_join_cond(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def with_rank_within(df: DataFrame, keys: list[str], order: list[Column],
                     name: str = "rank") -> DataFrame:
    """1-based rank inside each ``keys`` group following ``order`` (a total order).

    Positions are computed over (keys, order) globally, then each row's
    position is reduced by the first position of its group. A group holding a
    third of all rows is still sorted and numbered by many tasks; the
    first-position table is a plain aggregate with map-side combine.
    """
    ordered = [F.col(k).asc_nulls_first() for k in keys] + list(order)
    positioned = with_position(df, ordered, name="__pos")
    first = positioned.groupBy(*keys).agg(F.min("__pos").alias(_FIRST))
    first_renamed = first.select(*[F.col(k).alias(f"__k_{k}") for k in keys], _FIRST)
    cond = None
    for k in keys:
        c = positioned[k].eqNullSafe(first_renamed[f"__k_{k}"])
        cond = c if cond is None else cond & c
    joined = positioned.join(first_renamed, cond)
    return joined.select(*[F.col(c) for c in df.columns],
                         (F.col("__pos") - F.col(_FIRST) + 1).alias(name))


def dedupe_requests(df: DataFrame, key: str = "request_id") -> DataFrame:
    """Keep one row per request id (repeated deliveries are identical copies)."""
    return df.dropDuplicates([key])


def max_value(df: DataFrame, col: str, default: int = 0) -> int:
    """One scalar aggregate (e.g. the highest id before an append)."""
    value = df.agg(F.max(col)).first()[0]
    return default if value is None else int(value)


def with_rank_in_small_groups(df: DataFrame, keys: list[str], order: list[Column],
                              name: str = "rank") -> DataFrame:
    """Per-group rank by a window, for keys whose groups are small by construction.

    Meant for keys such as (prefix, millisecond) whose group size is bounded
    by how many rows can share one instant, never by table size.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w))
