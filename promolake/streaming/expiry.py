"""The expiry sweep as a continuous job driven by clock ticks.

Every tick has a table version of its own. A campaign expires at the first
tick that is not before its end date, and its open vouchers with it; so one
join finds the changes of all ticks of a micro-batch. Only changes are stored,
each with its tick. The tables of a tick are the snapshot with the changes up
to it. Replaying a batch writes the same changes again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from promolake.functions.times import ntz
from promolake.session import join_path
from promolake.sources.tables import read_table
from promolake.streaming.batches import BATCH, file_stream, read_batches, run_to_end, write_batch

TICKS = T.StructType([T.StructField("tick", T.TimestampNTZType())])
CAMPAIGN_CHANGES = T.StructType([T.StructField("campaign_id", T.StringType()), *TICKS.fields])
START = -1  # batch of the sweep at the start
VOUCHER_CHANGES = T.StructType([T.StructField("id", T.LongType()), *TICKS.fields])


def committed_ticks(spark: SparkSession, state: str) -> DataFrame:
    """(tick, batch_id) of every sweep that was completed."""
    return read_batches(spark, state, "sweeps", TICKS)


def _expired(rows: DataFrame, changes: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """The rows with ``columns`` set to 'expired' where ``changes`` name the key."""
    marks = changes.select(F.col(key).alias("__key")).distinct()
    joined = rows.join(marks, rows[key] == F.col("__key"), "left")
    return joined.select(*[F.when(F.col("__key").isNotNull(), F.lit("expired")).otherwise(F.col(c)).alias(c)
                           if c in columns else F.col(c) for c in rows.columns])


def current_tables(spark: SparkSession, snapshot: str, state: str, tick=None) -> tuple[DataFrame, DataFrame]:
    """Campaigns and vouchers after the last completed sweep, or after that of ``tick``."""
    sweeps = committed_ticks(spark, state)
    if tick is not None:
        sweeps = sweeps.where(F.col("tick") <= ntz(tick))
    changes = [read_batches(spark, state, name, schema).join(sweeps, ["tick", BATCH], "left_semi")
               for name, schema in (("expired_campaigns", CAMPAIGN_CHANGES), ("expired_vouchers", VOUCHER_CHANGES))]
    return (_expired(read_table(spark, snapshot, "campaigns"), changes[0], "campaign_id", ["status"]),
            _expired(read_table(spark, snapshot, "vouchers"), changes[1], "id", ["claim_status", "expiry_status"]))


def sweep_ticks(spark: SparkSession, snapshot: str, state: str, ticks: DataFrame, batch_id: int) -> None:
    """Store what expires at each of the ticks, then the ticks themselves as completed."""
    ticks = ticks.where("tick is not null").select("tick").distinct()
    earlier = read_batches(spark, state, "expired_campaigns", CAMPAIGN_CHANGES, batch_id)
    campaigns = read_table(spark, snapshot, "campaigns").where("status = 'active'").join(earlier, "campaign_id", "left_anti")
    last = ticks.agg(F.max("tick")).first()[0]
    if last is not None:
        # Campaigns and ticks in one order of time: the next tick after each end date. Both are small.
        ends = campaigns.where(F.col("end_date") <= ntz(last)).select("campaign_id", F.col("end_date").alias("at"), F.lit(0).alias("kind"))
        order = Window.orderBy("at", "kind").rowsBetween(Window.currentRow, Window.unboundedFollowing)
        timeline = ends.unionByName(ticks.select(F.lit(None).cast("string").alias("campaign_id"), F.col("tick").alias("at"), F.lit(1).alias("kind")))
        due = (timeline.withColumn("tick", F.min(F.when(F.col("kind") == 1, F.col("at"))).over(order))
               .where("kind = 0").groupBy("campaign_id").agg(F.min("tick").alias("tick")))
        write_batch(due, state, "expired_campaigns", batch_id)
        due = read_batches(spark, state, "expired_campaigns", CAMPAIGN_CHANGES, batch_id + 1).where(F.col(BATCH) == batch_id)
        if not due.isEmpty():
            open_ = (F.col("claim_status") != "redeemed") & ~(F.col("claim_status").eqNullSafe("expired") & F.col("expiry_status").eqNullSafe("expired"))
            hit = read_table(spark, snapshot, "vouchers").where(open_).join(due.select("campaign_id", "tick"), "campaign_id")
            write_batch(hit.select("id", "tick"), state, "expired_vouchers", batch_id)
    write_batch(ticks, state, "sweeps", batch_id)


def run_expiry_stream(spark: SparkSession, snapshot: str, ticks: str, state: str, started_at=None,
                      trigger: dict | None = None) -> DataFrame:
    """Sweep at every tick; returns the vouchers after the last completed one.

    With ``started_at`` the tables are also swept once for that time before
    the first tick is read. A restart goes on with the next tick.
    """
    if started_at is not None and committed_ticks(spark, state).isEmpty():
        sweep_ticks(spark, snapshot, state, spark.range(1).select(ntz(started_at).alias("tick")), START)
    stream = file_stream(spark, ticks, TICKS)
    run_to_end(stream, lambda batch, batch_id: sweep_ticks(spark, snapshot, state, batch, batch_id),
               join_path(state, "_expiry_checkpoint"), trigger)
    return current_tables(spark, snapshot, state)[1]
