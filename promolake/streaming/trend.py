"""Daily claims and redemptions kept current from a stream of voucher versions.

State is one row per claim date. Each batch turns voucher versions into
signed changes: +1 for the new version's date (and status), −1 for the
version it replaces, so a redemption counts on the claim date however old
the voucher is. No watermark: late versions are never dropped.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from promolake.functions.numbers import pct
from promolake.functions.times import DEFAULT_AS_OF, as_datetime, ntz
from promolake.session import join_path
from promolake.sources.schemas import VOUCHERS
from promolake.streaming.batches import BATCH, REQUEST_BYTES, file_stream, read_batches, run_to_end, write_batch

VERSIONS = T.StructType([T.StructField("id", T.LongType()), T.StructField("created_at", T.TimestampNTZType()),
                         T.StructField("redeemed", T.LongType())])
REPLACED = T.StructType(VERSIONS.fields[1:])
DAYS = T.StructType([T.StructField("day", T.DateType()), T.StructField("claims", T.LongType()),
                     T.StructField("redemptions", T.LongType())])


def _latest_versions(versions: DataFrame, ids: DataFrame) -> DataFrame:
    """The newest stored version of each of the vouchers ``ids``."""
    last = (versions.join(ids, "id", "left_semi").groupBy("id")
            .agg(F.max_by("created_at", BATCH).alias("created_at"), F.max_by("redeemed", BATCH).alias("redeemed")))
    return last.select("id", "created_at", "redeemed")


def day_state(spark: SparkSession, state: str, before: int | None = None) -> DataFrame:
    """The per-day counts after all committed batches (or those before ``before``)."""
    d = read_batches(spark, state, "day_changes", DAYS, before)
    return d.groupBy("day").agg(F.sum("claims").cast("long").alias("claims"),
                                F.sum("redemptions").cast("long").alias("redemptions"))


def trend_batch_handler(spark: SparkSession, state: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        # Within a batch the last row of an id in the file that came last is its newest version.
        rows = batch.select("id", "created_at",
                            F.when(F.col("claim_status") == "redeemed", 1).otherwise(0).cast("long")
                            .alias("redeemed"), F.struct("arrived", F.monotonically_increasing_id().alias("row")).alias("__seq"))
        newest = rows.groupBy("id").agg(F.max_by("created_at", "__seq").alias("created_at"), F.max_by("redeemed", "__seq").alias("redeemed"))
        write_batch(newest, state, "voucher_versions", batch_id)
        versions = read_batches(spark, state, "voucher_versions", VERSIONS, batch_id + 1)
        newest, earlier = versions.where(F.col(BATCH) == batch_id), versions.where(F.col(BATCH) < batch_id)
        if not earlier.isEmpty():
            write_batch(_latest_versions(earlier, newest.select("id")).drop("id"), state, "replaced_versions", batch_id)
        previous = read_batches(spark, state, "replaced_versions", REPLACED).where(F.col(BATCH) == batch_id)
        day = F.to_date("created_at").alias("day")
        plus = newest.select(day, F.lit(1).cast("long").alias("claims"), F.col("redeemed").alias("redemptions"))
        minus = previous.select(day, F.lit(-1).cast("long").alias("claims"),
                                (-F.col("redeemed")).alias("redemptions"))
        changes = (plus.unionByName(minus).groupBy("day")
                   .agg(F.sum("claims").cast("long").alias("claims"),
                        F.sum("redemptions").cast("long").alias("redemptions")))
        write_batch(changes, state, "day_changes", batch_id)

    return handle


def run_trend_stream(spark: SparkSession, source: str, state: str, file_glob: str | None = None,
                     trigger: dict | None = None) -> None:
    # Each batch looks up what it replaces among all stored versions, so waiting files share one.
    stream = file_stream(spark, source, VOUCHERS, file_glob, REQUEST_BYTES).select("*", F.col("_metadata.file_modification_time").alias("arrived"))
    run_to_end(stream, trend_batch_handler(spark, state), join_path(state, "_trend_checkpoint"), trigger)


def current_trend(spark: SparkSession, state: str, as_of=DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """The trend for any instant ``as_of``.

    Whole days come from the per-day counts. The first day may be part of a
    day; it is counted from the voucher versions of that time.
    """
    start = as_datetime(as_of) - timedelta(days=days)
    next_day = start.date() + timedelta(days=1)
    whole = day_state(spark, state).where(F.col("day") >= F.lit(next_day))
    # A version that another replaced takes back what it added, so no version has to be looked up.
    added = read_batches(spark, state, "voucher_versions", VERSIONS).select("created_at", F.lit(1).alias("sign"), "redeemed")
    taken = read_batches(spark, state, "replaced_versions", REPLACED).select("created_at", F.lit(-1).alias("sign"), "redeemed")
    part = (added.unionByName(taken).where((F.col("created_at") >= ntz(start)) & (F.col("created_at") < F.lit(next_day).cast("timestamp_ntz")))
            .groupBy(F.to_date("created_at").alias("day"))
            .agg(F.sum("sign").alias("claims"), F.sum(F.col("sign") * F.col("redeemed")).alias("redemptions")))
    return (whole.unionByName(part).where("claims > 0")
            .select("day", "claims", "redemptions", pct("redemptions", "claims").alias("rate")))
