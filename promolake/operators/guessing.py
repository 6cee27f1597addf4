"""Shops where codes were tried one after another until one worked.

A busy shop may hold a large part of all scans, so scans are put in order per
shop and hour, and only the ends of the hours are compared with each other.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from promolake.operators.requests import blank, distinct_requests

LOWER, UPPER = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def typed_code(code: str) -> Column:
    """The code without white space around it and with capital letters, as a careful customer would type it."""
    return F.translate(F.regexp_replace(code, r"(?U)^\s+|\s+\z", ""), LOWER, UPPER)


def code_guessing_runs(requests: DataFrame, vouchers: DataFrame, max_gap: timedelta = timedelta(hours=1), min_codes: int = 3) -> DataFrame:
    """Unbroken series of unknown codes at one shop, each at most ``max_gap`` after the one before.

    Series with at least ``min_codes`` different codes are returned, with the
    next scan in ``hit_request_id`` if it found a voucher within ``max_gap``.
    """
    known = vouchers.select(typed_code("voucher_code").alias("code")).distinct().withColumn("known", F.lit(True))
    scans = (distinct_requests(requests).select(F.struct("ts", "request_id").alias("at"), "shop_slug", typed_code("voucher_code").alias("code"))
             .where(~blank(F.col("code")) & ~blank(F.col("shop_slug"))).join(known, "code", "left")
             .select("shop_slug", F.date_trunc("hour", "at.ts").alias("hour"), "at", "code", F.col("known").isNull().alias("miss")))

    def near(earlier: str, later: str) -> Column:
        return F.col(later)["ts"] <= F.col(earlier)["ts"] + F.lit(max_gap)

    # Parts of series within an hour. A scan that continues no miss of its hour starts a new part.
    in_hour = Window.partitionBy("shop_slug", "hour").orderBy("at")
    parts = (scans.withColumn("before", F.lag(F.struct("at", "miss")).over(in_hour)).withColumn("before_at", F.col("before.at"))
             .withColumn("next", F.lead("at").over(in_hour))
             .withColumn("starts", ~F.coalesce(F.col("miss") & F.col("before.miss") & near("before_at", "at"), F.lit(False)))
             .withColumn("part", F.max(F.when(F.col("starts"), F.col("at"))).over(in_hour)))
    hours = (parts.groupBy("shop_slug", "hour")
             .agg(F.min(F.struct("at", "miss")).alias("first"), F.max(F.struct("at", "miss", "part")).alias("last"))
             .select("shop_slug", "hour", F.col("first.at").alias("first_at"), F.col("first.miss").alias("first_miss"),
                     F.col("last.at").alias("last_at"), F.col("last.miss").alias("last_miss"), F.col("last.part").alias("last_part")))
    # An hour continues the series of the hour before it; where it is one part as a whole, that series goes on beyond it.
    by_hour = Window.partitionBy("shop_slug").orderBy("hour")
    linked = (hours.withColumn("end_before", F.lag("last_at").over(by_hour)).withColumn("miss_before", F.lag("last_miss").over(by_hour))
              .withColumn("after", F.lead("first_at").over(by_hour))
              .withColumn("continues", F.coalesce(F.col("first_miss") & F.col("miss_before") & near("end_before", "first_at"), F.lit(False)))
              .withColumn("origin", F.when(~(F.col("continues") & (F.col("last_part") == F.col("first_at"))), F.col("last_part")))
              .withColumn("origin", F.last("origin", ignorenulls=True).over(by_hour.rowsBetween(Window.unboundedPreceding, -1)))
              .select("shop_slug", "hour", "first_at", "after", F.when(F.col("continues"), F.col("origin")).alias("origin")))
    misses = (parts.where("miss").join(linked, ["shop_slug", "hour"])
              .withColumn("run", F.when(F.col("part") == F.col("first_at"), F.coalesce("origin", "part")).otherwise(F.col("part")))
              .withColumn("next", F.coalesce("next", "after")))
    runs = (misses.groupBy("shop_slug", "run", "code").agg(F.count("*").alias("n"), F.max(F.struct("at", "next")).alias("last"))
            .groupBy("shop_slug", "run").agg(F.sum("n").alias("misses"), F.count("*").alias("codes"), F.max("last").alias("last"))
            .where(F.col("codes") >= min_codes).withColumn("end", F.col("last.at")).withColumn("next", F.col("last.next")))
    # A miss within the gap would belong to the series, so a scan within it is a hit.
    return runs.select(F.col("run.request_id").alias("first_request_id"), "shop_slug", F.col("run.ts").alias("started_at"), F.col("end.ts").alias("ended_at"),
                       "misses", "codes", F.when(near("end", "next"), F.col("next.request_id")).alias("hit_request_id"))
