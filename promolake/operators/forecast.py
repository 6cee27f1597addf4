"""What open vouchers will still cost, from how past vouchers were redeemed day after day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from promolake.functions.numbers import epoch_micros, leading_number
from promolake.functions.times import as_datetime, ntz
from promolake.operators.customers import redeemable
from promolake.operators.settlement import CONFIRMED


def _days(start: Column, end: Column) -> Column:
    """Whole days of 24 hours from start to end, below 0 if end comes first."""
    return F.floor((epoch_micros(end) - epoch_micros(start)) / F.lit(86_400_000_000)).cast("int")


def daily_rates(claims: DataFrame, now: Column) -> DataFrame:
    """One row with ``rates``: for each day after a claim, the share redeemed on it of the vouchers still open.

    ``claims`` has created_at, end_date and used_at. Only days that were over
    by ``now`` and by the campaign's end count. Each voucher is counted once,
    on its last such day, and sums from the end give those open on each day.
    """
    over = _days(F.col("created_at"), F.least(now, "end_date")) - 1
    used = _days(F.col("created_at"), F.col("used_at"))
    last = (claims.select(F.least(over, used).alias("day"), F.coalesce(used <= over, F.lit(False)).alias("used")).where("day >= 0")
            .groupBy("day").agg(F.count("*").alias("ended"), F.count_if("used").alias("used")))
    # One row for each day of the history from here on.
    every = last.agg(F.max("day").alias("end")).where("end is not null").select(F.explode(F.sequence(F.lit(0), "end")).alias("day")).join(last, "day", "left")
    still = F.sum("ended").over(Window.orderBy(F.desc("day")))
    rates = every.select("day", F.coalesce(F.col("used") / still, F.lit(0.0)).alias("rate"))
    return rates.agg(F.transform(F.array_sort(F.collect_list(F.struct("day", "rate"))), lambda r: r["rate"]).alias("rates"))


def forecast_redemption_cost(vouchers: DataFrame, redemptions: DataFrame, campaigns: DataFrame, as_of) -> DataFrame:
    """Per running campaign: open vouchers, how many are expected to be redeemed before it ends, and their value.

    Vouchers of the same campaign and age have the same chance, so they are
    counted together before it is computed.
    """
    now = ntz(as_datetime(as_of))
    first = redemptions.where(CONFIRMED + " and redeemed_at is not null").groupBy("claim_id").agg(F.min("redeemed_at").alias("used_at"))
    terms = (campaigns.groupBy("campaign_id").agg(F.min_by(F.struct("end_date", leading_number("voucher_value").alias("value")), "id").alias("c"))
             .select("campaign_id", "c.*"))
    claims = vouchers.where("created_at is not null").join(terms, "campaign_id").join(first, "claim_id", "left")
    waiting = claims.where((F.col("created_at") <= now) & (F.col("end_date") > now) & (F.col("used_at").isNull() | (F.col("used_at") > now)) & redeemable())
    ages = (waiting.groupBy("campaign_id", "value", _days(F.col("created_at"), now).alias("age"), _days(now, F.col("end_date")).alias("left"))
            .agg(F.count("*").alias("n")))
    unused = F.aggregate(F.slice("rates", F.col("age") + 1, F.col("left")), F.lit(1.0), lambda kept, rate: kept * (1 - rate))
    return (ages.join(F.broadcast(daily_rates(claims, now)), F.col("n") > 0)  # one row
            .groupBy("campaign_id", "value").agg(F.sum("n").alias("open_vouchers"), F.sum(F.col("n") * (1 - unused)).alias("expected"))
            .select("campaign_id", "open_vouchers", "expected", (F.col("expected") * F.col("value").cast("double")).alias("cost")))
