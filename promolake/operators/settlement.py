"""Money and records that must agree: what shops are owed, and where vouchers and redemptions differ."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from promolake.functions.numbers import leading_number
from promolake.functions.times import as_datetime

CONFIRMED = "final_status = 'redeemed'"


def reconcile_redemptions(vouchers: DataFrame, redemptions: DataFrame) -> DataFrame:
    """Claims with another number of redeemed vouchers than of confirmed redemptions.

    Both tables are counted per claim in one shuffle, whichever of them knows the claim.
    """
    def count(c: str):
        return F.sum(c).alias(c)

    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    left = vouchers.select("claim_id", one.alias("vouchers"), F.when(F.col("claim_status") == "redeemed", one).otherwise(none).alias("redeemed_vouchers"),
                           none.alias("confirmed"))
    right = redemptions.select("claim_id", none.alias("vouchers"), none.alias("redeemed_vouchers"),
                               F.when(F.expr(CONFIRMED), one).otherwise(none).alias("confirmed"))
    counts = left.unionByName(right).groupBy("claim_id").agg(count("vouchers"), count("redeemed_vouchers"), count("confirmed"))
    issue = (F.when(F.col("vouchers") == 0, "unknown_claim").when(F.col("confirmed") == 0, "no_record")
             .when(F.col("redeemed_vouchers") == 0, "status_lost").otherwise("count_differs"))
    return counts.where("redeemed_vouchers != confirmed").withColumn("issue", issue)


def shop_settlement(redemptions: DataFrame, vouchers: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Per shop and month: confirmed redemptions, those of claims paid elsewhere or before, and the sum owed.

    Of a claim's redemptions at any shops only the earliest is paid, with the
    value of its campaign. Sums are exact decimals, rounded at the end.
    """
    month = F.trunc(F.to_date("redeemed_at"), "month").alias("month")
    confirmed = redemptions.where(CONFIRMED).select("id", "claim_id", "shop_id", "redeemed_at")
    # Shops take very unequal shares of all rows, so rows are counted per shop before anything is joined.
    every = confirmed.groupBy("shop_id", month).agg(F.count("*").alias("redemptions"))
    first = F.min(F.struct(F.col("redeemed_at").isNull().alias("undated"), "redeemed_at", "id", "shop_id")).alias("paid")
    paid = confirmed.groupBy("claim_id").agg(first).select("claim_id", "paid.shop_id", "paid.redeemed_at")
    claimed = vouchers.groupBy("claim_id").agg(F.min_by("campaign_id", "id").alias("campaign_id"))
    values = campaigns.groupBy("campaign_id").agg(F.min_by(leading_number("voucher_value"), F.col("id")).alias("value"))
    owed = (paid.join(claimed, "claim_id", "left").groupBy("shop_id", month, "campaign_id").agg(F.count("*").alias("n"))
            .join(values, "campaign_id", "left").groupBy("shop_id", "month")
            .agg(F.sum("n").alias("paid"), F.sum(F.col("n").cast("decimal(10, 0)") * F.coalesce("value", F.lit(0))).alias("sum")))
    both = every.alias("e").join(owed.alias("o"), F.col("e.shop_id").eqNullSafe(F.col("o.shop_id")) & F.col("e.month").eqNullSafe(F.col("o.month")), "left")
    return both.select("e.shop_id", "e.month", "redemptions", (F.col("redemptions") - F.coalesce("paid", F.lit(0))).alias("repeats"),
                       F.coalesce(F.round("sum", 2), F.lit(0)).cast("double").alias("amount"))


def liability_rollforward(vouchers: DataFrame, redemptions: DataFrame, campaigns: DataFrame, last_month) -> DataFrame:
    """Per campaign and month: open vouchers at its start, claims, redemptions, expiries, and what is left with its value.

    A voucher closes once: with its earliest confirmed redemption, or else at
    the end of its campaign, and never before it was claimed. Vouchers are
    counted per campaign and pair of months first; what follows is small.
    """
    used = redemptions.where(CONFIRMED + " and redeemed_at is not null").groupBy("claim_id").agg(F.min("redeemed_at").alias("used_at"))
    terms = campaigns.groupBy("campaign_id").agg(F.min_by(F.struct("end_date", leading_number("voucher_value").alias("value")), "id").alias("terms"))
    ends = terms.select("campaign_id", "terms.end_date")
    opened = vouchers.where("created_at is not null").select("claim_id", "campaign_id", "created_at").join(used, "claim_id", "left").join(ends, "campaign_id", "left")

    def month(c):
        return F.trunc(F.to_date(c), "month")

    closed = F.coalesce("used_at", "end_date")
    pairs = (opened.groupBy("campaign_id", month("created_at").alias("opened"), F.col("used_at").isNotNull().alias("used"),
                            month(F.when(closed.isNotNull(), F.greatest(closed, "created_at"))).alias("closed"))
             .agg(F.count("*").alias("n")))
    none = F.lit(0).cast("long")
    last = F.lit(as_datetime(last_month).date())
    every = (pairs.groupBy("campaign_id").agg(F.min("opened").alias("first")).where(F.col("first") <= last)
             .select("campaign_id", F.explode(F.sequence("first", last, F.expr("interval 1 month"))).alias("month"),
                     none.alias("claimed"), none.alias("redeemed"), none.alias("expired")))
    claims = pairs.select("campaign_id", F.col("opened").alias("month"), F.col("n").alias("claimed"), none.alias("redeemed"), none.alias("expired"))
    ended = pairs.where("closed is not null").select("campaign_id", F.col("closed").alias("month"), none.alias("claimed"),
                                                     F.when(F.col("used"), F.col("n")).otherwise(none).alias("redeemed"),
                                                     F.when(~F.col("used"), F.col("n")).otherwise(none).alias("expired"))
    months = (every.unionByName(claims).unionByName(ended).where(F.col("month") <= last).groupBy("campaign_id", "month")
              .agg(*[F.sum(c).alias(c) for c in ("claimed", "redeemed", "expired")]))
    change = F.col("claimed") - F.col("redeemed") - F.col("expired")
    balance = months.withColumn("closing", F.sum(change).over(Window.partitionBy("campaign_id").orderBy("month")))
    amount = F.round(F.col("closing").cast("decimal(10, 0)") * F.coalesce("terms.value", F.lit(0)), 2).cast("double")
    return (balance.join(terms, "campaign_id", "left")
            .select("campaign_id", "month", (F.col("closing") - change).alias("opening"), "claimed", "redeemed", "expired", "closing", amount.alias("amount")))
