"""One wide row per voucher, from the ad to the shop."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promolake.functions.numbers import leading_number
from promolake.operators.settlement import CONFIRMED


def claim_journeys(vouchers: DataFrame, campaigns: DataFrame, sms_logs: DataFrame, redemptions: DataFrame, shops: DataFrame, staff: DataFrame) -> DataFrame:
    """Every voucher with its campaign, the time its code was sent, its redemption, the shop and the shop's distributor.

    Each joined table has one row per key, so no voucher is lost or doubled:
    of campaigns or shops that share a key the lowest id counts, of messages
    the earliest sent, of redemptions the earliest confirmed. What has no
    match is NULL.
    """
    ads = (campaigns.groupBy("campaign_id").agg(F.min_by(F.struct("campaign_name", leading_number("voucher_value").cast("double").alias("value")), "id").alias("c"))
           .select("campaign_id", "c.*"))
    sent = (sms_logs.where("sms_type = 'voucher_customer' and status = 'sent' and related_id is not null")
            .groupBy(F.col("related_id").alias("claim_id")).agg(F.min("created_at").alias("code_sent_at")))
    people = staff.groupBy(F.col("id").alias("created_by_rep_id")).agg(F.min("username").alias("distributor"))
    places = (shops.groupBy("shop_id").agg(F.min_by(F.struct("shop_name", "province", "region", "area", "created_by_rep_id"), "id").alias("s"))
              .select("shop_id", "s.*").join(people, "created_by_rep_id", "left"))
    # Shops join the redemptions: most vouchers have none, and would all meet at the missing key.
    used = (redemptions.where(CONFIRMED).groupBy("claim_id")
            .agg(F.min(F.struct(F.col("redeemed_at").isNull().alias("undated"), "redeemed_at", "id", "shop_id")).alias("r"))
            .select("claim_id", "r.redeemed_at", "r.shop_id").join(places, "shop_id", "left"))
    platform = F.when(F.col("platform") != "", F.col("platform")).otherwise(F.lit("other")).alias("platform")
    return (vouchers.join(ads, "campaign_id", "left").join(sent, "claim_id", "left").join(used, "claim_id", "left")
            .select("id", "campaign_id", "campaign_name", "value", platform, "claim_status", F.col("created_at").alias("claimed_at"), "code_sent_at",
                    "redeemed_at", "shop_id", "shop_name", "province", "region", "area", "distributor"))


def write_by_month(journeys: DataFrame, path: str) -> DataFrame:
    """The rows written to a folder for each month of claims, so that a month is read alone, and read back.

    Rows are spread by time, so a month has few files and a busy one several writers.
    """
    month = F.coalesce(F.date_format("claimed_at", "yyyy-MM"), F.lit("none"))
    journeys.withColumn("month", month).repartitionByRange("claimed_at", "id").write.partitionBy("month").parquet(path)
    return journeys.sparkSession.read.schema(journeys.schema.add("month", "string")).parquet(path)
