"""Customers over time: monthly cohorts, codes that never arrived, and tables without personal numbers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from promolake.functions.mobiles import gateway_mobile, local_mobile
from promolake.functions.numbers import pct


def customer_cohorts(vouchers: DataFrame) -> DataFrame:
    """Per month of first claims and number of months later: who claimed again, and how much.

    Claims are counted per customer and month first, so that what follows
    has at most one row for each month of a customer.
    """
    months = (vouchers.select(local_mobile("customer_mobile").alias("mobile"), F.col("created_at"), "claim_status")
              .where("mobile != '' and created_at is not null")
              .groupBy("mobile", F.trunc(F.to_date("created_at"), "month").alias("month"))
              .agg(F.count("*").alias("claims"), F.count_if(F.col("claim_status") == "redeemed").alias("redeemed")))
    joined = months.withColumn("cohort", F.min("month").over(Window.partitionBy("mobile")))
    after = (F.year("month") - F.year("cohort")) * 12 + F.month("month") - F.month("cohort")
    counts = (joined.groupBy("cohort", after.cast("int").alias("months_after"))
              .agg(F.count("*").alias("customers"), F.sum("claims").alias("claims"), F.sum("redeemed").alias("redeemed")))
    # Every customer claimed in the cohort's own month.
    size = F.max(F.when(F.col("months_after") == 0, F.col("customers"))).over(Window.partitionBy("cohort"))
    return (counts.withColumn("cohort_size", size)
            .select("cohort", "months_after", "cohort_size", "customers", "claims", "redeemed", pct("customers", "cohort_size").alias("retention")))


def campaign_overlap(vouchers: DataFrame) -> DataFrame:
    """Pairs of campaigns with customers in common, and their share of the smaller campaign's customers.

    Customers with the same campaigns are counted together first, so pairs are
    formed once for each combination of campaigns and not for each customer.
    """
    claims = vouchers.select(local_mobile("customer_mobile").alias("mobile"), "campaign_id").where("mobile != '' and campaign_id is not null").distinct()
    sizes = claims.groupBy("campaign_id").agg(F.count("*").alias("customers"))
    sets = claims.groupBy("mobile").agg(F.array_sort(F.collect_set("campaign_id")).alias("campaigns")).groupBy("campaigns").agg(F.count("*").alias("n"))
    pairs = (sets.where(F.size("campaigns") > 1).select("n", "campaigns", F.posexplode("campaigns").alias("at", "campaign_a"))
             .select("n", "campaign_a", F.explode(F.slice("campaigns", F.col("at") + 2, F.size("campaigns"))).alias("campaign_b"))
             .groupBy("campaign_a", "campaign_b").agg(F.sum("n").alias("shared")))
    for side in ("a", "b"):
        pairs = pairs.join(sizes.select(F.col("campaign_id").alias(f"campaign_{side}"), F.col("customers").alias(f"customers_{side}")), f"campaign_{side}")
    return pairs.select("campaign_a", "campaign_b", "customers_a", "customers_b", "shared",
                        pct("shared", F.least("customers_a", "customers_b")).alias("overlap_pct"))


def redeemable() -> Column:
    """Whether a voucher's status lets a shop redeem it."""
    spent = F.coalesce(F.col("claim_status").isin("redeemed", "expired", "disabled"), F.lit(False))
    return ~(spent | F.col("expiry_status").eqNullSafe("expired"))


def undelivered_codes(vouchers: DataFrame, sms_logs: DataFrame) -> DataFrame:
    """Vouchers that can still be redeemed and whose code was never sent since the message log began.

    Columns: id, claim_id, recipient, attempts, reason, and voucher_code for
    the message. Once they are logged as sent, nothing is left.
    """
    begun = sms_logs.agg(F.min("created_at").alias("begun"))
    tried = (sms_logs.where("related_id is not null").groupBy(F.col("related_id").alias("claim_id"))
             .agg(F.count("*").alias("attempts"), F.max(F.coalesce(F.col("status") == "sent", F.lit(False))).alias("sent")))
    waiting = vouchers.where(redeemable()).join(F.broadcast(begun), F.col("created_at") >= F.col("begun"))  # one row
    return (waiting.join(tried, "claim_id", "left").where(~F.coalesce("sent", F.lit(False)))
            .select("id", "claim_id", gateway_mobile("customer_mobile").alias("recipient"), F.coalesce("attempts", F.lit(0)).cast("long").alias("attempts"),
                    F.when(F.col("attempts") > 0, F.lit("failed")).otherwise(F.lit("not_logged")).alias("reason"), "voucher_code"))


def person_token(number: Column, secret: str) -> Column:
    """A token that stands for a phone number; without the secret it cannot be found by trying all numbers.

    It has letters only, so it never shows a number. An empty number has none.
    """
    local = local_mobile(number)
    inner = F.sha2(F.concat(F.lit("person:" + secret + ":"), local), 256)
    token = F.sha2(F.concat(F.lit(secret + ":"), inner), 256)
    return F.when(local != "", F.translate(token, "0123456789", "ghijklmnop"))


def pseudonymize(vouchers: DataFrame, shops: DataFrame, sms_logs: DataFrame, activity_logs: DataFrame, secret: str) -> dict[str, DataFrame]:
    """The tables with tokens for phone numbers, without identity numbers and texts that may name people.

    All rows and other columns stay as they are.
    """
    nothing = F.lit(None).cast("string")
    return {
        "vouchers": vouchers.withColumn("customer_mobile", person_token(F.col("customer_mobile"), secret)),
        "shops": shops.withColumn("owner_mobile", person_token(F.col("owner_mobile"), secret)).withColumn("nic_number", nothing),
        "sms_logs": sms_logs.withColumn("recipient_mobile", person_token(F.col("recipient_mobile"), secret)).withColumn("message", nothing),
        "activity_logs": activity_logs.withColumn("detail", nothing),
    }
