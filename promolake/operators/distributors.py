"""What distributors do, beside what happens at the shops they registered."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COUNTS = ["logins", "qr_links", "rep_redemptions", "shop_redemptions"]


def _month(c: str):
    return F.trunc(F.to_date(c), "month").alias("month")


def _counts(**given):
    return [F.coalesce(F.col(given[c]) if c in given else F.lit(0), F.lit(0)).cast("long").alias(c) for c in COUNTS]


def shop_activity_summary(shops: DataFrame, activity_logs: DataFrame, redemptions: DataFrame) -> DataFrame:
    """Per shop and month: its distributor's logins, QR links and redemptions, and the shop's own redemptions.

    Events are counted per distributor and month, or shop and month, before
    they meet the shops, so the joins carry counts and no events. A shop
    without any count has one row without a month.
    """
    logs = (activity_logs.where("action in ('login', 'qr_linked') and user_id is not null and created_at is not null")
            .groupBy(F.col("user_id").alias("rep_id"), _month("created_at"))
            .agg(F.count_if(F.col("action") == "login").alias("logins"), F.count_if(F.col("action") == "qr_linked").alias("qr_links")))
    sales = (redemptions.where("final_status = 'redeemed' and redeemed_at is not null")
             .groupBy("shop_id", _month("redeemed_at")).agg(F.count("*").alias("sales")))
    owned = shops.select("id", "shop_id", F.col("created_by_rep_id").alias("rep_id"))
    # Shops may share a shop_id; their distributor's redemptions still count once.
    rep_sales = owned.select("rep_id", "shop_id").distinct().join(sales, "shop_id").groupBy("rep_id", "month").agg(F.sum("sales").alias("sales"))
    by_rep = (logs.select("rep_id", "month", *_counts(logins="logins", qr_links="qr_links"))
              .unionByName(rep_sales.select("rep_id", "month", *_counts(rep_redemptions="sales")))
              .groupBy("rep_id", "month").agg(*[F.sum(c).alias(c) for c in COUNTS]))
    months = (owned.join(by_rep, "rep_id").select("id", "month", *COUNTS)
              .unionByName(owned.join(sales, "shop_id").select("id", "month", *_counts(shop_redemptions="sales")))
              .groupBy("id", "month").agg(*[F.sum(c).alias(c) for c in COUNTS]))
    return (owned.join(months, "id", "left")
            .select("id", "month", "rep_id", *_counts(**{c: c for c in COUNTS})))
