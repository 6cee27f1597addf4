"""Marketing and sales reports over vouchers, campaigns, shops and redemptions.

Every report aggregates the large table first (partial aggregation before the
shuffle, so a hot campaign, platform or shop is combined map-side) and only
then joins the small per-key result to the dimension rows.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from promolake.functions.mobiles import local_mobile
from promolake.functions.numbers import (div_half_up, epoch_micros, leading_number, pct)
from promolake.functions.times import DEFAULT_AS_OF, as_datetime, ntz


def _status_count(status: str) -> Column:
    return F.sum(F.when(F.col("claim_status") == status, 1).otherwise(0)).cast("long")


def _status_sum_nullable(status: str) -> Column:
    # SUM over zero rows is NULL, which the funnel keeps on an empty table.
    return F.sum(F.when(F.col("claim_status") == status, 1).otherwise(0)).cast("long")


def _platform_group() -> Column:
    p = F.col("platform")
    return F.when(p.isNull() | (p == ""), F.lit("other")).otherwise(p)


# ---------------------------------------------------------------- funnels

def conversion_funnel(vouchers: DataFrame) -> DataFrame:
    """Claims, redeemed, expired and pending (status 'claimed') over all vouchers.

    'disabled' and NULL statuses count only in the total. On an empty table
    the total is 0 and the three buckets are NULL.
    """
    return vouchers.agg(
        F.count(F.lit(1)).alias("total_claims"),
        _status_sum_nullable("redeemed").alias("total_redeemed"),
        _status_sum_nullable("expired").alias("total_expired"),
        _status_sum_nullable("claimed").alias("total_pending"),
    )


def campaign_funnel(vouchers: DataFrame, campaign_id: str | None = None) -> DataFrame:
    """The funnel per campaign id stored on vouchers (or for one campaign)."""
    v = vouchers if campaign_id is None else vouchers.filter(F.col("campaign_id") == campaign_id)
    return v.groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("total_claims"),
        _status_count("redeemed").alias("total_redeemed"),
        _status_count("expired").alias("total_expired"),
        _status_count("claimed").alias("total_pending"),
    )


def platform_performance(vouchers: DataFrame) -> DataFrame:
    """Counts and conversion per platform; NULL and '' join the 'other' group.

    Grouping is case-sensitive. Sorted by claims, largest first.
    """
    agg = vouchers.groupBy(_platform_group().alias("platform")).agg(
        F.count(F.lit(1)).alias("claims"),
        _status_count("redeemed").alias("redeemed"),
        _status_count("expired").alias("expired"),
        _status_count("claimed").alias("pending"),
    )
    return (agg.withColumn("conversion_rate", pct("redeemed", "claims"))
            .orderBy(F.desc("claims"), F.asc("platform")))


def campaign_platforms(vouchers: DataFrame, campaign_id: str | None = None) -> DataFrame:
    """Claims, redeemed and conversion per (campaign, platform)."""
    v = vouchers if campaign_id is None else vouchers.filter(F.col("campaign_id") == campaign_id)
    agg = v.groupBy("campaign_id", _platform_group().alias("platform")).agg(
        F.count(F.lit(1)).alias("claims"),
        _status_count("redeemed").alias("redeemed"),
    )
    return agg.withColumn("conversion_rate", pct("redeemed", "claims"))


def _trend_window(vouchers: DataFrame, as_of, days: int) -> DataFrame:
    start = as_datetime(as_of) - timedelta(days=days)
    return vouchers.filter(F.col("created_at") >= ntz(start))


def daily_trend(vouchers: DataFrame, as_of=DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """Claims and redemptions per claim date since ``as_of`` − ``days`` (an instant).

    The first day is partial, there is no upper bound and no gap filling; a
    redemption counts on its claim's date.
    """
    agg = (_trend_window(vouchers, as_of, days)
           .groupBy(F.to_date("created_at").alias("day"))
           .agg(F.count(F.lit(1)).alias("claims"),
                _status_count("redeemed").alias("redemptions")))
    return agg.withColumn("rate", pct("redemptions", "claims")).orderBy("day")


def campaign_trend(vouchers: DataFrame, as_of=DEFAULT_AS_OF, days: int = 30,
                   campaign_id: str | None = None) -> DataFrame:
    """``daily_trend`` split by campaign."""
    v = vouchers if campaign_id is None else vouchers.filter(F.col("campaign_id") == campaign_id)
    return (_trend_window(v, as_of, days)
            .groupBy("campaign_id", F.to_date("created_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("claims"),
                 _status_count("redeemed").alias("redemptions")))


# ---------------------------------------------------------------- campaigns

CAMPAIGN_META = ["campaign_id", "campaign_name", "status", "start_date", "end_date", "budget",
                 "voucher_limit", "voucher_value", "objective", "target_audience"]


def campaign_performance(campaigns: DataFrame, vouchers: DataFrame) -> DataFrame:
    """Campaign metadata with claim, redeemed, pending and expired counts and rate.

    Vouchers are aggregated per campaign id first; the (small) result is then
    left-joined from campaigns, so campaigns without claims keep zero counts
    and a NULL rate.
    """
    counts = vouchers.groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("claims"),
        _status_count("redeemed").alias("redeemed"),
        _status_count("claimed").alias("pending"),
        _status_count("expired").alias("expired"),
    )
    joined = campaigns.select(*CAMPAIGN_META).join(counts, "campaign_id", "left")
    out = joined.select(
        *CAMPAIGN_META,
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
          for c in ["claims", "redeemed", "pending", "expired"]],
    )
    return out.withColumn("conversion_rate", pct("redeemed", "claims"))


def campaign_financials(performance: DataFrame) -> DataFrame:
    """Money spent, budget use, cost per acquisition, liability and duration.

    value is the leading number of voucher_value (0 when none); NULL budget
    counts as 0. money_spent = redeemed × value and liability = pending ×
    value, half-up to cents; budget_pct = 100·spent/budget to one decimal when
    budget > 0; cpa = budget/redeemed to cents when both are positive;
    duration_days = floor(days + 0.5).
    """
    value = leading_number("voucher_value")
    budget = F.coalesce(F.col("budget"), F.lit(0).cast("decimal(10,2)"))
    spent = F.round(F.col("redeemed").cast("decimal(20,0)") * F.col("__value"), 2)
    liability = F.round(F.col("pending").cast("decimal(20,0)") * F.col("__value"), 2)
    spent_cents = (F.col("money_spent_dec") * 100).cast("long")
    budget_cents = (F.col("__budget") * 100).cast("long")
    days = (epoch_micros("end_date") - epoch_micros("start_date")) / F.lit(86_400_000_000)
    return (performance
            .withColumn("__value", value)
            .withColumn("__budget", budget)
            .withColumn("money_spent_dec", spent)
            .select(
                "campaign_id",
                F.col("__value").cast("double").alias("value"),
                F.col("money_spent_dec").cast("double").alias("money_spent"),
                F.when(F.col("__budget") > 0, pct(spent_cents, budget_cents)).alias("budget_pct"),
                F.when((F.col("__budget") > 0) & (F.col("redeemed") > 0),
                       div_half_up(budget_cents, F.col("redeemed")).cast("double") / 100
                       ).alias("cpa"),
                liability.cast("double").alias("liability"),
                F.floor(days + 0.5).cast("long").alias("duration_days"),
            ))


def executive_summary(vouchers: DataFrame, campaigns: DataFrame) -> DataFrame:
    """One row: funnel totals (NULL → 0), overall rate, active and all campaigns."""
    funnel = conversion_funnel(vouchers)
    camp = campaigns.agg(
        F.sum(F.when(F.col("status") == "active", 1).otherwise(0)).cast("long").alias("active_campaigns"),
        F.count(F.lit(1)).alias("all_campaigns"),
    )
    f = funnel.select(
        F.col("total_claims"),
        F.coalesce("total_redeemed", F.lit(0)).cast("long").alias("total_redeemed"),
        F.coalesce("total_pending", F.lit(0)).cast("long").alias("total_pending"),
        F.coalesce("total_expired", F.lit(0)).cast("long").alias("total_expired"),
    ).withColumn("overall_rate", F.coalesce(pct("total_redeemed", "total_claims"), F.lit(0.0)))
    # Both sides are single-row aggregates.
    return f.join(camp, how="inner", on=F.lit(True)).select(
        "total_claims", "total_redeemed", "total_pending", "total_expired", "overall_rate",
        F.coalesce("active_campaigns", F.lit(0)).cast("long").alias("active_campaigns"),
        "all_campaigns")


def campaign_stats(vouchers: DataFrame, keys: DataFrame) -> DataFrame:
    """Status counts for requested campaign ids (``keys.campaign_id``); unknown ids get zeros."""
    counts = vouchers.join(keys.select("campaign_id").distinct(), "campaign_id", "left_semi") \
        .groupBy("campaign_id").agg(
            F.count(F.lit(1)).alias("total"),
            _status_count("redeemed").alias("redeemed"),
            _status_count("expired").alias("expired"),
            _status_count("claimed").alias("claimed"),
        )
    out = keys.select("campaign_id").distinct().join(counts, "campaign_id", "left")
    return out.select("campaign_id", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                                       for c in ["total", "redeemed", "expired", "claimed"]])


def best_campaign(vouchers: DataFrame) -> DataFrame:
    """The campaign with the most 'redeemed' vouchers (ties: smallest id); no row if none."""
    return (vouchers.filter(F.col("claim_status") == "redeemed")
            .groupBy("campaign_id").agg(F.count(F.lit(1)).alias("redemption_count"))
            .orderBy(F.desc("redemption_count"), F.asc("campaign_id"))
            .limit(1))


# ---------------------------------------------------------------- places and shops

def _redemptions_per_shop(redemptions: DataFrame) -> DataFrame:
    return redemptions.groupBy("shop_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.when(F.col("final_status") == "redeemed", 1).otherwise(0)).cast("long").alias("confirmed"))


def location_redemptions(redemptions: DataFrame, shops: DataFrame) -> DataFrame:
    """Redemption rows per shop (province, region, area); NULL province excluded."""
    per_shop = _redemptions_per_shop(redemptions)
    s = shops.filter(F.col("province").isNotNull()).select("shop_id", "province", "region", "area")
    return (s.join(per_shop, "shop_id")
            .groupBy("province", "region", "area")
            .agg(F.sum("rows").cast("long").alias("redemption_count")))


def campaign_regions(redemptions: DataFrame, shops: DataFrame, vouchers: DataFrame,
                     campaign_id: str | None = None) -> DataFrame:
    """Redemption rows per (voucher campaign, shop place), through claim and shop keys.

    Each side is reduced to counts per join key before joining, and the
    multiplicities are multiplied, which equals counting the joined rows.
    """
    v = vouchers if campaign_id is None else vouchers.filter(F.col("campaign_id") == campaign_id)
    r = redemptions.groupBy("claim_id", "shop_id").agg(F.count(F.lit(1)).alias("__r"))
    vk = v.groupBy("claim_id", "campaign_id").agg(F.count(F.lit(1)).alias("__v"))
    sk = (shops.filter(F.col("province").isNotNull())
          .groupBy("shop_id", "province", "region", "area").agg(F.count(F.lit(1)).alias("__s")))
    joined = r.join(vk, "claim_id").join(sk, "shop_id")
    return (joined.groupBy("campaign_id", "province", "region", "area")
            .agg(F.sum(F.col("__r") * F.col("__v") * F.col("__s")).cast("long").alias("redemption_count")))


def shop_scan_counts(shops: DataFrame, redemptions: DataFrame) -> DataFrame:
    """Every shop with its redemption rows of any status (0 for idle shops), newest first."""
    per_shop = _redemptions_per_shop(redemptions).select("shop_id", F.col("rows").alias("scan_count"))
    out = shops.select("id", "shop_id", "shop_name", "province", "region", "area", "created_at") \
        .join(per_shop, "shop_id", "left")
    return (out.select("id", "shop_id", "shop_name", "province", "region", "area", "created_at",
                       F.coalesce("scan_count", F.lit(0)).cast("long").alias("scan_count"))
            .orderBy(F.col("created_at").desc_nulls_first(), F.asc("id")))


def top_regions(shops: DataFrame, redemptions: DataFrame, k: int = 10) -> DataFrame:
    """The k (province, region) groups with most redemption rows, with shop counts.

    Idle shops count in shop_count. Ties: province, then region ascending
    with NULL region last.
    """
    per_shop = _redemptions_per_shop(redemptions).select("shop_id", "rows")
    s = shops.filter(F.col("province").isNotNull()).select("id", "shop_id", "province", "region")
    grouped = (s.join(per_shop, "shop_id", "left")
               .groupBy("province", "region")
               .agg(F.countDistinct("id").alias("shop_count"),
                    F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("redemption_count")))
    top = grouped.orderBy(F.desc("redemption_count"), F.asc("province"),
                          F.col("region").asc_nulls_last()).limit(k)
    # At most k rows remain, so numbering them in one task is free.
    w = Window.orderBy(F.desc("redemption_count"), F.asc("province"), F.col("region").asc_nulls_last())
    return top.select(F.row_number().over(w).alias("rank"), "province", "region",
                      "shop_count", "redemption_count")


def territory_coverage(areas: DataFrame, shops: DataFrame, redemptions: DataFrame) -> DataFrame:
    """Shops and redemption rows for every (province, region, area) of the tree."""
    per_shop = _redemptions_per_shop(redemptions).select("shop_id", "rows")
    keys = ["province", "region", "area"]
    s = (shops.select("shop_id", *keys).join(per_shop, "shop_id", "left")
         .groupBy(*keys).agg(F.count(F.lit(1)).alias("shops"),
                             F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("redemption_rows")))
    out = areas.join(s, keys, "left")
    return out.select(*keys, F.coalesce("shops", F.lit(0)).cast("long").alias("shops"),
                      F.coalesce("redemption_rows", F.lit(0)).cast("long").alias("redemption_rows"))


def rep_shop_performance(shops: DataFrame, staff: DataFrame, redemptions: DataFrame) -> DataFrame:
    """Per registering distributor: shops, QR-linked shops, redemption rows and confirmed ones."""
    per_shop = _redemptions_per_shop(redemptions)
    s = shops.filter(F.col("created_by_rep_id").isNotNull()).select(
        F.col("created_by_rep_id").alias("rep_id"), "shop_id", "qr_identifier")
    joined = s.join(per_shop, "shop_id", "left")
    agg = joined.groupBy("rep_id").agg(
        F.count(F.lit(1)).alias("shops"),
        F.count("qr_identifier").alias("qr_linked"),
        F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("redemption_rows"),
        F.coalesce(F.sum("confirmed"), F.lit(0)).cast("long").alias("confirmed"))
    names = staff.select(F.col("id").alias("rep_id"), "username")
    return agg.join(names, "rep_id", "left").select(
        "rep_id", "username", "shops", "qr_linked", "redemption_rows", "confirmed")


# ---------------------------------------------------------------- dashboard

def _confirmed_with_voucher(redemptions: DataFrame, vouchers: DataFrame) -> DataFrame:
    """Confirmed redemption rows that have a voucher, with the lowest-id voucher's code."""
    code = vouchers.groupBy("claim_id").agg(
        F.min_by("voucher_code", "id").alias("voucher_code"))
    return (redemptions.filter(F.col("final_status") == "redeemed")
            .select("redemption_id", "claim_id", "redeemed_at")
            .join(code, "claim_id"))


def latest_sale(redemptions: DataFrame, vouchers: DataFrame) -> DataFrame:
    """Most recent confirmed redemption (NULL time ranks first, ties: smallest id)."""
    return (_confirmed_with_voucher(redemptions, vouchers)
            .orderBy(F.col("redeemed_at").desc_nulls_first(), F.asc("redemption_id"))
            .limit(1)
            .select("redemption_id", "redeemed_at", "voucher_code"))


def dashboard_summary(vouchers: DataFrame, redemptions: DataFrame) -> DataFrame:
    """Sales tile: claims, confirmed sales and rate, the latest sale and the best campaign."""
    claims = vouchers.agg(F.count(F.lit(1)).alias("total_claims"))
    sales = redemptions.agg(
        F.sum(F.when(F.col("final_status") == "redeemed", 1).otherwise(0)).cast("long")
        .alias("confirmed_sales"))
    latest = latest_sale(redemptions, vouchers).select(
        F.col("redemption_id").alias("latest_redemption_id"),
        F.col("redeemed_at").alias("latest_redeemed_at"),
        F.col("voucher_code").alias("latest_voucher_code"))
    best = best_campaign(vouchers).select(
        F.col("campaign_id").alias("best_campaign_id"),
        F.col("redemption_count").alias("best_campaign_redeemed"))
    # Every input here has at most one row; joining on TRUE pairs them up.
    one = claims.join(sales, on=F.lit(True), how="inner")
    one = one.join(latest, on=F.lit(True), how="left").join(best, on=F.lit(True), how="left")
    return one.select(
        "total_claims",
        F.coalesce("confirmed_sales", F.lit(0)).cast("long").alias("confirmed_sales"),
        F.coalesce(pct(F.coalesce("confirmed_sales", F.lit(0)), "total_claims"), F.lit(0.0))
        .alias("redemption_rate"),
        "latest_redemption_id", "latest_redeemed_at", "latest_voucher_code",
        "best_campaign_id", "best_campaign_redeemed")


def table_counts(staff: DataFrame, shops: DataFrame, activity_logs: DataFrame,
                 redemptions: DataFrame) -> DataFrame:
    """Health check: distributors (legacy 'rep' included), shops, activity rows, redemptions."""
    reps = staff.filter(F.col("role").isin("rep", "sales_distributor"))
    parts = [("reps", reps), ("shops", shops), ("activity_logs", activity_logs),
             ("redemptions", redemptions)]
    out = None
    for name, df in parts:
        row = df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("name"), "row_count")
        out = row if out is None else out.unionByName(row)
    return out


# ---------------------------------------------------------------- customers and codes

def customer_claim_history(vouchers: DataFrame) -> DataFrame:
    """Per normalised mobile: claims, redeemed, distinct campaigns, first and last claim."""
    v = vouchers.withColumn("mobile", local_mobile("customer_mobile"))
    return v.groupBy("mobile").agg(
        F.count(F.lit(1)).alias("claims"),
        _status_count("redeemed").alias("redeemed"),
        F.countDistinct("campaign_id").alias("campaigns"),
        F.min("created_at").alias("first_claim_at"),
        F.max("created_at").alias("last_claim_at"))


def claim_duplicates_audit(vouchers: DataFrame) -> DataFrame:
    """(mobile, ad) pairs claimed more than once, with the voucher later claims point to."""
    v = vouchers.withColumn("mobile", local_mobile("customer_mobile"))
    return (v.groupBy("mobile", "ad_id").agg(
        F.count(F.lit(1)).alias("claims"),
        F.countDistinct("campaign_id").alias("campaigns"),
        F.min_by("claim_id", "id").alias("kept_claim_id"))
        .filter(F.col("claims") >= 2))


def voucher_code_collisions(vouchers: DataFrame) -> DataFrame:
    """Voucher codes held by several vouchers, with the claim a scan would resolve to."""
    return (vouchers.groupBy("voucher_code").agg(
        F.count(F.lit(1)).alias("vouchers"),
        _status_count("claimed").alias("open_vouchers"),
        F.countDistinct("campaign_id").alias("campaigns"),
        F.min_by("claim_id", "id").alias("scan_claim_id"))
        .filter(F.col("vouchers") >= 2))


def approx_claimants_per_campaign(vouchers: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct normalised mobiles per campaign with mergeable HLL sketches.

    Sketches are built per task and merged, so a campaign holding a large
    share of vouchers costs no more than any other. Small counts are exact
    (the sketch keeps a coupon list until it grows); large ones are within
    about 0.8 % (one standard error at lgK = 14). Capped at the voucher count.
    """
    v = vouchers.withColumn("mobile", local_mobile("customer_mobile"))
    agg = v.groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("vouchers"),
        F.hll_sketch_estimate(F.hll_sketch_agg("mobile", lg_config_k)).alias("__est"))
    return agg.select("campaign_id", "vouchers",
                      F.least(F.col("__est"), F.col("vouchers")).cast("double").alias("claimants"))


def redemption_latency_quantiles(redemptions: DataFrame, vouchers: DataFrame,
                                 accuracy: int = 10000) -> DataFrame:
    """Median and 90th percentile of claim-to-redemption hours per campaign.

    Uses Spark's mergeable quantile summaries; the rank error is at most
    n / ``accuracy``. ``n`` counts all pairs; those without a claim time have no latency.
    """
    r = (redemptions.filter((F.col("final_status") == "redeemed") & F.col("redeemed_at").isNotNull())
         .select("claim_id", "redeemed_at"))
    v = vouchers.select("claim_id", "campaign_id", "created_at")
    pairs = r.join(v, "claim_id").withColumn(
        "latency", (epoch_micros("redeemed_at") - epoch_micros("created_at")) / F.lit(3_600_000_000))
    agg = pairs.groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("latency", [0.5, 0.9], accuracy).alias("__q"))
    return agg.select("campaign_id", "n", F.col("__q")[0].alias("p50_hours"),
                      F.col("__q")[1].alias("p90_hours"))


def campaign_budget_burn(campaigns: DataFrame, vouchers: DataFrame,
                         redemptions: DataFrame) -> DataFrame:
    """Cumulative confirmed spend per campaign and day against a positive budget."""
    confirmed = (redemptions.filter((F.col("final_status") == "redeemed")
                                    & F.col("redeemed_at").isNotNull())
                 .select("claim_id", F.to_date("redeemed_at").alias("day")))
    per_claim_day = confirmed.groupBy("claim_id", "day").agg(F.count(F.lit(1)).alias("__r"))
    per_claim = vouchers.groupBy("claim_id", "campaign_id").agg(F.count(F.lit(1)).alias("__v"))
    daily = (per_claim_day.join(per_claim, "claim_id")
             .groupBy("campaign_id", "day")
             .agg(F.sum(F.col("__r") * F.col("__v")).cast("long").alias("redemptions")))
    camp = (campaigns.filter(F.col("budget") > 0)
            .select("campaign_id", "budget", leading_number("voucher_value").alias("__value")))
    # One row per (campaign, day): the running sum is per campaign and small.
    running = Window.partitionBy("campaign_id").orderBy("day").rowsBetween(
        Window.unboundedPreceding, 0)
    out = daily.join(camp, "campaign_id").withColumn(
        "cumulative", F.sum("redemptions").over(running).cast("long"))
    spent = F.round(F.col("cumulative").cast("decimal(20,0)") * F.col("__value"), 2)
    out = out.withColumn("__spent", spent)
    return out.select(
        "campaign_id", "day", "redemptions", "cumulative",
        F.col("__spent").cast("double").alias("spent"),
        pct((F.col("__spent") * 100).cast("long"), (F.col("budget") * 100).cast("long")).alias("budget_pct"))


def sms_failure_daily(sms_logs: DataFrame) -> DataFrame:
    """Messages and failures per (day, message type) with the failure rate."""
    agg = sms_logs.groupBy(F.to_date("created_at").alias("day"), "sms_type").agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum(F.when(F.col("status") == "failed", 1).otherwise(0)).cast("long").alias("failed"))
    return agg.withColumn("failure_rate", pct("failed", "messages"))
