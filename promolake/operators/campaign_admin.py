"""Campaign administration as bulk jobs over back-office requests.

Every job takes the distinct requests of its route and the current tables,
and returns an outcome per request plus the new table versions. Sequential
"first one wins" rules (a duplicate id, a repeated delete) become per-key
minimums over (ts, request_id), so no window sorts a whole hot key.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promolake.functions.times import DEFAULT_AS_OF, ntz
from promolake.operators.ranking import max_value, with_position
from promolake.operators.requests import (blank, body_field, body_has_key, body_is_object,
                                          route_requests)

def seq() -> Column:
    """Request order: (ts, request_id)."""
    return F.struct(F.col("ts"), F.col("request_id"))

# Body fields of a campaign and their column types.
CAMPAIGN_TEXT_FIELDS = ["description", "objective", "target_audience", "voucher_value", "banner_url"]
REQUIRED_FIELDS = ["campaign_id", "campaign_name", "start_date", "end_date"]


def _typed(key: str) -> Column:
    v = body_field(key)
    if key in ("start_date", "end_date"):
        return v.try_cast("timestamp_ntz")
    if key == "voucher_limit":
        return v.try_cast("int")
    if key == "budget":
        return v.try_cast("decimal(10,2)")
    return v


def actor_roles(requests: DataFrame, staff: DataFrame) -> DataFrame:
    """Add ``actor_role`` (NULL for unknown actors)."""
    roles = staff.select(F.col("id").alias("__actor"), F.col("role").alias("actor_role"))
    return requests.join(roles, requests["actor_id"] == F.col("__actor"), "left").drop("__actor")


def first_per_key(df: DataFrame, key: str, eligible: Column, name: str = "__first") -> DataFrame:
    """Add the smallest (ts, request_id) among eligible rows of the same key."""
    firsts = (df.filter(eligible).groupBy(F.col(key).alias("__fk"))
              .agg(F.min(seq()).alias(name)))
    return df.join(firsts, F.col(key).eqNullSafe(F.col("__fk")), "left").drop("__fk")


# ---------------------------------------------------------------- create

@dataclass
class CreateCampaignsResult:
    outcomes: DataFrame
    created: DataFrame
    campaigns_before: DataFrame

    def campaigns(self) -> DataFrame:
        base = max_value(self.campaigns_before, "id")
        rows = with_position(self.created, [F.col("ts").asc(), F.col("request_id").asc()], name="__pos")
        new = rows.select((F.lit(base) + F.col("__pos")).alias("id"),
                          *[c for c in self.campaigns_before.columns if c != "id"])
        return self.campaigns_before.unionByName(new)


def create_campaigns(api_requests: DataFrame, campaigns: DataFrame) -> CreateCampaignsResult:
    """missing_fields → duplicate_id (stored or earlier created) → created (always 'active')."""
    reqs = route_requests(api_requests, "campaigns.create").withColumn(
        "campaign_id", body_field("campaign_id"))
    missing = None
    for f in REQUIRED_FIELDS:
        m = blank(body_field(f))
        missing = m if missing is None else missing | m
    reqs = reqs.withColumn("__missing", missing)
    stored = campaigns.select(F.col("campaign_id").alias("__stored")).distinct()
    reqs = reqs.join(stored, F.col("campaign_id") == F.col("__stored"), "left")
    open_ = ~F.col("__missing") & F.col("__stored").isNull()
    reqs = first_per_key(reqs, "campaign_id", open_)
    outcome = (F.when(F.col("__missing"), F.lit("missing_fields"))
               .when(F.col("__stored").isNotNull() | (seq() != F.col("__first")), F.lit("duplicate_id"))
               .otherwise(F.lit("created")))
    reqs = reqs.withColumn("outcome", outcome)
    outcomes = reqs.select("request_id", "outcome", "campaign_id")

    def optional(key: str) -> Column:
        v = _typed(key)
        if key in ("voucher_limit", "budget"):
            return F.when(v != 0, v)
        # A number 0 counts as missing, a text "0" does not.
        zero = F.coalesce(F.from_json("body", f"{key} double")[key] == 0, F.lit(False))
        return F.when((v != "") & ~zero, v)

    created = reqs.filter(F.col("outcome") == "created").select(
        "request_id", "ts", "campaign_id",
        body_field("campaign_name").alias("campaign_name"),
        optional("description").alias("description"),
        _typed("start_date").alias("start_date"),
        _typed("end_date").alias("end_date"),
        optional("objective").alias("objective"),
        optional("target_audience").alias("target_audience"),
        optional("voucher_value").alias("voucher_value"),
        optional("voucher_limit").alias("voucher_limit"),
        optional("budget").alias("budget"),
        optional("banner_url").alias("banner_url"),
        F.lit("active").alias("status"),
        F.col("ts").alias("created_at"),
        F.col("ts").alias("updated_at"))
    return CreateCampaignsResult(outcomes=outcomes, created=created, campaigns_before=campaigns)


# ---------------------------------------------------------------- patch

# Required fields change only when given a non-blank value; the optional
# fields change whenever their key is present, null included.
PATCH_REQUIRED = ["campaign_name", "start_date", "end_date", "status"]
PATCH_OPTIONAL = ["description", "objective", "target_audience", "voucher_value",
                  "voucher_limit", "budget", "banner_url"]


@dataclass
class PatchResult:
    outcomes: DataFrame
    campaigns: DataFrame


def patch_campaigns(api_requests: DataFrame, campaigns: DataFrame) -> PatchResult:
    """Apply partial updates; later patches win field by field; updated_at = last patch ts."""
    reqs = route_requests(api_requests, "campaigns.update")
    known = campaigns.select(F.col("campaign_id").alias("__known")).distinct()
    reqs = reqs.join(known, F.col("target") == F.col("__known"), "left")
    outcomes = reqs.select("request_id", F.when(F.col("__known").isNotNull(), F.lit("updated"))
                           .otherwise(F.lit("not_found")).alias("outcome"))
    matched = reqs.filter(F.col("__known").isNotNull())
    aggs = [F.max(seq()).alias("__last")]
    for f in PATCH_REQUIRED:
        sets = ~blank(body_field(f))
        aggs.append(F.max(F.when(sets, F.struct(F.col("ts"), F.col("request_id"),
                                                _typed(f).alias("v")))).alias(f"__p_{f}"))
    for f in PATCH_OPTIONAL:
        sets = body_has_key(f)
        aggs.append(F.max(F.when(sets, F.struct(F.col("ts"), F.col("request_id"),
                                                _typed(f).alias("v")))).alias(f"__p_{f}"))
    per_campaign = matched.groupBy(F.col("target").alias("__target")).agg(*aggs)
    j = campaigns.join(per_campaign, campaigns["campaign_id"] == F.col("__target"), "left")
    cols = []
    for c in campaigns.columns:
        if c in PATCH_REQUIRED or c in PATCH_OPTIONAL:
            p = F.col(f"__p_{c}")
            cols.append(F.when(p.isNotNull(), p["v"]).otherwise(F.col(c)).cast(
                campaigns.schema[c].dataType).alias(c))
        elif c == "updated_at":
            cols.append(F.coalesce(F.col("__last.ts"), F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return PatchResult(outcomes=outcomes, campaigns=j.select(*cols))


# ---------------------------------------------------------------- expiry

@dataclass
class ExpiryResult:
    campaigns: DataFrame
    vouchers: DataFrame
    outcomes: DataFrame | None = None


def _flag_campaigns(campaigns: DataFrame, targets: DataFrame) -> DataFrame:
    t = targets.select(F.col("campaign_id").alias("__t")).distinct()
    j = campaigns.join(t, campaigns["campaign_id"] == F.col("__t"), "left")
    return j.select(*[F.when(F.col("__t").isNotNull(), F.lit("expired")).otherwise(F.col(c)).alias(c)
                      if c == "status" else F.col(c) for c in campaigns.columns])


def _expire_vouchers(vouchers: DataFrame, targets: DataFrame, keep_redeemed: bool) -> DataFrame:
    # The target list is at most the campaign set, a bounded dimension.
    t = targets.select(F.col("campaign_id").alias("__t")).distinct()
    j = vouchers.join(F.broadcast(t), vouchers["campaign_id"] == F.col("__t"), "left")
    hit = F.col("__t").isNotNull()
    if keep_redeemed:
        hit = hit & F.col("claim_status").isNotNull() & (F.col("claim_status") != "redeemed")
    return j.select(*[F.when(hit, F.lit("expired")).otherwise(F.col(c)).alias(c)
                      if c in ("claim_status", "expiry_status") else F.col(c)
                      for c in vouchers.columns])


def expire_campaigns(api_requests: DataFrame, campaigns: DataFrame,
                     vouchers: DataFrame) -> ExpiryResult:
    """Manual expiry: the campaign and all its vouchers, redeemed ones included, expire."""
    reqs = route_requests(api_requests, "campaigns.expire")
    known = campaigns.select(F.col("campaign_id").alias("__known")).distinct()
    flagged = reqs.join(known, F.col("target") == F.col("__known"), "left")
    outcomes = flagged.select("request_id", F.when(F.col("__known").isNotNull(), F.lit("expired"))
                              .otherwise(F.lit("not_found")).alias("outcome"))
    targets = reqs.select(F.col("target").alias("campaign_id")).filter(F.col("campaign_id").isNotNull())
    return ExpiryResult(campaigns=_flag_campaigns(campaigns, targets),
                        vouchers=_expire_vouchers(vouchers, targets, keep_redeemed=False),
                        outcomes=outcomes)


def auto_expire(campaigns: DataFrame, vouchers: DataFrame, as_of=DEFAULT_AS_OF) -> ExpiryResult:
    """Timed sweep: active campaigns with end_date <= as_of expire with their open vouchers.

    Redeemed and NULL-status vouchers keep their status ('disabled' ones
    expire). Running it again changes nothing.
    """
    due = campaigns.filter((F.col("status") == "active") & (F.col("end_date") <= ntz(as_of))) \
        .select("campaign_id")
    return ExpiryResult(campaigns=_flag_campaigns(campaigns, due),
                        vouchers=_expire_vouchers(vouchers, due, keep_redeemed=True))


# ---------------------------------------------------------------- delete

@dataclass
class DeleteCampaignsResult:
    outcomes: DataFrame
    deleted: DataFrame  # campaign_id of deleted campaigns
    before_campaigns: DataFrame
    before_vouchers: DataFrame
    before_redemptions: DataFrame

    def campaigns(self) -> DataFrame:
        return self.before_campaigns.join(self.deleted, "campaign_id", "left_anti")

    def removed_vouchers(self) -> DataFrame:
        return self.before_vouchers.join(self.deleted, "campaign_id", "left_semi")

    def vouchers(self) -> DataFrame:
        return self.before_vouchers.join(self.deleted, "campaign_id", "left_anti")

    def redemptions(self) -> DataFrame:
        gone = self.removed_vouchers().select("claim_id").distinct()
        return self.before_redemptions.join(gone, "claim_id", "left_anti")


def delete_campaigns(api_requests: DataFrame, staff: DataFrame, campaigns: DataFrame,
                     vouchers: DataFrame, redemptions: DataFrame) -> DeleteCampaignsResult:
    """forbidden (actor not exactly 'admin') → not_found (none left) → deleted, with cascade."""
    reqs = actor_roles(route_requests(api_requests, "campaigns.delete"), staff)
    known = campaigns.select(F.col("campaign_id").alias("__known")).distinct()
    reqs = reqs.join(known, F.col("target") == F.col("__known"), "left")
    allowed = F.coalesce(F.col("actor_role") == "admin", F.lit(False))
    reqs = first_per_key(reqs, "target", allowed & F.col("__known").isNotNull())
    outcome = (F.when(~allowed, F.lit("forbidden"))
               .when(F.col("__known").isNull() | (seq() != F.col("__first")), F.lit("not_found"))
               .otherwise(F.lit("deleted")))
    reqs = reqs.withColumn("outcome", outcome)
    deleted = reqs.filter(F.col("outcome") == "deleted").select(F.col("target").alias("campaign_id"))
    return DeleteCampaignsResult(outcomes=reqs.select("request_id", "outcome"), deleted=deleted,
                                 before_campaigns=campaigns, before_vouchers=vouchers,
                                 before_redemptions=redemptions)
