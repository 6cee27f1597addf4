"""Claim lifecycle: campaign resolution, the bulk claim job and its outcomes.

Requests are applied as if one at a time in (ts, request_id) order, but the
plan is set-based: campaign liveness does not depend on other requests, and
the only interaction between requests is "first eligible claim of a
(mobile, ad) pair wins", which is a per-pair minimum (an aggregate with
map-side combine, safe for a pair holding many requests).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from promolake.functions.codes import keyed_digits, platform_prefix, timed_id
from promolake.functions.mobiles import local_mobile
from promolake.functions.numbers import epoch_millis
from promolake.operators.columns import DEFAULT_CODE_SEED
from promolake.operators.ranking import max_value, with_position, with_rank_in_small_groups
from promolake.operators.requests import blank, distinct_requests

DEFAULT_ORDER = ("ts", "request_id")


def live_fallback_intervals(campaigns: DataFrame) -> DataFrame:
    """Disjoint [lo, hi) intervals in which each campaign is the newest live one.

    Active campaigns sorted newest first (created_at, then id, descending):
    campaign i is the fallback from the latest end date of all newer
    campaigns up to its own end date. Empty intervals are dropped, so the
    result has at most one row per campaign. Campaigns are one shared,
    bounded set, so this window runs over a small table.
    """
    active = campaigns.filter(F.col("status") == "active").select(
        "id", "campaign_id", "created_at", "end_date")
    newer = Window.orderBy(F.col("created_at").desc_nulls_last(), F.col("id").desc()) \
        .rowsBetween(Window.unboundedPreceding, -1)
    with_lo = active.withColumn("lo", F.max("end_date").over(newer))
    return (with_lo.filter(F.col("lo").isNull() | (F.col("end_date") > F.col("lo")))
            .select(F.col("campaign_id").alias("fallback_campaign_id"), "lo",
                    F.col("end_date").alias("hi")))


# Days before this one are folded into it when intervals are bucketed by day.
_DAY_FLOOR = "DATE'2000-01-01'"


def fallback_interval_days(intervals: DataFrame) -> DataFrame:
    """Each fallback interval repeated for every calendar day it touches.

    Intervals are disjoint, so the row count is bounded by the covered span
    in days plus the number of campaigns: a small table derived from the
    bounded campaign set, safe to broadcast. Days before the floor collapse
    onto the floor day.
    """
    floor = F.expr(_DAY_FLOOR)
    first = F.greatest(F.coalesce(F.to_date("lo"), floor), floor)
    last = F.greatest(F.to_date("hi"), floor)
    return intervals.select("fallback_campaign_id", "lo", "hi",
                            F.explode(F.sequence(first, last)).alias("__day"))


def resolve_campaigns(requests: DataFrame, campaigns: DataFrame, ts: str = "ts",
                      requested: str = "campaign_id") -> DataFrame:
    """Add ``resolved_campaign_id`` and ``fell_back`` to each request.

    The requested campaign wins if it is live at ``ts`` (status 'active' and
    end_date > ts); otherwise the newest live campaign; otherwise NULL. The
    fallback is a broadcast hash join on the request day whose range
    condition is part of the join, so each request keeps exactly one row and
    no requests × campaigns product is formed.
    """
    cols = requests.columns
    live = (campaigns.filter(F.col("status") == "active")
            .groupBy(F.col("campaign_id").alias("__req_id"))
            .agg(F.max("end_date").alias("__req_end")))
    r = requests.join(live, requests[requested] == F.col("__req_id"), "left")
    days = fallback_interval_days(live_fallback_intervals(campaigns))
    r = r.withColumn("__rday", F.greatest(F.to_date(F.col(ts)), F.expr(_DAY_FLOOR)))
    cond = ((F.col("__rday") == F.col("__day"))
            & (F.col("lo").isNull() | (F.col(ts) >= F.col("lo")))
            & (F.col(ts) < F.col("hi")))
    j = r.join(F.broadcast(days), cond, "left")
    requested_live = F.col("__req_end").isNotNull() & (F.col("__req_end") > F.col(ts))
    resolved = F.when(requested_live, F.col(requested)).otherwise(F.col("fallback_campaign_id"))
    out = j.withColumn("resolved_campaign_id", resolved)
    return out.select(*cols, "resolved_campaign_id",
                      (~F.coalesce(F.col("resolved_campaign_id") == F.col(requested), F.lit(False)))
                      .alias("fell_back"))


def stored_claim_keys(vouchers: DataFrame, pairs: DataFrame | None = None) -> DataFrame:
    """Per (normalised mobile, ad_id): the claim id of the lowest-id stored voucher.

    With ``pairs`` (columns mobile, ad_id) only those pairs are kept before
    aggregating; the semi-join and the aggregate share one partitioning.
    """
    v = vouchers.select(local_mobile("customer_mobile").alias("mobile"), "ad_id", "id", "claim_id")
    if pairs is not None:
        v = v.join(pairs, ["mobile", "ad_id"], "left_semi")
    return v.groupBy("mobile", "ad_id").agg(F.min_by("claim_id", "id").alias("__stored_claim"))


def stored_id_suffixes(ids: DataFrame, col: str, head_pattern: str,
                       bases: DataFrame | None = None) -> DataFrame:
    """Highest '-n' suffix per id base among stored ids (a bare base counts as n = 1).

    With ``bases`` (column ``__base``) only those bases are kept, before the
    aggregation, so a batch never aggregates the whole id column.
    """
    pattern = f"^({head_pattern}[0-9]+)(-([0-9]+))?$"
    parsed = ids.select(F.regexp_extract(col, pattern, 1).alias("__base"),
                        F.regexp_extract(col, pattern, 3).alias("__suffix"))
    parsed = parsed.filter(F.col("__base") != "")
    if bases is not None:
        parsed = parsed.join(bases, "__base", "left_semi")
    return parsed.groupBy("__base").agg(F.max(F.when(F.col("__suffix") == "", F.lit(1))
                                              .otherwise(F.col("__suffix").try_cast("long"))).alias("__taken"))


def unique_timed_ids(rows: DataFrame, head: Column, ts: str, stored: DataFrame, stored_col: str,
                     head_pattern: str, name: str) -> DataFrame:
    """``head + epoch ms`` ids made unique: '-n' for later holders of the same base.

    Numbering continues after any suffix already stored for that base.
    """
    based = rows.withColumn("__base", F.concat(head, epoch_millis(ts).cast("string")))
    # A base holds one millisecond of one prefix, so its group stays small.
    ranked = with_rank_in_small_groups(based, ["__base"], [F.col("request_id").asc()], name="__n")
    taken = stored_id_suffixes(stored, stored_col, head_pattern, based.select("__base").distinct())
    j = ranked.join(taken, "__base", "left")
    n = F.col("__n") + F.coalesce(F.col("__taken"), F.lit(0))
    out = j.withColumn(name, F.when(n >= 2, F.concat(F.col("__base"), F.lit("-"), n.cast("string")))
                       .otherwise(F.col("__base")))
    return out.drop("__base", "__n", "__taken")


@dataclass
class ClaimResult:
    """Outcomes of a claim batch; new voucher rows are built on demand."""

    outcomes: DataFrame  # request_id, outcome, campaign_id, claim_id
    minted: DataFrame    # winning requests with their new claim id and code
    stored: DataFrame    # the vouchers table before the batch

    def new_vouchers(self, first_id: int | None = None) -> DataFrame:
        """New rows in the vouchers layout, ids continuing after the stored maximum.

        Ids follow (ts, request_id) order; the extra column
        ``source_request_id`` links each row to its request.
        """
        base_id = max_value(self.stored, "id") if first_id is None else first_id - 1
        rows = with_position(self.minted, [F.col("ts").asc(), F.col("request_id").asc()], name="__pos")
        return rows.select(
            (F.lit(base_id) + F.col("__pos")).alias("id"),
            F.col("claim_id_new").alias("claim_id"),
            F.col("resolved_campaign_id").alias("campaign_id"),
            "ad_id",
            F.when(~blank(F.col("platform")), F.col("platform")).alias("platform"),
            F.col("__mobile").alias("customer_mobile"),
            "voucher_code",
            F.lit("claimed").alias("claim_status"),
            F.lit("active").alias("expiry_status"),
            F.lit(True).alias("sms_sent"),
            F.col("ts").alias("created_at"),
            F.col("request_id").alias("source_request_id"))

    def vouchers(self, first_id: int | None = None) -> DataFrame:
        return self.stored.unionByName(self.new_vouchers(first_id).drop("source_request_id"))


def claim_vouchers(requests: DataFrame, campaigns: DataFrame, vouchers: DataFrame,
                   seed: str = DEFAULT_CODE_SEED, order: tuple = DEFAULT_ORDER) -> ClaimResult:
    """Validate claims, credit a live campaign, refuse repeats, mint new vouchers.

    Outcome (first that applies): missing_fields → no_active_campaign →
    already_claimed (a stored voucher or an earlier claimed request has the
    same normalised mobile and ad_id) → claimed. ``order`` names the columns
    that define "earlier" (``ts`` for the batch job, ``received_at`` for the
    stream); liveness is always judged at ``ts``.

    The de-duplicated, resolved requests are persisted once and every output
    is a projection of them, so the feed is scanned and resolved once.
    """
    reqs = distinct_requests(requests).withColumn("__mobile", local_mobile("customer_mobile"))
    missing = (F.col("__mobile") == "") | blank(F.col("campaign_id")) | blank(F.col("ad_id"))
    reqs = reqs.withColumn("__missing", missing)
    base = resolve_campaigns(reqs, campaigns)
    base = base.withColumn("resolved_campaign_id",
                           F.when(~F.col("__missing"), F.col("resolved_campaign_id")))
    base = base.withColumn("__eligible", F.col("resolved_campaign_id").isNotNull())
    base = base.persist(StorageLevel.MEMORY_AND_DISK)

    seq = F.struct(*[F.col(c) for c in order])
    eligible = base.filter("__eligible")
    first = (eligible.groupBy(F.col("__mobile").alias("__fm"), F.col("ad_id").alias("__fa"))
             .agg(F.min(seq).alias("__first"), F.min_by(F.col("request_id"), seq).alias("__first_rid")))
    pairs = first.select(F.col("__fm").alias("mobile"), F.col("__fa").alias("ad_id"))
    stored = stored_claim_keys(vouchers, pairs).select(
        F.col("mobile").alias("__sm"), F.col("ad_id").alias("__sa"), "__stored_claim")
    # One row per pair: its first request, and the stored claim if any.
    per_pair = (first.join(stored, (F.col("__fm") == F.col("__sm")) & (F.col("__fa") == F.col("__sa")), "left")
                .drop("__sm", "__sa"))

    winners = (eligible.join(per_pair.filter(F.col("__stored_claim").isNull())
                             .select(F.col("__first_rid").alias("request_id")), "request_id", "left_semi")
               .withColumn("__prefix", platform_prefix("platform")))
    minted = unique_timed_ids(winners, F.concat(F.col("__prefix"), F.lit("CLM")), "ts",
                              vouchers, "claim_id", "(?:[A-Z]+-)?CLM", "claim_id_new")
    minted = minted.withColumn(
        "voucher_code", F.concat(F.col("__prefix"), keyed_digits(seed, F.col("request_id"), 6, "voucher")))
    new_claims = minted.select(F.col("request_id").alias("__wrid"), "claim_id_new")
    pair_claims = (per_pair.join(new_claims, F.col("__first_rid") == F.col("__wrid"), "left")
                   .select("__fm", "__fa", "__first",
                           F.coalesce("__stored_claim", "claim_id_new").alias("__pair_claim"),
                           F.col("__stored_claim").isNull().alias("__pair_new")))

    j = base.join(pair_claims, (F.col("__mobile") == F.col("__fm")) & (F.col("ad_id") == F.col("__fa"))
                  & F.col("__eligible"), "left")
    is_new = F.col("__pair_new") & (seq == F.col("__first"))
    outcome = (F.when(F.col("__missing"), F.lit("missing_fields"))
               .when(~F.col("__eligible"), F.lit("no_active_campaign"))
               .when(is_new, F.lit("claimed"))
               .otherwise(F.lit("already_claimed")))
    outcomes = j.select("request_id", outcome.alias("outcome"),
                        F.col("resolved_campaign_id").alias("campaign_id"),
                        F.when(F.col("__eligible"), F.col("__pair_claim")).alias("claim_id"))
    minted = minted.select("request_id", "ts", "claim_id_new", "resolved_campaign_id", "ad_id",
                           "platform", "__mobile", "voucher_code")
    return ClaimResult(outcomes=outcomes, minted=minted, stored=vouchers)


def claim_outcomes_daily(outcomes: DataFrame, requests: DataFrame) -> DataFrame:
    """Requests per (day of ts, outcome)."""
    days = distinct_requests(requests).select("request_id", F.to_date("ts").alias("day"))
    return (outcomes.join(days, "request_id")
            .groupBy("day", "outcome").agg(F.countDistinct("request_id").alias("requests")))
