"""Redemption lifecycle: match shop scans to shops and vouchers, record redemptions.

Requests apply as if one at a time in (ts, request_id) order. A rejected
request changes nothing, so the only interaction between requests is that the
first acceptable scan of a voucher redeems it and later scans of it find it
redeemed: a per-voucher minimum, computed as an aggregate.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promolake.functions.codes import keyed_digits
from promolake.operators.claims import unique_timed_ids
from promolake.operators.columns import DEFAULT_CODE_SEED
from promolake.operators.ranking import max_value, with_position
from promolake.operators.requests import blank, distinct_requests

OTP_LIFETIME = timedelta(minutes=5)


def voucher_for_code(vouchers: DataFrame, codes: DataFrame | None = None) -> DataFrame:
    """The voucher a scan of each code resolves to: the lowest id holding the code.

    With ``codes`` (column voucher_code) only scanned codes are aggregated.
    """
    best = F.min(F.struct("id", "claim_id", "claim_status", "expiry_status", "customer_mobile",
                          "campaign_id"))
    if codes is not None:
        vouchers = vouchers.join(codes, "voucher_code", "left_semi")
    return (vouchers.groupBy("voucher_code").agg(best.alias("__v"))
            .select(F.col("voucher_code").alias("__code"),
                    F.col("__v.id").alias("__vid"), F.col("__v.claim_id").alias("__claim_id"),
                    F.col("__v.claim_status").alias("__claim_status"),
                    F.col("__v.expiry_status").alias("__expiry_status"),
                    F.col("__v.customer_mobile").alias("__customer_mobile")))


@dataclass
class RedemptionResult:
    outcomes: DataFrame   # request_id, outcome, claim_id, shop_id
    accepted: DataFrame   # redeemed requests with voucher and shop details
    vouchers_before: DataFrame
    redemptions_before: DataFrame
    seed: str

    def accepted_with_ids(self) -> DataFrame:
        """Accepted scans with their new unique redemption id (no surrogate ids)."""
        return unique_timed_ids(self.accepted, F.lit("RED"), "ts", self.redemptions_before,
                                "redemption_id", "RED", "redemption_id")

    def new_redemptions(self, first_id: int | None = None) -> DataFrame:
        """Redemption rows for accepted scans: verified, redeemed at ts, OTP expiry ts + 5 min."""
        base_id = max_value(self.redemptions_before, "id") if first_id is None else first_id - 1
        rows = with_position(self.accepted_with_ids(), [F.col("ts").asc(), F.col("request_id").asc()], name="__pos")
        return rows.select(
            (F.lit(base_id) + F.col("__pos")).alias("id"),
            "redemption_id",
            F.col("__claim_id").alias("claim_id"),
            F.col("__shop_id").alias("shop_id"),
            keyed_digits(self.seed, F.col("request_id"), 6, "otp").alias("otp_code"),
            F.lit("verified").alias("otp_status"),
            F.lit("redeemed").alias("final_status"),
            (F.col("ts") + F.expr("INTERVAL 5 MINUTES")).alias("otp_expires_at"),
            F.lit(0).alias("otp_attempts"),
            F.col("ts").alias("redeemed_at"),
            F.col("ts").alias("created_at"),
            F.col("request_id").alias("source_request_id"),
            F.col("__customer_mobile").alias("customer_mobile"),
            F.col("__owner_mobile").alias("owner_mobile"),
            F.col("__code").alias("voucher_code"),
            F.col("__shop_name").alias("shop_name"))

    def redemptions(self, first_id: int | None = None) -> DataFrame:
        new = self.new_redemptions(first_id).select(*self.redemptions_before.columns)
        return self.redemptions_before.unionByName(new)

    def vouchers(self) -> DataFrame:
        """Vouchers with every accepted voucher flipped to 'redeemed'."""
        flipped = self.accepted.select(F.col("__vid").alias("__flip_id")).distinct()
        v = self.vouchers_before.join(flipped, self.vouchers_before["id"] == F.col("__flip_id"), "left")
        cols = [F.when(F.col("__flip_id").isNotNull(), F.lit("redeemed")).otherwise(F.col(c)).alias(c)
                if c == "claim_status" else F.col(c) for c in self.vouchers_before.columns]
        return v.select(*cols)


def redeem_vouchers(requests: DataFrame, shops: DataFrame, vouchers: DataFrame,
                    redemptions: DataFrame, seed: str = DEFAULT_CODE_SEED,
                    order: tuple = ("ts", "request_id")) -> RedemptionResult:
    """Apply shop scans: missing_fields → shop_not_found → voucher_not_found →
    already_redeemed → expired → disabled → redeemed.

    Matching is exact (no trimming or case folding). The first acceptable scan
    of a voucher (by ``order``) redeems it; later ones are already_redeemed.
    """
    reqs = distinct_requests(requests)
    shop_keys = shops.select(F.col("qr_slug").alias("__slug"), F.col("shop_id").alias("__shop_id"),
                             F.col("owner_mobile").alias("__owner_mobile"),
                             F.col("shop_name").alias("__shop_name"))
    # qr_slug is unique, but keep one shop per slug so a dirty table cannot
    # multiply requests.
    shop_keys = shop_keys.groupBy("__slug").agg(
        F.min(F.struct("__shop_id", "__owner_mobile", "__shop_name")).alias("__s")).select(
        "__slug", "__s.__shop_id", "__s.__owner_mobile", "__s.__shop_name")
    j = (reqs.join(shop_keys, reqs["shop_slug"] == F.col("__slug"), "left")
         .join(voucher_for_code(vouchers, reqs.select("voucher_code").distinct()),
               reqs["voucher_code"] == F.col("__code"), "left"))
    missing = blank(F.col("voucher_code")) | blank(F.col("shop_slug"))
    no_shop = F.col("__slug").isNull()
    no_voucher = F.col("__vid").isNull()
    status = F.col("__claim_status")
    stage = (F.when(missing, F.lit("missing_fields"))
             .when(no_shop, F.lit("shop_not_found"))
             .when(no_voucher, F.lit("voucher_not_found"))
             .when(status == "redeemed", F.lit("already_redeemed"))
             .when((status == "expired") | (F.col("__expiry_status") == "expired"), F.lit("expired"))
             .when(status == "disabled", F.lit("disabled")))
    j = j.withColumn("__stage", stage)
    seq = F.struct(*[F.col(c) for c in order])
    open_scans = j.filter(F.col("__stage").isNull())
    first = open_scans.groupBy(F.col("__vid").alias("__fv")).agg(F.min(seq).alias("__first"))
    j = j.join(first, F.col("__vid") == F.col("__fv"), "left")
    outcome = F.coalesce(F.col("__stage"),
                         F.when(seq == F.col("__first"), F.lit("redeemed")).otherwise(F.lit("already_redeemed")))
    j = j.withColumn("outcome", outcome)
    found_shop = ~F.col("outcome").isin("missing_fields", "shop_not_found")
    outcomes = j.select(
        "request_id", "outcome",
        F.when(found_shop, F.col("__claim_id")).alias("claim_id"),
        F.when(found_shop, F.col("__shop_id")).alias("shop_id"))
    accepted = j.filter(F.col("outcome") == "redeemed").select(
        "request_id", "ts", "__vid", "__claim_id", "__shop_id", "__customer_mobile",
        "__owner_mobile", "__code", "__shop_name")
    return RedemptionResult(outcomes=outcomes, accepted=accepted, vouchers_before=vouchers,
                            redemptions_before=redemptions, seed=seed)


def redemption_outcomes_daily(outcomes: DataFrame, requests: DataFrame) -> DataFrame:
    """Shop scans per (day of ts, outcome): failed lookups, spent or expired vouchers, sales."""
    days = distinct_requests(requests).select("request_id", F.to_date("ts").alias("day"))
    return (outcomes.join(days, "request_id")
            .groupBy("day", "outcome").agg(F.countDistinct("request_id").alias("requests")))
