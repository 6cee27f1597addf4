"""Shop administration as bulk jobs: registration, QR linking and deletion."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promolake.operators.campaign_admin import actor_roles, seq, first_per_key
from promolake.operators.identifiers import assign_shop_ids, assign_unique_slugs
from promolake.operators.ranking import max_value, with_position
from promolake.operators.requests import blank, body_field, route_requests

SHOP_BODY_FIELDS = ["shop_name", "owner_mobile", "nic_number", "province", "region", "area",
                    "br_number", "address"]


def shop_registrations(api_requests: DataFrame) -> DataFrame:
    """Distinct 'shops.create' requests with body fields and a missing-fields flag."""
    reqs = route_requests(api_requests, "shops.create")
    reqs = reqs.select("request_id", "ts", "received_at", "actor_id",
                       *[body_field(f).alias(f) for f in SHOP_BODY_FIELDS])
    missing = blank(F.col("shop_name")) | blank(F.col("owner_mobile")) | blank(F.col("nic_number"))
    return reqs.withColumn("__missing", missing)


@dataclass
class RegisterShopsResult:
    outcomes: DataFrame    # request_id, outcome, shop_id, qr_slug, rep_id
    registered: DataFrame  # registered requests with their new keys and body fields
    shops_before: DataFrame

    def new_shops(self, first_id: int | None = None) -> DataFrame:
        """New shop rows (ids continue after the stored maximum) with ``source_request_id``."""
        base = max_value(self.shops_before, "id") if first_id is None else first_id - 1
        rows = with_position(self.registered, [F.col("ts").asc(), F.col("request_id").asc()],
                             name="__pos")
        return rows.select(
            (F.lit(base) + F.col("__pos")).alias("id"), "shop_id", "shop_name", "owner_mobile",
            "nic_number", "qr_slug", "rep_id", F.col("rep_id").alias("created_by_rep_id"),
            F.lit(None).cast("string").alias("qr_identifier"), "province", "region", "area",
            "br_number", "address", F.col("ts").alias("created_at"),
            F.col("request_id").alias("source_request_id"), "actor_id")

    def shops(self, first_id: int | None = None) -> DataFrame:
        new = self.new_shops(first_id).select(*self.shops_before.columns)
        return self.shops_before.unionByName(new)


def register_shops(api_requests: DataFrame, shops: DataFrame, staff: DataFrame) -> RegisterShopsResult:
    """missing_fields (name, mobile or NIC) → registered with a new shop id and QR slug.

    Both rep columns are the actor when the actor is a sales distributor.
    """
    reqs = actor_roles(shop_registrations(api_requests), staff)
    ok = reqs.filter(~F.col("__missing"))
    ids = assign_shop_ids(ok.select("request_id", "ts", "province", "region"), shops)
    slugs = assign_unique_slugs(ok.select("request_id", "ts", "shop_name"), shops)
    registered = (ok.join(ids, "request_id").join(slugs, "request_id")
                  .withColumn("rep_id", F.when(F.col("actor_role") == "sales_distributor",
                                               F.col("actor_id"))))
    done = registered.select("request_id", F.lit("registered").alias("outcome"), "shop_id", "qr_slug",
                             "rep_id")
    failed = reqs.filter(F.col("__missing")).select(
        "request_id", F.lit("missing_fields").alias("outcome"),
        F.lit(None).cast("string").alias("shop_id"), F.lit(None).cast("string").alias("qr_slug"),
        F.lit(None).cast("long").alias("rep_id"))
    return RegisterShopsResult(outcomes=failed.unionByName(done), registered=registered,
                               shops_before=shops)


@dataclass
class LinkResult:
    outcomes: DataFrame  # request_id, outcome
    linked: DataFrame    # request_id, ts, actor_id, shop id, qr_identifier of linked requests
    shops_before: DataFrame

    def shops(self) -> DataFrame:
        """Shops with the identifier of their last linked request."""
        last = (self.linked.groupBy(F.col("__sid").alias("__lsid"))
                .agg(F.max(F.struct(F.col("ts"), F.col("request_id"), F.col("__qr"))).alias("__last")))
        j = self.shops_before.join(last, self.shops_before["id"] == F.col("__lsid"), "left")
        return j.select(*[F.when(F.col("__last").isNotNull(), F.col("__last.__qr")).otherwise(F.col(c)).alias(c)
                          if c == "qr_identifier" else F.col(c) for c in self.shops_before.columns])


def link_qr_codes(api_requests: DataFrame, shops: DataFrame) -> LinkResult:
    """missing_fields → qr_in_use (stored anywhere, or linked earlier in the run) →
    shop_not_found → linked."""
    reqs = route_requests(api_requests, "shops.map_qr").select(
        "request_id", "ts", "actor_id",
        body_field("shop_id").alias("__raw_sid"), body_field("qr_identifier").alias("__qr"))
    missing = (blank(F.col("__raw_sid")) | (F.col("__raw_sid") == "0")
               | blank(F.col("__qr")) | (F.col("__qr") == "0"))
    reqs = reqs.withColumn("__missing", missing).withColumn("__sid", F.col("__raw_sid").try_cast("long"))
    held = shops.filter(F.col("qr_identifier").isNotNull()).select(
        F.col("qr_identifier").alias("__held")).distinct()
    ids = shops.select(F.col("id").alias("__known_sid")).distinct()
    reqs = (reqs.join(held, F.col("__qr") == F.col("__held"), "left")
            .join(ids, F.col("__sid") == F.col("__known_sid"), "left"))
    in_store = F.col("__held").isNotNull()
    shop_ok = F.col("__known_sid").isNotNull()
    reqs = first_per_key(reqs, "__qr", ~F.col("__missing") & ~in_store & shop_ok)
    later = F.col("__first").isNotNull() & (seq() > F.col("__first"))
    outcome = (F.when(F.col("__missing"), F.lit("missing_fields"))
               .when(in_store | later, F.lit("qr_in_use"))
               .when(~shop_ok, F.lit("shop_not_found"))
               .otherwise(F.lit("linked")))
    reqs = reqs.withColumn("outcome", outcome)
    linked = reqs.filter(F.col("outcome") == "linked").select("request_id", "ts", "actor_id", "__sid", "__qr")
    return LinkResult(outcomes=reqs.select("request_id", "outcome"), linked=linked, shops_before=shops)


@dataclass
class DeleteShopsResult:
    outcomes: DataFrame
    deleted: DataFrame  # __sid (integer id) and __skey (string shop_id) of deleted shops
    shops_before: DataFrame
    activity_before: DataFrame
    redemptions_before: DataFrame

    def shops(self) -> DataFrame:
        return self.shops_before.join(self.deleted, F.col("id") == F.col("__sid"), "left_anti")

    def activity_logs(self) -> DataFrame:
        return self.activity_before.join(self.deleted, F.col("shop_id") == F.col("__sid"), "left_anti")

    def redemptions(self) -> DataFrame:
        return self.redemptions_before.join(self.deleted, F.col("shop_id") == F.col("__skey"), "left_anti")


def delete_shops(api_requests: DataFrame, staff: DataFrame, shops: DataFrame,
                 activity_logs: DataFrame, redemptions: DataFrame) -> DeleteShopsResult:
    """not_found (no remaining shop) → forbidden (a distributor who did not register it) → deleted.

    Deleting cascades to the shop's activity rows (integer key) and
    redemptions (string key); vouchers keep their status.
    """
    reqs = actor_roles(route_requests(api_requests, "shops.delete"), staff)
    reqs = reqs.withColumn("__tid", F.col("target").try_cast("long"))
    owners = shops.select(F.col("id").alias("__sid"), F.col("shop_id").alias("__skey"),
                          F.col("created_by_rep_id").alias("__creator"))
    reqs = reqs.join(owners, F.col("__tid") == F.col("__sid"), "left")
    exists = F.col("__sid").isNotNull()
    forbidden = (F.coalesce(F.col("actor_role") == "sales_distributor", F.lit(False))
                 & ~F.coalesce(F.col("actor_id") == F.col("__creator"), F.lit(False)))
    reqs = first_per_key(reqs, "__tid", exists & ~forbidden)
    outcome = (F.when(~exists, F.lit("not_found"))
               .when(F.col("__first").isNotNull() & (seq() > F.col("__first")), F.lit("not_found"))
               .when(forbidden, F.lit("forbidden"))
               .otherwise(F.lit("deleted")))
    reqs = reqs.withColumn("outcome", outcome)
    deleted = reqs.filter(F.col("outcome") == "deleted").select("__sid", "__skey")
    return DeleteShopsResult(outcomes=reqs.select("request_id", "outcome"), deleted=deleted,
                             shops_before=shops, activity_before=activity_logs,
                             redemptions_before=redemptions)
