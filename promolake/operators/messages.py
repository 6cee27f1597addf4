"""Audit events and customer messages produced by the lifecycle jobs.

The rows are derived from job results (new vouchers, redemptions, shops and
links), never by replaying requests one at a time, and are appended to the
logs with ids that continue after the stored maximum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promolake.functions.mobiles import gateway_mobile
from promolake.operators.claims import ClaimResult
from promolake.operators.ranking import max_value, with_position
from promolake.operators.redemptions import RedemptionResult
from promolake.operators.requests import body_field, distinct_requests, route_requests
from promolake.operators.shop_admin import LinkResult, RegisterShopsResult
from promolake.operators.views import resolve_identity

DEFAULT_BRAND = "Promo"

EVENT_COLUMNS = ["request_id", "action", "user_id", "shop_id", "created_at", "detail"]
OUTBOX_COLUMNS = ["request_id", "sms_type", "recipient", "related_id", "message"]


# ---------------------------------------------------------------- audit events

def login_events(api_requests: DataFrame, staff: DataFrame) -> DataFrame:
    """One 'login' row per login request whose identifier resolves to a staff member."""
    logins = route_requests(api_requests, "auth.login").select(
        "request_id", "ts", body_field("identifier").alias("identifier"))
    resolved = resolve_identity(logins, staff).filter(F.col("user_id").isNotNull())
    who = staff.select(F.col("id").alias("__uid"), "username", "role")
    j = resolved.join(who, F.col("user_id") == F.col("__uid"), "left")
    return j.select(
        "request_id", F.lit("login").alias("action"), "user_id",
        F.lit(None).cast("long").alias("shop_id"), F.col("ts").alias("created_at"),
        F.format_string("%s signed in with role %s", F.coalesce("username", F.lit("?")),
                        F.coalesce("role", F.lit("unknown"))).alias("detail"))


def registration_events(result: RegisterShopsResult, new_shops: DataFrame | None = None) -> DataFrame:
    """One 'shop_registered' row per registered shop, pointing at its new integer id."""
    shops = result.new_shops() if new_shops is None else new_shops
    return shops.select(
        F.col("source_request_id").alias("request_id"), F.lit("shop_registered").alias("action"),
        F.col("actor_id").alias("user_id"), F.col("id").alias("shop_id"),
        F.col("created_at"),
        F.format_string("New shop %s '%s', owner %s", "shop_id", "shop_name", "owner_mobile")
        .alias("detail"))


def link_events(result: LinkResult, shops: DataFrame) -> DataFrame:
    """One 'qr_linked' row per linked request."""
    names = shops.select(F.col("id").alias("__nid"), "shop_name")
    j = result.linked.join(names, F.col("__sid") == F.col("__nid"), "left")
    return j.select(
        "request_id", F.lit("qr_linked").alias("action"), F.col("actor_id").alias("user_id"),
        F.col("__sid").alias("shop_id"), F.col("ts").alias("created_at"),
        F.format_string("QR %s attached to %s", "__qr", F.coalesce("shop_name", F.lit("shop")))
        .alias("detail"))


def append_activity(events: DataFrame, activity_logs: DataFrame) -> DataFrame:
    """Activity log with the events appended under new unique ids."""
    base = max_value(activity_logs, "id")
    rows = with_position(events, [F.col("created_at").asc(), F.col("action").asc(),
                                  F.col("request_id").asc()], name="__pos")
    new = rows.select((F.lit(base) + F.col("__pos")).alias("id"), "user_id", "shop_id", "action",
                      "detail", "created_at")
    return activity_logs.unionByName(new)


# ---------------------------------------------------------------- messages

def claim_messages(result: ClaimResult, brand: str = DEFAULT_BRAND) -> DataFrame:
    """'voucher_customer' per new voucher, to the claimant's normalised mobile."""
    return result.minted.select(
        "request_id", F.lit("voucher_customer").alias("sms_type"),
        gateway_mobile("__mobile").alias("recipient"), F.col("claim_id_new").alias("related_id"),
        F.format_string(f"{brand}: your voucher %s is ready. Show it at a partner shop.",
                        "voucher_code").alias("message"))


def redemption_messages(result: RedemptionResult, brand: str = DEFAULT_BRAND) -> DataFrame:
    """'redemption_customer' and 'redemption_shop_owner' per accepted scan."""
    rows = result.accepted_with_ids()
    customer = rows.select(
        "request_id", F.lit("redemption_customer").alias("sms_type"),
        gateway_mobile("__customer_mobile").alias("recipient"), F.col("redemption_id").alias("related_id"),
        F.format_string(f"{brand}: voucher %s used at %s.", "__code",
                        F.coalesce("__shop_name", F.lit("a partner shop"))).alias("message"))
    owner = rows.select(
        "request_id", F.lit("redemption_shop_owner").alias("sms_type"),
        gateway_mobile("__owner_mobile").alias("recipient"), F.col("redemption_id").alias("related_id"),
        F.format_string(f"{brand}: sale confirmed for voucher %s.", "__code").alias("message"))
    return customer.unionByName(owner)


def registration_messages(new_shops: DataFrame, brand: str = DEFAULT_BRAND) -> DataFrame:
    """'shop_registration' per new shop, to the owner mobile as given."""
    return new_shops.select(
        F.col("source_request_id").alias("request_id"), F.lit("shop_registration").alias("sms_type"),
        gateway_mobile("owner_mobile").alias("recipient"), F.col("id").cast("string").alias("related_id"),
        F.format_string(f"{brand}: %s is registered as shop %s. Your QR code is %s.",
                        "shop_name", "shop_id", "qr_slug").alias("message"))


def delivery_results(attempts: DataFrame) -> DataFrame:
    """One log row per attempt: 'sent' if the gateway answered with a success code, else 'failed'.

    Each attempt is judged alone, so a message that got through at the second
    try has a row for either. The reply's text says nothing reliable.
    """
    accepted = F.coalesce(F.col("http_status").between(200, 299), F.lit(False))
    return distinct_requests(attempts).select(
        "request_id", gateway_mobile("recipient_mobile").alias("recipient_mobile"), "message", "sms_type", "related_id",
        F.when(accepted, F.lit("sent")).otherwise(F.lit("failed")).alias("status"), F.col("ts").alias("created_at"))


def append_messages(results: DataFrame, sms_logs: DataFrame) -> DataFrame:
    """Message log with the results appended under new unique ids."""
    rows = with_position(results, [F.col("created_at").asc(), F.col("request_id").asc()], name="__pos")
    new = rows.select((F.lit(max_value(sms_logs, "id")) + F.col("__pos")).alias("id"), *[c for c in sms_logs.columns if c != "id"])
    return sms_logs.unionByName(new)
