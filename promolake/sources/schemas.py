"""Declared schemas of the snapshot tables and the request feeds.

Timestamps are wall-clock UTC without zone, so they are TIMESTAMP_NTZ.
Ids are 64-bit; mobiles, codes and slugs stay strings (leading zeros matter).
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
I = T.IntegerType()
B = T.BooleanType()
TS = T.TimestampNTZType()
MONEY = T.DecimalType(10, 2)


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


TERRITORIES = _schema(("province", S), ("region", S), ("areas", T.ArrayType(S)))

CAMPAIGNS = _schema(
    ("id", L), ("campaign_id", S), ("campaign_name", S), ("description", S),
    ("start_date", TS), ("end_date", TS), ("objective", S), ("target_audience", S),
    ("voucher_value", S), ("voucher_limit", I), ("budget", MONEY), ("banner_url", S),
    ("status", S), ("created_at", TS), ("updated_at", TS),
)

STAFF = _schema(
    ("id", L), ("username", S), ("employee_id", S), ("role", S), ("province", S),
    ("region", S), ("area", S), ("permissions", S), ("created_at", TS),
)

SHOPS = _schema(
    ("id", L), ("shop_id", S), ("shop_name", S), ("owner_mobile", S), ("nic_number", S),
    ("qr_slug", S), ("rep_id", L), ("created_by_rep_id", L), ("qr_identifier", S),
    ("province", S), ("region", S), ("area", S), ("br_number", S), ("address", S),
    ("created_at", TS),
)

VOUCHERS = _schema(
    ("id", L), ("claim_id", S), ("campaign_id", S), ("ad_id", S), ("platform", S),
    ("customer_mobile", S), ("voucher_code", S), ("claim_status", S),
    ("expiry_status", S), ("sms_sent", B), ("created_at", TS),
)

REDEMPTIONS = _schema(
    ("id", L), ("redemption_id", S), ("claim_id", S), ("shop_id", S), ("otp_code", S),
    ("otp_status", S), ("final_status", S), ("otp_expires_at", TS), ("otp_attempts", I),
    ("redeemed_at", TS), ("created_at", TS),
)

ACTIVITY_LOGS = _schema(
    ("id", L), ("user_id", L), ("shop_id", L), ("action", S), ("detail", S), ("created_at", TS),
)

SMS_LOGS = _schema(
    ("id", L), ("recipient_mobile", S), ("message", S), ("sms_type", S),
    ("related_id", S), ("status", S), ("created_at", TS),
)

CLAIM_REQUESTS = _schema(
    ("request_id", L), ("ts", TS), ("received_at", TS), ("landing_url", S),
    ("customer_mobile", S), ("campaign_id", S), ("ad_id", S), ("platform", S),
)

REDEMPTION_REQUESTS = _schema(
    ("request_id", L), ("ts", TS), ("received_at", TS), ("voucher_code", S), ("shop_slug", S),
)

API_REQUESTS = _schema(
    ("request_id", L), ("ts", TS), ("received_at", TS), ("actor_id", L), ("route", S),
    ("target", S), ("body", S),
)

SMS_ATTEMPTS = _schema(
    ("request_id", L), ("ts", TS), ("received_at", TS), ("recipient_mobile", S), ("message", S),
    ("sms_type", S), ("related_id", S), ("http_status", I), ("reply", S),
)

# Snapshot tables of the operational database plus the place tree.
SNAPSHOT_SCHEMAS = {
    "territories": TERRITORIES,
    "campaigns": CAMPAIGNS,
    "staff": STAFF,
    "shops": SHOPS,
    "vouchers": VOUCHERS,
    "redemptions": REDEMPTIONS,
    "activity_logs": ACTIVITY_LOGS,
    "sms_logs": SMS_LOGS,
}

# Raw request feeds that arrive after the snapshot.
FEED_SCHEMAS = {
    "claim_requests": CLAIM_REQUESTS,
    "redemption_requests": REDEMPTION_REQUESTS,
    "api_requests": API_REQUESTS,
    "sms_attempts": SMS_ATTEMPTS,
}

ALL_SCHEMAS = {**SNAPSHOT_SCHEMAS, **FEED_SCHEMAS}

# Columns that may never be NULL (constraint checks).
NOT_NULL = {
    "territories": ["areas", "province", "region"],
    "campaigns": ["campaign_id", "campaign_name", "end_date", "id", "start_date"],
    "staff": ["id", "role", "username"],
    "shops": ["id", "owner_mobile", "qr_slug", "shop_id", "shop_name"],
    "vouchers": ["ad_id", "campaign_id", "claim_id", "customer_mobile", "id", "voucher_code"],
    "redemptions": ["claim_id", "id", "otp_code", "redemption_id", "shop_id"],
    "activity_logs": ["action", "id"],
    "sms_logs": ["id", "message", "recipient_mobile"],
}
