"""Hand-made rows for column functions and lifecycle rules, odd values included."""

from __future__ import annotations

import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from promolake.functions.codes import platform_prefix
from promolake.functions.locations import location_prefix
from promolake.functions.mobiles import gateway_mobile, local_mobile, mobile_form_valid
from promolake.functions.numbers import leading_number, pct
from promolake.functions.urls import attribute_clicks
from promolake.operators import reports
from promolake.operators.campaign_admin import auto_expire, expire_campaigns
from promolake.operators.claims import claim_vouchers, resolve_campaigns
from promolake.operators.identifiers import assign_shop_ids
from promolake.operators.redemptions import redeem_vouchers
from promolake.operators.shop_admin import link_qr_codes, register_shops
from promolake.sources.schemas import (API_REQUESTS, CAMPAIGNS, CLAIM_REQUESTS, REDEMPTION_REQUESTS,
                                       REDEMPTIONS, SHOPS, STAFF, VOUCHERS)
from promolake.sources.exports import read_lines, write_lines


def ts(text):
    from datetime import datetime
    return datetime.fromisoformat(text)


def frame(spark, schema, rows):
    """Rows given as dicts; missing columns are NULL."""
    names = schema.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


def one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_mobile_forms(spark):
    raw = ["+94 77-000 0001", "94770000001", None, "", " 0770000001 ", "12345", "0 77 000 0001"]
    assert one_col(spark, raw, local_mobile) == [
        "0770000001", "0770000001", "", "", "0770000001", "12345", "0770000001"]
    assert one_col(spark, raw, mobile_form_valid) == [False, False, False, False, True, False, False]
    assert one_col(spark, ["077-000 0001", "+94770000001"], gateway_mobile) == ["94770000001"] * 2


def test_platform_prefix(spark):
    assert one_col(spark, ["Instagram", "x", "other", "", None, "TWITTER", "WhatsApp"], platform_prefix) == [
        "IG-", "X-", "OTH-", "", "", "X-", "OTH-"]


def test_location_prefix(spark):
    df = spark.createDataFrame([("Southern", "Matara"), ("Western", None), ("new zone", "A1"),
                                ("", "Galle"), ("Ünï", "x9")], "p string, r string")
    got = [r[0] for r in df.select(location_prefix("p", "r")).collect()]
    assert got == ["SOU-MTR", "GEN-GEN", "NEW-A", "GEN-GEN", "N-X"]


def test_exact_rates_and_values(spark):
    df = spark.createDataFrame([(23, 80), (0, 0), (1, 3), (2, 3)], "n long, d long")
    assert [r[0] for r in df.select(pct("n", "d")).collect()] == [28.8, None, 33.3, 66.7]
    values = ["10% off", "1,000", " 200", "250.50", "Rs. 500", "", None, "-5", ".5", "50 off"]
    got = [float(x) for x in one_col(spark, values, leading_number)]
    assert got == [10, 1, 200, 250.5, 0, 0, 0, -5, 0.5, 50]


def test_financials_small_case(spark):
    campaigns = frame(spark, CAMPAIGNS, [{"id": 1, "campaign_id": "C1", "campaign_name": "x",
                                          "start_date": ts("2024-01-01"), "end_date": ts("2024-01-11 12:00"),
                                          "voucher_value": "50 off", "budget": Decimal("1000.00"),
                                          "status": "active"}])
    vouchers = frame(spark, VOUCHERS, [{"id": i, "campaign_id": "C1", "claim_status": s}
                                       for i, s in enumerate(["redeemed"] * 4 + ["claimed"] * 3)])
    fin = reports.campaign_financials(reports.campaign_performance(campaigns, vouchers)).first()
    assert (fin["money_spent"], fin["budget_pct"], fin["cpa"], fin["liability"], fin["duration_days"]) == (
        200.0, 20.0, 250.0, 150.0, 11)


def test_funnel_on_empty_table(spark):
    empty = frame(spark, VOUCHERS, [])
    assert tuple(reports.conversion_funnel(empty).first()) == (0, None, None, None)
    assert reports.best_campaign(empty).count() == 0
    row = reports.dashboard_summary(empty, frame(spark, REDEMPTIONS, [])).first()
    assert row["redemption_rate"] == 0.0 and row["latest_redemption_id"] is None


def test_attribution_from_urls(spark):
    df = spark.createDataFrame([
        (1, "https://x.test/ad?campaign_id=C%201&ad_id=&src=tiktok&platform="),
        (2, "https://x.test/ad?campaign=C2&campaign_id=&ad_id=AD9&platform=a+b#frag"),
        (3, "https://x.test/ad"),
        (4, "https://x.test/ad?ad_id=A1&ad_id=A2&platform=%ZZ")], "request_id long, landing_url string")
    got = {r[0]: tuple(r[1:]) for r in attribute_clicks(df).select(
        "request_id", "campaign", "ad_id", "platform").collect()}
    assert got == {1: ("C 1", "AD001", "tiktok"), 2: ("C2", "AD9", "a+b"), 3: (None, "AD001", "other"),
                   4: (None, "A1", "%ZZ")}


def _campaigns(spark):
    return frame(spark, CAMPAIGNS, [
        {"id": 1, "campaign_id": "OLD", "status": "active", "created_at": ts("2023-01-01"),
         "end_date": ts("2024-06-01")},
        {"id": 2, "campaign_id": "NEW", "status": "active", "created_at": ts("2023-06-01"),
         "end_date": ts("2024-01-10")},
        {"id": 3, "campaign_id": "OFF", "status": "draft", "created_at": ts("2023-09-01"),
         "end_date": ts("2025-01-01")}])


def test_campaign_resolution_and_fallback(spark):
    reqs = frame(spark, CLAIM_REQUESTS, [
        {"request_id": 1, "ts": ts("2024-01-05"), "campaign_id": "OLD"},
        {"request_id": 2, "ts": ts("2024-01-05"), "campaign_id": "OFF"},
        {"request_id": 3, "ts": ts("2024-01-20"), "campaign_id": None},
        {"request_id": 4, "ts": ts("2024-07-01"), "campaign_id": "OLD"}])
    got = {r[0]: (r[1], r[2]) for r in resolve_campaigns(reqs, _campaigns(spark)).select(
        "request_id", "resolved_campaign_id", "fell_back").collect()}
    assert got == {1: ("OLD", False), 2: ("NEW", True), 3: ("OLD", True), 4: (None, True)}


def test_same_mobile_and_ad_under_two_campaigns(spark):
    reqs = frame(spark, CLAIM_REQUESTS, [
        {"request_id": 1, "ts": ts("2024-01-05"), "customer_mobile": "0771234567", "campaign_id": "OLD",
         "ad_id": "AD1", "platform": "instagram"},
        {"request_id": 2, "ts": ts("2024-01-06"), "customer_mobile": "+94 77 123 4567", "campaign_id": "NEW",
         "ad_id": "AD1"},
        {"request_id": 3, "ts": ts("2024-07-01"), "customer_mobile": "0770000000", "campaign_id": "OLD",
         "ad_id": "AD2"},
        {"request_id": 4, "ts": ts("2024-01-05"), "customer_mobile": "12345", "campaign_id": "",
         "ad_id": "AD3"}])
    result = claim_vouchers(reqs, _campaigns(spark), frame(spark, VOUCHERS, []))
    got = {r[0]: tuple(r[1:]) for r in result.outcomes.collect()}
    assert got[1][0] == "claimed" and got[1][2].startswith("IG-CLM")
    assert got[2] == ("already_claimed", "NEW", got[1][2])
    assert got[3] == ("no_active_campaign", None, None)
    assert got[4] == ("missing_fields", None, None)


def test_one_code_unknown_shop_then_two_scans(spark):
    shops = frame(spark, SHOPS, [{"id": 1, "shop_id": "SHP-1", "qr_slug": "corner", "owner_mobile": "0771"}])
    vouchers = frame(spark, VOUCHERS, [{"id": 5, "claim_id": "CLM5", "voucher_code": "IG-111111",
                                        "claim_status": "claimed", "expiry_status": "active"}])
    reqs = frame(spark, REDEMPTION_REQUESTS, [
        {"request_id": 1, "ts": ts("2024-01-02"), "voucher_code": "IG-111111", "shop_slug": "nowhere"},
        {"request_id": 2, "ts": ts("2024-01-03"), "voucher_code": "IG-111111", "shop_slug": "corner"},
        {"request_id": 3, "ts": ts("2024-01-04"), "voucher_code": "IG-111111", "shop_slug": "corner"},
        {"request_id": 4, "ts": ts("2024-01-04"), "voucher_code": "ig-111111", "shop_slug": "corner"}])
    result = redeem_vouchers(reqs, shops, vouchers, frame(spark, REDEMPTIONS, []))
    got = {r[0]: tuple(r[1:]) for r in result.outcomes.collect()}
    assert got == {1: ("shop_not_found", None, None), 2: ("redeemed", "CLM5", "SHP-1"),
                   3: ("already_redeemed", "CLM5", "SHP-1"), 4: ("voucher_not_found", None, "SHP-1")}
    new = result.new_redemptions().first()
    assert new["final_status"] == "redeemed" and new["otp_status"] == "verified"
    assert str(new["otp_expires_at"]) == "2024-01-03 00:05:00"


def test_manual_and_timed_expiry_of_a_redeemed_voucher(spark):
    campaigns = frame(spark, CAMPAIGNS, [{"id": 1, "campaign_id": "C1", "status": "active",
                                          "end_date": ts("2023-12-01")}])
    vouchers = frame(spark, VOUCHERS, [{"id": 1, "campaign_id": "C1", "claim_status": "redeemed",
                                        "expiry_status": "active"},
                                       {"id": 2, "campaign_id": "C1", "claim_status": "disabled",
                                        "expiry_status": "active"},
                                       {"id": 3, "campaign_id": "C1", "claim_status": None}])
    api = frame(spark, API_REQUESTS, [{"request_id": 1, "ts": ts("2024-01-02"), "route": "campaigns.expire",
                                       "target": "C1", "body": "{}"}])
    manual = {r[0]: r[1] for r in expire_campaigns(api, campaigns, vouchers).vouchers.select(
        "id", "claim_status").collect()}
    timed = {r[0]: r[1] for r in auto_expire(campaigns, vouchers).vouchers.select("id", "claim_status").collect()}
    assert manual == {1: "expired", 2: "expired", 3: "expired"}
    assert timed == {1: "redeemed", 2: "expired", 3: None}


def test_registration_and_qr_links(spark):
    shops = frame(spark, SHOPS, [{"id": 7, "shop_id": "SHP-WES-COL-000007", "qr_slug": "a",
                                  "qr_identifier": "QR-OLD", "owner_mobile": "0"}])
    staff = frame(spark, STAFF, [{"id": 1, "username": "sd", "role": "sales_distributor"}])
    body = '{"shop_name": "A", "owner_mobile": "077", "nic_number": "1V", "province": "Western", "region": "Colombo"}'
    api = frame(spark, API_REQUESTS, [
        {"request_id": 1, "ts": ts("2024-01-01 01:00"), "actor_id": 1, "route": "shops.create", "body": body},
        {"request_id": 2, "ts": ts("2024-01-01 02:00"), "actor_id": 1, "route": "shops.create", "body": body},
        {"request_id": 3, "ts": ts("2024-01-01 03:00"), "actor_id": 1, "route": "shops.create",
         "body": '{"owner_mobile": "077"}'},
        {"request_id": 4, "ts": ts("2024-01-01 04:00"), "actor_id": 1, "route": "shops.map_qr",
         "body": '{"shop_id": 7, "qr_identifier": "QR-NEW"}'},
        {"request_id": 5, "ts": ts("2024-01-01 05:00"), "actor_id": 1, "route": "shops.map_qr",
         "body": '{"shop_id": 7, "qr_identifier": ""}'},
        {"request_id": 6, "ts": ts("2024-01-01 06:00"), "actor_id": 1, "route": "shops.map_qr",
         "body": '{"shop_id": 7, "qr_identifier": "QR-NEW"}'},
        {"request_id": 7, "ts": ts("2024-01-01 07:00"), "actor_id": 1, "route": "shops.map_qr",
         "body": '{"shop_id": 99, "qr_identifier": "QR-X"}'}])
    reg = {r[0]: tuple(r[1:]) for r in register_shops(api, shops, staff).outcomes.collect()}
    assert reg == {1: ("registered", "SHP-WES-COL-000008", "a-1", 1),
                   2: ("registered", "SHP-WES-COL-000009", "a-2", 1),
                   3: ("missing_fields", None, None, None)}
    links = {r[0]: r[1] for r in link_qr_codes(api, shops).outcomes.collect()}
    assert links == {4: "linked", 5: "missing_fields", 6: "qr_in_use", 7: "shop_not_found"}


def test_shop_ids_never_truncate(spark):
    shops = frame(spark, SHOPS, [{"id": 1, "shop_id": "SHP-WES-COL-999999"},
                                 {"id": 2, "shop_id": "SHP-WES-COL-1000000"},
                                 {"id": 3, "shop_id": "SHP-WES-COL-99x"}])
    regs = spark.createDataFrame([(1, ts("2024-01-01"), "Western", "Colombo")],
                                 "request_id long, ts timestamp_ntz, province string, region string")
    assert assign_shop_ids(regs, shops).first()["shop_id"] == "SHP-WES-COL-1000001"


def test_export_round_trip(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="promolake-export-test-"), "out.csv")
    lines = spark.createDataFrame([(0, 1, '"a ""quoted"" value"'), (1, 2, '"é, ü"'), (1, 1, '"first"')],
                                  "section int, line_no long, line string")
    write_lines(lines, path)
    raw = open(path, "rb").read()
    assert raw.startswith("﻿".encode()) and raw.count(b"\r\n") == 3
    # Spark's line reader skips a leading byte order mark.
    assert [r[0] for r in read_lines(spark, path).collect()] == [
        '"a ""quoted"" value"', '"first"', '"é, ü"']


def test_unredeemed_vouchers_do_not_meet_in_one_task(spark):
    from promolake.operators.journeys import claim_journeys
    from promolake.sources.schemas import SMS_LOGS
    vouchers = frame(spark, VOUCHERS, [{"id": i, "claim_id": f"CLM{i}", "campaign_id": f"C{i % 50}"} for i in range(400)])
    empty = [frame(spark, schema, []) for schema in (CAMPAIGNS, SMS_LOGS)]
    redemptions = frame(spark, REDEMPTIONS, [{"id": 1, "claim_id": "CLM7", "shop_id": "S1", "final_status": "redeemed"}])
    shops = frame(spark, SHOPS, [{"id": 1, "shop_id": "S1", "shop_name": "Corner"}])
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        rows = claim_journeys(vouchers, *empty, redemptions, shops, frame(spark, STAFF, [])).withColumn("task", F.spark_partition_id()).collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert len(rows) == 400 and [(r.id, r.shop_name) for r in rows if r.shop_id] == [(7, "Corner")]
    assert len({r.task for r in rows}) == 4
