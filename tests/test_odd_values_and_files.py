"""Odd values, export files and clock ticks, on small rows made up for the test."""

from __future__ import annotations

import csv
import os
import time
from datetime import date, datetime, timedelta

import pandas as pd
import pytest

from promolake.operators import campaign_admin, columns, messages, staff_admin, views
from promolake.operators.reports import daily_trend
from promolake.plans import runs
from promolake.sources.exports import export_roi_report, export_shop_portfolio
from promolake.sources.tables import load_tables, read_table
from promolake.streaming.expiry import committed_ticks, current_tables, run_expiry_stream
from promolake.streaming.trend import current_trend, run_trend_stream
from tests.test_customers_owners_settlement import table


def staff_rows(df):
    return {r.id: (r.username, r.employee_id, r.role) for r in df.collect()}


def test_migration_run_twice_gives_the_same_staff(spark):
    # The removed 'admin' holds the id that the other administrator is to get.
    before = table(spark, "staff", {"id": 1, "username": "admin", "employee_id": "SYS-000001", "role": "admin"}, {"id": 2, "username": "sysadmin", "role": "admin"},
                   {"id": 3, "username": "r", "employee_id": "REP-7", "role": "rep"})
    once = staff_admin.migrate_legacy_staff(before)
    assert staff_rows(once) == {2: ("sysadmin", "SYS-000001", "admin"), 3: ("r", "SD-7", "sales_distributor")}
    assert staff_rows(staff_admin.migrate_legacy_staff(once)) == staff_rows(once)


def test_a_flag_is_on_only_if_it_holds_true(spark):
    rows = table(spark, "staff", {"id": 1, "role": "other", "permissions": '{"users": "true", "shops": true, "roi": 1, "stats": null}'})
    got = columns.effective_permissions(rows).first()
    assert (got.users, got.shops, got.roi, got.stats, got.activity) == (False, True, False, False, False)


def test_zero_is_missing_but_its_text_is_not(spark):
    body = '{"campaign_id": "c%d", "campaign_name": "n", "start_date": "2024-01-01", "end_date": "2024-02-01", "voucher_value": %s, "description": %s, "budget": 0}'
    calls = table(spark, "api_requests", *[{"request_id": i, "ts": datetime(2024, 1, i + 1), "route": "campaigns.create", "body": body % (i, value, text)}
                                           for i, (value, text) in enumerate([("0", '""'), ('"0"', '"x"')])])
    got = campaign_admin.create_campaigns(calls, table(spark, "campaigns")).campaigns().orderBy("campaign_id").collect()
    assert [(r.voucher_value, r.description, r.budget) for r in got] == [(None, None, None), ("0", "x", None)]


def test_a_region_without_areas_is_in_the_tree(spark):
    tree = table(spark, "territories", {"province": "P", "region": "Q", "areas": []}, {"province": "R", "region": "S", "areas": ["T"]})
    shops = table(spark, "shops", *[{"id": i, "province": p, "region": r, "area": a} for i, (p, r, a) in
                                    enumerate([("P", "Q", "T"), ("P", "S", "T"), ("X", "Q", "T"), ("R", "S", "T"), (None, "S", "T")])])
    assert {r.id: r.failed_level for r in views.validate_territories(shops, tree).collect()} == {0: "area", 1: "region", 2: "province", 4: "province"}


def test_each_attempt_is_judged_by_its_status_code(spark):
    tries = [{"request_id": i, "ts": datetime(2024, 1, 1, i), "recipient_mobile": "077 1", "message": "m", "http_status": code, "reply": "error"}
             for i, code in enumerate([500, 200, None, 299, 300])]
    attempts = table(spark, "sms_attempts", *tries, tries[1])
    log = messages.append_messages(messages.delivery_results(attempts), table(spark, "sms_logs", {"id": 9, "message": "old", "recipient_mobile": "1"}))
    assert [(r.id, r.status) for r in log.orderBy("id").collect()] == [(9, None), (10, "failed"), (11, "sent"), (12, "failed"), (13, "sent"), (14, "failed")]


def test_reports_are_single_files(spark, sf01, tmp_path):
    tables = load_tables(spark, sf01, ["campaigns", "vouchers", "redemptions", "shops"])
    path = export_roi_report(spark, tables, str(tmp_path))
    assert os.path.isfile(path) and path.endswith("roi_report_2024-01-01.csv")
    text = open(path, encoding="utf-8", newline="").read()
    assert text.startswith("﻿") and text.endswith("\r\n") and text.index("1. ") < text.index("5. Daily") < text.index("End of report")
    path = export_shop_portfolio(spark, tables.shops, {"role": "admin"}, str(tmp_path))
    lines = list(csv.reader(open(path, encoding="utf-8-sig", newline="")))
    head = next(i for i, line in enumerate(lines) if line and line[0] == "Shop ID")
    stored = pd.read_parquet(os.path.join(sf01, "shops.parquet")).sort_values(["created_at", "id"], ascending=[False, True])
    undated = stored[stored.created_at.isna()]
    assert [line[0] for line in lines[head + 1:-2]] == [*undated.shop_id, *stored[stored.created_at.notna()].shop_id]


def test_formatted_rows_can_be_read_as_csv(spark, sf01):
    for row in runs.format_report_columns(spark, sf01).limit(50).collect():
        assert next(csv.reader([row.csv])) == list(row)[:-1] or "\n" in row.csv
        assert row.objective and row.status


def write_in_turn(frames, folder):
    """Parquet files of increasing age, as they would arrive."""
    os.makedirs(folder, exist_ok=True)
    for i, frame in enumerate(frames):
        path = os.path.join(folder, f"part-{i}.parquet")
        frame.to_parquet(path, index=False)
        os.utime(path, (time.time() - 100 + i,) * 2)


@pytest.mark.parametrize("as_of", ["2024-01-01 00:00:00", "2024-01-01 12:30:00", "2023-12-20 23:59:59"])
def test_trend_stream_is_exact_at_any_instant(spark, odd, tmp_path, as_of):
    vouchers = pd.read_parquet(os.path.join(odd, "vouchers.parquet"))
    moved = vouchers.head(len(vouchers) // 2).copy()
    moved["created_at"] = (moved["created_at"] - pd.Timedelta(hours=7)).astype("datetime64[us]")  # later versions replace these
    write_in_turn([moved, vouchers], str(tmp_path / "in"))
    run_trend_stream(spark, str(tmp_path / "in"), str(tmp_path / "state"))
    got = sorted(map(tuple, current_trend(spark, str(tmp_path / "state"), as_of).collect()))
    assert got == sorted(map(tuple, daily_trend(read_table(spark, odd, "vouchers"), as_of).collect()))


def test_every_tick_has_its_own_tables(spark, sf01, tmp_path):
    start = datetime(2024, 1, 1)
    ticks = pd.DataFrame({"tick": pd.to_datetime([start + timedelta(hours=6 * i) for i in range(1, 81)]).astype("datetime64[us]")})
    source, state = str(tmp_path / "ticks"), str(tmp_path / "state")
    write_in_turn([ticks.iloc[:30]], source)
    run_expiry_stream(spark, sf01, source, state, started_at=start)
    assert committed_ticks(spark, state).count() == 31
    write_in_turn([ticks.iloc[:30], ticks.iloc[30:]], source)
    last = sorted(map(tuple, run_expiry_stream(spark, sf01, source, state, started_at=start).select("id", "claim_status", "expiry_status").collect()))
    assert committed_ticks(spark, state).count() == 81
    campaigns, vouchers = read_table(spark, sf01, "campaigns"), read_table(spark, sf01, "vouchers")
    for tick in (start, start + timedelta(hours=30), ticks.tick.iloc[-1].to_pydatetime()):
        want = campaign_admin.auto_expire(campaigns, vouchers, tick)
        got = current_tables(spark, sf01, state, tick)
        for frame, expected, names in ((got[0], want.campaigns, ["id", "status"]), (got[1], want.vouchers, ["id", "claim_status", "expiry_status"])):
            rows = sorted(map(tuple, frame.select(names).collect()))
            assert rows == sorted(map(tuple, expected.select(names).collect()))
    assert rows == last and date(2024, 1, 21) == ticks.tick.iloc[-1].date()
