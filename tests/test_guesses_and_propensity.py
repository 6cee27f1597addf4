"""Series of guessed codes against one scan at a time, and the limits that redemption scores keep."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest
from pyspark.ml import PipelineModel

from promolake.operators import guessing, propensity
from promolake.plans import runs
from promolake.sources.schemas import ALL_SCHEMAS
from promolake.sources.tables import read_table


def table(spark, name, *rows):
    fields = ALL_SCHEMAS[name].fieldNames()
    return spark.createDataFrame([tuple(row.get(f) for f in fields) for row in rows], ALL_SCHEMAS[name])


def series_by_shop(requests, codes, gap, least):
    """One scan after the other, shop by shop."""
    known = {c.strip().upper() for c in codes if c is not None}
    shops, found = {}, []
    for r in {r["request_id"]: r for r in requests}.values():
        code = (r["voucher_code"] or "").strip().upper()
        if code and r["shop_slug"]:
            shops.setdefault(r["shop_slug"], []).append((r["ts"], r["request_id"], code))
    for slug, scans in shops.items():
        run = []
        for scan in [*sorted(scans), None]:
            near = bool(run) and scan is not None and scan[0] - run[-1][0] <= gap
            if near and scan[2] not in known:
                run.append(scan)
                continue
            if len({s[2] for s in run}) >= least:
                found.append((run[0][1], slug, run[0][0], run[-1][0], len(run), len({s[2] for s in run}), scan[1] if near else None))
            run = [scan] if scan is not None and scan[2] not in known else []
    return sorted(found)


@pytest.mark.parametrize("minutes", [5, 60, 200])
def test_series_equal_one_scan_at_a_time(spark, minutes):
    # Scans and codes are made up for the test; one shop has most of them.
    rng = random.Random(minutes)
    start = datetime(2024, 1, 1)
    real = ["AB1", "cd2 ", "EF3"]
    rows = [{"request_id": i, "ts": start + timedelta(minutes=rng.randrange(9000)), "received_at": start,
             "voucher_code": rng.choice([" ab1", "CD2", "no1", "NO1 ", "no2", "no3", "no4", "no5", " no6", None, " "]),
             "shop_slug": rng.choice(["hot"] * 6 + ["b", "c", "", None])} for i in range(900)]
    rows += rows[:50]
    vouchers = table(spark, "vouchers", *[{"id": i, "voucher_code": c} for i, c in enumerate([*real, None])])
    gap = timedelta(minutes=minutes)
    got = guessing.code_guessing_runs(table(spark, "redemption_requests", *rows), vouchers, gap)
    want = series_by_shop(rows, [*real, None], gap, 3)
    assert sorted(map(tuple, got.collect())) == want and want


def test_series_of_the_stored_scans(spark, odd):
    rows = [r.asDict() for r in read_table(spark, odd, "redemption_requests").collect()]
    codes = [r[0] for r in read_table(spark, odd, "vouchers").select("voucher_code").collect()]
    assert sorted(map(tuple, runs.code_guessing_runs(spark, odd).collect())) == series_by_shop(rows, codes, timedelta(hours=1), 3)


def claims_with_a_pattern(n):
    """Made-up claims: half of those from 'search' are redeemed after a day, a tenth of the others."""
    rng = random.Random(3)
    vouchers, redemptions = [], []
    for i in range(n):
        platform = rng.choice(["search", "video", None])
        at = datetime(2023, 8, 1) + timedelta(minutes=rng.randrange(150 * 1440))
        vouchers.append({"id": i, "claim_id": f"c{i}", "campaign_id": f"k{rng.randrange(30)}", "platform": platform, "customer_mobile": f"07{rng.randrange(2000):08d}",
                         "created_at": at})
        if rng.random() < (0.5 if platform == "search" else 0.1):
            redemptions.append({"id": i, "claim_id": f"c{i}", "final_status": "redeemed", "redeemed_at": at + timedelta(days=1)})
    return vouchers, redemptions


def test_scores_follow_the_pattern(spark, tmp_path):
    vouchers, redemptions = claims_with_a_pattern(12000)
    vouchers.append({"id": -1, "claim_id": "new", "campaign_id": "never seen", "platform": "never seen", "created_at": datetime(2023, 12, 30)})
    model = str(tmp_path / "model")
    data = table(spark, "vouchers", *vouchers), table(spark, "redemptions", *redemptions)
    rows = propensity.redemption_propensity(*data, "2024-01-01", model).collect()
    platform = {v["id"]: v["platform"] for v in vouchers}
    recent = {v["id"] for v in vouchers if v["created_at"] >= datetime(2023, 11, 18)}
    assert {r.id for r in rows} == recent and len(rows) == len(recent)
    for name, rate in (("search", 0.5), ("video", 0.1), (None, 0.1)):
        scores = [r.score for r in rows if platform[r.id] == name]
        assert abs(sum(scores) / len(scores) - rate) < 0.05
    open_yet = {v["id"] for v in vouchers if v["created_at"] > datetime(2023, 12, 18)}
    assert {r.id for r in rows if r.label is None} == open_yet and all(0 <= r.score <= 1 for r in rows)
    # The stored model scores later claims without learning again.
    again = propensity.score(PipelineModel.load(model), propensity.claim_attributes(*data)).where("id = -1").first().score
    assert again == pytest.approx(next(r.score for r in rows if r.id == -1))


def test_scores_without_past_claims(spark, tmp_path):
    nothing = table(spark, "redemptions")
    one = table(spark, "vouchers", {"id": 1, "claim_id": "a", "created_at": datetime(2023, 12, 31)})
    assert [tuple(r) for r in propensity.redemption_propensity(one, nothing, "2024-01-01", str(tmp_path / "a")).collect()] == [(1, None, 0.5)]
    assert propensity.redemption_propensity(one.limit(0), nothing, "2024-01-01", str(tmp_path / "b")).count() == 0


def test_scores_of_stored_claims_are_no_worse_than_the_average(spark, sf01):
    rows = runs.redemption_propensity(spark, sf01).where("label is not null").collect()
    old = propensity.redeemed_in_time(read_table(spark, sf01, "vouchers"), read_table(spark, sf01, "redemptions")).where("created_at < '2023-11-04'")
    mean = old.groupBy().avg("redeemed").first()[0]
    error = sum((r.score - r.label) ** 2 for r in rows)
    assert len(rows) >= 1000 and error <= 1.02 * sum((mean - r.label) ** 2 for r in rows)
