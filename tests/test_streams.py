"""Streams over several arrival-ordered files equal the batch jobs; restarts change nothing."""

from __future__ import annotations

import os
import tempfile
import time

import pandas as pd
import pytest

from promolake.operators.claims import claim_vouchers
from promolake.operators.redemptions import redeem_vouchers
from promolake.sources.tables import read_table
from promolake.streaming.claims import (CLAIM_OUTCOMES, run_claim_stream,
                                        )
from promolake.streaming.trend import current_trend, run_trend_stream
from promolake.operators.reports import daily_trend


def split_feed(path: str, name: str, parts: int, folder: str) -> str:
    """Write the feed as ``parts`` files in arrival order with increasing modification times."""
    df = pd.read_parquet(os.path.join(path, f"{name}.parquet")).sort_values(["received_at", "request_id"])
    os.makedirs(folder, exist_ok=True)
    chunk = -(-len(df) // parts)
    now = time.time() - 1000
    for i in range(parts):
        f = os.path.join(folder, f"part-{i:03d}.parquet")
        df.iloc[i * chunk:(i + 1) * chunk].to_parquet(f, index=False)
        os.utime(f, (now + i, now + i))
    return folder


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="promolake-stream-test-")


def test_claim_stream_equals_arrival_order_batch(spark, sf01, scratch):
    source = split_feed(sf01, "claim_requests", 4, os.path.join(scratch, "in"))
    state = os.path.join(scratch, "state")
    got = {r["request_id"]: (r["outcome"], r["campaign_id"], r["claim_id"])
           for r in run_claim_stream(spark, sf01, source, state).collect()}
    batch = claim_vouchers(read_table(spark, sf01, "claim_requests"), read_table(spark, sf01, "campaigns"),
                           read_table(spark, sf01, "vouchers"), order=("received_at", "request_id"))
    expected = {r["request_id"]: (r["outcome"], r["campaign_id"], r["claim_id"])
                for r in batch.outcomes.collect()}
    assert set(got) == set(expected)
    for rid, (outcome, cid, claim) in expected.items():
        assert got[rid][:2] == (outcome, cid), rid
    stored = set(pd.read_parquet(os.path.join(sf01, "vouchers.parquet"))["claim_id"])
    for rid, (outcome, _, claim) in expected.items():
        if outcome == "already_claimed" and claim in stored:
            assert got[rid][2] == claim
    new_ids = [c for o, _, c in got.values() if o == "claimed"]
    assert len(new_ids) == len(set(new_ids)) and not stored & set(new_ids)

    # A restart with nothing new, then a re-delivered file, add no outcome.
    again = run_claim_stream(spark, sf01, source, state)
    assert again.count() == len(got)
    redelivered = os.path.join(source, "part-900.parquet")
    pd.read_parquet(os.path.join(source, "part-001.parquet")).to_parquet(redelivered, index=False)
    after = run_claim_stream(spark, sf01, source, state)
    assert after.count() == len(got)
    assert after.select("request_id").distinct().count() == len(got)


def test_trend_stream_equals_batch_trend(spark, sf01, scratch):
    source = os.path.join(scratch, "in")
    os.makedirs(source)
    v = pd.read_parquet(os.path.join(sf01, "vouchers.parquet"))
    first, second = v.iloc[: len(v) // 2].copy(), v.copy()
    # The second file re-sends every voucher; half of them changed status.
    second.loc[second.index % 2 == 0, "claim_status"] = "redeemed"
    now = time.time() - 100
    for i, part in enumerate([first, second]):
        f = os.path.join(source, f"part-{i}.parquet")
        part.to_parquet(f, index=False)
        os.utime(f, (now + i, now + i))
    state = os.path.join(scratch, "state")
    run_trend_stream(spark, source, state)
    got = sorted(tuple(r) for r in current_trend(spark, state).collect())
    final = spark.createDataFrame(second)
    expected = sorted(tuple(r) for r in daily_trend(final.selectExpr(
        "CAST(id AS BIGINT) id", "claim_status", "CAST(created_at AS TIMESTAMP_NTZ) created_at")).collect())
    assert got == expected


def test_first_day_of_the_trend_is_counted_without_a_join(spark, scratch):
    """Made-up vouchers: one moves into the first day's part, one out of it, one is redeemed late."""
    source, state = os.path.join(scratch, "in"), os.path.join(scratch, "state")
    os.makedirs(source)
    early, late = "2023-12-02 06:00:00", "2023-12-02 18:00:00"
    batches = [[(1, early, "claimed"), (2, late, "claimed"), (3, late, "claimed")],
               [(1, late, "claimed"), (2, early, "claimed"), (3, late, "claimed"), (3, late, "redeemed")]]
    for i, rows in enumerate(batches):
        f = os.path.join(source, f"part-{i}.parquet")
        v = pd.DataFrame(rows, columns=["id", "created_at", "claim_status"])
        v["created_at"] = pd.to_datetime(v["created_at"]).astype("datetime64[us]")
        v.to_parquet(f, index=False)
        os.utime(f, (1_700_000_000 + i, 1_700_000_000 + i))
        run_trend_stream(spark, source, state)
    trend = current_trend(spark, state, as_of="2024-01-01 12:00:00")
    assert [(str(r.day), r.claims, r.redemptions, r.rate) for r in trend.collect()] == [("2023-12-02", 2, 1, 50.0)]
    assert "Join" not in trend._jdf.queryExecution().executedPlan().toString()
