"""Lifecycle jobs write the tables they change beside their outcomes and messages."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from promolake.plans import runs
from promolake.sources.schemas import SNAPSHOT_SCHEMAS
from promolake.sources.tables import read_table

# Tables of each job's run folder, with the outcome or count that adds (+) or removes (-) rows.
JOBS = {
    "claim_vouchers": {"vouchers": "+claimed", "outbox": "+claimed", "outcomes": ""},
    "redeem_vouchers": {"vouchers": "", "redemptions": "+redeemed", "outbox": "+redeemed+redeemed", "outcomes": ""},
    "create_campaigns": {"campaigns": "+created", "outcomes": ""},
    "patch_campaigns": {"campaigns": "", "outcomes": ""},
    "expire_campaigns": {"campaigns": "", "vouchers": "", "outcomes": ""},
    "auto_expire_campaigns": {"campaigns": "", "vouchers": ""},
    "delete_campaigns": {"campaigns": "-deleted", "vouchers": None, "redemptions": None, "outcomes": ""},
    "register_shops": {"shops": "+registered", "activity_logs": "+registered", "outbox": "+registered", "outcomes": ""},
    "link_qr_codes": {"shops": "", "activity_logs": "+linked", "outcomes": ""},
    "delete_shops": {"shops": "-deleted", "activity_logs": None, "redemptions": None, "outcomes": ""},
    "create_staff": {"staff": "+created", "outcomes": ""},
    "rename_staff": {"staff": "", "outcomes": ""},
    "set_permissions": {"staff": "", "outcomes": ""},
    "delete_staff": {"staff": "-deleted", "activity_logs": None, "shops": "", "outcomes": ""},
    "purge_non_admins": {"staff": "-staff_deleted", "activity_logs": "-activity_logs_deleted", "shops": "", "counts": ""},
    "migrate_legacy_staff": {"staff": None},
    "activity_events": {"activity_logs": "+login+shop_registered+qr_linked", "events": ""},
    "purge_old_claims": {"vouchers": "-vouchers", "redemptions": "-redemptions", "counts": ""},
}


@pytest.mark.parametrize("name", JOBS)
def test_job_writes_its_tables(spark, sf01, name):
    result = getattr(runs, name)(spark, sf01)
    folder = os.path.dirname(os.path.dirname(result.inputFiles()[0]))
    assert {r[0] for r in spark.read.parquet(f"{folder}/published.parquet").collect()} == set(JOBS[name])
    kind, amount = result.columns[0], F.count("*")
    if "counts" in JOBS[name]:
        amount = F.sum(result.columns[1])
    elif "outcomes" in JOBS[name] or "events" in JOBS[name]:
        kind = "action" if "events" in JOBS[name] else "outcome"
        result = spark.read.parquet(f"{folder}/{'events' if kind == 'action' else 'outcomes'}.parquet")
    counts = dict(tuple(r) for r in result.groupBy(kind).agg(amount).collect())
    for table, change in JOBS[name].items():
        stored = table in SNAPSHOT_SCHEMAS
        rows = read_table(spark, folder, table) if stored else spark.read.parquet(f"{folder}/{table}.parquet")
        n = rows.count()
        if stored:
            assert rows.select("id").distinct().count() == n
        if change is not None and (stored or change):
            more = sum(counts.get(k, 0) for k in change.split("+")[1:])
            less = counts.get(change[1:], 0) if change.startswith("-") else 0
            assert n == (read_table(spark, sf01, table).count() if stored else 0) + more - less
