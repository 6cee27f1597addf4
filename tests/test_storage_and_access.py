"""Tables stored as one file or many, claims without a time, and access of accounts not yet migrated."""

from __future__ import annotations

import datetime
import threading

from promolake.functions.roles import route_access_table
from promolake.operators.reports import redemption_latency_quantiles
from promolake.plans.daily import write_snapshot
from promolake.sources.schemas import SNAPSHOT_SCHEMAS
from promolake.sources.tables import Tables


def test_latency_counts_claims_without_a_time(spark):
    noon = datetime.datetime(2024, 1, 1, 12)
    redemptions = spark.createDataFrame([("a", "redeemed", noon), ("b", "redeemed", noon)],
                                        "claim_id string, final_status string, redeemed_at timestamp_ntz")
    vouchers = spark.createDataFrame([("a", "C", noon - datetime.timedelta(hours=3)), ("b", "C", None)],
                                     "claim_id string, campaign_id string, created_at timestamp_ntz")
    row = redemption_latency_quantiles(redemptions, vouchers).first()
    assert (row.n, row.p50_hours) == (2, 3.0)


def test_accounts_not_yet_migrated_may_change_their_own_profile(spark):
    allowed = {(r.route, r.role) for r in route_access_table(spark).collect()}
    assert ("users.update_me", "rep") in allowed and ("users.delete", "rep") not in allowed


def test_tables_of_a_snapshot_are_written_at_the_same_time(spark, tmp_path):
    meet = threading.Barrier(2, timeout=60)  # breaks if one table waits for the other

    class Waiting:
        def __init__(self, df):
            self.df = df

        def select(self, *columns):
            meet.wait()
            return self.df.select(*columns)

    stored = {name: spark.createDataFrame([], SNAPSHOT_SCHEMAS[name]) for name in ("staff", "shops", "campaigns")}
    tables = Tables(staff=Waiting(stored["staff"]), shops=Waiting(stored["shops"]), campaigns=stored["campaigns"])
    back = write_snapshot(spark, tables, str(tmp_path), changed=("staff", "shops"))
    assert back.staff.count() == back.shops.count() == 0 and back.campaigns is stored["campaigns"]
