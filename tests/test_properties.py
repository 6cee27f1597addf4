"""Properties every run must keep: one outcome per request, idempotent sweeps and loads,
no new constraint breaches from a job, cascades that leave no orphans."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from promolake.operators.campaign_admin import auto_expire, delete_campaigns
from promolake.operators.quality import constraint_violations, purge_records
from promolake.operators.staff_admin import purge_counts, purge_non_admins
from promolake.plans import runs
from promolake.sources.seed import insert_shops_if_absent
from promolake.sources.tables import load_tables, read_table

OUTCOME_JOBS = ["claim_vouchers", "redeem_vouchers", "create_campaigns", "delete_campaigns",
                "register_shops", "link_qr_codes", "delete_shops", "create_staff", "rename_staff",
                "set_permissions", "delete_staff"]
FEEDS = {"claim_vouchers": ("claim_requests", None), "redeem_vouchers": ("redemption_requests", None)}
ROUTES = {"create_campaigns": "campaigns.create", "delete_campaigns": "campaigns.delete",
          "register_shops": "shops.create", "link_qr_codes": "shops.map_qr", "delete_shops": "shops.delete",
          "create_staff": "users.create", "rename_staff": "users.update_me",
          "set_permissions": "users.permissions", "delete_staff": "users.delete"}


@pytest.mark.parametrize("name", OUTCOME_JOBS)
def test_one_outcome_per_request(spark, sf01, name):
    out = getattr(runs, name)(spark, sf01)
    if name in FEEDS:
        feed = read_table(spark, sf01, FEEDS[name][0])
    else:
        feed = read_table(spark, sf01, "api_requests").filter(F.col("route") == ROUTES[name])
    ids = {r[0] for r in feed.select("request_id").distinct().collect()}
    got = [r[0] for r in out.select("request_id").collect()]
    assert len(got) == len(set(got)) and set(got) == ids


def test_timed_expiry_is_idempotent(spark, sf01):
    t = load_tables(spark, sf01, ["campaigns", "vouchers"])
    once = auto_expire(t.campaigns, t.vouchers)
    twice = auto_expire(once.campaigns, once.vouchers)
    assert once.vouchers.exceptAll(twice.vouchers).count() == 0
    assert once.campaigns.exceptAll(twice.campaigns).count() == 0


def test_seed_load_is_idempotent(spark, sf01):
    shops, staff = read_table(spark, sf01, "shops"), read_table(spark, sf01, "staff")
    seed = shops.withColumn("id", F.col("id") + 10 ** 12).withColumn(
        "shop_id", F.concat("shop_id", F.lit("-S"))).withColumn("qr_slug", F.concat("qr_slug", F.lit("-S"))) \
        .withColumn("rep_ref", F.lit(None).cast("string"))
    once = insert_shops_if_absent(shops, seed, staff)
    twice = insert_shops_if_absent(once, seed, staff)
    assert once.count() == 2 * shops.count()
    assert twice.exceptAll(once).count() == 0 and once.exceptAll(twice).count() == 0


def test_purge_reports_zero_the_second_time(spark, sf01):
    t = load_tables(spark, sf01, ["staff", "activity_logs", "shops"])
    first = purge_non_admins(t.staff, t.activity_logs, t.shops)
    after = purge_non_admins(first.staff(), first.activity_logs(), first.shops())
    assert {r[0]: r[1] for r in purge_counts(after).collect()} == {
        "staff_deleted": 0, "activity_logs_deleted": 0, "shops_unassigned": 0}


def test_campaign_delete_leaves_no_orphans_and_no_new_breaches(spark, sf01):
    t = load_tables(spark, sf01)
    result = delete_campaigns(read_table(spark, sf01, "api_requests"), t.staff, t.campaigns, t.vouchers,
                              t.redemptions)
    after = t.replace(campaigns=result.campaigns(), vouchers=result.vouchers(),
                      redemptions=result.redemptions())
    before_rules = {tuple(r) for r in constraint_violations(t).collect()}
    after_rules = {tuple(r) for r in constraint_violations(after).collect()}
    assert after_rules <= before_rules


def test_purge_records_cascades_along_references(spark, sf01):
    t = load_tables(spark, sf01)
    new, counts = purge_records(t, "campaigns", F.col("status") == "expired")
    gone = {r[0]: r[1] for r in counts.collect()}
    assert set(gone) == {"campaigns", "vouchers", "redemptions"}
    kept_campaigns = {r[0] for r in new.campaigns.select("campaign_id").collect()}
    expired = {r[0] for r in t.campaigns.filter("status = 'expired'").select("campaign_id").collect()}
    assert not kept_campaigns & expired
    assert new.vouchers.join(t.campaigns.filter("status = 'expired'").select("campaign_id"),
                             "campaign_id", "left_semi").count() == 0
    assert gone["vouchers"] == t.vouchers.count() - new.vouchers.count()
    assert gone["redemptions"] == t.redemptions.count() - new.redemptions.count()


@pytest.mark.parametrize("name,feed", [("claim_outcomes_daily", "claim_requests"),
                                       ("redemption_outcomes_daily", "redemption_requests")])
def test_daily_outcomes_cover_every_request(spark, sf01, name, feed):
    out = getattr(runs, name)(spark, sf01)
    total = out.agg(F.sum("requests")).first()[0]
    assert total == read_table(spark, sf01, feed).select("request_id").distinct().count()
    assert out.count() == out.select("day", "outcome").distinct().count()
