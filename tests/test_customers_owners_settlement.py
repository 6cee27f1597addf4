"""Customer, owner and settlement jobs: reference SQL over the tables, and their laws on small rows made up for the test."""

from __future__ import annotations

import os
import random
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from promolake.operators import customers, owners, settlement
from promolake.plans import runs
from promolake.sources.schemas import ALL_SCHEMAS
from promolake.sources.tables import read_table


def table(spark, name, *rows):
    fields = ALL_SCHEMAS[name].fieldNames()
    return spark.createDataFrame([tuple(row.get(f) for f in fields) for row in rows], ALL_SCHEMAS[name])


def brute_groups(rows):
    group = {row["id"]: row["id"] for row in rows}
    holders = {}
    for row in rows:
        mobile = (row["owner_mobile"] or "").replace(" ", "").replace("-", "")
        mobile = "0" + mobile.lstrip("+")[2:] if mobile.lstrip("+").startswith("94") else mobile
        for kind, value in (("m", mobile), ("n", (row["nic_number"] or "").strip().lower()), ("b", (row["br_number"] or "").strip().lower())):
            if value:
                holders.setdefault((kind, value), []).append(row["id"])
    changed = True
    while changed:
        changed = False
        for ids in holders.values():
            low = min(group[i] for i in ids)
            for i in ids:
                changed |= group[i] != low
                group[i] = low
    return group


def test_owner_groups_equal_brute_force(spark):
    rng = random.Random(4)
    rows = [{"id": i, "owner_mobile": "077 1234567" if i % 3 == 0 else f"07{rng.randrange(150):08d}",
             "nic_number": rng.choice([None, "", " ", f" {rng.randrange(150)}V ", f"{rng.randrange(150)}v"]), "br_number": rng.choice([None, f"B{rng.randrange(200)}"])}
            for i in range(400)]
    # A long chain: each shop shares one number with the next.
    rows += [{"id": 1000 - i, "owner_mobile": f"chain {i // 2}", "nic_number": f"link {(i + 1) // 2}", "br_number": None} for i in range(60)]
    rng.shuffle(rows)
    want = brute_groups(rows)
    sizes = {g: list(want.values()).count(g) for g in want.values()}
    got = {r.id: (r.group_id, r.shops) for r in owners.shop_owner_groups(table(spark, "shops", *rows)).collect()}
    assert got == {i: (g, sizes[g]) for i, g in want.items()}
    assert owners.shop_owner_groups(table(spark, "shops")).count() == 0


def test_owner_groups_of_the_stored_shops(spark, odd):
    shops = read_table(spark, odd, "shops")
    got = runs.shop_owner_groups(spark, odd)
    assert got.count() == shops.select("id").distinct().count()
    assert got.where("id = group_id").count() == got.select("group_id").distinct().count()


def test_cohorts_account_for_every_claim(spark, sf01):
    rows = runs.customer_cohorts(spark, sf01).collect()
    assert all(r.retention == 100 for r in rows if r.months_after == 0)
    assert sum(r.claims for r in rows) == read_table(spark, sf01, "vouchers").where("created_at is not null").count()


def test_a_claim_redeemed_twice_is_paid_once(spark):
    day = datetime(2024, 1, 5)
    redemptions = table(spark, "redemptions", *[
        {"id": i, "claim_id": claim, "shop_id": shop, "final_status": status, "redeemed_at": at}
        for i, (claim, shop, status, at) in enumerate([("c1", "A", "redeemed", day), ("c1", "B", "redeemed", day), ("c1", "B", "redeemed", None),
                                                       ("c2", "B", "redeemed", datetime(2024, 2, 1)), ("c3", "B", "pending", day)])])
    vouchers = table(spark, "vouchers", {"id": 1, "claim_id": "c1", "campaign_id": "x"}, {"id": 2, "claim_id": "c2", "campaign_id": "gone"})
    campaigns = table(spark, "campaigns", {"id": 1, "campaign_id": "x", "voucher_value": "250.50 off"})
    got = {(r.shop_id, str(r.month)): (r.redemptions, r.repeats, r.amount) for r in settlement.shop_settlement(redemptions, vouchers, campaigns).collect()}
    assert got == {("A", "2024-01-01"): (1, 0, 250.5), ("B", "2024-01-01"): (1, 1, 0.0), ("B", "None"): (1, 1, 0.0), ("B", "2024-02-01"): (1, 0, 0.0)}


def test_sent_codes_are_not_queued_again(spark, sf01):
    vouchers, log = read_table(spark, sf01, "vouchers"), read_table(spark, sf01, "sms_logs")
    waiting = customers.undelivered_codes(vouchers, log)
    sent = waiting.select((F.col("id") + 10**12).alias("id"), F.col("recipient").alias("recipient_mobile"), F.lit("m").alias("message"), F.lit("voucher_customer").alias("sms_type"),
                          F.col("claim_id").alias("related_id"), F.lit("sent").alias("status"), F.lit(datetime(2024, 1, 1)).cast("timestamp_ntz").alias("created_at"))
    assert waiting.count() > 0 and customers.undelivered_codes(vouchers, log.unionByName(sent)).count() == 0
    assert customers.undelivered_codes(vouchers, log.limit(0)).count() == 0


def test_tokens_tell_the_same_person_in_all_tables(spark, sf01):
    forms = ["0771234567", "+94 77 123 4567", "94771234567", "077-1234567", "0771234568", "", None]
    rows = table(spark, "vouchers", *[{"id": i, "customer_mobile": m} for i, m in enumerate(forms)])
    one, other = ([r[0] for r in rows.orderBy("id").select(customers.person_token(F.col("customer_mobile"), secret)).collect()] for secret in ("a", "b"))
    assert len(set(one[:4])) == 1 and one[4] != one[0] and one[5:] == [None, None] and not set(one[:5]) & set(other[:5])
    people = runs.pseudonymize_snapshot(spark, sf01)
    folder = os.path.dirname(os.path.dirname(people.inputFiles()[0]))
    for name, gone in (("shops", "nic_number"), ("sms_logs", "message"), ("activity_logs", "detail")):
        before, after = read_table(spark, sf01, name), read_table(spark, folder, name)
        assert after.where(F.col(gone).isNotNull()).isEmpty()
        same = [c for c in before.columns if c not in (gone, "owner_mobile", "recipient_mobile")]
        assert before.select(same).exceptAll(after.select(same)).isEmpty() and after.count() == before.count()
    assert people.where(F.col("person").rlike("[0-9]")).isEmpty()
