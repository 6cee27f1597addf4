"""Bulk lifecycle jobs agree with one-request-at-a-time models."""

from __future__ import annotations

import os

import pandas as pd
import pytest

from promolake.operators.claims import claim_vouchers
from promolake.operators.redemptions import redeem_vouchers
from promolake.sources.tables import read_table
from tests import models


def _pd(path, name):
    return pd.read_parquet(os.path.join(path, f"{name}.parquet"))


@pytest.mark.parametrize("dataset", ["sf01", "odd"])
def test_claims_match_sequential_model(spark, request, dataset):
    path = request.getfixturevalue(dataset)
    result = claim_vouchers(read_table(spark, path, "claim_requests"),
                            read_table(spark, path, "campaigns"), read_table(spark, path, "vouchers"))
    got = {r["request_id"]: (r["outcome"], r["campaign_id"], r["claim_id"])
           for r in result.outcomes.collect()}
    expected = models.claims(_pd(path, "claim_requests"), _pd(path, "campaigns"), _pd(path, "vouchers"))
    assert set(got) == set(expected)
    new_ids = {rid: got[rid][2] for rid, e in expected.items() if e[0] == "claimed"}
    for rid, (outcome, cid, claim) in expected.items():
        assert got[rid][:2] == (outcome, cid), rid
        if isinstance(claim, tuple):
            assert got[rid][2] == new_ids[claim[1]], rid
        else:
            assert got[rid][2] == claim, rid
    stored = set(_pd(path, "vouchers")["claim_id"])
    minted = list(new_ids.values())
    assert len(set(minted)) == len(minted)
    assert not stored & set(minted)


def test_claims_outcomes_cover_every_kind(spark, sf01):
    result = claim_vouchers(read_table(spark, sf01, "claim_requests"),
                            read_table(spark, sf01, "campaigns"), read_table(spark, sf01, "vouchers"))
    kinds = {r[0] for r in result.outcomes.select("outcome").distinct().collect()}
    assert {"missing_fields", "already_claimed", "claimed"} <= kinds
    assert kinds <= {"missing_fields", "no_active_campaign", "already_claimed", "claimed"}


def test_new_vouchers_continue_ids(spark, sf01):
    vouchers = read_table(spark, sf01, "vouchers")
    result = claim_vouchers(read_table(spark, sf01, "claim_requests"),
                            read_table(spark, sf01, "campaigns"), vouchers)
    new = result.new_vouchers().toPandas()
    top = vouchers.agg({"id": "max"}).first()[0]
    assert sorted(new["id"]) == list(range(top + 1, top + 1 + len(new)))
    assert (new["claim_status"] == "claimed").all() and new["sms_sent"].all()
    assert new["voucher_code"].str.fullmatch(r"((IG|FB|TT|X|YT|OTH)-)?\d{6}").all()


@pytest.mark.parametrize("dataset", ["sf01", "odd"])
def test_redemptions_match_sequential_model(spark, request, dataset):
    path = request.getfixturevalue(dataset)
    result = redeem_vouchers(read_table(spark, path, "redemption_requests"),
                             read_table(spark, path, "shops"), read_table(spark, path, "vouchers"),
                             read_table(spark, path, "redemptions"))
    got = {r["request_id"]: (r["outcome"], r["claim_id"], r["shop_id"])
           for r in result.outcomes.collect()}
    expected = models.redemptions(_pd(path, "redemption_requests"), _pd(path, "shops"),
                                  _pd(path, "vouchers"))
    assert got == expected


def test_redemption_rows_and_voucher_flip(spark, sf01):
    result = redeem_vouchers(read_table(spark, sf01, "redemption_requests"),
                             read_table(spark, sf01, "shops"), read_table(spark, sf01, "vouchers"),
                             read_table(spark, sf01, "redemptions"))
    new = result.new_redemptions().toPandas()
    accepted = result.outcomes.filter("outcome = 'redeemed'").count()
    assert len(new) == accepted
    assert new["redemption_id"].is_unique
    assert new["claim_id"].is_unique
    stored_ids = set(_pd(sf01, "redemptions")["redemption_id"])
    assert not stored_ids & set(new["redemption_id"])
    flipped = result.vouchers().filter("claim_status = 'redeemed'").count()
    before = read_table(spark, sf01, "vouchers").filter("claim_status = 'redeemed'").count()
    assert flipped == before + accepted
