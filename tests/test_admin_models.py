"""Sequential allocation rules (slugs, renames) against plain loops."""

from __future__ import annotations

import json
import os

import pandas as pd
import pytest

from promolake.operators.identifiers import assign_unique_slugs
from promolake.operators.shop_admin import shop_registrations
from promolake.operators.staff_admin import rename_staff
from promolake.sources.tables import read_table
from tests import models


def test_slug_rules_on_small_rows(spark):
    regs = spark.createDataFrame(
        [(1, "2024-01-01 00:00:01", "A"), (2, "2024-01-01 00:00:02", "A"),
         (3, "2024-01-01 00:00:03", "A 1"), (4, "2024-01-01 00:00:04", "Café & Co."),
         (5, "2024-01-01 00:00:05", "!!!"), (6, "2024-01-01 00:00:06", None),
         (7, "2024-01-01 00:00:07", "shop")],
        "request_id long, ts string, shop_name string").selectExpr(
        "request_id", "CAST(ts AS TIMESTAMP_NTZ) AS ts", "shop_name")
    shops = spark.createDataFrame([("shop",), ("shop-1",), ("-1",)], "qr_slug string")
    got = {r["request_id"]: r["qr_slug"] for r in assign_unique_slugs(regs, shops).collect()}
    assert got == {1: "a", 2: "a-1", 3: "a-1-1", 4: "caf-co", 5: "", 6: "-2", 7: "shop-2"}


@pytest.mark.parametrize("dataset", ["sf01", "odd"])
def test_slugs_match_sequential_loop(spark, request, dataset):
    path = request.getfixturevalue(dataset)
    regs = shop_registrations(read_table(spark, path, "api_requests")).filter("NOT __missing")
    shops = read_table(spark, path, "shops")
    got = {r["request_id"]: r["qr_slug"]
           for r in assign_unique_slugs(regs.select("request_id", "ts", "shop_name"), shops).collect()}
    rows = [(r["request_id"], r["ts"], r["shop_name"]) for r in regs.collect()]
    existing = set(pd.read_parquet(os.path.join(path, "shops.parquet"))["qr_slug"])
    assert got == models.slugs(rows, existing)


def _update_me(path):
    api = pd.read_parquet(os.path.join(path, "api_requests.parquet"))
    api = api[api.route == "users.update_me"].drop_duplicates("request_id")
    out = []
    for r in api.to_dict("records"):
        try:
            body = json.loads(r["body"])
            name = body.get("display_name") if isinstance(body, dict) else None
        except ValueError:
            name = None
        actor = None if pd.isna(r["actor_id"]) else int(r["actor_id"])
        out.append({"request_id": r["request_id"], "ts": r["ts"], "actor_id": actor,
                    "name": name if isinstance(name, str) else None})
    return out


@pytest.mark.parametrize("dataset", ["sf01", "odd"])
def test_renames_match_sequential_loop(spark, request, dataset):
    path = request.getfixturevalue(dataset)
    result = rename_staff(read_table(spark, path, "api_requests"), read_table(spark, path, "staff"))
    got = {r["request_id"]: (r["outcome"], r["username"]) for r in result.outcomes.collect()}
    staff = pd.read_parquet(os.path.join(path, "staff.parquet")).to_dict("records")
    assert got == models.renames(_update_me(path), staff)


def test_rename_chain_needs_several_rounds(spark):
    # Made-up staff and requests: B can take 'x' only after A has left it,
    # and A leaves it only once C's earlier claim on 'y' has failed.
    staff = spark.createDataFrame(
        [(1, "x"), (2, "b"), (3, "c"), (4, "y")], "id long, username string")
    reqs = spark.createDataFrame(
        [(1, "2024-01-01 00:00:01", 3, '{"display_name": "y"}'),
         (2, "2024-01-01 00:00:02", 1, '{"display_name": "z"}'),
         (3, "2024-01-01 00:00:03", 2, '{"display_name": "z"}'),
         (4, "2024-01-01 00:00:04", 2, '{"display_name": "b"}'),
         (5, "2024-01-01 00:00:05", 1, '{"display_name": "x"}'),
         (6, "2024-01-01 00:00:06", 9, '{"display_name": "q"}')],
        "request_id long, ts string, actor_id long, body string").selectExpr(
        "request_id", "CAST(ts AS TIMESTAMP_NTZ) AS ts", "ts AS received_at", "actor_id",
        "'users.update_me' AS route", "CAST(NULL AS STRING) AS target", "body")
    got = {r["request_id"]: (r["outcome"], r["username"])
           for r in rename_staff(reqs, staff).outcomes.collect()}
    assert got == {1: ("name_taken", "c"), 2: ("renamed", "x"), 3: ("name_taken", "b"),
                   4: ("unchanged", "b"), 5: ("renamed", "x"), 6: ("not_found", None)}
