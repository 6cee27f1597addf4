"""Shops without a distributor: who gets them, how evenly, and what a second run finds."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from promolake.operators import views
from promolake.operators.assignment import assign_shops_to_distributors, even_shares, poured, with_new_distributors
from promolake.sources.schemas import ALL_SCHEMAS
from promolake.sources.tables import read_table


def table(spark, name, rows):
    fields = ALL_SCHEMAS[name].fieldNames()
    return spark.createDataFrame([tuple(row.get(f) for f in fields) for row in rows], ALL_SCHEMAS[name])


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(0, 50), min_size=1, max_size=8), st.integers(0, 200))
def test_shops_go_to_the_lowest_load_of_their_time(loads, n):
    one_by_one = list(loads)
    for _ in range(n):
        one_by_one[one_by_one.index(min(one_by_one))] += 1
    assert sorted(np.array(loads) + poured(np.array(loads), n)) == sorted(one_by_one)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(0, 90), min_size=6, max_size=6),
       st.lists(st.tuples(st.sets(st.integers(0, 5), min_size=1), st.integers(1, 300)), max_size=6))
def test_overlapping_groups_are_shared_evenly(loads, groups):
    groups = [(np.array(sorted(eligible)), n) for eligible, n in groups]
    taken, after = even_shares(np.array(loads), groups), np.array(loads)
    for (eligible, n), share in zip(groups, taken):
        assert share.sum() == n and (share >= 0).all()
        after[eligible] += share
    for (eligible, _), share in zip(groups, taken):
        assert after[eligible][share > 0].max() < after[eligible].min() + 2


def check_laws(shops, staff):
    """Every open shop has a row, a distributor who sees it and a fair load; the others keep theirs."""
    shops, staff = shops.cache(), staff.cache()
    assigned = assign_shops_to_distributors(shops, staff).cache()
    ids = {r.id for r in staff.select("id").collect()}
    before = {r.id: r for r in shops.collect()}
    got = {r.id: r for r in assigned.collect()}
    assert set(got) == {i for i, r in before.items() if r.rep_id not in ids} and assigned.count() == len(got)
    seen: dict[int, set[int]] = {i: set() for i in got}
    for viewer, shop in views.shops_in_scope(shops.join(assigned.select("id"), "id"), staff).collect():
        seen[shop].add(viewer)
    written = with_new_distributors(shops, assigned).cache()
    after = {r.id: r for r in written.collect()}
    loads = Counter(r.rep_id for r in after.values())
    for i, row in got.items():
        assert row.eligible == len(seen[i])
        assert row.rep_id in seen[i] if seen[i] else row.rep_id is None
        assert not seen[i] or loads[row.rep_id] < min(loads[v] for v in seen[i]) + 2
    assert after == {i: r if i not in got else type(r)(**{**r.asDict(), "rep_id": got[i].rep_id}) for i, r in before.items()}
    again = assign_shops_to_distributors(written, staff).collect()
    assert {r.id for r in again} == {i for i in got if not seen[i]}
    return got


def test_territories_of_different_depth(spark):
    """A province, one of its areas, an area name alone, and staff who see nothing; a third of the shops in one place."""
    roles = ["sales_distributor"] * 6 + ["sales_manager"]
    places = [("West", None, None), ("West", "Coast", "Port"), (None, None, "Port"), ("", "", ""), ("East", "", None), ("West", "Coast", "Port"), ("East", None, None)]
    staff = table(spark, "staff", [{"id": i, "username": f"u{i}", "role": role, "province": p, "region": r, "area": a}
                                   for i, (role, (p, r, a)) in enumerate(zip(roles, places), start=1)])
    where = [("West", "Coast", "Port")] * 3 + [("West", "Hills", "Top"), ("East", "Plain", "Port"), ("East", "Plain", None), ("east", None, ""), (None, None, None)]
    shops = table(spark, "shops", [{"id": i, "shop_id": f"S{i}", "shop_name": "shop", "owner_mobile": "07", "qr_slug": f"s{i}",
                                    "rep_id": [None, 99, 1, 7, None][i % 5], "created_by_rep_id": 3,
                                    **dict(zip(["province", "region", "area"], where[i % 8]))} for i in range(400)])
    got = check_laws(shops, staff)
    assert {r.eligible for r in got.values()} == {0, 1, 2, 4}


@pytest.mark.parametrize("dataset", ["sf01", "odd"])
def test_stored_shops_after_staff_left(spark, request, dataset):
    path = request.getfixturevalue(dataset)
    staff = read_table(spark, path, "staff")
    assert check_laws(read_table(spark, path, "shops"), staff.where(F.col("id") % 3 != 0))


def test_nothing_to_assign(spark):
    shop = {"id": 1, "shop_id": "S", "shop_name": "shop", "owner_mobile": "07", "qr_slug": "s", "province": "West"}
    shops, staff = table(spark, "shops", [shop]), table(spark, "staff", [])
    assert assign_shops_to_distributors(shops.limit(0), staff).collect() == []
    assert [tuple(r) for r in assign_shops_to_distributors(shops, staff).collect()] == [(1, None, 0)]
