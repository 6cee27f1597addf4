"""Shops of the same owner, found through shared phone, identity and business numbers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promolake.functions.mobiles import local_mobile
from promolake.plans.published import step

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _number(c: str) -> Column:
    return F.translate(F.regexp_replace(F.coalesce(c, F.lit("")), r"(?U)^\s+|\s+\z", ""), UPPER, LOWER)


def shared_numbers(shops: DataFrame) -> DataFrame:
    """(id, root): links from each shop to the first shop with one of its numbers.

    A number held by many shops gives one link for each, never their pairs.
    """
    numbers = F.array(*[F.struct(F.lit(kind).alias("kind"), value.alias("value")) for kind, value in
                        (("phone", local_mobile("owner_mobile")), ("identity", _number("nic_number")), ("business", _number("br_number")))])
    held = shops.select("id", F.explode(numbers).alias("number")).where("number.value != ''")
    roots = held.groupBy("number").agg(F.min("id").alias("root"), F.count("*").alias("shops")).where("shops > 1").select("number", "root")
    return held.join(roots, "number").where("id != root").select("id", "root").distinct()


def connected(links: DataFrame) -> DataFrame:
    """(id, group_id): the smallest id that links (id, root) lead to, for every linked id.

    Each round hangs every group's root below the smallest root next to it,
    then lets ids point to their root's root, so long chains shrink fast.
    Rounds are written, so a lost executor costs one round at most.
    """
    links = step(links, "owner-links")
    parents = step(links.select("id").union(links.select("root")).distinct().select("id", F.col("id").alias("group_id")), "owner-groups")
    while True:
        one = parents.toDF("id", "a")
        ends = links.join(one, "id").join(parents.toDF("root", "b"), "root").where("a != b")
        lower = step(ends.groupBy(F.greatest("a", "b").alias("group_id")).agg(F.min(F.least("a", "b")).alias("next")), "owner-merges")
        if lower.isEmpty():
            return parents
        # Roots only ever hang below smaller ones; follow them to the end, on the few roots alone.
        while True:
            further = lower.join(lower.toDF("next", "after"), "next", "left")
            moved = step(further.select("group_id", F.coalesce("after", "next").alias("next"), F.col("after").isNotNull().alias("moved")), "owner-merges")
            lower = moved.select("group_id", "next")
            if moved.where("moved").isEmpty():
                break
        parents = step(parents.join(lower, "group_id", "left").select("id", F.coalesce("next", "group_id").alias("group_id")), "owner-groups")


def shop_owner_groups(shops: DataFrame) -> DataFrame:
    """(id, group_id, shops): the smallest shop id of each shop's group, and the group's size."""
    grouped = (shops.select("id").join(connected(shared_numbers(shops)), "id", "left")
               .select("id", F.coalesce("group_id", "id").alias("group_id")))
    sizes = grouped.groupBy("group_id").agg(F.count("*").alias("shops"))
    return grouped.join(sizes, "group_id").select("id", "group_id", "shops")
