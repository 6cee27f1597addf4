"""Distributors for shops that have none, shared evenly within territories.

Shops are grouped by the places that distributors are assigned to. There are
no more such groups than territories in the staff table, so how many shops of
each group a distributor takes is settled on counts alone. The shops are then
numbered by group in a distributed sort, and each number has its taker.
"""

from __future__ import annotations

from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promolake.operators.ranking import with_position

PLACES = ["province", "region", "area"]


def poured(loads: np.ndarray, n: int) -> np.ndarray:
    """How many of ``n`` shops each distributor takes if every one goes to the lowest load of its time."""
    order = np.argsort(loads, kind="stable")
    rising = loads[order]
    lift = np.arange(1, len(rising) + 1) * rising - np.cumsum(rising)  # shops that raise all lower loads to this one
    takers = int(np.searchsorted(lift, n, side="right"))
    level, over = divmod(int(rising[:takers].sum()) + n, takers)
    taken = np.zeros(len(loads), np.int64)
    taken[order[:takers]] = level - rising[:takers]
    taken[order[:over]] += 1
    return taken


def even_shares(loads: np.ndarray, groups: list[tuple[np.ndarray, int]]) -> list[np.ndarray]:
    """Shops that each eligible distributor takes of each group (eligible distributors, number of shops).

    Groups are poured again until none has a taker whose load exceeds that of
    another eligible distributor by two or more. Each time the sum of squared
    loads falls, so this ends.
    """
    loads = loads.copy()
    taken = [np.zeros(len(eligible), np.int64) for eligible, _ in groups]
    uneven = True
    while uneven:
        uneven = False
        for i, (eligible, n) in enumerate(groups):
            held = loads[eligible]
            if taken[i].any() and held[taken[i] > 0].max() < held.min() + 2:
                continue
            loads[eligible] -= taken[i]
            taken[i] = poured(loads[eligible], n)
            loads[eligible] += taken[i]
            uneven = True
    return taken


def assign_shops_to_distributors(shops: DataFrame, staff: DataFrame) -> DataFrame:
    """(id, rep_id, eligible) of each shop whose distributor is missing or no longer on the staff.

    ``eligible`` counts the sales distributors whose province, region and
    area, as far as given, are those of the shop; ``rep_id`` is one of them,
    or null if there are none. Shops that a distributor has already count
    towards their load.
    """
    counts = shops.groupBy(F.col("rep_id").alias("id")).agg(F.count("*").alias("load"))
    named = staff.where("role = 'sales_distributor'").select("id", *[F.nullif(F.col(p), F.lit("")).alias(p) for p in PLACES])
    reps = named.join(counts, "id", "left").fillna(0, ["load"]).orderBy("id").toPandas()  # part of the staff table

    members: dict[tuple, list[int]] = {}
    for i, place in enumerate(reps[PLACES].itertuples(index=False, name=None)):
        members.setdefault(tuple(p if isinstance(p, str) else None for p in place), []).append(i)
    members.pop((None, None, None), None)

    # A place that no distributor names says nothing about who is eligible.
    known = {p: sorted({place[i] for place in members if place[i]}) for i, p in enumerate(PLACES)}
    open_shops = (shops.join(staff.select(F.col("id").alias("rep_id")), "rep_id", "left_anti")
                  .select("id", *[F.when(F.col(p).isin(known[p]), F.col(p)).alias(p) for p in PLACES]))
    groups = []
    for *place, n in open_shops.groupBy(*PLACES).agg(F.count("*")).orderBy(*PLACES).collect():
        territories = set(product(*({p, None} for p in place)))
        groups.append((np.array(sorted(i for t in territories for i in members.get(t, [])), np.int64), n))

    shares = iter(even_shares(reps["load"].to_numpy(np.int64), [g for g in groups if len(g[0])]))
    takers, sizes, eligible = [], [], []
    for among, n in groups:
        takers.append(reps["id"].to_numpy(np.int64)[among] if len(among) else np.zeros(1, np.int64))
        sizes.append(next(shares) if len(among) else np.array([n]))
        eligible.append(np.full(len(takers[-1]), len(among)))
    if not groups:
        return open_shops.select("id", F.lit(None).cast("long").alias("rep_id"), F.lit(0).cast("long").alias("eligible"))
    shared = shops.sparkSession.sparkContext.broadcast(
        (np.cumsum(np.concatenate(sizes)), np.concatenate(takers), np.concatenate(eligible)))

    @F.pandas_udf("rep_id long, eligible long")
    def taker(position: pd.Series) -> pd.DataFrame:
        ends, ids, counts = shared.value
        at = np.searchsorted(ends, position)
        return pd.DataFrame({"rep_id": ids[at], "eligible": counts[at]})

    numbered = with_position(open_shops, [F.col(c) for c in [*PLACES, "id"]])
    return (numbered.select("id", taker("position").alias("given"))
            .select("id", F.when(F.col("given.eligible") > 0, F.col("given.rep_id")).alias("rep_id"), "given.eligible"))


def with_new_distributors(shops: DataFrame, assigned: DataFrame) -> DataFrame:
    """All shops, those of ``assigned`` with their new distributor; who registered a shop stays."""
    new = assigned.select("id", F.col("rep_id").alias("__rep"), F.lit(True).alias("__open"))
    rep = F.when(F.col("__open"), F.col("__rep")).otherwise(F.col("rep_id"))
    return shops.join(new, "id", "left").withColumn("rep_id", rep).select(*shops.columns)
