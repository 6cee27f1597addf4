"""Allocation of shop ids, employee ids and QR slugs for new rows.

Numbering continues after the highest existing number per prefix (numeric,
not text order) in (ts, request_id) order. Ranks come from the distributed
numbering in ``ranking`` so a prefix holding most requests is still spread
over many tasks.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from promolake.functions import roles
from promolake.functions.codes import padded_number
from promolake.functions.locations import location_prefix
from promolake.operators.ranking import with_rank_within

def _order():
    return [F.col("ts").asc(), F.col("request_id").asc()]

# The per-family allocator runs in Python workers; ship it by value so the
# workers need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _continue_numbering(requests: DataFrame, existing: DataFrame, head: str) -> DataFrame:
    """``requests(request_id, ts, __prefix)`` + ``existing(__prefix, __num)`` → next numbers."""
    top = existing.groupBy("__prefix").agg(F.max("__num").alias("__top"))
    ranked = with_rank_within(requests, ["__prefix"], _order(), name="__rank")
    j = ranked.join(top, "__prefix", "left")
    n = F.coalesce(F.col("__top"), F.lit(0).cast("decimal(38,0)")) + F.col("__rank")
    return j.select("request_id", F.concat(F.lit(head), F.col("__prefix"), padded_number(n))
                    .alias("__id"))


def assign_shop_ids(registrations: DataFrame, shops: DataFrame) -> DataFrame:
    """``SHP-<territory code>-NNNNNN`` for each registration (request_id, ts, province, region)."""
    reqs = registrations.select(
        "request_id", "ts",
        F.concat(location_prefix("province", "region"), F.lit("-")).alias("__prefix"))
    parsed = shops.select(
        F.regexp_extract("shop_id", r"^SHP-(.*-)([0-9]+)$", 1).alias("__prefix"),
        F.regexp_extract("shop_id", r"^SHP-(.*-)([0-9]+)$", 2).alias("__digits"))
    existing = (parsed.filter(F.col("__digits") != "")
                .select("__prefix", F.col("__digits").try_cast("decimal(38,0)").alias("__num"))
                .join(reqs.select("__prefix").distinct(), "__prefix", "left_semi"))
    return _continue_numbering(reqs, existing, "SHP-").select(
        "request_id", F.col("__id").alias("shop_id"))


def employee_prefix(role, province, region):
    """'SD-<territory code>-' for distributors, else the role's fixed prefix."""
    r = F.col(role) if isinstance(role, str) else role
    return F.when(r == "sales_distributor",
                  F.concat(F.lit("SD-"), location_prefix(province, region), F.lit("-"))
                  ).otherwise(roles.role_prefix(r))


def assign_employee_ids(requests: DataFrame, staff: DataFrame) -> DataFrame:
    """Employee ids for new accounts (request_id, ts, role, province, region)."""
    reqs = (requests.filter(roles.is_current_role("role"))
            .select("request_id", "ts",
                    employee_prefix("role", "province", "region").alias("__prefix")))
    parsed = staff.select(
        F.regexp_extract("employee_id", r"^(.*-)([0-9]+)$", 1).alias("__prefix"),
        F.regexp_extract("employee_id", r"^(.*-)([0-9]+)$", 2).alias("__digits"))
    existing = (parsed.filter(F.col("__digits") != "")
                .select("__prefix", F.col("__digits").try_cast("decimal(38,0)").alias("__num"))
                .join(reqs.select("__prefix").distinct(), "__prefix", "left_semi"))
    return _continue_numbering(reqs, existing, "").select(
        "request_id", F.col("__id").alias("employee_id"))


def slug_base(name) -> F.Column:
    """Lower-case, each run outside a-z0-9 becomes '-', edge dashes removed."""
    n = F.col(name) if isinstance(name, str) else name
    dashed = F.regexp_replace(F.lower(F.coalesce(n, F.lit(""))), "[^a-z0-9]+", "-")
    return F.regexp_replace(dashed, "^-+|-+$", "")


def slug_family(slug) -> F.Column:
    """A slug with all trailing '-digits' groups removed; only slugs of one family can collide."""
    s = F.col(slug) if isinstance(slug, str) else slug
    return F.regexp_replace(s, "(-[0-9]+)+$", "")


_SLUG_OUT = T.StructType([T.StructField("request_id", T.LongType()),
                          T.StructField("qr_slug", T.StringType())])


def _allocate_family(requests: pd.DataFrame, existing: pd.DataFrame) -> pd.DataFrame:
    """Allocate slugs of one family in request order, exactly as one-at-a-time inserts would."""
    if requests.empty:
        return pd.DataFrame({"request_id": pd.Series([], dtype="int64"),
                             "qr_slug": pd.Series([], dtype="object")})
    taken = set(existing["qr_slug"].tolist())
    next_k: dict[str, int] = {}
    out_ids, out_slugs = [], []
    for rid, base in requests.sort_values(["ts", "request_id"])[["request_id", "base"]].itertuples(
            index=False):
        k = next_k.get(base, 0)
        while True:
            candidate = base if k == 0 else f"{base}-{k}"
            if candidate not in taken:
                break
            k += 1
        taken.add(candidate)
        next_k[base] = k
        out_ids.append(rid)
        out_slugs.append(candidate)
    return pd.DataFrame({"request_id": pd.Series(out_ids, dtype="int64"),
                         "qr_slug": pd.Series(out_slugs, dtype="object")})


def assign_unique_slugs(registrations: DataFrame, shops: DataFrame) -> DataFrame:
    """First free slug of base, base-1, base-2, … per registration (request_id, ts, shop_name).

    Candidates of one base always stay inside its family, so requests and
    existing slugs are co-grouped by family and each family is allocated in
    order by one pandas task; different families never interact.
    """
    reqs = registrations.select("request_id", "ts", slug_base("shop_name").alias("base")) \
        .withColumn("family", slug_family("base"))
    existing = (shops.select("qr_slug").filter(F.col("qr_slug").isNotNull())
                .withColumn("family", slug_family("qr_slug"))
                .join(reqs.select("family").distinct(), "family", "left_semi"))
    return (reqs.groupBy("family").cogroup(existing.groupBy("family"))
            .applyInPandas(_allocate_family, _SLUG_OUT))
