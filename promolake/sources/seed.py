"""Idempotent bulk loading of seed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promolake.operators.views import resolve_identity


def insert_shops_if_absent(shops: DataFrame, seed: DataFrame, staff: DataFrame) -> DataFrame:
    """Shops with every seed row whose keys are new appended.

    ``seed`` has the shop columns plus ``rep_ref`` (a username or employee
    id). A seed row is skipped when an existing shop or a lower-id seed row
    has the same shop_id or qr_slug. Both rep columns of an inserted row are
    the staff member matched by ``rep_ref`` (lowest id), else NULL. Loading
    the same seed again adds nothing.
    """
    existing_ids = shops.select(F.col("shop_id").alias("__e1")).distinct()
    existing_slugs = shops.select(F.col("qr_slug").alias("__e2")).distinct()
    first_by_id = seed.groupBy(F.col("shop_id").alias("__k1")).agg(F.min("id").alias("__m1"))
    first_by_slug = seed.groupBy(F.col("qr_slug").alias("__k2")).agg(F.min("id").alias("__m2"))
    s = (seed.join(existing_ids, F.col("shop_id") == F.col("__e1"), "left_anti")
         .join(existing_slugs, F.col("qr_slug") == F.col("__e2"), "left_anti")
         .join(first_by_id, F.col("shop_id") == F.col("__k1"))
         .join(first_by_slug, F.col("qr_slug") == F.col("__k2"))
         .filter((F.col("id") == F.col("__m1")) & (F.col("id") == F.col("__m2"))))
    reps = resolve_identity(s.select("id", F.col("rep_ref").alias("identifier")), staff).select(
        F.col("id").alias("__sid"), F.col("user_id").alias("__rep"))
    s = s.join(reps, F.col("id") == F.col("__sid"), "left")
    new = s.select(*[F.col("__rep").alias(c) if c in ("rep_id", "created_by_rep_id") else F.col(c)
                     for c in shops.columns])
    return shops.unionByName(new)
