"""Claim and redemption jobs run continuously on their feeds."""

from __future__ import annotations

from dataclasses import replace

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from promolake.operators.claims import claim_vouchers
from promolake.operators.columns import code_seed
from promolake.operators.redemptions import redeem_vouchers
from promolake.plans.published import step
from promolake.session import join_path
from promolake.sources.schemas import CLAIM_REQUESTS, REDEMPTION_REQUESTS, REDEMPTIONS, VOUCHERS
from promolake.sources.tables import read_table
from promolake.streaming.batches import (BATCH, REQUEST_BYTES, committed, file_stream, read_batches, run_to_end,
                                         write_batch)

ARRIVAL_ORDER = ("received_at", "request_id")

CLAIM_OUTCOMES = T.StructType([T.StructField("request_id", T.LongType()),
                               T.StructField("outcome", T.StringType()),
                               T.StructField("campaign_id", T.StringType()),
                               T.StructField("claim_id", T.StringType())])
REDEMPTION_OUTCOMES = T.StructType([T.StructField("request_id", T.LongType()),
                                    T.StructField("outcome", T.StringType()),
                                    T.StructField("claim_id", T.StringType()),
                                    T.StructField("shop_id", T.StringType())])
FLIPS = T.StructType([T.StructField("voucher_id", T.LongType())])


def current_vouchers(spark: SparkSession, snapshot: str, state: str, before: int | None = None) -> DataFrame:
    """Snapshot vouchers plus committed new ones, with committed redemptions flipped."""
    base = read_table(spark, snapshot, "vouchers")
    claim_out = read_batches(spark, state, "claim_outcomes", CLAIM_OUTCOMES, before)
    new = committed(read_batches(spark, state, "new_vouchers", VOUCHERS, before), claim_out).drop(BATCH)
    red_out = read_batches(spark, state, "redemption_outcomes", REDEMPTION_OUTCOMES, before)
    flips = committed(read_batches(spark, state, "voucher_flips", FLIPS, before), red_out) \
        .select("voucher_id").distinct()
    v = base.unionByName(new)
    v = v.join(flips, v["id"] == flips["voucher_id"], "left")
    return v.select(*[F.when(F.col("voucher_id").isNotNull(), F.lit("redeemed")).otherwise(F.col(c)).alias(c)
                      if c == "claim_status" else F.col(c) for c in base.columns])


def current_redemptions(spark: SparkSession, snapshot: str, state: str, before: int | None = None) -> DataFrame:
    base = read_table(spark, snapshot, "redemptions")
    out = read_batches(spark, state, "redemption_outcomes", REDEMPTION_OUTCOMES, before)
    new = committed(read_batches(spark, state, "new_redemptions", REDEMPTIONS, before), out).drop(BATCH)
    return base.unionByName(new)


def claim_batch_handler(spark: SparkSession, snapshot: str, state: str):
    """``foreachBatch`` body: apply the claim job to one batch against the state so far."""
    campaigns = read_table(spark, snapshot, "campaigns")
    seed = code_seed(spark)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        seen = read_batches(spark, state, "claim_outcomes", CLAIM_OUTCOMES, batch_id).select("request_id")
        fresh = batch.join(seen, "request_id", "left_anti")
        vouchers = current_vouchers(spark, snapshot, state, batch_id)
        result = claim_vouchers(fresh, campaigns, vouchers, seed=seed, order=ARRIVAL_ORDER)
        result = replace(result, minted=step(result.minted, "minted-claims"))
        write_batch(result.new_vouchers().drop("source_request_id"), state, "new_vouchers", batch_id)
        write_batch(result.outcomes, state, "claim_outcomes", batch_id)
        batch.unpersist()
        # Everything this batch persisted is written now; free it before the next one.
        spark.catalog.clearCache()

    return handle


def redemption_batch_handler(spark: SparkSession, snapshot: str, state: str):
    shops = read_table(spark, snapshot, "shops")
    seed = code_seed(spark)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        seen = read_batches(spark, state, "redemption_outcomes", REDEMPTION_OUTCOMES, batch_id) \
            .select("request_id")
        fresh = batch.join(seen, "request_id", "left_anti")
        vouchers = current_vouchers(spark, snapshot, state, batch_id)
        redemptions = current_redemptions(spark, snapshot, state, batch_id)
        result = redeem_vouchers(fresh, shops, vouchers, redemptions, seed=seed, order=ARRIVAL_ORDER)
        result = replace(result, accepted=step(result.accepted, "accepted-scans"))
        new = result.new_redemptions().select(*REDEMPTIONS.fieldNames())
        write_batch(new, state, "new_redemptions", batch_id)
        write_batch(result.accepted.select(F.col("__vid").alias("voucher_id")), state, "voucher_flips",
                    batch_id)
        write_batch(result.outcomes, state, "redemption_outcomes", batch_id)
        batch.unpersist()
        # Everything this batch persisted is written now; free it before the next one.
        spark.catalog.clearCache()

    return handle


def run_claim_stream(spark: SparkSession, snapshot: str, source: str, state: str,
                     file_glob: str | None = None, trigger: dict | None = None) -> DataFrame:
    """Apply claims as their files arrive; returns every committed claim outcome."""
    stream = file_stream(spark, source, CLAIM_REQUESTS, file_glob, REQUEST_BYTES)
    run_to_end(stream, claim_batch_handler(spark, snapshot, state), join_path(state, "_claims_checkpoint"),
               trigger)
    return read_batches(spark, state, "claim_outcomes", CLAIM_OUTCOMES).drop(BATCH)


def run_redemption_stream(spark: SparkSession, snapshot: str, source: str, state: str,
                          file_glob: str | None = None, trigger: dict | None = None) -> DataFrame:
    """Apply shop scans as their files arrive; returns every committed redemption outcome."""
    stream = file_stream(spark, source, REDEMPTION_REQUESTS, file_glob, REQUEST_BYTES)
    run_to_end(stream, redemption_batch_handler(spark, snapshot, state),
               join_path(state, "_redemptions_checkpoint"), trigger)
    return read_batches(spark, state, "redemption_outcomes", REDEMPTION_OUTCOMES).drop(BATCH)
