"""One operational day end to end, published as a consistent snapshot.

Claims, then redemptions, then back-office calls, then the expiry sweep;
each stage's tables are written to the run folder and read back, which
cuts the lineage (a lost executor re-reads a stage instead of replaying the
day) and makes every later stage see one fixed version. Reports are then
computed from the final written snapshot only.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promolake.operators import campaign_admin, messages, reports
from promolake.operators.claims import claim_vouchers
from promolake.operators.columns import code_seed
from promolake.operators.redemptions import redeem_vouchers
from promolake.plans.backoffice import apply_api_requests
from promolake.session import join_path, together
from promolake.sources.schemas import SNAPSHOT_SCHEMAS
from promolake.sources.tables import Tables, load_tables, read_table

DAY_END = datetime(2024, 1, 31)


def write_snapshot(spark: SparkSession, tables: Tables, folder: str,
                   changed: tuple[str, ...] | None = None) -> Tables:
    """Write tables as ``<folder>/<name>.parquet`` and return the re-read version.

    With ``changed`` only those tables are written; the others are already
    reads of an earlier written version and are passed on untouched, so a
    stage never rewrites a large table it did not change.
    """
    def write(name: str, df: DataFrame) -> DataFrame:
        path = join_path(folder, f"{name}.parquet")
        df.select(*SNAPSHOT_SCHEMAS[name].fieldNames()).write.mode("overwrite").parquet(path)
        return spark.read.schema(SNAPSHOT_SCHEMAS[name]).parquet(path)

    new = {name: df for name, df in tables.items() if changed is None or name in changed}
    return tables.replace(**dict(zip(new, together(spark, *(partial(write, *item) for item in new.items())))))


def _counts(df: DataFrame, job: str) -> DataFrame:
    return df.groupBy("outcome").agg(F.countDistinct("request_id").alias("requests")).select(
        F.lit(job).alias("job"), "outcome", "requests")


def daily_lifecycle_run(spark: SparkSession, snapshot: str, feeds: str, folder: str,
                        as_of=DAY_END) -> DataFrame:
    """Run the day and write ``stage-*`` snapshots, the final snapshot and reports under ``folder``.

    Returns requests per (job, outcome).
    """
    seed = code_seed(spark)
    t = load_tables(spark, snapshot)

    def save(df: DataFrame, *place: str) -> Callable:
        return partial(df.write.mode("overwrite").parquet, join_path(folder, *place))

    claims = claim_vouchers(read_table(spark, feeds, "claim_requests"), t.campaigns, t.vouchers, seed=seed)
    *_, t = together(
        spark, save(claims.outcomes, "outcomes", "claims"), save(messages.claim_messages(claims), "outbox", "claims"),
        partial(write_snapshot, spark, t.replace(vouchers=claims.vouchers()), join_path(folder, "stage-1"), ("vouchers",)))

    scans = redeem_vouchers(read_table(spark, feeds, "redemption_requests"), t.shops, t.vouchers,
                            t.redemptions, seed=seed)
    *_, t = together(
        spark, save(scans.outcomes, "outcomes", "redemptions"), save(messages.redemption_messages(scans), "outbox", "redemptions"),
        partial(write_snapshot, spark, t.replace(vouchers=scans.vouchers(), redemptions=scans.redemptions()),
                join_path(folder, "stage-2"), ("vouchers", "redemptions")))

    office = apply_api_requests(read_table(spark, feeds, "api_requests"), t)
    *_, t = together(
        spark, save(office.outcomes, "outcomes", "back_office"), save(office.outbox, "outbox", "shops"),
        partial(write_snapshot, spark, office.tables, join_path(folder, "stage-3"),
                ("campaigns", "staff", "shops", "vouchers", "redemptions", "activity_logs")))

    swept = campaign_admin.auto_expire(t.campaigns, t.vouchers, as_of)
    final = write_snapshot(spark, t.replace(campaigns=swept.campaigns, vouchers=swept.vouchers),
                           join_path(folder, "snapshot"))

    together(
        spark, save(reports.executive_summary(final.vouchers, final.campaigns), "reports", "executive_summary"),
        save(reports.campaign_performance(final.campaigns, final.vouchers), "reports", "campaign_performance"),
        save(reports.platform_performance(final.vouchers), "reports", "platform_performance"),
        save(reports.daily_trend(final.vouchers, as_of), "reports", "daily_trend"),
        save(reports.location_redemptions(final.redemptions, final.shops), "reports", "location_redemptions"))

    out = spark.read.parquet(join_path(folder, "outcomes", "claims"))
    summary = _counts(out, "claims")
    summary = summary.unionByName(_counts(spark.read.parquet(join_path(folder, "outcomes", "redemptions")),
                                          "redemptions"))
    office_out = spark.read.parquet(join_path(folder, "outcomes", "back_office"))
    summary = summary.unionByName(
        office_out.groupBy("route", "outcome").agg(F.countDistinct("request_id").alias("requests"))
        .select(F.col("route").alias("job"), "outcome", "requests"))
    return summary
