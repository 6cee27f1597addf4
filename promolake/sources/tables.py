"""Typed scans of the snapshot tables and request feeds.

Every read declares its schema, so a file with a missing or differently typed
column fails at scan time instead of being coerced, and Catalyst can prune
columns and push filters into the Parquet reader.
"""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from promolake.session import join_path
from promolake.sources.schemas import ALL_SCHEMAS, SNAPSHOT_SCHEMAS


class SchemaMismatch(ValueError):
    """A stored file lacks a declared column or stores it with another type."""


def table_path(base: str, name: str) -> str:
    return join_path(base, f"{name}.parquet")


def check_file_schema(actual: T.StructType, declared: T.StructType, name: str) -> None:
    """Fail when a declared column is missing or has a different type."""
    found = {f.name: f.dataType for f in actual.fields}
    problems = []
    for field in declared.fields:
        if field.name not in found:
            problems.append(f"{field.name} missing")
        elif found[field.name] != field.dataType:
            problems.append(f"{field.name} is {found[field.name].simpleString()}, "
                            f"expected {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def read_table(spark: SparkSession, base: str, name: str, strict: bool = False) -> DataFrame:
    """Scan one table with its declared schema.

    ``strict`` also compares the file footer's schema first (cheap: footers
    only), which turns a silent NULL column into an error.
    """
    schema = ALL_SCHEMAS[name]
    path = table_path(base, name)
    if strict:
        check_file_schema(spark.read.parquet(path).schema, schema, name)
    return spark.read.schema(schema).parquet(path)


@dataclass
class Tables:
    """One consistent version of the operational tables."""

    territories: DataFrame | None = None
    campaigns: DataFrame | None = None
    staff: DataFrame | None = None
    shops: DataFrame | None = None
    vouchers: DataFrame | None = None
    redemptions: DataFrame | None = None
    activity_logs: DataFrame | None = None
    sms_logs: DataFrame | None = None

    def replace(self, **changes) -> "Tables":
        values = {f.name: getattr(self, f.name) for f in fields(self)}
        values.update(changes)
        return Tables(**values)

    def items(self):
        for f in fields(self):
            value = getattr(self, f.name)
            if value is not None:
                yield f.name, value


def load_tables(spark: SparkSession, base: str, names=None, strict: bool = False) -> Tables:
    """Typed scan of the snapshot tables (all of them unless ``names`` is given)."""
    wanted = list(names) if names else list(SNAPSHOT_SCHEMAS)
    return Tables(**{n: read_table(spark, base, n, strict) for n in wanted})


def load_snapshot_tables(spark: SparkSession, base: str, database: str | None = None,
                         write: bool = True) -> DataFrame:
    """Load the eight snapshot tables into managed tables and report row counts.

    Each file is checked against its declared schema first. Rows are kept as
    stored. The returned counts are read back from the managed tables, so
    they equal what was written.
    """
    results = []
    for name in SNAPSHOT_SCHEMAS:
        df = read_table(spark, base, name, strict=True)
        if write:
            target = f"{database}.{name}" if database else name
            df.write.mode("overwrite").format("parquet").saveAsTable(target)
            df = spark.table(target)
        results.append(df.select(F.lit(name).alias("table_name"),
                                 F.count(F.lit(1)).alias("row_count")))
    out = results[0]
    for df in results[1:]:
        out = out.unionByName(df)
    return out
