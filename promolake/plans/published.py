"""Results of one job, written side by side as tables of a run folder."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promolake.session import join_path, new_work_dir, together
from promolake.sources.schemas import SNAPSHOT_SCHEMAS
from promolake.sources.tables import table_path

MANIFEST = "published"  # lists the tables of a run; written last, so a folder without it is not complete


def written(df: DataFrame, path: str) -> DataFrame:
    """The frame written to ``path`` and read back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def step(df: DataFrame, label: str) -> DataFrame:
    """Rows that several results are made from, written once to a folder of their own."""
    return written(df, join_path(new_work_dir(df.sparkSession, label), "rows"))


def publish(spark: SparkSession, label: str, result: str, **tables: DataFrame) -> DataFrame:
    """Write all ``tables`` to a new run folder and return the one named ``result`` as read back.

    Operational tables are written whole, in their declared column order:
    the stored rows with the job's changes.
    """
    folder = new_work_dir(spark, label)

    def write(name: str) -> DataFrame:
        df = tables[name]
        columns = SNAPSHOT_SCHEMAS[name].fieldNames() if name in SNAPSHOT_SCHEMAS else df.columns
        return written(df.select(*columns), table_path(folder, name))

    back = dict(zip(tables, together(spark, *(partial(write, name) for name in tables))))
    names = F.explode(F.array(*map(F.lit, tables))).alias("table_name")
    spark.range(1, numPartitions=1).select(names).write.parquet(table_path(folder, MANIFEST))
    return back[result]
