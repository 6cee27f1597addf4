"""Bring rows written under an older table layout to the current one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promolake.sources.schemas import SNAPSHOT_SCHEMAS

# Defaults of columns added after the first layout; every other added column
# defaults to NULL.
ADDED_COLUMN_DEFAULTS = {
    ("vouchers", "sms_sent"): False,
    ("staff", "permissions"): "{}",
}


def conform_schema(df: DataFrame, table: str) -> DataFrame:
    """Select the current columns in order and type, filling absent ones with defaults.

    Present columns keep their values (cast to the declared type, which is
    a no-op for data already in that type); an already current table comes
    back unchanged.
    """
    schema = SNAPSHOT_SCHEMAS[table]
    present = set(df.columns)
    cols = []
    for field in schema.fields:
        if field.name in present:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            default = ADDED_COLUMN_DEFAULTS.get((table, field.name))
            cols.append(F.lit(default).cast(field.dataType).alias(field.name))
    return df.select(*cols)
