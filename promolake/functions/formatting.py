"""Display formatting of report values for exports, with native expressions.

Values are rounded half-up first (exact decimals), then formatted, so the
formatter's own rounding never applies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def csv_quote(c) -> Column:
    """Always-quoted CSV field: NULL → "", inner quotes doubled."""
    v = F.coalesce(_col(c).cast("string"), F.lit(""))
    return F.concat(F.lit('"'), F.replace(v, F.lit('"'), F.lit('""')), F.lit('"'))


def csv_line(*cols) -> Column:
    return F.concat_ws(",", *[csv_quote(c) for c in cols])


def thousands(c, decimals: int = 0) -> Column:
    """'1,234' or '1,234.50' from an already rounded number."""
    return F.format_number(F.round(_col(c).cast("decimal(38,10)"), decimals), decimals)


def fixed(c, decimals: int = 2, missing: str = "N/A") -> Column:
    """Fixed decimals (half-up) or the placeholder for an undefined value."""
    v = F.round(_col(c).cast("decimal(38,10)"), decimals).cast(f"decimal(38,{decimals})").cast("string")
    return F.coalesce(v, F.lit(missing))


def day_first_date(c, missing: str = "N/A") -> Column:
    return F.coalesce(F.date_format(_col(c), "dd/MM/yyyy"), F.lit(missing))


def long_date(c) -> Column:
    return F.date_format(_col(c), "dd MMMM yyyy")


def limit_text(c) -> Column:
    """A voucher limit, or 'Unlimited' when NULL or 0."""
    v = _col(c)
    return F.when(v.isNull() | (v == 0), F.lit("Unlimited")).otherwise(v.cast("string"))


def place_text(c) -> Column:
    v = _col(c)
    return F.when(v.isNull() | (v == ""), F.lit("Unknown")).otherwise(v)


def text_or_blank(c) -> Column:
    return F.coalesce(_col(c).cast("string"), F.lit(""))


def format_campaign_rows(performance: DataFrame, financials: DataFrame) -> DataFrame:
    """Campaign performance and finance as display strings, one row per campaign.

    ``csv`` is the whole row as a line of quoted fields.
    """
    j = performance.join(financials, "campaign_id")
    rows = j.select(
        F.col("campaign_id"),
        text_or_blank("campaign_name").alias("campaign_name"),
        place_text("status").alias("status"),
        place_text("objective").alias("objective"),
        place_text("target_audience").alias("target_audience"),
        day_first_date("start_date").alias("start_date"),
        day_first_date("end_date").alias("end_date"),
        F.coalesce(F.col("duration_days").cast("string"), F.lit("N/A")).alias("duration_days"),
        fixed(F.coalesce(F.col("budget"), F.lit(0))).alias("budget"),
        fixed("value").alias("voucher_value"),
        limit_text("voucher_limit").alias("voucher_limit"),
        thousands("claims").alias("claims"),
        thousands("redeemed").alias("redeemed"),
        thousands("pending").alias("pending"),
        thousands("expired").alias("expired"),
        fixed(F.coalesce(F.col("conversion_rate"), F.lit(0.0)), 1).alias("conversion_rate"),
        fixed("money_spent").alias("money_spent"),
        fixed("budget_pct", 1).alias("budget_pct"),
        fixed("cpa").alias("cpa"),
        fixed("liability").alias("liability"),
        F.col("redeemed").alias("__redeemed"))
    return rows.withColumn("csv", csv_line(*[c for c in rows.columns if c != "__redeemed"]))
