"""CSV exports written as single ordered text files.

Each report section is a DataFrame of ``(section, line_no, line)``; lines
are fully quoted CSV. Sections are unioned, sorted (a distributed range
sort) and written through one final task so the file keeps its order, with
a UTF-8 byte order mark, CRLF line ends and a dated name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promolake.functions.formatting import (csv_line, day_first_date, format_campaign_rows, place_text,
                                            text_or_blank, thousands)
from promolake.functions.times import DEFAULT_AS_OF, as_datetime
from promolake.operators import reports, views
from promolake.operators.ranking import with_position, with_small_position
from promolake.session import join_path, new_work_dir
from promolake.sources.tables import Tables

BOM = "﻿"
DEFAULT_TITLE = "Promotion ROI report"


def _lines(spark: SparkSession, section: int, texts: list[str]) -> DataFrame:
    rows = [(section, i + 1, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "section int, line_no long, line string")


def _quoted(*values: str) -> str:
    return ",".join('"' + v.replace('"', '""') + '"' for v in values)


def _section(df: DataFrame, section: int, order, line) -> DataFrame:
    numbered = with_small_position(df.select("*", line.alias("__line")), order, name="__n")
    return numbered.select(F.lit(section).alias("section"), (F.col("__n") + 2).alias("line_no"),
                           F.col("__line").alias("line"))


def join_parts(spark: SparkSession, parts: str, path: str) -> None:
    """Copy the part files of a folder, in name order, into the one file ``path``.

    Bytes go from file to file in small blocks, so that any size will do.
    """
    hadoop, settings = spark._jvm.org.apache.hadoop, spark._jsc.hadoopConfiguration()
    source, target = hadoop.fs.Path(parts), hadoop.fs.Path(path)
    files = source.getFileSystem(settings)
    names = sorted(status.getPath().getName() for status in files.listStatus(source))
    out = target.getFileSystem(settings).create(target, True)
    try:
        for name in names:
            if name.startswith("part-"):
                data = files.open(hadoop.fs.Path(source, name))
                hadoop.io.IOUtils.copyBytes(data, out, 1 << 20, False)
                data.close()
    finally:
        out.close()


def write_lines(lines: DataFrame, path: str) -> str:
    """Write ordered lines as the text file ``path`` (BOM on the first line, CRLF ends).

    Tasks write sorted ranges of lines side by side, which are then joined.
    """
    ordered = lines.orderBy("section", "line_no")
    with_bom = ordered.withColumn(
        "line", F.when((F.col("section") == F.lit(0)) & (F.col("line_no") == 1),
                       F.concat(F.lit(BOM), F.col("line"))).otherwise(F.col("line")))
    parts = new_work_dir(lines.sparkSession, "export-parts")
    with_bom.select("line").write.option("lineSep", "\r\n").option("encoding", "UTF-8").text(parts)
    join_parts(lines.sparkSession, parts, path)
    return path


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.option("lineSep", "\r\n").text(path)


def roi_report_lines(spark: SparkSession, tables: Tables, as_of=DEFAULT_AS_OF,
                     title: str = DEFAULT_TITLE) -> DataFrame:
    """All lines of the ROI report: header, five sections and footer."""
    v, c = tables.vouchers, tables.campaigns
    stamp = as_datetime(as_of)
    header = _lines(spark, 0, [
        _quoted(title),
        _quoted("Marketing return on investment"),
        _quoted("Generated on:", stamp.strftime("%d %B %Y at %H:%M:%S")),
        _quoted("Reporting period:", f"All time (up to {stamp.strftime('%d %B %Y')})"),
        ""])
    summary = reports.executive_summary(v, c)
    items = [
        ("Vouchers claimed", thousands("total_claims")),
        ("Vouchers redeemed", thousands("total_redeemed")),
        ("Vouchers pending", thousands("total_pending")),
        ("Vouchers expired", thousands("total_expired")),
        ("Overall conversion rate", F.concat(F.format_string("%.1f", "overall_rate"), F.lit("%"))),
        ("Active campaigns", F.col("active_campaigns").cast("string")),
        ("All campaigns", F.col("all_campaigns").cast("string")),
    ]
    metrics = summary.select(F.explode(F.array(*[
        F.struct(F.lit(i + 1).alias("k"), F.lit(m).alias("m"), x.alias("x"))
        for i, (m, x) in enumerate(items)])).alias("r")).select("r.*")
    s1 = (_lines(spark, 1, [_quoted("1. Executive summary"), _quoted("Metric", "Value")])
          .unionByName(metrics.select(F.lit(1).alias("section"), (F.col("k") + 2).cast("long").alias("line_no"),
                                      csv_line("m", "x").alias("line"))))
    perf = reports.campaign_performance(c, v)
    fin = reports.campaign_financials(perf)
    rows = format_campaign_rows(perf, fin)
    cols = ["campaign_id", "campaign_name", "status", "objective", "target_audience", "start_date",
            "end_date", "duration_days", "budget", "voucher_value", "voucher_limit", "claims", "redeemed",
            "pending", "expired", "conversion_rate", "money_spent", "budget_pct", "cpa", "liability"]
    s2 = _lines(spark, 2, [_quoted("2. Campaign performance and finance"), _quoted(
        "Campaign ID", "Campaign name", "Status", "Objective", "Target audience", "Start date",
        "End date", "Duration (days)", "Budget", "Voucher value", "Voucher limit", "Claims",
        "Redeemed", "Pending", "Expired", "Conversion rate (%)", "Money spent",
        "Budget used (%)", "Cost per acquisition", "Open liability")]).unionByName(
        _section(rows, 2, [F.desc("__redeemed"), F.asc("campaign_id")], csv_line(*cols)))
    plat = reports.platform_performance(v)
    s3 = _lines(spark, 3, [_quoted("3. Platforms and channels"), _quoted(
        "Platform", "Claims", "Redeemed", "Pending", "Expired", "Conversion rate (%)")]).unionByName(
        _section(plat, 3, [F.desc("claims"), F.asc("platform")],
                 csv_line("platform", "claims", "redeemed", "pending", "expired",
                          F.format_string("%.1f", F.coalesce("conversion_rate", F.lit(0.0))))))
    loc = reports.location_redemptions(tables.redemptions, tables.shops)
    s4 = _lines(spark, 4, [_quoted("4. Redemptions by place"), _quoted(
        "Province", "Region", "Area", "Redemptions")]).unionByName(
        _section(loc, 4, [F.asc("province"), F.asc_nulls_last("region"), F.asc_nulls_last("area")],
                 csv_line(place_text("province"), place_text("region"), place_text("area"),
                          "redemption_count")))
    trend = reports.daily_trend(v, as_of)
    s5 = _lines(spark, 5, [_quoted("5. Daily activity, last 30 days"), _quoted(
        "Date", "Claims", "Redemptions", "Conversion rate (%)")]).unionByName(
        _section(trend, 5, [F.asc("day")],
                 csv_line(day_first_date("day"), "claims", "redemptions",
                          F.format_string("%.1f", F.coalesce("rate", F.lit(0.0))))))
    footer = _lines(spark, 6, ["", _quoted("End of report")])
    out = header
    for part in (s1, s2, s3, s4, s5, footer):
        out = out.unionByName(part)
    return out


def export_roi_report(spark: SparkSession, tables: Tables, folder: str, as_of=DEFAULT_AS_OF,
                      title: str = DEFAULT_TITLE) -> str:
    """Write the ROI report as ``<folder>/roi_report_<yyyy-mm-dd>.csv``; returns that path."""
    name = f"roi_report_{as_datetime(as_of).date().isoformat()}.csv"
    return write_lines(roi_report_lines(spark, tables, as_of, title), join_path(folder, name))


PORTFOLIO_COLUMNS = ["Shop ID", "Shop name", "Owner mobile", "NIC number", "BR number", "Address",
                     "Province", "Region", "Area", "QR identifier", "QR slug", "QR linked", "Registered"]


def portfolio_scope(viewer: dict) -> str:
    """'All areas' for non-distributors; else the territory path or 'Unassigned'."""
    if viewer.get("role") != "sales_distributor":
        return "All areas"
    parts = [viewer.get(k) for k in ("province", "region", "area") if viewer.get(k)]
    return " > ".join(parts) if parts else "Unassigned"


def shop_portfolio_lines(spark: SparkSession, shops: DataFrame, viewer: dict,
                         as_of=DEFAULT_AS_OF, title: str = "Shop portfolio") -> DataFrame:
    """Lines of the shop portfolio a viewer may see: header with total and scope, shops newest first."""
    if viewer.get("role") == "sales_distributor":
        viewers = spark.createDataFrame(
            [(viewer.get("id", 0), "sales_distributor", viewer.get("province"), viewer.get("region"),
              viewer.get("area"))], "id long, role string, province string, region string, area string")
        visible = shops.join(views.shops_in_scope(shops, viewers).select(F.col("shop_id").alias("__vid")),
                             F.col("id") == F.col("__vid"), "left_semi")
    else:
        visible = shops
    total = visible.count()
    stamp = as_datetime(as_of)
    header = _lines(spark, 0, [
        _quoted(title),
        _quoted("Generated on:", stamp.strftime("%d %B %Y at %H:%M:%S")),
        _quoted("Scope:", portfolio_scope(viewer)),
        _quoted("Total shops:", str(total)),
        "",
        _quoted(*PORTFOLIO_COLUMNS)])
    body = with_position(visible, [F.col("created_at").desc_nulls_first(), F.col("id").asc()], name="__n")
    line = csv_line("shop_id", text_or_blank("shop_name"), text_or_blank("owner_mobile"),
                    text_or_blank("nic_number"), text_or_blank("br_number"), text_or_blank("address"),
                    text_or_blank("province"), text_or_blank("region"), text_or_blank("area"),
                    text_or_blank("qr_identifier"), text_or_blank("qr_slug"),
                    F.when(F.col("qr_identifier").isNotNull() & (F.col("qr_identifier") != ""), F.lit("Yes"))
                    .otherwise(F.lit("No")),
                    day_first_date("created_at"))
    rows = body.select(F.lit(1).alias("section"), F.col("__n").alias("line_no"), line.alias("line"))
    footer = _lines(spark, 2, ["", _quoted("End of report")])
    return header.unionByName(rows).unionByName(footer)


def export_shop_portfolio(spark: SparkSession, shops: DataFrame, viewer: dict, folder: str,
                          as_of=DEFAULT_AS_OF) -> str:
    name = f"shop_portfolio_{as_datetime(as_of).date().isoformat()}.csv"
    return write_lines(shop_portfolio_lines(spark, shops, viewer, as_of), join_path(folder, name))
