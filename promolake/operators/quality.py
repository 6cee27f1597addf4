"""Data quality and maintenance: constraint checks and cascading purges.

Constraint checks run per row with native expressions (NOT NULL, length,
domain) and as aggregates or anti-joins (uniqueness, references), so every
check is one pass or one shuffle regardless of how the bad rows cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promolake.functions import roles
from promolake.functions.times import ntz
from promolake.sources.schemas import NOT_NULL
from promolake.sources.tables import Tables

# Maximum lengths (characters) of string columns, per table.
MAX_LENGTHS = {
    "campaigns": {"campaign_id": 20, "status": 20, "objective": 50, "target_audience": 50,
                  "voucher_value": 50, "campaign_name": 100, "banner_url": 255},
    "staff": {"username": 50, "employee_id": 50, "role": 50, "province": 100, "region": 100,
              "area": 100},
    "shops": {"shop_id": 20, "nic_number": 20, "qr_slug": 50, "shop_name": 100, "province": 100,
              "region": 100, "area": 100, "qr_identifier": 100, "br_number": 100, "owner_mobile": 15},
    "vouchers": {"campaign_id": 20, "ad_id": 20, "platform": 20, "voucher_code": 20,
                 "claim_status": 20, "expiry_status": 20, "claim_id": 30, "customer_mobile": 15},
    "redemptions": {"shop_id": 20, "otp_status": 20, "final_status": 20, "claim_id": 30,
                    "redemption_id": 30, "otp_code": 10},
    "activity_logs": {"action": 50},
    "sms_logs": {"status": 20, "sms_type": 30, "related_id": 50, "recipient_mobile": 15},
}

# Allowed values of checked columns.
DOMAINS = {
    "campaigns": {"status": ["draft", "active", "expired", "disabled"]},
    "vouchers": {"claim_status": ["claimed", "redeemed", "expired", "disabled"],
                 "expiry_status": ["active", "expired"]},
    "staff": {"role": roles.STAFF_ROLES},
}

# Columns whose non-null values must be unique in their table.
UNIQUE = {
    "staff": ["username", "employee_id"],
    "campaigns": ["campaign_id"],
    "shops": ["shop_id", "qr_slug", "qr_identifier"],
    "vouchers": ["claim_id"],
    "redemptions": ["redemption_id"],
}

# References: (table, column) → (parent table, parent column).
FOREIGN_KEYS = [
    ("vouchers", "campaign_id", "campaigns", "campaign_id"),
    ("shops", "rep_id", "staff", "id"),
    ("shops", "created_by_rep_id", "staff", "id"),
    ("redemptions", "claim_id", "vouchers", "claim_id"),
    ("redemptions", "shop_id", "shops", "shop_id"),
    ("activity_logs", "user_id", "staff", "id"),
    ("activity_logs", "shop_id", "shops", "id"),
]

CHECKED_TABLES = ["campaigns", "staff", "shops", "vouchers", "redemptions", "activity_logs", "sms_logs"]


def _row_rules(name: str, df: DataFrame) -> DataFrame:
    checks = []
    for c in NOT_NULL.get(name, []):
        checks.append(F.when(F.col(c).isNull(), F.lit(f"not_null:{c}")))
    for c, n in MAX_LENGTHS.get(name, {}).items():
        checks.append(F.when(F.char_length(F.col(c)) > n, F.lit(f"length:{c}")))
    for c, values in DOMAINS.get(name, {}).items():
        checks.append(F.when(~F.col(c).isin(values), F.lit(f"domain:{c}")))
    rules = F.filter(F.array(*checks), lambda x: x.isNotNull())
    return (df.select(F.col("id"), F.explode(rules).alias("rule"))
            .select(F.lit(name).alias("table_name"), "rule", "id"))


def _unique_rules(name: str, df: DataFrame) -> list[DataFrame]:
    out = []
    for c in UNIQUE.get(name, []):
        dups = (df.filter(F.col(c).isNotNull()).groupBy(F.col(c).alias("__v"))
                .agg(F.count(F.lit(1)).alias("__n")).filter(F.col("__n") > 1))
        rows = df.join(dups, df[c] == F.col("__v"), "left_semi")
        out.append(rows.select(F.lit(name).alias("table_name"), F.lit(f"unique:{c}").alias("rule"), "id"))
    return out


def _fk_rules(tables: Tables) -> list[DataFrame]:
    out = []
    for child, col, parent, pcol in FOREIGN_KEYS:
        c = getattr(tables, child)
        p = getattr(tables, parent).select(F.col(pcol).alias("__k")).filter(F.col("__k").isNotNull()).distinct()
        orphans = c.filter(F.col(col).isNotNull()).join(p, F.col(col) == F.col("__k"), "left_anti")
        out.append(orphans.select(F.lit(child).alias("table_name"), F.lit(f"fk:{col}").alias("rule"), "id"))
    return out


def constraint_violations(tables: Tables) -> DataFrame:
    """One row (table_name, rule, id) per breached NOT NULL, length, domain, unique or fk rule.

    NULL passes every rule except NOT NULL; comparisons are exact.
    """
    parts = []
    for name in CHECKED_TABLES:
        df = getattr(tables, name)
        parts.append(_row_rules(name, df))
        parts.extend(_unique_rules(name, df))
    parts.extend(_fk_rules(tables))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def purge_old_claims(vouchers: DataFrame, redemptions: DataFrame, cutoff="2023-08-01 00:00:00"):
    """Delete vouchers claimed before ``cutoff`` (NULL times kept) and redemptions left without a voucher.

    A redemption goes only if its claim id belongs to a deleted voucher and to
    no kept voucher. Returns (vouchers, redemptions, counts).
    """
    tables = Tables(vouchers=vouchers, redemptions=redemptions)
    new, counts = purge_records(tables, "vouchers", F.col("created_at") < ntz(cutoff))
    return new.vouchers, new.redemptions, counts


# Deletes that cascade: (child table, child column, parent table, parent column).
CASCADES = [
    ("vouchers", "campaign_id", "campaigns", "campaign_id"),
    ("redemptions", "claim_id", "vouchers", "claim_id"),
    ("redemptions", "shop_id", "shops", "shop_id"),
    ("activity_logs", "user_id", "staff", "id"),
    ("activity_logs", "shop_id", "shops", "id"),
]


def purge_records(tables: Tables, table: str, predicate) -> tuple[Tables, DataFrame]:
    """Delete rows of ``table`` matching ``predicate`` and, along the cascade list, their dependants.

    A dependant row goes when its reference matches a deleted parent key and
    no kept parent row has that key. Returns the new tables and
    ``(table_name, rows_deleted)`` per table touched.
    """
    removed = {table: getattr(tables, table).filter(F.coalesce(predicate, F.lit(False)))}
    kept = {table: getattr(tables, table).filter(~F.coalesce(predicate, F.lit(False)))}
    frontier = [table]
    while frontier:
        parent = frontier.pop(0)
        for child, col, ptable, pcol in CASCADES:
            if ptable != parent:
                continue
            gone_keys = (removed[parent].select(F.col(pcol).alias("__k")).distinct()
                         .join(kept[parent].select(F.col(pcol).alias("__k")).distinct(), "__k", "left_anti"))
            current = kept.get(child, getattr(tables, child))
            hit = current.join(gone_keys, current[col] == gone_keys["__k"], "left_semi")
            stay = current.join(gone_keys, current[col] == gone_keys["__k"], "left_anti")
            removed[child] = hit if child not in removed else removed[child].unionByName(hit)
            kept[child] = stay
            frontier.append(child)
    counts = None
    for name, df in removed.items():
        row = df.agg(F.count(F.lit(1)).alias("rows_deleted")).select(F.lit(name).alias("table_name"),
                                                                    "rows_deleted")
        counts = row if counts is None else counts.unionByName(row)
    return tables.replace(**kept), counts
