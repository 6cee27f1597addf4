"""Wall-clock (zone-free) timestamp helpers."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Instant the snapshot tables were taken; the default "now" of every report.
DEFAULT_AS_OF = datetime(2024, 1, 1, 0, 0, 0)


def as_datetime(value) -> datetime:
    if isinstance(value, datetime):
        return value
    return datetime.fromisoformat(str(value))


def ntz(value) -> Column:
    """A TIMESTAMP_NTZ literal (no session time zone involved)."""
    text = as_datetime(value).isoformat(sep=" ")
    return F.expr(f"TIMESTAMP_NTZ'{text}'")
