"""Exact rates, half-up rounding and leading-number parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_div(a, b) -> Column:
    """Integer floor division of two integral columns, exact (no doubles)."""
    a, b = _col(a), _col(b)
    return (a - F.pmod(a, b)) / b


def pct(n, d) -> Column:
    """``100·n/d`` rounded half-up to one decimal, computed on integers.

    ``floor((2000·n + d) / (2·d)) / 10`` is exact, so 23 of 80 gives 28.8
    (a double division would give 28.7). NULL when ``d`` is 0 or NULL.
    """
    n = _col(n).cast("long")
    d = _col(d).cast("long")
    q = n * 2000 + d
    return F.when(d > 0, floor_div(q, d * 2).cast("double") / 10)


def div_half_up(a, b) -> Column:
    """``a / b`` rounded half-up to an integer for integral ``a`` and positive ``b``."""
    a = _col(a).cast("long")
    b = _col(b).cast("long")
    return F.when(b > 0, floor_div(a * 2 + b, b * 2).cast("long"))


# A leading number as a browser's parseFloat reads it: optional leading
# whitespace, an optional sign, digits with at most one decimal point.
LEADING_NUMBER = r"^\s*([+-]?(\d+\.?\d*|\.\d+))"


def leading_number(c) -> Column:
    """Parse the leading number of free text as DECIMAL(28,8); 0 when there is none.

    '10% off' → 10, '1,000' → 1, ' 200' → 200, '250.50' → 250.5, 'Rs. 500' → 0.
    """
    raw = F.regexp_extract(F.coalesce(_col(c), F.lit("")), LEADING_NUMBER, 1)
    return F.coalesce(raw.try_cast("decimal(28,8)"), F.lit(0).cast("decimal(28,8)"))


def round_half_up(c, scale: int) -> Column:
    """Half-up rounding of a decimal column (Spark's ROUND on decimals is HALF_UP)."""
    return F.round(_col(c), scale)


EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def epoch_micros(c) -> Column:
    """Microseconds since the epoch of a wall-clock (NTZ) timestamp; zone-independent."""
    name = c if isinstance(c, str) else None
    if name is not None:
        return F.expr(f"timestampdiff(MICROSECOND, {EPOCH_NTZ}, `{name}`)")
    return F.timestamp_diff("MICROSECOND", F.expr(EPOCH_NTZ), c)


def epoch_millis(c) -> Column:
    """Whole milliseconds since the epoch (floor) of an NTZ timestamp."""
    return floor_div(epoch_micros(c), F.lit(1000)).cast("long")


def day_of(c) -> Column:
    """Calendar date of an NTZ timestamp."""
    return F.to_date(_col(c))
