"""Claim ids, voucher codes, redemption ids and confirmation codes.

Identifiers keep the familiar shapes (``IG-CLM1704067200000``, ``IG-123456``,
``RED1704067200000``) but are derived from the request instead of the wall
clock and a random source, so a rerun of the same batch mints the same values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Platform → code prefix, matched case-insensitively. Any other non-empty
# platform gets OTH; a missing platform gets no prefix at all.
PLATFORM_PREFIXES = {
    "instagram": "IG",
    "facebook": "FB",
    "tiktok": "TT",
    "twitter": "X",
    "x": "X",
    "youtube": "YT",
}
OTHER_PREFIX = "OTH"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def platform_prefix(platform) -> Column:
    """'IG-', 'FB-', 'TT-', 'X-', 'YT-', 'OTH-' or '' for a NULL or empty platform."""
    p = _col(platform)
    lowered = F.lower(p)
    code = F.lit(OTHER_PREFIX)
    for name, prefix in reversed(list(PLATFORM_PREFIXES.items())):
        code = F.when(lowered == name, F.lit(prefix)).otherwise(code)
    return F.when(p.isNull() | (p == ""), F.lit("")).otherwise(F.concat(code, F.lit("-")))


def keyed_digits(seed: str, key, width: int = 6, purpose: str = "code") -> Column:
    """``width`` decimal digits that are a fixed function of (seed, purpose, key).

    SHA-256 of the text, first 15 hex digits as an integer, modulo 10^width,
    zero-padded. The seed is a secret so codes are not guessable from ids.
    """
    text = F.concat_ws("|", F.lit(seed), F.lit(purpose), _col(key).cast("string"))
    number = F.conv(F.substring(F.sha2(text, 256), 1, 15), 16, 10).cast("decimal(20,0)")
    modulus = F.lit(10 ** width).cast("decimal(20,0)")
    value = F.pmod(number, modulus).cast("long")
    return F.format_string(f"%0{width}d", value)


def timed_id(head, millis, rank) -> Column:
    """``head + millis`` with ``-rank`` appended from the second holder of that value on."""
    base = F.concat(_col(head), _col(millis).cast("string"))
    r = _col(rank)
    return F.when(r >= 2, F.concat(base, F.lit("-"), r.cast("string"))).otherwise(base)


def padded_number(n, width: int = 6) -> Column:
    """Zero-pad to at least ``width`` digits, never truncating (unlike lpad)."""
    return F.format_string(f"%0{width}d", _col(n).cast("long"))
