"""Mobile number forms: the stored local form and the SMS gateway form."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Unicode-aware whitespace (the (?U) flag makes \s match every Unicode space).
_SPACES_OR_DASH = r"(?U)[\s-]+"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def local_mobile(c) -> Column:
    """Stored local form: drop spaces and dashes; leading +94 or 94 becomes 0; NULL → ''."""
    cleaned = F.regexp_replace(F.coalesce(_col(c), F.lit("")), _SPACES_OR_DASH, "")
    return F.regexp_replace(cleaned, r"^\+?94", "0")


def mobile_form_valid(c) -> Column:
    """True iff the trimmed raw value is 0 followed by exactly nine ASCII digits."""
    return F.coalesce(_col(c).rlike(r"(?U)^\s*0[0-9]{9}\s*\z"), F.lit(False))


def gateway_mobile(c) -> Column:
    """SMS gateway form: drop spaces and dashes; +94 → 94; a leading 0 → 94."""
    cleaned = F.regexp_replace(_col(c), _SPACES_OR_DASH, "")
    no_plus = F.regexp_replace(cleaned, r"^\+94", "94")
    return F.regexp_replace(no_plus, r"^0", "94")


def normalize_mobiles(df: DataFrame, col: str, out: str = "mobile",
                      flag: str = "form_valid") -> DataFrame:
    """Add the normalised mobile and the claim-form validity flag."""
    return df.withColumn(out, local_mobile(col)).withColumn(flag, mobile_form_valid(col))


def sms_recipients(df: DataFrame, col: str, out: str = "recipient") -> DataFrame:
    """Add the gateway recipient form of a mobile column."""
    return df.withColumn(out, gateway_mobile(col))
