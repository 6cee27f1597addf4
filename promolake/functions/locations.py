"""Two-part territory codes used inside shop ids and distributor employee ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Fixed abbreviations of 34 province and district names; every other name
# falls back to its first three ASCII letters, upper-cased.
KNOWN_PLACE_CODES = {
    "Western": "WES",
    "Central": "CEN",
    "Southern": "SOU",
    "Northern": "NOR",
    "Eastern": "EAS",
    "North Western": "NWE",
    "North Central": "NCE",
    "Uva": "UVA",
    "Sabaragamuwa": "SAB",
    "Colombo": "COL",
    "Gampaha": "GAM",
    "Kalutara": "KAL",
    "Kandy": "KAN",
    "Matale": "MAT",
    "Nuwara Eliya": "NUW",
    "Galle": "GAL",
    "Matara": "MTR",
    "Hambantota": "HAM",
    "Jaffna": "JAF",
    "Kilinochchi": "KIL",
    "Mannar": "MAN",
    "Vavuniya": "VAV",
    "Mullaitivu": "MUL",
    "Trincomalee": "TRI",
    "Batticaloa": "BAT",
    "Ampara": "AMP",
    "Kurunegala": "KUR",
    "Puttalam": "PUT",
    "Anuradhapura": "ANU",
    "Polonnaruwa": "POL",
    "Badulla": "BAD",
    "Moneragala": "MON",
    "Ratnapura": "RAT",
    "Kegalle": "KEG",
}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _known_codes() -> Column:
    pairs = []
    for name, code in KNOWN_PLACE_CODES.items():
        pairs += [F.lit(name), F.lit(code)]
    return F.create_map(*pairs)


def place_code(name) -> Column:
    """Fixed code for a known place, else its first three ASCII letters upper-cased."""
    n = _col(name)
    fallback = F.upper(F.substring(F.regexp_replace(n, "[^A-Za-z]", ""), 1, 3))
    return F.coalesce(F.try_element_at(_known_codes(), n), fallback)


def _missing(c: Column) -> Column:
    return c.isNull() | (c == "")


def location_prefix(province, region) -> Column:
    """'GEN-GEN' when either part is missing, else code(province)-code(region)."""
    p, r = _col(province), _col(region)
    return F.when(_missing(p) | _missing(r), F.lit("GEN-GEN")).otherwise(
        F.concat(place_code(p), F.lit("-"), place_code(r)))


def location_prefixes(df: DataFrame, province: str = "province", region: str = "region",
                      out: str = "prefix") -> DataFrame:
    return df.withColumn(out, location_prefix(province, region))
