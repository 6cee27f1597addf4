"""Request feeds: de-duplication, route selection and JSON body fields.

Bodies are JSON text in which a key may be absent, null or '' (or the whole
body malformed). Values are read with Spark's JSON path functions, which
return NULL for all of those cases, and key presence comes from
``json_object_keys`` where absent and null must be told apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def distinct_requests(df: DataFrame) -> DataFrame:
    """One row per request_id (repeated deliveries are identical copies)."""
    return df.dropDuplicates(["request_id"])


def route_requests(api_requests: DataFrame, route: str) -> DataFrame:
    """Distinct requests of one back-office route."""
    return distinct_requests(api_requests.filter(F.col("route") == route))


def body_field(key: str, body: str = "body") -> Column:
    """String value of a top-level body key (objects come back as JSON text)."""
    return F.get_json_object(F.col(body), f"$.{key}")


def body_is_object(body: str = "body") -> Column:
    return F.json_object_keys(F.col(body)).isNotNull()


def body_has_key(key: str, body: str = "body") -> Column:
    """True when the key is present in a JSON-object body, even with a null value."""
    return F.coalesce(F.array_contains(F.json_object_keys(F.col(body)), key), F.lit(False))


def blank(c: Column) -> Column:
    """Absent, null or '' (a falsy string)."""
    return c.isNull() | (c == "")


def body_missing(key: str, body: str = "body") -> Column:
    return blank(body_field(key, body))


def body_nonblank(key: str, body: str = "body") -> Column:
    """The value, or NULL when absent, null or ''."""
    v = body_field(key, body)
    return F.when(~blank(v), v)
