"""Attribution from ad landing URLs."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def query_string(url) -> Column:
    """The part after the first '?' up to any '#', '' when there is none."""
    return F.regexp_extract(F.coalesce(_col(url), F.lit("")), r"^[^?#]*\?([^#]*)", 1)


def query_param(url, name: str) -> Column:
    """Percent-decoded value of the first ``name=`` parameter; NULL when absent or empty.

    '+' is kept as a plus sign. A value that is not valid percent-encoding is
    returned as written.
    """
    qs = F.concat(F.lit("&"), query_string(url))
    raw = F.regexp_extract(qs, "&" + re.escape(name) + "=([^&]*)", 1)
    decoded = F.coalesce(F.try_url_decode(F.replace(raw, F.lit("+"), F.lit("%2B"))), raw)
    return F.when(raw != "", decoded)


def attribute_clicks(df: DataFrame, url_col: str = "landing_url") -> DataFrame:
    """Add campaign, ad_id and platform attribution read from the landing URL.

    campaign: campaign_id, else campaign, else NULL. ad_id: ad_id, else 'AD001'.
    platform: platform, else src, else 'other'. Empty values fall through.
    """
    def present(c: Column) -> Column:
        return F.when(c != "", c)

    url = F.col(url_col)
    return (df
            .withColumn("campaign", F.coalesce(present(query_param(url, "campaign_id")),
                                               present(query_param(url, "campaign"))))
            .withColumn("ad_id", F.coalesce(present(query_param(url, "ad_id")), F.lit("AD001")))
            .withColumn("platform", F.coalesce(present(query_param(url, "platform")),
                                               present(query_param(url, "src")),
                                               F.lit("other"))))
