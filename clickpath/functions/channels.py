"""Traffic channel rules.

Tags are compared exactly as stored: ``GSearch`` or ``gsearch `` is not
``gsearch``. ``canonical_tag`` gives the trimmed lower-case form for data
quality checks that want to see such spellings.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Channel group labels, tested in this order.
PAID_NONBRAND = "paid_nonbrand"
PAID_BRAND = "paid_brand"
PAID_SOCIAL = "paid_social"
ORGANIC_SEARCH = "organic_search"
DIRECT = "direct"
OTHER = "other"


def is_paid_nonbrand(source: str = "gsearch", campaign: str = "nonbrand") -> Column:
    """Sessions of one paid source and campaign, compared exactly."""
    return (F.col("utm_source") == source) & (F.col("utm_campaign") == campaign)


def channel_group(
    source: Column | None = None,
    campaign: Column | None = None,
    referer: Column | None = None,
) -> Column:
    """Channel of a session: paid nonbrand, paid brand, paid social, organic search, direct or other."""
    src = F.col("utm_source") if source is None else source
    cmp = F.col("utm_campaign") if campaign is None else campaign
    ref = F.col("http_referer") if referer is None else referer
    return (
        F.when(cmp == "nonbrand", PAID_NONBRAND)
        .when(cmp == "brand", PAID_BRAND)
        .when(src == "social", PAID_SOCIAL)
        .when(src.isNull() & ref.isNotNull(), ORGANIC_SEARCH)
        .when(src.isNull() & ref.isNull(), DIRECT)
        .otherwise(OTHER)
    )


def canonical_tag(c: Column | str) -> Column:
    """Value with surrounding white space removed and letters lower-cased."""
    x = F.col(c) if isinstance(c, str) else c
    return F.lower(F.regexp_replace(x, r"(?U)^\s+|\s+$", ""))
