"""Per-session page flags and unordered funnels.

A funnel here is a list of steps, each a name and the URLs that count for it.
Flags say whether a session *ever* viewed a step's page, in any order, so a
session can skip a step and a step rate can exceed 1.

Pageviews are cut to the funnel's URLs in the scan (an ``IN`` filter pushed to
Parquet) and reduced to one row per session with ``max`` before they meet the
population. The reduction begins in the scanning tasks, so a session with
millions of views costs one row per task in the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpath.functions.ratios import rate

SID = "website_session_id"
URL = "pageview_url"

Step = tuple[str, Sequence[str]]


def page_flags(population: DataFrame, pageviews: DataFrame, steps: Sequence[Step], key: str = SID) -> DataFrame:
    """``population`` with one 0/1 INT column per step; sessions without views get 0s."""
    urls = sorted({u for _, us in steps for u in us})
    hits = (
        pageviews.select(key, URL)
        .where(F.col(URL).isin(urls))
        .groupBy(key)
        .agg(*[F.max(F.when(F.col(URL).isin(list(us)), 1).otherwise(0)).alias(name) for name, us in steps])
    )
    names = [name for name, _ in steps]
    return population.join(hits, key, "left").fillna(0, subset=names)


def first_label(rules: Sequence[tuple[Column, str]]) -> Column:
    """Label of the first rule that holds, else NULL."""
    expr = None
    for cond, label in rules:
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def step_counts(flags: DataFrame, keys: Sequence[str | Column], steps: Sequence[tuple[str, str]]) -> DataFrame:
    """Per group: ``sessions`` and, for each (output name, flag column), sessions with the flag set."""
    return flags.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("sessions"),
        *[F.coalesce(F.sum(flag), F.lit(0)).cast("long").alias(name) for name, flag in steps],
    )


def step_rates(counts: DataFrame, names: Sequence[str], rate_names: Sequence[str], places: int = 4) -> DataFrame:
    """Adds each step's count over the previous step's; the first step is over ``sessions``."""
    out = counts
    prev = "sessions"
    for name, rname in zip(names, rate_names, strict=True):
        out = out.withColumn(rname, rate(name, prev, places))
        prev = name
    return out
