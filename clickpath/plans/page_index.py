"""Funnels over any pages, answered from a stored index of which sessions viewed which page.

The index has a bitmap per page and range of session ids, with a bit for each
session that viewed the page. Sessions that saw several pages are then the AND
of their bitmaps, so a new funnel reads a few bitmaps and no pageviews.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickpath.functions.ratios import rate
from clickpath.plans.sqltext import rate_sql
from clickpath.sources.published import publish
from clickpath.sources.tables import read_table
from clickpath.sources.workspace import new_run_dir

SID = "website_session_id"
URL = "pageview_url"

FUNNELS = {
    "social": ["/lander-2", "/products", "/cart", "/thank-you"],
    "second_product": ["/products", "/product-detail-2", "/cart", "/shipping", "/billing-2", "/thank-you"],
}


def page_index(pageviews: DataFrame) -> DataFrame:
    """(page, bucket, sessions): bitmaps of 32,768 session ids each. Repeated views change nothing."""
    return (
        pageviews.groupBy(F.col(URL).alias("page"), F.bitmap_bucket_number(SID).alias("bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position(SID)).alias("sessions"))
    )


def funnels_from_index(index: DataFrame, funnels: Mapping[str, Sequence[str]]) -> DataFrame:
    """funnel, step, page, sessions and step_rate for named lists of pages.

    A session reaches a step if it viewed the step's page and those of all
    earlier steps, in any order. A page may stand in a list more than once, and
    may be one that nobody viewed.
    """
    listed = [(name, n, page) for name, pages in funnels.items() for n, page in enumerate(pages, 1)]
    steps = index.sparkSession.createDataFrame(listed, "funnel string, step int, page string")
    so_far = Window.partitionBy("funnel", "bucket").orderBy("step")
    found = index.join(F.broadcast(steps), "page").select(
        "funnel", "step", F.row_number().over(so_far).alias("present"), F.bitmap_count(F.bitmap_and_agg("sessions").over(so_far)).alias("n")
    )
    # Where a page has no bitmap in a bucket, no session there gets past its step.
    reached = found.where("present = step").groupBy("funnel", "step").agg(F.sum("n").alias("sessions"))
    counts = steps.join(reached, ["funnel", "step"], "left").withColumn("sessions", F.coalesce("sessions", F.lit(0)))
    before = F.lag("sessions").over(Window.partitionBy("funnel").orderBy("step"))
    return counts.withColumn("earlier", before).select("funnel", "step", "page", "sessions", rate("sessions", "earlier").alias("step_rate"))


def any_page_funnels(spark: SparkSession, root: str, funnels: Mapping[str, Sequence[str]] | None = None, path: str | None = None) -> DataFrame:
    """Write the page index to ``path`` and answer the funnels from it."""
    index = publish(page_index(read_table(spark, root, "website_pageviews")), path or new_run_dir(spark, "page-index"))
    return funnels_from_index(index, funnels or FUNNELS)


def _funnel_sql(name: str, pages: Sequence[str]) -> str:
    """Steps of one funnel, from the set of pages that each session viewed."""
    rows = []
    for n, page in enumerate(pages, 1):
        wanted = ", ".join(f"'{p}'" for p in pages[:n])
        rows.append(f"SELECT '{name}' AS funnel, {n} AS step, '{page}' AS page, count(*) FILTER (WHERE list_has_all(seen, [{wanted}])) AS sessions FROM viewed")
    return " UNION ALL ".join(rows)


ANY_PAGE_FUNNELS_SQL = f"""
WITH viewed AS (SELECT website_session_id, list(DISTINCT pageview_url) AS seen FROM website_pageviews GROUP BY 1),
steps AS ({" UNION ALL ".join(_funnel_sql(name, pages) for name, pages in FUNNELS.items())}),
before AS (SELECT *, lag(sessions) OVER (PARTITION BY funnel ORDER BY step) AS earlier FROM steps)
SELECT funnel, step, page, sessions, {rate_sql("sessions", "earlier")} AS step_rate FROM before
"""
