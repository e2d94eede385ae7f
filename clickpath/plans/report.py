"""The report run: the eight business questions over one snapshot, each written as its own table.

Results are replaced atomically. Every run writes each answer into a new
version folder ``<out>/<name>/run=<run id>``; only after all eight are written
does it append one row per answer to the manifest ``<out>/_manifest``. A reader
takes, per answer, the version of the latest manifest row, so it always sees
eight complete results of one run. A run stopped part way leaves the previous
manifest rows current, and its started folders are never read; starting again
writes a fresh complete set. Reruns on the same input write identical results.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickpath.plans import billing_test, funnels, landing_test, traffic
from clickpath.sources.workspace import new_run_dir

# The eight questions of the report, in report order.
QUESTIONS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "gsearch_monthly_trend": traffic.gsearch_monthly_trend,
    "gsearch_campaign_monthly_trend": traffic.gsearch_campaign_monthly_trend,
    "nonbrand_device_monthly_trend": traffic.nonbrand_device_monthly_trend,
    "channel_monthly_trend": traffic.channel_monthly_trend,
    "monthly_conversion_rate": traffic.monthly_conversion_rate,
    "lander_test_incremental_orders": landing_test.lander_test_incremental_orders,
    "lander_test_funnel": funnels.lander_test_funnel,
    "billing_test_revenue_impact": billing_test.billing_test_revenue_impact,
}

MANIFEST = "_manifest"
MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("result_name", T.StringType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("committed_ns", T.LongType()),
        T.StructField("row_count", T.LongType()),
    ]
)


def current_results(spark: SparkSession, out_dir: str) -> DataFrame:
    """Per answer, the manifest row of the latest committed run."""
    m = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{out_dir.rstrip('/')}/{MANIFEST}")
    latest = m.groupBy("result_name").agg(F.max(F.struct("committed_ns", "run_id", "row_count")).alias("c"))
    return latest.select("result_name", "c.run_id", "c.row_count")


def read_result(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """The current version of one answer."""
    row = current_results(spark, out_dir).where(F.col("result_name") == name).first()
    if row is None:
        raise KeyError(f"no committed result named {name} under {out_dir}")
    return spark.read.parquet(f"{out_dir.rstrip('/')}/{name}/run={row['run_id']}")


def run_web_report(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Answer the eight questions over the snapshot at ``root`` and commit them under ``out_dir``.

    Returns ``(result_name, row_count)`` of the committed results, counted
    from the written tables.
    """
    out_dir = out_dir.rstrip("/")
    run_id = f"{time.time_ns()}-{uuid.uuid4().hex[:8]}"
    counts = []
    for name, question in QUESTIONS.items():
        path = f"{out_dir}/{name}/run={run_id}"
        question(spark, root).write.mode("errorifexists").parquet(path)
        counts.append(spark.read.parquet(path).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("result_name"), "row_count"))
    committed = counts[0]
    for c in counts[1:]:
        committed = committed.unionByName(c)
    manifest = committed.select(
        "result_name", F.lit(run_id).alias("run_id"), F.lit(time.time_ns()).alias("committed_ns"), "row_count"
    )
    manifest.coalesce(1).write.mode("append").parquet(f"{out_dir}/{MANIFEST}")
    return current_results(spark, out_dir).where(F.col("run_id") == run_id).select("result_name", "row_count")


def web_report_run(spark: SparkSession, root: str) -> DataFrame:
    """The report run into a fresh folder under the shared checkpoint folder."""
    return run_web_report(spark, root, new_run_dir(spark, "web-report"))


def _count_sql(name: str, sql: str) -> str:
    return f"SELECT '{name}' AS result_name, CAST(count(*) AS BIGINT) AS row_count FROM ({sql}) q"


# Reference SQL: the row count of each question's own reference query.
WEB_REPORT_RUN_SQL = "\nUNION ALL\n".join(
    _count_sql(name, sql)
    for name, sql in {
        "gsearch_monthly_trend": traffic.GSEARCH_MONTHLY_TREND_SQL,
        "gsearch_campaign_monthly_trend": traffic.GSEARCH_CAMPAIGN_MONTHLY_TREND_SQL,
        "nonbrand_device_monthly_trend": traffic.NONBRAND_DEVICE_MONTHLY_TREND_SQL,
        "channel_monthly_trend": traffic.CHANNEL_MONTHLY_TREND_SQL,
        "monthly_conversion_rate": traffic.MONTHLY_CONVERSION_RATE_SQL,
        "lander_test_incremental_orders": landing_test.LANDER_TEST_INCREMENTAL_ORDERS_SQL,
        "lander_test_funnel": funnels.LANDER_TEST_FUNNEL_SQL,
        "billing_test_revenue_impact": billing_test.BILLING_TEST_REVENUE_IMPACT_SQL,
    }.items()
)
