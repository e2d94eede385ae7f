"""Idempotent appends of delivered pageview batches to the date-partitioned table.

A batch is one delivery (for example one day's files) named by a batch id.
Appending merges the batch into the table on ``website_pageview_id``:

* exact repeats inside the batch are written once (``distinct``);
* rows whose id is already in the table are skipped by a left-anti join
  against the table. Ids of one day live in that day's ``view_date``
  partition, so only the partitions of the batch's own dates are read;
* the batch id is then recorded in a ledger (``_batches`` inside the table
  folder, hidden from table readers by its leading underscore).

A batch already in the ledger is skipped without reading it, so a restart
resumes at the first unrecorded batch. If a run stops after writing rows but
before recording the batch, the rerun's anti-join finds those rows and adds
nothing twice; a batch delivered again under a new id adds nothing either.
Results are the same in any order of redeliveries.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickpath.sources.tables import PAGEVIEWS_SCHEMA

LEDGER = "_batches"
LEDGER_SCHEMA = T.StructType([T.StructField("batch_id", T.StringType()), T.StructField("rows_added", T.LongType())])
TABLE_SCHEMA = T.StructType(list(PAGEVIEWS_SCHEMA.fields) + [T.StructField("view_date", T.DateType())])
KEY = "website_pageview_id"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a Parquet table at ``path``."""
    try:
        spark.read.parquet(path).schema
    except Exception as err:  # a missing folder is reported as an analysis error
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return False
        raise
    return True


def read_ledger(spark: SparkSession, table_path: str) -> DataFrame:
    """The recorded batches of a table (empty if none)."""
    path = f"{table_path.rstrip('/')}/{LEDGER}"
    if not path_exists(spark, path):
        return spark.createDataFrame([], LEDGER_SCHEMA)
    return spark.read.schema(LEDGER_SCHEMA).parquet(path)


def read_pageview_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The appended pageview table with its ``view_date`` partition column."""
    return spark.read.schema(TABLE_SCHEMA).parquet(table_path)


def _present_keys(spark: SparkSession, table_path: str, dates: list[dt.date]) -> DataFrame | None:
    """``view_date`` and id of the rows that the table has for these dates, or None if it has none of the dates.

    Only the folders of the dates are listed, so the cost follows the batch and not the age of the table.
    """
    folders = f"{table_path}/view_date={{{','.join(map(str, dates))}}}"
    try:
        return spark.read.schema(TABLE_SCHEMA).option("basePath", table_path).parquet(folders).select("view_date", KEY)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err):
            return None
        raise


def merge_rows(spark: SparkSession, batch: DataFrame, table_path: str) -> int:
    """Append the batch's pageviews whose id is not yet in the table; returns the rows added.

    Exact repeats are written once. The anti-join reads only the table
    partitions of the batch's own dates: ids of a day live in that day's
    ``view_date`` partition. The new rows are gathered by date before they are
    written, so a date gets about one file per batch instead of one from every
    task. Dates with very many rows are split over several tasks.
    """
    table_path = table_path.rstrip("/")
    rows = batch.select(*[f.name for f in PAGEVIEWS_SCHEMA.fields]).withColumn("view_date", F.to_date("created_at"))
    dates = [r["view_date"] for r in rows.select("view_date").distinct().collect() if r["view_date"] is not None]
    rows = rows.distinct()
    present = _present_keys(spark, table_path, dates) if dates else None
    if present is not None:
        rows = rows.join(present, ["view_date", KEY], "left_anti")
    added = Observation()
    rows = rows.hint("rebalance", "view_date").observe(added, F.count(F.lit(1)).alias("rows"))
    rows.write.mode("append").partitionBy("view_date").parquet(table_path)
    return added.get["rows"]


def append_batches(spark: SparkSession, deliveries: Sequence[tuple[str, str]], table_path: str) -> int:
    """Merge delivered batches ``(batch_id, path)`` into the table; returns the rows added.

    Batches already in the ledger are skipped. All pending batches are merged
    in one job (one read, one anti-join, one write), which gives the same
    table as appending them one by one because the merge is keyed on the
    pageview id; their ids are then recorded together.
    """
    table_path = table_path.rstrip("/")
    done = {r["batch_id"] for r in read_ledger(spark, table_path).select("batch_id").distinct().collect()}
    pending = [(b, p) for b, p in deliveries if b not in done]
    pending = list(dict(pending).items())
    if not pending:
        return 0
    batch = spark.read.schema(PAGEVIEWS_SCHEMA).parquet(*[p for _, p in pending])
    added = merge_rows(spark, batch, table_path)
    spark.createDataFrame([(b, added if i == 0 else 0) for i, (b, _) in enumerate(pending)], LEDGER_SCHEMA).coalesce(
        1
    ).write.mode("append").parquet(f"{table_path}/{LEDGER}")
    return added


def append_batch(spark: SparkSession, batch_path: str, table_path: str, batch_id: str) -> int:
    """Merge one delivered batch into the table; returns the rows added (0 for a recorded batch)."""
    return append_batches(spark, [(batch_id, batch_path)], table_path)
