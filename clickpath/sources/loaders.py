"""Loads of raw delivery files into the three date-partitioned tables.

Every load follows the same steps:

1. Check the files' own schema against the declared one; a mismatch stops the
   job (``SchemaMismatch``) instead of reading the files loosely.
2. Write exact repeats once: ``distinct`` over all columns, which Spark
   combines map-side, so a row delivered a million times is reduced in the
   reading tasks before any shuffle.
3. Quarantine rows with a missing key and every row of a key that occurs with
   different values. The key check is a window count over the key on the
   already deduplicated rows, so a hot key holds only its distinct variants.
4. Write the table partitioned by its date column. Rows are range-partitioned
   on (date, key) first: each task writes a contiguous slice of a few dates, a
   busy day is split across tasks by key, and the table gets about one file
   per task instead of one per task and date.

Quarantined rows keep their values and carry a ``reason``. Output folders must
not exist yet: a load never replaces or removes an existing table.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickpath.sources.tables import (
    ORDERS_SCHEMA,
    PAGEVIEWS_SCHEMA,
    SESSIONS_SCHEMA,
    check_schema,
)

# Rows per output file aimed for when range-partitioning a table before writing.
ROWS_PER_FILE = 2_000_000


@dataclass(frozen=True)
class LoadResult:
    """Paths written by one load."""

    table: str
    quarantine: str


def _tag_rows(rows: DataFrame, key: str, required: list[str]) -> DataFrame:
    """Distinct rows with ``reason``: NULL for clean rows, else why the row is quarantined.

    Rows with a NULL key skip the key window, so a flood of keyless rows never
    gathers in one window partition.
    """
    missing = F.lit(False)
    for c in required:
        missing = missing | F.col(c).isNull()
    distinct = rows.distinct()
    keyed = distinct.where(F.col(key).isNotNull()).withColumn(
        "_variants", F.count(F.lit(1)).over(Window.partitionBy(key))
    )
    reason = F.when(missing, F.lit("missing key")).when(F.col("_variants") > 1, F.lit("conflicting values"))
    keyless = distinct.where(F.col(key).isNull()).withColumn("reason", F.lit("missing key"))
    return keyed.withColumn("reason", reason).drop("_variants").unionByName(keyless)


def _load(tagged: DataFrame, quarantine_path: str, write_clean) -> None:
    """Write quarantined rows, then clean rows; the tagged rows are kept for the second write."""
    tagged = tagged.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        tagged.where(F.col("reason").isNotNull()).write.parquet(quarantine_path)
        write_clean(tagged.where(F.col("reason").isNull()).drop("reason"))
    finally:
        tagged.unpersist()


def _write_by_date(df: DataFrame, path: str, date_col: str, key: str) -> None:
    """Range-partition on (date, key) into slices of about ``ROWS_PER_FILE`` rows, then write by date.

    The slice count follows the row count (the input is persisted by the
    caller, so counting it is one cheap pass), so each task writes about one
    file whatever the table size; the session's shuffle partitions are the
    lower bound.
    """
    floor = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    slices = max(floor, math.ceil(df.count() / ROWS_PER_FILE))
    (
        df.repartitionByRange(slices, date_col, key)
        .write.option("maxRecordsPerFile", ROWS_PER_FILE)
        .partitionBy(date_col)
        .parquet(path)
    )


def _read_raw(spark: SparkSession, raw_path: str, schema: T.StructType) -> DataFrame:
    check_schema(spark, raw_path, schema)
    return spark.read.schema(schema).parquet(raw_path)


def load_sessions(spark: SparkSession, raw_path: str, out_path: str, quarantine_path: str) -> LoadResult:
    """Load raw session files into a table partitioned by ``session_date``."""
    raw = _read_raw(spark, raw_path, SESSIONS_SCHEMA)
    tagged = _tag_rows(raw, "website_session_id", ["website_session_id", "created_at"])
    _load(
        tagged,
        quarantine_path,
        lambda clean: _write_by_date(
            clean.withColumn("session_date", F.to_date("created_at")), out_path, "session_date", "website_session_id"
        ),
    )
    return LoadResult(out_path, quarantine_path)


def load_pageviews(spark: SparkSession, raw_path: str, out_path: str, quarantine_path: str) -> LoadResult:
    """Load raw pageview files into a table partitioned by ``view_date``.

    Views of sessions missing from the session table are kept: a view is a
    fact of its own, and the session may arrive in a later delivery.
    """
    raw = _read_raw(spark, raw_path, PAGEVIEWS_SCHEMA)
    tagged = _tag_rows(raw, "website_pageview_id", [f.name for f in PAGEVIEWS_SCHEMA.fields])
    _load(
        tagged,
        quarantine_path,
        lambda clean: _write_by_date(
            clean.withColumn("view_date", F.to_date("created_at")), out_path, "view_date", "website_pageview_id"
        ),
    )
    return LoadResult(out_path, quarantine_path)


def load_orders(
    spark: SparkSession, raw_path: str, sessions: DataFrame, out_path: str, quarantine_path: str
) -> LoadResult:
    """Load raw order files into a table partitioned by ``order_date``, flagging orders without a session.

    ``has_session`` comes from a left join with the distinct session ids, so
    the session table is only scanned for its key column.
    """
    raw = _read_raw(spark, raw_path, ORDERS_SCHEMA)
    tagged = _tag_rows(raw, "order_id", ["order_id"])
    ids = sessions.select(F.col("website_session_id"), F.lit(True).alias("has_session")).distinct()
    cols = [f.name for f in ORDERS_SCHEMA.fields]

    def write_clean(clean: DataFrame) -> None:
        flagged = clean.join(ids, "website_session_id", "left").select(
            *cols,
            F.to_date("created_at").alias("order_date"),
            F.coalesce("has_session", F.lit(False)).alias("has_session"),
        )
        _write_by_date(flagged, out_path, "order_date", "order_id")

    _load(tagged, quarantine_path, write_clean)
    return LoadResult(out_path, quarantine_path)


def read_loaded(spark: SparkSession, path: str, schema: T.StructType, extra: list[tuple[str, T.DataType]]) -> DataFrame:
    """Read a table written by a load with its declared columns and the partition/extra columns."""
    full = T.StructType(list(schema.fields) + [T.StructField(n, t) for n, t in extra])
    return spark.read.schema(full).parquet(path)
