"""Streams delivered in ascending id order, with repeated ids and late rows removed exactly.

The live monitors read a folder of delivered Parquet files with Structured
Streaming, one or more files per micro-batch, in delivery order. Each
micro-batch goes through ``foreachBatch``:

1. exact repeats inside the batch are written once (``distinct``);
2. optionally a row filter (for example only billing pages) is applied;
3. if a lateness bound is given, a row is late when its time is more than the
   bound earlier than the largest time among rows of lower id. That largest
   time is the larger of the stored maximum of all earlier batches and the
   running maximum inside the batch (``with_high_water``, a distributed
   prefix maximum, so a big micro-batch is never ordered in one task);
4. rows whose id was counted in an earlier batch are dropped by a left-anti
   join against the counted rows. Deliveries come in id order, so only counted
   rows with an id at or above the batch's lowest id are read, which the
   Parquet scan narrows with its min/max statistics;
5. the counted rows and any per-batch partial aggregates are written to folders
   of this attempt, ``<part>/batch=N/attempt=...``. Only when all of them are
   complete does one row in the ledger name the attempt and the largest time
   seen so far.

Readers take only what the ledger names. A batch that was stopped half-way is
run again as a new attempt, and what the stopped one left is never read. A
batch that is in the ledger already is skipped. The stream's checkpoint (in
``<out>/checkpoint``) records which files were done, so a stopped stream
started again resumes at the next delivery. Spark's own watermark is not used
to drop rows, because it only looks at earlier micro-batches and would keep
rows that the lateness rule drops.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickpath.operators.sequence import with_high_water

BatchHandler = Callable[[DataFrame, str], None]

LEDGER = "ledger"
LEDGER_SCHEMA = T.StructType(
    [T.StructField("batch", T.LongType()), T.StructField("attempt", T.StringType()), T.StructField("top", T.TimestampNTZType())]
)


@dataclass(frozen=True)
class OrderedFeed:
    """A folder of delivered files read as a stream in ascending ``id_col``."""

    source: str
    schema: T.StructType
    id_col: str
    time_col: str = "created_at"
    lateness: dt.timedelta | None = dt.timedelta(hours=24)
    where: Callable[[], Column] | None = None
    files_per_batch: int = 100
    handlers: dict[str, BatchHandler] = field(default_factory=dict)


def _exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
    except Exception as err:  # missing or still empty folders
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return False
        raise
    return True


def read_ledger(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row per finished batch: its attempt, and ``top``, the largest time seen up to it."""
    path = f"{out_dir.rstrip('/')}/{LEDGER}"
    return spark.read.schema(LEDGER_SCHEMA).parquet(path) if _exists(spark, path) else spark.createDataFrame([], LEDGER_SCHEMA)


def read_parts(spark: SparkSession, out_dir: str, part: str, schema: T.StructType | None = None) -> DataFrame | None:
    """What finished batches wrote to ``<out>/<part>``, with their ``batch`` column, or None if there is nothing yet."""
    path = f"{out_dir.rstrip('/')}/{part}"
    if not _exists(spark, path):
        return None
    reader = spark.read
    if schema is not None:
        reader = reader.schema(T.StructType(list(schema.fields) + LEDGER_SCHEMA.fields[:2]))
    return reader.parquet(path).join(read_ledger(spark, out_dir).select("batch", "attempt"), ["batch", "attempt"], "left_semi").drop("attempt")


def _process(feed: OrderedFeed, out_dir: str) -> Callable[[DataFrame, int], None]:
    cols = [f.name for f in feed.schema.fields]
    out_dir = out_dir.rstrip("/")

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        ledger = read_ledger(spark, out_dir)
        done = ledger.agg(F.max("batch").alias("batch"), F.max("top").alias("top")).first()
        if done["batch"] is not None and done["batch"] >= batch_id:
            return
        attempt = f"a-{uuid.uuid4().hex}"
        place = lambda part: f"{out_dir}/{part}/batch={batch_id}/attempt={attempt}"
        rows = batch.select(*cols).distinct()
        if feed.where is not None:
            rows = rows.where(feed.where())
        rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            bounds = rows.agg(F.min(feed.id_col).alias("lo"), F.max(feed.time_col).alias("top")).first()
            counted = rows
            if feed.lateness is not None and bounds["lo"] is not None:
                hw = with_high_water(rows, feed.id_col, feed.time_col, "_hw")
                if done["top"] is not None:
                    hw = hw.withColumn("_hw", F.greatest(F.col("_hw"), F.lit(done["top"]).cast(T.TimestampNTZType())))
                bound = F.col("_hw") - F.expr(f"INTERVAL {int(feed.lateness.total_seconds())} SECONDS")
                counted = hw.where(F.col("_hw").isNull() | (F.col(feed.time_col) >= bound)).drop("_hw")
            seen = read_parts(spark, out_dir, "counted", feed.schema)
            if seen is not None and bounds["lo"] is not None:
                seen = seen.where(F.col(feed.id_col) >= bounds["lo"])
                counted = counted.join(seen.select(feed.id_col), feed.id_col, "left_anti")
            counted.write.parquet(place("counted"))
        finally:
            rows.unpersist()
        written = spark.read.schema(feed.schema).parquet(place("counted"))
        for part, handler in feed.handlers.items():
            handler(written, place(part))
        top = max((t for t in (bounds["top"], done["top"]) if t is not None), default=None)
        spark.createDataFrame([(batch_id, attempt, top)], LEDGER_SCHEMA).coalesce(1).write.mode("append").parquet(f"{out_dir}/{LEDGER}")

    return run


def run_feed(spark: SparkSession, feed: OrderedFeed, out_dir: str) -> None:
    """Process every delivery not yet done, then stop (``availableNow``); safe to call again later."""
    stream = (
        spark.readStream.schema(feed.schema).option("maxFilesPerTrigger", feed.files_per_batch).parquet(feed.source)
    )
    query = (
        stream.writeStream.foreachBatch(_process(feed, out_dir))
        .option("checkpointLocation", f"{out_dir.rstrip('/')}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
