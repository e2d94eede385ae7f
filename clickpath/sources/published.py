"""Tables that a job builds anew on each run and that readers see only when complete.

Every run writes a new version folder, then adds one row to the table's list
of versions. Readers take the latest version listed. A run that stops half-way
is never read, and a rerun replaces the table as a whole.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

VERSIONS_SCHEMA = "version string, published_ns bigint"


def publish(table: DataFrame, path: str) -> DataFrame:
    """Write ``table`` as the new version of the table at ``path`` and return it as written."""
    spark, version = table.sparkSession, f"v-{uuid.uuid4().hex}"
    table.write.parquet(f"{path}/data/{version}")
    spark.createDataFrame([(version, time.time_ns())], VERSIONS_SCHEMA).coalesce(1).write.mode("append").parquet(f"{path}/versions")
    return spark.read.parquet(f"{path}/data/{version}")


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """The latest complete version of the table at ``path``."""
    latest = spark.read.schema(VERSIONS_SCHEMA).parquet(f"{path}/versions").orderBy("published_ns", ascending=False).first()
    return spark.read.parquet(f"{path}/data/{latest['version']}")
