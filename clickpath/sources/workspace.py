"""Where jobs put the tables they write: the cluster's shared checkpoint folder.

Jobs that write tables (loads, appends, streams, report runs) take their
output folder as an argument. The named analyses that need one derive it from
``spark.checkpoint.dir``, the folder every executor can reach, so nothing is
ever written to a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; fails if none is set."""
    d = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return d.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared folder for one run of ``name``."""
    return f"{shared_dir(spark)}/clickpath-{name}-{uuid.uuid4().hex}"
