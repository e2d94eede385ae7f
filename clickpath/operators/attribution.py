"""Markov-chain channel attribution over visitors' session journeys.

A visitor's journey is the channels of their sessions in time order, up to
and including the first session with an order. Journeys become a transition
graph: ``(start) -> first channel``, ``channel -> next channel`` and the last
channel to ``(conversion)`` or ``(null)``. The conversion probability is the
chance of reaching ``(conversion)`` from ``(start)``. A channel's removal effect
is the relative drop of that probability when the channel is removed (its
incoming transitions lead to ``(null)``); orders are credited in proportion to
the removal effects.

The journeys and transition counts are Spark jobs over all sessions: the
next session comes from ``with_successor`` (ordered inside hourly buckets of a
visitor, so a visitor with a huge number of sessions is never ordered in one
task) and counts are partial aggregates. The per-graph solve is a linear
system over the channels only, run with ``applyInPandas`` per removal graph.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpath.operators.sequence import with_successor

# Ship the per-graph solver to executors by value, so Python workers need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

START = "(start)"
CONVERSION = "(conversion)"
NULL = "(null)"
BASE = "(none removed)"


def journey_steps(sessions: DataFrame, converting: DataFrame, key: str = "user_id") -> DataFrame:
    """Sessions of each visitor's journey with their successor's channel.

    ``sessions``: ``(key, website_session_id, created_at, channel)``;
    ``converting``: ids of sessions with an order. Returns the journey's
    sessions with ``next_url`` (next channel, NULL for the last) and
    ``converted`` (whether the journey ends in an order).
    """
    sid = "website_session_id"
    flagged = sessions.join(converting.select(sid, F.lit(True).alias("_conv")).distinct(), sid, "left")
    first_conv = (
        flagged.where(F.col("_conv"))
        .groupBy(key)
        .agg(F.min(F.struct("created_at", sid)).alias("_first_conv"))
    )
    pos = F.struct("created_at", sid)
    journey = (
        flagged.join(first_conv, key, "left")
        .where(F.col("_first_conv").isNull() | (pos <= F.col("_first_conv")))
        .select(key, sid, "created_at", "channel", F.col("_first_conv").isNotNull().alias("converted"))
    )
    return with_successor(journey, key=key, ts="created_at", id_col=sid, value="channel")


def transition_counts(steps: DataFrame, key: str = "user_id") -> DataFrame:
    """``(src, dst, weight)`` transition counts of the journeys, with start and end states."""
    sid = "website_session_id"
    starts = (
        steps.groupBy(key)
        .agg(F.min(F.struct("created_at", sid, "channel")).alias("_f"))
        .select(F.lit(START).alias("src"), F.col("_f.channel").alias("dst"))
    )
    moves = steps.where(F.col("next_id").isNotNull()).select(F.col("channel").alias("src"), F.col("next_url").alias("dst"))
    ends = steps.where(F.col("next_id").isNull()).select(
        F.col("channel").alias("src"), F.when(F.col("converted"), F.lit(CONVERSION)).otherwise(F.lit(NULL)).alias("dst")
    )
    return starts.unionByName(moves).unionByName(ends).groupBy("src", "dst").agg(F.count(F.lit(1)).alias("weight"))


def removal_graphs(edges: DataFrame, channels: Sequence[str]) -> DataFrame:
    """The full graph (``graph`` = BASE) and one graph per removed channel, as ``(graph, src, dst, weight)``."""
    g = edges.withColumn("graph", F.explode(F.array(*[F.lit(c) for c in [BASE, *channels]])))
    removed = F.col("graph") != F.lit(BASE)
    return (
        g.where(~(removed & (F.col("src") == F.col("graph"))))
        .withColumn("dst", F.when(removed & (F.col("dst") == F.col("graph")), F.lit(NULL)).otherwise(F.col("dst")))
        .groupBy("graph", "src", "dst")
        .agg(F.sum("weight").alias("weight"))
    )


def _solve(pdf: pd.DataFrame) -> pd.DataFrame:
    """Probability of reaching CONVERSION from START in one graph (absorbing-chain linear solve)."""
    graph = pdf["graph"].iloc[0]
    out = pdf.groupby("src")["weight"].sum()
    transient = sorted(s for s in set(pdf["src"]) if s not in (CONVERSION, NULL))
    if START not in transient:
        return pd.DataFrame({"graph": [graph], "conversion_probability": [0.0]})
    idx = {s: i for i, s in enumerate(transient)}
    q = np.zeros((len(transient), len(transient)))
    r = np.zeros(len(transient))
    for src, dst, w in zip(pdf["src"], pdf["dst"], pdf["weight"]):
        p = float(w) / float(out[src])
        if dst == CONVERSION:
            r[idx[src]] += p
        elif dst in idx:
            q[idx[src], idx[dst]] += p
    x = np.linalg.lstsq(np.eye(len(transient)) - q, r, rcond=None)[0]
    return pd.DataFrame({"graph": [graph], "conversion_probability": [float(x[idx[START]])]})


def conversion_probabilities(graphs: DataFrame) -> DataFrame:
    """``(graph, conversion_probability)`` for every graph."""
    return graphs.groupBy("graph").applyInPandas(_solve, "graph string, conversion_probability double")
