"""Iterative measures on a weighted page graph, computed with DataFrame joins.

The graph is an edge table ``(src, dst, weight)``, optionally with a ``graph``
column so that many graphs are solved in the same jobs. Each step is a join of
the current values with the edges and an aggregation on the receiving node, and
is checkpointed into the session's checkpoint folder; no edge or value table is
ever collected.

Plain steps approach the solution by a constant factor each. Every ``CYCLE``
steps the last values are therefore combined with the weights that make the
remaining change smallest. The weights come from the sums of products of the
changes, a few dozen numbers whatever the size of the graph. A graph with few
pages is solved after a cycle or two, and a large one in far fewer steps.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GRAPH = "graph"


class NotConverged(RuntimeError):
    """Raised when an iteration is still changing after the number of rounds it was given."""


def _require_checkpoint_dir(df: DataFrame) -> None:
    if not df.sparkSession.sparkContext.getCheckpointDir():
        raise RuntimeError("set spark.checkpoint.dir (a folder shared by the cluster) before iterating on a graph")


def _with_graph(df: DataFrame) -> DataFrame:
    return df if GRAPH in df.columns else df.withColumn(GRAPH, F.lit(0))


def transition_probabilities(edges: DataFrame) -> DataFrame:
    """``(graph, src, dst, p)`` with each source's out-weights normalised to sum to 1."""
    e = _with_graph(edges)
    out = e.groupBy(GRAPH, "src").agg(F.sum("weight").alias("_out"))
    return e.join(out, [GRAPH, "src"]).select(GRAPH, "src", "dst", (F.col("weight") / F.col("_out")).alias("p"))


CYCLE = 8


def _fixed_point(start: DataFrame, flow: Callable[[DataFrame], DataFrame], value: Column, tol: float, max_steps: int) -> DataFrame:
    """Repeat ``x = value(flow(x))`` until no value changes by more than ``tol`` of itself.

    start has graph, node, x and any columns that ``value`` uses; flow maps
    (graph, node, x) to (graph, node, _in).
    """
    kept = [c for c in start.columns if c != "x"]
    state = start.select(*kept, F.col("x").alias("x0")).checkpoint(eager=True)
    for _ in range(0, max_steps, CYCLE):
        for i in range(CYCLE):
            inflow = flow(state.select(GRAPH, "node", F.col(f"x{i}").alias("x")))
            xs = [f"x{k}" for k in range(i + 1)]
            state = state.join(inflow, [GRAPH, "node"], "left").select(*kept, *xs, value.alias(f"x{i + 1}")).checkpoint(eager=True)
        change = [F.col(f"x{i + 1}") - F.col(f"x{i}") for i in range(CYCLE)]
        worst = F.max(F.abs(change[-1]) / F.greatest(F.abs(f"x{CYCLE}"), F.lit(1e-12)))
        products = [F.sum(change[i] * change[j]) for i in range(CYCLE) for j in range(CYCLE)]
        left, *sums = state.agg(worst, *products).first()
        if left is None or left <= tol:
            return state.select(GRAPH, "node", F.col(f"x{CYCLE}").alias("x"))
        gram = np.array(sums, float).reshape(CYCLE, CYCLE)
        # Least squares for the changes' weights, as steps away from the last change; the weights add up to 1.
        apart = np.eye(CYCLE)[:-1] - np.eye(CYCLE)[1:]
        normal = apart @ gram @ apart.T
        scale = np.sqrt(np.maximum(np.diag(normal), 1e-300))
        weights = (np.linalg.lstsq(normal / np.outer(scale, scale), -(apart @ gram[:, -1]) / scale, rcond=1e-13)[0] / scale) @ apart
        weights[-1] += 1.0
        combined = sum((F.lit(float(w)) * F.col(f"x{i + 1}") for i, w in enumerate(weights)), F.lit(0.0))
        state = state.select(*kept, combined.alias("x0"))
    raise NotConverged(f"values still change after {max_steps} steps")


def pagerank(edges: DataFrame, nodes: DataFrame, damping: float = 0.85, tol: float = 1e-10, max_steps: int = 2_000) -> DataFrame:
    """PageRank of every node: ``(graph, node, x)``, ranks summing to 1 per graph.

    Rank held by nodes without out-edges is spread evenly over all nodes. With
    both the teleport and that spread uniform, the ranks are proportional to the
    solution of ``y = (1 - d) / N + d P' y`` (no dangling term), so each
    step is one join and one aggregation, and the ranks are normalised once
    at the end.
    """
    _require_checkpoint_dir(edges)
    p = transition_probabilities(edges).checkpoint(eager=True)
    n = _with_graph(nodes).select(GRAPH, "node").distinct()
    start = n.join(n.groupBy(GRAPH).agg(F.count(F.lit(1)).cast("double").alias("_n")), GRAPH).withColumn("x", 1.0 / F.col("_n"))

    def flow(x: DataFrame) -> DataFrame:
        sent = p.join(x.withColumnRenamed("node", "src"), [GRAPH, "src"])
        return sent.groupBy(GRAPH, F.col("dst").alias("node")).agg(F.sum(F.col("p") * F.col("x")).alias("_in"))

    value = (1.0 - damping) / F.col("_n") + damping * F.coalesce("_in", F.lit(0.0))
    x = _fixed_point(start, flow, value, tol, max_steps)
    total = x.groupBy(GRAPH).agg(F.sum("x").alias("_total"))
    return x.join(total, GRAPH).select(GRAPH, "node", (F.col("x") / F.col("_total")).alias("x"))


def absorption_probability(
    edges: DataFrame, nodes: DataFrame, target: str, sinks: list[str], tol: float = 1e-10, max_steps: int = 20_000
) -> DataFrame:
    """Probability of ending in ``target`` before any of ``sinks``, per node: ``(graph, node, x)``.

    The least non-negative solution of ``x(a) = sum_b P(a, b) x(b)`` with
    ``x(target) = 1`` and ``x(sink) = 0``. Starting from 0, nodes that can't
    reach the target stay at 0. Out-edges of the target and the sinks are ignored.
    """
    _require_checkpoint_dir(edges)
    p = transition_probabilities(edges).where(~F.col("src").isin([target, *sinks])).checkpoint(eager=True)
    fixed = F.when(F.col("node") == target, F.lit(1.0)).when(F.col("node").isin(sinks), F.lit(0.0))
    start = _with_graph(nodes).select(GRAPH, "node").distinct().withColumn("x", F.coalesce(fixed, F.lit(0.0)))

    def flow(x: DataFrame) -> DataFrame:
        reached = p.join(x.withColumnRenamed("node", "dst"), [GRAPH, "dst"])
        return reached.groupBy(GRAPH, F.col("src").alias("node")).agg(F.sum(F.col("p") * F.col("x")).alias("_in"))

    return _fixed_point(start, flow, F.coalesce(fixed, F.col("_in"), F.lit(0.0)), tol, max_steps)
