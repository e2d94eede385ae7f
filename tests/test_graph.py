"""Graph iterations against a direct solve of the same equations."""

from __future__ import annotations

import numpy as np
import pytest

from clickpath.operators import graph

# A made-up page graph for the test.
EDGES = [
    ("a", "b", 3.0), ("a", "c", 1.0), ("b", "c", 2.0), ("b", "a", 1.0), ("c", "goal", 1.0), ("c", "out", 1.0),
    ("d", "e", 1.0), ("e", "d", 1.0),  # a loop that never reaches the goal
    ("a", "d", 1.0), ("f", "a", 2.0),  # f is only a source; b -> a -> d leaks into the loop
]
NAMES = sorted({n for e in EDGES for n in e[:2]} | {"lonely"})  # lonely has no edges at all


@pytest.fixture(scope="module")
def tables(spark):
    return spark.createDataFrame(EDGES, "src string, dst string, weight double"), spark.createDataFrame([(n,) for n in NAMES], "node string")


def _matrix():
    m = np.zeros((len(NAMES), len(NAMES)))
    for a, b, w in EDGES:
        m[NAMES.index(a), NAMES.index(b)] = w
    return m / np.maximum(m.sum(axis=1, keepdims=True), 1e-300)


def test_pagerank_solves_its_equations(tables):
    got = {r["node"]: r["x"] for r in graph.pagerank(*tables, damping=0.85).collect()}
    y = np.linalg.solve(np.eye(len(NAMES)) - 0.85 * _matrix().T, np.full(len(NAMES), 0.15 / len(NAMES)))
    assert [got[n] for n in NAMES] == pytest.approx(list(y / y.sum()), abs=1e-8)


def test_absorption_solves_its_equations(tables):
    got = {r["node"]: r["x"] for r in graph.absorption_probability(*tables, target="goal", sinks=["out"]).collect()}
    live = [NAMES.index(n) for n in "abcf"]
    m = _matrix()
    x = np.linalg.solve(np.eye(4) - m[np.ix_(live, live)], m[live, NAMES.index("goal")])
    assert [got[n] for n in "abcf"] == pytest.approx(list(x), abs=1e-8)
    assert (got["goal"], got["out"], got["d"], got["lonely"]) == (1.0, 0.0, 0.0, 0.0)


def test_unfinished_iteration_fails(tables):
    with pytest.raises(graph.NotConverged):
        graph.pagerank(*tables, max_steps=8, tol=0.0)
