"""Nearest vectors against scoring every pair."""

from __future__ import annotations

import math
import random

import pytest

from clickpath.llm import vector_search


@pytest.mark.parametrize("part_rows", [100_000, 90])
def test_best_vectors_match_all_pairs(spark, monkeypatch, part_rows):
    monkeypatch.setattr(vector_search, "PART_ROWS", part_rows)
    monkeypatch.setattr(vector_search, "PART_QUERIES", 9)
    monkeypatch.setattr(vector_search, "BLOCK_ROWS", 16)
    rng = random.Random(2)
    rows = [(i, [rng.gauss(k % 3, 1) for k in range(8)]) for i in range(300)]
    rows += [(i, rows[7][1]) for i in range(300, 360)]  # ties
    rows += [(400, None), (401, [1.0, None] + [0.0] * 6), (402, [float("nan")] * 8), (403, [float("inf")] * 8), (404, [0.0] * 8), (405, [1.0])]
    table = spark.createDataFrame([(i, v, "x", 0) for i, v in rows], "vec_id long, embedding array<float>, id string, score int")
    got = {}
    for r in vector_search.top_vectors(table, table.where("vec_id % 10 = 0")).collect():
        got.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    stored = {r.vec_id: r.embedding for r in table.collect()}
    whole = {i: [math.floor(256 * x) for x in v] for i, v in stored.items() if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    for q in [i for i in whole if i % 10 == 0]:
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:5]
        assert sorted(got.pop(q)) == [(k, i, -s) for k, (s, i) in enumerate(scores, 1)]
    assert not got


def test_fewer_vectors_than_asked_for(spark):
    table = spark.createDataFrame([(0, [1.0]), (1, [2.0])], "vec_id long, embedding array<float>")
    assert [(r.query_id, r.rank, r.vec_id) for r in vector_search.top_vectors(table, table.where("vec_id = 0")).collect()] == [(0, 1, 1)]
    assert vector_search.top_vectors(table.where("false"), table).count() == 0
