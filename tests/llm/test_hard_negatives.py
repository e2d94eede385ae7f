"""Mined negatives against scoring every pair in plain Python."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickpath.llm import hard_negatives


def plain_negatives(rows: dict[int, tuple[list[int], int]], asking, positives: int, negatives: int) -> set[tuple]:
    dot = lambda a, b: sum(x * y for x, y in zip(a, b))
    found = set()
    for a in filter(asking, rows):
        vector, label = rows[a]
        scored = sorted((-dot(vector, v), i) for i, (v, _) in rows.items() if i != a)
        for p, positive in [x for x in scored if rows[x[1]][1] == label][:positives]:
            fits = [x for x in scored if rows[x[1]][1] != label and 30 * -p <= 100 * -x[0] <= 90 * -p][:negatives]
            found |= {(a, positive, rank, i, -p, -s) for rank, (s, i) in enumerate(fits, 1)}
    return found


@pytest.mark.parametrize("part_rows,spread,scale", [(50_000, 0.2, 1), (90, 0.02, 1), (90, 1.0, 1), (70, 0.3, 1e5)])
def test_negatives_match_all_pairs(spark, monkeypatch, part_rows, spread, scale):
    monkeypatch.setattr(hard_negatives, "PART_ROWS", part_rows)
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 16)
    monkeypatch.setattr(hard_negatives, "ROUTED_PARTS", 2)
    rng = random.Random(part_rows)
    centres = [[rng.gauss(0, 1) for _ in range(6)] for _ in range(8)]
    rows = [(i, [scale * (c + rng.gauss(0, spread)) for c in centres[i % 8]], rng.randrange(3)) for i in range(400)]
    rows += [(i, rows[7][1], i % 2) for i in range(400, 460)]  # ties
    rows += [(500, None, 1), (501, [1.0, None] + [0.0] * 4, 1), (502, [math.nan] * 6, 1), (503, [math.inf] * 6, 1), (504, [0.0] * 6, 1), (510, [1.0], 1), (520, [1.0] * 6, None)]
    table = spark.createDataFrame([(i, v, l, "x", 0) for i, v, l in rows], "vec_id long, embedding array<double>, label int, part string, score int")
    whole = {i: ([math.floor(256 * x) for x in v], l) for i, v, l in rows if v and l is not None and all(x is not None and math.isfinite(x) for x in v)}
    got = hard_negatives.hard_negatives(table, F.col("vec_id") % 10 == 0).collect()
    assert len(got) == len(set(got))
    assert set(map(tuple, got)) == plain_negatives(whole, lambda i: i % 10 == 0, 5, 10)


def test_bounds_hold_for_every_pair():
    rng = np.random.default_rng(3)
    rows = np.floor(256 * np.concatenate([rng.normal(size=(200, 5)), rng.normal(size=(1, 5)) + 1e-3 * rng.normal(size=(200, 5))])).astype(np.int64)
    references = rows[::50]
    norms, angles = hard_negatives.angles_to(rows, references)
    low, high = hard_negatives.score_bounds(norms, angles, hard_negatives.boxes_of(norms, angles, 1))
    scores = rows @ rows.T
    assert (low <= scores).all() and (scores <= high).all()
    assert (high - low)[200:, 200:].mean() < 0.05 * scores[200:, 200:].mean()  # near copies are told apart from the rest


def test_empty_tables_and_missing_partners(spark):
    table = spark.createDataFrame([(0, [1.0], 1), (1, [1.0], 1), (2, [0.5], 2), (3, [2.0], 2)], "vec_id long, embedding array<float>, label int")
    rows = hard_negatives.hard_negatives(table, F.col("vec_id") == 0).collect()
    assert [tuple(r) for r in rows] == [(0, 1, 1, 2, 65536, 32768)]
    assert hard_negatives.hard_negatives(table.where("false"), F.lit(True)).count() == 0
    assert hard_negatives.hard_negatives(table, F.lit(False)).count() == 0
