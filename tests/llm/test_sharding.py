"""Shards have equal sizes and the same mixture, and lose nothing."""

from __future__ import annotations

from collections import Counter

import pytest
from documents import table

from clickpath.llm import sharding


@pytest.mark.parametrize("slice_rows", [50_000, 40])
def test_every_shard_has_the_mixture(spark, monkeypatch, slice_rows):
    monkeypatch.setattr(sharding, "SLICE_ROWS", slice_rows)
    sources = ["big"] * 300 + ["small"] * 90 + [None] * 41 + [""] * 20 + ["rare"] * 2
    documents = table(spark, ["same text"] * len(sources), source=sources, rank=["x"] * len(sources), place=["y"] * len(sources))
    rows = sharding.stratified_shards(documents, shards=7, seed=3).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(sources)))
    slots = {s: sorted(r.slot for r in rows if r.shard == s) for s in range(7)}
    assert all(slots[s] == list(range(len(slots[s]))) for s in slots)
    sizes = [len(x) for x in slots.values()]
    assert max(sizes) - min(sizes) <= 1
    mixture = Counter((r.shard, sources[r.doc_id]) for r in rows)
    for source in set(sources):
        counts = [mixture[s, source] for s in range(7)]
        # Cuts fall between rows of all sources, so one row may go astray beside the rounding.
        assert all(abs(n - sources.count(source) / 7) < 1.5 for n in counts)
    again = sharding.stratified_shards(documents.repartition(5), shards=7, seed=3).collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, again))


def test_few_rows(spark):
    documents = table(spark, ["a", None])
    assert sorted(r.slot for r in sharding.stratified_shards(documents).collect()) == [0, 0]
    assert sharding.stratified_shards(documents.where("false")).count() == 0


def test_written_shards_hold_all_documents(spark, tmp_path):
    documents = table(spark, ["a", "b", None, "d", ""])
    sharding.write_shards(documents, str(tmp_path / "shards"), shards=2)
    back = spark.read.parquet(str(tmp_path / "shards"))
    assert sorted(r.doc_id for r in back.collect()) == [0, 1, 2, 3, 4]
    assert {r.shard for r in back.collect()} == {0, 1}
