"""Ranked search against scoring every document in plain Python."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from documents import prose, table

from clickpath.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text: str | None) -> list[str]:
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_ranking(documents: dict[int, str | None], query: str | None, k: int) -> list[tuple[int, int, int]]:
    counts = {i: Counter(terms(t)) for i, t in documents.items()}
    lengths = {i: sum(c.values()) for i, c in counts.items()}
    docs, words = sum(n > 0 for n in lengths.values()), sum(lengths.values())
    scores = Counter()
    for term in set(terms(query)):
        holders = [i for i in counts if term in counts[i]]
        weight = math.floor(1000 * math.log((2 * docs + 2) / (2 * len(holders) + 1)))
        for i in holders:
            norm = 100 - 50 + 50 * lengths[i] * docs // words
            scores[i] += weight * (1000000000 * counts[i][term] // (1000 * counts[i][term] + 20 * norm))
    ranked = sorted((-s, i) for i, s in scores.items() if s > 0)[:k]
    return [(rank, i, -s) for rank, (s, i) in enumerate(ranked, 1)]


@pytest.mark.parametrize("shard_bytes,block,query_words", [(8 << 20, 64, 500_000), (4000, 3, 40)])
def test_results_match_scoring_all_documents(spark, monkeypatch, shard_bytes, block, query_words):
    for name, value in {"SHARD_BYTES": shard_bytes, "BLOCK": block, "QUERY_WORDS": query_words}.items():
        monkeypatch.setattr(lexical_search, name, value)
    rng = random.Random(4)
    common = [prose(k, 1) for k in range(60)]
    texts = [" ".join(rng.choices(common, [1 / (r + 1) for r in range(60)], k=rng.choice([3, 20, 80]))) for _ in range(500)]
    texts += [texts[3]] * 40 + [None, "", "...", "É É é", "A1 a1 B_2", "rare " * 300 + texts[0], prose(5, 2000)]
    docs = {i: t for i, t in enumerate(texts)}
    asked = {k: " ".join(rng.sample(common, 12)) for k in range(8)} | {20: texts[3], 21: "RARE É é b", 22: None, 23: "", 24: "never-seen unheardof"}
    queries = spark.createDataFrame(list(asked.items()), "item_id long, text string")
    stored = table(spark, texts, rank=["x"] * len(texts), words=["y"] * len(texts)).repartition(3)
    rows = lexical_search.ranked_documents(stored, queries, 10).collect()
    got = {}
    for r in sorted(rows):
        got.setdefault(r.item_id, []).append((r.rank, r.doc_id, r.score))
    assert got == {k: v for k, q in asked.items() if (v := plain_ranking(docs, q, 10))}


def test_an_index_of_all_words_answers_any_query(spark, tmp_path):
    texts = [prose(k, 50) for k in range(200)]
    index = lexical_search.build_index(table(spark, texts), f"{tmp_path}/index")
    queries = spark.createDataFrame([("a", texts[7][:60]), ("b", texts[9])], "item_id string, text string")
    for row in lexical_search.search(index, lexical_search.query_words(queries, "item_id", "text"), 1).collect():
        assert row.doc_id == {"a": 7, "b": 9}[row.query]


def test_blocks_survive_packing():
    rng = np.random.default_rng(1)
    sizes = np.array([1, 64, 64, 5])
    gaps = rng.integers(0, 200, sizes.sum())
    gaps[70], times = 70_000, rng.integers(1, 300, sizes.sum())
    packed, lengths = lexical_search.pack(gaps, times, sizes)
    heads = np.cumsum(sizes) - sizes
    doc = np.cumsum(gaps)
    some = np.array([1, 3])
    found, counted = lexical_search.unpack(packed, (np.cumsum(lengths) - lengths)[some], sizes[some], doc[heads[some] - 1])
    places = np.concatenate([np.arange(heads[i], heads[i] + sizes[i]) for i in some])
    assert (found == doc[places]).all() and (counted == times[places]).all()


def test_empty_tables(spark):
    docs, queries = table(spark, ["a b"]), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert lexical_search.ranked_documents(docs.where("false"), queries, 5).count() == 0
    assert lexical_search.ranked_documents(docs, queries.where("false"), 5).count() == 0
