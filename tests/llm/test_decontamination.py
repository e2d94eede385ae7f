"""Verbatim benchmark matches against comparing every window of words."""

from __future__ import annotations

import re

from documents import prose, table

from clickpath.llm.decontamination import covered_words, with_matches, without_benchmark


def _words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _expected(text, items):
    words, hit, ids = _words(text), set(), set()
    for item_id, item in items:
        item = _words(item)
        size = min(10, len(item))
        windows = {tuple(item[i : i + size]) for i in range(len(item) - size + 1)} if item else set()
        for i in range(len(words) - size + 1 if windows else 0):
            if tuple(words[i : i + size]) in windows:
                hit.update(range(i, i + size))
                ids.add(item_id)
    return len(words), len(hit), ids


def test_matches_equal_all_windows(spark):
    items = [("1", prose(1, 40)), ("2", prose(2, 12)), ("3", "only four words here"), ("4", None), ("5", " ... "), ("2", prose(3, 11)), ("6", prose(1, 40))]
    cut = lambda text, a, b: " ".join(text.split()[a:b])
    texts = [
        None, "", "?!", prose(9, 300), f"{prose(8, 30)} {cut(items[0][1], 5, 30).upper()} {prose(7, 9)}", cut(items[0][1], 0, 9), cut(items[0][1], 0, 10),
        f"x {items[1][1]} {items[1][1]}", "Only: four, words -- here", "only four words", f"{cut(items[0][1], 0, 15)} {cut(items[0][1], 10, 40)}", prose(11, 15_000) + " " + prose(3, 11),
    ]
    documents = table(spark, texts, found=["x"] * len(texts), n_words=["y"] * len(texts))
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    wanted = {i: _expected(text, items) for i, text in enumerate(texts)}
    for broadcast_bytes in (1 << 20, 100):  # all at once, and item by item
        rows = with_matches(documents, benchmark, broadcast_bytes=broadcast_bytes).withColumn("covered", covered_words("matches")).collect()
        assert {r.doc_id: (r.n_words, r.covered, {m.item_id for m in r.matches}) for r in rows} == wanted
    kept = without_benchmark(documents, benchmark)
    assert kept.columns == documents.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, (_, hit, _) in wanted.items() if not hit}


def test_longest_match_and_its_place(spark):
    item = prose(1, 40)
    text = f"{prose(2, 6)} {' '.join(item.split()[3:25])} end"
    (row,) = with_matches(table(spark, [text]), spark.createDataFrame([("q", item)], "item_id string, text string")).collect()
    assert [(m.item_id, m.item_word, m.word, m.length) for m in row.matches] == [("q", 3, 6, 22)]


def test_empty_tables(spark):
    none = spark.createDataFrame([], "item_id string, text string")
    assert with_matches(table(spark, ["some words"]), none).first().matches == []
    assert with_matches(table(spark, ["x"]).where("false"), none).count() == 0
