"""Language and quality: held-out accuracy on made-up documents, and odd rows."""

from __future__ import annotations

import pytest
from documents import prose, table
from pyspark.sql import functions as F

from clickpath.llm import language, text_quality


def test_languages_of_unseen_texts(spark):
    texts = [prose(k, 5 + k, ("en", "de")[k % 2]) for k in range(120)]
    langs = [("en", "de")[k % 2] for k in range(120)]
    odd = [None, "", "123 !?", "x" * 100_000, texts[0]]
    documents = table(spark, texts + odd, lang=langs + [None, "en", "en", None, "en"], score=["z"] * 125)
    model = language.fit_language_model(documents.where("doc_id < 80"), language.pieces_file())
    rows = documents.select("doc_id", "lang", language.detect_language("text", spark, model).alias("found")).orderBy("doc_id").collect()
    right = [r.lang == r.found.lang for r in rows[80:120]]
    assert sum(right) >= 38
    assert [r.found.lang for r in rows[120:123]] == ["und"] * 3 and rows[120].found.score == 0
    assert rows[123].found.lang in ("en", "de") and rows[124].found == rows[0].found
    assert all(0 <= r.found.score <= 1 for r in rows)
    kept = language.with_known_language(documents, model)
    assert kept.columns == documents.columns
    assert {r.doc_id for r in kept.collect()} == {r.doc_id for r in rows} - {120, 121, 122}
    assert language.with_known_language(documents.where("false"), model).count() == 0


def test_forward_sums_all_segmentations():
    import numpy as np
    from clickpath.llm.textbytes import SpanHasher, SuffixMatcher

    pieces = {b"a": 0, b"b": 1, b"ab": 2, b"ba": 3, b"aba": 4}
    chances = np.array([[0.3], [0.2], [0.25], [0.15], [0.1]])
    data = np.frombuffer(b"ababa b", np.uint8)
    starts, ends = np.array([0, 6]), np.array([5, 7])
    lattice = language.Lattice(SuffixMatcher(pieces), SpanHasher(data), starts, ends)

    def total(word):
        return 1.0 if not word else sum(chances[n, 0] * total(word[len(p) :]) for p, n in pieces.items() if word.startswith(p))

    assert lattice.forward(chances)[ends, 0] == pytest.approx([total(b"ababa"), total(b"b")])


def test_no_languages_to_learn_from(spark):
    documents = table(spark, ["text", "", None])
    model = language.fit_language_model(documents, language.pieces_file())
    found = documents.select(language.detect_language("text", spark, model).alias("f")).select("f.*").collect()
    assert [tuple(r) for r in found] == [("und", 0.0)] * 3


def test_quality_of_unseen_texts(spark):
    good = [prose(k, 20 + 3 * k) for k in range(80)]
    poor = [" ".join(w.upper() + "!!" for w in prose(k + 500, 20 + 3 * k).split()) for k in range(80)]
    odd = [None, "", "\n\n", "&" * 50_000]
    texts = [x for pair in zip(good, poor) for x in pair] + odd
    rows = table(spark, texts).select("doc_id", text_quality.document_statistics("text").alias("statistics")).withColumn("quality", 1 - F.col("doc_id") % 2)
    model = text_quality.fit_discriminant(rows.where("doc_id < 100"))
    scores = [r.s for r in rows.select("doc_id", text_quality.quality_score("statistics", spark, model).alias("s")).orderBy("doc_id").collect()]
    assert sum((s >= 0.7) == (k % 2 == 0) for k, s in enumerate(scores[100:160])) >= 58
    assert all(0 <= s <= 1 for s in scores)
    with pytest.raises(ValueError):
        text_quality.fit_discriminant(rows.where("quality = 1"))
