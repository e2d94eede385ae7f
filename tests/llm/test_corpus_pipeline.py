"""The stages take effect one after the other, and clean documents come through."""

from __future__ import annotations

import corpus_pipeline
from documents import prose, table
from tokenizers import Tokenizer

from clickpath.llm.bpe import vocabulary_path


def test_run(spark, tmp_path):
    item = prose(100, 30)
    clean = [prose(k, 60, ("en", "de")[k % 2]) for k in range(12)]
    # The credential is made up.
    texts = [*clean, clean[3], "12345", None, f"{prose(50, 20)} {item}", f"{prose(51, 40)} password=abcdef123456"]
    langs = [("en", "de")[k % 2] for k in range(12)] + ["de", "en", None, "en", None]
    table(spark, texts, lang=langs).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([("q", item)], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(rows) == {*range(12), 16}
    library = Tokenizer.from_file(vocabulary_path())
    assert [library.decode(rows[k].token_ids) for k in range(12)] == clean
    assert library.decode(rows[16].token_ids).endswith(" [assign]")


def test_missing_languages_are_filled_in_and_empty_tables_stay_empty(spark):
    texts = [prose(k, 80, ("en", "de")[k % 2]) for k in range(10)] + ["123", None]
    docs = table(spark, texts, lang=["en", "de"] * 4 + [None] * 4)
    rows = corpus_pipeline.keep_known_languages(spark, docs, "").orderBy("doc_id").collect()
    assert [r.lang for r in rows] == ["en", "de"] * 5
    assert corpus_pipeline.keep_known_languages(spark, docs.where("false"), "").count() == 0
