"""Rule counts against plain Python, and verdicts on hosts."""

from __future__ import annotations

import random
import re
from collections import Counter

from documents import prose, table

from clickpath.llm import quality_rules


def plain_counts(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
    repeated = {i + k for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_counts_match_plain_python(spark, tmp_path):
    rng = random.Random(5)
    odd = [None, "", " \n\t ", "a", "a b c d e", "a b c d e a b c d e", "x " * 12, "é ü\x85ß 　 中文 #*$", "a\r\na\r\na\n\n\n b\n b", "<b>|</b>\n" * 3]
    texts = odd + ["".join(rng.choices(["a", "b", " ", " ", "\n", "#", "é"], k=rng.randrange(200))) for _ in range(300)]
    texts += [prose(1, 3000) + "\n" + prose(1, 40)]
    docs = table(spark, texts, source=["s"] * len(texts), n_words=["x"] * len(texts), _of=["y"] * len(texts))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    rows = quality_rules.document_quality_rules(spark, str(tmp_path)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        want = plain_counts(texts[r.doc_id])
        assert tuple(r[1:6]) == tuple(want[i] for i in (0, 1, 2, 3, 4)), texts[r.doc_id]
        assert r.base_failed == (want[0] < 10 or 100 * want[4] > 20 * want[0])
        assert not (r.base_failed and r.kept)


def test_good_texts_of_a_junk_host_go(spark):
    junk = ["buy now | cheap | sale\n" * 9] * 30
    texts = junk + [prose(k, 60) for k in range(100)] + junk[:1]
    hosts = ["junk"] * 30 + ["junk"] * 3 + ["good"] * 60 + [f"small{k}" for k in range(34)] + [None] * 3 + ["one-off"]
    rows = {r.doc_id: r for r in quality_rules.judged_documents(table(spark, texts, source=hosts)).collect()}
    kept = {i for i, r in rows.items() if r.kept}
    assert kept == {i for i in range(33, 130)}
    assert rows[31].host_rejected and not rows[31].failed


def test_rates_are_shrunk_towards_all_hosts(spark):
    rng = random.Random(3)
    rows = []
    for h in range(200):
        p = rng.betavariate(2, 6)
        rows += [(f"h{h}", rng.random() < p) for _ in range(40)]
    rows += [("tiny", True)]
    rates = quality_rules.host_rates(spark.createDataFrame(rows, "host string, bad boolean"), "host", ["bad"])
    tiny = rates.where("host = 'tiny'").first().bad
    assert abs(tiny - 3 / 9) < 0.06  # one failure on top of a beta(2, 6) prior


def test_empty_table(spark):
    assert quality_rules.judged_documents(table(spark, ["a"]).where("false")).count() == 0
