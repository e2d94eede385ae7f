"""Made-up documents for the tests of this folder, odd rows among them."""

from __future__ import annotations

import random

SYLLABLES = {"en": "th er on an re he in ed nd ha at en es of or".split(), "de": "sch ein ung en ich ü ä ver ge keit pf tz".split()}


def prose(seed: int, words: int, lang: str = "en") -> str:
    """Invented words in lines, the same for the same seed."""
    rng = random.Random(f"{lang}{seed}")
    made = ["".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words)]
    return "".join(w + ("\n" if k % 11 == 10 else " ") for k, w in enumerate(made)).strip()


def table(spark, texts: list[str | None], **columns: list):
    """documents with ids from 0, and columns whose names an operator might use for itself."""
    rows = [
        (i, t, *(columns.get(c, [None] * len(texts))[i] for c in ("lang", "source")), len(t) if t else 0, *(v[i] for c, v in columns.items() if c not in ("lang", "source")))
        for i, t in enumerate(texts)
    ]
    names = ["doc_id", "text", "lang", "source", "n_chars", *(c for c in columns if c not in ("lang", "source"))]
    kinds = {"doc_id": "long", "n_chars": "long"}
    return spark.createDataFrame(rows, ", ".join(f"`{n}` {kinds.get(n, 'string')}" for n in names))
