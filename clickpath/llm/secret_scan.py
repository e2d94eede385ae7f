"""Find passwords, keys and tokens in texts.

Some secrets show by their form: a value assigned to a telling name, an access
key, a long hexadecimal string. Passwords may look like anything, so values in
a credential context (after ``pwd:``, ``login with``, in a URL before the host,
and so on) are judged by how many guesses an attacker would need. A value is
cut into dictionary words, dates, repeats, keyboard walks and spans that can
only be tried out; dynamic programming over its positions finds the cheapest
such cut. Only values that stay expensive are secrets; ``pwd: password123`` in
a manual is not.
"""

from __future__ import annotations

import json
import re
from bisect import bisect_right
from functools import lru_cache
from math import log10

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.llm.bpe import vocabulary_path

#: Kinds of secrets in the order in which equal starts are listed.
KINDS = ("assign", "access", "hex", "guess")
#: Ten to this power guesses make a value in a credential context a secret.
MIN_LOG_GUESSES = 10.0
#: Characters of a long value that are judged at a time.
PIECE = 100

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
#: A value: quoted, with or without escaped quotes in it, or up to white space.
VALUE = r"""(?:"((?:[^"\\\n]|\\.){8,}+)"|"([^"\n]{8,}+)"|'((?:[^'\\\n]|\\.){8,}+)'|'([^'\n]{8,}+)'|([^\s"'<>,;]{8,}))"""
#: Names before a value, and the value.
CONTEXT = re.compile(
    r"""(?:password|passwd|passphrase|passcode|pwd|secret|credentials?|token|api[_-]?key|access[_-]?key|private[_-]?key|bearer)\b["']?\x20{0,8}[:=]\x20{0,8}"""
    + VALUE,
    re.ASCII | re.IGNORECASE,
)
#: Words that a value follows without a sign between.
SPOKEN = re.compile(r"\b(?:bearer|login\x20with)\x20{1,8}" + VALUE, re.ASCII | re.IGNORECASE)
URL_PASSWORD = re.compile(r"://[^\s/:@]+:([^\s/@]{8,})@")
#: Up to four characters again and again.
REPEATED = re.compile(r"(.{1,4}?)\1{8,}", re.DOTALL)

#: Rows of keys that lie side by side.
KEY_ROWS = ("`1234567890-=", "qwertyuiop[]\\", "asdfghjkl;'", "zxcvbnm,./", "1qaz2wsx3edc4rfv5tgb6yhn7ujm")
COMMON_PASSWORDS = "password passw0rd admin letmein welcome monkey dragon master login princess football baseball shadow sunshine iloveyou trustno1 changeme secret default example test root user guest".split()
LOOKALIKES = str.maketrans("@4310$57!", "aaeiossti")
DATE = re.compile(r"(?:19|20)\d\d[-/._]?(?:0?[1-9]|1[0-2])[-/._]?(?:0?[1-9]|[12]\d|3[01])|(?:0?[1-9]|[12]\d|3[01])[-/._]?(?:0?[1-9]|1[0-2])[-/._]?(?:19|20)\d\d|(?:19|20)\d\d")
DATE_GUESSES = log10(365 * 120)


@lru_cache(1)
def dictionary(vocabulary_file: str) -> dict[str, float]:
    """Log-guesses of known words: their rank among the words of a public vocabulary, which lists frequent ones first."""
    with open(vocabulary_file, encoding="utf-8") as file:
        vocab = json.load(file)["model"]["vocab"]
    words = COMMON_PASSWORDS + [t.removeprefix("Ġ").lower() for t in sorted(vocab, key=vocab.get) if t.startswith("Ġ")]
    known: dict[str, float] = {}
    for word in words:
        if len(word) > 2 and word.isascii() and word.isalpha() or word in COMMON_PASSWORDS:
            known.setdefault(word, log10(len(known) + 2))
    return known


def log_guesses(value: str, known: dict[str, float]) -> float:
    """Decimal logarithm of the guesses needed for a value in its cheapest segmentation.

    cost[i] is the cheapest way to guess the first i characters. Each further
    span also costs a factor of two, as its kind has to be guessed.
    """
    size, lower = len(value), value.lower()
    plain = lower.translate(LOOKALIKES)
    spans: list[list[tuple[int, float]]] = [[] for _ in range(size + 1)]
    for start in range(size):
        for stop in range(start + 3, min(size, start + 20) + 1):
            rank = known.get(lower[start:stop])
            if rank is None and (rank := known.get(plain[start:stop])) is not None:
                rank += 0.5
            if rank is not None:
                part = value[start:stop]
                spans[stop].append((start, rank + (0 if part == lower[start:stop] else 0.3 if part[1:] == lower[start + 1 : stop] or part.isupper() else 1.5)))
        if found := DATE.match(value, start):
            spans[found.end()].append((start, DATE_GUESSES if found.end() - start > 4 else 2.1))
        # A unit of up to four characters again and again costs one unit and the number of times.
        for unit in range(1, 5):
            stop = start + unit
            while value[stop : stop + unit] == value[start : start + unit] and stop + unit <= size:
                stop += unit
                if stop - start >= 3:
                    spans[stop].append((start, unit * 1.5 + log10((stop - start) // unit)))
    for row in KEY_ROWS + ("abcdefghijklmnopqrstuvwxyz",):
        for line in (row, row[::-1]):
            start = 0
            while start < size - 2:
                at, stop = line.find(lower[start]), start + 1
                while at >= 0 and stop < size and at + stop - start < len(line) and lower[stop] == line[at + stop - start]:
                    stop += 1
                    if stop - start >= 3:
                        spans[stop].append((start, 1.8 + log10(stop - start)))
                start = max(start + 1, stop - 1)
    cost = [0.0] + [float("inf")] * size
    tried = [0.0] * (size + 1)
    for stop in range(1, size + 1):
        c = value[stop - 1]
        each = 1.0 if c.isdigit() else log10(26) if c.isascii() and c.isalpha() else log10(33)
        tried[stop] = tried[stop - 1] + each
        # The character is tried out, as part of the span before or as a new one.
        cost[stop] = cost[stop - 1] + each
        for start, guesses in spans[stop]:
            cost[stop] = min(cost[stop], cost[start] + guesses + 0.3)
    return cost[size]


def hard_to_guess(value: str, known: dict[str, float], min_log_guesses: float = MIN_LOG_GUESSES) -> bool:
    """Whether a value of any length needs so many guesses.

    The costs of a long value's pieces add up, so it is read only until they
    suffice. Long repeats are shortened before, as they would count in each piece.
    """
    if len(value) > PIECE:
        value = REPEATED.sub(lambda m: m[1] * 8, value)
    total = 0.0
    for start in range(0, len(value), PIECE):
        total += log_guesses(value[start : start + PIECE], known)
        if total >= min_log_guesses:
            return True
    return False


def secret_spans(text: str, known: dict[str, float], min_log_guesses: float = MIN_LOG_GUESSES) -> list[tuple[int, int, int]]:
    """(start, kind, end) of all secrets in order; positions count characters.

    Values in a credential context are listed unless spans of the other kinds
    cover them; those end at the first sign that is unusual in a key.
    """
    spans = [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    patterns = [SPOKEN]
    if ":" in text or "=" in text:  # else nothing is named or assigned here
        spans += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 8]
        patterns = [CONTEXT, URL_PASSWORD, SPOKEN]
    for pattern in patterns:
        taken = _apart(sorted(spans))
        for m in pattern.finditer(text):
            start, end = m.span(m.lastindex)
            at = bisect_right(taken, start, key=lambda span: span[0]) - 1
            if (at < 0 or taken[at][2] < end) and hard_to_guess(text[start:end], known, min_log_guesses):
                spans.append((start, 3, end))
    return sorted(spans)


def find_secrets(text: Column | str, vocabulary_file: str) -> Column:
    """All secrets of a text column as an array of (kind, start, stop), by start; none for null texts."""

    @F.arrow_udf("array<struct<kind: string, start: int, stop: int>>")
    def found(texts: pa.Array) -> pa.Array:
        known = dictionary(vocabulary_file)
        rows = [secret_spans(text or "", known) for text in texts.to_pylist()]
        return pa.array([[{"kind": KINDS[k], "start": a, "stop": b} for a, k, b in row] for row in rows], pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("stop", pa.int32())])))

    return found(text)


def document_secrets(spark: SparkSession, data_root: str, vocabulary_file: str | None = None) -> DataFrame:
    """Number of secrets by kind and their places in every document."""
    documents = spark.read.parquet(f"{data_root}/documents.parquet")
    places = lambda secrets: F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.stop.cast("string"))), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    return documents.select("doc_id", find_secrets("text", vocabulary_file or vocabulary_path()).alias("secrets")).select(
        "doc_id",
        *map(count, KINDS),
        F.sha2(places(F.filter("secrets", lambda s: s.kind != "guess")), 256).alias("base_sha256"),
        places("secrets").alias("spans"),
    )


def without_secrets(documents: DataFrame, vocabulary_file: str | None = None) -> DataFrame:
    """The documents with every secret in their text replaced by ``[kind]``; all else stays as it is."""
    vocabulary_file = vocabulary_file or vocabulary_path()

    @F.arrow_udf("string")
    def redacted(texts: pa.Array) -> pa.Array:
        known = dictionary(vocabulary_file)
        clean = []
        for text in texts.to_pylist():
            for start, kind, end in reversed(_apart(secret_spans(text, known))) if text else ():
                text = f"{text[:start]}[{KINDS[kind]}]{text[end:]}"
            clean.append(text)
        return pa.array(clean, pa.string())

    return documents.withColumn("text", redacted("text"))


def _apart(spans: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Overlapping spans joined, under the kind of the first."""
    joined: list[tuple[int, int, int]] = []
    for start, kind, end in spans:
        if joined and start < joined[-1][2]:
            joined[-1] = (joined[-1][0], joined[-1][1], max(end, joined[-1][2]))
        else:
            joined.append((start, kind, end))
    return joined
