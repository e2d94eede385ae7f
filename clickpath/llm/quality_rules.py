"""Quality rules for documents, and verdicts on whole hosts from the failures of their documents.

Every document is held against a few rules: enough words, few repeated
passages, few symbols, few repeated lines. A document can pass them all and
still come from a site that mostly publishes junk. So failures are also counted
by host, and a host is rejected when one of its failure rates is too high.

A host with three documents says little about itself. Its rates are therefore
shrunk towards those of all hosts: a beta distribution, fitted to the rates of
all hosts by their mean and variance, acts like documents that every host had
before its first one. The more alike hosts are, the more of these there are.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from clickpath.llm.textbytes import SpanHasher, mix, spans_of, text_chunks
from clickpath.sources.workspace import new_run_dir

WINDOW_WORDS = 5
MIN_WORDS = 10
#: A host is rejected if one of its shrunk failure rates is above this share.
HOST_LIMIT = 0.5
#: Rejected hosts are repeated so often, so that the documents of one host can meet its verdict in as many tasks.
SALTS = 32

WORD_BYTES = np.ones(256, bool)
WORD_BYTES[[32, *range(9, 14)]] = False
SYMBOL_BYTES = np.zeros(256, bool)
SYMBOL_BYTES[list(b"#*$%&|<>")] = True
_PLACES = mix(np.arange(4001, 4001 + WINDOW_WORDS)) | np.uint64(1)

COUNTS = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")


def repeated_words(words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Which words lie in a five-word window that their row holds more than once.

    words are hashes, row after row; first has the number of each row's first word, and the end.
    """
    sizes = np.diff(first)
    row = np.repeat(np.arange(len(sizes)), sizes)
    at = np.flatnonzero(np.arange(len(words)) + WINDOW_WORDS <= first[1:][row])
    windows = mix(row[at])
    for k, place in enumerate(_PLACES):
        windows += words[at + k] * place
    _, which, times = np.unique(mix(windows), return_inverse=True, return_counts=True)
    again = at[times[which] > 1]
    change = np.zeros(len(words) + 1, np.int64)
    change[again] += 1
    change[again + WINDOW_WORDS] -= 1
    return np.cumsum(change)[:-1] > 0


def text_counts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """COUNTS of the texts between the offsets, one column per text."""
    total = lambda flags: np.concatenate([[0], np.cumsum(flags)])
    in_words = WORD_BYTES[data]
    starts, ends = spans_of(in_words, offsets)
    first = np.searchsorted(starts, offsets)
    hasher = SpanHasher(data)

    opened, closed = spans_of(data != 10, offsets)
    worded = total(in_words)
    spoken = worded[closed] > worded[opened]
    opened, closed = opened[spoken], closed[spoken]
    row = np.searchsorted(offsets, opened, side="right") - 1
    _, fresh = np.unique(mix(hasher(opened, closed) + mix(row)), return_index=True)
    lines = np.bincount(row, minlength=len(offsets) - 1)
    return np.stack(
        [
            np.diff(first),
            np.diff(total(in_words & ((data & 0xC0) != 0x80))[offsets]),
            np.diff(total(SYMBOL_BYTES[data])[offsets]),
            lines,
            lines - np.bincount(row[fresh], minlength=len(offsets) - 1),
            np.diff(total(repeated_words(hasher(starts, ends), first))[first]),
        ]
    )


@F.arrow_udf(StructType([StructField(name, LongType()) for name in COUNTS]))
def counts_of(texts: pa.Array) -> pa.Array:
    """Struct of COUNTS of a whole text; all are 0 for null and empty texts.

    Words are runs without white space. n_lines has the lines with a word, and
    n_dup_lines those of them that equal an earlier one. n_repeat_words counts
    words inside five-word windows that the text holds more than once.
    """
    found = [text_counts(data, offsets) for _, data, offsets in text_chunks(texts)]
    table = np.concatenate([np.zeros((len(COUNTS), 0), np.int64), *found], axis=1)
    return pa.StructArray.from_arrays([pa.array(column) for column in table], COUNTS)


def rule_failures() -> dict[str, Column]:
    """By rule, whether a row with COUNTS breaks it."""
    n = {name: F.col(name) for name in COUNTS}
    return {
        "few_words": n["n_words"] < MIN_WORDS,
        "repeated_passages": 100 * n["n_repeat_words"] > 20 * n["n_words"],
        "many_symbols": 10 * n["n_symbols"] > n["n_words"],
        "repeated_lines": 100 * n["n_dup_lines"] > 30 * n["n_lines"],
    }


def host_rates(failures: DataFrame, host: str, rules: list[str]) -> DataFrame:
    """Per host: n_documents and, for every rule, the shrunk share of its documents that fail it.

    failures has a boolean column per rule. Rows without a host are left out.
    """
    failed = [F.count_if(rule).alias(rule) for rule in rules]
    hosts = failures.where(F.col(host).isNotNull()).groupBy(host).agg(F.count("*").alias("n_documents"), *failed)
    n = F.col("n_documents")
    sums = [F.struct(F.sum(r).alias("f"), F.sum(F.col(r) * F.col(r) / n).alias("ff")).alias(r) for r in rules]
    total = hosts.agg(F.count("*").alias("hosts"), F.sum(n).alias("n"), F.sum(n.cast("double") * n).alias("nn"), *sums).first()
    shrunk = []
    for rule in rules:
        mean = total[rule]["f"] / total["n"] if total["n"] else 0.0
        within = mean * (1 - mean)
        # What the rates vary beyond chance; without any, all hosts have the common rate.
        spread = (total[rule]["ff"] - mean * mean * total["n"] - within * (total["hosts"] - 1)) if total["n"] else 0.0
        room = total["n"] - total["nn"] / total["n"] if total["n"] else 0.0
        variance = spread / room if room > 0 else 0.0
        if total["hosts"] == 1:
            rate = F.col(rule) / n
        elif variance <= 0:
            rate = F.lit(float(mean))
        else:
            strength = max(within / variance - 1, 0.0)
            rate = (F.col(rule) + strength * mean) / (n + strength)
        shrunk.append(rate.alias(rule))
    return hosts.select(host, "n_documents", *shrunk)


def with_host_verdict(documents: DataFrame, host: str, limit: float = HOST_LIMIT, verdict: str = "host_rejected") -> DataFrame:
    """The documents, which have COUNTS, and whether their host is rejected; false without a host.

    ``documents`` is read twice, so it should be a stored table. Only rejected
    hosts take part in the join.
    """
    rules = rule_failures()
    failures = documents.select(host, *[failed.alias(rule) for rule, failed in rules.items()])
    rejected = host_rates(failures, host, list(rules)).where(F.greatest(*rules) > limit)
    salts = F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))
    rejected = rejected.select(F.col(host).alias("_host"), salts.alias("_salt"))
    salt = F.pmod(F.xxhash64(*COUNTS), F.lit(SALTS))
    joined = documents.join(rejected, (F.col(host) == F.col("_host")) & (salt == F.col("_salt")), "left")
    return joined.select(*documents.columns, F.col("_host").isNotNull().alias(verdict))


def judged_documents(documents: DataFrame, key: str = "doc_id", text: str = "text", host: str = "source") -> DataFrame:
    """Per document: key, COUNTS, failed (by its own text), host_rejected, and kept (neither of both).

    A text fails with fewer than ten words, null and empty ones included, or if
    more than a fifth of its words are in repeated passages. The other rules
    only count for hosts. Repeated rows count as documents of their own.
    """
    spark = documents.sparkSession
    folder = new_run_dir(spark, "quality-rules")
    documents.select(F.col(key).alias("_key"), F.col(host).cast("string").alias("_of"), counts_of(text).alias("_n")).select(
        "_key", "_of", "_n.*"
    ).write.parquet(folder)
    judged = with_host_verdict(spark.read.parquet(folder), "_of")
    rules = rule_failures()
    failed = rules["few_words"] | rules["repeated_passages"]
    return judged.select(F.col("_key").alias(key), *COUNTS, failed.alias("failed"), "host_rejected", (~failed & ~F.col("host_rejected")).alias("kept"))


def document_quality_rules(spark: SparkSession, data_root: str) -> DataFrame:
    """Counts and verdicts for every document, with its source as the host."""
    judged = judged_documents(spark.read.parquet(f"{data_root}/documents.parquet"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", F.col("failed").alias("base_failed"), "kept"
    )
