"""Text quality by regularised quadratic discriminant analysis over document statistics.

A text is described by some shares and counts, transformed so that they are
spread about evenly. Each class (good or poor text) has a mean and a covariance
of these; shrinking the covariance towards the pooled variances keeps it
invertible. A text's score compares the two log-densities, each a Mahalanobis
distance from a Cholesky factor that is computed once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from clickpath.llm.bpe import LETTER, NUMBER, OTHER, byte_classes
from clickpath.llm.language import held_out
from clickpath.llm.textbytes import LOWER_ASCII, SpanHasher, spans_of, text_chunks

SHRINKAGE = 0.1
THRESHOLD = 0.7
STATISTICS = (
    "words", "word_length", "letters", "capitals", "digits", "signs", "plain_words", "signs_inside", "distinct_words", "repeated_lines", "words_per_line", "sentence_ends",
)


def _sums(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])[offsets])


def _distinct(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    return np.array([len(np.unique(hashes[a:b])) for a, b in zip(first[:-1].tolist(), first[1:].tolist())], float)


def statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """STATISTICS of each row: logarithms of counts, and shares as angles (arc sine of the root)."""
    classes = byte_classes(data)
    letter, sign = classes == LETTER, classes == OTHER
    starts, ends = spans_of((data > 32) | (data == 0), offsets)
    first = np.searchsorted(starts, offsets)
    line_starts, line_ends = spans_of(data != 10, offsets)
    line_first = np.searchsorted(line_starts, offsets)
    hasher = SpanHasher(data, LOWER_ASCII)
    size, words, lines = np.diff(offsets), np.diff(first), np.diff(line_first)
    letters = _sums(letter, offsets)
    signs_before = np.concatenate([[0], np.cumsum(sign)])
    letters_before = np.concatenate([[0], np.cumsum(letter)])
    signs_in, letters_in = signs_before[ends] - signs_before[starts], letters_before[ends] - letters_before[starts]
    by_word = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags)])[first])
    angle = lambda part, whole: np.arcsin(np.sqrt(np.clip(part / np.maximum(whole, 1), 0, 1)))
    last = data[np.maximum(ends - 1, 0)] if len(ends) else ends
    return np.stack([
        np.log1p(words),
        np.log1p(size / np.maximum(words, 1)),
        angle(letters, size),
        angle(_sums((data >= 65) & (data <= 90), offsets), letters),
        angle(_sums(classes == NUMBER, offsets), size),
        angle(_sums(sign, offsets), size),
        angle(by_word(letters_in > 0), words),
        angle(by_word((signs_in > 1) & (letters_in > 0)), words),
        angle(_distinct(hasher(starts, ends), first), words),
        angle(lines - _distinct(hasher(line_starts, line_ends), line_first), lines + 5),
        np.log1p(words / np.maximum(lines, 1)),
        angle(by_word((last == 46) | (last == 63) | (last == 33)), words),
    ], axis=1)


@F.arrow_udf(ArrayType(DoubleType()))
def document_statistics(texts: pa.Array) -> pa.Array:
    """STATISTICS of whole texts; a null text is empty."""
    found = [statistics(data, offsets) for _, data, offsets in text_chunks(texts)]
    flat = np.concatenate(found).ravel() if found else np.zeros(0)
    return pa.ListArray.from_arrays(pa.array(np.arange(len(texts) + 1) * len(STATISTICS), pa.int32()), pa.array(flat))


class Discriminant:
    """Means, Cholesky factors and priors of the classes 0 and 1."""

    def __init__(self, counts: np.ndarray, means: np.ndarray, covariances: np.ndarray, shrinkage: float):
        pooled = np.average(covariances, axis=0, weights=counts)
        spread = np.diag(np.diag(pooled) + 1e-4)
        self.means = means
        self.factors = np.linalg.cholesky((1 - shrinkage) * covariances + shrinkage * spread)
        self.offsets = np.log(counts / counts.sum()) - np.log(np.diagonal(self.factors, axis1=1, axis2=2)).sum(axis=1)

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of class 1."""
        good, poor = (
            self.offsets[k] - 0.5 * (np.linalg.solve(self.factors[k], (rows - self.means[k]).T) ** 2).sum(axis=0) for k in (1, 0)
        )
        return 1 / (1 + np.exp(np.clip(poor - good, -700, 700)))


def fit_discriminant(labelled: DataFrame, label: str = "quality", statistics: str = "statistics", shrinkage: float = SHRINKAGE) -> Discriminant:
    """Learn from all rows with label 0 or 1; both must occur. Only sums leave the tasks."""
    size = range(len(STATISTICS))
    x = [F.col(statistics)[i] for i in size]
    sums = labelled.where(F.col(label).isin(0, 1)).groupBy(label).agg(
        F.count("*").alias("n"),
        F.array(*[F.avg(v) for v in x]).alias("means"),
        F.array(*[F.covar_pop(x[i], x[j]) for i in size for j in size if i <= j]).alias("covariances"),
    )
    rows = {r[label]: r for r in sums.collect()}
    if set(rows) != {0, 1}:
        raise ValueError("labels of both classes are needed to learn from")
    covariances = np.zeros((2, len(STATISTICS), len(STATISTICS)))
    upper = np.triu_indices(len(STATISTICS))
    for k in (0, 1):
        covariances[k][upper] = rows[k].covariances
        covariances[k] += np.triu(covariances[k], 1).T
    return Discriminant(np.array([rows[k].n for k in (0, 1)], float), np.array([rows[k].means for k in (0, 1)]), covariances, shrinkage)


def quality_score(statistics: Column | str, spark: SparkSession, model: Discriminant) -> Column:
    """Probability between 0 and 1 that a text with these statistics is a good one."""
    sent = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def scored(rows: pa.Array) -> pa.Array:
        return pa.array(sent.value.score(rows.flatten().to_numpy().reshape(-1, len(STATISTICS))))

    return scored(statistics)


def document_quality(spark: SparkSession, data_root: str) -> DataFrame:
    """Quality score of every document, learned from the labels that are not held out."""
    documents = spark.read.parquet(f"{data_root}/documents.parquet").select("doc_id", document_statistics("text").alias("statistics")).checkpoint()
    labels = spark.read.parquet(f"{data_root}/labels.parquet").where(~held_out()).select("doc_id", "quality")
    model = fit_discriminant(documents.join(labels, "doc_id"))
    return documents.select("doc_id", held_out().alias("held_out"), quality_score("statistics", spark, model).alias("score")).withColumn(
        "predicted", (F.col("score") >= THRESHOLD).cast("int")
    )
