"""Language identification with unigram pieces, summed over all segmentations.

Each language has a probability for every piece of a fixed public vocabulary.
A word's probability is the sum over all ways to cut it into pieces of the
product of their probabilities, found by a forward pass over its positions. So
no segmentation has to be chosen, and words never seen before get sensible
scores from their parts. A text's score is the product over its words.

The piece probabilities are learned by expectation maximisation: forward and
backward passes give the expected count of each piece over all segmentations
of the training words.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.llm.bpe import LETTER, byte_classes
from clickpath.llm.textbytes import LOWER_ASCII, SpanHasher, SuffixMatcher, spans_of, text_chunks

#: Texts per language that the model is fitted on, those with the smallest hash of their id.
TRAINING_TEXTS = 150
ROUNDS = 3
LONGEST_WORD = 64
KNOWN_WORDS = 100_000
UNKNOWN = "und"


@lru_cache(1)
def piece_matcher(path: str) -> tuple[SuffixMatcher, int]:
    """Matcher for the pieces of a rank file (one base64 piece and its number per line)."""
    with open(path, "rb") as file:
        pieces = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, file)}
    return SuffixMatcher(pieces), max(pieces.values()) + 1


def letter_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of runs of letters; longer runs are cut into words of LONGEST_WORD bytes."""
    starts, ends = spans_of(byte_classes(data) == LETTER, offsets)
    if len(starts) and (ends - starts).max() > LONGEST_WORD:
        cuts = [np.arange(a, b, LONGEST_WORD) for a, b in zip(starts.tolist(), ends.tolist())]
        starts = np.concatenate(cuts)
        ends = np.minimum(starts + LONGEST_WORD, np.repeat(ends, [len(c) for c in cuts]))
    return starts, ends


class Lattice:
    """All pieces inside many words, ordered so that passes go position by position."""

    def __init__(self, matcher: SuffixMatcher, hasher: SpanHasher, starts: np.ndarray, ends: np.ndarray):
        position, length, piece = matcher.matches(hasher, starts, ends)
        step = position - starts[np.searchsorted(starts, position - 1, side="right") - 1]
        order = np.argsort(step * (1 << 32) + position)
        self.starts, self.ends, self.size = starts, ends, len(hasher.prefix)
        self.position, self.length, self.piece, self.step = position[order], length[order], piece[order], step[order]
        self.bounds = np.flatnonzero(np.diff(self.step, prepend=-1, append=-1))

    def forward(self, chances: np.ndarray) -> np.ndarray:
        """Summed probability of each prefix, by position and language."""
        sums = np.zeros((self.size, chances.shape[1]))
        sums[self.starts] = 1
        for low, high in zip(self.bounds[:-1], self.bounds[1:]):
            at = self.position[low:high]
            heads = np.flatnonzero(np.diff(at, prepend=-1))
            before = np.where((self.length[low:high] == self.step[low])[:, None], 1.0, sums[at - self.length[low:high]])
            sums[at[heads]] = np.add.reduceat(before * chances[self.piece[low:high]], heads, axis=0)
        return sums

    def expected_counts(self, chances: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Expected number of times each piece is used; weights has the words' counts by language."""
        ahead, behind = self.forward(chances), np.zeros((self.size, chances.shape[1]))
        total = ahead[self.ends]
        behind[self.ends] = np.where(total > 0, weights / np.maximum(total, 1e-300), 0)
        counts = np.zeros_like(chances)
        for low, high in zip(self.bounds[:-1][::-1], self.bounds[1:][::-1]):
            at, back, piece = self.position[low:high], self.length[low:high], self.piece[low:high]
            whole = back == self.step[low]
            flow = behind[at] * chances[piece]
            np.add.at(behind, (at - back)[~whole], flow[~whole])
            np.add.at(counts, piece, flow * np.where(whole[:, None], 1.0, ahead[at - back]))
        return counts


class LanguageModel:
    """Piece probabilities by language, and the share of texts in each."""

    def __init__(self, languages: list[str], chances: np.ndarray, shares: np.ndarray, path: str):
        self.languages, self.chances, self.shares, self.path = languages, chances, shares, path
        self.known: dict[int, np.ndarray] = {}

    def scores(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Log-probabilities by text and language, chunk by chunk; NaN for a text without letters."""
        matcher, _ = piece_matcher(self.path)
        for _, data, offsets in text_chunks(texts):
            starts, ends = letter_words(data, offsets)
            if not len(starts):
                yield np.full((len(offsets) - 1, len(self.languages)), np.nan)
                continue
            hasher = SpanHasher(data, LOWER_ASCII)
            words, where, which = np.unique(hasher(starts, ends), return_index=True, return_inverse=True)
            if len(self.known) > KNOWN_WORDS:
                self.known = {}
            keys = words.tolist()
            new = np.array([k for k, word in enumerate(keys) if word not in self.known], np.int64)
            if len(new):
                new = new[np.argsort(where[new])]
                lattice = Lattice(matcher, hasher, starts[where[new]], ends[where[new]])
                logs = np.log(np.maximum(lattice.forward(self.chances)[lattice.ends], 1e-300)).astype(np.float32)
                self.known.update(zip(words[new].tolist(), map(bytes, logs)))
            logs = np.frombuffer(b"".join([self.known[word] for word in keys]), np.float32).reshape(len(keys), -1)
            first = np.searchsorted(starts, offsets)
            sums = np.concatenate([np.zeros((1, logs.shape[1])), np.cumsum(logs[which], axis=0, dtype=np.float64)])
            found = sums[first[1:]] - sums[first[:-1]] + np.log(self.shares)
            found[np.diff(first) == 0] = np.nan
            yield found

    def predict(self, texts: pa.Array) -> pa.Array:
        """The likeliest language of every text and its posterior probability."""
        found = np.concatenate([np.zeros((0, len(self.languages))), *self.scores(texts)])
        blank = np.isnan(found).any(axis=1) | (self.languages == [UNKNOWN])
        found = np.where(blank[:, None], 0.0, found)
        best = found.argmax(axis=1)
        score = 1 / np.exp(found - found.max(axis=1, keepdims=True)).sum(axis=1)
        names = np.where(blank, UNKNOWN, np.array(self.languages, object)[best])
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(np.where(blank, 0.0, score))], ["lang", "score"])


def fit_language_model(labelled: DataFrame, vocabulary_file: str, texts: int = TRAINING_TEXTS) -> LanguageModel:
    """Learn from columns doc_id, text and lang; null texts and languages are left out.

    At most ``texts`` texts per language are used, those with the smallest hash
    of doc_id. With nothing to learn from, the model calls every text ``und``.
    """
    labelled = labelled.where("text is not null and lang is not null")
    shares = {r.lang: r.n for r in labelled.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not shares:
        return LanguageModel([UNKNOWN], np.ones((piece_matcher(vocabulary_file)[1], 1)), np.ones(1), vocabulary_file)
    languages = sorted(shares)
    # Rare hashes first: a threshold per language keeps about twice the texts needed, and a sort picks them.
    wanted = F.create_map(*[F.lit(x) for name in languages for x in (name, min(1.0, (2 * texts + 50) / shares[name]))])
    chance = F.pmod(F.xxhash64("doc_id", F.lit("language")), F.lit(1 << 20)) / float(1 << 20)
    drawn = labelled.where(chance < wanted[F.col("lang")]).select("lang", "doc_id", "text", chance.alias("chance")).collect()
    rows = sorted(drawn, key=lambda r: (r.chance, r.doc_id))
    sample = [r for name in languages for r in [x for x in rows if x.lang == name][:texts]]

    matcher, size = piece_matcher(vocabulary_file)
    lattices = []
    row_languages = np.array([languages.index(r.lang) for r in sample])
    for row, data, offsets in text_chunks(pa.array([r.text for r in sample], pa.string())):
        starts, ends = letter_words(data, offsets)
        if not len(starts):
            continue
        data = LOWER_ASCII[data]
        hasher = SpanHasher(data)
        _, where, which = np.unique(hasher(starts, ends), return_index=True, return_inverse=True)
        language = row_languages[row + np.searchsorted(offsets, starts, side="right") - 1]
        weights = np.zeros((len(where), len(languages)))
        np.add.at(weights, (which, language), 1)
        order = np.argsort(where)
        lattices.append((Lattice(matcher, hasher, starts[where[order]], ends[where[order]]), weights[order]))
    chances = np.full((size, len(languages)), 1 / size)
    for _ in range(ROUNDS):
        counts = sum((lattice.expected_counts(chances, weights) for lattice, weights in lattices), np.zeros_like(chances))
        chances = (counts + 0.01) / (counts + 0.01).sum(axis=0)
    totals = np.array([shares[name] for name in languages], float)
    return LanguageModel(languages, chances, totals / totals.sum(), vocabulary_file)


def detect_language(text: Column | str, spark: SparkSession, model: LanguageModel) -> Column:
    """Struct of lang and score (its posterior probability) for a text column.

    A text without any letter, or null, gets ``und`` and score 0. Filters on the
    result wait for it, instead of computing it a second time.
    """
    sent = spark.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang: string, score: double>")
    def predicted(texts: pa.Array) -> pa.Array:
        return sent.value.predict(texts)

    return predicted.asNondeterministic()(text)


def held_out(key: str = "doc_id") -> Column:
    """A quarter of the rows, kept from training: those whose id's CRC-32 leaves 2 when divided by 4."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 4 == 2


def pieces_file() -> str:
    """The public vocabulary for many languages in the folder TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def document_languages(spark: SparkSession, data_root: str, vocabulary_file: str | None = None) -> DataFrame:
    """Language of every document, learned from the labelled documents that are not held out."""
    documents = spark.read.parquet(f"{data_root}/documents.parquet")
    model = fit_language_model(documents.where(~held_out()), vocabulary_file or pieces_file())
    return documents.select("doc_id", held_out().alias("held_out"), detect_language("text", spark, model).alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score")
    )


def with_known_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """The documents whose language can be told; texts without letters go.

    A document without a lang gets the one that the model finds. Other columns,
    and languages that are given, stay as they are.
    """
    found = detect_language("text", documents.sparkSession, model)["lang"]
    told = documents.withColumn("_found", found).where(F.col("_found") != UNKNOWN)
    return told.withColumn("lang", F.coalesce("lang", "_found")).drop("_found")
