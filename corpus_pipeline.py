"""From raw documents to token ids for training, in five stages.

Each stage takes what the one before kept:

1. language: documents whose language can't be told go.
2. near_duplicates: one document of each group of near-duplicates stays.
3. decontamination: documents that repeat benchmark passages go.
4. secrets: passwords, keys and tokens in the texts are blotted out.
5. encoding: the texts become token ids.

``run`` writes every stage's result to a new folder in the shared workspace
before the next one reads it, so a lost machine costs at most part of a stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.llm import bpe, decontamination, language, near_duplicates, secret_scan
from clickpath.sources.workspace import new_run_dir


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Learn the languages from the documents that have one, and drop texts without letters."""
    return language.with_known_language(docs, language.fit_language_model(docs, language.pieces_file()))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group."""
    return near_duplicates.without_near_duplicates(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with ten or more words in a row from a benchmark item."""
    return decontamination.without_benchmark(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def blot_out_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets by the name of their kind; n_chars follows the new text."""
    clean = secret_scan.without_secrets(docs)
    return clean.withColumn("n_chars", F.char_length("text").cast("long"))


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace the text by its token ids, proven to decode to the same text."""
    return bpe.encoded_texts(docs, bpe.vocabulary_path())


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_passages),
    ("secrets", blot_out_secrets),
    ("encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table documents in a folder; returns the last one's result."""
    folder = new_run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
