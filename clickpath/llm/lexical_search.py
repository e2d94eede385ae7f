"""Ranked search for words, with posting lists that are skipped by their bounds.

``build_index`` cuts documents into shards and writes one row per shard. For
every word a shard has a posting list: the documents that hold it and how often,
packed into blocks of ``BLOCK``. Each block keeps its competitive pairs: (times
in the document, words of the document) for which no other document of the
block has more of the one and less of the other. Whatever the size of the
corpus turns out to be, one of these pairs gives the block's highest score.

``search`` keeps a heap of the best documents for every query and goes through
the shards of a task one after the other:

* The lists' highest scores are summed from the lowest up. Words whose sum stays
  below the heap's worst score can't bring a document in alone. The lists of the
  other, essential words are unpacked; they name the candidates.
* The remaining lists follow from the highest down. A candidate whose score so
  far, with the block's highest score for it and what later lists may add, can't
  reach the heap is given up before the block is unpacked.

At last the heaps of all tasks are merged. No document that belongs in the
result is skipped, and all scores are whole numbers, so results are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StructField, StructType

from clickpath.llm.textbytes import LOWER_ASCII, SpanHasher, joined_ranges, spans_of, text_chunks
from clickpath.sources.workspace import new_run_dir

BLOCK = 64
#: Bytes of text per shard; only a single longer document makes a larger one.
SHARD_BYTES = 8 << 20
#: Words of queries that are searched for at a time, which bounds what is sent to the tasks.
QUERY_WORDS = 500_000
#: Bits of the map that tells the words of queries from most others.
MAP_BITS = 1 << 23

WORD_BYTES = np.zeros(256, bool)
WORD_BYTES[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True


def words_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the words, with A-Z as a-z, and the number of each text's first word, and the end."""
    starts, ends = spans_of(WORD_BYTES[data], offsets)
    return SpanHasher(data, LOWER_ASCII)(starts, ends).view(np.int64), np.searchsorted(starts, offsets)


# ---- the index -------------------------------------------------------------

LISTS = {
    "doc_ids": LongType(),  # in ascending order; documents are numbered by their place here
    "doc_words": LongType(),  # words of each document, with repeats
    "words": LongType(),  # hashes, ascending
    "word_docs": IntegerType(),  # documents that hold each word
    "block_last": IntegerType(),  # number of the last document of each block
    "block_bytes": IntegerType(),  # packed size of each block
    "block_pairs": IntegerType(),  # number of competitive pairs of each block
    "pair_times": IntegerType(),
    "pair_words": LongType(),
}
INDEX_SCHEMA = StructType(
    [StructField("n_docs", LongType()), StructField("n_words", LongType())]
    + [StructField(name, ArrayType(kind)) for name, kind in LISTS.items()]
    + [StructField("postings", BinaryType())]
)
_WIDTHS = (np.uint8, np.uint16, np.uint32)


def heads_of(sizes: np.ndarray) -> np.ndarray:
    """Where each of several parts in a row begins."""
    return np.cumsum(sizes) - sizes


def pack(gaps: np.ndarray, times: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Blocks of (gap, times) in the fewest bytes that hold their largest value, and the blocks' lengths in bytes.

    A block starts with its width: 0, 1 or 2 for 1, 2 or 4 bytes a value.
    """
    heads = heads_of(sizes)
    largest = np.maximum.reduceat(np.maximum(gaps, times), heads)
    width = (largest > 0xFF).astype(np.int64) + (largest > 0xFFFF)
    lengths = 1 + ((2 * sizes) << width)
    begins = heads_of(lengths)
    packed = np.zeros(int(lengths.sum()), np.uint8)
    packed[begins] = width
    for w, kind in enumerate(_WIDTHS):
        some = np.flatnonzero(width == w)
        at = joined_ranges(np.arange(len(gaps)), heads[some], sizes[some])
        pairs = np.stack([gaps[at], times[at]], axis=1).astype(kind)
        packed[joined_ranges(np.arange(len(packed)), begins[some] + 1, lengths[some] - 1)] = pairs.view(np.uint8).ravel()
    return packed, lengths


def unpack(packed: np.ndarray, begins: np.ndarray, sizes: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Document numbers and times of some blocks, in order; before has the last document ahead of each block."""
    heads, total = heads_of(sizes), int(sizes.sum())
    gaps, times = np.zeros(total, np.int64), np.zeros(total, np.int64)
    width = packed[begins]
    for w, kind in enumerate(_WIDTHS):
        some = np.flatnonzero(width == w)
        pairs = joined_ranges(packed, begins[some] + 1, (2 * sizes[some]) << w).view(kind).reshape(-1, 2)
        at = joined_ranges(np.arange(total), heads[some], sizes[some])
        gaps[at], times[at] = pairs[:, 0], pairs[:, 1]
    summed = np.cumsum(gaps)
    return summed + np.repeat(before - np.where(heads > 0, summed[heads - 1], 0), sizes), times


def index_shard(ids: np.ndarray, data: np.ndarray, offsets: np.ndarray, wanted: np.ndarray | None) -> dict[str, object]:
    """One row of the index for some documents; only words in the map ``wanted``, if given, get posting lists."""
    words, first = words_of(data, offsets)
    order = np.argsort(ids, kind="stable")
    place = np.empty(len(ids), np.int64)
    place[order] = np.arange(len(ids))
    doc_words = np.diff(first)
    doc = np.repeat(place, doc_words)
    if wanted is not None:
        kept = in_map(wanted, words)
        words, doc = words[kept], doc[kept]
    distinct, which = np.unique(words, return_inverse=True)
    keys, times = np.unique(which * len(ids) + doc, return_counts=True)
    doc, which = keys % max(len(ids), 1), keys // max(len(ids), 1)
    word_docs = np.bincount(which, minlength=len(distinct))
    per_word = -(-word_docs // BLOCK)
    sizes = np.full(int(per_word.sum()), BLOCK)
    sizes[np.cumsum(per_word) - 1] = word_docs - (per_word - 1) * BLOCK
    row = {"n_docs": int((doc_words > 0).sum()), "n_words": int(doc_words.sum()), "doc_ids": ids[order], "doc_words": doc_words[order], "words": distinct, "word_docs": word_docs}
    if not len(sizes):
        return row | {name: np.zeros(0, np.int64) for name in LISTS if name not in row} | {"postings": b""}

    gaps = np.diff(doc, prepend=0)
    gaps[heads_of(word_docs)] = doc[heads_of(word_docs)]
    packed, lengths = pack(gaps, times, sizes)
    # From the most times down, a pair competes if its document is shorter than all before it in the block.
    block, length = np.repeat(np.arange(len(sizes)), sizes), doc_words[order][doc]
    down = np.lexsort((length, -times, block))
    room = int(length.max()) + 1
    shortest = np.minimum.accumulate(length[down] - block[down] * room)
    competes = down[np.diff(shortest, prepend=room) < 0]
    return row | {
        "block_last": doc[np.cumsum(sizes) - 1],
        "block_bytes": lengths,
        "block_pairs": np.bincount(block[competes], minlength=len(sizes)),
        "pair_times": times[competes],
        "pair_words": length[competes],
        "postings": packed.tobytes(),
    }


def word_map(words: np.ndarray) -> np.ndarray:
    """A bit map of fixed size that has the bits of the given words."""
    flags = np.zeros(MAP_BITS, bool)
    flags[words & (MAP_BITS - 1)] = True
    return np.packbits(flags, bitorder="little")


def in_map(bits: np.ndarray, words: np.ndarray) -> np.ndarray:
    at = words & (MAP_BITS - 1)
    return (bits[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1


def build_index(documents: DataFrame, path: str, key: str = "doc_id", text: str = "text", wanted: np.ndarray | None = None) -> DataFrame:
    """Index whole texts into a new table at ``path`` and return it.

    Keys must be whole numbers. Null texts have no words; rows with equal keys
    stay documents of their own. ``wanted`` is a map of words (``word_map``), if
    only these will be searched for: their lists are complete, most others are
    left out.
    """
    sent = documents.sparkSession.sparkContext.broadcast(wanted)

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for row, data, offsets in text_chunks(batch.column(1), SHARD_BYTES):
                shard = index_shard(ids[row : row + len(offsets) - 1], data, offsets, sent.value)
                columns = {name: [shard[name]] for name in INDEX_SCHEMA.names}
                yield pa.RecordBatch.from_pydict(columns, ARROW_SCHEMA)

    rows = documents.where(F.col(key).isNotNull()).select(F.col(key).cast("long"), text)
    rows.mapInArrow(shards, INDEX_SCHEMA).write.parquet(path)
    return documents.sparkSession.read.parquet(path)


ARROW_SCHEMA = pa.schema(
    [("n_docs", pa.int64()), ("n_words", pa.int64())]
    + [(name, pa.list_(pa.int64() if kind == LongType() else pa.int32())) for name, kind in LISTS.items()]
    + [("postings", pa.binary())]
)


# ---- the search ------------------------------------------------------------


def term_part(times: np.ndarray, doc_words: np.ndarray, docs: int, words: int) -> np.ndarray:
    """What a word adds to a document's score for each unit of its weight; saturates with its times, less for long documents."""
    norm = 50 + 50 * doc_words * docs // max(words, 1)
    return 1_000_000_000 * times // (1000 * times + 20 * norm)


class Shard:
    """A row of the index, ready to be searched."""

    def __init__(self, row: dict[str, np.ndarray], docs: int, words: int):
        self.__dict__.update(row)
        self.docs, self.total = docs, words
        blocks = -(-self.word_docs // BLOCK)
        self.first_block = np.concatenate([[0], np.cumsum(blocks)])
        self.byte_at = heads_of(self.block_bytes)
        self.size = np.full(int(blocks.sum()), BLOCK)
        self.size[self.first_block[1:] - 1] = self.word_docs - (blocks - 1) * BLOCK
        self.before = np.concatenate([[0], self.block_last[:-1]])[: len(self.block_last)]
        self.before[self.first_block[:-1][blocks > 0]] = 0
        parts = term_part(self.pair_times, self.pair_words, docs, words)
        self.best = np.maximum.reduceat(parts, heads_of(self.block_pairs)) if len(parts) else parts
        self.word_best = np.maximum.reduceat(self.best, self.first_block[:-1]) if len(parts) else parts

    def parts(self, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Documents of some blocks, unpacked, and what the word adds to each."""
        doc, times = unpack(self.postings, self.byte_at[blocks], self.size[blocks], self.before[blocks])
        return doc, term_part(times, self.doc_words[doc], self.docs, self.total)

    def top(self, words: np.ndarray, weights: np.ndarray, k: int, floor: int) -> tuple[np.ndarray, np.ndarray]:
        """The documents (ascending) that may be among the k best with scores from ``floor`` on, and their scores."""
        at = np.searchsorted(self.words, words)
        known = at < len(self.words)
        known[known] = self.words[at[known]] == words[known]
        at, weights = at[known], weights[known]
        order = np.argsort(weights * self.word_best[at], kind="stable")
        at, weights = at[order], weights[order]
        # What all lists up to each one can add at most.
        reach = np.cumsum(weights * self.word_best[at])
        essential = int(np.searchsorted(reach, floor))
        scores = np.zeros(len(self.doc_ids), np.int64)
        for word, weight in zip(at[essential:], weights[essential:]):
            doc, part = self.parts(np.arange(self.first_block[word], self.first_block[word + 1]))
            scores[doc] += weight * part
        alive = np.flatnonzero(scores)
        for n in range(essential - 1, -1, -1):
            floor = self.raised(floor, scores[alive], k)
            alive = alive[scores[alive] + reach[n] >= floor]
            word, later = at[n], reach[n - 1] if n else 0
            low, high = self.first_block[word], self.first_block[word + 1]
            block = low + np.searchsorted(self.block_last[low:high], alive)
            inside = block < high
            block, asked = block[inside], alive[inside]
            hopeful = scores[asked] + weights[n] * self.best[block] + later >= floor
            doc, part = self.parts(np.unique(block[hopeful]))
            # Only candidates are scored; a skipped one keeps a score that stays below the floor.
            found = np.isin(doc, asked[hopeful], assume_unique=True)
            scores[doc[found]] += weights[n] * part[found]
        alive = alive[scores[alive] >= max(self.raised(floor, scores[alive], k), 1)]
        return alive, scores[alive]

    @staticmethod
    def raised(floor: int, scores: np.ndarray, k: int) -> int:
        """The floor, or the k-th best score if that is higher."""
        return max(floor, int(np.partition(scores, -k)[-k])) if len(scores) >= k else floor


def search_shards(batches: Iterator[pa.RecordBatch], queries: list[tuple[np.ndarray, np.ndarray]], k: int, docs: int, words: int) -> Iterator[pa.RecordBatch]:
    """The k best documents of each query in all these shards, as (query number, doc_id, score)."""
    heaps = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(queries)
    for batch in batches:
        for n in range(batch.num_rows):
            lists = {name: batch.column(name)[n].values.to_numpy(zero_copy_only=False).astype(np.int64) for name in LISTS}
            shard = Shard(lists | {"postings": np.frombuffer(batch.column("postings")[n].as_buffer(), np.uint8)}, docs, words)
            for q, (terms, weights) in enumerate(queries):
                ids, scores = heaps[q]
                found, points = shard.top(terms, weights, k, int(scores[-1]) if len(scores) == k else 0)
                if len(found):
                    ids, scores = np.concatenate([ids, shard.doc_ids[found]]), np.concatenate([scores, points])
                    best = np.lexsort((ids, -scores))[:k]
                    heaps[q] = ids[best], scores[best]
    numbers = np.repeat(np.arange(len(heaps)), [len(ids) for ids, _ in heaps])
    if len(numbers):
        columns = [numbers, *(np.concatenate(x) for x in zip(*heaps))]
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in columns], ["query", "doc_id", "score"])


def query_words(queries: DataFrame, key: str, text: str) -> DataFrame:
    """Distinct (key, word) of the queries; rows with equal keys are one query."""

    @F.arrow_udf(ArrayType(LongType()))
    def hashes(texts: pa.Array) -> pa.Array:
        words, sizes = [np.zeros(0, np.int64)], [np.zeros(1, np.int64)]
        for _, data, offsets in text_chunks(texts):
            found, first = words_of(data, offsets)
            words.append(found)
            sizes.append(np.diff(first))
        return pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(sizes)), pa.int32()), pa.array(np.concatenate(words)))

    return queries.select(F.col(key).alias("query"), F.explode(hashes(text)).alias("word")).distinct()


def wanted_words(words: DataFrame) -> np.ndarray:
    """``word_map`` of a column ``word``. Its size does not depend on the number of words."""
    cell = F.col("word").bitwiseAND(MAP_BITS - 1)
    bits = words.groupBy(F.shiftright(cell, 5).alias("at")).agg(F.bit_or(F.expr(f"shiftleft(1L, int((word & {MAP_BITS - 1}) & 31))")).alias("bits"))
    found = bits.toArrow()
    cells = np.zeros(MAP_BITS // 32, np.uint32)
    cells[found["at"].to_numpy()] = found["bits"].to_numpy()
    return cells.view(np.uint8)


def search(index: DataFrame, words: DataFrame, k: int) -> DataFrame:
    """query, rank (from 1), doc_id and score of the k best documents for each query with words (query, word).

    Rare words weigh more, words that stand often in a short document add more.
    Documents without any of the words are no results. Equal scores go to the
    smaller doc_id. Words that no document holds don't matter.
    """
    docs, total = index.agg(F.coalesce(F.sum("n_docs"), F.lit(0)), F.coalesce(F.sum("n_words"), F.lit(0))).first()
    held = index.select(F.explode(F.arrays_zip("words", "word_docs")).alias("x")).select(F.col("x.words").alias("word"), "x.word_docs")
    counts = held.groupBy("word").agg(F.sum("word_docs").alias("df"))
    weight = F.floor(1000 * F.log((2 * F.lit(docs) + 2) / (2 * F.col("df") + 1))).cast("long")
    folder = new_run_dir(index.sparkSession, "search-words")
    words.join(counts, "word").select("query", "word", weight.alias("weight")).write.parquet(folder)
    weighted = index.sparkSession.read.parquet(folder)

    parts = weighted.count() // QUERY_WORDS + 1
    found = []
    for part in range(parts):
        asked = weighted.where(F.pmod(F.xxhash64("query"), F.lit(parts)) == part).orderBy("query").toArrow()
        names = asked["query"].combine_chunks()
        distinct = names.unique()
        starts = np.flatnonzero(np.diff(names.dictionary_encode("encode").indices.to_numpy(zero_copy_only=False), prepend=-1))
        columns = (np.split(asked[c].to_numpy(), starts[1:]) for c in ("word", "weight"))
        found.append(_search_part(index, distinct, list(zip(*columns)) if len(starts) else [], k, docs, total, weighted.schema["query"].dataType))
    merged = reduce(DataFrame.unionAll, found)
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
    return merged.withColumn("rank", rank).where(F.col("rank") <= k).select("query", "rank", "doc_id", "score")


def _search_part(index: DataFrame, names: pa.Array, queries: list, k: int, docs: int, words: int, kind) -> DataFrame:
    sent = index.sparkSession.sparkContext.broadcast((names, queries))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, queries = sent.value
        for batch in search_shards(batches, queries, k, docs, words):
            yield pa.RecordBatch.from_arrays([names.take(batch.column(0)), *batch.columns[1:]], ["query", "doc_id", "score"])

    schema = StructType([StructField("query", kind), StructField("doc_id", LongType()), StructField("score", LongType())])
    return index.mapInArrow(run, schema)


def ranked_documents(documents: DataFrame, queries: DataFrame, k: int, key: str = "doc_id", text: str = "text", query_key: str = "item_id", query_text: str = "text") -> DataFrame:
    """query_key, rank, key and score of the k best documents for every query, from an index of just the queries' words."""
    spark = documents.sparkSession
    folder = new_run_dir(spark, "lexical-search")
    query_words(queries, query_key, query_text).write.parquet(f"{folder}/words")
    words = spark.read.parquet(f"{folder}/words")
    index = build_index(documents, f"{folder}/index", key, text, wanted_words(words))
    return search(index, words, k).select(F.col("query").alias(query_key), "rank", F.col("doc_id").alias(key), "score")


def benchmark_sources(spark: SparkSession, data_root: str) -> DataFrame:
    """The 50 documents that share the most telling words with each benchmark item."""
    read = lambda name: spark.read.parquet(f"{data_root}/{name}.parquet")
    return ranked_documents(read("documents"), read("benchmark"), 50)
