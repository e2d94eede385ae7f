"""Find benchmark passages in training documents by suffix arrays, and remove the affected documents.

Every task builds suffix arrays over the words of its share of the documents:
the order of all word positions by the words that follow. Each suffix of each
benchmark item is then found by binary search, which yields all places where
it occurs. Places that follow each other on both sides are joined to the
longest verbatim matches.

A match needs ``WINDOW`` words in a row; an item of fewer words must occur as
a whole. Words are runs of digits, letters and non-ASCII characters, with A-Z
lower-cased.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.llm.textbytes import LOWER_ASCII, SpanHasher, joined_ranges, spans_of, text_chunks

WINDOW = 10
#: Bytes of benchmark text that are sent to every task at once. A larger benchmark is searched part by part.
BROADCAST_BYTES = 16 << 20
MATCHES = "array<struct<item_id: string, item_word: int, word: int, length: int>>"

WORD_BYTES = np.zeros(256, bool)
WORD_BYTES[[*range(48, 58), *range(97, 123), *range(128, 256)]] = True


def words_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and the first word of each row (with the total at the end)."""
    starts, ends = spans_of(WORD_BYTES[LOWER_ASCII[data]], offsets)
    return SpanHasher(data, LOWER_ASCII)(starts, ends), np.searchsorted(starts, offsets)


def suffix_array(words: np.ndarray, stops: np.ndarray, depth: int) -> np.ndarray:
    """Positions ordered by the words from there on, compared over at least ``depth`` words.

    stops holds for each position the end of its text; a text that ends comes
    first. Each round doubles the number of words compared, and sorts only the
    positions that are still tied.
    """
    order = np.argsort(words, kind="stable")
    tied, keys, rank = np.arange(len(words)), words[order], np.zeros(len(words), np.int64)
    span = 1
    while True:
        heads = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
        sizes = np.diff(heads, append=len(keys))
        rank[order[tied]] = np.repeat(tied[heads], sizes) + 1
        tied = tied[np.repeat(sizes > 1, sizes)]
        if span >= depth or not len(tied):
            return order
        at = order[tied]
        then = at + span
        follows = np.where(then < stops[at], rank[np.minimum(then, len(words) - 1)], 0)
        keys = (rank[at] << 32) | follows
        by = np.argsort(keys, kind="stable")
        keys, order[tied] = keys[by], at[by]
        span *= 2


def find_suffixes(words: np.ndarray, stops: np.ndarray, order: np.ndarray, test: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each test suffix the range of the suffix array that begins with its first ``length`` words."""
    firsts = words[order]
    low = np.searchsorted(firsts, test[starts], side="left")
    high = np.searchsorted(firsts, test[starts], side="right")
    for depth in range(1, int(lengths.max(initial=1))):
        live = np.flatnonzero((low < high) & (lengths > depth))
        if not len(live):
            break
        word = test[starts[live] + depth]

        def border(after_equal: bool) -> np.ndarray:
            left, right = low[live].copy(), high[live].copy()
            while (open_ := left < right).any():
                middle = (left + right) >> 1
                at = order[np.minimum(middle, len(order) - 1)]
                here = words[np.minimum(at + depth, len(words) - 1)]
                before = (at + depth >= stops[at]) | (here < word) | (after_equal & (here == word))
                left = np.where(open_ & before, middle + 1, left)
                right = np.where(open_ & ~before, middle, right)
            return left

        low[live], high[live] = border(False), border(True)
    return low, high


class Benchmark:
    """The words of benchmark items, and the suffixes to search for."""

    def __init__(self, item_ids: list[str | None], texts: list[str | None], window: int):
        parts = [(words_of(data, offsets), row) for row, data, offsets in text_chunks(pa.array(texts, pa.string()))]
        self.ids = pa.array(item_ids, pa.string())
        self.words = np.concatenate([w for (w, _), _ in parts]) if parts else np.zeros(0, np.uint64)
        counts = np.concatenate([np.diff(first) for (_, first), _ in parts]) if parts else np.zeros(0, np.int64)
        self.first = np.cumsum(counts) - counts
        suffixes = np.where(counts > 0, np.maximum(counts - window, 0) + 1, 0)
        self.starts = joined_ranges(np.arange(len(self.words)), self.first, suffixes)
        self.items = np.repeat(np.arange(len(counts)), suffixes)
        self.lengths = np.repeat(np.minimum(counts, window), suffixes)


def matches_in(benchmark: Benchmark, texts: pa.Array) -> pa.Array:
    """Word count and longest verbatim matches of every text."""
    totals, numbers, found = [], [np.zeros(1, np.int64)], []
    for _, data, offsets in text_chunks(texts):
        words, first = words_of(data, offsets)
        counts = np.diff(first)
        totals.append(counts)
        rows = np.repeat(np.arange(len(counts)), counts)
        stops = np.repeat(first[1:], counts)
        order = suffix_array(words, stops, int(benchmark.lengths.max(initial=1)))
        low, high = find_suffixes(words, stops, order, benchmark.words, benchmark.starts, benchmark.lengths) if len(words) else (benchmark.starts * 0,) * 2
        sizes = high - low
        place = joined_ranges(order, low, sizes)
        suffix = np.repeat(np.arange(len(sizes)), sizes)
        test, item, length = benchmark.starts[suffix], benchmark.items[suffix], benchmark.lengths[suffix]
        by = np.lexsort((place, place - test))
        place, test, item, length = place[by], test[by], item[by], length[by]
        # A place goes on from the one before if both the document and the item move by one word.
        goes_on = np.zeros(len(place), bool)
        goes_on[1:] = (np.diff(place) == 1) & (np.diff(test) == 1) & (np.diff(item) == 0) & (np.diff(rows[place]) == 0)
        head = np.flatnonzero(~goes_on)
        length = length[head] + np.diff(head, append=len(place)) - 1
        place, test, item = place[head], test[head], item[head]
        by = np.argsort(place, kind="stable")
        place, test, item, length = place[by], test[by], item[by], length[by]
        numbers.append(np.bincount(rows[place], minlength=len(counts)) if len(place) else np.zeros(len(counts), np.int64))
        found.append((item, test - benchmark.first[item], place - first[rows[place]], length))
    item, item_word, word, length = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 4
    matches = pa.StructArray.from_arrays(
        [benchmark.ids.take(pa.array(item)), *(pa.array(x, pa.int32()) for x in (item_word, word, length))],
        ["item_id", "item_word", "word", "length"],
    )
    lists = pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(numbers)), pa.int32()), matches)
    totals = pa.array(np.concatenate(totals) if totals else [], pa.int64())
    return pa.StructArray.from_arrays([totals, lists], ["n_words", "matches"])


def _searched(text: str, benchmark: Broadcast) -> Column:
    @F.arrow_udf(f"struct<n_words: long, matches: {MATCHES}>")
    def search(texts: pa.Array) -> pa.Array:
        return matches_in(benchmark.value, texts)

    return search(text)


def with_matches(documents: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", window: int = WINDOW, broadcast_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """One row per document: its key, n_words, and matches, its longest verbatim matches.

    A match has item_id, its first word in the item and in the document, and
    its length in words. Null texts have no words. Items without an id count as
    matches with a null item_id. The benchmark is sent to the tasks in parts of
    bounded size; with more than one part, matches are gathered per document.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 2 * size // broadcast_bytes + 1
    found = None
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()
        sent = documents.sparkSession.sparkContext.broadcast(Benchmark([r[0] for r in rows], [r[1] for r in rows], window))

        one = documents.select(key, _searched(text, sent).alias("found")).select(key, "found.*")
        found = one if found is None else found.unionByName(one)
    if parts > 1:
        found = found.groupBy(key).agg(F.max("n_words").alias("n_words"), F.flatten(F.collect_list("matches")).alias("matches"))
    return found


def covered_words(matches: Column | str) -> Column:
    """Number of document words that lie in at least one match."""
    spans = F.array_sort(F.transform(matches, lambda m: F.struct(m.word.alias("start"), (m.word + m.length).alias("stop"))))
    return F.aggregate(
        spans,
        F.struct(F.lit(0).alias("words"), F.lit(0).alias("reach")),
        lambda done, span: F.struct(
            (done.words + F.greatest(F.lit(0), span.stop - F.greatest(span.start, done.reach))).alias("words"),
            F.greatest(done.reach, span.stop).alias("reach"),
        ),
        lambda done: done.words.cast("long"),
    )


def without_benchmark(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark passage, with their columns as they are."""
    hit = with_matches(documents, benchmark).where(F.size("matches") > 0).select("doc_id")
    return documents.join(hit, "doc_id", "left_anti")


def benchmark_contamination(spark: SparkSession, data_root: str) -> DataFrame:
    """Per document how many words and which items of the benchmark it repeats verbatim."""
    documents = spark.read.parquet(f"{data_root}/documents.parquet")
    benchmark = spark.read.parquet(f"{data_root}/benchmark.parquet")
    items = F.array_sort(F.array_distinct(F.filter(F.transform("matches", lambda m: m.item_id), lambda i: i.isNotNull())))
    return (
        with_matches(documents, benchmark)
        .select("doc_id", "n_words", covered_words("matches").alias("n_hit"), items.alias("items"))
        .select(
            "doc_id",
            "n_words",
            "n_hit",
            F.size("items").cast("long").alias("n_items"),
            F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
            (F.col("n_hit") > 0).alias("contaminated"),
        )
    )
