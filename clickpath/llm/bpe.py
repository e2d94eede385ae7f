"""Byte-pair encoding of whole texts, exact to the token id, and decoding.

A text is first cut into words as byte-level vocabularies do it: letters,
digits or other signs, each with a space before it, English contractions, and
white space. Each distinct word is then encoded once by dynamic programming
over its prefixes. The encoding of a prefix ends in exactly one token: the one
among the vocabulary's matches at that position that is compatible with the
last token of the prefix before it. Following these last tokens back from the
end of the word gives its ids. Two tokens are compatible if no merge across
their border would come before the merges that formed them.

All words of a batch advance together, one position per numpy step, so the
work is proportional to the text and no text is turned into Python objects.
Words seen before are kept per Python worker.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from clickpath.llm.textbytes import HashTable, SpanHasher, SuffixMatcher, joined_ranges, spans_of, text_chunks

LETTER, NUMBER, OTHER, SPACE = 1, 2, 3, 4
KNOWN_WORDS = 100_000
#: Bytes of text that are encoded at a time; the working memory is about a hundred times as much.
ENCODED_BYTES = 1 << 17
NEVER = np.int64(1 << 40)
#: What \s means to byte-level word patterns: Unicode's White_Space.
WHITE_SPACE = (*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)


@lru_cache(1)
def character_classes() -> np.ndarray:
    """The class of every code point."""
    kinds = {"L": LETTER, "N": NUMBER}
    classes = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)), np.uint8, 0x110000)
    classes[list(WHITE_SPACE)] = SPACE
    return classes


def byte_classes(data: np.ndarray) -> np.ndarray:
    """The class of the character that each byte belongs to."""
    table = character_classes()
    classes = table[data]
    for least, width, mask in ((0xC0, 2, 0x1F), (0xE0, 3, 0x0F), (0xF0, 4, 0x07)):
        at = np.flatnonzero((data >= least) & (data < (0xE0, 0xF0, 0xF8)[width - 2]))
        at = at[at + width <= len(data)]
        code = data[at].astype(np.int64) & mask
        for k in range(1, width):
            code = (code << 6) | (data[at + k] & 0x3F)
        for k in range(width):
            classes[at + k] = table[np.minimum(code, 0x10FFFF)]
    return classes


def word_starts(data: np.ndarray, breaks: np.ndarray) -> np.ndarray:
    """Where words begin; no word crosses one of the breaks (sorted, from 0 to the end)."""
    size = len(data)
    classes = byte_classes(data)
    fresh = np.zeros(size + 1, bool)
    fresh[breaks] = True
    starts = fresh.copy()
    starts[1:-1] |= classes[1:] != classes[:-1]

    # Of white space before a word, the last character stands apart; a plain space joins the word.
    opened, closed = spans_of(classes == SPACE, breaks)
    inner = ~fresh[closed]
    opened, closed = opened[inner], closed[inner]
    last = closed - 1
    for _ in range(3):
        last = last - ((data[last] & 0xC0) == 0x80)
    starts[last] = True
    joins = data[last] == 32
    starts[closed[joins]] = False

    # 's 't 'm 'd 're 've 'll are words of their own where a word begins at the apostrophe.
    quotes = np.flatnonzero((data == 39) & starts[:-1])
    padded = np.concatenate([data, np.zeros(2, np.uint8)])
    for ending in (b"s", b"t", b"m", b"d", b"re", b"ve", b"ll"):
        at = quotes
        for k, byte in enumerate(ending, 1):
            at = at[padded[at + k] == byte]
            at = at[~fresh[at + k]]
        starts[at + 1] = False
        starts[at + 1 + len(ending)] = True
    return np.flatnonzero(starts[:-1])


def _byte_of_sign() -> dict[str, int]:
    """Byte-level vocabularies write each byte as a visible sign: itself, or the next code point from 256 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(hidden)}


class ByteLevelBpe:
    """Encoder and decoder for a byte-level vocabulary file of the tokenizers library."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        sign = _byte_of_sign()
        vocab = spec["model"]["vocab"]
        special = {t["content"].encode(): t["id"] for t in spec["added_tokens"]}
        pieces = {bytes(sign[c] for c in t): i for t, i in vocab.items() if t.encode() not in special}
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        size = max([*vocab.values(), *special.values()]) + 1
        #: For each token the rank of the merge that forms it (-1 for single bytes) and its two parts.
        self.formed = np.full(size, -1, np.int64)
        self.left, self.right = np.zeros(size, np.int64), np.zeros(size, np.int64)
        made = np.array([(vocab[a], vocab[b], vocab[a + b]) for a, b in merges], np.int64).reshape(-1, 3)
        ranks = np.arange(len(made))
        self.ranks = HashTable(self._pair(made[:, 0], made[:, 1]), ranks)
        for values, given in ((self.formed, ranks), (self.left, made[:, 0]), (self.right, made[:, 1])):
            values[made[::-1, 2]] = given[::-1]
        # A token can only appear if its parts can, and if no earlier merge crosses their border.
        reached = np.ones(size, bool)
        stands = self.compatible(made[:, 0], made[:, 1], ranks)
        for (a, b, whole), fine in zip(made.tolist(), stands.tolist()):
            reached[whole] = fine and reached[a] and reached[b]
        self.matcher = SuffixMatcher({piece: i for piece, i in pieces.items() if reached[i]})

        texts = {i: piece for piece, i in (pieces | special).items()}
        by_id = [texts.get(i, b"") for i in range(size)]
        self.lengths = np.array([len(x) for x in by_id])
        self.offsets = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(by_id), np.uint8)
        self.special = re.compile(b"|".join(map(re.escape, special))) if special else None
        self.special_words = {}
        for text, number in special.items():
            word = SpanHasher(np.frombuffer(text, np.uint8))(np.array([0]), np.array([len(text)]))
            self.special_words[int(word[0])] = np.int32(number).tobytes()
        self.known = dict(self.special_words)

    @staticmethod
    def _pair(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return (a.astype(np.uint64) << np.uint64(32)) | b.astype(np.uint64)

    def compatible(self, a: np.ndarray, b: np.ndarray, until: np.ndarray | None = None) -> np.ndarray:
        """Whether the border between tokens a and b outlives all merges (of a rank below until).

        Going back in time, the later formed of the two tokens at the border is
        undone first. A pair at the border would have merged if its merge comes
        before either token goes into a larger one; of equal merges the left one
        comes first.
        """
        fine, left = np.ones(len(a), bool), np.arange(len(a))
        until_a = np.full(len(a), NEVER) if until is None else until
        until_b = until_a
        while len(left):
            rank = self.ranks.get(self._pair(a, b), NEVER)
            crossed = (rank < until_a) & (rank <= until_b)
            fine[left[crossed]] = False
            age_a, age_b = self.formed[a], self.formed[b]
            undo_b = age_b >= age_a
            go_on = ~crossed & (np.maximum(age_a, age_b) >= 0)
            a, until_a = np.where(undo_b, a, self.right[a]), np.where(undo_b, until_a, age_a)
            b, until_b = np.where(undo_b, self.left[b], b), np.where(undo_b, age_b, until_b)
            left, a, b, until_a, until_b = (x[go_on] for x in (left, a, b, until_a, until_b))
        return fine

    def encode_words(self, data: np.ndarray, hasher: SpanHasher, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the words data[start:end] in order of their starts, and the number of ids per word."""
        position, length, piece = self.matcher.matches(hasher, starts, ends)
        step = position - starts[np.searchsorted(starts, position - 1, side="right") - 1]
        order = np.argsort(step.astype(np.min_scalar_type(step.max(initial=0))), kind="stable")
        position, length, piece, step = position[order], length[order], piece[order], step[order]
        last, width, count = (np.zeros(len(data) + 1, np.int64) for _ in range(3))
        # Each step settles the prefixes of one length, from the shorter ones settled before.
        bounds = np.flatnonzero(np.diff(step, prepend=-1, append=-1))
        for low, high in zip(bounds[:-1], bounds[1:]):
            at, back, token = position[low:high], length[low:high], piece[low:high]
            before = at - back
            fine = back == step[low]
            rest = np.flatnonzero(~fine)
            fine[rest] = self.compatible(last[before[rest]], token[rest])
            at, back, before = at[fine], back[fine], before[fine]
            last[at], width[at] = token[fine], back
            count[at] = np.where(back == step[low], 0, count[before]) + 1
        numbers = count[ends]
        ids, slot, at, begin = np.zeros(int(numbers.sum()), np.int32), np.cumsum(numbers) - 1, ends, starts
        while len(at):
            ids[slot] = last[at]
            at, slot = at - width[at], slot - 1
            go_on = at > begin
            at, slot, begin = at[go_on], slot[go_on], begin[go_on]
        return ids, numbers

    def encode(self, texts: pa.Array) -> pa.Array:
        """The ids of every text as a list column; a null text has none."""
        ids, numbers = [], [np.zeros(1, np.int64)]
        for _, data, offsets in text_chunks(texts, ENCODED_BYTES):
            if not len(data):
                numbers.append(np.zeros(len(offsets) - 1, np.int64))
                continue
            breaks, inner = offsets, np.zeros(0, np.int64)
            if self.special:
                found = np.array([m.span() for m in self.special.finditer(data.tobytes())], np.int64).reshape(-1, 2)
                found = found[np.searchsorted(offsets, found[:, 0], side="right") == np.searchsorted(offsets, found[:, 1])]
                breaks = np.union1d(offsets, found)
                inner = joined_ranges(np.arange(len(data)), found[:, 0] + 1, found[:, 1] - found[:, 0] - 1)
            starts = np.setdiff1d(word_starts(data, breaks), inner, assume_unique=True) if len(inner) else word_starts(data, breaks)
            ends = np.append(starts[1:], len(data))
            hasher = SpanHasher(data)
            words, where, which = np.unique(hasher(starts, ends), return_index=True, return_inverse=True)
            if len(self.known) > KNOWN_WORDS:
                self.known = dict(self.special_words)
            keys = words.tolist()
            new = np.array([k for k, word in enumerate(keys) if word not in self.known], np.int64)
            if len(new):
                new = new[np.argsort(where[new])]
                found_ids, found_numbers = self.encode_words(data, hasher, starts[where[new]], ends[where[new]])
                packed, stops = found_ids.tobytes(), (np.cumsum(found_numbers) * 4).tolist()
                for k, low, high in zip(new.tolist(), [0, *stops], stops):
                    self.known[keys[k]] = packed[low:high]
            encoded = [self.known[word] for word in keys]
            sizes = np.fromiter(map(len, encoded), np.int64, len(encoded)) // 4
            begins = np.cumsum(sizes) - sizes
            ids.append(joined_ranges(np.frombuffer(b"".join(encoded), np.int32), begins[which], sizes[which]))
            total = np.concatenate([[0], np.cumsum(sizes[which])])
            numbers.append(np.diff(total[np.searchsorted(starts, offsets)]))
        flat = np.concatenate(ids) if ids else np.zeros(0, np.int32)
        return pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(numbers)), pa.int32()), pa.array(flat, pa.int32()))

    def decode(self, ids: pa.Array) -> pa.Array:
        """The text of every list of ids; bytes that are no UTF-8 become replacement characters."""
        texts = []
        flat, stops = ids.flatten().to_numpy(zero_copy_only=False), np.cumsum(ids.value_lengths().fill_null(0).to_numpy())
        for low, high in zip([0, *stops.tolist()], stops.tolist()):
            part = flat[low:high]
            texts.append(joined_ranges(self.bytes, self.offsets[part], self.lengths[part]).tobytes().decode("utf-8", "replace"))
        return pa.array(texts, pa.string())


@lru_cache(2)
def vocabulary(path: str) -> ByteLevelBpe:
    """The vocabulary of a file, built once per Python worker."""
    return ByteLevelBpe(path)


def encode(text: Column | str, vocabulary_file: str) -> Column:
    """Token ids of a text column, as array<int>; empty for null and empty texts.

    The file must be readable at this path on every machine. The strings of
    special tokens in a text become these tokens.
    """

    @F.arrow_udf("array<int>")
    def token_ids(texts: pa.Array) -> pa.Array:
        return vocabulary(vocabulary_file).encode(texts)

    return token_ids(text)


def decode(token_ids: Column | str, vocabulary_file: str) -> Column:
    """Text of a column of token ids; an empty or null list gives an empty text."""

    @F.arrow_udf("string")
    def texts(ids: pa.Array) -> pa.Array:
        return vocabulary(vocabulary_file).decode(ids)

    return texts(token_ids)


def encode_both_ways(text: Column | str, vocabulary_file: str) -> Column:
    """Struct of ids, as ``encode`` gives them, and decoded, the text that they give back.

    Texts are encoded only once for both.
    """

    @F.arrow_udf(StructType([StructField("ids", ArrayType(IntegerType())), StructField("decoded", StringType())]))
    def both(texts: pa.Array) -> pa.Array:
        ids = vocabulary(vocabulary_file).encode(texts)
        return pa.StructArray.from_arrays([ids, vocabulary(vocabulary_file).decode(ids)], ["ids", "decoded"])

    return both(text)


def encode_proven(text: Column | str, vocabulary_file: str) -> Column:
    """Token ids as ``encode`` gives them; fails if they don't decode to the same text."""

    @F.arrow_udf("array<int>")
    def proven_ids(texts: pa.Array) -> pa.Array:
        ids = vocabulary(vocabulary_file).encode(texts)
        if not vocabulary(vocabulary_file).decode(ids).equals(texts.cast(pa.string()).fill_null("")):
            raise ValueError("token ids do not decode to the text")
        return ids

    return proven_ids(text)


def vocabulary_path() -> str:
    """The public byte-level vocabulary in the folder TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def encoded_texts(documents: DataFrame, vocabulary_file: str) -> DataFrame:
    """The documents with token_ids and n_tokens in place of their text.

    Every list of ids is decoded again; one that doesn't give back the text
    fails the job. Null and empty texts have no ids. Columns named token_ids or
    n_tokens are replaced.
    """
    return documents.withColumn("token_ids", encode_proven("text", vocabulary_file)).withColumn("n_tokens", F.size("token_ids").cast("long")).drop("text")


def encoded_documents(spark: SparkSession, data_root: str, vocabulary_file: str | None = None) -> DataFrame:
    """Encode every document, decode it again, and give digests of both ways.

    ids_sha256 is the digest of the decimal ids joined by commas. Equal digests
    of two runs prove equal tokens without comparing the tokens themselves.
    """
    path = vocabulary_file or vocabulary_path()
    documents = spark.read.parquet(f"{data_root}/documents.parquet")
    return (
        documents.select("doc_id", encode_both_ways("text", path).alias("found"))
        .select("doc_id", "found.ids", "found.decoded")
        .select(
            "doc_id",
            F.size("ids").cast("long").alias("n_tokens"),
            F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
            F.sha2("decoded", 256).alias("decoded_sha256"),
        )
    )
