"""Vectorised work on the UTF-8 bytes of Arrow text columns.

Spark hands text to Python tasks as Arrow columns: one buffer of bytes and the
offsets of the rows. The functions here find words in such a buffer and hash
them with numpy, without making a Python string of any text. Memory stays
bounded because ``text_chunks`` cuts a column into ranges of rows of about
``CHUNK_BYTES``; only a single longer text makes a larger range.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 19


def text_chunks(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a text column into (first row, bytes, row offsets into them); null texts are empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] if offsets else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1)
        yield row, data[offsets[row] : offsets[stop]], offsets[row : stop + 1] - offsets[row]
        row = stop


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that every result bit depends on every input bit."""
    values = values.astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(factor)
    return values ^ (values >> np.uint64(31))


_CODES = mix(np.arange(1, 257)) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def _grow_powers(size: int) -> None:
    global _powers, _inverses
    if len(_powers) < size:
        size = 1 << (size - 1).bit_length()

        def powers(base: int) -> np.ndarray:
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            return np.multiply.accumulate(steps)

        _powers, _inverses = powers(_BASE), powers(pow(_BASE, -1, 1 << 64))


class SpanHasher:
    """64-bit hashes of any spans of a byte buffer, each in constant time.

    A prefix sum of ``code(byte) * base ** position`` gives a span's sum by one
    subtraction; the inverse power of its start makes equal bytes hash alike
    wherever they stand.
    """

    def __init__(self, data: np.ndarray, translate: np.ndarray | None = None):
        _grow_powers(len(data) + 1)
        codes = _CODES if translate is None else _CODES[translate]
        self.prefix = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(codes[data] * _powers[: len(data)], out=self.prefix[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.prefix[ends] - self.prefix[starts]) * _inverses[starts])


def spans_of(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs of true flags, cut at row offsets."""
    if not len(inside):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    cuts = offsets[(offsets > 0) & (offsets < len(inside))]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    opens[cuts] = inside[cuts]
    closes[cuts - 1] = inside[cuts - 1]
    return np.flatnonzero(opens), np.flatnonzero(closes) + 1


LOWER_ASCII = np.arange(256, dtype=np.uint8)
LOWER_ASCII[65:91] += 32


def joined_ranges(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The ranges values[start : start + length], one after the other."""
    before = np.cumsum(lengths) - lengths
    return values[np.arange(int(lengths.sum())) + np.repeat(starts - before, lengths)]


class HashTable:
    """A fixed map from distinct 64-bit keys to integers, looked up for whole arrays at a time."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        bits = max(4, int(4 * len(keys)).bit_length())
        self.shift, self.last = np.uint64(64 - bits), np.int64((1 << bits) - 1)
        self.keys, self.values = np.zeros(1 << bits, np.uint64), np.full(1 << bits, -1, np.int64)
        left, slots = np.arange(len(keys)), self._slots(keys)
        while len(left):
            free = self.values[slots] < 0
            self.keys[slots[free]], self.values[slots[free]] = keys[left[free]], left[free]
            lost = self.values[slots] != left
            left, slots = left[lost], (slots[lost] + 1) & self.last
        used = self.values >= 0
        self.values[used] = values[self.values[used]]
        self.used = used

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * np.uint64(_BASE)) >> self.shift).astype(np.int64)

    def get(self, keys: np.ndarray, default: int) -> np.ndarray:
        slots = self._slots(keys)
        found = np.where(self.used[slots] & (self.keys[slots] == keys), self.values[slots], default)
        left = np.flatnonzero(self.used[slots] & (self.keys[slots] != keys))
        slots = slots[left]
        while len(left):
            slots = (slots + 1) & self.last
            hit = self.used[slots] & (self.keys[slots] == keys[left])
            found[left[hit]] = self.values[slots[hit]]
            go_on = self.used[slots] & ~hit
            left, slots = left[go_on], slots[go_on]
        return found


class SuffixMatcher:
    """Every piece of a vocabulary that ends at each position of many words.

    Its states are the distinct suffixes of all pieces. A position stays in
    play while the bytes before it are one of them, so longer and longer
    suffixes are tried only where a piece can still match.
    """

    def __init__(self, pieces: dict[bytes, int]):
        by_suffix: dict[bytes, int] = {}
        for piece, number in pieces.items():
            for start in range(len(piece)):
                by_suffix.setdefault(piece[start:], -1)
            by_suffix[piece] = number
        suffixes = list(by_suffix)
        ends = np.cumsum([len(x) for x in suffixes])
        starts = ends - [len(x) for x in suffixes]
        hashes = SpanHasher(np.frombuffer(b"".join(suffixes), np.uint8))(starts, ends)
        self.states = HashTable(hashes, np.fromiter(by_suffix.values(), np.int64) + 1)

    def matches(self, hasher: SpanHasher, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(end position, length, piece) of all matches inside the words from start to end."""
        lengths = ends - starts
        room = joined_ranges(np.arange(1, int(lengths.max(initial=0)) + 1), np.zeros(len(starts), np.int64), lengths)
        positions = joined_ranges(np.arange(1, len(hasher.prefix)), starts, lengths)
        found, length = [], 0
        while len(positions):
            length += 1
            state = self.states.get(hasher(positions - length, positions), -1)
            hit = state > 0
            found.append((positions[hit], np.full(int(hit.sum()), length), state[hit] - 1))
            alive = (state >= 0) & (room > length)
            positions, room = positions[alive], room[alive]
        if not found:
            return (np.zeros(0, np.int64),) * 3
        return tuple(np.concatenate(x) for x in zip(*found))
