"""Words, word sequences and lines of many texts at once, as numpy arrays of 64-bit hashes.

A word is a maximal run of characters other than the ASCII white space characters
(space and U+0009 to U+000D).  Texts are taken from an Arrow column as the UTF-8 bytes
they already are and hashed by prefix sums of a polynomial in a fixed odd base, so no
Python object is made per word.  Equal words always have equal hashes; different ones
collide with a probability of about 2**-60 per pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from copy import copy

import numpy as np
import pyarrow as pa

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

# Odd bases (invertible modulo 2**64) of the byte and the word polynomial.
BYTE_BASE = 0x9E3779B97F4A7C15
WORD_BASE = 0xD1342543DE82EF95

# Bytes and texts that are worked on at a time.
SLICE_BYTES, MOST_TEXTS = 1 << 21, 1 << 16
# Texts of which a worker holds Python objects at a time.
AT_ONCE = 500


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    if n:
        out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def within(text: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Hashes that are equal only if both the hash and the text are."""
    return mix(hashes ^ mix(text.astype(np.uint64) + np.uint64(1)))


class Polynomial:
    """Hashes of any span of a sequence of digits in constant time, by prefix sums."""

    def __init__(self, digits: np.ndarray, base: int):
        n = len(digits)
        self.inverse = _powers(pow(base, -1, 1 << 64), n + 1)
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(digits * _powers(base, n), dtype=np.uint64, out=self.sums[1:])

    def spans(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.inverse[start])


class Texts:
    """The words of a run of texts.

    ``first[i]:first[i + 1]`` are the words of text ``i``; ``start`` and ``end`` are their
    byte positions in ``data``, ``offsets`` those of the texts.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, lower: bool = False):
        self.raw, self.offsets = data, offsets
        self.data = LOWER[data] if lower else data
        inside = np.zeros(len(data) + 2, bool)
        inside[1:-1] = ~SPACE[data]
        begins = inside[1:-1] & ~inside[:-2]
        ends = inside[1:-1] & ~inside[2:]
        edges = offsets[:-1][np.diff(offsets) > 0]
        begins[edges] = inside[edges + 1]
        ends[edges[1:] - 1] = inside[edges[1:]]
        self.start, self.end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        self.first = np.searchsorted(self.start, offsets)
        self._bytes = self._words = None

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def bytes(self) -> Polynomial:
        if self._bytes is None:
            self._bytes = Polynomial(self.data.astype(np.uint64) + np.uint64(1), BYTE_BASE)
        return self._bytes

    @property
    def hashes(self) -> np.ndarray:
        """One hash per word."""
        return self.bytes.spans(self.start, self.end)

    @property
    def words(self) -> Polynomial:
        """Hashes of word sequences: spans count words."""
        if self._words is None:
            self._words = Polynomial(self.hashes | np.uint64(1), WORD_BASE)
        return self._words

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def owner(self) -> np.ndarray:
        """The text of each word."""
        return np.repeat(np.arange(len(self)), self.counts)

    def lowered(self) -> Texts:
        """The same words with A to Z in lower case."""
        other = copy(self)
        other.data, other._bytes, other._words = LOWER[self.data], None, None
        return other

    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(first word, text, hash of all its bytes) of every line that has a word."""
        breaks = np.union1d(self.offsets, np.flatnonzero(self.data == 10) + 1)
        line = np.searchsorted(breaks, self.start, "right")
        first = np.flatnonzero(np.diff(line, prepend=-1))
        line = line[first]
        ends = breaks[line]
        return first, self.owner()[first], self.bytes.spans(breaks[line - 1], ends - (self.data[ends - 1] == 10))

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """(first word, text) of every run of ``size`` words that lies within one text."""
        per_text = np.maximum(self.counts - size + 1, 0)
        text = np.repeat(np.arange(len(self)), per_text)
        before = np.cumsum(per_text) - per_text
        return np.arange(per_text.sum()) + (self.first[:-1] - before)[text], text

    def total(self, per_byte: np.ndarray) -> np.ndarray:
        """Sums of a 0/1 array over the bytes of each text."""
        sums = np.zeros(len(per_byte) + 1, np.int64)
        np.cumsum(per_byte, out=sums[1:])
        return np.diff(sums[self.offsets])


def slices(column: pa.Array | pa.ChunkedArray, lower: bool = False,
           most: int = SLICE_BYTES) -> Iterator[tuple[int, Texts]]:
    """(position of the first text, Texts) over runs of texts of about ``most`` bytes each.

    A null counts as an empty text.  A text longer than ``most`` makes a run of its own,
    so memory is bounded by the longest text, not by the batch.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    at = 0
    while at < len(column):
        to = min(at + MOST_TEXTS, max(at + 1, int(np.searchsorted(offsets, offsets[at] + most, "right")) - 1))
        yield at, Texts(data[offsets[at]:offsets[to]], offsets[at:to + 1] - offsets[at], lower)
        at = to


def lists(values: np.ndarray | pa.Array, lengths: np.ndarray, kind: pa.DataType) -> pa.Array:
    """An Arrow list column from flat values and the length of each list."""
    offsets = np.zeros(len(lengths) + 1, np.int32)
    np.cumsum(lengths, out=offsets[1:])
    values = values if isinstance(values, pa.Array) else pa.array(values, kind)
    return pa.ListArray.from_arrays(pa.array(offsets), values, type=pa.list_(kind))


def portions(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The rows of all batches, at most ``AT_ONCE`` at a time."""
    for batch in batches:
        for at in range(0, len(batch), AT_ONCE):
            yield batch[at:at + AT_ONCE]
