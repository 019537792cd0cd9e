"""Hashes of all words of many texts at once, with NumPy over Arrow's string bytes."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text hashed together; a longer text is hashed alone.
SLICE_BYTES = 2 << 20

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: Bytes of words that end at white space.
ANY_WORD = ~SPACE
#: Bytes of words made of letters: a to z, A to Z and everything beyond ASCII.
LETTERS = np.array([chr(b).isalpha() and b < 128 or b >= 128 for b in range(256)])

_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)])
#: A random number for each byte, and the same with upper case as lower case.
BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, np.uint64)
_FOLDED_VALUES = BYTE_VALUES[_LOWER]
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers so that all their bits depend on all others."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut texts into runs of ``size`` bytes: (first row, bytes, offsets of its texts). A null text is an empty one."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


class Ranges:
    """Hashes of any byte ranges of one slice; equal bytes have equal hashes wherever they stand."""

    def __init__(self, data: np.ndarray, values: np.ndarray = BYTE_VALUES):
        size = len(data)
        room = 1 << max(20, int(size).bit_length())
        self._sums = np.zeros(size + 1, np.uint64)
        np.cumsum(values[data] * _powers(_BASE, room)[:size], out=self._sums[1:])
        self._inverse = _powers(_INVERSE, room)

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self._sums[end] - self._sums[start]) * self._inverse[start])

    def runs(self, length: int) -> np.ndarray:
        """The hash of the ``length`` bytes from each place where as many are left."""
        sums = self._sums[length:] - self._sums[:-length]
        return mixed(sums * self._inverse[:len(sums)])


class Words(Ranges):
    """The words of one slice: ``doc`` (row in the slice), ``start`` and ``end`` in bytes, ``hash``.

    Hashes take A to Z as a to z.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, inside: np.ndarray = ANY_WORD):
        super().__init__(data, _FOLDED_VALUES)
        size = len(data)
        word = inside[data]
        cut = np.zeros(size + 1, bool)
        cut[offsets] = True
        before = np.concatenate([[False], word[:-1]]) if size else word
        self.start = np.flatnonzero(word & (~before | cut[:-1]))
        after = np.concatenate([word[1:], [False]]) if size else word
        self.end = np.flatnonzero(word & (~after | cut[1:])) + 1
        self.doc = np.searchsorted(offsets, self.start, "right") - 1
        self.count = np.bincount(self.doc, minlength=len(offsets) - 1)
        self.hash = self.of(self.start, self.end)


def shingles(words: Words, length: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """(row in the slice, hash) of each run of ``length`` words; a shorter text is one run."""
    rows, hashes = [], []
    for run in range(1, length + 1):
        at = np.flatnonzero(words.count[words.doc] == run) if run < length else np.arange(len(words.doc))
        at = at[at + run <= len(words.doc)]
        at = at[words.doc[at] == words.doc[at + run - 1]]
        total = np.full(len(at), run, np.uint64)
        for step in range(run):
            total = total * np.uint64(_BASE) + words.hash[at + step]
        rows.append(words.doc[at])
        hashes.append(mixed(total))
    row, value = np.concatenate(rows), np.concatenate(hashes)
    order = np.argsort(row, kind="stable")
    return row[order], value[order]
