"""Words of many texts at once, as 64-bit hashes in numpy arrays.

A word is a maximal run of characters other than space, tab, line feed,
vertical tab, form feed and carriage return.  Texts are hashed in bounded
blocks, so memory follows ``BLOCK_BYTES`` and the longest text, not the table.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 17
#: Texts of an Arrow batch that are Python strings at the same time.
LIST_ROWS = 256

_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = (x ^ (x >> np.uint64(30))) * _MIX_1
    x = (x ^ (x >> np.uint64(27))) * _MIX_2
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_LOWER_VALUES = _BYTE_VALUES.copy()
_LOWER_VALUES[65:91] = _BYTE_VALUES[97:123]
_BYTES = np.arange(256)
#: Byte classes that end a word.
WHITE_SPACE = np.isin(_BYTES, [9, 10, 11, 12, 13, 32])
_ALPHANUMERIC = np.array([b >= 128 or chr(b).isalnum() for b in _BYTES])
NOT_ALPHANUMERIC = ~_ALPHANUMERIC
NOT_MARKS = _ALPHANUMERIC | WHITE_SPACE
_powers: dict[int, np.ndarray] = {}


def _powers_of(base: int, n: int) -> np.ndarray:
    """1, base, base^2, ... modulo 2^64; kept for the next block."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        size = max(n, 1 << 16)
        known = np.full(size, base, dtype=np.uint64)
        known[0] = 1
        np.multiply.accumulate(known, out=known)
        if size <= 2 * BLOCK_BYTES:
            _powers[base] = known
    return known[:n]


class Words:
    """Words of a block of texts: hash, byte span and owning text of each."""

    def __init__(self, texts: Sequence[str | None], lower: bool = False, ends: np.ndarray = WHITE_SPACE) -> None:
        encoded = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
        # One space between texts keeps their words apart.
        data = np.frombuffer(b" ".join([*encoded, b""]) + b" ", dtype=np.uint8)
        sizes = np.fromiter((len(e) for e in encoded), dtype=np.int64, count=len(encoded))
        self.text_start = np.concatenate([[0], np.cumsum(sizes + 1)])
        self.data = data
        edges = np.flatnonzero(np.diff(ends[data], prepend=True))
        self.start, self.end = edges[0::2], edges[1::2]
        values = (_LOWER_VALUES if lower else _BYTE_VALUES)[data]
        sums = np.concatenate([[np.uint64(0)], np.cumsum(values * _powers_of(_BASE, len(data)), dtype=np.uint64)])
        back = _powers_of(_INVERSE, len(data))
        self.hash = mix((sums[self.end] - sums[self.start]) * back[self.start])
        #: Words of text i are first[i] to first[i + 1].
        self.first = np.searchsorted(self.start, self.text_start)

    def windows(self, n: int) -> np.ndarray:
        """Hash of the n words from each word on; only the windows inside one text are meaningful."""
        total = np.zeros(len(self.hash), dtype=np.uint64)
        if len(total) < n:
            return total
        count = len(total) - n + 1
        run = np.zeros(count, dtype=np.uint64)
        for i in range(n):
            run = run * np.uint64(_BASE) + self.hash[i : i + count]
        total[:count] = mix(run)
        return total


def text_lists(texts: pa.Array) -> Iterator[list[str | None]]:
    """The texts of an Arrow column, a few hundred at a time."""
    for begin in range(0, len(texts), LIST_ROWS):
        yield texts.slice(begin, LIST_ROWS).to_pylist()


def spans(texts: Sequence[str | None]) -> Iterator[tuple[int, int]]:
    """Cut texts into runs of about BLOCK_BYTES: (first text, end)."""
    begin, size = 0, 0
    for i, text in enumerate(texts):
        size += len(text or "")
        if size >= BLOCK_BYTES or i + 1 == len(texts):
            yield begin, i + 1
            begin, size = i + 1, 0


def blocks(texts: Sequence[str | None], lower: bool = False) -> Iterator[tuple[int, int, Words]]:
    """Hash the words of each run of texts: (first text, end, words)."""
    for begin, end in spans(texts):
        yield begin, end, Words(texts[begin:end], lower)
