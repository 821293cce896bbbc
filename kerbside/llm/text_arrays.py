"""Words of many texts at once, as numpy arrays over an Arrow column's bytes.

A word is a maximal run of bytes other than space and the five ASCII control
characters tab to carriage return.  No byte of a multi-byte UTF-8 character
is in that set, so words never split a character.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Texts are worked on in slices of about this many bytes, which bounds memory.
SLICE_BYTES = 2_000_000

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_rng = np.random.default_rng(20)
_BYTE_CODE = _rng.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_powers: dict[int, np.ndarray] = {}


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def _power(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 to ``n`` - 1, modulo 2**64."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        have = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        have[0] = 1
        have = np.multiply.accumulate(have)
        if n <= 4 * SLICE_BYTES:
            _powers[base] = have
    return have[:n]


@dataclass
class Words:
    """``data``: the bytes of all texts; word ``i`` is ``data[start[i]:end[i]]``.

    The words of text ``d`` are those from ``first[d]`` to ``first[d + 1]``,
    its bytes those from ``offset[d]`` to ``offset[d + 1]``.
    """

    data: np.ndarray
    offset: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def hashes(self, lower: bool = True) -> np.ndarray:
        """A 64-bit hash of each word; ``lower`` folds A-Z first.

        Worked out for about ``SLICE_BYTES`` at a time, as each byte takes some 40 more meanwhile.
        """
        code = _BYTE_CODE[LOWER] if lower else _BYTE_CODE
        out, a = np.empty(len(self.start), np.uint64), 0
        while a < len(out):
            first = self.start[a]
            b = max(a + 1, int(np.searchsorted(self.end, first + SLICE_BYTES, "right")))
            start, end, data = self.start[a:b] - first, self.end[a:b] - first, self.data[first : self.end[b - 1]]
            total = np.zeros(len(data) + 1, np.uint64)
            np.cumsum(code[data] * _power(_BASE, len(data)), out=total[1:])
            out[a:b] = mix((total[end] - total[start]) * _power(_INVERSE, len(data) + 1)[start])
            a = b
        return out


def binary_parts(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and where each text begins; a null is empty."""
    column = column.fill_null("").cast(pa.large_binary())
    offset = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    held = column.buffers()[2]
    data = np.frombuffer(held, np.uint8) if held is not None else np.zeros(0, np.uint8)
    return data[offset[0] : offset[-1]], offset - offset[0]


def words(column: pa.Array, gaps: np.ndarray = IS_SPACE) -> Words:
    """``gaps``: whether each of the 256 byte values parts words."""
    data, offset = binary_parts(column)
    edge = np.ones(len(data) + 1, bool)
    np.take(gaps, data, out=edge[:-1])
    begins = ~edge[:-1]
    begins[1:] &= edge[:-2]
    if len(data):
        ends = ~edge[:-1] & edge[1:]
        cut = offset[1:-1]
        cut = cut[(cut > 0) & (cut < len(data))]
        begins[cut] = ~edge[cut]
        ends[cut - 1] = ~edge[cut - 1]
        start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    else:
        start = end = np.zeros(0, np.int64)
    return Words(data, offset, start, end, np.searchsorted(start, offset))


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``size`` bytes of text, whole texts at least."""
    for batch in batches:
        _, offset = binary_parts(batch.column(column))
        at = 0
        while at < len(batch):
            to = max(at + 1, int(np.searchsorted(offset, offset[at] + size, "right")) - 1)
            yield batch.slice(at, to - at)
            at = to
