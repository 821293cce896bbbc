"""Canonical, length-limited prefix codes for token ids, packed and unpacked in bulk.

Layout of a block, little-endian 32-bit numbers unless said otherwise::

    number of ids, ids per checkpoint, number of checkpoints,
    bit offset of each checkpoint,
    code bits, first bit first, padded to whole bytes

The code table is not part of a block; it follows from the code lengths alone.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

CHECKPOINT = 128
LONGEST = 16


def code_lengths(counts: np.ndarray, longest: int = LONGEST) -> np.ndarray:
    """Code length of each id that minimises the total bits with none above ``longest``.

    Package-merge: ids are coins of face value 2**-1 to 2**-``longest``; the
    cheapest set of total value ``n`` - 1 gives each id as many bits as it
    has coins in the set.  An id that never occurs has length 0.
    """
    used = np.flatnonzero(counts)
    out = np.zeros(len(counts), np.uint8)
    if len(used) < 2:
        out[used] = 1
        return out
    if len(used) > 1 << longest:
        raise ValueError(f"{len(used)} ids don't fit in codes of {longest} bits")
    used = used[np.argsort(counts[used], kind="stable")]
    weight = counts[used].astype(np.float64)
    row, coins = weight, []
    for _ in range(longest):
        order = np.argsort(row, kind="stable") if len(row) > len(weight) else np.arange(len(row))
        coins.append(np.concatenate(([0], np.cumsum(order < len(weight)))))
        row = row[order]
        pairs = row[: len(row) // 2 * 2].reshape(-1, 2).sum(axis=1)
        row = np.concatenate((weight, pairs))
    bits, take = np.zeros(len(used), np.uint8), 2 * len(used) - 2
    for coin in reversed(coins):
        own = coin[take]
        bits[:own] += 1
        take = 2 * (take - own)
    out[used] = bits
    return out


@dataclass
class Codebook:
    """Codes in order of length, then id, so the lengths alone define them."""

    lengths: np.ndarray

    def __post_init__(self) -> None:
        used = np.flatnonzero(self.lengths)
        order = used[np.argsort(self.lengths[used], kind="stable")]
        self.width = int(self.lengths.max(initial=1))
        span = np.int64(1) << (self.width - self.lengths[order].astype(np.int64))
        begin = np.cumsum(span) - span
        self.codes = np.zeros(len(self.lengths), np.uint64)
        self.codes[order] = (begin >> (self.width - self.lengths[order].astype(np.int64))).astype(np.uint64)
        #: For every value of the next ``width`` bits: the id that they begin with.
        self.table = np.zeros(1 << self.width, np.int64)
        filled = np.repeat(order, span)
        self.table[: len(filled)] = filled

    def pack(self, ids: np.ndarray) -> bytes:
        size = self.lengths[ids].astype(np.int64)
        end = np.cumsum(size)
        at = end - size
        marks = at[::CHECKPOINT]
        head = np.concatenate(([len(ids), CHECKPOINT, len(marks)], marks)).astype("<u4").tobytes()
        if not len(ids):
            return head
        word, room = at >> 6, 64 - (at & 63) - size
        code = self.codes[ids]
        here = np.where(room >= 0, code << np.maximum(room, 0).astype(np.uint64), code >> np.maximum(-room, 0).astype(np.uint64))
        first = np.flatnonzero(np.diff(word, prepend=-1))
        out = np.zeros(int(end[-1] >> 6) + 1, np.uint64)
        out[word[first]] = np.bitwise_or.reduceat(here, first)
        over = room < 0
        out[word[over] + 1] |= code[over] << (64 + room[over]).astype(np.uint64)
        return head + out.astype(">u8").tobytes()[: (int(end[-1]) + 7) // 8]

    def unpack(self, block: bytes) -> np.ndarray:
        """All ids of a block: every checkpoint's run is read at once, one id of each per step."""
        n, step, runs = np.frombuffer(block, "<u4", 3).astype(np.int64)
        if not n:
            return np.zeros(0, np.int64)
        at = np.frombuffer(block, "<u4", runs, 12).astype(np.int64)
        data = np.frombuffer(block, np.uint8, offset=12 + 4 * int(runs))
        data = np.concatenate((data, np.zeros(8, np.uint8))).astype(np.uint32)
        window = (data[:-3] << np.uint32(24)) | (data[1:-2] << np.uint32(16)) | (data[2:-1] << np.uint32(8)) | data[3:]
        lengths = self.lengths.astype(np.int64)
        out = np.zeros((step, runs), np.int64)
        left = int(n - (runs - 1) * step)
        for k in range(int(min(step, n))):
            if k == left:
                at = at[:-1]
            bits = (window[at >> 3] << (at & 7).astype(np.uint32)) >> np.uint32(32 - self.width)
            ids = self.table[bits]
            out[k, : len(at)] = ids
            at = at + lengths[ids]
        return out.T.ravel()[:n]
