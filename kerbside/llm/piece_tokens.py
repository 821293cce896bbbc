"""Merge-type SentencePiece vocabularies: encoding by a score-ordered agenda, and decoding.

Encoding starts from single characters and always merges the adjacent pair
whose joined piece scores highest, the leftmost of equals, until no pair
joins to a piece.  Characters without a piece of their own become bytes.

Distinct words are encoded once.  Short ones are merged side by side, one
step of every word's agenda at a time; long ones keep a heap each.  Every
new word is checked against the library; a text tells how many of its words
the two encode differently.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.llm.text_arrays import slices

SPACE = "▁"
#: Words up to this many characters are merged side by side.
SHORT = 24
#: Words remembered per Python worker; beyond it the memory starts anew.
KNOWN_WORDS = 300_000
_NEVER = np.int32(2**31 - 1)
_ready: dict[str, Vocabulary] = {}


class Vocabulary:
    """The merges of a vocabulary, and the ids of the words met so far."""

    def __init__(self, model_file: str) -> None:
        import sentencepiece

        self.library = sp = sentencepiece.SentencePieceProcessor(model_file=model_file)
        n = sp.get_piece_size()
        pieces = {}
        self.bytes = {}
        for k in range(n):
            if sp.is_byte(k):
                self.bytes[int(sp.id_to_piece(k)[3:5], 16)] = k
            elif sp.is_unused(k):
                raise ValueError("vocabularies with unused pieces are not supported")
            elif not (sp.is_control(k) or sp.is_unknown(k)):
                pieces[sp.id_to_piece(k)] = k
        if any(SPACE in p.lstrip(SPACE) for p in pieces):
            raise ValueError("a piece spans two words, so words can't be encoded on their own")
        #: A character that is no piece of its own goes by its code point plus the number of pieces.
        self.pieces = n
        self.symbols = np.arange(n, n + 0x110000, dtype=np.int32)
        for p, k in pieces.items():
            if len(p) == 1:
                self.symbols[ord(p)] = k
        score = np.array([sp.get_score(k) for k in range(n)], np.float32)
        self.rank = np.unique(-score, return_inverse=True)[1].astype(np.int32)
        pairs = {}
        for p, k in pieces.items():
            for cut in range(1, len(p)):
                a, b = (int(self.symbols[ord(x)]) if len(x) == 1 else pieces.get(x) for x in (p[:cut], p[cut:]))
                if a is not None and b is not None:
                    pairs[a, b] = k
        self.pairs = pairs
        keys = np.array([(a << 32) | b for a, b in pairs] or [-1], np.int64)
        order = np.argsort(keys)
        self.keys, self.joined = keys[order], np.array(list(pairs.values()) or [0], np.int32)[order]
        if any("\n" in p for p in pieces):
            raise ValueError("a piece spans a line break, so lines can't be encoded on their own")
        self.word = re.compile(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n+")
        self.known: dict[str, bytes] = {}
        #: Known words that the library encodes differently.
        self.disputed: set[str] = set()

    def _lookup(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The piece that each pair joins to, or -1."""
        key = (left.astype(np.int64) << 32) | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where((self.keys[at] == key) & (left >= 0) & (right >= 0), self.joined[at], -1)

    def side_by_side(self, row: np.ndarray, size: np.ndarray) -> np.ndarray:
        """Merge many short words, each by its own agenda; words lie end to end in ``row``.

        Returns a row for each word, filled up with -1.
        """
        n, width = len(size), int(size.max()) + 1
        sym = np.full((n, width), -1, np.int32)
        sym[np.arange(width) < size[:, None]] = row
        out = sym.copy()
        joined = self._lookup(sym[:, :-1], sym[:, 1:])
        order = np.where(joined >= 0, self.rank[joined], _NEVER)
        live = np.arange(n)
        column = np.arange(width)
        while True:
            at = order.argmin(axis=1)
            row = np.arange(len(at))
            going = order[row, at] != _NEVER
            if not going.all():
                out[live[~going]] = sym[~going]
                live, sym, joined, order, at = live[going], sym[going], joined[going], order[going], at[going]
                row = np.arange(len(at))
            if not len(live):
                break
            sym[row, at] = joined[row, at]
            after = np.minimum(column + (column > at[:, None]), width - 1)
            sym = np.take_along_axis(sym, after, 1)
            sym[:, -1] = -1
            joined = np.take_along_axis(joined, after[:, :-1].clip(max=width - 2), 1)
            order = np.take_along_axis(order, after[:, :-1].clip(max=width - 2), 1)
            for k in (at - 1, at):
                ok = k >= 0
                r, c = row[ok], k[ok]
                new = self._lookup(sym[r, c], sym[r, c + 1])
                joined[r, c] = new
                order[r, c] = np.where(new >= 0, self.rank[new], _NEVER)
        return out

    def by_heap(self, row: list[int]) -> list[int]:
        """Merge one word of any length with a heap of its adjacent pairs."""
        after, before, heap = [*range(1, len(row)), -1], [*range(-1, len(row) - 1)], []

        def add(a: int, b: int) -> None:
            if a >= 0 and b >= 0 and (k := self.pairs.get((row[a], row[b]))) is not None:
                heapq.heappush(heap, (int(self.rank[k]), a, b, row[a], row[b], k))

        for k in range(len(row) - 1):
            add(k, k + 1)
        while heap:
            _, a, b, left, right, k = heapq.heappop(heap)
            if row[a] != left or row[b] != right or after[a] != b:
                continue
            row[a], row[b], after[a] = k, -1, after[b]
            if after[b] >= 0:
                before[after[b]] = a
            add(before[a], a)
            add(a, after[a])
        return [x for x in row if x >= 0]

    def merge(self, words: list[str]) -> dict[str, bytes]:
        """The ids of each word as little-endian 32-bit numbers."""
        words = sorted(words, key=len)
        out = {}
        most = sum(len(w) <= SHORT for w in words)
        for a in range(0, most, 4000):
            some = words[a : min(a + 4000, most)]
            row = self.symbols[np.frombuffer("".join(some).encode("utf-32-le"), "<u4")]
            merged = self.side_by_side(row, np.array([len(w) for w in some]))
            whole = merged.max(axis=1) < self.pieces
            end = np.cumsum((merged >= 0).sum(axis=1)) * 4
            ids = merged[merged >= 0].astype("<u4").tobytes()
            out.update(zip(some, map(ids.__getitem__, map(slice, [0, *end[:-1].tolist()], end.tolist())), strict=True))
            for k in np.flatnonzero(~whole):
                out[some[k]] = self._as_bytes(merged[k][merged[k] >= 0].tolist())
        for w in words[most:]:
            out[w] = self._as_bytes(self.by_heap(self.symbols[np.frombuffer(w.encode("utf-32-le"), "<u4")].tolist()))
        return out

    def _as_bytes(self, row: list[int]) -> bytes:
        """Characters that merged with nothing and are no piece become the ids of their UTF-8 bytes."""
        ids = [y for k in row for y in ([self.bytes.get(b, self.library.unk_id()) for b in chr(k - self.pieces).encode()] if k >= self.pieces else [k])]
        return np.array(ids, "<u4").tobytes()

    def by_library(self, words: list[str]) -> dict[str, bytes]:
        """The library's ids of each word where it stands inside a text, here after a line break."""
        lead = len(self.library.encode("\n"))
        found = self.library.encode(["\n" + w.replace(SPACE, " ") for w in words], num_threads=1)
        ids = np.fromiter(chain.from_iterable(found), "<u4").tobytes()
        end = np.cumsum([len(x) for x in found]) * 4
        return dict(zip(words, map(ids.__getitem__, map(slice, [4 * lead, *(end[:-1] + 4 * lead).tolist()], end.tolist())), strict=True))

    def encode(self, texts: list[str]) -> list[tuple[np.ndarray, int]]:
        """The ids of each text, and how many of its words the library encodes differently."""
        split = [self.word.findall((" " + x).replace(" ", SPACE)) if x else [] for x in texts]
        new = list(set().union(*split).difference(self.known))
        if len(self.known) + len(new) > KNOWN_WORDS:
            self.known.clear()
            self.disputed.clear()
            new = list(set().union(*split))
        own, checked = self.merge(new), self.by_library(new)
        if own != checked:
            self.disputed.update(w for w in new if own[w] != checked[w])
        self.known |= own
        ids = (np.frombuffer(b"".join(map(self.known.__getitem__, x)), "<u4") for x in split)
        return [(x, sum(w in self.disputed for w in words) if self.disputed else 0) for x, words in zip(ids, split, strict=True)]


def vocabulary(model_file: str) -> Vocabulary:
    if model_file not in _ready:
        _ready[model_file] = Vocabulary(model_file)
    return _ready[model_file]


def encode_and_decode(docs: DataFrame, model_file: str) -> DataFrame:
    """``doc_id``, ``ids`` (little-endian 32-bit numbers, begin and end ids included), ``decoded`` text and ``n_disputed``.

    A null text is empty: its ids are the begin and end ids alone, its decoded
    text is empty.  ``n_disputed`` counts words that the library encodes
    differently, so it should be 0.  Other columns of ``docs`` are not read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        v = vocabulary(model_file)
        begin, end = (np.array([k], "<u4").tobytes() for k in (v.library.bos_id(), v.library.eos_id()))
        for batch in slices(batches):
            ids, disputed = zip(*v.encode([x or "" for x in batch.column("text").to_pylist()]), strict=True)
            decoded = [v.library.decode(x.tolist()) if len(x) else "" for x in ids]
            yield pa.record_batch([batch.column("doc_id"), pa.array([begin + x.tobytes() + end for x in ids], pa.binary()), pa.array(decoded, pa.string()), pa.array(disputed, pa.int64())], ["doc_id", "ids", "decoded", "n_disputed"])

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return docs.mapInArrow(run, "doc_id long, ids binary, decoded string, n_disputed long")


def digests(encoded: DataFrame) -> DataFrame:
    """The number of ids, and SHA-256 sums in place of ids and text."""
    return encoded.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"), "n_disputed")
