"""License texts and notices in texts: fingerprints find candidates, alignment measures them.

Templates are cut into runs of three words, which go into an inverted index.
Of every two neighbouring runs of a text the one with the smaller hash is
looked up, so any four words in a row that it shares with a template hit the
index.  Where hits of a template lie close enough together, the words there
are aligned with it: missing, changed and inserted words cost a little, but
the phrases that tell a license from similar ones must be there in full.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.llm import license_templates
from kerbside.llm.text_arrays import Words, mix, slices, words

RUN, PICK = 3, 2
#: Words before the first hit that may still belong to a notice.
BAND = 6
_STEP = np.uint64(0xA0761D6478BD642F)
#: All ASCII characters but letters and digits part words here.
_GAPS = np.array([k < 128 and not chr(k).isalnum() for k in range(256)])


def _runs(h: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """A hash of each word and the two after it; all bits are set where these are of two texts."""
    n = max(len(h) - RUN + 1, 0)
    run = np.zeros(n, np.uint64)
    for k in range(RUN):
        run = mix(run * _STEP + h[k : n + k])
    run[owner[:n] != owner[RUN - 1 :][:n]] = ~np.uint64(0)
    return run


def _picked(h: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the winnowed word runs."""
    run = _runs(h, owner)
    n = len(run)
    if n < 1:
        return np.zeros(0, np.int64), run
    take = np.full(n, n < PICK)
    if n >= PICK:
        view = np.lib.stride_tricks.sliding_window_view(run, PICK)
        take[np.arange(len(view)) + view.argmin(axis=1)] = True
        # A run at a text's edge may lack the neighbour it would be picked against.
        edge = owner[: n - 1] != owner[1:n]
        take[:-1] |= edge
        take[1:] |= edge
        take[[0, -1]] = True
    at = np.flatnonzero(take & (run != ~np.uint64(0)))
    return at, run[at]


def _places(sequence: list[int]) -> dict[int, int]:
    """For each word of a template, a bitmap of where it stands."""
    out: dict[int, int] = defaultdict(int)
    for k, x in enumerate(sequence):
        out[x] |= 1 << k
    return dict(out)


def _best_end(places: dict[int, int], size: int, sequence: list[int]) -> tuple[int, int, int]:
    """How many words to take from the start of ``sequence``, the template words matched in order there, and in all of it.

    The longest common subsequence with each start of ``sequence`` is kept as
    a bitmap over the template.  The end is where most words match, counted
    twice, less the words taken: a tail with more strangers than matches stays out.
    """
    row = full = (1 << size) - 1
    best, end, n, found = 0, 0, 0, 0
    for k, x in enumerate(sequence, 1):
        if at := places.get(x):
            hit = row & at
            row = (row + hit | row - hit) & full
            found = size - row.bit_count()
            if 2 * found - k > best or not n:
                best, end, n = 2 * found - k, k, found
    return end, n, found


def align(ahead: dict[int, int], back: dict[int, int], size: int, sequence: list[int], least: float) -> Iterator[tuple[int, int, int]]:
    """Places in ``sequence`` that match a template: its words matched in order, and the first and last word there.

    At least the part ``least`` of the template's words, and of the words at
    the place, must match.  ``ahead`` and ``back`` are the template's places
    read from either end.
    """
    ranges = [(0, len(sequence))]
    while ranges:
        low, high = ranges.pop()
        if high - low < least * size:
            continue
        end, _, most = _best_end(ahead, size, sequence[low:high])
        if most < least * size:
            continue
        end += low
        taken, n, _ = _best_end(back, size, sequence[low:end][::-1])
        begin = end - taken
        if n >= least * max(size, taken):
            yield n, begin, end - 1
        ranges += [(low, begin), (end, high)]


def find(docs: DataFrame, templates: tuple[license_templates.Template, ...] | None = None, least: float = 0.8) -> DataFrame:
    """License texts and notices in ``text``: a row for each, none for a text without one.

    Returns ``doc_id``, ``license``, ``template`` (its number), ``coverage``
    (matched part of the template's words), and ``begins`` and ``ends`` in
    code points.  Where notices of different templates overlap, the one with more
    matched words stays.  ``templates`` is a small table that every task holds.
    """
    templates = license_templates.templates() if templates is None else templates
    known = words(pa.array([t for _, t, _ in templates], pa.string()), _GAPS)
    hashes, owners = known.hashes(), known.text
    texts = [hashes[a:b] for a, b in zip(known.first[:-1], known.first[1:], strict=True)]
    phrases = {x: words(pa.array([x]), _GAPS).hashes().tobytes() for _, _, keys in templates for x in keys}
    needed = [[phrases[x] for x in keys] for _, _, keys in templates]
    # Every run of a template is indexed, for texts pick theirs by other neighbours at a notice's edge.
    runs = _runs(hashes, owners)
    order = np.argsort(runs, kind="stable")
    order = order[runs[order] != ~np.uint64(0)]
    keys, first = np.unique(runs[order], return_index=True)
    first = np.append(first, len(order))
    entry, inside = owners[order], order - known.first[owners[order]]
    sizes = known.counts
    # With one word in five missing or changed, what is left has a picked run for every twenty words.
    hits_needed = np.maximum(1, ((5 * least - 3) / 20 * sizes - 0.75).astype(np.int64))
    bitmaps: dict[int, tuple[dict[int, int], dict[int, int]]] = {}

    def notices(w: Words, h: np.ndarray, owner: np.ndarray) -> Iterator[tuple[int, int, int, int, int]]:
        at, run = _picked(h, owner)
        if not len(keys) or not len(at):
            return
        key = np.minimum(np.searchsorted(keys, run), len(keys) - 1)
        hit = keys[key] == run
        at, key = at[hit], key[hit]
        bounds = np.flatnonzero(np.diff(owner[at], prepend=-1, append=-1)) if len(at) else []
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            d = int(owner[at[a]])
            begin, stop = int(w.first[d]), int(w.first[d + 1])
            many = first[key[a:b] + 1] - first[key[a:b]]
            e = np.repeat(first[key[a:b]] - np.cumsum(many) + many, many) + np.arange(many.sum())
            k, shift = entry[e], np.repeat(at[a:b] - begin, many) - inside[e]
            # Sorted by template and where it would begin; a template's hits within its own length count together.
            code = np.sort(k * (1 << 40) + shift + (1 << 39))
            near = np.searchsorted(code, code + sizes[code >> 40], "right") - np.arange(len(code))
            last = (-1, 0)
            for c in np.unique(code[near >= hits_needed[code >> 40]]).tolist():
                k, shift = c >> 40, (c & (1 << 40) - 1) - (1 << 39)
                size = int(sizes[k])
                if last[0] == k and shift <= last[1] + size // 2:
                    continue
                last = k, shift
                low, high = max(begin, begin + shift - BAND), min(stop, begin + shift + 2 * size + BAND)
                there = h[low:high].tobytes()
                if any(x not in there for x in needed[k]):
                    continue
                if k not in bitmaps:
                    own = texts[k].tolist()
                    bitmaps[k] = _places(own), _places(own[::-1])
                for n, x, y in align(*bitmaps[k], size, h[low:high].tolist(), least):
                    if all(p in there[8 * x : 8 * y + 8] for p in needed[k]):
                        yield d, k, n, low + x, low + y

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            w = words(batch.column("text"), _GAPS)
            rows, free = [], defaultdict(list)
            for d, k, n, first, last in sorted(notices(w, w.hashes(), w.text), key=lambda x: (x[0], -x[2], sizes[x[1]], x[1], x[3])):
                if all(last < a or first > b for a, b in free[d]):
                    free[d].append((first, last))
                    rows.append((d, k, n / len(texts[k]), w.start[first], w.end[last]))
            points = np.concatenate(([0], np.cumsum((w.data & 0xC0) != 0x80)))
            ids = batch.column("doc_id")
            yield pa.record_batch([
                ids.take(pa.array([r[0] for r in rows], pa.int64())), pa.array([templates[r[1]][0] for r in rows], pa.string()), pa.array([r[1] for r in rows], pa.int32()),
                pa.array([r[2] for r in rows], pa.float64()), *(pa.array([int(points[r[c]] - points[w.offset[r[0]]]) for r in rows], pa.int64()) for c in (3, 4)),
            ], ["doc_id", "license", "template", "coverage", "begins", "ends"])

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return docs.mapInArrow(run, "doc_id long, license string, template int, coverage double, begins long, ends long")
