"""Numpy kernel that finds faulty rings in a batch of polygons at once.

A batch is flat: vertices in ring order, the ring of every vertex, and the
shape of every ring, both ascending.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Pairs compared at a time; bounds memory, whatever the size of a ring.
PAIRS = 1 << 18


def _blocks(counts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(i, k) for every i and every k below ``counts[i]``, in blocks."""
    ends = np.cumsum(counts)
    at = 0
    while at < len(counts):
        done = ends[at - 1] if at else 0
        stop = max(at + 1, int(np.searchsorted(ends, done + PAIRS, side="right")))
        i = np.repeat(np.arange(at, stop), counts[at:stop])
        yield i, np.arange(len(i)) - (ends[i] - counts[i] - done)
        at = stop


def _bounds(ring: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First vertex and number of vertices of each ring, and the vertex after each vertex, around the ring."""
    size = np.bincount(ring, minlength=n)
    start = np.cumsum(size) - size
    after = np.arange(1, len(ring) + 1)
    after[(start + size - 1)[size > 0]] = start[size > 0]
    return start, size, after


def _side(a: np.ndarray, b: np.ndarray, p: np.ndarray) -> np.ndarray:
    """1 where p lies left of the line from a to b, -1 right of it, 0 on it."""
    u, v = b - a, p - a
    return np.sign(u[:, 0] * v[:, 1] - u[:, 1] * v[:, 0])


def _same(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p == q).all(axis=1)


def _conflict(a: np.ndarray, b: np.ndarray, c: np.ndarray, d: np.ndarray, may_meet: np.ndarray) -> np.ndarray:
    """Whether edges ab and cd share a point, other than one common end where they may meet."""
    sides = _side(a, b, c), _side(a, b, d), _side(c, d, a), _side(c, d, b)
    found = (sides[0] * sides[1] < 0) & (sides[2] * sides[3] < 0)
    for side, p, u, v in zip(sides, (c, d, a, b), (a, a, c, c), (b, b, d, d), strict=True):
        within = ((np.minimum(u, v) <= p) & (p <= np.maximum(u, v))).all(axis=1)
        found |= (side == 0) & within & ~_same(p, u) & ~_same(p, v)
    common = _same(a, c).astype(int) + _same(a, d) + _same(b, c) + _same(b, d)
    return found | (common > may_meet)


def _crossed(a: np.ndarray, b: np.ndarray, after: np.ndarray, ring: np.ndarray, shape: np.ndarray, shapes: int) -> np.ndarray:
    """Shapes with two edges in conflict; only edges whose extents overlap are compared."""
    low, high = np.minimum(a, b), np.maximum(a, b)
    values = np.unique(np.concatenate((low[:, 0], high[:, 0])))
    base = shape[ring] * len(values)
    begin, end = base + np.searchsorted(values, low[:, 0]), base + np.searchsorted(values, high[:, 0])
    order = np.argsort(begin, kind="stable")
    reach = np.searchsorted(begin[order], end[order], side="right") - np.arange(len(order)) - 1
    out = np.zeros(shapes, bool)
    for i, k in _blocks(reach):
        p, q = order[i], order[i + 1 + k]
        near = (low[p, 1] <= high[q, 1]) & (low[q, 1] <= high[p, 1]) & ~out[shape[ring[p]]]
        p, q = p[near], q[near]
        may_meet = (ring[p] != ring[q]) | (after[p] == q) | (after[q] == p)
        out[shape[ring[p[_conflict(a[p], b[p], a[q], b[q], may_meet)]]]] = True
    return out


def _holes(a: np.ndarray, b: np.ndarray, start: np.ndarray, ring: np.ndarray, shape: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Which of the ``wanted`` rings lie inside an odd number of their shape's other rings.

    A ray from the ring crosses the edges of all other rings together an odd
    number of times exactly then.
    """
    edges = np.bincount(shape[ring], minlength=shape.max() + 1)
    first = np.cumsum(edges) - edges
    rings = np.flatnonzero(wanted)
    hits = np.zeros(len(wanted), np.int64)
    for i, k in _blocks(edges[shape[rings]]):
        r = rings[i]
        e = first[shape[r]] + k
        x, y = ((a[start[r]] + b[start[r]]) / 2).T
        spans = ((a[e, 1] > y) != (b[e, 1] > y)) & (ring[e] != r)
        r, e, x, y = r[spans], e[spans], x[spans], y[spans]
        at = a[e, 0] + (y - a[e, 1]) * (b[e, 0] - a[e, 0]) / (b[e, 1] - a[e, 1])
        hits += np.bincount(r[x < at], minlength=len(hits))
    return hits % 2 == 1


def ring_faults(xy: np.ndarray, ring: np.ndarray, shape: np.ndarray, shapes: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per shape: a ring is left open; edges conflict or a ring has no area; a ring runs the wrong way.

    Shells run clockwise and holes counter-clockwise.  Open rings count as
    closed by a straight edge for the last two, and a vertex repeated
    directly after itself counts once.  The last is meaningless for a shape
    with the second fault.
    """
    unclosed, crossed, misoriented = np.zeros((3, shapes), bool)
    start, size, after = _bounds(ring, len(shape))
    full = np.flatnonzero(size)
    unclosed[shape[full[~_same(xy[start[full]], xy[start[full] + size[full] - 1])]]] = True

    moves = ~_same(xy, xy[after])
    a, ring = xy[moves], ring[moves]
    start, size, after = _bounds(ring, len(shape))
    order = np.lexsort((a[:, 1], a[:, 0], ring))
    new = np.ones(len(a), bool)
    new[1:] = ~_same(a[order][1:], a[order][:-1]) | (np.diff(ring[order]) != 0)
    crossed[shape[np.bincount(ring[order][new], minlength=len(shape)) < 3]] = True
    if not len(a):
        return unclosed, crossed, misoriented

    b = a[after]
    crossed |= _crossed(a, b, after, ring, shape, shapes)
    sound = ~crossed[shape]
    u, v = a - a[start[ring]], b - a[start[ring]]
    area = np.bincount(ring, u[:, 0] * v[:, 1] - u[:, 1] * v[:, 0], minlength=len(shape))
    several = np.bincount(shape, minlength=shapes)[shape] > 1
    holes = _holes(a, b, start, ring, shape, sound & several)
    misoriented[shape[sound & ((area > 0) != holes)]] = True
    return unclosed, crossed, misoriented
