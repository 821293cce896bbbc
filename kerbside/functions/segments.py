"""Vectorised line-polygon predicates on numpy arrays, many pairs at once.

Each pair is a line (its edges) and a polygon (its ring edges, closed
rings, so edge starts are the ring vertices).  All (line edge, ring edge)
combinations of a batch of pairs are laid out in flat arrays, tested
together, and reduced back per pair with ``bincount``.  The rules are
those of ``kerbside.functions.geometry``: the least distance between two
segment sets is 0 at a proper crossing and otherwise found at an endpoint,
and a point is inside when a ray crosses the rings an odd number of times.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Edge pairs that are tested at once; more don't fit in a core's cache.
MAX_COMBOS = 30_000


@dataclass
class Shapes:
    """The edges of many shapes end to end: ``edges`` has a row ax, ay, bx, by each, ``counts`` says how many a shape has."""

    edges: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, column: pa.ListArray) -> Shapes:
        """From a column of flat edge arrays; a null has no edges."""
        counts = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False) // 4
        return cls(column.flatten().to_numpy(zero_copy_only=False).reshape(-1, 4), counts.astype(np.int64))

    @classmethod
    def stack(cls, shapes: Sequence[np.ndarray]) -> Shapes:
        return cls(np.concatenate([np.zeros((0, 4)), *shapes]), np.array([len(x) for x in shapes], np.int64))

    def __len__(self) -> int:
        return len(self.counts)

    @property
    def owner(self) -> np.ndarray:
        """The shape that each edge belongs to."""
        return np.repeat(np.arange(len(self)), self.counts)

    def between(self, a: int, b: int) -> Shapes:
        ends = np.append(0, np.cumsum(self.counts))
        return Shapes(self.edges[ends[a] : ends[b]], self.counts[a:b])

    def where(self, kept: np.ndarray) -> Shapes:
        return Shapes(self.edges[np.repeat(kept, self.counts)], self.counts[kept])


def point_segment_d2(px, py, ax, ay, bx, by):
    dx, dy = bx - ax, by - ay
    wx, wy = px - ax, py - ay
    c1 = wx * dx + wy * dy
    c2 = dx * dx + dy * dy
    to_a = wx * wx + wy * wy
    to_b = (px - bx) ** 2 + (py - by) ** 2
    with np.errstate(divide="ignore", invalid="ignore"):
        inner = np.maximum(to_a - c1 * c1 / c2, 0.0)
    return np.where(c1 <= 0, to_a, np.where(c1 >= c2, to_b, inner))


def _straddles(px, py, ax, ay, bx, by):
    s = (ay > py) != (by > py)
    with np.errstate(divide="ignore", invalid="ignore"):
        x_at = ax + (py - ay) * (bx - ax) / (by - ay)
    return s & (px < x_at)


def _orient(ax, ay, bx, by, cx, cy):
    return (bx - ax) * (cy - ay) - (by - ay) * (cx - ax)


def chunks(n: np.ndarray, most: int = MAX_COMBOS) -> Iterator[tuple[int, int]]:
    """Consecutive ranges of pairs that hold up to ``most`` combinations, one pair at least."""
    total, a = np.append(0, np.cumsum(n)), 0
    while a < len(n):
        b = max(a + 1, int(np.searchsorted(total, total[a] + most, "right")) - 1)
        yield a, b
        a = b


def match(lines: Shapes, regions: Shapes, radius: float, mode: str) -> np.ndarray:
    """Per pair: ``intersects`` (within radius), ``contains`` (holds the whole buffer) or
    ``vertex`` (a ring vertex strictly within radius) as booleans; ``union`` as the
    number of copies in the bag union of containing and intersecting pairs (0, 1 or 2)."""
    if mode == "union":
        return match(lines, regions, radius, "intersects").astype(int) + match(lines, regions, radius, "contains").astype(int)
    out = np.zeros(len(lines), dtype=bool)
    for a, b in chunks(lines.counts * regions.counts):
        out[a:b] = _match_chunk(lines.between(a, b), regions.between(a, b), radius, mode)
    return out


def _match_chunk(lines: Shapes, regions: Shapes, radius: float, mode: str) -> np.ndarray:
    L, R, le, re = lines.counts, regions.counts, lines.edges, regions.edges
    k = len(L)
    n = L * R
    if n.sum() == 0:
        return np.zeros(k, dtype=bool)
    le_off = np.concatenate([[0], np.cumsum(L)[:-1]])
    re_off = np.concatenate([[0], np.cumsum(R)[:-1]])
    pair = np.repeat(np.arange(k), n)
    j = np.arange(n.sum()) - np.repeat(np.concatenate([[0], np.cumsum(n)[:-1]]), n)
    li = le_off[pair] + j // R[pair]
    ri = re_off[pair] + j % R[pair]
    ax, ay, bx, by = (le[li, c] for c in range(4))
    fx, fy, gx, gy = (re[ri, c] for c in range(4))
    r2 = radius * radius

    def any_per_pair(flags):
        return np.bincount(pair, weights=flags, minlength=k) > 0

    ring_vertex = point_segment_d2(fx, fy, ax, ay, bx, by)
    if mode == "vertex":
        return any_per_pair(ring_vertex < r2)
    line_vertex = np.minimum(point_segment_d2(ax, ay, fx, fy, gx, gy), point_segment_d2(bx, by, fx, fy, gx, gy))
    o1 = _orient(ax, ay, bx, by, fx, fy)
    o2 = _orient(ax, ay, bx, by, gx, gy)
    o3 = _orient(fx, fy, gx, gy, ax, ay)
    o4 = _orient(fx, fy, gx, gy, bx, by)
    cross = (o1 * o2 < 0) & (o3 * o4 < 0)
    # Ray-crossing parity of each line edge's two ends against all of the pair's rings.
    n_line = len(le)
    start_in = np.bincount(li, weights=_straddles(ax, ay, fx, fy, gx, gy), minlength=n_line) % 2 == 1
    end_in = np.bincount(li, weights=_straddles(bx, by, fx, fy, gx, gy), minlength=n_line) % 2 == 1
    line_pair = np.repeat(np.arange(k), L)
    if mode == "intersects":
        inside_any = np.bincount(line_pair, weights=start_in | end_in, minlength=k) > 0
        near = any_per_pair((ring_vertex <= r2) | (line_vertex <= r2) | cross)
        return inside_any | near
    inside_all = np.bincount(line_pair, weights=start_in & end_in, minlength=k) == L
    too_close = any_per_pair((ring_vertex < r2) | (line_vertex < r2) | cross)
    return inside_all & ~too_close & (L > 0)


def point_line_distances(px: np.ndarray, py: np.ndarray, line_edges: list[np.ndarray]) -> np.ndarray:
    """Distance from each point to its own line (all edges of all parts); inf for no edges."""
    counts = np.array([len(e) for e in line_edges], dtype=np.int64)
    out = np.full(len(line_edges), np.inf)
    if counts.sum() == 0:
        return out
    edges = np.concatenate([e for e in line_edges if len(e)])
    owner = np.repeat(np.arange(len(line_edges)), counts)
    d2 = point_segment_d2(px[owner], py[owner], edges[:, 0], edges[:, 1], edges[:, 2], edges[:, 3])
    np.minimum.at(out, owner, d2)
    return np.sqrt(out)
