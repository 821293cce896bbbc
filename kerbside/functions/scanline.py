"""Buffer areas and clipped areas by scanlines, for many shapes at once.

A line's buffer of radius r is the union of one capsule (a segment with
round ends) per edge.  Capsules overlap, so their areas cannot be added;
instead each horizontal scanline meets every capsule in one interval
(capsules are convex).  Walking along a scanline, a count tells how many
capsules cover a place, and crossings of a polygon's rings tell whether it
is inside the polygon.  Covered lengths, summed and times the line spacing,
are the area (midpoint rule).

All scanlines of a batch of shapes are walked together: the places where
anything begins or ends are sorted by scanline and x, and running sums over
them replace any loop over shapes.
"""

from __future__ import annotations

import numpy as np

from kerbside.functions.segments import Shapes, chunks

#: Places on scanlines that are held at once; more don't fit in a core's cache.
MAX_CUTS = 100_000
#: An even number above that of all ring edges met on the scanlines held at once.
COVER = 1 << 40


def _linear_range(k, c, lo, hi):
    """x range where lo <= k x + c <= hi, elementwise; (inf, -inf) when empty."""
    with np.errstate(divide="ignore", invalid="ignore"):
        a = (lo - c) / k
        b = (hi - c) / k
    x0 = np.where(k > 0, a, b)
    x1 = np.where(k > 0, b, a)
    flat_in = (c >= lo) & (c <= hi)
    x0 = np.where(k == 0, np.where(flat_in, -np.inf, np.inf), x0)
    x1 = np.where(k == 0, np.where(flat_in, np.inf, -np.inf), x1)
    return x0, x1


def capsule_intervals(y: np.ndarray, edges: np.ndarray, r: float) -> tuple[np.ndarray, np.ndarray]:
    """Interval [lo, hi] where each edge's capsule meets its scanlines; ``y`` has a row per edge.

    Where they don't meet, lo is inf and hi is -inf.
    """
    ax, ay, bx, by = edges.T[:, :, None]
    out_lo, out_hi = np.full(y.shape, np.inf), np.full(y.shape, -np.inf)
    for cx, cy in ((ax, ay), (bx, by)):
        h2 = r * r - (y - cy) ** 2
        w = np.sqrt(np.maximum(h2, 0.0))
        out_lo = np.where(h2 >= 0, np.minimum(out_lo, cx - w), out_lo)
        out_hi = np.where(h2 >= 0, np.maximum(out_hi, cx + w), out_hi)
    dx, dy = bx - ax, by - ay
    length = np.hypot(dx, dy)
    with np.errstate(divide="ignore", invalid="ignore"):
        ux, uy = (np.where(length > 0, d / length, 0.0) for d in (dx, dy))
    # Across the edge: |(x - ax) uy - (y - ay) ux| <= r; along it: 0 <= (x - ax) ux + (y - ay) uy <= length.
    s0, s1 = _linear_range(uy, -ax * uy - (y - ay) * ux, -r, r)
    t0, t1 = _linear_range(ux, -ax * ux + (y - ay) * uy, 0.0, length)
    lo, hi = np.maximum(s0, t0), np.minimum(s1, t1)
    body = (hi >= lo) & (length > 0)
    return np.where(body, np.minimum(out_lo, lo), out_lo), np.where(body, np.maximum(out_hi, hi), out_hi)


def _span(shapes: Shapes, axis: tuple[int, int] = (1, 3)) -> tuple[np.ndarray, np.ndarray]:
    """The lowest and highest y (or x) of each shape, of which all have edges."""
    first = np.cumsum(shapes.counts) - shapes.counts
    a, b = shapes.edges.T[list(axis)]
    return np.minimum.reduceat(np.minimum(a, b), first), np.maximum.reduceat(np.maximum(a, b), first)


def _scanlines(lines: Shapes, regions: Shapes | None, r: float, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Where each shape's ``n`` scanlines begin, and the space between them (0 where there is nothing to cover)."""
    low, high = _span(lines)
    low, high = low - r, high + r
    if regions is not None:
        bottom, top = _span(regions)
        low, high = np.maximum(low, bottom), np.minimum(high, top)
    return low, np.maximum(high - low, 0.0) / n


def _crossed(regions: Shapes, low: np.ndarray, step: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first scanline that each edge may cross, and how many; most edges of a large lot cross few."""
    y, of = regions.edges.T[[1, 3]], regions.owner
    space = np.where(step > 0, step, np.inf)[of]
    first = np.clip(np.floor((np.minimum(*y) - low[of]) / space - 0.5), 0, n).astype(np.int64)
    last = np.clip(np.ceil((np.maximum(*y) - low[of]) / space - 0.5), -1, n - 1).astype(np.int64)
    return first, np.where(step[of] > 0, np.maximum(last - first + 1, 0), 0)


def _near(lines: Shapes, regions: Shapes, r: float) -> np.ndarray:
    """The line edges that may come within ``r`` of their line's region, by the boxes around both."""
    near = np.ones(len(lines.edges), bool)
    for axis in ((0, 2), (1, 3)):
        low, high = _span(regions, axis)
        a, b = lines.edges.T[list(axis)]
        near &= (np.minimum(a, b) - r <= high[lines.owner]) & (np.maximum(a, b) + r >= low[lines.owner])
    return near


def _covered(lines: Shapes, regions: Shapes | None, r: float, n: int, low: np.ndarray, step: np.ndarray,
             first: np.ndarray | None, crossed: np.ndarray | None) -> np.ndarray:
    of = lines.owner[:, None]
    k = np.arange(n)
    lo, hi = capsule_intervals(low[of] + (k + 0.5) * step[of], lines.edges, r)
    met = hi > lo
    row = (of * n + k)[met]
    rows, xs = [row, row], [lo[met], hi[met]]
    # A running sum holds how many capsules cover a place, in units of COVER, and how many rings were crossed.
    turns = [np.full(len(row), COVER), np.full(len(row), -COVER)]
    if regions is not None:
        edge = np.repeat(np.arange(len(crossed)), crossed)
        k = np.arange(len(edge)) - np.repeat(np.cumsum(crossed) - crossed - first, crossed)
        of = regions.owner[edge]
        y = low[of] + (k + 0.5) * step[of]
        ax, ay, bx, by = regions.edges.T
        at = (ay[edge] > y) != (by[edge] > y)
        edge, y = edge[at], y[at]
        with np.errstate(divide="ignore", invalid="ignore"):
            slope = (bx - ax) / (by - ay)
        rows, xs = [*rows, (of * n + k)[at]], [*xs, ax[edge] + (y - ay[edge]) * slope[edge]]
        turns.append(np.ones(len(edge), np.int64))
    rows, xs = np.concatenate(rows), np.concatenate(xs)
    if not len(rows):
        return np.zeros(len(low))
    # Nothing is covered beyond the ends of the buffers, so x fits between two numbers of scanlines.
    left, right = (xs[: 2 * len(row)].min(), xs[: 2 * len(row)].max()) if len(row) else (0.0, 0.0)
    xs = np.clip(xs, left, right)
    order = np.argsort(rows + (xs - left) / (2 * (right - left) or 1.0), kind="stable")
    rows, xs = rows[order], xs[order]
    # The sum returns to an even number at the end of each scanline: rings are closed.
    seen = np.cumsum(np.concatenate(turns)[order])
    inside = (seen & 1 == 1) & (seen >= COVER) if regions is not None else seen >= COVER
    length = np.where(inside[:-1] & (rows[1:] == rows[:-1]), np.diff(xs), 0.0)
    return np.bincount(rows[:-1] // n, weights=length, minlength=len(low)) * step


def covered_areas(lines: Shapes, regions: Shapes | None, r: float, n: int) -> np.ndarray:
    """The area within ``r`` of each line; with ``regions``, the part of it inside the line's region (even-odd over all rings).

    Shapes without edges have none.
    """
    out = np.zeros(len(lines))
    kept = (lines.counts > 0) & (True if regions is None else regions.counts > 0)
    some = np.flatnonzero(kept)
    if not len(some):
        return out
    # Numbers are small and precise when each line begins at 0.
    lines, regions = lines.where(kept), None if regions is None else regions.where(kept)
    start = np.tile(lines.edges[np.cumsum(lines.counts) - lines.counts, :2], 2)
    lines = Shapes(lines.edges - start[lines.owner], lines.counts)
    if regions is not None:
        regions = Shapes(regions.edges - start[regions.owner], regions.counts)
    low, step = _scanlines(lines, regions, r, n)
    first = crossed = None
    ends, cuts = np.zeros(len(some) + 1, np.int64), np.zeros(len(some), np.int64)
    if regions is not None:
        near = _near(lines, regions, r)
        lines = Shapes(lines.edges[near], np.bincount(lines.owner[near], minlength=len(some)))
        first, crossed = _crossed(regions, low, step, n)
        ends = np.append(0, np.cumsum(regions.counts))
        cuts = np.add.reduceat(crossed, ends[:-1])
    for a, b in chunks(n * lines.counts + cuts, MAX_CUTS):
        part = slice(ends[a], ends[b])
        out[some[a:b]] = _covered(
            lines.between(a, b), None if regions is None else regions.between(a, b), r, n, low[a:b], step[a:b],
            None if first is None else first[part], None if crossed is None else crossed[part])
    return out
