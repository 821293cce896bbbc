"""Outline of a line's buffer as closed rings, traced on a grid.

Grid edges with one end inside the buffer and one outside are cut by its
boundary.  Each cut is placed by bisection, so every vertex lies on the
boundary, and the cuts of a grid cell are linked with the inside on the right:
shells run clockwise and holes counter-clockwise without further tests.
"""

from __future__ import annotations

import numpy as np

from kerbside.functions.segments import point_segment_d2

#: Grid steps per radius: chords this short lose under 0.3% of the area.
STEPS = 12
#: The traced level, so that bisection never leaves the buffer.
LEVEL = 0.9995


def _inside(x: np.ndarray, y: np.ndarray, edges: np.ndarray, r: float) -> np.ndarray:
    found = np.zeros(np.broadcast(x, y).shape, bool)
    for edge in edges:
        found |= point_segment_d2(x, y, *edge) <= r * r
    return found


def _cuts(inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links (from, to) between numbered grid edges: 2 * node for the edge to its right, one more for that above."""
    node = 2 * np.arange(inside.size).reshape(inside.shape)
    corner = [inside[:-1, :-1], inside[:-1, 1:], inside[1:, 1:], inside[1:, :-1]]
    side = np.stack([node[:-1, :-1], node[:-1, 1:] + 1, node[1:, :-1], node[:-1, :-1] + 1])
    begin, end = [], []
    for k in range(4):
        at = np.nonzero(~corner[k] & corner[(k + 1) % 4])
        ahead = np.where(~corner[(k + 2) % 4][at], 1, np.where(~corner[(k + 3) % 4][at], 2, 3))
        begin.append(side[k][at])
        end.append(side[((k + ahead) % 4, *at)])
    return np.concatenate(begin), np.concatenate(end)


def _signed_area(ring: np.ndarray) -> float:
    x, y = (ring - ring[0]).T
    return float((x[:-1] * y[1:] - x[1:] * y[:-1]).sum() / 2)


def _holds(ring: np.ndarray, x: float, y: float) -> bool:
    (ax, ay), (bx, by) = ring[:-1].T, ring[1:].T
    across = (ay > y) != (by > y)
    return bool((ax[across] + (y - ay[across]) * (bx - ax)[across] / (by - ay)[across] > x).sum() % 2)


def buffer_polygons(edges: np.ndarray, r: float) -> list[list[np.ndarray]]:
    """Polygons of all points within ``r`` of the edges: each a shell, then its holes, as closed rings."""
    if not len(edges):
        return []
    step, level = r / STEPS, r * LEVEL
    xs, ys = (np.arange(edges[:, [k, k + 2]].min() - r - step, edges[:, [k, k + 2]].max() + r + 2 * step, step) for k in (0, 1))
    inside = _inside(xs[None, :], ys[:, None], edges, level)
    begin, end = _cuts(inside)
    row, column = np.divmod(begin // 2, len(xs))
    up = begin % 2
    a, b = np.stack([xs[column], ys[row]]), np.stack([xs[column + 1 - up], ys[row + up]])
    near, far = np.where(inside[row, column], (a, b), (b, a))
    for _ in range(10):
        mid = (near + far) / 2
        within = _inside(*mid, edges, level)
        near, far = np.where(within, mid, near), np.where(within, far, mid)
    place = dict(zip(begin.tolist(), ((near + far) / 2).T, strict=True))
    follow = dict(zip(begin.tolist(), end.tolist(), strict=True))
    shells, holes = [], []
    while follow:
        first, at = follow.popitem()
        ring = [place[first]]
        while at != first:
            ring.append(place[at])
            at = follow.pop(at)
        ring = np.array([*ring, ring[0]])
        (shells if _signed_area(ring) < 0 else holes).append(ring)
    polygons = [[shell] for shell in sorted(shells, key=lambda s: -_signed_area(s))]
    for hole in holes:
        # The smallest shell around a hole is its own.
        next(p for p in polygons if _holds(p[0], *hole[0])).append(hole)
    return polygons
