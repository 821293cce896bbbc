"""Plain-Python geometry used as an independent check of the Spark expressions.

Projection inverse here iterates the latitude equation instead of using the
series the library uses, and every search is brute force over all pairs.
"""

from __future__ import annotations

import math

A = 6378137.0
F_INV = 298.257222101
E2 = (1 / F_INV) * (2 - 1 / F_INV)
E = math.sqrt(E2)
FT = 1200 / 3937
R = 6378137.0


def _m(p):
    return math.cos(p) / math.sqrt(1 - E2 * math.sin(p) ** 2)


def _t(p):
    s = E * math.sin(p)
    return math.tan(math.pi / 4 - p / 2) / ((1 - s) / (1 + s)) ** (E / 2)


P1, P2, P0 = (math.radians(41 + 2 / 60), math.radians(40 + 40 / 60), math.radians(40 + 10 / 60))
N = (math.log(_m(P1)) - math.log(_m(P2))) / (math.log(_t(P1)) - math.log(_t(P2)))
AF = A * _m(P1) / (N * _t(P1) ** N)
RHO0 = AF * _t(P0) ** N


def lcc_inverse(x_ft, y_ft):
    dx = x_ft * FT - 300000.0
    dy = RHO0 - y_ft * FT
    rho = math.hypot(dx, dy)
    theta = math.atan2(dx, dy)
    t = (rho / AF) ** (1 / N)
    phi = math.pi / 2 - 2 * math.atan(t)
    for _ in range(50):
        s = E * math.sin(phi)
        phi = math.pi / 2 - 2 * math.atan(t * ((1 - s) / (1 + s)) ** (E / 2))
    return math.degrees(theta / N) - 74.0, math.degrees(phi)


def lcc_forward(lon, lat):
    phi = math.radians(lat)
    rho = AF * _t(phi) ** N
    theta = N * math.radians(lon + 74.0)
    return (300000.0 + rho * math.sin(theta)) / FT, (RHO0 - rho * math.cos(theta)) / FT


def merc(lon, lat):
    return R * math.radians(lon), R * math.log(math.tan(math.pi / 4 + math.radians(lat) / 2))


def to_3857(x_ft, y_ft):
    return merc(*lcc_inverse(x_ft, y_ft))


def seg_point(px, py, ax, ay, bx, by):
    dx, dy = bx - ax, by - ay
    l2 = dx * dx + dy * dy
    t = 0.0 if l2 == 0 else max(0.0, min(1.0, ((px - ax) * dx + (py - ay) * dy) / l2))
    return math.hypot(px - (ax + t * dx), py - (ay + t * dy))


def edges(parts):
    out = []
    for p in parts:
        if len(p) == 1:
            out.append((p[0][0], p[0][1], p[0][0], p[0][1]))
        for a, b in zip(p, p[1:]):
            out.append((a[0], a[1], b[0], b[1]))
    return out


def point_line(px, py, parts):
    return min(seg_point(px, py, *e) for e in edges(parts))


def _orient(ax, ay, bx, by, cx, cy):
    return (bx - ax) * (cy - ay) - (by - ay) * (cx - ax)


def seg_seg(e, f):
    o1 = _orient(*e, *f[:2]); o2 = _orient(*e, *f[2:])
    o3 = _orient(*f, *e[:2]); o4 = _orient(*f, *e[2:])
    if o1 * o2 < 0 and o3 * o4 < 0:
        return 0.0
    return min(seg_point(*f[:2], *e), seg_point(*f[2:], *e), seg_point(*e[:2], *f), seg_point(*e[2:], *f))


def inside(px, py, rings):
    c = 0
    for ax, ay, bx, by in edges(rings):
        if (ay > py) != (by > py) and px < ax + (py - ay) * (bx - ax) / (by - ay):
            c += 1
    return c % 2 == 1


def line_polygon(line, rings):
    if any(inside(x, y, rings) for p in line for x, y in p):
        return 0.0
    return min(seg_seg(e, f) for e in edges(line) for f in edges(rings))


def contains_buffer(line, rings, r):
    if not all(inside(x, y, rings) for p in line for x, y in p):
        return False
    return min(seg_seg(e, f) for e in edges(line) for f in edges(rings)) >= r


def vertex_within(line, rings, r):
    return any(point_line(x, y, line) < r for p in rings for x, y in p)


def parts_of(geom, fn=None):
    if geom is None:
        return None
    return [[(fn(v["x"], v["y"]) if fn else (v["x"], v["y"])) for v in p] for p in geom["parts"]]
