"""Ring checks against cases worked by hand and a pair-by-pair search in exact fractions."""

from fractions import Fraction
from itertools import combinations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from kerbside.functions import rings as R
from kerbside.operators.ring_checks import FAULTS, ring_checks
from kerbside.plans import landuse as PL
from kerbside.schemas import GEOMETRY

SQUARE = [(0, 0), (0, 9), (9, 9), (9, 0), (0, 0)]  # clockwise
INNER = [(3, 3), (6, 3), (6, 6), (3, 6), (3, 3)]  # counter-clockwise

CASES = {
    "sound": ([SQUARE, INNER], (False, False, False)),
    "open": ([SQUARE[:-1]], (True, False, False)),
    "shell turned": ([SQUARE[::-1]], (False, False, True)),
    "hole turned": ([SQUARE, INNER[::-1]], (False, False, True)),
    "island in a hole": ([SQUARE, INNER, [(4, 4), (4, 5), (5, 5), (5, 4), (4, 4)]], (False, False, False)),
    "hole before its shell": ([INNER, SQUARE], (False, False, False)),
    "bow tie": ([[(0, 0), (9, 9), (9, 0), (0, 9), (0, 0)]], (False, True, None)),
    "out and back": ([[(0, 0), (0, 9), (0, 15), (0, 9), (9, 9), (9, 0), (0, 0)]], (False, True, None)),
    "vertex met again": ([[(0, 0), (0, 4), (4, 4), (8, 8), (8, 4), (4, 4), (4, 0), (0, 0)]], (False, True, None)),
    "repeated vertex": ([[(0, 0), (0, 9), (0, 9), (9, 9), (9, 0), (0, 0), (0, 0)]], (False, False, False)),
    "two vertices": ([[(0, 0), (5, 5), (0, 0)]], (False, True, None)),
    "hole touches a corner": ([SQUARE, [(0, 0), (4, 2), (2, 4), (0, 0)]], (False, False, False)),
    "hole shares an edge": ([SQUARE, [(0, 0), (4, 2), (0, 9), (0, 0)]], (False, True, None)),
    "same ring twice": ([SQUARE, SQUARE], (False, True, None)),
    "empty ring": ([SQUARE, []], (False, True, None)),
    "no rings": ([], (False, False, False)),
    "null": (None, (None, None, None)),
}


def test_hand_cases(spark):
    rows = [("t", i, None if parts is None else ("Polygon", 2263, [[(float(x), float(y)) for x, y in p] for p in parts]))
            for i, (parts, _) in enumerate(CASES.values())]
    schema = GEOMETRY.simpleString()
    got = {r.parcel_id: tuple(r[c] for c in FAULTS) for r in ring_checks(
        spark.createDataFrame(rows, f"source string, parcel_id bigint, geometry {schema}")).collect()}
    assert {name: got[i] for i, name in enumerate(CASES)} == {name: want for name, (_, want) in CASES.items()}


def test_one_row_for_every_parcel_and_draft(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        out = PL.parcel_geometry_checks(spark, folder)
        n = sum(spark.read.parquet(f"{folder}/{t}.parquet").count() for t in ("parcels", "parcel_drafts"))
        assert out.count() == n
    assert out.where("source = 'parcel_drafts' and (unclosed or self_intersecting or misoriented)").count() > 0


def _meet(a, b, c, d):
    """Points shared by two edges: none, one, or an overlap (two ends of it)."""
    def side(o, p, q):
        return (p[0] - o[0]) * (q[1] - o[1]) - (p[1] - o[1]) * (q[0] - o[0])

    def on(p, u, v):
        return side(u, v, p) == 0 and all(min(u[k], v[k]) <= p[k] <= max(u[k], v[k]) for k in (0, 1))

    points = {p for p in (a, b) if on(p, c, d)} | {p for p in (c, d) if on(p, a, b)}
    if not points and side(a, b, c) * side(a, b, d) < 0 and side(c, d, a) * side(c, d, b) < 0:
        t = Fraction(side(c, d, a), side(c, d, a) - side(c, d, b))
        points = {(a[0] + t * (b[0] - a[0]), a[1] + t * (b[1] - a[1]))}
    return points


def _crossing(shape):
    edges = []
    for r, ring in enumerate(shape):
        ring = [p for p, q in zip(ring, ring[1:] + ring[:1], strict=True) if p != q]
        if len(set(ring)) < 3:
            return True
        edges += [(r, i, len(ring), p, ring[(i + 1) % len(ring)]) for i, p in enumerate(ring)]
    for (r, i, n, a, b), (s, j, _, c, d) in combinations(edges, 2):
        joint = {b} if j == (i + 1) % n else {a} if i == (j + 1) % n else set()
        if _meet(a, b, c, d) - (joint if r == s else {a, b} & {c, d}) or r != s and {a, b} == {c, d}:
            return True
    return False


_ring = st.lists(st.tuples(st.integers(0, 6), st.integers(0, 6)), min_size=1, max_size=7)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.lists(_ring, min_size=1, max_size=2), min_size=1, max_size=6), st.sampled_from([1, 5, 1 << 18]))
def test_crossings_equal_a_search_of_all_pairs(shapes, pairs):
    rings = [(s, ring) for s, shape in enumerate(shapes) for ring in shape]
    xy = np.array([p for _, ring in rings for p in ring], float)
    of = np.repeat(np.arange(len(rings)), [len(ring) for _, ring in rings])
    before, R.PAIRS = R.PAIRS, pairs
    try:
        _, crossed, _ = R.ring_faults(xy, of, np.array([s for s, _ in rings]), len(shapes))
    finally:
        R.PAIRS = before
    assert crossed.tolist() == [_crossing(shape) for shape in shapes]
