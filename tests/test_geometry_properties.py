"""Centroid properties on generated polygons, against exact rational arithmetic."""

from __future__ import annotations

import math
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from siterank.functions.geometry import with_centroid


def _exact_centroid(pts):
    a = cx = cy = Fraction(0)
    for (x0, y0), (x1, y1) in zip(pts, pts[1:] + pts[:1]):
        x0, y0, x1, y1 = map(Fraction, (x0, y0, x1, y1))
        c = x0 * y1 - x1 * y0
        a += c
        cx += (x0 + x1) * c
        cy += (y0 + y1) * c
    return float(cx / (3 * a)), float(cy / (3 * a))


def _wkt(pts):
    ring = pts + pts[:1]
    return "POLYGON ((" + ", ".join(f"{x!r} {y!r}" for x, y in ring) + "))"


polygons = st.builds(
    lambda n, cx, cy, r, turn: [
        (round(cx + r * math.cos(turn + 2 * math.pi * i / n), 7), round(cy + r * math.sin(turn + 2 * math.pi * i / n), 7))
        for i in range(n)
    ],
    st.integers(min_value=3, max_value=40), st.floats(-179, 179), st.floats(-80, 80),
    st.floats(1e-4, 0.5), st.floats(0, 2 * math.pi),
)


@settings(max_examples=5, deadline=None)
@given(pts=st.lists(polygons, min_size=4, max_size=4), shift=st.integers(min_value=0, max_value=39))
def test_centroid_ignores_direction_and_start(spark, pts, shift):
    rows = []
    for i, poly in enumerate(pts):
        k = shift % len(poly)
        rows += [(i, "forward", _wkt(poly)), (i, "reversed", _wkt(poly[::-1])), (i, "shifted", _wkt(poly[k:] + poly[:k]))]
    df = spark.createDataFrame(rows, "i int, form string, g string")
    got = {(r["i"], r["form"]): (r["centroid_longitude"], r["centroid_latitude"]) for r in with_centroid(df, "g").collect()}
    for i, poly in enumerate(pts):
        x, y = _exact_centroid(poly)
        for form in ("forward", "reversed", "shifted"):
            gx, gy = got[(i, form)]
            assert gx == pytest.approx(x, abs=1e-9) and gy == pytest.approx(y, abs=1e-9)


def test_many_parts_many_holes_and_line_breaks(spark):
    square = "((0 0, 2 0, 2 2, 0 2, 0 0))"
    holes = ", ".join(["(0 0, 1 0, 1 1, 0 0)"] * 20000)
    texts = ["MULTIPOLYGON (" + ", ".join([square] * 20000) + ")", f"POLYGON ((0 0, 900 0, 900 900, 0 900, 0 0), {holes})", "POLYGON\n((0 0,\n 2 0, 2 2,\r\n 0 2, 0 0))"]
    rows = with_centroid(spark.createDataFrame(list(enumerate(texts)), "i int, g string"), "g").orderBy("i").collect()
    got = [(r["centroid_longitude"], r["centroid_latitude"]) for r in rows]
    assert got[0] == pytest.approx((1, 1)) and got[2] == pytest.approx((1, 1))
    assert None not in got[1]


def test_only_complete_lists_of_polygons_have_a_centroid(spark):
    texts = ["MULTIPOLYGON (((0 0, 0 3, 3 3)), ((9 9, 9 8, 8 8)),)", "POLYGON ((0 0, 0 3, 3 3),)", "POLYGON ((0 0, 0 3, +3 3))"]
    rows = with_centroid(spark.createDataFrame(list(enumerate(texts)), "i int, g string"), "g").orderBy("i").collect()
    assert [(r["centroid_longitude"], r["centroid_latitude"]) for r in rows] == [(None, None), (None, None), (1.0, 2.0)]
