"""Nearest polygons and overlapping polygons, against closed forms and all pairs. Shapes are made up for the test."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marshcount.functions.overlap import shared_area
from marshcount.operators.overlaps import overlapping_features
from marshcount.operators.spatial import nearest_polygon, polygon_spacing
from tests.builders import TM, layer, rectangle


def _diamond(x, y, r):
    return [{"x": float(x + a * r), "y": float(y + b * r)} for a, b in ((-1, 0), (0, -1), (1, 0), (0, 1))]


def _edges(*rings):
    closed = [[(p["x"], p["y"]) for p in [*ring, ring[0]]] for ring in rings]
    return np.array([(*a, *b) for ring in closed for a, b in zip(ring, ring[1:])])


def test_shared_area_of_diamonds_holes_and_touching_squares():
    square, hole = rectangle(0, 0, 4, 4)[0], rectangle(1, 1, 3, 3)[0]
    assert shared_area(_edges(_diamond(0, 0, 2)), _edges(_diamond(2, 0, 2))) == pytest.approx(2)
    assert shared_area(_edges(_diamond(1e6, 1e6, 2)), _edges(_diamond(1e6, 1e6, 1))) == pytest.approx(2)
    assert shared_area(_edges(square, hole), _edges(square)) == pytest.approx(12)
    assert shared_area(_edges(square, hole), _edges(hole)) == pytest.approx(0)
    assert shared_area(_edges(square), _edges(rectangle(4, 0, 8, 4)[0])) == 0
    assert shared_area(np.zeros((0, 4)), _edges(square)) == 0


corner = st.tuples(st.integers(0, 6), st.integers(0, 6)).map(lambda p: {"x": p[0] + 0.5, "y": p[1] + 0.5})


@settings(max_examples=100, deadline=None)
@given(rings=st.lists(st.lists(corner, min_size=3, max_size=6), min_size=1, max_size=3), size=st.integers(1, 7))
def test_parts_of_a_shape_add_up(rings, size):
    """Whatever the rings do, the part left of a line and the part right of it make up the whole."""
    shape = _edges(*rings)
    whole, left, right = (_edges(rectangle(a, -1, b, 9)[0]) for a, b in ((-1, 9), (-1, size), (size, 9)))
    assert shared_area(shape, left) + shared_area(shape, right) == pytest.approx(shared_area(shape, whole), abs=1e-9)
    assert shared_area(shape, shape) == pytest.approx(shared_area(shape, whole), abs=1e-9)


def test_overlapping_features_of_a_layer(spark):
    shapes = [
        (5, 1, rectangle(0, 0, 100, 100)),
        (9, 0, rectangle(50, 0, 150, 100)),
        (7, 2, [list(reversed(rectangle(0, 0, 100, 100)[0]))]),
        (3, 3, rectangle(150, 0, 200, 50)),  # touches only
        (4, 4, None),
        (6, 5, rectangle(199.5, 0, 201, 1)),  # shares half a square metre
    ]
    found = overlapping_features(layer(spark, shapes, TM), cell=40.0)
    assert sorted((r.first_id, r.second_id, round(r.shared_m2, 6), round(r.second_share, 9)) for r in found.collect()) == [
        (5, 7, 10000.0, 1.0), (9, 5, 5000.0, 0.5), (9, 7, 5000.0, 0.5)
    ]


def test_nearest_polygon_however_far(spark):
    shapes = [(1, 3, rectangle(0, 0, 10, 10)), (2, 1, rectangle(30, 0, 40, 10)), (3, 2, None), (4, 0, rectangle(0, 1e6, 10, 1e6 + 10))]
    shapes.append((5, 4, [*rectangle(100, 0, 200, 100), *rectangle(110, 10, 190, 90)]))
    points = {
        "inside": (5.0, 5.0), "edge": (10.0, 5.0), "tie": (20.0, 5.0), "nearly a tie": (19.9996, 5.0), "left": (19.0, 5.0),
        "far": (5.0, 9e5), "hole": (150.0, 30.0), "none": (None, None),
    }
    rows = spark.createDataFrame([(k, *p) for k, p in points.items()], "group_id string, easting double, northing double")
    found = {r.group_id: (r.objectid, round(r.distance, 6)) for r in nearest_polygon(rows, layer(spark, shapes, TM), ring=3.0).collect()}
    assert found == {
        "inside": (1, 0), "edge": (1, 0), "tie": (2, 10), "nearly a tie": (2, 9.9996), "left": (1, 9), "far": (4, 1e5), "hole": (5, 20),
    }
    assert nearest_polygon(rows, layer(spark, [(3, 2, None)], TM)).isEmpty()


def test_the_first_search_ring_follows_the_density_of_the_layer(spark):
    def grid(step):
        places = [(step * (i % 10), step * (i // 10)) for i in range(100)]
        return layer(spark, [(i, i, rectangle(x, y, x + 1, y + 1)) for i, (x, y) in enumerate(places)], TM)

    assert 0.7 * 40 < polygon_spacing(grid(40)) < 1.3 * 40
    assert 0.7 * 4 < polygon_spacing(grid(4)) < 1.3 * 4
    assert polygon_spacing(grid(4).limit(1)) is None and polygon_spacing(grid(4).limit(0)) is None
