"""Projection control points and point-in-polygon cases against closed-form answers."""

from __future__ import annotations

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marshcount.functions.projection import inverse_rings, reproject_layer, with_projected_point
from marshcount.operators.spatial import match_points, polygon_index
from tests.builders import GEOGRAPHIC, TM, layer

# Longitude, latitude, easting, northing for the grid used by the wetland layers,
# computed independently with two published series.
CONTROL = [
    (82.25, 21.0, 1000000.000, 1000000.000),
    (82.25, 23.0, 1000000.000, 1221423.770),
    (81.5, 21.25, 922164.117, 1027859.693),
    (84.0, 24.0, 1178054.559, 1333262.596),
    (80.5, 18.0, 814673.723, 668835.243),
]


def test_forward_projection_control_points(spark):
    pts = spark.createDataFrame([(a, b) for a, b, _, _ in CONTROL], "lon double, lat double")
    got = with_projected_point(pts, "lon", "lat", F.lit(TM)).collect()
    for row, (_, _, e, n) in zip(got, CONTROL):
        assert abs(row["easting"] - e) < 1e-3 and abs(row["northing"] - n) < 1e-3


def test_inverse_projection_control_points(spark):
    ring = [[{"x": e, "y": n} for _, _, e, n in CONTROL]]
    lyr = layer(spark, [(1, 0, ring)], crs=TM)
    out = reproject_layer(lyr).collect()[0]["rings"][0]
    for v, (lon, lat, _, _) in zip(out, CONTROL):
        assert abs(v["x"] - lon) < 1e-8 and abs(v["y"] - lat) < 1e-8


def test_reproject_keeps_structure_and_nulls(spark):
    rings = [[{"x": 900000.0, "y": 1000000.0}, {"x": 910000.0, "y": 1000000.0}, {"x": 900000.0, "y": 1010000.0},
              {"x": 900000.0, "y": 1000000.0}], [{"x": 901000.0, "y": 1001000.0}, {"x": 902000.0, "y": 1001000.0},
                                                  {"x": 901000.0, "y": 1002000.0}, {"x": 901000.0, "y": 1001000.0}]]
    lyr = layer(spark, [(1, 0, rings), (2, 1, None)], crs=TM)
    out = {r["objectid"]: r["rings"] for r in reproject_layer(lyr).collect()}
    assert out[2] is None
    assert [len(r) for r in out[1]] == [4, 4]
    geo = layer(spark, [(3, 0, rings)], crs=GEOGRAPHIC)
    passed = reproject_layer(geo).collect()[0]["rings"]
    assert [[(v["x"], v["y"]) for v in r] for r in passed] == [[(v["x"], v["y"]) for v in r] for r in rings]


def test_unsupported_system_is_rejected(spark):
    lyr = layer(spark, [(1, 0, [[{"x": 0.0, "y": 0.0}, {"x": 1.0, "y": 0.0}, {"x": 0.0, "y": 0.0}]])],
                crs='PROJCS["Lambert",GEOGCS["Other",DATUM["D",SPHEROID["Clarke",6378206.4,294.9786982]]]]')
    with pytest.raises(Exception, match="unsupported coordinate system"):
        reproject_layer(lyr).collect()


def test_inverse_series_is_a_round_trip(spark):
    df = spark.createDataFrame([(80.0 + i * 0.37, 17.0 + i * 0.29) for i in range(20)], "lon double, lat double")
    fwd = with_projected_point(df, "lon", "lat", F.lit(TM))
    from marshcount.functions.projection import tm_parameters

    back = fwd.select(
        "lon", "lat",
        inverse_rings(F.array(F.array(F.struct(F.col("easting").alias("x"), F.col("northing").alias("y")))),
                      tm_parameters(F.lit(TM)))[0][0].alias("v"),
    ).collect()
    for r in back:
        assert abs(r["v"]["x"] - r["lon"]) < 1e-9 and abs(r["v"]["y"] - r["lat"]) < 1e-9


def _diamond(cx, cy, r):
    s = 1024.0
    return [[{"x": (cx + r) / s, "y": cy / s}, {"x": cx / s, "y": (cy + r) / s}, {"x": (cx - r) / s, "y": cy / s},
             {"x": cx / s, "y": (cy - r) / s}, {"x": (cx + r) / s, "y": cy / s}]]


DIAMONDS = [(5000 + i, i, 82 * 1024 + 16 * (i % 5), 21 * 1024 + 16 * (i // 5), (1, 4, 9, 10)[i % 4]) for i in range(15)]


@pytest.mark.parametrize("cell", [0.05, 0.003])
def test_diamonds_match_closed_form(spark, cell):
    lyr = layer(spark, [(oid, order, _diamond(cx, cy, r)) for oid, order, cx, cy, r in DIAMONDS])
    rng = random.Random(7)
    pts = []
    for k in range(2500):
        x = 82 * 1024 + rng.randint(-12, 90)
        y = 21 * 1024 + rng.randint(-12, 60)
        pts.append((f"P{k}", x / 1024.0, y / 1024.0))
    pts.append(("Pnull", None, 21.0))
    points = spark.createDataFrame(pts, "group_id string, longitude double, latitude double")
    got = {
        (r["group_id"], r["objectid"])
        for r in match_points(points, polygon_index(lyr, cell), cell).collect()
    }
    expected = set()
    for gid, lon, lat in pts:
        hits = [oid for oid, _, cx, cy, r in DIAMONDS
                if lon is not None and abs(lon * 1024 - cx) + abs(lat * 1024 - cy) <= r]
        expected |= {(gid, h) for h in hits} if hits else {(gid, None)}
    assert got == expected


def test_holes_parts_concave_and_vertices(spark):
    square = [{"x": 0.0, "y": 0.0}, {"x": 4.0, "y": 0.0}, {"x": 4.0, "y": 4.0}, {"x": 0.0, "y": 4.0}, {"x": 0.0, "y": 0.0}]
    hole = [{"x": 1.0, "y": 1.0}, {"x": 3.0, "y": 1.0}, {"x": 3.0, "y": 3.0}, {"x": 1.0, "y": 3.0}]  # left open
    far_part = [{"x": 10.0, "y": 0.0}, {"x": 11.0, "y": 0.0}, {"x": 11.0, "y": 1.0}, {"x": 10.0, "y": 0.0}]
    concave = [{"x": 20.0, "y": 0.0}, {"x": 24.0, "y": 0.0}, {"x": 24.0, "y": 4.0}, {"x": 22.0, "y": 1.0},
               {"x": 20.0, "y": 4.0}, {"x": 20.0, "y": 0.0}]
    lyr = layer(spark, [(1, 0, [square, hole, far_part]), (2, 1, [concave]), (3, 2, None), (4, 3, [])])
    cases = {
        "in_hole": (2.0, 2.0, set()),
        "hole_edge": (2.0, 1.0, {1}),
        "hole_vertex": (3.0, 3.0, {1}),
        "in_ring": (0.5, 2.0, {1}),
        "outer_vertex": (4.0, 4.0, {1}),
        "level_with_vertex": (-1.0, 4.0, set()),
        "in_far_part": (10.8, 0.5, {1}),
        "far_part_edge": (10.5, 0.5, {1}),
        "concave_notch": (22.0, 3.0, set()),
        "concave_arm": (20.5, 3.0, {2}),
        "negative": (-0.5, -0.5, set()),
    }
    points = spark.createDataFrame([(k, x, y) for k, (x, y, _) in cases.items()], "group_id string, longitude double, latitude double")
    rows = match_points(points, polygon_index(lyr, 0.5), 0.5).collect()
    got = {}
    for r in rows:
        got.setdefault(r["group_id"], set())
        if r["objectid"] is not None:
            got[r["group_id"]].add(r["objectid"])
    assert got == {k: v for k, (_, _, v) in cases.items()}


def test_within_distance_against_brute_force(spark):
    square = [[{"x": 0.0, "y": 0.0}, {"x": 1000.0, "y": 0.0}, {"x": 1000.0, "y": 1000.0}, {"x": 0.0, "y": 1000.0},
               {"x": 0.0, "y": 0.0}]]
    lyr = layer(spark, [(1, 0, square)], crs=TM)
    pts = [("edge499", 500.0, -499.0), ("edge501", 500.0, -501.0), ("corner499", 1000.0 + 499 / 2 ** 0.5, 1000.0 + 499 / 2 ** 0.5),
           ("corner501", 1000.0 + 501 / 2 ** 0.5, 1000.0 + 501 / 2 ** 0.5), ("inside", 500.0, 500.0)]
    points = spark.createDataFrame(pts, "group_id string, x double, y double")
    got = {r["group_id"] for r in match_points(points, polygon_index(lyr, 700.0, pad=500.0), 700.0, x="x", y="y",
                                               distance=500.0, how="inner").collect()}
    assert got == {"edge499", "corner499", "inside"}


def test_first_polygon_is_chosen_by_layer_order_not_id(spark):
    from marshcount.operators.spatial import spatial_join_first
    from tests.builders import rectangle

    lyr = layer(spark, [(1, 2, rectangle(0, 0, 4, 4)), (2, 0, rectangle(2, 0, 6, 4)), (3, 1, rectangle(3, 0, 5, 4))])
    pts = [("a", 1.0, 1.0), ("b", 2.5, 1.0), ("c", 3.5, 1.0), ("d", 9.0, 1.0), ("e", None, 1.0)]
    points = spark.createDataFrame(pts, "group_id string, longitude double, latitude double")
    got = {r["group_id"]: r["objectid"] for r in spatial_join_first(points, lyr, cell=1.0).collect()}
    assert got == {"a": 1, "b": 2, "c": 2, "d": None, "e": None}


@pytest.mark.parametrize("meters,expected", [(500.0, {"origin", "inside"}), (50.0, {"inside"})])
def test_within_distance_projects_points_into_the_layer_grid(spark, meters, expected):
    from marshcount.operators.spatial import spatial_join_within

    # The grid origin (82.25 E, 21 N) projects to (1,000,000, 1,000,000) m exactly; the
    # square starts 100 m east of it, and the second control point lies about 80 km away.
    square = [[{"x": 1000100.0, "y": 999500.0}, {"x": 1001100.0, "y": 999500.0}, {"x": 1001100.0, "y": 1000500.0},
               {"x": 1000100.0, "y": 1000500.0}, {"x": 1000100.0, "y": 999500.0}]]
    lyr = layer(spark, [(7, 0, square)], crs=TM)
    pts = [("origin", 82.25, 21.0), ("inside", 82.2548, 21.0), ("far", 81.5, 21.25), ("null", None, 21.0)]
    points = spark.createDataFrame(pts, "group_id string, longitude double, latitude double")
    got = spatial_join_within(points, lyr, TM, meters=meters, cell=700.0).collect()
    assert {r["group_id"] for r in got} == expected
    assert {r["objectid"] for r in got} == {7}


def test_index_too_large_to_broadcast_gives_the_same_matches(spark):
    lyr = layer(spark, [(oid, order, _diamond(cx, cy, r)) for oid, order, cx, cy, r in DIAMONDS])
    rng = random.Random(11)
    pts = [(f"P{k}", (82 * 1024 + rng.randint(-12, 90)) / 1024.0, (21 * 1024 + rng.randint(-12, 60)) / 1024.0)
           for k in range(500)]
    points = spark.createDataFrame(pts, "group_id string, longitude double, latitude double")
    index = polygon_index(lyr, 0.05)
    small = {(r["group_id"], r["objectid"]) for r in match_points(points, index, 0.05).collect()}
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        shuffled = match_points(points, index, 0.05, broadcast_bytes=0)
        plan = shuffled._jdf.queryExecution().executedPlan().toString()
        got = {(r["group_id"], r["objectid"]) for r in shuffled.collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
    assert got == small


def _inside_or_near(x, y, rings, meters):
    inside = False
    best = float("inf")
    for ring in rings:
        pts = [(p["x"], p["y"]) for p in ring]
        if len(pts) < 2:
            continue
        if pts[0] != pts[-1]:
            pts.append(pts[0])
        for (x1, y1), (x2, y2) in zip(pts, pts[1:]):
            if (y1 > y) != (y2 > y) and x < x1 + (y - y1) * (x2 - x1) / (y2 - y1):
                inside = not inside
            dx, dy = x2 - x1, y2 - y1
            t = 0.0 if dx == dy == 0 else max(0.0, min(1.0, ((x - x1) * dx + (y - y1) * dy) / (dx * dx + dy * dy)))
            best = min(best, ((x - x1 - t * dx) ** 2 + (y - y1 - t * dy) ** 2) ** 0.5)
    return inside or best <= meters


def test_distance_tagging_of_sample_tables_matches_all_pairs(spark, data_dir):
    import os

    from marshcount.plans import queries as Q

    root = os.path.join(data_dir, "sf0.001")
    wetlands = spark.read.parquet(f"{root}/wetland_polygons.parquet")
    crs = wetlands.where(F.col("crs").isNotNull()).first()["crs"]
    points = with_projected_point(Q.checklist_locations(spark, root), "longitude", "latitude", F.lit(crs))
    polygons = [(r["objectid"], r["rings"]) for r in wetlands.select("objectid", "rings").collect() if r["rings"]]
    expected = {
        (p["group_id"], oid)
        for p in points.collect()
        if p["easting"] is not None
        for oid, rings in polygons
        if _inside_or_near(p["easting"], p["northing"], rings, 500.0)
    }
    got = {(r["group_id"], r["wetland_objectid"]) for r in Q.site_observations_within_distance(spark, root).collect()}
    assert expected and got == expected


def _covers_exactly(x, y, rings):
    from fractions import Fraction

    x, y = Fraction(x), Fraction(y)
    inside = False
    for ring in rings:
        pts = [(Fraction(p["x"]), Fraction(p["y"])) for p in ring]
        if pts[0] != pts[-1]:
            pts.append(pts[0])
        for (x1, y1), (x2, y2) in zip(pts, pts[1:]):
            if (x2 - x1) * (y - y1) == (y2 - y1) * (x - x1) and min(x1, x2) <= x <= max(x1, x2) \
                    and min(y1, y2) <= y <= max(y1, y2):
                return True
            if (y1 > y) != (y2 > y) and x < x1 + (y - y1) * (x2 - x1) / (y2 - y1):
                inside = not inside
    return inside


_vertex = st.fixed_dictionaries({"x": st.integers(0, 12).map(float), "y": st.integers(0, 12).map(float)})
_ring = st.lists(_vertex, min_size=3, max_size=7)


@settings(max_examples=6, deadline=None)
@given(
    polygons=st.lists(st.lists(_ring, min_size=1, max_size=2), min_size=1, max_size=3),
    points=st.lists(st.tuples(st.integers(-2, 26), st.integers(-2, 26)), min_size=1, max_size=60),
    cell=st.sampled_from([0.7, 2.0, 5.0, 50.0]),
)
def test_grid_join_agrees_with_exact_containment(spark, polygons, points, cell):
    lyr = layer(spark, [(i + 1, i, rings) for i, rings in enumerate(polygons)])
    pts = [(f"P{k}", px / 2.0, py / 2.0) for k, (px, py) in enumerate(points)]
    df = spark.createDataFrame(pts, "group_id string, longitude double, latitude double")
    got = {(r["group_id"], r["objectid"]) for r in match_points(df, polygon_index(lyr, cell), cell, how="inner").collect()}
    expected = {
        (gid, i + 1) for gid, x, y in pts for i, rings in enumerate(polygons) if _covers_exactly(x, y, rings)
    }
    assert got == expected
