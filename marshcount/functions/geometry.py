"""Planar geometry predicates over polygon rings, as Spark higher-order functions.

A polygon is an array of closed rings of ``struct<x, y>``; the even-odd rule
over all rings gives holes and multiple parts without labelling rings.  All
tests use exact sign tests on cross products, so a point on an edge or a
vertex is classified as on the boundary, and the same cross product decides
which side of an edge a point lies, keeping the two tests consistent.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def closed_ring(ring: Column) -> Column:
    """The ring with its first vertex repeated at the end when it is not already."""
    first = F.element_at(ring, 1)
    last = F.element_at(ring, -1)
    return F.when(
        (first["x"] == last["x"]) & (first["y"] == last["y"]), ring
    ).otherwise(F.concat(ring, F.array(first)))


def ring_edges(ring: Column) -> Column:
    """Consecutive vertex pairs of a ring as ``struct<x1, y1, x2, y2>``."""
    r = closed_ring(ring)
    return F.transform(
        F.slice(r, 1, F.size(r) - 1),
        lambda v, i: F.struct(
            v["x"].alias("x1"),
            v["y"].alias("y1"),
            F.element_at(r, i + 2)["x"].alias("x2"),
            F.element_at(r, i + 2)["y"].alias("y2"),
        ),
    )


def polygon_edges(rings: Column) -> Column:
    """Every edge of every ring of a polygon."""
    return F.flatten(F.transform(F.filter(rings, lambda r: F.size(r) > 1), ring_edges))


def _cross(e: Column, px: Column, py: Column) -> Column:
    return (e["x2"] - e["x1"]) * (py - e["y1"]) - (e["y2"] - e["y1"]) * (px - e["x1"])


def on_edge(e: Column, px: Column, py: Column) -> Column:
    """The point lies on the closed segment."""
    return (
        (_cross(e, px, py) == 0)
        & (px >= F.least(e["x1"], e["x2"]))
        & (px <= F.greatest(e["x1"], e["x2"]))
        & (py >= F.least(e["y1"], e["y2"]))
        & (py <= F.greatest(e["y1"], e["y2"]))
    )


def crosses_ray(e: Column, px: Column, py: Column) -> Column:
    """A ray from the point towards +x crosses the edge (half-open in y)."""
    upward = (e["y1"] <= py) & (e["y2"] > py)
    downward = (e["y2"] <= py) & (e["y1"] > py)
    c = _cross(e, px, py)
    return (upward & (c > 0)) | (downward & (c < 0))


def covers(edges: Column, px: Column, py: Column) -> Column:
    """Point inside by the even-odd rule, or on the boundary."""
    inside = F.size(F.filter(edges, lambda e: crosses_ray(e, px, py))) % 2 == 1
    return F.exists(edges, lambda e: on_edge(e, px, py)) | inside


def segment_distance_sq(e: Column, px: Column, py: Column) -> Column:
    """Squared planar distance from the point to the closed segment."""
    dx = e["x2"] - e["x1"]
    dy = e["y2"] - e["y1"]
    len_sq = dx * dx + dy * dy
    t = F.when(len_sq > 0, ((px - e["x1"]) * dx + (py - e["y1"]) * dy) / len_sq).otherwise(F.lit(0.0))
    t = F.greatest(F.lit(0.0), F.least(F.lit(1.0), t))
    qx = e["x1"] + t * dx - px
    qy = e["y1"] + t * dy - py
    return qx * qx + qy * qy


def within_distance(edges: Column, px: Column, py: Column, distance: float) -> Column:
    """Point inside, on, or at most ``distance`` from the polygon boundary."""
    limit = F.lit(float(distance) ** 2)
    return covers(edges, px, py) | F.exists(edges, lambda e: segment_distance_sq(e, px, py) <= limit)


def polygon_distance(edges: Column, px: Column, py: Column) -> Column:
    """Planar distance from the point to the polygon; 0 inside and on the boundary."""
    nearest = F.array_min(F.transform(edges, lambda e: segment_distance_sq(e, px, py)))
    return F.when(covers(edges, px, py), F.lit(0.0)).otherwise(F.sqrt(nearest))
