"""Point-in-polygon and within-distance joins on a uniform grid.

Spark plans a join on a range condition alone as a nested loop, so polygons
are indexed by grid cell: each polygon is exploded into the cells its
(padded) bounding box touches, each point gets exactly the one cell holding
it, and the two meet by an equi-join on the cell key.  No point-polygon pair
can appear twice.  A cell row carries only the polygon edges that reach its
horizontal band, which is all that the crossing count and the distance test
of a point in that band can need, so a long river with hundreds of vertices
is not copied whole into every cell it spans.

The index comes from the polygon layer, not from the observations, so it
stays small while the points grow.  It is checkpointed and measured (rows
and edges) before the join: under ``BROADCAST_MAX_INDEX_BYTES`` it is
broadcast and the points are never shuffled, so a hot cell costs nothing
extra; above it both sides shuffle on the cell key and adaptive execution
splits a hot cell.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marshcount.config import BROADCAST_MAX_INDEX_BYTES, BUFFER_METERS, CELL_DEGREES, CELL_METERS, NEAREST_TIE_METERS
from marshcount.functions.geometry import covers, polygon_distance, polygon_edges, within_distance
from marshcount.functions.projection import with_projected_point
from marshcount.plans.workspace import cut_lineage, spread

# Rough bytes of one index row without its edges, and of one edge.
_ROW_BYTES = 96
_EDGE_BYTES = 48


def as_points(df: DataFrame, crs: str | None = None, lon: str = "longitude", lat: str = "latitude") -> DataFrame:
    """Adds ``point`` (NULL when a coordinate is missing) and, optionally, a ``crs`` label.

    Coordinates are not moved: labelling points with a layer's system only
    states which system they are compared in.
    """
    point = F.when(
        F.col(lon).isNotNull() & F.col(lat).isNotNull(),
        F.struct(F.col(lon).alias("x"), F.col(lat).alias("y")),
    )
    out = df.withColumn("point", point)
    if crs is not None:
        out = out.withColumn("crs", F.lit(crs))
    return out


def polygon_index(
    layer: DataFrame,
    cell: float,
    pad: float = 0.0,
    id_col: str = "objectid",
    order_col: str = "feature_order",
    rings: str = "rings",
) -> DataFrame:
    """Grid index of a polygon layer: one row per polygon and grid cell.

    Columns: ``cell_x``, ``cell_y``, the id and order columns, the padded
    bounding box and ``edges``, the polygon's edges that come within ``pad``
    of the cell's band.  Polygons with NULL or empty geometry are left out,
    so they match nothing.

    Edges are exploded into rows first, so the geometry expression is
    evaluated once per polygon; bounding boxes and per-band edge lists are
    then ordinary aggregations over layer-sized data.
    """
    size = float(cell)
    pad = float(pad)
    edges = layer.select(
        F.col(id_col).alias("_id"),
        F.col(order_col).alias("_order"),
        F.explode(polygon_edges(F.col(rings))).alias("e"),
    )
    keys = ["_id", "_order"]
    boxes = edges.groupBy(*keys).agg(
        (F.min(F.least("e.x1", "e.x2")) - pad).alias("min_x"),
        (F.max(F.greatest("e.x1", "e.x2")) + pad).alias("max_x"),
        (F.min(F.least("e.y1", "e.y2")) - pad).alias("min_y"),
        (F.max(F.greatest("e.y1", "e.y2")) + pad).alias("max_y"),
    )
    band_lo = F.floor((F.least("e.y1", "e.y2") - pad) / size).cast("long")
    band_hi = F.floor((F.greatest("e.y1", "e.y2") + pad) / size).cast("long")
    bands = (
        edges.select(*keys, "e", F.explode(F.sequence(band_lo, band_hi)).alias("cell_y"))
        .groupBy(*keys, "cell_y")
        .agg(F.collect_list("e").alias("edges"))
    )
    cols = F.sequence(F.floor(F.col("min_x") / size).cast("long"), F.floor(F.col("max_x") / size).cast("long"))
    cells = bands.join(boxes, keys).select("*", F.explode(cols).alias("cell_x"))
    return cells.select(
        "cell_x",
        "cell_y",
        F.col("_id").alias(id_col),
        F.col("_order").alias(order_col),
        "min_x",
        "max_x",
        "min_y",
        "max_y",
        "edges",
    )


def sized_index(index: DataFrame, max_bytes: int = BROADCAST_MAX_INDEX_BYTES) -> DataFrame:
    """The grid index, checkpointed, and marked for broadcast when its measured size allows.

    One aggregation over the checkpoint counts rows and edges; the estimate
    decides between a broadcast and a shuffled join, so what is broadcast
    has a checked size.
    """
    saved = cut_lineage(index)
    stats = saved.agg(F.count(F.lit(1)).alias("rows"), F.sum(F.size("edges")).alias("edges")).first()
    size = stats["rows"] * _ROW_BYTES + (stats["edges"] or 0) * _EDGE_BYTES
    return F.broadcast(saved) if size <= max_bytes else saved


def match_points(
    points: DataFrame,
    index: DataFrame,
    cell: float,
    x: str = "longitude",
    y: str = "latitude",
    distance: float = 0.0,
    how: str = "left",
    broadcast_bytes: int = BROADCAST_MAX_INDEX_BYTES,
    measure: str | None = None,
) -> DataFrame:
    """Joins points with the indexed polygons that cover them.

    A point matches when it is inside by the even-odd rule or on the
    boundary, or, with ``distance`` > 0, when it is at most that far from the
    boundary.  ``how="left"`` keeps unmatched points with NULL polygon
    columns; points with NULL coordinates match nothing.  The index must be
    built with the same ``cell`` and with ``pad = distance``.  ``measure`` names a column for
    the distance to the polygon, right up to ``distance``; it is computed once per pair, so
    polygons somewhat farther away stay in, with a measure above ``distance``.
    """
    size = float(cell)
    px, py = F.col(x), F.col(y)
    keyed = points.withColumn("_cx", F.floor(px / size).cast("long")).withColumn(
        "_cy", F.floor(py / size).cast("long")
    )
    ix = sized_index(index, broadcast_bytes).withColumnRenamed("cell_x", "_icx").withColumnRenamed("cell_y", "_icy")
    test = covers(F.col("edges"), px, py) if distance <= 0 else within_distance(
        F.col("edges"), px, py, distance
    )
    cond = (
        (F.col("_cx") == F.col("_icx"))
        & (F.col("_cy") == F.col("_icy"))
        & (px >= F.col("min_x"))
        & (px <= F.col("max_x"))
        & (py >= F.col("min_y"))
        & (py <= F.col("max_y"))
    )
    joined = keyed.join(ix, cond if measure else cond & test, how)
    if measure:
        joined = joined.withColumn(measure, polygon_distance(F.col("edges"), px, py))
    return joined.drop("_cx", "_cy", "_icx", "_icy", "min_x", "max_x", "min_y", "max_y", "edges")


def spatial_join_all(
    points: DataFrame,
    layer: DataFrame,
    cell: float = CELL_DEGREES,
    x: str = "longitude",
    y: str = "latitude",
) -> DataFrame:
    """Left point-in-polygon join: one row per point and polygon covering it.

    ``layer`` has ``objectid``, ``feature_order`` and ``rings`` in the
    points' system.  A point covered by k polygons appears k times; a point
    covered by none (or with a NULL coordinate) appears once with NULL
    ``objectid`` and ``feature_order``.
    """
    return match_points(points, polygon_index(layer, cell), cell, x, y)


def spatial_join_first(
    points: DataFrame,
    layer: DataFrame,
    key: str = "group_id",
    cell: float = CELL_DEGREES,
    x: str = "longitude",
    y: str = "latitude",
) -> DataFrame:
    """One row per point ``key``: the id of the first polygon in layer order that covers it.

    ``objectid`` is NULL for points no polygon covers.  The pick is a
    ``min_by`` on ``feature_order``, combined per task before the shuffle.
    """
    matched = spatial_join_all(points.select(key, x, y), layer, cell, x, y)
    return matched.groupBy(key).agg(F.min_by("objectid", "feature_order").alias("objectid"))


def spatial_join_within(
    points: DataFrame,
    layer: DataFrame,
    crs: str,
    meters: float = BUFFER_METERS,
    cell: float = CELL_METERS,
    lon: str = "longitude",
    lat: str = "latitude",
) -> DataFrame:
    """Inner join of points with the polygons they lie in or within ``meters`` of.

    Points (longitude/latitude) are projected into the layer's Transverse
    Mercator system ``crs``, whose rings are in metres; distances are
    planar, to the nearest ring edge.  Adds ``easting``, ``northing``,
    ``objectid`` and ``feature_order``; points matching nothing are dropped.
    """
    projected = with_projected_point(points, lon, lat, F.lit(crs))
    index = polygon_index(layer, cell, pad=meters)
    return match_points(projected, index, cell, x="easting", y="northing", distance=meters, how="inner")


def polygon_spacing(layer: DataFrame) -> float | None:
    """The usual distance between neighbouring polygons, from the middle half of their places in each direction."""
    corner = F.element_at(polygon_edges(F.col("rings")), 1)
    quartiles = [F.percentile_approx(corner[c], [0.25, 0.75]).alias(c) for c in ("x1", "y1")]
    found = layer.agg(F.count("*").alias("n"), *quartiles).first()
    if not found["n"]:
        return None
    width, height = (found[c][1] - found[c][0] for c in ("x1", "y1"))
    spacing = (4 * width * height / found["n"]) ** 0.5
    return spacing if 0 < spacing < float("inf") else None


def nearest_polygon(
    points: DataFrame,
    layer: DataFrame,
    key: str = "group_id",
    ring: float | None = None,
    tie: float = NEAREST_TIE_METERS,
) -> DataFrame:
    """The nearest polygon of each point, however far: ``key, objectid, distance``.

    ``points`` has one row per ``key`` with ``easting`` and ``northing`` in the layer's metres.  The search widens
    ring by ring: each pass looks twice as far, from the fifth on eight times, for the points still without a polygon,
    on a grid that grows with it.  The first ``ring`` is half the spacing of the polygons unless given, so a point meets
    few of them however dense the layer is.  Polygons at most ``tie`` farther than the nearest count as equally near; the first in layer order
    is taken.  Points without usable coordinates have no row.
    """
    usable = points.where("abs(easting) < 1e9 and abs(northing) < 1e9").select(key, "easting", "northing")
    waiting = cut_lineage(spread(usable, key))
    shapes = cut_lineage(layer.where(F.size(polygon_edges(F.col("rings"))) > 0).select("objectid", "feature_order", "rings"))
    ring = ring or (polygon_spacing(shapes) or 8 * BUFFER_METERS) / 2
    found = []
    while not found or not (waiting.isEmpty() or shapes.isEmpty()):
        index = polygon_index(shapes, 2 * ring, pad=ring)
        near = match_points(waiting, index, 2 * ring, "easting", "northing", ring, "inner", measure="distance")
        # at most one entry per polygon of the layer
        ranked = near.groupBy(key).agg(F.collect_list(F.struct("feature_order", "objectid", "distance")).alias("near"), F.min("distance").alias("distance"))
        equal = F.filter("near", lambda p: p["distance"] <= F.col("distance") + tie)
        settled = ranked.where(F.col("distance") + tie <= ring)
        found.append(cut_lineage(settled.select(key, F.array_min(equal)["objectid"].alias("objectid"), "distance")))
        waiting = cut_lineage(spread(waiting.join(found[-1], key, "left_anti"), key))
        ring *= 2 if len(found) < 4 else 8
    return reduce(DataFrame.unionByName, found)
