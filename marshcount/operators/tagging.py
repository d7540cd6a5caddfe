"""Assigning checklists to wetlands and to buffer sites.

Matching happens once per location, never per observation.  Both layers
share one grid index and one join; a single aggregation per location then
yields every wetland holding the point and the buffer site it is assigned to (the first in layer order among buffers
holding it, even when the point lies in another buffer's own wetland).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marshcount.config import CELL_DEGREES
from marshcount.operators.observations import CLEAN_COLUMNS, join_on_group
from marshcount.operators.spatial import match_points, polygon_index, spatial_join_all, spatial_join_first
from marshcount.plans.workspace import cut_lineage, spread

# How many rows an observation stands for while its wetlands are kept as a list.
COPIES = "wetland_copies"

_WETLAND = "wetland"
_BUFFER = "buffer"


def _layer_index(layer: DataFrame, name: str, cell: float) -> DataFrame:
    return polygon_index(layer, cell).withColumn("layer", F.lit(name))


def _per_location(matched: DataFrame, wetland_match: str) -> DataFrame:
    is_w = F.col("layer") == _WETLAND
    is_b = F.col("layer") == _BUFFER
    per_location = matched.groupBy("longitude", "latitude").agg(
        F.array_sort(
            F.collect_list(F.when(is_w, F.struct(F.col("feature_order"), F.col("objectid"))))
        ).alias("_wetlands"),
        F.min_by(F.when(is_b, F.col("objectid")), F.when(is_b, F.col("feature_order"))).alias(
            "wetland_buffer_id"
        ),
    )
    ids = F.transform(F.col("_wetlands"), lambda w: w["objectid"])
    if wetland_match == "first":
        ids = F.slice(ids, 1, 1)
    elif wetland_match != "all":
        raise ValueError(f"wetland_match must be 'all' or 'first', not {wetland_match!r}")
    return per_location.select("longitude", "latitude", ids.alias("wetland_ids"), "wetland_buffer_id")


def explode_wetlands(df: DataFrame) -> DataFrame:
    """One row per id in ``wetland_ids`` as ``wetland_id``; one row with NULL when the list is empty."""
    return df.withColumn("wetland_id", F.explode_outer("wetland_ids")).drop("wetland_ids")


def with_wetland_copies(df: DataFrame) -> DataFrame:
    """Adds how many rows :func:`explode_wetlands` makes of each row, for measures that count them all."""
    return df.withColumn(COPIES, F.greatest(F.size("wetland_ids"), F.lit(1)))


def _match_layers(points: DataFrame, wetlands: DataFrame, buffers: DataFrame, cell: float) -> DataFrame:
    index = _layer_index(wetlands, _WETLAND, cell).unionByName(_layer_index(buffers, _BUFFER, cell))
    return match_points(points, index, cell)


def checklist_tag_lists(
    points: DataFrame,
    wetlands: DataFrame,
    buffers: DataFrame,
    cell: float = CELL_DEGREES,
    wetland_match: str = "all",
) -> DataFrame:
    """One row per checklist: its wetlands as a list, its buffer site and carried columns.

    ``wetland_ids`` holds every wetland covering the point in layer order
    (only the first with ``wetland_match="first"``); it is empty outside
    every wetland.  Keeping the list in one row lets a single join attach
    tags and list length to every observation without repeating rows.
    Many checklists share a location, so each location is matched once.
    """
    carried = [c for c in points.columns if c not in ("group_id", "longitude", "latitude")]
    points = cut_lineage(points)
    locations = spread(points.select("longitude", "latitude").distinct(), "longitude", "latitude")
    tags = _per_location(_match_layers(locations, wetlands, buffers, cell), wetland_match)
    tags = tags.withColumnsRenamed({"longitude": "_lon", "latitude": "_lat"})
    same_place = points["longitude"].eqNullSafe(tags["_lon"]) & points["latitude"].eqNullSafe(tags["_lat"])
    return points.join(tags, same_place, "left").select("group_id", *carried, "wetland_ids", "wetland_buffer_id")


def checklist_tags(
    points: DataFrame,
    wetlands: DataFrame,
    buffers: DataFrame,
    cell: float = CELL_DEGREES,
    wetland_match: str = "all",
) -> DataFrame:
    """Wetland matches side by side with the chosen buffer site, per checklist.

    ``points`` has one row per checklist with ``group_id``, ``longitude``
    and ``latitude``; any further per-checklist columns (list length, first
    checklist id) are carried to the output.  Both layers have ``objectid``,
    ``feature_order`` and ``rings`` in longitude/latitude.  One row per
    checklist and matching wetland (or one row with NULL ``wetland_id``);
    ``wetland_buffer_id`` is NULL outside every buffer.  Checklists outside
    every buffer are kept.
    """
    carried = [c for c in points.columns if c not in ("group_id", "longitude", "latitude")]
    lists = checklist_tag_lists(points, wetlands, buffers, cell, wetland_match)
    return explode_wetlands(lists).select("group_id", "wetland_id", "wetland_buffer_id", *carried)


def wetland_matches(points: DataFrame, wetlands: DataFrame, cell: float = CELL_DEGREES) -> DataFrame:
    """Left point-in-polygon join: one row per checklist and wetland holding it."""
    matched = spatial_join_all(points.select("group_id", "longitude", "latitude"), wetlands, cell)
    return matched.select("group_id", F.col("objectid").alias("wetland_id"))


def buffer_first_match(points: DataFrame, buffers: DataFrame, cell: float = CELL_DEGREES) -> DataFrame:
    """The buffer site of each checklist: first in layer order among buffers holding it."""
    first = spatial_join_first(points, buffers, "group_id", cell)
    return first.select("group_id", F.col("objectid").alias("wetland_buffer_id"))


def tag_observations(obs: DataFrame, tags: DataFrame) -> DataFrame:
    """Copies wetland and site ids to every row of the checklist (rows repeat per wetland)."""
    return join_on_group(obs, tags.select("group_id", "wetland_id", "wetland_buffer_id"), "left")


def keep_in_sites(obs: DataFrame) -> DataFrame:
    """Observations assigned to a buffer site."""
    return obs.where(F.col("wetland_buffer_id").isNotNull())


def site_observations(clean: DataFrame, tags: DataFrame) -> DataFrame:
    """Clean observations tagged by wetland and site, kept only inside a site.

    The site filter is applied to the per-checklist tags before they meet
    the observations, so only tagged checklists are shuffled.  Per-checklist
    columns of ``tags`` that ``clean`` lacks (the list length, when the tags
    were matched from a checklist summary) come along.
    """
    carried = [c for c in tags.columns if c in CLEAN_COLUMNS and c not in clean.columns]
    in_sites = keep_in_sites(tags).select("group_id", *carried, "wetland_id", "wetland_buffer_id")
    return join_on_group(clean, in_sites, "inner").select(*CLEAN_COLUMNS, "wetland_id", "wetland_buffer_id")
