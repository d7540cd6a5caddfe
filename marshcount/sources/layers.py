"""Polygon layers: one row per feature with attributes, rings, ``crs`` and ``feature_order``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

GEOMETRY_COLUMNS: tuple[str, ...] = ("feature_order", "crs", "rings")


def read_layer(spark: SparkSession, path: str) -> DataFrame:
    """Reads a polygon layer stored as Parquet."""
    return spark.read.parquet(path)


def layer_geometry(layer: DataFrame) -> DataFrame:
    """The id, order and geometry columns a spatial join needs."""
    return layer.select("objectid", "feature_order", "crs", "rings")


def split_layer(layer: DataFrame, id_name: str = "wetland_buffer_id") -> tuple[DataFrame, DataFrame]:
    """Splits a layer into its attribute table and its id-plus-geometry table.

    The object id is renamed to ``id_name``; any attribute set passes through.
    """
    renamed = layer.withColumnRenamed("objectid", id_name)
    attr_cols = [c for c in renamed.columns if c not in GEOMETRY_COLUMNS]
    attributes = renamed.select(*attr_cols)
    geometry = renamed.select(id_name, "feature_order", "crs", "rings")
    return attributes, geometry


def layer_crs(layer: DataFrame) -> str | None:
    """The layer's coordinate system text; a layer that mixes several is rejected."""
    found = layer.where(F.col("crs").isNotNull()).select("crs").distinct().limit(2).collect()
    if len(found) > 1:
        raise ValueError(f"the layer mixes coordinate systems: {found[0][0]!r} and {found[1][0]!r}")
    return found[0][0] if found else None
