"""Features of a polygon layer that overlap each other."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marshcount.config import CELL_METERS
from marshcount.functions.geometry import polygon_edges
from marshcount.functions.overlap import shared_area
from marshcount.plans.workspace import cut_lineage

MIN_SHARED_M2 = 1.0


def _edge_rows(column: pa.Array) -> Iterator[np.ndarray]:
    """Each row's edges as an array of x1, y1, x2, y2."""
    flat = column.flatten()
    values = np.stack([flat.field(i).to_numpy(zero_copy_only=False) for i in range(4)], axis=1)
    ends = np.cumsum(column.value_lengths().to_numpy(zero_copy_only=False))
    return iter(np.split(values, ends[:-1]))


def overlapping_features(layer: DataFrame, min_shared: float = MIN_SHARED_M2, cell: float = CELL_METERS) -> DataFrame:
    """``first_id, second_id, shared_m2, second_share`` for every two features that share more than ``min_shared``.

    The first is the one earlier in the layer; ``second_share`` is the shared part of the second's own area.  Features meet in the
    grid cells that their bounding boxes touch, and a pair is measured only in the cell where its common box begins.
    """
    shapes = layer.select("feature_order", "objectid", polygon_edges(F.col("rings")).alias("edges")).where(F.size("edges") > 0)
    shapes = shapes.dropDuplicates(["feature_order", "objectid"])
    boxes = {
        f"{side}_{axis}": bound(F.concat(f"edges.{axis}1", f"edges.{axis}2"))
        for axis in "xy" for side, bound in (("min", F.array_min), ("max", F.array_max))
    }
    shapes = cut_lineage(shapes.withColumns(boxes).withColumn("place", F.struct("feature_order", "objectid")))

    def cells(axis: str):
        return F.explode(F.sequence(*[F.floor(F.col(f"{side}_{axis}") / cell).cast("long") for side in ("min", "max")]))

    narrow = shapes.select("place", *boxes, cells("x").alias("cx")).select("*", cells("y").alias("cy"))
    second = narrow.select("cx", "cy", *[F.col(c).alias(f"other_{c}") for c in ("place", *boxes)])
    meet = F.col("place") < F.col("other_place")
    for axis in "xy":
        begin = F.greatest(f"min_{axis}", f"other_min_{axis}")
        meet = meet & (begin < F.least(f"max_{axis}", f"other_max_{axis}")) & (F.floor(begin / cell) == F.col(f"c{axis}"))
    pairs = narrow.join(second, ["cx", "cy"]).where(meet).select("place", "other_place")
    edges = shapes.select("place", "edges")
    both = pairs.join(edges, "place").join(edges.toDF("other_place", "other_edges"), "other_place")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            shared = [(shared_area(a, b), b) for a, b in zip(_edge_rows(batch.column(2)), _edge_rows(batch.column(3)), strict=True)]
            share = [min(1.0, area / shared_area(b, b)) if area > min_shared else 0.0 for area, b in shared]
            columns = [batch.column(0), batch.column(1), pa.array([a for a, _ in shared], pa.float64()), pa.array(share, pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, ["first_id", "second_id", "shared_m2", "second_share"])

    rows = both.select("place.objectid", F.col("other_place.objectid").alias("other_id"), "edges", "other_edges")
    measured = rows.mapInArrow(measure, "first_id long, second_id long, shared_m2 double, second_share double")
    return measured.where(F.col("shared_m2") > min_shared)
