"""Sorted listings with a 1-based position, computed without a single-task window.

A window with no partition key would pull every row into one task.  Instead
rows are range-partitioned and sorted on the listing order, each partition
numbers its own rows, and a small table of per-partition row counts (one row
per partition) gives each partition its starting offset.  The input is
checkpointed first: range partitioning samples it, the offsets count it and
the numbering reads it, and none of the three should rerun the plan that
produced it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marshcount.plans.workspace import cut_lineage

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def with_position(df: DataFrame, order: list[Column], name: str = "position", partitions: int | None = None) -> DataFrame:
    """Adds ``name``: the row's 1-based place in ``order``.

    ``order`` must be a total order (ties broken by a unique key) so that the
    numbering is deterministic when a partition is recomputed.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sorted_rows = (
        cut_lineage(df)
        .repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_local", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)))
    )
    counts = sorted_rows.groupBy("_pid").agg(F.count(F.lit(1)).alias("_rows"))
    offsets = counts.select(
        "_pid",
        (F.sum("_rows").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    )
    numbered = sorted_rows.join(F.broadcast(offsets), "_pid", "left")
    position = (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_local") + 1).cast("long")
    return numbered.withColumn(name, position).drop("_pid", "_local", "_offset")
