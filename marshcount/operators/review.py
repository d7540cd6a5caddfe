"""Checks and corrections of the observations before they are compared: outlying counts, uneven sampling, uncertain means."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marshcount.config import HEXAGON_METERS, UNLIKELY_FACTOR, UNLIKELY_MIN_ROWS, USUAL_PERCENT
from marshcount.operators.observations import ORDER_COLUMN
from marshcount.plans.workspace import cut_lineage
from marshcount.sources.taxonomy import broadcast_if_small

RESAMPLES = 4000


def usual_counts(counted: DataFrame, percent: int = USUAL_PERCENT, min_rows: int = UNLIKELY_MIN_ROWS) -> DataFrame:
    """``usual_count`` per name and month: the smallest count that ``percent`` of the rows do not exceed.

    Rows are added up per distinct count first, so the exact quantile needs no sort of all rows, however common the
    name.  Groups of fewer than ``min_rows`` rows have none.
    """
    sizes = counted.groupBy("common_name", "month", "count_value").agg(F.count("*").alias("rows"))
    group = Window.partitionBy("common_name", "month")
    ranked = sizes.withColumns({"below": F.sum("rows").over(group.orderBy("count_value")), "all": F.sum("rows").over(group)})
    enough = ranked.where((F.col("below") * 100 >= F.col("all") * percent) & (F.col("all") >= min_rows))
    return enough.groupBy("common_name", "month").agg(F.min("count_value").alias("usual_count"))


def unlikely_counts(clean: DataFrame, factor: float = UNLIKELY_FACTOR) -> DataFrame:
    """Rows whose count is more than ``factor`` times what is usual for the name in that month.

    Counts that are not finite numbers above 0 take no part.
    """
    number = F.col("observation_count").try_cast("double")
    counted = clean.withColumn("count_value", number).where("count_value > 0 and count_value < double('infinity') and month is not null")
    usual = broadcast_if_small(cut_lineage(usual_counts(counted.where("common_name is not null"))))
    found = counted.join(usual, ["common_name", "month"]).where(F.col("count_value") > factor * F.col("usual_count"))
    return found.select(ORDER_COLUMN, "group_id", "common_name", "month", "count_value", "usual_count")


def with_hexagon(points: DataFrame, across: float = HEXAGON_METERS) -> DataFrame:
    """Adds ``cell_row`` and ``cell_col`` of the nearest centre in a grid of hexagons ``across`` metres wide.

    Centres of odd rows are shifted by half a hexagon.  The nearest centre is in the row below the point or in the one above.
    """
    rise = across * 3**0.5 / 2

    def centre(row):
        shift = F.pmod(row, F.lit(2)) * across / 2
        col = F.round((F.col("easting") - shift) / across).cast("long")
        away = F.pow(col * across + shift - F.col("easting"), F.lit(2.0)) + F.pow(row * rise - F.col("northing"), F.lit(2.0))
        return F.struct(away.alias("away"), row.alias("row"), col.alias("col"))

    below = F.floor(F.col("northing") / rise).cast("long")
    nearest = F.least(centre(below), centre(below + 1))
    return points.withColumn("_hexagon", nearest).withColumns({"cell_row": F.col("_hexagon.row"), "cell_col": F.col("_hexagon.col")}).drop("_hexagon")


def evenly_spread_checklists(lists: DataFrame) -> DataFrame:
    """One of the ``lists`` per hexagon, year and week: ``cell_row, cell_col, cyear, week, lists, group_id``.

    ``lists`` has one row per checklist with ``group_id, cyear, day, easting, northing``.  The pick goes by a hash of the key, so it is
    even-handed and the same on every run.
    """
    week = F.floor((F.col("day") - 1) / 7).cast("int") + 1
    return with_hexagon(lists).withColumn("week", week).groupBy("cell_row", "cell_col", "cyear", "week").agg(
        F.count("*").alias("lists"), F.min_by("group_id", F.struct(F.xxhash64("group_id"), "group_id")).alias("group_id")
    )


def abundance_intervals(totals: DataFrame, resamples: int = RESAMPLES) -> DataFrame:
    """The mean of the checklist totals per site and guild, with the range that holds 95 % of resampled means.

    A resample draws as many totals as there are, with replacement.  How often each distinct total is drawn follows a multinomial
    distribution, so work grows with the distinct totals of a site, not with its checklists.  NULL totals
    are left out.  Draws are seeded by site and guild: another run gives the same range.
    """
    sizes = totals.where("total is not null").groupBy("wetland_buffer_id", "metric", "total").agg(F.count("*").alias("lists"))
    sizes = sizes.withColumn("seed", F.crc32(F.concat_ws("|", F.col("wetland_buffer_id").cast("string"), "metric")))

    def resample(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("total")
        value, count = pdf["total"].to_numpy(float), pdf["lists"].to_numpy()
        n, mean = int(count.sum()), float(value @ count / count.sum())
        low = high = mean
        if len(value) > 1:
            rng = np.random.default_rng(int(pdf["seed"].iloc[0]))
            chunk = max(1, 2_000_000 // len(value))
            drawn = [rng.multinomial(n, count / n, min(chunk, resamples - at)) @ value / n for at in range(0, resamples, chunk)]
            low, high = np.quantile(np.concatenate(drawn), [0.025, 0.975], method="inverted_cdf")
        site, metric = pdf["wetland_buffer_id"].iloc[0], pdf["metric"].iloc[0]
        return pd.DataFrame({"wetland_buffer_id": [site], "metric": [metric], "lists": [n], "mean": [mean], "low": [low], "high": [high]})

    schema = "wetland_buffer_id long, metric string, lists long, mean double, low double, high double"
    return sizes.groupBy("wetland_buffer_id", "metric").applyInPandas(resample, schema)
