"""Calendar columns derived from the observation date."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marshcount.config import MONTH_OFFSETS, SEASON_START_MONTH


def parse_date(c: Column) -> Column:
    """The date of ``yyyy-MM-dd`` text, or NULL for blank text, another layout or an impossible day.

    A cast is much faster than parsing by a pattern, but also takes shorter layouts and spaces.
    """
    dashes = (F.substring(c, 5, 1) == "-") & (F.substring(c, 8, 1) == "-")
    full = (F.length(c) == 10) & dashes & F.substring(c, 10, 1).between("0", "9")
    return F.when(full, c.try_cast("date"))


def fixed_day(date: Column, offsets: tuple[int, ...] = MONTH_OFFSETS) -> Column:
    """Day of year on a 365-day calendar: 29 February and 1 March are both 60."""
    table = F.array(*[F.lit(o) for o in offsets])
    return (F.dayofmonth(date) + F.element_at(table, F.month(date))).cast("int")


def season_year(month: Column, cyear: Column, start_month: int = SEASON_START_MONTH) -> Column:
    """Season year labelled by its starting calendar year."""
    return F.when(month >= start_month, cyear).otherwise(cyear - 1).cast("int")


def with_date_parts(obs: DataFrame, date_col: str = "observation_date") -> DataFrame:
    """Adds calendar ``month`` and ``cyear``; both NULL for an invalid date."""
    date = parse_date(F.col(date_col))
    return obs.withColumn("month", F.month(date).cast("int")).withColumn(
        "cyear", F.year(date).cast("int")
    )


def with_fixed_day(obs: DataFrame, date_col: str = "observation_date") -> DataFrame:
    """Adds ``day``, the day of year on a calendar without leap days."""
    return obs.withColumn("day", fixed_day(parse_date(F.col(date_col))))


def with_season_year(obs: DataFrame, start_month: int = SEASON_START_MONTH) -> DataFrame:
    """Adds ``year``, the season year; needs ``month`` and ``cyear``."""
    return obs.withColumn("year", season_year(F.col("month"), F.col("cyear"), start_month))
