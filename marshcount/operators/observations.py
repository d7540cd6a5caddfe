"""Cleaning the export into the observation table, and per-checklist views of it.

A checklist is one outing.  Observers who share an outing each submit a copy
with the same group identifier, and those copies collapse to one ``group_id``.
"First" always means file order, read from ``src_order``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marshcount.config import ESCAPEE_CODES, SEASON_START_MONTH
from marshcount.functions.calendar import with_date_parts, with_fixed_day, with_season_year
from marshcount.sources.export import ORDER_COLUMN

# Columns kept from the export for analysis, in table order.
PROJECTED_COLUMNS: tuple[str, ...] = (
    "src_order",
    "category",
    "common_name",
    "scientific_name",
    "observation_count",
    "locality_id",
    "locality_type",
    "district",
    "latitude",
    "longitude",
    "time_observations_started",
    "observer_id",
    "protocol_type",
    "duration_minutes",
    "effort_distance_km",
    "all_species_reported",
    "group_id",
    "sampling_event_identifier",
)

# Columns of the clean observation table, in table order.
CLEAN_COLUMNS: tuple[str, ...] = PROJECTED_COLUMNS + ("month", "day", "cyear", "year", "no_sp")

# Columns whose values differ between the records of one checklist.
RECORD_COLUMNS: tuple[str, ...] = ("src_order", "category", "observation_count", "common_name", "scientific_name")


def distinct_count(c: Column) -> Column:
    """Exact distinct count in which NULL is one more value."""
    return F.count_distinct(F.struct(c.alias("v")))


def join_on_group(left: DataFrame, right: DataFrame, how: str = "inner", key: str = "group_id") -> DataFrame:
    """Join on the checklist key, matching NULL keys to each other."""
    r = right.withColumnRenamed(key, "_rkey")
    joined = left.join(r, left[key].eqNullSafe(r["_rkey"]), how)
    return joined.drop("_rkey")


def keep_accepted(obs: DataFrame) -> DataFrame:
    """Records that were never reviewed, or were approved (NULL-aware OR)."""
    return obs.where((F.col("reviewed") == 0) | (F.col("approved") == 1))


def drop_escapees(obs: DataFrame, codes: tuple[str, ...] = ESCAPEE_CODES) -> DataFrame:
    """Drops escaped birds; a row with no exotic code is kept."""
    return obs.where(~F.coalesce(F.col("exotic_code").isin(*codes), F.lit(False)))


def with_checklist_key(obs: DataFrame) -> DataFrame:
    """``group_id``: the shared-outing identifier, else the observer's checklist id."""
    return obs.withColumn(
        "group_id", F.coalesce(F.col("group_identifier"), F.col("sampling_event_identifier"))
    )


def project_observations(obs: DataFrame) -> DataFrame:
    """The eighteen analysis columns, county renamed to district."""
    return obs.withColumnRenamed("county", "district").select(*PROJECTED_COLUMNS)


def list_lengths(obs: DataFrame) -> DataFrame:
    """``no_sp`` per checklist: distinct names, exact text, NULL counting once.

    A grouped aggregate (partial counts before the shuffle) rather than a
    window, so one very large checklist never has to sit in one task.
    """
    return obs.groupBy("group_id").agg(distinct_count(F.col("common_name")).alias("no_sp"))


def join_checklists(obs: DataFrame, checklists: DataFrame) -> DataFrame:
    """Adds the columns of ``checklists``, one row per ``group_id``, to every row of its checklist.

    The few checklists of a task are hashed, so its observations need no sort.  Columns that vary
    within a checklist go last: what neighbouring rows share then compresses well in the shuffle.
    """
    varying = [c for c in RECORD_COLUMNS if c in obs.columns]
    rows = obs.select(*[c for c in obs.columns if c not in varying], *varying)
    return join_on_group(rows, checklists.hint("shuffle_hash"), "left")


def with_list_length(obs: DataFrame) -> DataFrame:
    """Adds ``no_sp`` to every row of its checklist."""
    return join_checklists(obs, list_lengths(obs))


def clean_rows(
    export: DataFrame,
    escapee_codes: tuple[str, ...] = ESCAPEE_CODES,
    start_month: int = SEASON_START_MONTH,
) -> DataFrame:
    """Accepted, non-escapee records with checklist key and calendar columns, no list length yet."""
    return (
        export.transform(keep_accepted)
        .transform(lambda d: drop_escapees(d, escapee_codes))
        .transform(with_checklist_key)
        .transform(with_date_parts)
        .transform(with_fixed_day)
        .transform(lambda d: with_season_year(d, start_month))
        .withColumnRenamed("county", "district")
        .select(*PROJECTED_COLUMNS, "month", "day", "cyear", "year")
    )


def clean_observations(
    export: DataFrame,
    escapee_codes: tuple[str, ...] = ESCAPEE_CODES,
    start_month: int = SEASON_START_MONTH,
) -> DataFrame:
    """Normalised export to the clean observation table.

    Keeps accepted, non-escapee records (re-delivered copies included), adds
    the checklist key, calendar month, calendar year, 365-day day of year,
    season year and list length, and drops the columns no analysis reads.
    """
    rows = clean_rows(export, escapee_codes, start_month)
    return with_list_length(rows).select(*CLEAN_COLUMNS)


def first_per_checklist(obs: DataFrame, order: str = ORDER_COLUMN) -> DataFrame:
    """The row of each checklist with the smallest ``order`` value, all columns kept.

    ``min_by`` over a struct aggregates partially on each task before the
    shuffle, so a huge checklist costs one row per task, not a sort of all
    its rows.
    """
    others = [c for c in obs.columns if c != "group_id"]
    picked = obs.groupBy("group_id").agg(
        F.min_by(F.struct(*[F.col(c) for c in others]), F.col(order)).alias("_first")
    )
    return picked.select("group_id", *[F.col("_first")[c].alias(c) for c in others])


def checklist_locations(obs: DataFrame, order: str = ORDER_COLUMN, first_event: bool = False) -> DataFrame:
    """One location per checklist, from its first row in file order.

    Missing coordinates of that first row stay missing; no later row stands
    in.  With ``first_event`` the first row's checklist id is kept too, for
    rules that count one observer copy only.  Numeric values keep this a
    hash aggregate with partial results per task.
    """
    o = F.col(order)
    aggs = [F.min_by("longitude", o).alias("longitude"), F.min_by("latitude", o).alias("latitude")]
    if first_event:
        aggs.append(F.min_by("sampling_event_identifier", o).alias("first_event"))
    return obs.groupBy("group_id").agg(*aggs)


def checklist_summary(obs: DataFrame, order: str = ORDER_COLUMN, first_event: bool = False) -> DataFrame:
    """Per checklist, in one aggregation: list length ``no_sp`` and first-row location.

    Both measures group by ``group_id``, so one shuffle serves them; the
    distinct names are combined per task before it, which keeps a very
    large shared checklist from landing whole in one task.  With
    ``first_event`` the first row's checklist id is kept too.
    """
    o = F.col(order)
    aggs = [
        distinct_count(F.col("common_name")).alias("no_sp"),
        F.min_by("longitude", o).alias("longitude"),
        F.min_by("latitude", o).alias("latitude"),
    ]
    if first_event:
        aggs.append(F.min_by("sampling_event_identifier", o).alias("first_event"))
    return obs.groupBy("group_id").agg(*aggs)
