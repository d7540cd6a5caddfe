"""Sampling effort: how many checklists support each year, site and name.

All counts are exact distinct counts of ``group_id``.  Spark aggregates them
in two steps (distinct pairs first, partially combined on every task), so a
site or year holding a large share of all rows is still spread over many
tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marshcount.config import MIN_CHECKLISTS, RECENT_AFTER_YEAR
from marshcount.operators.observations import distinct_count
from marshcount.operators.ordering import with_position
from marshcount.plans.workspace import cut_lineage
from marshcount.sources.taxonomy import broadcast_if_small


def keep_complete(obs: DataFrame) -> DataFrame:
    """Rows from complete checklists (every detected species reported)."""
    return obs.where(F.col("all_species_reported") == 1)


def keep_recent(obs: DataFrame, after_year: int = RECENT_AFTER_YEAR) -> DataFrame:
    """Rows with season year strictly after ``after_year``; unknown years are dropped."""
    return obs.where(F.col("year") > after_year)


def complete_recent(obs: DataFrame, after_year: int = RECENT_AFTER_YEAR) -> DataFrame:
    """The rows every effort and frequency measure is based on."""
    return keep_recent(keep_complete(obs), after_year)


def effort_by_year(site_obs: DataFrame) -> DataFrame:
    """``n``: complete checklists inside sites, per season year (NULL year is a group)."""
    return keep_complete(site_obs).groupBy("year").agg(distinct_count(F.col("group_id")).alias("n"))


def effort_by_site(site_obs: DataFrame, after_year: int = RECENT_AFTER_YEAR) -> DataFrame:
    """``n``: complete recent checklists per site."""
    return (
        complete_recent(site_obs, after_year)
        .groupBy("wetland_buffer_id")
        .agg(distinct_count(F.col("group_id")).alias("n"))
    )


def well_sampled_sites(effort: DataFrame, min_checklists: int = MIN_CHECKLISTS) -> DataFrame:
    """Sites with at least ``min_checklists`` checklists (inclusive)."""
    return effort.where(F.col("n") >= min_checklists)


def _with_constant_key(df: DataFrame) -> DataFrame:
    return df.withColumn("_all", F.lit(0))


def total_checklists(rows: DataFrame) -> DataFrame:
    """One row: ``lists``, the number of distinct checklists among ``rows``."""
    return rows.agg(distinct_count(F.col("group_id")).alias("lists"))


def with_total_checklists(rows: DataFrame) -> DataFrame:
    """Every row with ``lists``, the table-wide checklist count.

    The one-row total is broadcast and joined on a constant key, never
    computed by a window over the whole table.
    """
    total = _with_constant_key(total_checklists(rows))
    return _with_constant_key(rows).join(F.broadcast(total), "_all").drop("_all")


def site_checklists(rows: DataFrame) -> DataFrame:
    """``lists`` per site."""
    return rows.groupBy("wetland_buffer_id").agg(distinct_count(F.col("group_id")).alias("lists"))


def with_site_checklists(rows: DataFrame) -> DataFrame:
    """Every row with ``lists``, its site's checklist count.

    The counts are broadcast if few, so a site with a large share of all rows stays spread over tasks.
    """
    counts = broadcast_if_small(cut_lineage(site_checklists(rows)))
    return rows.join(counts, "wetland_buffer_id", "left")


def species_frequency(site_obs: DataFrame, after_year: int = RECENT_AFTER_YEAR) -> DataFrame:
    """``freq``: share of all complete recent site checklists reporting each name."""
    rows = complete_recent(site_obs, after_year)
    per_name = _with_constant_key(
        rows.groupBy("common_name").agg(distinct_count(F.col("group_id")).alias("_lists"))
    )
    total = _with_constant_key(total_checklists(rows))
    return (
        per_name.join(F.broadcast(total), "_all")
        .select("common_name", (F.col("_lists") / F.col("lists")).alias("freq"))
    )


def effort_by_year_ranked(effort: DataFrame) -> DataFrame:
    """Years from most to fewest checklists; ties by year, unknown year last."""
    ranked = with_position(effort, [F.desc("n"), F.asc_nulls_last("year")])
    return ranked.select("position", "year", "n")


def effort_by_site_ranked(effort: DataFrame) -> DataFrame:
    """Sites from most to fewest checklists; ties by site id."""
    ranked = with_position(effort, [F.desc("n"), F.asc_nulls_last("wetland_buffer_id")])
    return ranked.select("position", "wetland_buffer_id", "n")


def species_frequency_ranked(freq: DataFrame) -> DataFrame:
    """Names from most to least frequently reported; ties by name, unknown name last."""
    ranked = with_position(freq, [F.desc("freq"), F.asc_nulls_last("common_name")])
    return ranked.select("position", "common_name", "freq")
