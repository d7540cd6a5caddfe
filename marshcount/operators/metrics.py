"""Per-site biodiversity measures: guild richness and abundance, species frequency and abundance.

Each measure filters the site observations differently:

=================  ========  ======  =========  =======
measure            complete  recent  countable  numeric
=================  ========  ======  =========  =======
guild richness     no        yes     yes        no
guild abundance    yes       yes     yes        yes
species frequency  yes       yes     no         no
species abundance  yes       yes     no         yes
=================  ========  ======  =========  =======

Every guild is labelled in one pass (one output row per observation and
guild it belongs to), so the five guilds cost one aggregation, not five.
Means skip no values silently: a count that is not a number makes the
checklist total and the site mean NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marshcount.config import (
    ALWAYS_COUNTABLE_NAMES,
    COUNTABLE_CATEGORIES,
    FOCAL_SPECIES,
    GUILDS,
    PRESENT_TOKEN,
    RECENT_AFTER_YEAR,
    TOTAL_GUILD,
)
from marshcount.operators.effort import complete_recent, keep_recent
from marshcount.operators.observations import distinct_count
from marshcount.operators.tagging import COPIES


def keep_countable_taxa(
    obs: DataFrame,
    categories: tuple[str, ...] = COUNTABLE_CATEGORIES,
    extra_names: tuple[str, ...] = ALWAYS_COUNTABLE_NAMES,
) -> DataFrame:
    """Full species and identifiable forms, plus the named taxa in any category (exact text)."""
    return obs.where(F.col("category").isin(*categories) | F.col("common_name").isin(*extra_names))


def keep_numeric_counts(obs: DataFrame) -> DataFrame:
    """Drops absent and "present, not counted" counts; adds ``count_value``.

    Other text that is not a number stays as a row with NULL ``count_value``,
    so every sum or mean it enters becomes NULL.
    """
    c = F.col("observation_count")
    return obs.where(c.isNotNull() & (c != PRESENT_TOKEN)).withColumn("count_value", c.try_cast("double"))


def null_if_any_null(agg: Column, value: Column) -> Column:
    """The aggregate, or NULL when any input value is NULL."""
    return F.when(F.count(F.lit(1)) == F.count(value), agg)


def rounded_mean(value: Column) -> Column:
    """Mean rounded to a whole number, halves to even; NULL when any value is NULL."""
    return null_if_any_null(F.bround(F.avg(value), 0), value)


def guild_label_array(guilds=GUILDS, order_col: str = "taxon_order") -> Column:
    """Array of every guild label an order belongs to, the total guild first."""
    order = F.col(order_col)
    labels = [F.lit(TOTAL_GUILD)] + [F.when(order.isin(*orders), F.lit(label)) for label, orders in guilds]
    return F.array_compact(F.array(*labels))


def with_guilds(obs: DataFrame, guilds=GUILDS) -> DataFrame:
    """One row per observation and guild label, in ``metric``."""
    return obs.withColumn("metric", F.explode(guild_label_array(guilds)))


def keep_focal_species(df: DataFrame, species: tuple[str, ...] = FOCAL_SPECIES, name_col: str = "common_name") -> DataFrame:
    """Rows of the focal species (exact names); the name becomes ``metric``."""
    return df.where(F.col(name_col).isin(*species)).withColumnRenamed(name_col, "metric")


def guild_richness(
    tagged: DataFrame,
    guilds=GUILDS,
    after_year: int = RECENT_AFTER_YEAR,
    categories: tuple[str, ...] = COUNTABLE_CATEGORIES,
    extra_names: tuple[str, ...] = ALWAYS_COUNTABLE_NAMES,
) -> DataFrame:
    """``richness``: distinct countable names per site and guild, complete or not.

    ``tagged`` is site observations with taxonomy columns.
    """
    rows = keep_countable_taxa(keep_recent(tagged, after_year), categories, extra_names)
    return (
        with_guilds(rows, guilds)
        .groupBy("wetland_buffer_id", "metric")
        .agg(distinct_count(F.col("common_name")).alias("richness"))
    )


def checklist_totals(
    tagged: DataFrame,
    guilds=GUILDS,
    after_year: int = RECENT_AFTER_YEAR,
    categories: tuple[str, ...] = COUNTABLE_CATEGORIES,
    extra_names: tuple[str, ...] = ALWAYS_COUNTABLE_NAMES,
    also_by: tuple[str, ...] = (),
) -> DataFrame:
    """``total``: summed numeric counts per site, guild and checklist, and by the columns ``also_by``.

    Every observer copy of a shared checklist and every wetland repeat adds
    in; rows that keep their wetlands as a list count once per wetland.  NULL
    when any summed count is not a number.
    """
    rows = keep_numeric_counts(keep_countable_taxa(complete_recent(tagged, after_year), categories, extra_names))
    v = F.col("count_value") * F.col(COPIES) if COPIES in tagged.columns else F.col("count_value")
    return (
        with_guilds(rows, guilds)
        .groupBy("wetland_buffer_id", "metric", "group_id", *also_by)
        .agg(null_if_any_null(F.sum(v), v).alias("total"))
    )


def guild_abundance(totals: DataFrame) -> DataFrame:
    """``count``: rounded mean of checklist totals per site and guild.

    Only checklists with a numeric record of the guild take part; no zeros
    are filled in.
    """
    return totals.groupBy("wetland_buffer_id", "metric").agg(rounded_mean(F.col("total")).alias("count"))


def first_numeric_record(site_obs: DataFrame, after_year: int = RECENT_AFTER_YEAR) -> DataFrame:
    """The first numeric record of each name on each checklist (complete, recent rows).

    Rows repeated per wetland share ``src_order`` and collapse to one.
    """
    rows = keep_numeric_counts(complete_recent(site_obs, after_year))
    first = rows.groupBy("group_id", "common_name").agg(
        F.min_by(
            F.struct("src_order", "wetland_buffer_id", "observation_count", "count_value"), F.col("src_order")
        ).alias("_f")
    )
    return first.select(
        "group_id",
        "common_name",
        F.col("_f.src_order").alias("src_order"),
        F.col("_f.wetland_buffer_id").alias("wetland_buffer_id"),
        F.col("_f.observation_count").alias("observation_count"),
        F.col("_f.count_value").alias("count_value"),
    )


def site_name_abundance(first: DataFrame) -> DataFrame:
    """``count``: rounded mean of first records per site and name."""
    return first.groupBy("wetland_buffer_id", "common_name").agg(
        rounded_mean(F.col("count_value")).alias("count")
    )


def site_species_abundance(first: DataFrame, species: tuple[str, ...] = FOCAL_SPECIES) -> DataFrame:
    """Rounded mean count per site and focal species."""
    focal = keep_focal_species(first, species)
    return focal.groupBy("wetland_buffer_id", "metric").agg(rounded_mean(F.col("count_value")).alias("count"))


def _name_lists(rows: DataFrame) -> DataFrame:
    return rows.groupBy("wetland_buffer_id", "common_name").agg(
        distinct_count(F.col("group_id")).alias("_lists")
    )


def _site_lists(rows: DataFrame) -> DataFrame:
    return rows.groupBy("wetland_buffer_id").agg(distinct_count(F.col("group_id")).alias("_n"))


def site_name_frequency(site_obs: DataFrame, after_year: int = RECENT_AFTER_YEAR) -> DataFrame:
    """``freq``: share of a site's complete recent checklists reporting each name."""
    rows = complete_recent(site_obs, after_year)
    return (
        _name_lists(rows)
        .join(_site_lists(rows), "wetland_buffer_id")
        .select("wetland_buffer_id", "common_name", (F.col("_lists") / F.col("_n")).alias("freq"))
    )


def site_species_frequency(
    site_obs: DataFrame, species: tuple[str, ...] = FOCAL_SPECIES, after_year: int = RECENT_AFTER_YEAR
) -> DataFrame:
    """Per site and focal species, checklists reporting it over all the site's checklists.

    The denominator is taken before the species filter; the ratio is named
    ``richness`` because it shares that report column with guild counts.
    """
    rows = complete_recent(site_obs, after_year)
    focal = _name_lists(rows.where(F.col("common_name").isin(*species)))
    return (
        focal.join(_site_lists(rows), "wetland_buffer_id")
        .select(
            "wetland_buffer_id",
            F.col("common_name").alias("metric"),
            (F.col("_lists") / F.col("_n")).alias("richness"),
        )
    )
