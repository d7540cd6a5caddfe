"""Comparisons between sites and between guilds, on top of the report's measures.

All take tagged site observations, or tables derived from them.  Repeated rows and
checklists that lie in several wetlands change none of the results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marshcount.config import GUILDS, MIN_CHECKLISTS, RECENT_AFTER_YEAR, guild_names
from marshcount.operators.effort import complete_recent, keep_recent
from marshcount.operators.metrics import keep_countable_taxa, with_guilds
from marshcount.operators.observations import distinct_count
from marshcount.sources.taxonomy import broadcast_if_small


def migratory_status_summary(site_obs: DataFrame, taxonomy: DataFrame, after_year: int = RECENT_AFTER_YEAR) -> DataFrame:
    """``richness``: distinct countable names per site and migratory status.

    Names that the taxonomy lacks, or lists without a status, share the NULL status; a
    name listed with two statuses counts in both.
    """
    rows = keep_countable_taxa(keep_recent(site_obs, after_year))
    names = rows.select("wetland_buffer_id", "common_name").distinct()
    statuses = broadcast_if_small(taxonomy.select("common_name", "migratory_status").distinct())
    return (
        names.join(statuses, "common_name", "left")
        .groupBy("wetland_buffer_id", "migratory_status")
        .agg(F.count("*").alias("richness"))
    )


def one_percent_sites(abundance: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Sites where a name's rounded mean count reaches its 1% population estimate.

    A site that regularly holds one percent of a population counts as
    internationally important for it.
    """
    estimates = broadcast_if_small(taxonomy.select("common_name", "one_percent_estimate").distinct())
    return (
        abundance.join(estimates, "common_name")
        .where(F.col("count") >= F.col("one_percent_estimate"))
        .select("wetland_buffer_id", "common_name", "count", "one_percent_estimate")
    )


def folded_name(name: Column) -> Column:
    """The name without outer spaces, a final bracketed form and the case of A to Z; NULL if nothing is left."""
    plain = F.rtrim(F.regexp_replace(F.trim(name), r"\([^(]*\)\z", ""))
    folded = F.translate(plain, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.when(folded != "", folded)


def taxonomy_gaps(site_obs: DataFrame, taxonomy: DataFrame, after_year: int = RECENT_AFTER_YEAR) -> DataFrame:
    """Countable names that the taxonomy lacks, how often they occur, and the name probably meant."""
    rows = keep_countable_taxa(keep_recent(site_obs, after_year)).where(F.col("common_name").isNotNull())
    known = broadcast_if_small(taxonomy.select("common_name").distinct())
    missing = rows.join(known, "common_name", "left_anti").groupBy("common_name").agg(
        F.count_distinct("src_order").alias("observations"), F.count_distinct("group_id").alias("checklists")
    )
    meant = taxonomy.groupBy(folded_name(F.col("common_name")).alias("folded")).agg(F.min("common_name").alias("suggested_name"))
    return (
        missing.withColumn("folded", folded_name(F.col("common_name")))
        .join(broadcast_if_small(meant), "folded", "left")
        .select("common_name", "observations", "checklists", "suggested_name")
    )


def effort_corrected_richness(
    site_obs: DataFrame,
    selected: DataFrame,
    taxonomy: DataFrame,
    lists: int = MIN_CHECKLISTS,
    guilds=GUILDS,
    after_year: int = RECENT_AFTER_YEAR,
) -> DataFrame:
    """Richness per site and guild at equal effort, and the estimated true richness.

    ``rarefied`` is the number of names to expect in ``lists`` of the site's ``n`` complete
    checklists; ``estimated`` adds the names probably missed (bias-corrected Chao2).  ``selected``
    holds ``wetland_buffer_id`` and ``n``, which must be at least ``lists``.
    """
    rows = keep_countable_taxa(complete_recent(site_obs, after_year))
    used = rows.groupBy("wetland_buffer_id", "common_name").agg(distinct_count(F.col("group_id")).alias("k"))
    orders = broadcast_if_small(taxonomy.select("common_name", "taxon_order").distinct())
    labelled = with_guilds(used.join(orders, "common_name", "left"), guilds)
    labelled = labelled.select("wetland_buffer_id", "metric", "common_name", "k").distinct()
    n, k = F.col("n"), F.col("k")
    missed = F.aggregate(
        F.sequence(F.lit(0), F.lit(lists - 1)), F.lit(1.0), lambda p, i: p * F.greatest(F.lit(0), n - k - i) / (n - i)
    )
    once, twice = F.count_if(k == 1), F.count_if(k == 2)
    unseen = (n - 1) / n * once * (once - 1) / (2 * (twice + 1))
    return (
        labelled.join(broadcast_if_small(selected.select("wetland_buffer_id", "n")), "wetland_buffer_id")
        .groupBy("wetland_buffer_id", "metric", "n")
        .agg(F.count("*").alias("observed"), F.sum(1 - missed).alias("rarefied"), (F.count("*") + unseen).alias("estimated"))
    )


def area_scaling(report: DataFrame, guilds=GUILDS) -> DataFrame:
    """Least-squares lines of log count and log richness over log area, per guild of the site report.

    Sites without a positive area or value give no point; fewer than two distinct areas give no line.
    """
    values = F.explode(F.create_map(F.lit("count"), F.col("count"), F.lit("richness"), F.col("richness")))
    points = report.where(F.col("metric").isin(*guild_names(guilds))).select("metric", "area", values.alias("measure", "value"))
    points = points.where("area > 0 and value > 0").withColumns({"x": F.log10("area"), "y": F.log10("value")})
    sloped, varied = F.min("area") < F.max("area"), F.min("value") < F.max("value")
    return points.groupBy("metric", "measure").agg(
        F.count("*").alias("sites"),
        F.when(sloped, F.regr_slope("y", "x")).alias("exponent"),
        F.when(sloped, F.regr_intercept("y", "x")).alias("intercept"),
        F.when(sloped & varied, F.regr_r2("y", "x")).alias("r2"),
    )
