"""Change over the years in how often species are reported, at equal list length.

Long checklists report more species, and lists have become shorter or longer over the years.
List-length analysis fits, per year, how the chance of reporting a species rises with
the length of the list, and compares years at one common length.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marshcount.config import FOCAL_SPECIES
from marshcount.operators.effort import keep_complete
from marshcount.plans.workspace import cut_lineage


def list_length_counts(site_obs: DataFrame, species: tuple[str, ...] = FOCAL_SPECIES) -> DataFrame:
    """``lists`` and ``reported`` per year, species and list length, over complete checklists.

    Flags per checklist, then sums per length: each step combines rows per task first, and what is
    left has a row per length that occurs, however many checklists there are.
    """
    rows = keep_complete(site_obs).where(F.col("year").isNotNull() & F.col("group_id").isNotNull())
    flags = [F.max((F.col("common_name").eqNullSafe(s)).cast("long")).alias(f"s{i}") for i, s in enumerate(species)]
    lists = rows.groupBy("group_id", "year").agg(F.max("no_sp").alias("no_sp"), *flags)
    sums = lists.groupBy("year", "no_sp").agg(F.count("*").alias("lists"), *[F.sum(f"s{i}").alias(f"s{i}") for i in range(len(species))])
    named = F.array(*[F.struct(F.lit(s).alias("common_name"), F.col(f"s{i}").alias("reported")) for i, s in enumerate(species)])
    return sums.select("year", "no_sp", "lists", F.inline(named))


def has_finite_fit(x: np.ndarray, reported: np.ndarray, others: np.ndarray) -> bool:
    """Whether the lengths of reporting and other lists overlap, so that no step at one length parts them."""
    yes, no = x[reported > 0], x[others > 0]
    return len(yes) > 0 and len(no) > 0 and yes.min() < no.max() and no.min() < yes.max()


def logistic_line(x: np.ndarray, reported: np.ndarray, others: np.ndarray) -> tuple[float, float]:
    """Intercept and slope of the maximum-likelihood logistic fit to counts at ``x``.

    Newton's method, halving a step that lowers the likelihood; the likelihood is concave,
    so this ends at its maximum where one exists.
    """
    design = np.stack([np.ones_like(x), x])
    total = reported + others

    def likelihood(beta: np.ndarray) -> float:
        z = beta @ design
        return float(-(reported * np.logaddexp(0, -z) + others * np.logaddexp(0, z)).sum())

    beta = np.array([np.log(reported.sum() / others.sum()), 0.0])
    best = likelihood(beta)
    for _ in range(200):
        p = 1 / (1 + np.exp(-(beta @ design)))
        step = np.linalg.solve((design * (total * p * (1 - p))) @ design.T, design @ (reported - total * p))
        while (found := likelihood(beta + step)) < best - 1e-12 * abs(best):
            step /= 2
        beta, best = beta + step, found
        if np.abs(step).max() < 1e-12 * (1 + np.abs(beta).max()):
            break
    return float(beta[0]), float(beta[1])


def list_length_trend(site_obs: DataFrame, species: tuple[str, ...] = FOCAL_SPECIES) -> DataFrame:
    """Per year and species: lists, lists reporting it, and its reporting rate at the mean log list length.

    ``slope`` says how the log odds of a report rise with the log of the list length.
    Slope and ``adjusted_freq`` are NULL where the likelihood has no maximum: no list or every list reports
    the species, or the reporting lists are all at least (or at most) as long as the others.
    """
    counts = cut_lineage(list_length_counts(site_obs, species))
    # every species has a row for each list, so the weighted mean over all rows is that over the lists
    mean = counts.agg(F.sum(F.col("lists") * F.ln("no_sp")) / F.sum("lists")).first()[0]

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        x = np.log(pdf["no_sp"].to_numpy(float)) - mean
        lists, reported = pdf["lists"].to_numpy(float), pdf["reported"].to_numpy(float)
        slope = rate = None
        if has_finite_fit(x, reported, lists - reported):
            at_mean, slope = logistic_line(x, reported, lists - reported)
            rate = 1 / (1 + np.exp(-at_mean))
        row = (pdf["common_name"].iloc[0], pdf["year"].iloc[0], int(lists.sum()), int(reported.sum()), slope, rate)
        return pd.DataFrame([row], columns=["common_name", "year", "lists", "reported", "slope", "adjusted_freq"])

    schema = "common_name string, year int, lists long, reported long, slope double, adjusted_freq double"
    return counts.groupBy("common_name", "year").applyInPandas(fit, schema)
