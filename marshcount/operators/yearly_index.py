"""Yearly index of bird numbers over all sites.

Which sites are visited changes from year to year, so the plain yearly mean rises when
a rich site joins.  The index fits every site's usual numbers together with a factor per year, and
compares the years by their factors.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marshcount.plans.workspace import cut_lineage


def linked_years(year_sets: list[set[int]], start: int) -> list[int]:
    """The years that sites link to ``start``, directly or through other years."""
    found, fresh = {start}, {start}
    while fresh:
        fresh = set().union(*(years for years in year_sets if years & fresh)) - found
        found |= fresh
    return sorted(found)


def year_factors(seen: np.ndarray, site_sums: np.ndarray, year_sums: np.ndarray) -> np.ndarray:
    """Year factors, the first being 1, of the fit that keeps all site sums and year sums.

    ``seen`` says which years (columns) each group of sites has.  Site factors follow from the year factors,
    so only those are sought: their logarithms minimise a convex function, by Newton's
    method with halved steps.
    """
    total = site_sums.sum()
    site_sums, year_sums = site_sums / total, year_sums / total

    def excess(logs: np.ndarray) -> float:
        top = logs.max()
        return float(site_sums @ (np.log(seen @ np.exp(logs - top)) + top) - year_sums @ logs)

    logs = np.log(year_sums / year_sums[0])
    for _ in range(500):
        share = seen * np.exp(logs - logs.max())
        share /= share.sum(axis=1, keepdims=True)
        fitted = site_sums @ share
        curve = np.diag(fitted) - (share * site_sums[:, None]).T @ share
        step = np.zeros_like(logs)
        step[1:] = np.linalg.solve(curve[1:, 1:], (year_sums - fitted)[1:])
        before = excess(logs)
        while excess(logs + step) > before + 1e-14 * (1 + abs(before)):
            step /= 2
        logs = logs + step
        if np.abs(step).max(initial=0) < 1e-13 * (1 + np.abs(logs).max()):
            break
    return np.exp(logs)


def yearly_index(totals: DataFrame) -> DataFrame:
    """Per metric and year the ``sites`` with birds and the ``index``, which is 1 in the metric's earliest year.

    ``totals`` has a row per checklist: ``wetland_buffer_id, metric, year, total``.  A site's value in a
    year is the mean of its totals; NULL totals and values not above 0 take no part.  The index is NULL for years that
    no chain of shared sites links to the earliest.

    Sites seen in the same years have the same part in the fit, so they are added up first: a fit reads
    a row for each set of years that occurs, not for each site.
    """
    cells = totals.where(F.col("total").isNotNull()).groupBy("wetland_buffer_id", "metric", "year").agg(F.avg("total").alias("value"))
    cells = cut_lineage(cells.where(F.col("value") > 0))
    sites = cells.groupBy("wetland_buffer_id", "metric").agg(F.sort_array(F.collect_set("year")).alias("years"), F.sum("value").alias("value"))
    patterns = sites.groupBy("metric", "years").agg(F.sum("value").alias("value"))
    years = cells.groupBy("metric", "year").agg(F.count("*").alias("sites"), F.sum("value").alias("value"))

    def fit(patterns: pd.DataFrame, years: pd.DataFrame) -> pd.DataFrame:
        years = years.sort_values("year").set_index("year")
        sets = [set(map(int, p)) for p in patterns["years"]]
        linked = linked_years(sets, int(years.index[0]))
        inside = np.array([not s.isdisjoint(linked) for s in sets])
        seen = np.array([[float(y in s) for y in linked] for s, use in zip(sets, inside, strict=True) if use])
        factors = year_factors(seen, patterns["value"].to_numpy(float)[inside], years["value"][linked].to_numpy(float))
        years["index"] = pd.Series(factors, index=linked)
        return years.reset_index().assign(metric=patterns["metric"].iloc[0])[["metric", "year", "sites", "index"]]

    return patterns.groupBy("metric").cogroup(years.groupBy("metric")).applyInPandas(
        fit, "metric string, year int, sites long, index double"
    )
