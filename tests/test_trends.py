"""Reporting rates at equal list length, on made-up checklists."""

import os

import numpy as np
import pytest

from marshcount.operators.trends import list_length_trend

OBS = "group_id string, year int, no_sp long, common_name string, all_species_reported int"


def _lists(year, no_sp, lists, reported, name="Gadwall"):
    """``lists`` checklists of one length, the first ``reported`` of them with the species."""
    seen = [(f"{year}-{no_sp}-{i}", year, no_sp, name if i < reported else "House Crow", 1) for i in range(lists)]
    return seen + [(g, y, n, "Mallard", c) for g, y, n, _, c in seen]


def _logit(p):
    return np.log(p / (1 - p))


def test_two_lengths_are_fitted_exactly(spark):
    """With two lengths the line passes through both observed shares, 1/4 and 2/3."""
    rows = _lists(2020, 10, 8, 2) + _lists(2020, 40, 6, 4)
    rows += [("incomplete", 2020, 10, "Gadwall", 0), ("undated", None, 10, "Gadwall", 1), (None, 2020, 10, "Gadwall", 1)]
    (got,) = list_length_trend(spark.createDataFrame(rows, OBS), ("Gadwall",)).collect()
    slope = (_logit(2 / 3) - _logit(1 / 4)) / np.log(4)
    mean = (8 * np.log(10) + 6 * np.log(40)) / 14
    at_mean = 1 / (1 + np.exp(-(_logit(1 / 4) + slope * (mean - np.log(10)))))
    assert (got.common_name, got.year, got.lists, got.reported) == ("Gadwall", 2020, 14, 6)
    assert (got.slope, got.adjusted_freq) == (pytest.approx(slope), pytest.approx(at_mean))


def test_no_line_without_an_overlap_of_lengths(spark):
    cases = {
        2001: _lists(2001, 5, 3, 0), 2002: _lists(2002, 5, 3, 3),
        2003: _lists(2003, 5, 3, 0) + _lists(2003, 9, 3, 2), 2004: _lists(2004, 5, 3, 1) + _lists(2004, 9, 3, 0),
        2005: _lists(2005, 5, 4, 2),
        2006: _lists(2006, 5, 3, 1) + _lists(2006, 9, 3, 1),
    }
    found = list_length_trend(spark.createDataFrame(sum(cases.values(), []), OBS), ("Gadwall", "Garganey")).collect()
    assert {r.year for r in found if r.common_name == "Gadwall" and r.slope is not None} == {2006}
    assert all(r.reported == 0 and r.adjusted_freq is None for r in found if r.common_name == "Garganey")
    assert len(found) == 12


def test_sample_fits_are_at_the_maximum(spark, data_dir):
    """At the maximum, observed and fitted reports agree in number and in summed log length, list by list."""
    from marshcount.plans import queries as Q

    root = os.path.join(data_dir, "sf0.001")
    rows = Q.site_observations(spark, root).where("all_species_reported = 1 and year is not null and group_id is not null").toPandas()
    lists = rows.groupby(["group_id", "year"], as_index=False)["no_sp"].first()
    lists["x"] = np.log(lists["no_sp"].astype(float)) - np.log(lists["no_sp"].astype(float)).mean()
    fitted = 0
    for r in Q.list_length_trend(spark, root).collect():
        of_year = lists[lists["year"] == r.year]
        with_name = rows[(rows["year"] == r.year) & (rows["common_name"] == r.common_name)]["group_id"]
        seen = of_year["group_id"].isin(with_name).to_numpy(float)
        assert (r.lists, r.reported) == (len(seen), seen.sum())
        if r.slope is not None:
            x = of_year["x"].to_numpy()
            missing = seen - 1 / (1 + np.exp(-(_logit(r.adjusted_freq) + r.slope * x)))
            assert abs(missing.sum()) < 1e-8 and abs((missing * x).sum()) < 1e-8
            fitted += 1
    assert fitted > 50
