"""The yearly index on made-up checklist totals."""

import numpy as np
import pytest

from marshcount.operators.yearly_index import yearly_index

TOTALS = "wetland_buffer_id string, metric string, group_id string, year int, total double"


def _index(spark, cells):
    rows = [(site, metric, f"{i}", year, total) for i, (site, metric, year, total) in enumerate(cells)]
    got = yearly_index(spark.createDataFrame(rows, TOTALS)).collect()
    return {(r.metric, r.year): (r.sites, r["index"]) for r in got}


def test_a_rich_site_that_joins_later_is_no_trend(spark):
    """Numbers double from 2015 to 2016 at both old sites; the new site has a hundred times as many."""
    got = _index(spark, [
        ("a", "total", 2015, 1.0), ("a", "total", 2015, 3.0), ("b", "total", 2015, 5.0),
        ("a", "total", 2016, 4.0), ("b", "total", 2016, 10.0), ("c", "total", 2016, 500.0),
        ("c", "total", 2017, 250.0), ("c", "total", 2017, None), ("a", "total", 2017, 0.0),
        ("z", "total", 2019, 7.0), ("z", "ducks", 2019, 7.0), ("z", "ducks", 2018, 14.0),
    ])
    assert {k: n for k, (n, _) in got.items()} == {
        ("total", 2015): 2, ("total", 2016): 3, ("total", 2017): 1, ("total", 2019): 1, ("ducks", 2018): 1, ("ducks", 2019): 1
    }
    assert [got["total", y][1] for y in (2015, 2016, 2017)] == pytest.approx([1, 2, 1])
    assert got["total", 2019][1] is None and got["ducks", 2019][1] == pytest.approx(0.5)
    assert _index(spark, [("a", "total", 2015, None)]) == {}


def test_fitted_values_keep_site_sums_and_year_sums(spark):
    """Equals repeated scaling of rows and columns, the plain way to such a fit."""
    draw = np.random.default_rng(2)
    value = np.exp(draw.normal(2, 1.5, (40, 7))) * (draw.random((40, 7)) < 0.5)
    value[0] = 1.0
    fitted = (value > 0).astype(float)
    fitted = fitted[value.sum(axis=1) > 0]
    value = value[value.sum(axis=1) > 0]
    for _ in range(5000):
        fitted *= (value.sum(axis=1) / fitted.sum(axis=1))[:, None]
        fitted *= value.sum(axis=0) / fitted.sum(axis=0)
    got = _index(spark, [(f"s{i}", "total", 2015 + j, float(value[i, j])) for i, j in np.argwhere(value).tolist()])
    assert [got["total", 2015 + j][1] for j in range(7)] == pytest.approx(list(fitted[0] / fitted[0, 0]), rel=1e-9)
