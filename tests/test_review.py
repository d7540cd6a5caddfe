"""Outlying counts, evenly spread checklists and uncertain means. All rows are made up for the test."""

import numpy as np
import pytest

from marshcount.operators import review as V


def test_counts_far_above_the_usual_are_listed(spark):
    """Of 20 counts, 19 are at most 3, so 3 is usual: 31 is unlikely, 30 is not."""
    counts = {"Gadwall": ["1", "2"] * 9 + ["3", "31"], "Garganey": ["1", "2"] * 9 + ["3", "30"], "Coot": ["1"] * 18 + ["900"]}
    rows = [(i, "g", name, 5, c) for name, cs in counts.items() for i, c in enumerate(cs)]
    rows += [(90 + i, "g", name, month, c) for i, (name, month, c) in enumerate(
        [("Gadwall", 5, "X"), ("Gadwall", 5, None), ("Gadwall", 5, "0"), ("Gadwall", 5, "NaN"), ("Gadwall", 5, "Infinity"), (None, 5, "999"), ("Gadwall", None, "999")])]
    clean = spark.createDataFrame(rows, "src_order long, group_id string, common_name string, month int, observation_count string")
    assert [tuple(r) for r in V.unlikely_counts(clean).collect()] == [(19, "g", "Gadwall", 5, 31.0, 3.0)]


def test_each_point_is_in_the_hexagon_with_the_nearest_centre(spark):
    points = np.random.default_rng(1).uniform(-2e4, 2e4, (400, 2)).tolist()
    found = V.with_hexagon(spark.createDataFrame([(i, *p) for i, p in enumerate(points)], "i int, easting double, northing double"))
    centres = [(5000 * c + 2500 * (r % 2), 2500 * 3**0.5 * r, r, c) for r in range(-9, 10) for c in range(-9, 10)]
    for row in found.collect():
        _, *cell = min((np.hypot(x - row.easting, y - row.northing), r, c) for x, y, r, c in centres)
        assert [row.cell_row, row.cell_col] == cell


def test_one_list_per_hexagon_and_week_whatever_the_order(spark):
    rows = [(f"g{i}", 2020, 1 + i % 21, 100.0 * (i % 3), 100.0) for i in range(315)] + [("other", 2020, 7, 2e4, 100.0)]
    lists = spark.createDataFrame(rows, "group_id string, cyear int, day int, easting double, northing double")
    found = V.evenly_spread_checklists(lists).collect()
    assert sorted((r.cell_col, r.week, r.lists) for r in found) == [(0, 1, 105), (0, 2, 105), (0, 3, 105), (4, 1, 1)]
    again = V.evenly_spread_checklists(lists.orderBy("day", "group_id").repartition(3)).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, found))


def test_ranges_hold_the_resampled_means(spark):
    """Of two totals, both draws are the smaller one in a quarter of the resamples, so the range is all of it."""
    cases = {"pair": [1.0, 3.0], "single": [4.0], "equal": [2.0] * 5, "many": [float(x) for x in range(400)], "none": [None], "some": [None, 5.0]}
    rows = [(1, metric, str(i), total) for metric, totals in cases.items() for i, total in enumerate(totals)]
    totals = spark.createDataFrame(rows, "wetland_buffer_id long, metric string, group_id string, total double")
    found = {r.metric: tuple(r)[2:] for r in V.abundance_intervals(totals).collect()}
    many = found.pop("many")
    assert found == {"pair": (2, 2.0, 1.0, 3.0), "single": (1, 4.0, 4.0, 4.0), "equal": (5, 2.0, 2.0, 2.0), "some": (1, 5.0, 5.0, 5.0)}
    spread = 1.96 * np.std(range(400)) / 20
    assert many[:2] == (400, 199.5) and many[2:] == (pytest.approx(199.5 - spread, abs=1), pytest.approx(199.5 + spread, abs=1))
    assert {r.metric: tuple(r)[2:] for r in V.abundance_intervals(totals.repartition(3)).collect()}["many"] == many
