"""Comparisons between sites on a few made-up rows, with results worked out by hand."""

import pytest

from marshcount.operators import comparisons as C

OBS = "src_order long, wetland_buffer_id long, group_id string, common_name string, category string, year int, all_species_reported int"
TAXA = "common_name string, taxon_order string, migratory_status string, one_percent_estimate double"


@pytest.fixture(scope="module")
def taxa(spark):
    rows = [
        ("Gadwall", "Anseriformes", "Winter Migrant", 20.0),
        ("Gadwall", "Anseriformes", "Winter Migrant", 20.0),
        ("Little Grebe", "Podicipediformes", "Resident", None),
        ("Crow", "Passeriformes", None, 5.0),
    ]
    return spark.createDataFrame(rows, TAXA)


@pytest.fixture(scope="module")
def site_obs(spark):
    names = [("Gadwall", "G1"), ("Gadwall", "G2"), ("Gadwall", "G2"), ("Little Grebe", "G1"), ("Crow", "G3"), (" gadwall (Common)", "G3")]
    rows = [(i, 1, group, name, "species", 2020, 1) for i, (name, group) in enumerate(names)]
    return spark.createDataFrame([*rows, rows[0], (9, 1, "G9", "duck sp.", "spuh", 2020, 1)], OBS)


def test_richness_by_status(site_obs, taxa):
    got = {r.migratory_status: r.richness for r in C.migratory_status_summary(site_obs, taxa).collect()}
    assert got == {"Winter Migrant": 1, "Resident": 1, None: 2}


def test_one_percent_is_reached_by_equality(spark, taxa):
    counts = spark.createDataFrame([(1, "Gadwall", 20.0), (2, "Gadwall", 19.0), (1, "Little Grebe", 9.0), (1, "Crow", None)],
                                   "wetland_buffer_id long, common_name string, count double")
    assert [tuple(r) for r in C.one_percent_sites(counts, taxa).collect()] == [(1, "Gadwall", 20.0, 20.0)]


def test_missing_names_get_a_suggestion(site_obs, taxa):
    assert [tuple(r) for r in C.taxonomy_gaps(site_obs, taxa).collect()] == [(" gadwall (Common)", 1, 1, "Gadwall")]


def test_richness_at_equal_effort(spark, site_obs, taxa):
    """Of 4 lists, names on 2, 1, 1 and 1; two lists hold 5/6 + 3 * 1/2 of them."""
    selected = spark.createDataFrame([(1, 4)], "wetland_buffer_id long, n long")
    got = {r.metric: r for r in C.effort_corrected_richness(site_obs, selected, taxa, lists=2).collect()}
    assert set(got) == {"total", "ducks", "rallids"}
    total = got["total"]
    assert (total.observed, total.rarefied, total.estimated) == (4, pytest.approx(5 / 6 + 3 / 2), pytest.approx(4 + 0.75 * 6 / 4))


def test_a_power_law_is_found(spark):
    rows = [("total", a, 3 * a**0.5, 2.0) for a in (1.0, 4.0, 100.0)] + [("total", 9.0, 0.0, None), ("ducks", 5.0, 1.0, None)]
    report = spark.createDataFrame(rows, "metric string, area double, count double, richness double")
    got = {(r.metric, r.measure): r for r in C.area_scaling(report).collect()}
    line, flat, single = got["total", "count"], got["total", "richness"], got["ducks", "count"]
    assert (line.sites, line.exponent, 10**line.intercept, line.r2) == (3, *map(pytest.approx, (0.5, 3, 1)))
    assert (flat.exponent, flat.r2) == (pytest.approx(0), None)
    assert tuple(single)[2:] == (1, None, None, None) and len(got) == 3
