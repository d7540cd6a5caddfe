"""A thirteen-row survey whose report was worked out by hand.

Three rectangular wetlands in layer order, each inside a larger rectangular
buffer; latitude is always 1.  The rows exercise the rejected-record rules,
shared checklists located by their first row, overlapping buffers, a point
on the edge shared by two wetlands, the inclusive threshold, counts given as
X and round-half-even means.
"""

from __future__ import annotations

import pytest
from pyspark.sql import types as T

from marshcount.config import ReportConfig
from marshcount.operators import effort as E
from marshcount.plans import jobs as J
from tests.builders import  export_rows, layer, rectangle, taxonomy

ROWS = [
    # src, event, group, lon, date, name, category, count, complete, reviewed, approved, exotic
    (1, "S101", "G100", "0.5", "2020-02-29", "Gadwall", "species", "2", "1", "0", "1", ""),
    (2, "S102", "G100", "11", "2020-02-29", "Gadwall", "species", "4", "1", "0", "1", ""),
    (3, "S103", "", "0.5", "2020-03-01", "Gadwall", "species", "3", "1", "1", "1", ""),
    (4, "S103", "", "0.5", "2020-03-01", "Wood Sandpiper", "species", "X", "1", "0", "1", ""),
    (5, "S103", "", "0.5", "2020-03-01", "Rock Pigeon", "domestic", "2", "1", "0", "1", "N"),
    (6, "S103", "", "0.5", "2020-03-01", "duck sp.", "spuh", "50", "1", "0", "1", ""),
    (7, "S103", "", "0.5", "2020-03-01", "Garganey", "species", "1", "1", "1", "0", ""),
    (8, "S103", "", "0.5", "2020-03-01", "Garganey", "species", "1", "1", "0", "1", "X"),
    (9, "S104", "", "0.5", "2015-06-01", "Little Grebe", "issf", "1", "0", "0", "1", ""),
    (10, "S105", "", "0.5", "2015-05-31", "Garganey", "species", "9", "1", "0", "1", ""),
    (11, "S106", "", "2", "2021-01-10", "Gadwall", "species", "5", "1", "0", "1", ""),
    (12, "S107", "", "7", "2021-01-10", "Gadwall", "species", "1", "1", "0", "1", ""),
    (13, "S108", "", "-0.5", "2021-01-10", "Rock Pigeon", "domestic", "X", "1", "0", "1", ""),
]
KEYS = (
    "src_order", "sampling_event_identifier", "group_identifier", "longitude", "observation_date",
    "common_name", "category", "observation_count", "all_species_reported", "reviewed", "approved",
    "exotic_code",
)

CFG = ReportConfig(min_checklists=1, focal_species=("Gadwall", "Wood Sandpiper"))


@pytest.fixture(scope="module")
def inputs(spark):
    raw = export_rows(spark, [dict(zip(KEYS, r)) for r in ROWS])
    wetlands = layer(spark, [(2, 0, rectangle(2, 0, 4, 2)), (1, 1, rectangle(0, 0, 2, 2)), (3, 2, rectangle(10, 0, 12, 2))])
    area = {"area": (T.DoubleType(), [16.0, 16.0, 16.0]), "wetname": (T.StringType(), ["East, pond", 'Say "hi"', None])}
    buffers = layer(
        spark,
        [(2, 0, rectangle(1, -1, 5, 3)), (1, 1, rectangle(-1, -1, 3, 3)), (3, 2, rectangle(9, -1, 13, 3))],
        extra=area,
    )
    taxa = taxonomy(
        spark,
        [
            ("Gadwall", "Anseriformes", "Winter Migrant", None),
            ("Garganey", "Anseriformes", "Winter Migrant", 1000.0),
            ("Wood Sandpiper", "Charadriiformes", "Winter Migrant", None),
            ("Little Grebe", "Podicipediformes", "Resident", None),
            ("Rock Pigeon", "Columbiformes", "Resident", None),
        ],
    )
    clean = J.clean_from_export(raw, CFG)
    site_obs = J.tag_sites(clean, wetlands, buffers, CFG)
    return raw, clean, site_obs, taxa, buffers


def test_cleaning(inputs):
    _, clean, _, _, _ = inputs
    rows = {r["src_order"]: r for r in clean.collect()}
    assert sorted(rows) == [1, 2, 3, 4, 5, 6, 9, 10, 11, 12, 13]
    assert rows[1]["day"] == 60 and rows[3]["day"] == 60
    assert rows[3]["no_sp"] == 4
    assert rows[1]["group_id"] == "G100" and rows[3]["group_id"] == "S103"
    assert rows[10]["year"] == 2014 and rows[9]["year"] == 2015


def test_tagging(inputs):
    _, _, site_obs, _, _ = inputs
    got = sorted((r["src_order"], r["wetland_id"], r["wetland_buffer_id"]) for r in site_obs.collect())
    # Row 2 lies in buffer 3 but its checklist is located by row 1; row 11 sits on
    # the edge shared by wetlands 2 and 1 and is doubled; S108 is in a buffer only.
    assert (2, 1, 1) in got and all(r[2] != 3 for r in got)
    assert [r for r in got if r[0] == 11] == [(11, 1, 2), (11, 2, 2)]
    assert (13, None, 1) in got
    assert all(r[0] != 12 for r in got)


def test_effort_and_frequency(inputs):
    _, _, site_obs, _, _ = inputs
    by_year = E.effort_by_year_ranked(E.effort_by_year(site_obs)).orderBy("position").collect()
    assert [(r["year"], r["n"]) for r in by_year] == [(2019, 2), (2020, 2), (2014, 1)]
    freq = E.species_frequency_ranked(E.species_frequency(site_obs)).orderBy("position").collect()
    assert [(r["common_name"], r["freq"]) for r in freq] == [
        ("Gadwall", 0.75), ("Rock Pigeon", 0.5), ("Wood Sandpiper", 0.25), ("duck sp.", 0.25)
    ]


def test_report(inputs):
    _, _, site_obs, taxa, buffers = inputs
    report = J.site_report(site_obs, taxa, buffers, CFG)
    got = {(r["wetland_buffer_id"], r["metric"]): (r["richness"], r["count"], r["n"]) for r in report.collect()}
    expected = {
        (2, "total"): (1.0, 10.0, 1),
        (1, "total"): (4.0, 6.0, 3),
        (1, "shorebirds"): (1.0, None, 3),
        (2, "ducks"): (1.0, 10.0, 1),
        (1, "ducks"): (1.0, 4.0, 3),
        (1, "rallids"): (1.0, None, 3),
        (2, "Gadwall"): (1.0, 5.0, 1),
        (1, "Gadwall"): (2 / 3, 2.0, 3),
        (2, "Wood Sandpiper"): (None, None, 1),
        (1, "Wood Sandpiper"): (1 / 3, None, 3),
    }
    assert got == expected
    assert report.columns[:5] == ["wetland_buffer_id", "richness", "metric", "count", "n"]
    assert report.columns[5:] == ["area", "wetname"]


def test_report_csv_round_trip(inputs, scratch):
    _, _, site_obs, taxa, buffers = inputs
    report = J.site_report(site_obs, taxa, buffers, CFG)
    back = J.write_report(report, f"{scratch}/report", CFG)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, report.collect()), key=str)
    text = "".join(open(p).read() for p in __import__("glob").glob(f"{scratch}/report/part-*.csv"))
    assert text.splitlines()[0].startswith("wetland_buffer_id,richness,metric,count,n,area,wetname")
    assert '"Say ""hi"""' in text and '"East, pond"' in text and ",NA" in text


def test_first_wetland_only_changes_guild_counts(inputs, spark):
    raw, _, _, taxa, buffers = inputs
    cfg = ReportConfig(min_checklists=1, focal_species=CFG.focal_species, wetland_match="first")
    wetlands = layer(spark, [(2, 0, rectangle(2, 0, 4, 2)), (1, 1, rectangle(0, 0, 2, 2)), (3, 2, rectangle(10, 0, 12, 2))])
    site_obs = J.tag_sites(J.clean_from_export(raw, cfg), wetlands, buffers, cfg)
    got = {(r["wetland_buffer_id"], r["metric"]): r["count"] for r in J.site_report(site_obs, taxa, buffers, cfg).collect()}
    assert got[(2, "total")] == 5.0 and got[(2, "ducks")] == 5.0 and got[(2, "Gadwall")] == 5.0


def test_export_job_reruns_without_duplicates(inputs, spark, scratch):
    raw, _, _, taxa, buffers = inputs
    wetlands = layer(spark, [(2, 0, rectangle(2, 0, 4, 2)), (1, 1, rectangle(0, 0, 2, 2)), (3, 2, rectangle(10, 0, 12, 2))])
    first = J.export_to_report(raw, wetlands, buffers, taxa, scratch, CFG)
    n_first = (first.clean.count(), first.site_observations.count(), first.report.count())
    second = J.export_to_report(raw, wetlands, buffers, taxa, scratch, CFG)
    assert (second.clean.count(), second.site_observations.count(), second.report.count()) == n_first
    assert n_first[2] == 10


def test_written_site_observations_are_not_repeated_per_wetland(inputs, spark, scratch):
    """The observation on the edge of two wetlands is written once, read per wetland and counted for both."""
    raw, _, _, taxa, buffers = inputs
    wetlands = layer(spark, [(2, 0, rectangle(2, 0, 4, 2)), (1, 1, rectangle(0, 0, 2, 2)), (3, 2, rectangle(10, 0, 12, 2))])
    run = J.export_to_report(raw, wetlands, buffers, taxa, scratch, CFG)
    written = [r.src_order for r in spark.read.parquet(f"{scratch}/site_observations").collect()]
    assert written.count(11) == 1 and len(written) == len(set(written))
    assert sorted(r.wetland_id for r in run.site_observations.where("src_order = 11").collect()) == [1, 2]
    assert [r["count"] for r in run.report.where("wetland_buffer_id = 2 and metric = 'total'").collect()] == [10.0]


def test_checklists_of_one_place_are_matched_once(spark, monkeypatch):
    from marshcount.operators import tagging

    matched, match = [], tagging.match_points
    monkeypatch.setattr(tagging, "match_points", lambda points, *rest: (matched.append(points.count()), match(points, *rest))[1])
    places = [("a", 1.0, 1.0), ("b", 1.0, 1.0), (None, 1.0, 1.0), ("c", 9.0, 9.0), ("d", None, 1.0), ("e", None, 1.0)]
    points = spark.createDataFrame(places, "group_id string, longitude double, latitude double")
    wetlands = layer(spark, [(7, 0, rectangle(0, 0, 2, 2)), (8, 1, rectangle(1, 1, 3, 3))])
    lists = tagging.checklist_tag_lists(points, wetlands, layer(spark, [(5, 0, rectangle(0, 0, 4, 4))])).collect()
    inside, outside = ([7, 8], 5), ([], None)
    got = {r.group_id: (r.wetland_ids, r.wetland_buffer_id) for r in lists}
    assert got == {"a": inside, "b": inside, None: inside, "c": outside, "d": outside, "e": outside} and len(lists) == 6
    assert matched == [3]


def test_missing_export_column_fails_early(spark):
    raw = export_rows(spark, [{}]).drop("exotic_code")
    with pytest.raises(ValueError, match="exotic_code"):
        J.clean_from_export(raw)


def test_null_tokens_and_bad_values(spark):
    raw = export_rows(
        spark,
        [
            {"exotic_code": "NA", "observation_date": "2019-02-30", "latitude": " ", "duration_minutes": "abc"},
            {"exotic_code": " ", "observation_date": "2018/06/03", "group_identifier": "NA"},
        ],
    )
    clean = J.clean_from_export(raw).orderBy("src_order").collect()
    assert len(clean) == 2
    assert clean[0]["month"] is None and clean[0]["year"] is None and clean[0]["latitude"] is None
    assert clean[0]["duration_minutes"] is None
    assert clean[1]["group_id"] == "S1" and clean[1]["day"] is None


@pytest.mark.parametrize("match", ["all", "first"])
def test_export_job_tags_rows_like_the_two_step_path(inputs, spark, scratch, match):
    raw, clean, _, taxa, buffers = inputs
    wetlands = layer(spark, [(2, 0, rectangle(2, 0, 4, 2)), (1, 1, rectangle(0, 0, 2, 2)), (3, 2, rectangle(10, 0, 12, 2))])
    cfg = ReportConfig(min_checklists=1, focal_species=CFG.focal_species, wetland_match=match)
    run = J.export_to_report(raw, wetlands, buffers, taxa, scratch, cfg)

    def rows(df):
        return sorted((tuple(r) for r in df.collect()), key=repr)

    assert run.clean.columns == J.clean_from_export(raw, cfg).columns
    assert rows(run.clean) == rows(J.clean_from_export(raw, cfg))
    two_step = J.tag_sites(J.clean_from_export(raw, cfg), wetlands, buffers, cfg)
    assert run.site_observations.columns == two_step.columns
    assert rows(run.site_observations) == rows(two_step)
