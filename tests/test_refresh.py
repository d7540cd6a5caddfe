"""A saved report brought up to date, against the report from scratch. All rows are made up for the test."""

import pytest

from marshcount.config import ReportConfig
from marshcount.plans import jobs as J
from marshcount.plans import refresh
from marshcount.plans.refresh import ReportStore, report_changes
from marshcount.plans.workspace import stage_table
from tests.builders import export_rows, layer, rectangle, taxonomy

CFG = ReportConfig(min_checklists=1, focal_species=("Gadwall",))
FIRST = [
    {"src_order": 10, "sampling_event_identifier": "S1", "longitude": "1"},
    {"src_order": 11, "sampling_event_identifier": "S2", "longitude": "1", "observation_count": "3"},
    {"src_order": 12, "sampling_event_identifier": "S3", "longitude": "5"},
    {"src_order": 13, "sampling_event_identifier": "S4", "longitude": "9"},
]
NEWER = [
    # an earlier row of S3 at another place: the whole checklist moves from the second site to the first
    {"src_order": 2, "sampling_event_identifier": "S3", "longitude": "1", "common_name": "Garganey"},
    {"src_order": 20, "sampling_event_identifier": "S2", "longitude": "1", "observation_count": "9", "common_name": "Garganey"},
]


@pytest.fixture()
def store(spark, scratch):
    sites = layer(spark, [(i + 1, i, rectangle(4 * i, 0, 4 * i + 2, 2)) for i in range(3)])
    taxa = taxonomy(spark, [("Gadwall", "Anseriformes", None, None), ("Garganey", "Anseriformes", None, None)])
    return ReportStore(scratch, sites, sites, taxa, CFG)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def _from_scratch(store, spark, rows):
    site_obs = J.tag_sites_from_export(export_rows(spark, rows), store.wetlands, store.buffers, CFG)
    return _rows(J.site_report(site_obs, store.taxonomy, store.buffers, CFG))


def test_a_delivery_changes_only_its_sites_and_equals_a_full_run(spark, store):
    store.start(export_rows(spark, FIRST))
    assert _rows(store.saved_report()) == _from_scratch(store, spark, FIRST)
    before = spark.createDataFrame(store.saved_report().collect(), store.saved_report().schema)
    for _ in range(2):  # applying it again changes nothing
        sites = store.apply(export_rows(spark, NEWER), 1)
        assert sorted(r[0] for r in sites.collect()) == [1, 2]
        assert _rows(store.saved_report()) == _from_scratch(store, spark, FIRST + NEWER)
    changes = {(r.wetland_buffer_id, r.metric): r.change for r in report_changes(before, store.saved_report()).collect()}
    assert changes[1, "total"] == "changed" and changes[2, "total"] == "removed" and changes[3, "total"] == "same"


def test_deliveries_outside_all_sites_or_without_rows_change_nothing(spark, store):
    store.start(export_rows(spark, FIRST))
    report = _rows(store.saved_report())
    assert store.apply(export_rows(spark, [{"src_order": 30, "sampling_event_identifier": "S9", "longitude": "90"}]), 1).isEmpty()
    assert store.apply(export_rows(spark, [{}]).limit(0), 2).isEmpty()
    assert _rows(store.saved_report()) == report


def test_a_store_can_start_empty(spark, store):
    store.start(export_rows(spark, [{}]).limit(0))
    store.apply(export_rows(spark, FIRST), 1)
    assert _rows(store.saved_report()) == _from_scratch(store, spark, FIRST)


def test_only_what_the_report_reads_is_joined_with_the_sites(spark, store, monkeypatch):
    kept = {}
    monkeypatch.setattr(refresh, "stage_table", lambda df, name: kept.setdefault(name, stage_table(df, name)))
    store.start(export_rows(spark, [*FIRST, {"src_order": 14, "longitude": "1", "observation_date": "2001-01-01"}]))
    site_obs = kept["refreshed_site_observations"]
    assert set(site_obs.columns) == {*refresh.REPORT_ROW_COLUMNS, "wetland_ids", "wetland_buffer_id"}
    assert sorted(r.src_order for r in site_obs.collect()) == [10, 11, 12, 13]
