"""One small table per rule that plain Spark code would get wrong.

Every input here is made up for the test: a handful of rows, some of them
deliberately malformed (stray quotes, blank tokens, impossible dates,
non-numeric counts), built so each expected value can be worked out by hand.
"""

from __future__ import annotations

import os
import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marshcount.config import FOCAL_SPECIES
from marshcount.operators import metrics as M
from marshcount.operators import observations as O
from marshcount.operators.ordering import with_position
from marshcount.plans import jobs as J
from marshcount.functions.calendar import parse_date
from marshcount.plans.workspace import session_setting
from marshcount.sources.export import EXPORT_COLUMNS, normalized_export, scan_observations
from tests.builders import DEFAULTS, export_rows, layer, rectangle


def _clean(spark, rows):
    return J.clean_from_export(export_rows(spark, rows))


def test_tab_separated_export_is_read_by_header_name(spark, scratch):
    header = list(reversed(EXPORT_COLUMNS)) + ["species_comments"]
    names = ["Gadwall", "Garganey", "Little Grebe"]
    comments = ['said "two birds', "", "NA"]
    lines = ["\t".join(c.upper().replace("_", " ") for c in header)]
    for name, comment in zip(names, comments):
        row = {**DEFAULTS, "common_name": name, "species_comments": comment, "observation_count": " "}
        lines.append("\t".join(row[c] for c in header))
    path = os.path.join(scratch, "export.txt")
    with open(path, "w") as fh:
        fh.write("\n".join(lines) + "\n")

    df = normalized_export(scan_observations(spark, path))
    got = df.orderBy("src_order").select("common_name", "observation_count", "latitude", "reviewed").collect()
    assert [r.common_name for r in got] == names
    assert all(r.observation_count is None for r in got)
    assert all(r.latitude == 1.0 and r.reviewed == 0 for r in got)


def test_file_order_is_one_number_over_files_and_blocks(spark, scratch):
    """Comments made up for the test, numbered in file order; the short file comes in the middle."""
    folder = os.path.join(scratch, "export parts")
    os.makedirs(folder)
    for part, rows in enumerate((3000, 5, 2000)):
        with open(os.path.join(folder, f"part-{part}.txt"), "w") as fh:
            fh.write("TRIP COMMENTS\tSTATE\n" + "".join(f"{part * 10000 + i}\t\n" for i in range(rows)))
    with session_setting(spark, "spark.sql.files.maxPartitionBytes", 4096), session_setting(spark, "spark.sql.files.openCostInBytes", 16):
        df = scan_observations(spark, folder)
        got = df.collect()
    assert dict(df.dtypes)["src_order"] == "bigint"
    assert len({r.src_order for r in got}) == len(got) == 5005
    texts = [int(r["TRIP COMMENTS"]) for r in sorted(got, key=lambda r: r.src_order)]
    assert texts == sorted(texts)


def test_only_full_dates_are_dates(spark):
    texts = ["2020-02-29", "2020-1-01", "2020-01-1 ", " 020-01-01", "2020-01-1T", "2020-01", "12020-01-01", "2020/01/01", None]
    got = spark.createDataFrame([(t,) for t in texts], "d string").select(parse_date(F.col("d")).cast("string")).collect()
    assert [r[0] for r in got] == ["2020-02-29", *[None] * 8]


def test_escapee_rule_keeps_rows_without_code(spark):
    rows = [{"exotic_code": code, "common_name": f"n{i}"} for i, code in enumerate(["", "X", "N", "NA", " ", "P"])]
    kept = O.drop_escapees(normalized_export(export_rows(spark, rows)))
    assert sorted(r.common_name for r in kept.collect()) == ["n0", "n2", "n3", "n4", "n5"]


def test_calendar_ignores_leap_days_and_starts_seasons_in_june(spark):
    dates = ["2020-02-29", "2020-03-01", "2019-03-01", "2020-12-31", "2020-05-31", "2020-06-01", "2019-02-30", ""]
    rows = [{"observation_date": d, "sampling_event_identifier": f"S{i}"} for i, d in enumerate(dates)]
    got = {r.sampling_event_identifier: (r.day, r.year) for r in _clean(spark, rows).collect()}
    assert [got[f"S{i}"] for i in range(len(dates))] == [
        (60, 2019), (60, 2019), (60, 2018), (365, 2020), (151, 2019), (152, 2020), (None, None), (None, None),
    ]


def test_missing_name_is_one_more_name_in_list_length(spark):
    rows = [{"common_name": n} for n in ["Gadwall", "Gadwall", "NA", "", "Garganey"]]
    assert [r.no_sp for r in _clean(spark, rows).select("no_sp").distinct().collect()] == [3]


def test_checklist_location_is_its_first_row_in_file_order(spark):
    rows = [
        {"src_order": 9, "group_identifier": "G1", "sampling_event_identifier": "S2", "longitude": "5", "latitude": "5"},
        {"src_order": 3, "group_identifier": "G1", "sampling_event_identifier": "S1", "longitude": "7", "latitude": ""},
        {"src_order": 4, "group_identifier": "G1", "sampling_event_identifier": "S1", "longitude": "8", "latitude": "8"},
    ]
    clean = J.clean_rows_from_export(export_rows(spark, rows))
    loc = O.checklist_locations(clean).collect()
    assert [(r.group_id, r.longitude, r.latitude) for r in loc] == [("G1", 7.0, None)]
    summary = O.checklist_summary(clean, first_event=True).collect()
    assert [(r.no_sp, r.longitude, r.latitude, r.first_event) for r in summary] == [(1, 7.0, None, "S1")]
    first = O.first_per_checklist(clean).collect()
    assert [r.src_order for r in first] == [3]


def test_counts_x_and_text_and_rounding_half_to_even(spark):
    schema = "wetland_buffer_id long, metric string, group_id string, observation_count string"
    rows = [
        (1, "total", "a", "1"), (1, "total", "b", "2"),
        (2, "total", "a", "2"), (2, "total", "b", "3"),
        (3, "total", "a", "3"), (3, "total", "b", "4"),
        (4, "total", "a", "X"), (4, "total", "b", "5"), (4, "total", "c", None),
        (5, "total", "a", "1"), (5, "total", "b", "c.40"),
    ]
    df = M.keep_numeric_counts(spark.createDataFrame(rows, schema))
    totals = df.groupBy("wetland_buffer_id", "metric", "group_id").agg(
        M.null_if_any_null(F.sum("count_value"), F.col("count_value")).alias("total")
    )
    got = {r.wetland_buffer_id: r["count"] for r in M.guild_abundance(totals).collect()}
    assert got == {1: 2.0, 2: 2.0, 3: 4.0, 4: 5.0, 5: None}


def test_species_frequency_denominator_includes_every_checklist(spark):
    schema = "wetland_buffer_id long, group_id string, common_name string, all_species_reported int, year int"
    rows = [(7, f"c{i}", "Gadwall" if i == 0 else "House Crow", 1, 2020) for i in range(4)]
    rows.append((7, "c9", "Gadwall", 0, 2020))
    rows.append((7, "c8", "Gadwall", 1, 2014))
    got = M.site_species_frequency(spark.createDataFrame(rows, schema), FOCAL_SPECIES).collect()
    assert [(r.metric, r.richness) for r in got] == [("Gadwall", 0.25)]


def _brute_force_positions(rows):
    def key(r):
        value, name = r
        return (-value, name is None, name or "")
    return [(i + 1, name, value) for i, (value, name) in enumerate(sorted(rows, key=key))]


@settings(max_examples=8, deadline=None)
@given(
    values=st.lists(st.tuples(st.sampled_from([0.1, 0.5, 1.0]), st.text(alphabet="abcAB ", max_size=3)), max_size=40),
    partitions=st.integers(min_value=1, max_value=6),
)
def test_ranked_listing_matches_sorting_everything_in_memory(spark, values, partitions):
    rows = list({name: (v, name) for v, name in values}.values())
    if rows:
        rows[0] = (rows[0][0], None)
    df = spark.createDataFrame(rows, "freq double, common_name string").repartition(partitions)
    ranked = with_position(df, [F.desc("freq"), F.asc_nulls_last("common_name")], partitions=partitions)
    got = sorted((r.position, r.common_name, r.freq) for r in ranked.collect())
    assert got == _brute_force_positions(rows)


def test_tagging_plans_no_nested_loop_or_python(spark):
    rows = [{"sampling_event_identifier": f"S{i}", "longitude": str(random.Random(i).uniform(0, 4))} for i in range(20)]
    wetlands = layer(spark, [(1, 0, rectangle(0, 0, 2, 2)), (2, 1, rectangle(1.5, 0, 4, 2))])
    site_obs = J.tag_sites_from_export(export_rows(spark, rows), wetlands, wetlands)
    plan = site_obs._jdf.queryExecution().executedPlan().toString()
    for forbidden in ("NestedLoopJoin", "CartesianProduct", "EvalPython", "Window"):
        assert forbidden not in plan
    assert site_obs.count() == 20 + sum(1 for r in rows if 1.5 <= float(r["longitude"]) <= 2)


def test_list_length_has_no_whole_table_window(spark):
    clean = _clean(spark, [{"common_name": "Gadwall"}])
    plan = clean._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan and "SinglePartition" not in plan


def test_site_measures_on_sample_tables(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    from marshcount.plans import queries as Q

    freq = Q.species_frequency(spark, root)
    assert freq.where((F.col("freq") <= 0) | (F.col("freq") > 1) | F.col("freq").isNull()).count() == 0
    richness = Q.guild_richness(spark, root)
    total = richness.where(F.col("metric") == "total").select("wetland_buffer_id", F.col("richness").alias("t"))
    assert richness.join(total, "wetland_buffer_id").where(F.col("richness") > F.col("t")).count() == 0
    first = Q.buffer_first_match(spark, root)
    assert first.count() == first.select("group_id").distinct().count()
    assert first.count() == Q.checklist_locations(spark, root).count()


def test_row_type_schema_of_summary(spark):
    clean = J.clean_rows_from_export(export_rows(spark, [{}]))
    fields = {f.name: f.dataType for f in O.checklist_summary(clean).schema.fields}
    assert fields == {
        "group_id": T.StringType(), "no_sp": T.LongType(), "longitude": T.DoubleType(), "latitude": T.DoubleType(),
    }


def test_report_does_not_depend_on_partition_count(spark, data_dir):
    from marshcount.plans import queries as Q

    root = os.path.join(data_dir, "sf0.001")
    old = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("3", "11"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            site_obs = Q._site_obs(spark, root)
            report = J.site_report(site_obs, Q._read(spark, root, "bird_taxa"), Q._read(spark, root, "wetland_buffers"))
            plan = report._jdf.queryExecution().executedPlan().toString()
            assert "EvalPython" not in plan and "NestedLoopJoin" not in plan
            results.append(sorted((tuple(r[:5]) for r in report.collect()), key=repr))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert results[0] and results[0] == results[1]


def test_taxonomy_csv_headers_quotes_and_missing_values(spark, scratch):
    from marshcount.sources.taxonomy import scan_taxonomy

    # Made-up taxonomy rows: a quoted name with a comma, NA fields and a non-numeric estimate.
    text = (
        'Sort,eBird English Name 2022,Order,Migratory Status Within India,Onepercent Estimates\n'
        '1,"Duck, Spot-billed",Anseriformes,Resident,1200\n'
        '2,Gadwall,Anseriformes,NA,NA\n'
        '3,Little Grebe,Podicipediformes,Resident,unknown\n'
    )
    path = os.path.join(scratch, "taxa.csv")
    with open(path, "w") as fh:
        fh.write(text)
    got = sorted(tuple(r) for r in scan_taxonomy(spark, path).collect())
    assert got == [
        ("Duck, Spot-billed", "Anseriformes", "Resident", 1200.0),
        ("Gadwall", "Anseriformes", None, None),
        ("Little Grebe", "Podicipediformes", "Resident", None),
    ]


LISTS = [(1, "a", "Gadwall"), (1, "a", "Garganey"), (1, "b", "Gadwall"), (1, None, "Gadwall"), (2, "a", "Gadwall"), (2, "a", "Gadwall")]


def test_rows_carry_the_checklists_of_their_site_and_of_the_table(spark):
    """Site 1 has lists a, b and the one without a key; site 2 has a, which the table counts once."""
    from marshcount.operators.effort import with_site_checklists, with_total_checklists

    rows = spark.createDataFrame(LISTS, "wetland_buffer_id long, group_id string, common_name string")
    by_site = with_site_checklists(rows)
    assert sorted((r.wetland_buffer_id, r.lists) for r in by_site.collect()) == [(1, 3)] * 4 + [(2, 1)] * 2
    assert [r.lists for r in with_total_checklists(rows).collect()] == [3] * 6


def test_frequency_and_mean_count_of_every_name(spark):
    schema = "wetland_buffer_id long, group_id string, common_name string, src_order long, observation_count string, all_species_reported int, year int"
    rows = [
        (1, "a", "Crow", 1, "4", 1, 2020), (1, "a", "Crow", 2, "90", 1, 2020), (1, "b", "Crow", 3, "7", 1, 2020),
        (1, "c", "Gadwall", 4, "X", 1, 2020), (1, "d", "Crow", 5, "99", 0, 2020), (1, "e", "Crow", 6, "99", 1, 2014),
    ]
    obs = spark.createDataFrame(rows, schema)
    freq = {r.common_name: r.freq for r in M.site_name_frequency(obs).collect()}
    assert freq == {"Crow": 2 / 3, "Gadwall": 1 / 3}
    # first counts 4 and 7: the mean 5.5 rounds to the even 6
    mean = M.site_name_abundance(M.first_numeric_record(obs)).collect()
    assert [(r.common_name, r["count"]) for r in mean] == [("Crow", 6.0)]


def test_list_length_joins_observations_without_sorting_them(spark):
    rows = [{"sampling_event_identifier": s, "common_name": n} for s, n in (("S1", "Gadwall"), ("S2", "Gadwall"), ("S1", "Garganey"))]
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        clean = _clean(spark, rows)
        plan = clean._jdf.queryExecution().executedPlan().toString()
        assert "Sort" not in plan
        assert sorted((r.group_id, r.no_sp) for r in clean.collect()) == [("S1", 2), ("S1", 2), ("S2", 1)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_partitions_are_written_side_by_side_and_the_session_keeps_its_setting(spark, scratch, monkeypatch):
    from marshcount.plans import workspace

    key, seen = "spark.sql.maxConcurrentOutputFileWriters", []
    rows = spark.range(6).selectExpr("id", "cast(id % 3 as int) as year")
    parquet = type(rows.write).parquet
    monkeypatch.setattr(type(rows.write), "parquet", lambda self, path: (seen.append(spark.conf.get(key)), parquet(self, path)))
    before = spark.conf.get(key)
    saved = workspace.write_table(rows, os.path.join(scratch, "by_year"), partition_by="year")
    assert seen == [str(workspace.OPEN_FILES)] and spark.conf.get(key) == before
    assert sorted(map(tuple, saved.collect())) == [(i, i % 3) for i in range(6)]
