"""Merging deliveries of an export; all records are made up for the test."""

from pyspark.sql import functions as F
from pyspark.sql import types as T

from marshcount.operators import records as V
from marshcount.plans import jobs as J
from tests.builders import export_rows


def _delivery(spark, rows):
    """Rows of (identifier, edit date, count) in file order."""
    extra = spark.createDataFrame(
        [(i + 1, record, edited) for i, (record, edited, _) in enumerate(rows)],
        "src_order long, global_unique_identifier string, last_edited_date string",
    )
    return export_rows(spark, [{"observation_count": count} for _, _, count in rows]).join(extra, "src_order")


def _found(df):
    return sorted((r.global_unique_identifier, r.observation_count, r.versions) for r in df.collect() if r.global_unique_identifier)


FIRST = [
    ("a", "2020-01-02", "new"), ("a", "2020-01-01", "old"),
    ("b", "2020-01-01", "1"), ("b", "2020-01-01", "2"),
    ("c", "2019-02-30", "impossible date"), ("c", "", "no date"), ("c", "1999-01-01", "dated"),
    ("A", "2020-01-01", "other case"),
    ("", "2020-01-01", "x"), (" ", "2020-01-01", "x"), ("NA", "2020-01-01", "x"), (None, None, "x"),
]


def test_the_latest_edit_stays_then_the_last_in_the_file(spark, scratch):
    merged = J.merge_deliveries([_delivery(spark, FIRST)], scratch)
    assert _found(merged.current) == [("A", "other case", 1), ("a", "new", 2), ("b", "2", 2), ("c", "dated", 3)]
    assert merged.current.where("global_unique_identifier is null").count() == 4
    assert merged.current.agg(F.sum("versions")).first()[0] == len(FIRST)
    assert sorted(r.observation_count for r in merged.superseded.collect()) == ["1", "impossible date", "no date", "old"]
    assert merged.current.schema["last_edited_date"].dataType == T.DateType()


def test_merging_again_changes_nothing_and_the_cleaning_job_takes_the_result(spark, scratch):
    once = J.merge_deliveries([_delivery(spark, FIRST)], f"{scratch}/1")
    twice = J.merge_deliveries([once.current], f"{scratch}/2")
    assert twice.current.exceptAll(once.current).isEmpty() and once.current.exceptAll(twice.current).isEmpty()
    assert twice.superseded.isEmpty()
    assert J.clean_from_export(once.current).count() == once.current.count()


def test_a_later_delivery_wins_ties_and_adds_its_versions(spark, scratch):
    once = J.merge_deliveries([_delivery(spark, FIRST)], f"{scratch}/1").current
    later = _delivery(spark, [("b", "2020-01-01", "corrected"), ("a", "2019-01-01", "stale"), ("d", "2021-01-01", "added")])
    merged = J.merge_deliveries([once, later], f"{scratch}/2")
    found = {r[0]: r[1:] for r in _found(merged.current)}
    assert (found["a"], found["b"], found["d"]) == (("new", 3), ("corrected", 3), ("added", 1))
    assert sorted(r.observation_count for r in merged.superseded.collect()) == ["2", "stale"]


def test_an_empty_export_gives_empty_tables(spark, scratch):
    merged = J.merge_deliveries([_delivery(spark, FIRST).limit(0)], scratch)
    assert merged.current.isEmpty() and merged.superseded.isEmpty()


def test_records_that_came_once_are_told_apart_without_a_shuffle(spark):
    ids = [(i, f"r{i % 900}" if i % 10 else None) for i in range(1000)]
    rows = spark.createDataFrame(ids, f"{V.ROW} long, {V.RECORD_ID} string")
    repeated = rows.where(F.col(V.RECORD_ID).isNotNull()).groupBy(V.RECORD_ID).count().where("count > 1").drop("count")
    single, others = V.split_single(rows, repeated)
    twice = {r[0] for r in repeated.collect()}
    assert len(twice) == 90 and twice <= {r[V.RECORD_ID] for r in others.collect()}
    assert not twice & {r[V.RECORD_ID] for r in single.collect()}
    assert single.count() + others.count() == 1000 and others.count() < 200
    assert single.where(F.col(V.RECORD_ID).isNull()).count() == 100
    plan = single._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
