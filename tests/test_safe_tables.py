"""Written tables: no stale partitions, no shared folders, no shuffle in simple filters; layers with one full system."""

import pytest
from pyspark.sql import functions as F

from marshcount.functions.projection import crs_kind
from marshcount.plans import queries as Q
from marshcount.plans.workspace import write_table
from marshcount.sources.layers import layer_crs
from tests.builders import TM


def test_a_rerun_leaves_no_old_partition(spark, tmp_path):
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        for year in (2001, 2002):
            saved = write_table(spark.createDataFrame([(1, year)], "n int, year int"), str(tmp_path / "t"), "year")
        assert [r.year for r in saved.collect()] == [2002]
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")


def test_an_incomplete_or_mixed_system_is_rejected(spark):
    cut = TM.replace("Scale_Factor", "Other")
    layer = spark.createDataFrame([(TM,), (cut,)], "crs string")
    assert [r[0] for r in layer.select(crs_kind(F.col("crs"))).collect()] == ["transverse_mercator", None]
    with pytest.raises(ValueError, match="mixes"):
        layer_crs(layer)


@pytest.mark.parametrize("query", [Q.complete_list_rows, Q.recent_rows, Q.numeric_counts, Q.focal_species_rows])
def test_filters_scan_once_without_a_shuffle(spark, data_dir, query):
    plan = query(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1 and "Exchange" not in plan
