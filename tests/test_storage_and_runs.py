"""Run snapshots, resuming a stopped run, and CSV exports read by header."""

import pytest
from pyspark.sql import functions as F
from recprep.sources.snapshots import check_run_id, new_run_id, read_stage, write_stage


def test_run_ids():
    rid = new_run_id()
    assert check_run_id(rid) == rid and len(rid) == 19
    with pytest.raises(ValueError):
        check_run_id("2024-01-01 00:00:00")


def test_snapshots_replace_only_their_run(spark, scratch):
    a = spark.range(10).withColumn("x", F.col("id") * 2)
    assert write_stage(a, scratch, "clean", "2024-01-01T00-00-00", "t") == 10
    assert write_stage(a.where("id < 3"), scratch, "clean", "2024-01-02T00-00-00", "t") == 3
    assert write_stage(a, scratch, "clean", "2024-01-01T00-00-00", "t") == 10
    assert read_stage(spark, scratch, "clean", "2024-01-01T00-00-00", "t").count() == 10
    assert read_stage(spark, scratch, "clean", "2024-01-02T00-00-00", "t").count() == 3


def _table_rows(spark, root, run_id, layer, name):
    df = read_stage(spark, root, layer, run_id, name)
    if name == "game_features":
        df = df.select("app_id")
    return sorted(map(str, df.collect()))
