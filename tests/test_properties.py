"""Laws that hold for any input: idempotence, row preservation, ratio
bounds, and plans that stay inside the JVM."""

import string

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from recprep.functions.tags import tag_key
from recprep.operators.activity import user_features
from recprep.operators.cleaning import REVIEW_TYPES, clean_reviews, dedupe_rows, drop_incomplete
from recprep.plans.inputs import clean_all, read_inputs

TAG_CHARS = string.ascii_letters + " -\t\n 　\u0085 éİΣ"
SETTINGS = settings(max_examples=25, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(st.lists(st.text(alphabet=TAG_CHARS, max_size=12), min_size=1, max_size=20))
def test_tag_key_is_idempotent(spark, tags):
    df = spark.createDataFrame([(t,) for t in tags], "t string")
    once = df.select(tag_key(F.col("t")).alias("k"))
    twice = once.select(F.col("k"), tag_key(F.col("k")).alias("kk")).collect()
    assert all(r["k"] == r["kk"] for r in twice)
    for r in twice:
        assert r["k"] == r["k"].lower()
        assert not r["k"][:1].isspace() and not r["k"][-1:].isspace()


review_values = st.sampled_from(["1", "2", " ", "", "x", "1.5", "10.50", "true", "True", None])


@SETTINGS
@given(st.lists(st.tuples(*[review_values] * 8), min_size=1, max_size=30))
def test_filter_and_dedupe_are_idempotent(spark, rows):
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in REVIEW_TYPES))
    once = dedupe_rows(drop_incomplete(df))
    twice = dedupe_rows(drop_incomplete(once))
    assert sorted(map(str, once.collect())) == sorted(map(str, twice.collect()))


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "c", "d"]), st.sampled_from(["0", "3", "-1", "x"]),
                          st.sampled_from(["1", "2", None])), min_size=1, max_size=12),
       st.lists(st.tuples(st.sampled_from(["1", "2", None]), st.sampled_from(["0", "1"]),
                          st.sampled_from(["2020-01-01", "bad"]), st.sampled_from(["true", "false", "maybe"]),
                          st.sampled_from(["1.5", "", "n/a"]), st.sampled_from(["a", "b", "z"]),
                          st.sampled_from(["r1", "r2", "r3"])), max_size=30))
def test_user_features_keep_user_rows_and_bounds(spark, users, reviews):
    u = spark.createDataFrame(users, "user_id string, products string, reviews string").select(
        "user_id", F.col("products").try_cast("int").alias("products"),
        F.col("reviews").try_cast("int").alias("reviews"))
    r = spark.createDataFrame([(x[0], "0", x[1], x[2], x[3], x[4], x[5], x[6]) for x in reviews],
                              ", ".join(f"{c} string" for c in REVIEW_TYPES))
    feats = user_features(u, clean_reviews(r)).collect()
    assert len(feats) == len(users)
    for f in feats:
        assert f["liked_ratio"] is None or 0 <= f["liked_ratio"] <= 1
        assert f["num_reviews"] is None or f["distinct_games_reviewed"] <= f["num_reviews"]
        if f["products"] == 0:
            assert f["avg_reviews_per_game"] is None


def test_cleaning_plans_have_no_python(spark, sf001):
    for name, df in clean_all(read_inputs(spark, sf001)).items():
        plan = df._jdf.queryExecution().executedPlan().toString()
        for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas"):
            assert marker not in plan, (name, marker)


def test_repeated_rows_are_compared_after_the_shuffle(spark, capsys):
    rows = spark.range(100).selectExpr("string(id % 7) AS a", "string(id % 3) AS b")
    distinct = dedupe_rows(rows)
    distinct.explain()
    plan = capsys.readouterr().out
    # Plans are printed from the last step to the first.
    assert plan.rindex("HashAggregate") < plan.index("Exchange")
    assert distinct.count() == 21


def test_more_scan_tasks_give_more_comparing_tasks(spark, tmp_path):
    path = f"{tmp_path}/reviews"
    spark.range(0, 3000, 1, 30).selectExpr(*[f"string(id % 1000) AS {c}" for c in REVIEW_TYPES]).write.parquet(path)
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    try:
        raw = spark.read.parquet(path)
        scans, clean = raw.rdd.getNumPartitions(), clean_reviews(raw)
        assert scans > 8
        assert clean.rdd.getNumPartitions() >= 8 * scans
        assert clean.count() == 1000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
