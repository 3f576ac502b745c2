"""Streaming jobs end where the batch jobs end, across restarts."""

from pyspark.sql import functions as F

from recprep.operators.activity import user_activity
from recprep.operators.cleaning import clean_reviews
from recprep.sources.feed import split_feed
from recprep.streaming import feed as feed_stream
from recprep.streaming import reviews as review_stream


def _stage(df, folder, parts):
    ranged = df.withColumn("_r", F.monotonically_increasing_id()).repartitionByRange(parts, "_r")
    ranged = ranged.withColumn("_p", F.spark_partition_id()).drop("_r").cache()
    return [(ranged.where(F.col("_p") == p).drop("_p"), f"{folder}/part-{p:03d}") for p in range(parts)]


def _rows(df):
    return sorted(map(str, df.collect()))


def test_clean_reviews_stream_with_restart(spark, sf001, scratch):
    raw = spark.read.parquet(f"{sf001}/recommendations.parquet")
    staged = _stage(raw, f"{scratch}/src", 4)
    for i, (df, path) in enumerate(staged):
        df.coalesce(1).write.parquet(path)
        if i in (1, 3):  # run, stop, add files, restart on the same checkpoint
            stream = review_stream.raw_review_stream(spark, f"{scratch}/src/*", files_per_batch=1)
            review_stream.start_clean_reviews(stream, f"{scratch}/out", f"{scratch}/ckpt").awaitTermination()
    out = spark.read.parquet(f"{scratch}/out")
    assert _rows(out) == _rows(clean_reviews(raw))


def test_repeat_detection_keeps_small_state_on_disk(spark, scratch):
    row = ("1", "0", "0", "2024-01-01", "true", "1.0", "u 1", "2")
    near = ("1", "0", "0", "2024-01-01", "true", "1.0", "u", "1 2")  # the same texts with another border
    for part in range(2):
        spark.createDataFrame([row, near], review_stream.RAW_REVIEW_SCHEMA).coalesce(1).write.parquet(
            f"{scratch}/src/part-{part}")
    before = dict(spark.conf.getAll)
    stream = review_stream.raw_review_stream(spark, f"{scratch}/src/*", files_per_batch=1)
    query = review_stream.start_clean_reviews(stream, f"{scratch}/out", f"{scratch}/ckpt")
    query.awaitTermination()
    assert dict(spark.conf.getAll) == before
    assert any(name.startswith("rocksdb") for name in query.lastProgress["stateOperators"][0]["customMetrics"])
    assert sorted(r["user_id"] for r in spark.read.parquet(f"{scratch}/out").collect()) == ["u", "u 1"]


def test_user_activity_stream(spark, sf001, scratch):
    raw = spark.read.parquet(f"{sf001}/recommendations.parquet")
    for df, path in _stage(raw, f"{scratch}/src", 3):
        df.coalesce(1).write.parquet(path)
        stream = review_stream.raw_review_stream(spark, f"{scratch}/src/*", files_per_batch=1)
        review_stream.start_user_activity(stream, f"{scratch}/act", f"{scratch}/ckpt").awaitTermination()
    got = review_stream.read_user_activity(spark, f"{scratch}/act")
    want = user_activity(clean_reviews(raw))
    r = lambda df: sorted((x["user_id"], x["num_reviews"], round(x["total_playtime"] or 0, 6), x["num_liked"],
                           x["distinct_games_reviewed"]) for x in df.collect())
    assert r(got) == r(want)
    # Compacting the first batches and reading the rest on top gives the same table.
    review_stream.compact_user_activity(spark, f"{scratch}/act", 1, f"{scratch}/compacted-1")
    assert r(review_stream.read_compacted_activity(spark, f"{scratch}/compacted-1", f"{scratch}/act")) == r(want)


def test_feed_stream(spark, sf001, scratch):
    raw = spark.read.parquet(f"{sf001}/meta_feed.parquet")
    for df, path in _stage(raw, f"{scratch}/src", 2):
        df.coalesce(1).write.parquet(path)
        stream = feed_stream.raw_feed_stream(spark, f"{scratch}/src/*", files_per_batch=1)
        feed_stream.start_feed_ingest(stream, f"{scratch}/good", f"{scratch}/bad", f"{scratch}/ckpt").awaitTermination()
    good, bad = split_feed(raw)
    assert _rows(spark.read.parquet(f"{scratch}/good").drop("batch_id")) == _rows(good)
    bad_path_rows = spark.read.parquet(f"{scratch}/bad").drop("batch_id") if bad.count() else None
    if bad_path_rows is not None:
        assert _rows(bad_path_rows) == _rows(bad)


def test_daily_counts_drop_only_late_rows(spark, scratch):
    cols = "app_id string, helpful string, funny string, date string, is_recommended string, hours string, " \
           "user_id string, review_id string"
    early = [("1", "0", "0", "2024-01-01", "true", "1.0", "u", str(i)) for i in range(3)]
    later = [("1", "0", "0", "2024-03-01", "true", "1.0", "u", str(i + 10)) for i in range(2)]
    late = [("1", "0", "0", "2023-12-01", "false", "1.0", "u", "99")]
    for i, rows in enumerate((early, later, late, [("1", "0", "0", "2024-06-01", "true", "1", "u", "100")])):
        spark.createDataFrame(rows, cols).coalesce(1).write.parquet(f"{scratch}/src/part-{i:03d}")
    stream = review_stream.raw_review_stream(spark, f"{scratch}/src/*", files_per_batch=1)
    review_stream.start_daily_counts(stream, f"{scratch}/daily", f"{scratch}/ckpt", lateness="10 days") \
        .awaitTermination()
    got = {str(r["day"]): r["reviews"] for r in spark.read.parquet(f"{scratch}/daily").collect()}
    assert got["2024-01-01"] == 3 and got["2024-03-01"] == 2
    assert "2023-12-01" not in got
