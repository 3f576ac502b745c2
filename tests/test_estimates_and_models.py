"""Approximate profiles stay within their stated error; the factor model
ranks held-out preferences above random ones; checks catch broken tables."""

import math
from pathlib import Path

import numpy as np
import pytest

from recprep.operators.cleaning import clean_reviews
from recprep.operators.validation import (FeatureCheckError, game_feature_checks, require_game_features,
                                          require_user_features, user_feature_checks)
from recprep.plans import profiles, reports


def test_approx_cardinality_within_error(spark, sf01):
    exact = {(r["table_name"], r["column_name"]): r["distinct_count"]
             for r in profiles.profile_cardinality(spark, sf01).collect()}
    approx = {(r["table_name"], r["column_name"]): r["approx_distinct"]
              for r in profiles.approx_cardinality(spark, sf01).collect()}
    assert exact.keys() == approx.keys()
    for key, n in exact.items():
        allowed = 1 if n < 20 else 0.05 * n
        assert abs(approx[key] - n) <= allowed, (key, n, approx[key])


def test_hours_quantiles_rank_condition(spark, sf01):
    hours = sorted(r[0] for r in clean_reviews(spark.read.parquet(f"{sf01}/recommendations.parquet"))
                   .where("hours IS NOT NULL").select("hours").collect())
    n = len(hours)
    arr = np.array(hours, dtype=np.float32)
    got = reports.approx_hours_quantiles(spark, sf01).orderBy("probability").collect()
    assert [r["probability"] for r in got] == list(reports.HOURS_PROBABILITIES)
    last = -math.inf
    for r in got:
        v = np.float32(r["hours"])
        lo, hi = np.searchsorted(arr, v, "left") + 1, np.searchsorted(arr, v, "right")
        assert lo <= hi, "value must occur in the data"
        target = r["probability"] * n
        assert min(abs(rank - target) for rank in (lo, hi, min(max(target, lo), hi))) <= 0.01 * n
        assert v >= last
        last = v


def test_sample_size_and_membership(spark, sf01):
    clean = clean_reviews(spark.read.parquet(f"{sf01}/recommendations.parquet"))
    n = clean.count()
    sample = reports.sample_reviews(spark, sf01)
    k = sample.count()
    assert abs(k - 0.01 * n) <= 5 * math.sqrt(0.0099 * n) + 1
    assert sample.exceptAll(clean).count() == 0
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    again = sorted(map(str, reports.sample_reviews(spark, sf01).collect()))
    spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sorted(map(str, sample.collect())) == again
    assert again != sorted(map(str, reports.sample_reviews(spark, sf01, seed=8).collect()))


def test_checks_flag_broken_tables(spark):
    cat = spark.createDataFrame([(1,), (1,), (2,), (None,)], "app_id bigint")
    good = spark.createDataFrame([(1, [0.1, 0.2], [0.0, 0.0]), (1, [0.1, 0.2], [0.0, 0.0]),
                                  (2, [0.1, 0.2], [0.0, 0.0]), (None, [0.0, 1.0], [1.0, 0.0])],
                                 "app_id bigint, desc_emb array<float>, tags_emb array<float>")
    row = game_feature_checks(good, cat, dim=2).first()
    assert tuple(row) == (4, 4, 0, 0, 0, 0)
    require_game_features(row)
    bad = spark.createDataFrame([(1, [0.1, None], [0.0, 0.0]), (2, [float("nan"), 0.2], [0.0]),
                                 (None, [0.0, 1.0], [1.0, 0.0])],
                                "app_id bigint, desc_emb array<float>, tags_emb array<float>")
    row = game_feature_checks(bad, cat, dim=2).first()
    assert tuple(row) == (3, 4, 1, 1, 1, 1)
    with pytest.raises(FeatureCheckError):
        require_game_features(row)
    users = spark.createDataFrame([("a", 1, 2), ("b", 0, 1)], "user_id string, products int, reviews int")
    reviews = spark.createDataFrame([("a", 2.0), ("a", 4.0)], "user_id string, hours float")
    feats = spark.createDataFrame(
        [("a", 1, 2, 2, 6.0, 5.0, 3, 3, 1.5, 2.0), ("b", 0, 1, None, None, None, None, None, None, None)],
        "user_id string, products int, reviews int, num_reviews long, total_playtime double, avg_playtime double,"
        " num_liked long, distinct_games_reviewed long, liked_ratio double, avg_reviews_per_game double")
    row = user_feature_checks(feats, users, reviews).first()
    assert tuple(row) == (2, 2, 1, 1, 1, 1, 1)
    with pytest.raises(FeatureCheckError):
        require_user_features(row)


def test_newest_review_date_is_found_without_comparing_rows(spark, sf001, monkeypatch):
    compared = []

    def watched(raw, keep_repeats=False):
        compared.append(not keep_repeats)
        return clean_reviews(raw, keep_repeats)

    monkeypatch.setattr(reports.cleaning, "clean_reviews", watched)
    reports.user_review_recency(spark, sf001)
    assert sorted(compared) == [False, True]
