"""Behaviour aggregates over clean reviews, and the two left joins that
attach them (user features) or metadata (catalogue).

Aggregation always happens before the join, so the join sees one row per
key from the review side. Hot keys (a game or reviewer holding a large share
of reviews) are absorbed by partial aggregation before the shuffle; only one
partial row per key and task crosses the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ACTIVITY_COLUMNS = (
    "num_reviews", "total_playtime", "avg_playtime", "num_liked",
    "distinct_games_reviewed", "liked_ratio",
)


def user_activity(reviews: DataFrame, distinct_games: bool = False) -> DataFrame:
    """One row per user_id with count, playtime, likes and like ratio.

    ``distinct_games_reviewed`` counts review rows with a game, repeats of
    one game included; ``distinct_games=True`` counts distinct games instead.
    Float hours are widened to double before summing.
    """
    hours = F.col("hours").cast("double")
    games = F.count_distinct("app_id") if distinct_games else F.count("app_id")
    agg = reviews.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("num_reviews"),
        F.sum(hours).alias("total_playtime"),
        F.avg(hours).alias("avg_playtime"),
        F.count_if(F.col("is_recommended")).alias("num_liked"),
        games.alias("distinct_games_reviewed"),
    )
    return agg.withColumn("liked_ratio", F.try_divide(F.col("num_liked"), F.col("num_reviews")).cast("double"))


def game_activity(reviews: DataFrame) -> DataFrame:
    """One row per non-NULL app_id: reviews, playtime, likes, reviewers."""
    hours = F.col("hours").cast("double")
    agg = reviews.where(F.col("app_id").isNotNull()).groupBy("app_id").agg(
        F.count(F.lit(1)).alias("num_reviews"),
        F.sum(hours).alias("total_playtime"),
        F.avg(hours).alias("avg_playtime"),
        F.count_if(F.col("is_recommended")).alias("num_liked"),
        F.count_distinct("user_id").alias("reviewers"),
    )
    return agg.withColumn("liked_ratio", F.try_divide(F.col("num_liked"), F.col("num_reviews")).cast("double"))


def user_features(users: DataFrame, reviews: DataFrame, distinct_games: bool = False) -> DataFrame:
    """Every user row with its review aggregates (NULL when it has none) and
    ``avg_reviews_per_game`` = reviews / products (NULL for a zero divisor)."""
    activity = user_activity(reviews, distinct_games)
    joined = users.join(activity, "user_id", "left")
    ratio = F.try_divide(F.col("reviews"), F.col("products")).cast("double")
    return joined.select(*users.columns, *ACTIVITY_COLUMNS, ratio.alias("avg_reviews_per_game"))


def catalogue(games: DataFrame, metadata: DataFrame) -> DataFrame:
    """Each game row paired with every metadata row of equal app_id.

    Games without a partner (or with a NULL id) keep one row with NULL
    description and tags; metadata for unknown games is dropped.
    """
    meta = metadata.select("app_id", "description", "tags").where(F.col("app_id").isNotNull())
    keyed = games.where(F.col("app_id").isNotNull())
    # NULL ids can never match; joining them would send all of them to one
    # shuffle partition, so they bypass the join.
    unkeyed = games.where(F.col("app_id").isNull()).select(
        *games.columns,
        F.lit(None).cast("string").alias("description"),
        F.lit(None).cast("array<string>").alias("tags"),
    )
    joined = keyed.join(meta, "app_id", "left").select(*games.columns, "description", "tags")
    return joined.unionByName(unkeyed)
