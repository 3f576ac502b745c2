"""Referential checks between the clean tables.

Every check aggregates before it joins, so a hot key (a game with a large
share of reviews, a reviewer with many) reaches the join as one row. Joins
are semi and anti joins on single keys; the planner picks broadcast or
shuffled execution from runtime sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recprep.plans.inputs import clean_all, read_inputs
from recprep.plans.sql import CLEAN_TABLES_SQL as _C


def metadata_key_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Games with two or more clean metadata rows."""
    meta = clean_all(read_inputs(spark, source_dir))["games_metadata"]
    return (
        meta.groupBy("app_id")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("description").alias("descriptions"))
        .where(F.col("rows") > 1)
    )


def catalogue_fanout(spark: SparkSession, source_dir: str) -> DataFrame:
    """Games on several catalogue rows, split into games and metadata rows.

    Counts come from the two inputs per key instead of materialising the
    catalogue: catalogue rows = games rows * max(1, metadata rows).
    """
    clean = clean_all(read_inputs(spark, source_dir))
    g = clean["games"].where(F.col("app_id").isNotNull()).groupBy("app_id").agg(
        F.count(F.lit(1)).alias("games_rows"))
    m = clean["games_metadata"].groupBy("app_id").agg(F.count(F.lit(1)).alias("m"))
    joined = g.join(m, "app_id", "left").select(
        "app_id", "games_rows", F.coalesce(F.col("m"), F.lit(0)).cast("bigint").alias("metadata_rows"))
    out = joined.withColumn(
        "catalogue_rows", F.col("games_rows") * F.greatest(F.lit(1).cast("bigint"), F.col("metadata_rows")))
    return out.where(F.col("catalogue_rows") > 1).select("app_id", "catalogue_rows", "games_rows", "metadata_rows")


def games_without_metadata(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean games rows with a NULL id or no clean metadata row."""
    clean = clean_all(read_inputs(spark, source_dir))
    ids = clean["games_metadata"].select("app_id").where(F.col("app_id").isNotNull())
    return clean["games"].join(ids, "app_id", "left_anti").select("app_id", "title")


def reviews_for_unknown_games(spark: SparkSession, source_dir: str) -> DataFrame:
    """Review and reviewer counts for reviewed games absent from games."""
    clean = clean_all(read_inputs(spark, source_dir))
    per_game = (clean["recommendations"].where(F.col("app_id").isNotNull()).groupBy("app_id")
                .agg(F.count(F.lit(1)).alias("reviews"), F.count_distinct("user_id").alias("users")))
    known = clean["games"].select("app_id").where(F.col("app_id").isNotNull())
    return per_game.join(known, "app_id", "left_anti")


def users_without_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean user rows whose user_id has no clean review."""
    clean = clean_all(read_inputs(spark, source_dir))
    reviewers = clean["recommendations"].select("user_id").distinct()
    return clean["users"].join(reviewers, "user_id", "left_anti")


def reviewers_missing_from_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reviewers without a clean user profile, with review and game counts."""
    clean = clean_all(read_inputs(spark, source_dir))
    per_user = clean["recommendations"].groupBy("user_id").agg(
        F.count(F.lit(1)).alias("reviews"), F.count_distinct("app_id").alias("games"))
    return per_user.join(clean["users"].select("user_id"), "user_id", "left_anti")


def duplicate_review_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Review ids on several clean rows, and how many distinct rows they hold."""
    reviews = clean_all(read_inputs(spark, source_dir))["recommendations"]
    distinct_rows = reviews.groupBy(*reviews.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (
        distinct_rows.groupBy("review_id")
        .agg(F.sum("_n").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
        .where(F.col("rows") > 1)
    )


# Equivalent SQL (DuckDB) over the raw tables.
METADATA_KEY_CONFLICTS_SQL = _C + """
SELECT app_id, count(*) AS rows, count(DISTINCT description) AS descriptions
FROM clean_metadata GROUP BY app_id HAVING count(*) > 1"""
CATALOGUE_FANOUT_SQL = _C + """
SELECT c.app_id, c.n AS catalogue_rows,
       (SELECT count(*) FROM clean_games g WHERE g.app_id = c.app_id) AS games_rows,
       (SELECT count(*) FROM clean_metadata m WHERE m.app_id = c.app_id) AS metadata_rows
FROM (SELECT app_id, count(*) AS n FROM catalogue WHERE app_id IS NOT NULL GROUP BY app_id HAVING count(*) > 1) c"""
GAMES_WITHOUT_METADATA_SQL = _C + """
SELECT app_id, title FROM clean_games g
WHERE g.app_id IS NULL OR NOT EXISTS (SELECT 1 FROM clean_metadata m WHERE m.app_id = g.app_id)"""
REVIEWS_FOR_UNKNOWN_GAMES_SQL = _C + """
SELECT app_id, count(*) AS reviews, count(DISTINCT user_id) AS users FROM clean_reviews r
WHERE app_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM clean_games g WHERE g.app_id = r.app_id)
GROUP BY app_id"""
USERS_WITHOUT_REVIEWS_SQL = _C + """
SELECT * FROM clean_users u WHERE NOT EXISTS (SELECT 1 FROM clean_reviews r WHERE r.user_id = u.user_id)"""
REVIEWERS_MISSING_FROM_USERS_SQL = _C + """
SELECT user_id, count(*) AS reviews, count(DISTINCT app_id) AS games FROM clean_reviews r
WHERE NOT EXISTS (SELECT 1 FROM clean_users u WHERE u.user_id = r.user_id) GROUP BY user_id"""
DUPLICATE_REVIEW_IDS_SQL = _C + """
SELECT review_id, CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_rows
FROM (SELECT review_id, app_id, helpful, funny, date, is_recommended, hours, user_id, count(*) AS n
      FROM clean_reviews GROUP BY ALL)
GROUP BY review_id HAVING sum(n) > 1"""
