"""Business reports over the clean tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recprep.functions.encoding import RATING_LABELS, decode_ordinal
from recprep.operators import activity, cleaning
from recprep.sources.tables import read_table
from recprep.plans.sql import CLEAN_TABLES_SQL as _C

# The platform flag columns of the catalogue.
PLATFORMS = ("win", "mac", "linux", "steam_deck")
# Probabilities reported by the hours quantile summary.
HOURS_PROBABILITIES = (0.01, 0.1, 0.25, 0.5, 0.75, 0.9, 0.99)


def _games(spark, source_dir):
    return cleaning.clean_games(read_table(spark, source_dir, "games"))


def _reviews(spark, source_dir):
    return cleaning.clean_reviews(read_table(spark, source_dir, "recommendations"))


def ranked_top(df: DataFrame, k: int, order: list, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` (a total order), numbered 1..k.

    ``orderBy().limit()`` plans as a per-task top-k with one small merge, so
    only k rows per task move; the rank is then taken over those k rows.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def rating_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean games per rating code 0-8 and NULL, with each code's label."""
    counts = _games(spark, source_dir).groupBy("rating").agg(F.count(F.lit(1)).alias("n"))
    codes = spark.createDataFrame([(i,) for i in range(len(RATING_LABELS))] + [(None,)], "rating int")
    joined = codes.join(counts, codes["rating"].eqNullSafe(counts["rating"]), "left")
    return joined.select(
        codes["rating"].alias("rating"),
        decode_ordinal(codes["rating"]).alias("label"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("games"),
    )


def platform_support_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """supported / unsupported / unknown clean games per platform flag."""
    g = _games(spark, source_dir)
    wide = g.agg(*[x for p in PLATFORMS for x in (
        F.count_if(F.col(p)).alias(f"{p}_t"),
        F.count_if(~F.col(p)).alias(f"{p}_f"),
        F.count_if(F.col(p).isNull()).alias(f"{p}_n"),
    )])
    rows = F.array(*[F.struct(F.lit(p).alias("platform"), F.col(f"{p}_t").alias("supported"),
                              F.col(f"{p}_f").alias("unsupported"), F.col(f"{p}_n").alias("unknown"))
                     for p in PLATFORMS])
    return wide.select(F.explode(rows).alias("r")).select("r.*")


def game_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-game review count, playtime, likes, reviewers and like ratio."""
    return activity.game_activity(_reviews(spark, source_dir))


def user_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-user review count, playtime, likes, reviewed games, like ratio."""
    return activity.user_activity(_reviews(spark, source_dir))


def top_games_by_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 100 most reviewed games; ties by smaller app_id."""
    counts = (_reviews(spark, source_dir).where(F.col("app_id").isNotNull())
              .groupBy("app_id").agg(F.count(F.lit(1)).alias("num_reviews")))
    top = ranked_top(counts, 100, [F.desc("num_reviews"), F.asc("app_id")])
    return top.select("rank", "app_id", "num_reviews")


def top_reviewers(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 100 users with most clean reviews; ties by user_id text order."""
    counts = _reviews(spark, source_dir).groupBy("user_id").agg(F.count(F.lit(1)).alias("num_reviews"))
    top = ranked_top(counts, 100, [F.desc("num_reviews"), F.asc("user_id")])
    return top.select("rank", "user_id", "num_reviews")


def reviews_per_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean reviews and positive verdicts per calendar month."""
    r = _reviews(spark, source_dir).where(F.col("date").isNotNull())
    return r.groupBy(F.trunc("date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_if(F.col("is_recommended")).alias("recommended"),
    )


def approx_hours_quantiles(spark: SparkSession, source_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of clean review hours (rank error <= n/accuracy).

    ``percentile_approx`` merges per-task quantile sketches, so the cost is
    one pass with a fixed-size summary per task.
    """
    r = _reviews(spark, source_dir)
    probs = list(HOURS_PROBABILITIES)
    q = r.agg(F.percentile_approx("hours", probs, accuracy).alias("q"))
    pairs = F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("probability"),
                         F.coalesce(F.col("q"), F.array_repeat(F.lit(None).cast("float"), len(probs))).alias("hours"))
    return q.select(F.explode(pairs).alias("p")).select(
        F.col("p.probability").cast("double").alias("probability"),
        F.col("p.hours").cast("float").alias("hours"),
    )


def sample_reviews(spark: SparkSession, source_dir: str, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """Random sample of clean reviews; each row kept with ``fraction``.

    Raw rows are chosen by a hash of their stored text and the seed, so a seed
    gives the same sample however the rows are spread over tasks.
    """
    raw = read_table(spark, source_dir, "recommendations").select(*cleaning.REVIEW_TYPES)
    place = F.pmod(F.xxhash64(F.lit(seed), F.to_json(F.struct("*"))), F.lit(1_000_000_000))
    return cleaning.clean_reviews(raw.where(place < round(fraction * 1_000_000_000)))


# Equivalent SQL (DuckDB) over the raw tables.

RATING_DISTRIBUTION_SQL = _C + """, codes AS (
  SELECT * FROM (VALUES """ + ", ".join(f"({i}, '{lab}')" for i, lab in enumerate(RATING_LABELS)) + """,
  (NULL, NULL)) v(rating, label))
SELECT CAST(c.rating AS INTEGER) AS rating, c.label,
       CAST((SELECT count(*) FROM clean_games g WHERE g.rating IS NOT DISTINCT FROM c.rating) AS BIGINT) AS games
FROM codes c"""
PLATFORM_SUPPORT_COUNTS_SQL = _C + "\n UNION ALL ".join(
    f"SELECT '{p}' AS platform, count(*) FILTER (WHERE {p}) AS supported, "
    f"count(*) FILTER (WHERE NOT {p}) AS unsupported, count(*) FILTER (WHERE {p} IS NULL) AS unknown "
    f"FROM clean_games" for p in PLATFORMS
)
GAME_ACTIVITY_SQL = _C + """
SELECT app_id, count(*) AS num_reviews, sum(CAST(hours AS DOUBLE)) AS total_playtime,
       avg(CAST(hours AS DOUBLE)) AS avg_playtime, count(*) FILTER (WHERE is_recommended) AS num_liked,
       count(DISTINCT user_id) AS reviewers, count(*) FILTER (WHERE is_recommended) / count(*) AS liked_ratio
FROM clean_reviews WHERE app_id IS NOT NULL GROUP BY app_id"""
USER_ACTIVITY_SQL = _C + """
SELECT user_id, count(*) AS num_reviews, sum(CAST(hours AS DOUBLE)) AS total_playtime,
       avg(CAST(hours AS DOUBLE)) AS avg_playtime, count(*) FILTER (WHERE is_recommended) AS num_liked,
       count(app_id) AS distinct_games_reviewed,
       count(*) FILTER (WHERE is_recommended) / count(*) AS liked_ratio
FROM clean_reviews GROUP BY user_id"""
TOP_GAMES_BY_REVIEWS_SQL = _C + """
SELECT CAST(row_number() OVER (ORDER BY num_reviews DESC, app_id) AS INTEGER) AS rank, app_id, num_reviews
FROM (SELECT app_id, count(*) AS num_reviews FROM clean_reviews WHERE app_id IS NOT NULL GROUP BY app_id)
ORDER BY rank LIMIT 100"""
TOP_REVIEWERS_SQL = _C + """
SELECT CAST(row_number() OVER (ORDER BY num_reviews DESC, user_id) AS INTEGER) AS rank,
       user_id, num_reviews
FROM (SELECT user_id, count(*) AS num_reviews FROM clean_reviews GROUP BY user_id)
ORDER BY rank LIMIT 100"""
REVIEWS_PER_MONTH_SQL = _C + """
SELECT CAST(date_trunc('month', date) AS DATE) AS month, count(*) AS reviews,
       count(*) FILTER (WHERE is_recommended) AS recommended
FROM clean_reviews WHERE date IS NOT NULL GROUP BY 1"""


def user_review_recency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per reviewer: first and last review date, active months, and reviews
    in the last 365 days before the newest review date of the whole table.

    Recency is measured against the data's own newest date (one global
    maximum), so results do not depend on when the job runs.
    """
    r = _reviews(spark, source_dir).where(F.col("date").isNotNull())
    # One scalar (the newest date) comes back to the driver, then becomes a
    # literal in the per-user aggregation. Repeated rows can't change it.
    every = cleaning.clean_reviews(read_table(spark, source_dir, "recommendations"), keep_repeats=True)
    newest = every.agg(F.max("date")).first()[0]
    since = F.date_sub(F.lit(newest), 365) if newest is not None else F.lit(None).cast("date")
    return r.groupBy("user_id").agg(
        F.min("date").alias("first_review"),
        F.max("date").alias("last_review"),
        F.count_distinct(F.trunc("date", "month")).alias("active_months"),
        F.count(F.lit(1)).alias("reviews"),
        F.count_if(F.col("date") > since).alias("recent_reviews"),
    )


USER_REVIEW_RECENCY_SQL = _C + """
SELECT user_id, min(date) AS first_review, max(date) AS last_review,
       count(DISTINCT date_trunc('month', date)) AS active_months, count(*) AS reviews,
       count(*) FILTER (WHERE date > (SELECT max(date) FROM clean_reviews) - INTERVAL 365 DAY) AS recent_reviews
FROM clean_reviews WHERE date IS NOT NULL GROUP BY user_id"""


def game_behaviour_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every clean game row with its review behaviour: count, playtime,
    like ratio and reviewers (NULL for games nobody reviewed), beside price,
    discount, rating code and platform flags, as ranking features.

    Reviews are aggregated per game first (a hot game becomes one row), then
    joined to the catalogue rows.
    """
    games = cleaning.clean_games(read_table(spark, source_dir, "games")).select(
        "app_id", "rating", "positive_ratio", "user_reviews", "price_final", "discount", *PLATFORMS)
    behaviour = activity.game_activity(_reviews(spark, source_dir))
    return games.join(behaviour, "app_id", "left").select(
        *games.columns, "num_reviews", "total_playtime", "avg_playtime", "num_liked", "reviewers", "liked_ratio")


GAME_BEHAVIOUR_FEATURES_SQL = _C + """
SELECT g.app_id, g.rating, g.positive_ratio, g.user_reviews, g.price_final, g.discount, g.win, g.mac, g.linux,
       g.steam_deck, a.num_reviews, a.total_playtime, a.avg_playtime, a.num_liked, a.reviewers, a.liked_ratio
FROM clean_games g LEFT JOIN (
  SELECT app_id, count(*) AS num_reviews, sum(CAST(hours AS DOUBLE)) AS total_playtime,
         avg(CAST(hours AS DOUBLE)) AS avg_playtime, count(*) FILTER (WHERE is_recommended) AS num_liked,
         count(DISTINCT user_id) AS reviewers, count(*) FILTER (WHERE is_recommended) / count(*) AS liked_ratio
  FROM clean_reviews WHERE app_id IS NOT NULL GROUP BY app_id) a ON g.app_id = a.app_id"""
