"""Publication checks for the two feature tables.

Each check is one aggregation producing a single row of counts, so it
scales with the table and never brings rows to the driver; only the one
result row is read when a job decides whether to publish.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class FeatureCheckError(RuntimeError):
    """A feature table broke a law it must keep."""


def _bad_vector(c: str, dim: int) -> tuple:
    col = F.col(c)
    null_part = col.isNull() | F.exists(col, lambda x: x.isNull())
    width = F.coalesce(F.size(col) != dim, F.lit(True))
    non_finite = F.exists(col, lambda x: F.isnan(x) | (F.abs(x) == F.lit(float("inf"))))
    return null_part, width, F.coalesce(non_finite, F.lit(False))


def game_feature_checks(features: DataFrame, catalogue: DataFrame, dim: int = 384) -> DataFrame:
    """feature_rows, catalogue_rows, missing_ids, null_vectors, wrong_width,
    non_finite for a game feature table and its catalogue."""
    d_null, d_width, d_inf = _bad_vector("desc_emb", dim)
    t_null, t_width, t_inf = _bad_vector("tags_emb", dim)
    f = features.select(
        "app_id",
        (d_null | t_null).alias("_null"),
        (d_width | t_width).alias("_width"),
        (d_inf | t_inf).alias("_inf"),
    )
    per_id_f = f.groupBy("app_id").agg(F.count(F.lit(1)).alias("nf"))
    per_id_c = catalogue.groupBy("app_id").agg(F.count(F.lit(1)).alias("nc"))
    ids = per_id_c.join(per_id_f, per_id_c["app_id"].eqNullSafe(per_id_f["app_id"]), "full")
    missing = ids.agg(
        F.coalesce(F.sum(F.greatest(F.coalesce("nc", F.lit(0)) - F.coalesce("nf", F.lit(0)), F.lit(0))), F.lit(0))
        .cast("bigint").alias("missing_ids"),
        F.coalesce(F.sum("nf"), F.lit(0)).cast("bigint").alias("feature_rows"),
        F.coalesce(F.sum("nc"), F.lit(0)).cast("bigint").alias("catalogue_rows"),
    )
    flags = f.agg(
        F.count_if("_null").alias("null_vectors"),
        F.count_if("_width").alias("wrong_width"),
        F.count_if("_inf").alias("non_finite"),
    )
    # Two one-row aggregates stacked and folded into one row (no join needed).
    both = missing.unionByName(flags, allowMissingColumns=True)
    return both.agg(*[F.max(c).alias(c) for c in
                      ("feature_rows", "catalogue_rows", "missing_ids", "null_vectors", "wrong_width", "non_finite")])


def user_feature_checks(features: DataFrame, users: DataFrame, reviews: DataFrame) -> DataFrame:
    """feature_rows, user_rows, no_reviews, bad_ratio, bad_games,
    bad_average, zero_products for a user feature table."""
    hours = (reviews.where(F.col("hours").isNotNull()).groupBy("user_id")
             .agg(F.min(F.col("hours").cast("double")).alias("_lo"), F.max(F.col("hours").cast("double")).alias("_hi")))
    f = features.join(hours, "user_id", "left")
    avg = F.col("avg_playtime")
    bad_avg = avg.isNotNull() & (F.col("_lo").isNull() | (avg < F.col("_lo") - 1e-9 * F.abs(F.col("_lo")))
                                 | (avg > F.col("_hi") + 1e-9 * F.abs(F.col("_hi"))))
    checks = f.agg(
        F.count(F.lit(1)).alias("feature_rows"),
        F.count_if(F.col("num_reviews").isNull()).alias("no_reviews"),
        F.count_if((F.col("liked_ratio") < 0) | (F.col("liked_ratio") > 1)).alias("bad_ratio"),
        F.count_if(F.col("distinct_games_reviewed") > F.col("num_reviews")).alias("bad_games"),
        F.count_if(bad_avg).alias("bad_average"),
        F.count_if(F.col("products") == 0).alias("zero_products"),
    )
    user_rows = users.agg(F.count(F.lit(1)).alias("user_rows"))
    return checks.unionByName(user_rows, allowMissingColumns=True).agg(
        *[F.max(c).alias(c) for c in ("feature_rows", "user_rows", "no_reviews", "bad_ratio", "bad_games",
                                      "bad_average", "zero_products")])


def require_game_features(check_row) -> None:
    """Raise unless a game feature check row describes a correct build."""
    r = check_row.asDict()
    if r["feature_rows"] != r["catalogue_rows"] or any(
            r[c] for c in ("missing_ids", "null_vectors", "wrong_width", "non_finite")):
        raise FeatureCheckError(f"game features failed checks: {r}")


def require_user_features(check_row) -> None:
    """Raise unless a user feature check row keeps every law."""
    r = check_row.asDict()
    if r["feature_rows"] != r["user_rows"] or any(r[c] for c in ("bad_ratio", "bad_games", "bad_average")):
        raise FeatureCheckError(f"user features failed checks: {r}")
