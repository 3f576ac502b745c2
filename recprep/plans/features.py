"""Queries over the feature stages: catalogue, user and game features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recprep.operators.activity import catalogue, user_features
from recprep.operators.embedding import OnnxSentenceEncoder, embed_distinct_texts
from recprep.operators.neighbours import top_k_neighbours
from recprep.operators.validation import game_feature_checks, user_feature_checks
from recprep.plans import pipeline
from recprep.plans.inputs import clean_all, read_inputs
from recprep.sources.snapshots import new_run_id, read_stage
from recprep.plans.sql import CLEAN_TABLES_SQL as _C
from recprep.workspace import fresh_dir


CATALOGUE_INPUTS = ("games", "games_metadata")
USER_INPUTS = ("recommendations", "users")


def _cleaned_run(spark: SparkSession, source_dir: str, tables=None) -> tuple[str, str]:
    root, run_id = fresh_dir(spark, "runs"), new_run_id()
    pipeline.clean_raw_tables(read_inputs(spark, source_dir), root, run_id, tables=tables)
    return root, run_id


def build_catalogue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean the inputs, build the run's catalogue and read it back."""
    root, run_id = _cleaned_run(spark, source_dir, CATALOGUE_INPUTS)
    pipeline.build_catalogue(spark, root, run_id)
    return read_stage(spark, root, "joined", run_id, "games")


def build_user_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean the inputs, build the run's user features and read them back."""
    root, run_id = _cleaned_run(spark, source_dir, USER_INPUTS)
    pipeline.build_user_features(spark, root, run_id)
    return read_stage(spark, root, "featurestore", run_id, "user_features")


def user_features_from_source(spark: SparkSession, source_dir: str) -> DataFrame:
    """User features as one lazy plan from the raw inputs (nothing stored)."""
    clean = clean_all(read_inputs(spark, source_dir, with_synonyms=False))
    return user_features(clean["users"], clean["recommendations"])


def embedding_inputs(spark: SparkSession, source_dir: str) -> DataFrame:
    """The two encoder texts of every catalogue row."""
    clean = clean_all(read_inputs(spark, source_dir))
    return pipeline.embedding_inputs(catalogue(clean["games"], clean["games_metadata"]))


# Equivalent SQL (DuckDB) over the raw tables.
_UWS = r"\t-\r\x1c-\x1f\x85\p{Z}"


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^[{_UWS}]+|[{_UWS}]+$', '', 'g')"


BUILD_CATALOGUE_SQL = _C + "SELECT * FROM catalogue"
BUILD_USER_FEATURES_SQL = _C + """
SELECT u.user_id, u.products, u.reviews, a.num_reviews, a.total_playtime, a.avg_playtime, a.num_liked,
       a.distinct_games_reviewed, a.liked_ratio,
       CAST(u.reviews AS DOUBLE) / NULLIF(u.products, 0) AS avg_reviews_per_game
FROM clean_users u LEFT JOIN (
  SELECT user_id, count(*) AS num_reviews, sum(CAST(hours AS DOUBLE)) AS total_playtime,
         avg(CAST(hours AS DOUBLE)) AS avg_playtime, count(*) FILTER (WHERE is_recommended) AS num_liked,
         count(app_id) AS distinct_games_reviewed,
         count(*) FILTER (WHERE is_recommended) / count(*) AS liked_ratio
  FROM clean_reviews GROUP BY user_id) a ON u.user_id = a.user_id"""
EMBEDDING_INPUTS_SQL = _C + (
    "SELECT app_id, " + _strip("coalesce(description, '')") + " AS description_text, "
    + _strip("coalesce(array_to_string(tags, ', '), '')") + " AS tags_text FROM catalogue"
)


# Session setting naming a folder with model.onnx and tokenizer.json of the
# sentence encoder, for callers that pass no encoder.
ENCODER_DIR_CONF = "spark.recprep.encoder.modelDir"
EMBEDDING_DIM = 384


def session_encoder(spark: SparkSession):
    """The sentence encoder named by the session; an error if it names none."""
    model_dir = spark.conf.get(ENCODER_DIR_CONF, None)
    if not model_dir:
        raise ValueError(f"pass an encoder or set {ENCODER_DIR_CONF} to the folder of a sentence encoder")
    return OnnxSentenceEncoder(model_dir)


def _catalogue_run(spark: SparkSession, source_dir: str) -> tuple[str, str]:
    root, run_id = _cleaned_run(spark, source_dir, CATALOGUE_INPUTS)
    pipeline.build_catalogue(spark, root, run_id)
    return root, run_id


def embed_texts(spark: SparkSession, source_dir: str, encoder=None) -> DataFrame:
    """Every distinct encoder text of the catalogue with its vector."""
    clean = clean_all(read_inputs(spark, source_dir))
    texts = pipeline.embedding_inputs(catalogue(clean["games"], clean["games_metadata"]))
    both = texts.select(F.explode(F.array("description_text", "tags_text")).alias("text"))
    return embed_distinct_texts(both, encoder or session_encoder(spark))


def build_game_features(spark: SparkSession, source_dir: str, encoder=None) -> DataFrame:
    """Clean, build the catalogue, embed it; read the feature table back."""
    root, run_id = _catalogue_run(spark, source_dir)
    pipeline.build_game_features(spark, root, run_id, encoder or session_encoder(spark))
    return read_stage(spark, root, "featurestore", run_id, "game_features")


def validate_game_features(spark: SparkSession, source_dir: str, encoder=None) -> DataFrame:
    """Checks of a freshly built game feature table against its catalogue."""
    root, run_id = _catalogue_run(spark, source_dir)
    pipeline.build_game_features(spark, root, run_id, encoder or session_encoder(spark))
    feats = read_stage(spark, root, "featurestore", run_id, "game_features")
    cat = read_stage(spark, root, "joined", run_id, "games")
    return game_feature_checks(feats, cat, EMBEDDING_DIM)


def validate_user_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Checks of a freshly built user feature table against its laws."""
    root, run_id = _cleaned_run(spark, source_dir, USER_INPUTS)
    pipeline.build_user_features(spark, root, run_id)
    feats = read_stage(spark, root, "featurestore", run_id, "user_features")
    users = read_stage(spark, root, "clean", run_id, "users")
    reviews = read_stage(spark, root, "clean", run_id, "recommendations")
    return user_feature_checks(feats, users, reviews)


def similar_games(features: DataFrame, k: int = 10) -> DataFrame:
    """Top-``k`` other games by cosine of description vectors."""
    vecs = features.where(F.col("app_id").isNotNull()).select(
        F.col("app_id").alias("id"), F.col("desc_emb").alias("vec"))
    top = top_k_neighbours(vecs, vecs, k, metric="cosine", exclude_self=True)
    return top.select(F.col("qid").alias("app_id"), "rank", F.col("iid").alias("neighbour_id"),
                      F.col("score").alias("similarity"))


def similar_games_by_embedding(spark: SparkSession, source_dir: str, encoder=None) -> DataFrame:
    """The ten most similar other games of every game, by description."""
    feats = build_game_features(spark, source_dir, encoder)
    return similar_games(feats)
