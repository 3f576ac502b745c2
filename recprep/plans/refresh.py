"""Bring an earlier run up to date with later deliveries, under a new run id.

A refresh reads the earlier run's clean tables, adds what is new and writes
only tables of its own run id, copies of unchanged ones included, so a
refreshed run can be refreshed again. The earlier raw inputs are never cleaned again
and the earlier run's tables stay as they are.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recprep.operators import cleaning
from recprep.operators.activity import catalogue, user_features
from recprep.operators.tagging import normalize_tags
from recprep.plans import pipeline
from recprep.plans.inputs import read_inputs
from recprep.plans.sql import CLEAN_REVIEWS_BODY, CLEAN_TABLES_SQL as _C, normalized_tags_sql, present_sql
from recprep.plans.features import BUILD_USER_FEATURES_SQL
from recprep.plans.feed import PARSE_METADATA_FEED_SQL
from recprep.sources.feed import split_feed
from recprep.sources.snapshots import RUN_ID_FORMAT, new_run_id, read_stage, write_stage
from recprep.sources.tables import read_table
from recprep.workspace import fresh_dir


def later_run_id(earlier: str) -> str:
    """A run id for now that differs from ``earlier`` and sorts after it."""
    after = (datetime.strptime(earlier, RUN_ID_FORMAT) + timedelta(seconds=1)).strftime(RUN_ID_FORMAT)
    return max(after, new_run_id())


def drop_metadata(good_lines: DataFrame, synonyms: DataFrame | None) -> DataFrame:
    """Clean metadata of a drop: for each game, its complete records in the last file.

    Files are ordered by name. Several differing records of one game in its
    last file all stay.
    """
    complete = cleaning.drop_incomplete(good_lines.select("app_id", "description", "tags", "source_file"))
    last = F.max("source_file").over(Window.partitionBy("app_id"))
    newest = complete.withColumn("_last", last).where(F.col("source_file") == F.col("_last"))
    return normalize_tags(cleaning.dedupe_rows(newest.select("app_id", "description", "tags")), synonyms)


def refresh_catalogue_run(spark: SparkSession, root: str, earlier: str, run_id: str, feed: DataFrame,
                          synonyms: DataFrame | None, fmt: str = "parquet") -> int:
    """Merge a metadata drop into run ``earlier`` and write the catalogue of ``run_id``.

    Games that the drop describes get its records instead of their earlier
    ones; all others keep theirs. Lines that are no record go to the run's
    quarantine. Returns the rows of the catalogue.
    """
    good, bad = split_feed(feed)
    write_stage(bad, root, "quarantine", run_id, "games_metadata", fmt)
    new = drop_metadata(good, synonyms)
    old = read_stage(spark, root, "clean", earlier, "games_metadata", fmt)
    kept = old.join(new.select("app_id").distinct(), "app_id", "left_anti")
    write_stage(kept.select(old.columns).unionByName(new), root, "clean", run_id, "games_metadata", fmt)
    merged = read_stage(spark, root, "clean", run_id, "games_metadata", fmt)
    games = _carried(spark, root, earlier, run_id, "games", fmt)
    return write_stage(catalogue(games, merged), root, "joined", run_id, "games", fmt)


def refresh_user_features_run(spark: SparkSession, root: str, earlier: str, run_id: str, feed: DataFrame,
                              fmt: str = "parquet") -> int:
    """Add new raw reviews to run ``earlier`` and write the user features of ``run_id``.

    A new review that equals an earlier one in every typed column is not
    added. Returns the rows of the feature table.
    """
    old = read_stage(spark, root, "clean", earlier, "recommendations", fmt)
    new = cleaning.clean_reviews(feed)
    write_stage(_with_added(old, new), root, "clean", run_id, "recommendations", fmt)
    merged = read_stage(spark, root, "clean", run_id, "recommendations", fmt)
    users = _carried(spark, root, earlier, run_id, "users", fmt)
    return write_stage(user_features(users, merged), root, "featurestore", run_id, "user_features", fmt)


def _with_added(old: DataFrame, new: DataFrame) -> DataFrame:
    """Every row of ``old``, and the rows of ``new`` that equal none of them (NULL equals NULL).

    Equal rows meet in one window, so ``old`` is read once.
    """
    both = old.withColumn("_old", F.lit(True)).unionByName(new.withColumn("_old", F.lit(False)))
    known = F.bool_or("_old").over(Window.partitionBy(*old.columns))
    return both.withColumn("_known", known).where("_old OR NOT _known").select(*old.columns)


def _carried(spark: SparkSession, root: str, earlier: str, run_id: str, name: str, fmt: str) -> DataFrame:
    """A clean table taken over unchanged, as the new run's own copy."""
    write_stage(read_stage(spark, root, "clean", earlier, name, fmt), root, "clean", run_id, name, fmt)
    return read_stage(spark, root, "clean", run_id, name, fmt)


def _earlier_run(spark: SparkSession, source_dir: str, tables) -> tuple[str, str]:
    root, run_id = fresh_dir(spark, "runs"), new_run_id()
    pipeline.clean_raw_tables(read_inputs(spark, source_dir), root, run_id, tables=tables)
    return root, run_id


def refresh_catalogue(spark: SparkSession, source_dir: str) -> DataFrame:
    """The catalogue of a run after the metadata drop ``meta_feed``."""
    root, earlier = _earlier_run(spark, source_dir, ("games", "games_metadata"))
    run_id = later_run_id(earlier)
    refresh_catalogue_run(spark, root, earlier, run_id, read_table(spark, source_dir, "meta_feed"),
                          read_table(spark, source_dir, "tag_synonyms"))
    return read_stage(spark, root, "joined", run_id, "games")


def refresh_user_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """The user features of a run after the reviews of ``review_feed`` arrived."""
    root, earlier = _earlier_run(spark, source_dir, ("recommendations", "users"))
    run_id = later_run_id(earlier)
    refresh_user_features_run(spark, root, earlier, run_id, read_table(spark, source_dir, "review_feed"))
    return read_stage(spark, root, "featurestore", run_id, "user_features")


# Equivalent SQL (DuckDB) over the raw tables.
REFRESH_CATALOGUE_SQL = _C + f"""
, drop_lines AS ({PARSE_METADATA_FEED_SQL}),
complete AS (SELECT * FROM drop_lines WHERE app_id IS NOT NULL AND {present_sql("description")} AND {present_sql("tags", True)}),
newest AS (SELECT DISTINCT app_id, description, tags FROM complete c
           WHERE source_file = (SELECT max(source_file) FROM complete o WHERE o.app_id = c.app_id)),
merged AS (SELECT * FROM clean_metadata WHERE app_id NOT IN (SELECT app_id FROM newest)
           UNION ALL SELECT k.app_id, k.description, {normalized_tags_sql("k.tags")} FROM newest k, syn)
SELECT g.*, m.description, m.tags FROM clean_games g LEFT JOIN merged m ON g.app_id = m.app_id"""
_FEED_REVIEWS = CLEAN_REVIEWS_BODY.replace("FROM recommendations", "FROM review_feed")
REFRESH_USER_FEATURES_SQL = BUILD_USER_FEATURES_SQL.replace("FROM clean_reviews GROUP", "FROM merged GROUP").replace(_C, _C + f"""
, arrived AS ({_FEED_REVIEWS}),
merged AS (SELECT * FROM clean_reviews UNION ALL
           SELECT a.* FROM arrived a WHERE a NOT IN (SELECT c FROM clean_reviews c))""", 1)
