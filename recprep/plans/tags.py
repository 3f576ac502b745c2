"""Tag vocabulary reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recprep.functions.tags import keep_tag, tag_key
from recprep.operators import cleaning
from recprep.operators.itemsets import frequent_sets
from recprep.operators.tagging import normalize_tags, tag_mapping
from recprep.plans.inputs import clean_all, read_inputs
from recprep.plans.reports import ranked_top
from recprep.sources.tables import read_table
from recprep.plans.sql import CLEAN_TABLES_SQL as _C, keep_tag_sql, normalized_tags_sql, tag_key_sql


def tag_key_mapping(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct raw tag spelling with its key, final tag and count."""
    raw = read_table(spark, source_dir, "games_metadata")
    return tag_mapping(raw, read_table(spark, source_dir, "tag_synonyms"))


def normalize_tag_lists(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw metadata row with its tag list normalised."""
    raw = read_table(spark, source_dir, "games_metadata").select("app_id", "tags")
    return normalize_tags(raw, read_table(spark, source_dir, "tag_synonyms"))


def tag_frequencies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Occurrences of each clean tag and the number of games carrying it."""
    meta = clean_all(read_inputs(spark, source_dir))["games_metadata"]
    elems = meta.select("app_id", F.explode("tags").alias("tag"))
    return elems.groupBy("tag").agg(
        F.count(F.lit(1)).alias("occurrences"), F.count_distinct("app_id").alias("games"))


def top_tags(spark: SparkSession, source_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent clean tags; ties by tag text."""
    freq = tag_frequencies(spark, source_dir).select("tag", "occurrences")
    return ranked_top(freq, k, [F.desc("occurrences"), F.asc("tag")]).select("rank", "tag", "occurrences")


def frequent_tag_sets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sets of tags that at least 5 % of all games carry together."""
    meta = clean_all(read_inputs(spark, source_dir), keep_repeats=True)["games_metadata"].where("app_id IS NOT NULL")
    games = meta.groupBy("app_id").agg(F.array_distinct(F.flatten(F.collect_set("tags"))).alias("items"))
    return frequent_sets(games.select("items")).select(
        F.col("items").alias("tags"), F.col("baskets").alias("games"), "support", "lift")


def synonym_hits(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many kept metadata tags each synonym rule rewrote."""
    kept = cleaning.kept_metadata(read_table(spark, source_dir, "games_metadata"))
    keys = kept.select(F.explode(F.filter("tags", keep_tag)).alias("t")).select(tag_key(F.col("t")).alias("tag_key"))
    hits = keys.groupBy("tag_key").agg(F.count(F.lit(1)).alias("hits"))
    rules = read_table(spark, source_dir, "tag_synonyms").select("tag_key", "synonym")
    out = rules.join(hits, "tag_key", "left")
    return out.select("tag_key", "synonym", F.coalesce(F.col("hits"), F.lit(0)).cast("bigint").alias("hits"))


# Equivalent SQL (DuckDB) over the raw tables.
_ELEMS = "(SELECT unnest(tags) AS raw_tag FROM games_metadata)"
TAG_KEY_MAPPING_SQL = _C + f"""
SELECT raw_tag, {tag_key_sql('raw_tag')} AS tag_key,
       coalesce(syn.m[{tag_key_sql('raw_tag')}], {tag_key_sql('raw_tag')}) AS tag, count(*) AS occurrences
FROM {_ELEMS} e, syn WHERE {keep_tag_sql('raw_tag')} GROUP BY raw_tag, syn.m"""
NORMALIZE_TAG_LISTS_SQL = _C + f"""
SELECT app_id, {normalized_tags_sql('tags')} AS tags FROM games_metadata, syn"""
TAG_FREQUENCIES_SQL = _C + """
SELECT tag, count(*) AS occurrences, count(DISTINCT app_id) AS games
FROM (SELECT app_id, unnest(tags) AS tag FROM clean_metadata) GROUP BY tag"""
TOP_TAGS_SQL = _C + """
SELECT CAST(row_number() OVER (ORDER BY occurrences DESC, tag) AS INTEGER) AS rank, tag, occurrences
FROM (SELECT tag, count(*) AS occurrences FROM (SELECT unnest(tags) AS tag FROM clean_metadata) GROUP BY tag)
ORDER BY rank LIMIT 20"""
SYNONYM_HITS_SQL = _C + f"""
SELECT s.tag_key, s.synonym,
  (SELECT count(*) FROM (SELECT unnest(tags) AS t FROM kept_metadata) e
   WHERE {keep_tag_sql('e.t')} AND {tag_key_sql('e.t')} = s.tag_key) AS hits
FROM tag_synonyms s"""
