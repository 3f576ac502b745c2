"""Applying tag normalisation and the synonym table to whole tables.

The tags of each distinct list are joined to the synonyms and the rewritten
lists joined back by the list they replace. Equal lists are thus rewritten once,
rows need no ids, and neither table passes through the driver, whatever its
size. Spark broadcasts the synonyms where they are small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recprep.functions.tags import keep_tag, normalize_tag_list, tag_key


def empty_tags() -> Column:
    """An empty ``array<string>`` literal."""
    return F.array().cast("array<string>")


def synonym_by_key(synonyms: DataFrame) -> DataFrame:
    """``_key, _syn``: one synonym per tag key.

    Rows with a NULL key can never match and are skipped; for a repeated
    key the smallest synonym wins, so the result does not depend on order.
    """
    known = synonyms.where(F.col("tag_key").isNotNull())
    return known.groupBy(F.col("tag_key").alias("_key")).agg(F.min("synonym").alias("_syn"))


def normalize_tags(df: DataFrame, synonyms: DataFrame | None, column: str = "tags") -> DataFrame:
    """Rewrite ``column`` into normalised, synonym-mapped tag lists.

    NULL lists and lists without a tag to keep become empty lists.
    """
    if synonyms is None:
        return df.withColumn(column, normalize_tag_list(column))
    lists = df.select(F.col(column).alias("_list")).where(F.col("_list").isNotNull()).distinct()
    elems = lists.select("_list", F.posexplode(normalize_tag_list("_list")).alias("_pos", "_key"))
    mapped = elems.join(synonym_by_key(synonyms), "_key", "left").select(
        "_list", F.struct("_pos", F.coalesce("_syn", "_key").alias("_tag")).alias("_e"))
    rewritten = mapped.groupBy("_list").agg(F.sort_array(F.collect_list("_e")).alias("_es"))
    rewritten = rewritten.select("_list", F.col("_es._tag").alias("_new"))
    out = df.join(rewritten, df[column] == rewritten["_list"], "left")
    return out.withColumn(column, F.coalesce("_new", empty_tags())).drop("_list", "_new")


def tag_mapping(df: DataFrame, synonyms: DataFrame | None, column: str = "tags") -> DataFrame:
    """Per distinct raw tag spelling: its key, final tag and occurrences."""
    elems = df.select(F.explode(F.filter(F.col(column), keep_tag)).alias("raw_tag"))
    counts = elems.groupBy("raw_tag").agg(F.count(F.lit(1)).alias("occurrences"))
    keyed = counts.withColumn("_key", tag_key(F.col("raw_tag")))
    if synonyms is None:
        return keyed.select("raw_tag", F.col("_key").alias("tag_key"), F.col("_key").alias("tag"), "occurrences")
    return keyed.join(synonym_by_key(synonyms), "_key", "left").select(
        "raw_tag", F.col("_key").alias("tag_key"), F.coalesce("_syn", "_key").alias("tag"), "occurrences")
