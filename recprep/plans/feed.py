"""Queries over a raw JSON Lines metadata drop stored as (line, source_file)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from recprep.sources.feed import parse_feed, quarantine_feed
from recprep.sources.tables import read_table


def parse_metadata_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed metadata rows of every good line, with their source file."""
    return parse_feed(read_table(spark, source_dir, "meta_feed"))


def quarantine_metadata_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines that are not metadata records, exactly as stored."""
    return quarantine_feed(read_table(spark, source_dir, "meta_feed"))


# Equivalent SQL (DuckDB) over the raw meta_feed table.
_GOOD_LINE = """(CASE WHEN NOT coalesce(json_valid(line), false) THEN false ELSE (
  json_type(line) = 'OBJECT' AND rtrim(line) LIKE '%}'
  AND (json_type(line, '$.app_id') IS NULL OR json_type(line, '$.app_id') = 'NULL'
       OR (json_type(line, '$.app_id') IN ('BIGINT', 'UBIGINT')
           AND TRY_CAST(json_extract_string(line, '$.app_id') AS BIGINT) IS NOT NULL))
  AND coalesce(json_type(line, '$.description') IN ('NULL', 'VARCHAR'), true)
  AND (json_type(line, '$.tags') IS NULL OR json_type(line, '$.tags') = 'NULL'
       OR (json_type(line, '$.tags') = 'ARRAY'
           AND coalesce(list_bool_and(list_transform(json_type(line, '$.tags[*]'),
                                                     lambda t: t IN ('VARCHAR', 'NULL'))), true)))
) END)"""
PARSE_METADATA_FEED_SQL = f"""
SELECT TRY_CAST(json_extract_string(line, '$.app_id') AS BIGINT) AS app_id,
       json_extract_string(line, '$.description') AS description,
       CAST(json_extract(line, '$.tags') AS VARCHAR[]) AS tags, source_file
FROM (SELECT * FROM meta_feed WHERE {_GOOD_LINE})"""
QUARANTINE_METADATA_LINES_SQL = f"SELECT line, source_file FROM meta_feed WHERE NOT {_GOOD_LINE}"
