"""Typed parsing of raw JSON Lines metadata with a quarantine for bad lines.

Each line is parsed once into Spark's VARIANT type, then judged against the
declared record shape: one JSON object whose ``app_id`` (when present and not
null) is a 64-bit JSON integer, whose ``description`` is a JSON string and
whose ``tags`` is an array of strings and nulls. Good lines yield typed rows;
bad lines keep their exact text for the quarantine table. Nothing is
inferred from the data, so there is no extra pass and no corrupt-record
column, and one bad line never costs any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

METADATA_SCHEMA = "app_id bigint, description string, tags array<string>"


def _wrapped(line: Column) -> Column:
    """The line as one field of an object, followed by a field named by its checksum.

    A line can't hold its own checksum, so only a line that is one whole value
    leaves exactly these two fields.
    """
    return F.concat(F.lit('{"record":'), line, F.lit(',"'), F.sha2(line, 256), F.lit('":true}'))


def _field_kind(v: Column, field: str) -> Column:
    return F.schema_of_variant(F.try_variant_get(v, f"$.record.{field}", "variant"))


def line_is_good(line: Column) -> Column:
    """True when ``line`` is a metadata record of the declared shape."""
    v = F.try_parse_json(_wrapped(line))
    app = _field_kind(v, "app_id")
    desc = _field_kind(v, "description")
    tags = _field_kind(v, "tags")
    record = F.schema_of_variant(F.try_variant_get(v, "$.record", "variant"))
    is_object = F.coalesce(record.startswith("OBJECT<"), F.lit(False))
    ends = F.coalesce(F.json_object_keys(_wrapped(line)) == F.array(F.lit("record"), F.sha2(line, 256)), F.lit(False))
    ok_app = app.isNull() | app.isin("VOID", "BIGINT")
    ok_desc = desc.isNull() | desc.isin("VOID", "STRING")
    ok_tags = tags.isNull() | tags.isin("VOID", "ARRAY<STRING>", "ARRAY<VOID>")
    return is_object & ends & ok_app & ok_desc & ok_tags


def judge_lines(feed: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``_good`` (boolean) and the typed fields to every feed line."""
    line = F.col(line_col)
    v = F.try_parse_json(_wrapped(line))
    return feed.select(
        "*",
        line_is_good(line).alias("_good"),
        F.try_variant_get(v, "$.record.app_id", "bigint").alias("_app_id"),
        F.try_variant_get(v, "$.record.description", "string").alias("_description"),
        F.try_variant_get(v, "$.record.tags", "array<string>").alias("_tags"),
    )


def parse_feed(feed: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ("source_file",)) -> DataFrame:
    """Typed metadata rows for the good lines, one per line, repeats kept."""
    return split_feed(feed, line_col, keep)[0]


def quarantine_feed(feed: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ("source_file",)) -> DataFrame:
    """The bad lines, text exactly as stored."""
    return split_feed(feed, line_col, keep)[1]


def split_feed(feed: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ("source_file",)) -> tuple[DataFrame, DataFrame]:
    """(good typed rows, quarantined lines) over one judged plan."""
    judged = judge_lines(feed, line_col)
    good = judged.where("_good").select(
        F.col("_app_id").alias("app_id"),
        F.col("_description").alias("description"),
        F.col("_tags").alias("tags"),
        *keep,
    )
    bad = judged.where(~F.col("_good")).select(line_col, *keep)
    return good, bad
