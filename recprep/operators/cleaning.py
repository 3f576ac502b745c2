"""Cleaning operators for the four raw inputs.

The order is fixed: keep complete rows, drop exact repeats of the raw text,
parse typed columns, then normalise tags and encode the rating. Filtering
first lets the NULL tests reach the Parquet scan; de-duplicating the raw
text before casting means '10.5' and '10.50' stay two rows.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from recprep.functions.casts import parse_as, parse_stripped, strip_edges
from recprep.functions.encoding import encode_ordinal
from recprep.functions.presence import row_complete

# Target types of the game catalogue after cleaning, in column order.
GAME_TYPES = {
    "app_id": "bigint",
    "title": "string",
    "date_release": "date",
    "win": "boolean",
    "mac": "boolean",
    "linux": "boolean",
    "rating": "string",
    "positive_ratio": "float",
    "user_reviews": "int",
    "price_final": "float",
    "price_original": "float",
    "discount": "float",
    "steam_deck": "boolean",
}
# Target types of user reviews after cleaning.
REVIEW_TYPES = {
    "app_id": "bigint",
    "helpful": "int",
    "funny": "int",
    "date": "date",
    "is_recommended": "boolean",
    "hours": "float",
    "user_id": "string",
    "review_id": "string",
}
# Target types of user profiles after cleaning.
USER_TYPES = {"user_id": "string", "products": "int", "reviews": "int"}
# Tasks that compare the rows of one scan task. Whole rows take many times as
# much memory as the packed columns that a scan task reads.
TASKS_PER_SCAN = 8


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Keep rows in which every column holds a present value."""
    return df.where(row_complete(df))


def dedupe_rows(df: DataFrame, tasks: int | None = None) -> DataFrame:
    """One copy of each distinct row (NULL equals NULL, lists in order).

    Few rows repeat, so collapsing them before the shuffle would fill a scan
    task's memory with nearly all its rows. They are dealt out by content first
    and compared in the smaller tasks after it: ``tasks`` of them, or as many as
    the session sets. Tables with map columns can't be dealt out so; grouping by
    every column accepts them.
    """
    if any(isinstance(f.dataType, MapType) for f in df.schema.fields):
        cols = [F.col(f"`{c}`") for c in df.columns]
        return df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n")).drop("_n")
    number = [tasks] if tasks else []
    return df.repartition(*number, *[F.col(f"`{c}`") for c in df.columns]).distinct()


def dedupe_stored(df: DataFrame) -> DataFrame:
    """:func:`dedupe_rows` for rows read from files.

    The number of comparing tasks follows that of the scan tasks, so a larger
    table gives more of them and not larger ones. A table that fits one scan
    task needs no fixed number.
    """
    scans = df.rdd.getNumPartitions()
    return dedupe_rows(df, scans * TASKS_PER_SCAN if scans > 1 else None)


def kept_rows(df: DataFrame, keep_repeats: bool = False) -> DataFrame:
    """Complete rows, one copy of each unless ``keep_repeats``."""
    complete = drop_incomplete(df)
    return complete if keep_repeats else dedupe_stored(complete)


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Parse the named text columns strictly; other columns pass through."""
    return df.withColumns({c: parse_as(F.col(f"`{c}`"), t) for c, t in types.items()})


def typed_select(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Parse exactly the columns of ``types``, in that order.

    Edge white space is stripped in a projection of its own, so each value
    is stripped once even though its parser reads it several times (the
    optimizer keeps a non-trivial expression referenced twice in its own
    projection rather than inlining it).
    """
    stripped = df.select(*[
        (strip_edges(F.col(f"`{c}`")) if t != "string" else F.col(f"`{c}`")).alias(c)
        for c, t in types.items()
    ])
    return stripped.select(*[parse_stripped(F.col(f"`{c}`"), t).alias(c) for c, t in types.items()])


def clean_games(raw: DataFrame, keep_repeats: bool = False) -> DataFrame:
    """Complete, de-duplicated, typed catalogue with rating coded 0-8."""
    kept = kept_rows(raw.select(*GAME_TYPES), keep_repeats)
    typed = typed_select(kept, GAME_TYPES)
    return typed.withColumn("rating", encode_ordinal(F.col("rating")))


def clean_reviews(raw: DataFrame, keep_repeats: bool = False) -> DataFrame:
    """Complete, de-duplicated, typed user reviews."""
    kept = kept_rows(raw.select(*REVIEW_TYPES), keep_repeats)
    return typed_select(kept, REVIEW_TYPES)


def clean_users(raw: DataFrame, keep_repeats: bool = False) -> DataFrame:
    """Complete, de-duplicated user profiles with integer counts."""
    kept = kept_rows(raw.select(*USER_TYPES), keep_repeats)
    return typed_select(kept, USER_TYPES)


def kept_metadata(raw: DataFrame, keep_repeats: bool = False) -> DataFrame:
    """Metadata rows after the completeness filter and de-duplication."""
    return kept_rows(raw.select("app_id", "description", "tags"), keep_repeats)
