"""Raw inputs and their lazily cleaned forms."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from recprep.operators import cleaning
from recprep.operators.tagging import normalize_tags
from recprep.sources.tables import read_table


@dataclass(frozen=True)
class RawInputs:
    games: DataFrame
    games_metadata: DataFrame
    recommendations: DataFrame
    users: DataFrame
    tag_synonyms: DataFrame | None = None
    bad_metadata_lines: DataFrame | None = None

    def tables(self) -> dict[str, DataFrame]:
        return {
            "games": self.games,
            "games_metadata": self.games_metadata,
            "recommendations": self.recommendations,
            "users": self.users,
        }


def read_inputs(spark: SparkSession, source_dir: str, with_synonyms: bool = True) -> RawInputs:
    """The raw tables stored as ``<source_dir>/<name>.parquet``."""
    return RawInputs(
        games=read_table(spark, source_dir, "games"),
        games_metadata=read_table(spark, source_dir, "games_metadata"),
        recommendations=read_table(spark, source_dir, "recommendations"),
        users=read_table(spark, source_dir, "users"),
        tag_synonyms=read_table(spark, source_dir, "tag_synonyms") if with_synonyms else None,
    )


def clean_metadata(raw: DataFrame, synonyms: DataFrame | None, keep_repeats: bool = False) -> DataFrame:
    """Complete, de-duplicated metadata with normalised tag lists."""
    return normalize_tags(cleaning.kept_metadata(raw, keep_repeats), synonyms)


def clean_all(inputs: RawInputs, keep_repeats: bool = False) -> dict[str, DataFrame]:
    """The four clean tables as lazy plans, keyed by table name.

    With ``keep_repeats`` repeated rows stay, which saves a shuffle of whole
    rows where they cannot change the result, as in ranges and distinct counts.
    """
    return {
        "games": cleaning.clean_games(inputs.games, keep_repeats),
        "games_metadata": clean_metadata(inputs.games_metadata, inputs.tag_synonyms, keep_repeats),
        "recommendations": cleaning.clean_reviews(inputs.recommendations, keep_repeats),
        "users": cleaning.clean_users(inputs.users, keep_repeats),
    }
