"""Named source tables stored as Parquet under one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The four raw inputs of the cleaning job, in processing order.
RAW_TABLES = ("games", "games_metadata", "recommendations", "users")


def table_path(folder: str, name: str) -> str:
    """``<folder>/<name>.parquet``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``."""
    return spark.read.parquet(table_path(folder, name))


def read_raw_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The four raw inputs keyed by table name."""
    return {name: read_table(spark, folder, name) for name in RAW_TABLES}
