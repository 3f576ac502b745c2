"""Compare a Spark result with an equivalent DuckDB statement as multisets."""

from __future__ import annotations

import math
from collections import Counter
from datetime import date, datetime

import duckdb

RAW_VIEWS = ("games", "games_metadata", "recommendations", "users", "tag_synonyms", "meta_feed", "review_feed", "events")


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in RAW_VIEWS:
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.9g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime):
        return v.isoformat()
    if isinstance(v, date):
        return v.isoformat()
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return bool(v)
    if isinstance(v, int):
        return int(v)
    return v


def normalise(rows) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in rows)


def compare(spark_df, sql: str, folder: str) -> tuple[bool, str]:
    """(equal, message): same column names and the same multiset of rows."""
    cols, expected = duckdb_rows(sql, folder)
    got = [tuple(r) for r in spark_df.collect()]
    if list(spark_df.columns) != cols:
        return False, f"columns differ: spark {spark_df.columns} vs sql {cols}"
    a, b = normalise(got), normalise(expected)
    if a == b:
        return True, f"{len(got)} rows equal"
    only_spark = list((a - b).items())[:5]
    only_sql = list((b - a).items())[:5]
    return False, f"{len(got)} vs {len(expected)} rows; spark-only {only_spark}; sql-only {only_sql}"
