"""Data-quality profiles of any table, each computed as one aggregation.

Per-column measures are gathered in a single ``agg`` over the table (one
scan, partial aggregation before the shuffle) and then turned into one row
per column by exploding an array of structs on the one-row result, so no
profile runs a job per column or collects table rows to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from recprep.functions.presence import value_missing

# Placeholder strings, compared after trimming U+0020 and lower-casing.
PLACEHOLDER_TOKENS = ("", "na", "n/a", "null", "none", "nan")


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def is_numeric(dtype: DataType) -> bool:
    """Any integer width, float, double or decimal."""
    return isinstance(dtype, NumericType)


def is_temporal(dtype: DataType) -> bool:
    """Date or timestamp, with or without time zone."""
    return isinstance(dtype, (DateType, TimestampType, TimestampNTZType))


def columns_of_kind(df: DataFrame, kind: str) -> list[str]:
    """Names of the numeric or temporal columns, in table order."""
    test = is_numeric if kind == "numeric" else is_temporal
    return [f.name for f in df.schema.fields if test(f.dataType)]


def string_columns(df: DataFrame) -> list[str]:
    """Names of the text columns, in table order."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]


def _rows_from_wide(wide: DataFrame, entries: Sequence[tuple[str, dict[str, Column]]],
                    name_field: str = "column_name") -> DataFrame:
    """Turn a one-row aggregate into one row per entry."""
    structs = [F.struct(F.lit(name).alias(name_field), *[c.alias(k) for k, c in cols.items()])
               for name, cols in entries]
    return wide.select(F.explode(F.array(*structs)).alias("_r")).select("_r.*")


def shape(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """table_name, row_count, column_count for each table."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count", F.lit(len(df.columns)).alias("column_count")
        )
        for name, df in tables.items()
    ]
    return _union(parts)


def schema_report(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """table_name, column_name, data_type (SQL spelling), nullable."""
    rows = [
        (name, f.name, f.dataType.simpleString(), f.nullable)
        for name, df in tables.items()
        for f in df.schema.fields
    ]
    schema = "table_name string, column_name string, data_type string, nullable boolean"
    return spark.createDataFrame(rows, schema)


def select_by_type(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """table_name, column_name, kind for numeric and temporal columns."""
    rows = []
    for name, df in tables.items():
        for f in df.schema.fields:
            if is_numeric(f.dataType):
                rows.append((name, f.name, "numeric"))
            elif is_temporal(f.dataType):
                rows.append((name, f.name, "temporal"))
    return spark.createDataFrame(rows, "table_name string, column_name string, kind string")


def duplicate_rows(df: DataFrame) -> DataFrame:
    """total_rows, distinct_rows, duplicate_rows in one grouped pass."""
    groups = df.groupBy(*[_q(c) for c in df.columns]).agg(F.count(F.lit(1)).alias("_n"))
    out = groups.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("total_rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
    )
    return out.withColumn("duplicate_rows", F.col("total_rows") - F.col("distinct_rows"))


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values on more than one row, with ``occurrences``."""
    return (
        df.groupBy(*[_q(k) for k in keys])
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def placeholder_counts(df: DataFrame, tokens: Sequence[str] = PLACEHOLDER_TOKENS,
                       columns: Sequence[str] | None = None) -> DataFrame:
    """column_name, placeholder_count for every string column."""
    cols = list(columns) if columns is not None else string_columns(df)
    wide = df.agg(*[
        F.count_if(F.lower(F.btrim(_q(c), F.lit(" "))).isin(*tokens)).alias(f"p{i}")
        for i, c in enumerate(cols)
    ])
    return _rows_from_wide(wide, [(c, {"placeholder_count": F.col(f"p{i}")}) for i, c in enumerate(cols)])


def null_counts(df: DataFrame) -> DataFrame:
    """column_name, null_count, rows_with_null (table-wide, on every row)."""
    cols = df.columns
    any_null = F.lit(False)
    for c in cols:
        any_null = any_null | _q(c).isNull()
    wide = df.agg(
        *[F.count_if(_q(c).isNull()).alias(f"n{i}") for i, c in enumerate(cols)],
        F.count_if(any_null).alias("_rows"),
    )
    return _rows_from_wide(
        wide, [(c, {"null_count": F.col(f"n{i}"), "rows_with_null": F.col("_rows")}) for i, c in enumerate(cols)]
    )


def missing_counts(df: DataFrame) -> DataFrame:
    """column_name, missing_count, incomplete_rows (table-wide)."""
    fields = df.schema.fields
    tests = [value_missing(_q(f.name), f.dataType) for f in fields]
    any_missing = F.lit(False)
    for t in tests:
        any_missing = any_missing | t
    wide = df.agg(
        *[F.count_if(t).alias(f"m{i}") for i, t in enumerate(tests)],
        F.count_if(any_missing).alias("_rows"),
    )
    return _rows_from_wide(
        wide,
        [(f.name, {"missing_count": F.col(f"m{i}"), "incomplete_rows": F.col("_rows")})
         for i, f in enumerate(fields)],
    )


def numeric_summary(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """column_name, n, mean, stddev, min_value, max_value (all double)."""
    cols = list(columns) if columns is not None else columns_of_kind(df, "numeric")
    if not cols:
        return None
    aggs = []
    for i, c in enumerate(cols):
        v = _q(c).cast("double")
        aggs += [
            F.count(v).alias(f"n{i}"), F.avg(v).alias(f"a{i}"), F.stddev_samp(v).alias(f"s{i}"),
            F.min(v).alias(f"lo{i}"), F.max(v).alias(f"hi{i}"),
        ]
    wide = df.agg(*aggs)
    return _rows_from_wide(wide, [
        (c, {"n": F.col(f"n{i}"), "mean": F.col(f"a{i}"), "stddev": F.col(f"s{i}"),
             "min_value": F.col(f"lo{i}"), "max_value": F.col(f"hi{i}")})
        for i, c in enumerate(cols)
    ])


def cardinality(df: DataFrame, approx: bool = False, rsd: float = 0.01) -> DataFrame:
    """column_name, distinct_count (NULL ignored, lists compared in order).

    The approximate form hashes every non-NULL value to 64 bits and keeps
    one HyperLogLog++ sketch per column, grouped by column: partial sketches
    per task, merged per column across the cluster. (One global aggregate
    holding every column's sketch is far slower, and funnels all partial
    sketches into a single task.)
    """
    cols = df.columns
    if not approx:
        wide = df.agg(*[F.count_distinct(_q(c)).alias(f"d{i}") for i, c in enumerate(cols)])
        return _rows_from_wide(wide, [(c, {"distinct_count": F.col(f"d{i}")}) for i, c in enumerate(cols)])
    pairs = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.when(_q(c).isNotNull(), F.xxhash64(_q(c))).alias("h"))
        for c in cols
    ])
    sketches = (df.select(F.explode(pairs).alias("p")).select("p.column_name", "p.h")
                .groupBy("column_name").agg(F.approx_count_distinct("h", rsd).alias("estimate")))
    # Every column gets a row, even for an empty table.
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    return names.join(sketches, "column_name", "left").select(
        "column_name", F.coalesce(F.col("estimate"), F.lit(0)).cast("bigint").alias("distinct_count"))


def value_ranges_long(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """column_name, min_value, max_value for columns of one common type."""
    wide = df.agg(*[x for i, c in enumerate(columns)
                    for x in (F.min(_q(c)).alias(f"lo{i}"), F.max(_q(c)).alias(f"hi{i}"))])
    return _rows_from_wide(wide, [(c, {"min_value": F.col(f"lo{i}"), "max_value": F.col(f"hi{i}")})
                                  for i, c in enumerate(columns)])


def value_ranges_wide(df: DataFrame) -> DataFrame | None:
    """One row: ``<c>_min``, ``<c>_max`` per numeric or temporal column,
    each keeping its column's type; None when there is no such column."""
    cols = [f.name for f in df.schema.fields if is_numeric(f.dataType) or is_temporal(f.dataType)]
    if not cols:
        return None
    return df.agg(*[x for c in cols for x in (F.min(_q(c)).alias(f"{c}_min"), F.max(_q(c)).alias(f"{c}_max"))])


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """column_name, value (as text, NULL its own group), count.

    All columns are counted in one pass: each row becomes one
    (column, value) pair per column and the pairs are aggregated together.
    """
    def as_text(c: str) -> Column:
        dtype = df.schema[c].dataType
        col = _q(c)
        if isinstance(dtype, BooleanType):
            return F.when(col, F.lit("true")).when(~col, F.lit("false"))
        return col.cast("string")

    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), as_text(c).alias("value")) for c in columns])
    return (
        df.select(F.explode(pairs).alias("_p"))
        .groupBy("_p.column_name", "_p.value")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def _union(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def per_table_with(tables: dict[str, DataFrame], fn) -> DataFrame:
    """Like :func:`per_table` for a profile that needs the table's name."""
    parts = [fn(name, df).select(F.lit(name).alias("table_name"), "*") for name, df in tables.items()]
    return _union(parts)


def per_table(tables: dict[str, DataFrame], fn, *args, **kwargs) -> DataFrame:
    """Apply a per-table profile and stack the results with ``table_name``."""
    parts = []
    for name, df in tables.items():
        out = fn(df, *args, **kwargs)
        if out is None:
            continue
        parts.append(out.select(F.lit(name).alias("table_name"), "*"))
    return _union(parts)
