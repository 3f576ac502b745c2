"""Data-quality profiles of the raw and clean tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recprep.functions.casts import parse_as
from recprep.functions.encoding import encode_ordinal
from recprep.operators import cleaning, profiling
from recprep.plans.inputs import clean_all, read_inputs
from recprep.plans.reports import PLATFORMS
from recprep.plans.sql import CLEAN_TABLES_SQL as _C, missing_sql, parse_sql, present_sql, rating_code_sql

# Keys checked for repeats in each raw table.
DUPLICATE_KEYS = {
    "games": ("app_id", "title"),
    "games_metadata": ("app_id", "description"),
    "recommendations": ("user_id", "app_id"),
    "users": ("user_id",),
}
# Typed columns of each clean table that categorical profiles cover.
CATEGORICAL = {"games": ("rating",) + PLATFORMS, "recommendations": ("is_recommended",)}


def _raw(spark, source_dir) -> dict[str, DataFrame]:
    return read_inputs(spark, source_dir, with_synonyms=False).tables()


def _clean(spark, source_dir, keep_repeats=False) -> dict[str, DataFrame]:
    return clean_all(read_inputs(spark, source_dir), keep_repeats)


def profile_shape(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row and column counts of each raw table."""
    return profiling.shape(spark, _raw(spark, source_dir))


def profile_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every column of the four clean tables with its SQL type."""
    return profiling.schema_report(spark, _clean(spark, source_dir))


def select_by_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Numeric and temporal columns of the four clean tables."""
    return profiling.select_by_type(spark, _clean(spark, source_dir))


def profile_duplicate_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total, distinct and duplicate row counts per raw table."""
    return profiling.per_table(_raw(spark, source_dir), profiling.duplicate_rows)


def profile_duplicate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Key values on more than one raw row, for the four checked keys."""
    parts = []
    for name, df in _raw(spark, source_dir).items():
        keys = DUPLICATE_KEYS[name]
        dup = profiling.duplicate_keys(df, keys)
        second = F.col(f"`{keys[1]}`").cast("string") if len(keys) > 1 else F.lit(None).cast("string")
        parts.append(dup.select(
            F.lit(name).alias("table_name"),
            F.col(f"`{keys[0]}`").cast("string").alias("key_1"),
            second.alias("key_2"),
            "occurrences",
        ))
    return profiling._union(parts)


def profile_placeholders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Placeholder strings per string column of the raw tables."""
    return profiling.per_table(_raw(spark, source_dir), profiling.placeholder_counts)


def profile_nulls(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL values per column and rows with any NULL, per raw table."""
    return profiling.per_table(_raw(spark, source_dir), profiling.null_counts)


def missing_value_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Values the cleaning job treats as missing, and incomplete rows."""
    return profiling.per_table(_raw(spark, source_dir), profiling.missing_counts)


def profile_numeric(spark: SparkSession, source_dir: str) -> DataFrame:
    """count, mean, sample stddev, min, max of numeric clean columns."""
    return profiling.per_table(_clean(spark, source_dir), profiling.numeric_summary)


def profile_cardinality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact distinct non-NULL values of every clean column."""
    return profiling.per_table(_clean(spark, source_dir, keep_repeats=True), profiling.cardinality)


def approx_cardinality(spark: SparkSession, source_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct estimates of every clean column.

    Each estimate is a fixed-size sketch per column merged across tasks;
    with the default relative standard deviation of 1 % an error of 5 % is
    more than five standard deviations away.
    """
    out = profiling.per_table(_clean(spark, source_dir, keep_repeats=True), profiling.cardinality, approx=True, rsd=rsd)
    return out.withColumnRenamed("distinct_count", "approx_distinct")


def profile_date_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """Earliest and latest value of each temporal clean column."""
    parts = {}
    for name, df in _clean(spark, source_dir, keep_repeats=True).items():
        cols = profiling.columns_of_kind(df, "temporal")
        if cols:
            parts[name] = df.select(*[F.col(c).cast("date").alias(c) for c in cols])
    return profiling.per_table(parts, lambda df: profiling.value_ranges_long(df, df.columns))


def profile_ranges(spark: SparkSession, source_dir: str) -> DataFrame:
    """One wide row of per-column minimum and maximum of clean reviews."""
    return profiling.value_ranges_wide(_clean(spark, source_dir, keep_repeats=True)["recommendations"])


def value_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Value distribution of the categorical clean columns."""
    clean = _clean(spark, source_dir)
    parts = {name: clean[name] for name in CATEGORICAL}
    return profiling.per_table_with(parts, lambda name, df: profiling.value_counts(df, CATEGORICAL[name]))


def top_values(spark: SparkSession, source_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent values per categorical column."""
    counts = value_counts(spark, source_dir)
    w = Window.partitionBy("table_name", "column_name").orderBy(
        F.desc("count"), F.asc_nulls_last("value"))
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return ranked.select("table_name", "column_name", "rank", "value", "count")


def preview_rows(spark: SparkSession, source_dir: str, n: int = 5) -> DataFrame:
    """Any ``n`` rows of the clean catalogue."""
    return _clean(spark, source_dir)["games"].limit(n)


def data_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """One line per raw table: rows, repeats, NULL rows, incomplete rows
    and placeholder values, from one grouped pass per table."""
    parts = []
    for name, df in _raw(spark, source_dir).items():
        fields = df.schema.fields
        any_null = F.lit(False)
        any_missing = F.lit(False)
        for f in fields:
            any_null = any_null | F.col(f"`{f.name}`").isNull()
            any_missing = any_missing | profiling.value_missing(F.col(f"`{f.name}`"), f.dataType)
        placeholders = F.lit(0)
        for c in profiling.string_columns(df):
            hit = F.lower(F.btrim(F.col(f"`{c}`"), F.lit(" "))).isin(*profiling.PLACEHOLDER_TOKENS)
            placeholders = placeholders + F.coalesce(hit.cast("int"), F.lit(0))
        # Group identical rows first: per-row measures are equal within a group.
        groups = df.groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(F.count(F.lit(1)).alias("_n"))
        g = groups.select(
            "_n",
            any_null.cast("int").alias("_null"),
            any_missing.cast("int").alias("_missing"),
            placeholders.alias("_ph"),
        )
        parts.append(g.agg(
            F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("row_count"),
            (F.coalesce(F.sum("_n"), F.lit(0)) - F.count(F.lit(1))).cast("bigint").alias("duplicate_rows"),
            F.coalesce(F.sum(F.col("_n") * F.col("_null")), F.lit(0)).cast("bigint").alias("rows_with_null"),
            F.coalesce(F.sum(F.col("_n") * F.col("_missing")), F.lit(0)).cast("bigint").alias("incomplete_rows"),
            F.coalesce(F.sum(F.col("_n") * F.col("_ph")), F.lit(0)).cast("bigint").alias("placeholder_values"),
        ).select(F.lit(name).alias("table_name"), "*"))
    return profiling._union(parts)


def cleaning_loss_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows removed by the completeness filter and by de-duplication."""
    parts = []
    for name, df in _raw(spark, source_dir).items():
        if name == "games_metadata":
            df = df.select("app_id", "description", "tags")
        ok = F.lit(True)
        for f in df.schema.fields:
            ok = ok & ~profiling.value_missing(F.col(f"`{f.name}`"), f.dataType)
        groups = df.groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(F.count(F.lit(1)).alias("_n"))
        g = groups.select("_n", ok.alias("_ok"))
        parts.append(g.agg(
            F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("raw_rows"),
            F.coalesce(F.sum(F.when(~F.col("_ok"), F.col("_n"))), F.lit(0)).cast("bigint").alias("incomplete_removed"),
            F.coalesce(F.sum(F.when(F.col("_ok"), F.col("_n") - 1)), F.lit(0)).cast("bigint").alias("repeats_removed"),
            F.count_if(F.col("_ok")).alias("clean_rows"),
        ).select(F.lit(name).alias("table_name"), "*"))
    return profiling._union(parts)


def cast_failure_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per typed column: rows checked and present values lost to parsing."""
    raw = _raw(spark, source_dir)
    specs = {
        "games": cleaning.GAME_TYPES,
        "recommendations": cleaning.REVIEW_TYPES,
        "users": cleaning.USER_TYPES,
    }
    parts = []
    for name, types in specs.items():
        kept = cleaning.dedupe_stored(cleaning.drop_incomplete(raw[name].select(*types)))
        checks = {}
        for c, t in types.items():
            if t != "string":
                checks[c] = parse_as(F.col(c), t)
        if name == "games":
            checks["rating"] = encode_ordinal(F.col("rating"))
        cols = list(checks)
        wide = kept.agg(
            F.count(F.lit(1)).alias("_checked"),
            *[F.count_if(F.col(c).isNotNull() & checks[c].isNull()).alias(f"f{i}") for i, c in enumerate(cols)],
        )
        parts.append(profiling._rows_from_wide(
            wide, [(c, {"checked": F.col("_checked"), "failed": F.col(f"f{i}")}) for i, c in enumerate(cols)]
        ).select(F.lit(name).alias("table_name"), "*"))
    return profiling._union(parts)


# Equivalent SQL (DuckDB) over the raw tables, generated from the column lists.
_RAW_COLUMNS = {
    "games": tuple(cleaning.GAME_TYPES),
    "games_metadata": ("app_id", "description", "tags"),
    "recommendations": tuple(cleaning.REVIEW_TYPES),
    "users": tuple(cleaning.USER_TYPES),
}
_LISTS = {("games_metadata", "tags")}
_TEXT = {t: [c for c in cols if (t, c) not in _LISTS and not (t == "games_metadata" and c == "app_id")]
         for t, cols in _RAW_COLUMNS.items()}
_CLEAN_VIEWS = {"games": "clean_games", "games_metadata": "clean_metadata",
                "recommendations": "clean_reviews", "users": "clean_users"}
_CLEAN_TYPES = {"games": dict(cleaning.GAME_TYPES, rating="int"),
                "games_metadata": {"app_id": "bigint", "description": "string", "tags": "array<string>"},
                "recommendations": cleaning.REVIEW_TYPES, "users": cleaning.USER_TYPES}
_NUMERIC = ("bigint", "int", "float", "double")


def _ph(c: str) -> str:
    return f"(lower(trim({c}, ' ')) IN ('', 'na', 'n/a', 'null', 'none', 'nan'))"


PROFILE_SHAPE_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count, CAST({len(c)} AS INTEGER) AS column_count FROM {t}"
    for t, c in _RAW_COLUMNS.items()
)
PROFILE_DUPLICATE_ROWS_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS total_rows, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS distinct_rows, "
    f"count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS duplicate_rows FROM {t}"
    for t in _RAW_COLUMNS
)
PROFILE_DUPLICATE_KEYS_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST({k[0]} AS VARCHAR) AS key_1, "
    f"{('CAST(' + k[1] + ' AS VARCHAR)') if len(k) > 1 else 'CAST(NULL AS VARCHAR)'} AS key_2, "
    f"count(*) AS occurrences FROM {t} GROUP BY ALL HAVING count(*) > 1"
    for t, k in DUPLICATE_KEYS.items()
)
PROFILE_PLACEHOLDERS_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {_ph(c)}) AS placeholder_count FROM {t}"
    for t, cols in _TEXT.items() for c in cols
)
PROFILE_NULLS_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count, "
    f"count(*) FILTER (WHERE {' OR '.join(x + ' IS NULL' for x in cols)}) AS rows_with_null FROM {t}"
    for t, cols in _RAW_COLUMNS.items() for c in cols
)


def _miss(t: str, c: str) -> str:
    if (t, c) in _LISTS:
        return missing_sql(c, True)
    if t == "games_metadata" and c == "app_id":
        return f"({c} IS NULL)"
    return missing_sql(c)


MISSING_VALUE_REPORT_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {_miss(t, c)}) AS missing_count, "
    f"count(*) FILTER (WHERE {' OR '.join(_miss(t, x) for x in cols)}) AS incomplete_rows FROM {t}"
    for t, cols in _RAW_COLUMNS.items() for c in cols
)
PROFILE_NUMERIC_SQL = _C + "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count({c}) AS n, avg(CAST({c} AS DOUBLE)) AS mean, "
    f"stddev_samp(CAST({c} AS DOUBLE)) AS stddev, min(CAST({c} AS DOUBLE)) AS min_value, "
    f"max(CAST({c} AS DOUBLE)) AS max_value FROM {_CLEAN_VIEWS[t]}"
    for t, types in _CLEAN_TYPES.items() for c, ty in types.items() if ty in _NUMERIC
)
PROFILE_CARDINALITY_SQL = _C + "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(DISTINCT {c}) AS distinct_count FROM {_CLEAN_VIEWS[t]}"
    for t, types in _CLEAN_TYPES.items() for c in types
)
PROFILE_DATE_RANGE_SQL = _C + """
SELECT 'games' AS table_name, 'date_release' AS column_name, min(date_release) AS min_value,
       max(date_release) AS max_value FROM clean_games
UNION ALL SELECT 'recommendations', 'date', min(date), max(date) FROM clean_reviews"""
PROFILE_RANGES_SQL = _C + "SELECT " + ", ".join(
    f"min({c}) AS {c}_min, max({c}) AS {c}_max" for c in ("app_id", "helpful", "funny", "date", "hours")
) + " FROM clean_reviews"
VALUE_COUNTS_SQL = _C + "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, count(*) AS count "
    f"FROM {_CLEAN_VIEWS[t]} GROUP BY {c}"
    for t, cols in CATEGORICAL.items() for c in cols
)
TOP_VALUES_SQL = (
    "SELECT table_name, column_name, CAST(rank AS INTEGER) AS rank, value, count FROM ("
    "SELECT *, row_number() OVER (PARTITION BY table_name, column_name "
    "ORDER BY count DESC, value ASC NULLS LAST) AS rank FROM ("
    + VALUE_COUNTS_SQL + ")) WHERE rank <= 20"
)
DATA_QUALITY_REPORT_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count, "
    f"count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS duplicate_rows, "
    f"count(*) FILTER (WHERE {' OR '.join(x + ' IS NULL' for x in cols)}) AS rows_with_null, "
    f"count(*) FILTER (WHERE {' OR '.join(_miss(t, x) for x in cols)}) AS incomplete_rows, "
    f"CAST({' + '.join(f'count(*) FILTER (WHERE {_ph(c)})' for c in _TEXT[t])} AS BIGINT) AS placeholder_values "
    f"FROM {t}"
    for t, cols in _RAW_COLUMNS.items()
)
CLEANING_LOSS_REPORT_SQL = _C + "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS raw_rows, "
    f"(SELECT count(*) FROM {t} WHERE {' OR '.join(_miss(t, x) for x in cols)}) AS incomplete_removed, "
    f"(SELECT count(*) FROM {t} WHERE NOT ({' OR '.join(_miss(t, x) for x in cols)})) "
    f"- (SELECT count(*) FROM {_CLEAN_VIEWS[t]}) AS repeats_removed, "
    f"(SELECT count(*) FROM {_CLEAN_VIEWS[t]}) AS clean_rows"
    for t, cols in _RAW_COLUMNS.items()
)


def _failed(t: str, c: str, ty: str) -> str:
    typed = rating_code_sql(c) if (t, c) == ("games", "rating") else parse_sql(c, ty)
    return f"count(*) FILTER (WHERE {typed} IS NULL)"


_KEPT = {t: "(SELECT DISTINCT * FROM " + t + " WHERE " + " AND ".join(present_sql(c) for c in _RAW_COLUMNS[t]) + ")"
         for t in ("games", "recommendations", "users")}
CAST_FAILURE_REPORT_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS checked, {_failed(t, c, ty)} AS failed "
    f"FROM {_KEPT[t]}"
    for t, types in (("games", cleaning.GAME_TYPES), ("recommendations", cleaning.REVIEW_TYPES),
                     ("users", cleaning.USER_TYPES))
    for c, ty in types.items() if ty != "string" or (t, c) == ("games", "rating")
)
