"""Equivalent SQL (DuckDB dialect) for the clean tables.

These statements restate the cleaning rules in plain SQL over the raw
tables registered as views (games, games_metadata, recommendations, users,
tag_synonyms). Tests run them in DuckDB and compare with the Spark plans;
``CLEAN_TABLES_SQL`` is a WITH-clause prefix that the per-query equivalent
statements build on.
"""

from __future__ import annotations

from recprep.functions.encoding import RATING_LABELS
from recprep.operators.cleaning import GAME_TYPES, REVIEW_TYPES, USER_TYPES

# ASCII white space removed around a value before parsing it.
_EDGE_CHARS = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"
_WS = r"\t-\r\x1c-\x1f\x85\p{Z}"
_SQL_TYPES = {"bigint": "BIGINT", "int": "INTEGER", "float": "FLOAT", "date": "DATE"}
_SHAPES = {
    "bigint": r"[+-]?[0-9]+",
    "int": r"[+-]?[0-9]+",
    "float": r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?",
    "date": r"[0-9]{4}-[0-9]{2}-[0-9]{2}",
}


def strip_sql(x: str) -> str:
    """Remove edge ASCII white space from text ``x``."""
    return f"trim({x}, {_EDGE_CHARS})"


def parse_sql(x: str, sql_type: str) -> str:
    """DuckDB expression parsing text ``x`` as ``sql_type`` (NULL on failure)."""
    if sql_type == "string":
        return x
    s = strip_sql(x)
    if sql_type == "boolean":
        return (f"CASE WHEN lower({s}) IN ('true','t','yes','y','1') THEN true "
                f"WHEN lower({s}) IN ('false','f','no','n','0') THEN false END")
    cast = f"TRY_CAST({s} AS {_SQL_TYPES[sql_type]})"
    guard = f"regexp_full_match({s}, '{_SHAPES[sql_type]}')"
    if sql_type == "float":
        return f"CASE WHEN {guard} AND NOT isinf({cast}) THEN {cast} END"
    return f"CASE WHEN {guard} THEN {cast} END"


def present_sql(x: str, is_list: bool = False) -> str:
    """``x`` counts as present (the cleaning rule)."""
    if is_list:
        return f"({x} IS NOT NULL AND len({x}) > 0)"
    return f"({x} IS NOT NULL AND trim({x}, ' ') <> '')"


def missing_sql(x: str, is_list: bool = False) -> str:
    """``x`` counts as missing."""
    return f"(NOT {present_sql(x, is_list)})"


def rating_code_sql(x: str) -> str:
    """Code 0-8 of a rating label, NULL otherwise."""
    whens = " ".join(f"WHEN '{label}' THEN {i}" for i, label in enumerate(RATING_LABELS))
    return f"CAST(CASE {x} {whens} END AS INTEGER)"


def tag_key_sql(x: str) -> str:
    """Normalised key of tag ``x``."""
    stripped = f"regexp_replace(lower({x}), '^[{_WS}]+|[{_WS}]+$', '', 'g')"
    return f"regexp_replace({stripped}, '[{_WS}-]+', '-', 'g')"


def keep_tag_sql(x: str) -> str:
    """Tag ``x`` survives the raw drop test."""
    return f"({x} IS NOT NULL AND {x} <> '' AND {x} <> 'NA')"


def normalized_tags_sql(x: str, synonyms: str = "syn.m") -> str:
    """The normalised, synonym-mapped form of tag list ``x``."""
    kept = f"list_filter(coalesce({x}, []::VARCHAR[]), lambda t: {keep_tag_sql('t')})"
    return f"list_transform({kept}, lambda t: coalesce({synonyms}[{tag_key_sql('t')}], {tag_key_sql('t')}))"


def _kept(table: str, columns) -> str:
    cols = ", ".join(columns)
    cond = " AND ".join(present_sql(c) for c in columns)
    return f"(SELECT DISTINCT {cols} FROM {table} WHERE {cond})"


def _typed(types) -> str:
    return ", ".join(f"{parse_sql(c, t)} AS {c}" for c, t in types.items())


CLEAN_GAMES_BODY = (
    "SELECT " + ", ".join(
        (rating_code_sql("rating") + " AS rating") if c == "rating" else f"{parse_sql(c, t)} AS {c}"
        for c, t in GAME_TYPES.items()
    ) + " FROM " + _kept("games", GAME_TYPES) + " g"
)
CLEAN_REVIEWS_BODY = "SELECT " + _typed(REVIEW_TYPES) + " FROM " + _kept("recommendations", REVIEW_TYPES) + " r"
CLEAN_USERS_BODY = "SELECT " + _typed(USER_TYPES) + " FROM " + _kept("users", USER_TYPES) + " u"
KEPT_METADATA_BODY = (
    "SELECT DISTINCT app_id, description, tags FROM games_metadata WHERE app_id IS NOT NULL AND "
    + present_sql("description") + " AND " + present_sql("tags", True)
)
SYNONYM_MAP_BODY = (
    "SELECT map(coalesce(list(tag_key), []), coalesce(list(synonym), [])) AS m "
    "FROM tag_synonyms WHERE tag_key IS NOT NULL"
)
CLEAN_METADATA_BODY = (
    "SELECT k.app_id, k.description, " + normalized_tags_sql("k.tags") + " AS tags "
    "FROM kept_metadata k, syn"
)

# WITH-clause prefix defining the four clean tables and the catalogue.
CLEAN_TABLES_SQL = (
    "WITH clean_games AS (" + CLEAN_GAMES_BODY + "),\n"
    "clean_reviews AS (" + CLEAN_REVIEWS_BODY + "),\n"
    "clean_users AS (" + CLEAN_USERS_BODY + "),\n"
    "kept_metadata AS (" + KEPT_METADATA_BODY + "),\n"
    "syn AS (" + SYNONYM_MAP_BODY + "),\n"
    "clean_metadata AS (" + CLEAN_METADATA_BODY + "),\n"
    "catalogue AS (SELECT g.*, m.description, m.tags FROM clean_games g "
    "LEFT JOIN clean_metadata m ON g.app_id = m.app_id)\n"
)
