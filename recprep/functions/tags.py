"""Tag normalisation as native array expressions.

A tag's key is its lower-cased text with edge white space stripped and every
run of white space or hyphens folded into one hyphen. Lists drop NULL, ''
and 'NA' elements (tested on the raw tag), keep order and repeats, and map
each key through an optional synonym table once, without a second lookup.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from recprep.functions.text import UNICODE_SPACE, strip_unicode_space

# Raw tag values dropped before normalisation (exact, case-sensitive).
DROPPED_TAGS = ("", "NA")
FOLD_RUNS = rf"[{UNICODE_SPACE}\-]+"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tag_key(c: str | Column) -> Column:
    """Lower-case, strip edge white space, fold runs of space/'-' to '-'."""
    return F.regexp_replace(strip_unicode_space(F.lower(_col(c))), FOLD_RUNS, "-")


def keep_tag(c: Column) -> Column:
    """True for list elements that survive the raw drop test."""
    return c.isNotNull() & ~c.isin(*DROPPED_TAGS)


def map_synonym(key: Column, synonyms: Column | None) -> Column:
    """Replace a key by its synonym when the map has one, else keep it."""
    if synonyms is None:
        return key
    return F.coalesce(F.try_element_at(synonyms, key), key)


def normalize_tag_list(c: str | Column, synonyms: Column | None = None) -> Column:
    """Normalised, synonym-mapped tag list; NULL or empty input gives []."""
    tags = F.coalesce(_col(c), F.array().cast("array<string>"))
    kept = F.filter(tags, keep_tag)
    return F.transform(kept, lambda t: map_synonym(tag_key(t), synonyms))
