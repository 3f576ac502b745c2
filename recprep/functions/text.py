"""Unicode-aware text normalisation shared by tag cleaning and embedding input.

White space here means the 29 code points Python's ``str.isspace`` accepts:
U+0009-000D, U+001C-001F, U+0085 and the Unicode categories Zs, Zl and Zp.
Java's ``\\s`` and Spark's ``trim`` cover only part of that set, so these
helpers spell the class out and use JVM regular expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 29 white-space code points, as a Java regular-expression class body.
UNICODE_SPACE = r"\t-\r\x1c-\x1f\x85\p{Z}"
EDGE_UNICODE_SPACE = rf"\A[{UNICODE_SPACE}]+|[{UNICODE_SPACE}]+\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_unicode_space(c: str | Column) -> Column:
    """Remove leading and trailing Unicode white space; NULL stays NULL."""
    return F.regexp_replace(_col(c), EDGE_UNICODE_SPACE, "")


def prepare_text(c: str | Column) -> Column:
    """Text handed to an encoder: NULL becomes '', edges are stripped."""
    return strip_unicode_space(F.coalesce(_col(c), F.lit("")))


def tags_to_text(c: str | Column) -> Column:
    """Join a tag list with ', '; a NULL or empty list gives ''."""
    return prepare_text(F.concat_ws(", ", F.coalesce(_col(c), F.array().cast("array<string>"))))
