"""Strict text-to-type parsing that yields NULL instead of failing.

Spark's own casts accept more than the cleaning rules allow (``'2020'`` as a
date, ``'1.5f'`` or ``'inf'`` as a float, ``'2020-1-5'``), and under ANSI mode
they raise on bad input. Each parser here first checks the exact accepted
shape with a regular expression, then applies ``try_cast``, so the result
is the same whatever the session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space ignored around a value before parsing it.
EDGE_SPACE = " \t\n\r\f\x0b"
INTEGER_TEXT = r"^[+-]?[0-9]+$"
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
# Accepted boolean spellings, compared after lower-casing.
TRUE_WORDS = ("true", "t", "yes", "y", "1")
FALSE_WORDS = ("false", "f", "no", "n", "0")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_edges(c: str | Column) -> Column:
    """Remove leading and trailing ASCII white space (no regular expression)."""
    return F.btrim(_col(c), F.lit(EDGE_SPACE))


def parse_long(c: str | Column) -> Column:
    """Optional sign and decimal digits within 64 bits, else NULL."""
    return parse_stripped(strip_edges(c), "bigint")


def parse_int(c: str | Column) -> Column:
    """Optional sign and decimal digits within 32 bits, else NULL."""
    return parse_stripped(strip_edges(c), "int")


# Largest finite float32; decimal text beyond it overflows to infinity.
FLOAT_MAX = 3.4028234663852886e38


def parse_float(c: str | Column) -> Column:
    """Decimal text with optional exponent as float32; overflow gives NULL."""
    return parse_stripped(strip_edges(c), "float")


def parse_date(c: str | Column) -> Column:
    """A valid calendar date written exactly as yyyy-mm-dd, else NULL."""
    return parse_stripped(strip_edges(c), "date")


def parse_bool(c: str | Column) -> Column:
    """true/t/yes/y/1 and false/f/no/n/0 in any letter case, else NULL."""
    return parse_stripped(strip_edges(c), "boolean")


PARSERS = {
    "bigint": parse_long,
    "int": parse_int,
    "float": parse_float,
    "date": parse_date,
    "boolean": parse_bool,
}


def parse_as(c: str | Column, sql_type: str) -> Column:
    """Parse text as ``sql_type``; ``string`` leaves the raw text unchanged."""
    if sql_type == "string":
        return _col(c)
    return PARSERS[sql_type](c)


def parse_stripped(c: str | Column, sql_type: str) -> Column:
    """:func:`parse_as` for text whose edge white space is already removed.

    The shape test comes first: it rejects what ``try_cast`` would accept
    beyond the rules. It also excludes NaN and infinity spellings, so the
    only non-finite float left is overflow, caught by one comparison.
    """
    col = _col(c)
    if sql_type == "string":
        return col
    if sql_type == "boolean":
        s = F.lower(col)
        return F.when(s.isin(*TRUE_WORDS), F.lit(True)).when(s.isin(*FALSE_WORDS), F.lit(False))
    shape = {"bigint": INTEGER_TEXT, "int": INTEGER_TEXT, "float": DECIMAL_TEXT, "date": DATE_TEXT}[sql_type]
    v = F.when(col.rlike(shape), col.try_cast(sql_type))
    if sql_type == "float":
        return F.when(F.abs(v) <= F.lit(FLOAT_MAX), v)
    return v
