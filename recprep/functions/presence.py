"""Type-aware "value is present" tests used to drop incomplete rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StringType


def value_present(column: str | Column, dtype: DataType) -> Column:
    """True when the value counts as present.

    Strings must be non-NULL and non-empty after removing edge U+0020
    spaces only (a tab or no-break space is present). Arrays and maps need
    at least one entry (``[NULL]`` is present). Every other type only has to
    be non-NULL, so 0, false, NaN and 'NA' are present.
    """
    c = F.col(column) if isinstance(column, str) else column
    if isinstance(dtype, StringType):
        return c.isNotNull() & (F.btrim(c, F.lit(" ")) != F.lit(""))
    if isinstance(dtype, (ArrayType, MapType)):
        return c.isNotNull() & (F.size(c) > 0)
    return c.isNotNull()


def value_missing(column: str | Column, dtype: DataType) -> Column:
    """Negation of :func:`value_present`, never NULL."""
    return ~value_present(column, dtype)


def row_complete(df: DataFrame) -> Column:
    """Conjunction of :func:`value_present` over every column of ``df``."""
    tests = [value_present(F.col(f"`{f.name}`"), f.dataType) for f in df.schema.fields]
    return reduce(lambda a, b: a & b, tests, F.lit(True))
