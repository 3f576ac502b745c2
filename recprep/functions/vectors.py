"""Vector helpers for embedding columns stored as ``array<float>``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_float32(c: str | Column) -> Column:
    """Narrow every element to the nearest float32, keeping NULLs and NaN."""
    col = F.col(c) if isinstance(c, str) else c
    return col.cast("array<float>")
