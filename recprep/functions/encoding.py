"""Fixed code tables applied as literal maps (no data-dependent indexing)."""

from __future__ import annotations

from itertools import chain
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The nine store review-summary labels, in code order 0 to 8.
RATING_LABELS = (
    "Overwhelmingly Negative",
    "Very Negative",
    "Mostly Negative",
    "Negative",
    "Mixed",
    "Mostly Positive",
    "Positive",
    "Very Positive",
    "Overwhelmingly Positive",
)


def code_map(mapping: Mapping[str, int]) -> Column:
    """A literal ``map<string,int>`` column built from a Python mapping."""
    pairs = chain.from_iterable((F.lit(k), F.lit(v).cast("int")) for k, v in mapping.items())
    return F.create_map(*pairs)


def encode_category(c: str | Column, mapping: Mapping[str, int]) -> Column:
    """Exact, case-sensitive lookup; unknown values and NULL give NULL."""
    col = F.col(c) if isinstance(c, str) else c
    return F.try_element_at(code_map(mapping), col)


def encode_ordinal(c: str | Column, labels: Sequence[str] = RATING_LABELS) -> Column:
    """Code each label by its position in ``labels``."""
    return encode_category(c, {label: i for i, label in enumerate(labels)})


def decode_ordinal(c: str | Column, labels: Sequence[str] = RATING_LABELS) -> Column:
    """Label of a code, NULL for NULL or out-of-range codes."""
    col = F.col(c) if isinstance(c, str) else c
    arr = F.array(*[F.lit(x) for x in labels])
    return F.when((col >= 0) & (col < len(labels)), F.try_element_at(arr, col + 1))
