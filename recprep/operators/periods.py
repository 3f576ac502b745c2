"""Distinct members of any span of months, from one stored sketch per month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Size of a sketch as a power of two; its standard error is under 1 %.
SKETCH = 14


def summarise_months(events: DataFrame, date: str, member: str) -> DataFrame:
    """``month, sketch``: a summary of the distinct members of each month with any.

    Sketches merge inside tasks, so a busy month costs no more than others.
    Events without date or member are ignored.
    """
    dated = events.where(F.col(date).isNotNull() & F.col(member).isNotNull())
    return dated.groupBy(F.trunc(date, "month").alias("month")).agg(F.hll_sketch_agg(member, F.lit(SKETCH)).alias("sketch"))


def period_estimates(months: DataFrame) -> DataFrame:
    """``first_month, last_month, members`` for every span of summarised months.

    Sketches of 1, 2, 4 ... months in a row are merged first. Any span is
    covered by two of them that may overlap, as merging counts nobody twice,
    so each span takes one merge however long it is.
    """
    place = F.row_number().over(Window.orderBy("month")) - 1
    blocks = months.withColumn("place", place)
    count, level = blocks.count(), 0
    ladder = blocks.select(F.lit(0).alias("level"), "place", "sketch")
    step = ladder
    while 2 << level <= count:
        later = step.select((F.col("place") - (1 << level)).alias("place"), F.col("sketch").alias("later"))
        step = step.join(later, "place").select(
            F.lit(level + 1).alias("level"), "place", F.hll_union("sketch", "later").alias("sketch"))
        ladder, level = ladder.unionByName(step), level + 1
    first = blocks.select(F.col("place").alias("i"), F.col("month").alias("first_month"))
    last = blocks.select(F.col("place").alias("j"), F.col("month").alias("last_month"))
    spans = (
        first.withColumn("j", F.explode(F.sequence("i", F.lit(count - 1)))).join(last, "j")
        .withColumn("level", F.length(F.bin(F.col("j") - F.col("i") + 1)) - 1)
        .withColumn("k", F.expr("j + 1 - shiftleft(1, level)"))
    )
    start = ladder.select("level", F.col("place").alias("i"), F.col("sketch").alias("head"))
    end = ladder.select("level", F.col("place").alias("k"), F.col("sketch").alias("tail"))
    return spans.join(start, ["level", "i"]).join(end, ["level", "k"]).select(
        "first_month", "last_month", F.hll_sketch_estimate(F.hll_union("head", "tail")).alias("members"))
