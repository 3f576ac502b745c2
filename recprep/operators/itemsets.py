"""Sets of items that often occur together."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def frequent_sets(baskets: DataFrame, percent: int = 5, least: int = 2) -> DataFrame:
    """``items, baskets, support, lift`` of every set of two or more frequent items.

    Takes ``baskets(items)``, one array of distinct items a row; empty ones
    count towards the total. A set is frequent if at least ``percent`` % of all
    baskets, and at least ``least``, hold all of it. Sets are found with a
    pattern tree that Spark splits by item, so no task holds all baskets.
    ``lift`` is the support divided by the product of the single items'.
    """
    total = baskets.count()
    needed = max(least, -(-total * percent // 100))
    # Half a basket less, so that rounding can't change the number needed.
    found = FPGrowth(itemsCol="items", minSupport=min(1.0, (needed - 0.5) / max(total, 1))).fit(baskets).freqItemsets
    sets = found.select(F.array_sort("items").alias("items"), F.col("freq").alias("baskets")).cache()
    single = sets.where("size(items) = 1").select(F.col("items")[0].alias("item"), (F.col("baskets") / total).alias("share"))
    expected = (sets.where("size(items) > 1").select("items", F.explode("items").alias("item")).join(single, "item")
                .groupBy("items").agg(F.product("share").alias("expected")))
    return sets.join(expected, "items").select(
        "items", "baskets", (F.col("baskets") / total).alias("support"),
        (F.col("baskets") / total / F.col("expected")).alias("lift"))
