"""The items that most share their members, exactly, for every item.

The similarity of two items is the number of their common members divided by
the number of members of either. It can't exceed the ratio of the smaller to
the larger item, and this bound keeps most pairs from being counted:

1. The few busiest members are left out of the pairs and kept as a bit mask
   of each item. Items that only they share are ranked by mask and size.
2. Items of similar size are paired through their other members.
3. By then every item has a k-th best similarity. Items of very different
   size are paired only where the ratio of their sizes reaches it.

Pairs are counted by partial aggregation, so common ones merge in the tasks
that find them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recprep.workspace import ensure_checkpoint_dir

#: Busiest members kept as bits; bounds the different masks to 256.
BUSIEST = 8
#: Items whose sizes differ by this factor or more wait for the bound.
NEAR = 4
PAIR = ["item", "other"]


def _similarity(common: Column) -> Column:
    return common / (F.col("size") + F.col("other_size") - common)


def _best(pairs: DataFrame, k: int) -> DataFrame:
    """The ``k`` most similar others of each item; ties by smaller id."""
    order = Window.partitionBy("item").orderBy(F.desc("similarity"), "other")
    return (pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select(*PAIR, "common", "similarity", "rank"))


def _shared_by_busiest(items: DataFrame, k: int) -> DataFrame:
    """Candidates among items that share busy members, counting only these.

    Of the items with one mask, the smallest come first whatever they are
    compared with, so ``k + 1`` items of each mask (one may be the item
    itself) are compared with each different mask and size.
    """
    masked = items.where("mask > 0")
    by_size = Window.partitionBy("mask").orderBy("size", "item")
    few = (masked.withColumn("place", F.row_number().over(by_size)).where(F.col("place") <= k + 1)
           .select(F.col("item").alias("other"), F.col("size").alias("other_size"), F.col("mask").alias("other_mask")))
    def bits(mask: str) -> Column:
        return F.explode(F.expr(f"filter(sequence(0, {BUSIEST - 1}), b -> (shiftright({mask}, b) & 1) = 1)"))

    # Each pair meets at its lowest common bit only.
    met = (masked.select("mask", "size").distinct().withColumn("bit", bits("mask"))
           .join(few.withColumn("bit", bits("other_mask")), "bit")
           .withColumn("both", F.col("mask").bitwiseAND(F.col("other_mask")))
           .where(F.expr("both & (shiftleft(1, bit) - 1)") == 0))
    common = F.bit_count("both").cast("long")
    order = Window.partitionBy("mask", "size").orderBy(F.desc("similarity"), "other")
    ranked = (met.withColumns({"common": common, "similarity": _similarity(common)})
              .withColumn("place", F.row_number().over(order)).where(F.col("place") <= k + 1)
              .select("mask", "size", "other", "common", "similarity"))
    return masked.join(ranked, ["mask", "size"]).where("item <> other").select(*PAIR, "common", "similarity")


def _paired(members: DataFrame, condition: Column) -> DataFrame:
    """Pairs of items with a common member among ``members``, in both directions."""
    left, right = members.alias("l"), members.alias("r")
    larger = F.expr("l.size > r.size OR (l.size = r.size AND l.item > r.item)")
    pairs = left.join(right, (F.col("l.member") == F.col("r.member")) & larger & condition).groupBy(
        F.col("l.item").alias("item"), F.col("r.item").alias("other"), F.col("l.size").alias("size"),
        F.col("r.size").alias("other_size"), F.col("l.mask").bitwiseAND(F.col("r.mask")).alias("both"),
    ).agg(F.count(F.lit(1)).alias("n"))
    common = F.col("n") + F.bit_count("both")
    counted = pairs.select(*PAIR, common.alias("common"), _similarity(common).alias("similarity"))
    sides = F.array(F.struct(*PAIR), F.struct(F.col("other").alias("item"), F.col("item").alias("other")))
    return counted.select(F.explode(sides).alias("p"), "common", "similarity").select("p.*", "common", "similarity")


def most_shared(links: DataFrame, k: int = 10) -> DataFrame:
    """``item, other, common, similarity, rank`` from ``links(member, item)``.

    Each item's ``k`` most similar others, ranked from 1, ties by smaller
    ``other``. Repeated links count once; links with a NULL are ignored. Items
    without a common member are never listed.
    """
    ensure_checkpoint_dir(links.sparkSession)
    links = links.where("member IS NOT NULL AND item IS NOT NULL").select("member", "item").distinct().checkpoint()
    busiest = [r["member"] for r in links.groupBy("member").count().orderBy(F.desc("count"), "member")
               .limit(BUSIEST).collect()]
    bit = reduce(lambda rest, i: F.when(F.col("member") == F.lit(busiest[i]), 1 << i).otherwise(rest),
                 range(len(busiest)), F.lit(0))
    marked = links.withColumn("bit", bit)
    items = marked.groupBy("item").agg(F.count(F.lit(1)).alias("size"), F.bit_or("bit").alias("mask")).checkpoint()
    members = marked.where("bit = 0").drop("bit").join(items, "item").checkpoint()

    def best_of(*found: DataFrame) -> DataFrame:
        # A pair found twice was first counted without its other members.
        every = reduce(DataFrame.unionByName, [f.select(*PAIR, "common", "similarity") for f in found])
        once = every.groupBy(*PAIR).agg(F.max("common").alias("common"), F.max("similarity").alias("similarity"))
        return _best(once, k)

    near = best_of(_shared_by_busiest(items, k), _paired(members, F.expr(f"l.size < {NEAR} * r.size"))).checkpoint()
    bound = near.where(F.col("rank") == k).select("item", F.col("similarity").alias("bound"))
    bounded = members.join(bound, "item", "left").fillna(0.0, ["bound"])
    # Slightly below the bound, so that rounding can't lose a tie.
    reaches = F.expr(f"l.size >= {NEAR} * r.size AND r.size >= l.size * least(l.bound, r.bound) * 0.999999")
    return best_of(near, _paired(bounded, reaches))
