"""How close items are to one member: shares of an endless random walk.

The walk starts at a member and moves along links between members and items.
At each step it returns to the start with a fixed probability, else it takes
one of the links of the place it is at, all equally likely. The share of steps
it spends at an item is large if many short ways lead there.

Members are left out of the equations, so that only one small row per item is
kept between steps. Chebyshev's weights then gain about half a decimal digit a
step, several times what repeating the walk would gain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from recprep.operators.neighbours import salted_join
from recprep.workspace import ensure_checkpoint_dir

#: Below this part of the largest value, differences of rounded numbers tell nothing.
ROUNDING = 1e-12
#: Up to so many items, each task gets a copy of their values (16 bytes an item).
MOST_COPIED = 2_000_000


def _by_member(links: DataFrame) -> DataFrame:
    """Distinct links with ``items``, those of the member, kept so that each member's links stay in one task.

    They are dealt out once here. Steps of the walk then add up and spread
    values within tasks, where they would otherwise move every link.
    """
    spark = links.sparkSession
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    once = links.select("member", "item").where("member IS NOT NULL AND item IS NOT NULL").distinct()
    own = Window.partitionBy("member")
    return once.repartition(tasks, "member").withColumn("items", F.count(F.lit(1)).over(own)).persist()


def _arrivals(links: DataFrame, sizes: DataFrame, state: DataFrame, follow: float, copied: bool) -> DataFrame:
    """What two steps of the walk carry from items over their members to items."""
    now = state.select("item", "now")
    held = links.join(F.broadcast(now), "item") if copied else salted_join(links, now, "item")
    over = held.groupBy("member").agg(F.sum(F.col("now") / F.col("items")).alias("carried"))
    reached = links.join(over, "member").groupBy("item").agg(F.sum("carried").alias("carried"))
    return reached.join(sizes, "item").select(
        "item", "members", (follow ** 2 * F.col("carried") / F.col("members")).alias("arriving"))


def walk_shares(links: DataFrame, start: str, back: float = 0.15, precision: float = 5e-4) -> DataFrame:
    """``item, share`` for every item that can be reached from member ``start``.

    ``links`` has ``member`` and ``item``; repeats add nothing and rows with a
    NULL are skipped. Each share is within ``precision`` of its exact value,
    relative to it. A member without links gives no rows.

    Steps run until the equations hold so well that even the smallest share is
    precise. An item that was not reached yet has the value 0, so the steps
    can't end before all are.
    """
    spark = links.sparkSession
    ensure_checkpoint_dir(spark)
    follow = 1.0 - back
    links = _by_member(links)
    sizes = links.groupBy("item").agg(F.count(F.lit(1)).alias("members")).checkpoint(eager=True)
    copied = sizes.count() <= MOST_COPIED
    none = F.lit(0.0)
    # Values are shares divided by the item's number of members.
    base = follow * back / (F.col("items") * F.col("members"))
    state = links.where(F.col("member") == start).join(sizes, "item").select(
        "item", "members", base.alias("base"), none.alias("now"), none.alias("before"))
    pull = 2.0 / (2.0 - follow ** 2)
    spread = follow ** 2 / (2.0 - follow ** 2)
    weight, first, accelerate = 1.0, True, True
    while True:
        moved = _arrivals(links, sizes, state, follow, copied)
        merged = (state.select("item", "members", "base", "now", "before", none.alias("arriving"))
                  .unionByName(moved, allowMissingColumns=True).groupBy("item")
                  .agg(F.max("members").alias("members"),
                       *[F.coalesce(F.sum(c), none).alias(c) for c in ("base", "now", "before", "arriving")]))
        gap = F.col("base") + F.col("arriving") - F.col("now")
        step = (weight * (pull * gap + F.col("now") - F.col("before")) + F.col("before")
                if accelerate else F.col("now") + gap)
        seen = Observation()
        state = (merged.select("item", "members", "base", step.alias("now"), F.col("now").alias("before"), gap.alias("gap"))
                 .observe(seen, F.max(F.abs("gap")).alias("gap"), F.min("before").alias("least"), F.max("before").alias("most"))
                 .checkpoint(eager=True))
        found = seen.get
        if found["gap"] is None or found["gap"] <= precision * (1.0 - follow ** 2) * found["least"]:
            links.unpersist()
            return state.select("item", (F.col("before") * F.col("members")).alias("share"))
        accelerate = accelerate and (first or found["gap"] > ROUNDING * found["most"])
        weight = 1.0 / (1.0 - spread ** 2 * weight / (2.0 if first else 4.0))
        first = False
