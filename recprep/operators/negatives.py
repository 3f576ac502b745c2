"""Random items that a user has not seen, as negative examples.

Items lie side by side on a line, each as long as it has users. A point drawn
on the line hits an item with probability in proportion to its users. To draw
unseen items only, the user's own items are cut out of the line and the
points behind each cut are moved up, so every draw counts and none is repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recprep.workspace import ensure_checkpoint_dir

#: Parts of the line that are laid out independently.
STRETCHES = 256


def _on_a_line(seen: DataFrame) -> DataFrame:
    """``item, weight, start``: each item's users and its place on the line."""
    items = seen.groupBy("item").agg(F.count(F.lit(1)).alias("weight")).withColumn(
        "stretch", F.pmod(F.xxhash64("item"), F.lit(STRETCHES)))
    before = Window.orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    offsets = items.groupBy("stretch").agg(F.sum("weight").alias("length")).select(
        "stretch", F.coalesce(F.sum("length").over(before), F.lit(0)).alias("offset"))
    inside = Window.partitionBy("stretch").orderBy("item").rowsBetween(Window.unboundedPreceding, -1)
    return items.join(offsets, "stretch").select(
        "item", "weight", (F.col("offset") + F.coalesce(F.sum("weight").over(inside), F.lit(0))).alias("start"))


def draw_unseen(seen: DataFrame, seed: int = 0) -> DataFrame:
    """``user_id, liked, unseen`` for every liked item of ``seen(user_id, item, liked)``.

    ``unseen`` is drawn from the items the user has no row of, in proportion
    to their numbers of users, independently for each row. An item is liked if
    any of the user's rows of it is. Repeated rows change nothing, rows with a
    NULL user or item are ignored, and users who have seen everything get no
    row. A seed gives the same draws however the rows are spread over tasks.
    """
    ensure_checkpoint_dir(seen.sparkSession)
    pairs = seen.where("user_id IS NOT NULL AND item IS NOT NULL").groupBy("user_id", "item").agg(
        F.coalesce(F.bool_or("liked"), F.lit(False)).alias("liked")).checkpoint()
    line = _on_a_line(pairs).checkpoint()
    total, items = line.agg(F.coalesce(F.sum("weight"), F.lit(0)), F.count(F.lit(1))).first()
    placed = pairs.join(line, "item")
    own = Window.partitionBy("user_id")
    earlier = own.orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    # Where each of the user's items would start once those before it are cut out.
    cut = placed.withColumns({
        "at": F.col("start") - F.coalesce(F.sum("weight").over(earlier), F.lit(0)),
        "room": F.lit(total) - F.sum("weight").over(own)})
    points = cut.where("liked AND room > 0").select(
        "user_id", F.expr(f"pmod(xxhash64({int(seed)}, user_id, item), room)").alias("at"),
        F.lit(0).cast("long").alias("weight"), F.col("item").alias("drawn_for"))
    both = cut.select("user_id", "at", "weight", F.lit(None).cast(pairs.schema["item"].dataType).alias("drawn_for")).unionByName(points)
    # A cut at the point itself comes first, as the point lies behind it.
    passed = Window.partitionBy("user_id").orderBy("at", F.desc("weight")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    moved = both.withColumn("point", F.col("at") + F.sum("weight").over(passed)).where("drawn_for IS NOT NULL")
    # Cells as long as the average item hold few items each, so points find theirs by an equal key.
    cell = max(1, total // max(items, 1))
    cells = line.select(F.col("item").alias("unseen"), "start", (F.col("start") + F.col("weight")).alias("end"),
                        F.explode(F.expr(f"sequence(start DIV {cell}, (start + weight - 1) DIV {cell})")).alias("cell"))
    return (moved.withColumn("cell", F.expr(f"point DIV {cell}")).join(cells, "cell")
            .where("point >= start AND point < end").select("user_id", F.col("drawn_for").alias("liked"), "unseen"))
