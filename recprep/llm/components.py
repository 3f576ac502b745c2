"""Connected components of a graph given as links."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recprep.llm.common import settle

#: Links in one partition; bounds the memory of the task that connects them.
LINKS = 500_000


def _nearest(links: DataFrame) -> DataFrame:
    """Each link with the smallest neighbour of its node ``a``, or ``a`` itself."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    return links.join(least, "a").withColumn("least", F.least("a", "least"))


def _stored(links: DataFrame) -> tuple[DataFrame, tuple]:
    """The stored links, in few partitions if they are few, and their fingerprint."""
    stored = settle(links)
    mark = F.xxhash64("a", "b").cast("decimal(38,0)")
    state = tuple(stored.agg(F.count("*"), F.sum(mark)).first())
    return stored.coalesce(-(-state[0] // LINKS) or 1), state


def _trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every node of a partition with the smallest node that its links reach."""
    parent: dict[int, int] = {}

    def root(node: int) -> int:
        while parent.setdefault(node, node) != node:
            parent[node] = node = parent[parent[node]]
        return node

    for batch in batches:
        for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist(), strict=True):
            low, high = sorted((root(a), root(b)))
            parent[high] = low
    nodes = list(parent)
    yield pa.record_batch({"node": pa.array(nodes, pa.int64()),
                           "component": pa.array([root(n) for n in nodes], pa.int64())})


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links(a, b)``, both longs.

    A component is named after its smallest node. While the links need more
    than one partition, every round hangs nodes under the smallest node among
    their neighbours, first from larger and then from smaller neighbours, so
    long chains halve each round. When nothing changes, each link leads to the
    smallest node; connecting the links inside each partition then changes
    nothing either, and finishes what fits one partition without any round.
    Links of a node to itself and repeated links do no harm; NULLs are not
    allowed.
    """
    after, state = _stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                           .filter("a > b").distinct())
    before = None
    while state[0] > LINKS and state != before:
        tree, before = after, state
        both = tree.unionByName(tree.select(F.col("b").alias("a"), F.col("a").alias("b")))
        upper = _nearest(both).filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        near = _nearest(upper)
        lower = near.select("b", "least").unionByName(near.select(F.col("a").alias("b"), "least"))
        after, state = _stored(
            lower.filter("b > least").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())
    return after.mapInArrow(_trees, "node long, component long").distinct()
