"""Find near copies among embedding vectors of the same label.

Every vector is described by its nearest reference points, the pivots, in
order. It is entered in the inverted lists of these pivots, and two vectors
of a list that share enough pivots are compared by their exact cosine. Near
vectors see nearly the same pivots, so few links are lost, while most
unrelated vectors never meet.

Exact copies are one vector with a count, so they are compared once. Lists
too long for one task are cut into tiles; only each vector's number of links
and the links of a spanning tree leave a task, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recprep.llm.common import settle, slices
from recprep.llm.components import components
from recprep.sources.tables import read_table

#: Pivots that describe a vector, and how many two vectors must share.
NEAREST, SHARED = 6, 2
#: Vectors of a list that one side of a tile may hold; bounds a task's memory.
TILE = 16_384
#: Numbers in one block of compared pairs.
BLOCK = 4_000_000
DESCRIBED = "id long, copies long, label string, size int, pivots array<int>, vector binary"


def pivot_count(vectors: int) -> int:
    """Pivots for so many vectors: lists grow slower than the table."""
    return max(32, round(2 * vectors**0.4))


def spread_out(points: np.ndarray, count: int) -> np.ndarray:
    """``count`` of the unit vectors ``points``, each far from those before it."""
    chosen = [0]
    nearest = points @ points[0]
    while len(chosen) < min(count, len(points)):
        chosen.append(int(nearest.argmin()))
        nearest = np.maximum(nearest, points @ points[chosen[-1]])
    return points[chosen]


def fit_pivots(classes: DataFrame) -> dict[int, np.ndarray]:
    """Pivots by vector size, spread out over a sample of ``classes``.

    The sample holds twice as many vectors as there are pivots and is chosen
    by a hash, so the same vectors give the same pivots.
    """
    count = pivot_count(classes.count())
    sample = classes.orderBy(F.xxhash64("digest"), "digest").limit(2 * count).select("vector").collect()
    by_size: dict[int, list[np.ndarray]] = {}
    for row in sample:
        vector = np.array(row["vector"], float)
        by_size.setdefault(len(vector), []).append(_unit(vector[None])[0])
    return {size: spread_out(np.array(rows), count) for size, rows in by_size.items()}


def _unit(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1; the largest part is scaled first, against overflow."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _described(pivots: dict[int, np.ndarray]):
    """Task function: unit vectors with their nearest pivots, nearest first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 2000):
            vectors = [np.array(v, float) for v in batch["vector"].to_pylist()]
            near: list[list[int]] = [[-1]] * len(vectors)
            packed = [b""] * len(vectors)
            sizes = np.array([len(v) for v in vectors])
            for size in np.unique(sizes):
                rows = np.flatnonzero(sizes == size)
                units = _unit(np.array([vectors[i] for i in rows]))
                # Vectors of a size that the sample lacks share one list, -1.
                if size in pivots:
                    order = np.argsort(-(units @ pivots[size].T), axis=1, kind="stable")[:, :NEAREST].tolist()
                for place, row in enumerate(rows):
                    packed[row] = units[place].tobytes()
                    if size in pivots:
                        near[row] = order[place]
            yield pa.record_batch({
                "id": batch["id"], "copies": batch["copies"], "label": batch["label"],
                "size": pa.array(sizes, pa.int32()), "pivots": pa.array(near, pa.list_(pa.int32())),
                "vector": pa.array(packed, pa.binary()),
            })

    return run


def shared_pivots(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many pivots each row of ``a`` shares with each row of ``b``."""
    counts = np.zeros((len(a), len(b)), np.uint8)
    for i in range(a.shape[1]):
        for j in range(b.shape[1]):
            counts += a[:, i, None] == b[None, :, j]
    return counts


def _linked(least: float):
    """Task function: links between the vectors of one tile of a list."""

    def run(tile: pa.Table) -> pa.Table:
        ids, copies = tile["id"].to_numpy(), tile["copies"].to_numpy()
        part, here = tile["part"].to_numpy(), tile["pivot"][0].as_py()
        two_parts = tile["i"][0].as_py() != tile["j"][0].as_py()
        near = np.array(tile["pivots"].to_pylist(), np.int32)
        vectors = np.array([np.frombuffer(v) for v in tile["vector"].to_pylist()])
        needed = min(SHARED, near.shape[1])
        # Pivots below the list's own: a pair that shares one is left to that list.
        lower = np.where(near < here, near, -2)
        degree = np.zeros(len(ids), np.int64)
        group = np.arange(len(ids))
        tree: list[tuple[int, int]] = []
        step = max(1, BLOCK // len(ids))
        for start in range(0, len(ids), step):
            rows = slice(start, start + step)
            linked = shared_pivots(near[rows], near) >= needed
            linked &= vectors[rows] @ vectors.T >= least
            linked &= np.arange(len(ids)) > np.arange(len(ids))[rows, None]
            if two_parts:
                linked &= part != part[rows, None]
            for row in np.flatnonzero(linked.any(axis=1)):
                others = np.flatnonzero(linked[row])
                row += start
                mine = lower[row][lower[row] >= 0]
                others = others[~np.isin(lower[others], mine).any(axis=1)]
                degree[row] += copies[others].sum()
                degree[others] += copies[row]
                for other in others[np.unique(group[others], return_index=True)[1]]:
                    if group[other] != group[row]:
                        tree.append((int(ids[row]), int(ids[other])))
                        group[group == group[other]] = group[row]
        found = np.flatnonzero(degree)
        a, b = zip(*tree, strict=True) if tree else ((), ())
        return pa.table({
            "id": pa.array([*ids[found].tolist(), *a], pa.int64()),
            "links": pa.array([*degree[found].tolist(), *[0] * len(a)], pa.int64()),
            "other": pa.array([*[None] * len(found), *b], pa.int64()),
        })

    return run


def _lists(described: DataFrame) -> DataFrame:
    """Each vector in its inverted lists, long lists cut into tiles.

    Two vectors that share ``SHARED`` pivots share one that is not among the
    last ``SHARED - 1`` of either, so these need no entry.
    """
    entries = described.select("id", "label", "size", F.explode(F.expr(
        f"slice(array_sort(pivots), 1, greatest(size(pivots) - {SHARED - 1}, 1))")).alias("pivot"))
    key = ["label", "size", "pivot"]
    long = (entries.groupBy(key).count().filter(F.col("count") > TILE)
            .select(*key, F.ceil(F.col("count") / TILE).cast("int").alias("parts")))
    tiles = F.expr("transform(sequence(0, parts - 1), x -> struct(least(x, part) AS i, greatest(x, part) AS j))")
    tiled = (
        entries.join(long, key, "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
        .withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"))
        .select("id", "pivot", "part", F.explode(tiles).alias("tile")).select("id", "pivot", "part", "tile.*")
    )
    # The vectors join last, so that they move with their entries only once.
    return described.join(tiled, "id")


def near_copies(vectors: DataFrame, least: float = 0.93) -> DataFrame:
    """Links between vectors of one label with a cosine of ``least`` or more.

    Takes ``vectors(vec_id, embedding, label)`` and returns for every row
    ``vec_id``, ``n_links`` (other rows linked directly), ``component_id``
    (the smallest ``vec_id`` that links reach, itself included) and ``kept``
    (``vec_id`` is that smallest one). Cosines are computed in double
    precision. Rows without id or label, and vectors that are NULL, empty,
    zero or hold a NULL or a number that is not finite, link with nothing;
    vectors of different sizes don't link either. Repeated rows link like any
    copies. Other columns are ignored.
    """
    number = F.col("embedding").cast("array<double>")
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(
        F.forall(number, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists(number, lambda x: x != 0), F.lit(False))
    rows = vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("string").alias("label"),
        F.when(usable, F.col("embedding")).alias("vector"))
    rows = rows.withColumn("digest", F.when(F.col("vector").isNotNull(), F.concat(
        F.hex(F.xxhash64("label", "vector")), F.hex(F.hash("vector", "label")))))
    classes = settle(rows.filter("digest IS NOT NULL").groupBy("digest").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies"),
        F.first("label").alias("label"), F.first("vector").alias("vector")))
    described = settle(classes.drop("digest").mapInArrow(_described(fit_pivots(classes)), DESCRIBED))
    links = settle(_lists(described).groupBy("label", "size", "pivot", "i", "j")
                   .applyInArrow(_linked(least), "id long, links long, other long"))
    degrees = links.groupBy("id").agg(F.sum("links").alias("links"))
    groups = components(links.filter("other IS NOT NULL").select(F.col("id").alias("a"), F.col("other").alias("b")))
    known = (
        classes.select("digest", "id", "copies").join(degrees, "id", "left")
        .join(groups.withColumnRenamed("node", "id"), "id", "left")
        .select("digest", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                F.coalesce("component", "id").alias("component_id"))
    )
    # Rows that link with nothing bypass the join: their keys would all be equal.
    alone = rows.filter("digest IS NULL").select("vec_id", F.lit(0).cast("long").alias("n_links"),
                                                 F.col("vec_id").alias("component_id"))
    linked = rows.select("vec_id", "digest").join(known, "digest").select("vec_id", "n_links", "component_id")
    return linked.unionByName(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def embedding_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links and component of every vector of ``embeddings``."""
    return near_copies(read_table(spark, sf_dir, "embeddings"))
