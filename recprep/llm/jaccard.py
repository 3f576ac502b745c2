"""Link documents whose word shingles overlap.

Documents with equal shingle sets form one class and only classes are
compared. Min-hash keys bring similar classes into blocks, and each block is
compared in tiles that hold sets of similar size. In a tile, hashed bitmaps
give an upper bound on the overlap of two sets; the pairs that pass are
decided by exact intersection of the sorted sets.

There are enough keys to miss a pair at the threshold with a probability of
only 3e-8, and closer pairs even less, so no cap or search limit is needed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recprep.llm.common import settle, slices
from recprep.llm.components import components
from recprep.sources.tables import read_table

#: Min-hashes that make up one key, and how likely all keys may miss a pair.
DEPTH, MISSED = 5, 3e-8
#: Shingles that one part of a tile may hold; bounds a task's memory.
TILE_SHINGLES = 2_000_000
BASE = np.uint64(0x9E3779B97F4A7C15)
DIGEST_SCHEMA = "doc_id long, row_id long, n_shingles long, digest binary, keys array<long>"


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, count: int) -> np.ndarray:
    factors = np.full(count + 1, base, np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


def shingle_sets(texts: list[str | None], width: int = 4) -> list[np.ndarray]:
    """Sorted 64-bit fingerprints of each text's distinct word shingles.

    Words are split at ASCII white space after lower-casing A to Z. A text
    with fewer than ``width`` words has its whole word sequence as its only
    shingle, and one without words has none.
    """
    parts = [(text or "").encode("utf-8", "surrogatepass").lower() for text in texts]
    data = np.frombuffer(b" " + b" ".join(parts) + b" ", np.uint8)
    letter = (data != 32) & ((data < 9) | (data > 13))
    edge = np.flatnonzero(letter[1:] != letter[:-1]) + 1
    starts, ends = edge[::2], edge[1::2]
    # A word's fingerprint is a difference of prefix sums, moved to place 0.
    powers = _powers(int(BASE), len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[:-1], out=sums[1:])
    inverse = _powers(pow(int(BASE), -1, 2**64), len(data))
    words = _mixed((sums[ends] - sums[starts]) * inverse[starts])
    limits = np.searchsorted(starts, np.cumsum([1] + [len(p) + 1 for p in parts]))
    sets = []
    for first, last in zip(limits, limits[1:], strict=False):
        own = words[first:last]
        size = min(width, len(own))
        if not size:
            sets.append(np.empty(0, np.uint64))
            continue
        value = np.full(len(own) - size + 1, size, np.uint64)
        for i in range(size):
            value = value * BASE + own[i:len(own) - size + 1 + i]
        sets.append(np.unique(_mixed(value)))
    return sets


def key_count(percent: int) -> int:
    """Keys needed so that similar sets share one, but for ``MISSED``."""
    return math.ceil(math.log(MISSED) / math.log1p(-min(percent / 100, 0.99) ** DEPTH))


def min_hash_keys(sets: list[np.ndarray], count: int) -> np.ndarray:
    """``count`` keys for each non-empty set, as rows."""
    flat = np.concatenate(sets)
    starts = np.cumsum([0] + [len(s) for s in sets[:-1]])
    factors = np.random.default_rng(11).integers(1, 2**63, (count, DEPTH), np.uint64) * np.uint64(2) + np.uint64(1)
    keys = np.empty((len(sets), count), np.uint64)
    for k in range(count):
        key = np.full(len(sets), k, np.uint64)
        for factor in factors[k]:
            key = _mixed(key * BASE + np.minimum.reduceat(flat * factor, starts))
        keys[:, k] = key
    return keys.view(np.int64)


def _digests(width: int, percent: int):
    """Task function: set size, fingerprint and keys of each document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 200):
            sets = shingle_sets(batch["text"].to_pylist(), width)
            full = [i for i, s in enumerate(sets) if len(s)]
            keys: list[list[int]] = [[] for _ in sets]
            if full:
                for i, row in zip(full, min_hash_keys([sets[i] for i in full], key_count(percent)).tolist(), strict=True):
                    keys[i] = row
            digest = [
                np.array([np.bitwise_xor.reduce(s), np.add.reduce(_mixed(s + BASE))], np.uint64).tobytes()
                if len(s) else None for s in sets
            ]
            yield pa.record_batch({
                "doc_id": batch["doc_id"], "row_id": batch["row_id"],
                "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                "digest": pa.array(digest, pa.binary()), "keys": pa.array(keys, pa.list_(pa.int64())),
            })

    return run


def _sets(width: int):
    """Task function: members of blocks with their shingle sets, repeated rows once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in slices(batches, 200):
            new = []
            for row, node in enumerate(batch["node"].to_pylist()):
                if node not in seen:
                    seen.add(node)
                    new.append(row)
            batch = batch.take(pa.array(new, pa.int64()))
            sets = shingle_sets(batch["text"].to_pylist(), width)
            yield pa.record_batch({
                "node": batch["node"], "block": batch["block"], "tiles": batch["tiles"],
                "shingles": pa.array([s.tobytes() for s in sets], pa.binary()),
            })

    return run


def links_in_tile(nodes: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect all similar sets of a tile, at most one per set.

    Sets already connected are not compared again, so a large group of near
    copies takes about one comparison per member.
    """
    order = np.argsort([len(s) for s in sets], kind="stable")
    nodes, sets = nodes[order], [sets[i] for i in order]
    sizes = np.array([len(s) for s in sets])
    bits = 64 * max(4, 2 ** math.ceil(math.log2(max(sizes[-1] / 32, 1))))
    words = min(bits, 4096) // 64
    maps = np.zeros((len(sets), words), np.uint64)
    for row, shingles in enumerate(sets):
        places = shingles % np.uint64(words * 64)
        np.bitwise_or.at(maps[row], places >> np.uint64(6), np.uint64(1) << (places & np.uint64(63)))
    group = np.arange(len(sets))
    links = []
    for row in range(1, len(sets)):
        first = np.searchsorted(sizes[:row], math.ceil(sizes[row] * percent / 100))
        others = np.arange(first, row)
        # Every bit that only one side has set is a shingle the other lacks.
        missing = np.bitwise_count(maps[others] & ~maps[row]).sum(axis=1, dtype=np.int64)
        overlap = sizes[others] - missing
        others = others[100 * overlap >= percent * (sizes[others] + sizes[row] - overlap)]
        while len(others):
            other, others = others[-1], others[:-1]
            if group[other] == group[row]:
                others = others[group[others] != group[row]]
                continue
            shared = len(np.intersect1d(sets[row], sets[other], assume_unique=True))
            if 100 * shared >= percent * (sizes[row] + sizes[other] - shared):
                links.append((int(nodes[row]), int(nodes[other])))
                group[group == group[row]] = group[other]
                others = others[group[others] != group[row]]
    return links


def _link(percent: int):
    """Task function: the links of one tile."""

    def run(tile: pa.Table) -> pa.Table:
        # A repeated row may come once from every task that read it.
        nodes, rows = np.unique(tile["node"].to_numpy(), return_index=True)
        sets = [np.frombuffer(s, np.uint64) for s in tile["shingles"].take(pa.array(rows)).to_pylist()]
        links = links_in_tile(nodes, sets, percent)
        a, b = zip(*links, strict=True) if links else ([], [])
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return run


def _beside(neighbour, step: int) -> Column:
    """Number of parts of the next band of a block, below or above; NULL without one."""
    order = Window.partitionBy("block").orderBy("band")
    return F.when(neighbour("band").over(order) == F.col("band") + step, neighbour("parts").over(order))


def _tiled(members: DataFrame, percent: int) -> DataFrame:
    """Give every member the tiles in which it meets all sets of similar size.

    A small block is one tile. A larger one is split into bands of size and
    these into parts of bounded content; a tile is then two parts of one band
    or of neighbouring bands.
    """
    band = F.floor(F.log("n_shingles") / -math.log(percent / 100)).cast("int")
    members = members.withColumn("band", band)
    # A block has few bands, as they grow geometrically.
    block = Window.partitionBy("block")
    cells = (
        members.groupBy("block", "band").agg(F.sum("n_shingles").alias("content"))
        .withColumn("total", F.sum("content").over(block)).filter(F.col("total") > TILE_SHINGLES)
        .withColumn("parts", F.ceil(F.col("content") / TILE_SHINGLES).cast("int"))
        .withColumn("below", _beside(F.lag, -1)).withColumn("above", _beside(F.lead, 1))
        .select("block", "band", "parts", "below", "above")
    )
    tiles = F.expr("""
        CASE WHEN parts IS NULL THEN array(struct(0 AS low, 0 AS i, 0 AS j)) ELSE concat(
            transform(sequence(0, parts - 1), x -> struct(band AS low, least(x, part) AS i, greatest(x, part) AS j)),
            transform(IF(above IS NULL, array(), sequence(0, above - 1)), x -> struct(band AS low, part AS i, -1 - x AS j)),
            transform(IF(below IS NULL, array(), sequence(0, below - 1)), x -> struct(band - 1 AS low, x AS i, -1 - part AS j))
        ) END""")
    return (
        members.join(cells, ["block", "band"], "left")
        .withColumn("part", F.pmod(F.xxhash64("node"), F.coalesce("parts", F.lit(1))).cast("int"))
        .select("node", "block", tiles.alias("tiles"))
    )


def similar_components(docs: DataFrame, width: int = 4, percent: int = 85) -> DataFrame:
    """Components of documents linked by a shingle Jaccard of ``percent`` or more.

    Takes ``docs(doc_id, text)`` and returns ``doc_id, n_shingles,
    component_id`` for every row: the size of its shingle set and the smallest
    ``doc_id`` that links reach, itself included. NULL texts and texts without
    words have no shingles and no links. Repeated rows are linked like any
    copies. A row without ``doc_id`` gets links but names no component unless
    all its members lack one. Other columns are ignored.
    """
    return _with_components(docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                                        F.xxhash64("doc_id", "text").alias("row_id"), "text"), width, percent)


def _with_components(rows: DataFrame, width: int, percent: int) -> DataFrame:
    digests = settle(rows.mapInArrow(_digests(width, percent), DIGEST_SCHEMA))
    # Equal sets are one class; counts merge before the shuffle.
    classes = settle(
        digests.filter("n_shingles > 0").groupBy("n_shingles", "digest")
        .agg(F.min("row_id").alias("node"), F.min("doc_id").alias("least_doc"), F.first("keys").alias("keys")))
    keyed = classes.select("node", F.explode("keys").alias("key"))
    shared = keyed.groupBy("key").agg(F.min("node").alias("hub"), F.max("node").alias("last")).filter("hub < last")
    blocks = components(keyed.join(shared, "key").select(F.col("node").alias("a"), F.col("hub").alias("b")))
    members = settle(blocks.select("node", F.col("component").alias("block"))
                     .join(classes.select("node", "n_shingles"), "node"))
    tile = "struct<low:int,i:int,j:int>"
    sets = (
        rows.select(F.col("row_id").alias("node"), "text").join(_tiled(members, percent), "node")
        .mapInArrow(_sets(width), f"node long, block long, tiles array<{tile}>, shingles binary")
        .select("node", "block", "shingles", F.explode("tiles").alias("tile"))
    )
    links = sets.groupBy("block", "tile").applyInArrow(_link(percent), "a long, b long")
    linked = components(links)
    named = classes.join(linked, "node", "left").withColumn("component", F.coalesce("component", "node"))
    names = named.groupBy("component").agg(F.min("least_doc").alias("component_id"))
    known = named.join(names, "component").select("n_shingles", "digest", "component_id")
    full = digests.filter("n_shingles > 0").join(known, ["n_shingles", "digest"])
    empty = digests.filter("n_shingles = 0").withColumn("component_id", F.col("doc_id"))
    columns = ["doc_id", "n_shingles", "component_id"]
    return full.select(columns).unionByName(empty.select(columns))


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Component of every document by Jaccard of four-word shingles."""
    return similar_components(read_table(spark, sf_dir, "documents"))


def drop_similar(docs: DataFrame, width: int = 4, percent: int = 85) -> DataFrame:
    """One document of each component, with all its columns.

    Texts without words have no links and stay. Of wholly repeated rows one
    stays.
    """
    keyed = docs.select(*[F.col(f"`{c}`") for c in docs.columns], F.xxhash64("doc_id", "text").alias("_key"))
    found = similar_components(keyed.select(F.col("_key").alias("doc_id"), "text"), width, percent)
    first = found.filter("doc_id = component_id").select(F.col("doc_id").alias("_key")).distinct()
    return keyed.join(first, "_key", "left_semi").dropDuplicates(["_key"]).drop("_key")
