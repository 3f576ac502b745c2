"""Group spelling variants: words that differ by a single edit.

Words are laid out in blocks. The words of a block agree in everything but a
gap of two letters, so a block can't hold more words than fit into the gap,
however large the vocabulary is. A block's gaps form a matrix of code points,
padded on either side, and its words are compared by their common prefix and
suffix: together they reach the longer length minus one for a single edit.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recprep.llm.common import settle, slices
from recprep.llm.components import components
from recprep.sources.tables import read_table

#: Letters in the gap of a block.
GAP = 2
#: Different words that a task counts before it passes them on.
COUNTED = 500_000
WORD = re.compile(rb"[a-z\xc0-\xff]+")
BASE = np.uint64(0x9E3779B97F4A7C15)
BLOCKS = "longer int, place int, rest long, gap long, id long"


def document_words(docs: DataFrame, noise: int | None = None) -> DataFrame:
    """``word, n``: how often each word occurs in ``docs(doc_id, text)``.

    A word is a maximal run of the letters A to Z and those of Latin-1, its
    capitals A to Z in lower case. With ``noise``, one word in so many loses a
    letter: the checksum of document and word decides which word and letter.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[bytes] = Counter()

        def counted() -> pa.RecordBatch:
            out = pa.record_batch({"word": pa.array([w.decode("latin-1") for w in found], pa.string()),
                                   "n": pa.array(list(found.values()), pa.int64())})
            found.clear()
            return out

        for batch in slices(batches, 1000):
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), strict=True):
                # Characters outside Latin-1 become "?", which ends a word like any other.
                own = Counter(WORD.findall((text or "").encode("latin-1", "replace").lower()))
                if noise:
                    start = zlib.crc32(f"{'' if doc is None else doc}:".encode())
                    for word in [w for w in own
                                 if zlib.crc32(w if w.isascii() else w.decode("latin-1").encode(), start) % noise == 0]:
                        place = zlib.crc32(word.decode("latin-1").encode(), start) % len(word)
                        found[word[:place] + word[place + 1:]] += own.pop(word)
                found.update(own)
                if len(found) > COUNTED:
                    yield counted()
        yield counted()

    return docs.select("doc_id", "text").mapInArrow(count, "word string, n long").groupBy("word").agg(
        F.sum("n").alias("n"))


def _sums(values: np.ndarray) -> np.ndarray:
    """Running sums; entry ``i`` covers the first ``i`` values."""
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values, out=total[1:])
    return total


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task function: every block of each word.

    A word belongs to blocks for its own length and for words one letter
    longer. ``rest`` is a fingerprint of the letters outside the gap, made of
    running sums so that long words cost no more than their length.
    """
    for batch in slices(batches, 5000):
        ids = batch["id"].to_numpy()
        words = batch["word"].to_pylist()
        length = np.array([len(w) for w in words])
        codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32) + np.uint32(1)
        starts = np.cumsum(length) - length
        powers = np.multiply.accumulate(np.full(length.max() + 1, BASE, np.uint64))
        place = np.arange(len(codes)) - np.repeat(starts, length)
        back = np.repeat(length, length) - 1 - place
        mixed = codes.astype(np.uint64) * np.uint64(0xBF58476D1CE4E5B9)
        mixed ^= mixed >> np.uint64(29)
        ahead, behind = _sums(mixed * powers[place]), _sums(mixed * powers[back])
        for extra in (0, 1):
            longer = length + extra
            gaps = -(-longer // GAP)
            word = np.repeat(np.arange(len(words)), gaps)
            first = (np.arange(len(word)) - np.repeat(np.cumsum(gaps) - gaps, gaps)) * GAP
            # Letters kept after the gap are the same for both lengths.
            after = np.maximum(longer[word] - first - GAP, 0)
            begin, end = starts[word], starts[word] + length[word]
            rest = (ahead[begin + first] - ahead[begin]) * np.uint64(3) + (behind[end] - behind[end - after]) * BASE
            rest ^= rest >> np.uint64(31)
            # The letter before the gap and those in it, 21 bits each; 0 is none.
            inside = length[word] - first - after
            gap = np.where(first > 0, codes[np.maximum(begin + first - 1, 0)], 0).astype(np.int64)
            for i in range(GAP):
                letter = codes[np.minimum(begin + first + i, len(codes) - 1)].astype(np.int64)
                gap = (gap << 21) | np.where(i < inside, letter, 0)
            yield pa.record_batch({
                "longer": pa.array(longer[word], pa.int32()), "place": pa.array(first, pa.int32()),
                "rest": pa.array(rest.view(np.int64)), "gap": pa.array(gap), "id": pa.array(ids[word]),
            })


def single_edits(gap: np.ndarray, end: np.ndarray, width: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows in the same block that a single edit apart.

    Rows are sorted by block; ``end`` is where a row's block ends and
    ``width`` the letters in the gap of the block's longer words. A deleted
    letter that repeats its neighbour could be any of the run; only the block
    of the first one reports the pair.
    """
    before, letters = gap >> (21 * GAP), [(gap >> (21 * (GAP - 1 - i))) & 0x1FFFFF for i in range(GAP)]
    left = np.stack([before, *letters], axis=1)
    size = 1 + sum((x > 0).astype(np.int64) for x in letters)
    # The same letters moved to the right, so that ends lie under each other.
    column = np.arange(GAP + 1) - (GAP + 1 - size[:, None])
    right = np.where(column >= 0, np.take_along_axis(left, np.maximum(column, 0), axis=1), -1)
    left[np.arange(GAP + 1) >= size[:, None]] = -1
    found = []
    rows = np.arange(len(gap))
    for step in range(1, int((end - rows).max(initial=1))):
        rows = rows[rows + step < end[rows]]
        other = rows + step
        longer, shorter = np.maximum(size[rows], size[other]), np.minimum(size[rows], size[other])
        prefix = np.cumprod(left[rows] == left[other], axis=1).sum(axis=1)
        suffix = np.cumprod((right[rows] == right[other])[:, ::-1], axis=1).sum(axis=1)
        near = (longer == width[rows] + 1) & (prefix + suffix >= longer - 1) & (suffix < shorter)
        found.append((rows[near], other[near]))
    return tuple(np.concatenate(side) if side else np.empty(0, int) for side in (
        [a for a, _ in found], [b for _, b in found]))


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task function: near words per word, their number and the most frequent."""
    for batch in slices(batches, 2000):
        members = batch["members"]
        sizes = members.value_lengths().to_numpy()
        flat = members.flatten()
        gap, ids = (flat.field(name).to_numpy() for name in ("gap", "id"))
        width = np.minimum(batch["longer"].to_numpy() - batch["place"].to_numpy(), GAP)
        a, b = single_edits(gap, np.repeat(np.cumsum(sizes), sizes), np.repeat(width, sizes))
        word, near = np.concatenate([ids[a], ids[b]]), np.concatenate([ids[b], ids[a]])
        order = np.lexsort((near, word))
        word, first, n = np.unique(word[order], return_index=True, return_counts=True)
        yield pa.record_batch({"id": pa.array(word, pa.int64()), "n_near": pa.array(n, pa.int64()),
                               "best": pa.array(near[order][first], pa.int64())})


def spelling_forms(words: DataFrame, ratio: float = 2.0) -> DataFrame:
    """The usual form of every word of ``words(word, n)``.

    Two words are near if they differ by exactly one inserted, deleted or
    replaced code point. The form of a word is its most frequent near word, if
    that occurs at least ``ratio`` times as often; of equally frequent ones,
    the first in code point order. Returns ``word, form, root, n, n_near,
    form_n``: ``root`` is where following the forms ends, the word itself if
    it has no form, ``n_near`` the number of near words. Rows without word or
    count are left out; a repeated word counts once, with its summed ``n``.
    """
    counted = words.filter("word > '' AND n IS NOT NULL").groupBy("word").agg(F.sum("n").alias("n"))
    # Numbered from the most frequent, so the best near word has the least number.
    ranked = settle(counted.orderBy(F.desc("n"), "word").withColumn("id", F.monotonically_increasing_id()))
    blocks = (
        ranked.select("id", "word").mapInArrow(_blocks, BLOCKS).groupBy("longer", "place", "rest")
        .agg(F.collect_list(F.struct("gap", "id")).alias("members")).filter(F.size("members") > 1)
    )
    near = settle(
        blocks.select("longer", "place", "members").mapInArrow(_compared, "id long, n_near long, best long")
        .groupBy("id").agg(F.sum("n_near").alias("n_near"), F.min("best").alias("best")))
    best = ranked.select(F.col("id").alias("best"), F.col("word").alias("form"), F.col("n").alias("form_n"))
    formed = settle(ranked.join(near, "id").join(best, "best").filter(F.col("form_n") >= ratio * F.col("n"))
                    .select("id", "best", "form", "form_n"))
    # Forms are more frequent than their words: a tree's root has its least number.
    roots = components(formed.select(F.col("id").alias("a"), F.col("best").alias("b")))
    named = (roots.join(ranked.select(F.col("id").alias("component"), F.col("word").alias("root")), "component")
             .select(F.col("node").alias("id"), "root"))
    return (
        ranked.join(near.select("id", "n_near"), "id", "left").join(formed.drop("best"), "id", "left")
        .join(named, "id", "left")
        .select("word", "form", F.coalesce("root", "word").alias("root"), "n",
                F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n")
    )


def document_spellings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Usual forms of the words of ``documents`` that occur three times or more."""
    words = document_words(read_table(spark, sf_dir, "documents"), noise=97)
    return spelling_forms(words.filter((F.length("word") >= 5) & (F.col("n") >= 3)))
