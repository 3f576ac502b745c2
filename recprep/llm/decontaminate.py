"""Find benchmark items in documents, allowing for small edits.

Pigeonhole matching: an item that may differ in k characters is cut into
k + 1 pieces, of which at least one must occur unchanged. One automaton finds
all pieces in a single pass over a text, and Myers' bit-parallel edit distance
checks the text around each hit.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recprep.llm.common import slices
from recprep.sources.tables import read_table

#: Characters of items matched in one pass; larger benchmarks take more passes.
BLOCK_CHARS = 8_000_000
NOT_WORDS = re.compile(r"[\W_]+")
MATCH_SCHEMA = "doc_id long, item_id long, distance int, item_chars int"


def normal(text: str) -> str:
    """Lower case words with one space between, and one at both ends."""
    return f" {NOT_WORDS.sub(' ', text.lower()).strip()} "


def budget(item: str, error_rate: float) -> int:
    """Edits allowed in a normalised item."""
    return int(len(item) * error_rate)


def pieces(item: str, edits: int) -> Iterator[tuple[int, str]]:
    """Start and text of ``edits + 1`` pieces of nearly equal length."""
    bounds = [len(item) * i // (edits + 1) for i in range(edits + 2)]
    for start, end in zip(bounds, bounds[1:], strict=False):
        yield start, item[start:end]


class Myers:
    """Smallest edit distance of a pattern to any part of a text."""

    def __init__(self, pattern: str):
        self.size = len(pattern)
        self.places: dict[str, int] = {}
        for i, char in enumerate(pattern):
            self.places[char] = self.places.get(char, 0) | 1 << i

    def distance(self, text: str, good_enough: int = 0) -> int:
        """Stops early once the distance is at most ``good_enough``."""
        full, last = (1 << self.size) - 1, 1 << (self.size - 1)
        plus, minus, score = full, 0, self.size
        best = score
        for char in text:
            here = self.places.get(char, 0)
            vertical = here | minus
            horizontal = (((here & plus) + plus) ^ plus) | here
            up = minus | ~(horizontal | plus) & full
            down = plus & horizontal
            if up & last:
                score += 1
            elif down & last:
                score -= 1
                if score < best:
                    best = score
                    if best <= good_enough:
                        break
            up = up << 1 & full
            down = down << 1 & full
            plus = down | ~(vertical | up) & full
            minus = up & vertical
        return best


class Matcher:
    """All items of one block, ready to search texts."""

    def __init__(self, items: list[tuple[int, str]], error_rate: float):
        self.items = [(item_id, text, budget(text, error_rate), Myers(text)) for item_id, text in items]
        found: dict[str, list[tuple[int, int]]] = {}
        for number, (_, text, edits, _) in enumerate(self.items):
            for start, piece in pieces(text, edits):
                found.setdefault(piece, []).append((number, start))
        self.automaton = ahocorasick.Automaton()
        for piece, places in found.items():
            self.automaton.add_word(piece, (len(piece), places))
        if found:
            self.automaton.make_automaton()

    def search(self, text: str) -> dict[int, int]:
        """Best distance of each item that lies in ``text`` within its budget."""
        if not self.items:
            return {}
        text = normal(text)
        best: dict[int, int] = {}
        tried: set[tuple[int, int]] = set()
        for end, (length, places) in self.automaton.iter(text):
            for number, start in places:
                _, item, edits, myers = self.items[number]
                begin = end + 1 - length - start
                # One window serves all hits that begin in the same stretch of
                # ``edits + 1`` characters, with their edits on either side.
                stretch = begin // (edits + 1)
                if best.get(number) == 0 or (number, stretch) in tried:
                    continue
                tried.add((number, stretch))
                if text.startswith(item, max(begin, 0)):
                    best[number] = 0
                    continue
                first = stretch * (edits + 1)
                distance = myers.distance(text[max(0, first - edits):first + len(item) + 3 * edits])
                if distance <= edits:
                    best[number] = min(distance, best.get(number, edits))
        return best


def _search(items: list[tuple[int, str]], error_rate: float):
    """Task function: documents to the items found in them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = Matcher(items, error_rate)
        for batch in slices(batches, 1000):
            rows = [
                (doc_id, matcher.items[number][0], distance, len(matcher.items[number][1]) - 2)
                for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True)
                for number, distance in matcher.search(text.as_py() or "").items()
            ]
            columns = zip(*rows, strict=True) if rows else [[]] * 4
            types = (pa.int64(), pa.int64(), pa.int32(), pa.int32())
            yield pa.record_batch(
                [pa.array(list(c), t) for c, t in zip(columns, types, strict=True)],
                names=["doc_id", "item_id", "distance", "item_chars"])

    return run


def blocks(benchmark: DataFrame, min_chars: int = 1) -> Iterator[list[tuple[int, str]]]:
    """Normalised items of ``benchmark(item_id, text)`` in blocks of bounded size.

    Items with fewer than ``min_chars`` characters are left out.
    """
    block: list[tuple[int, str]] = []
    chars = 0
    for row in benchmark.select("item_id", "text").distinct().orderBy("item_id", "text").toLocalIterator():
        text = normal(row["text"] or "")
        if len(text) - 2 < max(min_chars, 1):
            continue
        block.append((row["item_id"], text))
        chars += len(text)
        if chars >= BLOCK_CHARS:
            yield block
            block, chars = [], 0
    if block:
        yield block


def find_leaks(docs: DataFrame, benchmark: DataFrame, error_rate: float = 0.05, min_chars: int = 1) -> DataFrame:
    """Benchmark items that occur in documents: one row per document and item.

    Takes ``docs(doc_id, text)`` and ``benchmark(item_id, text)``. Case,
    punctuation and white space are ignored. Up to ``error_rate`` of an item's
    characters may be changed; ``distance`` says how many are. Items under
    ``min_chars`` characters, NULL and empty texts match nothing, a repeated item counts
    once, and repeated documents give a row each. An empty benchmark gives an
    empty result. The benchmark is searched in blocks of bounded size, each in
    one pass over the documents.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = rows.sparkSession.createDataFrame([], MATCH_SCHEMA)
    for block in blocks(benchmark, min_chars):
        found = found.unionByName(rows.mapInArrow(_search(block, error_rate), MATCH_SCHEMA))
    return found


def drop_leaks(docs: DataFrame, benchmark: DataFrame, error_rate: float = 0.05, min_chars: int = 1) -> DataFrame:
    """Documents that hold no benchmark item, with all their columns.

    Rows without a ``doc_id`` are judged by their text alone.
    """
    key = F.xxhash64("doc_id", "text")
    keyed = docs.select(*[F.col(f"`{c}`") for c in docs.columns], key.alias("_key"))
    leaks = find_leaks(keyed.select(F.col("_key").alias("doc_id"), "text"), benchmark, error_rate, min_chars)
    dirty = leaks.select(F.col("doc_id").alias("_key")).distinct()
    return keyed.join(dirty, "_key", "left_anti").drop("_key")


def leaked_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark items found in the documents."""
    return find_leaks(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
