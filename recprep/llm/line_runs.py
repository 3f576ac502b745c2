"""Remove line runs that repeat an earlier part of the corpus.

A suffix is a document from one of its lines on. Prefix doubling ranks every
run of 1, 2, 4, ... lines: the rank of 2h lines is made from the ranks of its
two halves, so equal runs have equal ranks. Suffixes that share a run are an
interval of the suffix array whose longest common prefix is at least that
run. The first member of each interval is the original; the run's lines are
deleted from all others.

A repeated run is covered by the shortest long enough runs inside it: those
that start at its lines reach to the last one that fits, and those that end at
its lines hold the rest.

Ranks are fingerprints rather than places in a sorted order. Every document
can then be ranked where it lies, and only one shuffle is needed to bring
intervals together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recprep.llm.common import settle, slices
from recprep.sources.tables import read_table

SUFFIX_SCHEMA = "position long, row_id long, line int, lines int, rank long, check long"
MIX = np.uint64(0x9E3779B97F4A7C15)


def _mix(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Fingerprint of two fingerprints; their order matters."""
    x = (first ^ (second * MIX + (first << np.uint64(13)))) * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(29)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


def doubled_ranks(lines: np.ndarray, longest: int) -> list[np.ndarray]:
    """Ranks of all runs of 1, 2, 4, ... lines, up to ``longest`` lines."""
    levels = [lines]
    while 2 ** len(levels) <= longest:
        last, half = levels[-1], 2 ** (len(levels) - 1)
        levels.append(_mix(last[:-half], last[half:]))
    return levels


def shortest_runs(texts: list[str], min_words: int) -> dict[str, np.ndarray]:
    """Shortest runs of at least ``min_words`` words from and up to every line.

    Returns each run's text (by index), first line and number of lines, and
    two independent ranks that identify the run. A run that is the shortest
    both from its first and up to its last line is returned once. A line from
    or up to which its text holds too few words has no such run.
    """
    split = [text.split("\n") for text in texts]
    sizes = np.array([len(lines) for lines in split])
    doc = np.repeat(np.arange(len(texts)), sizes)
    doc_end = np.cumsum(sizes)
    doc_start = doc_end - sizes
    flat = [line.strip() for lines in split for line in lines]
    words = np.concatenate([[0], np.cumsum([len(line.split()) for line in flat])])
    ends = np.searchsorted(words, words[:-1] + min_words)
    begins = np.searchsorted(words, words[1:] - min_words, side="right") - 1
    onward, back = np.flatnonzero(ends <= doc_end[doc]), np.flatnonzero(begins >= doc_start[doc])
    width = len(words)
    runs = np.unique(np.concatenate([onward * width + ends[onward], begins[back] * width + back + 1]))
    starts, counts = runs // width, runs % width - runs // width
    found = {"doc": doc[starts], "line": starts - doc_start[doc[starts]], "lines": counts}
    prints = b"".join(xxhash.xxh3_128_digest(line.encode("utf-8", "surrogatepass")) for line in flat)
    halves = np.frombuffer(prints, np.uint64).reshape(-1, 2)
    level = np.frexp(counts.astype(float))[1] - 1
    for column, name in enumerate(("rank", "check")):
        levels = doubled_ranks(halves[:, column].copy(), int(counts.max(initial=1)))
        ranks = np.empty(len(starts), np.uint64)
        for k in range(len(levels)):
            # Two runs of 2**k lines, which may overlap, cover the whole run;
            # its length tells apart runs that repeat one line.
            here = np.flatnonzero(level == k)
            first = starts[here]
            ranks[here] = _mix(levels[k][first], levels[k][first + counts[here] - 2**k])
        found[name] = _mix(ranks, counts.astype(np.uint64)).view(np.int64)
    return found


def _suffixes(min_words: int):
    """Task function: documents to their ranked runs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1000):
            found = shortest_runs([text or "" for text in batch["text"].to_pylist()], min_words)
            doc = found.pop("doc")
            yield pa.record_batch({
                "position": batch["position"].to_numpy()[doc], "row_id": batch["row_id"].to_numpy()[doc],
                "line": found["line"].astype(np.int32), "lines": found["lines"].astype(np.int32),
                "rank": found["rank"], "check": found["check"],
            })

    return run


def repeated_runs(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Runs of lines in ``docs(position, row_id, text)`` that occur earlier.

    ``position`` orders the corpus and ``row_id`` tells rows with one position
    apart; neither may be NULL. Returns ``row_id, line, lines`` (first line
    from 0, number of lines) and the original's ``first_position`` and
    ``first_line``. A copy never overlaps its original. Copies may overlap; together they cover every line in a
    repeated run of at least ``min_words`` words. Lines that differ in outer
    white space only are equal. NULL and empty texts have no runs.
    """
    suffixes = settle(
        docs.select("position", "row_id", "text").mapInArrow(_suffixes(min_words), SUFFIX_SCHEMA))
    place = F.struct("position", "row_id", "line")
    # Counts merge before the shuffle, so a run found everywhere is no hot key.
    intervals = (
        suffixes.groupBy("rank", "check")
        .agg(F.count("*").alias("members"), F.min(place).alias("first"))
        .filter("members > 1")
        .select("rank", "check", "first")
    )
    return (
        suffixes.join(intervals, ["rank", "check"])
        .filter(place > F.col("first"))
        # A copy that overlaps the original within its text would take part of it away.
        .filter((F.col("row_id") != F.col("first.row_id")) | (F.col("line") >= F.col("first.line") + F.col("lines")))
        .select("row_id", "line", "lines", F.col("first.position").alias("first_position"),
                F.col("first.line").alias("first_line"))
    )


def drop_repeated_runs(docs: DataFrame, min_words: int = 50, key: str = "doc_id") -> DataFrame:
    """Delete later copies of repeated line runs from ``docs.text``.

    Returns all columns of ``docs`` plus ``n_lines_dropped``; a column of that
    name is replaced. The copy in the row with the smallest ``key`` stays, and
    within a row the first one; rows without a ``key`` come last. Every row
    stays: a text that is wholly a copy becomes empty, and NULL stays NULL.
    Rows with the same key and text count as one document, so they all keep
    what it keeps.
    """
    kept = [c for c in docs.columns if c != "n_lines_dropped"]
    position = F.coalesce(F.col(key).cast("long"), F.lit(2**63 - 1))
    rows = docs.select(*[F.col(f"`{c}`") for c in kept], F.xxhash64(key, "text").alias("_row"))
    runs = repeated_runs(
        rows.select(position.alias("position"), F.col("_row").alias("row_id"), "text"), min_words)
    # Each list holds lines of one text, so it is no longer than that text.
    marks = runs.groupBy(F.col("row_id").alias("_marked")).agg(F.array_distinct(F.flatten(
        F.collect_set(F.expr("sequence(line, line + lines - 1)")))).alias("_drop"))
    joined = rows.join(marks, F.col("_row") == F.col("_marked"), "left")
    # Sets of line numbers keep the work in proportion to the text's lines.
    left = F.transform(F.array(F.split("text", "\n", -1)), lambda lines: F.array_join(F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("_drop")), lambda i: lines[i]), "\n"))[0]
    text = F.when(F.col("_drop").isNull(), F.col("text")).otherwise(left)
    return joined.select(
        *[text.alias("text") if c == "text" else F.col(f"`{c}`") for c in kept],
        F.when(F.col("_drop").isNull(), 0).otherwise(F.size("_drop")).alias("n_lines_dropped"),
    )


def drop_repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the line runs that earlier documents hold."""
    return drop_repeated_runs(read_table(spark, sf_dir, "documents")).select("doc_id", "text", "n_lines_dropped")
