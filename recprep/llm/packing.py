"""Pack tokenised documents into training sequences of a fixed length.

Hierarchical residual packing: every task tokenises its documents and packs
their pieces best-fit; sequences that are nearly full are final, the others
go up a tree of ever fewer tasks, where each counts as one item of the next
best-fit round. Only sizes and checksums move between tasks, never tokens.
"""

from __future__ import annotations

import base64
import math
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recprep.llm.common import settle, slices, tokenizer_file
from recprep.sources.tables import read_table

#: The split pattern published with the vocabulary, but for its white space.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
#: The vocabulary's one special token, which a text may hold by its name.
SPECIAL = {"<|endoftext|>": 50256}
#: Texts with such a gap need the published pattern's look-ahead.
GAP = re.compile(r"\s\s(?=\S)")

#: One piece of a document inside a sequence.
PIECE = np.dtype([
    ("doc_id", "<i8"), ("has_id", "?"), ("piece", "<i4"),
    ("start", "<i8"), ("length", "<i4"), ("crc", "<u4"),
])
#: A sequence under construction: its tokens so far and its packed pieces.
BIN_SCHEMA = "used int, pieces binary"
PACKED_SCHEMA = (
    "doc_id long, piece int, start long, length long, ids_crc32 long, "
    "sequence_id long, offset long"
)
#: Items packed together in one task; more are packed in several groups.
GROUP_ITEMS = 100_000


class Encoder:
    """Token ids of texts, by a byte-pair vocabulary given as a rank file.

    Most texts have no run of white space before a word. Those are split
    without the look-ahead, which gives the same ids in half the time.
    """

    def __init__(self, ranks_path: str):
        import tiktoken

        with open(ranks_path, "rb") as lines:
            ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
        self.plain, self.full = (
            tiktoken.Encoding(name, pat_str=WORDS + ending, mergeable_ranks=ranks, special_tokens=SPECIAL)
            for name, ending in (("plain", r"|\s+"), ("full", r"|\s+(?!\S)|\s+"))
        )

    def encode(self, text: str) -> list[int]:
        """Ids of a whole text; special tokens' names are ordinary text."""
        return (self.full if GAP.search(text) else self.plain).encode_ordinary(text)

    def encode_special(self, text: str) -> list[int]:
        """Ids of a whole text; the name of a special token gives that token."""
        if not any(name in text for name in SPECIAL):
            return self.encode(text)
        return self.full.encode(text, allowed_special="all")


_ENCODERS: dict[str, Encoder] = {}


def encoder(ranks_path: str) -> Encoder:
    """The vocabulary at ``ranks_path``, loaded once per Python process."""
    if ranks_path not in _ENCODERS:
        _ENCODERS[ranks_path] = Encoder(ranks_path)
    return _ENCODERS[ranks_path]


def cut(ids: bytes, size: int) -> Iterator[tuple[int, int, int]]:
    """Start, length and checksum of each piece; only the first may be short."""
    total = len(ids) // 4
    end = total % size or min(size, total)
    start = 0
    while start < total:
        yield start, end - start, zlib.crc32(ids[4 * start:4 * end])
        start, end = end, end + size


def best_fit(lengths: np.ndarray, size: int) -> list[list[int]]:
    """Pack items, longest first, each into the fullest bin that has room.

    ``rooms`` has bit r set while some bin has exactly r places left, so the
    best bin is the lowest set bit at or above the item's length.
    """
    bins: list[list[int]] = []
    by_room: list[list[int]] = [[] for _ in range(size + 1)]
    rooms = 0
    for item in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[item])
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            chosen = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
            bins[chosen].append(item)
        else:
            room, chosen = size, len(bins)
            bins.append([item])
        by_room[room - length].append(chosen)
        rooms |= 1 << (room - length)
    return bins


def _packed(lengths: list[int], pieces: list[bytes], size: int) -> pa.RecordBatch:
    used = np.array(lengths, np.int64)
    bins = best_fit(used, size)
    return pa.record_batch({
        "used": pa.array([int(used[b].sum()) for b in bins], pa.int32()),
        "pieces": pa.array([b"".join([pieces[i] for i in b]) for b in bins], pa.binary()),
    })


def _pack_documents(size: int, ranks: str, folder: str | None, end_id: int):
    """Task function: documents to sequences, packed within the task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_file(ranks, folder)).encode_special
        lengths: list[int] = []
        pieces: list[bytes] = []
        for batch in slices(batches, 1000):
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                ids = np.array([*encode(text.as_py() or ""), end_id], "<u4").tobytes()
                for number, (start, length, crc) in enumerate(cut(ids, size)):
                    lengths.append(length)
                    pieces.append(np.array(
                        (doc_id or 0, doc_id is not None, number, start, length, crc), PIECE
                    ).tobytes())
            if len(lengths) >= GROUP_ITEMS:
                yield _packed(lengths, pieces, size)
                lengths, pieces = [], []
        if lengths:
            yield _packed(lengths, pieces, size)

    return run


def _repack(size: int):
    """Task function: pack unfinished sequences again, each as one item."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple[int, bytes]] = []
        for batch in batches:
            rows += zip(batch["used"].to_pylist(), batch["pieces"].to_pylist(), strict=True)
            if len(rows) >= GROUP_ITEMS:
                yield _packed(*map(list, zip(*sorted(rows), strict=True)), size)
                rows = []
        if rows:
            yield _packed(*map(list, zip(*sorted(rows), strict=True)), size)

    return run


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task function: one row per piece, with its place in the sequence."""
    for batch in slices(batches, 20_000):
        groups = [np.frombuffer(x, PIECE) for x in batch["pieces"].to_pylist()]
        counts = [len(g) for g in groups]
        rows = np.concatenate(groups)
        offsets = np.concatenate([np.cumsum(g["length"]) - g["length"] for g in groups])
        yield pa.record_batch({
            "doc_id": pa.array(rows["doc_id"], mask=~rows["has_id"]),
            "piece": rows["piece"],
            "start": rows["start"],
            "length": rows["length"].astype(np.int64),
            "ids_crc32": rows["crc"].astype(np.int64),
            "sequence_id": np.repeat(batch["sequence_id"].to_numpy(), counts),
            "offset": offsets.astype(np.int64),
        })


def pack(
    docs: DataFrame,
    size: int = 2048,
    ranks: str = "byte_bpe_50k.tiktoken",
    tokenizer_dir: str | None = None,
    end_id: int = 0,
    slack: int = 4,
    fan_in: int = 8,
) -> DataFrame:
    """Pack ``docs(doc_id, text)`` into sequences of at most ``size`` tokens.

    A document is its token ids and then ``end_id``; where its text holds the
    name of a special token, that token's id stands there. Longer ones are cut into
    pieces of ``size`` tokens of which the first may be shorter. A sequence
    with at most ``slack`` free places is final; others are merged by
    ``fan_in`` tasks at a time until one task is left or a round no longer
    saves a sequence.

    NULL and empty texts give one piece holding only ``end_id``. A NULL
    ``doc_id`` stays NULL, repeated rows are packed as often as they occur,
    other columns are ignored, and an empty table gives an empty result.
    """
    narrow = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    bins = settle(narrow.mapInArrow(_pack_documents(size, ranks, tokenizer_dir, end_id), BIN_SCHEMA))
    parts = bins.rdd.getNumPartitions()
    final = bins.filter(F.col("used") >= size - slack)
    left = bins.filter(F.col("used") < size - slack)
    count = left.count()
    while count > 1:
        parts = max(math.ceil(parts / fan_in), math.ceil(count / GROUP_ITEMS))
        merged = settle(left.repartition(parts, F.xxhash64("pieces")).mapInArrow(_repack(size), BIN_SCHEMA))
        final = final.unionByName(merged.filter(F.col("used") >= size - slack))
        left = merged.filter(F.col("used") < size - slack)
        before, count = count, left.count()
        if parts == 1 or count == before:
            break
    every = final.unionByName(left).withColumn("sequence_id", F.monotonically_increasing_id())
    return every.mapInArrow(_unpack, PACKED_SCHEMA)


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Place of every piece of every document in sequences of 2048 tokens."""
    return pack(read_table(spark, sf_dir, "documents"))
