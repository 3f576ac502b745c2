"""Align the tokens of two vocabularies over the same texts.

Both vocabularies mark a token that starts with a space. Where such tokens of
both start at the same byte, everything before them ends together, so a text
falls apart into short windows of token ids. A window is aligned once, its
result remembered by its ids, and a text is put together from its windows.

How many texts hold a pair of linked tokens is a count over the corpus. It
comes back to the texts by chunks of neighbouring texts, each with the counts
of its own pairs only, so a frequent pair is one row per chunk.
"""

from __future__ import annotations

import hashlib
import re
from array import array
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recprep.llm.common import settle, slices, tokenizer_file
from recprep.llm.packing import encoder
from recprep.sources.tables import read_table

#: How the piece vocabulary writes a space.
MARK = "▁"
#: Letters of the words, and token ids of the windows, that a task remembers.
KNOWN = 4_000_000
#: Constants that spread the bits of fingerprints.
MIX = np.array([0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64)
NO_TOKENS = np.empty(0, np.int32)
#: Links in one chunk of texts; bounds the memory of the task that scores it.
CHUNK = 4_000_000
ALIGNED = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
           "token_groups string, chunk long, links binary, n_links_each binary")
SCORED = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, "
          "groups_sha256 string")


class Pieces:
    """Ids of texts by a piece vocabulary, each different word encoded once.

    No piece holds a space mark after another character, so no piece spans
    two words, and encoding words apart gives the ids of the whole text. A
    single space at the end stays with the word before it, as the vocabulary
    gives no ids for an empty word. With a vocabulary that has pieces over
    several words the whole text counts as one word.
    """

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        names = [self.model.id_to_piece(i) for i in range(self.model.vocab_size())]
        byte = re.compile("<0x([0-9A-F]{2})>")
        self.bytes = [bytes.fromhex(m[1]) if (m := byte.fullmatch(name)) else name.replace(MARK, " ").encode()
                      for name in names]
        across = any(MARK in name.lstrip(MARK) for name in names)
        self.split = re.compile("(?s).+" if across else r" +[^ ]+(?: \Z)?| +").findall
        self.forget()

    def forget(self) -> None:
        """Forget all words."""
        self.words: dict[str, bytes] = {}
        self.changed: set[str] = set()
        self.room = KNOWN

    def encode(self, text: str) -> np.ndarray | None:
        """Ids of ``text``, which starts with a space; NULL if they change its bytes."""
        words = self.split(text)
        new = list(set(words).difference(self.words))
        if new:
            if self.room < 0:
                self.forget()
                new = list(set(words))
            self.room -= sum(map(len, new))
            # The vocabulary puts a space of its own before each word.
            for word, ids in zip(new, self.model.encode([word[1:] for word in new], num_threads=1), strict=True):
                self.words[word] = array("i", ids).tobytes()
                if b"".join(map(self.bytes.__getitem__, ids)) != word.encode():
                    self.changed.add(word)
        if self.changed and not self.changed.isdisjoint(words):
            return None
        return np.frombuffer(b"".join(map(self.words.__getitem__, words)), np.int32)


def align(a: list[int], b: list[int], a_sizes: list[int], b_sizes: list[int]) -> tuple[list[str], dict[int, int]]:
    """Groups of ids of the same bytes, cut wherever tokens of both end.

    Returns each group as ``a1,a2|b1`` and the number of every pair that
    shares a group; a pair is one number, its first id in the upper half.
    """
    groups: list[str] = []
    links: dict[int, int] = {}
    first = last = start = ahead = 0
    for end, token in enumerate(a, 1):
        ahead += a_sizes[token]
        while ahead > 0:
            ahead -= b_sizes[b[last]]
            last += 1
        if ahead:
            continue
        if end - start == last - first == 1:
            groups.append(f"{token}|{b[first]}")
            pair = token << 32 | b[first]
            links[pair] = links.get(pair, 0) + 1
        else:
            left, right = a[start:end], b[first:last]
            groups.append(f"{','.join(map(str, left))}|{','.join(map(str, right))}")
            many = Counter(right).items() if len(right) > 8 else [(y, 1) for y in right]
            for x, n in Counter(left).items() if len(left) > 8 else [(x, 1) for x in left]:
                for y, m in many:
                    pair = x << 32 | y
                    links[pair] = links.get(pair, 0) + n * m
        start, first = end, last
    return groups, links


class Windows:
    """Alignments of token windows, remembered by their ids."""

    def __init__(self, ranks_path: str, pieces_path: str):
        self.a, self.b = encoder(ranks_path), Pieces(pieces_path)
        plain = self.a.plain
        known = [[plain.decode_single_token_bytes(i) for i in range(plain.max_token_value + 1)], self.b.bytes]
        self.marked = [np.array([x[:1] == b" " for x in names]) for names in known]
        self.sizes = [[len(x) for x in names] for names in known]
        self.lengths = [np.array(sizes) for sizes in self.sizes]
        self.known: dict[tuple[bytes, bytes], tuple[str, int, bytes, bytes]] = {}
        self.room = KNOWN

    def _align(self, key: tuple[bytes, bytes]) -> tuple[str, int, bytes, bytes]:
        """Groups as text and their number, linked pairs and how often each."""
        a, b = memoryview(key[0]).cast("i").tolist(), memoryview(key[1]).cast("i").tolist()
        groups, links = align(a, b, *self.sizes)
        found = (";".join(groups), len(groups), array("q", links).tobytes(), array("q", links.values()).tobytes())
        self.room -= len(a) + len(b)
        self.known[key] = found
        return found

    def tokens(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Ids of a text in both vocabularies; none if the second changes its bytes."""
        b = self.b.encode(f" {text}") if text else None
        if b is None:
            return NO_TOKENS, NO_TOKENS
        return np.array(self.a.encode(f" {text}"), np.int32), b

    def split(self, tokens: list[tuple[np.ndarray, np.ndarray]]) -> tuple[list, np.ndarray, np.ndarray]:
        """Different windows of several texts, each window's place among them, and windows per text."""
        if self.room < 0:
            self.known, self.room = {}, KNOWN
        ids = [np.concatenate(side) for side in zip(*tokens, strict=True)]
        starts = [np.cumsum(sizes[own]) - sizes[own] for own, sizes in zip(ids, self.lengths, strict=True)]
        # A byte where space-marked tokens of both start is a verified shared end.
        at = np.zeros(max(int(s[-1]) + 1 if len(s) else 0 for s in starts), np.uint8)
        for side in (0, 1):
            at[starts[side][self.marked[side][ids[side]]]] += 1
        cuts = [np.flatnonzero(at[s] == 2) for s in starts]
        ends = [np.append(c[1:], len(own)) for c, own in zip(cuts, ids, strict=True)]
        # Equal windows of these texts are looked up once, found by a fingerprint of their ids.
        marks = np.zeros(len(cuts[0]), np.uint64)
        for side, (own, cut, end) in enumerate(zip(ids, cuts, ends, strict=True)):
            place = np.arange(len(own)) - np.repeat(cut, end - cut)
            mixed = (own.astype(np.uint64) << np.uint64(32) | place.astype(np.uint64)) * MIX[0] + MIX[side]
            mixed = (mixed ^ (mixed >> np.uint64(32))) * MIX[1]
            marks += np.add.reduceat(mixed ^ (mixed >> np.uint64(29)), cut) if len(cut) else marks
        _, first, place = np.unique(marks, return_index=True, return_inverse=True)
        raw = [own.tobytes() for own in ids]
        bounds = [(4 * side[first]).tolist() for side in (cuts[0], ends[0], cuts[1], ends[1])]
        known = self.known
        windows = [known.get(key) or self._align(key) for key in (
            (raw[0][i:j], raw[1][k:m]) for i, j, k, m in zip(*bounds, strict=True))]
        return windows, place, np.diff(np.searchsorted(cuts[0], np.cumsum([0] + [len(a) for a, _ in tokens])))


_WINDOWS: dict[tuple[str, str], Windows] = {}


def _windows(ranks_path: str, pieces_path: str) -> Windows:
    """Both vocabularies, loaded once per Python process."""
    key = (ranks_path, pieces_path)
    if key not in _WINDOWS:
        _WINDOWS[key] = Windows(*key)
    return _WINDOWS[key]


def _packed(values: np.ndarray) -> bytes:
    return zstandard.compress(values.tobytes(), 1)


def _unpacked(packed: bytes, kind) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(packed), kind)


def _text_links(windows: list, place: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, ...]:
    """Text, pair and number of the links of all texts, sorted, each pair once a text."""
    pairs, counts = (np.frombuffer(b"".join([w[i] for w in windows]), np.int64) for i in (2, 3))
    own = np.array([len(w[2]) // 8 for w in windows], np.int64)
    first = np.cumsum(own) - own
    reach = own[place]
    index = np.repeat(first[place] - (np.cumsum(reach) - reach), reach) + np.arange(reach.sum())
    text, pairs, counts = np.repeat(np.repeat(np.arange(len(sizes)), sizes), reach), pairs[index], counts[index]
    order = np.lexsort((pairs, text))
    text, pairs = text[order], pairs[order]
    new = np.flatnonzero(np.append(True, (text[1:] != text[:-1]) | (pairs[1:] != pairs[:-1])))
    return text[new], pairs[new], np.add.reduceat(counts[order], new)


def _aligned(ranks_path: str, pieces_path: str, keep_groups: bool):
    """Task function: alignment of each text, with its distinct links packed."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = _windows(ranks_path, pieces_path)
        chunk, held = TaskContext.get().partitionId() << 32, 0
        for batch in slices(batches, 200):
            tokens = [windows.tokens(text) for text in batch["text"].to_pylist()]
            rows = len(tokens)
            links = [np.empty(0, np.int64)] * rows
            each = [np.empty(0, np.int32)] * rows
            groups, joined = [0] * rows, [""] * rows
            if any(len(a) for a, _ in tokens):
                found, place, sizes = windows.split(tokens)
                names, counted = [w[0] for w in found], np.array([w[1] for w in found])[place]
                end = np.cumsum(sizes)
                for i, own in enumerate(np.split(place, end[:-1])):
                    groups[i] = int(counted[end[i] - sizes[i]:end[i]].sum())
                    joined[i] = ";".join([names[w] for w in own.tolist()])
                text, pairs, counts = _text_links(found, place, sizes)
                cuts = np.searchsorted(text, np.arange(1, rows))
                links, each = np.split(pairs, cuts), np.split(counts, cuts)
            held += sum(map(len, links))
            yield pa.record_batch({
                "doc_id": batch["doc_id"],
                "n_a": pa.array([len(a) for a, _ in tokens], pa.int64()),
                "n_b": pa.array([len(b) for _, b in tokens], pa.int64()),
                "n_groups": pa.array(groups, pa.int64()),
                "n_links": pa.array([int(x.sum()) for x in each], pa.int64()),
                "groups_sha256": pa.array([hashlib.sha256(x.encode()).hexdigest() if x else "" for x in joined]),
                "token_groups": pa.array(joined if keep_groups else [None] * rows, pa.string()),
                "chunk": pa.array([chunk] * rows, pa.int64()),
                # Differences of sorted numbers pack better than the numbers.
                "links": pa.array([_packed(np.diff(x, prepend=0)) for x in links], pa.binary()),
                "n_links_each": pa.array([_packed(x.astype(np.int32)) for x in each], pa.binary()),
            })
            if held > CHUNK:
                chunk, held = chunk + 1, 0

    return run


def _chunk_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task function: the pairs of each chunk and how many of its texts hold them."""
    chunk, held, size = None, [], 0

    def counted() -> pa.RecordBatch:
        pairs, n = np.unique(np.concatenate([*held, np.empty(0, np.int64)]), return_counts=True)
        return pa.record_batch({"chunk": pa.array([chunk] * len(pairs), pa.int64()),
                                "pair": pa.array(pairs, pa.int64()), "n": pa.array(n, pa.int64())})

    for batch in slices(batches, 500):
        for own, links in zip(batch["chunk"].to_pylist(), batch["links"].to_pylist(), strict=True):
            if own != chunk or size > CHUNK:
                yield counted()
                chunk, held, size = own, [], 0
            held.append(np.cumsum(_unpacked(links, np.int64)))
            size += len(held[-1])
    yield counted()


def _scored(texts: pa.Table, counts: pa.Table) -> pa.Table:
    """Sums over the links of a chunk's texts from the counts of its pairs."""
    pairs, first = np.unique(counts["pair"].to_numpy(), return_index=True)
    texts_with = counts["texts"].to_numpy()[first]
    best = counts["best"].to_numpy()[first].astype(np.int64)
    sums, bests = [], []
    for links, each in zip(texts["links"].to_pylist(), texts["n_links_each"].to_pylist(), strict=True):
        place = np.searchsorted(pairs, np.cumsum(_unpacked(links, np.int64)))
        number = _unpacked(each, np.int32).astype(np.int64)
        sums.append(int(texts_with[place] @ number))
        bests.append(int(best[place] @ number))
    done = texts.select(["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"])
    done = done.append_column("n_best", pa.array(bests, pa.int64()))
    return done.append_column("count_sum", pa.array(sums, pa.int64())).select(
        ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"])


def aligned_tokens(docs: DataFrame, ranks_path: str, pieces_path: str, keep_groups: bool = False) -> DataFrame:
    """Token alignment of every row of ``docs(doc_id, text)``, stored.

    ``token_groups`` lists the groups between shared ends as ``a1,a2|b1;a3|b2``
    (NULL unless ``keep_groups``), ``groups_sha256`` is its checksum and
    ``n_links`` the pairs of tokens that share a group. NULL and empty texts,
    and texts whose bytes a vocabulary changes, have no tokens: zeros and ''.
    Special tokens' names in a text are ordinary text. Other columns are
    ignored; repeated rows stay.
    """
    return settle(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
                  .mapInArrow(_aligned(ranks_path, pieces_path, keep_groups), ALIGNED))


def pair_counts(aligned: DataFrame) -> DataFrame:
    """``a, b, texts, best`` for every linked pair of token ids.

    ``texts`` is the number of texts that hold the pair and ``best`` whether
    no pair of ``a`` is in more.
    """
    return _counted(_requested(aligned)).drop("pair")


def _requested(aligned: DataFrame) -> DataFrame:
    return aligned.select("chunk", "links").mapInArrow(_chunk_pairs, "chunk long, pair long, n long")


def _counted(requested: DataFrame) -> DataFrame:
    # A window holds the pairs of one token, at most one per entry of the other vocabulary.
    same = Window.partitionBy("a")
    return (
        requested.groupBy("pair").agg(F.sum("n").alias("texts"))
        .select("pair", F.shiftright("pair", 32).alias("a"), F.col("pair").bitwiseAND(0xFFFFFFFF).alias("b"), "texts")
        .withColumn("best", F.col("texts") == F.max("texts").over(same))
    )


def score_links(aligned: DataFrame) -> DataFrame:
    """Add ``n_best`` and ``count_sum`` to the rows of ``aligned_tokens``.

    ``count_sum`` adds up, over a text's links, how many texts hold the same
    pair; ``n_best`` counts the links whose pair is the most common of its
    first token, ties included.
    """
    requested = settle(_requested(aligned))
    counts = requested.join(_counted(requested), "pair").select("chunk", "pair", "texts", "best")
    return aligned.groupBy("chunk").cogroup(counts.groupBy("chunk")).applyInArrow(_scored, SCORED)


def align_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Alignment of the byte-level and the piece vocabulary over ``documents``."""
    return score_links(aligned_tokens(
        read_table(spark, sf_dir, "documents"),
        tokenizer_file("byte_bpe_50k.tiktoken"), tokenizer_file("piece_bpe_32k.model")))
