"""Count a text's unigram tokens without building them.

An Aho-Corasick automaton lists all vocabulary pieces in a word, and dynamic
programming keeps the best score and its number of pieces at each place. As
in the tokenizer, the first of equally good paths wins, which is the one with
the longest last piece, and unknown characters cost ten below the worst piece
and count one token per byte.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recprep.llm.common import tokenizer_file
from recprep.sources.tables import read_table

SPACE = "▁"
#: A word with the spaces before it.
WORD = re.compile(" *[^ ]+| +")


def read_pieces(path: str) -> dict[str, float]:
    """Ordinary pieces and scores of a SentencePiece model file."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    return {
        model.id_to_piece(i): model.get_score(i) for i in range(model.get_piece_size())
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))
    }


class WordCounts(dict):
    """Token counts of words, remembered for up to ``limit`` words."""

    def __init__(self, pieces: dict[str, float], limit: int = 500_000):
        self.limit = limit
        self.unknown = min(pieces.values()) - 10
        #: Words are counted alone unless a piece reaches into the next one.
        self.by_word = not any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in pieces)
        self.automaton = ahocorasick.Automaton()
        for piece, score in pieces.items():
            self.automaton.add_word(piece.replace(SPACE, " "), (len(piece), score))
        self.automaton.make_automaton()

    def __missing__(self, word: str) -> int:
        if len(self) >= self.limit:
            self.clear()
        count = self[word] = self.best_path(word)
        return count

    def best_path(self, word: str) -> int:
        """Number of tokens on the best path through ``word``."""
        size = len(word)
        scores: list[float | None] = [0.0] + [None] * size
        counts = [0] * (size + 1)
        done = 0
        single = False

        def close(end: int) -> None:
            """Offer the unknown character up to each place before ``end``."""
            nonlocal done, single
            while done < end:
                done += 1
                if not single:
                    score = scores[done - 1] + self.unknown
                    if scores[done] is None or score > scores[done]:
                        scores[done] = score
                        counts[done] = counts[done - 1] + len(word[done - 1].encode("utf-8", "surrogatepass"))
                single = False

        # Matches come by their end, the longest first.
        for last, (length, score) in self.automaton.iter(word):
            if done < last:
                close(last)
            start = last + 1 - length
            score += scores[start]
            if scores[last + 1] is None or score > scores[last + 1]:
                scores[last + 1], counts[last + 1] = score, counts[start] + 1
            single = single or length == 1
        close(size)
        return counts[size]

    def count(self, text: str) -> int:
        """Tokens of a text, to which the tokenizer adds a leading space."""
        if not text:
            return 0
        words = WORD.findall(f" {text}") if self.by_word else [f" {text}"]
        return sum(map(self.__getitem__, words))


_COUNTERS: dict[str, WordCounts] = {}


def counter(path: str) -> WordCounts:
    """The vocabulary at ``path``, loaded once per Python process."""
    if path not in _COUNTERS:
        _COUNTERS[path] = WordCounts(read_pieces(path))
    return _COUNTERS[path]


def count_tokens(docs: DataFrame, model: str = "piece_bpe_32k.model", tokenizer_dir: str | None = None) -> DataFrame:
    """Add ``n_tokens`` to every row of ``docs``; a column of that name is replaced.

    Pieces and scores come from ``model`` and are read as a unigram
    vocabulary. NULL and empty texts have no tokens.
    """

    @F.pandas_udf("long")
    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        count = counter(tokenizer_file(model, tokenizer_dir)).count
        for texts in batches:
            yield pd.Series([count(text or "") for text in texts], dtype="int64")

    return docs.withColumn("n_tokens", tokens("text"))


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Number of unigram tokens of every document."""
    return count_tokens(read_table(spark, sf_dir, "documents").select("doc_id", "text")).drop("text")
