"""Language identification with hyperdimensional letter profiles.

Every letter has a fixed random vector of +1 and -1. A run of three letters
is bound into one vector by rotating each letter's vector by its place and
multiplying them; a text is the sum of its runs. Summing the texts of one
language gives its prototype, and a text belongs to the language whose
prototype is closest by cosine.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recprep.llm.common import slices
from recprep.sources.tables import read_table

#: Components of every vector.
DIMENSIONS = 1024
#: Result for texts without a letter.
UNDETERMINED = "und"
#: Texts scored together; bounds a task's memory.
ROWS = 64
LETTERS = 1 << 12
SCHEMA = "lang_pred string, score double"


def _letter_vectors() -> np.ndarray:
    """Random vectors of +1 and -1; code points share them modulo 4096."""
    return np.random.default_rng(7).choice(np.array([-1, 1], np.int8), (LETTERS, DIMENSIONS))


@cache
def letter_table() -> tuple[np.ndarray, np.ndarray]:
    """Which code points are letters, and the vectors of letters."""
    return np.array([chr(i).isalpha() for i in range(0x110000)]), _letter_vectors()


def bind(runs: np.ndarray) -> np.ndarray:
    """Vectors of letter runs, each given as one number of three letters."""
    letters = letter_table()[1]
    bound = np.roll(letters[runs >> 24], 2, axis=1)
    bound *= np.roll(letters[(runs >> 12) & 4095], 1, axis=1)
    bound *= letters[runs & 4095]
    return bound


def letter_runs(text: str) -> np.ndarray:
    """Runs of three letters of a text; 32, a space, marks each word's ends."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    lettered = letter_table()[0][codes]
    # Of several characters between two words, one stays.
    kept = lettered | np.append(lettered[1:], False)
    kept[-1] = lettered.any()
    codes = np.where(lettered, codes % LETTERS, 32)[kept].astype(np.int64)
    return (codes[:-2] << 24) | (codes[1:-1] << 12) | codes[2:]


def profiles(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """One summed vector per text, and whether the text has a letter."""
    runs = [letter_runs(text) for text in texts]
    sizes = np.array([len(r) for r in runs])
    vectors = np.zeros((len(texts), DIMENSIONS), np.float32)
    if sizes.sum():
        distinct, place = np.unique(np.concatenate(runs), return_inverse=True)
        row = np.repeat(np.arange(len(texts)), sizes)
        for start in range(0, len(distinct), 8192):
            here = (place >= start) & (place < start + 8192)
            width = min(8192, len(distinct) - start)
            counts = np.bincount(row[here] * width + place[here] - start, minlength=len(texts) * width)
            vectors += counts.reshape(len(texts), width).astype(np.float32) @ bind(
                distinct[start:start + width]).astype(np.float32)
    return vectors, sizes > 0


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def hash_limit(wanted: int, total: int) -> int:
    """The number below which ``wanted`` of ``total`` signed 64-bit hashes lie."""
    return wanted * 2**64 // total - 2**63


def fit_prototypes(labelled: DataFrame, sample_rows: int = 20_000) -> dict[str, np.ndarray]:
    """Sum the profiles of ``labelled(text, lang)`` per language.

    At most about ``sample_rows`` rows are used, chosen by a hash of the text,
    so the same rows give the same prototypes. NULL texts and languages are
    ignored. Each task returns one vector per language.
    """
    rows = labelled.filter(F.col("text").isNotNull() & F.col("lang").isNotNull()).select("text", "lang")
    total = rows.count()
    if total > sample_rows:
        rows = rows.filter(F.xxhash64("text") < hash_limit(sample_rows, total))

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in slices(batches, ROWS):
            vectors, _ = profiles(batch["text"].to_pylist())
            for lang, vector in zip(batch["lang"].to_pylist(), _unit(vectors), strict=True):
                sums[lang] = sums.get(lang, 0) + vector.astype(np.float64)
        if sums:
            yield pa.record_batch({
                "lang": pa.array(list(sums), pa.string()),
                "vector": pa.array([v.tolist() for v in sums.values()], pa.list_(pa.float64())),
            })

    prototypes: dict[str, np.ndarray] = {}
    for row in rows.mapInArrow(bundle, "lang string, vector array<double>").toLocalIterator():
        prototypes[row["lang"]] = prototypes.get(row["lang"], 0) + np.array(row["vector"])
    return prototypes


def identify(docs: DataFrame, prototypes: dict[str, np.ndarray], text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (cosine, 0 to 1) to every row of ``docs``.

    NULL texts, texts without a letter and an empty set of prototypes give
    ``und`` and 0. Of equally close languages the first by name wins. Columns
    of ``docs`` named like the new ones are replaced.
    """
    names = sorted(prototypes)
    known = _unit(np.array([prototypes[n] for n in names])).astype(np.float32) if names else None

    @F.pandas_udf(SCHEMA)
    def predict(series: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in series:
            parts = []
            for start in range(0, len(batch), ROWS):
                vectors, lettered = profiles([t or "" for t in batch.iloc[start:start + ROWS]])
                if known is None:
                    parts.append(pd.DataFrame({"lang_pred": UNDETERMINED, "score": np.zeros(len(vectors))}))
                    continue
                cosines = _unit(vectors) @ known.T
                best = cosines.argmax(axis=1)
                parts.append(pd.DataFrame({
                    "lang_pred": np.where(lettered, np.array(names, object)[best], UNDETERMINED),
                    "score": np.where(lettered, cosines.max(axis=1).clip(0, 1), 0).astype(float),
                }))
            yield pd.concat(parts, ignore_index=True) if parts else pd.DataFrame({"lang_pred": [], "score": []})

    kept = [F.col(f"`{c}`") for c in docs.columns if c not in ("lang_pred", "score")]
    found = docs.select(*kept, predict(F.col(text)).alias("_found"))
    return found.select(*kept, "_found.lang_pred", "_found.score")


def held_out(doc_id: str = "doc_id") -> F.Column:
    """True for the third of documents that is never learnt from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def identify_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted language of every document, learnt from two thirds of them."""
    docs = read_table(spark, sf_dir, "documents")
    prototypes = fit_prototypes(docs.filter(~held_out()))
    return identify(docs.select("doc_id", held_out().alias("held_out"), "text"), prototypes).drop("text")
