"""Helpers shared by the corpus operators."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from recprep.workspace import ensure_checkpoint_dir


def settle(df: DataFrame) -> DataFrame:
    """Store ``df`` in the shared checkpoint folder and continue from there.

    What follows neither repeats the work before it nor depends on files
    that are lost with an executor.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def slices(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    """Cut batches into pieces of at most ``rows`` rows to bound memory."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
