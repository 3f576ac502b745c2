"""Turn raw documents into packed training sequences, stage by stage.

Every stage takes what the one before it kept and is stored before the next
one starts, so a lost executor costs no finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recprep.llm import decontaminate, jaccard, language, line_runs, packing
from recprep.sources.tables import read_table
from recprep.workspace import fresh_dir

#: Texts less like every language than this are not language.
MIN_LANGUAGE_SCORE = 0.05
#: Near copies share this percentage of their runs of so many words.
COPY_WORDS, COPY_PERCENT = 5, 80


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in a language that the labelled ones teach."""
    prototypes = language.fit_prototypes(docs)
    found = language.identify(docs, prototypes)
    return found.filter(
        (F.col("lang_pred") != language.UNDETERMINED) & (F.col("score") >= MIN_LANGUAGE_SCORE)
    ).select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Delete line runs that earlier documents hold, and documents left without words."""
    cut = line_runs.drop_repeated_runs(docs).filter("n_lines_dropped = 0 OR text rlike '[^ \\t\\r\\n]'")
    n_chars = F.when(F.col("n_lines_dropped") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return cut.withColumn("n_chars", n_chars).select(docs.columns)


def drop_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return jaccard.drop_similar(docs, COPY_WORDS, COPY_PERCENT)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    return decontaminate.drop_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every document's pieces in training sequences."""
    return packing.pack(docs)


STAGES = [
    ("language", identify_language),
    ("repeated lines", drop_repeated_lines),
    ("near copies", drop_similar),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents and return the packed pieces.

    Each stage's table stays in the shared folder, for inspection and reuse.
    """
    folder = fresh_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
