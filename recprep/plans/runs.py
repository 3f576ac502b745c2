"""Whole-pipeline runs: one run id end to end, and resuming a stopped run."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from recprep.plans import pipeline
from recprep.plans.features import session_encoder
from recprep.plans.inputs import RawInputs, read_inputs
from recprep.sources.snapshots import read_stage, stage_path
from recprep.workspace import fresh_dir

log = logging.getLogger("recprep.runs")

# Stage tables of one run, in the order the pipeline writes them.
STAGE_TABLES = (
    ("clean", "games"),
    ("clean", "games_metadata"),
    ("clean", "recommendations"),
    ("clean", "users"),
    ("joined", "games"),
    ("featurestore", "user_features"),
    ("featurestore", "game_features"),
)


def run_end_to_end(spark: SparkSession, source_dir: str, encoder=None) -> DataFrame:
    """Run every stage under a new run id in a fresh root; table row counts."""
    root = fresh_dir(spark, "runs")
    return pipeline.run_end_to_end(spark, read_inputs(spark, source_dir), root, encoder or session_encoder(spark))


def committed(spark: SparkSession, path: str) -> bool:
    """True when a table folder holds a completed write (its _SUCCESS mark)."""
    jvm = spark.sparkContext._jvm
    marker = jvm.org.apache.hadoop.fs.Path(path + "/_SUCCESS")
    fs = marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(marker))


def resume_run(spark: SparkSession, inputs: RawInputs, root: str, run_id: str, encoder,
               fmt: str = "parquet", validate: bool = True) -> DataFrame:
    """Finish a stopped run: keep stages whose tables were all committed,
    rebuild (overwrite) every later stage, and return the run's counts.

    Partial files of an interrupted write are replaced, never appended to,
    and no other run id is read or written.
    """
    def done(layer: str, names) -> bool:
        return all(committed(spark, stage_path(root, layer, run_id, n)) for n in names)

    def rows(layer: str, name: str) -> int:
        return read_stage(spark, root, layer, run_id, name, fmt).count()

    counts = {}
    clean_names = [n for layer, n in STAGE_TABLES if layer == "clean"]
    if done("clean", clean_names):
        log.info("run %s: clean tables complete, kept", run_id)
        for n in clean_names:
            counts[("clean", n)] = rows("clean", n)
        rebuild = False
    else:
        for n, _raw, written in pipeline.clean_raw_tables(inputs, root, run_id, fmt):
            counts[("clean", n)] = written
        rebuild = True
    if rebuild or not done("joined", ["games"]):
        counts[("joined", "games")] = pipeline.build_catalogue(spark, root, run_id, fmt)
        rebuild = True
    else:
        counts[("joined", "games")] = rows("joined", "games")
    if rebuild or not done("featurestore", ["user_features"]):
        counts[("featurestore", "user_features")] = pipeline.build_user_features(spark, root, run_id, fmt)
    else:
        counts[("featurestore", "user_features")] = rows("featurestore", "user_features")
    if rebuild or not done("featurestore", ["game_features"]):
        counts[("featurestore", "game_features")] = pipeline.build_game_features(spark, root, run_id, encoder, fmt)
    else:
        counts[("featurestore", "game_features")] = rows("featurestore", "game_features")
    if validate:
        pipeline.check_features(spark, root, run_id, getattr(encoder, "dim", 384), fmt)
    data = [(run_id, layer, name, counts[(layer, name)]) for layer, name in STAGE_TABLES]
    return spark.createDataFrame(data, pipeline.COUNT_SCHEMA)

