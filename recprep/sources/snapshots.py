"""Run-versioned stage tables under ``<root>/<layer>/<run_id>/<table>``.

Every stage writes whole tables for one run id. Writing a table again for
the same run overwrites that run's copy only; tables of other runs stay
readable and unchanged. A run stopped mid-write leaves no committed output
for the unfinished table (the Hadoop committer publishes on job commit), and
rerunning the same run id overwrites whatever partial files remain.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

RUN_ID_FORMAT = "%Y-%m-%dT%H-%M-%S"
LAYERS = ("raw", "quarantine", "clean", "joined", "featurestore")


def new_run_id(now: datetime | None = None) -> str:
    """Run id from a local start time, e.g. ``2024-01-01T00-00-00``."""
    return (now or datetime.now()).strftime(RUN_ID_FORMAT)


def check_run_id(run_id: str) -> str:
    """Return ``run_id`` if it has the run id format, else raise ValueError."""
    datetime.strptime(run_id, RUN_ID_FORMAT)
    return run_id


def stage_path(root: str, layer: str, run_id: str, name: str) -> str:
    """``<root>/<layer>/<run_id>/<name>``."""
    return f"{root.rstrip('/')}/{layer}/{run_id}/{name}"


def write_stage(
    df: DataFrame,
    root: str,
    layer: str,
    run_id: str,
    name: str,
    fmt: str = "parquet",
) -> int:
    """Overwrite one run's table and return its row count.

    The count is gathered by an observation on the write itself, so the
    table's plan runs once.
    """
    obs = Observation(f"rows_{layer}_{name}")
    counted = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    counted.write.mode("overwrite").format(fmt).save(stage_path(root, layer, run_id, name))
    return int(obs.get["rows"])


def read_stage(
    spark: SparkSession,
    root: str,
    layer: str,
    run_id: str,
    name: str,
    fmt: str = "parquet",
) -> DataFrame:
    """Read one run's table."""
    return spark.read.format(fmt).load(stage_path(root, layer, run_id, name))
