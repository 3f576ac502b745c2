"""Shared storage locations for jobs that write intermediate or stage tables.

Stage tables and streaming checkpoints must live on storage every executor
can reach. The cluster names that place in ``spark.checkpoint.dir``; this
module reads it from the session and only invents a folder when the session
is local and the setting is absent (single-machine use and tests).
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    if value:
        return value
    return spark.sparkContext.getConf().get(key, None)


def shared_dir(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    Without that setting the context's checkpoint folder is used if one was
    set; failing both, a local session gets a fresh temporary folder
    (registered as its checkpoint folder), while a cluster session must
    name one.
    """
    found = _conf(spark, "spark.checkpoint.dir")
    if found:
        return found.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir must name a folder shared by all executors"
        )
    folder = tempfile.mkdtemp(prefix="recprep-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir() or folder


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder path under the shared folder (not yet created)."""
    return f"{shared_dir(spark)}/recprep/{label}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint`` has a shared target and return it."""
    folder = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    return folder


def ship_code() -> None:
    """Pickle this package's functions by value into Python tasks.

    Executors then need no installed copy of the package for the pandas
    UDFs defined here; on clusters that do install it this costs nothing.
    """
    import recprep
    from pyspark import cloudpickle

    try:
        cloudpickle.register_pickle_by_value(recprep)
    except ValueError:
        pass
