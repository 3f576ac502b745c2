"""Sessions of activity kept current while events stream in.

Each micro-batch is reduced to partial sessions and written to its own folder
of a log, replaced as a whole when the batch is replayed. Reading merges the
parts, so a late event joins the sessions around it however late it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from recprep.operators.sessions import PAUSE, as_sessions, merge_sessions


def start_sessions(events: DataFrame, table: str, checkpoint: str, pause: str = PAUSE,
                   available_now: bool = True) -> StreamingQuery:
    """Append the partial sessions of new events to the log at ``table``.

    Repeated events are recognised across the whole stream; their state grows
    with the number of events, so use the RocksDB state store on a cluster.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        parts = merge_sessions(as_sessions(batch), pause).withColumn("batch_id", F.lit(batch_id).cast("long"))
        parts.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(table)

    once = events.select("event_id", "user_id", "ts").dropDuplicates(["event_id", "user_id", "ts"])
    writer = once.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_sessions(spark: SparkSession, table: str, pause: str = PAUSE) -> DataFrame:
    """The sessions of all events streamed so far."""
    return merge_sessions(spark.read.parquet(table), pause)
