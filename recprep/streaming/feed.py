"""Streaming ingestion of metadata drops with a quarantine for bad lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from recprep.sources.feed import split_feed

FEED_SCHEMA = "line string, source_file string"


def raw_feed_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """(line, source_file) rows from Parquet files appearing in ``folder``."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def start_feed_ingest(raw: DataFrame, good_table: str, quarantine_table: str, checkpoint: str,
                      available_now: bool = True) -> StreamingQuery:
    """Append parsed records and quarantined lines, one folder per batch.

    Both tables are written as ``batch_id=<n>`` partitions overwritten on
    replay, so a restarted batch replaces its own output instead of adding
    to it. Each batch is judged once and cached for the two writes.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        from pyspark.sql import functions as F

        batch = batch.persist()
        try:
            good, bad = split_feed(batch)
            for df, path in ((good, good_table), (bad, quarantine_table)):
                (df.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite")
                 .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path))
        finally:
            batch.unpersist()

    writer = raw.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
