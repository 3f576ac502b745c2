"""Streaming review cleaning, per-user activity and daily review counts.

Repeat detection spans the whole stream: ``dropDuplicates`` keeps a 16-byte
fingerprint of the eight raw texts of every row seen so far in the state store
(no watermark, since a repeat may arrive at any distance). That state grows with
the number of distinct reviews, so the streams keep it in RocksDB, on local disk,
unless the session names another state store provider.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from recprep.operators.activity import ACTIVITY_COLUMNS
from recprep.operators.cleaning import REVIEW_TYPES, drop_incomplete, typed_select
from recprep.sources.files import text_schema

RAW_REVIEW_SCHEMA = text_schema(tuple(REVIEW_TYPES))
STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
# Counting the rows of the state would look up every new row a second time.
STATE_SETTINGS = {
    STATE_PROVIDER: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def raw_review_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Raw review rows from Parquet files appearing in ``folder``."""
    reader = spark.readStream.schema(RAW_REVIEW_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state in RocksDB, not in executor memory.

    A stream copies the session's settings when it starts, so they are taken
    back afterwards. Settings of a session that names a provider are kept.
    """
    named = spark.conf.getAll
    ours = {} if STATE_PROVIDER in named else {k: v for k, v in STATE_SETTINGS.items() if k not in named}
    try:
        for key, value in ours.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key in ours:
            spark.conf.unset(key)


def row_fingerprint(columns: Sequence[str]) -> Column:
    """128 bits that tell apart rows of texts without NULLs; lengths keep column borders."""
    return F.unhex(F.md5(F.concat_ws(" ", *[F.length(c) for c in columns], *columns)))


def clean_review_stream(raw: DataFrame) -> DataFrame:
    """Complete, never-seen-before raw rows, typed as the batch job types them."""
    complete = drop_incomplete(raw.select(*REVIEW_TYPES)).withColumn("_row", row_fingerprint(list(REVIEW_TYPES)))
    return typed_select(complete.dropDuplicates(["_row"]), REVIEW_TYPES)


def start_clean_reviews(raw: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append typed clean reviews to a Parquet table at ``sink``.

    The file sink records committed batches in its own log, so a replayed
    batch after a restart is never written twice.
    """
    writer = (clean_review_stream(raw).writeStream.format("parquet")
              .option("checkpointLocation", checkpoint).outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    with state_on_disk(raw.sparkSession):
        return writer.start(sink)


def activity_updates(clean: DataFrame) -> DataFrame:
    """Running per-user aggregates over a clean review stream."""
    hours = F.col("hours").cast("double")
    agg = clean.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("num_reviews"),
        F.sum(hours).alias("total_playtime"),
        F.avg(hours).alias("avg_playtime"),
        F.count_if(F.col("is_recommended")).alias("num_liked"),
        F.count("app_id").alias("distinct_games_reviewed"),
    )
    return agg.withColumn("liked_ratio", F.try_divide(F.col("num_liked"), F.col("num_reviews")).cast("double"))


def start_user_activity(raw: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep a per-user activity table current as reviews stream in.

    Each micro-batch's changed users (update mode) are written to
    ``<table>/batch_id=<n>``, overwriting that batch's folder on replay, so
    the write is idempotent. :func:`read_user_activity` resolves the
    current row of each user as the one from the latest batch, which makes
    the folder an upsert log keyed by user_id.
    """
    def upsert(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(table))

    writer = (activity_updates(clean_review_stream(raw)).writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint).foreachBatch(upsert))
    writer = writer.trigger(availableNow=True) if available_now else writer
    with state_on_disk(raw.sparkSession):
        return writer.start()


def read_user_activity(spark: SparkSession, table: str) -> DataFrame:
    """Current per-user activity: each user's row from its latest batch.

    A max-by aggregation picks the latest row per user without sorting the
    log; users updated in many batches cost one partial row per task.
    """
    log = spark.read.parquet(table)
    latest = log.groupBy("user_id").agg(
        F.max_by(F.struct(*ACTIVITY_COLUMNS), F.col("batch_id")).alias("r"))
    return latest.select("user_id", *[F.col(f"r.{c}").alias(c) for c in ACTIVITY_COLUMNS])


def compact_user_activity(spark: SparkSession, table: str, upto_batch: int, target: str) -> int:
    """Resolve the upsert log up to ``upto_batch`` into one table at
    ``target`` (a new folder, e.g. named by the batch id) and return its
    rows. Readers can then combine the compacted table with only the newer
    batches, so the cost of a read stops growing with the stream's age.
    """
    log = spark.read.parquet(table).where(F.col("batch_id") <= upto_batch)
    latest = log.groupBy("user_id").agg(F.max_by(F.struct(*ACTIVITY_COLUMNS), F.col("batch_id")).alias("r"))
    out = latest.select("user_id", *[F.col(f"r.{c}").alias(c) for c in ACTIVITY_COLUMNS],
                        F.lit(upto_batch).cast("long").alias("batch_id"))
    out.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target).count()


def read_compacted_activity(spark: SparkSession, compacted: str, table: str) -> DataFrame:
    """Current activity from a compacted table plus the batches after it."""
    base = spark.read.parquet(compacted)
    upto = base.agg(F.max("batch_id")).first()[0]
    newer = spark.read.parquet(table).where(F.col("batch_id") > F.lit(upto if upto is not None else -1))
    both = base.unionByName(newer.select(*base.columns))
    latest = both.groupBy("user_id").agg(F.max_by(F.struct(*ACTIVITY_COLUMNS), F.col("batch_id")).alias("r"))
    return latest.select("user_id", *[F.col(f"r.{c}").alias(c) for c in ACTIVITY_COLUMNS])


def start_daily_counts(raw: DataFrame, sink: str, checkpoint: str, lateness: str = "30 days",
                       available_now: bool = True) -> StreamingQuery:
    """Clean reviews counted per review day, finalised by a watermark.

    A day's count is appended once the watermark (latest review date seen
    minus ``lateness``) passes that day; reviews dated before the
    watermark when they arrive are dropped as too late. Days still open
    when a run stops stay in the checkpointed state and are appended by a
    later run once newer reviews move the watermark past them.
    """
    clean = clean_review_stream(raw).where(F.col("date").isNotNull())
    # Midnight of the review date in the session's zone, so a day stays that day.
    timed = clean.withColumn("event_time", F.col("date").cast("timestamp"))
    counts = (timed.withWatermark("event_time", lateness)
              .groupBy("event_time")
              .agg(F.count(F.lit(1)).alias("reviews"), F.count_if(F.col("is_recommended")).alias("recommended")))
    out = counts.select(F.col("event_time").cast("date").alias("day"), "reviews", "recommended")
    writer = (out.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    with state_on_disk(raw.sparkSession):
        return writer.start(sink)
