"""Sessions of activity: runs of events without a long pause."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: The longest pause inside a session.
PAUSE = "30 minutes"
COLUMNS = ("user_id", "session_start", "session_end", "events")


def _merged(parts: DataFrame, keys: list[str], pause: str) -> DataFrame:
    by_start = Window.partitionBy(*keys).orderBy("session_start", "session_end")
    reached = F.max("session_end").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    opens = reached.isNull() | (F.col("session_start") > reached + F.expr(f"INTERVAL '{pause}'"))
    numbered = parts.withColumn("_opens", opens.cast("int")).withColumn("_session", F.sum("_opens").over(by_start))
    return numbered.groupBy(*keys, "_session").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
        F.sum("events").alias("events")).drop("_session")


def merge_sessions(parts: DataFrame, pause: str = PAUSE) -> DataFrame:
    """Join partial sessions of a user that lie at most ``pause`` apart.

    Parts may overlap and come in any order: sessions of parts of the events,
    merged, are the sessions of all events. Each user's days are merged first,
    so a very active user is spread over tasks and leaves few rows to join.
    """
    daily = _merged(parts.select(*COLUMNS, F.to_date("session_start").alias("_day")), ["user_id", "_day"], pause)
    return _merged(daily.drop("_day"), ["user_id"], pause).select(*COLUMNS)


def as_sessions(events: DataFrame) -> DataFrame:
    """Every event with a user and a time as a session of its own."""
    return events.where("user_id IS NOT NULL AND ts IS NOT NULL").select(
        "user_id", F.col("ts").alias("session_start"), F.col("ts").alias("session_end"), F.lit(1).cast("long").alias("events"))


def activity_sessions(events: DataFrame, pause: str = PAUSE) -> DataFrame:
    """``user_id, session_start, session_end, events`` from ``events(event_id, user_id, ts)``.

    Each event follows the one before by ``pause`` or less. Repeated events
    count once; events without user or time are ignored.
    """
    return merge_sessions(as_sessions(events.select("event_id", "user_id", "ts").distinct()), pause)
