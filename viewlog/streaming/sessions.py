"""Viewing sessions: runs of diary entries that a member logged close together.

The stream adds up one row per member and slot of the clock that is as long as the
longest pause within a session.  Two entries of one slot are always in the same
session, so a slot's first and last entry say all that matters, and no row is
ever too late: it only moves a slot's ends.  A micro-batch writes the slots that
it touched and reads nothing back; sessions are chained from the slots on reading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, LongType, StructField, StructType, TimestampNTZType
from pyspark.sql.window import Window

from viewlog.streaming.diary import _start
from viewlog.streaming.store import BatchVersionedTable

# The longest pause between two entries of one session; a slot is as long.
PAUSE = "3 hours"

SLOTS = StructType([
    StructField("user_id", LongType()), StructField("slot", TimestampNTZType()),
    StructField("started_at", TimestampNTZType()), StructField("ended_at", TimestampNTZType()),
    StructField("entries", LongType()), StructField("first_watched", DateType()),
    StructField("last_watched", DateType())])


def session_slots(diary: DataFrame) -> DataFrame:
    """Diary rows condensed to one row per member and slot."""
    return (diary.groupBy("user_id", F.window("logged_at", PAUSE).alias("_slot"))
            .agg(F.min("logged_at").alias("started_at"), F.max("logged_at").alias("ended_at"),
                 F.count(F.lit(1)).alias("entries"), F.min("watched_date").alias("first_watched"),
                 F.max("watched_date").alias("last_watched"))
            .select("user_id", F.col("_slot.start").alias("slot"), *SLOTS.fieldNames()[2:]))


def sessions(slots: DataFrame) -> DataFrame:
    """One row per member and session, chained from slots.

    A member has at most eight slots a day, however much they log, so the
    window over a member's slots is bounded by the time that the diary covers.
    """
    in_order = Window.partitionBy("user_id").orderBy("slot")
    apart = F.col("started_at") > F.lag("ended_at").over(in_order) + F.expr(f"INTERVAL {PAUSE}")
    begins = F.when(F.coalesce(apart, F.lit(True)), F.col("started_at"))
    return (slots.withColumn("_begins", begins)
            .withColumn("_session", F.last("_begins", ignorenulls=True).over(in_order))
            .groupBy("user_id", F.col("_session").alias("started_at"))
            .agg(F.max("ended_at").alias("ended_at"), F.sum("entries").alias("entries"),
                 F.min("first_watched").alias("first_watched"), F.max("last_watched").alias("last_watched")))


def _slots(spark: SparkSession, out: str) -> BatchVersionedTable:
    merge = {"started_at": "min", "ended_at": "max", "entries": "sum", "first_watched": "min", "last_watched": "max"}
    return BatchVersionedTable(spark, out, ["user_id", "slot"], SLOTS, merge=merge)


def start_viewing_sessions(diary_stream: DataFrame, out: str, checkpoint: str,
                           available_now: bool = True) -> StreamingQuery:
    """Keep the slots that sessions are made of current in ``out``."""
    return _start(diary_stream, session_slots, _slots(diary_stream.sparkSession, out), checkpoint, available_now)


def viewing_sessions_result(spark: SparkSession, out: str) -> DataFrame:
    """Current sessions from the slots written by :func:`start_viewing_sessions`."""
    return sessions(_slots(spark, out).current())
