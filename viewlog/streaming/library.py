"""Streaming watchlist flow: monthly additions and watched marks per member,
kept current as rows of both exports arrive in any order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from viewlog.functions.exprs import month_bucket
from viewlog.streaming.store import BatchVersionedTable

FLOW = StructType([StructField("user_id", LongType()), StructField("month", StringType()),
                   StructField("added", LongType()), StructField("watched", LongType())])


def start_watchlist_flow(watchlist_stream: DataFrame, watched_stream: DataFrame, out: str,
                         checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Union both streams and keep per-member monthly counts current in ``out``."""
    spark = watchlist_stream.sparkSession
    store = BatchVersionedTable(spark, out, ["user_id", "month"], FLOW)
    marks = (watchlist_stream.select("user_id", "date", F.lit(1).alias("a"), F.lit(0).alias("w"))
             .unionByName(watched_stream.select("user_id", "date", F.lit(0).alias("a"),
                                                F.lit(1).alias("w"))))
    updates = (marks.where(F.col("date").isNotNull())
               .groupBy("user_id", month_bucket("date").alias("month"))
               .agg(F.sum("a").cast("bigint").alias("added"),
                    F.sum("w").cast("bigint").alias("watched")))
    writer = (updates.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(lambda batch, batch_id: store.write(batch, batch_id)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="30 seconds")
    return writer.start()


def watchlist_flow_result(spark, out: str) -> DataFrame:
    return BatchVersionedTable(spark, out, ["user_id", "month"], FLOW).current()
