"""Streaming export ingestion: apply uploads as they arrive.

Each micro-batch of uploads is split once (persisted for the batch), its
rejected files are written to the quarantine, and its accepted files are
compared with the registry of current uploads: an upload becomes current
for its member and file kind only if its ``exported_at`` is the latest
accepted so far, so an older export arriving late, or a re-sent copy,
changes nothing.  Parsed rows of uploads that became current are kept by
upload id; the merged film tables are the given tables with each current
upload's rows in place of its member's rows.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    IntegerType, LongType, StringType, StructField, StructType, TimestampNTZType,
)

from viewlog.plans import exports
from viewlog.streaming.store import BatchVersionedTable

REGISTRY = StructType([StructField("user_id", LongType()), StructField("file_name", StringType()),
                       StructField("exported_at", TimestampNTZType()),
                       StructField("upload_id", LongType())])
QUARANTINE = StructType([StructField("upload_id", LongType()), StructField("user_id", LongType()),
                         StructField("file_name", StringType()),
                         StructField("received_at", TimestampNTZType()),
                         StructField("bad_records", IntegerType()),
                         StructField("first_bad_row", IntegerType())])


class ExportState:
    """The folders an export stream maintains under one root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.registry = BatchVersionedTable(spark, f"{root}/registry", ["user_id", "file_name"],
                                            REGISTRY)
        self.quarantine = BatchVersionedTable(spark, f"{root}/quarantine", ["upload_id"], QUARANTINE)
        self.splits_path = f"{root}/current_splits"

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        split = exports.split_uploads(batch).persist()
        try:
            self.quarantine.write(exports.quarantine_bad_uploads(split), batch_id)
            incoming = exports.current_uploads(split)
            before = self.registry.current(before_batch=batch_id)
            cand = (incoming.select("user_id", "file_name", "exported_at", "upload_id")
                    .withColumn("_new", F.lit(True))
                    .unionByName(before.withColumn("_new", F.lit(False))))
            w = Window.partitionBy("user_id", "file_name").orderBy(
                F.col("exported_at").desc(), F.col("upload_id").desc())
            winners = (cand.withColumn("_r", F.row_number().over(w))
                       .where((F.col("_r") == 1) & F.col("_new")).drop("_r", "_new"))
            # Rows first: readers follow the registry, which must never name rows not yet written.
            (incoming.join(winners.select("upload_id"), "upload_id", "left_semi")
             .write.parquet(f"{self.splits_path}/batch_id={batch_id}/attempt={time.time_ns()}"))
            self.registry.write(winners, batch_id)
        finally:
            split.unpersist()

    def current_splits(self) -> DataFrame:
        """Split rows of the uploads the registry holds as current."""
        ids = self.registry.current().select("upload_id")
        rows = self.spark.read.parquet(self.splits_path)
        # One write per upload is kept (a replayed batch writes it again);
        # the choice is made on the small set of (upload, write) pairs.
        latest = (rows.select("upload_id", "batch_id", "attempt").distinct()
                  .groupBy("upload_id")
                  .agg(F.max(F.struct("batch_id", "attempt")).alias("_w"))
                  .select("upload_id", F.col("_w.batch_id").alias("batch_id"),
                          F.col("_w.attempt").alias("attempt"))
                  .join(ids, "upload_id", "left_semi"))
        return (rows.join(latest, ["upload_id", "batch_id", "attempt"], "left_semi")
                .drop("batch_id", "attempt"))

    def merged(self, tables: dict[str, DataFrame]) -> DataFrame:
        """The four film tables merged with the current uploads (merged layout)."""
        return exports.merge_current(exports.table_rows(tables), self.current_splits())


def start_ingest_exports(upload_stream: DataFrame, state: ExportState, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Apply each micro-batch of uploads to ``state``."""
    writer = (upload_stream.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(state.apply))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="30 seconds")
    return writer.start()
