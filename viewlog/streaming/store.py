"""A keyed result table maintained by micro-batches.

Each micro-batch writes the rows it changed to
``<path>/batch_id=<n>/attempt=<t>/``, ``t`` being the write's start time.
A batch replayed after a restart writes the same rows again under a new
attempt, so nothing is ever deleted and readers see each key once: the
current value of a key is its row from the latest batch (and latest attempt)
that wrote it.  Files of an interrupted write stay in Spark's hidden
temporary folder and are never read.

Every ``compact_every`` batches (say ten) are also put together as a snapshot, every
ten snapshots as a larger one, and so on
(``<path>/_snapshots/upto=<last batch>/after=<batch before the first>/attempt=<t>/``).
Readers take the largest complete snapshots and the few batches that none covers.  So
a row is rewritten once per level, however long the stream has run, and a read costs
at most ``compact_every`` parts per level.

Where the batches' rows add up instead of replacing each other, ``merge`` names
the aggregate of each column.  A stream then needs no state of its own: every batch
writes what its rows alone amount to, and of each batch one attempt counts.
"""

from __future__ import annotations

import math
import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

# Batches in a snapshot of a versioned table, and snapshots in a larger one.
COMPACT_EVERY = 10


class BatchVersionedTable:
    """Rows keyed by ``keys``, versioned by micro-batch id."""

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], schema: StructType,
                 compact_every: int = COMPACT_EVERY, merge: dict[str, str] | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.schema = schema
        self.compact_every = compact_every
        self.merge = merge

    # Writing

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Record the rows a batch changed, and snapshot every ``compact_every`` batches."""
        attempt = time.time_ns()
        (rows.select(*self.schema.fieldNames())
         .write.parquet(f"{self.path}/batch_id={batch_id}/attempt={attempt}"))
        if self.compact_every and batch_id > 0 and batch_id % self.compact_every == 0:
            self.compact(batch_id)

    def compact(self, upto_batch: int) -> None:
        """Put the last batches up to ``upto_batch`` together, and whole runs of snapshots that it completes."""
        span = self.compact_every
        while self.compact_every > 1 and upto_batch % (span * self.compact_every) == 0:
            span *= self.compact_every
        after = upto_batch - span
        self._current(after, upto_batch + 1).write.parquet(
            f"{self.path}/_snapshots/upto={upto_batch}/after={after}/attempt={time.time_ns()}")

    # Reading

    def _fs(self):
        jvm = self.spark._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.path)
        return jvm, path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        jvm, fs = self._fs()
        return bool(fs.exists(jvm.org.apache.hadoop.fs.Path(self.path)))

    def _complete(self, pattern: str) -> list[str]:
        """Folders of finished writes that match ``pattern``, oldest attempt first."""
        jvm, fs = self._fs()
        marks = fs.globStatus(jvm.org.apache.hadoop.fs.Path(f"{self.path}/{pattern}/attempt=*/_SUCCESS")) or []
        return sorted(mark.getPath().getParent().toString() for mark in marks)

    def _snapshots(self, after: int, before: float) -> dict[tuple[int, int], str]:
        """The largest snapshots of batches between ``after`` and ``before``, none of which overlap."""
        found = {}
        for folder in self._complete("_snapshots/upto=*/after=*"):
            upto, start = [int(part.partition("=")[2]) for part in folder.split("/")[-3:-1]]
            if start >= after and upto < before:
                found[start, upto] = folder
        chosen, free = {}, before
        for start, upto in sorted(found, key=lambda span: (-span[1], span[0])):
            if upto <= free:
                chosen[start, upto], free = found[start, upto], start
        return chosen

    def _versions(self, after: int, before: float) -> DataFrame:
        with_batch = StructType(self.schema.fields + [StructField("batch_id", LongType()),
                                                      StructField("attempt", LongType())])
        if not self.exists():
            return self.spark.createDataFrame([], with_batch)
        versions = self.spark.read.schema(with_batch).parquet(self.path).where(F.col("batch_id") > after)
        if before != math.inf:
            versions = versions.where(F.col("batch_id") < before)
        snapshots = self._snapshots(after, before)
        for start, upto in snapshots:
            versions = versions.where(~F.col("batch_id").between(start + 1, upto))
        for (_, upto), folder in snapshots.items():
            versions = versions.unionByName(
                self.spark.read.schema(self.schema).parquet(folder)
                .withColumns({"batch_id": F.lit(upto).cast("long"), "attempt": F.lit(0).cast("long")}))
        return versions

    def _added(self, after: int, before: float) -> DataFrame:
        """Snapshots, and one complete attempt of each batch that they leave out."""
        snapshots = self._snapshots(after, before)
        attempts = {}
        for folder in self._complete("batch_id=*"):
            batch = int(folder.split("/")[-2].partition("=")[2])
            if after < batch < before and not any(start < batch <= upto for start, upto in snapshots):
                attempts[batch] = folder
        folders = [*attempts.values(), *snapshots.values()]
        return self.spark.read.schema(self.schema).parquet(*folders) if folders else self.spark.createDataFrame([], self.schema)

    def current(self, before_batch: int | None = None) -> DataFrame:
        """The value of every key, optionally as of the batches before ``before_batch``."""
        return self._current(-1, math.inf if before_batch is None else before_batch)

    def _current(self, after: int, before: float) -> DataFrame:
        """The value of every key by the batches between ``after`` and ``before`` alone."""
        if self.merge:
            return self._added(after, before).groupBy(*self.keys).agg(
                *[getattr(F, how)(column).alias(column) for column, how in self.merge.items()])
        versions = self._versions(after, before)
        values = [c for c in self.schema.fieldNames() if c not in self.keys]
        latest = (versions.groupBy(*self.keys)
                  .agg(F.max_by(F.struct(*values), F.struct("batch_id", "attempt")).alias("_v")))
        return latest.select(*self.keys, *[F.col(f"_v.{c}").alias(c) for c in values])
