"""Session helpers: a configured SparkSession and the shared scratch folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Settings the analyses rely on: adaptive execution re-plans joins and
# coalesces small shuffle partitions, and its skew-join split protects the
# few joins that are keyed by member.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


# How large tables are written: smaller than by Spark's default codec.
COMPACT = {"compression": "zstd"}


def build_session(master: str | None = None, shuffle_partitions: int = 200,
                  app_name: str = "viewlog", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings above.

    ``master`` is left to ``spark-submit`` (or Spark's local default) unless
    given.  Size ``shuffle_partitions`` to the cluster: adaptive execution
    coalesces small partitions but does not split large ones.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint dir);
    raises when neither is set, because machine-local temporary folders are
    not visible to the other executors of a cluster.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    return root.rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, unused path under the checkpoint root for one run's files."""
    return os.path.join(checkpoint_root(spark), "viewlog", f"{purpose}-{uuid.uuid4().hex}")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the cluster's shared checkpoint folder and read it back.

    The result has no lineage, so a lost executor costs no recomputation of
    what came before.  The files stay for whoever still reads them; clear the
    folder ``viewlog`` under ``spark.checkpoint.dir`` when no job runs.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def buckets(spark: SparkSession) -> int:
    """How many buckets tables stored by a key have: as many as shuffles have partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def write_by(df: DataFrame, key: str, path: str) -> None:
    """Write ``df`` with all rows of a ``key`` in one bucket, for :func:`read_by`."""
    number = buckets(df.sparkSession)
    # Spark writes buckets for named tables only; the files outlive the name.
    name = f"written_{uuid.uuid4().hex}"
    (df.repartition(number, key).write.bucketBy(number, key).options(**COMPACT)
     .option("path", path).saveAsTable(name))
    df.sparkSession.sql(f"DROP TABLE {name}")


def read_by(spark: SparkSession, schema: StructType, key: str, folder: str) -> DataFrame:
    """All that :func:`write_by` wrote under ``folder``, as one table that is grouped by ``key`` without a shuffle."""
    name = f"read_{uuid.uuid4().hex}"
    columns = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in schema.fields)
    location = folder.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet OPTIONS (recursiveFileLookup 'true') "
              f"CLUSTERED BY ({key}) INTO {buckets(spark)} BUCKETS LOCATION '{location}'")
    table = spark.table(name)
    spark.sql(f"DROP TABLE {name}")
    return table


def stored_by(df: DataFrame, key: str, purpose: str) -> DataFrame:
    """:func:`stored`, with all rows of a ``key`` in one bucket, so that grouping by it needs no shuffle."""
    path = scratch_path(df.sparkSession, purpose)
    write_by(df, key, path)
    return read_by(df.sparkSession, df.schema, key, path)
