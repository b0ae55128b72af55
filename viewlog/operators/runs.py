"""Gaps and islands: maximal runs of consecutive integer ordinals per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def runs(df: DataFrame, keys: Sequence[str], ordinal: str, distinct: bool = True) -> DataFrame:
    """One row per maximal run of consecutive ``ordinal`` values within ``keys``.

    Returns ``keys, run_start, run_end, length``.  Values are made distinct
    first (a shuffle keyed by value as well, so a hot group is spread out);
    the window then sees one row per distinct value, which keeps each window
    partition as small as the group's set of values.
    """
    base = df.select(*keys, ordinal)
    if distinct:
        base = base.distinct()
    w = Window.partitionBy(*keys).orderBy(ordinal)
    return (base
            .withColumn("_island", F.col(ordinal) - F.row_number().over(w))
            .groupBy(*keys, "_island")
            .agg(F.min(ordinal).alias("run_start"),
                 F.max(ordinal).alias("run_end"),
                 F.count(F.lit(1)).alias("length"))
            .drop("_island"))


def longest_run(df: DataFrame, keys: Sequence[str], ordinal: str, out: str = "longest",
                distinct: bool = True) -> DataFrame:
    """Length of the longest run of consecutive ``ordinal`` values per group, as INT."""
    return (runs(df, keys, ordinal, distinct)
            .groupBy(*keys)
            .agg(F.max("length").cast("int").alias(out)))


def day_runs(days: DataFrame, key: str = "user_id", day: str = "watched_date") -> DataFrame:
    """Distinct days per ``key``, each with the first day of its run of consecutive days, ``run_start``."""
    in_order = Window.partitionBy(key).orderBy(day)
    follows = F.lag(day).over(in_order) == F.date_sub(day, 1)
    begins = F.when(F.coalesce(follows, F.lit(False)), None).otherwise(F.col(day))
    return (days.select(key, day).withColumn("_begins", begins)
            .withColumn("run_start", F.last("_begins", ignorenulls=True).over(in_order)).drop("_begins"))
