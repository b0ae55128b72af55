"""Approximate analyses with stated error bounds.

* active members per month use Spark's HyperLogLog++
  (``approx_count_distinct``) at a relative standard deviation of 1%, so the
  5% bound is five standard errors away;
* distinct films per member use Spark's HLL sketches, which stay small for
  members with few films.  At 4,096 registers the standard error is about
  1.6%: 5% is three standard errors away and 20% twelve;
* the most logged films use Spark's frequent-items sketch, whose counts are
  off by at most 3.5 / (map size) of all rows.  The map size follows from the
  allowed error.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewlog.functions.exprs import month_bucket
from viewlog.operators.topk import global_top_k
from viewlog.plans.base import USER, dated

# Relative standard deviation of the monthly estimates.
MONTHLY_RSD = 0.01

# Base-2 logarithm of the registers in a member's sketch.
MEMBER_LOG_REGISTERS = 12

# Sketches merged in parallel before the last merge.
MERGE_GROUPS = 256


def approx_distinct_films_by_user(diary: DataFrame, log_registers: int = MEMBER_LOG_REGISTERS) -> DataFrame:
    """Estimated distinct (name, year) films per member (a null year is its own value)."""
    rows = dated(diary).where(F.col("name").isNotNull())
    sketch = F.hll_sketch_agg(F.xxhash64("name", "year"), F.lit(log_registers))
    return rows.groupBy(USER).agg(F.hll_sketch_estimate(sketch).alias("films_estimate"))


def approx_monthly_active_users(diary: DataFrame, rsd: float = MONTHLY_RSD) -> DataFrame:
    """Estimated distinct members with a dated viewing per calendar month."""
    return (dated(diary).groupBy(month_bucket("watched_date").alias("month"))
            .agg(F.approx_count_distinct(USER, rsd).cast("bigint").alias("active_users_estimate")))


def approx_film_popularity_top(diary: DataFrame, k: int = 100,
                               error_fraction: float = 0.001) -> DataFrame:
    """Estimated ``k`` most logged films, each count within ``error_fraction * N``.

    Every task sketches its own rows; the sketches are merged in groups and
    then together, so no task takes more than ``MERGE_GROUPS`` of them at the
    end.  They are sized for half the allowed error.
    """
    tracked = math.ceil(0.75 * 3.5 / (error_fraction / 2))
    # Sketches hold plain values, so a film travels as "<year> <name>".
    films = (dated(diary).where(F.col("name").isNotNull() & F.col("year").isNotNull())
             .select(F.concat_ws(" ", F.col("year").cast("string"), "name").alias("film"),
                     F.pmod(F.spark_partition_id(), F.lit(MERGE_GROUPS)).alias("part")))
    parts = films.groupBy("part").agg(F.expr(f"approx_top_k_accumulate(film, {tracked})").alias("sketch"))
    merged = parts.agg(F.expr(f"approx_top_k_combine(sketch, {tracked})").alias("sketch"))
    items = merged.select(F.explode(F.expr(f"approx_top_k_estimate(sketch, {k})")).alias("found")).select(
        F.substring_index("found.item", " ", 1).cast("int").alias("release_year"),
        F.regexp_replace("found.item", r"^-?\d+ ", "").alias("name"),
        F.col("found.count").alias("entries_estimate"))
    order = [F.col("entries_estimate").desc(), F.col("name").asc(), F.col("release_year").asc()]
    return global_top_k(items, order, k).select(
        F.col("rank").cast("int").alias("rank"), "name", "release_year", "entries_estimate")
