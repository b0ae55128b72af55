"""Watchlist and watched library: monthly flow, growth and totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewlog.functions.exprs import month_bucket
from viewlog.plans.base import USER


def _monthly(df: DataFrame, out: str) -> DataFrame:
    return (df.where(F.col("date").isNotNull())
            .groupBy(USER, month_bucket("date").alias("month"))
            .agg(F.count(F.lit(1)).alias(out)))


def watchlist_flow(watchlist: DataFrame, watched: DataFrame) -> DataFrame:
    """Films added to the watchlist beside films marked watched, per month.

    Both sides are aggregated before the full outer join, so the join sees
    one row per member and month.
    """
    added = _monthly(watchlist, "added")
    seen = _monthly(watched, "watched")
    joined = added.join(seen, [USER, "month"], "full")
    return joined.select(USER, "month", F.coalesce("added", F.lit(0)).cast("bigint").alias("added"),
                         F.coalesce("watched", F.lit(0)).cast("bigint").alias("watched"))


def watchlist_growth(watchlist: DataFrame, watched: DataFrame) -> DataFrame:
    """Monthly net change (added minus watched) and its running total per member."""
    flow = watchlist_flow(watchlist, watched).withColumn("net", F.col("added") - F.col("watched"))
    w = (Window.partitionBy(USER).orderBy("month")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return flow.withColumn("cumulative", F.sum("net").over(w).cast("bigint"))


def library_totals(watchlist: DataFrame, watched: DataFrame) -> DataFrame:
    """Watchlist size, films watched (all rows) and net growth over dated rows, per member."""
    a = (watchlist.groupBy(USER)
         .agg(F.count(F.lit(1)).alias("watchlist_size"), F.count("date").alias("_wl_dated")))
    b = (watched.groupBy(USER)
         .agg(F.count(F.lit(1)).alias("films_watched"), F.count("date").alias("_w_dated")))
    j = a.join(b, USER, "full")
    z = F.lit(0)
    return j.select(USER,
                    F.coalesce("watchlist_size", z).cast("bigint").alias("watchlist_size"),
                    F.coalesce("films_watched", z).cast("bigint").alias("films_watched"),
                    (F.coalesce("_wl_dated", z) - F.coalesce("_w_dated", z)).cast("bigint")
                    .alias("net_growth"))


# Reference SQL (DuckDB) over tables registered under their names; the tests
# compare each analysis with it.

_FLOW = """
flow AS (
  SELECT user_id, month, COALESCE(a.added, 0) AS added, COALESCE(w.watched, 0) AS watched
  FROM (SELECT user_id, strftime(date, '%Y-%m') AS month, COUNT(*) AS added
        FROM watchlist_entries WHERE date IS NOT NULL GROUP BY ALL) a
  FULL OUTER JOIN (SELECT user_id, strftime(date, '%Y-%m') AS month, COUNT(*) AS watched
                   FROM watched_films WHERE date IS NOT NULL GROUP BY ALL) w
  USING (user_id, month))
"""

WATCHLIST_FLOW_SQL = f"""
WITH {_FLOW}
SELECT user_id, month, added, watched FROM flow
"""

WATCHLIST_GROWTH_SQL = f"""
WITH {_FLOW}
SELECT user_id, month, added, watched, added - watched AS net,
       SUM(added - watched) OVER (PARTITION BY user_id ORDER BY month) AS cumulative
FROM flow
"""

LIBRARY_TOTALS_SQL = """
WITH a AS (SELECT user_id, COUNT(*) AS n, COUNT(date) AS dated FROM watchlist_entries GROUP BY ALL),
     b AS (SELECT user_id, COUNT(*) AS n, COUNT(date) AS dated FROM watched_films GROUP BY ALL)
SELECT user_id, COALESCE(a.n, 0) AS watchlist_size, COALESCE(b.n, 0) AS films_watched,
       COALESCE(a.dated, 0) - COALESCE(b.dated, 0) AS net_growth
FROM a FULL OUTER JOIN b USING (user_id)
"""
