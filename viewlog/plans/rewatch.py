"""Rewatches: most repeated films, per-entry rewatch flags and their split
by year and month.

A film is an exact ``(name, year)`` pair.  ``watch_count`` is the number of
the member's dated entries of the film in any year; every viewing of a
film watched more than once is a rewatch, the first one included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewlog.functions.exprs import ALL_TIME, film_label, month_abbrev, percent, watch_year
from viewlog.operators.topk import top_k_per_group
from viewlog.plans.base import SCOPE, UK, USER, dated, number_of_entries

FILM = ["name", "year"]


def _known_film(df: DataFrame) -> DataFrame:
    return df.where(F.col("name").isNotNull() & F.col("year").isNotNull())


def most_rewatched(diary: DataFrame, k: int = 15, include_undated: bool = False) -> DataFrame:
    """A member's ``k`` most repeated films per scope.

    With ``include_undated`` the whole diary is counted, all time only (the
    notebook's form); otherwise dated entries per scope.  Counts are taken
    per watch year first and rolled up to all time.
    """
    order = [F.col("watches").desc(), F.col("name").asc(), F.col("year").asc()]
    if include_undated:
        counts = (_known_film(diary).groupBy(USER, *FILM)
                  .agg(F.count(F.lit(1)).alias("watches")).where(F.col("watches") > 1))
        ranked = top_k_per_group(counts, [USER], order, k)
        keys = [USER]
    else:
        yearly = (_known_film(dated(diary))
                  .groupBy(USER, watch_year("watched_date").alias("_y"), *FILM)
                  .agg(number_of_entries(diary).alias("watches")))
        # A year's counts are final as they are; only all time adds them up.
        in_year = yearly.select(USER, *FILM, F.col("_y").cast("string").alias(SCOPE), "watches")
        ever = yearly.groupBy(USER, *FILM).agg(F.sum("watches").alias("watches")).withColumn(SCOPE, F.lit(ALL_TIME))
        counts = in_year.unionByName(ever).where(F.col("watches") > 1)
        ranked = top_k_per_group(counts, UK, order, k)
        keys = UK
    return ranked.select(*keys, F.col("rank").cast("int").alias("rank"), "name",
                         F.col("year").alias("release_year"),
                         F.col("watches").cast("bigint").alias("watches"),
                         film_label("name", "year").alias("label"))


def _watch_count(film_total: str) -> F.Column:
    known = F.col("name").isNotNull() & F.col("year").isNotNull()
    return F.when(known, F.col(film_total))


def flag_rewatches(diary: DataFrame) -> DataFrame:
    """Every dated entry with its film's lifetime dated count and rewatch flag.

    Counts per (member, film) are a partial-then-final aggregation and are
    joined back to the entries.  Unlike a window, the join lets adaptive
    execution split a very large (member, film) group across tasks, while
    the count side holds one row per key.
    """
    entries = dated(diary)
    counts = (_known_film(entries).groupBy(USER, *FILM)
              .agg(F.count(F.lit(1)).alias("_total")))
    rows = entries.join(counts, [USER, *FILM], "left")
    wc = _watch_count("_total")
    return rows.select(USER, "logged_at", "name", "year", "watched_date", "rating",
                       wc.cast("bigint").alias("watch_count"),
                       F.coalesce(wc > 1, F.lit(False)).alias("is_rewatch"))


def _monthly_split(diary: DataFrame) -> DataFrame:
    """Rewatch and first-watch counts per member and month of viewing.

    Entries are first counted per (member, film, month), so the film window
    sees at most one row per month of a film's history.
    """
    per_month = (dated(diary)
                 .groupBy(USER, *FILM, F.trunc("watched_date", "month").alias("_m"))
                 .agg(number_of_entries(diary).alias("_n")))
    total = F.sum("_n").over(Window.partitionBy(USER, *FILM))
    flagged = per_month.withColumn("_t", total)
    flagged = flagged.withColumn("_rw", F.coalesce(_watch_count("_t") > 1, F.lit(False)))
    return (flagged.groupBy(USER, "_m")
            .agg(F.sum(F.when(F.col("_rw"), F.col("_n")).otherwise(0)).alias("rewatches"),
                 F.sum(F.when(F.col("_rw"), 0).otherwise(F.col("_n"))).alias("first_watches")))


def rewatches_by_year(diary: DataFrame) -> DataFrame:
    """Per watch year: rewatches, first watches, total and rewatch percent (1 decimal)."""
    yearly = (_monthly_split(diary)
              .groupBy(USER, F.year("_m").alias("watch_year"))
              .agg(F.sum("rewatches").alias("rewatches"),
                   F.sum("first_watches").alias("first_watches")))
    return yearly.select(USER, "watch_year",
                         F.col("rewatches").cast("bigint").alias("rewatches"),
                         F.col("first_watches").cast("bigint").alias("first_watches"),
                         (F.col("rewatches") + F.col("first_watches")).cast("bigint").alias("total"),
                         percent("rewatches", F.col("rewatches") + F.col("first_watches"), 1)
                         .alias("rewatch_pct"))


def rewatches_by_month(diary: DataFrame) -> DataFrame:
    """Per watch year and month with entries: rewatches and first watches."""
    monthly = _monthly_split(diary)
    return monthly.select(USER, F.year("_m").cast("string").alias(SCOPE),
                          F.month("_m").alias("month"),
                          month_abbrev(F.month("_m")).alias("month_name"),
                          F.col("rewatches").cast("bigint").alias("rewatches"),
                          F.col("first_watches").cast("bigint").alias("first_watches"))


# Reference SQL (DuckDB) over tables registered under their names; the tests
# compare each analysis with it.

MOST_REWATCHED_SQL = """
WITH s AS (SELECT user_id, 'all-time' AS scope, name, year FROM diary_entries
           WHERE watched_date IS NOT NULL AND name IS NOT NULL AND year IS NOT NULL
           UNION ALL
           SELECT user_id, CAST(year(watched_date) AS VARCHAR), name, year FROM diary_entries
           WHERE watched_date IS NOT NULL AND name IS NOT NULL AND year IS NOT NULL),
     c AS (SELECT user_id, scope, name, year, COUNT(*) AS watches FROM s GROUP BY ALL
           HAVING COUNT(*) > 1),
     r AS (SELECT *, row_number() OVER (PARTITION BY user_id, scope
                                        ORDER BY watches DESC, name, year) AS rank FROM c)
SELECT user_id, scope, CAST(rank AS INTEGER) AS rank, name, year AS release_year, watches,
       name || ' (' || CAST(year AS VARCHAR) || ')' AS label
FROM r WHERE rank <= 15
"""

MOST_REWATCHED_UNDATED_SQL = """
WITH c AS (SELECT user_id, name, year, COUNT(*) AS watches FROM diary_entries
           WHERE name IS NOT NULL AND year IS NOT NULL GROUP BY ALL HAVING COUNT(*) > 1),
     r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY watches DESC, name, year)
                 AS rank FROM c)
SELECT user_id, CAST(rank AS INTEGER) AS rank, name, year AS release_year, watches,
       name || ' (' || CAST(year AS VARCHAR) || ')' AS label
FROM r WHERE rank <= 15
"""

_FLAGGED = """
flagged AS (
  SELECT d.user_id, d.logged_at, d.name, d.year, d.watched_date, d.rating,
         (SELECT COUNT(*) FROM diary_entries x
          WHERE x.user_id = d.user_id AND x.name = d.name AND x.year = d.year
            AND x.watched_date IS NOT NULL) AS n
  FROM diary_entries d WHERE d.watched_date IS NOT NULL),
marked AS (
  SELECT *, CASE WHEN name IS NOT NULL AND year IS NOT NULL THEN n END AS watch_count,
         COALESCE(name IS NOT NULL AND year IS NOT NULL AND n > 1, false) AS is_rewatch
  FROM flagged)
"""

FLAG_REWATCHES_SQL = f"""
WITH {_FLAGGED}
SELECT user_id, logged_at, name, year, watched_date, rating, watch_count, is_rewatch FROM marked
"""

REWATCHES_BY_YEAR_SQL = f"""
WITH {_FLAGGED}
SELECT user_id, CAST(year(watched_date) AS INTEGER) AS watch_year,
       COUNT(*) FILTER (WHERE is_rewatch) AS rewatches,
       COUNT(*) FILTER (WHERE NOT is_rewatch) AS first_watches, COUNT(*) AS total,
       round_even(100.0 * COUNT(*) FILTER (WHERE is_rewatch) / COUNT(*) * 10, 0) / 10 AS rewatch_pct
FROM marked GROUP BY ALL
"""

REWATCHES_BY_MONTH_SQL = f"""
WITH {_FLAGGED}
SELECT user_id, CAST(year(watched_date) AS VARCHAR) AS scope,
       CAST(month(watched_date) AS INTEGER) AS month,
       strftime(make_date(2000, month(watched_date), 1), '%b') AS month_name,
       COUNT(*) FILTER (WHERE is_rewatch) AS rewatches,
       COUNT(*) FILTER (WHERE NOT is_rewatch) AS first_watches
FROM marked GROUP BY user_id, year(watched_date), month(watched_date)
"""
