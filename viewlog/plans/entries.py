"""What single diary entries say over time: changed ratings and tags."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewlog.functions.exprs import watch_year
from viewlog.operators.scopes import roll_up_years
from viewlog.plans.base import SCOPE, USER, dated, rated

# Characters that do not belong to a tag at either end.
TAG_PADDING = " \t\r\n"


def rating_drift(diary: DataFrame) -> DataFrame:
    """Films a member rated on several days: the first and the latest rating.

    A day's rating is that of its entry logged last, ties taking the higher
    one.  Days are settled first, so repeated entries never reach the
    comparison of days.
    """
    film = [USER, "name", "year"]
    known = F.col("name").isNotNull() & F.col("year").isNotNull()
    days = (rated(diary).where(known)
            .groupBy(*film, "watched_date")
            .agg(F.max(F.struct("logged_at", "rating")).alias("_last")))
    day = F.struct(F.col("watched_date").alias("day"), F.col("_last.rating").alias("rating"))
    ends = (days.groupBy(*film)
            .agg(F.count(F.lit(1)).alias("rated_days"), F.min(day).alias("_first"),
                 F.max(day).alias("_latest"))
            .where(F.col("rated_days") >= 2))
    return ends.select(
        USER, "name", F.col("year").alias("release_year"), "rated_days",
        F.col("_first.day").alias("first_watched"), F.col("_latest.day").alias("latest_watched"),
        F.col("_first.rating").alias("first_rating"), F.col("_latest.rating").alias("latest_rating"),
        (F.col("_latest.rating") - F.col("_first.rating")).alias("change"))


def tags_of(text: str) -> Column:
    """The distinct tags of a comma-separated text, trimmed, without empty ones."""
    pieces = F.transform(F.split(text, ","), lambda t: F.btrim(t, F.lit(TAG_PADDING)))
    return F.array_distinct(F.filter(pieces, lambda t: t != ""))


def tag_counts(diary: DataFrame) -> DataFrame:
    """Dated entries per member, scope and tag; a tag counts once per entry."""
    per_year = (dated(diary)
                .select(USER, watch_year("watched_date").alias("_y"), F.explode(tags_of("tags")).alias("tag"))
                .groupBy(USER, "_y", "tag").agg(F.count(F.lit(1)).alias("entries")))
    return roll_up_years(per_year, [USER, "tag"], "_y", ["entries"], SCOPE).select(
        USER, SCOPE, "tag", "entries")


# Reference SQL (DuckDB) over tables registered under their names; the tests
# compare each analysis with it.

RATING_DRIFT_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, name, year, watched_date
                               ORDER BY logged_at DESC, rating DESC) AS k
  FROM diary_entries
  WHERE watched_date IS NOT NULL AND rating IS NOT NULL AND name IS NOT NULL AND year IS NOT NULL)
SELECT user_id, name, year AS release_year, COUNT(*) AS rated_days,
       MIN(watched_date) AS first_watched, MAX(watched_date) AS latest_watched,
       arg_min(rating, watched_date) AS first_rating, arg_max(rating, watched_date) AS latest_rating,
       arg_max(rating, watched_date) - arg_min(rating, watched_date) AS change
FROM ranked WHERE k = 1 GROUP BY user_id, name, year HAVING COUNT(*) >= 2
"""

TAG_COUNTS_SQL = r"""
WITH tagged AS (
  SELECT user_id, year(watched_date) AS y,
         unnest(list_distinct(list_transform(string_split(tags, ','),
                                             lambda t: trim(t, E' \t\r\n')))) AS tag
  FROM diary_entries WHERE watched_date IS NOT NULL AND tags IS NOT NULL),
scoped AS (SELECT user_id, 'all-time' AS scope, tag FROM tagged
           UNION ALL SELECT user_id, CAST(y AS VARCHAR), tag FROM tagged)
SELECT user_id, scope, tag, COUNT(*) AS entries FROM scoped WHERE tag <> '' GROUP BY ALL
"""
