"""Shared preparation of the diary: dated entries and the daily aggregate.

Most diary analyses need no more than one row per member and watched date,
so they start from :func:`daily`, a partial-then-final aggregation that
collapses any number of same-day entries (an importing account logs dozens
a day) before the first shuffle.  A day belongs to exactly one year, so the
daily rows expand into scopes without re-aggregation.

Wherever an analysis takes a diary, it also takes a condensed one, whose rows
stand for ``entries`` diary rows each (see :func:`film_days`), so that a report
reads the diary once for all of its sections.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewlog.functions.exprs import ALL_TIME, watch_year, year_scope
from viewlog.operators.scopes import with_scopes

USER = "user_id"
SCOPE = "scope"
UK = [USER, SCOPE]


def dated(diary: DataFrame) -> DataFrame:
    """Diary rows with a watched date; repeated rows stay repeated."""
    return diary.where(F.col("watched_date").isNotNull())


def rated(diary: DataFrame) -> DataFrame:
    """Dated diary rows that carry a rating."""
    return dated(diary).where(F.col("rating").isNotNull())


def number_of_entries(diary: DataFrame) -> Column:
    """How many diary rows a group holds."""
    return F.sum("entries") if "entries" in diary.columns else F.count(F.lit(1))


def film_days(diary: DataFrame) -> DataFrame:
    """The diary condensed to one row per member, day, film and rating; undated entries have a null day."""
    return diary.groupBy(USER, "watched_date", "name", "year", "rating").agg(F.count(F.lit(1)).alias("entries"))


def film_months(diary: DataFrame) -> DataFrame:
    """Dated entries condensed to one row per member, film and month, dated to the month's first day."""
    month = F.trunc("watched_date", "month").alias("watched_date")
    return dated(diary).groupBy(USER, "name", "year", month).agg(number_of_entries(diary).alias("entries"))


def star_counts(diary: DataFrame) -> DataFrame:
    """Dated and rated entries per member and rating, as ``entries``."""
    return rated(diary).groupBy(USER, "rating").agg(number_of_entries(diary).alias("entries"))


def daily(diary: DataFrame) -> DataFrame:
    """One row per member and watched date.

    ``entries`` counts dated rows, ``named`` those with a name, and
    ``rating_sum`` / ``rated`` the ratings among them.
    """
    return daily_with_undated(dated(diary))


def daily_with_undated(diary: DataFrame) -> DataFrame:
    """:func:`daily` plus one row per member with undated entries (null ``watched_date``)."""
    if "named" in diary.columns:  # a daily aggregate already
        return diary
    times = F.col("entries") if "entries" in diary.columns else F.lit(1)
    present = lambda name: F.coalesce(F.sum(F.when(F.col(name).isNotNull(), times)), F.lit(0)).cast("bigint")
    return diary.groupBy(USER, "watched_date").agg(
        F.sum(times).alias("entries"), present("name").alias("named"),
        F.sum(F.col("rating") * times).alias("rating_sum"), present("rating").alias("rated"))


def scoped_days_with_undated(days: DataFrame) -> DataFrame:
    """Daily rows under their scopes; undated rows fall under all time only."""
    return days.withColumn(SCOPE, F.explode(F.array_compact(
        F.array(F.lit(ALL_TIME), year_scope("watched_date")))))


def scoped_daily(diary: DataFrame) -> DataFrame:
    """:func:`daily` rows under both of their scopes."""
    return with_scopes(daily(diary), watch_year("watched_date"), SCOPE)


def year_daily(diary: DataFrame) -> DataFrame:
    """:func:`daily` rows under their year scope only."""
    return daily(diary).withColumn(SCOPE, year_scope("watched_date"))


def scope_bounds(days: DataFrame) -> DataFrame:
    """Per member and scope: the calendar a heatmap covers.

    All time runs from the first to the last watched date; a year scope
    from 1 January to 31 December of its year.
    """
    return (days.groupBy(*UK)
            .agg(F.min("watched_date").alias("first_day"), F.max("watched_date").alias("last_day"))
            .withColumn("lo", F.when(F.col(SCOPE) == ALL_TIME, F.col("first_day"))
                        .otherwise(F.make_date(F.col(SCOPE).cast("int"), F.lit(1), F.lit(1))))
            .withColumn("hi", F.when(F.col(SCOPE) == ALL_TIME, F.col("last_day"))
                        .otherwise(F.make_date(F.col(SCOPE).cast("int"), F.lit(12), F.lit(31))))
            .select(*UK, "lo", "hi"))
