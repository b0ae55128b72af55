"""Activity over time: counts per year, month, ISO week, weekday and day,
the zero-filled heatmap calendar and grid, and yearly milestones."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewlog.functions.exprs import (
    ALL_TIME, iso_week, month_abbrev, month_bucket, short_date_label, watch_year, weekday_index,
    weekday_name, year_scope,
)
from viewlog.operators.densify import densify, spine
from viewlog.plans.base import SCOPE, UK, USER, dated, number_of_entries, scope_bounds, scoped_daily, year_daily

WEEKDAY_COLUMNS = ["mon", "tue", "wed", "thu", "fri", "sat", "sun"]


def films_per_year(diary: DataFrame, named_only: bool = False) -> DataFrame:
    """Dated entries per member and watch year; ``named_only`` skips null titles."""
    rows = dated(diary)
    if named_only:
        rows = rows.where(F.col("name").isNotNull())
    return (rows.groupBy(USER, watch_year("watched_date").alias("watch_year"))
            .agg(number_of_entries(diary).alias("films")))


def _year_scope_counts(diary: DataFrame, bucket_name: str, bucket) -> DataFrame:
    return (dated(diary)
            .groupBy(USER, year_scope("watched_date").alias(SCOPE),
                     bucket.alias(bucket_name))
            .agg(number_of_entries(diary).alias("films")))


def films_per_month(diary: DataFrame) -> DataFrame:
    """Entries per calendar month of each watch year, all twelve months present."""
    sparse = _year_scope_counts(diary, "month", F.month("watched_date"))
    dense = densify(sparse, UK, "month", ["films"], F.lit(1), F.lit(12), fill={"films": 0})
    return dense.select(*UK, "month", month_abbrev("month").alias("month_name"),
                        F.col("films").cast("bigint").alias("films"))


def films_per_week(diary: DataFrame, weeks: int = 52) -> DataFrame:
    """Entries per ISO week number of each watch year, weeks 1 to ``weeks``, zero-filled.

    The ISO number is taken whatever the ISO year, so early January may
    count as week 52 or 53; with ``weeks=52`` week 53 is left out.
    """
    sparse = _year_scope_counts(diary, "week", iso_week("watched_date"))
    dense = densify(sparse, UK, "week", ["films"], F.lit(1), F.lit(weeks), fill={"films": 0})
    return dense.select(*UK, "week", F.col("films").cast("bigint").alias("films"))


def films_by_weekday(diary: DataFrame) -> DataFrame:
    """Named entries per weekday (Monday 0) and scope; null where the weekday has no entry."""
    sparse = (scoped_daily(diary)
              .groupBy(*UK, weekday_index("watched_date").alias("dow"))
              .agg(F.sum("named").alias("films")))
    dense = densify(sparse, UK, "dow", ["films"], F.lit(0), F.lit(6))
    return dense.select(*UK, "dow", weekday_name("dow").alias("day"),
                        F.col("films").cast("bigint").alias("films"))


def films_per_day(diary: DataFrame) -> DataFrame:
    """Named entries per active day and scope (0 when all of the day's entries are unnamed)."""
    return scoped_daily(diary).select(*UK, F.col("watched_date").alias("date"),
                                      F.col("named").alias("films"))


def _calendar_frames(diary: DataFrame) -> DataFrame:
    """Per member and scope: calendar bounds and a map of active day -> named entries.

    The map holds one entry per active day of the scope (at most the
    calendar's length), so the dense calendar can be exploded on the
    executors after this aggregation with no further shuffle.
    """
    days = scoped_daily(diary)
    return (days.groupBy(*UK)
            .agg(F.min("watched_date").alias("_first"), F.max("watched_date").alias("_last"),
                 F.map_from_entries(F.collect_list(F.struct("watched_date", "named")))
                 .alias("_films"))
            .withColumn("lo", F.when(F.col(SCOPE) == ALL_TIME, F.col("_first"))
                        .otherwise(F.make_date(F.col(SCOPE).cast("int"), F.lit(1), F.lit(1))))
            .withColumn("hi", F.when(F.col(SCOPE) == ALL_TIME, F.col("_last"))
                        .otherwise(F.make_date(F.col(SCOPE).cast("int"), F.lit(12), F.lit(31))))
            .select(*UK, "lo", "hi", "_films"))


def activity_calendar(diary: DataFrame) -> DataFrame:
    """Zero-filled calendar per member and scope, with weekday and seven-day column.

    The calendar runs from the first to the last watched date for all time
    and over the whole year for a year scope; ``week`` counts seven-day
    blocks from the calendar's first day.  Days are generated last, on the
    executors, from one row per member and scope.
    """
    cal = spine(_calendar_frames(diary), UK, F.col("lo"), F.col("hi"), "date",
                carry=["lo", "_films"])
    return cal.select(*UK, "date",
                      F.coalesce(F.col("_films")[F.col("date")], F.lit(0)).cast("bigint")
                      .alias("films"),
                      weekday_index("date").alias("dow"),
                      F.floor(F.datediff("date", "lo") / 7).cast("int").alias("week"))


def activity_grid(diary: DataFrame) -> DataFrame:
    """Heatmap matrix: one row per seven-day column, a count per weekday.

    Column ``week`` starts on the calendar's first day; the cell of weekday
    ``i`` is the day ``lo + 7 * week + (i - weekday(lo)) mod 7``, and is 0
    when that day lies past the calendar's end or had no entry.  Rows are
    generated from one row per member and scope, with no join.
    """
    frames = _calendar_frames(diary)
    weeks = spine(frames, UK, F.lit(0), F.floor(F.datediff("hi", "lo") / 7).cast("int"), "week",
                  carry=["lo", "hi", "_films"])
    first_dow = weekday_index("lo")

    def cell(i: int):
        day = F.date_add(F.col("lo"), F.col("week") * 7 + F.pmod(F.lit(i) - first_dow, F.lit(7)))
        return F.when(day <= F.col("hi"), F.coalesce(F.col("_films")[day], F.lit(0))) \
            .otherwise(F.lit(0)).cast("bigint")

    return weeks.select(*UK, F.col("week").cast("int").alias("week"),
                        *[cell(i).alias(c) for i, c in enumerate(WEEKDAY_COLUMNS)])


def month_start_weeks(diary: DataFrame) -> DataFrame:
    """First heatmap column of each calendar month of the calendar.

    Computed from the calendar bounds alone: a month's first calendar day
    is the later of its 1st and the calendar's first day.
    """
    bounds = scope_bounds(scoped_daily(diary))
    months = spine(bounds, UK, F.trunc("lo", "month"), F.trunc("hi", "month"), "_m",
                   step=F.expr("INTERVAL 1 MONTH"), carry=["lo"])
    first_day = F.greatest(F.col("_m"), F.col("lo"))
    return months.select(*UK, month_bucket("_m").alias("month"),
                         F.floor(F.datediff(first_day, "lo") / 7).cast("int").alias("week"))


def milestones(diary: DataFrame, every: int = 50, days: DataFrame | None = None) -> DataFrame:
    """Every ``every``-th dated entry of a member's watch year, in (date, name, year) order.

    ``days`` may give the diary's daily aggregate where it exists already.

    Two small windows replace one over all entries: day totals are summed
    along each year (at most 366 rows per window), and same-day films are
    ordered within their day.  Entry numbers then follow arithmetically, so
    no window ever holds a whole year of one heavy member's entries.
    """
    films = (dated(diary)
             .groupBy(USER, "watched_date", "name", "year")
             .agg(number_of_entries(diary).alias("c")))
    by_day = Window.partitionBy(USER, "watched_date").orderBy(
        F.col("name").asc_nulls_last(), F.col("year").asc_nulls_last())
    within = films.withColumn(
        "_before_in_day",
        F.coalesce(F.sum("c").over(by_day.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    day_rows = (year_daily(diary if days is None else days).select(USER, SCOPE, "watched_date", "entries"))
    by_year = Window.partitionBy(USER, SCOPE).orderBy("watched_date")
    day_start = day_rows.withColumn(
        "_before_day",
        F.coalesce(F.sum("entries").over(by_year.rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)))
    placed = (within.join(day_start.select(USER, SCOPE, "watched_date", "_before_day"),
                          [USER, "watched_date"])
              .withColumn("_start", F.col("_before_day") + F.col("_before_in_day")))
    step = F.lit(every)
    first = (F.floor(F.col("_start") / step) + 1) * step
    last = F.col("_start") + F.col("c")
    hits = placed.where(first <= last).select(
        USER, SCOPE, "name", "watched_date",
        F.explode(F.sequence(first.cast("bigint"), last.cast("bigint"), step.cast("bigint"))).alias("n"))
    return hits.select(USER, SCOPE, F.col("n").cast("int").alias("n"), "name",
                       F.col("watched_date").alias("date"),
                       short_date_label("watched_date").alias("label"))


# Reference SQL (DuckDB) over tables registered under their names; the tests
# compare each analysis with it.

FILMS_PER_YEAR_SQL = """
SELECT user_id, CAST(year(watched_date) AS INTEGER) AS watch_year, COUNT(*) AS films
FROM diary_entries WHERE watched_date IS NOT NULL GROUP BY ALL
"""

FILMS_PER_YEAR_NAMED_SQL = """
SELECT user_id, CAST(year(watched_date) AS INTEGER) AS watch_year, COUNT(*) AS films
FROM diary_entries WHERE watched_date IS NOT NULL AND name IS NOT NULL GROUP BY ALL
"""

FILMS_PER_MONTH_SQL = """
WITH d AS (SELECT user_id, CAST(year(watched_date) AS VARCHAR) AS scope,
                  CAST(month(watched_date) AS INTEGER) AS month
           FROM diary_entries WHERE watched_date IS NOT NULL),
     c AS (SELECT user_id, scope, month, COUNT(*) AS n FROM d GROUP BY ALL),
     s AS (SELECT DISTINCT user_id, scope FROM d),
     m AS (SELECT CAST(range AS INTEGER) AS month FROM range(1, 13))
SELECT s.user_id, s.scope, m.month, strftime(make_date(2000, m.month, 1), '%b') AS month_name,
       COALESCE(c.n, 0) AS films
FROM s CROSS JOIN m LEFT JOIN c ON c.user_id = s.user_id AND c.scope = s.scope AND c.month = m.month
"""


def _films_per_week_sql(weeks: int) -> str:
    return f"""
WITH d AS (SELECT user_id, CAST(year(watched_date) AS VARCHAR) AS scope,
                  CAST(weekofyear(watched_date) AS INTEGER) AS week
           FROM diary_entries WHERE watched_date IS NOT NULL),
     c AS (SELECT user_id, scope, week, COUNT(*) AS n FROM d GROUP BY ALL),
     s AS (SELECT DISTINCT user_id, scope FROM d),
     w AS (SELECT CAST(range AS INTEGER) AS week FROM range(1, {weeks + 1}))
SELECT s.user_id, s.scope, w.week, COALESCE(c.n, 0) AS films
FROM s CROSS JOIN w LEFT JOIN c ON c.user_id = s.user_id AND c.scope = s.scope AND c.week = w.week
"""


FILMS_PER_WEEK_SQL = _films_per_week_sql(52)
FILMS_PER_WEEK_53_SQL = _films_per_week_sql(53)

# Dated entries under both scopes, shared by the scoped statements below.
SCOPED_ENTRIES_SQL = """
scoped AS (
  SELECT user_id, 'all-time' AS scope, name, year, watched_date, rating
  FROM diary_entries WHERE watched_date IS NOT NULL
  UNION ALL
  SELECT user_id, CAST(year(watched_date) AS VARCHAR), name, year, watched_date, rating
  FROM diary_entries WHERE watched_date IS NOT NULL)
"""

FILMS_BY_WEEKDAY_SQL = f"""
WITH {SCOPED_ENTRIES_SQL},
     c AS (SELECT user_id, scope, CAST(isodow(watched_date) - 1 AS INTEGER) AS dow,
                  COUNT(name) AS n FROM scoped GROUP BY ALL),
     s AS (SELECT DISTINCT user_id, scope FROM scoped),
     w AS (SELECT CAST(range AS INTEGER) AS dow FROM range(0, 7))
SELECT s.user_id, s.scope, w.dow, dayname(DATE '2024-01-01' + w.dow) AS day, c.n AS films
FROM s CROSS JOIN w LEFT JOIN c ON c.user_id = s.user_id AND c.scope = s.scope AND c.dow = w.dow
"""

FILMS_PER_DAY_SQL = f"""
WITH {SCOPED_ENTRIES_SQL}
SELECT user_id, scope, watched_date AS date, COUNT(name) AS films FROM scoped GROUP BY ALL
"""

CALENDAR_SQL = f"""
{SCOPED_ENTRIES_SQL},
bounds AS (
  SELECT user_id, scope,
         CASE WHEN scope = 'all-time' THEN min(watched_date)
              ELSE make_date(CAST(scope AS INTEGER), 1, 1) END AS lo,
         CASE WHEN scope = 'all-time' THEN max(watched_date)
              ELSE make_date(CAST(scope AS INTEGER), 12, 31) END AS hi
  FROM scoped GROUP BY user_id, scope),
days AS (
  SELECT user_id, scope, lo, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date
  FROM bounds),
counts AS (SELECT user_id, scope, watched_date AS date, COUNT(name) AS n FROM scoped GROUP BY ALL),
calendar AS (
  SELECT d.user_id, d.scope, d.date, COALESCE(c.n, 0) AS films,
         CAST(isodow(d.date) - 1 AS INTEGER) AS dow, CAST((d.date - d.lo) // 7 AS INTEGER) AS week
  FROM days d LEFT JOIN counts c ON c.user_id = d.user_id AND c.scope = d.scope AND c.date = d.date)
"""

ACTIVITY_CALENDAR_SQL = f"""
WITH {CALENDAR_SQL}
SELECT user_id, scope, date, films, dow, week FROM calendar
"""

ACTIVITY_GRID_SQL = f"""
WITH {CALENDAR_SQL}
SELECT user_id, scope, week,
       SUM(CASE WHEN dow = 0 THEN films ELSE 0 END) AS mon,
       SUM(CASE WHEN dow = 1 THEN films ELSE 0 END) AS tue,
       SUM(CASE WHEN dow = 2 THEN films ELSE 0 END) AS wed,
       SUM(CASE WHEN dow = 3 THEN films ELSE 0 END) AS thu,
       SUM(CASE WHEN dow = 4 THEN films ELSE 0 END) AS fri,
       SUM(CASE WHEN dow = 5 THEN films ELSE 0 END) AS sat,
       SUM(CASE WHEN dow = 6 THEN films ELSE 0 END) AS sun
FROM calendar GROUP BY user_id, scope, week
"""

MONTH_START_WEEKS_SQL = f"""
WITH {CALENDAR_SQL}
SELECT user_id, scope, strftime(date, '%Y-%m') AS month, MIN(week) AS week
FROM calendar GROUP BY ALL
"""

MILESTONES_SQL = """
WITH numbered AS (
  SELECT user_id, CAST(year(watched_date) AS VARCHAR) AS scope, name, watched_date,
         row_number() OVER (PARTITION BY user_id, year(watched_date)
                            ORDER BY watched_date, name NULLS LAST, year NULLS LAST) AS n
  FROM diary_entries WHERE watched_date IS NOT NULL)
SELECT user_id, scope, CAST(n AS INTEGER) AS n, name, watched_date AS date,
       strftime(watched_date, '%b') || ' ' || CAST(day(watched_date) AS VARCHAR) AS label
FROM numbered WHERE n % 50 = 0
"""
