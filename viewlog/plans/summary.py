"""Header statistics of the report, per member and scope.

films logged, mean rating, day and week streaks, multi-film days, viewing
pace, first and last film, and the combined header row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewlog.functions.exprs import (
    ALL_TIME, calendar_week, day_ordinal, decade_label, entry_order_key, iso_week, round_half_even,
    short_date_label, watch_year, week_sunday,
)
from viewlog.operators.runs import day_runs, longest_run
from viewlog.operators.scopes import roll_up_years
from viewlog.plans.base import (
    SCOPE, UK, USER, daily, daily_with_undated, dated, scoped_daily, scoped_days_with_undated,
)


def active_years(diary: DataFrame) -> DataFrame:
    """Each member's watch years: the calendar years of their dated entries."""
    return (dated(diary)
            .select(USER, watch_year("watched_date").alias("watch_year"))
            .distinct())


def ratings_in_year(ratings: DataFrame, diary: DataFrame, year: int | None = None) -> DataFrame:
    """Rated films of each member that were logged in each watch year.

    A ratings row pairs with a watch year when a dated diary row of that
    year has the same name and release year, null matching null.  The diary
    side is reduced to distinct keys first, so several matching viewings do
    not multiply the ratings row.  With ``year``, only that watch year's part
    of the diary is read.
    """
    if year is not None:
        diary = diary.where(F.col("watched_date").between(
            *[F.lit(f"{year:04d}-{day}").cast("date") for day in ("01-01", "12-31")]))
    logged = (dated(diary)
              .select(F.col(USER).alias("_u"), watch_year("watched_date").alias("watch_year"),
                      F.col("name").alias("_n"), F.col("year").alias("_y"))
              .distinct())
    r = ratings.select(USER, "name", "year", "rating")
    cond = [r[USER] == logged["_u"], r["name"].eqNullSafe(logged["_n"]),
            r["year"].eqNullSafe(logged["_y"])]
    return (r.join(logged, cond, "inner")
            .select(USER, "watch_year", "name", F.col("year").alias("release_year"), "rating",
                    decade_label("year").alias("decade")))


def _yearly(diary: DataFrame) -> DataFrame:
    """Dated entries, rating sum and rated entries per member and watch year, rolled up
    to year scopes plus all time (one shuffled row per member-year)."""
    per_year = (dated(diary)
                .groupBy(USER, watch_year("watched_date").alias("_y"))
                .agg(F.count(F.lit(1)).alias("entries"), F.sum("rating").alias("rating_sum"),
                     F.count("rating").alias("rated")))
    return roll_up_years(per_year, [USER], "_y", ["entries", "rating_sum", "rated"], SCOPE)


def films_logged(diary: DataFrame) -> DataFrame:
    """Dated entries per member and scope, repeats and unnamed entries included."""
    return _yearly(diary).select(*UK, F.col("entries").cast("bigint").alias("films"))


def avg_rating(diary: DataFrame) -> DataFrame:
    """Mean rating of the dated entries per scope, 2 decimals; null when none is rated."""
    return _yearly(diary).select(
        *UK, round_half_even(F.try_divide(F.col("rating_sum"), F.col("rated")), 2)
        .alias("avg_rating"))


def multi_film_days(diary: DataFrame, min_films: int = 2) -> DataFrame:
    """Days per scope with at least ``min_films`` named dated entries."""
    return (scoped_daily(diary).groupBy(*UK)
            .agg(F.count_if(F.col("named") >= min_films).alias("days")))


def longest_day_streak(diary: DataFrame) -> DataFrame:
    """Longest run of consecutive watched dates per scope (cut at 1 January in years).

    A member's days are sorted once for all scopes: on the n-th day of a year, a run
    within that year is at most n days long.
    """
    running = day_runs(daily(diary))
    length = F.date_diff("watched_date", "run_start") + 1
    yearly = running.groupBy(USER, watch_year("watched_date").alias("_y")).agg(
        F.max(length).alias("_ever"), F.max(F.least(length, F.dayofyear("watched_date"))).alias("_in_year"))
    scoped = yearly.select(USER, F.explode(F.array(
        F.struct(F.lit(ALL_TIME).alias(SCOPE), F.col("_ever").alias("days")),
        F.struct(F.col("_y").cast("string").alias(SCOPE), F.col("_in_year").alias("days")))).alias("_s"))
    return scoped.select(USER, "_s.*").groupBy(*UK).agg(F.max("days").cast("int").alias("days"))


def _week_number_streak(days: DataFrame, out: str) -> DataFrame:
    """Longest run of active weeks under the week-number rule.

    Weeks are keyed by their Sunday; a week continues the run when its ISO
    number is the previous one plus 1, or when its Sunday's year is the
    previous plus 1 and its number is smaller.  Windows see one row per
    distinct week, so their partitions stay small whatever the entry count.
    """
    weeks = (days.select(*UK, week_sunday("watched_date").alias("sunday")).distinct()
             .withColumn("wnum", iso_week("sunday"))
             .withColumn("wyear", F.year("sunday")))
    w = Window.partitionBy(*UK).orderBy("sunday")
    prev_num = F.lag("wnum").over(w)
    prev_year = F.lag("wyear").over(w)
    cont = ((F.col("wnum") == prev_num + 1)
            | ((F.col("wyear") == prev_year + 1) & (F.col("wnum") < prev_num)))
    flagged = weeks.withColumn("_new", F.when(cont, 0).otherwise(1))
    numbered = flagged.withColumn(
        "_run", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return (numbered.groupBy(*UK, "_run").agg(F.count(F.lit(1)).alias("_len"))
            .groupBy(*UK).agg(F.max("_len").cast("int").alias(out)))


def longest_week_streak(diary: DataFrame, rule: str = "week_number") -> DataFrame:
    """Longest run of active weeks per scope.

    ``rule='week_number'`` compares ISO week numbers the way the report
    does (a run may jump across a year end); ``rule='calendar'`` counts
    truly consecutive Monday-to-Sunday weeks.
    """
    days = scoped_daily(diary)
    if rule == "week_number":
        return _week_number_streak(days, "weeks")
    if rule == "calendar":
        return longest_run(days.withColumn("_w", calendar_week("watched_date")), UK, "_w", "weeks")
    raise ValueError(f"unknown week rule: {rule}")


def viewing_pace(diary: DataFrame) -> DataFrame:
    """Films per month and per week of each watch year (films / 12 and / 52, 1 decimal)."""
    per_year = (dated(diary)
                .groupBy(USER, watch_year("watched_date").cast("string").alias(SCOPE))
                .agg(F.count(F.lit(1)).alias("films")))
    return per_year.select(*UK, round_half_even(F.col("films") / 12.0, 1).alias("per_month"),
                           round_half_even(F.col("films") / 52.0, 1).alias("per_week"))


def first_last_film(diary: DataFrame) -> DataFrame:
    """First and last entry of each watch year in (date, name, year) order, nulls last."""
    key = F.struct(F.col("watched_date").alias("d"), entry_order_key().alias("k"))
    agg = (dated(diary)
           .groupBy(USER, watch_year("watched_date").cast("string").alias(SCOPE))
           .agg(F.min(key).alias("_first"), F.max(key).alias("_last")))
    return agg.select(
        *UK,
        F.col("_first.k.name").alias("first_name"), F.col("_first.d").alias("first_date"),
        short_date_label("_first.d").alias("first_label"),
        F.col("_last.k.name").alias("last_name"), F.col("_last.d").alias("last_date"),
        short_date_label("_last.d").alias("last_label"))


def _header_core(days: DataFrame) -> DataFrame:
    """Films, mean, multi-film days and both streaks per (user, scope).

    ``days`` is a scoped daily aggregate that may hold undated rows (under
    all time), so members with only undated entries still get a row.  One
    window over a member's days numbers both kinds of run, and one aggregation
    follows on the same partitioning, so the days are shuffled once.
    """
    by_day = Window.partitionBy(*UK).orderBy("watched_date")
    so_far = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    day, sunday = day_ordinal("watched_date"), week_sunday("watched_date")
    rows = days.withColumns({"_day": day, "_sunday": sunday, "_before": F.lag(day).over(by_day),
                             "_last": F.lag(sunday).over(by_day)})
    first_of_week = F.col("_last").isNull() | (F.col("_last") != F.col("_sunday"))
    number, last_number = iso_week("_sunday"), iso_week("_last")
    goes_on = ((number == last_number + 1)
               | ((F.year("_sunday") == F.year("_last") + 1) & (number < last_number)))
    rows = rows.withColumns({
        "_day_start": F.when(F.coalesce(F.col("_day") != F.col("_before") + 1, F.lit(True)), F.col("_day")),
        "_week": F.sum(F.when(F.col("_sunday").isNotNull() & first_of_week, 1).otherwise(0)).over(so_far),
        "_week_breaks": first_of_week & ~F.coalesce(goes_on, F.lit(False))})
    rows = rows.withColumns({
        "_day_run": F.col("_day") - F.max("_day_start").over(so_far) + 1,
        "_week_run": F.col("_week") - F.max(F.when(F.col("_week_breaks"), F.col("_week"))).over(so_far) + 1})
    is_dated = F.col("watched_date").isNotNull()
    longest = lambda run: F.coalesce(F.max(F.when(is_dated, F.col(run))), F.lit(0)).cast("int")
    return rows.groupBy(*UK).agg(
        F.coalesce(F.sum(F.when(is_dated, F.col("entries"))), F.lit(0)).cast("bigint").alias("films"),
        round_half_even(F.try_divide(F.sum(F.when(is_dated, F.col("rating_sum"))),
                                     F.sum(F.when(is_dated, F.col("rated")))), 2).alias("avg_rating"),
        longest("_day_run").alias("day_streak"), longest("_week_run").alias("week_streak"),
        F.count_if(is_dated & (F.col("named") >= 2)).cast("bigint").alias("multi_film_days"))


def header_stats(diary: DataFrame, days: DataFrame | None = None) -> DataFrame:
    """The report header per member and scope.

    Every member with any diary row gets an all-time row (zeros and a null
    mean when nothing is dated); year scopes add pace and first/last film.
    Everything but the first and last film comes from one daily aggregate,
    which ``days`` may give where it exists already; the diary is scanned once
    for each of the two parts.
    """
    core = _header_core(scoped_days_with_undated(daily_with_undated(diary if days is None else days)))
    ends = first_last_film(diary).drop("first_label", "last_label")
    in_year = F.col(SCOPE) != ALL_TIME
    return core.join(ends, UK, "left").select(
        *UK, "films", "avg_rating", "day_streak", "week_streak", "multi_film_days",
        F.when(in_year, round_half_even(F.col("films") / 12.0, 1)).alias("per_month"),
        F.when(in_year, round_half_even(F.col("films") / 52.0, 1)).alias("per_week"),
        "first_name", "first_date", "last_name", "last_date")


def all_time_header(days: DataFrame) -> DataFrame:
    """All-time header statistics from a daily aggregate (see :func:`base.daily`).

    ``days`` may hold rows with a null ``watched_date`` for members whose
    entries are undated; such members get zeros and a null mean.  Used by
    the streaming header, which keeps the daily aggregate current.
    """
    return _header_core(days.withColumn(SCOPE, F.lit(ALL_TIME))).drop(SCOPE)


# Reference SQL (DuckDB) over tables registered under their names; the tests
# compare each analysis with it.

_SCOPED = """
scoped AS (
  SELECT user_id, 'all-time' AS scope, name, year, watched_date, rating
  FROM diary_entries WHERE watched_date IS NOT NULL
  UNION ALL
  SELECT user_id, CAST(year(watched_date) AS VARCHAR), name, year, watched_date, rating
  FROM diary_entries WHERE watched_date IS NOT NULL)
"""

ACTIVE_YEARS_SQL = """
SELECT DISTINCT user_id, CAST(year(watched_date) AS INTEGER) AS watch_year
FROM diary_entries WHERE watched_date IS NOT NULL
"""

RATINGS_IN_YEAR_SQL = """
WITH logged AS (
  SELECT DISTINCT user_id, CAST(year(watched_date) AS INTEGER) AS watch_year, name, year
  FROM diary_entries WHERE watched_date IS NOT NULL)
SELECT r.user_id, l.watch_year, r.name, r.year AS release_year, r.rating,
       CAST(r.year - r.year % 10 AS VARCHAR) || 's' AS decade
FROM film_ratings r JOIN logged l
  ON r.user_id = l.user_id AND r.name IS NOT DISTINCT FROM l.name
 AND r.year IS NOT DISTINCT FROM l.year
"""

FILMS_LOGGED_SQL = f"""
WITH {_SCOPED}
SELECT user_id, scope, COUNT(*) AS films FROM scoped GROUP BY ALL
"""

AVG_RATING_SQL = f"""
WITH {_SCOPED}
SELECT user_id, scope, round_even(AVG(rating) * 100, 0) / 100 AS avg_rating
FROM scoped GROUP BY ALL
"""

MULTI_FILM_DAYS_SQL = f"""
WITH {_SCOPED},
     per_day AS (SELECT user_id, scope, watched_date, COUNT(name) AS n FROM scoped GROUP BY ALL)
SELECT user_id, scope, COUNT(*) FILTER (WHERE n >= 2) AS days FROM per_day GROUP BY ALL
"""

# Islands of consecutive values: value minus its rank is constant on a run.
_DAY_RUNS = f"""
{_SCOPED},
     days AS (SELECT DISTINCT user_id, scope, watched_date FROM scoped),
     runs AS (SELECT user_id, scope,
                     (watched_date - DATE '1970-01-01')
                     - row_number() OVER (PARTITION BY user_id, scope ORDER BY watched_date) AS g
              FROM days),
     day_streak AS (SELECT user_id, scope, CAST(MAX(n) AS INTEGER) AS days
                    FROM (SELECT user_id, scope, g, COUNT(*) AS n FROM runs GROUP BY ALL)
                    GROUP BY ALL)
"""

LONGEST_DAY_STREAK_SQL = f"""
WITH {_DAY_RUNS}
SELECT user_id, scope, days FROM day_streak
"""

_WEEK_RUNS = """
     weeks AS (SELECT DISTINCT user_id, scope,
                      watched_date + CAST(7 - isodow(watched_date) AS INTEGER) AS sunday
               FROM scoped),
     numbered AS (SELECT user_id, scope, sunday, weekofyear(sunday) AS wn, year(sunday) AS wy,
                         lag(weekofyear(sunday)) OVER w AS pwn, lag(year(sunday)) OVER w AS pwy
                  FROM weeks WINDOW w AS (PARTITION BY user_id, scope ORDER BY sunday)),
     flagged AS (SELECT user_id, scope, sunday,
                        CASE WHEN wn = pwn + 1 OR (wy = pwy + 1 AND wn < pwn) THEN 0 ELSE 1 END
                        AS brk FROM numbered),
     grouped AS (SELECT user_id, scope,
                        SUM(brk) OVER (PARTITION BY user_id, scope ORDER BY sunday) AS g
                 FROM flagged),
     week_streak AS (SELECT user_id, scope, CAST(MAX(n) AS INTEGER) AS weeks
                     FROM (SELECT user_id, scope, g, COUNT(*) AS n FROM grouped GROUP BY ALL)
                     GROUP BY ALL)
"""

LONGEST_WEEK_STREAK_SQL = f"""
WITH {_SCOPED}, {_WEEK_RUNS}
SELECT user_id, scope, weeks FROM week_streak
"""

LONGEST_WEEK_STREAK_CALENDAR_SQL = f"""
WITH {_SCOPED},
     weeks AS (SELECT DISTINCT user_id, scope,
                      (watched_date - DATE '1970-01-01' + 3) // 7 AS wk FROM scoped),
     runs AS (SELECT user_id, scope,
                     wk - row_number() OVER (PARTITION BY user_id, scope ORDER BY wk) AS g
              FROM weeks)
SELECT user_id, scope, CAST(MAX(n) AS INTEGER) AS weeks
FROM (SELECT user_id, scope, g, COUNT(*) AS n FROM runs GROUP BY ALL) GROUP BY ALL
"""

VIEWING_PACE_SQL = """
SELECT user_id, CAST(year(watched_date) AS VARCHAR) AS scope,
       round_even(COUNT(*) / 12.0 * 10, 0) / 10 AS per_month,
       round_even(COUNT(*) / 52.0 * 10, 0) / 10 AS per_week
FROM diary_entries WHERE watched_date IS NOT NULL GROUP BY ALL
"""

_ENDS = """
     ordered AS (
       SELECT user_id, CAST(year(watched_date) AS VARCHAR) AS scope, name, watched_date,
              row_number() OVER (PARTITION BY user_id, year(watched_date)
                                 ORDER BY watched_date, name NULLS LAST, year NULLS LAST) AS up,
              row_number() OVER (PARTITION BY user_id, year(watched_date)
                                 ORDER BY watched_date DESC, name DESC NULLS FIRST,
                                          year DESC NULLS FIRST) AS down
       FROM diary_entries WHERE watched_date IS NOT NULL),
     ends AS (
       SELECT f.user_id, f.scope, f.name AS first_name, f.watched_date AS first_date,
              strftime(f.watched_date, '%b') || ' ' || CAST(day(f.watched_date) AS VARCHAR)
                AS first_label,
              l.name AS last_name, l.watched_date AS last_date,
              strftime(l.watched_date, '%b') || ' ' || CAST(day(l.watched_date) AS VARCHAR)
                AS last_label
       FROM ordered f JOIN ordered l ON f.user_id = l.user_id AND f.scope = l.scope
       WHERE f.up = 1 AND l.down = 1)
"""

FIRST_LAST_FILM_SQL = f"""
WITH {_ENDS}
SELECT * FROM ends
"""

HEADER_STATS_SQL = f"""
WITH {_DAY_RUNS}, {_WEEK_RUNS}, {_ENDS},
     totals AS (SELECT user_id, scope, COUNT(*) AS films,
                       round_even(AVG(rating) * 100, 0) / 100 AS avg_rating
                FROM scoped GROUP BY ALL),
     multi AS (SELECT user_id, scope, COUNT(*) FILTER (WHERE n >= 2) AS multi_film_days
               FROM (SELECT user_id, scope, watched_date, COUNT(name) AS n FROM scoped GROUP BY ALL)
               GROUP BY ALL),
     frame AS (SELECT DISTINCT user_id, 'all-time' AS scope FROM diary_entries
               UNION SELECT user_id, scope FROM totals)
SELECT f.user_id, f.scope, COALESCE(t.films, 0) AS films, t.avg_rating,
       COALESCE(d.days, 0) AS day_streak, COALESCE(w.weeks, 0) AS week_streak,
       COALESCE(m.multi_film_days, 0) AS multi_film_days,
       CASE WHEN f.scope <> 'all-time' THEN round_even(t.films / 12.0 * 10, 0) / 10 END AS per_month,
       CASE WHEN f.scope <> 'all-time' THEN round_even(t.films / 52.0 * 10, 0) / 10 END AS per_week,
       e.first_name, e.first_date, e.last_name, e.last_date
FROM frame f
LEFT JOIN totals t USING (user_id, scope)
LEFT JOIN day_streak d USING (user_id, scope)
LEFT JOIN week_streak w USING (user_id, scope)
LEFT JOIN multi m USING (user_id, scope)
LEFT JOIN ends e USING (user_id, scope)
"""
