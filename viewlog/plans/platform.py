"""Platform-wide analyses across all members: rating mix, popular films,
film means, lifetime summaries, streak leaders, monthly activity, signup
cohorts and data-quality checks.

Distinct counts are computed in two aggregation levels (per key and member,
then per key), so a very active member or film is pre-aggregated map-side
instead of being funnelled whole into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewlog.functions.exprs import month_bucket
from viewlog.operators.runs import day_runs
from viewlog.operators.share import share_of_total
from viewlog.operators.topk import global_top_k
from viewlog.plans.base import USER, daily, dated, rated

FILM = ["name", "year"]


def platform_rating_distribution(diary: DataFrame) -> DataFrame:
    """Rated dated viewings per rating value: viewings, distinct members and share."""
    per_user = (rated(diary).groupBy("rating", USER).agg(F.count(F.lit(1)).alias("_n")))
    per_rating = (per_user.groupBy("rating")
                  .agg(F.sum("_n").alias("viewings"), F.count(F.lit(1)).alias("users")))
    return per_rating.select("rating", F.col("viewings").cast("bigint").alias("viewings"),
                             F.col("users").cast("bigint").alias("users"),
                             share_of_total("viewings", []).alias("share"))


def _film_reach(rows: DataFrame) -> DataFrame:
    per_user = rows.groupBy(*FILM, USER).agg(F.count(F.lit(1)).alias("_n"))
    return (per_user.groupBy(*FILM)
            .agg(F.count(F.lit(1)).alias("users"), F.sum("_n").alias("entries")))


def film_popularity_top(diary: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` films logged by the most members (ties: more entries, then name, year)."""
    rows = dated(diary).where(F.col("name").isNotNull() & F.col("year").isNotNull())
    reach = _film_reach(rows)
    order = [F.col("users").desc(), F.col("entries").desc(), F.col("name").asc(), F.col("year").asc()]
    top = global_top_k(reach, order, k)
    return top.select(F.col("rank").cast("int").alias("rank"), "name",
                      F.col("year").alias("release_year"),
                      F.col("users").cast("bigint").alias("users"),
                      F.col("entries").cast("bigint").alias("entries"))


def film_average_ratings(ratings: DataFrame) -> DataFrame:
    """Every film's mean rating over all ratings exports, with ratings and raters counts."""
    per_user = (ratings.where(F.col("rating").isNotNull())
                .groupBy(*FILM, USER)
                .agg(F.count(F.lit(1)).alias("_n"), F.sum("rating").alias("_s")))
    per_film = (per_user.groupBy(*FILM)
                .agg(F.sum("_n").alias("ratings"), F.count(F.lit(1)).alias("users"),
                     F.sum("_s").alias("_s")))
    return per_film.select("name", F.col("year").alias("release_year"),
                           F.col("ratings").cast("bigint").alias("ratings"),
                           F.col("users").cast("bigint").alias("users"),
                           (F.col("_s") / F.col("ratings")).alias("avg_rating"))


def user_lifetime_summary(diary: DataFrame) -> DataFrame:
    """One lifetime activity row per member with diary rows.

    Days and films are counted in an aggregation each, which keeps the rows
    before the shuffle from multiplying.
    """
    days = diary.groupBy(USER, "watched_date").agg(
        F.count(F.lit(1)).alias("_n"), F.count("rating").alias("_rated"),
        F.min("logged_at").alias("_first"), F.max("logged_at").alias("_last"))
    activity = days.groupBy(USER).agg(
        F.sum("_n").alias("entries"),
        F.sum(F.when(F.col("watched_date").isNotNull(), F.col("_n")).otherwise(0)).alias("dated_entries"),
        F.sum("_rated").alias("rated_entries"),
        F.count("watched_date").alias("active_days"),
        F.min("watched_date").alias("first_watched"),
        F.max("watched_date").alias("last_watched"),
        F.min("_first").alias("first_logged"),
        F.max("_last").alias("last_logged"))
    films = (diary.where(F.col("name").isNotNull() & F.col("year").isNotNull())
             .select(USER, *FILM).distinct()
             .groupBy(USER).agg(F.count(F.lit(1)).alias("_films")))
    return activity.join(films, USER, "left").select(
        USER, "entries", "dated_entries", "rated_entries", "active_days",
        F.coalesce("_films", F.lit(0)).cast("bigint").alias("distinct_films"),
        "first_watched", "last_watched", "first_logged", "last_logged")


def streak_leaderboard(diary: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` members with the longest all-time day streak, with its earliest dates."""
    running = day_runs(daily(diary))
    length = F.date_diff("watched_date", "run_start") + 1
    # Longest first, then earliest, as one number: dates are far smaller than 2 ** 32.
    place = length.cast("bigint") * (1 << 32) - F.unix_date("run_start")
    best = running.groupBy(USER).agg(F.max(length).alias("days"), F.max_by("run_start", place).alias("streak_start"))
    flat = best.withColumn("streak_end", F.date_add("streak_start", F.col("days") - 1))
    order = [F.col("days").desc(), F.col("streak_start").asc(), F.col(USER).asc()]
    top = global_top_k(flat, order, k)
    return top.select(F.col("rank").cast("int").alias("rank"), USER, "days",
                      "streak_start", "streak_end")


def monthly_active_users(diary: DataFrame) -> DataFrame:
    """Distinct members and dated viewings per calendar month."""
    per_user = (dated(diary).groupBy(month_bucket("watched_date").alias("month"), USER)
                .agg(F.count(F.lit(1)).alias("_n")))
    return (per_user.groupBy("month")
            .agg(F.count(F.lit(1)).alias("active_users"), F.sum("_n").cast("bigint").alias("entries")))


def signup_cohort_activity(members: DataFrame, diary: DataFrame) -> DataFrame:
    """Viewing activity by join month (cohort) and viewing month.

    The diary is reduced to (member, month) counts before the join with
    members, so a heavy member contributes one row per month to the join.
    """
    per_user = (dated(diary)
                .groupBy(USER, F.trunc("watched_date", "month").alias("_m"))
                .agg(F.count(F.lit(1)).alias("_n")))
    cohorts = members.select(USER, F.trunc(F.to_date("joined_at"), "month").alias("_c")).distinct()
    joined = per_user.join(cohorts, USER)
    return (joined.groupBy("_c", "_m")
            .agg(F.count(F.lit(1)).alias("active_users"), F.sum("_n").cast("bigint").alias("entries"))
            .select(month_bucket("_c").alias("cohort"), month_bucket("_m").alias("month"),
                    F.months_between("_m", "_c").cast("int").alias("months_since"),
                    "active_users", "entries"))


DIARY_COLUMNS = ["user_id", "logged_at", "name", "year", "film_link", "rating", "rewatch",
                 "tags", "watched_date"]


def duplicate_diary_rows(diary: DataFrame) -> DataFrame:
    """Diary rows that occur more than once with all columns equal, and their copy count.

    Row hashes are counted first; only rows with a repeated hash are compared
    in full, so long tags of single rows are not shuffled for grouping.
    """
    hashed = diary.withColumn("_hash", F.xxhash64(*DIARY_COLUMNS))
    repeated = hashed.groupBy("_hash").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= 2)
    return (hashed.join(repeated, "_hash", "left_semi").groupBy(*DIARY_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2))


def rating_table_mismatch(diary: DataFrame, ratings: DataFrame) -> DataFrame:
    """Films whose latest diary rating differs from the member's ratings export.

    The latest rating is that of the entry with the latest watched date,
    then latest log time, ties taking the higher rating.
    """
    known = F.col("name").isNotNull() & F.col("year").isNotNull()
    latest = (rated(diary).where(known)
              .groupBy(USER, *FILM)
              .agg(F.max(F.struct("watched_date", "logged_at", "rating")).alias("_l"))
              .select(USER, *FILM, F.col("_l.rating").alias("diary_rating")))
    exported = (ratings.where(known & F.col("rating").isNotNull())
                .groupBy(USER, *FILM)
                .agg(F.min("rating").alias("ratings_min"), F.max("rating").alias("ratings_max")))
    both = latest.join(exported, [USER, *FILM])
    return (both.where((F.col("diary_rating") != F.col("ratings_min"))
                       | (F.col("diary_rating") != F.col("ratings_max")))
            .select(USER, "name", F.col("year").alias("release_year"), "diary_rating",
                    "ratings_min", "ratings_max"))


def watched_without_diary(watched: DataFrame, diary: DataFrame) -> DataFrame:
    """Per member: distinct watched films, how many were logged in the diary, and the rest.

    Films match on exact name and year, a null year matching a null year.
    """
    marked = watched.select(USER, *FILM).distinct()
    logged = (diary.select(F.col(USER).alias("_u"), F.col("name").alias("_n"),
                           F.col("year").alias("_y")).distinct()
              .withColumn("_hit", F.lit(1)))
    cond = [marked[USER] == logged["_u"], marked["name"].eqNullSafe(logged["_n"]),
            marked["year"].eqNullSafe(logged["_y"])]
    j = marked.join(logged, cond, "left")
    return (j.groupBy(USER)
            .agg(F.count(F.lit(1)).alias("films"), F.count("_hit").alias("logged"))
            .select(USER, "films", "logged", (F.col("films") - F.col("logged")).alias("unlogged")))


# Reference SQL (DuckDB) over tables registered under their names; the tests
# compare each analysis with it.

PLATFORM_RATING_DISTRIBUTION_SQL = """
SELECT rating, COUNT(*) AS viewings, COUNT(DISTINCT user_id) AS users,
       COUNT(*) / SUM(COUNT(*)) OVER () AS share
FROM diary_entries WHERE watched_date IS NOT NULL AND rating IS NOT NULL GROUP BY rating
"""

FILM_POPULARITY_TOP_SQL = """
WITH f AS (SELECT name, year, COUNT(DISTINCT user_id) AS users, COUNT(*) AS entries
           FROM diary_entries
           WHERE watched_date IS NOT NULL AND name IS NOT NULL AND year IS NOT NULL
           GROUP BY name, year),
     r AS (SELECT *, row_number() OVER (ORDER BY users DESC, entries DESC, name, year) AS rank FROM f)
SELECT CAST(rank AS INTEGER) AS rank, name, year AS release_year, users, entries
FROM r WHERE rank <= 100
"""

FILM_AVERAGE_RATINGS_SQL = """
SELECT name, year AS release_year, COUNT(*) AS ratings, COUNT(DISTINCT user_id) AS users,
       AVG(rating) AS avg_rating
FROM film_ratings WHERE rating IS NOT NULL GROUP BY name, year
"""

USER_LIFETIME_SUMMARY_SQL = """
SELECT user_id, COUNT(*) AS entries, COUNT(watched_date) AS dated_entries,
       COUNT(rating) AS rated_entries, COUNT(DISTINCT watched_date) AS active_days,
       COUNT(DISTINCT CASE WHEN name IS NOT NULL AND year IS NOT NULL THEN (name, year) END)
         AS distinct_films,
       MIN(watched_date) AS first_watched, MAX(watched_date) AS last_watched,
       MIN(logged_at) AS first_logged, MAX(logged_at) AS last_logged
FROM diary_entries GROUP BY user_id
"""

STREAK_LEADERBOARD_SQL = """
WITH days AS (SELECT DISTINCT user_id, watched_date FROM diary_entries
              WHERE watched_date IS NOT NULL),
     g AS (SELECT user_id, watched_date,
                  (watched_date - DATE '1970-01-01')
                  - row_number() OVER (PARTITION BY user_id ORDER BY watched_date) AS grp
           FROM days),
     runs AS (SELECT user_id, COUNT(*) AS days, MIN(watched_date) AS s, MAX(watched_date) AS e
              FROM g GROUP BY user_id, grp),
     best AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY days DESC, s) AS k
              FROM runs),
     ranked AS (SELECT *, row_number() OVER (ORDER BY days DESC, s, user_id) AS rank
                FROM best WHERE k = 1)
SELECT CAST(rank AS INTEGER) AS rank, user_id, CAST(days AS INTEGER) AS days,
       s AS streak_start, e AS streak_end
FROM ranked WHERE rank <= 100
"""

MONTHLY_ACTIVE_USERS_SQL = """
SELECT strftime(watched_date, '%Y-%m') AS month, COUNT(DISTINCT user_id) AS active_users,
       COUNT(*) AS entries
FROM diary_entries WHERE watched_date IS NOT NULL GROUP BY ALL
"""

SIGNUP_COHORT_ACTIVITY_SQL = """
SELECT strftime(m.joined_at, '%Y-%m') AS cohort, strftime(d.watched_date, '%Y-%m') AS month,
       CAST((year(d.watched_date) - year(m.joined_at)) * 12
            + month(d.watched_date) - month(m.joined_at) AS INTEGER) AS months_since,
       COUNT(DISTINCT d.user_id) AS active_users, COUNT(*) AS entries
FROM diary_entries d JOIN members m USING (user_id)
WHERE d.watched_date IS NOT NULL GROUP BY ALL
"""

DUPLICATE_DIARY_ROWS_SQL = """
SELECT user_id, logged_at, name, year, film_link, rating, rewatch, tags, watched_date,
       COUNT(*) AS copies
FROM diary_entries GROUP BY ALL HAVING COUNT(*) >= 2
"""

RATING_TABLE_MISMATCH_SQL = """
WITH d AS (SELECT user_id, name, year, rating,
                  row_number() OVER (PARTITION BY user_id, name, year
                                     ORDER BY watched_date DESC, logged_at DESC, rating DESC) AS k
           FROM diary_entries
           WHERE watched_date IS NOT NULL AND rating IS NOT NULL
             AND name IS NOT NULL AND year IS NOT NULL),
     r AS (SELECT user_id, name, year, MIN(rating) AS ratings_min, MAX(rating) AS ratings_max
           FROM film_ratings WHERE rating IS NOT NULL AND name IS NOT NULL AND year IS NOT NULL
           GROUP BY ALL)
SELECT d.user_id, d.name, d.year AS release_year, d.rating AS diary_rating, r.ratings_min,
       r.ratings_max
FROM d JOIN r USING (user_id, name, year)
WHERE d.k = 1 AND (d.rating <> r.ratings_min OR d.rating <> r.ratings_max)
"""

WATCHED_WITHOUT_DIARY_SQL = """
WITH w AS (SELECT DISTINCT user_id, name, year FROM watched_films),
     l AS (SELECT w.user_id, w.name, w.year,
                  EXISTS (SELECT 1 FROM diary_entries d WHERE d.user_id = w.user_id
                          AND d.name IS NOT DISTINCT FROM w.name
                          AND d.year IS NOT DISTINCT FROM w.year) AS hit
           FROM w)
SELECT user_id, COUNT(*) AS films, COUNT(*) FILTER (WHERE hit) AS logged,
       COUNT(*) FILTER (WHERE NOT hit) AS unlogged
FROM l GROUP BY user_id
"""
