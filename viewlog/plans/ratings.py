"""Rating analyses: distributions, shares, the normal fit, release years,
decades and eras.

``rated`` arguments accept either the dated diary (viewings) or the ratings
export (films); the ``*_ratings`` variants use the export.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewlog.functions.exprs import (
    ERA_AS_OF_YEAR, ERA_SPAN, decade_label, era_label, month_abbrev, round_half_even,
    star_type, watch_year,
)
from viewlog.operators.densify import densify
from viewlog.operators.scopes import roll_up_years
from viewlog.operators.share import share_of_total
from viewlog.operators.topk import top_k_per_group
from viewlog.plans.base import SCOPE, UK, USER, number_of_entries, rated as rated_diary

# Points of the fitted normal curve and its range in stars.
CURVE_POINTS = 300
CURVE_LO = 0.5
CURVE_HI = 5.0
# Width of a rating bin, which scales the density to expected shares.
BIN_WIDTH = 0.5


def viewings(diary: DataFrame) -> DataFrame:
    """The dated and rated entries; counts per rating hold no others."""
    return rated_diary(diary) if "watched_date" in diary.columns else diary


def _normal_fit(rated: DataFrame) -> list[Column]:
    """Mean and sample standard deviation of a group's ratings."""
    if "entries" not in rated.columns:
        return [F.avg("rating").alias("mu"), F.stddev_samp("rating").alias("sigma")]
    stars, count = F.col("rating"), F.sum("entries")
    total = F.sum(stars * F.col("entries"))
    spread = F.greatest(F.sum(stars * stars * F.col("entries")) - total * total / count, F.lit(0.0))
    # Rounding must not give equal ratings a spread.
    sigma = F.when(count > 1, F.when(F.min(stars) == F.max(stars), 0.0).otherwise(F.sqrt(F.try_divide(spread, count - 1))))
    return [(total / count).alias("mu"), sigma.alias("sigma")]


def _rating_counts(rated: DataFrame) -> DataFrame:
    return (rated.where(F.col("rating").isNotNull())
            .groupBy(USER, "rating").agg(number_of_entries(rated).alias("films")))


def diary_rating_distribution(diary: DataFrame) -> DataFrame:
    """Dated viewings per member and rating value."""
    return _rating_counts(viewings(diary))


def film_rating_distribution(ratings: DataFrame) -> DataFrame:
    """Rated films per member and rating value, from the ratings export."""
    return _rating_counts(ratings)


def half_star_share(diary: DataFrame) -> DataFrame:
    """Percent of a member's rated viewings using a half star versus a whole star."""
    counts = (viewings(diary).groupBy(USER, star_type("rating").alias("type"))
              .agg(number_of_entries(diary).alias("n")))
    return counts.select(USER, "type",
                         round_half_even(share_of_total("n", [USER], 100.0), 1).alias("pct"))


def rating_proportions(rated: DataFrame, min_ratings: int = 10) -> DataFrame:
    """Unrounded share of each rating value among a member's ratings.

    Members with fewer than ``min_ratings`` ratings are left out.
    """
    counts = _rating_counts(rated)
    with_total = counts.withColumn("_total", F.sum("films").over(Window.partitionBy(USER)))
    return (with_total.where(F.col("_total") >= min_ratings)
            .select(USER, "rating", (F.col("films") / F.col("_total")).alias("proportion")))


def rating_normal_curve(rated: DataFrame, points: int = CURVE_POINTS,
                        min_ratings: int = 10) -> DataFrame:
    """Normal curve fitted to a member's ratings, sampled on ``points`` stars values.

    mu is the mean and sigma the sample standard deviation; the density is
    scaled by the half-star bin width and is null when sigma is 0 or null.
    """
    fit = (rated.where(F.col("rating").isNotNull()).groupBy(USER)
           .agg(*_normal_fit(rated), number_of_entries(rated).alias("_n"))
           .where(F.col("_n") >= min_ratings))
    grid = fit.select(USER, "mu", "sigma",
                      F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("i"))
    x = F.lit(CURVE_LO) + F.col("i") * F.lit(CURVE_HI - CURVE_LO) / F.lit(float(points - 1))
    z = (F.col("x") - F.col("mu")) / F.col("sigma")
    density = (F.lit(BIN_WIDTH) * F.exp(-(z * z) / 2.0)
               / (F.col("sigma") * F.lit(math.sqrt(2.0 * math.pi))))
    usable = F.col("sigma").isNotNull() & (F.col("sigma") != 0)
    return (grid.withColumn("x", x)
            .select(USER, F.col("i").cast("int").alias("i"), "x", "mu", "sigma",
                    F.when(usable, density).alias("density")))


def _rated_days(diary: DataFrame) -> DataFrame:
    """Rows with a date, ``rating_sum`` and ``rated``: days of a daily aggregate, or single entries."""
    if "rated" in diary.columns:
        return diary.where(F.col("watched_date").isNotNull() & (F.col("rated") > 0))
    return rated_diary(diary).select(USER, "watched_date", F.col("rating").alias("rating_sum"),
                                     F.lit(1).cast("bigint").alias("rated"))


def avg_rating_by_month(diary: DataFrame, min_films: int = 3, digits: int | None = None) -> DataFrame:
    """Mean rating per month of year and scope; months with fewer than ``min_films`` dropped.

    ``digits`` rounds the mean, half to even; by default it stays as it is.

    Sums are taken per year first and rolled up to all time, which pools a
    month across years.
    """
    yearly = (_rated_days(diary)
              .groupBy(USER, watch_year("watched_date").alias("_y"),
                       F.month("watched_date").alias("month"))
              .agg(F.sum("rating_sum").alias("_s"), F.sum("rated").alias("films")))
    scoped = roll_up_years(yearly, [USER, "month"], "_y", ["_s", "films"], SCOPE)
    mean = F.col("_s") / F.col("films")
    return (scoped.where(F.col("films") >= min_films)
            .select(*UK, "month", month_abbrev("month").alias("month_name"),
                    (mean if digits is None else round_half_even(mean, digits)).alias("avg_rating"),
                    F.col("films").cast("bigint").alias("films")))


def avg_rating_by_watch_year(diary: DataFrame, min_films: int = 10) -> DataFrame:
    """Mean rating per watch year; years with fewer than ``min_films`` ratings dropped."""
    return (_rated_days(diary)
            .groupBy(USER, watch_year("watched_date").alias("watch_year"))
            .agg((F.sum("rating_sum") / F.sum("rated")).alias("avg_rating"), F.sum("rated").alias("films"))
            .where(F.col("films") >= min_films))


def rated_by_release_year(ratings: DataFrame) -> DataFrame:
    """Rated films per release year (rows without a year left out)."""
    return (ratings.where(F.col("year").isNotNull())
            .groupBy(USER, F.col("year").alias("release_year"))
            .agg(F.count(F.lit(1)).alias("films")))


def watched_by_release_year(watched: DataFrame) -> DataFrame:
    """Films marked watched per release year (rows without a year left out)."""
    return rated_by_release_year(watched)


def _year_means(ratings: DataFrame) -> DataFrame:
    return (ratings.where(F.col("year").isNotNull())
            .groupBy(USER, F.col("year").alias("release_year"))
            .agg(F.avg("rating").alias("_mean"), F.count("rating").alias("films")))


def avg_rating_by_release_year(ratings: DataFrame, min_films: int = 3) -> DataFrame:
    """Mean rating per release year; thin years kept with a null mean.

    A member whose every year is thin has no rows.
    """
    means = _year_means(ratings).withColumn(
        "avg_rating", F.when(F.col("films") >= min_films, F.col("_mean")))
    any_mean = F.max(F.col("avg_rating").isNotNull().cast("int")).over(Window.partitionBy(USER))
    return (means.withColumn("_keep", any_mean).where(F.col("_keep") == 1)
            .select(USER, "release_year", "avg_rating", "films"))


def avg_rating_by_release_year_dense(ratings: DataFrame, min_films: int = 3) -> DataFrame:
    """Mean rating (2 decimals) for every year from a member's oldest to newest film.

    Gap years have a null count and mean; thin years a null mean.
    """
    means = _year_means(ratings).select(
        USER, "release_year", "films",
        round_half_even(F.when(F.col("films") >= min_films, F.col("_mean")), 2).alias("avg_rating"))
    dense = densify(means, [USER], "release_year", ["avg_rating", "films"],
                    F.min("release_year"), F.max("release_year"))
    return dense.select(USER, "release_year", "avg_rating", "films")


def films_by_decade(ratings: DataFrame) -> DataFrame:
    """Rated films per release decade; unknown years form a null decade."""
    return (ratings.groupBy(USER, decade_label("year").alias("decade"))
            .agg(F.count(F.lit(1)).alias("films")))


def _decade_means(ratings: DataFrame, min_films: int) -> DataFrame:
    return (ratings.groupBy(USER, decade_label("year").alias("decade"))
            .agg(F.avg("rating").alias("avg_rating"), F.count("rating").alias("films"))
            .where(F.col("films") >= min_films))


def avg_rating_by_decade(ratings: DataFrame, min_films: int = 20) -> DataFrame:
    """Mean rating per release decade with at least ``min_films`` ratings."""
    return _decade_means(ratings, min_films)


def top_decades(ratings: DataFrame, k: int = 5, min_films: int = 20) -> DataFrame:
    """A member's ``k`` best-rated decades, ranked on the unrounded mean."""
    ranked = top_k_per_group(_decade_means(ratings, min_films), [USER],
                             [F.col("avg_rating").desc(), F.col("decade").asc_nulls_last()], k)
    return ranked.select(USER, F.col("rank").cast("int").alias("rank"), "decade",
                         round_half_even("avg_rating", 2).alias("avg_rating"), "films")


def era_share(ratings: DataFrame, as_of_year: int = ERA_AS_OF_YEAR, span: int = ERA_SPAN) -> DataFrame:
    """Percent of a member's rated films from the last ``span`` years versus earlier."""
    counts = (ratings.groupBy(USER, era_label("year", as_of_year, span).alias("era"))
              .agg(F.count(F.lit(1)).alias("n")))
    return counts.select(USER, "era",
                         round_half_even(share_of_total("n", [USER], 100.0), 1).alias("pct"))


def avg_rating_by_era(ratings: DataFrame, as_of_year: int = ERA_AS_OF_YEAR,
                      span: int = ERA_SPAN) -> DataFrame:
    """Mean rating (2 decimals) of recent versus older films."""
    return (ratings.groupBy(USER, era_label("year", as_of_year, span).alias("era"))
            .agg(round_half_even(F.avg("rating"), 2).alias("avg_rating")))



# Reference SQL (DuckDB) over tables registered under their names; the tests
# compare each analysis with it.

DIARY_RATING_DISTRIBUTION_SQL = """
SELECT user_id, rating, COUNT(*) AS films FROM diary_entries
WHERE watched_date IS NOT NULL AND rating IS NOT NULL GROUP BY ALL
"""

FILM_RATING_DISTRIBUTION_SQL = """
SELECT user_id, rating, COUNT(*) AS films FROM film_ratings WHERE rating IS NOT NULL GROUP BY ALL
"""

HALF_STAR_SHARE_SQL = """
WITH r AS (SELECT user_id, CASE WHEN rating % 1 <> 0 THEN 'Half star' ELSE 'Full star' END AS type
           FROM diary_entries WHERE watched_date IS NOT NULL AND rating IS NOT NULL),
     c AS (SELECT user_id, type, COUNT(*) AS n FROM r GROUP BY user_id, type)
SELECT user_id, type,
       round_even(100.0 * n / SUM(n) OVER (PARTITION BY user_id) * 10, 0) / 10 AS pct
FROM c
"""


def _proportions_sql(source: str, minimum: int) -> str:
    return f"""
WITH r AS ({source}),
     c AS (SELECT user_id, rating, COUNT(*) AS n FROM r GROUP BY ALL),
     t AS (SELECT user_id, SUM(n) AS total FROM c GROUP BY ALL HAVING SUM(n) >= {minimum})
SELECT c.user_id, c.rating, c.n / t.total AS proportion FROM c JOIN t USING (user_id)
"""


_RATED_DIARY = ("SELECT user_id, rating FROM diary_entries "
                "WHERE watched_date IS NOT NULL AND rating IS NOT NULL")
_RATED_EXPORT = "SELECT user_id, rating FROM film_ratings WHERE rating IS NOT NULL"

RATING_PROPORTIONS_SQL = _proportions_sql(_RATED_DIARY, 10)
RATING_PROPORTIONS_RATINGS_SQL = _proportions_sql(_RATED_EXPORT, 1)


def _curve_sql(source: str, minimum: int) -> str:
    return f"""
WITH r AS ({source}),
     fit AS (SELECT user_id, AVG(rating) AS mu, stddev_samp(rating) AS sigma FROM r
             GROUP BY ALL HAVING COUNT(*) >= {minimum}),
     g AS (SELECT CAST(range AS INTEGER) AS i FROM range(0, 300))
SELECT user_id, i, 0.5 + i * 4.5 / 299 AS x, mu, sigma,
       CASE WHEN sigma IS NOT NULL AND sigma <> 0 THEN
         0.5 * exp(-(((0.5 + i * 4.5 / 299) - mu) / sigma) * (((0.5 + i * 4.5 / 299) - mu) / sigma)
                   / 2) / (sigma * sqrt(2 * pi()))
       END AS density
FROM fit CROSS JOIN g
"""


RATING_NORMAL_CURVE_SQL = _curve_sql(_RATED_DIARY, 10)
RATING_NORMAL_CURVE_RATINGS_SQL = _curve_sql(_RATED_EXPORT, 1)

AVG_RATING_BY_MONTH_SQL = """
WITH r AS (SELECT user_id, 'all-time' AS scope, watched_date, rating FROM diary_entries
           WHERE watched_date IS NOT NULL AND rating IS NOT NULL
           UNION ALL
           SELECT user_id, CAST(year(watched_date) AS VARCHAR), watched_date, rating
           FROM diary_entries WHERE watched_date IS NOT NULL AND rating IS NOT NULL)
SELECT user_id, scope, CAST(month(watched_date) AS INTEGER) AS month,
       strftime(make_date(2000, month(watched_date), 1), '%b') AS month_name,
       AVG(rating) AS avg_rating, COUNT(*) AS films
FROM r GROUP BY user_id, scope, month(watched_date) HAVING COUNT(*) >= 3
"""

AVG_RATING_BY_WATCH_YEAR_SQL = """
SELECT user_id, CAST(year(watched_date) AS INTEGER) AS watch_year, AVG(rating) AS avg_rating,
       COUNT(*) AS films
FROM diary_entries WHERE watched_date IS NOT NULL AND rating IS NOT NULL
GROUP BY ALL HAVING COUNT(*) >= 10
"""

RATED_BY_RELEASE_YEAR_SQL = """
SELECT user_id, year AS release_year, COUNT(*) AS films FROM film_ratings
WHERE year IS NOT NULL GROUP BY ALL
"""

WATCHED_BY_RELEASE_YEAR_SQL = """
SELECT user_id, year AS release_year, COUNT(*) AS films FROM watched_films
WHERE year IS NOT NULL GROUP BY ALL
"""

AVG_RATING_BY_RELEASE_YEAR_SQL = """
WITH y AS (SELECT user_id, year AS release_year, COUNT(rating) AS films,
                  CASE WHEN COUNT(rating) >= 3 THEN AVG(rating) END AS avg_rating
           FROM film_ratings WHERE year IS NOT NULL GROUP BY ALL)
SELECT user_id, release_year, avg_rating, films FROM y
WHERE user_id IN (SELECT user_id FROM y WHERE avg_rating IS NOT NULL)
"""

AVG_RATING_BY_RELEASE_YEAR_DENSE_SQL = """
WITH y AS (SELECT user_id, year AS release_year, COUNT(rating) AS films,
                  CASE WHEN COUNT(rating) >= 3 THEN round_even(AVG(rating) * 100, 0) / 100 END
                    AS avg_rating
           FROM film_ratings WHERE year IS NOT NULL GROUP BY ALL),
     b AS (SELECT user_id, MIN(release_year) AS lo, MAX(release_year) AS hi FROM y GROUP BY ALL),
     s AS (SELECT user_id, CAST(unnest(generate_series(lo, hi)) AS INTEGER) AS release_year FROM b)
SELECT s.user_id, s.release_year, y.avg_rating, y.films
FROM s LEFT JOIN y USING (user_id, release_year)
"""

_DECADE = "CAST(year - year % 10 AS VARCHAR) || 's'"

FILMS_BY_DECADE_SQL = f"""
SELECT user_id, {_DECADE} AS decade, COUNT(*) AS films FROM film_ratings GROUP BY ALL
"""

AVG_RATING_BY_DECADE_SQL = f"""
SELECT user_id, {_DECADE} AS decade, AVG(rating) AS avg_rating, COUNT(rating) AS films
FROM film_ratings GROUP BY ALL HAVING COUNT(rating) >= 20
"""

TOP_DECADES_SQL = f"""
WITH d AS (SELECT user_id, {_DECADE} AS decade, AVG(rating) AS m, COUNT(rating) AS films
           FROM film_ratings GROUP BY ALL HAVING COUNT(rating) >= 20),
     r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY m DESC, decade ASC NULLS LAST)
                 AS rank FROM d)
SELECT user_id, CAST(rank AS INTEGER) AS rank, decade, round_even(m * 100, 0) / 100 AS avg_rating,
       films
FROM r WHERE rank <= 5
"""

_ERA = "CASE WHEN year >= 2021 THEN 'Last 5 years' ELSE '5+ years ago' END"

ERA_SHARE_SQL = f"""
WITH c AS (SELECT user_id, {_ERA} AS era, COUNT(*) AS n FROM film_ratings GROUP BY 1, 2)
SELECT user_id, era,
       round_even(100.0 * n / SUM(n) OVER (PARTITION BY user_id) * 10, 0) / 10 AS pct
FROM c
"""

AVG_RATING_BY_ERA_SQL = f"""
SELECT user_id, {_ERA} AS era, round_even(AVG(rating) * 100, 0) / 100 AS avg_rating
FROM film_ratings GROUP BY ALL
"""
