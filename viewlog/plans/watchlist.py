"""What becomes of watchlists, and what their owners may think of the films."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewlog.plans.base import USER

FILM = ["name", "year"]

# Ratings worth of doubt about a film's and a member's deviation from the mean.
FILM_DOUBT = 5.0
MEMBER_DOUBT = 3.0

LOWEST_RATING, HIGHEST_RATING = 0.5, 5.0


def _same(keys: list[str]) -> Column:
    """Join condition with a side from :func:`_keyed`; a null title or year matches null."""
    return reduce(Column.__and__, [F.col(key).eqNullSafe(F.col(f"_{key}")) for key in keys])


def _keyed(df: DataFrame, keys: list[str]) -> DataFrame:
    """``df`` with its keys renamed for a join that keeps the other side's."""
    return df.withColumnsRenamed({key: f"_{key}" for key in keys})


def watchlist_conversion(watchlist: DataFrame, watched: DataFrame) -> DataFrame:
    """Per member: watchlist films never watched, watched before or after listing, and the wait.

    Each film counts once, by its earliest dates; ``undated`` are watched
    films that lack either date.
    """
    keys = [USER, *FILM]
    listed = watchlist.groupBy(*keys).agg(F.min("date").alias("listed"))
    seen = _keyed(watched.groupBy(*keys).agg(F.min("date").alias("seen"), F.lit(True).alias("hit")), keys)
    films = listed.join(seen, _same(keys), "left")
    wait = F.date_diff("seen", "listed")
    hit = F.col("hit").isNotNull()
    return films.groupBy(USER).agg(
        F.count(F.lit(1)).alias("films"),
        F.count_if(~hit).alias("unwatched"),
        F.count_if(hit & wait.isNull()).alias("undated"),
        F.count_if(wait < 0).alias("seen_before"),
        F.count_if(wait >= 0).alias("watched_later"),
        F.median(F.when(wait >= 0, wait)).alias("median_wait_days"))


def _deviation(rows: DataFrame, keys: list[str], rest: Column, doubt: float, out: str) -> DataFrame:
    """Mean of ``rest`` per key, drawn towards 0 where few ratings support it."""
    return rows.groupBy(*keys).agg((F.sum(rest) / (F.count(F.lit(1)) + F.lit(doubt))).alias(out))


def rate_watchlist(ratings: DataFrame, watchlist: DataFrame, watched: DataFrame) -> DataFrame:
    """Predicted rating of every watchlist film, with the unseen ones in order.

    A prediction is the overall mean plus how far the film usually lies from
    its raters' means plus how far the member usually lies from the films'
    level, each drawn towards 0 where ratings are few.  Ratings of films on
    the rater's own watchlist are not learned from, so ``own_rating`` can
    judge the prediction.
    """
    keys = [USER, *FILM]
    listed = watchlist.select(*keys).distinct()
    given = ratings.where(F.col("rating").isNotNull())
    on_list = _keyed(listed, keys)
    learned = given.join(on_list, _same(keys), "left_anti").select(*keys, "rating")

    overall = learned.agg(F.coalesce(F.avg("rating"), F.lit((LOWEST_RATING + HIGHEST_RATING) / 2))).scalar()
    own_mean = learned.groupBy(USER).agg(F.avg("rating").alias("own_mean"))
    films = _keyed(_deviation(learned.join(own_mean, USER), FILM, F.col("rating") - F.col("own_mean"),
                              FILM_DOUBT, "film_level"), FILM)
    levelled = learned.join(films, _same(FILM))
    members = _deviation(levelled.withColumn("mean", overall), [USER],
                         F.col("rating") - F.col("film_level") - F.col("mean"), MEMBER_DOUBT, "member_level")

    own = _keyed(given.groupBy(*keys).agg(F.max(F.struct("rated_on", "rating")).alias("latest")), keys)
    seen = _keyed(watched.select(*keys).distinct().withColumn("hit", F.lit(True)), keys)
    rows = listed.join(own, _same(keys), "left").select(
        *keys, F.col("latest.rating").alias("own_rating"))
    rows = rows.join(seen, _same(keys), "left").select(
        *keys, "own_rating", F.col("hit").isNotNull().alias("seen"))
    rows = rows.join(films, _same(FILM), "left").join(members, USER, "left")
    guess = overall + F.coalesce("film_level", F.lit(0.0)) + F.coalesce("member_level", F.lit(0.0))
    predicted = rows.withColumn(
        "predicted_rating", F.greatest(F.lit(LOWEST_RATING), F.least(F.lit(HIGHEST_RATING), guess)))
    order = Window.partitionBy(USER, "seen").orderBy(
        F.col("predicted_rating").desc(), F.col("name").asc_nulls_last(), F.col("year").asc_nulls_last())
    return predicted.select(USER, "name", F.col("year").alias("release_year"), "predicted_rating", "own_rating",
                            "seen", F.when(~F.col("seen"), F.row_number().over(order)).alias("rank"))


# Reference SQL (DuckDB) over tables registered under their names; the tests
# compare the analysis with it.

WATCHLIST_CONVERSION_SQL = """
WITH l AS (SELECT user_id, name, year, MIN(date) AS listed FROM watchlist_entries GROUP BY ALL),
     w AS (SELECT user_id, name, year, MIN(date) AS seen, TRUE AS hit FROM watched_films GROUP BY ALL),
     f AS (SELECT l.user_id, w.hit, w.seen - l.listed AS wait
           FROM l LEFT JOIN w ON w.user_id = l.user_id AND w.name IS NOT DISTINCT FROM l.name
                             AND w.year IS NOT DISTINCT FROM l.year)
SELECT user_id, COUNT(*) AS films, COUNT(*) FILTER (WHERE hit IS NULL) AS unwatched,
       COUNT(*) FILTER (WHERE hit AND wait IS NULL) AS undated,
       COUNT(*) FILTER (WHERE wait < 0) AS seen_before,
       COUNT(*) FILTER (WHERE wait >= 0) AS watched_later,
       median(wait) FILTER (WHERE wait >= 0) AS median_wait_days
FROM f GROUP BY user_id
"""
