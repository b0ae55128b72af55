"""Film identities agreed on by everyone's exports.

All exports name a film's page by its link, so a missing title or mistyped
release year in one entry can be restored from the other rows of that page.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewlog.plans.base import USER

PAGE = "film_link"


def _most_frequent(counted: DataFrame, column: str) -> DataFrame:
    """Per page, the value of ``column`` on most rows; ties take the smaller value."""
    votes = (counted.where(F.col(column).isNotNull())
             .groupBy(PAGE, column).agg(F.sum("rows").alias("_n")))
    return (votes.groupBy(PAGE)
            .agg(F.min(F.struct((-F.col("_n")).alias("n"), F.col(column).alias("value"))).alias("_best"))
            .select(PAGE, F.col("_best.value").alias(f"page_{column}")))


def film_pages(tables: list[DataFrame]) -> DataFrame:
    """Title and release year of every film page, by majority over all tables' rows.

    Rows are counted per page, title and year before anything is compared, so
    a page that most members logged arrives as a few counted rows.
    """
    rows = reduce(DataFrame.unionByName, [t.select(PAGE, "name", "year") for t in tables])
    counted = rows.where(F.col(PAGE).isNotNull()).groupBy(PAGE, "name", "year").agg(F.count(F.lit(1)).alias("rows"))
    return _most_frequent(counted, "name").join(_most_frequent(counted, "year"), PAGE, "full")


def repair_film_identities(diary: DataFrame, others: list[DataFrame]) -> DataFrame:
    """Every diary entry with its page's title and release year.

    ``repaired`` marks entries whose own title or year differed.  An entry
    without a link belongs to no page and keeps its own values.
    """
    joined = diary.join(film_pages([diary, *others]), PAGE, "left")
    name, year = [F.when(F.col(PAGE).isNull(), F.col(c)).otherwise(F.col(f"page_{c}")) for c in ("name", "year")]
    same = name.eqNullSafe(F.col("name")) & year.eqNullSafe(F.col("year"))
    return joined.select(USER, "logged_at", PAGE, name.alias("name"), year.alias("release_year"),
                         "rating", "watched_date", (~same).alias("repaired"))


# Reference SQL (DuckDB) over tables registered under their names; the tests
# compare the analysis with it.

REPAIR_FILM_IDENTITIES_SQL = """
WITH everything AS (
  SELECT film_link, name, year FROM diary_entries
  UNION ALL SELECT film_link, name, year FROM film_ratings
  UNION ALL SELECT film_link, name, year FROM watched_films
  UNION ALL SELECT film_link, name, year FROM watchlist_entries),
titles AS (
  SELECT film_link, name, row_number() OVER (PARTITION BY film_link ORDER BY COUNT(*) DESC, name) AS k
  FROM everything WHERE name IS NOT NULL GROUP BY film_link, name),
years AS (
  SELECT film_link, year, row_number() OVER (PARTITION BY film_link ORDER BY COUNT(*) DESC, year) AS k
  FROM everything WHERE year IS NOT NULL GROUP BY film_link, year)
SELECT d.user_id, d.logged_at, d.film_link, t.name, y.year AS release_year, d.rating, d.watched_date,
       t.name IS DISTINCT FROM d.name OR y.year IS DISTINCT FROM d.year AS repaired
FROM diary_entries d
LEFT JOIN titles t ON t.film_link = d.film_link AND t.k = 1
LEFT JOIN years y ON y.film_link = d.film_link AND y.k = 1
"""
