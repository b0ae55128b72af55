"""Films meant by hand-typed titles, and members' ratings against the crowd's."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewlog.plans.base import USER

# Shorter titles are taken as typed: one letter more or less makes another title of them.
LEAST_LETTERS = 5


def _keys(text: Column, year: Column) -> Column:
    """Hashes of a title and of the title without each of its letters, with its year.

    Two titles that one typing error separates share one: a letter too few,
    too many or another one, and two letters that changed places.
    """
    without = F.transform(F.sequence(F.lit(1), F.length(text)),
                          lambda i: F.concat(F.left(text, i - 1), F.substring(text, i + 1, F.length(text))))
    forms = F.when(F.length(text) >= LEAST_LETTERS - 1, F.concat(F.array(text), without)).otherwise(F.array(text))
    return F.array_distinct(F.transform(forms, lambda form: F.xxhash64(form, F.coalesce(year, F.lit(-1)))))


def match_typed_titles(typed: DataFrame, watched: DataFrame) -> DataFrame:
    """The known film that each typed title most likely means.

    ``typed`` has ``typed_name`` and ``release_year``; known films are those
    that members marked as watched.  Returns each distinct typed entry with
    ``matched_name``, the film's exact name, or null where no film of that year is
    within one typing error.  A title as typed comes first, then the fewest
    edits, then the film that most members watched.  Titles are only compared
    where they share a key, so no year is compared all with all.
    """
    plain = F.lower(F.trim("name")).alias("plain")
    known = (watched.where(F.col("name").isNotNull()).groupBy("name", "year").agg(F.count(F.lit(1)).alias("members"))
             .groupBy(plain, "year").agg(F.max(F.struct("members", "name")).alias("best")))
    entries = typed.select("typed_name", "release_year").distinct()
    asked = entries.select("typed_name", "release_year", F.explode(_keys(F.col("typed_name"), F.col("release_year"))).alias("key"))
    listed = known.select("plain", "year", "best", F.explode(_keys(F.col("plain"), F.col("year"))).alias("key"))
    pairs = asked.join(listed, (asked["key"] == listed["key"]) & asked["release_year"].eqNullSafe(listed["year"]))
    edits = F.levenshtein("typed_name", "plain")
    letters = lambda name: F.array_sort(F.split(name, ""))
    likely = (edits == 0) | (F.length("plain") >= LEAST_LETTERS) & (
        (edits == 1) | (edits == 2) & (letters("typed_name") == letters("plain")))
    best = F.struct(edits.alias("edits"), (-F.col("best.members")).alias("rarity"), F.col("best.name").alias("name")).alias("best")
    found = pairs.where(likely).select("typed_name", "release_year", best)
    none = entries.select("typed_name", "release_year", F.lit(None).cast(found.schema["best"].dataType).alias("best"))
    return (found.union(none).groupBy("typed_name", "release_year").agg(F.min("best").alias("best"))
            .select("typed_name", "release_year", F.col("best.name").alias("matched_name")))


def rating_generosity(ratings: DataFrame) -> DataFrame:
    """How each member's ratings compare with what all others gave the same films.

    Several ratings of one film by a member count as their mean.  Films that
    nobody else rated don't count, and a member's own rating never belongs to the
    crowd's.  ``difference`` is positive for generous members.
    """
    own = (ratings.where(F.col("rating").isNotNull()).groupBy(USER, "name", "year").agg(F.avg("rating").alias("own")))
    crowd = own.groupBy("name", "year").agg(F.sum("own").alias("total"), F.count(F.lit(1)).alias("raters")).where("raters > 1")
    same = own["name"].eqNullSafe(crowd["name"]) & own["year"].eqNullSafe(crowd["year"])
    others = (F.col("total") - F.col("own")) / (F.col("raters") - 1)
    return (own.join(crowd, same).groupBy(USER)
            .agg(F.count(F.lit(1)).alias("films"), F.avg("own").alias("own_avg"), F.avg(others).alias("crowd_avg"))
            .withColumn("difference", F.round(F.col("own_avg") - F.col("crowd_avg"), 6)))


# Reference SQL (DuckDB) over tables registered under their names.

RATING_GENEROSITY_SQL = """
WITH own AS (SELECT user_id, name, year, AVG(rating) AS r FROM film_ratings WHERE rating IS NOT NULL GROUP BY ALL),
crowd AS (
  SELECT a.user_id, a.r, (SUM(a.r) OVER film - a.r) / (COUNT(*) OVER film - 1) AS c, COUNT(*) OVER film AS n
  FROM own a WINDOW film AS (PARTITION BY name, year))
SELECT user_id, COUNT(*) AS films, AVG(r) AS own_avg, AVG(c) AS crowd_avg, ROUND(AVG(r) - AVG(c), 6) AS difference
FROM crowd WHERE n > 1 GROUP BY user_id
"""
