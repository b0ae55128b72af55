"""Films a member may like next: recommendations and films that are rated alike."""

from __future__ import annotations

import datetime as dt
import sys
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewlog.operators.numbering import numbered
from viewlog.plans.base import USER
from viewlog.session import stored

# A rating of at least this many stars says that the film was liked.
LIKED = 4.0
# Days after which a viewing counts for 1/e in a film's popularity.
MEMORY_DAYS = 730
# Ratings worth of doubt about the share of members who like a film.
DOUBT = 5

# Films of one block are compared with another's in one task, which holds a matrix of this many rows and columns.
BLOCK_FILMS = 2048
LEAST_COMMON_USERS = 5
LEAST_SIMILARITY = 0.01

# Ship this module's Python code to executors with the tasks, so workers need
# no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _film() -> Column:
    """A film by its exact title and year; as one value, a missing part equals a missing part."""
    return F.struct("name", "year").alias("film")


def _film_order() -> list[Column]:
    return [F.col("film.name").asc_nulls_last(), F.col("film.year").asc_nulls_last()]


def recommend_films(ratings: DataFrame, watched: DataFrame, as_of: dt.date, films: int = 10) -> DataFrame:
    """The best films that each member hadn't seen on ``as_of``, and how they rated them later.

    A film's worth is its recent popularity times the share of its ratings that
    are good, both from what came before ``as_of``.  Each member with a history gets
    the first films of that order that aren't in it.  Whoever has seen n films finds
    them among the first n + ``films``, so only as many are looked at.
    """
    day = F.lit(as_of)
    rows = (ratings.select(USER, _film(), F.col("rated_on").alias("date"), "rating")
            .union(watched.select(USER, _film(), "date", F.lit(None).cast("double"))).where(F.col("date") < day))
    seen = stored(rows.groupBy(USER, "film").agg(F.min("date").alias("date"), F.max("rating").alias("rating")), "seen-films")
    usual = seen.agg(F.avg((F.col("rating") >= LIKED).cast("int"))).first()[0] or 0.0
    popularity = F.sum(F.exp(-F.date_diff(day, "date") / MEMORY_DAYS))
    share = (F.count_if(F.col("rating") >= LIKED) + DOUBT * usual) / (F.count("rating") + DOUBT)
    worth = seen.groupBy("film").agg(F.round(popularity * share, 9).alias("worth"))
    order = numbered(worth, [F.col("worth").desc(), *_film_order()], "place").select("film", "place")

    known = seen.join(order, "film").select(USER, "place")
    nearest = (seen.groupBy(USER).agg(F.count(F.lit(1)).alias("n"))
               .select(USER, F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("n") + films)).alias("place")))
    unseen = nearest.join(known, [USER, "place"], "left_anti").join(order, "place")
    best = (unseen.withColumn("rank", F.row_number().over(Window.partitionBy(USER).orderBy("place")))
            .where(F.col("rank") <= films))
    later = (ratings.where(F.col("rated_on") >= day).groupBy(USER, _film()).agg(F.max("rating").alias("later_rating")))
    return (best.join(later, [USER, "film"], "left")
            .select(USER, "rank", F.col("film.name").alias("name"), F.col("film.year").alias("release_year"), "later_rating"))


def _most_alike(blocks: int, size: int, films: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Adds up two blocks' products member by member and yields each film's most similar ones.

    Rows come sorted by pair of blocks, so a task holds one pair's sums at a time.
    """
    def best(pair: tuple[int, int], products: np.ndarray, common: np.ndarray) -> Iterator[pd.DataFrame]:
        enough = (common >= LEAST_COMMON_USERS) & (products >= LEAST_SIMILARITY)
        if pair[0] == pair[1]:
            np.fill_diagonal(enough, False)  # a film isn't similar to itself
        row, column = np.nonzero(enough)
        alike, users = products[row, column], common[row, column]
        row, column = row * blocks + pair[0], column * blocks + pair[1]
        for film, other in [(row, column)] + ([(column, row)] if pair[0] != pair[1] else []):
            order = np.lexsort((other, -alike.round(9), film))
            ordered = film[order]
            rank = np.arange(len(order)) - np.searchsorted(ordered, ordered)
            top = order[rank < films]
            yield pd.DataFrame({"film_id": film[top], "other_id": other[top], "common_users": users[top], "similarity": alike[top]})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pair = None
        for batch in batches:
            for block, other_block, places, values, other_places, other_values in batch.itertuples(index=False):
                if (block, other_block) != pair:
                    if pair:
                        yield from best(pair, products, common)
                    pair = (block, other_block)
                    products, common = np.zeros((size, size)), np.zeros((size, size), np.int64)
                cells = np.ix_(places, other_places)
                products[cells] += np.outer(values, other_values)
                common[cells] += 1
        if pair:
            yield from best(pair, products, common)

    return run


def similar_films(ratings: DataFrame, films: int = 10, block_films: int = BLOCK_FILMS) -> DataFrame:
    """The films that members rate most like each film, with how many rated both.

    Ratings count as deviations from the member's mean; similarity is the cosine
    of two films' deviations.  Films are dealt into blocks, and each pair of
    blocks adds up its members' products in one task, so the pairs of films that a
    busy member rated are never listed.  Films with too few raters to be in any
    result are left out first, which loses nothing.
    """
    own = ratings.where(F.col("rating").isNotNull()).groupBy(USER, _film()).agg(F.avg("rating").alias("own"))
    own = stored(own, "film-ratings")
    usual = own.groupBy(USER).agg(F.avg("own").alias("usual"))
    deviations = own.join(usual, USER).select(USER, "film", (F.col("own") - F.col("usual")).alias("deviation"))
    rated = (deviations.groupBy("film").agg(F.count(F.lit(1)).alias("raters"), F.sqrt(F.sum(F.pow("deviation", F.lit(2)))).alias("norm"))
             .where((F.col("raters") >= LEAST_COMMON_USERS) & (F.col("norm") > 1e-9)))
    catalogue = numbered(rated, _film_order(), "number").select("film", "norm", (F.col("number") - 1).alias("film_id"))
    blocks = max(1, -(-catalogue.count() // block_films))

    entry = F.struct((F.expr(f"film_id div {blocks}")).cast("int").alias("place"), (F.col("deviation") / F.col("norm")).alias("value"))
    vectors = (deviations.join(catalogue, "film").groupBy(USER, (F.col("film_id") % blocks).cast("int").alias("block"))
               .agg(F.collect_list(entry).alias("entries"))
               .select(USER, "block", F.col("entries.place").alias("places"), F.col("entries.value").alias("values")))
    vectors = stored(vectors, "film-vectors")
    others = vectors.select(USER, *[F.col(c).alias(f"other_{c}") for c in ("block", "places", "values")])
    pairs = (vectors.join(others, USER).where("block <= other_block").drop(USER)
             .select("block", "other_block", "places", "values", "other_places", "other_values")
             .repartition(blocks * (blocks + 1) // 2, "block", "other_block").sortWithinPartitions("block", "other_block"))
    alike = pairs.mapInPandas(_most_alike(blocks, block_films, films),
                              "film_id bigint, other_id bigint, common_users bigint, similarity double")
    order = Window.partitionBy("film_id").orderBy(F.round("similarity", 9).desc(), "other_id")
    best = alike.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= films)
    named = lambda key, name, year: catalogue.select(
        F.col("film_id").alias(key), F.col("film.name").alias(name), F.col("film.year").alias(year))
    return (best.join(named("film_id", "name", "release_year"), "film_id").join(named("other_id", "similar_name", "similar_year"), "other_id")
            .select("name", "release_year", "rank", "similar_name", "similar_year", "common_users", "similarity"))


# Reference SQL (DuckDB) over tables registered under their names.

SIMILAR_FILMS_SQL = """
WITH own AS (SELECT user_id, name, year, AVG(rating) AS r FROM film_ratings WHERE rating IS NOT NULL GROUP BY ALL),
dev AS (SELECT user_id, name, year, r - AVG(r) OVER (PARTITION BY user_id) AS d FROM own),
norm AS (SELECT name, year, SUM(d * d) AS s FROM dev GROUP BY ALL),
film AS (SELECT *, ROW_NUMBER() OVER (ORDER BY name NULLS LAST, year NULLS LAST) AS id FROM norm),
v AS (SELECT user_id, id, d, s FROM dev JOIN film ON dev.name IS NOT DISTINCT FROM film.name AND dev.year IS NOT DISTINCT FROM film.year),
pair AS (
  SELECT a.id AS a, b.id AS b, COUNT(*) AS common_users, SUM(a.d * b.d) / SQRT(ANY_VALUE(a.s) * ANY_VALUE(b.s)) AS similarity
  FROM v a JOIN v b ON a.user_id = b.user_id AND a.id <> b.id WHERE a.s > 1e-18 AND b.s > 1e-18 GROUP BY ALL
  HAVING common_users >= 5 AND similarity >= 0.01),
ranked AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY a ORDER BY ROUND(similarity, 9) DESC, b) AS rank FROM pair)
SELECT x.name, x.year AS release_year, CAST(rank AS INTEGER) AS rank, y.name AS similar_name, y.year AS similar_year, common_users, similarity
FROM ranked JOIN film x ON x.id = a JOIN film y ON y.id = b WHERE rank <= 10
"""
