"""Recommendations, similar films and favourites on small made-up tables."""

from __future__ import annotations

import datetime as dt
import itertools
import random

from tests.builders import LIST_SCHEMA, RATINGS_SCHEMA, d
from viewlog.plans.favourites import film_fans
from viewlog.plans.recommendations import recommend_films, similar_films

AS_OF = dt.date(2022, 1, 1)


def test_recommends_the_best_unseen_films_from_history_alone(spark):
    rated = [(1, "2021-05-01", "a", 2000, 5.0), (2, "2021-05-01", "a", 2000, 4.5), (2, "2021-05-01", "b", None, 1.0),
             (3, "2021-05-01", "b", None, 1.5), (3, "2023-01-01", "a", 2000, 3.0), (3, "2024-01-01", "a", 2000, 4.0),
             (3, "2022-01-01", "new", 2022, 5.0), (4, "2022-01-01", "a", 2000, 5.0), (1, None, "undated", 1999, 5.0)]
    ratings = spark.createDataFrame([(u, d(day), n, y, "link", r) for u, day, n, y, r in rated], RATINGS_SCHEMA)
    watched = spark.createDataFrame([(1, d("2010-01-01"), None, 1950, "link"), (5, None, "a", 2000, "link")], LIST_SCHEMA)
    found = {tuple(r) for r in recommend_films(ratings, watched, AS_OF).collect()}
    assert found == {(1, 1, "b", None, None), (2, 1, None, 1950, None), (3, 1, "a", 2000, 4.0), (3, 2, None, 1950, None)}
    assert {r["rank"] for r in recommend_films(ratings, watched, AS_OF, films=1).collect()} == {1}
    assert recommend_films(ratings.limit(0), watched.limit(0), AS_OF).count() == 0


def test_similar_films_do_not_depend_on_blocks(spark):
    rng = random.Random(5)
    rows = [(u, dt.date(2024, 1, 1), f"film {f}" if f else None, 2000 if f % 3 else None, "link", rng.randint(1, 10) / 2)
            for u in range(40) for f in range(25) if rng.random() < 0.6 or u == 0]
    ratings = spark.createDataFrame(rows + rows[:9], RATINGS_SCHEMA)
    found = [sorted((tuple(map(str, r[:6])) + (round(r["similarity"], 9),)) for r in similar_films(ratings, films=4, block_films=size).collect())
             for size in (3, 2048)]
    assert found[0] == found[1] and len(found[0]) > 60
    assert similar_films(ratings.limit(0)).count() == 0


def _best_reading(text: str, known: set[str]) -> list[str]:
    """Every way to read a text, tried one by one."""
    parts, readings = text.split(", "), []
    for cuts in itertools.product([False, True], repeat=len(parts) - 1):
        bounds = [0, *[i + 1 for i, cut in enumerate(cuts) if cut], len(parts)]
        sizes = [b - a for a, b in zip(bounds, bounds[1:])]
        titles = [", ".join(parts[a:b]) for a, b in zip(bounds, bounds[1:])]
        if all(n == 1 or t in known for n, t in zip(sizes, titles)):
            readings.append((sum(n for n, t in zip(sizes, titles) if t in known), -sum(t != "" for t in titles), sizes, titles))
    return [t for t in max(readings)[3] if t]


def test_favourites_keep_titles_with_commas_whole(spark):
    known = {"Tide, Frontier and Me", "a, b", "b, c", "c, d", "a, b, c", "d", "a", "e, e"}
    rng = random.Random(3)
    texts = ["Tide, Frontier and Me, Harbor", "", None, ", ", "a, , d", "d, d", "A, b"] + [
        ", ".join(rng.choices(["a", "b", "c", "d", "e", ""], k=rng.randint(1, 7))) for _ in range(150)]
    members = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "user_id bigint, favorite_films string")
    films = spark.createDataFrame([(n,) for n in [*known, None, ""]], "name string")
    expected = {}
    for text in texts:
        for title in set(_best_reading(text, known)) if text else ():
            expected[title] = expected.get(title, 0) + 1
    found = {r["title"]: (r["known"], r["fans"]) for r in film_fans(members, [films, films]).collect()}
    assert found == {title: (title in known, fans) for title, fans in expected.items()}
    assert {r["known"] for r in film_fans(members, [films.limit(0)]).collect()} == {False}
