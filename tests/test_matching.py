"""Hand-typed titles and members' generosity on small made-up films."""

from __future__ import annotations

from viewlog.plans.matching import match_typed_titles, rating_generosity


def test_typed_titles_find_the_film_meant(spark):
    watched = [(u, n, y) for u, n, y in [
        (1, "Harbor Lights", 1999), (1, "Harbor Nights", 1999), (2, "Harbor Nights", 1999), (3, "HARBOR NIGHTS", 1999),
        (1, " Up ", 2001), (1, "Tide", None), (1, None, 1999), (1, "Harbor Lights", 2005)]]
    known = spark.createDataFrame(watched, "user_id bigint, name string, year int")
    expected = {("harbor lights", 1999): "Harbor Lights",  # as typed, though the other film is commoner
                ("harbor nigths", 1999): "Harbor Nights", ("harbor nnights", 1999): "Harbor Nights",
                ("harbr nights", 1999): "Harbor Nights", ("harbor mights", 1999): "Harbor Nights",
                ("harbor nights", 2005): "Harbor Lights", ("harbor nights", None): None, ("harbor xxghts", 1999): None,
                ("up", 2001): " Up ", ("u", 2001): None, ("tide", None): "Tide", ("tidy", None): None, ("", 1999): None, (None, 1999): None}
    typed = spark.createDataFrame([*expected, *expected], "typed_name string, release_year int")
    found = match_typed_titles(typed, known).collect()
    assert len(found) == len(expected)
    assert {(r["typed_name"], r["release_year"]): r["matched_name"] for r in found} == expected
    assert {r["matched_name"] for r in match_typed_titles(typed, known.limit(0)).collect()} == {None}


def test_generosity_leaves_out_own_ratings_and_unshared_films(spark):
    rows = [(1, "a", 2000, 4.0), (1, "b", None, 3.0), (1, "only mine", 1990, 5.0), (2, "a", 2000, 3.0), (2, "b", None, 2.0),
            (2, "b", None, 4.0), (3, "a", 2000, None), (4, "c", 2000, 1.0)]
    found = rating_generosity(spark.createDataFrame(rows, "user_id bigint, name string, year int, rating double")).collect()
    assert {tuple(r) for r in found} == {(1, 2, 3.5, 3.0, 0.5), (2, 2, 3.0, 3.5, -0.5)}
