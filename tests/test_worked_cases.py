"""Results worked out by hand for small made-up members and films."""

from __future__ import annotations

import datetime as dt

from tests.builders import DIARY_SCHEMA, LIST_SCHEMA, d, diary, ratings, rows_of
from viewlog.plans import platform, ratings as rt, summary


def listed(spark, rows):
    """Watched films from rows of (user_id, name, year)."""
    return spark.createDataFrame([(u, None, n, y, "link") for u, n, y in rows], LIST_SCHEMA)


def test_years_with_dated_entries(spark):
    entries = diary(spark, [(1, "A", 2000, "2023-12-31", None), (1, "A", 2000, "2023-01-01", 3.0), (1, None, None, "2024-01-01", None),
                            (2, "B", 2000, None, 4.0)])
    assert rows_of(summary.active_years(entries), "user_id", "watch_year") == [(1, 2023), (1, 2024)]


def test_means_of_watch_years_need_ten_ratings(spark):
    ten = [(1, "A", 2000, "2023-05-01", 4.0)] * 9 + [(1, "B", 2000, "2023-06-01", 1.5)]
    nine = [(1, "A", 2000, "2024-05-01", 5.0)] * 9 + [(1, "A", 2000, "2024-05-01", None), (1, "A", 2000, None, 5.0)]
    found = rt.avg_rating_by_watch_year(diary(spark, ten + nine))
    assert rows_of(found, "user_id", "watch_year", "avg_rating", "films") == [(1, 2023, 3.75, 10)]


def test_means_of_recent_and_older_films(spark):
    films = ratings(spark, [(1, "A", 2021, 4.0), (1, "B", 2026, 3.5), (1, "C", 2020, 1.0), (1, "D", None, 1.5), (1, "E", 1950, 1.5),
                            (2, "A", 2020, None)])
    found = rt.avg_rating_by_era(films, as_of_year=2026)
    assert rows_of(found, "user_id", "era", "avg_rating") == [
        (1, "5+ years ago", 1.33), (1, "Last 5 years", 3.75), (2, "5+ years ago", None)]


def test_best_rated_decades(spark):
    """Six decades qualify, one has a rating too few, and films without a year tie with the 1990s."""
    means = {1950: 1.0, 1960: 4.0, 1970: 3.0, 1980: 2.0, 1990: 3.5, None: 3.5}
    rows = [(1, f"film {n}", year and year + n % 10, mean) for year, mean in means.items() for n in range(20)]
    rows += [(1, f"film {n}", 2001, 5.0) for n in range(19)] + [(1, "unrated", 2001, None)]
    found = rt.top_decades(ratings(spark, rows))
    assert rows_of(found, "rank", "decade", "avg_rating", "films") == [
        (1, "1960s", 4.0, 20), (2, "1990s", 3.5, 20), (3, None, 3.5, 20), (4, "1970s", 3.0, 20), (5, "1980s", 2.0, 20)]


def test_shares_and_counts_of_star_ratings(spark):
    films = ratings(spark, [(1, "A", 2000, 4.0), (1, "A", 2000, 4.0), (1, "B", None, 4.0), (1, "C", 2000, 0.5), (1, "D", 2000, None)])
    assert rows_of(rt.film_rating_distribution(films), "user_id", "rating", "films") == [(1, 0.5, 1), (1, 4.0, 3)]
    assert rows_of(rt.rating_proportions(films, min_ratings=4), "rating", "proportion") == [(0.5, 0.25), (4.0, 0.75)]
    assert rt.rating_proportions(films, min_ratings=5).count() == 0


def test_watched_films_per_release_year(spark):
    found = rt.watched_by_release_year(listed(spark, [(1, "A", 1999), (1, "A", 1999), (1, "B", 2001), (1, "C", None), (2, "C", None)]))
    assert rows_of(found, "user_id", "release_year", "films") == [(1, 1999, 2), (1, 2001, 1)]


def test_film_means_tell_spellings_apart(spark):
    found = platform.film_average_ratings(ratings(spark, [
        (1, "Up", 2009, 4.0), (1, "Up", 2009, 3.0), (2, "Up", 2009, 3.0), (2, "up", 2009, 1.0), (1, "Up", None, 2.0), (2, "Up", None, 5.0),
        (3, "Up", 2009, None)]))
    assert rows_of(found, "name", "release_year", "ratings", "users", "avg_rating") == [
        ("Up", 2009, 3, 2, 10 / 3), ("Up", None, 2, 2, 3.5), ("up", 2009, 1, 1, 1.0)]


def test_film_popularity_order(spark):
    """Members count first, then entries, then name and year; undated and unnamed entries don't count."""
    day = "2024-01-05"
    found = platform.film_popularity_top(diary(spark, [
        (1, "Z", 2000, day, None), (2, "Z", 2000, day, None), *[(1, "A", 2000, day, None)] * 5, (1, "B", 2001, day, None),
        (1, "B", 1999, day, None), (3, "Z", 2000, None, None), (3, "B", None, day, None), (3, None, 1999, day, None)]))
    assert rows_of(found, "rank", "name", "release_year", "users", "entries") == [
        (1, "Z", 2000, 2, 2), (2, "A", 2000, 1, 5), (3, "B", 1999, 1, 1), (4, "B", 2001, 1, 1)]


def test_streak_leaders(spark):
    """Member 1 has two runs of two days, the first of them over a year's end; member 3 ties but began later."""
    days = {1: ["2023-12-31", "2024-01-01", "2024-03-01", "2024-03-02"], 2: ["2024-02-28", "2024-02-29", "2024-03-01", "2024-03-01"],
            3: ["2024-01-02", "2024-01-03"], 4: [None], 5: ["2023-12-31", "2024-01-01"]}
    found = platform.streak_leaderboard(diary(spark, [(u, "A", 2000, day, None) for u, dates in days.items() for day in dates]))
    assert rows_of(found, "rank", "user_id", "days", "streak_start", "streak_end") == [
        (1, 2, 3, d("2024-02-28"), d("2024-03-01")), (2, 1, 2, d("2023-12-31"), d("2024-01-01")),
        (3, 5, 2, d("2023-12-31"), d("2024-01-01")), (4, 3, 2, d("2024-01-02"), d("2024-01-03"))]


def test_activity_of_signup_cohorts(spark):
    joined = spark.createDataFrame([(1, dt.datetime(2023, 11, 30)), (2, dt.datetime(2023, 11, 1)), (3, dt.datetime(2024, 2, 1))],
                                   "user_id bigint, joined_at timestamp_ntz")
    entries = diary(spark, [(1, "A", 2000, "2024-01-01", None), (1, "A", 2000, "2024-01-31", None), (2, "A", 2000, "2024-01-02", None),
                            (3, "A", 2000, "2023-12-31", None), (4, "A", 2000, "2024-01-01", None), (1, "A", 2000, None, None)])
    found = platform.signup_cohort_activity(joined, entries)
    assert rows_of(found, "cohort", "month", "months_since", "active_users", "entries") == [
        ("2023-11", "2024-01", 2, 2, 3), ("2024-02", "2023-12", -2, 1, 1)]


def test_platform_rating_shares(spark):
    day = "2024-01-05"
    found = platform.platform_rating_distribution(diary(spark, [
        (1, "A", 2000, day, 4.0), (1, "A", 2000, day, 4.0), (2, "A", 2000, day, 4.0), (2, "B", 2000, day, 2.5), (2, "B", 2000, None, 2.5),
        (3, "B", 2000, day, None)]))
    assert rows_of(found, "rating", "viewings", "users", "share") == [(2.5, 1, 1, 0.25), (4.0, 3, 2, 0.75)]


def test_lifetime_of_members(spark):
    entries = diary(spark, [(1, "A", 2000, "2024-01-05", 4.0), (1, "A", 2000, "2024-01-05", None), (1, "a", 2000, "2023-07-01", None),
                            (1, "B", None, None, 3.0), (2, None, 2000, None, None)])
    found = platform.user_lifetime_summary(entries)
    undated = dt.datetime(2024, 1, 1, 12)  # when the builder logs undated entries
    assert rows_of(found, *found.columns) == [
        (1, 4, 3, 2, 2, 2, d("2023-07-01"), d("2024-01-05"), dt.datetime(2023, 7, 1, 12), dt.datetime(2024, 1, 5, 12)),
        (2, 1, 0, 0, 0, 0, None, None, undated, undated)]


def test_copies_of_diary_rows(spark):
    row = (1, dt.datetime(2024, 1, 1), "A", None, "link", None, None, None, None)
    other = (*row[:7], "tag", None)
    found = platform.duplicate_diary_rows(spark.createDataFrame([row, row, row, other, (2, *row[1:])], DIARY_SCHEMA))
    assert [tuple(r) for r in found.collect()] == [(*row, 3)]


def test_latest_diary_rating_against_the_ratings(spark):
    """Film A changed its rating, B agrees, C was rated twice in the ratings, and D has no year."""
    entries = diary(spark, [(1, "A", 2000, "2023-01-01", 2.0), (1, "A", 2000, "2024-01-01", 4.0), (1, "A", 2000, "2024-01-01", 4.5),
                            (1, "A", 2000, "2024-02-01", None), (1, "B", 2000, "2024-01-01", 3.0), (1, "C", 2000, "2024-01-01", 3.0),
                            (1, "D", None, "2024-01-01", 1.0), (2, "A", 2000, None, 1.0)])
    films = ratings(spark, [(1, "A", 2000, 2.0), (1, "B", 2000, 3.0), (1, "C", 2000, 3.0), (1, "C", 2000, 5.0), (1, "D", None, 2.0),
                            (2, "A", 2000, 2.0)])
    found = platform.rating_table_mismatch(entries, films)
    assert rows_of(found, "user_id", "name", "release_year", "diary_rating", "ratings_min", "ratings_max") == [
        (1, "A", 2000, 4.5, 2.0, 2.0), (1, "C", 2000, 3.0, 3.0, 5.0)]


def test_watched_films_missing_from_the_diary(spark):
    films = listed(spark, [(1, "A", 2000), (1, "A", 2000), (1, "B", None), (1, "C", 2000), (2, "A", 2000)])
    entries = diary(spark, [(1, "A", 2000, None, None), (1, "B", None, "2024-01-01", None), (1, "C", 2001, "2024-01-01", None),
                            (3, "A", 2000, "2024-01-01", None)])
    found = platform.watched_without_diary(films, entries)
    assert rows_of(found, "user_id", "films", "logged", "unlogged") == [(1, 3, 2, 1), (2, 1, 0, 1)]
