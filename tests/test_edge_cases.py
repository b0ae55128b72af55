"""Worked edge cases of the report's rules, on tiny made-up diaries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tests.builders import diary, film_list, ratings, rows_of
from viewlog.plans import activity, library, ratings as rt, rewatch, summary


def one_user(spark, dates, names=None):
    names = names or [f"F{i}" for i in range(len(dates))]
    return diary(spark, [(1, n, 2000, x, 3.0) for n, x in zip(names, dates)])


def test_day_streak_and_multi_film_days(spark):
    df = one_user(spark, ["2024-02-27", "2024-02-28", "2024-02-28", "2024-02-29", "2024-03-01",
                          "2024-03-03"])
    films = rows_of(summary.films_logged(df), "scope", "films")
    assert ("all-time", 6) in films
    assert ("all-time", 4) in rows_of(summary.longest_day_streak(df), "scope", "days")
    assert ("all-time", 1) in rows_of(summary.multi_film_days(df), "scope", "days")


def _week_streaks(spark, dates):
    df = one_user(spark, dates)
    number = dict(rows_of(summary.longest_week_streak(df, "week_number"), "scope", "weeks"))
    calendar = dict(rows_of(summary.longest_week_streak(df, "calendar"), "scope", "weeks"))
    return number["all-time"], calendar["all-time"]


def test_week_number_rule_jumps_year_end(spark):
    assert _week_streaks(spark, ["2022-10-05", "2023-01-18"]) == (2, 1)
    assert _week_streaks(spark, ["2022-03-09", "2023-03-15"]) == (2, 1)
    assert _week_streaks(spark, ["2022-12-21", "2022-12-28", "2023-01-04"]) == (2, 3)


def test_iso_weeks_and_weekdays(spark):
    df = one_user(spark, ["2021-01-01", "2021-01-04", "2021-12-31"])
    weeks = rows_of(activity.films_per_week(df, 52).where(F.col("films") > 0), "week", "films")
    assert weeks == [(1, 1), (52, 1)]
    assert sum(f for _, f in rows_of(activity.films_per_week(df, 53), "week", "films")) == 3
    days = dict(rows_of(activity.films_by_weekday(df).where(F.col("scope") == "all-time"),
                        "day", "films"))
    assert days["Friday"] == 2 and days["Monday"] == 1 and days["Tuesday"] is None


def test_pace_rounds_half_to_even(spark):
    df = one_user(spark, ["2020-01-0%d" % i for i in range(1, 4)]
                  + ["2021-02-%02d" % i for i in range(1, 14)])
    pace = rows_of(summary.viewing_pace(df), "scope", "per_month", "per_week")
    assert pace == [("2020", 0.2, 0.1), ("2021", 1.1, 0.2)]


def test_rewatch_split(spark):
    df = diary(spark, [(1, "A", 1999, "2023-05-01", 3.0), (1, "A", 1999, "2024-05-01", 3.0),
                       (1, "B", 2000, "2024-06-01", 3.0), (1, "B", 2000, None, 3.0),
                       (1, "C", None, "2024-07-01", 3.0), (1, "C", None, "2024-07-02", 3.0)])
    by_year = rows_of(rewatch.rewatches_by_year(df), "watch_year", "rewatches", "first_watches",
                      "rewatch_pct")
    assert by_year == [(2023, 1, 0, 100.0), (2024, 1, 3, 25.0)]
    top = rows_of(rewatch.most_rewatched(df).where(F.col("scope") == "all-time"), "name")
    assert top == [("A",)]
    undated = rows_of(rewatch.most_rewatched(df, include_undated=True), "name")
    assert undated == [("A",), ("B",)]
    r = ratings(spark, [(1, "C", None, 4.0)])
    assert rows_of(summary.ratings_in_year(r, df), "watch_year", "name") == [(2024, "C")]


def test_watchlist_growth(spark):
    wl = film_list(spark, [(1, "2024-01-03"), (1, "2024-01-09"), (1, "2024-04-02"), (1, None)])
    wd = film_list(spark, [(1, "2024-01-05"), (1, "2024-02-01"), (1, "2024-02-02"),
                           (1, "2024-02-03")])
    growth = rows_of(library.watchlist_growth(wl, wd), "month", "net", "cumulative")
    assert growth == [("2024-01", 1, 1), ("2024-02", -3, -2), ("2024-04", 1, -1)]
    totals = rows_of(library.library_totals(wl, wd), "watchlist_size", "films_watched", "net_growth")
    assert totals == [(4, 4, -1)]


def test_release_year_decade_and_era(spark):
    rows = ([(1, f"a{i}", 2018, 4.0) for i in range(2)] + [(1, f"b{i}", 2020, 4.0) for i in range(3)]
            + [(1, f"c{i}", 2021, 4.0) for i in range(17)] + [(1, "n", None, 4.0)])
    r = ratings(spark, rows)
    by_year = dict(rows_of(rt.avg_rating_by_release_year(r), "release_year", "avg_rating"))
    assert by_year[2018] is None and by_year[2020] == 4.0
    dense = rows_of(rt.avg_rating_by_release_year_dense(r), "release_year", "films")
    assert (2019, None) in dense and len(dense) == 4
    assert rows_of(rt.films_by_decade(r), "decade", "films") == [("2010s", 2), ("2020s", 20),
                                                                 (None, 1)]
    assert rows_of(rt.avg_rating_by_decade(r), "decade") == [("2020s",)]
    assert rows_of(rt.era_share(r), "era", "pct") == [("5+ years ago", 26.1), ("Last 5 years", 73.9)]


def test_calendar_grid_and_month_starts(spark):
    df = one_user(spark, ["2024-01-03", "2024-01-08", "2024-01-10"])
    cal = activity.activity_calendar(df)
    all_time = cal.where(F.col("scope") == "all-time")
    assert all_time.count() == 8
    active = rows_of(all_time.where(F.col("films") > 0), "dow", "week")
    assert sorted(active) == sorted([(2, 0), (0, 0), (2, 1)])
    assert cal.where(F.col("scope") == "2024").count() == 366
    assert activity.activity_grid(df).where(F.col("scope") == "2024").count() == 53
    starts = dict(rows_of(activity.month_start_weeks(df).where(F.col("scope") == "2024"),
                          "month", "week"))
    assert starts["2024-01"] == 0 and starts["2024-02"] == 4 and len(starts) == 12


def test_normal_fit_and_shares(spark):
    vals = [0.5, 2, 3, 3, 3.5, 3.5, 4, 4, 4.5, 5]
    df = diary(spark, [(1, f"F{i}", 2000, "2024-01-01", float(v)) for i, v in enumerate(vals)])
    assert rows_of(summary.avg_rating(df), "scope", "avg_rating")[0] == ("2024", 3.3)
    curve = rt.rating_normal_curve(df)
    assert curve.count() == 300
    sigma = curve.first()["sigma"]
    assert abs(sigma - 1.295291) < 1e-6
    assert rows_of(rt.half_star_share(df), "type", "pct") == [("Full star", 60.0),
                                                             ("Half star", 40.0)]
    assert rt.rating_normal_curve(df.where(F.col("rating") != 0.5)).count() == 0
    flat = diary(spark, [(1, f"F{i}", 2000, "2024-01-01", 3.0) for i in range(10)])
    assert rt.rating_normal_curve(flat).where(F.col("density").isNotNull()).count() == 0


def test_milestones_every_fiftieth(spark):
    start = dt.date(2024, 1, 1)
    dates = [(start + dt.timedelta(days=i)).isoformat() for i in range(100)]
    got = rows_of(activity.milestones(one_user(spark, dates)), "n", "label")
    assert got == [(50, "Feb 19"), (100, "Apr 9")]
    assert activity.milestones(one_user(spark, dates[:49])).count() == 0


def test_first_last_and_undated_member(spark):
    df = diary(spark, [(1, "B", 2000, "2024-03-05", None), (1, "A", 2000, "2024-03-05", None),
                       (1, None, 2000, "2024-03-05", None), (2, "X", 2000, None, 4.0)])
    ends = rows_of(summary.first_last_film(df), "first_name", "last_name", "first_label")
    assert ends == [("A", None, "Mar 5")]
    header = {(r["user_id"], r["scope"]): r for r in summary.header_stats(df).collect()}
    assert header[(1, "all-time")]["films"] == 3
    assert rows_of(activity.films_per_day(df), "films") == [(2,), (2,)]
    lonely = header[(2, "all-time")]
    assert (lonely["films"], lonely["day_streak"], lonely["week_streak"],
            lonely["multi_film_days"], lonely["avg_rating"]) == (0, 0, 0, 0, None)
    assert (2, "2024") not in header


def test_percentages_multiply_before_dividing(spark):
    """23 of 80 is exactly 28.75 and rounds half to even, to 28.8."""
    rated = diary(spark, [(1, f"film {i}", 2000, "2024-03-01", 3.5 if i < 23 else 3.0) for i in range(80)])
    half = {r[1]: r["pct"] for r in rt.half_star_share(rated).collect()}
    assert sorted(half.values()) == [28.8, 71.2]
    films = ratings(spark, [(1, f"film {i}", 2026 if i < 23 else 1990, 3.0) for i in range(80)])
    assert sorted(r["pct"] for r in rt.era_share(films).collect()) == [28.8, 71.2]
    # 23 entries of one film are rewatches, 57 films are watched once.
    seen = diary(spark, [(1, "again" if i < 23 else f"film {i}", 2000, "2024-03-01", None) for i in range(80)])
    assert [r["rewatch_pct"] for r in rewatch.rewatches_by_year(seen).collect()] == [28.8]
