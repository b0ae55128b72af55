"""Entries, watchlists and uploads on tiny made-up tables with values worked by hand."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tests.builders import DIARY_SCHEMA, LIST_SCHEMA, RATINGS_SCHEMA, diary, rows_of
from viewlog import jobs
from viewlog.plans import entries, film_pages, summary, watchlist

DAY = dt.date(2024, 1, 10)


def listing(spark, rows):
    """Rows of (user_id, date, name, year)."""
    return spark.createDataFrame([(*row, "link") for row in rows], LIST_SCHEMA)


def test_rating_drift_takes_the_last_logged_rating_of_a_day(spark):
    def row(hour, rating, day):
        return 1, dt.datetime(2024, 5, 1, hour), "A", 2000, "link", rating, None, None, dt.date(2024, 1, day)
    df = spark.createDataFrame([row(1, 4.0, 1), row(2, 3.0, 1), row(2, 3.5, 1), row(3, 2.0, 9)], DIARY_SCHEMA)
    assert rows_of(entries.rating_drift(df), "rated_days", "first_rating", "latest_rating", "change") == [
        (2, 3.5, 2.0, -1.5)]
    assert entries.rating_drift(diary(spark, [(1, "A", 2000, "2024-01-01", 3.0)])).count() == 0


def test_tags_are_trimmed_and_count_once_an_entry(spark):
    df = (diary(spark, [(1, "A", 2000, "2023-01-01", None), (1, "B", 2000, "2024-01-01", None)])
          .withColumn("tags", F.when(F.col("name") == "A", " cosy\n,cosy,,NA, two words").otherwise("Cosy,cosy")))
    assert rows_of(entries.tag_counts(df).where("scope = 'all-time'"), "tag", "entries") == [
        ("Cosy", 1), ("NA", 1), ("cosy", 2), ("two words", 1)]


def test_watchlist_films_count_in_one_column(spark):
    listed = listing(spark, [(1, DAY, name, 2000) for name in "ABCDEF"] + [(1, DAY, "A", 2000), (1, DAY, "G", None)])
    later, earlier = DAY + dt.timedelta(4), DAY - dt.timedelta(1)
    seen = listing(spark, [(1, later, "A", 2000), (1, DAY, "B", 2000), (1, earlier, "C", 2000), (1, None, "D", 2000),
                           (1, later, "G", None), (2, DAY, "E", 2000), (1, DAY, "F", 1999)])
    got = watchlist.watchlist_conversion(listed, seen).drop("user_id").first()
    assert tuple(got) == (7, 2, 1, 1, 3, 4.0)


def test_predictions_follow_the_film_and_ignore_the_members_own_rating(spark):
    given = [(user, DAY, name, 2000, "link", rating) for user in range(2, 12) for name, rating in
             (("good", 5.0), ("bad", 1.0))]
    ratings = spark.createDataFrame(given + [(1, DAY, "bad", 2000, "link", 5.0)], RATINGS_SCHEMA)
    listed = listing(spark, [(1, DAY, name, 2000) for name in ("good", "bad", "unknown")])
    got = {r["name"]: r for r in watchlist.rate_watchlist(ratings, listed, listing(spark, [(1, DAY, "unknown", 2000)])).collect()}
    assert got["good"]["predicted_rating"] > got["unknown"]["predicted_rating"] > got["bad"]["predicted_rating"]
    assert got["unknown"]["predicted_rating"] == 3.0
    assert [got[n]["rank"] for n in ("good", "bad", "unknown")] == [1, 2, None]
    assert got["bad"]["own_rating"] == 5.0 and got["unknown"]["seen"]
    nobody = watchlist.rate_watchlist(ratings.limit(0), listed, listed.limit(0))
    assert rows_of(nobody, "name", "predicted_rating", "rank") == [("bad", 2.75, 1), ("good", 2.75, 2), ("unknown", 2.75, 3)]


def test_repair_is_by_majority_and_stable(spark):
    df = diary(spark, [(1, "A", 1999, None, None), (1, "A", 1999, None, None), (1, None, 9199, None, None)])
    fixed = film_pages.repair_film_identities(df, [])
    assert rows_of(fixed, "name", "release_year", "repaired") == [("A", 1999, False), ("A", 1999, False), ("A", 1999, True)]
    again = film_pages.repair_film_identities(fixed.withColumnRenamed("release_year", "year"), [])
    assert again.where("repaired").count() == 0


def test_ratings_of_one_year_read_that_year_only(spark, sf0001):
    tables = jobs.report_tables(spark, sf0001)
    year = summary.ratings_in_year(tables["ratings"], tables["diary"], 2024)
    whole = summary.ratings_in_year(tables["ratings"], tables["diary"]).where("watch_year = 2024")
    assert year.exceptAll(whole).count() == whole.exceptAll(year).count() == 0
    assert "GreaterThanOrEqual(watched_date,2024-01-01)" in year._jdf.queryExecution().executedPlan().toString()


def test_upload_previews_cover_each_accepted_diary(spark, sf0001):
    previews = jobs.preview_uploaded_diaries(spark, sf0001)
    rows = jobs.ingest_exports(spark, sf0001).where("file_name = 'diary.csv'")
    films = rows.groupBy("upload_id").agg(F.count("watched_date").alias("films"))
    assert rows_of(previews.where("scope = 'all-time'"), "upload_id", "films") == rows_of(films, "upload_id", "films")
