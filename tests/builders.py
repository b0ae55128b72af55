"""Small made-up tables for edge-case tests (invented members and films)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

DIARY_SCHEMA = ("user_id bigint, logged_at timestamp_ntz, name string, year int, film_link string, "
                "rating double, rewatch string, tags string, watched_date date")
RATINGS_SCHEMA = "user_id bigint, rated_on date, name string, year int, film_link string, rating double"
LIST_SCHEMA = "user_id bigint, date date, name string, year int, film_link string"


def d(text: str | None) -> dt.date | None:
    return dt.date.fromisoformat(text) if text else None


def diary(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Rows of (user_id, name, year, watched_date text, rating)."""
    full = []
    for user, name, year, watched, rating in rows:
        logged = dt.datetime.combine(d(watched) or dt.date(2024, 1, 1), dt.time(12))
        full.append((user, logged, name, year, "link", rating, None, None, d(watched)))
    return spark.createDataFrame(full, DIARY_SCHEMA)


def ratings(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Rows of (user_id, name, year, rating)."""
    full = [(u, dt.date(2024, 1, 1), n, y, "link", r) for u, n, y, r in rows]
    return spark.createDataFrame(full, RATINGS_SCHEMA)


def film_list(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Rows of (user_id, date text) for watched or watchlist tables."""
    full = [(u, d(date), f"film {i}", 2000, "link") for i, (u, date) in enumerate(rows)]
    return spark.createDataFrame(full, LIST_SCHEMA)


def rows_of(df: DataFrame, *cols: str) -> list[tuple]:
    return sorted((tuple(r[c] for c in cols) for r in df.collect()),
                  key=lambda t: tuple((x is None, x if x is not None else 0) for x in t))
