"""Approximate analyses stay within their stated error bounds."""

from __future__ import annotations

from pyspark.sql import functions as F

from viewlog.plans import approx, platform
from viewlog.plans.base import dated
from viewlog.sources import tables as src


def test_distinct_films_within_bounds(spark, sf001):
    diary = src.diary(spark, sf001)
    est = approx.approx_distinct_films_by_user(diary)
    exact = (dated(diary).where(F.col("name").isNotNull())
             .groupBy("user_id").agg(F.countDistinct(F.struct("name", "year")).alias("exact")))
    rows = est.join(exact, "user_id", "full").collect()
    assert all(r["films_estimate"] is not None and r["exact"] is not None for r in rows)
    err = [abs(r["films_estimate"] - r["exact"]) for r in rows]
    within5 = sum(e <= 0.05 * r["exact"] for e, r in zip(err, rows))
    assert within5 >= 0.95 * len(rows)
    assert all(e <= 0.2 * r["exact"] + 1 for e, r in zip(err, rows))


def test_monthly_active_users_within_bounds(spark, sf001):
    diary = src.diary(spark, sf001)
    est = approx.approx_monthly_active_users(diary)
    exact = platform.monthly_active_users(diary)
    for r in est.join(exact, "month").collect():
        assert abs(r["active_users_estimate"] - r["active_users"]) <= max(2, 0.05 * r["active_users"])


def test_popular_films_within_bounds(spark, sf001):
    diary = src.diary(spark, sf001).repartition(6)
    rows = dated(diary).where(F.col("name").isNotNull() & F.col("year").isNotNull())
    n = rows.count()
    true = {(r["name"], r["year"]): r["c"] for r in rows.groupBy("name", "year")
            .agg(F.count(F.lit(1)).alias("c")).collect()}
    c = sorted(true.values(), reverse=True)[99]
    got = approx.approx_film_popularity_top(diary).collect()
    assert len(got) == 100
    tol = 0.001 * n
    returned = {(r["name"], r["release_year"]): r["entries_estimate"] for r in got}
    for film, est in returned.items():
        assert true[film] >= c - tol and abs(est - true[film]) <= tol
    for film, count in true.items():
        if count > c + tol:
            assert film in returned


def test_popular_films_with_a_hot_film_and_more_films_than_a_sketch_holds(spark):
    n = 60_000  # one film holds a third of all rows, most others a single one
    rows = spark.range(n).repartition(7).select(
        F.when(F.col("id") % 3 == 0, "7 hot").when(F.col("id") % 30 == 1, "warm")
        .otherwise(F.concat(F.lit("film "), "id")).alias("name"),
        F.lit(2000).alias("year"), F.lit("2024-01-01").cast("date").alias("watched_date"))
    got = {r["name"]: r["entries_estimate"] for r in approx.approx_film_popularity_top(rows).collect()}
    assert abs(got["7 hot"] - n / 3) <= 0.001 * n and abs(got["warm"] - n / 30) <= 0.001 * n
    assert all(abs(estimate - 1) <= 0.001 * n for name, estimate in got.items() if name.startswith("film"))
