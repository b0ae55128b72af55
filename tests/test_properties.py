"""Properties that hold whatever the data: sums agree across analyses, and a
member's results depend neither on other members nor on partitioning."""

from __future__ import annotations

from pyspark.sql import functions as F

from viewlog.plans import activity, library, rewatch, summary
from viewlog.sources import tables as src


def _dict(df, key_cols, value_col):
    return {tuple(r[c] for c in key_cols): r[value_col] for r in df.collect()}


def test_monthly_and_weekly_counts_sum_to_year(spark, sf001):
    diary = src.diary(spark, sf001)
    per_year = _dict(activity.films_per_year(diary)
                     .select("user_id", F.col("watch_year").cast("string").alias("scope"), "films"),
                     ["user_id", "scope"], "films")
    months = _dict(activity.films_per_month(diary).groupBy("user_id", "scope")
                   .agg(F.sum("films").alias("films")), ["user_id", "scope"], "films")
    weeks = _dict(activity.films_per_week(diary, 53).groupBy("user_id", "scope")
                  .agg(F.sum("films").alias("films")), ["user_id", "scope"], "films")
    assert months == per_year and weeks == per_year


def test_calendar_sums_to_named_entries(spark, sf001):
    diary = src.diary(spark, sf001)
    cal = _dict(activity.activity_calendar(diary).groupBy("user_id", "scope")
                .agg(F.sum("films").alias("films")), ["user_id", "scope"], "films")
    grid = activity.activity_grid(diary)
    grid_sum = _dict(grid.groupBy("user_id", "scope").agg(
        sum(F.sum(c) for c in activity.WEEKDAY_COLUMNS).alias("films")), ["user_id", "scope"], "films")
    per_day = _dict(activity.films_per_day(diary).groupBy("user_id", "scope")
                    .agg(F.sum("films").alias("films")), ["user_id", "scope"], "films")
    assert cal == per_day and grid_sum == per_day


def test_rewatch_split_adds_up(spark, sf001):
    diary = src.diary(spark, sf001)
    rows = rewatch.rewatches_by_year(diary).collect()
    assert all(r["rewatches"] + r["first_watches"] == r["total"] for r in rows)
    per_year = _dict(activity.films_per_year(diary), ["user_id", "watch_year"], "films")
    assert {(r["user_id"], r["watch_year"]): r["total"] for r in rows} == per_year


def test_last_cumulative_is_net_growth(spark, sf001):
    wl, wd = src.watchlist(spark, sf001), src.watched(spark, sf001)
    growth = library.watchlist_growth(wl, wd)
    last = (growth.groupBy("user_id").agg(F.max_by("cumulative", "month").alias("last")))
    totals = _dict(library.library_totals(wl, wd), ["user_id"], "net_growth")
    for r in last.collect():
        assert totals[(r["user_id"],)] == r["last"]


def test_member_results_independent_of_others_and_partitions(spark, sf001):
    diary = src.diary(spark, sf001)
    heavy = (diary.groupBy("user_id").count().orderBy(F.col("count").desc()).first()["user_id"])
    alone = summary.header_stats(diary.where(F.col("user_id") == heavy))
    together = summary.header_stats(diary).where(F.col("user_id") == heavy)
    assert alone.exceptAll(together).count() == 0 and together.exceptAll(alone).count() == 0
    a = activity.milestones(diary.repartition(3))
    b = activity.milestones(diary.repartition(11, "name"))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
