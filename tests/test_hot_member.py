"""A member holding over a third of all diary rows (made up for the test, from
copies of other members' rows) gets the same results as the reference SQL."""

from __future__ import annotations

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.comparison import compare
from viewlog import jobs
from viewlog.plans import activity, rewatch, summary
from viewlog.sources import tables as src

HOT = 999


@pytest.fixture(scope="module")
def skewed(spark, sf0001, tmp_path_factory):
    root = tmp_path_factory.mktemp("hot")
    diary = src.diary(spark, sf0001)
    # Every row once more under one member, and again shifted a day later,
    # so that member has many entries per day, repeats and exact copies.
    hot = diary.withColumn("user_id", F.lit(HOT).cast("bigint"))
    shifted = hot.withColumn("watched_date", F.date_add("watched_date", 1))
    skewed = diary.unionByName(hot).unionByName(shifted).unionByName(hot.limit(500))
    skewed.write.parquet(str(root / "diary_entries.parquet"))
    return str(root)


@pytest.fixture(scope="module")
def con(skewed):
    c = duckdb.connect()
    c.execute(f"CREATE VIEW diary_entries AS SELECT * FROM read_parquet('{skewed}/diary_entries.parquet')")
    return c


def test_member_holds_a_third(spark, skewed):
    diary = src.diary(spark, skewed)
    assert diary.where(F.col("user_id") == HOT).count() * 3 > diary.count()


CASES = [
    (jobs.header_stats, summary.HEADER_STATS_SQL),
    (jobs.milestones, activity.MILESTONES_SQL),
    (jobs.activity_grid, activity.ACTIVITY_GRID_SQL),
    (jobs.flag_rewatches, rewatch.FLAG_REWATCHES_SQL),
    (jobs.most_rewatched, rewatch.MOST_REWATCHED_SQL),
    (jobs.rewatches_by_month, rewatch.REWATCHES_BY_MONTH_SQL),
    (jobs.longest_week_streak, summary.LONGEST_WEEK_STREAK_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_hot_member_matches_sql(spark, skewed, con, job, sql):
    assert compare(job(spark, skewed), con, sql) == []
