"""Physical plans: no Python in the analyses, pruned scans, bounded windows."""

from __future__ import annotations

from viewlog import jobs
from viewlog.plans import base, pages, report

ANALYSES = [jobs.header_stats, jobs.activity_calendar, jobs.milestones, jobs.most_rewatched,
            jobs.rewatches_by_year, jobs.film_popularity_top, jobs.streak_leaderboard,
            jobs.signup_cohort_activity, jobs.watched_without_diary, jobs.top_decades,
            jobs.approx_film_popularity_top, jobs.approx_distinct_films_by_user, jobs.rate_watchlist]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_analyses_stay_in_the_jvm(spark, sf0001):
    for job in ANALYSES:
        plan = _plan(job(spark, sf0001))
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan, job.__name__
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, job.__name__


def test_scans_read_only_needed_columns(spark, sf0001):
    plan = _plan(jobs.films_per_year(spark, sf0001))
    assert "ReadSchema: struct<user_id:bigint,watched_date:date>" in plan
    assert "PushedFilters: [IsNotNull(watched_date)]" in plan


def test_windows_are_partitioned(spark, sf0001):
    for job in (jobs.milestones, jobs.longest_day_streak, jobs.most_rewatched, jobs.flag_rewatches):
        plan = _plan(job(spark, sf0001))
        assert "SinglePartition" not in plan, job.__name__


def test_calendar_is_generated_after_the_last_shuffle(spark, sf0001):
    plan = _plan(jobs.activity_calendar(spark, sf0001))
    assert plan.count("Exchange hashpartitioning") == 2
    assert "Join" not in plan


def test_rewatch_flags_avoid_a_window_over_entries(spark, sf0001):
    assert "Window" not in _plan(jobs.flag_rewatches(spark, sf0001))


def test_the_header_scans_the_diary_twice(spark, sf0001):
    plan = _plan(jobs.header_stats(spark, sf0001))
    assert plan.count("FileScan") == 2 and plan.count("Exchange hashpartitioning") <= 3


def test_report_sections_share_one_scan_of_the_diary(spark, sf0001):
    tables = jobs.report_tables(spark, sf0001)
    assert _plan(base.film_days(tables["diary"])).count("FileScan") == 1
    layered = report.with_layers(tables)
    for name, section in report.SECTIONS.items():
        assert "diary_entries" not in _plan(section(layered)), name


def test_day_streaks_sort_a_members_days_once_for_all_scopes(spark, sf0001):
    plan = _plan(jobs.longest_day_streak(spark, sf0001))  # printed from the last step to the first
    assert plan.count("Exchange hashpartitioning") == 2
    assert plan.index("Generate") < plan.index("Window")


def test_rewatches_are_not_doubled_into_scopes_before_they_are_counted(spark, sf0001):
    assert "Generate" not in _plan(jobs.most_rewatched(spark, sf0001))


def test_streak_leaders_need_no_sort_to_aggregate(spark, sf0001):
    assert "SortAggregate" not in _plan(jobs.streak_leaderboard(spark, sf0001))


def test_a_report_shuffles_the_diary_once(spark, sf0001):
    layered = report.with_layers(jobs.report_tables(spark, sf0001))
    for name in ("activity_calendar", "activity_grid", "rating_normal_curve"):
        assert "Exchange hashpartitioning" not in _plan(report.SECTIONS[name](layered)), name


def test_pages_are_put_together_without_a_shuffle(spark, sf0001):
    made = pages.member_pages(jobs.report_tables(spark, sf0001))
    assert "Exchange" not in _plan(made)
    assert made.groupBy("user_id").count().where("count > 1").isEmpty()
