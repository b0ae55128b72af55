"""Each analysis equals its reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from tests.comparison import compare, duck_connection
from viewlog import jobs
from viewlog.plans import (
    activity, entries, film_pages, library, matching, platform, ratings, recommendations, rewatch, summary,
    watchlist,
)

CASES = [
    (jobs.films_per_year, activity.FILMS_PER_YEAR_SQL),
    (jobs.films_per_year_named, activity.FILMS_PER_YEAR_NAMED_SQL),
    (jobs.films_per_month, activity.FILMS_PER_MONTH_SQL),
    (jobs.films_per_week, activity.FILMS_PER_WEEK_SQL),
    (jobs.films_per_week_53, activity.FILMS_PER_WEEK_53_SQL),
    (jobs.films_by_weekday, activity.FILMS_BY_WEEKDAY_SQL),
    (jobs.films_per_day, activity.FILMS_PER_DAY_SQL),
    (jobs.activity_calendar, activity.ACTIVITY_CALENDAR_SQL),
    (jobs.activity_grid, activity.ACTIVITY_GRID_SQL),
    (jobs.month_start_weeks, activity.MONTH_START_WEEKS_SQL),
    (jobs.milestones, activity.MILESTONES_SQL),
    (jobs.films_logged, summary.FILMS_LOGGED_SQL),
    (jobs.avg_rating, summary.AVG_RATING_SQL),
    (jobs.longest_day_streak, summary.LONGEST_DAY_STREAK_SQL),
    (jobs.longest_week_streak, summary.LONGEST_WEEK_STREAK_SQL),
    (jobs.longest_week_streak_calendar, summary.LONGEST_WEEK_STREAK_CALENDAR_SQL),
    (jobs.multi_film_days, summary.MULTI_FILM_DAYS_SQL),
    (jobs.viewing_pace, summary.VIEWING_PACE_SQL),
    (jobs.first_last_film, summary.FIRST_LAST_FILM_SQL),
    (jobs.header_stats, summary.HEADER_STATS_SQL),
    (jobs.active_years, summary.ACTIVE_YEARS_SQL),
    (jobs.ratings_in_year, summary.RATINGS_IN_YEAR_SQL),
    (jobs.diary_rating_distribution, ratings.DIARY_RATING_DISTRIBUTION_SQL),
    (jobs.film_rating_distribution, ratings.FILM_RATING_DISTRIBUTION_SQL),
    (jobs.half_star_share, ratings.HALF_STAR_SHARE_SQL),
    (jobs.rating_proportions, ratings.RATING_PROPORTIONS_SQL),
    (jobs.rating_proportions_ratings, ratings.RATING_PROPORTIONS_RATINGS_SQL),
    (jobs.rating_normal_curve, ratings.RATING_NORMAL_CURVE_SQL),
    (jobs.rating_normal_curve_ratings, ratings.RATING_NORMAL_CURVE_RATINGS_SQL),
    (jobs.avg_rating_by_month, ratings.AVG_RATING_BY_MONTH_SQL),
    (jobs.avg_rating_by_watch_year, ratings.AVG_RATING_BY_WATCH_YEAR_SQL),
    (jobs.rated_by_release_year, ratings.RATED_BY_RELEASE_YEAR_SQL),
    (jobs.watched_by_release_year, ratings.WATCHED_BY_RELEASE_YEAR_SQL),
    (jobs.avg_rating_by_release_year, ratings.AVG_RATING_BY_RELEASE_YEAR_SQL),
    (jobs.avg_rating_by_release_year_dense, ratings.AVG_RATING_BY_RELEASE_YEAR_DENSE_SQL),
    (jobs.films_by_decade, ratings.FILMS_BY_DECADE_SQL),
    (jobs.avg_rating_by_decade, ratings.AVG_RATING_BY_DECADE_SQL),
    (jobs.top_decades, ratings.TOP_DECADES_SQL),
    (jobs.era_share, ratings.ERA_SHARE_SQL),
    (jobs.avg_rating_by_era, ratings.AVG_RATING_BY_ERA_SQL),
    (jobs.most_rewatched, rewatch.MOST_REWATCHED_SQL),
    (jobs.most_rewatched_undated, rewatch.MOST_REWATCHED_UNDATED_SQL),
    (jobs.flag_rewatches, rewatch.FLAG_REWATCHES_SQL),
    (jobs.rewatches_by_year, rewatch.REWATCHES_BY_YEAR_SQL),
    (jobs.rewatches_by_month, rewatch.REWATCHES_BY_MONTH_SQL),
    (jobs.watchlist_flow, library.WATCHLIST_FLOW_SQL),
    (jobs.watchlist_growth, library.WATCHLIST_GROWTH_SQL),
    (jobs.library_totals, library.LIBRARY_TOTALS_SQL),
    (jobs.watchlist_conversion, watchlist.WATCHLIST_CONVERSION_SQL),
    (jobs.rating_drift, entries.RATING_DRIFT_SQL),
    (jobs.rating_generosity, matching.RATING_GENEROSITY_SQL),
    (jobs.similar_films, recommendations.SIMILAR_FILMS_SQL),
    (jobs.tag_counts, entries.TAG_COUNTS_SQL),
    (jobs.repair_film_identities, film_pages.REPAIR_FILM_IDENTITIES_SQL),
    (jobs.platform_rating_distribution, platform.PLATFORM_RATING_DISTRIBUTION_SQL),
    (jobs.film_popularity_top, platform.FILM_POPULARITY_TOP_SQL),
    (jobs.film_average_ratings, platform.FILM_AVERAGE_RATINGS_SQL),
    (jobs.user_lifetime_summary, platform.USER_LIFETIME_SUMMARY_SQL),
    (jobs.streak_leaderboard, platform.STREAK_LEADERBOARD_SQL),
    (jobs.monthly_active_users, platform.MONTHLY_ACTIVE_USERS_SQL),
    (jobs.signup_cohort_activity, platform.SIGNUP_COHORT_ACTIVITY_SQL),
    (jobs.duplicate_diary_rows, platform.DUPLICATE_DIARY_ROWS_SQL),
    (jobs.rating_table_mismatch, platform.RATING_TABLE_MISMATCH_SQL),
    (jobs.watched_without_diary, platform.WATCHED_WITHOUT_DIARY_SQL),
]


@pytest.fixture(scope="module")
def con(sf001):
    return duck_connection(sf001)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, con, job, sql):
    assert compare(job(spark, sf001), con, sql) == []
