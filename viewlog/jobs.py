"""Entry points: one job per analysis, taking a session and the folder that
holds the tables (``<root>/<table>.parquet``).

Each job loads only the tables it reads and returns a lazy DataFrame; jobs
that publish files take an output folder that must not exist yet, by default
a fresh folder under the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlog.functions.exprs import ERA_AS_OF_YEAR
from viewlog.plans import (
    activity, approx, entries, export_files, exports, favourites, film_pages, library, matching, pages, platform,
    ratings as rt, recommendations, report, rewatch, summary, watchlist,
)
from viewlog.session import COMPACT, scratch_path, stored
from viewlog.sources import tables as src


def report_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The four film tables under the names the report sections use."""
    return {"diary": src.diary(spark, root), "ratings": src.ratings(spark, root),
            "watched": src.watched(spark, root), "watchlist": src.watchlist(spark, root)}


# Activity over time

def films_per_year(spark: SparkSession, root: str) -> DataFrame:
    return activity.films_per_year(src.diary(spark, root))


def films_per_year_named(spark: SparkSession, root: str) -> DataFrame:
    return activity.films_per_year(src.diary(spark, root), named_only=True)


def films_per_month(spark: SparkSession, root: str) -> DataFrame:
    return activity.films_per_month(src.diary(spark, root))


def films_per_week(spark: SparkSession, root: str) -> DataFrame:
    return activity.films_per_week(src.diary(spark, root), weeks=52)


def films_per_week_53(spark: SparkSession, root: str) -> DataFrame:
    return activity.films_per_week(src.diary(spark, root), weeks=53)


def films_by_weekday(spark: SparkSession, root: str) -> DataFrame:
    return activity.films_by_weekday(src.diary(spark, root))


def films_per_day(spark: SparkSession, root: str) -> DataFrame:
    return activity.films_per_day(src.diary(spark, root))


def activity_calendar(spark: SparkSession, root: str) -> DataFrame:
    return activity.activity_calendar(src.diary(spark, root))


def activity_grid(spark: SparkSession, root: str) -> DataFrame:
    return activity.activity_grid(src.diary(spark, root))


def month_start_weeks(spark: SparkSession, root: str) -> DataFrame:
    return activity.month_start_weeks(src.diary(spark, root))


def milestones(spark: SparkSession, root: str) -> DataFrame:
    return activity.milestones(src.diary(spark, root))


# Header statistics

def films_logged(spark: SparkSession, root: str) -> DataFrame:
    return summary.films_logged(src.diary(spark, root))


def avg_rating(spark: SparkSession, root: str) -> DataFrame:
    return summary.avg_rating(src.diary(spark, root))


def longest_day_streak(spark: SparkSession, root: str) -> DataFrame:
    return summary.longest_day_streak(src.diary(spark, root))


def longest_week_streak(spark: SparkSession, root: str) -> DataFrame:
    return summary.longest_week_streak(src.diary(spark, root), rule="week_number")


def longest_week_streak_calendar(spark: SparkSession, root: str) -> DataFrame:
    return summary.longest_week_streak(src.diary(spark, root), rule="calendar")


def multi_film_days(spark: SparkSession, root: str) -> DataFrame:
    return summary.multi_film_days(src.diary(spark, root))


def viewing_pace(spark: SparkSession, root: str) -> DataFrame:
    return summary.viewing_pace(src.diary(spark, root))


def first_last_film(spark: SparkSession, root: str) -> DataFrame:
    return summary.first_last_film(src.diary(spark, root))


def header_stats(spark: SparkSession, root: str) -> DataFrame:
    return summary.header_stats(src.diary(spark, root))


def active_years(spark: SparkSession, root: str) -> DataFrame:
    return summary.active_years(src.diary(spark, root))


def ratings_in_year(spark: SparkSession, root: str) -> DataFrame:
    return summary.ratings_in_year(src.ratings(spark, root), src.diary(spark, root))


# Ratings

def diary_rating_distribution(spark: SparkSession, root: str) -> DataFrame:
    return rt.diary_rating_distribution(src.diary(spark, root))


def film_rating_distribution(spark: SparkSession, root: str) -> DataFrame:
    return rt.film_rating_distribution(src.ratings(spark, root))


def half_star_share(spark: SparkSession, root: str) -> DataFrame:
    return rt.half_star_share(src.diary(spark, root))


def rating_proportions(spark: SparkSession, root: str) -> DataFrame:
    diary = src.diary(spark, root)
    return rt.rating_proportions(diary.where(F.col("watched_date").isNotNull()), min_ratings=10)


def rating_proportions_ratings(spark: SparkSession, root: str) -> DataFrame:
    return rt.rating_proportions(src.ratings(spark, root), min_ratings=1)


def rating_normal_curve(spark: SparkSession, root: str) -> DataFrame:
    diary = src.diary(spark, root)
    return rt.rating_normal_curve(diary.where(F.col("watched_date").isNotNull()), min_ratings=10)


def rating_normal_curve_ratings(spark: SparkSession, root: str) -> DataFrame:
    return rt.rating_normal_curve(src.ratings(spark, root), min_ratings=1)


def avg_rating_by_month(spark: SparkSession, root: str) -> DataFrame:
    return rt.avg_rating_by_month(src.diary(spark, root))


def avg_rating_by_watch_year(spark: SparkSession, root: str) -> DataFrame:
    return rt.avg_rating_by_watch_year(src.diary(spark, root))


def rated_by_release_year(spark: SparkSession, root: str) -> DataFrame:
    return rt.rated_by_release_year(src.ratings(spark, root))


def watched_by_release_year(spark: SparkSession, root: str) -> DataFrame:
    return rt.watched_by_release_year(src.watched(spark, root))


def avg_rating_by_release_year(spark: SparkSession, root: str) -> DataFrame:
    return rt.avg_rating_by_release_year(src.ratings(spark, root))


def avg_rating_by_release_year_dense(spark: SparkSession, root: str) -> DataFrame:
    return rt.avg_rating_by_release_year_dense(src.ratings(spark, root))


def films_by_decade(spark: SparkSession, root: str) -> DataFrame:
    return rt.films_by_decade(src.ratings(spark, root))


def avg_rating_by_decade(spark: SparkSession, root: str) -> DataFrame:
    return rt.avg_rating_by_decade(src.ratings(spark, root))


def top_decades(spark: SparkSession, root: str) -> DataFrame:
    return rt.top_decades(src.ratings(spark, root))


def era_share(spark: SparkSession, root: str) -> DataFrame:
    return rt.era_share(src.ratings(spark, root), as_of_year=ERA_AS_OF_YEAR)


def avg_rating_by_era(spark: SparkSession, root: str) -> DataFrame:
    return rt.avg_rating_by_era(src.ratings(spark, root), as_of_year=ERA_AS_OF_YEAR)


# Rewatches

def most_rewatched(spark: SparkSession, root: str) -> DataFrame:
    return rewatch.most_rewatched(src.diary(spark, root))


def most_rewatched_undated(spark: SparkSession, root: str) -> DataFrame:
    return rewatch.most_rewatched(src.diary(spark, root), include_undated=True)


def flag_rewatches(spark: SparkSession, root: str) -> DataFrame:
    return rewatch.flag_rewatches(src.diary(spark, root))


def rewatches_by_year(spark: SparkSession, root: str) -> DataFrame:
    return rewatch.rewatches_by_year(src.diary(spark, root))


def rewatches_by_month(spark: SparkSession, root: str) -> DataFrame:
    return rewatch.rewatches_by_month(src.diary(spark, root))


# Watchlist

def watchlist_flow(spark: SparkSession, root: str) -> DataFrame:
    return library.watchlist_flow(src.watchlist(spark, root), src.watched(spark, root))


def watchlist_growth(spark: SparkSession, root: str) -> DataFrame:
    return library.watchlist_growth(src.watchlist(spark, root), src.watched(spark, root))


def library_totals(spark: SparkSession, root: str) -> DataFrame:
    return library.library_totals(src.watchlist(spark, root), src.watched(spark, root))


def watchlist_conversion(spark: SparkSession, root: str) -> DataFrame:
    return watchlist.watchlist_conversion(src.watchlist(spark, root), src.watched(spark, root))


def rate_watchlist(spark: SparkSession, root: str) -> DataFrame:
    return watchlist.rate_watchlist(src.ratings(spark, root), src.watchlist(spark, root), src.watched(spark, root))


# Single entries

def rating_drift(spark: SparkSession, root: str) -> DataFrame:
    return entries.rating_drift(src.diary(spark, root))


def tag_counts(spark: SparkSession, root: str) -> DataFrame:
    return entries.tag_counts(src.diary(spark, root))


def repair_film_identities(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the diary with restored titles and release years, and read it back."""
    path = out or scratch_path(spark, "repaired-diary")
    others = [src.ratings(spark, root), src.watched(spark, root), src.watchlist(spark, root)]
    film_pages.repair_film_identities(src.diary(spark, root), others).write.parquet(path)
    return spark.read.parquet(path)


# Platform-wide

def platform_rating_distribution(spark: SparkSession, root: str) -> DataFrame:
    return platform.platform_rating_distribution(src.diary(spark, root))


def film_popularity_top(spark: SparkSession, root: str) -> DataFrame:
    return platform.film_popularity_top(src.diary(spark, root))


def film_average_ratings(spark: SparkSession, root: str) -> DataFrame:
    return platform.film_average_ratings(src.ratings(spark, root))


def user_lifetime_summary(spark: SparkSession, root: str) -> DataFrame:
    return platform.user_lifetime_summary(src.diary(spark, root))


def streak_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    return platform.streak_leaderboard(src.diary(spark, root))


def monthly_active_users(spark: SparkSession, root: str) -> DataFrame:
    return platform.monthly_active_users(src.diary(spark, root))


def signup_cohort_activity(spark: SparkSession, root: str) -> DataFrame:
    return platform.signup_cohort_activity(src.members(spark, root), src.diary(spark, root))


def duplicate_diary_rows(spark: SparkSession, root: str) -> DataFrame:
    return platform.duplicate_diary_rows(src.diary(spark, root))


def rating_table_mismatch(spark: SparkSession, root: str) -> DataFrame:
    return platform.rating_table_mismatch(src.diary(spark, root), src.ratings(spark, root))


def watched_without_diary(spark: SparkSession, root: str) -> DataFrame:
    return platform.watched_without_diary(src.watched(spark, root), src.diary(spark, root))


def rating_generosity(spark: SparkSession, root: str) -> DataFrame:
    return matching.rating_generosity(src.ratings(spark, root))


def film_fans(spark: SparkSession, root: str) -> DataFrame:
    return favourites.film_fans(src.members(spark, root), list(film_tables(spark, root).values()))


def recommend_films(spark: SparkSession, root: str, as_of: dt.date = dt.date(2022, 1, 1)) -> DataFrame:
    return recommendations.recommend_films(src.ratings(spark, root), src.watched(spark, root), as_of)


def similar_films(spark: SparkSession, root: str) -> DataFrame:
    return recommendations.similar_films(src.ratings(spark, root))


# Approximate

def approx_distinct_films_by_user(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_distinct_films_by_user(src.diary(spark, root))


def approx_film_popularity_top(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_film_popularity_top(src.diary(spark, root))


def approx_monthly_active_users(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_monthly_active_users(src.diary(spark, root))


# Report

def build_report(spark: SparkSession, root: str) -> DataFrame:
    return report.build_report(report_tables(spark, root))


def build_report_for_year(spark: SparkSession, root: str, year: int = 2025) -> DataFrame:
    return report.build_report_for_year(report_tables(spark, root), year)


def write_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    store = report.ReportStore(spark, out or scratch_path(spark, "report"))
    return report.write_report(report_tables(spark, root), store)


def publish_member_pages(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write one self-contained page per member and list the sections that the pages show."""
    store = report.ReportStore(spark, out or scratch_path(spark, "member-pages"))
    return pages.publish_member_pages(report_tables(spark, root), store)


def report_export_folder(spark: SparkSession, folders: dict[int, str], out: str | None = None) -> DataFrame:
    """The report pages of members' export folders as downloaded, each member on their own.

    ``folders`` maps each member's id to a plain folder of four CSV files; other tables are not read.
    """
    store = report.ReportStore(spark, out or scratch_path(spark, "folder-pages"))
    return pages.publish_member_pages(exports.folder_tables(spark, folders), store)


def write_member_exports(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write every member's rows as export files and read the files back.

    Unlike other jobs it may be given a folder with earlier exports, which the new ones replace.
    """
    path = out or scratch_path(spark, "member-exports")
    export_files.write_member_exports(film_tables(spark, root), path)
    return export_files.member_exports(spark, path)


# Export uploads

def parsed_uploads(spark: SparkSession, root: str) -> DataFrame:
    """Every upload split into header and records, checkpointed so each text is parsed once."""
    return exports.split_uploads(src.uploads(spark, root)).checkpoint()


def ingest_exports(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Parse every upload, write the rows partitioned by file kind and read them back."""
    path = out or scratch_path(spark, "parsed-exports")
    rows = exports.ingest_exports(exports.split_uploads(src.uploads(spark, root)))
    exports.write_by_file_kind(rows, path)
    # The schema is given, since no file is written where no upload is accepted.
    return spark.read.schema(rows.schema).parquet(path).select(*rows.columns)


def preview_uploaded_diaries(spark: SparkSession, root: str) -> DataFrame:
    """The report header of every accepted diary upload, taken on its own."""
    diaries = src.uploads(spark, root).where(F.col("file_name") == "diary.csv")
    rows = stored(exports.ingest_exports(exports.split_uploads(diaries)), "parsed-diaries")
    alone = rows.select(F.col("upload_id").alias("user_id"), "name", "year", "rating", "watched_date")
    return summary.header_stats(alone).withColumnRenamed("user_id", "upload_id")


def quarantine_bad_uploads(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """List rejected uploads, write the list and read it back."""
    path = out or scratch_path(spark, "quarantine")
    rejected = exports.quarantine_bad_uploads(exports.split_uploads(src.uploads(spark, root)))
    rejected.write.parquet(path)
    return spark.read.schema(rejected.schema).parquet(path)


def film_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {t: src.load_table(spark, root, t) for t in exports.TABLE_HAS}


def upsert_latest_exports(spark: SparkSession, root: str, out: str | None = None,
                          split: DataFrame | None = None) -> DataFrame:
    """Merge the newest accepted exports, write the four merged tables, read them back."""
    path = out or scratch_path(spark, "merged")
    split = split if split is not None else parsed_uploads(spark, root)
    merged = exports.upsert_latest_exports(split, film_tables(spark, root))
    merged.write.options(**COMPACT).partitionBy("table_name").parquet(path)
    return spark.read.parquet(path).select(*exports.MERGED_COLUMNS)


def refresh_report_incremental(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Publish the report, merge new uploads, then refresh only the uploading members."""
    base = out or scratch_path(spark, "refresh")
    store = report.ReportStore(spark, f"{base}/report")
    report.write_report(report_tables(spark, root), store)
    split = parsed_uploads(spark, root)
    # A stopped run may have left merged tables behind, so each run writes its own.
    merged = upsert_latest_exports(spark, root, f"{base}/merged-{uuid.uuid4().hex}", split)
    tables = {name: exports.merged_table(merged, table) for name, table in exports.REPORT_TABLES.items()}
    return report.refresh_report(tables, exports.uploading_members(split), store)
