"""Report pages: one self-contained page per member, every view in display order.

A page holds an all-time view and a view per watch year.  Each view has its
header and its sections, whose rows are stored as JSON, so that a page can be
shown without reading any other table.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewlog.functions.exprs import ALL_TIME
from viewlog.plans.base import SCOPE, UK, USER
from viewlog.plans.report import PARALLEL_WRITES, SECTIONS, ReportStore, Tables, with_layers, with_scope
from viewlog.session import read_by, scratch_path, write_by

# Sections of the all-time view and of a year's view, in display order.
ALL_TIME_VIEW = ["diary_rating_distribution", "rated_by_release_year", "avg_rating_by_release_year",
                 "films_per_year", "films_by_decade", "avg_rating_by_decade", "most_rewatched",
                 "activity_grid", "avg_rating_by_month", "films_by_weekday", "avg_rating_by_watch_year",
                 "half_star_share", "rating_normal_curve", "era_share", "rewatches_by_year",
                 "watchlist_growth"]
YEAR_VIEW = ["films_per_month", "films_per_week", "milestones", "most_rewatched", "activity_grid",
             "avg_rating_by_month", "films_by_weekday", "rewatches_by_month"]

PAGES = "member_pages"
BLOCK = "struct<_place:int,section:string,rows:bigint,content:string>"


def _place(name: str, view: list[str]) -> int | None:
    return view.index(name) if name in view else None


def _blocks(name: str, rows: DataFrame) -> DataFrame:
    """A section's rows as one JSON text per member and view that shows the section."""
    place = (F.when(F.col(SCOPE) == ALL_TIME, F.lit(_place(name, ALL_TIME_VIEW)))
             .otherwise(F.lit(_place(name, YEAR_VIEW))).cast("int"))
    content = F.array_sort(F.collect_list(F.struct(*[c for c in rows.columns if c not in UK])))
    return (rows.withColumn("_place", place).where(F.col("_place").isNotNull())
            .groupBy(*UK, "_place")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.to_json(content, {"ignoreNullFields": "false"}).alias("content"))
            .select(*UK, F.struct("_place", F.lit(name).alias("section"), "rows", "content").alias("_block")))


def _parts(tables: Tables, names: list[str]) -> DataFrame:
    """The headers and the blocks of all named sections, written by concurrent jobs and read back as one table.

    Each section is planned on its own, which takes less time than one
    plan of them all, and a lost executor repeats one section at most.
    All are stored by member, so that pages are put together where the parts lie.
    """
    layered = with_layers(tables)
    spark = tables["diary"].sparkSession
    folder = scratch_path(spark, "page-parts")
    header = _headers(tables, SECTIONS["header_stats"](layered)).withColumn("_block", F.lit(None).cast(BLOCK))

    def write(name: str) -> None:
        blocks = _blocks(name, with_scope(SECTIONS[name](layered)))
        write_by(blocks.withColumn("header", F.lit(None).cast(header.schema["header"].dataType)), USER, f"{folder}/{name}")

    with ThreadPoolExecutor(PARALLEL_WRITES) as pool:
        headers = pool.submit(write_by, header, USER, f"{folder}/headers")
        list(pool.map(write, names))
        headers.result()
    return read_by(spark, header.schema, USER, folder)


def _headers(tables: Tables, header: DataFrame) -> DataFrame:
    """The header of every view; members without diary rows get zeros and a null mean."""
    members = None
    for rows in tables.values():
        members = rows.select(USER) if members is None else members.union(rows.select(USER))
    everyone = members.distinct().withColumn(SCOPE, F.lit(ALL_TIME))
    filled = (header.join(everyone, UK, "full")
              .fillna(0, ["films", "day_streak", "week_streak", "multi_film_days"]))
    return filled.select(*UK, F.struct(*[c for c in header.columns if c not in UK]).alias("header"))


def member_pages(tables: Tables) -> DataFrame:
    """One row per member with a row in any table: ``user_id`` and ``views``.

    Views come in display order, all time first and then the newest year;
    each has its ``scope``, ``header`` and numbered ``sections``.  Sections
    without rows are left out.  What meets in one task is one member's page,
    made of aggregated rows and not of raw entries.  The sections are written
    to the shared scratch folder when this is called.
    """
    names = list(dict.fromkeys(ALL_TIME_VIEW + YEAR_VIEW))
    parts = _parts(tables, names)
    ordered = F.array_sort(F.collect_list("_block"))
    numbered = F.transform(ordered, lambda b, i: F.struct(
        (i + 1).cast("int").alias("position"), b["section"].alias("section"), b["rows"].alias("rows"),
        b["content"].alias("content")))
    views = (parts.groupBy(*UK)
             .agg(F.first("header", ignorenulls=True).alias("header"), numbered.alias("sections"))
             .where(F.col("header").isNotNull()))
    # "all-time" sorts after every year, so descending order puts it first.
    return views.groupBy(USER).agg(
        F.sort_array(F.collect_list(F.struct(SCOPE, "header", "sections")), asc=False).alias("views"))


def shown_sections(pages: DataFrame) -> DataFrame:
    """Every section that the pages show: its member, view, position and number of rows."""
    return (pages.select(USER, F.explode("views").alias("view"))
            .select(USER, F.col("view.scope").alias(SCOPE), F.explode("view.sections").alias("part"))
            .select(*UK, "part.section", "part.position", "part.rows"))


def publish_member_pages(tables: Tables, store: ReportStore) -> DataFrame:
    """Write every member's page and list the shown sections, read back from the files.

    The pages form a new version of ``store``, which replaces all earlier
    pages for its readers once it is complete.
    """
    version = store.publish({PAGES: with_scope(member_pages(tables))})
    return shown_sections(store.read(PAGES, version))
