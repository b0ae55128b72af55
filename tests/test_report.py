"""The report: manifests agree with the sections, and published files read back."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import functions as F

from viewlog import jobs
from viewlog.plans import report


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_manifest_counts_each_section(spark, sf0001):
    tables = jobs.report_tables(spark, sf0001)
    manifest = {(r["section"], r["scope"]): r["rows"] for r in report.build_report(tables).collect()}
    assert manifest[("header_stats", "all-time")] == (
        jobs.header_stats(spark, sf0001).where(F.col("scope") == "all-time").count())
    assert manifest[("films_per_year", "all-time")] == jobs.films_per_year(spark, sf0001).count()
    cal = jobs.activity_calendar(spark, sf0001).groupBy("scope").count().collect()
    for r in cal:
        assert manifest[("activity_calendar", r["scope"])] == r["count"]
    year = {(r["section"], r["scope"]): r["rows"]
            for r in report.build_report_for_year(tables, 2025).collect()}
    assert year and all(manifest[k] == v for k, v in year.items())
    assert {k for k in manifest if k[1] == "2025"} == set(year)


def test_write_report_round_trip_and_rerun(spark, sf0001, tmp_path):
    out = str(tmp_path / f"report-{uuid.uuid4().hex}")
    first = jobs.write_report(spark, sf0001, out)
    expected = _rows(jobs.build_report(spark, sf0001))
    assert _rows(first) == expected
    assert _rows(jobs.write_report(spark, sf0001, out)) == expected
    store = report.ReportStore(spark, out)
    section = store.read("films_per_month")
    assert dict(section.dtypes)["scope"] == "string"
    assert os.path.isdir(store.section_path("films_per_month"))


def test_deltas_rewrite_only_refreshed_members(spark, sf0001, tmp_path):
    tables = jobs.report_tables(spark, sf0001)
    store = report.ReportStore(spark, str(tmp_path / f"store-{uuid.uuid4().hex}"))
    report.write_report(tables, store)
    users = [r["user_id"] for r in tables["diary"].select("user_id").distinct()
             .orderBy("user_id").limit(3).collect()]
    # Member 0 loses every dated entry (their year scopes must disappear).
    changed = {**tables, "diary": tables["diary"].where(
        (F.col("user_id") != users[0]) | F.col("watched_date").isNull())}
    first = spark.createDataFrame([(users[0],), (users[1],)], "user_id bigint")
    report.refresh_report(changed, first, store)
    # A second refresh of another member, with their watchlist emptied.
    changed2 = {**changed, "watchlist": changed["watchlist"].where(F.col("user_id") != users[2])}
    second = spark.createDataFrame([(users[2],)], "user_id bigint")
    after = report.refresh_report(changed2, second, store)
    assert _rows(after) == _rows(report.build_report(changed2))
    version = store.current_version()
    layers = store.deltas(version)
    assert len(layers) == 2
    delta_users = {r["user_id"] for r in spark.read.parquet(
        f"{store.root}/v{version}/delta-{layers[0]}/films_per_day").select("user_id").collect()}
    assert delta_users <= {users[0], users[1]}
    store.compact()
    assert store.deltas(store.current_version()) == []
    assert _rows(store.manifest()) == _rows(report.build_report(changed2))
    # Contents, not only counts, equal a fresh computation after refresh and compaction.
    for name in ("header_stats", "films_per_month", "half_star_share"):
        fresh = report.with_scope(report.SECTIONS[name](changed2))
        stored = store.read(name).select(*fresh.columns)
        assert stored.exceptAll(fresh).count() == fresh.exceptAll(stored).count() == 0


def test_sections_from_layers_equal_those_from_the_diary(spark, sf0001):
    tables = jobs.report_tables(spark, sf0001)
    layered = report.with_layers(tables)
    plain = lambda df: sorted((tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect()), key=str)
    for name, section in report.SECTIONS.items():
        if name not in ("activity_calendar", "films_per_day"):  # the grid holds the same counts
            assert plain(section(layered)) == plain(section(tables)), name


def test_replaced_versions_go_once_nobody_reads_them(spark, tmp_path):
    store = report.ReportStore(spark, str(tmp_path / "store"))
    rows = lambda n: {"films": spark.createDataFrame([(n, "all-time")], "n int, scope string")}
    first = store.publish(rows(1))
    other_run = report.ReportStore(spark, store.root)
    with other_run.reading() as version:
        assert version == first
        second = store.publish(rows(2))
        assert store.retire() == [] and other_run.read("films", version).first()["n"] == 1
    assert other_run.superseded() == [first] and other_run.retire() == []  # it wrote none of them
    assert store.retire() == [first] and store.retire() == []
    assert store.superseded() == [] and store.read("films").first()["n"] == 2 and store.current_version() == second
    assert sorted(os.listdir(store.root)) == [f"v{second}"]
