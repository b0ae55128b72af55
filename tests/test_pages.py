"""Member pages on made-up members: views, order of sections, contents, replacement."""

from __future__ import annotations

import json

from tests.builders import diary, film_list, ratings
from viewlog import jobs
from viewlog.plans.pages import PAGES, member_pages, publish_member_pages
from viewlog.plans.report import SECTIONS, ReportStore


def _tables(spark):
    """Member 1 has two dated entries, 2 only ratings, 3 only an undated entry, 4 only a watchlist film."""
    return {
        "diary": diary(spark, [(1, "A", 2000, "2024-01-05", 3.5), (1, "B", 2001, "2024-01-06", 4.0),
                               (3, "A", 2000, None, 5.0)]),
        "ratings": ratings(spark, [(2, "A", 2000, 3.0), (2, "B", 2001, 4.0), (2, "C", 2001, 4.0),
                                   (2, "D", 2001, 4.5)]),
        "watched": film_list(spark, []),
        "watchlist": film_list(spark, [(4, "2024-02-01")]),
    }


def _listed(shown, user, scope):
    rows = sorted((r["position"], r["section"], r["rows"]) for r in shown if (r["user_id"], r["scope"]) == (user, scope))
    assert [r[0] for r in rows] == list(range(1, len(rows) + 1))
    return {name: count for _, name, count in rows}


def test_pages_hold_every_view_in_order_and_are_replaced(spark, tmp_path):
    store = ReportStore(spark, str(tmp_path / "pages"))
    shown = publish_member_pages(_tables(spark), store).collect()
    year = _listed(shown, 1, "2024")
    assert list(year)[:2] == ["films_per_month", "films_per_week"]
    assert (year["films_per_month"], year["films_per_week"], year["films_by_weekday"]) == (12, 52, 7)
    assert "milestones" not in year and "avg_rating_by_month" not in year
    whole = _listed(shown, 1, "all-time")
    assert list(whole)[:2] == ["diary_rating_distribution", "films_per_year"]
    assert (whole["diary_rating_distribution"], whole["films_per_year"], whole["half_star_share"]) == (2, 1, 2)
    assert list(_listed(shown, 2, "all-time"))[:3] == [
        "rated_by_release_year", "avg_rating_by_release_year", "films_by_decade"]
    assert _listed(shown, 3, "all-time") == {}
    assert _listed(shown, 4, "all-time") == {"watchlist_growth": 1}

    pages = {r["user_id"]: r["views"] for r in store.read(PAGES).collect()}
    assert sorted(pages) == [1, 2, 3, 4]
    assert [v["scope"] for v in pages[1]] == ["all-time", "2024"]
    for user in (2, 3, 4):
        header = pages[user][0]["header"]
        assert (header["films"], header["avg_rating"], header["day_streak"]) == (0, None, 0)
    assert json.loads(pages[2][0]["sections"][0]["content"]) == [
        {"release_year": 2000, "films": 1}, {"release_year": 2001, "films": 3}]

    # New pages replace the earlier ones in full.
    publish_member_pages({**_tables(spark), "watchlist": film_list(spark, [])}, store)
    assert {r["user_id"] for r in store.read(PAGES).collect()} == {1, 2, 3}


def test_pages_show_all_rows_of_their_sections(spark, sf0001):
    tables = jobs.report_tables(spark, sf0001)
    views = member_pages(tables).selectExpr("user_id", "inline(views)").selectExpr(
        "user_id", "scope", "inline(sections)")
    counts = {r["section"]: r["n"] for r in views.groupBy("section").agg({"rows": "sum"})
              .withColumnRenamed("sum(rows)", "n").collect()}
    for name in ("most_rewatched", "activity_grid", "rewatches_by_month", "watchlist_growth"):
        assert counts[name] == SECTIONS[name](tables).count()
