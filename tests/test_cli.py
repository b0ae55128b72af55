"""The command line runs a job and writes its result to a new folder."""

from __future__ import annotations

import sys

from viewlog import __main__ as cli


def test_cli_writes_result(spark, sf0001, tmp_path, monkeypatch):
    out = str(tmp_path / "films_per_year")
    monkeypatch.setattr(sys, "argv", ["viewlog", "films_per_year", sf0001, out,
                                      "--shuffle-partitions", "4"])
    cli.main()
    written = spark.read.parquet(out)
    assert written.columns == ["user_id", "watch_year", "films"]
    assert written.count() > 0
    assert "header_stats" in cli.available() and "report_tables" not in cli.available()
