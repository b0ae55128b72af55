"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd

TABLES = ["members", "diary_entries", "film_ratings", "watched_films", "watchlist_entries",
          "export_uploads"]


def duck_connection(root: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with every table of ``root`` registered as a view under its name."""
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits)
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        return pd.Timestamp(v).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, bool):
        return v
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    return v


def _rows(records, digits: int):
    rows = [tuple(_norm(v, digits) for v in r) for r in records]
    return sorted(rows, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0)
                                            for x in r))


def compare(spark_df, con, sql: str, digits: int = 9) -> list[str]:
    """Differences between the Spark result and the SQL result (empty when equal)."""
    got_cols = spark_df.columns
    rel = con.sql(sql)
    want_cols = rel.columns
    problems = []
    if got_cols != want_cols:
        problems.append(f"columns {got_cols} != {want_cols}")
        return problems
    got = _rows([tuple(r) for r in spark_df.collect()], digits)
    want = _rows(rel.fetchall(), digits)
    if len(got) != len(want):
        problems.append(f"row count {len(got)} != {len(want)}")
    got_set, want_set = set(got), set(want)
    missing = [r for r in want if r not in got_set]
    extra = [r for r in got if r not in want_set]
    if missing or extra:
        problems.append(f"{len(missing)} missing e.g. {missing[:3]}; {len(extra)} extra e.g. {extra[:3]}")
    return problems
