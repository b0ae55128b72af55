"""Viewing sessions do not depend on how and when entries arrive."""

from __future__ import annotations

import datetime as dt
import os
import random

from tests.builders import DIARY_SCHEMA, d
from viewlog.session import scratch_path
from viewlog.streaming.sessions import sessions, session_slots, start_viewing_sessions, viewing_sessions_result

START = dt.datetime(2024, 1, 1, 1)
PAUSE = dt.timedelta(hours=3)


def _row(user: int, minutes: int, watched: str | None = None) -> tuple:
    return (user, START + dt.timedelta(minutes=minutes), None, None, None, None, None, None, d(watched))


def _expected(rows: list[tuple]) -> list[tuple]:
    found = []
    for user, at, *_, watched in sorted(rows, key=lambda r: r[:2]):
        if not found or found[-1][0] != user or at - found[-1][2] > PAUSE:
            found.append([user, at, at, 0, []])
        found[-1][2], found[-1][3] = at, found[-1][3] + 1
        found[-1][4] += [watched] if watched else []
    return [(u, a, b, n, min(days, default=None), max(days, default=None)) for u, a, b, n, days in found]


def test_sessions_equal_a_walk_through_the_entries(spark):
    rng = random.Random(1)
    rows = [_row(rng.randint(1, 5), rng.randint(0, 300) * 60 // rng.choice([1, 2, 7]), rng.choice([None, "2024-01-01", "2023-05-05"]))
            for _ in range(400)]
    rows += rows[:20] + [_row(9, 0), _row(9, 180), _row(9, 361)]  # exactly three hours apart, then a minute more
    found = sessions(session_slots(spark.createDataFrame(rows, DIARY_SCHEMA))).orderBy("user_id", "started_at").collect()
    assert [tuple(r) for r in found] == _expected(rows)


def test_a_late_entry_joins_two_sessions_after_a_restart(spark):
    run = scratch_path(spark, "test-sessions")
    arrivals = [[_row(1, 0, "2024-01-01"), _row(1, 300), _row(2, 0)], [_row(1, 150, "2023-12-31")]]
    counts = []
    for rows in arrivals:
        spark.createDataFrame(rows, DIARY_SCHEMA).coalesce(1).write.mode("append").parquet(f"{run}/in")
        stream = spark.readStream.schema(spark.read.parquet(f"{run}/in").schema).parquet(f"{run}/in")
        start_viewing_sessions(stream, f"{run}/out", f"{run}/checkpoint").awaitTermination()
        counts.append(viewing_sessions_result(spark, f"{run}/out").count())
    assert counts == [3, 2]
    found = viewing_sessions_result(spark, f"{run}/out").orderBy("user_id").collect()
    assert [tuple(r) for r in found] == _expected(sum(arrivals, []))
    # Batches are condensed on their own, so nothing has to be kept in memory between them.
    assert not os.path.exists(f"{run.removeprefix('file:')}/checkpoint/state")
