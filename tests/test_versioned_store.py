"""The batch-versioned table behind the streaming jobs."""

from __future__ import annotations

import os

from pyspark.sql.types import LongType, StructField, StructType

from viewlog.streaming.store import BatchVersionedTable

SCHEMA = StructType([StructField("k", LongType()), StructField("v", LongType())])


def test_latest_value_per_key_across_snapshots(spark, tmp_path):
    table = BatchVersionedTable(spark, str(tmp_path / "t"), ["k"], SCHEMA, compact_every=4)
    expected = {}
    for batch in range(25):
        rows = [(k, batch * 100 + k) for k in range(batch % 5, 12, 3)]
        table.write(spark.createDataFrame(rows, SCHEMA), batch)
        expected.update(dict(rows))
        if batch == 13:
            as_of_13 = dict(expected)
    assert os.path.isdir(tmp_path / "t" / "_snapshots" / "upto=24")
    assert {r["k"]: r["v"] for r in table.current().collect()} == expected
    assert {r["k"]: r["v"] for r in table.current(before_batch=14).collect()} == as_of_13
    # A batch replayed after a restart writes the same rows again: no change.
    table.write(spark.createDataFrame([(k, 2400 + k) for k in range(4, 12, 3)], SCHEMA), 24)
    assert {r["k"]: r["v"] for r in table.current().collect()} == expected


def test_batches_add_up_and_a_replayed_one_counts_once(spark, tmp_path):
    table = BatchVersionedTable(spark, str(tmp_path / "t"), ["k"], SCHEMA, compact_every=4, merge={"v": "sum"})
    assert table.current().count() == 0
    for batch in [0, 1, 2, 3, 3, 4, 5, 6, 6]:
        table.write(spark.createDataFrame([(k, 10 ** batch) for k in range(batch + 1)], SCHEMA), batch)
    assert os.path.isdir(tmp_path / "t" / "_snapshots" / "upto=4")
    assert {r["k"]: r["v"] for r in table.current().collect()} == {k: sum(10 ** b for b in range(k, 7)) for k in range(7)}
    assert {r["k"]: r["v"] for r in table.current(before_batch=4).collect()} == {k: sum(10 ** b for b in range(k, 4)) for k in range(4)}


def test_snapshots_do_not_rewrite_the_whole_history(spark, tmp_path):
    table = BatchVersionedTable(spark, str(tmp_path / "t"), ["k"], SCHEMA, compact_every=2, merge={"v": "sum"})
    for batch in range(9):
        table.write(spark.createDataFrame([(batch, 1)], SCHEMA), batch)
    written = {upto: spark.read.schema(SCHEMA).parquet(f"{table.path}/_snapshots/upto={upto}/*/*").count() for upto in (2, 4, 6, 8)}
    assert written == {2: 2, 4: 4, 6: 2, 8: 8}
    assert {r["k"]: r["v"] for r in table.current().collect()} == dict.fromkeys(range(9), 1)
    assert {r["k"]: r["v"] for r in table.current(before_batch=8).collect()} == dict.fromkeys(range(8), 1)
