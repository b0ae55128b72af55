"""Building blocks against brute force on seeded random data (made up for the test)."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from viewlog.operators.densify import densify
from viewlog.operators.runs import longest_run, runs
from viewlog.operators.topk import global_top_k, top_k_per_group


def _longest(values):
    vals = sorted(set(values))
    best = cur = 1
    for a, b in zip(vals, vals[1:]):
        cur = cur + 1 if b == a + 1 else 1
        best = max(best, cur)
    return best


def test_longest_run_matches_brute_force(spark):
    rng = random.Random(11)
    rows = []
    for g in range(40):
        size = rng.randint(1, 60)
        rows += [(g, rng.randint(0, 80)) for _ in range(size)]  # repeats included
    df = spark.createDataFrame(rows, "g int, v int")
    got = {r["g"]: r["longest"] for r in longest_run(df, ["g"], "v").collect()}
    want = {}
    for g, v in rows:
        want.setdefault(g, []).append(v)
    assert got == {g: _longest(vs) for g, vs in want.items()}
    total = {r["g"]: r["n"] for r in runs(df, ["g"], "v").groupBy("g")
             .agg(F.sum("length").alias("n")).collect()}
    assert total == {g: len(set(vs)) for g, vs in want.items()}


def test_top_k_matches_sorting(spark):
    rng = random.Random(5)
    rows = [(rng.randint(0, 9), i, rng.randint(0, 20)) for i in range(500)]
    df = spark.createDataFrame(rows, "g int, id int, score int")
    order = [F.col("score").desc(), F.col("id").asc()]
    got = {(r["g"], r["rank"]): r["id"] for r in top_k_per_group(df, ["g"], order, 3).collect()}
    want = {}
    for g in range(10):
        ranked = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[2], r[1]))[:3]
        want.update({(g, i + 1): r[1] for i, r in enumerate(ranked)})
    assert got == want
    top = [r["id"] for r in global_top_k(df, order, 7).orderBy("rank").collect()]
    assert top == [r[1] for r in sorted(rows, key=lambda r: (-r[2], r[1]))[:7]]


def test_densify_fills_the_domain(spark):
    sparse = spark.createDataFrame([(1, 2, 5), (1, 4, 7), (2, 9, 1)], "g int, b int, n int")
    dense = densify(sparse, ["g"], "b", ["n"], F.min("b"), F.max("b"), fill={"n": 0})
    got = sorted((r["g"], r["b"], r["n"]) for r in dense.collect())
    assert got == [(1, 2, 5), (1, 3, 0), (1, 4, 7), (2, 9, 1)]
