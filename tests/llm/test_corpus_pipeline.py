"""Stages of the corpus pipeline on documents whose ids are missing or shared."""

from __future__ import annotations

import corpus_pipeline

ROWS = "doc_id bigint, text string"


def test_documents_without_an_id_of_their_own_are_judged_by_row(spark, tmp_path):
    text = lambda n: " ".join(f"w{n}x{k}" for k in range(40))
    rows = [(None, text(1)), (None, text(2)), (None, text(2)), (5, text(3)), (5, text(4)), (7, text(5)), (6, text(5)),
            (None, text(5)), (8, text(6)), (8, text(6)), (9, None), (None, None)]
    docs = spark.createDataFrame(rows, ROWS)
    order = lambda found: sorted(map(tuple, found.collect()), key=str)
    kept = [(None, text(1)), (None, text(2)), (5, text(3)), (5, text(4)), (6, text(5)), (8, text(6)), (9, None), (None, None)]
    assert order(corpus_pipeline.keep_one_copy(spark, docs, "")) == sorted(kept, key=str)
    items = spark.createDataFrame([(1, text(1)), (2, text(3))], "item_id bigint, text string")
    items.write.parquet(str(tmp_path / "benchmark.parquet"))
    clean = corpus_pipeline.drop_benchmark_passages(spark, spark.createDataFrame(kept, ROWS), str(tmp_path))
    assert order(clean) == sorted([row for row in kept if row[1] not in (text(1), text(3))], key=str)


#: Columns that the stages could mistake for their own, and one with a space and a dot in its name.
ODD = "doc_id bigint, text string, score double, places string, secret_key string, row_key int, document int, `a b.c` int, source string, n_chars bigint"


def test_stages_keep_columns_of_any_name(spark, tmp_path):
    """The credential is made up for the test."""
    key = "04dbeb7f1c2a4e6f8091a2b3c4d5e6f708192a3b"
    texts = [f"plain words number {n} river stone" for n in range(40)] + [f'token = "{key}"', "", None, "x" * 100_000]
    docs = spark.createDataFrame([(n, t, 0.5, "p", "s", 7, 8, 9, "src", len(t or "")) for n, t in enumerate(texts)], ODD)
    spark.createDataFrame([(n, 1) for n in range(40)], "doc_id bigint, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, texts[3])], "item_id bigint, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        for rows in (docs, docs.limit(0)):
            out = stage(spark, rows, str(tmp_path))
            assert out.columns == docs.columns, name
            found = out.collect()
            assert all(tuple(r)[2:8] == (0.5, "p", "s", 7, 8, 9) for r in found), name
        assert name == "quality classifier" or found == []
