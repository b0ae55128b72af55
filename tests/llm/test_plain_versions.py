"""Corpus operations against plain Python versions, and the whole pipeline on small made-up tables."""

from __future__ import annotations

import datetime as dt
import os
import re
import zlib

import numpy as np

import corpus_pipeline
from viewlog.llm import quality
from viewlog.llm.revisits import resolve_revisits
from viewlog.llm.token_counts import count_section_tokens, encoding

PLAIN = "river stone house garden light water morning letter table window bread road cloud winter".split()


def test_word_vectors_equal_sums_over_neighbours(spark):
    random = np.random.default_rng(4)
    texts = [" ".join(random.choice(PLAIN[:6], n % 9)) + "!" * (n % 3) for n in range(40)] + ["", None, "river river river"]
    index, sums = quality.random_index(), np.zeros((quality.VOCABULARY, quality.DIMENSIONS))
    sequences = []
    for text in texts:
        own = [2 + zlib.crc32(t.encode()) % (quality.VOCABULARY - 2) for t in re.findall(r"\w+|[^\w\s]+", text or "")]
        own = [quality.AGAIN if n and own[n - 1] == word else word for n, word in enumerate(own)]
        sequences.append(own)
        for n, word in enumerate(own):
            for near in own[max(0, n - quality.WINDOW):n + quality.WINDOW + 1]:
                for place in index[near]:
                    sums[word, place % quality.DIMENSIONS] += 1 if place < quality.DIMENSIONS else -1
    expected = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
    docs = spark.createDataFrame([(n, t) for n, t in enumerate(texts)], "doc_id bigint, text string").repartition(3)
    vectors = quality.word_vectors(docs)
    assert np.allclose(vectors, expected, atol=1e-6)
    means = quality.pooled(texts, vectors, quality.TokenNumbers())
    assert np.allclose(means, [expected[s].mean(axis=0) if s else np.zeros(quality.DIMENSIONS) for s in sequences], atol=1e-5)
    assert not quality.word_vectors(docs.limit(0)).any()


def test_section_tokens_equal_a_walk_over_tokens(spark):
    random = np.random.default_rng(6)
    pieces = ["river", " stone", "\n", "\n\n", "  ", "é", "日本", "12,5", " it's", "\t"]
    texts = ["".join(random.choice(pieces, n)) for n in range(60)] + ["", None, "\n", "a\n" * 3000]
    coder = encoding(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))[0]
    expected = []
    for doc, text in enumerate(texts):
        if text is None:
            continue
        data, counts, at = text.encode(), [0] * (text.count("\n") + 1), 0
        for token in coder.encode(text):
            counts[data[:at].count(b"\n")] += 1
            at += len(coder.decode_single_token_bytes(token))
        expected += [(doc, section, tokens) for section, tokens in enumerate(counts)]
    docs = spark.createDataFrame([(n, t, 1) for n, t in enumerate(texts)], "doc_id bigint, text string, tokens int")
    found = count_section_tokens(docs).select("doc_id", "section", "tokens").collect()
    assert sorted(map(tuple, found)) == expected
    assert count_section_tokens(docs.limit(0)).count() == 0


def test_revisits_equal_a_search_through_all_captures(spark):
    """Many made-up captures of few addresses, with ties in time, over several slices."""
    random = np.random.default_rng(7)
    rows = []
    for n in range(400):
        revisit, tag = random.random() < 0.4, f'"{random.integers(3)}"'
        rows.append((n, "revisit" if revisit else "response", f"http://site.org/{random.integers(4)}",
                     dt.datetime(2024, 1, 1) + dt.timedelta(minutes=int(random.integers(300))),
                     304 if revisit else int(random.choice([200, 200, 404])), {"etag": tag} if random.random() < 0.8 else {},
                     None if revisit else f"body {n}"))
    expected = {}
    for n, kind, url, at, _, headers, _ in rows:
        if kind == "revisit":
            earlier = [(r[3], r[0]) for r in rows if r[1] == "response" and r[4] == 200 and r[2] == url and r[3] < at]
            source = max(earlier)[1] if earlier else None
            old = rows[source][5].get("etag") if earlier else None
            outcome = ("missing" if not earlier else "unchecked" if not (old and headers)
                       else "resolved" if old == headers["etag"] else "changed")
            expected[n] = (source, outcome, f"body {source}" if outcome in ("resolved", "unchecked") else None)
    captures = spark.createDataFrame(rows, "record_id bigint, record_type string, url string, captured_at timestamp, status int, "
                                           "headers map<string,string>, body string")
    for slice_seconds in (1800, 86_400):
        found = resolve_revisits(captures, slice_seconds).collect()
        assert {r["record_id"]: (r["source_id"], r["outcome"], r["body"]) for r in found} == expected


def test_whole_pipeline(spark, tmp_path):
    """Every third text is spoilt; of the good ones a copy and a benchmark passage go, and a made-up credential is replaced."""
    random = np.random.default_rng(8)
    texts = [" ".join(random.choice(PLAIN, 40)) for _ in range(400)]
    texts = [t.replace(" ", "*** ") if n % 3 == 0 else t for n, t in enumerate(texts)]
    texts[200] = texts[100]
    texts[10] += ' token = "04dbeb7f1c2a4e6f8091a2b3c4d5e6f708192a3b"'
    docs = spark.createDataFrame([(n, t, "src", "en", len(t)) for n, t in enumerate(texts)],
                                 "doc_id bigint, text string, source string, lang string, n_chars bigint")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(n, int(n % 3 != 0)) for n in range(400)]
    spark.createDataFrame(labels, "doc_id bigint, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([("i", texts[50])], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r["doc_id"] for r in packed} == {n for n in range(400) if n % 3} - {200, 50}
    tokens = {r["doc_id"]: r["doc_tokens"] for r in packed}
    assert sum(r["length"] for r in packed) == sum(tokens.values()) and tokens[10] < 60
