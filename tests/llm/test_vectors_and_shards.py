"""Whitened vectors, shards and spelling variants against plain versions and odd rows."""

from __future__ import annotations

import re
import zlib
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from viewlog.llm.sharding import shard_documents
from viewlog.llm.variants import LOWER, WORDS, near_words, spelling_variants
from viewlog.llm.whitening import fit_whitening, whiten

VECTORS = "vec_id bigint, embedding array<float>, x string, whitened int"
DOCS = "doc_id bigint, text string, key string, shard string, `a b` int"


def vectors(spark, rows):
    return spark.createDataFrame([(n, None if v is None else [None if c is None else float(c) for c in v], "x", 1)
                                  for n, v in enumerate(rows)], VECTORS)


def documents(spark, texts):
    """Made-up documents, with extra columns whose names the operations also use."""
    return spark.createDataFrame([(n, t, "a", "b", 1) for n, t in enumerate(texts)], DOCS)


def test_whitened_vectors_have_the_components_of_the_covariance(spark):
    draw = np.random.default_rng(4)
    good = draw.normal(size=(300, 6)) @ np.diag([9, 5, 3, 2, 1, 0.1]) + 40
    good[:, 5] = good[:, 0]  # a dimension that another one gives
    rows = [*good, *[good[0]] * 200, None, [], [1.0] * 5, [None] * 6, [float("nan")] * 6, [float("inf")] * 6, [1e30] * 6]
    table = vectors(spark, rows).repartition(5)
    model = fit_whitening(table)
    x = np.floor(256 * good.astype(np.float32).astype(float))
    values, turned = np.linalg.eigh(np.cov(x.T, bias=True))
    order = np.argsort(-values)[:4]
    assert model.count == 300 and model.identity_error < 1e-9
    assert np.allclose(model.variances, values[order]) and np.allclose(model.explained, values[order] / values.sum())
    found = {r["vec_id"]: r for r in whiten(table, model).collect()}
    assert sorted(found) == list(range(500))
    plain = (x - x.mean(axis=0)) @ turned[:, order] / np.sqrt(values[order])
    assert np.allclose(np.abs(plain), np.abs([found[n]["whitened"] for n in range(300)]), atol=1e-8)
    exact = ((300 * x.astype(int) - x.sum(axis=0).astype(int)) ** 2).sum(axis=1)
    assert [found[n]["deviation"] for n in range(300)] == exact.tolist() and found[450]["deviation"] == exact[0]


def test_whitening_without_variance_has_no_components(spark):
    same = vectors(spark, [[1, 2]] * 5)
    assert {tuple(r["whitened"]) for r in whiten(same, fit_whitening(same)).collect()} == {()}
    line = vectors(spark, [[n, 2 * n, 0] for n in range(9)])
    assert {len(r["whitened"]) for r in whiten(line, fit_whitening(line)).collect()} == {1}
    for rows in ([None, []], [[float("nan")]]):
        none = vectors(spark, rows)
        assert whiten(none, fit_whitening(none)).count() == 0


def placed(spark, docs, **options):
    """Rows by id, after checking that counts are even and slots gapless."""
    rows, slots = shard_documents(docs, rows_per_part=30, **options).collect(), defaultdict(list)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
    sizes = [len(slots[s]) for s in range(options["shards"])]
    assert max(sizes) - min(sizes) <= 1 and all(sorted(s) == list(range(len(s))) for s in slots.values())
    return rows


def test_shards_are_even_and_keep_copies_together(spark):
    texts = [f"text {n // 3}" for n in range(90)] + [f"é {n}" for n in range(60)] + [None, None, "", ""]
    rows = placed(spark, documents(spark, texts), shards=4)
    assert len(rows) == len(texts)
    of = defaultdict(list)
    for r in rows:
        data = (texts[r["doc_id"]] or "").encode()
        assert (r["size"], r["text_crc32"]) == (len(data) + 1, zlib.crc32(data))
        of[texts[r["doc_id"]]].append(r["shard"])
    assert sum(len(set(shards)) > 1 for text, shards in of.items() if text is not None) <= 1


def test_shards_hold_groups_larger_than_a_shard(spark):
    rows = placed(spark, documents(spark, ["same"] * 250 + [f"t{n}" for n in range(350)]).repartition(4), shards=6)
    counts = Counter(r["shard"] for r in rows if r["doc_id"] < 250)
    assert sorted(counts.values())[-2:] == [100, 100] and len(counts) <= 4
    rows = placed(spark, documents(spark, ["same"] * 50), shards=4)
    assert len(rows) == 50
    assert placed(spark, documents(spark, ["a", "b"]), shards=4) and not placed(spark, documents(spark, []), shards=2)


def test_shards_gather_documents_that_only_partly_share_links(spark):
    # Twenty topics of ten documents; each document shares links with about four others of its topic at a time.
    topic = F.floor(F.col("doc_id") / 10).cast("string")
    links = F.array(*[F.concat_ws("-", topic, F.lit(k), F.pmod(F.xxhash64("doc_id", F.lit(k)), F.lit(2))) for k in range(5)])
    shard = {r["doc_id"]: r["shard"] for r in placed(spark, documents(spark, map(str, range(200))), shards=4, links=links)}
    pairs = [(10 * t + a, 10 * t + b) for t in range(20) for a in range(10) for b in range(a)]
    assert sum(shard[a] != shard[b] for a, b in pairs) < 0.25 * len(pairs)  # by chance it would be three quarters


def test_spelling_variants_equal_brute_force(spark):
    draw = np.random.default_rng(2)
    stems = ["".join(draw.choice(list("abcé"), size)) for size in draw.integers(4, 9, 60)] + ["aaaaaaa", "aaaaaa", "aaaaaaaa"]
    typed = []
    for stem in stems:
        typed += [stem] * int(draw.integers(1, 60))
        for _ in range(6):
            at = int(draw.integers(len(stem)))
            typed.append(str(draw.choice([stem[:at] + stem[at + 1:], stem[:at] + "b" + stem[at:], stem[:at] + "É" + stem[at + 1:]])))
    texts = [" 7,".join(draw.permutation(typed).tolist()).replace("a", "A", 50) for _ in range(2)] + ["", None, "x" * 3000, "1 2"]
    counts = Counter(w.translate(LOWER) for t in texts for w in re.findall(WORDS, t or ""))
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 2}

    def apart(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a):
            last, row[0] = row[0], i + 1
            for j, y in enumerate(b):
                last, row[j + 1] = row[j + 1], min(last + (x != y), row[j] + 1, row[j + 1] + 1)
        return row[-1]

    near = {w: [v for v in counts if abs(len(v) - len(w)) < 2 and apart(v, w) == 1] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[word] = best if best and counts[best] >= 3 * counts[word] else None

    def root(word):
        return root(form[word]) if form[word] else word

    expected = {(w, form[w], root(w), counts[w], len(near[w]), counts.get(form[w])) for w in counts}
    docs = documents(spark, texts)
    assert {tuple(r) for r in spelling_variants(docs, least_letters=5, times=3).collect()} == expected
    assert any(form[w] and root(w) != form[w] for w in counts)
    words = spark.createDataFrame(list(counts.items()), "word string, n bigint")
    for size in (3, 4096):  # small blocks cut most ranges
        pairs = [(r["word"], r["near"]) for r in near_words(words, range_words=size).collect()]
        assert sorted(pairs) == sorted((w, v) for w in near for v in near[w])
    assert spelling_variants(docs.limit(0)).count() == 0
