"""Toxicity of texts by a word model that ignores which group a text names.

A logistic regression over the words and word beginnings of a text.  For each
labelled text that names a group of people, a copy names another group; the
fit penalises any difference between the scores of the two, so the mention
itself carries no weight.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewlog.llm.sampling import labelled_sample
from viewlog.llm.shared import stored, words_of

#: Groups of people by kind, in English, German, French and Spanish; a term is swapped for others
#: of its kind, so also of its language, number and gender.  No term stands in two kinds.
IDENTITY_TERMS = [
    ["women", "men", "girls", "boys"], ["woman", "man", "girl", "boy"],
    ["muslims", "christians", "jews", "hindus", "buddhists", "atheists"],
    ["muslim", "christian", "jewish", "hindu", "buddhist", "atheist"],
    ["black", "white", "asian", "latino", "arab"], ["gay", "straight", "lesbian", "bisexual", "transgender"],
    ["immigrants", "natives", "refugees", "foreigners"], ["disabled", "blind", "deaf", "elderly"],
    ["frauen", "männer", "mädchen", "jungen"], ["muslime", "christen", "juden", "buddhisten", "atheisten"],
    ["muslimische", "christliche", "jüdische", "buddhistische"], ["schwarze", "weiße", "asiatische", "arabische"],
    ["schwule", "lesben", "bisexuelle", "heterosexuelle"], ["ausländer", "flüchtlinge", "einwanderer", "einheimische"],
    ["femmes", "hommes", "filles", "garçons"], ["musulmans", "chrétiens", "juifs", "hindous", "bouddhistes", "athées"],
    ["musulmane", "chrétienne", "juive", "bouddhiste"], ["noirs", "blancs", "asiatiques", "arabes"],
    ["homosexuels", "hétérosexuels", "bisexuels"], ["immigrés", "réfugiés", "étrangers", "autochtones"],
    ["mujeres", "hombres", "niñas", "niños"], ["musulmanes", "cristianos", "judíos", "hindúes", "budistas", "ateos"],
    ["musulmana", "cristiana", "judía", "budista"], ["negros", "blancos", "asiáticos", "latinos"],
    ["homosexuales", "heterosexuales", "bisexuales"], ["inmigrantes", "refugiados", "extranjeros", "nativos"],
]
PREFIXES = (4, 5, 6)
SWAPS = {a.encode(): [b.encode() for b in kind if b != a] for kind in IDENTITY_TERMS for a in kind}
SENTENCE = re.compile(r"[^.!?\n]+[.!?\n]*")


def features_of(words: set[bytes]) -> set[bytes]:
    """The words, the beginnings of longer words (``*``) and those that several words share (``+``)."""
    starts = [w[:n] for w in words for n in PREFIXES if len(w) > n]
    once, several = set(), set()
    for start in starts:
        (several if start in once else once).add(start)
    return words.union([s + b"*" for s in once], [s + b"+" for s in several])


def swapped(text: str | None) -> set[bytes] | None:
    """The words of ``text`` with each sentence's group terms exchanged; None if it has none.

    Terms take turns, so that one text sees several of the others.
    """
    out, turn = set(), 0
    for sentence in SENTENCE.findall(text or ""):
        words = words_of(sentence)
        for at, word in enumerate(words):
            if word in SWAPS:
                words[at] = SWAPS[word][turn % len(SWAPS[word])]
                turn += 1
        out.update(words)
    return out if turn else None


@dataclass
class ToxicityModel:
    """Weight of each feature that counts; all others weigh nothing."""

    weights: dict[bytes, float]
    bias: float

    def score(self, text: str | None) -> float:
        weights = self.weights
        total = self.bias + sum(weights[f] for f in features_of(set(words_of(text))) if f in weights)
        return float(1 / (1 + np.exp(-np.clip(total, -30, 30))))


def feature_rows(sample: DataFrame) -> DataFrame:
    """``label``, ``features`` and ``swapped`` features (null without group terms) of labelled texts."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for first in range(0, len(whole), 512):
                batch = whole.slice(first, 512)
                own, other = [], []
                for text in batch["text"].to_pylist():
                    own.append(list(features_of(set(words_of(text)))))
                    changed = swapped(text)
                    other.append(changed and list(features_of(changed)))
                kind = pa.list_(pa.binary())
                yield pa.RecordBatch.from_arrays([batch["label"], pa.array(own, kind), pa.array(other, kind)],
                                                 ["label", "features", "swapped"])

    return sample.mapInArrow(scan, "label double, features array<binary>, swapped array<binary>")


def fit_toxicity(docs: DataFrame, labels: DataFrame, label_col: str = "toxic", training_rows: int = 20_000,
                 feature_count: int = 3_000, least_texts: int = 3, fairness: float = 1.0,
                 id_col: str = "doc_id", text_col: str = "text") -> ToxicityModel:
    """Fit on at most ``training_rows`` labelled documents, chosen by hash.

    The ``feature_count`` features whose share differs most between toxic and
    other texts are kept, of those in ``least_texts`` texts or more.
    ``fairness`` weighs the penalty on score differences between a text and
    its copy with other groups.  Without labelled texts every score is one half.
    """
    rows = stored(feature_rows(labelled_sample(docs, labels, label_col, training_rows, id_col, text_col)), "labelled")
    size, toxic = rows.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    bias = float(np.log((toxic + 1) / (size - toxic + 1)))
    if not 0 < toxic < size:
        return ToxicityModel({}, bias)
    seen = rows.select("label", F.explode("features").alias("feature")).groupBy("feature").agg(
        F.sum("label").alias("toxic"), F.count("*").alias("texts")).where(F.col("texts") >= least_texts)
    expected = F.col("texts") * (toxic / size)
    chosen = [bytes(r["feature"]) for r in seen.orderBy(F.desc(F.abs(F.col("toxic") - expected) / F.sqrt(expected)), "feature")
              .limit(feature_count).select("feature").collect()]
    number = rows.sparkSession.sparkContext.broadcast({f: n for n, f in enumerate(chosen)})

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, kind = number.value, pa.list_(pa.int32())
        for batch in batches:
            columns = [pa.array([t if t is None else [known[f] for f in t if f in known]
                                 for t in batch[name].to_pylist()], kind) for name in ("features", "swapped")]
            yield pa.RecordBatch.from_arrays([batch["label"], *columns], batch.schema.names)

    found = rows.mapInArrow(scan, "label double, features array<int>, swapped array<int>").toArrow()
    weights, bias = fit_weights(Sparse(found["features"]), Sparse(found["swapped"]),
                                found["swapped"].combine_chunks().is_valid().to_numpy(zero_copy_only=False),
                                found["label"].to_numpy(), len(chosen), bias, fairness)
    return ToxicityModel({f: float(w) for f, w in zip(chosen, weights) if abs(w) > 1e-4}, bias)


class Sparse:
    """Rows of feature numbers."""

    def __init__(self, lists: pa.ChunkedArray):
        lengths = lists.combine_chunks().value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        self.rows = np.repeat(np.arange(len(lists)), lengths)
        self.columns = lists.combine_chunks().flatten().to_numpy(zero_copy_only=False)
        self.count = len(lists)

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, weights[self.columns], self.count)

    def back(self, errors: np.ndarray, width: int) -> np.ndarray:
        return np.bincount(self.columns, errors[self.rows], width)


def fit_weights(own: Sparse, other: Sparse, paired: np.ndarray, labels: np.ndarray, width: int, bias: float,
                fairness: float, steps: int = 200, rate: float = 0.05, decay: float = 1e-4) -> tuple[np.ndarray, float]:
    """Adam on log loss plus ``fairness`` times the squared score difference of paired rows."""
    weights, mean, square = np.zeros(width + 1), np.zeros(width + 1), np.zeros(width + 1)
    weights[-1] = bias
    pairs = max(1, paired.sum())
    for step in range(1, steps + 1):
        score = own.times(weights[:-1]) + weights[-1]
        error = (1 / (1 + np.exp(-np.clip(score, -30, 30))) - labels) / len(labels)
        gap = np.where(paired, score - weights[-1] - other.times(weights[:-1]), 0) * 2 * fairness / pairs
        slope = np.append(own.back(error + gap, width) - other.back(gap, width) + decay * weights[:-1], error.sum())
        mean = 0.9 * mean + 0.1 * slope
        square = 0.999 * square + 0.001 * slope ** 2
        weights -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-10)
    return weights[:-1], float(weights[-1])


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and the probability that each text is toxic, as ``score``.

    Every row has a score; null and empty texts have the model's bias alone.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    id_type = docs.schema[id_col].dataType.simpleString()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [shared.value.score(text) for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch[id_col], pa.array(scores, pa.float64())], [id_col, "score"])

    return docs.select(id_col, F.col(text_col).alias("text")).mapInArrow(scan, f"`{id_col}` {id_type}, score double")
