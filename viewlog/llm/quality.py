"""Text quality from random-indexing word vectors and a small neural network.

A word's vector is the sum, over the whole corpus, of sparse random vectors
that stand for the words around it.  A document's vector is the mean of its
words' vectors; a two-layer network turns it into a probability, calibrated
with a temperature on labelled texts that the network was not fitted to.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from viewlog.llm.sampling import labelled_sample

TOKEN = re.compile(r"\w+|[^\w\s]+")
#: Words share this many vectors by hash, so the table never grows with the corpus.
VOCABULARY = 1 << 14
DIMENSIONS = 64
WINDOW = 2
#: Stands for a word that repeats the one before it.
AGAIN = 1
NOTHING = 0


class TokenNumbers(dict):
    """Number of each token by hash; emptied when it holds too many tokens."""

    def __missing__(self, token: str) -> int:
        if len(self) >= 300_000:
            self.clear()
        self[token] = number = 2 + zlib.crc32(token.encode()) % (VOCABULARY - 2)
        return number


def token_numbers(text: str | None, numbers: TokenNumbers) -> np.ndarray:
    tokens = TOKEN.findall(text or "")
    found = np.fromiter(map(numbers.__getitem__, tokens), np.int32, len(tokens))
    repeated = np.flatnonzero(found[1:] == found[:-1]) + 1
    found[repeated] = AGAIN
    return found


def random_index() -> np.ndarray:
    """Two signed dimensions per word: d stands for +1 in d, d + DIMENSIONS for -1."""
    return np.random.default_rng(11).integers(0, 2 * DIMENSIONS, (VOCABULARY, 2))


def context_sums(texts: Iterable[str | None]) -> np.ndarray:
    """For each word, the sum of the random vectors of itself and its neighbours."""
    index, numbers = random_index(), TokenNumbers()
    sums = np.zeros(VOCABULARY * 2 * DIMENSIONS, np.int64)
    gap = np.full(WINDOW, NOTHING, np.int32)
    waiting, held = [gap], 0

    def add() -> None:
        words = np.concatenate(waiting)
        for shift in range(-WINDOW, WINDOW + 1):
            near = np.roll(words, shift)
            real = np.flatnonzero((words != NOTHING) & (near != NOTHING))
            base = words[real].astype(np.int64) * (2 * DIMENSIONS)
            for signed in range(index.shape[1]):
                sums[:] += np.bincount(base + index[near[real], signed], minlength=len(sums))

    for text in texts:
        waiting += [token_numbers(text, numbers), gap]
        held += len(waiting[-2])
        if held > 1_000_000:
            add()
            waiting, held = [gap], 0
    add()
    signed = sums.reshape(VOCABULARY, 2, DIMENSIONS)
    return signed[:, 0] - signed[:, 1]


def word_vectors(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """Unit vectors of all words from every document of ``docs``."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = context_sums(text for batch in batches for text in batch["text"].to_pylist())
        used = np.flatnonzero(sums.any(axis=1))
        values = pa.FixedSizeListArray.from_arrays(pa.array(sums[used].ravel()), DIMENSIONS)
        yield pa.RecordBatch.from_arrays([pa.array(used), values.cast(pa.list_(pa.int64()))], ["word", "sums"])

    parts = docs.select(F.col(text_col).alias("text")).mapInArrow(scan, "word bigint, sums array<bigint>")
    total = parts.groupBy("word").agg(F.array(*[F.sum(F.get("sums", F.lit(d))) for d in range(DIMENSIONS)]).alias("sums"))
    vectors = np.zeros((VOCABULARY, DIMENSIONS), np.float32)
    for row in total.collect():  # at most VOCABULARY rows
        vectors[row["word"]] = row["sums"]
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def pooled(texts: list[str | None], vectors: np.ndarray, numbers: TokenNumbers) -> np.ndarray:
    """Mean word vector of each text; zeros for a text without words."""
    out = np.zeros((len(texts), DIMENSIONS), np.float32)
    for row, text in enumerate(texts):
        found = token_numbers(text, numbers)
        for first in range(0, len(found), 100_000):
            out[row] += vectors[found[first:first + 100_000]].sum(axis=0)
        out[row] /= max(1, len(found))
    return out


@dataclass
class Network:
    """Two layers over standardised inputs; ``temperature`` divides the logit."""

    mean: np.ndarray
    scale: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: float
    temperature: float = 1.0

    def logits(self, inputs: np.ndarray) -> np.ndarray:
        middle = np.maximum((inputs - self.mean) / self.scale @ self.hidden + self.hidden_bias, 0)
        return (middle @ self.output + self.output_bias) / self.temperature

    def probabilities(self, inputs: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(inputs), -30, 30)))


def fit_network(inputs: np.ndarray, labels: np.ndarray, units: int = 32, epochs: int = 60,
                rate: float = 3e-3, decay: float = 1e-4) -> Network:
    """Fit by Adam on four fifths of the rows and calibrate on the rest.

    Without rows every text scores one half; rows of a single label give that
    label's share, smoothed.
    """
    random = np.random.default_rng(5)
    width = inputs.shape[1]
    share = (labels.sum() + 1) / (len(labels) + 2)
    constant = Network(np.zeros(width), np.ones(width), np.zeros((width, units)), np.zeros(units), np.zeros(units),
                       float(np.log(share / (1 - share))))
    if len(labels) < 10 or labels.min() == labels.max():
        return constant
    order = random.permutation(len(labels))
    kept, fitted = order[:len(order) // 5], order[len(order) // 5:]
    net = Network(inputs[fitted].mean(axis=0), inputs[fitted].std(axis=0) + 1e-6,
                  random.normal(0, (2 / width) ** 0.5, (width, units)), np.zeros(units),
                  random.normal(0, units ** -0.5, units), constant.output_bias)
    weights = [net.hidden, net.hidden_bias, net.output, np.array([net.output_bias])]
    means, squares, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    standard = (inputs - net.mean) / net.scale
    for _ in range(epochs):
        random.shuffle(fitted)
        for first in range(0, len(fitted), 128):
            rows = fitted[first:first + 128]
            x = standard[rows]
            middle = np.maximum(x @ weights[0] + weights[1], 0)
            error = (1 / (1 + np.exp(-np.clip(middle @ weights[2] + weights[3][0], -30, 30))) - labels[rows]) / len(rows)
            back = np.outer(error, weights[2]) * (middle > 0)
            step += 1
            for n, slope in enumerate((x.T @ back, back.sum(axis=0), middle.T @ error, np.array([error.sum()]))):
                slope = slope + decay * weights[n]
                means[n] = 0.9 * means[n] + 0.1 * slope
                squares[n] = 0.999 * squares[n] + 0.001 * slope ** 2
                weights[n] -= rate * (means[n] / (1 - 0.9 ** step)) / (np.sqrt(squares[n] / (1 - 0.999 ** step)) + 1e-8)
    net.hidden, net.hidden_bias, net.output, net.output_bias = *weights[:3], float(weights[3][0])
    raw = net.logits(inputs[kept])
    choices = np.geomspace(0.25, 20, 60)
    losses = [np.logaddexp(0, np.where(labels[kept] == 1, -1, 1) * raw / t).mean() for t in choices]
    net.temperature = float(choices[int(np.argmin(losses))])
    return net


@dataclass
class QualityModel:
    vectors: np.ndarray
    network: Network


def fit_quality(docs: DataFrame, labels: DataFrame, label_col: str = "quality", training_rows: int = 20_000,
                id_col: str = "doc_id", text_col: str = "text") -> QualityModel:
    """Word vectors from all of ``docs`` and a network from labelled ones.

    At most ``training_rows`` labelled documents, chosen by hash, fit the
    network; their pooled vectors are all the driver receives of them.
    """
    vectors = word_vectors(docs, text_col)
    shared = docs.sparkSession.sparkContext.broadcast(vectors)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = TokenNumbers()
        for batch in batches:
            means = pooled(batch["text"].to_pylist(), shared.value, numbers)
            yield pa.RecordBatch.from_arrays([pa.array(list(means), pa.list_(pa.float32())), batch["label"]],
                                             ["mean", "label"])

    sample = (labelled_sample(docs, labels, label_col, training_rows, id_col, text_col)
              .mapInArrow(scan, "mean array<float>, label double").toArrow())
    means = sample["mean"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, DIMENSIONS)
    return QualityModel(vectors, fit_network(means.astype(np.float64), sample["label"].to_numpy()))


def score_quality(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text",
                  keep: list[str] | None = None) -> DataFrame:
    """The probability that each text is of good quality, as ``score``.

    Returns ``keep`` (by default the id) and ``score`` for every row.  Null
    and empty texts have the zero vector and the network's score for it.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    columns = keep or [id_col]
    schema = StructType([*docs.select(*columns).schema.fields, StructField("score", DoubleType())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = TokenNumbers()
        for batch in batches:
            means = pooled(batch.column(batch.num_columns - 1).to_pylist(), shared.value.vectors, numbers)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(shared.value.network.probabilities(means))],
                                             [*columns, "score"])

    return docs.select(*columns, F.col(text_col).alias("scored_text")).mapInArrow(scan, schema)
