"""Whitening of embedding vectors by shifted Cholesky QR.

Components come from the centred vectors themselves, not from the eigenvalues
of their covariance, which would lose half of the digits.  Each pass sums the
Gram matrix of the rows on the executors; its Cholesky factor orthogonalises
the rows of the next pass.  A small shift lets the first factor exist even for
nearly dependent dimensions.  The factors' product R has the singular values
and directions of the whole table, at the size of one vector squared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewlog.llm.shared import stored

EPSILON = np.finfo(np.float64).eps
#: Passes after which rounding alone keeps the rows from being orthogonal.
MOST_PASSES = 6
#: Directions with less than this share of the variance hold rounding only.
LEAST_SHARE = 1e-13
#: Entries from this many steps on can't be told from their neighbours once summed, and count as not finite.
MOST_STEPS = 2 ** 40


@dataclass(frozen=True)
class Whitening:
    """What the distinct vectors of a table have in common.

    ``count`` vectors with ``sums`` per dimension; ``directions`` has a unit
    column per component, ``variances`` their variances, falling, and
    ``explained`` their shares of the whole variance.  ``identity_error`` is the
    largest difference between the whitened vectors' covariance and the identity.
    """

    steps: int
    count: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float


def fixed_point(vector: Column, steps: int) -> Column:
    """Whole multiples of ``1 / steps``, whose sums don't depend on their order."""
    return F.transform(vector.cast("array<double>"), lambda c: F.floor(c * steps))


def usable(vector: Column, dimension: int, steps: int) -> Column:
    """True for vectors of the given size whose entries are finite and not null."""
    odd = F.exists(vector.cast("array<double>"), lambda c: c.isNull() | F.isnan(c) | (F.abs(c) >= MOST_STEPS / steps))
    return F.coalesce((F.size(vector) == dimension) & ~odd, F.lit(False))


def matrix_of(column: pa.Array, dimension: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dimension)


def total(rows: DataFrame, dimension: int, part: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """Sum over all rows of the small array that ``part`` makes of a batch of them.

    Each task adds up its own batches; Spark adds the tasks' arrays entry by
    entry, so the driver gets one array however many tasks there are.
    """
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            if len(batch):
                more = part(matrix_of(batch["x"], dimension))
                held = more if held is None else held + more
        if held is not None:
            flat = held.ravel()
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(flat))), pa.array(flat)], ["entry", "value"])

    value = F.col("value").cast("decimal(38,0)") if kind == "bigint" else F.col("value")
    summed = rows.select("x").mapInArrow(add, f"entry bigint, value {kind}").groupBy("entry").agg(F.sum(value)).collect()
    return np.array([int(value) if kind == "bigint" else value for _, value in sorted(summed)])


def solved(rows: np.ndarray, factors: list[np.ndarray]) -> np.ndarray:
    """``rows`` times the inverse of each upper triangular factor in turn."""
    for factor in factors:
        out = np.empty_like(rows)
        for k in range(rows.shape[1]):
            out[:, k] = (rows[:, k] - out[:, :k] @ factor[:k, k]) / factor[k, k]
        rows = out
    return rows


def cholesky(gram: np.ndarray, shift: float) -> np.ndarray:
    """Upper factor of the Gram matrix plus the least multiple of ``shift`` that lets it exist."""
    while True:
        try:
            return np.linalg.cholesky(gram + shift * np.eye(len(gram))).T
        except np.linalg.LinAlgError:
            shift *= 10


def triangular_factor(gram_after: Callable[[list[np.ndarray]], np.ndarray], count: int, dimension: int) -> np.ndarray:
    """A square matrix with the singular values and right directions of all rows.

    ``gram_after(factors)`` is the Gram matrix of the rows after solving with
    these factors.  Passes end once it only holds ones and zeros as
    eigenvalues; zeros belong to dimensions that depend on others.
    """
    factors: list[np.ndarray] = []
    gram = gram_after(factors)
    size = (count + dimension + 1) * dimension
    while len(factors) < MOST_PASSES:
        weight = 11 * size if not factors else 100 * dimension
        factors.append(cholesky(gram, weight * EPSILON * np.linalg.norm(gram, 2)))
        gram = gram_after(factors)
        if np.abs(gram @ gram - gram).max() < 1e-11:
            break
    values, turned = np.linalg.eigh(gram)
    whole = np.sqrt(np.maximum(values, 0))[:, None] * turned.T
    for factor in reversed(factors):
        whole = whole @ factor
    return whole


def fit_whitening(vectors: DataFrame, components: int = 4, steps: int = 256,
                  vector_col: str = "embedding") -> Whitening | None:
    """Directions of largest variance among the distinct vectors, which copies don't sway.

    Entries are rounded down to multiples of ``1 / steps`` first.  Vectors that
    are null, hold null or non-finite entries or have another size than most
    take no part.  A component needs variance: equal vectors have none, and
    dependent dimensions give fewer than ``components``.  None if no vector is usable.
    """
    vector = F.col(vector_col)
    sizes = vectors.where(vector.isNotNull()).groupBy(F.size(vector).alias("size")).count().where("size > 0")
    dimension = (sizes.orderBy(F.desc("count"), F.desc("size")).first() or {"size": 0})["size"]
    if not dimension:
        return None
    rows = stored(vectors.where(usable(vector, dimension, steps)).select(fixed_point(vector, steps).alias("x")).distinct(),
                  "vectors")
    sums = total(rows, dimension, lambda x: np.append(x.sum(axis=0), len(x)), "bigint")
    if not len(sums):
        return None
    count, sums = int(sums[-1]), sums[:-1]
    mean = (sums / count).astype(float)

    def gram_after(factors: list[np.ndarray]) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            q = solved(x - mean, factors)
            return q.T @ q
        gram = total(rows, dimension, part).reshape(dimension, dimension)
        return (gram + gram.T) / 2

    whole = np.zeros((dimension, dimension))
    if count > 1:
        whole = triangular_factor(gram_after, count, dimension)
    _, spread, turned = np.linalg.svd(whole)
    variances = spread ** 2 / count
    explained = variances / (variances.sum() or 1)
    kept = np.flatnonzero(explained > LEAST_SHARE)[:components]
    scale = turned[kept].T / np.sqrt(variances[kept])

    def covariance(x: np.ndarray) -> np.ndarray:
        white = (x - mean) @ scale
        return white.T @ white
    error = 0.0
    if len(kept):
        found = total(rows, dimension, covariance).reshape(len(kept), len(kept)) / count
        error = float(np.abs(found - np.eye(len(kept))).max())
    return Whitening(steps, count, sums, turned[kept].T, variances[kept], explained[kept], error)


def deviations(x: np.ndarray, count: int, sums: np.ndarray) -> list[int | None]:
    """Sum over the dimensions of ``(count * x - sums)`` squared, exact; None where it exceeds 64 bits."""
    largest = count * float(np.abs(x).max(initial=0)) + float(np.abs(sums).max())
    if largest ** 2 * x.shape[1] < 2 ** 62:
        return ((count * x - sums) ** 2).sum(axis=1).tolist()
    exact = ((count * x.astype(object) - sums.astype(object)) ** 2).sum(axis=1)
    return [value if value < 2 ** 63 else None for value in exact]


def whiten(vectors: DataFrame, model: Whitening | None, id_col: str = "vec_id",
           vector_col: str = "embedding") -> DataFrame:
    """Every usable vector on the model's components, each with variance one.

    Returns the id, ``deviation``, the exact squared distance from the mean in
    steps, times the squared number of distinct vectors (null beyond 64 bits),
    and ``whitened``, an entry per component.  Repeated rows each have a row;
    unusable vectors have none.  Other columns are ignored.
    """
    id_type = vectors.schema[id_col].dataType.simpleString()
    shape = f"id {id_type}, deviation bigint, whitened array<double>"
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("x"))
    if model is None:
        return rows.where("false").select(F.col("id").alias(id_col), F.lit(0).cast("bigint").alias("deviation"),
                                          F.array().cast("array<double>").alias("whitened"))
    dimension, mean = len(model.sums), (model.sums / model.count).astype(float)
    scale = model.directions / np.sqrt(model.variances)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix_of(batch["x"], dimension)
            white = pa.array(((x - mean) @ scale).ravel())
            ends = pa.array(np.arange(len(x) + 1, dtype=np.int32) * scale.shape[1])
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(deviations(x, model.count, model.sums), pa.int64()),
                 pa.ListArray.from_arrays(ends, white)], ["id", "deviation", "whitened"])

    rows = rows.where(usable(F.col("x"), dimension, model.steps)).withColumn("x", fixed_point(F.col("x"), model.steps))
    return rows.mapInArrow(project, shape).withColumnRenamed("id", id_col)
