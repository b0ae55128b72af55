"""Nearest neighbours by counting collisions on sorted projections.

Every vector is projected on single random lines, and each line's values are
kept sorted.  A query opens a window around its own value on every line and
widens all windows together; a vector that lies in enough of them is compared
exactly.  A query ends once vectors as near as its k-th best so far would
have been compared already, with high probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, erf, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Comparing a vector costs about as much as counting it on a few lines, so few
#: lines and more comparisons are cheaper than many lines and few comparisons.
LINES = 24
#: Share of the lines on which a vector must lie in the window.
THRESHOLD = 0.5
GROWTH = 1.6


class ProjectionIndex:
    """Sorted projections of one block of vectors, for largest inner products.

    An extra component gives all vectors the norm ``radius``, so the largest
    inner product is the smallest distance.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, radius: float, lines: int = LINES):
        self.ids, self.vectors, self.radius = ids, vectors, radius
        self.directions = np.random.default_rng(3).normal(size=(vectors.shape[1] + 1, lines))
        rest = np.sqrt(np.maximum(radius ** 2 - (vectors ** 2).sum(axis=1), 0))
        values = vectors @ self.directions[:-1] + rest[:, None] * self.directions[-1]
        self.order = np.argsort(values, axis=0).T.copy()
        self.values = np.take_along_axis(values, self.order.T, axis=0).T.copy()
        # Candidates are compared in single precision first; the best again in double.
        self.light = (vectors / radius).astype(np.float32)

    def nearest(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and inner products of the ``k`` best, ties to the smaller id."""
        # A query takes part with the norm of the indexed vectors; that changes no order.
        unit = query / np.linalg.norm(query)
        scaled, light = unit * self.radius, unit.astype(np.float32)
        centre = scaled @ self.directions[:-1]
        lines, size = len(self.values), len(self.ids)
        needed = ceil(THRESHOLD * lines)
        counts, best = np.zeros(size, np.int16), np.full(size, -np.inf, np.float32)
        width = self.radius / 2
        low = high = np.array([np.searchsorted(v, c) for v, c in zip(self.values, centre)])
        seen = np.flatnonzero(self.ids == query_id)
        compared = np.zeros(size, bool)
        compared[seen] = True
        while True:
            new_low = np.array([np.searchsorted(v, c - width) for v, c in zip(self.values, centre)])
            new_high = np.array([np.searchsorted(v, c + width, "right") for v, c in zip(self.values, centre)])
            for order, a, b, c, d in zip(self.order, new_low, low, high, new_high):
                counts[order[a:b]] += 1
                counts[order[c:d]] += 1
            low, high = new_low, new_high
            found = np.flatnonzero((counts >= needed) & ~compared)
            compared[found] = True
            best[found] = self.light[found] @ light
            if compared.all():
                break
            if compared.sum() >= k + len(seen):
                kth = np.partition(best, size - k)[size - k]
                distance = self.radius * sqrt(max(2 - 2 * float(kth), 1e-12))
                chance = erf(width / distance / sqrt(2))
                if chance * lines - 1.65 * sqrt(lines * chance * (1 - chance)) >= needed:
                    break
            width *= GROWTH
        some = np.flatnonzero(np.isfinite(best))
        if len(some) > k:
            kth = np.partition(best[some], len(some) - k)[len(some) - k]
            # No sum of this many single-precision products is off by more than half of this.
            some = some[best[some] >= kth - 4 * (len(query) + 2) * np.finfo(np.float32).eps]
        # Sums row by row are equal for equal vectors, as matrix products need not be.
        exact = (self.vectors[some] * query).sum(axis=1)
        first = np.lexsort((self.ids[some], -exact))[:k]
        return self.ids[some][first], exact[first]


def usable(vector: Column, dimension: int) -> Column:
    """True for vectors of the given size whose components are finite, not null and not all zero."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return (F.size(vector) == dimension) & ~odd & F.exists(vector, lambda x: x != 0)


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 20, rows_per_block: int = 25_000,
                       queries_per_pass: int = 5_000, id_col: str = "vec_id",
                       vector_col: str = "embedding") -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query row.

    Queries are the rows of ``vectors`` where ``is_query`` holds; each is
    compared with all rows but its own.  Returns ``query_id``, ``rank`` from 1,
    the neighbour's id and ``score``, the inner product in double precision;
    ties go to the smaller id.  Null, zero and non-finite vectors and those of
    another size than most take no part; with fewer than ``k`` others, all are
    returned.  Other columns are ignored.

    Vectors are dealt evenly into blocks of ``rows_per_block``, each indexed in
    one task; queries visit every block, ``queries_per_pass`` at a time.
    """
    spark = vectors.sparkSession
    id_type = vectors.schema[id_col].dataType.simpleString()
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"),
                          is_query.alias("is_query")).where("id is not null")
    sizes = rows.groupBy(F.size("vector").alias("size")).count().where("size > 0").orderBy(F.desc("count"), F.desc("size"))
    dimension = (sizes.first() or {"size": 1})["size"]
    rows = rows.where(usable(F.col("vector"), dimension))
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x))
    total, queries, radius = rows.agg(F.count("*"), F.count_if("is_query"), F.max(norm)).first()
    blocks = rows.select("id", "vector").repartition(max(1, ceil(total / rows_per_block)))
    passes = max(1, ceil(queries / queries_per_pass))
    out = None
    for number in range(passes):
        part = rows.where("is_query").where(F.pmod(F.xxhash64("id"), F.lit(passes)) == number)
        asked = spark.sparkContext.broadcast([(r["id"], np.array(r["vector"])) for r in part.collect()])

        def search(batches: Iterator[pa.RecordBatch], asked=asked) -> Iterator[pa.RecordBatch]:
            held = [b for b in batches if len(b)]
            if not held:
                return
            table = pa.Table.from_batches(held)
            matrix = table["vector"].combine_chunks().flatten().to_numpy().reshape(-1, dimension)
            index = ProjectionIndex(table["id"].to_numpy(), matrix, radius)
            for query_id, query in asked.value:
                ids, scores = index.nearest(query_id, query, k)
                yield pa.RecordBatch.from_arrays([pa.array([query_id] * len(ids), table["id"].type),
                                                  pa.array(ids, table["id"].type), pa.array(scores)],
                                                 ["query_id", id_col, "score"])

        found = blocks.mapInArrow(search, f"query_id {id_type}, `{id_col}` {id_type}, score double")
        out = found if out is None else out.union(found)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), id_col)
    return (out.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", id_col, "score"))
