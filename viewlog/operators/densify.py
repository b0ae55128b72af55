"""Spines: every bucket of a range, so that empty buckets appear."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def spine(frame: DataFrame, keys: Sequence[str], lo: Column, hi: Column, bucket: str,
          step: Column | None = None, carry: Sequence[str] = ()) -> DataFrame:
    """Every bucket from ``lo`` to ``hi`` (both included) for each row of ``frame``.

    Bounds are evaluated per row of ``frame`` (one row per group), and the
    sequence is exploded on the executors.  ``carry`` columns of ``frame``
    are kept on every spine row.
    """
    seq = F.sequence(lo, hi) if step is None else F.sequence(lo, hi, step)
    return frame.select(*keys, *carry, F.explode(seq).alias(bucket))


def densify(sparse: DataFrame, keys: Sequence[str], bucket: str, values: Sequence[str],
            lo: Column, hi: Column, fill: Mapping[str, object] | None = None) -> DataFrame:
    """Every bucket from ``lo`` to ``hi`` per group, with ``sparse``'s values where present.

    ``sparse`` has one row per ``keys + [bucket]``.  Each group's rows are
    packed into a map (bucket -> values) -- at most one entry per bucket of
    the domain -- and the domain is exploded last, on the executors, so the
    dense rows are never shuffled.  ``lo`` and ``hi`` are evaluated as
    aggregates over the group (literals, or e.g. ``F.min(bucket)``).
    Buckets outside the domain are dropped; ``fill`` gives the value of
    columns in buckets without a row (others stay null).
    """
    fill = dict(fill or {})
    packed = sparse.groupBy(*keys).agg(
        F.map_from_entries(F.collect_list(
            F.struct(F.col(bucket), F.struct(*[F.col(v) for v in values])))).alias("_cells"),
        lo.alias("_lo"), hi.alias("_hi"))
    dense = packed.select(*keys, "_cells", F.explode(F.sequence("_lo", "_hi")).alias(bucket))
    cells = F.col("_cells")[F.col(bucket)]
    out = []
    for v in values:
        value = cells[v]
        out.append((F.coalesce(value, F.lit(fill[v])) if v in fill else value).alias(v))
    return dense.select(*keys, bucket, *out)
