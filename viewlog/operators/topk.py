"""Top-k per group and across the whole table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int,
                    rank: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered from 1.

    Spark plans ``row_number() <= k`` as a window group limit, which also
    trims each group before the shuffle.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= k)


def global_top_k(df: DataFrame, order: Sequence[Column], k: int, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows of the whole table in ``order``, numbered from 1.

    ``orderBy().limit()`` becomes a distributed take-ordered (each task keeps
    its own top ``k``), and only those ``k`` rows are numbered in one task.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank, F.row_number().over(Window.orderBy(*order)))
