"""Share of a group's total."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, Window
from pyspark.sql import functions as F


def share_of_total(count: str, keys: Sequence[str], scale: float = 1.0) -> Column:
    """``scale * count / sum(count)`` within ``keys`` (the whole table when empty).

    Apply to already aggregated rows, so each window partition holds one row
    per category.
    """
    w = Window.partitionBy(*keys) if keys else Window.partitionBy()
    return F.lit(scale) * F.col(count) / F.sum(count).over(w)
