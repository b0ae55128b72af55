"""Scopes: every analysis runs for all time and for each calendar watch year.

Rather than repeating a plan once per year, each row is expanded into its
two scopes (``'all-time'`` and its year), so one pass serves every year.
Expansion happens after pre-aggregation wherever possible, so the rows that
are doubled are daily or yearly partial aggregates, not raw entries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewlog.functions.exprs import ALL_TIME, col


def scopes_of_year(year: str | Column) -> Column:
    """Array of the scopes a watch year belongs to: all time and the year itself."""
    return F.array(F.lit(ALL_TIME), col(year).cast("string"))


def with_scopes(df: DataFrame, year: str | Column, scope: str = "scope") -> DataFrame:
    """Each row once under ``'all-time'`` and once under its year's scope."""
    return df.withColumn(scope, F.explode(scopes_of_year(year)))


def roll_up_years(df: DataFrame, keys: Sequence[str], year: str, sums: Sequence[str],
                  scope: str = "scope") -> DataFrame:
    """Additive yearly aggregates rolled up to year scopes plus an all-time scope.

    ``df`` has one row per ``keys + [year]``; every column in ``sums`` is
    added up over the years for the all-time row.
    """
    return (with_scopes(df, year, scope)
            .groupBy(*keys, scope)
            .agg(*[F.sum(c).alias(c) for c in sums]))
