"""viewlog: film-viewing log analytics on Spark.

Every analysis is a plain DataFrame function over the film tables of many
members (diary, ratings, watched and watchlist exports), grouped by
``user_id`` and, where it applies, by ``scope`` (``'all-time'`` or one
calendar watch year).  Plans are built from Spark's own expressions so that
Catalyst can prune columns, push filters into the Parquet scan and run
partial (map-side) aggregation before every shuffle.
"""

from viewlog.functions.exprs import ALL_TIME

__all__ = ["ALL_TIME"]
