"""The film tables, read from Parquet with a fixed column list.

A table ``name`` lives at ``<root>/<name>.parquet``.  Only the listed
columns are selected, so every plan starts from a pruned scan and Catalyst
can push filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Column lists of the tables, in the order the exports give them.
TABLE_COLUMNS = {
    "members": ["user_id", "username", "joined_at", "given_name", "location",
                "website", "bio", "pronoun", "favorite_films"],
    "diary_entries": ["user_id", "logged_at", "name", "year", "film_link", "rating",
                      "rewatch", "tags", "watched_date"],
    "film_ratings": ["user_id", "rated_on", "name", "year", "film_link", "rating"],
    "watched_films": ["user_id", "date", "name", "year", "film_link"],
    "watchlist_entries": ["user_id", "date", "name", "year", "film_link"],
    "export_uploads": ["upload_id", "user_id", "file_name", "exported_at", "received_at",
                       "content"],
}


# Uploads are read with this schema, whatever types their file declares.
UPLOADS_SCHEMA = ("upload_id bigint, user_id bigint, file_name string, exported_at timestamp_ntz, "
                  "received_at timestamp_ntz, content string")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table with its declared columns."""
    reader = spark.read.schema(UPLOADS_SCHEMA) if name == "export_uploads" else spark.read
    return reader.parquet(table_path(root, name)).select(*TABLE_COLUMNS[name])


def diary(spark: SparkSession, root: str) -> DataFrame:
    return load_table(spark, root, "diary_entries")


def ratings(spark: SparkSession, root: str) -> DataFrame:
    return load_table(spark, root, "film_ratings")


def watched(spark: SparkSession, root: str) -> DataFrame:
    return load_table(spark, root, "watched_films")


def watchlist(spark: SparkSession, root: str) -> DataFrame:
    return load_table(spark, root, "watchlist_entries")


def members(spark: SparkSession, root: str) -> DataFrame:
    return load_table(spark, root, "members")


def uploads(spark: SparkSession, root: str) -> DataFrame:
    return load_table(spark, root, "export_uploads")
