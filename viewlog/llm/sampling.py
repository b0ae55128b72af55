"""Bounded samples of labelled documents for training a classifier."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label_col: str, rows: int,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``text`` and ``label`` of up to ``rows`` labelled documents, chosen by hash.

    Rows with a null label or id are left out; an id labelled twice counts once.
    """
    chosen = (labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label")).dropna()
              .groupBy("id").agg(F.max("label").alias("label"))
              .orderBy(F.xxhash64("id"), "id").limit(rows))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return texts.join(F.broadcast(chosen), "id").select("text", "label")
