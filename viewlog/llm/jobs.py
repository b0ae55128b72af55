"""Corpus operations over a folder of Parquet tables: ``job(spark, root)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlog.llm import (
    decontamination, licences, near_duplicates as copies, neighbours, packing, quality, secrets, token_counts, toxicity,
    sharding, whitening,
)

#: Scores from here on predict label 1.
PREDICTED_FROM = 0.3


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def id_remainder(parts: int) -> F.Column:
    """Deals documents into parts by their id, the same way at any size."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def with_prediction(scored: DataFrame, held_out: F.Column) -> DataFrame:
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= PREDICTED_FROM).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document; a fifth of the labels is held out."""
    docs = table(spark, root, "documents")
    model = quality.fit_quality(docs, table(spark, root, "labels").where(id_remainder(5) != 0))
    return with_prediction(quality.score_quality(docs, model), id_remainder(5) == 0)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document; a quarter of the labels is held out."""
    docs = table(spark, root, "documents")
    model = toxicity.fit_toxicity(docs, table(spark, root, "labels").where(id_remainder(4) != 2))
    return with_prediction(toxicity.score_toxicity(docs, model), id_remainder(4) == 2)


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Place and probability of every secret in the documents."""
    return secrets.secret_findings(table(spark, root, "documents"))


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document repeats benchmark items, and which."""
    found = decontamination.find_passages(table(spark, root, "documents"), table(spark, root, "benchmark"))
    hit = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])
    return (found.withColumn("n_hit", hit)
            .select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                    F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated")))


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth id."""
    return neighbours.nearest_neighbours(table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Place of every piece of every document in sequences of 2048 tokens."""
    return packing.pack_documents(table(spark, root, "documents"))


def section_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every line of every document."""
    return token_counts.count_section_tokens(table(spark, root, "documents"))


def document_licences(spark: SparkSession, root: str) -> DataFrame:
    """Licences that each document states."""
    return licences.recognise_licences(table(spark, root, "documents"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The class of near-copies of every document."""
    return copies.near_duplicates(table(spark, root, "documents"))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every vector on the four directions in which the distinct vectors vary most."""
    vectors = table(spark, root, "embeddings")
    model = whitening.fit_whitening(vectors)
    shares = F.array(*map(F.lit, model.explained.tolist() if model else []))
    return (whitening.whiten(vectors, model)
            .select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
            .select("vec_id", (F.col("place") + 1).alias("component"),
                    F.lit(model.count if model else 0).cast("bigint").alias("n"), "deviation", "whitened",
                    F.get(shares, F.col("place")).cast("double").alias("explained"),
                    F.lit(model.identity_error if model else 0.0).alias("identity_error")))


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document in one of 16 shards of equal row counts, equal texts together."""
    placed = sharding.shard_documents(table(spark, root, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
