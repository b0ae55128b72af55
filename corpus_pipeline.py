"""From raw documents to packed training sequences.

Each stage takes the documents that the one before kept, and the folder of
tables for its labels or benchmark items.  All but the last return documents
with the columns they came with.  Decisions hold for a row's id and text
together, so documents without an id, or with one that another text also has,
are judged on their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlog.llm import jobs
from viewlog.llm.decontamination import find_passages
from viewlog.llm.near_duplicates import near_duplicates
from viewlog.llm.packing import pack_documents
from viewlog.llm.quality import fit_quality, score_quality
from viewlog.llm.secrets import redact_secrets
from viewlog.llm.shared import stored


def as_rows(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and the whole row as ``document``, so that no other column's name matters.

    ``row_key`` is a 128-bit hash that only rows of equal id and text share.
    """
    parts = [F.coalesce(part, F.lit("none")) for part in (F.md5("text"), F.col("doc_id").cast("string"))]
    return docs.select("doc_id", "text", F.struct("*").alias("document"), F.unhex(F.md5(F.concat_ws(" ", *parts))).alias("row_key"))


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects.

    Null and empty texts are scored like others, so the labels decide on them.
    """
    labels = jobs.table(spark, sf_dir, "labels").where(jobs.id_remainder(5) != 0)
    scored = score_quality(as_rows(docs), fit_quality(docs, labels), keep=["document"])
    return scored.where(F.col("score") >= jobs.PREDICTED_FROM).select("document.*")


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each class of near-copies.

    One without an id is kept only where its whole class has none.  Rows of
    equal id and text are one document.  Empty texts are copies of each other,
    null ones of none.
    """
    keyed = as_rows(docs)
    classes = near_duplicates(keyed, id_col="row_key").distinct()
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_key")
    kept = (keyed.select("row_key", "doc_id").join(classes, "row_key")
            .groupBy("class_id").agg(F.min(order)["row_key"].alias("row_key")).select("row_key"))
    return (keyed.select("row_key", "document").dropDuplicates(["row_key"]).join(kept, "row_key", "left_semi")
            .select("document.*"))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat a passage of a benchmark item; null and empty texts repeat none."""
    keyed = as_rows(docs)
    found = find_passages(keyed, jobs.table(spark, sf_dir, "benchmark"), id_col="row_key").where(F.size("spans") > 0)
    return (keyed.select("row_key", "document").join(found.select("row_key").distinct(), "row_key", "left_anti")
            .select("document.*"))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in the texts by a mark; every document stays, null and empty ones as they are."""
    clean = redact_secrets(docs)
    return clean.withColumn("n_chars", F.length("text").cast("bigint")) if "n_chars" in docs.columns else clean


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every document in training sequences; a null or empty text is its end mark alone."""
    return pack_documents(docs)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near-duplicates", keep_one_copy),
    ("benchmark decontamination", drop_benchmark_passages),
    ("secret scan", remove_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is stored before the next reads it."""
    docs = jobs.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
