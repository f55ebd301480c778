"""Prepare a document table for language-model training.

The stages run in order, each over all that the one before it kept: low-quality documents go, one
document of each near-duplicate group stays, documents that hold benchmark passages go, secrets
are redacted, and the texts are encoded. Every stage is written as Parquet under the shared folder
and read again, so a lost executor or a stopped run never costs more than the stage at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phonelake.llm import decontamination, jobs, pieces, quality, secrets, simhash
from phonelake.session import new_folder


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score below the quality threshold."""
    model = quality.fit_quality_model(docs, jobs.table(spark, sf_dir, "labels"))
    scored = quality.with_quality(docs, model, column="__quality")
    return scored.where(F.col("__quality") >= jobs.QUALITY_THRESHOLD).select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the least id of each near-duplicate group."""
    return simhash.first_of_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    return decontamination.without_leaks(docs, jobs.table(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts by their kind; every document stays."""
    return secrets.redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts; the ids decode to exactly the text they replace."""
    encoded = pieces.with_pieces(docs, jobs.piece_model())
    return encoded.drop("text").withColumn("n_pieces", F.size("pieces"))


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("benchmark", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir``."""
    docs = jobs.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = new_folder(spark, f"corpus-{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
