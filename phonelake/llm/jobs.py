"""Ready-made jobs: each takes a session and a data folder and applies one operator to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from phonelake.llm import decontamination, language_model, neighbours, personal_data, pieces, quality, repeats, secrets, sharding, simhash, vector_codes
from phonelake.session import ship_library

#: Documents scored at least this are kept.
QUALITY_THRESHOLD = 0.7


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table of the folder; also makes this package importable on the executors."""
    ship_library(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def fold(key: str, folds: int) -> Column:
    """A stable fold number of a row, from the CRC-32 of its key as text."""
    return F.crc32(F.col(key).cast("string")) % folds


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts per kind, a digest of the spans, and the spans."""
    return secrets.scan_secrets(table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, from a model that never saw fold 2 of 4."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    held_out = F.coalesce(fold("doc_id", 4) == 2, F.lit(False))
    model = quality.fit_quality_model(docs, labels.where(~held_out))
    return quality.with_quality(docs.select("doc_id", "text"), model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a passage of a benchmark item, with the item and the place."""
    return decontamination.leaked_items(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and group of every document."""
    return simhash.near_duplicates(table(spark, folder, "documents"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts per kind, a digest of the pattern spans, all spans."""
    docs = table(spark, folder, "documents")
    return personal_data.find_personal_data(docs, personal_data.fit_field(docs))


def piece_model() -> pieces.Pieces:
    """The SentencePiece vocabulary in the folder that TOKENIZER_DIR names."""
    return pieces.load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of every document, and whether decoding them gives back its exact text."""
    model = piece_model()
    docs = table(spark, folder, "documents").select("doc_id", "text")
    decoded = pieces.with_decoded(pieces.with_pieces(docs, model), model)
    return decoded.select("doc_id", F.size("pieces").alias("n_pieces"), F.col("text").eqNullSafe(F.col("decoded")).alias("round_trip"), "pieces")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest others of every twentieth embedding."""
    return neighbours.nearest_neighbours(table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def document_log_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model score of every document, from a model that never saw fold 2 of 7."""
    return language_model.score_texts(table(spark, folder, "documents"), fold("doc_id", 7) == 2)


def passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document once passages of 50 words that an earlier one holds are gone."""
    kept = repeats.without_repeats(table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding as a code of 16 codebook entries, with its error."""
    return vector_codes.coded_vectors(table(spark, folder, "embeddings"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in eight shards of even size, equal texts together where they fit."""
    return sharding.sharded_documents(table(spark, folder, "documents"))
