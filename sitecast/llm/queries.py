"""Ready-to-run corpus jobs: each reads the Parquet tables in a folder and returns one row per document, page, vector or turn."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitecast.llm import (
    chat,
    embeddings,
    hard_negatives,
    mixing,
    pii,
    quality_model,
    quality_rules,
    secrets,
    segmentation,
    simhash,
    token_alignment,
    token_lengths,
    warc,
)
from sitecast.sources.tables import read_table, work_dir

GOOD_SCORE = 0.3  # documents that score less are rejected


def held_out(doc_id: str = "doc_id"):
    """A fifth of the documents, by a checksum of the id, that the quality model never learns from."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(5)) == 0


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, from a model fitted on the labelled ones outside the held-out fifth."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    model = quality_model.fit_quality(spark, docs, labels.filter(~held_out()))
    score = quality_model.score_column(spark, model)
    return docs.select("doc_id", held_out().alias("held_out"), score("text").alias("score")).withColumn(
        "predicted", (F.col("score") >= GOOD_SCORE).cast("int")
    )


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, tables_dir, "documents"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to web archives in the shared folder and list the records as read back."""
    return warc.archive_round_trip(read_table(spark, tables_dir, "pages"), work_dir(spark, "archives"))


def embedding_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of near-duplicate links and the group of every embedding."""
    return embeddings.near_vectors(read_table(spark, tables_dir, "embeddings"))


def secret_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in every document, live-looking ones told from widely copied examples."""
    return secrets.secret_report(read_table(spark, tables_dir, "documents"))


def rule_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document."""
    return quality_rules.rule_report(read_table(spark, tables_dir, "documents"))


def mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sampling probability of every document under the target mixture, and whether it is drawn."""
    return mixing.mixture_report(read_table(spark, tables_dir, "documents"))


def repaired_chats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every conversation's turns in legal order, rendered for training."""
    return chat.repair_chats(read_table(spark, tables_dir, "conversations"))


def sampled_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two distinct sampled segmentations of every document."""
    return segmentation.encode_samples(read_table(spark, tables_dir, "documents"))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document."""
    return pii.personal_data_report(read_table(spark, tables_dir, "documents"))


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of tokens of every document, and whether it exceeds a context of 1,024."""
    return token_lengths.count_tokens(read_table(spark, tables_dir, "documents"))


def mined_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives for every fiftieth embedding; every seventh first takes the next label, as if it were mislabelled."""
    vectors = read_table(spark, tables_dir, "embeddings")
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.hard_negatives(vectors.withColumn("label", moved), F.col("vec_id") % 50 == 0)


def token_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two public tokenizers line up in every document."""
    return token_alignment.align_tokens(read_table(spark, tables_dir, "documents"))
