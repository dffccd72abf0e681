"""From raw documents to training tokens: reject bad texts, drop near duplicates, redact personal data, mix, encode.

Each stage takes (spark, docs, tables_dir), works on all documents its predecessor kept and
returns them with the columns of `documents`; the last returns token sequences. Stages are
written as Parquet tables in the shared folder in between.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitecast.llm import mixing, pii, quality_model, segmentation, simhash
from sitecast.llm.queries import GOOD_SCORE
from sitecast.llm.storage import stored
from sitecast.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier, fitted on the labelled ones among them, does not reject."""
    model = quality_model.fit_quality(spark, docs, read_table(spark, tables_dir, "labels"))
    return docs.filter(quality_model.score_column(spark, model)(F.col("text")) >= GOOD_SCORE)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.keep_one_per_group(docs)


def redact_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with personal data replaced by placeholders, and n_chars to match."""
    return pii.redact(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """A sample of the documents that meets the target weights of sources, languages and topics."""
    return mixing.sample_mixture(docs)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Two sampled token sequences of each document."""
    return segmentation.encode_samples(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", drop_near_copies),
    ("personal data", redact_personal_data),
    ("source mixture", mix_sources),
    ("token samples", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents in `tables_dir`."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
