"""Corpus preprocessing pipeline: filter, deduplicate, redact, mix and tokenize documents.

Each stage takes the session, the previous stage's output and the data directory. Every stage except
the last preserves the ``documents`` schema. Null and empty texts are scored normally, are never
treated as duplicates and produce no tokens. An empty input produces an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from crossfoot.llm import bpe, recipes
from crossfoot.llm.minhash import drop_near_duplicates
from crossfoot.llm.quality import filter_by_quality
from crossfoot.llm.secret_scan import redact_secrets
from crossfoot.sources.tables import read_table
from crossfoot.workspace import stage_and_release_shuffle


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on ``labels``."""
    return filter_by_quality(
        docs, recipes.train_quality_model(docs, read_table(spark, sf_dir, "labels"))
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate group (5-word shingle similarity of at least 0.8)."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials. No rows are dropped, and documents without secrets are unchanged."""
    return redact_secrets(docs, length_column="n_chars")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half of the tokens according to the target language and source weights."""
    return recipes.build_mixture(docs).drawn


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document, replacing ``text`` with ``token_ids`` and ``n_tokens``."""
    encoded_df = bpe.encode(docs, recipes.load_tokenizer())
    return encoded_df.drop("text").withColumn(
        "n_tokens", size("token_ids").cast("long")
    )


STAGES = [
    ("quality", filter_quality),
    ("near_dedup", deduplicate),
    ("secrets", redact),
    ("mixing", mix),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stage_and_release_shuffle(stage(spark, docs, sf_dir))
    return docs
