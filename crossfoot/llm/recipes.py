"""Settings and helpers shared by the queries and the corpus pipeline."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from crossfoot.llm.bpe import Tokenizer
from crossfoot.llm.mixing import Mixture, fit_mixture, compute_temperature_weights
from crossfoot.llm.quality import QualityModel, fit_quality_model

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"


def is_held_out() -> Column:
    """Return a predicate matching the third of the documents held out for evaluation."""
    return expr("crc32(binary(string(doc_id))) % 3 <=> 1")


def train_quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Train a quality model on the labels that are not held out."""
    return fit_quality_model(docs, labels.filter(~is_held_out()))


def build_mixture(docs: DataFrame) -> Mixture:
    """Sample half of the tokens without repeating documents, rebalancing languages and sources.

    Each language and source is weighted by the square root of its document count. Rows with a
    ``lang`` are the training data, but every row is sampled by the language inferred from its text.
    """
    return fit_mixture(
        docs,
        labelled=docs.select("text", col("lang").alias("domain")),
        domain_weights=compute_temperature_weights(docs, "lang"),
        source_weights=compute_temperature_weights(docs, "source"),
        budget=0.5,
        max_rate=1.0,
    )


def load_tokenizer(tokenizer_dir: str | None = None) -> Tokenizer:
    """Load the multilingual tokenizer from ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    return Tokenizer.from_file(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE)
    )
