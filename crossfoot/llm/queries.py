"""Queries that run the corpus operators on a data directory with production settings.

Where an operator returns full texts or token ids, its query returns their SHA-256 digests, so
that two runs can be compared without storing a second copy of the corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat_ws,
    lit,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from crossfoot.llm import bpe, recipes
from crossfoot.llm.cap_filters import find_near_duplicate_vectors
from crossfoot.llm.de_bruijn import remove_repeated_words
from crossfoot.llm.minhash import find_near_duplicate_groups
from crossfoot.llm.neighbours import build_index, search_index
from crossfoot.llm.quality import score_quality
from crossfoot.llm.secret_scan import BASE_RULES, find_secrets
from crossfoot.llm.sharding import assign_shards
from crossfoot.llm.suffix_dedup import remove_repeated_bytes
from crossfoot.sources.tables import read_table


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether it was held out from training."""
    docs = _read_texts(spark, data_dir)
    model = recipes.train_quality_model(docs, read_table(spark, data_dir, "labels"))
    held_out = recipes.is_held_out().alias("held_out")
    return score_quality(docs, model).select("doc_id", held_out, "score", "predicted")


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 40 shards, balanced by size in bytes."""
    return assign_shards(_read_texts(spark, data_dir), shards=40).selectExpr(
        "doc_id",
        "size",
        "crc32(binary(coalesce(text, ''))) AS text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    return bpe.encode(
        _read_texts(spark, data_dir), recipes.load_tokenizer(), round_trip=True
    ).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(array_join(CAST(token_ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's top language posterior, sampling rate and copies in the mixture."""
    mixture_df = recipes.build_mixture(read_table(spark, data_dir, "documents")).rows
    top_posterior = (
        "array_max(transform(map_entries(posteriors), it -> struct(it.value, it.key)))"
    )
    return mixture_df.selectExpr(
        "doc_id",
        "source",
        f"{top_posterior}.key AS domain",
        f"{top_posterior}.value AS posterior",
        "n_tokens",
        "rate",
        "copies",
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest for the base rules."""
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda x: x["kind"].isin(*kinds))

    def format_spans(secrets: Column | str) -> Column:
        spans = transform(secrets, lambda x: concat_ws(":", x.kind, x.start, x.end))
        return array_join(spans, ",")

    return find_secrets(_read_texts(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
    )


def repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word passages seen in earlier documents and return counts and a digest."""
    normalized_text = trim(regexp_replace("kept_text", r"[ \t-\r]{2,}|[\t-\r]", " "))
    return remove_repeated_words(_read_texts(spark, data_dir), window=13).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(coalesce(normalized_text, lit("")), 256).alias("kept_sha256"),
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents and return counts and a digest."""
    return remove_repeated_bytes(_read_texts(spark, data_dir), window=50).selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, linking pairs with 3-word shingle similarity >= 0.85."""
    groups_df = find_near_duplicate_groups(
        _read_texts(spark, data_dir), shingle_words=3, threshold=0.85
    )
    return groups_df.select("doc_id", "n_shingles", "component_id", "kept")


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate vectors, linking same-label pairs with cosine similarity >= 0.93."""
    groups_df = find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), threshold=0.93
    )
    return groups_df.select("vec_id", "n_links", "component_id", "kept")


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ten approximate nearest neighbours for each vector whose id is divisible by 100."""
    vectors = read_table(spark, data_dir, "embeddings")
    return search_index(build_index(vectors), vectors.filter("vec_id % 100 = 0"), k=10)
