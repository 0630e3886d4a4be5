"""Skewed key detection and salted joins.

Aggregations need no skew handling because Spark aggregates partially before the shuffle. Joins and
windows do. Adaptive query execution cannot split a skewed join whose other side is an aggregate,
which is the usual case here, so heavy keys are salted explicitly.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    expr,
    floor,
    from_json,
    lit,
    pmod,
    rand,
    spark_partition_id,
    xxhash64,
)

from crossfoot.operators.columns import quoted
from crossfoot.workspace import materialize

GROUP_ROWS_SETTING = "spark.crossfoot.maxGroupRows"
DEFAULT_GROUP_ROWS = 100_000

# Any key outside the top 10,000 accounts for less than 0.01% of the rows.
MAX_HEAVY_KEYS = 10_000
# Expected number of sampled rows for a key at the group size limit; sets the sampling fraction.
SAMPLED_ROWS_AT_LIMIT = 100
MERGE_BUCKETS = 256

HeavyKeys = dict[int, int]
# Regular rows, and rows that need special handling (None if there are none).
Split = tuple[DataFrame, DataFrame | None]


def max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows per key that a single task may process."""
    return int(spark.conf.get(GROUP_ROWS_SETTING, str(DEFAULT_GROUP_ROWS)))


def _key_hash(keys: Sequence[str]) -> Column:
    return xxhash64(lit(0), *keys)


def find_heavy_keys(
    rows: DataFrame,
    keys: Sequence[str],
    parse: Callable[[DataFrame], DataFrame] | None = None,
) -> HeavyKeys:
    """Map the hash of each heavy key to the number of salt buckets it needs.

    This requires one scan of the key columns. Counts are estimated from a sample and affect only
    partitioning, never results. If given, ``parse`` derives the keys and runs only on the sample.
    """
    limit = max_group_rows(rows.sparkSession)
    sample_limit = min(limit, SAMPLED_ROWS_AT_LIMIT)
    sample = (rows if parse else rows.select(*keys)).sample(
        sample_limit / limit, seed=0
    )
    sample = parse(sample) if parse else sample
    return _collect_heaviest_keys(sample.groupBy(_key_hash(keys)).count(), sample_limit)


def find_heavy_keys_from_totals(
    totals: DataFrame, keys: Sequence[str], rows: str
) -> HeavyKeys:
    """Find heavy keys in pre-aggregated data, where ``rows`` names the row count column."""
    counts = totals.groupBy(_key_hash(keys)).agg(F.sum(rows).alias("count"))
    return _collect_heaviest_keys(counts, max_group_rows(totals.sparkSession))


def sample_totals(totals: DataFrame, rows: str) -> DataFrame:
    """Sample totals, approximately preserving the sum of ``rows`` for each heavy key."""
    step = max(1, max_group_rows(totals.sparkSession) // SAMPLED_ROWS_AT_LIMIT)
    sampled_count = floor(col(rows) / step + rand(0)) * step
    return totals.withColumn(rows, sampled_count).filter(col(rows) > 0)


def _collect_heaviest_keys(counts: DataFrame, limit: int) -> HeavyKeys:
    top_keys = (
        counts.filter(f"count > {limit}").orderBy(desc("count")).limit(MAX_HEAVY_KEYS)
    )
    max_splits = 4 * int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return {
        key: min(math.ceil(count / limit), max_splits)
        for key, count in top_keys.collect()
    }


def with_split_count(
    rows: DataFrame, keys: Sequence[str], heavy: HeavyKeys
) -> DataFrame:
    """Add ``_pieces``, the number of salt buckets for the row's key (1 unless it is heavy)."""
    pairs = from_json(lit(json.dumps(list(heavy.items()))), "array<array<bigint>>")
    splits = rows.sparkSession.range(1, numPartitions=1).select(
        explode(pairs).alias("pair")
    )
    splits = splits.selectExpr("pair[0] AS _key_hash", "pair[1] AS _pieces")
    return (
        rows.withColumn("_key_hash", _key_hash(keys))
        .join(broadcast(splits), "_key_hash", "left")
        .withColumn("_pieces", coalesce("_pieces", lit(1)))
        .drop("_key_hash")
    )


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    heavy: HeavyKeys | None = None,
) -> DataFrame:
    """Join ``rows`` to a lookup table of any size with at most one row per join key.

    Heavy keys are salted and their lookup rows are replicated to each salt bucket. ``rows`` is
    scanned twice unless ``heavy`` is provided. Supports any join type that does not preserve
    unmatched lookup rows.
    """
    if heavy is None:
        heavy = find_heavy_keys(rows, keys)
    if heavy:
        rows = _add_salt(rows, keys, heavy, pmod(row_hash(rows), col("_pieces")))
        lookup = _add_salt(
            lookup, keys, heavy, expr("explode(sequence(0, _pieces - 1))")
        )
        keys = [*keys, "_salt"]
    # Force a sort-merge join: file size estimates can make Spark broadcast millions of rows.
    return rows.join(lookup.hint("merge"), list(keys), how).drop("_salt")


def row_hash(rows: DataFrame) -> Column:
    """Return a row hash for salting that, unlike a random salt, is stable across task retries.

    Column values spread the rows of one partition; the partition ID spreads duplicate rows.
    """
    hashable = [
        name
        for name, dtype in rows.dtypes
        if not re.search(r"\b(map<|variant\b)", dtype)
    ]
    return xxhash64(spark_partition_id(), *map(quoted, hashable))


def _add_salt(
    rows: DataFrame, keys: Sequence[str], heavy: HeavyKeys, salt: Column
) -> DataFrame:
    return with_split_count(rows, keys, heavy).withColumn("_salt", salt).drop("_pieces")


def split_by_keys(rows: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> Split:
    """Split ``rows`` into (unmatched, matched) by whether their key is in ``lookup``.

    Matched rows gain the lookup's columns. Returns ``(rows, None)`` if the lookup is empty.
    """
    if lookup.isEmpty():
        return rows, None
    joined = materialize(
        join_lookup(rows, lookup.selectExpr("*", "true AS _listed"), keys)
    )
    unmatched = joined.filter("_listed IS NULL").select(*rows.columns)
    return unmatched, joined.filter("_listed").drop("_listed")


def split_oversized(rows: DataFrame, keys: Sequence[str], limit: int) -> Split:
    """Split off groups with more than ``limit`` rows.

    Counts are exact, so each remaining group can safely be processed in a single task.
    """
    oversized_keys = (
        rows.groupBy(*keys).count().filter(f"count > {limit}").select(*keys)
    )
    return split_by_keys(rows, oversized_keys, keys)


def merge_bucket() -> Column:
    """Return a bucket column, ``lane``, for merging sketches in two stages.

    Each input partition produces a sketch. With few groups, one task would otherwise merge them all.
    """
    return (spark_partition_id() % MERGE_BUCKETS).alias("lane")
