"""Distributed sort that derives range boundaries from precomputed row counts.

``orderBy`` evaluates its input twice, once just to sample it. For wide rows, that adds a full scan.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    floor,
    from_json,
    get,
    lit,
    posexplode,
    rand,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from crossfoot.operators.skew import max_group_rows, row_hash

SAMPLES_PER_RANGE = 40
# Maximum range size, as a multiple of the per-task group limit (``max_group_rows``).
GROUPS_PER_RANGE = 5


class RangeBounds(NamedTuple):
    """The lower bound of every range except the first, and the number of ranges."""

    starts: Column
    count: int

    def sort(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Sort rows by ``keys``, splitting heavy keys across adjacent partitions."""
        # Append a row hash to the sort key so that a single key can span several ranges.
        keyed_df = df.withColumns(
            {"_key": struct(*keys, row_hash(df)), "_range": lit(0)}
        )
        # Unroll the binary search into projections, which support codegen; Spark lambdas do not.
        for bit in reversed(range(self.count.bit_length())):
            candidate = col("_range") + (1 << bit)
            meets_lower_bound = get(self.starts, candidate - 1) <= col("_key")
            keyed_df = keyed_df.withColumn(
                "_range", coalesce(when(meets_lower_bound, candidate), "_range")
            )
        return (
            keyed_df.drop("_key")
            .repartitionById(self.count, "_range")
            .drop("_range")
            .sortWithinPartitions(*keys)
        )


def compute_balanced_ranges(
    counts_df: DataFrame, keys: Sequence[str], count_col: str, total_rows: int
) -> RangeBounds:
    """Compute ranges of similar size. The row counts in ``count_col`` must sum to ``total_rows``."""
    spark = counts_df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_groups = math.ceil(total_rows / max_group_rows(spark))
    num_ranges = max(
        min(num_groups, shuffle_partitions), math.ceil(num_groups / GROUPS_PER_RANGE)
    )
    num_samples = floor(
        col(count_col) * (SAMPLES_PER_RANGE * num_ranges / (total_rows or 1)) + rand(0)
    )
    sample_df = counts_df.select(
        *keys, posexplode(array_repeat(lit(0), num_samples.cast("int")))
    )
    sample_df = sample_df.select(*keys, xxhash64("pos", rand(1)).alias("tie"))
    starts = (
        sorted(sample_df.collect())[SAMPLES_PER_RANGE::SAMPLES_PER_RANGE]
        if num_ranges > 1
        else []
    )
    starts_json = json.dumps([start.asDict() for start in starts], default=str)
    return RangeBounds(
        from_json(lit(starts_json), ArrayType(sample_df.schema)), len(starts) + 1
    )
