"""Range-partition a corpus into shards of nearly equal byte size using sampled split points.

Each document gets a sort position. The high bits hash its text, so identical texts are adjacent
and all others are randomly ordered, and the low bits hash its id. Quantiles of a size-weighted
sample split the positions into many more ranges than there are shards. Range sizes are computed
exactly, oversized ranges are resampled and split again, and each shard is assigned consecutive
ranges. Only positions and sizes are shuffled until the final step.
"""

from __future__ import annotations

import itertools
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    rand,
    row_number,
    shiftleft,
    struct,
    xxhash64,
)

from crossfoot.llm.support.arrays import run_start_mask, counts_to_offsets
from crossfoot.llm.support.rows import unpack_row
from crossfoot.workspace import stage_and_release_shuffle

RECORD_OVERHEAD = 16
# Bounds driver memory: each range collects a few statistics and about SAMPLES_PER_RANGE positions.
MAX_RANGES = 200_000
SAMPLES_PER_RANGE = 16
_TIE_BITS = 24


class _Ranges(NamedTuple):
    """Min and max position, row count and byte size of each non-empty range, in sorted order."""

    low: np.ndarray
    high: np.ndarray
    rows: np.ndarray
    size: np.ndarray


def assign_shards(docs: DataFrame, shards: int, tolerance: float = 0.02) -> DataFrame:
    """Add each document's ``size``, ``shard`` and consecutive ``slot`` within that shard.

    Shards and slots are zero-based. The size is the text's UTF-8 length plus 16 bytes; null text
    counts as empty. A shard's size deviates from the mean by at most ``tolerance`` times the mean
    or the size of the largest document, whichever is greater, so small inputs can leave shards
    empty. Identical texts share a shard unless that would violate this bound. Null ids and
    duplicate rows are assigned like any other row, and empty input returns an empty result.
    """
    if shards < 1 or not 0 < tolerance <= 1 or shards / tolerance > MAX_RANGES:
        raise ValueError(f"shards / tolerance must lie between 1 and {MAX_RANGES}")
    positioned_df = _placed(docs, xxhash64("doc_id"))
    ranges, size_limit, max_doc_size = _split_ranges(positioned_df, shards / tolerance)
    if ((ranges.size > size_limit) & (ranges.rows > 1)).any():
        # Rows with the same id and text need a generated tiebreaker, which must be materialized.
        positioned_df = stage_and_release_shuffle(
            _placed(docs, xxhash64(monotonically_increasing_id()))
        )
        ranges, size_limit, max_doc_size = _split_ranges(
            positioned_df, shards / tolerance
        )

    boundaries = _find_shard_boundaries(
        ranges, shards, leeway=max(size_limit, max_doc_size) / 2
    )
    shard_ids = boundaries.searchsorted(np.arange(len(ranges.low)), "right") - 1
    row_offsets = counts_to_offsets(ranges.rows)
    first_slot = row_offsets[:-1] - row_offsets[boundaries[shard_ids]]
    range_window = Window.partitionBy("range.shard", "range.first_slot").orderBy(
        "position", "row.doc_id"
    )
    return unpack_row(
        positioned_df.withColumn(
            "range", _lookup_range(ranges.low, shard=shard_ids, first_slot=first_slot)
        ),
        {
            "size": "size",
            "shard": "int(range.shard)",
            "slot": col("range.first_slot") + row_number().over(range_window) - 1,
        },
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of ``assign_shards`` to a new Parquet directory, partitioned by shard."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _placed(docs: DataFrame, tiebreaker: Column) -> DataFrame:
    text_prefix = shiftleft(xxhash64(coalesce("text", lit(""))), _TIE_BITS)
    return docs.select(
        struct("*").alias("row"),
        (text_prefix + pmod(tiebreaker, 1 << _TIE_BITS)).alias("position"),
        expr(f"bigint(coalesce(octet_length(text), 0)) + {RECORD_OVERHEAD} AS size"),
    )


def _split_ranges(
    positioned_df: DataFrame, num_parts: float
) -> tuple[_Ranges, float, int]:
    """Split ranges until no splittable range exceeds ``1 / num_parts`` of the total size.

    Returns the ranges, that size limit in bytes, and the size of the largest document.
    """
    keys_df = stage_and_release_shuffle(positioned_df.select("position", "size"))
    total_size, max_doc_size = keys_df.agg(F.sum("size"), F.max("size")).first()
    size_limit = (total_size or 0) / num_parts
    ranges = _compute_range_sizes(keys_df, np.array([np.iinfo(np.int64).min]))
    for seed in itertools.count():
        is_oversized = (ranges.size > size_limit) & (ranges.low < ranges.high)
        if not is_oversized.any():
            break
        oversized_df = keys_df.filter(
            _lookup_range(ranges.low, overfull=is_oversized.astype(int))["overfull"]
            == 1
        )
        split_points = _sample_quantiles(oversized_df, size_limit, seed)
        # Also split at both ends of each split point's text so identical texts can share a shard.
        text_hashes = split_points >> _TIE_BITS
        boundaries = [
            ranges.low,
            ranges.high[is_oversized],
            split_points,
            text_hashes << _TIE_BITS,
        ]
        ranges = _compute_range_sizes(
            keys_df,
            np.unique(np.concatenate([*boundaries, (text_hashes + 1) << _TIE_BITS])),
        )
    return ranges, size_limit, max_doc_size or 0


def _sample_quantiles(keys_df: DataFrame, size_limit: float, seed: int) -> np.ndarray:
    """Sample positions weighted by size and return a split point every ``size_limit / 4`` bytes."""
    bytes_per_sample = size_limit / SAMPLES_PER_RANGE
    sample = (
        keys_df.filter(rand(seed) * bytes_per_sample < col("size"))
        .toArrow()
        .sort_by("position")
    )
    weights = np.maximum(sample["size"].to_numpy(), bytes_per_sample)
    is_split_point = run_start_mask(np.cumsum(weights) // (size_limit / 4))
    return sample["position"].to_numpy()[is_split_point]


def _compute_range_sizes(keys_df: DataFrame, starts: np.ndarray) -> _Ranges:
    range_stats = (
        keys_df.withColumn("start", _lookup_range(starts, start=starts)["start"])
        .groupBy("start")
        .agg(F.min("position"), F.max("position"), count("*"), F.sum("size"))
        .toArrow()
        .sort_by("start")
    )
    return _Ranges(*(column.to_numpy() for column in range_stats.columns[1:]))


def _find_shard_boundaries(ranges: _Ranges, shards: int, leeway: float) -> np.ndarray:
    """Return each shard's first range index, preferring a text boundary within ``leeway`` bytes."""
    byte_offsets = counts_to_offsets(ranges.size)
    target_offsets = np.arange(shards) * (byte_offsets[-1] / shards)

    def find_nearest(candidates: np.ndarray) -> np.ndarray:
        return candidates[
            (
                (byte_offsets[candidates[:-1]] + byte_offsets[candidates[1:]]) / 2
            ).searchsorted(target_offsets)
        ]

    is_text_boundary = np.ones(len(byte_offsets), bool)
    is_text_boundary[1:-1] = (
        ranges.low[1:] >> _TIE_BITS != ranges.high[:-1] >> _TIE_BITS
    )
    aligned = find_nearest(np.flatnonzero(is_text_boundary))
    fallback = find_nearest(np.arange(len(byte_offsets)))
    return np.sort(
        np.where(
            np.abs(byte_offsets[aligned] - target_offsets) <= leeway, aligned, fallback
        )
    )


def _lookup_range(starts: np.ndarray, **values: np.ndarray) -> Column:
    """Return a struct column with the ``values`` of the range containing each row's position."""

    def look_up(positions: pa.Array) -> pa.Array:
        index = starts.searchsorted(positions.to_numpy(), "right") - 1
        return pa.StructArray.from_arrays(
            [array[index] for array in values.values()], list(values)
        )

    return arrow_udf(look_up, ", ".join(f"{name} long" for name in values))("position")
