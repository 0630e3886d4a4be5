"""Tiled pairwise comparison within groups of any size.

Each group is split into tiles of bounded size, and tasks compare pairs of tiles by matrix
multiplication. Member pairs are never materialized as rows: a comparison returns counts and only
the edges needed to connect its members.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, greatest, least

from crossfoot.llm.support import arrays
from crossfoot.operators.skew import HeavyKeys, join_lookup
from crossfoot.workspace import stage_and_release_shuffle

# Takes the members of both tiles and each tile's row slice (equal slices for a self-comparison).
# Returns columns of longs, or None.
Comparison = Callable[[pa.RecordBatch, slice, slice], Sequence[np.ndarray] | None]
_RESULT_BATCH_SIZE = 256
_COLUMN_BATCH_SIZE = 2048


def assign_tiles(
    members_df: DataFrame, group_keys: Sequence[str], heavy_keys: HeavyKeys
) -> DataFrame:
    """Add each member's ``tile`` and ``partners``, the number of tiles to compare it against.

    ``share`` is the fraction of a tile that a member occupies. Only pairs with a member flagged
    ``stray`` need comparing, so unflagged members get tiles that are not compared with each other,
    and groups with no flagged member are dropped. ``members_df`` is scanned twice.
    """
    tile_counts_df = (
        members_df.groupBy(*group_keys)
        .agg(
            expr("ceil(sum(IF(stray, share, 0))) AS stray_tiles"),
            expr(
                "IF(sum(share) > 1, ceil(sum(IF(stray, 0, share))), 0) AS other_tiles"
            ),
            count("*").alias("members"),
        )
        .filter("stray_tiles > 0 AND members > 1")
    )
    compare_all_expr = "stray OR other_tiles = 0"
    return join_lookup(
        members_df,
        stage_and_release_shuffle(tile_counts_df),
        group_keys,
        "inner",
        heavy_keys,
    ).selectExpr(
        *members_df.drop("share", "stray").columns,
        f"IF({compare_all_expr}, pmod(xxhash64(node), stray_tiles),"
        " stray_tiles + pmod(xxhash64(node), other_tiles)) AS tile",
        f"stray_tiles + IF({compare_all_expr}, other_tiles, 0) AS partners",
    )


def compare_tiles(
    members_df: DataFrame,
    group_keys: Sequence[str],
    compare: Comparison,
    result_columns: Sequence[str],
) -> DataFrame:
    """Compare the members of each ``tile`` against tiles 0 to ``partners - 1`` of their group."""
    job_keys = [*group_keys, "low", "high"]

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = filter(
            None,
            (
                _compare_job(rows, compare)
                for rows in _split_batches_by_key(batches, job_keys)
            ),
        )
        for result_batch in batched(results, _RESULT_BATCH_SIZE):
            yield pa.record_batch(
                list(map(np.concatenate, zip(*result_batch, strict=True))),
                result_columns,
            )

    return (
        members_df.withColumn("partner", expr("explode(sequence(0, partners - 1))"))
        .withColumns(
            {"low": least("tile", "partner"), "high": greatest("tile", "partner")}
        )
        .drop("partner", "partners")
        .repartition(*job_keys)
        .sortWithinPartitions(*job_keys, "tile")
        .mapInArrow(
            compare_partition, ", ".join(f"{name} long" for name in result_columns)
        )
    )


def count_intersections(sets: pa.Array, left: slice, right: slice) -> np.ndarray:
    """Return the intersection size of each left and right set. Not valid for self-pairs."""
    elements, offsets = arrays.flatten_lists(sets)
    order = np.argsort(elements)
    is_first = arrays.run_start_mask(elements[order])
    is_shared = ~(is_first & np.roll(is_first, -1))
    set_ids = arrays.offsets_to_segment_ids(offsets)[order[is_shared]]
    column_ids = np.cumsum(is_first[is_shared]) - 1
    num_columns = int(column_ids.max(initial=-1)) + 1
    counts = np.zeros((left.stop - left.start, right.stop - right.start), np.int64)
    for start in range(0, num_columns, _COLUMN_BATCH_SIZE):
        chunk = slice(*column_ids.searchsorted([start, start + _COLUMN_BATCH_SIZE]))
        incidence = np.zeros(
            (len(sets), min(num_columns - start, _COLUMN_BATCH_SIZE)), np.float32
        )
        incidence[set_ids[chunk], column_ids[chunk] - start] = 1
        counts += (incidence[left] @ incidence[right].T).astype(np.int64)
    return counts


def _compare_job(
    rows: pa.RecordBatch, compare: Comparison
) -> Sequence[np.ndarray] | None:
    high_tile = rows["high"][0].as_py()
    if rows["low"][0].as_py() == high_tile:
        return compare(rows, slice(0, len(rows)), slice(0, len(rows)))
    split_index = int(rows["tile"].to_numpy().searchsorted(high_tile))
    if split_index in (0, len(rows)):
        return None
    return compare(rows, slice(0, split_index), slice(split_index, len(rows)))


def _split_batches_by_key(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Regroup sorted rows into one batch per key."""
    pending = None
    for batch in batches:
        rows = batch if pending is None else pa.concat_batches([pending, batch])
        key_changed = reduce(
            pc.or_, (pc.not_equal(rows[key][1:], rows[key][:-1]) for key in keys)
        )
        starts = [0, *(pc.indices_nonzero(key_changed).to_numpy() + 1).tolist()]
        yield from (rows.slice(start, stop - start) for start, stop in pairwise(starts))
        pending = rows.slice(starts[-1])
    if pending is not None:
        yield pending
