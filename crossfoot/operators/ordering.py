"""Skew-aware ordered window functions for groups that may be too large for one task.

Regular groups use a standard window. Heavy groups are range-partitioned into slices; each slice
is windowed independently and then adjusted using an aggregate of the preceding slices. The input
is scanned more than once, so it should be materialized or cheap to recompute.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lag,
    lit,
    spark_partition_id,
    struct,
)

from crossfoot.functions.money import null_to_zero
from crossfoot.operators.skew import HeavyKeys, Split, find_heavy_keys, with_split_count
from crossfoot.workspace import materialize

Order = Sequence[Column | str]

_SLICE_KEY = ["_group", "_slice"]


def add_row_numbers(df: DataFrame, order_by: Order, output_col: str) -> DataFrame:
    """Add global row numbers starting at 1. The input is a single group, so it is always sliced."""
    sliced_df = _assign_slices(df.withColumn("_group", lit(0)), order_by)
    return _sum_across_slices(sliced_df, order_by, {output_col: lit(1)})


def add_running_sums(
    df: DataFrame, keys: Sequence[str], order_by: Order, exprs: Mapping[str, Column]
) -> DataFrame:
    """Add a per-group running sum of each non-null expression, including the current row."""
    regular_df, sliced_df = _slice_heavy_groups(df, keys, order_by)
    summed_df = _sum_over_window(regular_df, keys, order_by, exprs)
    if sliced_df is None:
        return summed_df
    return summed_df.unionByName(_sum_across_slices(sliced_df, order_by, exprs))


def _sum_over_window(
    df: DataFrame, keys: Sequence[str], order_by: Order, exprs: Mapping[str, Column]
) -> DataFrame:
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return df.withColumns(
        {name: F.sum(expr).over(window) for name, expr in exprs.items()}
    )


def _sum_across_slices(
    sliced_df: DataFrame, order_by: Order, exprs: Mapping[str, Column]
) -> DataFrame:
    prior_slices = _slice_window().rowsBetween(Window.unboundedPreceding, -1)
    prior_totals = struct(
        *(
            null_to_zero(F.sum(F.sum(expr)).over(prior_slices)).alias(name)
            for name, expr in exprs.items()
        )
    )
    return (
        _with_carry(
            _sum_over_window(sliced_df, _SLICE_KEY, order_by, exprs),
            sliced_df,
            prior_totals,
        )
        .withColumns({name: col(name) + col("_carry")[name] for name in exprs})
        .drop("_carry")
    )


def with_previous_row(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str] = (),
    heavy: HeavyKeys | None = None,
) -> DataFrame:
    """Add a ``previous`` struct with ``order_by`` and ``columns`` from the group's previous row."""
    row_struct = struct(*order_by, *columns)

    def add_lag(input_df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy(*order_by)
        return input_df.withColumn("previous", lag(row_struct).over(window))

    regular_df, sliced_df = _slice_heavy_groups(df, keys, order_by, heavy)
    if sliced_df is None:
        return add_lag(regular_df, keys)

    prior_slice_last_row = lag(F.max(row_struct)).over(_slice_window())
    return add_lag(regular_df, keys).unionByName(
        _with_carry(add_lag(sliced_df, _SLICE_KEY), sliced_df, prior_slice_last_row)
        .withColumn("previous", coalesce("previous", "_carry"))
        .drop("_carry")
    )


def _slice_heavy_groups(
    df: DataFrame, keys: Sequence[str], order_by: Order, heavy: HeavyKeys | None = None
) -> Split:
    heavy = find_heavy_keys(df, keys) if heavy is None else heavy
    if not heavy:
        return df, None
    annotated_df = with_split_count(df, keys, heavy)
    heavy_df = annotated_df.filter("_pieces > 1").select(
        *df.columns, struct(*keys).alias("_group")
    )
    num_slices = max(heavy.values()) + len(heavy)
    return annotated_df.filter("_pieces = 1").drop("_pieces"), _assign_slices(
        heavy_df, [*keys, *order_by], num_slices
    )


def _assign_slices(
    df: DataFrame, order_by: Order, num_slices: int | None = None
) -> DataFrame:
    """Range-partition the rows and add a ``_slice`` ID that is non-decreasing in sort order."""
    # Break ties by source partition so that identical rows can be split across slices.
    partition_args = (
        [num_slices, *order_by, "_origin"] if num_slices else [*order_by, "_origin"]
    )
    partitioned_df = df.withColumn("_origin", spark_partition_id()).repartitionByRange(
        *partition_args
    )
    # Range boundaries are sampled, so materialize to keep them stable across reads.
    return materialize(
        partitioned_df.withColumn("_slice", spark_partition_id()).drop("_origin")
    )


def _slice_window() -> WindowSpec:
    return Window.partitionBy("_group").orderBy("_slice")


def _with_carry(
    windowed_df: DataFrame, sliced_df: DataFrame, carry_expr: Column
) -> DataFrame:
    """Broadcast-join each slice's carry-over value (one row per heavy key or range boundary)."""
    carry_df = sliced_df.groupBy(*_SLICE_KEY).agg(carry_expr.alias("_carry"))
    return windowed_df.join(broadcast(carry_df), _SLICE_KEY).drop(*_SLICE_KEY)
