"""Exact similarity join for edit distances up to 2, without a cross join.

If a string is split into three segments, two edits leave at least one intact, at nearly the same
position in the other string. Strings are therefore bucketed by segment and compared only within a
bucket (Li, Deng, Wang and Feng, "Pass-Join", 2011). Identifiers often share a whole segment, which
causes bucket skew. Matching strings are still within two edits once the shared segment is removed,
so oversized buckets are split recursively on the remainders.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    levenshtein,
    lit,
    struct,
    xxhash64,
)

from crossfoot.operators.columns import union_all
from crossfoot.operators.skew import join_lookup, max_group_rows, split_by_keys
from crossfoot.workspace import materialize

MAX_DISTANCE = 2
# Above this many comparisons per row, splitting a bucket is cheaper than joining it.
COMPARISONS_PER_ROW = 64

# Possible positions of an intact segment in a string ``length_diff`` characters longer: the first
# at the start, the last at the end, and the middle one with at most one edit on either side.
_PROBES = [
    (length_diff, segment, shift)
    for length_diff in range(-MAX_DISTANCE, MAX_DISTANCE + 1)
    for segment, shift in [(0, 0), (1, -1), (1, 0), (1, 1), (2, length_diff)]
    if segment != 1 or abs(length_diff - shift) <= 1
]
_SEGMENTS = [(0, segment, 0) for segment in range(3)]


def find_near_matches(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], text_col: str
) -> DataFrame:
    """Join rows with equal ``keys`` whose ``text_col`` values are at most two edits apart.

    Both inputs must have the same columns, be deduplicated and be cheap to recompute. The result
    contains the keys, the matched rows as ``left`` and ``right`` structs, and their ``distance``.
    """
    max_rows = max_group_rows(left_df.sparkSession)
    bucketed_df = union_all(
        df.select(
            *keys,
            struct(*left_df.columns).alias("row"),
            lit(is_left).alias("is_left"),
            xxhash64(lit(0), *keys).alias("bucket"),
            col(text_col).alias("rest"),
        )
        for df, is_left in ((left_df, True), (right_df, False))
    )
    candidates = []
    while bucketed_df is not None:
        bucketed_df = _split_buckets(bucketed_df, keys)
        oversized_buckets = (
            bucketed_df.filter("divisible")
            .groupBy("bucket")
            .agg(
                F.expr("count_if(is_left) AS lefts"),
                F.expr("count_if(NOT is_left) AS rights"),
            )
            .filter("lefts > 0 AND rights > 0")
            .filter(
                f"least(lefts, rights) > {COMPARISONS_PER_ROW} OR lefts + rights > {max_rows}"
            )
        )
        regular_df, bucketed_df = split_by_keys(
            bucketed_df, oversized_buckets.select("bucket"), ["bucket"]
        )
        candidates.append(_compare_within_buckets(regular_df, keys))
        if bucketed_df is not None:
            bucketed_df = _strip_common_affixes(bucketed_df)

    # A pair can appear in several buckets. Wrapping the distance in explode blocks predicate
    # pushdown, so Spark compares the full strings only after deduplication.
    distance = explode(
        array(levenshtein(f"left.{text_col}", f"right.{text_col}", MAX_DISTANCE))
    )
    return (
        union_all(candidates)
        .distinct()
        .withColumn("distance", distance)
        .filter("distance >= 0")
    )


def _compare_within_buckets(bucketed_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    join_keys = [*keys, "bucket"]
    left_df = bucketed_df.filter("is_left").selectExpr(
        *join_keys, "row AS left", "rest AS left_rest"
    )
    right_df = bucketed_df.filter("NOT is_left").selectExpr(
        *join_keys, "row AS right", "rest AS right_rest"
    )
    is_near_match = levenshtein("left_rest", "right_rest", MAX_DISTANCE) >= 0
    return (
        left_df.join(right_df, join_keys)
        .filter(is_near_match)
        .select(*keys, "left", "right")
    )


def _strip_common_affixes(bucketed_df: DataFrame) -> DataFrame:
    """Strip each bucket's common prefix and suffix, which preserves edit distances.

    Otherwise, long strings that differ in one position would still share a bucket after many splits.
    """

    def prefix_length_sql(expr: str) -> str:
        # The common prefix of the min and max strings is shared by every string between them.
        chars_equal = f"substring(min({expr}), n, 1) = substring(max({expr}), n, 1)"
        match_flags = (
            f"transform(sequence(1, min(length(rest)) + 1), n -> {chars_equal})"
        )
        first_mismatch = f"array_position(array_append({match_flags}, false), false)"
        return f"least({first_mismatch} - 1, min(length(rest)))"

    affix_lengths = bucketed_df.groupBy("bucket").agg(
        F.expr(f"INT({prefix_length_sql('rest')}) AS head"),
        F.expr(f"INT({prefix_length_sql('reverse(rest)')}) AS tail"),
        F.expr("min(length(rest)) AS shortest"),
    )
    trim_expr = "substring(rest, head + 1, length(rest) - least(head + tail, shortest))"
    trimmed_df = join_lookup(bucketed_df, affix_lengths, ["bucket"]).withColumn(
        "rest", F.expr(trim_expr)
    )
    return materialize(trimmed_df.select(*bucketed_df.columns).distinct())


def _split_buckets(bucketed_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Explode each row into one sub-bucket per segment, removing that segment from ``rest``."""

    def to_sql_array(specs: list[tuple[int, int, int]]) -> str:
        return f"array({', '.join(f'struct{spec}' for spec in specs)})"

    specs_expr = f"IF(is_left, {to_sql_array(_SEGMENTS)}, {to_sql_array(_PROBES)})"
    return (
        bucketed_df.selectExpr("*", f"inline({specs_expr}) AS (growth, segment, shift)")
        .selectExpr("*", "length(rest) - growth AS left_length")
        .selectExpr(
            "*",
            "INT(segment * left_length DIV 3) + shift AS start",
            "INT((segment + 1) * left_length DIV 3 - segment * left_length DIV 3) AS size",
        )
        .filter("left_length >= 0 AND start >= 0 AND start + size <= length(rest)")
        # With fewer than three characters, the first segment is empty and matches everything.
        .filter("left_length >= 3 OR segment = 0")
        .selectExpr(
            *keys,
            "row",
            "is_left",
            "xxhash64(bucket, left_length, segment, substring(rest, start + 1, size)) AS bucket",
            "concat(left(rest, start), substring(rest, start + size + 1)) AS rest",
            "left_length >= 3 AS divisible",
        )
    )
