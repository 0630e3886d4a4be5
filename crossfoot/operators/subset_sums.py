"""Exact subset-sum matching of totals to one, two or three items in the same group.

Candidate pairs and triples are never materialized as rows. A *search* pairs a bounded pool of
sorted amounts with a bounded batch of totals. A regular group needs one search; a large group's
totals are distributed across many. If its items also exceed one pool, they are partitioned into
blocks by an almost-linear hash (additive up to a small carry), so the blocks of a total and two
addends determine the block of the third (Baran, Demaine and Patrascu, "Subquadratic algorithms for
3SUM", 2008). Each such block combination forms a pool, and together they cover every solution.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    col,
    count,
    expr,
    inline,
    row_number,
)

from crossfoot.functions.money import MONEY_LIMIT, UNITS_PER_ONE
from crossfoot.operators.columns import union_all
from crossfoot.operators.skew import max_group_rows, split_by_keys
from crossfoot.workspace import materialize

MAX_ADDENDS = 3
TOTALS_PER_SEARCH = 1_000
# Work budget per search. A total with no solution costs about the square of the pool size. A search
# always takes at least one total, even if that exceeds the budget.
WORK_PER_SEARCH = 10**9

# A prime and that prime divided by the golden ratio, so regularly spaced amounts also hash evenly.
_MODULUS = 2_147_483_647
_MULTIPLIER = 1_327_217_884

_POOL_AGG = (
    "collect_list(struct(units, item_id)) FILTER (WHERE item_id IS NOT NULL) AS pool"
)
_TOTALS_AGG = (
    "collect_list(struct(units, amount)) FILTER (WHERE item_id IS NULL) AS totals"
)


def find_smallest_subsets(
    totals: DataFrame, items: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """For each group and ``amount`` in ``totals``, find a smallest subset of items with that sum.

    ``items`` must be distinct rows of ``keys``, ``item_id`` and ``amount``. Returns the sorted
    ``item_ids`` of one such subset. Totals with no solution are omitted.
    """
    limit = min(max_group_rows(items.sparkSession), math.isqrt(WORK_PER_SEARCH))
    # Items with the same amount are interchangeable, and a subset uses at most MAX_ADDENDS of them.
    copy_no = row_number().over(Window.partitionBy(*keys, "amount").orderBy("item_id"))
    candidates = (
        items.withColumn("copy_no", copy_no)
        .filter(f"copy_no <= {MAX_ADDENDS}")
        .drop("copy_no")
    )
    targets = totals.select(*keys, "amount").filter(
        f"abs(amount) < {MAX_ADDENDS * MONEY_LIMIT}"
    )
    entries = materialize(
        union_all([candidates, targets.distinct()]).selectExpr(
            "*", f"BIGINT(amount * {UNITS_PER_ONE}) AS units"
        )
    )
    max_batch_size = f"ceil({WORK_PER_SEARCH} / pow(least(items, {limit}) + 1, 2))"
    large_groups = (
        entries.groupBy(*keys)
        .agg(
            count("item_id").alias("items"), expr("count_if(item_id IS NULL) AS wanted")
        )
        .withColumn("batch_size", expr(f"least({max_batch_size}, {TOTALS_PER_SEARCH})"))
        .filter(f"items > {limit} OR wanted > least({limit}, batch_size)")
    )
    regular, large = split_by_keys(entries, large_groups, keys)
    matches = _solve_searches(
        regular.groupBy(*keys).agg(expr(_POOL_AGG), expr(_TOTALS_AGG)), keys
    )
    return (
        matches
        if large is None
        else matches.unionByName(_solve_large_groups(large, keys, limit))
    )


def _solve_searches(searches: DataFrame, keys: Sequence[str]) -> DataFrame:
    item_ids = arrow_udf(_search, "array<array<string>>")("pool", "totals.units").alias(
        "item_ids"
    )
    return (
        searches.filter("size(pool) > 0 AND size(totals) > 0")
        .select(
            *keys, inline(arrays_zip(col("totals.amount").alias("amount"), item_ids))
        )
        .filter("item_ids IS NOT NULL")
        .groupBy(*keys, "amount")
        .agg(expr("min_by(item_ids, struct(size(item_ids), item_ids)) AS item_ids"))
    )


def _solve_large_groups(
    entries: DataFrame, keys: Sequence[str], limit: int
) -> DataFrame:
    block = f"pmod(units, {_MODULUS}) * {_MULTIPLIER} % {_MODULUS} * blocks DIV {_MODULUS} AS block"
    entries = entries.selectExpr(
        "*", f"IF(items <= {limit}, 1, ceil({MAX_ADDENDS} * items / {limit})) AS blocks"
    ).selectExpr("*", block)
    pools = (
        entries.filter("item_id IS NOT NULL")
        .groupBy(*keys, "block")
        .agg(expr(_POOL_AGG))
    )
    totals = entries.filter("item_id IS NULL")

    # A missing addend hashes to block 0, so the few pools starting there cover all subsets of size
    # one or two. In groups this large, they almost always contain a three-item solution too.
    first_pass = materialize(
        _solve_searches(_build_searches(totals, pools, keys, "block_1 = 0"), keys)
    )
    unsolved = totals.join(first_pass, [*keys, "amount"], "left_anti")
    return first_pass.unionByName(
        _solve_searches(_build_searches(unsolved, pools, keys, "block_1 > 0"), keys)
    )


def _build_searches(
    totals: DataFrame, pools: DataFrame, keys: Sequence[str], block_filter: str
) -> DataFrame:
    """Pair each batch of totals with every ascending block combination that may hold a solution."""
    third_blocks = "transform(array(0, 1, 2), carry -> pmod(block - carry - block_1 - block_2, blocks))"
    searches = (
        totals.selectExpr("*", "ceil(wanted / blocks / batch_size) AS batches")
        .groupBy(
            *keys, "blocks", "block", expr("pmod(xxhash64(units), batches) AS batch")
        )
        .agg(expr(_TOTALS_AGG))
        .selectExpr("*", "explode(sequence(0, blocks - 1)) AS block_1")
        .filter(block_filter)
        .selectExpr("*", "explode(sequence(block_1, blocks - 1)) AS block_2")
        .selectExpr("*", f"explode(array_distinct({third_blocks})) AS block_3")
        .filter("block_2 <= block_3")
    )
    for n in (1, 2, 3):
        addends = pools.selectExpr(*keys, f"block AS block_{n}", f"pool AS pool_{n}")
        searches = searches.join(addends, [*keys, f"block_{n}"], "left")
    distinct_pools = "pool_1, IF(block_2 > block_1, pool_2, NULL), IF(block_3 > block_2, pool_3, NULL)"
    # Searches are few but CPU-intensive, so the partition count must not depend on data size.
    num_partitions = int(totals.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        searches.selectExpr(
            "*", f"flatten(array_compact(array({distinct_pools}))) AS pool"
        )
        .repartition(num_partitions, *keys, "block", "batch", "block_1", "block_2")
        .select(*keys, "pool", "totals")
    )


def _search(pools: pa.Array, batches: pa.Array) -> pa.Array:
    results = []
    for pool, totals in zip(pools, batches, strict=True):
        items = pool.values.sort()
        amounts, ids = items.field("units").to_numpy(), items.field("item_id")
        step = int(np.gcd.reduce(np.diff(amounts))) or 1
        subsets = (
            _find_smallest_subset(amounts, total, step) for total in totals.as_py()
        )
        results.append(
            [subset and sorted(ids[i].as_py() for i in subset) for subset in subsets]
        )
    return pa.array(results, pa.list_(pa.list_(pa.string())))


def _find_smallest_subset(
    amounts: np.ndarray, total: int, step: int = 1
) -> tuple[int, ...] | None:
    """Return the indices of a smallest subset of ``amounts`` that sums to ``total``, or None.

    Amounts must be sorted ascending and differ by multiples of ``step``, which means that all
    three-item sums also differ by multiples of ``step``.
    """
    idx = amounts.searchsorted(total)
    if idx < len(amounts) and amounts[idx] == total:
        return (idx,)
    if (pair := _find_two_sum(amounts, total)) or len(amounts) < MAX_ADDENDS:
        return pair
    if (total - MAX_ADDENDS * int(amounts[0])) % step:
        return None
    # The largest addend must leave a remainder between the sum of the two smallest amounts and the
    # sum of its two predecessors. Start near half the total, which leaves the most candidate pairs.
    remainder = total - amounts[2:]
    feasible = (amounts[0] + amounts[1] <= remainder) & (
        remainder <= amounts[:-2] + amounts[1:-1]
    )
    candidates = np.flatnonzero(feasible) + 2
    for largest_idx in candidates[
        np.argsort(abs(amounts[candidates] - total // 2), kind="stable")
    ]:
        if pair := _find_two_sum(amounts[:largest_idx], total - amounts[largest_idx]):
            return (*pair, largest_idx)
    return None


def _find_two_sum(amounts: np.ndarray, total: int) -> tuple[int, int] | None:
    right = np.arange(amounts.searchsorted(total // 2), len(amounts))
    left = np.minimum(amounts.searchsorted(total - amounts[right]), right)
    matches = np.flatnonzero((left < right) & (amounts[left] + amounts[right] == total))
    return (left[matches[0]], right[matches[0]]) if len(matches) else None
