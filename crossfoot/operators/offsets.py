"""Greedy one-to-one matching of positive and negative amounts that offset within a tolerance.

The result is equivalent to sorting a group's candidate pairs by residual, positive name and
negative name, then accepting each pair whose entries are both unmatched. The candidates are never
fully enumerated. Entries with the same amount form a *level*, and the best remaining pair always
consists of the first names in two levels that are adjacent by absolute amount.
"""

from __future__ import annotations

import heapq
import math
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from decimal import Decimal
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    asc,
    col,
    desc,
    expr,
    greatest,
    inline,
    least,
    lit,
    when,
)

from crossfoot.operators.columns import union_all
from crossfoot.operators.ordering import add_running_sums
from crossfoot.operators.skew import (
    find_heavy_keys,
    join_lookup,
    max_group_rows,
    split_oversized,
)
from crossfoot.workspace import materialize

# Result of one matching iteration: (matched pairs, remaining entries).
Step = tuple[DataFrame, DataFrame]


def find_offsetting_pairs(
    entries: DataFrame, keys: Sequence[str], tolerance: Decimal
) -> DataFrame:
    """Match offsetting entries within each ``keys`` group.

    The input must be cheap to recompute, with a unique ``name`` and a non-zero ``amount`` per row.
    The result contains the keys and the ``positive`` and ``negative`` structs, whose amounts net to
    within ``tolerance`` of zero. Groups that fit in one task are matched there; larger groups are
    matched iteratively until the remainder fits.
    """
    max_rows = max_group_rows(entries.sparkSession)
    pair_dfs, prev_row_count = [], math.inf
    strategy = _match_mutual_pairs
    fallback_strategy = _match_earliest_pairs
    while True:
        regular_df, oversized_df = split_oversized(entries, keys, max_rows)
        pair_dfs.append(_pair_whole_groups(regular_df, keys, tolerance))
        if oversized_df is None:
            return union_all(pair_dfs)
        # Mutual matching usually resolves most of a group at once but is slow on chains of ties.
        # Earliest-pair matching is limited to one task's worth of rows but is unaffected by ties.
        row_count = oversized_df.count()
        if prev_row_count - row_count < max_rows:
            strategy, fallback_strategy = fallback_strategy, strategy
        pairs, entries = strategy(oversized_df, keys, tolerance)
        pair_dfs.append(pairs)
        prev_row_count = row_count


def _pair_whole_groups(
    entries: DataFrame, keys: Sequence[str], tolerance: Decimal
) -> DataFrame:
    entry_type = entries.select("name", "amount").schema.simpleString()

    @arrow_udf(f"array<struct<positive: {entry_type}, negative: {entry_type}>>")
    def match_entries(groups: pa.Array) -> pa.Array:
        pair_type = pa.struct(
            dict.fromkeys(("positive", "negative"), groups.type.value_type)
        )
        return pa.array(
            [list(_pair_greedily(g.as_py(), tolerance)) for g in groups],
            pa.list_(pair_type),
        )

    return (
        entries.groupBy(*keys)
        .agg(
            expr("collect_list(struct(name, amount)) AS entries"),
            expr("min(amount) < 0 AND max(amount) > 0 AS has_both"),
        )
        .filter("has_both")
        .select(*keys, inline(match_entries("entries")))
    )


def _pair_greedily(
    entries: list[dict], tolerance: Decimal
) -> Iterator[tuple[tuple, tuple]]:
    levels: dict[Decimal | None, list[str]] = defaultdict(list)
    for entry in sorted(entries, key=lambda entry: entry["name"], reverse=True):
        levels[entry["amount"]].append(entry["name"])
    sorted_amounts = [None, *sorted(levels, key=abs), None]
    next_level = dict(pairwise(sorted_amounts))
    prev_level = dict(pairwise(reversed(sorted_amounts)))
    candidates: list[tuple] = []

    def push_candidate(left: Decimal | None, right: Decimal | None) -> None:
        if levels[left] and levels[right]:
            negative, positive = sorted((left, right))
            if negative < 0 < positive and (residual := abs(left + right)) <= tolerance:
                names = levels[positive][-1], levels[negative][-1]
                heapq.heappush(candidates, (residual, names, (positive, negative)))

    for neighbours in pairwise(sorted_amounts):
        push_candidate(*neighbours)
    while candidates:
        _, names, amounts = heapq.heappop(candidates)
        pair = tuple(zip(names, amounts, strict=True))
        if all(levels[amount][-1:] == [name] for name, amount in pair):
            yield pair
            for amount in amounts:
                levels[amount].pop()
                if not levels[amount]:
                    next_level[prev_level[amount]], prev_level[next_level[amount]] = (
                        next_level[amount],
                        prev_level[amount],
                    )
                    push_candidate(prev_level[amount], next_level[amount])
        push_candidate(*amounts)


def _rank_within_levels(
    entries: DataFrame, keys: Sequence[str], tolerance: Decimal
) -> DataFrame:
    """Add each entry's rank in its level (``turn``) and the level's best match (``choice``).

    Entries with no candidate within the tolerance are dropped.
    """
    level_keys = [*keys, "amount"]
    ranked_df = add_running_sums(entries, level_keys, ["name"], {"turn": lit(1)})
    nearest_levels = _find_nearest_opposite_levels(entries, keys, tolerance)
    return join_lookup(
        ranked_df,
        nearest_levels,
        level_keys,
        "inner",
        find_heavy_keys(entries, level_keys),
    )


def _match_mutual_pairs(
    entries: DataFrame, keys: Sequence[str], tolerance: Decimal
) -> Step:
    """Match entries from levels that are mutual nearest neighbours.

    Entries are paired in name order until one level is exhausted or an equidistant level has a name
    that sorts earlier (``rival``). The result always includes each group's best pair.
    """
    pair_window = Window.partitionBy(
        *keys, greatest("amount", "choice"), least("amount", "choice"), "turn"
    )
    sides = {
        side: expr(f"max(IF(amount {op} 0, struct(name, amount, rival), NULL))").over(
            pair_window
        )
        for side, op in (("positive", ">"), ("negative", "<"))
    }
    is_match_expr = """
        positive IS NOT NULL AND negative IS NOT NULL
        AND coalesce(positive.name < negative.rival, true)
        AND coalesce(negative.name < positive.rival, true) AS certain
    """
    flagged_df = materialize(
        _rank_within_levels(entries, keys, tolerance)
        .withColumns(sides)
        .selectExpr("*", is_match_expr)
    )
    pairs = flagged_df.filter("certain AND amount > 0").select(
        *keys, *(col(side).dropFields("rival").alias(side) for side in sides)
    )
    return pairs, flagged_df.filter("NOT certain").select(*keys, "name", "amount")


def _match_earliest_pairs(
    entries: DataFrame, keys: Sequence[str], tolerance: Decimal
) -> Step:
    """Match the first batch of positive entries, in name order, with the smallest residual.

    Each can match two negative levels, so a level only needs to supply as many entries as there are
    positive entries that could match it.
    """
    batch_size = math.ceil(max_group_rows(entries.sparkSession) / 3)
    ranked_df = materialize(_rank_within_levels(entries, keys, tolerance))
    is_min_residual = col("residual") == F.min("residual").over(
        Window.partitionBy(*keys)
    )
    positive_df = materialize(
        add_running_sums(
            ranked_df.filter("amount > 0"),
            keys,
            ["residual", "name"],
            {"place": lit(1)},
        )
        .filter(f"place <= {batch_size}")
        .withColumn("is_smallest", is_min_residual)
        .filter("is_smallest")
    )
    candidate_counts = (
        positive_df.selectExpr(
            *keys, "explode(array(residual - amount, -residual - amount)) AS amount"
        )
        .groupBy(*keys, "amount")
        .count()
    )
    negative_df = join_lookup(
        ranked_df.filter("amount < 0"), candidate_counts, [*keys, "amount"], "inner"
    )
    pairs = materialize(
        _pair_whole_groups(
            union_all([positive_df, negative_df.filter("turn <= count")]),
            keys,
            tolerance,
        )
        .selectExpr("*", "abs(positive.amount + negative.amount) AS residual")
        .withColumn("is_smallest", is_min_residual)
        .filter("is_smallest")
        .select(*keys, "positive", "negative")
    )
    matched_names = pairs.selectExpr(
        *keys, "explode(array(positive.name, negative.name)) AS name"
    )
    return pairs, ranked_df.join(matched_names, [*keys, "name"], "left_anti").select(
        *keys, "name", "amount"
    )


def _find_nearest_opposite_levels(
    entries: DataFrame, keys: Sequence[str], tolerance: Decimal
) -> DataFrame:
    """Return each level's nearest opposite-sign level and the first name in any tied level."""
    # Levels within the tolerance fall in the same or adjacent bands, and band size is bounded.
    levels = (
        entries.groupBy(*keys, "amount")
        .agg(F.min("name").alias("name"))
        .selectExpr(
            "*", f"floor(abs(amount) / {math.floor(tolerance) + 1}) AS own_band"
        )
        .selectExpr("*", "explode(array(own_band - 1, own_band, own_band + 1)) AS band")
    )

    def find_nearest(sort_order: Callable[[Column], Column]) -> Column:
        window = Window.partitionBy(*keys, "band").orderBy(sort_order(F.abs("amount")))
        negative, positive = (
            expr(f"last(IF(amount {op} 0, struct(name, amount), NULL), true)").over(
                window
            )
            for op in "<>"
        )
        return when(col("amount") > 0, negative).otherwise(positive)

    sort_key = "struct(abs(n.amount + amount) AS residual, n.name, n.amount)"
    scored_expr = f"transform(neighbours, n -> {sort_key})"
    return (
        levels.withColumn(
            "neighbours", array_distinct(array(find_nearest(asc), find_nearest(desc)))
        )
        .filter("band = own_band")
        .selectExpr(
            "*",
            f"sort_array(filter({scored_expr}, n -> n.residual <= {tolerance:f})) AS best",
        )
        .filter("size(best) > 0")
        .selectExpr(
            *keys,
            "amount",
            "get(best, 0).amount AS choice",
            "get(best, 0).residual AS residual",
            "IF(get(best, 1).residual = get(best, 0).residual, get(best, 1).name, NULL) AS rival",
        )
    )
