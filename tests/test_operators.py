"""Test the generic operators against brute-force results on small-group and large-group code paths."""

import random
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import combinations, pairwise
from unittest.mock import Mock

import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, lit, spark_partition_id

from crossfoot.operators import columns, lookups, offsets, skew, subset_sums
from crossfoot.operators.graphs import connected_components, trace_roots
from crossfoot.operators.near_matches import find_near_matches
from crossfoot.operators.ordering import add_running_sums, with_previous_row
from crossfoot.operators.rules import Rule, apply_rules
from crossfoot.operators.subset_sums import find_smallest_subsets
from tests.support.brute_force import (
    edit_distance,
    greedy_offset_pairs,
    min_subset_size,
)
from tests.support.tables import assert_same_rows, to_row_multiset


@pytest.fixture
def frame(spark):
    def create_df(rows, schema):
        column_names = [field.split()[0] for field in schema.split(", ")]
        table = pa.table(dict(zip(column_names, zip(*rows, strict=True), strict=True)))
        return spark.createDataFrame(table, schema)

    return create_df


def test_conform_to_schema_matches_exact_names_and_keeps_first_duplicate(spark):
    df = spark.sql("SELECT 1, 2, 3, 4, 5").toDF("Date", "DATE", "X.1", "Date", "a`b")
    conformed_df = columns.conform_to_schema(df, ["DATE", "absent"], pass_through=True)
    assert conformed_df.columns == ["DATE", "absent", "Date", "X.1", "a`b"]
    assert tuple(conformed_df.first()) == (2, None, 1, 3, 5)
    assert columns.conform_to_schema(df, ["X.1"]).columns == ["X.1"]


def test_renames_do_not_chain_and_header_collisions_raise(spark):
    df = spark.sql("SELECT 1 AS a, 2 AS b")
    assert columns.rename_columns(df, {"a": "b", "b": "c", "B": "d"}).columns == [
        "b",
        "c",
    ]
    assert columns.uppercase_headers(df).columns == ["A", "B"]
    with pytest.raises(ValueError, match="NOTE"):
        columns.uppercase_headers(df.toDF("note", "Note"))


def test_applies_first_matching_rule(frame):
    df = frame([(1,), (5,), (-1,), (None,)], "n bigint")
    rules = [
        Rule("n > 3", ("large", "x")),
        Rule("n > 0", ("small", col("n").cast("string"))),
    ]
    expected = [(1, "small", "1"), (5, "large", "x"), (-1, "", ""), (None, "", "")]
    assert_same_rows(
        to_row_multiset(apply_rules(df, ["size", "note"], rules)), expected
    )


@pytest.mark.parametrize("inline_rows", [128, 1])
def test_add_lookup_value_with_small_and_large_lookups(frame, monkeypatch, inline_rows):
    monkeypatch.setattr(lookups, "MAX_INLINE_ROWS", inline_rows)
    lookup_df = frame([("a", "one"), ("b", "two"), ("c", None)], "k string, v string")
    df = frame([("a",), ("a",), ("A",), ("c",), (None,)], "k string")
    expected = [("a", "one"), ("a", "one"), ("A", None), ("c", None), (None, None)]
    assert_same_rows(
        to_row_multiset(lookups.add_lookup_value(df, lookup_df, "k", "v")), expected
    )


@pytest.mark.parametrize("partitions", [12, 1])
def test_skewed_key_is_detected_and_joined_across_tasks(spark, group_limit, partitions):
    group_limit(1000)
    # Salting distinguishes identical rows by partition and other rows by their values.
    extra_columns = ["id"] if partitions == 1 else []
    df = spark.range(0, 30_000, 1, partitions)
    df = df.selectExpr("IF(id % 3 = 0, -1, id) AS k", *extra_columns)
    lookup_df = spark.range(-1, 20_000).selectExpr("id AS k", "id * 2 AS v")
    assert len(skew.find_heavy_keys(df, ["k"])) == 1

    joined_df = skew.join_lookup(df, lookup_df, ["k"])
    assert_same_rows(
        to_row_multiset(joined_df), to_row_multiset(df.join(lookup_df, "k", "left"))
    )
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        key_partition_counts = to_row_multiset(
            joined_df.select("k", spark_partition_id())
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert max(key_partition_counts.values()) < 5000


@pytest.mark.parametrize("limit", [None, 10])
def test_ordered_windows(frame, group_limit, limit):
    rng = random.Random(3)
    rows = [
        (rng.choice(["hot", "hot", None, f"k{n % 9}"]), rng.randrange(40))
        for n in range(200)
    ]
    rows += [("hot", 20)] * 50
    groups = defaultdict(list)
    for key, value in sorted(rows, key=lambda row: row[1]):
        groups[key].append(value)
    group_limit(limit)
    df = frame(rows, "k string, n bigint")

    running_sums_df = add_running_sums(
        df, ["k"], ["n"], {"place": lit(1), "total": col("n")}
    )
    assert_same_rows(
        to_row_multiset(running_sums_df),
        (
            (k, n, i, sum(values[:i]))
            for k, values in groups.items()
            for i, n in enumerate(values, start=1)
        ),
    )
    assert_same_rows(
        to_row_multiset(with_previous_row(df, ["k"], ["n"]), "k", "previous.n", "n"),
        (
            (k, *pair)
            for k, values in groups.items()
            for pair in pairwise([None, *values])
        ),
    )


@pytest.mark.parametrize("limit", [None, 25])
def test_connected_components(frame, group_limit, limit):
    rng = random.Random(5)
    edges = [(f"chain{n}", f"chain{n + 1}") for n in range(150)]
    edges += [("hub", f"spoke{n}") for n in range(100)]
    edges += [tuple(f"node{n}" for n in rng.sample(range(150), 2)) for _ in range(70)]
    expected = []
    for edge in map(set, edges):
        overlapping = [nodes for nodes in expected if nodes & edge]
        expected = [nodes for nodes in expected if not nodes & edge] + [
            edge.union(*overlapping)
        ]

    group_limit(limit)
    actual = defaultdict(list)
    for node, component in connected_components(
        frame(edges, "a string, b string")
    ).collect():
        actual[component].append(node)
    assert sorted(map(sorted, actual.values())) == sorted(map(sorted, expected))


@pytest.mark.parametrize("limit", [None, 20])
def test_trace_roots_handles_long_chains_and_cycles(frame, group_limit, limit):
    expected = [(f"c{n}", "c0", n) for n in range(1, 300)]
    expected += [(f"leaf{n}", "c0", 8) for n in range(100)]
    tree_edges = [(f"c{n}", f"c{n - 1}") for n in range(1, 300)]
    tree_edges += [(f"leaf{n}", "c7") for n in range(100)]
    cycle_edges = [
        ("a", "b"),
        ("b", "a"),
        ("x", "y"),
        ("y", "z"),
        ("z", "x"),
        ("into", "x"),
    ]
    group_limit(limit)
    roots_df = trace_roots(
        frame(tree_edges + cycle_edges, "node string, parent string")
    )
    assert_same_rows(
        to_row_multiset(roots_df),
        expected + [(node, None, None) for node, _ in cycle_edges],
    )


@pytest.mark.parametrize("limit", [None, 12])
def test_near_matches(frame, group_limit, limit):
    rng = random.Random(7)

    def generate_rows():
        short_texts = {
            "".join(rng.choices("ab😀", k=rng.randrange(8))) for _ in range(70)
        }
        prefixed_texts = {
            f"a long shared beginning {rng.randrange(3000)}" for _ in range(25)
        }
        return [
            (rng.randrange(2), text) for text in sorted(short_texts | prefixed_texts)
        ]

    left, right = generate_rows(), generate_rows()
    expected = [
        (key, a, b, distance)
        for key, a in left
        for other_key, b in right
        if key == other_key and (distance := edit_distance(a, b)) <= 2
    ]
    group_limit(limit)
    pairs_df = find_near_matches(
        *(frame(side, "k bigint, t string") for side in (left, right)), ["k"], "t"
    )
    assert_same_rows(
        to_row_multiset(pairs_df, "k", "left.t", "right.t", "distance"), expected
    )


def test_near_matches_with_long_common_prefix_and_suffix(frame):
    left, right = (range(1000, 1400, step) for step in (2, 3))
    sides = (
        [(f"{'AC/' * 90}{n}{'/x' * 60}", n) for n in side] for side in (left, right)
    )
    pairs_df = find_near_matches(
        *(frame(side, "t string, n bigint") for side in sides), [], "t"
    )
    distances = ((a, b, edit_distance(str(a), str(b))) for a in left for b in right)
    expected = (pair for pair in distances if pair[2] <= 2)
    assert_same_rows(
        to_row_multiset(pairs_df, "left.n", "right.n", "distance"), expected
    )


@pytest.mark.parametrize("limit", [None, 30])
def test_smallest_subsets(frame, group_limit, limit):
    rng = random.Random(11)
    amounts = {
        "sparse": [Decimal(rng.randrange(-2000, 90_000)) / 100 for _ in range(30)],
        "copies": [Decimal(5)] * 6
        + [Decimal(7)] * 2
        + [Decimal(0), Decimal("-99999999999999")],
        "single": [Decimal(4)],
        "none": [],
    }
    items = {
        f"{key}{n}": (key, a)
        for key, candidates in amounts.items()
        for n, a in enumerate(candidates)
    }
    targets = {
        (key, Decimal(n)) for key in amounts for n in (0, 4, 8, 14, 15, 20, 21, 10**20)
    }
    for key, candidates in amounts.items():
        for size in (1, 2, 3, 4):
            subsets = list(combinations(candidates, size))
            targets |= {
                (key, sum(subset))
                for subset in rng.sample(subsets, min(12, len(subsets)))
            }

    group_limit(limit)
    results = find_smallest_subsets(
        frame(sorted(targets), "k string, amount decimal(28,4)"),
        frame(
            [(item_id, *item) for item_id, item in items.items()],
            "item_id string, k string, amount decimal(18,4)",
        ),
        ["k"],
    ).collect()
    expected_sizes = {
        (key, total): min_subset_size(amounts[key], total) for key, total in targets
    }
    assert_same_rows(
        ((key, total, len(set(ids))) for key, total, ids in results),
        ((*target, size) for target, size in expected_sizes.items() if size),
    )
    for key, total, ids in results:
        assert ids == sorted(set(ids)) and {items[i][0] for i in ids} == {key}
        assert sum(items[i][1] for i in ids) == total


def test_unsolvable_targets_are_distributed_across_tasks(frame, monkeypatch):
    def report_partition_and_batch_size(pools: pa.Array, batches: pa.Array) -> pa.Array:
        partition_id = str(TaskContext.get().partitionId())
        batch_info = [
            [[partition_id, str(len(targets))]] * len(targets) for targets in batches
        ]
        return pa.array(batch_info, pa.list_(pa.list_(pa.string())))

    monkeypatch.setattr(subset_sums, "_search", report_partition_and_batch_size)
    items = [(str(n), "k", Decimal(2 * n)) for n in range(20_000)]
    results = find_smallest_subsets(
        frame(
            [("k", Decimal(2 * n + 1)) for n in range(200)],
            "k string, amount decimal(28,4)",
        ),
        frame(items, "item_id string, k string, amount decimal(18,4)"),
        ["k"],
    ).collect()
    assert len(results) == 200 and len({row.item_ids[0] for row in results}) > 4
    assert max(int(row.item_ids[1]) for row in results) < 15


@pytest.mark.parametrize("limit", [None, 4])
def test_offsetting_pairs(frame, group_limit, limit):
    rng = random.Random(13)
    groups = {}
    for key in range(40):
        step, max_multiple = Decimal(
            rng.choice(["0.01", "0.5", "1", "0.35"])
        ), rng.choice([3, 8, 40])
        groups[key] = {
            f"n{entry_id}": rng.choice([-1, 1]) * step * rng.randint(1, max_multiple)
            for entry_id in rng.sample(range(1000), rng.randint(1, 40))
        }
    expected = Counter(
        (key, *pair) for key in groups for pair in greedy_offset_pairs(groups[key])
    )

    group_limit(limit)
    entries = [
        (key, *entry) for key, group in groups.items() for entry in group.items()
    ]
    df = frame(entries, "k bigint, name string, amount decimal(29,4)")
    pairs_df = offsets.find_offsetting_pairs(df, ["k"], Decimal(1))
    assert_same_rows(
        to_row_multiset(pairs_df, "k", "positive.name", "negative.name"), expected
    )


def test_chained_ties_converge_in_few_iterations(frame, group_limit, monkeypatch):
    rng = random.Random(23)
    groups = {
        "staircase": {
            f"n{n:03}": (-1) ** n * Decimal(500 + n) / 100 for n in range(200)
        },
        "crowded": {
            f"n{rng.random()}": (-1) ** (n % 5) * Decimal(500 + n % 5) / 100
            for n in range(200)
        },
    }
    expected = Counter(
        (key, *pair) for key in groups for pair in greedy_offset_pairs(groups[key])
    )

    group_limit(90)
    monkeypatch.setattr(
        offsets, "split_oversized", split_spy := Mock(wraps=offsets.split_oversized)
    )
    entries = [
        (key, *entry) for key, group in groups.items() for entry in group.items()
    ]
    df = frame(entries, "k string, name string, amount decimal(29,4)")
    pairs_df = offsets.find_offsetting_pairs(df, ["k"], Decimal(1))
    assert_same_rows(
        to_row_multiset(pairs_df, "k", "positive.name", "negative.name"), expected
    )
    assert split_spy.call_count <= 6
