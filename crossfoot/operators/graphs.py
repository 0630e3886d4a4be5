"""Connected components and hierarchy root resolution in a logarithmic number of iterations."""

from __future__ import annotations

from collections.abc import Hashable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from crossfoot.operators.skew import find_heavy_keys, join_lookup, max_group_rows
from crossfoot.workspace import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a ``component`` to each ``node`` of an undirected graph without self-loops.

    Node IDs are strings or longs. Each component is labelled with an arbitrary member's ID. The
    graph is contracted, roughly halving per iteration, until its edge count fits in a single task,
    which then runs union-find.
    (Local contraction: Łącki, Mirrokni and Włodarczyk, 2018.)
    """
    max_rows = max_group_rows(edges.sparkSession)
    edges = materialize(edges.toDF("a", "b").distinct())
    contractions = []
    while edges.count() > max_rows:
        leaders = materialize(_select_leaders(edges, seed=len(contractions)))
        edges = materialize(_contract_edges(edges, leaders))
        contractions.append(leaders)

    schema = edges.toDF("node", "component").schema
    components = materialize(edges.coalesce(1).mapInArrow(_union_find, schema))
    for leaders in reversed(contractions):
        joined_df = join_lookup(
            leaders, components.toDF("leader", "component"), ["leader"]
        )
        components = materialize(
            joined_df.selectExpr("node", "coalesce(component, leader) AS component")
        )
    return components


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Select each node's leader: the node with the lowest hash among itself and its neighbours."""
    candidate_expr = f"IF(xxhash64(a, {seed}) < xxhash64(b, {seed}), a, b) AS candidate"
    return (
        edges.selectExpr("explode(array(a, b)) AS node", candidate_expr)
        .groupBy("node")
        .agg(expr(f"min_by(candidate, xxhash64(candidate, {seed})) AS leader"))
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    heavy_keys = {
        endpoint: find_heavy_keys(edges, [endpoint]) for endpoint in ("a", "b")
    }
    for endpoint in ("a", "b"):
        edges = join_lookup(
            edges,
            leaders.toDF(endpoint, f"new_{endpoint}"),
            [endpoint],
            heavy=heavy_keys[endpoint],
        )
    return (
        edges.filter("new_a <> new_b")
        .selectExpr("least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b")
        .distinct()
    )


def _union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parent: dict[Hashable, Hashable] = {}

    def find(node: Hashable) -> Hashable:
        while parent.setdefault(node, node) != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for batch in batches:
        for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist(), strict=True):
            parent[find(a)] = find(b)
    if parent:
        yield pa.record_batch(
            {"node": list(parent), "component": list(map(find, parent))}
        )


def trace_roots(edges: DataFrame) -> DataFrame:
    """Return each node's ``root`` and ``depth`` from ``node, parent`` edges (one parent per node).

    Both are null for nodes that are in a cycle or lead into one. Pointer jumping doubles the path
    length each iteration, so a chain of a million edges takes twenty iterations.
    """
    max_rows = max_group_rows(edges.sparkSession)
    paths = edges.toDF("node", "ancestor").selectExpr(
        "*", "1L AS depth", "false AS at_root"
    )
    pending_count = paths.count()
    prev_pending_count = None
    # Each iteration resolves at least one node, unless all pending nodes lead into cycles.
    while pending_count not in (0, prev_pending_count):
        next_hops = paths.toDF(
            "ancestor", "next_ancestor", "next_depth", "next_at_root"
        )
        heavy_keys = {} if pending_count <= max_rows else None
        joined_df = join_lookup(
            paths.filter("NOT at_root"), next_hops, ["ancestor"], heavy=heavy_keys
        )
        paths = materialize(
            joined_df.selectExpr(
                "node",
                "coalesce(next_ancestor, ancestor) AS ancestor",
                "depth + coalesce(next_depth, 0) AS depth",
                "coalesce(next_at_root, true) AS at_root",
            ).unionByName(paths.filter("at_root"))
        )
        pending_count, prev_pending_count = (
            paths.filter("NOT at_root").count(),
            pending_count,
        )
    return paths.selectExpr(
        "node",
        "IF(at_root, ancestor, NULL) AS root",
        "IF(at_root, depth, NULL) AS depth",
    )
