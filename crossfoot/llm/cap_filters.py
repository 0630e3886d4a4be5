"""Near-duplicate vector clustering with spherical-cap filters.

A filter is a direction, and a vector passes it if their cosine similarity exceeds a cutoff. Similar
vectors tend to pass the same filters. The directions are codewords of a random product code, so a
vector's filters can be enumerated without testing the rest (Becker, Ducas, Gama and Laarhoven,
2016). Vectors are joined on their filters, and every candidate pair is verified.

Larger inputs use more and smaller caps, which keeps random collisions rare. Identical vectors are
deduplicated before comparison. Each pair is counted only in its first shared filter, so link counts
can be aggregated without materializing the pairs.

A filter that still has many members contains a cluster. The members within half the threshold angle
of a chosen member form its *core*. By the triangle inequality they are all linked, so they need no
pairwise comparison.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bit_xor,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    first,
    isnotnull,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
    xxhash64,
)

from crossfoot.llm.product_codes import ProductCode, build_product_codes, normalize_rows
from crossfoot.llm.support import arrays
from crossfoot.llm.support.groups import find_roots, assign_component_ids
from crossfoot.llm.support.rows import attach_lookup, unpack_row
from crossfoot.llm.support.tiles import assign_tiles, compare_tiles, count_intersections
from crossfoot.llm.support.vectors import valid_vector_or_null
from crossfoot.operators.skew import (
    HeavyKeys,
    find_heavy_keys,
    find_heavy_keys_from_totals,
    join_lookup,
)
from crossfoot.workspace import stage_and_release_shuffle

# Expected number of vectors in a group that pass a given filter by chance.
RANDOM_COLLISION_LOAD = 0.05
# Filters with more members than this are searched for a core.
LARGE_FILTER_SIZE = 16
_VECTOR_BATCH_SIZE = 1024
_FILTER_KEY = ("group", "filter")


def find_near_duplicate_vectors(
    vectors_df: DataFrame,
    threshold: float = 0.93,
    group_column: str | None = "label",
    miss_chance: float = 1e-3,
    tile_rows: int = 1024,
) -> DataFrame:
    """Add ``n_links``, ``component_id`` (the smallest ID in the connected component) and ``kept``.

    Two rows are linked if they match on ``group_column`` and their double-precision cosine
    similarity is at least ``threshold``. The false negative rate is about ``miss_chance`` for pairs
    exactly at the threshold and much lower for more similar pairs. Pairs that do not share a core
    are compared in tiles of about ``tile_rows`` rows.

    A row has no links if its ID or ``group_column`` is null, or if its vector is null, zero or has
    a null or non-finite element. Such rows are kept as singleton components. Vectors of different
    dimensions are never linked. Duplicate rows are linked to each other and get identical results.
    """
    if not 0.5 <= threshold <= 1 or not 0 < miss_chance < 1:
        raise ValueError("the threshold must lie from 0.5 to 1")
    label = col(group_column).cast("string") if group_column else lit("")
    group = when(isnotnull("vec_id"), concat(array_size("embedding"), lit(":"), label))
    # Use a 128-bit hash of group and vector as the join key, so results join back without vectors.
    join_key = struct(
        *(xxhash64(lit(seed), group, "embedding").alias(seed) for seed in "ab")
    )
    vector_columns = (
        join_key.alias("key"),
        group.alias("group"),
        valid_vector_or_null().alias("vector"),
    )
    keyed_df = vectors_df.select("vec_id", *vector_columns)
    nodes_df = stage_and_release_shuffle(
        keyed_df.dropna()
        .groupBy("key", "group")
        .agg(
            F.min("vec_id").alias("first_id"),
            count("*").alias("copies"),
            first("vector").alias("vector"),
        )
        .withColumn("node", monotonically_increasing_id())
    )
    max_group_size = (
        nodes_df.groupBy("group").count().agg(F.max("count")).first()[0] or 1
    )
    node_filters_df = stage_and_release_shuffle(
        _assign_filters(
            nodes_df,
            RANDOM_COLLISION_LOAD / (max_group_size + 100),
            threshold,
            miss_chance,
        )
    )

    def count_tile_links(
        batch: pa.RecordBatch, left: slice, right: slice
    ) -> list[np.ndarray] | None:
        return _count_links(batch, left, right, threshold)

    candidates_df, heavy_keys = _find_shared_filters(node_filters_df)
    cores_df = _assign_cores(candidates_df, node_filters_df, threshold)
    tiled_df = _assign_filter_tiles(
        candidates_df, cores_df, node_filters_df, tile_rows, heavy_keys
    )
    matches_df = compare_tiles(
        tiled_df, _FILTER_KEY, count_tile_links, ["node", "root", "links"]
    )
    core_sizes_df = cores_df.groupBy("core").agg(F.sum("copies").alias("size"))
    core_matches_df = join_lookup(cores_df, core_sizes_df, ["core"]).selectExpr(
        "node", "core", "size - copies"
    )
    matches_df = stage_and_release_shuffle(matches_df.union(core_matches_df))
    link_counts_df = matches_df.groupBy("node").agg(F.sum("links").alias("links"))
    edges_df = matches_df.filter("node <> root").select("node", "root")
    node_counts_df = nodes_df.drop("group", "vector").join(
        link_counts_df.hint("merge"), "node", "left"
    )
    components_df = assign_component_ids(node_counts_df, edges_df)
    return unpack_row(
        attach_lookup(
            vectors_df,
            join_key,
            stage_and_release_shuffle(components_df),
            find_heavy_keys(keyed_df, ["key"]),
        ),
        {
            "n_links": "coalesce(links, 0) + coalesce(copies, 1) - 1",
            "component_id": "coalesce(component_id, row.vec_id)",
            "kept": "coalesce(component_id = row.vec_id, true)",
        },
    )


def _assign_filters(
    nodes_df: DataFrame, cap_fraction: float, threshold: float, miss_chance: float
) -> DataFrame:
    """Return each node's ``group``, ``copies``, ``unit`` vector and the ``filters`` it passes."""

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get_codes = lru_cache(4)(
            lambda dim: build_product_codes(dim, cap_fraction, threshold, miss_chance)
        )
        for batch in batches:
            dims = batch["vector"].value_lengths().to_numpy()
            for dim in np.unique(dims).tolist():
                same_dim_batch = batch.filter(dims == dim)
                for start in range(0, len(same_dim_batch), _VECTOR_BATCH_SIZE):
                    yield _decode_batch(
                        same_dim_batch.slice(start, _VECTOR_BATCH_SIZE), get_codes(dim)
                    )

    schema = (
        "node long, copies long, group string, unit array<double>, filters array<long>"
    )
    return nodes_df.select("node", "copies", "group", "vector").mapInArrow(
        decode_batches, schema
    )


def _decode_batch(batch: pa.RecordBatch, codes: list[ProductCode]) -> pa.RecordBatch:
    unit_vectors = normalize_rows(arrays.lists_to_matrix(batch["vector"]))
    matches = [code.decode(unit_vectors) for code in codes]
    row_indices = np.concatenate([row_indices for row_indices, _ in matches])
    filter_ids = np.concatenate(
        [codeword_ids * len(codes) + i for i, (_, codeword_ids) in enumerate(matches)]
    )
    offsets = arrays.counts_to_offsets(np.bincount(row_indices, minlength=len(batch)))
    return (
        batch.drop_columns("vector")
        .append_column("unit", arrays.matrix_to_lists(unit_vectors))
        .append_column(
            "filters",
            arrays.unflatten_lists(
                filter_ids[np.argsort(row_indices, stable=True)], offsets
            ),
        )
    )


def _find_shared_filters(node_filters_df: DataFrame) -> tuple[DataFrame, HeavyKeys]:
    """Return one row per ``node`` and shared filter, along with the skewed filter keys.

    Each row includes the filter's ``size`` and first member. Filters with identical members are
    deduplicated, since only the first of them could count a pair. For an isolated pair or a few
    copies, this leaves a single filter.
    """
    memberships_df = node_filters_df.select(
        "node", "group", explode("filters").alias("filter")
    )
    member_hashes = (
        bit_xor(xxhash64(lit(seed), "node")).alias(f"name{seed}") for seed in (0, 1)
    )
    shared_filters_df = stage_and_release_shuffle(
        memberships_df.groupBy(*_FILTER_KEY)
        .agg(count("*").alias("size"), F.min("node").alias("first"), *member_hashes)
        .filter("size > 1")
    )
    heavy_keys = find_heavy_keys_from_totals(shared_filters_df, _FILTER_KEY, "size")
    distinct_filters_df = shared_filters_df.groupBy(
        *shared_filters_df.drop("filter").columns
    ).agg(F.min("filter").alias("filter"))
    candidates_df = join_lookup(
        memberships_df,
        distinct_filters_df.drop("name0", "name1"),
        _FILTER_KEY,
        "inner",
        heavy_keys,
    )
    return stage_and_release_shuffle(candidates_df), heavy_keys


def _assign_cores(
    candidates_df: DataFrame, node_filters_df: DataFrame, threshold: float
) -> DataFrame:
    """Return nodes close to their largest filter's first member, with that member as ``core``."""
    large_filters_df = candidates_df.filter(col("size") > LARGE_FILTER_SIZE)
    core_candidates_df = stage_and_release_shuffle(
        large_filters_df.groupBy("node").agg(
            expr("max_by(first, (size, filter)) AS core")
        )
    )
    candidate_vectors_df = core_candidates_df.join(
        node_filters_df.select("node", "copies", "unit").hint("merge"), "node"
    )
    centres_df = node_filters_df.selectExpr("node AS core", "unit AS centre")
    cosine_similarity = expr(
        "aggregate(zip_with(unit, centre, (a, b) -> a * b), 0D, (sum, it) -> sum + it)"
    )
    return stage_and_release_shuffle(
        join_lookup(
            candidate_vectors_df,
            centres_df,
            ["core"],
            heavy=find_heavy_keys(core_candidates_df, ["core"]),
        )
        .filter(cosine_similarity > math.sqrt((1 + threshold) / 2) + 1e-9)
        .select("node", "core", "copies")
    )


def _assign_filter_tiles(
    candidates_df: DataFrame,
    cores_df: DataFrame,
    node_filters_df: DataFrame,
    tile_rows: int,
    heavy_keys: HeavyKeys,
) -> DataFrame:
    """Assign tiles, returning one row per node and filter in which it is compared.

    The ``earlier`` column lists the preceding filters in which the node is also compared.
    """
    labelled_df = stage_and_release_shuffle(
        candidates_df.join(cores_df.hint("merge"), "node", "left")
    )
    largest_cores_df = (
        labelled_df.filter("core IS NOT NULL")
        .groupBy(*_FILTER_KEY, "core")
        .count()
        .groupBy(*_FILTER_KEY)
        .agg(expr("max_by(core, (count, core)) AS largest"))
    )
    members_df = join_lookup(
        labelled_df, largest_cores_df, _FILTER_KEY, heavy=heavy_keys
    ).select(
        *_FILTER_KEY,
        "node",
        expr("coalesce(core, ~node) AS core"),
        expr("coalesce(core <> largest, true) AS stray"),
        lit(1 / tile_rows).alias("share"),
    )
    return (
        assign_tiles(stage_and_release_shuffle(members_df), _FILTER_KEY, heavy_keys)
        .groupBy("node")
        .agg(
            F.min("core").alias("core"),
            sort_array(collect_list(struct("filter", "tile", "partners"))).alias(
                "places"
            ),
        )
        .join(node_filters_df.drop("filters").hint("merge"), "node")
        .selectExpr("*", "posexplode(places) AS (before, place)")
        .withColumn("earlier", expr("slice(places.filter, 1, before)"))
        .select("group", "node", "core", "copies", "unit", "earlier", "place.*")
    )


def _count_links(
    batch: pa.RecordBatch, left: slice, right: slice, threshold: float
) -> list[np.ndarray] | None:
    """Return each linked node's ID, root and link count, excluding pairs from earlier filters."""
    unit_vectors = arrays.lists_to_matrix(batch["unit"])
    core_ids = batch["core"].to_numpy()
    is_linked = (unit_vectors[left] @ unit_vectors[right].T >= threshold) & (
        core_ids[left, None] != core_ids[right]
    )
    if left == right:
        is_linked = np.triu(is_linked, 1)
    if not is_linked.any():
        return None
    src, dst = np.nonzero(
        is_linked & (count_intersections(batch["earlier"], left, right) == 0)
    )
    src, dst = left.start + src, right.start + dst

    node_ids = batch["node"].to_numpy()
    copy_counts = batch["copies"].to_numpy()
    link_counts = np.zeros(len(batch), np.int64)
    np.add.at(link_counts, src, copy_counts[dst])
    np.add.at(link_counts, dst, copy_counts[src])
    return [
        column[link_counts > 0]
        for column in (
            node_ids,
            node_ids[find_roots(len(batch), src, dst)],
            link_counts,
        )
    ]
