"""Group near-duplicate documents with SuperMinHash and locality-sensitive hashing (LSH).

1. Compute a signature for each document. Identical shingle sets collapse into one *node*.
2. Bucket nodes by signature band, and verify each node against its bucket's pivot using the full
   shingle sets. This resolves a group of duplicates of any size in linear time.
3. If a bucket still spans several components, verify all its unresolved pairs tile by tile.
   Nodes with too many unique shingles to match anything are pruned first, which empties the
   buckets caused by shared boilerplate.
4. Merge the matching pairs into groups with union-find.
"""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    row_number,
    size,
    struct,
)

from crossfoot.llm.shingles import compute_shingle_sets, super_minhash
from crossfoot.llm.support import arrays
from crossfoot.llm.support.groups import find_roots, assign_component_ids
from crossfoot.llm.support.rows import attach_lookup, text_key, unpack_row
from crossfoot.llm.support.tiles import assign_tiles, compare_tiles, count_intersections
from crossfoot.operators.graphs import connected_components
from crossfoot.operators.skew import find_heavy_keys, join_lookup
from crossfoot.workspace import stage_and_release_shuffle

BAND_ROWS = 5
# Approximate number of shingles per tile. Each node counts as at least 1/1000 of a tile.
TILE_SHINGLES = 400_000


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    miss_chance: float = 1e-6,
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` (the connected component's smallest id) and ``kept``.

    Words are split on ASCII whitespace, with A to Z lowercased. Two documents match if the Jaccard
    similarity of their shingle sets is at least ``threshold``. The number of bands is chosen so
    that a pair exactly at the threshold has a false negative rate of at most ``miss_chance``.

    A text with fewer words than a shingle has one shingle. A null text, or one without words, has
    none and matches nothing. A row with a null id also matches nothing; it is kept, with a null
    ``component_id``. Rows with the same id are separate documents, and duplicate rows get
    identical results.
    """
    grouped = _assign_components(
        docs, shingle_words, threshold, miss_chance, tile_shingles
    )
    return unpack_row(
        grouped, {name: name for name in ("n_shingles", "component_id", "kept")}
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    miss_chance: float = 1e-6,
) -> DataFrame:
    """Return the row with the smallest id, unchanged, from each near-duplicate group.

    Groups are defined as in ``find_near_duplicate_groups``. Ties are broken by the smallest text.
    """
    deduplicated = _assign_components(
        docs, shingle_words, threshold, miss_chance, TILE_SHINGLES
    ).filter("kept")
    if (
        not docs.groupBy("doc_id")
        .agg(count("doc_id").alias("rows"))
        .filter("rows > 1")
        .isEmpty()
    ):
        deduplicated = stage_and_release_shuffle(deduplicated)
        is_matchable = expr("n_shingles > 0 AND component_id IS NOT NULL")
        is_first = (
            row_number().over(Window.partitionBy("group").orderBy("row.text")) == 1
        )
        representatives = (
            deduplicated.filter(is_matchable)
            .withColumn("first", is_first)
            .filter("first")
            .drop("first")
        )
        deduplicated = representatives.union(deduplicated.filter(~is_matchable))
    return unpack_row(deduplicated, {})


def _assign_components(
    docs: DataFrame,
    shingle_words: int,
    threshold: float,
    miss_chance: float,
    tile_shingles: int,
) -> DataFrame:
    if shingle_words < 1 or not 0.5 <= threshold <= 1 or not 0 < miss_chance < 1:
        raise ValueError(
            "a shingle needs a word, and the threshold must lie from 0.5 to 1"
        )
    min_jaccard = Fraction(threshold).limit_denominator(10**6)
    n_bands = math.ceil(
        math.log(miss_chance) / math.log(max(1 - threshold**BAND_ROWS, 1e-9))
    )

    def compute_batch_signatures(texts: pa.Array) -> pa.Array:
        return _compute_signatures(texts, shingle_words, n_bands)

    signature = arrays.map_text_batches(
        compute_batch_signatures,
        "n_shingles long, set binary, bands array<long>",
        "text",
    )
    signatures = docs.select(
        "doc_id", text_key().alias("key"), signature.alias("signed")
    )
    signatures = stage_and_release_shuffle(
        signatures.select("doc_id", "key", "signed.*").filter("n_shingles > 0")
    )
    heavy_keys = find_heavy_keys(signatures, ["key"])
    nodes = stage_and_release_shuffle(
        signatures.groupBy("set", "n_shingles")
        .agg(
            *map(
                expr,
                ["min(doc_id) AS first_id", "min(key) AS key", "first(bands) AS bands"],
            )
        )
        .withColumn("node", monotonically_increasing_id())
    )

    members = _find_bucket_members(nodes.filter("first_id IS NOT NULL"))
    candidates = stage_and_release_shuffle(
        nodes.select("key", "node").join(members.hint("merge"), "node", "semi")
    )
    shingle_sets = _build_shingle_sets(
        attach_lookup(docs.select("text"), text_key(), candidates, heavy_keys),
        shingle_words,
    )
    pivot_edges = _verify_pivot_pairs(members, shingle_sets, min_jaccard)
    remaining_edges = _verify_remaining_pairs(
        members,
        connected_components(pivot_edges),
        shingle_sets,
        min_jaccard,
        tile_shingles,
    )

    set_components = assign_component_ids(
        nodes.drop("key", "bands"), pivot_edges.union(remaining_edges)
    )
    text_components = stage_and_release_shuffle(
        join_lookup(signatures.select("key", "set").distinct(), set_components, ["set"])
    )
    component_id = expr("nvl2(row.doc_id, least(component_id, row.doc_id), NULL)")
    # Use a single projection: with a second one, Spark would shuffle the text even when unused.
    output_columns = {
        "n_shingles": expr("coalesce(n_shingles, 0)"),
        "component_id": component_id,
        "kept": component_id.eqNullSafe(col("row.doc_id")),
    }
    return attach_lookup(docs, text_key(), text_components, heavy_keys).withColumns(
        output_columns
    )


def _compute_signatures(texts: pa.Array, shingle_words: int, n_bands: int) -> pa.Array:
    """Return each text's shingle count, 128-bit shingle set fingerprint and band hashes."""
    shingles, offsets = compute_shingle_sets(texts, shingle_words)
    signatures = super_minhash(shingles, offsets, n_bands * BAND_ROWS).view(np.uint64)
    salts = arrays.mix64(np.arange(1, signatures.shape[1] + 1, dtype=np.uint64))
    band_hashes = (
        arrays.mix64(signatures + salts)
        .reshape(-1, BAND_ROWS)
        .sum(axis=1)
        .view(np.int64)
    )
    halves = (
        np.append(hashes, np.uint64(0)) for hashes in (shingles, arrays.mix64(shingles))
    )
    fingerprints = np.column_stack(
        [np.add.reduceat(half, offsets[:-1]) for half in halves]
    ).ravel()
    fingerprints = arrays.to_blobs(fingerprints, 2 * np.arange(len(offsets)))
    columns = (
        np.diff(offsets),
        fingerprints,
        arrays.matrix_to_lists(band_hashes.reshape(-1, n_bands)),
    )
    return pa.StructArray.from_arrays(columns, ["n_shingles", "set", "bands"])


def _find_bucket_members(nodes: DataFrame) -> DataFrame:
    """Return each ``node`` that shares an LSH bucket, with that bucket's ``pivot``.

    The pivot is the member with the largest total size of shared buckets across its bands. In a
    group of variants this is the original, if present, so most of the group's buckets have the
    same pivot.
    """
    entries = nodes.select("node", explode("bands").alias("bucket"))
    shared_buckets = stage_and_release_shuffle(
        entries.groupBy("bucket").count().filter("count > 1")
    )
    heavy_keys = find_heavy_keys(entries, ["bucket"])
    entries = stage_and_release_shuffle(
        join_lookup(entries, shared_buckets, ["bucket"], "inner", heavy_keys)
    )
    total_bucket_size = F.sum("count").over(Window.partitionBy("node"))
    pivots = stage_and_release_shuffle(
        entries.withColumn("company", total_bucket_size)
        .groupBy("bucket")
        .agg(F.max(struct("company", "node"))["node"].alias("pivot"))
    )
    members = join_lookup(entries, pivots, ["bucket"], heavy=heavy_keys)
    return stage_and_release_shuffle(members.select("node", "pivot").distinct())


def _build_shingle_sets(candidates: DataFrame, shingle_words: int) -> DataFrame:
    """Compute the ``shingles`` of each node from one of the rows that have its text."""

    def compute_shingle_lists(texts: pa.Array) -> pa.Array:
        shingles, offsets = compute_shingle_sets(texts, shingle_words)
        return arrays.unflatten_lists(shingles.view(np.int64), offsets)

    texts = (
        candidates.filter("node IS NOT NULL")
        .select("node", "row.text")
        .dropDuplicates(["node"])
    )
    shingles = arrays.map_text_batches(compute_shingle_lists, "array<long>", "text")
    return stage_and_release_shuffle(texts.select("node", shingles.alias("shingles")))


def _verify_pivot_pairs(
    members: DataFrame, shingle_sets: DataFrame, min_jaccard: Fraction
) -> DataFrame:
    pairs = members.filter("node <> pivot")
    heavy_keys = find_heavy_keys(pairs, ["pivot"])
    pairs = pairs.join(shingle_sets.hint("merge"), "node")
    paired_sets = join_lookup(
        pairs, shingle_sets.toDF("pivot", "others"), ["pivot"], heavy=heavy_keys
    )
    overlap = size(array_intersect("shingles", "others")).cast("long")
    total_size = size("shingles").cast("long") + size("others")
    return stage_and_release_shuffle(
        paired_sets.filter(
            _meets_jaccard_threshold(overlap, total_size, min_jaccard)
        ).select("node", "pivot")
    )


def _meets_jaccard_threshold(overlap, total_size, min_jaccard: Fraction):
    """Check ``overlap / (total_size - overlap) >= min_jaccard`` using integer arithmetic."""
    return (
        overlap * (min_jaccard.numerator + min_jaccard.denominator)
        >= total_size * min_jaccard.numerator
    )


def _verify_remaining_pairs(
    members: DataFrame,
    components: DataFrame,
    shingle_sets: DataFrame,
    min_jaccard: Fraction,
    tile_shingles: int,
) -> DataFrame:
    """Verify the pairs that share a bucket and are not yet known to share a component.

    Buckets whose pivots are in the same component form a ``family``. Members outside that
    component are flagged as ``stray``, and only pairs with a flagged member need verification.
    """
    labelled = members
    for node_column, label_column in (("pivot", "family"), ("node", "own")):
        heavy_keys = (
            find_heavy_keys(members, [node_column]) if node_column == "pivot" else {}
        )
        labelled = join_lookup(
            labelled,
            components.toDF(node_column, label_column),
            [node_column],
            heavy=heavy_keys,
        )
        labelled = labelled.withColumn(
            label_column, coalesce(label_column, node_column)
        )
    labelled = stage_and_release_shuffle(
        labelled.selectExpr("family", "node", "own <> family AS stray").distinct()
    )
    heavy_keys = find_heavy_keys(labelled, ["family"])
    unresolved_families = labelled.filter("stray").select("family").distinct()
    candidates = stage_and_release_shuffle(
        join_lookup(labelled, unresolved_families, ["family"], "semi", heavy_keys)
    )
    matchable_sets = _filter_by_overlap(
        stage_and_release_shuffle(
            shingle_sets.join(candidates.hint("merge"), "node", "semi")
        ),
        min_jaccard,
    )

    tile_fraction = expr(
        f"least(greatest(size(shingles) / {tile_shingles}, 0.001D), 1D)"
    )
    candidates = stage_and_release_shuffle(
        candidates.join(matchable_sets.hint("merge"), "node").withColumn(
            "share", tile_fraction
        )
    )
    tiled = assign_tiles(candidates, ["family"], heavy_keys)

    def find_tile_edges(
        batch: pa.RecordBatch, left: slice, right: slice
    ) -> list[np.ndarray] | None:
        sizes = batch["shingles"].value_lengths().to_numpy().astype(np.int64)
        overlap = count_intersections(batch["shingles"], left, right)
        a, b = np.nonzero(
            _meets_jaccard_threshold(
                overlap, sizes[left, None] + sizes[right], min_jaccard
            )
        )
        node = batch["node"].to_numpy()
        root = node[find_roots(len(batch), left.start + a, right.start + b)]
        return (
            [node[root != node], root[root != node]] if (root != node).any() else None
        )

    return stage_and_release_shuffle(
        compare_tiles(tiled, ["family"], find_tile_edges, ["node", "pivot"])
    )


def _filter_by_overlap(shingle_sets: DataFrame, min_jaccard: Fraction) -> DataFrame:
    """Keep the sets that overlap the union of all other sets enough to reach ``min_jaccard``."""
    unique_counts = (
        shingle_sets.select("node", explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(expr("IF(min(node) = max(node), min(node), NULL) AS node"))
        .groupBy("node")
        .count()
    )
    n_shingles = size("shingles").cast("long")
    n_shared = n_shingles - coalesce("count", lit(0))
    has_min_overlap = (
        n_shared * min_jaccard.denominator >= n_shingles * min_jaccard.numerator
    )
    return (
        shingle_sets.join(unique_counts.hint("merge"), "node", "left")
        .filter(has_min_overlap)
        .drop("count")
    )
