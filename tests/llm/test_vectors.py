"""Test vector similarity search against brute-force results."""

from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from crossfoot.llm.cap_filters import find_near_duplicate_vectors
from crossfoot.llm.neighbours import build_index, search_index
from crossfoot.llm.product_codes import ProductCode, build_product_codes, normalize_rows
from crossfoot.llm.pruned_graph import PrunedGraph
from tests.llm import samples


def brute_force_groups(rows, threshold):
    unit_vectors = {
        i: np.array(vector) / np.linalg.norm(vector)
        for i, (vec_id, vector, label) in enumerate(rows)
        if None not in (vec_id, label) and samples.is_valid_vector(vector)
    }
    edges = [
        (a, b)
        for a, b in combinations(unit_vectors, 2)
        if (rows[a][2], len(unit_vectors[a])) == (rows[b][2], len(unit_vectors[b]))
        and unit_vectors[a] @ unit_vectors[b] >= threshold
    ]
    degree = Counter(node for edge in edges for node in edge)
    component_ids = samples.get_component_min_ids([row[0] for row in rows], edges)
    return [
        (row[0], degree[i], component_ids[i], row[0] == component_ids[i])
        for i, row in enumerate(rows)
    ]


@pytest.mark.parametrize(
    "rows", [samples.generate_edge_case_vectors(), []], ids=["awkward", "empty"]
)
def test_components_and_link_counts_match_brute_force(spark, rows):
    vectors_df = samples.with_conflicting_columns(
        samples.create_embeddings_df(spark, rows)
    )
    result = find_near_duplicate_vectors(
        vectors_df, 0.93, miss_chance=1e-6, tile_rows=12
    ).collect()
    actual = [(row.vec_id, row.n_links, row.component_id, row.kept) for row in result]
    samples.assert_same_rows(actual, brute_force_groups(rows, 0.93))
    samples.assert_extra_columns_preserved(result)


@pytest.mark.parametrize("cap_share", [1e-3, 1e-4])
def test_list_decoding_returns_exactly_the_matching_filters(cap_share):
    code = ProductCode(20, cap_share, seed=3)
    unit_vectors = normalize_rows(np.random.default_rng(0).standard_normal((200, 20)))
    directions = np.zeros((20, 1))
    for subcode in code.parts:
        directions = (directions[:, :, None] + subcode[:, None, :]).reshape(20, -1)
    expected = np.nonzero(unit_vectors @ directions >= code.height)
    assert len(expected[0]) > 100
    assert sorted(zip(*code.decode(unit_vectors))) == sorted(zip(*expected))


def test_pairs_at_the_threshold_share_a_filter():
    first = np.eye(64)
    second = 0.93 * np.eye(64) + np.sqrt(1 - 0.93**2) * np.eye(64)[::-1]
    matched_pairs = set()
    for code in build_product_codes(64, 1e-6, threshold=0.93, miss=1e-4):
        matched_pairs |= {
            row
            for row, _ in set(zip(*code.decode(first))) & set(zip(*code.decode(second)))
        }
    assert len(matched_pairs) == 64


def brute_force_neighbours(rows, k):
    valid_vectors = {
        (vec_id, tuple(vec))
        for vec_id, vec, _ in rows
        if vec_id is not None and samples.is_valid_vector(vec)
    }
    for query_id, query in valid_vectors:
        candidates = [
            (vec_id, vec)
            for vec_id, vec in valid_vectors
            if vec_id != query_id and len(vec) == len(query)
        ]
        if candidates and max(query) < 1e20:
            distances = np.linalg.norm(
                np.array([vec for _, vec in candidates]) - query, axis=1
            )
            yield query_id, sorted(
                zip(distances.tolist(), (vec_id for vec_id, _ in candidates))
            )[:k]


def test_nearest_neighbours_on_edge_case_vectors(spark):
    rows = samples.generate_edge_case_vectors()
    vectors_df = samples.with_conflicting_columns(
        samples.create_embeddings_df(spark, rows)
    )
    index_df = build_index(vectors_df, shard_rows=200, degree=16)
    actual = defaultdict(list)
    for row in sorted(
        search_index(index_df, vectors_df, k=10, beam=64, block_rows=300).collect()
    ):
        actual[row.query_id].append((row.score, row.vec_id))
        assert row.rank == len(actual[row.query_id])
    expected = dict(brute_force_neighbours(rows, 10))
    assert len(actual) == len(expected) + 1
    assert sum(
        actual[query_id] == nearest for query_id, nearest in expected.items()
    ) > 0.98 * len(actual)
    assert all(
        len(actual[query_id]) == len(nearest) for query_id, nearest in expected.items()
    )
    indexed_ids = sorted(
        vec_id for node in index_df.collect() for vec_id in node.vec_ids
    )
    assert indexed_ids == sorted(
        {vec_id for vec_id, vec, _ in rows if samples.is_valid_vector(vec)} - {None}
    )


def test_empty_index_or_queries_return_no_results(spark):
    empty_df = samples.create_embeddings_df(spark, [])
    single_row_df = samples.create_embeddings_df(spark, [(1, [1.0], 0)])
    assert search_index(build_index(empty_df), single_row_df).collect() == []
    assert search_index(build_index(single_row_df), empty_df).collect() == []


def test_recall_with_a_dense_cluster():
    rng = np.random.default_rng(0)
    points = normalize_rows(rng.standard_normal((3_000, 64)))
    queries = rng.standard_normal((100, 64))
    points[:1_000] = points[0] + 0.01 * rng.standard_normal((1_000, 64))
    graph = PrunedGraph.build(points, degree=32, beam=64, alpha=1.2)
    exact = [
        np.linalg.norm(points - query, axis=1).argsort()[:10]
        for query in normalize_rows(queries)
    ]
    approximate = graph.nearest(normalize_rows(queries), beam=128)[:, :10]
    assert (
        np.mean([np.isin(a, b).mean() for a, b in zip(exact, approximate, strict=True)])
        > 0.95
    )
