import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa

from crossfoot.llm.minhash import drop_near_duplicates, find_near_duplicate_groups
from crossfoot.llm.shingles import compute_shingle_sets, super_minhash
from crossfoot.llm.support.arrays import counts_to_offsets
from crossfoot.workspace import stage
from tests.llm import samples


def get_shingles(text, shingle_size):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size + 1, bool(words)))
    }


def brute_force_groups(rows, shingle_size, threshold):
    shingle_sets = [get_shingles(text, shingle_size) for _, text in rows]
    valid_indices = [
        i
        for i, (doc_id, _) in enumerate(rows)
        if doc_id is not None and shingle_sets[i]
    ]
    edges = [
        (a, b)
        for a, b in combinations(valid_indices, 2)
        if (overlap := len(shingle_sets[a] & shingle_sets[b]))
        and Fraction(overlap, len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
        >= Fraction(threshold)
    ]
    min_ids = samples.get_component_min_ids([doc_id for doc_id, _ in rows], edges)
    return [
        (row[0], len(shingles), min_id, row[0] == min_id)
        for row, shingles, min_id in zip(rows, shingle_sets, min_ids)
    ]


def assert_matches_brute_force(docs_df, rows, shingle_size, threshold, **options):
    result = find_near_duplicate_groups(
        docs_df, shingle_size, float(threshold), **options
    ).collect()
    actual = [
        (row.doc_id, row.n_shingles, row.component_id, row.kept) for row in result
    ]
    samples.assert_same_rows(actual, brute_force_groups(rows, shingle_size, threshold))
    return result


def test_edge_case_rows_match_brute_force(spark):
    # The last two documents share 17 of 20 shingles, exactly the Jaccard similarity threshold.
    boundary_words = [f"edge{i}" for i in range(22)]
    rows = [
        *samples.generate_edge_case_documents(),
        (3000, " ".join(boundary_words)),
        (3001, " ".join(boundary_words[:19])),
    ]
    result = assert_matches_brute_force(
        samples.with_conflicting_columns(samples.create_documents_df(spark, rows)),
        rows,
        3,
        "0.85",
    )
    samples.assert_extra_columns_preserved(result)
    assert [row.component_id for row in result if row.doc_id == 3001] == [3000]


def test_finds_non_pivot_edges_across_tiles(spark, group_limit):
    group_limit(40)
    rng = random.Random(1)
    original = samples.generate_text(rng, 200)
    variants = [
        samples.apply_random_edits(rng, original, rng.randint(1, 8)) for _ in range(60)
    ]
    rows = list(
        enumerate(
            [
                original,
                *variants,
                *(samples.apply_random_edits(rng, variant, 4) for variant in variants),
            ]
        )
    )
    assert_matches_brute_force(
        samples.create_documents_df(spark, rows), rows, 5, "0.8", tile_shingles=3_000
    )


def test_keeps_one_row_per_duplicate_group(spark):
    text = samples.generate_text(random.Random(2), 90)
    unmatched_rows = [
        (4, "other"),
        (5, None),
        (6, ""),
        (None, text),
        (1, "same id, other text"),
    ]
    rows = [
        (3, text),
        (1, text),
        (1, text),
        (1, f"{text} z"),
        (2, text.replace("w", "W")),
    ]
    rows += unmatched_rows
    deduplicated = drop_near_duplicates(
        samples.create_documents_df(spark, rows, kept=["own"] * len(rows))
    ).collect()
    samples.assert_same_rows(
        deduplicated, [(*row, "own") for row in [(1, text), *unmatched_rows]]
    )


def test_unselected_text_column_is_pruned_before_join(spark):
    docs_df = stage(
        samples.create_documents_df(
            spark, [(1, "same words"), (2, "same words"), (3, "others")]
        )
    )
    groups_df = find_near_duplicate_groups(docs_df).select(
        "doc_id", "n_shingles", "component_id", "kept"
    )
    plan = groups_df._jdf.queryExecution().optimizedPlan()
    while plan.nodeName() != "Join":
        plan = plan.child()
    assert "string" not in plan.left().schema().catalogString()


def test_handles_empty_input(spark):
    assert_matches_brute_force(samples.create_documents_df(spark, []), [], 5, "0.8")


def compute_signatures(hash_sets, signature_size):
    return super_minhash(
        np.concatenate(hash_sets),
        counts_to_offsets([len(hashes) for hashes in hash_sets]),
        signature_size,
    )


def test_early_stopping_does_not_change_signatures():
    elements = np.random.default_rng(0).integers(2**64, size=300, dtype=np.uint64)
    element_signatures = compute_signatures(np.split(elements, 300), 40)
    assert (np.sort(element_signatures >> 40) == np.arange(40)).all()
    set_signatures = compute_signatures([elements, elements[:7], elements[:0]], 40)
    assert (
        set_signatures[:2]
        == [element_signatures.min(axis=0), element_signatures[:7].min(axis=0)]
    ).all()


def test_jaccard_estimates_have_lower_variance_than_standard_minhash():
    unions = np.random.default_rng(0).integers(2**64, size=(1_000, 40), dtype=np.uint64)
    estimates = (
        compute_signatures(unions[:, :30], 128)
        == compute_signatures(unions[:, 10:], 128)
    ).mean(axis=1)
    assert abs(estimates.mean() - 0.5) < 0.005
    assert estimates.var() < 0.65 * 0.25 / 128


def test_words_differing_by_one_byte_have_distinct_hashes():
    words = [
        "a" * prefix_len + char + "a" * suffix_len
        for prefix_len in range(20)
        for suffix_len in (0, 9)
        for char in "b\0"
    ]
    _, offsets = compute_shingle_sets(pa.array([" ".join(words), None]), 1)
    assert offsets.tolist() == [0, len(words), len(words)]
