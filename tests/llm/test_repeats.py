"""Test word and byte deduplication against brute force, and suffix arrays against Python's sort."""

import os
import random
import tracemalloc
from itertools import groupby, pairwise

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from crossfoot.llm.de_bruijn import remove_repeated_words
from crossfoot.llm.induced_sort import SpillAllocator, build_suffix_array
from crossfoot.llm.suffix_dedup import remove_repeated_bytes
from tests.llm import samples


def brute_force_remove_repeats(rows, window_size, tokenize):
    """Yield the document ID, token count, removed spans and remaining tokens for each row."""
    sequences = [(doc_id, tokenize((text or "").encode())) for doc_id, text in rows]
    min_id_by_ngram = {}
    for doc_id, tokens in sorted(row for row in sequences if row[0] is not None):
        for i in range(len(tokens) - window_size + 1):
            min_id_by_ngram.setdefault(tokens[i : i + window_size], doc_id)
    for doc_id, tokens in sequences:
        removed_mask = np.zeros(len(tokens), bool)
        for i in range(len(tokens) - window_size + 1):
            if (
                doc_id is not None
                and min_id_by_ngram[tokens[i : i + window_size]] < doc_id
            ):
                removed_mask[i : i + window_size] = True
        runs = [
            list(run)
            for is_removed, run in groupby(
                range(len(removed_mask)), removed_mask.__getitem__
            )
            if is_removed
        ]
        remaining_tokens = [
            token
            for token, is_removed in zip(tokens, removed_mask, strict=True)
            if not is_removed
        ]
        yield doc_id, len(tokens), tuple((run[0], run[-1] + 1) for run in runs), tuple(
            remaining_tokens
        )


def words_of(data):
    return tuple(data.split())


def check_word_deduplication(docs_df, rows, window_size):
    result = remove_repeated_words(docs_df, window_size).collect()
    actual = [
        (
            row.doc_id,
            row.n_words,
            tuple(row.removed),
            words_of((row.kept_text or "").encode()),
        )
        for row in result
    ]
    samples.assert_same_rows(
        actual, brute_force_remove_repeats(rows, window_size, words_of)
    )
    assert all(
        row.n_removed == sum(end - start for start, end in row.removed)
        for row in result
    )
    return result


def check_byte_deduplication(docs_df, rows, window_size, **options):
    result = remove_repeated_bytes(docs_df, window_size, **options).collect()
    actual = [
        (row.doc_id, row.n_bytes, tuple(row.removed), tuple(row.kept_bytes))
        for row in result
    ]
    samples.assert_same_rows(
        actual, brute_force_remove_repeats(rows, window_size, bytes)
    )
    assert all(row.n_removed == row.n_bytes - len(row.kept_bytes) for row in result)
    return result


def generate_repetitive_texts(seed, alphabet, separator):
    """Generate texts from a small alphabet, so their n-gram graph has many cycles and branches."""
    rng = random.Random(seed)
    return [
        (doc_id, separator.join(rng.choices(alphabet, k=rng.randrange(70))))
        for doc_id in range(60)
    ]


def test_word_deduplication_handles_edge_case_rows(spark):
    rows = samples.generate_edge_case_documents()
    result = check_word_deduplication(
        samples.with_conflicting_columns(samples.create_documents_df(spark, rows)),
        rows,
        13,
    )
    samples.assert_extra_columns_preserved(result)
    assert all(row.kept_text == row.text for row in result if not row.removed)


def test_word_deduplication_handles_cyclic_graph_and_skewed_keys(spark, group_limit):
    group_limit(3)
    whitespace_rows = [
        (100, "p q r s t u v w x y"),
        (101, "Keep\tthis.\np q r s t u v w x y\nand  this"),
    ]
    rows = generate_repetitive_texts(1, "ab", " ") + whitespace_rows
    result = check_word_deduplication(
        samples.create_documents_df(spark, rows), rows, 10
    )
    assert [row.kept_text for row in result if row.doc_id == 101] == [
        "Keep\tthis.\nand  this"
    ]


def test_byte_deduplication_handles_edge_case_rows_when_shards_spill(spark):
    rows = samples.generate_edge_case_documents()
    docs_df = samples.with_conflicting_columns(samples.create_documents_df(spark, rows))
    result = check_byte_deduplication(
        docs_df, rows, 50, shard_bytes=100_000, memory_bytes=60_000
    )
    samples.assert_extra_columns_preserved(result)


def test_byte_deduplication_handles_oversized_buckets(spark):
    rows = generate_repetitive_texts(2, "ab", "")
    check_byte_deduplication(
        samples.create_documents_df(spark, rows),
        rows,
        9,
        shard_bytes=2_000,
        max_home_bytes=200,
    )


def test_handles_empty_input(spark):
    check_word_deduplication(samples.create_documents_df(spark, []), [], 13)
    check_byte_deduplication(samples.create_documents_df(spark, []), [], 50)


def check_suffix_array(data, allocator, depth):
    suffix_array, lcp_array = build_suffix_array(
        np.frombuffer(data, np.uint8), allocator, depth
    )
    expected = sorted(range(len(data)), key=lambda i: data[i:])
    prefixes = [data[i : i + depth] for i in expected]
    assert suffix_array.tolist() == expected
    assert lcp_array.tolist() == [
        0,
        *(len(os.path.commonprefix(pair)) for pair in pairwise(prefixes)),
    ]


@settings(max_examples=150, deadline=None)
@given(
    st.lists(
        st.sampled_from([b"a", b"b", b"\0", b"\xff", b"abaab", b"ba" * 9]), min_size=1
    ),
    st.sampled_from([16, 1 << 20]),
    st.integers(1, 40),
)
def test_suffix_and_lcp_arrays_match_brute_force(parts, memory_bytes, depth):
    check_suffix_array(b"".join(parts), SpillAllocator(memory_bytes), depth)


def test_suffix_array_handles_deep_recursion_on_fibonacci_word():
    previous, current = b"a", b"ab"
    while len(current) < 2_000:
        previous, current = current, current + previous
    check_suffix_array(current, SpillAllocator(4_096), depth=300)


def test_suffix_sort_peak_memory_is_below_input_size():
    text = np.random.default_rng(0).integers(97, 105, 600_000, dtype=np.uint8)
    tracemalloc.start()
    suffix_array, _ = build_suffix_array(
        text, SpillAllocator(memory_bytes=100_000), depth=50
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < len(text)
    assert all(
        bytes(text[a:][:40]) < bytes(text[b:][:40])
        for a, b in pairwise(suffix_array[:5_000])
    )
