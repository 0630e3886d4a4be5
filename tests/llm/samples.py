"""Small edge-case corpora and test helpers. All texts and vectors are synthetic."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import create_map, lit

# Column names that the operators use internally.
INTERNAL_COLUMN_NAMES = (
    "row key node set group bucket home piece start end spans cut signed masked encoded range"
    " position first_id source_id count links _salt _pieces _key_hash"
).split()


def generate_text(rng, num_words, vocab_size=400):
    return " ".join(
        f"w{rng.randrange(vocab_size)}é"[: rng.randint(3, 6)] for _ in range(num_words)
    )


def apply_random_edits(rng, text, num_edits):
    words = text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"x{rng.random()}"
    return " ".join(words)


def generate_edge_case_documents(seed=0):
    """Generate ``(doc_id, text)`` rows for edge-case tests.

    Covers exact and near duplicates, shared passages, nulls, duplicate IDs and unusual whitespace.
    """
    rng = random.Random(seed)
    passage = generate_text(rng, 70)
    original = generate_text(rng, 150)
    long_text = generate_text(rng, 12_000)
    texts = [generate_text(rng, rng.randint(1, 120)) for _ in range(40)]
    texts += [
        f"{generate_text(rng, rng.randint(0, 30))}\n{passage} {generate_text(rng, 9)}"
        for _ in range(40)
    ]
    texts += [apply_random_edits(rng, original, rng.randint(0, 6)) for _ in range(40)]
    edited_text = generate_text(rng, 100)
    texts += [edited_text := apply_random_edits(rng, edited_text, 1) for _ in range(20)]
    texts += [
        original.upper(),
        original.replace(" ", " \t\r\n"),
        f"  {original}\x0b",
        original[7:],
    ]
    texts += [
        long_text,
        apply_random_edits(rng, long_text, 5),
        long_text[30_000:],
        "ha " * 300,
        "ha " * 290 + "ho",
    ]
    texts += [
        "a" * 3000,
        "a" * 2999 + "b",
        "ab" * 400,
        "字" * 90,
        "字" * 40 + " \x00 z",
    ]
    texts += [
        None,
        None,
        "",
        "",
        " \n ",
        "one",
        "one",
        "One",
        "two words",
        "two  words",
        "x" * 49,
    ]
    texts += ["x" * 49, "y" * 50, "y" * 50, *[texts[3]] * 30]
    ids = rng.sample(range(-50, 1000), len(texts))
    rows = list(zip(ids, texts, strict=True))
    unrelated_text = generate_text(rng, 40)
    duplicate_id_rows = [
        (2000, unrelated_text),
        (2000, unrelated_text),
        (2000, f"{unrelated_text} more"),
        (ids[0], passage),
    ]
    return [
        *rows,
        *rows[:5],
        *duplicate_id_rows,
        (None, original),
        (None, None),
        (2**63 - 1, passage),
    ]


def create_documents_df(spark, rows, **extra_columns):
    ids, texts = zip(*rows, strict=True) if rows else ((), ())
    columns = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    extra_arrays = {
        name: pa.array(values, pa.string()) for name, values in extra_columns.items()
    }
    return spark.createDataFrame(pa.table(columns | extra_arrays)).repartition(3)


def create_embeddings_df(spark, rows):
    schema = {
        "vec_id": pa.int64(),
        "embedding": pa.list_(pa.float32()),
        "label": pa.int32(),
    }
    table = pa.Table.from_struct_array(pa.array(rows, pa.struct(schema)))
    return spark.createDataFrame(table).repartition(3)


def generate_edge_case_vectors(seed=0, num_base_vectors=300, dimensions=24):
    """Generate ``(vec_id, embedding, label)`` rows with clusters, duplicates and invalid vectors."""
    rng = np.random.default_rng(seed)
    base = rng.standard_normal((num_base_vectors, dimensions))
    loose_clusters = base[rng.integers(12, size=120)] + 0.27 * rng.standard_normal(
        (120, dimensions)
    )
    tight_cluster = base[20] + 0.01 * rng.standard_normal((60, dimensions))
    scaled = base[:3] * [[1e30], [1e-30], [-1]]
    vectors = (
        np.concatenate([base, loose_clusters, tight_cluster, scaled, [base[30]] * 40])
        .astype("f4")
        .tolist()
    )
    padding = [1.0] * (dimensions - 1)
    vectors += [None, [], [0.0] * dimensions, [None, *padding], [np.nan, *padding]] * 2
    vectors += [
        [-np.inf, *padding],
        [1.0, 2.0],
        [1.0, 2.125],
        [-0.0, 3.0],
        [0.0, 3.0],
        [5.0],
    ]
    ids = rng.permutation(len(vectors)).tolist()
    rows = [
        (vec_id, vector, None if vec_id % 31 == 0 else vec_id % 2)
        for vec_id, vector in zip(ids, vectors)
    ]
    return [*rows, *rows[:4], (None, vectors[0], 0)]


def is_valid_vector(vector):
    return (
        bool(vector)
        and None not in vector
        and np.isfinite(vector).all()
        and any(vector)
    )


def with_conflicting_columns(df):
    """Add columns that collide with internal column names, plus a map column with a dotted name."""
    extra_columns = [lit(name).alias(name) for name in INTERNAL_COLUMN_NAMES]
    return df.select("*", *extra_columns, create_map(lit(1), lit(2)).alias("a.map"))


def assert_extra_columns_preserved(result):
    assert all(row[name] == name for row in result for name in INTERNAL_COLUMN_NAMES)
    assert all(row["a.map"] == {1: 2} for row in result)


def assert_same_rows(actual, expected):
    actual = Counter(map(tuple, actual))
    expected = Counter(map(tuple, expected))
    assert (
        not list((actual - expected).elements())[:3]
        + list((expected - actual).elements())[:3]
    )


def get_component_min_ids(ids, edges):
    """Return the minimum ID in each node's connected component. Edges index into ``ids``."""
    min_ids, changed = list(ids), True
    while changed:
        changed = False
        for a, b in edges:
            if min_ids[a] != min_ids[b]:
                min_ids[a] = min_ids[b] = min(min_ids[a], min_ids[b])
                changed = True
    return min_ids
