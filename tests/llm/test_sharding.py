import random
from collections import defaultdict

import pytest

from crossfoot.llm.sharding import assign_shards, write_shards
from tests.llm import samples


def check_sharding(docs_df, rows, num_shards, tolerance=0.02):
    result = assign_shards(docs_df, num_shards, tolerance).collect()
    expected = [
        (doc_id, text, len((text or "").encode()) + 16) for doc_id, text in rows
    ]
    samples.assert_same_rows(
        [(row.doc_id, row.text, row.size) for row in result], expected
    )
    mean_shard_size = sum(row.size for row in result) / num_shards
    max_deviation = max([tolerance * mean_shard_size, *(row.size for row in result)])
    assert all(0 <= row.shard < num_shards for row in result)
    for shard in range(num_shards):
        shard_rows = [row for row in result if row.shard == shard]
        assert sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        assert (
            abs(sum(row.size for row in shard_rows) - mean_shard_size) <= max_deviation
        )
    return result


def generate_short_texts(count):
    rng = random.Random(0)
    return [samples.generate_text(rng, rng.randint(2, 12)) for _ in range(count)]


def test_shards_edge_case_documents(spark):
    rows = samples.generate_edge_case_documents()
    docs_df = samples.with_conflicting_columns(samples.create_documents_df(spark, rows))
    samples.assert_extra_columns_preserved(check_sharding(docs_df, rows, 7))


def test_duplicate_texts_share_a_shard(spark):
    rows = list(enumerate(generate_short_texts(3_000) * 2))
    shards_by_text = defaultdict(set)
    for row in check_sharding(
        samples.create_documents_df(spark, rows), rows, 10, tolerance=0.05
    ):
        shards_by_text[row.text].add(row.shard)
    assert {len(shards) for shards in shards_by_text.values()} == {1}


@pytest.mark.parametrize("same_id", [False, True])
def test_heavily_duplicated_text_is_split_across_shards(spark, same_id):
    duplicates = [
        (7 if same_id else -i, "the same few words, time and again")
        for i in range(1_500)
    ]
    rows = [*enumerate(generate_short_texts(3_000)), *duplicates]
    check_sharding(samples.create_documents_df(spark, rows), rows, 12)


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, "a"), (2, "b")]])
def test_fewer_rows_than_shards(spark, rows):
    check_sharding(samples.create_documents_df(spark, rows), rows, 40)


def test_shards_round_trip_through_parquet(spark, tmp_path):
    sharded_df = assign_shards(
        samples.create_documents_df(spark, list(enumerate(generate_short_texts(200)))),
        4,
    )
    write_shards(sharded_df, str(tmp_path / "shards"))
    stored_df = spark.read.parquet(str(tmp_path / "shards")).select(*sharded_df.columns)
    samples.assert_same_rows(stored_df.collect(), sharded_df.collect())
