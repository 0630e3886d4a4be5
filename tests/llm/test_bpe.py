import random

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from crossfoot.llm import bpe, recipes
from tests.llm import samples


def make_reference_encoder(ranks):
    encoding = tiktoken.Encoding(
        "plain", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


@pytest.fixture(scope="module")
def tokenizer():
    return recipes.load_tokenizer()


@pytest.fixture(scope="module")
def expected(tokenizer):
    return make_reference_encoder(tokenizer.ranks)


EDGE_CASE_FRAGMENTS = st.sampled_from(
    [*" \n\t\r\x1c\x85\xa0 's1²é字🙂-", "'ll", "<|endoftext|>", "ing"]
)


@settings(max_examples=500, deadline=None)
@given(
    st.lists(EDGE_CASE_FRAGMENTS | st.characters(exclude_categories=["Cs", "Cn"])).map(
        "".join
    )
)
def test_encoding_matches_tiktoken(tokenizer, expected, text):
    ids = tokenizer.encode(text)
    assert ids.tolist() == expected(text)
    assert tokenizer.decode(pa.array(ids)) == text.encode()


@pytest.mark.parametrize("seed", range(20))
def test_join_matches_full_merge_for_any_merge_order(seed):
    rng = random.Random(seed)
    merges = sorted({bytes(rng.choices(b"ab", k=rng.randint(2, 6))) for _ in range(40)})
    rng.shuffle(merges)
    ranks = {
        token: rank
        for rank, token in enumerate([*map(int.to_bytes, range(256)), *merges])
    }
    tokenizer = bpe.Tokenizer(ranks)
    reference_encode = make_reference_encoder(ranks)
    for _ in range(30):
        parts = [bytes(rng.choices(b"aab", k=rng.randrange(40))) for _ in range(3)]
        a, b, c = map(tokenizer.reduce, parts)
        combined = b"".join(parts)
        join = tokenizer.join
        assert join(join(a, b), c) == join(a, join(b, c)) == tokenizer.merge(combined)
        assert tokenizer.encode(combined.decode()).tolist() == reference_encode(
            combined.decode()
        )


def test_encodes_very_long_pieces(tokenizer, expected):
    for text in ("a" * 50_001, " " * 30_003 + "x", "=-" * 20_000):
        assert tokenizer.encode(text).tolist() == expected(text)


def test_edge_case_rows_round_trip(spark, tokenizer, expected):
    rows = samples.generate_edge_case_documents()
    docs_df = samples.with_conflicting_columns(samples.create_documents_df(spark, rows))
    for round_trip_df in (
        bpe.encode(docs_df, tokenizer, round_trip=True),
        bpe.decode(bpe.encode(docs_df, tokenizer), tokenizer),
    ):
        result = round_trip_df.collect()
        samples.assert_same_rows([(row.doc_id, row.text) for row in result], rows)
        samples.assert_extra_columns_preserved(result)
        assert all(row.token_ids == expected(row.text or "") for row in result)
        assert all(row.decoded == (row.text or "").encode() for row in result)


def test_handles_empty_input_and_null_token_ids(spark, tokenizer):
    assert bpe.encode(samples.create_documents_df(spark, []), tokenizer).collect() == []
    null_ids_df = spark.sql("SELECT CAST(NULL AS array<int>) AS token_ids")
    assert bpe.decode(null_ids_df, tokenizer).first().decoded == b""


@pytest.mark.parametrize("token_id", [None, -1, 10**6])
def test_decode_rejects_unknown_token_ids(tokenizer, token_id):
    with pytest.raises(IndexError):
        tokenizer.decode(pa.array([token_id], pa.int32()))
