"""Test the queries and pipeline on the supplied tables against SQL, other libraries and labels."""

import hashlib
import re
import zlib
from concurrent.futures import ThreadPoolExecutor

import duckdb
import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from crossfoot.llm import queries, recipes
from crossfoot.plain_sql import load_statement
from crossfoot.workspace import stage
from tests.llm import samples
from tests.llm.test_bpe import make_reference_encoder
from tests.llm.test_repeats import brute_force_remove_repeats
from tests.support.tables import to_row_multiset

NAMES = """
    similar_documents similar_vectors repeated_words repeated_bytes mixing_rates quality_scores
    balanced_shards token_round_trip secret_findings
""".split()


def sha256(content):
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


@pytest.fixture(scope="module")
def folder(spark, supplied, tmp_path_factory):
    """Return a directory with the supplied documents and labels, plus synthetic embeddings.

    The supplied embeddings are replaced because they contain no near duplicates.
    """
    data_dir = tmp_path_factory.mktemp("corpus")
    for name in ("documents.parquet", "labels.parquet"):
        pq.write_table(pq.read_table(f"{supplied(0.01)}/{name}"), data_dir / name)
    rows_by_id = {
        row[0]: row
        for row in samples.generate_edge_case_vectors()
        if len(row[1] or ()) in (0, 24)
    }
    embeddings_df = samples.create_embeddings_df(
        spark, [row for vec_id, row in rows_by_id.items() if vec_id is not None]
    )
    pq.write_table(embeddings_df.toArrow(), data_dir / "embeddings.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def texts(folder):
    return pd.read_parquet(f"{folder}/documents.parquet").set_index("doc_id").text


@pytest.fixture(scope="module")
def result(spark, folder):
    def run_query(name):
        return getattr(queries, name)(spark.newSession(), folder).toArrow()

    with ThreadPoolExecutor(5) as pool:
        futures = {name: pool.submit(run_query, name) for name in NAMES}
    return lambda name: futures[name].result()


@pytest.mark.parametrize(
    "name", ["repeated_words", "similar_documents", "similar_vectors"]
)
def test_query_matches_reference_sql(result, folder, name):
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.read_parquet(f"{folder}/{table}.parquet").create_view(table)
        expected = connection.sql(load_statement(name)).to_arrow_table()
    assert result(name).column_names == expected.column_names
    assert result(name).schema.types == expected.schema.types
    assert to_row_multiset(result(name)) == to_row_multiset(expected)


def test_repeated_bytes_matches_brute_force(result, texts):
    expected = [
        (doc_id, size, size - len(kept_bytes), len(spans), sha256(bytes(kept_bytes)))
        for doc_id, size, spans, kept_bytes in brute_force_remove_repeats(
            texts.items(), 50, bytes
        )
    ]
    samples.assert_same_rows(
        to_row_multiset(result("repeated_bytes")).elements(), expected
    )


def test_token_round_trip_matches_tiktoken(result, texts):
    token_ids = texts.map(make_reference_encoder(recipes.load_tokenizer().ranks))
    expected = [
        (
            doc_id,
            len(token_ids[doc_id]),
            sha256(",".join(map(str, token_ids[doc_id]))),
            sha256(text),
        )
        for doc_id, text in texts.items()
    ]
    samples.assert_same_rows(
        to_row_multiset(result("token_round_trip")).elements(), expected
    )


def test_secret_findings_match_reference_regexes(result, texts):
    keywords = "password|passwd|secret|token|api_?key"
    rules = {
        "assign": (
            rf"""(?ai)(?:{keywords})["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            8,
        ),
        "access": ("(AKIA[A-Z0-9]+)", 16),
        "hex": ("([0-9a-f]+)", 32),
    }
    findings = result("secret_findings").to_pylist()
    assert len(findings) == len(texts) and any(row["spans"] for row in findings)
    for row in findings:
        spans = sorted(
            (match.start(), rule_idx, f"{kind}:{match.start()}:{match.end()}")
            for rule_idx, (kind, (pattern, min_length)) in enumerate(rules.items())
            for match in re.finditer(pattern, texts[row["doc_id"]])
            if len(match[1]) >= min_length
        )
        serialized_spans = ",".join(span for *_, span in spans)
        assert list(row.values())[1:] == [
            *map(serialized_spans.count, rules),
            sha256(serialized_spans),
            serialized_spans,
        ]


def test_shards_are_balanced_and_preserve_text(result, texts):
    rows = result("balanced_shards").to_pandas().set_index("doc_id").loc[texts.index]
    assert list(rows.text_crc32) == [zlib.crc32(text.encode()) for text in texts]
    assert rows.shard.between(0, 39).all()
    assert (
        rows.groupby("shard")["size"].sum().max()
        <= rows["size"].sum() / 40 + rows["size"].max()
    )


def test_held_out_accuracy(result, folder):
    scores = result("quality_scores").to_pandas()
    assert list(scores.held_out) == [
        zlib.crc32(b"%d" % doc_id) % 3 == 1 for doc_id in scores.doc_id
    ]
    held_out = scores[scores.held_out].merge(
        pd.read_parquet(f"{folder}/labels.parquet")
    )
    assert (held_out.predicted == held_out.quality).groupby(
        held_out.quality
    ).mean().min() > 0.9


def test_held_out_labels_do_not_leak_into_scores(spark, result, folder, tmp_path):
    labels = pd.read_parquet(f"{folder}/labels.parquet")
    labels.quality ^= np.array(
        [zlib.crc32(b"%d" % doc_id) % 3 == 1 for doc_id in labels.doc_id], "i4"
    )
    labels.to_parquet(tmp_path / "labels.parquet")
    pq.write_table(
        pq.read_table(f"{folder}/documents.parquet"), tmp_path / "documents.parquet"
    )
    rescored_df = queries.quality_scores(spark, str(tmp_path))
    assert to_row_multiset(rescored_df) == to_row_multiset(result("quality_scores"))


def test_mixing_rates_match_target_distribution(result, folder):
    documents = pd.read_parquet(f"{folder}/documents.parquet")
    rows = result("mixing_rates").to_pandas().merge(documents)
    assert len(rows) == len(documents) and (rows.domain == rows.lang).mean() > 0.9
    expected_tokens = rows.rate * rows.n_tokens
    assert expected_tokens.sum() == pytest.approx(rows.n_tokens.sum() / 2, rel=0.05)
    target_weights = np.sqrt(documents.lang.value_counts())
    assert (
        abs(
            expected_tokens.groupby(rows.domain).sum() / expected_tokens.sum()
            - target_weights / target_weights.sum()
        ).max()
        < 0.06
    )


def test_nearest_neighbour_recall_against_brute_force(spark, supplied):
    embeddings = pd.read_parquet(f"{supplied(0.1)}/embeddings.parquet")
    vectors = np.stack(embeddings.embedding).astype(float)
    ids = embeddings.vec_id.to_numpy()
    expected = {
        (ids[query_idx], ids[neighbour_idx])
        for query_idx in np.flatnonzero(ids % 100 == 0)
        for neighbour_idx in np.linalg.norm(
            vectors - vectors[query_idx], axis=1
        ).argsort()[1:11]
    }
    actual = to_row_multiset(
        queries.nearest_neighbours(spark, supplied(0.1)), "query_id", "vec_id"
    )
    assert len(actual) == len(expected) and len(expected & set(actual)) >= 0.98 * len(
        expected
    )


def test_each_pipeline_stage_applies_its_transformation(spark, folder):
    docs_df = spark.read.parquet(f"{folder}/documents.parquet")
    high_quality_ids = (
        pd.read_parquet(f"{folder}/labels.parquet").query("quality == 1").doc_id
    )
    clean_rows = (
        docs_df.where(docs_df.doc_id.isin(high_quality_ids.tolist()))
        .orderBy("n_chars")
        .tail(3)
    )
    # The password is a dummy value for this test.
    text_with_secret = (
        " ".join(sorted(clean_rows[1].text.split(". "))) + " password=made-up-for-this"
    )
    injected_docs = [
        (9001, f"{clean_rows[0].text} Again."),
        (9002, text_with_secret),
        (9003, "!!! " * 99),
        (9004, None),
    ]
    extra_rows = [(*row, None, None, 0) for row in injected_docs] + [
        tuple(clean_rows[2])
    ]
    docs_df = docs_df.union(
        spark.createDataFrame(extra_rows, docs_df.schema)
    ).selectExpr("*", "1 AS score")

    outputs = [docs_df.toPandas()]
    for _, transform in corpus_pipeline.STAGES:
        docs_df = stage(transform(spark, docs_df, folder))
        outputs.append(docs_df.toPandas())
    raw, filtered, deduplicated, redacted, mixed, encoded = (
        output.set_index("doc_id") for output in outputs
    )
    assert all(
        list(output) == list(raw)
        for output in (filtered, deduplicated, redacted, mixed)
    )
    assert {9001, 9002, *high_quality_ids} <= set(
        filtered.index
    ) and 9003 not in filtered.index
    assert (
        9001 not in deduplicated.index
        and deduplicated.index.is_unique
        and deduplicated.text.is_unique
    )
    assert redacted.text[9002].endswith("password=[REDACTED]") and len(redacted) == len(
        deduplicated
    )
    assert redacted.n_chars[9002] == len(redacted.text[9002])
    assert 0.3 < mixed.n_chars.sum() / redacted.n_chars.sum() < 0.7
    expected_token_ids = mixed.text.fillna("").map(
        make_reference_encoder(recipes.load_tokenizer().ranks)
    )
    assert encoded.token_ids.map(list).to_dict() == expected_token_ids.to_dict()


def test_pipeline_handles_empty_input(spark, folder, tmp_path):
    for name in ("documents.parquet", "labels.parquet"):
        pq.write_table(pq.read_table(f"{folder}/{name}")[:0], tmp_path / name)
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
