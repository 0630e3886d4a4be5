"""Deduplicate repeated passages using a compacted word-level de Bruijn graph.

Each window of words is an edge from its prefix to its suffix, so a text is a walk through the
graph. Only edges shared by multiple texts matter. If every walk over a shared edge continues to
the same next edge, and every walk over that edge comes from the first, the path is non-branching
and the edges are compacted into one *unitig*. A thousand-word passage then takes a single row.

Edges are hashes and can collide. The words of each unitig are therefore read back from the source
text, and only spans whose words match exactly count as duplicates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    collect_list,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    sort_array,
    when,
)

from crossfoot.llm.support import arrays
from crossfoot.llm.support.repeats import (
    SPANS_TYPE,
    Corpus,
    total_span_length,
    merge_spans,
    to_span_array,
)
from crossfoot.llm.support.rows import unpack_row
from crossfoot.llm.support.words import find_words, hash_runs, hash_windows
from crossfoot.operators.skew import join_lookup
from crossfoot.workspace import stage_and_release_shuffle


def remove_repeated_words(docs: DataFrame, window: int = 13) -> DataFrame:
    """Remove every run of ``window`` consecutive words that also occurs under a smaller ``doc_id``.

    Adds ``n_words``, ``removed`` (spans of word positions), ``n_removed`` and ``kept_text``, in
    which the remaining words keep their trailing whitespace. Words are split on ASCII whitespace
    and compared exactly. Windows are matched against the input, before any removal.

    A null text has no words and stays null. Texts shorter than the window are unchanged, and
    repeats within a text or among rows with the same id are not removed. Rows with a null id are
    unchanged and cause no removals from other rows.
    """
    corpus = Corpus(docs, window, by_word=True)
    source_id = monotonically_increasing_id()
    sources = stage_and_release_shuffle(
        corpus.shared_pieces(by_home=False).withColumn("source", source_id)
    )
    edges = stage_and_release_shuffle(_build_edges(sources, window))
    spans = _verify_spans(
        sources, _find_unitig_occurrences(edges, _find_unitig_ends(edges)), window
    )

    def remove_batch_spans(
        texts: pa.Array, duplicate_spans: pa.Array, is_copy: pa.Array
    ) -> pa.Array:
        return _remove_spans(texts, duplicate_spans, is_copy, window)

    schema = f"n_words long, removed {SPANS_TYPE}, kept binary"
    result = arrays.map_text_batches(
        remove_batch_spans, schema, "row.text", "spans", "is_copy"
    )
    return unpack_row(
        corpus.attach_spans(spans).withColumn("cut", result),
        {
            "n_words": "cut.n_words",
            "removed": "cut.removed",
            "n_removed": total_span_length("cut.removed"),
            "kept_text": "coalesce(string(cut.kept), row.text)",
        },
    )


def _build_edges(sources: DataFrame, window: int) -> DataFrame:
    """Return one row per window with its ``edge`` hash, its position and the ``next`` edge."""

    def generate_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in arrays.iter_slices(batch["piece"]):
                data, offsets = arrays.flatten_texts(batch["piece"][chunk])
                words = find_words(data, offsets)
                counts = np.diff(words.offsets) - window + 1
                edges = hash_windows(hash_runs(data, words), window).view(np.int64)
                edges = edges[arrays.ranges(words.offsets[:-1], counts)]
                positions = arrays.ranges(0, counts).astype(np.int32)
                yield pa.record_batch(
                    {
                        "edge": edges,
                        "source": np.repeat(batch["source"][chunk].to_numpy(), counts),
                        "place": positions,
                        "next": pa.array(
                            np.roll(edges, -1), mask=np.roll(positions, -1) == 0
                        ),
                    }
                )

    schema = "edge long, source long, place int, next long"
    return sources.select("source", "piece").mapInArrow(generate_edges, schema)


def _find_unitig_ends(edges: DataFrame) -> DataFrame:
    """Return the repeated edges that start (``opens``) or end (``closes``) a unitig."""
    repeated_edges = stage_and_release_shuffle(
        edges.groupBy("edge")
        .agg(
            count("*").alias("walks"),
            expr(
                "IF(count(next) = count(*) AND min(next) = max(next), min(next), NULL) AS next"
            ),
        )
        .filter("walks > 1")
    )
    # If an edge's only successor has the same walk count, that successor has no other predecessor.
    internal_edges = repeated_edges.filter("next IS NOT NULL").join(
        repeated_edges.selectExpr("edge AS next", "walks").hint("merge"),
        ["next", "walks"],
        "semi",
    )
    boundary_flags = (
        "stack(2, next, false, true, edge, true, false) AS (edge, opens, closes)"
    )
    return stage_and_release_shuffle(
        internal_edges.selectExpr(boundary_flags)
        .union(repeated_edges.selectExpr("edge", "true", "true"))
        .groupBy("edge")
        .agg(bool_and("opens").alias("opens"), bool_and("closes").alias("closes"))
        .filter("opens OR closes")
    )


def _find_unitig_occurrences(edges: DataFrame, unitig_ends: DataFrame) -> DataFrame:
    """Return the positions of the ``first`` and ``last`` edge of each unitig, per source.

    A walk that enters a unitig traverses all of it, so start and end positions alternate.
    """

    def collect_positions(flag_column: str) -> Column:
        return sort_array(collect_list(when(col(flag_column), col("place"))))

    return (
        join_lookup(edges.drop("next"), unitig_ends, ["edge"], "inner")
        .groupBy("source")
        .agg(
            collect_positions("opens").alias("first"),
            collect_positions("closes").alias("last"),
        )
    )


def _verify_spans(sources: DataFrame, occurrences: DataFrame, window: int) -> DataFrame:
    """Return the spans (``key, start, end``) whose exact words occur in a text with a smaller id."""
    words = regexp_extract_all(col("piece").cast("string"), lit(r"[^ \t-\r]+"), 0)
    spans = stage_and_release_shuffle(
        sources.join(occurrences.hint("merge"), "source")
        .withColumn("words", words)
        .selectExpr(
            "key", "first_id", "start", "words", "inline(arrays_zip(first, last))"
        )
        .selectExpr(
            "key",
            "first_id",
            "start + first AS start",
            f"start + last + {window} AS end",
            f"array_join(slice(words, first + 1, last - first + {window}), ' ') AS words",
        )
    )
    min_ids = spans.groupBy("words").agg(F.min("first_id").alias("earliest"))
    return join_lookup(spans, min_ids, ["words"]).filter("earliest < first_id")


def _remove_spans(
    texts: pa.Array, duplicate_spans: pa.Array, is_copy: pa.Array, window: int
) -> pa.Array:
    """Count the words in each text and remove the spans. ``kept`` is null for unchanged texts."""
    data, offsets = arrays.flatten_texts(texts)
    words = find_words(data, offsets)
    counts = np.diff(words.offsets)
    removed = merge_spans(duplicate_spans, is_copy, counts, window)

    def build_kept_text(row: int) -> bytes:
        starts = np.append(
            words.starts[words.offsets[row] :][: counts[row]], offsets[row + 1]
        )
        bounds = [offsets[row], *starts[np.ravel(removed[row])], offsets[row + 1]]
        return b"".join(
            data[a:b] for a, b in zip(bounds[::2], bounds[1::2], strict=True)
        )

    kept_texts = pa.array(
        [build_kept_text(i) if spans else None for i, spans in enumerate(removed)],
        pa.binary(),
    )
    return pa.StructArray.from_arrays(
        [counts, to_span_array(removed), kept_texts], ["n_words", "removed", "kept"]
    )
