"""Exact substring deduplication using suffix arrays.

Candidate pieces of text are partitioned into shards by their ``home`` key, which co-locates all
occurrences of a substring. Identical pieces are deduplicated first. Each shard is streamed to disk
and its suffix array is built by induced sorting. Suffixes that start with the same window are then
adjacent and can be grouped by longest common prefix (LCP). Within a group, all occurrences except
those with the smallest id are duplicates.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import ExitStack
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    length,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from crossfoot.llm.induced_sort import MAX_DEPTH, SpillAllocator, build_suffix_array
from crossfoot.llm.support import arrays
from crossfoot.llm.support.repeats import (
    SPANS_TYPE,
    Corpus,
    total_span_length,
    merge_spans,
    to_span_array,
)
from crossfoot.llm.support.rows import unpack_row
from crossfoot.llm.support.words import find_runs
from crossfoot.operators.skew import join_lookup, split_by_keys
from crossfoot.workspace import stage_and_release_shuffle

_NO_ID = np.iinfo(np.int64).max


class _SearchConfig(NamedTuple):
    window: int
    shard_bytes: int
    max_home_bytes: int
    spill: SpillAllocator


def remove_repeated_bytes(
    docs: DataFrame,
    window: int = 50,
    shard_bytes: int = 4 << 20,
    memory_bytes: int = 8 << 20,
    max_home_bytes: int = 64 << 20,
) -> DataFrame:
    """Remove every substring of ``window`` bytes that also occurs under a smaller ``doc_id``.

    Adds ``n_bytes``, the ``removed`` spans, ``n_removed`` and ``kept_bytes``, which is binary
    because a span boundary may split a character. Texts are read as UTF-8, matches never cross
    document boundaries, and duplicates are detected against the original input. Tasks spill arrays
    larger than ``memory_bytes`` to disk, so ``shard_bytes`` may far exceed task memory. If the
    distinct pieces for one ``home`` key exceed ``max_home_bytes``, they are split into windows
    and repartitioned.

    Null text counts as empty. Texts shorter than the window are unchanged, and repeats within one
    text or across rows with the same id are kept. Rows with a null id are unchanged and never
    cause removals from other rows.
    """
    if window > MAX_DEPTH:
        raise ValueError(f"the window may have at most {MAX_DEPTH} bytes")
    corpus = Corpus(docs, window, by_word=False)
    config = _SearchConfig(
        window,
        shard_bytes,
        max(max_home_bytes, 4 * window),
        SpillAllocator(memory_bytes),
    )
    spans_df = _find_repeated_spans(corpus.shared_pieces(by_home=True), config)

    def remove_batch_spans(
        texts: pa.Array, spans: pa.Array, is_copy: pa.Array
    ) -> pa.Array:
        return _remove_spans(texts, spans, is_copy, window)

    result = arrays.map_text_batches(
        remove_batch_spans,
        f"removed {SPANS_TYPE}, kept binary",
        "row.text",
        "spans",
        "is_copy",
    )
    return unpack_row(
        corpus.attach_spans(spans_df).withColumn("cut", result),
        {
            "n_bytes": "bigint(coalesce(octet_length(row.text), 0))",
            "removed": "cut.removed",
            "n_removed": total_span_length("cut.removed"),
            "kept_bytes": "coalesce(cut.kept, binary(row.text), X'')",
        },
    )


def _find_repeated_spans(pieces_df: DataFrame, config: _SearchConfig) -> DataFrame:
    """Return ``key, start, end`` spans covering the windows that also occur under a smaller id."""
    pieces_df = stage_and_release_shuffle(pieces_df)
    min_ids_df = pieces_df.groupBy("home", "piece").agg(
        F.min("first_id").alias("earliest")
    )
    distinct_df = stage_and_release_shuffle(
        min_ids_df.withColumn("number", monotonically_increasing_id())
    )

    key_sizes_df = distinct_df.groupBy("home").agg(
        F.sum(length("piece")).alias("bytes")
    )
    total_bytes = key_sizes_df.agg(F.sum("bytes")).first()[0] or 0
    heavy_keys_df = key_sizes_df.filter(col("bytes") > config.max_home_bytes)
    regular_df, skewed_df = split_by_keys(
        distinct_df, heavy_keys_df.select("home"), ["home"]
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _search_shard(batches, config.window, config.spill)

    sharded_df = regular_df.repartition(
        math.ceil(total_bytes / config.shard_bytes) or 1, "home"
    )
    runs_df = sharded_df.mapInArrow(search_partition, "key long, start long, end long")
    if skewed_df is not None:
        runs_df = runs_df.union(
            _find_repeated_spans(_explode_windows(skewed_df, config.window), config)
        )
    runs_df = runs_df.groupBy(col("key").alias("number")).agg(
        collect_list(struct("start", "end")).alias("runs")
    )

    piece_runs_df = stage_and_release_shuffle(
        distinct_df.join(runs_df.hint("merge"), "number", "left")
    )
    full_span_expr = "array(struct(0L AS start, bigint(length(piece)) AS end))"
    return (
        join_lookup(pieces_df, piece_runs_df, ["home", "piece"])
        .selectExpr(
            "key",
            "start",
            f"explode(IF(earliest < first_id, {full_span_expr}, runs)) AS run",
        )
        .selectExpr("key", "start + run.start AS start", "start + run.end AS end")
    )


def _explode_windows(distinct_df: DataFrame, window: int) -> DataFrame:
    """Explode pieces into one row per window, using the window's hash as its ``home`` key."""
    return (
        distinct_df.withColumn(
            "start", expr(f"explode(sequence(0L, length(piece) - {window}))")
        )
        .withColumn("piece", expr(f"substring(piece, start + 1, {window})"))
        .withColumn("home", xxhash64("piece"))
        .selectExpr("number AS key", "earliest AS first_id", "start", "home", "piece")
    )


def _search_shard(
    batches: Iterator[pa.RecordBatch], window: int, spill: SpillAllocator
) -> Iterator[pa.RecordBatch]:
    """Yield the piece id, as ``key``, and the span within it for each run of duplicate windows."""
    shard = _load_shard(batches, window, spill)
    if shard is None:
        return
    text, is_window_start, doc_ids, piece_ids, piece_starts = shard
    suffix_array, lcp = build_suffix_array(text, spill, depth=window)

    def iter_window_groups() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield window start positions in suffix order, with group ids shared by equal windows."""
        last_group_id = -1
        for chunk in spill.chunks(len(suffix_array)):
            group_ids = last_group_id + np.cumsum(lcp[chunk] < window)
            last_group_id = group_ids[-1]
            valid_indices = np.flatnonzero(is_window_start.take(suffix_array[chunk]))
            yield suffix_array[chunk][valid_indices], group_ids[valid_indices]

    min_doc_ids = spill.gather(
        len(text), np.int64, lambda chunk: np.full(chunk.stop - chunk.start, _NO_ID)
    )
    for positions, group_ids in iter_window_groups():
        np.minimum.at(min_doc_ids, group_ids, doc_ids[positions])
    is_duplicate = spill.zeros(len(text), bool)
    for positions, group_ids in iter_window_groups():
        is_duplicate[positions] = min_doc_ids[group_ids] < doc_ids[positions]

    for chunk in spill.chunks(len(text)):
        runs = find_runs(
            is_duplicate[chunk], _starts_in_slice(piece_starts, chunk) - chunk.start
        )
        piece_indices = (
            piece_starts.searchsorted(chunk.start + runs.starts, "right") - 1
        )
        shift = chunk.start - piece_starts[piece_indices]
        spans = {"start": runs.starts + shift, "end": runs.ends + shift + window - 1}
        yield pa.record_batch({"key": piece_ids[piece_indices]} | spans)


def _starts_in_slice(starts: np.ndarray, chunk: slice) -> np.ndarray:
    return starts[starts.searchsorted(chunk.start) : starts.searchsorted(chunk.stop)]


def _load_shard(
    batches: Iterator[pa.RecordBatch], window: int, spill: SpillAllocator
) -> list[np.ndarray] | None:
    """Stream the concatenated pieces to disk.

    Returns three per-byte arrays (value, window start flag, document id) followed by two per-piece
    arrays (piece id, start offset), or None if the shard is empty.
    """
    dtypes = np.uint8, bool, np.int64, np.int64, np.int64
    with ExitStack() as stack:
        files, total_bytes = [stack.enter_context(spill.file()) for _ in dtypes], 0
        for batch in batches:
            for chunk in arrays.iter_slices(batch["piece"]):
                data, offsets = arrays.flatten_texts(batch["piece"][chunk])
                lengths = np.diff(offsets)
                columns = (
                    data,
                    np.arange(len(data)) <= np.repeat(offsets[1:] - window, lengths),
                    np.repeat(batch["earliest"][chunk].to_numpy(), lengths),
                    batch["number"][chunk].to_numpy(),
                    total_bytes + offsets[:-1],
                )
                for file, column, dtype in zip(files, columns, dtypes, strict=True):
                    file.write(column.astype(dtype, copy=False))
                total_bytes += len(data)
        return list(map(spill.mapped, files, dtypes)) if total_bytes else None


def _remove_spans(
    texts: pa.Array, duplicate_spans: pa.Array, is_copy: pa.Array, window: int
) -> pa.Array:
    """Remove the spans from each text. ``kept`` is null for unchanged texts."""
    data, offsets = arrays.flatten_texts(texts)
    removed = merge_spans(duplicate_spans, is_copy, np.diff(offsets), window)

    def get_kept_bytes(index: int) -> bytes:
        bounds = [
            offsets[index],
            *(offsets[index] + np.ravel(removed[index])),
            offsets[index + 1],
        ]
        return b"".join(
            data[start:end]
            for start, end in zip(bounds[::2], bounds[1::2], strict=True)
        )

    kept_bytes = pa.array(
        [get_kept_bytes(i) if spans else None for i, spans in enumerate(removed)],
        pa.binary(),
    )
    return pa.StructArray.from_arrays(
        [to_span_array(removed), kept_bytes], ["removed", "kept"]
    )
