"""Pre- and post-processing shared by both passage deduplication methods.

Preprocessing: most of a corpus has no duplicates and can be filtered out with no false negatives.
A window's *anchor* is the minimum hash of its slightly shorter n-grams, so identical windows have
the same anchor and adjacent windows usually share one. If an anchor occurs in no other text,
neither does its window. The remaining *pieces* of text are passed downstream as candidates.
(Winnowing: Schleimer, Wilkerson and Aiken, 2003.)

Post-processing: the spans found for each distinct text are joined back to the documents.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    collect_set,
    explode_outer,
    expr,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from crossfoot.llm.support import arrays
from crossfoot.llm.support.rows import attach_lookup, text_key
from crossfoot.llm.support.words import find_words, hash_runs, hash_windows
from crossfoot.operators.skew import find_heavy_keys
from crossfoot.workspace import stage_and_release_shuffle

BLOCK_BYTES = 8 << 20
# Shorter n-grams mean fewer anchors to shuffle, but many more false positives from common phrases.
ANCHOR_SHARE = 0.75
MAX_PIECE_WINDOWS = 2048
# Anchors above this count are flagged ``popular``. Their pieces are split at content-defined
# boundaries so that repeated passages produce identical pieces.
FREQUENT_ANCHOR_THRESHOLD = 16
SPANS_TYPE = "array<struct<start: long, end: long>>"

_SYMBOL_BATCH_SIZE = 1 << 15
# Within a bucket, 32 more bits identify an anchor. Collisions only add false-positive candidates.
_ANCHOR_COUNT_DTYPE = np.dtype([("anchor", "<u4"), ("times", "u1")])
_ANCHOR_ASSIGNMENT_DTYPE = np.dtype(
    [("anchor", "<u4"), ("home", "<u4"), ("popular", "?")]
)


class Corpus:
    """Documents to search for duplicate windows, keyed by distinct text."""

    def __init__(self, docs: DataFrame, window: int, by_word: bool):
        if window < 1:
            raise ValueError("a window cannot be empty")
        self.docs = docs
        self.window = window
        self.by_word = by_word
        self._rows = docs.select("doc_id", "text").dropna()
        size = octet_length("text").alias("bytes")
        keys_df = stage_and_release_shuffle(
            self._rows.select(text_key().alias("key"), "doc_id", size)
        )
        self._heavy = find_heavy_keys(keys_df, ["key"])
        self._first_ids = stage_and_release_shuffle(
            keys_df.groupBy("key").agg(F.min("doc_id").alias("first_id"))
        )
        self._bytes = keys_df.agg(F.sum("bytes")).first()[0] or 0

    def shared_pieces(self, by_home: bool) -> DataFrame:
        """Return candidate pieces covering every window shared by two distinct texts.

        Each row has the text's ``key`` and minimum id ``first_id``, the ``piece`` bytes, and its
        ``start`` offset in words or bytes. With ``by_home``, pieces are split wherever their
        anchors' distribution across blocks changes, and all pieces containing the same window get
        the same ``home`` partition key.

        Texts are shuffled into blocks once, after map-side deduplication. Each block emits an
        anchor only once, so even the most frequent anchor forms a small group.
        """
        parallelism = self.docs.sparkSession.sparkContext.defaultParallelism
        num_blocks = max(math.ceil(self._bytes / BLOCK_BYTES), 2 * parallelism)
        anchor_filter = _AnchorFilter(
            self.window, self.by_word, by_home, buckets=num_blocks
        )
        texts_by_block = (
            self._rows.groupBy(pmod(xxhash64("text"), num_blocks).alias("block"))
            .agg(collect_set("text").alias("texts"))
            .select("block", explode_outer("texts").alias("text"))
            .groupBy("block")
        )
        packed_schema = "block long, bucket long, entries binary"
        anchor_counts_df = texts_by_block.applyInArrow(
            lambda block: anchor_filter.sightings(block), packed_schema
        )
        assignments_df = anchor_counts_df.groupBy("bucket").applyInArrow(
            lambda bucket: anchor_filter.replies(bucket), packed_schema
        )
        pieces_df = texts_by_block.cogroup(
            assignments_df.groupBy("block")
        ).applyInArrow(
            lambda block, assignments: anchor_filter.pieces(block, assignments),
            "key binary, start long, home long, piece binary",
        )
        return stage_and_release_shuffle(pieces_df).join(
            self._first_ids.hint("merge"), "key"
        )

    def attach_spans(self, spans_df: DataFrame) -> DataFrame:
        """Join ``key, start, end`` rows to each document (``row``) as a sorted ``spans`` array.

        ``is_copy`` marks documents whose text also occurs under a smaller id; their spans are null.
        """
        sorted_spans = sort_array(collect_list(struct("start", "end"))).alias("spans")
        spans_df = spans_df.groupBy("key").agg(sorted_spans)
        lookup_df = self._first_ids.join(spans_df.hint("merge"), "key", "left")
        return attach_lookup(
            self.docs, text_key(), stage_and_release_shuffle(lookup_df), self._heavy
        ).select(
            "row",
            expr("coalesce(row.doc_id > first_id, false) AS is_copy"),
            when(expr("row.doc_id = first_id"), col("spans")).alias("spans"),
        )


def merge_spans(
    spans: pa.Array, is_copy: pa.Array, lengths: np.ndarray, window: int
) -> list[list[tuple[int, int]]]:
    """Merge each text's overlapping or adjacent spans.

    An exact duplicate at least ``window`` long gets a span covering the entire text.
    """
    results = []
    for text_spans, is_duplicate, length in zip(
        spans.to_pylist(), is_copy.to_pylist(), lengths, strict=True
    ):
        merged = [(0, int(length))] if is_duplicate and length >= window else []
        for span in text_spans or ():
            if merged and span["start"] <= merged[-1][1]:
                merged[-1] = merged[-1][0], max(merged[-1][1], span["end"])
            else:
                merged.append((span["start"], span["end"]))
        results.append(merged)
    return results


def to_span_array(spans: list[list[tuple[int, int]]]) -> pa.Array:
    """Convert lists of spans to an Arrow array matching ``SPANS_TYPE``."""
    return pa.array(
        spans, pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
    )


def total_span_length(spans: Column | str) -> Column:
    """Sum the lengths of non-overlapping spans."""
    return aggregate(
        spans, lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )


class _AnchorRuns(NamedTuple):
    """Runs of windows in one text that share an anchor. Positions index the concatenated texts."""

    text: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    anchor: np.ndarray


@dataclass(frozen=True)
class _AnchorFilter:
    """Three-stage filter: count anchors per block, find shared ones per bucket, extract pieces."""

    window: int
    by_word: bool
    by_home: bool
    buckets: int

    def sightings(self, block: pa.Table) -> pa.Table:
        texts = block["text"].combine_chunks()
        run_batches = (
            self._stretches(*self._symbols(texts[chunk])[:2])
            for chunk in arrays.iter_slices(texts)
        )
        all_anchors = np.concatenate(
            [_deduplicate_anchors(runs) for runs in run_batches]
        )
        anchors, counts = np.unique(all_anchors, return_counts=True)
        entries = np.empty(len(anchors), _ANCHOR_COUNT_DTYPE)
        entries["anchor"], entries["times"] = anchors & 0xFFFFFFFF, np.minimum(
            counts, 255
        )
        packed = _pack_by_address("bucket", (anchors >> 32).view(np.int64), entries)
        return packed.add_column(0, "block", pa.repeat(block["block"][0], len(packed)))

    def replies(self, bucket: pa.Table) -> pa.Table:
        anchor_counts, offsets = arrays.from_blobs(
            bucket["entries"], _ANCHOR_COUNT_DTYPE
        )
        sorted_keys = np.sort(
            anchor_counts["anchor"].astype(np.uint64) << 32
            | np.arange(len(anchor_counts), dtype="u8")
        )
        is_first = arrays.run_start_mask(sorted_keys >> 32)
        order = (sorted_keys & 0xFFFFFFFF).view(np.int64)
        is_shared = ~(is_first & np.roll(is_first, -1)) | (
            anchor_counts["times"][order] > 1
        )
        order = order[is_shared]
        is_first = is_first[is_shared]

        block_ids = bucket["block"].to_numpy()[offsets.searchsorted(order, "right") - 1]
        counts = anchor_counts["times"][order].astype(np.uint64)
        starts = np.flatnonzero(is_first)
        group_ids = np.cumsum(is_first) - 1
        weighted_hashes = arrays.mix64(block_ids.view(np.uint64) + 1) * counts
        entries = np.empty(len(order), _ANCHOR_ASSIGNMENT_DTYPE)
        entries["anchor"] = anchor_counts["anchor"][order]
        entries["home"] = np.add.reduceat(weighted_hashes, starts)[group_ids] >> 32
        entries["popular"] = (
            np.add.reduceat(counts, starts)[group_ids] > FREQUENT_ANCHOR_THRESHOLD
        )
        block_order = np.argsort(block_ids)
        packed = _pack_by_address("block", block_ids[block_order], entries[block_order])
        return packed.add_column(
            1, "bucket", pa.repeat(bucket["bucket"][0], len(packed))
        )

    def pieces(self, block: pa.Table, assignments: pa.Table) -> pa.Table:
        entries, entry_offsets = arrays.from_blobs(
            assignments["entries"], _ANCHOR_ASSIGNMENT_DTYPE
        )
        shared_anchors = (
            assignments["bucket"].to_numpy()[
                arrays.offsets_to_segment_ids(entry_offsets)
            ]
            << 32
            | entries["anchor"]
        )
        order = np.argsort(shared_anchors)
        entries = entries[order]
        shared_anchors = np.append(shared_anchors[order], -1).view(np.uint64)
        texts, rows = block["text"].combine_chunks(), []
        for chunk in arrays.iter_slices(texts):
            symbols, offsets, read_bytes = self._symbols(texts[chunk])
            runs = self._stretches(symbols, offsets)
            indices = shared_anchors.searchsorted(runs.anchor)
            is_shared = shared_anchors[indices] == runs.anchor
            runs = _AnchorRuns(*(field[is_shared] for field in runs))
            keys = {
                text_id: _text_key(texts[chunk][text_id])
                for text_id in np.unique(runs.text).tolist()
            }
            for text_id, run_start, run_stop, partition_key in self._joined(
                runs, entries[indices[is_shared]]
            ):
                for start in range(run_start, run_stop, MAX_PIECE_WINDOWS):
                    end = min(start + MAX_PIECE_WINDOWS, run_stop) + self.window - 1
                    rows.append(
                        (
                            keys[text_id],
                            start - offsets[text_id],
                            partition_key,
                            read_bytes(start, end),
                        )
                    )
        schema = {
            "key": pa.binary(),
            "start": pa.int64(),
            "home": pa.int64(),
            "piece": pa.binary(),
        }
        return pa.Table.from_struct_array(pa.array(rows, pa.struct(schema)))

    def _joined(
        self, runs: _AnchorRuns, assignments: np.ndarray
    ) -> Iterator[tuple[int, ...]]:
        """Merge adjacent anchor runs into ``text, start, stop, home`` tuples."""
        is_start = arrays.run_start_mask(runs.text)
        is_start[1:] |= runs.start[1:] != runs.stop[:-1]
        if self.by_home:
            is_start |= arrays.run_start_mask(assignments["home"]) | assignments[
                "popular"
            ] & (runs.anchor & 7 == 0)
        is_end = np.roll(is_start, -1)
        fields = (
            runs.text[is_start],
            runs.start[is_start],
            runs.stop[is_end],
            assignments["home"][is_start],
        )
        return zip(*(field.tolist() for field in fields), strict=True)

    def _symbols(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, Callable[..., bytes]]:
        """Return the symbols (word hashes or bytes), per-text offsets and a symbol range reader."""
        data, offsets = arrays.flatten_texts(texts)
        if not self.by_word:
            return data, offsets, lambda start, end: data[start:end].tobytes()
        words = find_words(data, offsets)

        def read_bytes(start: int, end: int) -> bytes:
            return data[words.starts[start] : words.ends[end - 1]].tobytes()

        return hash_runs(data, words), words.offsets, read_bytes

    def _stretches(self, symbols: np.ndarray, offsets: np.ndarray) -> _AnchorRuns:
        ngram_size = math.ceil(ANCHOR_SHARE * self.window)
        start_limits = np.maximum(offsets[1:] - self.window + 1, offsets[:-1])
        is_boundary = np.zeros(len(symbols) + 1, bool)
        is_boundary[offsets] = is_boundary[start_limits] = True
        anchor_chunks = [np.zeros(0, np.uint64)]
        for start in range(0, len(symbols) - self.window + 1, _SYMBOL_BATCH_SIZE):
            overlap = min(start, 1)
            chunk = symbols[
                start - overlap : start + _SYMBOL_BATCH_SIZE + self.window - 1
            ]
            min_hashes = _sliding_minimum(
                hash_windows(chunk, ngram_size), self.window - ngram_size + 1
            )
            boundary_view = is_boundary[start : start + len(min_hashes) - overlap]
            boundary_view |= arrays.run_start_mask(min_hashes)[overlap:]
            anchor_chunks.append(min_hashes[np.flatnonzero(boundary_view) + overlap])

        anchors = arrays.mix64(np.concatenate(anchor_chunks))
        bounds = np.flatnonzero(is_boundary)
        text_ids = arrays.offsets_to_segment_ids(bounds.searchsorted(offsets))
        valid_runs = np.flatnonzero(bounds[:-1] < start_limits[text_ids])
        anchors = anchors[valid_runs]
        anchors = (anchors >> 32) * self.buckets >> 32 << 32 | anchors & 0xFFFFFFFF
        return _AnchorRuns(
            text_ids[valid_runs], bounds[valid_runs], bounds[valid_runs + 1], anchors
        )


def _text_key(text: pa.Scalar) -> bytes:
    """Compute the same key as the Spark expression ``text_key``."""
    return hashlib.sha256(text.as_buffer()).digest()[:16]


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _deduplicate_anchors(runs: _AnchorRuns) -> np.ndarray:
    """Deduplicate anchors within each text."""
    index_bits = len(runs.anchor).bit_length()
    order = np.sort(
        runs.anchor << index_bits | np.arange(len(runs.anchor), dtype=np.uint64)
    )
    order = (order & ((1 << index_bits) - 1)).view(np.int64)
    anchors = runs.anchor[order]
    return anchors[
        arrays.run_start_mask(anchors) | arrays.run_start_mask(runs.text[order])
    ]


def _pack_by_address(
    column_name: str, addresses: np.ndarray, entries: np.ndarray
) -> pa.Table:
    """Pack each run of entries with the same destination block or bucket into one row."""
    starts = np.flatnonzero(arrays.run_start_mask(addresses))
    blobs = arrays.to_blobs(entries, np.append(starts, len(entries)))
    return pa.table({column_name: addresses[starts], "entries": blobs})
