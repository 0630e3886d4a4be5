"""Byte-level BPE implemented as a tree reduction.

Encodings form a monoid: the product of two encodings is the encoding of their concatenated bytes.
The input is split in half recursively, and the encoded halves are joined by re-encoding a window of
tokens around the boundary. A token sequence is a valid encoding if and only if every adjacent pair
is a valid encoding of its own bytes (Berglund and van der Merwe, 2023). Once the window's edge
tokens form valid pairs with their outer neighbours, no token outside the window can change, so the
window stops expanding.

Halves and windows repeat far more often than whole words, so nearly every step is a cache hit.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Callable, Mapping
from heapq import heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col

from crossfoot.llm.support.arrays import (
    flatten_texts,
    unflatten_lists,
    counts_to_offsets,
    map_text_batches,
)
from crossfoot.llm.support.rows import unique_column_name

# Pre-tokenization pattern: contractions and runs of letters, digits, symbols or whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# No piece spans the start of a whitespace run, so chunks split there can be encoded independently.
_CHUNK_BOUNDARY_PATTERN = r"(?<=\S)\s"

MAX_VOCABULARY = 2_000_000
CACHE_ENTRIES = 200_000
LEAF_BYTES = 4
LEAF_CHARACTERS = 1 << 14
LEAF_TOKENS = 1 << 12

Tokens = tuple[bytes, ...]


class _Cache(dict):
    """Memoization cache that is cleared when it reaches ``CACHE_ENTRIES`` entries."""

    def __init__(self, compute: Callable):
        self.compute = compute

    def __missing__(self, key):
        if len(self) >= CACHE_ENTRIES:
            self.clear()
        value = self.compute(key)
        if len(key) <= 64:
            self[key] = value
        return value


class Tokenizer:
    """Byte-level BPE tokenizer that uses each token's merge rank as its ID."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        if max(len(ranks), *ranks.values()) >= MAX_VOCABULARY:
            raise ValueError(f"ranks must be below {MAX_VOCABULARY}")
        self.ranks = dict(ranks)
        id_to_token = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.large_binary()
        )
        self._pieces = regex.compile(SPLIT_PATTERN)
        self._seams = regex.compile(_CHUNK_BOUNDARY_PATTERN)
        self._piece_ids = _Cache(self._encode_piece)
        self._halves = _Cache(self.reduce)
        self._windows = _Cache(self.merge)

    @classmethod
    def from_file(cls, path: str | Path) -> Tokenizer:
        """Load a file with one base64 token and rank per line. Only the driver needs the file."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    def merge(self, data: bytes) -> Tokens:
        """Run standard BPE on a leaf or window: repeatedly merge the leftmost lowest-rank pair."""
        get_rank, size = self.ranks.get, len(data)
        # ends[i] is the end of the token starting at i; starts[i] is the start of the one ending at i.
        ends = list(range(1, size + 2))
        starts = list(range(-1, size))
        pairs = [(get_rank(data[i : i + 2]), i, i + 2) for i in range(size - 1)]
        heap = sorted(pair for pair in pairs if pair[0] is not None)
        while heap:
            _, start, end = heappop(heap)
            middle = ends[start]
            if not start < middle < end or ends[middle] != end:
                continue
            ends[start], starts[end], ends[middle] = end, start, 0
            for lo, hi in ((starts[start], end), (start, ends[end])):
                if (
                    lo >= 0
                    and hi <= size
                    and (rank := get_rank(data[lo:hi])) is not None
                ):
                    heappush(heap, (rank, lo, hi))
        return tuple(data[i : ends[i]] for i in range(size) if ends[i])

    def join(self, left: Tokens, right: Tokens) -> Tokens:
        """Combine two encodings into the encoding of their concatenated bytes (monoid product)."""
        if not left or not right:
            return left or right
        n_left = n_right = 1
        while True:
            window = self._windows[b"".join(left[-n_left:] + right[:n_right])]
            if n_left < len(left) and not self._stay_apart(
                left[-n_left - 1], window[0]
            ):
                n_left *= 2
            elif n_right < len(right) and not self._stay_apart(
                window[-1], right[n_right]
            ):
                n_right *= 2
            else:
                return left[:-n_left] + window + right[n_right:]

    def reduce(self, data: bytes) -> Tokens:
        """Encode bytes by recursively encoding each half and joining the results."""
        if len(data) <= LEAF_BYTES:
            return self._windows[data]
        # Splitting at a multiple of 32 aligns long runs of a repeated byte, keeping windows small.
        middle = len(data) // 64 * 32 or len(data) // 2
        return self.join(self._halves[data[:middle]], self._halves[data[middle:]])

    def encode(self, text: str) -> np.ndarray:
        """Encode text as token IDs. Special-token strings are treated as ordinary text."""
        if len(text) > LEAF_CHARACTERS and (
            boundary := self._seams.search(text, len(text) // 2)
        ):
            halves = text[: boundary.start()], text[boundary.start() :]
            return np.concatenate([self.encode(half) for half in halves])
        pieces = self._pieces.findall(text, concurrent=False)
        return np.frombuffer(
            b"".join(map(self._piece_ids.__getitem__, pieces)), np.int32
        )

    def decode(self, ids: pa.Array) -> bytes:
        """Decode token IDs to bytes. Null or out-of-vocabulary IDs raise an error."""
        if len(ids) > LEAF_TOKENS:
            return self.decode(ids[: len(ids) // 2]) + self.decode(ids[len(ids) // 2 :])
        tokens = self._tokens.take(ids)
        if tokens.null_count:
            raise IndexError("a token id is not in the vocabulary")
        return flatten_texts(tokens)[0].tobytes()

    def _stay_apart(self, left: bytes, right: bytes) -> bool:
        return self._windows[left + right] == (left, right)

    def _encode_piece(self, piece: str) -> bytes:
        data = piece.encode()
        tokens = (data,) if data in self.ranks else self.reduce(data)
        return array("i", map(self.ranks.__getitem__, tokens)).tobytes()


def encode(
    docs: DataFrame, tokenizer: Tokenizer, round_trip: bool = False
) -> DataFrame:
    """Add a ``token_ids`` column and, if ``round_trip`` is set, a binary ``decoded`` column.

    Null and empty texts produce no tokens. Rows are encoded independently, without truncation or
    a shuffle. Invalid UTF-8 bytes are replaced with U+FFFD.
    """
    get_tokenizer = _broadcast_tokenizer(docs.sparkSession, tokenizer)
    fields = {"token_ids": "array<int>"} | ({"decoded": "binary"} if round_trip else {})

    def encode_batch(texts: pa.Array) -> pa.Array:
        worker_tokenizer = get_tokenizer()
        encodings = [
            worker_tokenizer.encode((raw or b"").decode(errors="replace"))
            for raw in texts.to_pylist()
        ]
        ids = unflatten_lists(
            np.concatenate(encodings), counts_to_offsets(list(map(len, encodings)))
        )
        results = [ids, _decode_lists(worker_tokenizer, ids)] if round_trip else [ids]
        return pa.StructArray.from_arrays(results, list(fields))

    schema = ", ".join(map(" ".join, fields.items()))
    struct_column = unique_column_name(docs, "encoded")
    return (
        docs.withColumn(
            struct_column,
            map_text_batches(encode_batch, schema, col("text").cast("binary")),
        )
        .withColumns({name: col(struct_column)[name] for name in fields})
        .drop(struct_column)
    )


def decode(df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column. A null array yields empty bytes."""
    get_tokenizer = _broadcast_tokenizer(df.sparkSession, tokenizer)

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        return _decode_lists(get_tokenizer(), id_lists)

    return df.withColumn("decoded", arrow_udf(decode_batch, "binary")("token_ids"))


def _broadcast_tokenizer(
    spark: SparkSession, tokenizer: Tokenizer
) -> Callable[[], Tokenizer]:
    """Broadcast the ranks. Each worker builds one tokenizer and reuses its caches across tasks."""
    broadcast = spark.sparkContext.broadcast({"ranks": tokenizer.ranks})

    def get_tokenizer() -> Tokenizer:
        if "tokenizer" not in broadcast.value:
            broadcast.value["tokenizer"] = Tokenizer(broadcast.value["ranks"])
        return broadcast.value["tokenizer"]

    return get_tokenizer


def _decode_lists(tokenizer: Tokenizer, id_lists: pa.Array) -> pa.Array:
    decoded = [
        tokenizer.decode(ids.values) if ids.is_valid else b"" for ids in id_lists
    ]
    return pa.array(decoded, pa.binary())
