"""64-bit hashing of words and n-grams. Words are delimited by ASCII whitespace."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from crossfoot.llm.support.arrays import mix64, counts_to_offsets, ranges

_BASE = 0x9E3779B97F4A7C15
_LOW_BYTES = np.array([(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64)


class ByteRuns(NamedTuple):
    """Byte ranges for a batch of texts. ``offsets[i]:offsets[i + 1]`` selects text ``i``'s runs."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def find_runs(mask: np.ndarray, offsets: np.ndarray) -> ByteRuns:
    """Return the maximal runs of bytes where ``mask`` is true, split at text boundaries."""
    padded = np.zeros(len(mask) + 2, bool)
    padded[1:-1] = mask
    before, after = padded[:-1], padded[1:]
    is_boundary = before != after
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary & after)
    return ByteRuns(
        starts, np.flatnonzero(is_boundary & before), starts.searchsorted(offsets)
    )


def find_words(data: np.ndarray, offsets: np.ndarray) -> ByteRuns:
    """Tokenize on ASCII whitespace (space and bytes 9 to 13)."""
    return find_runs((data != 32) & (data - 9 > 4), offsets)


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """Lowercase ASCII letters, leaving all other bytes unchanged."""
    return data | ((data - 65 < 26).view(np.uint8) * 32)


def hash_runs(data: np.ndarray, runs: ByteRuns) -> np.ndarray:
    """Hash the full contents of each run in 8-byte chunks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=1)
    lengths = runs.ends - runs.starts
    first_chunks = uint64_view[runs.starts] & _LOW_BYTES[np.minimum(lengths, 8)]
    hashes = mix64(first_chunks) + lengths.view(np.uint64) * _BASE

    long_runs = np.flatnonzero(lengths > 8)
    if long_runs.size:
        counts = (lengths[long_runs] - 1) >> 3
        chunk_offsets = ranges(1, counts) << 3
        chunks = uint64_view[np.repeat(runs.starts[long_runs], counts) + chunk_offsets]
        chunks &= _LOW_BYTES[
            np.minimum(np.repeat(lengths[long_runs], counts) - chunk_offsets, 8)
        ]
        chunks = mix64(chunks + chunk_offsets.view(np.uint64) * _BASE)
        hashes[long_runs] += np.add.reduceat(chunks, counts_to_offsets(counts)[:-1])
    return hashes


def hash_windows(symbols: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` symbols in O(log width) passes."""
    if len(symbols) < width:
        return np.zeros(0, np.uint64)
    hashes = symbols = symbols.astype(np.uint64, copy=False)
    current_width = 1
    for bit in f"{width:b}"[1:]:
        doubled = hashes[:-current_width] * pow(_BASE, current_width, 1 << 64)
        doubled += hashes[current_width:]
        hashes, current_width = doubled, 2 * current_width
        if bit == "1":
            hashes = hashes[:-1] * _BASE
            hashes += symbols[current_width:]
            current_width += 1
    return mix64(hashes)
