"""Vectorized word shingling and SuperMinHash signatures for batches of texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from crossfoot.llm.support.arrays import (
    run_start_mask,
    flatten_texts,
    mix64,
    counts_to_offsets,
    offsets_to_segment_ids,
)
from crossfoot.llm.support.words import find_words, hash_runs, hash_windows, lower_ascii

_ELEMENT_BATCH_SIZE = 1 << 16
_STEP = 0x9E3779B97F4A7C15
_FRACTION_BITS = 40


def compute_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct 64-bit shingle hashes as a flat array with per-text offsets."""
    data, offsets = flatten_texts(texts)
    words = find_words(data, offsets)
    word_hashes = hash_runs(lower_ascii(data), words)
    window_hashes = hash_windows(word_hashes, width)
    shingle_sets = [window_hashes[:0]]
    for start, stop in zip(
        words.offsets[:-1].tolist(), words.offsets[1:].tolist(), strict=True
    ):
        if stop - start < width:
            shingle_sets.append(
                hash_windows(word_hashes[start:stop], max(stop - start, 1))
            )
        else:
            shingles = np.sort(window_hashes[start : stop - width + 1])
            shingle_sets.append(shingles[run_start_mask(shingles)])
    return np.concatenate(shingle_sets), counts_to_offsets(
        [len(hashes) for hashes in shingle_sets[1:]]
    )


def super_minhash(
    elements: np.ndarray, offsets: np.ndarray, num_slots: int
) -> np.ndarray:
    """Compute a signature of length ``num_slots`` for each set (Ertl, "SuperMinHash", 2017).

    Each element generates its own permutation of the slots and a candidate value between ``j``
    and ``j + 1`` for the slot at rank ``j``; each slot keeps its minimum. Because an element never
    gives two slots the same rank, the minima are spread more evenly across elements than with
    independent hashes, so the fraction of matching slots estimates Jaccard similarity with lower
    variance. Processing of a set stops at the first rank by which all its slots are filled.
    Values are fixed-point numbers.
    """
    signatures = np.full(
        (len(offsets) - 1, num_slots), num_slots << _FRACTION_BITS, np.int64
    )
    set_ids = offsets_to_segment_ids(offsets)
    for start in range(0, len(elements), _ELEMENT_BATCH_SIZE):
        chunk = slice(start, start + _ELEMENT_BATCH_SIZE)
        _update_signatures(elements[chunk], set_ids[chunk], signatures)
    return signatures


def _update_signatures(
    elements: np.ndarray, set_ids: np.ndarray, signatures: np.ndarray
) -> None:
    num_slots = signatures.shape[1]
    flat_signatures = signatures.reshape(-1)
    # Run one Fisher-Yates shuffle per element. Each entry stores its slot XOR its index, so all
    # zeros is the identity permutation and only the sampled entries are ever written.
    permutations = np.zeros(len(elements) * num_slots, np.min_scalar_type(num_slots))
    row_offsets = np.arange(len(elements)) * num_slots
    for rank in range(num_slots):
        random_bits = mix64(elements + (rank + 1) * _STEP % (1 << 64))
        swap_index = rank + (
            (random_bits >> _FRACTION_BITS) * (num_slots - rank) >> 24
        ).view(np.int64)
        slot = permutations[row_offsets + swap_index] ^ swap_index
        permutations[row_offsets + swap_index] = (
            permutations[row_offsets + rank] ^ rank ^ swap_index
        )
        candidates = (random_bits & ((1 << _FRACTION_BITS) - 1)).view(np.int64) + (
            rank << _FRACTION_BITS
        )
        np.minimum.at(flat_signatures, set_ids * num_slots + slot, candidates)

        active_set_ids = set_ids[run_start_mask(set_ids)]
        has_empty_slots = np.zeros(len(signatures), bool)
        has_empty_slots[active_set_ids] = (
            signatures[active_set_ids].max(axis=1) >> _FRACTION_BITS > rank
        )
        is_active = has_empty_slots[set_ids]
        if not is_active.any():
            return
        elements = elements[is_active]
        set_ids = set_ids[is_active]
        row_offsets = row_offsets[is_active]
