"""Language-agnostic, document-level features for text quality classification."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa

from crossfoot.llm.support.arrays import (
    run_start_mask,
    flatten_texts,
    offsets_to_segment_ids,
)
from crossfoot.llm.support.words import find_runs, find_words, hash_runs, hash_windows

_SENTENCE_MARKS = ".,;:'\"()-"
_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode() + bytes(range(128, 256)),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "spaces": b" \t",
    "line_breaks": b"\n",
    "sentence_marks": _SENTENCE_MARKS.encode(),
    "exclamations": b"!?",
    "symbols": "".join(
        sorted(set(string.punctuation) - set(_SENTENCE_MARKS + "!?"))
    ).encode(),
}
_ENDS_SENTENCE = np.isin(np.arange(256), list(b'.!?"'))


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one row of finite feature values per text. Null or empty texts get all zeros."""
    data, offsets = flatten_texts(texts)
    features = (
        _compute_byte_features(data, offsets)
        | _compute_word_features(data, offsets)
        | _compute_line_features(data, offsets)
    )
    return np.column_stack(list(features.values()))


def _compute_byte_features(
    data: np.ndarray, offsets: np.ndarray
) -> dict[str, np.ndarray]:
    counts = np.array(
        [np.bincount(text, minlength=256) for text in np.split(data, offsets[1:-1])]
    )
    freqs = counts / np.maximum(np.diff(offsets), 1)[:, None]
    class_freqs = {
        name: freqs[:, list(codes)].sum(axis=1) for name, codes in _BYTE_CLASSES.items()
    }
    return class_freqs | {
        "entropy": -(freqs * np.log2(np.maximum(freqs, 1e-12))).sum(axis=1)
    }


def _compute_word_features(
    data: np.ndarray, offsets: np.ndarray
) -> dict[str, np.ndarray]:
    words = find_words(data, offsets)
    hashes = hash_runs(data, words)
    text_ids = offsets_to_segment_ids(words.offsets)
    lengths = words.ends - words.starts
    num_texts = len(offsets) - 1
    duplicate_word_ratio, top_word_ratio = _compute_repetition_ratios(
        hashes, text_ids, num_texts
    )
    same_text = text_ids[:-3] == text_ids[3:]
    duplicate_ngram_ratio, _ = _compute_repetition_ratios(
        hash_windows(hashes, 4)[same_text], text_ids[3:][same_text], num_texts
    )
    return {
        "log_words": np.log1p(np.diff(words.offsets)),
        "log_word_length": np.log1p(_compute_segment_means(lengths, words.offsets)),
        "one_byte_words": _compute_segment_means(lengths == 1, words.offsets),
        "short_words": _compute_segment_means(
            (lengths > 1) & (lengths <= 4), words.offsets
        ),
        "long_words": _compute_segment_means(lengths >= 15, words.offsets),
        "sentence_ends": _compute_segment_means(
            _ENDS_SENTENCE[data[words.ends - 1]], words.offsets
        ),
        "stutters": _compute_segment_means(
            ~run_start_mask(hashes) & ~run_start_mask(text_ids), words.offsets
        ),
        "repeated_words": duplicate_word_ratio,
        "commonest_word": top_word_ratio,
        "repeated_phrases": duplicate_ngram_ratio,
    }


def _compute_line_features(
    data: np.ndarray, offsets: np.ndarray
) -> dict[str, np.ndarray]:
    lines = find_runs(data != ord("\n"), offsets)
    duplicate_line_ratio, _ = _compute_repetition_ratios(
        hash_runs(data, lines), offsets_to_segment_ids(lines.offsets), len(offsets) - 1
    )
    return {
        "log_line_length": np.log1p(
            _compute_segment_means(lines.ends - lines.starts, lines.offsets)
        ),
        "finished_lines": _compute_segment_means(
            _ENDS_SENTENCE[data[lines.ends - 1]], lines.offsets
        ),
        "repeated_lines": duplicate_line_ratio,
    }


def _compute_segment_means(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    counts = np.diff(offsets)
    sums = np.add.reduceat(np.append(values, 0), offsets[:-1])
    return np.where(counts > 0, sums, 0) / np.maximum(counts, 1)


def _compute_repetition_ratios(
    hashes: np.ndarray, text_ids: np.ndarray, num_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's duplicate ratio and the relative frequency of its most common item."""
    run_starts = np.flatnonzero(
        run_start_mask(np.sort(text_ids << 44 | (hashes >> 20).view(np.int64)))
    )
    totals = np.diff(text_ids.searchsorted(np.arange(num_texts + 1)))
    distinct_counts = np.bincount(text_ids[run_starts], minlength=num_texts)
    max_counts = np.zeros(num_texts, np.int64)
    np.maximum.at(
        max_counts, text_ids[run_starts], np.diff(run_starts, append=len(text_ids))
    )
    return (totals - distinct_counts) / np.maximum(totals, 1), max_counts / np.maximum(
        totals, 1
    )
