"""Random product codes: large sets of spherical cap filters with fast list decoding."""

from __future__ import annotations

import math

import numpy as np

from crossfoot.llm.support.arrays import ranges

# Each code is sized so that a vector passes this many of its filters on average.
FILTERS_PER_CODE = 1
MAX_BLOCK_WORDS = 512
# Lower-dimensional vectors are rotated into a space with this many dimensions.
_MIN_DIMENSIONS = 64


class ProductCode:
    """Filter directions made of one codeword from each block's codebook, randomly rotated."""

    def __init__(self, dimensions: int, cap_fraction: float, seed: int):
        rng = np.random.default_rng([seed, dimensions])
        num_filters = FILTERS_PER_CODE / cap_fraction
        self.blocks = max(2, math.ceil(math.log(num_filters, MAX_BLOCK_WORDS)))
        self.words = math.ceil(num_filters ** (1 / self.blocks))
        block_dim = math.ceil(max(dimensions, _MIN_DIMENSIONS) / self.blocks)
        rotation, _ = np.linalg.qr(
            rng.standard_normal((self.blocks * block_dim, dimensions))
        )
        codebooks = normalize_rows(
            rng.standard_normal((self.blocks, self.words, block_dim))
        )
        projections = (
            codebooks
            @ rotation.reshape(self.blocks, block_dim, dimensions)
            / math.sqrt(self.blocks)
        )
        self.parts = projections.transpose(0, 2, 1).astype(np.float32)
        self.height = _cap_height(self.blocks * block_dim, cap_fraction)

    def decode(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of row indices and the ids of the filters those rows pass.

        A partial combination of codewords is pruned once even the best codewords of the remaining
        blocks cannot bring its score up to the cap height.
        """
        scores = unit_vectors.astype(np.float32) @ self.parts
        max_scores = scores.max(axis=2)
        slack = max_scores.sum(axis=0) - self.height
        rows = np.flatnonzero(slack >= 0)
        margin = slack[rows]
        filter_ids = np.zeros(len(rows), np.int64)
        for block_scores, block_max in zip(scores, max_scores, strict=True):
            candidates = np.flatnonzero(block_scores >= (block_max - slack)[:, None])
            offsets = candidates.searchsorted(
                np.arange(len(unit_vectors) + 1) * self.words
            )
            counts = np.diff(offsets)[rows]
            selected = candidates[ranges(offsets[rows], counts)]
            rows, codewords = np.divmod(selected, self.words)
            margin = np.repeat(margin, counts) - (
                block_max[rows] - block_scores.take(selected)
            )
            filter_ids = np.repeat(filter_ids, counts) * self.words + codewords
            rows = rows[margin >= 0]
            filter_ids = filter_ids[margin >= 0]
            margin = margin[margin >= 0]
        return rows, filter_ids


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize vectors, avoiding overflow and underflow at extreme magnitudes."""
    scaled = vectors / np.abs(vectors).max(axis=-1, keepdims=True)
    return scaled / np.sqrt((scaled * scaled).sum(axis=-1, keepdims=True))


def build_product_codes(
    dimensions: int, cap_fraction: float, threshold: float, miss: float
) -> list[ProductCode]:
    """Build enough independent codes for a false negative rate of ``miss`` at ``threshold``.

    A pair is found if it shares a filter in any code. The random rotation makes this depend only
    on the pair's angle, so the recall of a single code is estimated from random pairs.
    """
    rng, trials = np.random.default_rng(0), 4096
    padded_dim = max(dimensions, _MIN_DIMENSIONS)
    first, orthogonal = normalize_rows(rng.standard_normal((2, trials, padded_dim)))
    orthogonal = normalize_rows(
        orthogonal - first * (orthogonal * first).sum(axis=1, keepdims=True)
    )
    second = threshold * first + math.sqrt(1 - threshold**2) * orthogonal
    code = ProductCode(padded_dim, cap_fraction, seed=0)
    match_keys = [
        filter_ids * trials + rows
        for rows, filter_ids in map(code.decode, (first, second))
    ]
    recall = (len(np.unique(np.intersect1d(*match_keys) % trials)) + 1) / (trials + 2)
    num_codes = math.ceil(math.log(miss) / math.log(1 - recall))
    return [ProductCode(dimensions, cap_fraction, seed) for seed in range(num_codes)]


def _cap_height(dimensions: int, cap_fraction: float) -> float:
    """Return the cosine threshold of a spherical cap covering ``cap_fraction`` of the sphere."""
    heights = np.linspace(1, -1, 20_001)
    cumulative_area = np.cumsum((1 - heights**2) ** ((dimensions - 3) / 2))
    return float(
        np.interp(cap_fraction * cumulative_area[-1], cumulative_area, heights)
    )
