"""Build a suffix array by induced sorting (SA-IS) for a shard that may exceed task memory.

A suffix is S-type (``rising``) if it is smaller than the next one and L-type (``falling``)
otherwise. LMS suffixes (``valleys``) are S-type suffixes that follow an L-type one. Given the
sorted LMS suffixes, one pass through a priority queue induces the order of all L-type suffixes,
and a second pass that of the S-type ones. The LMS suffixes are sorted by recursing on a text at
most half as long. See Nong, Zhang and Chan (2009), and Bingmann, Fischer and Osipov (2013) for
the external-memory variant with longest common prefix (LCP) arrays.

The queue and all other arrays that grow with the text spill to disk when large and are processed
in chunks. Spill files are memory-mapped, which leaves buffering to the operating system.
"""

from __future__ import annotations

import os
import tempfile
from collections.abc import Callable, Iterator
from typing import IO

import numpy as np

from crossfoot.llm.support.arrays import run_start_mask

MAX_DEPTH = np.iinfo(np.int16).max - 1


class SpillAllocator:
    """Allocate arrays in memory up to ``memory_bytes`` each, or else in Spark's spill directory.

    Spill files are anonymous, so they are private to this task and are deleted when it ends.
    """

    def __init__(self, memory_bytes: int):
        self.memory_bytes = memory_bytes
        self.step = max(memory_bytes // 128, 8)

    def file(self) -> IO[bytes]:
        return tempfile.TemporaryFile(
            dir=os.getenv("SPARK_LOCAL_DIRS", "").split(",")[0] or None
        )

    def mapped(self, file: IO[bytes], dtype: type) -> np.ndarray:
        file.flush()
        return np.asarray(np.memmap(file, dtype, "r+"))

    def zeros(self, length: int, dtype: type) -> np.ndarray:
        size = int(length) * np.dtype(dtype).itemsize
        if size <= self.memory_bytes:
            return np.zeros(length, dtype)
        with self.file() as file:
            file.truncate(size)
            return self.mapped(file, dtype)

    def chunks(self, length: int) -> list[slice]:
        return [
            slice(start, min(start + self.step, length))
            for start in range(0, length, self.step)
        ]

    def gather(
        self, length: int, dtype: type, map_chunk: Callable[[slice], np.ndarray]
    ) -> np.ndarray:
        """Concatenate the results of ``map_chunk``. No result may be longer than its chunk."""
        result, offset = self.zeros(length, dtype), 0
        for values in map(map_chunk, self.chunks(length)):
            result[offset : offset + len(values)] = values
            offset += len(values)
        return result[:offset]


def build_suffix_array(
    text: np.ndarray, allocator: SpillAllocator, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array of a byte array, and each suffix's LCP with its predecessor.

    The order is exact. LCP values are capped at ``depth``. The text must not be empty.
    """
    return _RecursionLevel(text, 256, allocator).sort(depth)


class _BucketQueue:
    """A priority queue of suffixes and their LCPs, ordered by first symbol, then by insertion.

    Bucket sizes are known in advance, so each symbol gets a contiguous range of slots. A push
    appends to a bucket, and pops read the slots sequentially. Popped entries stay in place and
    form the sorted result. A slot holds a position plus one, or 0 if it is empty.
    """

    def __init__(
        self, size: int, tails: np.ndarray, depth: int, allocator: SpillAllocator
    ):
        self.slots = allocator.zeros(size, tails.dtype)
        self.common = allocator.zeros(size if depth else 0, np.int16)
        self.tails, self.step = tails, allocator.step

    def push(
        self, buckets: np.ndarray, slots: np.ndarray, lcp: np.ndarray | None
    ) -> None:
        """Append entries, which must be sorted by bucket."""
        indices = np.arange(len(buckets))
        positions = (
            self.tails[buckets]
            + indices
            - np.maximum.accumulate(indices * run_start_mask(buckets))
        )
        self.tails[buckets] = positions + 1
        self.slots[positions] = slots
        if lcp is not None:
            self.common[positions] = lcp

    def pops(self) -> Iterator[slice]:
        """Yield successive slices of entries that no later push can precede."""
        head, lookahead = 0, 256
        while head < len(self.slots):
            window = self.slots[head : head + min(lookahead, self.step)]
            first_empty = int(window.argmin())
            n_ready = len(window) if window[first_empty] else first_empty
            yield slice(head, head + n_ready)
            head = head + n_ready
            lookahead = 2 * n_ready + 256


class _RecursionLevel:
    """One SA-IS recursion level, over a text of symbols from 0 to ``alphabet_size - 1``."""

    def __init__(self, text: np.ndarray, alphabet_size: int, allocator: SpillAllocator):
        self.text = text
        self.alphabet = alphabet_size
        self.spill = allocator
        self.index = np.int32 if len(text) < 2**31 - 1 else np.int64
        self.rising = self._rising()
        self.valleys = allocator.gather(
            len(text),
            self.index,
            lambda chunk: self._only_valleys(
                np.arange(chunk.start, chunk.stop, dtype=self.index)
            ),
        )
        self.n_falling = self._count(
            len(text), lambda chunk: text[chunk][~self.rising[chunk]]
        )
        self.n_rising = self._count(
            len(text), lambda chunk: text[chunk][self.rising[chunk]]
        )
        self.n_valleys = self._count(
            len(self.valleys), lambda chunk: text[self.valleys[chunk]]
        )

    def sort(self, depth: int = 0) -> tuple[np.ndarray, np.ndarray]:
        sorted_lms = self._sorted_valleys()

        def compute_adjacent_lcp(chunk: slice) -> np.ndarray:
            previous = sorted_lms[np.arange(chunk.start - 1, chunk.stop - 1)]
            limits = np.full(len(previous), depth)
            limits[0] *= chunk.start > 0
            return self._common_prefix(sorted_lms[chunk], previous, limits)

        lcp = self.spill.gather(
            len(sorted_lms) if depth else 0, np.int16, compute_adjacent_lcp
        )
        return self._induce_both(sorted_lms, lcp, depth)

    def _sorted_valleys(self) -> np.ndarray:
        """Sort the LMS suffixes by their LMS substrings, breaking ties recursively."""
        allocator, lms = self.spill, self.valleys
        substring_order = self._roughly_sorted_valleys()
        lms_lookup = allocator.zeros(len(self.text) // 2 + 1, self.index)
        for chunk in allocator.chunks(len(lms)):
            lms_lookup[lms[chunk] >> 1] = np.arange(chunk.start, chunk.stop)

        reduced_text = allocator.zeros(len(lms), self.index)
        max_rank = 0
        for chunk in allocator.chunks(len(lms) - 1):
            starts = substring_order[chunk.start : chunk.stop + 1]
            lms_indices = lms_lookup[starts >> 1]
            # Only the last LMS substring gets length 1, so it never matches another.
            lengths = lms[np.minimum(lms_indices + 1, len(lms) - 1)] - starts + 1
            limits = np.where(lengths[1:] == lengths[:-1], lengths[1:], 0)
            differs = self._common_prefix(starts[1:], starts[:-1], limits) < lengths[1:]
            reduced_text[lms_indices[1:]] = max_rank + np.cumsum(differs)
            max_rank += int(differs.sum())
        if max_rank + 1 >= len(lms):
            return substring_order
        del substring_order, lms_lookup
        order, _ = _RecursionLevel(reduced_text, max_rank + 1, allocator).sort()
        return allocator.gather(len(lms), self.index, lambda chunk: lms[order[chunk]])

    def _roughly_sorted_valleys(self) -> np.ndarray:
        def sort_by_first_symbol(chunk: slice) -> np.ndarray:
            return self.valleys[chunk][
                np.argsort(self.text[self.valleys[chunk]], stable=True)
            ]

        seeds = self.spill.gather(len(self.valleys), self.index, sort_by_first_symbol)
        order, _ = self._induce_both(seeds, np.zeros(0, np.int16), depth=0)
        return self.spill.gather(
            len(order), self.index, lambda chunk: self._only_valleys(order[chunk])
        )

    def _induce_both(
        self, lms: np.ndarray, lcp: np.ndarray, depth: int
    ) -> tuple[np.ndarray, np.ndarray]:
        l_suffixes, lcp = self._falling_of(self._induce(lms, lcp, depth, rising=False))
        queue = self._induce(l_suffixes[::-1], lcp[::-1], depth, rising=True)
        for chunk in self.spill.chunks(len(self.text)):
            queue.slots[chunk] -= 1
        return queue.slots[::-1], self._with_next(queue.common)[::-1]

    def _falling_of(self, queue: _BucketQueue) -> tuple[np.ndarray, np.ndarray]:
        """Return the L-type suffixes of a completed queue, and each one's LCP with its successor."""
        gather, slots = self.spill.gather, queue.slots
        is_l_type = gather(
            len(slots), bool, lambda chunk: ~self.rising[slots[chunk] - 1]
        )
        l_suffixes = gather(
            len(slots), self.index, lambda chunk: slots[chunk][is_l_type[chunk]] - 1
        )
        lcp = gather(
            len(queue.common),
            np.int16,
            lambda chunk: queue.common[chunk][is_l_type[chunk]],
        )
        return l_suffixes, self._with_next(lcp)

    def _with_next(self, lcp_with_previous: np.ndarray) -> np.ndarray:
        shifted = self.spill.zeros(len(lcp_with_previous), np.int16)
        shifted[:-1] = lcp_with_previous[1:]
        return shifted

    def _induce(
        self, seeds: np.ndarray, lcp: np.ndarray, depth: int, rising: bool
    ) -> _BucketQueue:
        """Pop suffixes in order, pushing each one's text predecessor if it has the target type.

        L-type suffixes are induced in ascending order from LMS suffixes, and S-type suffixes in
        descending order from L-type ones. In both passes, a bucket's induced suffixes are popped
        before its seeds.
        """
        queue, boundaries = self._seeded_queue(seeds, lcp, depth, rising)
        predecessor_buckets = self.spill.zeros(
            len(self.text) + 2, np.min_scalar_type(self.alphabet)
        )
        for chunk in self.spill.chunks(len(self.text)):
            is_target_type = self.rising[chunk] == rising
            predecessor_buckets[2:][chunk] = (
                self._bucket(self.text[chunk], rising) + 1
            ) * is_target_type
        # Per bucket, the minimum LCP popped since its last push, or -1 before its first push.
        min_lcp = np.full(self.alphabet if depth else 0, -1, np.int16)
        if not rising:
            queue.push(self.text[-1:], np.array([len(self.text)]), None)
            min_lcp[self.text[-1] : int(self.text[-1]) + 1] = 0

        shift = self.spill.step.bit_length()
        for popped in queue.pops():
            slots = queue.slots[popped]
            targets = predecessor_buckets.take(slots)
            sources = (targets != 0).nonzero()[0]
            keys = targets[sources].astype(np.int64) << shift | sources
            keys.sort()
            buckets = (keys >> shift) - 1
            sources = keys & ((1 << shift) - 1)
            induced_lcp = None
            if depth:
                popped_boundaries = boundaries[
                    (boundaries >= popped.start) & (boundaries < popped.stop)
                ]
                pairs = (
                    queue.slots[popped_boundaries] - 1,
                    queue.slots[popped_boundaries - 1] - 1,
                )
                queue.common[popped_boundaries] = self._common_prefix(
                    *pairs, np.full(len(popped_boundaries), depth)
                )
                induced_lcp = _min_lcp_between_pushes(
                    queue.common[popped], buckets, sources, min_lcp
                )
                induced_lcp = np.minimum(induced_lcp + 1, depth)
            queue.push(buckets, slots[sources] - 1, induced_lcp)
        return queue

    def _seeded_queue(
        self, seeds: np.ndarray, lcp: np.ndarray, depth: int, rising: bool
    ) -> tuple[_BucketQueue, np.ndarray]:
        """Return a seeded queue, and the boundary slots where seeds will follow induced entries."""
        n_induced = self.n_rising if rising else self.n_falling
        n_seeds = self.n_falling if rising else self.n_valleys
        tails = self.spill.zeros(self.alphabet, self.index)
        size = 0
        if rising:
            n_induced = n_induced[::-1]
            n_seeds = n_seeds[::-1]
        for chunk in self.spill.chunks(self.alphabet):
            ends = size + np.cumsum(n_induced[chunk] + n_seeds[chunk])
            tails[chunk], size = ends - n_seeds[chunk], int(ends[-1])
        boundaries = tails[(n_induced > 0) & (n_seeds > 0)] if depth else tails[:0]

        queue = _BucketQueue(size, tails, depth, self.spill)
        for chunk in self.spill.chunks(len(seeds)):
            buckets = self._bucket(self.text[seeds[chunk]], rising)
            queue.push(buckets, seeds[chunk] + 1, lcp[chunk] if depth else None)
        for chunk in self.spill.chunks(self.alphabet):
            tails[chunk] -= n_induced[chunk] + n_seeds[chunk]
        return queue, boundaries

    def _bucket(self, symbols: np.ndarray, rising: bool) -> np.ndarray:
        symbols = symbols.astype(self.index)
        return self.alphabet - 1 - symbols if rising else symbols

    def _rising(self) -> np.ndarray:
        is_s_type = self.spill.zeros(len(self.text), bool)
        for chunk in reversed(self.spill.chunks(len(self.text) - 1)):
            symbols = self.text[chunk]
            next_symbols = self.text[1:][chunk]
            is_s_type[chunk] = symbols < next_symbols
            # A run of equal symbols inherits the type of its last position.
            ties = np.flatnonzero(symbols == next_symbols)
            run_ends = ties[np.diff(ties, append=-1) != 1]
            is_s_type[chunk.start + ties] = is_s_type[
                chunk.start + run_ends[run_ends.searchsorted(ties)] + 1
            ]
        return is_s_type

    def _only_valleys(self, positions: np.ndarray) -> np.ndarray:
        is_lms = self.rising.take(positions) & ~self.rising.take(
            positions - 1, mode="clip"
        )
        return positions.take(np.flatnonzero(is_lms))

    def _count(
        self, length: int, get_symbols: Callable[[slice], np.ndarray]
    ) -> np.ndarray:
        counts = self.spill.zeros(self.alphabet, self.index)
        for chunk in self.spill.chunks(length):
            np.add.at(counts, get_symbols(chunk), self.index(1))
        return counts

    def _common_prefix(
        self, a: np.ndarray, b: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        """Compute the LCP of each suffix pair by direct comparison, capped at the pair's limit."""
        lcp = np.minimum(limits, len(self.text) - np.maximum(a, b))
        active, n_matched = np.flatnonzero(lcp), 0
        while active.size:
            remaining = self.text[n_matched:]
            lcp[active[remaining.take(a[active]) != remaining.take(b[active])]] = (
                n_matched
            )
            n_matched += 1
            active = active[lcp[active] > n_matched]
        return lcp


def _min_lcp_between_pushes(
    lcp: np.ndarray, buckets: np.ndarray, sources: np.ndarray, min_lcp: np.ndarray
) -> np.ndarray:
    """For each push, return the minimum LCP since the pop that caused its bucket's previous push.

    ``sources`` holds the indices of the pops that cause the pushes. ``min_lcp`` is updated in
    place to carry state between calls.
    """
    padded = np.append(lcp, np.int16(MAX_DEPTH))
    range_min = np.roll(np.minimum.reduceat(padded, sources + 1), 1)
    is_first = run_start_mask(buckets)
    is_last = np.roll(is_first, -1)
    prefix_min = np.minimum.accumulate(lcp)
    range_min[is_first] = np.minimum(
        min_lcp[buckets[is_first]], prefix_min[sources[is_first]]
    )
    np.minimum(min_lcp, prefix_min[-1], out=min_lcp)
    min_lcp[buckets[is_last]] = np.minimum.accumulate(padded[::-1])[::-1][
        sources[is_last] + 1
    ]
    return range_min
