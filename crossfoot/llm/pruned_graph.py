"""Nearest neighbour graph for a single shard, with batched construction and search.

Each point is inserted by running a greedy search on the current graph and using the expanded nodes
as candidate neighbours. Robust pruning selects the nearest candidate, drops every candidate closer
to it than to the point by a factor of ``alpha``, and repeats. The remaining edges vary in direction
and length. (Subramanya et al., 2019; insertion in growing batches: Manohar et al., 2024.)
"""

from __future__ import annotations

import numpy as np

from crossfoot.llm.support.arrays import run_start_mask

# Searches start from the most central point and several others to avoid sticking in dense clusters.
ENTRY_POINTS = 16
_POINT_BATCH_SIZE = 256
_FLOATS_PER_BATCH = 1 << 21
# Each candidate is packed into an int64: squared distance bits, node id and an expanded flag bit.
_EMPTY = np.iinfo(np.int64).max


class PrunedGraph:
    """Points and their adjacency lists. Rows of ``edges`` are padded with the sentinel ``size``."""

    def __init__(self, vectors: np.ndarray, edges: np.ndarray, entries: np.ndarray):
        self.size = len(vectors)
        self.edges = edges
        self.entries = entries
        # Single precision is enough for graph traversal once the points are centred and scaled.
        self._centre = np.median(vectors[:: 1 + self.size // 512], axis=0)
        self._scale = np.median(np.abs(vectors - self._centre).max(axis=1)) or 1.0
        self.points = self._placed(vectors)

    @classmethod
    def build(
        cls, vectors: np.ndarray, degree: int, beam: int, alpha: float
    ) -> PrunedGraph:
        """Insert distinct vectors in random order, allowing up to ``1.5 * degree`` edges each."""
        size = len(vectors)
        order = np.random.default_rng(0).permutation(size)
        graph = cls(
            vectors, np.full((size, degree + degree // 2), size, np.int32), order[:1]
        )
        central_idx = int(np.square(graph.points[order]).sum(axis=1).argmin())
        order[[0, central_idx]] = order[[central_idx, 0]]
        num_inserted = 1
        while num_inserted < size:
            batch = order[
                num_inserted : num_inserted + min(num_inserted, _POINT_BATCH_SIZE)
            ]
            graph._insert(batch, degree, beam, alpha)
            num_inserted += len(batch)
            graph.entries = order[: min(num_inserted, ENTRY_POINTS)]
        graph.entries = np.union1d(graph.entries, graph._unreachable())
        return graph

    def nearest(self, vectors: np.ndarray, beam: int) -> np.ndarray:
        """Return the node ids in each vector's final beam, nearest first, padded with ``size``."""
        queries = self._placed(vectors)
        batches = np.split(
            queries, range(_POINT_BATCH_SIZE, len(queries), _POINT_BATCH_SIZE)
        )
        return np.concatenate([self._search(batch, beam)[0] for batch in batches])

    def _placed(self, vectors: np.ndarray) -> np.ndarray:
        return np.clip((vectors - self._centre) / self._scale, -1e15, 1e15).astype(
            np.float32
        )

    def _search(
        self, queries: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a batched beam search and return the final beams and the expanded nodes."""
        beam = np.full((len(queries), beam_width), _EMPTY)
        visited = np.zeros((len(queries), self.size + 1), bool)
        visited[:, self.size] = True
        active, expanded = np.arange(len(queries)), []

        def visit(nodes: np.ndarray) -> None:
            flat_idx = (active * visited.shape[1])[:, None] + nodes
            unvisited = np.flatnonzero(~visited.take(flat_idx))
            visited.put(flat_idx.take(unvisited), True)
            node_ids = nodes.take(unvisited).astype(np.int64)
            deltas = self.points.take(node_ids, axis=0)
            deltas -= queries.take(active[unvisited // nodes.shape[1]], axis=0)
            candidates = np.full(nodes.shape, _EMPTY)
            candidates.put(
                unvisited,
                _pack_sort_keys(np.einsum("ij,ij->i", deltas, deltas), node_ids),
            )
            merged = np.concatenate([beam[active], candidates], axis=1)
            merged.sort(axis=1)
            beam[active] = merged[:, :beam_width]

        for start in range(0, len(self.entries), 64):
            visit(np.tile(self.entries[start : start + 64], (len(active), 1)))
        while True:
            nearest = (beam[active] & 1).argmin(axis=1)
            unfinished = beam[active, nearest] & 1 == 0
            active, nearest = active[unfinished], nearest[unfinished]
            if not active.size:
                return self._nodes(beam), np.column_stack(expanded)
            beam[active, nearest] |= 1
            expanded.append(np.full(len(queries), self.size))
            expanded[-1][active] = self._nodes(beam[active, nearest])
            visit(self.edges[expanded[-1][active]])

    def _nodes(self, candidates: np.ndarray) -> np.ndarray:
        return np.minimum((candidates & 0xFFFFFFFF) >> 1, self.size)

    def _insert(self, batch: np.ndarray, degree: int, beam: int, alpha: float) -> None:
        self._prune(batch, self._search(self.points[batch], beam)[1], degree, alpha)
        # Add a reverse edge for each new edge, and re-prune nodes that exceed their edge capacity.
        rows, cols = np.nonzero(self.edges[batch] < self.size)
        neighbours = self.edges[batch[rows], cols]
        order = np.argsort(neighbours, stable=True)
        neighbours, is_run_start = neighbours[order], run_start_mask(neighbours[order])
        edge_idx = np.arange(len(neighbours))
        slots = edge_idx - np.maximum.accumulate(edge_idx * is_run_start)
        reverse_edges = np.full(
            (is_run_start.sum(), slots.max() + 1), self.size, np.int32
        )
        reverse_edges[np.cumsum(is_run_start) - 1, slots] = batch[rows[order]]

        nodes = neighbours[is_run_start]
        capacity = self.edges.shape[1]
        merged_edges = np.sort(
            np.concatenate([self.edges[nodes], reverse_edges], axis=1), axis=1
        )
        self.edges[nodes] = merged_edges[:, :capacity]
        over_capacity = merged_edges[:, capacity] < self.size
        self._prune(nodes[over_capacity], merged_edges[over_capacity], degree, alpha)

    def _prune(
        self, nodes: np.ndarray, candidates: np.ndarray, degree: int, alpha: float
    ) -> None:
        """Replace each node's edges with its pruned candidates. Rows must be right-padded."""
        batch_size = max(
            _FLOATS_PER_BATCH // (candidates.shape[1] * max(self.points.shape[1], 128)),
            1,
        )
        counts = (candidates < self.size).sum(axis=1)
        order = np.argsort(counts)
        for start in range(0, len(nodes), batch_size):
            batch = order[start : start + batch_size]
            neighbours = self._robust(
                nodes[batch], candidates[batch, : counts[batch].max()], degree, alpha
            )
            self.edges[nodes[batch]] = self.size
            self.edges[nodes[batch], : neighbours.shape[1]] = neighbours

    def _robust(
        self, nodes: np.ndarray, candidates: np.ndarray, degree: int, alpha: float
    ) -> np.ndarray:
        """Prune with factor 1, then ``alpha``, so the extra edges cannot displace long ones."""
        deltas = self.points.take(candidates, axis=0, mode="clip")
        deltas -= self.points[nodes][:, None]
        gram = deltas @ deltas.transpose(0, 2, 1)
        sq_dists = gram.diagonal(axis1=1, axis2=2).copy()
        pending_dists = np.where(candidates < self.size, sq_dists, np.inf)
        min_pair_dists = np.full(sq_dists.shape, np.inf, np.float32)
        neighbours = np.full((len(nodes), degree), self.size)
        counts = np.zeros(len(nodes), np.int64)
        for factor in (1.0, alpha**2):
            rows = np.flatnonzero(counts < degree)
            while rows.size:
                eligible_dists = pending_dists[rows]
                np.putmask(
                    eligible_dists,
                    factor * min_pair_dists[rows] <= eligible_dists,
                    np.inf,
                )
                nearest = eligible_dists.argmin(axis=1)
                has_candidate = eligible_dists[np.arange(len(rows)), nearest] < np.inf
                rows = rows[has_candidate]
                nearest = nearest[has_candidate]
                neighbours[rows, counts[rows]], pending_dists[rows, nearest] = (
                    candidates[rows, nearest],
                    np.inf,
                )
                pair_dists = (
                    sq_dists[rows]
                    + sq_dists[rows, nearest][:, None]
                    - 2 * gram[rows, nearest]
                )
                min_pair_dists[rows] = np.minimum(min_pair_dists[rows], pair_dists)
                counts[rows] += 1
                rows = rows[counts[rows] < degree]
        return neighbours

    def _unreachable(self) -> np.ndarray:
        """Return nodes left unreachable by pruning, which become entry points to stay searchable."""
        visited = np.zeros(self.size + 1, bool)
        visited[self.size], frontier = True, self.entries
        while frontier.size:
            visited[frontier] = True
            neighbours = np.unique(self.edges[frontier])
            frontier = neighbours[~visited[neighbours]]
        return np.flatnonzero(~visited)


def _pack_sort_keys(sq_dists: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    return sq_dists.view(np.int32).astype(np.int64) << 32 | nodes << 1
