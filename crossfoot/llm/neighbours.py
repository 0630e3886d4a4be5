"""Approximate nearest neighbour search by Euclidean distance, using a sharded graph index.

Rows are hash-partitioned into shards by id and vector, so dense clusters and duplicate vectors do
not cause skew. Each shard has a robust-pruned graph, stored as one row per node. Every block of
queries is searched in every shard, and the per-shard top-k results are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    lit,
    map_from_arrays,
    pmod,
    row_number,
    sequence,
    size,
    try_element_at,
    xxhash64,
)

from crossfoot.errors import RefusalError
from crossfoot.llm.pruned_graph import PrunedGraph
from crossfoot.llm.support import arrays
from crossfoot.llm.support.vectors import valid_vector_or_null
from crossfoot.workspace import stage_and_release_shuffle

MAX_LENGTHS = 1_000
_INDEX_SCHEMA = (
    "length int, shard long, node int, vec_ids array<long>, vector array<double>,"
    " edges array<int>, is_entry boolean"
)
_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
_QUERY_BATCH_SIZE = 256


def build_index(
    vectors: DataFrame,
    shard_rows: int = 8192,
    degree: int = 32,
    beam: int = 64,
    alpha: float = 1.2,
) -> DataFrame:
    """Build an index with about ``shard_rows`` rows per shard. It can be saved as a table.

    Drops rows with a null id, and vectors that are null, zero or have a null or non-finite
    component. Rows are deduplicated, and other columns are ignored. Vectors of different lengths
    are sharded separately. Larger shards need more memory to build but are faster to search.
    """

    def build_shard(table: pa.Table) -> pa.Table:
        table = table.sort_by("vec_id")
        unique_vectors, row_to_node = np.unique(
            arrays.lists_to_matrix(table["vector"]), axis=0, return_inverse=True
        )
        graph = PrunedGraph.build(unique_vectors, degree, beam, alpha)
        node_ids = np.arange(len(unique_vectors))
        vec_ids = table["vec_id"].to_numpy()[np.argsort(row_to_node, stable=True)]
        edge_mask = graph.edges < graph.size
        node_columns = {
            "node": node_ids.astype(np.int32),
            "vec_ids": arrays.unflatten_lists(
                vec_ids, arrays.counts_to_offsets(np.bincount(row_to_node))
            ),
            "vector": arrays.matrix_to_lists(unique_vectors),
            "edges": arrays.unflatten_lists(
                graph.edges[edge_mask], arrays.counts_to_offsets(edge_mask.sum(axis=1))
            ),
            "is_entry": np.isin(node_ids, graph.entries),
        }
        return pa.table(
            {name: table[name][: graph.size] for name in ("length", "shard")}
            | node_columns
        )

    valid_df = stage_and_release_shuffle(_filter_valid_vectors(vectors))
    shard_counts = _aggregate_by_length(valid_df, ceil(count("*") / shard_rows))
    sharded_df = valid_df.withColumn(
        "shard", pmod(xxhash64("vec_id", "vector"), _lookup_by_length(shard_counts))
    )
    # Range-partition so each shard gets its own task; by size alone, shards would share tasks.
    partitioned_df = sharded_df.repartitionByRange(
        2 * sum(shard_counts.values()) or 1, "length", "shard"
    )
    return stage_and_release_shuffle(
        partitioned_df.groupBy("length", "shard").applyInArrow(
            build_shard, _INDEX_SCHEMA
        )
    )


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int = 10,
    beam: int = 128,
    block_rows: int = 32_768,
) -> DataFrame:
    """Return each query's approximate top ``k`` neighbours as ``query_id, rank, vec_id, score``.

    The score is the double-precision Euclidean distance between the original vectors, with ties
    broken by the smaller id. Rows with the query's own id or a different vector length are never
    returned. Queries are filtered and deduplicated like the indexed rows. Different vectors with
    the same id are separate candidates, but as queries they share one result list. Fewer than
    ``k`` rows are returned if there are too few candidates.
    """

    def search_shard(nodes: pa.Table, query_block: pa.Table) -> pa.Table:
        if not (len(nodes) and len(query_block)):
            return _RESULT_SCHEMA.empty_table()
        nodes = nodes.sort_by("node")
        points = arrays.lists_to_matrix(nodes["vector"])
        graph = PrunedGraph(
            points, _build_edge_matrix(nodes), np.flatnonzero(nodes["is_entry"])
        )
        node_vec_ids = arrays.flatten_lists(nodes["vec_ids"].combine_chunks())
        batches = query_block.combine_chunks().to_batches(_QUERY_BATCH_SIZE)
        return pa.concat_tables(
            _search_and_rerank(graph, points, node_vec_ids, batch, k, beam)
            for batch in batches
        )

    valid_queries = stage_and_release_shuffle(_filter_valid_vectors(queries))
    num_blocks = _lookup_by_length(
        _aggregate_by_length(valid_queries, ceil(count("*") / block_rows))
    )
    num_shards = _lookup_by_length(_aggregate_by_length(index, F.max("shard") + 1))
    group_keys = ["length", "shard", "block"]
    nodes_df = index.withColumn("block", explode(sequence(lit(0), num_blocks - 1)))
    valid_queries = (
        valid_queries.withColumn(
            "block", pmod(xxhash64("vec_id", "vector"), num_blocks)
        )
        .withColumn("shard", explode(sequence(lit(0), num_shards - 1)))
        .groupBy(*group_keys)
    )
    schema = "query_id long, vec_id long, score double"
    candidates_df = (
        nodes_df.groupBy(*group_keys)
        .cogroup(valid_queries)
        .applyInArrow(search_shard, schema)
    )
    rank = row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    # Spark limits each task's output to the top k rows per query before the shuffle.
    return candidates_df.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(col("rank") <= k)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    df = vectors.select(
        col("vec_id").cast("long"), valid_vector_or_null().alias("vector")
    )
    return df.dropna().distinct().withColumn("length", size("vector"))


def _aggregate_by_length(df: DataFrame, agg_expr: Column) -> dict[int, int]:
    """Collect ``agg_expr`` for each vector length into a dict."""
    rows = df.groupBy("length").agg(agg_expr).limit(MAX_LENGTHS + 1).collect()
    if len(rows) > MAX_LENGTHS:
        raise RefusalError(
            f"the vectors have more than {MAX_LENGTHS} different lengths"
        )
    return dict(rows)


def _lookup_by_length(mapping: dict[int, int]) -> Column:
    keys, values = (
        lit(list(items)).cast("array<long>") for items in (mapping, mapping.values())
    )
    return try_element_at(map_from_arrays(keys, values), col("length").cast("long"))


def _build_edge_matrix(nodes: pa.Table) -> np.ndarray:
    neighbours, offsets = arrays.flatten_lists(nodes["edges"].combine_chunks())
    degrees = np.diff(offsets)
    edges = np.full((len(nodes), max(degrees.max(), 1)), len(nodes), np.int32)
    edges[arrays.offsets_to_segment_ids(offsets), arrays.ranges(0, degrees)] = (
        neighbours
    )
    return edges


def _search_and_rerank(
    graph: PrunedGraph,
    points: np.ndarray,
    node_vec_ids: tuple[np.ndarray, np.ndarray],
    queries: pa.RecordBatch,
    k: int,
    beam: int,
) -> pa.Table:
    """Run beam search, rerank by exact distance and return the top ``k`` ids per query."""
    query_vectors = arrays.lists_to_matrix(queries["vector"])
    query_ids = queries["vec_id"].to_numpy()
    beams = graph.nearest(query_vectors, max(beam, k + 1))
    distances = [
        np.linalg.norm(points.take(idx, 0, mode="clip") - query_vectors, axis=1)
        for idx in beams.T
    ]
    query_idx, beam_idx = np.nonzero(beams < graph.size)
    node_ids = beams[query_idx, beam_idx]
    scores = np.array(distances)[beam_idx, query_idx]

    # A node's ids are sorted and tie on distance: keep the first k, plus one for a self-match.
    all_ids, offsets = node_vec_ids
    counts = np.minimum(np.diff(offsets)[node_ids], k + 1)
    query_idx = np.repeat(query_idx, counts)
    scores = np.repeat(scores, counts)
    vec_ids = all_ids[arrays.ranges(offsets[node_ids], counts)]
    order = np.lexsort([vec_ids, scores, query_idx])
    order = order[vec_ids[order] != query_ids[query_idx[order]]]
    top_k = order[arrays.ranges(0, np.bincount(query_idx[order])) < k]
    return pa.table(
        [query_ids[query_idx[top_k]], vec_ids[top_k], scores[top_k]],
        schema=_RESULT_SCHEMA,
    )
