"""Group duplicates into connected components, within a task or across a DataFrame."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from crossfoot.operators.graphs import connected_components
from crossfoot.operators.skew import join_lookup
from crossfoot.workspace import stage_and_release_shuffle


def find_roots(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Run union-find on edges ``src, dst`` and return the minimum node in each node's component."""
    parent = np.arange(num_nodes)
    while (needs_merge := src != dst).any():
        src, dst = src[needs_merge], dst[needs_merge]
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        src, dst = parent[src], parent[dst]
    return parent


def assign_component_ids(nodes_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Add each node's ``group``, and that group's minimum ``first_id`` as ``component_id``."""
    components_df = connected_components(edges_df).toDF("node", "group")
    labeled_df = stage_and_release_shuffle(
        nodes_df.join(components_df.hint("merge"), "node", "left")
    )
    connected_df = labeled_df.filter("group IS NOT NULL")
    component_ids_df = connected_df.groupBy("group").agg(
        F.min("first_id").alias("component_id")
    )
    singleton_columns = {"group": col("node"), "component_id": col("first_id")}
    singletons_df = labeled_df.filter("group IS NULL").withColumns(singleton_columns)
    return singletons_df.unionByName(
        join_lookup(connected_df, component_ids_df, ["group"])
    )
