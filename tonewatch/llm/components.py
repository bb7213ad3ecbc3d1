"""Distributed connected components for graphs with 64-bit integer node ids."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    greatest,
    least,
    lit,
    pmod,
    xxhash64,
)

from tonewatch.llm.batches import Batches
from tonewatch.sources.storage import materialize

EDGE_SCHEMA = "node long, parent long"
MAX_BUFFERED_EDGES = 1_000_000
NUM_SALTS = 256


class DisjointSetForest:
    """Buffers edges within a task and contracts them to one per node, to its component's minimum.

    The result is independent of edge order, so task retries are deterministic.
    """

    def __init__(self):
        self._links = [np.empty((2, 0), np.int64)]
        self._new_links = 0

    def add(self, left: np.ndarray, right: np.ndarray) -> None:
        """Add an edge between each node in `left` and the corresponding node in `right`."""
        self._links.append(np.stack([left, right]))
        self._new_links += len(left)
        if self._new_links > MAX_BUFFERED_EDGES:
            self._links, self._new_links = [self.stars()], 0

    def stars(self) -> np.ndarray:
        """Return a 2 x N array of non-root nodes and their roots (each component's minimum)."""
        nodes, edges = np.unique(
            np.concatenate(self._links, axis=1).ravel(), return_inverse=True
        )
        edges = edges.reshape(2, -1)
        roots = np.arange(len(nodes))
        while edges.size:
            np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
            while not np.array_equal(roots, roots[roots]):
                roots = roots[roots]
            edges = roots[edges]
            edges = edges[:, edges[0] != edges[1]]
        return np.stack([nodes, nodes[roots]])[:, roots != np.arange(len(nodes))]

    def batch(self) -> pa.RecordBatch:
        """Return the contracted edges as a record batch matching `EDGE_SCHEMA`."""
        return pa.record_batch(
            list(np.ascontiguousarray(self.stars())), ["node", "parent"]
        )


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each node of the (node, parent) edges with `root`, the minimum node in its component.

    Each iteration contracts edges within each partition, then repoints every edge to its parent's
    minimum parent (pointer jumping), which halves the tree depth. Edges are partitioned by their
    larger endpoint, so a root with many children does not skew one task. Only the join sees that
    skew, and adaptive query execution splits it. Each iteration is checkpointed.
    """
    edges_df = edges_df.select(
        greatest("node", "parent").alias("node"),
        least("node", "parent").alias("parent"),
    )
    while True:
        partitioned_df = edges_df.repartition("node").sortWithinPartitions("node")
        edges_df = materialize(partitioned_df.mapInArrow(_contract_edges, EDGE_SCHEMA))
        parent_nodes_df = edges_df.select(
            col("parent").alias("node"), lit(None).alias("parent")
        )
        nodes_df = materialize(
            edges_df.unionByName(parent_nodes_df)
            .groupBy("node")
            .agg(
                F.min("parent").alias("lowest"),
                F.max("parent").alias("highest"),
                bool_or(col("parent").isNull()).alias("has_children"),
            )
        )
        min_parent = col("lowest")
        not_converged = min_parent.isNotNull() & (
            col("has_children") | (min_parent != col("highest"))
        )
        if nodes_df.filter(not_converged).isEmpty():
            return nodes_df.select("node", coalesce("lowest", "node").alias("root"))
        parent_lookup_df = nodes_df.select(col("node").alias("parent"), "lowest")
        edges_df = edges_df.join(parent_lookup_df, "parent").select(
            "node", coalesce("lowest", "parent").alias("parent")
        )


def label_components(first_ids_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Return a materialized (node, root, component_id) DataFrame of the connected nodes.

    `first_ids_df` has one (node, first_id) row per node, and `component_id` is the component's
    minimum `first_id`. Both the aggregation and the join back are salted to avoid skew.
    """
    salt = pmod(xxhash64("node"), lit(NUM_SALTS))
    members_df = (
        connected_components(edges_df)
        .join(first_ids_df, "node")
        .withColumn("salt", salt)
    )
    component_ids_df = (
        members_df.groupBy("root", "salt")
        .agg(F.min("first_id").alias("least"))
        .withColumn("component_id", F.min("least").over(Window.partitionBy("root")))
    )
    # Force a sort-merge join: broadcasting the members would put each component in a single task.
    labelled_df = members_df.join(component_ids_df.hint("merge"), ["root", "salt"])
    return materialize(labelled_df.select("node", "root", "component_id"))


def _contract_edges(batches: Batches) -> Batches:
    forest, edge_count = DisjointSetForest(), 0
    for batch in batches:
        forest.add(batch["node"].to_numpy(), batch["parent"].to_numpy())
        edge_count += len(batch)
        if edge_count > 4 * MAX_BUFFERED_EDGES:
            yield forest.batch()
            forest, edge_count = DisjointSetForest(), 0
    yield forest.batch()
