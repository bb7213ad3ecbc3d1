"""A random forest over sparse term weights, trained level by level with Spark aggregations.

MLlib's forest densifies every row, which turns a review of 60 terms into 20 KB at 5,000
features. Here a node splits on whether a term's weight is above 0, so only the terms present in
a review are counted. For a bounded group of nodes, map tasks count classes per node and candidate
term, reduce tasks merge the counts and select the best splits, and only the splits are collected.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, lit, unwrap_udt, xxhash64

from tonewatch.sources.storage import cached

# Per-task memory limits: (node, term) pairs per pass and (row, term) flags per batch.
CELLS_PER_PASS = 2**23
MAX_FLAGS_PER_BATCH = 2**23
NODES_PER_PARCEL = 2048
# Every task emits counts for all active nodes, so use as few partitions as this limit allows.
ROWS_PER_TASK = 250_000

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class ForestNodes(NamedTuple):
    """The nodes of all trees as parallel arrays, with the roots first.

    A review is routed to `child` if it lacks the node's `term`, and to `child + 1` otherwise.
    A leaf is its own child, with term -1. `rows` and `positives` are bootstrap-weighted counts.
    """

    tree: np.ndarray
    term: np.ndarray
    child: np.ndarray
    rows: np.ndarray
    positives: np.ndarray


def grow_forest(
    examples: DataFrame,
    width: int,
    trees: int,
    depth: int,
    seed: int,
    min_leaf_rows: int = 1,
    size: int | None = None,
) -> ForestNodes:
    """Fit a forest on rows with a unique `key`, a 0/1 `label` and `width` sparse `features`.

    Each tree samples each row a Poisson(1) number of times. At each level, the terms are randomly
    divided into feature subsets of about sqrt(width) terms. Each node samples one subset and picks
    its best split by Gini impurity. A node with no valid split resamples at the next level.
    If the row count is passed as `size`, the input is first repartitioned evenly based on it.
    """
    examples = examples.select(
        xxhash64(lit(seed), "key").alias("hash"),
        col("label").cast("bigint"),
        _term_ids().alias("terms"),
    )
    if size is not None:
        cores = examples.sparkSession.sparkContext.defaultParallelism
        examples = examples.repartition(cores * math.ceil(size / ROWS_PER_TASK / cores))
    rng = np.random.default_rng(seed)
    num_subsets = width // math.isqrt(width)
    with cached(examples):
        nodes = _init_roots(examples, trees)
        for _ in range(depth):
            impure = (0 < nodes.positives) & (nodes.positives < nodes.rows)
            active_nodes = np.flatnonzero(
                (nodes.term < 0) & impure & (nodes.rows >= 2 * min_leaf_rows)
            )
            # Term IDs >= `width` pad the subsets to equal size and never occur in a row.
            subsets = rng.permutation(num_subsets * -(-width // num_subsets)).reshape(
                num_subsets, -1
            )
            assignments = np.column_stack(
                [active_nodes, rng.integers(num_subsets, size=len(active_nodes))]
            )
            # A pass traverses only its group's trees, so each is traversed about once per level.
            assignments = assignments[
                np.argsort(nodes.tree[active_nodes], kind="stable")
            ]
            step = max(1, CELLS_PER_PASS // subsets.shape[1])
            groups = (
                assignments[start : start + step]
                for start in range(0, len(assignments), step)
            )
            if splits := [
                _splits(examples, nodes, group, subsets, min_leaf_rows)
                for group in groups
            ]:
                nodes = _apply_splits(nodes, pa.concat_tables(splits).sort_by("node"))
    return nodes


def predict_positive_probability(
    spark: SparkSession, nodes: ForestNodes, width: int
) -> Column:
    """Return the positive-class fraction of the leaf for `features`, averaged over all trees."""
    nodes_bc = spark.sparkContext.broadcast(tuple(nodes))

    @arrow_udf("double")
    def predict_proba(terms: pa.Array) -> pa.Array:
        forest = ForestNodes(*nodes_bc.value)
        probabilities = forest.positives / np.maximum(forest.rows, 1)
        shape = len(terms), forest.tree.max() + 1
        leaves = _find_leaves(
            _pack_transitions(forest), terms, width, *np.indices(shape).reshape(2, -1)
        )
        return pa.array(probabilities[leaves].reshape(shape).mean(axis=1))

    return predict_proba(_term_ids())


def _init_roots(examples: DataFrame, trees: int) -> ForestNodes:
    """Initialize each tree as a single leaf holding its whole bootstrap sample."""

    def count_samples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            weights = _bootstrap_counts(batch["hash"], trees)
            labels = batch["label"].to_numpy()
            totals = {
                "tree": np.arange(trees),
                "rows": weights.sum(0),
                "positives": labels @ weights,
            }
            yield pa.record_batch(totals)

    counts = examples.mapInArrow(
        count_samples, "tree bigint, rows bigint, positives bigint"
    )
    totals = sorted(counts.groupBy("tree").sum("rows", "positives").collect())
    tree, rows, positives = np.array(totals).T
    return ForestNodes(tree, np.full(trees, -1), tree, rows, positives)


def _splits(
    examples: DataFrame,
    nodes: ForestNodes,
    group: np.ndarray,
    deal: np.ndarray,
    min_leaf_rows: int,
) -> pa.Table:
    """Find the best valid split, if any, for each (node, subset ID) pair in `group`.

    `deal` holds one feature subset per row. The returned `rows` and `positives` count the
    bootstrap samples that contain the split term.
    """
    state_bc = examples.sparkSession.sparkContext.broadcast((tuple(nodes), group))

    def count_classes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forest, (active_nodes, subset_ids) = (
            ForestNodes(*state_bc.value[0]),
            state_bc.value[1].T,
        )
        slots = np.full(len(forest.tree), -1)
        slots[active_nodes] = np.arange(len(active_nodes))
        counts = np.zeros((len(active_nodes), deal.shape[1], 2), np.int32)
        transitions, (first_tree, last_tree) = (
            _pack_transitions(forest),
            forest.tree[active_nodes[[0, -1]]],
        )
        for batch in batches:
            weights = _bootstrap_counts(batch["hash"], last_tree + 1, first_tree)
            sampled = np.flatnonzero(weights > 0)
            row = sampled // weights.shape[1]
            tree = sampled - row * weights.shape[1] + first_tree
            slot = slots.take(
                _find_leaves(transitions, batch["terms"], deal.size, row, tree)
            )
            pair_idx, term_pos = _match_feature_subsets(
                batch["terms"], deal, row, subset_ids.take(slot)
            )
            is_active = slot[pair_idx] >= 0
            pair_idx = pair_idx[is_active]
            term_pos = term_pos[is_active]
            label = batch["label"].to_numpy()[row[pair_idx]]
            cells = (slot[pair_idx] * deal.shape[1] + term_pos) * 2 + label
            np.add.at(counts.ravel(), cells, weights.take(sampled[pair_idx]))
        chunk_starts = range(0, len(counts), NODES_PER_PARCEL)
        chunks = [
            counts[start : start + NODES_PER_PARCEL].tobytes() for start in chunk_starts
        ]
        yield pa.record_batch({"first": chunk_starts, "counts": chunks})

    def select_best_splits(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.int64(0)
        for batch in batches:
            start = batch["first"][0].as_py()
            counts = sum(
                (np.frombuffer(c.as_buffer(), np.int32) for c in batch["counts"]),
                counts,
            )
        forest = ForestNodes(*state_bc.value[0])
        node, subset_ids = state_bc.value[1][start : start + NODES_PER_PARCEL].T
        counts = counts.reshape(len(node), -1, 2)
        rows = counts[..., 0] + counts[..., 1]
        positives = counts[..., 1]
        child_rows = np.array([rows, forest.rows[node, None] - rows])
        child_positives = np.array(
            [positives, forest.positives[node, None] - positives]
        )
        impurity = (
            child_positives * (1 - child_positives / np.maximum(child_rows, 1))
        ).sum(axis=0)
        impurity[child_rows.min(axis=0) < min_leaf_rows] = np.inf
        valid = np.flatnonzero(impurity.min(axis=1) < np.inf)
        best = impurity[valid].argmin(axis=1)
        splits = [
            node[valid],
            deal[subset_ids[valid], best],
            rows[valid, best],
            positives[valid, best],
        ]
        yield pa.record_batch(splits, ["node", "term", "rows", "positives"])

    try:
        grouped_counts = examples.mapInArrow(
            count_classes, "first bigint, counts binary"
        ).groupBy("first")
        schema = "node bigint, term bigint, rows bigint, positives bigint"
        return (
            grouped_counts.applyInArrow(select_best_splits, schema)
            .toArrow()
            .sort_by("node")
        )
    finally:
        state_bc.destroy()


def _apply_splits(nodes: ForestNodes, splits: pa.Table) -> ForestNodes:
    """Return a new forest with two leaves added under each split node."""
    parents, terms, rows, positives = (column.to_numpy() for column in splits.columns)
    children = len(nodes.tree) + np.arange(2 * len(parents))
    leaves = ForestNodes(
        nodes.tree[parents].repeat(2),
        np.full(len(children), -1),
        children,
        np.column_stack([nodes.rows[parents] - rows, rows]).ravel(),
        np.column_stack([nodes.positives[parents] - positives, positives]).ravel(),
    )
    forest = ForestNodes(*map(np.concatenate, zip(nodes, leaves)))
    forest.term[parents], forest.child[parents] = terms, children[::2]
    return forest


def _pack_transitions(nodes: ForestNodes) -> np.ndarray:
    """Pack each node's `child` and `term + 1` into one integer, for one memory read per step."""
    return nodes.child << 32 | nodes.term + 1


def _find_leaves(
    transitions: np.ndarray,
    terms: pa.ListArray,
    width: int,
    rows: np.ndarray,
    trees: np.ndarray,
) -> np.ndarray:
    """Return the leaf for each (row, tree) pair. The pairs must be sorted by row.

    Flag 0 is never set, so a leaf always transitions to itself.
    """
    leaves = trees.copy()
    step = min(128, 1 + MAX_FLAGS_PER_BATCH // width)
    for start in range(0, len(terms), step):
        batch = terms[start : start + step]
        pairs = slice(*rows.searchsorted([start, start + step]))
        offsets = np.arange(len(batch)) * (width + 1)
        flags = np.zeros(len(batch) * (width + 1), bool)
        flags[
            offsets.repeat(batch.value_lengths()) + batch.flatten().to_numpy() + 1
        ] = True
        node_ids = leaves[pairs]
        offsets = offsets.take(rows[pairs] - start)
        while (flag_idx := (packed := transitions.take(node_ids)) & 0xFFFFFFFF).max(
            initial=0
        ):
            np.add(packed >> 32, flags.take(flag_idx + offsets), out=node_ids)
    return leaves


def _match_feature_subsets(
    terms: pa.ListArray, deal: np.ndarray, rows: np.ndarray, subset_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return (pair index, position in subset) for each term shared by a (row, subset) pair."""
    row_ids = np.arange(len(terms)).repeat(terms.value_lengths())
    keys = np.sort(
        row_ids * deal.size + np.argsort(deal.ravel())[terms.flatten().to_numpy()]
    )
    buckets, positions = np.divmod(keys, deal.shape[1])
    offsets = np.cumsum(np.bincount(buckets + 1, minlength=len(terms) * len(deal) + 1))
    matches = pa.ListArray.from_arrays(offsets, positions).take(
        rows * len(deal) + subset_ids
    )
    return (
        np.arange(len(rows)).repeat(matches.value_lengths()),
        matches.flatten().to_numpy(),
    )


def _bootstrap_counts(hashes: pa.Array, trees: int, first_tree: int = 0) -> np.ndarray:
    """Derive sample counts per (row, tree) from row hashes, so partitioning cannot affect them."""
    multipliers = (
        np.random.default_rng(0).integers(2**63, size=trees, dtype=np.uint64) * 2 + 1
    )
    cdf = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(10)])
    inverse_cdf = np.searchsorted(cdf, np.arange(2**16) / 2**16).astype(np.int32)
    buckets = (
        hashes.to_numpy().view(np.uint64)[:, None] * multipliers[first_tree:]
    ) >> 48
    return inverse_cdf.take(buckets.view(np.int64))


def _term_ids() -> Column:
    return unwrap_udt("features")["indices"]
