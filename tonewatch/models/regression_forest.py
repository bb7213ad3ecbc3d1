"""A random forest regressor whose training cost is linear in the row count at any tree depth.

In MLlib's random forest, every task aggregates every feature for every node, and one object per
node is collected. Deep trees have millions of nodes. This implementation uses distributed
aggregation only for large nodes. The rows of a smaller node are shuffled to a single task, which
grows the whole subtree. Trees that reach a node through the same splits share one copy of its rows.
"""

from __future__ import annotations

import math
import sys
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import cached_property
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.ml import Model
from pyspark.ml.util import (
    DefaultParamsReader,
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    arrays_zip,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    forall,
    get,
    inline,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    transform,
    unwrap_udt,
    when,
    xxhash64,
)

from tonewatch.session import create_local_dataframe
from tonewatch.sources.storage import cached, materialize

# Quantile bins per feature, and the approximate sample size used to compute them.
BINS = 32
VALUES_PER_FEATURE = 10_000

# Per-task limits: rows in a locally grown node, trees per branch, and rows aggregated.
BRANCH_ROWS = 100_000
BRANCH_TREES = 13
PARTITION_ROWS = 400_000
MIN_PARTITIONS = 24

# Maximum fraction of a subtree's rows that stay in the working arrays after reaching a leaf.
MAX_IDLE_SHARE = 0.1

BRANCHES_SCHEMA = (
    "path array<int>, first_tree int, roots int, cuts array<int>, means array<double>"
)
LEAF, NO_CUT = -1, -2
POISSON_LOOKUP = np.searchsorted(
    np.cumsum([math.exp(-1) / math.factorial(k) for k in range(10)]),
    np.arange(2**16) / 2**16,
).astype(np.uint8)

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class Branch(NamedTuple):
    """A node shared by a set of trees. Its path holds `split_id` if passed, else `~split_id`."""

    path: tuple[int, ...]
    trees: tuple[int, ...]


class SplitPoints(NamedTuple):
    """All candidate splits, sorted by `side` (feature and sign), then by descending magnitude.

    A value passes the splits between itself and 0, so zeros pass none and rows stay sparse. Rows
    are binned into `marks`: a matrix with one column per row, holding the ID of the first split
    each value passes. Marks are shuffled and read at every level, so they use 16 bits when all
    split IDs fit.
    """

    side: np.ndarray
    distance: np.ndarray
    further_out: np.ndarray

    @classmethod
    def of(cls, points_df: DataFrame) -> SplitPoints:
        """Build the split points from a DataFrame of `feature` and `value`."""
        feature, value = (column.to_numpy() for column in points_df.toArrow().columns)
        side = 2.0 * feature + (value > 0)
        order = np.lexsort([-abs(value), side])
        side = np.append(side[order], np.inf)
        rank_in_side = np.arange(len(side)) - np.searchsorted(side, side)
        dtype = np.uint16 if len(side) - NO_CUT < 2**15 else np.uint32
        return cls(side, np.append(abs(value[order]), 0), rank_in_side.astype(dtype))

    @property
    def mark_type(self) -> np.dtype:
        """The signed integer dtype that holds a split ID or the difference of two."""
        return np.dtype(f"i{self.further_out.itemsize}")

    def marks(self, vectors: pa.StructArray) -> np.ndarray:
        """Bin a batch of `_vector_entries` structs into a `marks` matrix."""
        lengths = vectors.field("value").value_lengths().to_numpy()
        feature, value = (
            vectors.field(name).flatten().to_numpy() for name in ("feature", "value")
        )
        side = 2.0 * feature + (value > 0)
        # Complex numbers sort by their real part first, so they act as a composite sort key.
        search_keys = side - 1j * np.nan_to_num(abs(value))
        first_split = np.searchsorted(self.side - 1j * self.distance, search_keys)
        marks = np.full((lengths.max(initial=1), len(lengths)), NO_CUT, self.mark_type)
        has_entry = np.arange(len(marks)) < lengths[:, None]
        marks.T[has_entry] = np.where(
            self.side[first_split] == side, first_split, NO_CUT
        )
        return marks

    def passed(self, marks: np.ndarray, split_id: np.ndarray | int) -> np.ndarray:
        """Return a mask of the rows that pass their split. Always false for `LEAF`."""
        offsets = (np.asarray(split_id, marks.dtype) - marks).view(
            self.further_out.dtype
        )
        return offsets.min(axis=0) <= self.further_out.take(split_id)

    def follow(self, marks: np.ndarray, paths: Iterable[tuple]) -> Iterator[np.ndarray]:
        """Yield the row indices for each path, reusing any prefix shared with the previous path."""
        stack, prev_path = [np.arange(marks.shape[1])], ()
        for path in paths:
            while path[: len(stack) - 1] != prev_path[: len(stack) - 1]:
                stack.pop()
            for step in path[len(stack) - 1 :]:
                passed = self.passed(marks.take(stack[-1], axis=1), max(step, ~step))
                stack.append(stack[-1].compress(passed == (step >= 0)))
            prev_path = path
            yield stack[-1]


class RegressionForest(Model, MLReadable, MLWritable):
    """An MLlib model that reads `features` and adds the mean `prediction` across trees.

    Each row of `branches` stores the subtrees below one path in level order, starting from their
    `roots`. Each split node has two children on the next level; rows that pass go to the second.
    """

    def __init__(
        self,
        points: DataFrame,
        branches: DataFrame,
        trees: int,
        min_label: float,
        max_label: float,
    ) -> None:
        super().__init__()
        self.points, self.branches = points, branches
        self.trees = trees
        self.lowest = min_label
        self.highest = max_label

    def write(self) -> MLWriter:
        """Return a writer that saves the `points` and `branches` tables."""
        return _RegressionForestWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        """Return a reader for models saved with `write`."""
        return _RegressionForestReader()

    @cached_property
    def _shared(self) -> Broadcast:
        """The broadcast model, at 12 bytes per node. Depth and tree count bound its size."""
        model_data = tuple(SplitPoints.of(self.points)), self.branches.toArrow()
        return self.branches.sparkSession.sparkContext.broadcast(model_data)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        model_bc = self._shared
        trees = self.trees
        min_label = self.lowest
        max_label = self.highest

        @arrow_udf("double")
        def predict_batch(vectors: pa.Array) -> pa.Array:
            splits = SplitPoints(*model_bc.value[0])
            branches = model_bc.value[1]
            marks = splits.marks(vectors)
            sums = np.zeros(len(vectors))
            paths = list(map(tuple, branches["path"].to_pylist()))
            # Sort the branches to make the floating-point summation order deterministic.
            order = sorted(
                zip(paths, branches["first_tree"].to_pylist(), range(len(paths)))
            )
            for (*_, branch_id), row_ids in zip(
                order, splits.follow(marks, sorted(paths))
            ):
                if len(row_ids):
                    split_ids, means = (
                        branches[c][branch_id].values.to_numpy()
                        for c in ("cuts", "means")
                    )
                    num_roots = branches["roots"][branch_id].as_py()
                    sums[row_ids] += sum(
                        means[
                            _find_leaves(
                                splits,
                                marks.take(row_ids, axis=1),
                                num_roots,
                                split_ids,
                            )
                        ]
                    )
            return pa.array((sums / trees).clip(min_label, max_label))

        return dataset.withColumn("prediction", predict_batch(_vector_entries()))


class _RegressionForestWriter(MLWriter):
    def __init__(self, forest: RegressionForest) -> None:
        super().__init__()
        self.forest = forest

    def saveImpl(self, path: str) -> None:
        metadata = {
            "figures": [self.forest.trees, self.forest.lowest, self.forest.highest]
        }
        DefaultParamsWriter.saveMetadata(self.forest, path, self.sparkSession, metadata)
        self.forest.points.write.parquet(f"{path}/points")
        self.forest.branches.write.parquet(f"{path}/branches")


class _RegressionForestReader(MLReader):
    def load(self, path: str) -> RegressionForest:
        model_args = DefaultParamsReader.loadMetadata(path, self.sparkSession)[
            "figures"
        ]
        tables = map(
            self.sparkSession.read.parquet, (f"{path}/points", f"{path}/branches")
        )
        return RegressionForest(*tables, *model_args)


def grow_forest(
    rows: DataFrame, trees: int, depth: int, seed: int, min_leaf_rows: int = 1
) -> RegressionForest:
    """Fit a forest on `key`, `features` and `label`, minimising squared error over all features.

    Each tree samples each row a Poisson(1) number of times. A row hash determines the sampling
    and the summation order, so a seed gives the same forest on any cluster and any partitioning.
    """
    rows = rows.select(
        "key", col("label").cast("double"), _vector_entries().alias("entries")
    )
    rows = rows.select(
        xxhash64(lit(seed), *rows.columns).alias("hash"), "label", "entries"
    )
    values = array_append("entries.value", col("label"))
    is_finite = forall(values, lambda x: F.abs(x) < math.inf)
    row_count, valid_count, min_label, max_label = rows.agg(
        F.count("*"), count_if(is_finite), F.min("label"), F.max("label")
    ).first()
    if not row_count or valid_count < row_count:
        raise ValueError(
            f"A forest needs finite labels and features; {valid_count} of {row_count} rows fit"
        )
    points_df = materialize(_compute_split_points(rows))
    splits = SplitPoints.of(points_df)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            arrays = batch["hash"], batch["label"], splits.marks(batch["entries"])
            packed = [[np.asarray(array).tobytes()] for array in arrays]
            yield pa.record_batch(packed, ["hashes", "labels", "marks"])

    num_partitions = max(MIN_PARTITIONS, math.ceil(row_count / PARTITION_ROWS))
    partitioned_df = rows.repartition(num_partitions, "hash").sortWithinPartitions(
        "hash"
    )
    with cached(
        partitioned_df.mapInArrow(
            encode_batches, "hashes binary, labels binary, marks binary"
        )
    ) as blocks:
        small_branches, leaves = _grow_top_levels(
            blocks, splits, row_count, trees, depth, min_leaf_rows
        )
        subtrees_df = _grow_branches(
            blocks, splits, small_branches, depth, min_leaf_rows
        )
        branches_df = materialize(
            subtrees_df.union(
                create_local_dataframe(rows.sparkSession, leaves, BRANCHES_SCHEMA)
            )
        )
    return RegressionForest(points_df, branches_df, trees, min_label, max_label)


def _compute_split_points(rows: DataFrame) -> DataFrame:
    """Return the non-zero values of every feature, however rare, or their quantiles if many."""
    entries_df = rows.select(
        "hash", inline(arrays_zip("entries.feature", "entries.value"))
    )
    entries_df = entries_df.toDF("hash", "feature", "value").filter(col("value") != 0)
    counted_df = entries_df.join(
        broadcast(entries_df.groupBy("feature").count()), "feature"
    )
    sampled_df = counted_df.filter(pmod("hash", "count") < VALUES_PER_FEATURE)
    values_df = sampled_df.groupBy("feature").agg(
        sort_array(collect_list("value")).alias("all")
    )
    bin_ids = sequence(lit(0), lit(BINS))
    last_index = F.size("all") - 1
    quantiles = transform(
        bin_ids, lambda i: get("all", (last_index * i / BINS).cast("int"))
    )
    points = when(F.size(array_distinct("all")) > BINS, quantiles).otherwise(col("all"))
    return values_df.select("feature", explode(array_distinct(points)).alias("value"))


def _grow_top_levels(
    blocks: DataFrame,
    splits: SplitPoints,
    size: int,
    trees: int,
    depth: int,
    min_leaf_rows: int,
) -> tuple[list[Branch], list[tuple]]:
    """Split large nodes level by level. Return the remaining small branches and large leaves."""
    nodes, small_nodes, leaves = [((), tree, size) for tree in range(trees)], [], []
    while True:
        small_nodes += [
            (path, tree) for path, tree, count in nodes if count <= BRANCH_ROWS
        ]
        large_branches = _group_into_branches(
            (path, tree) for path, tree, count in nodes if count > BRANCH_ROWS
        )
        if not large_branches:
            return _group_into_branches(small_nodes), leaves
        nodes = []
        for branch_id, tree, split_id, count, pass_count, mean in _splits(
            blocks, splits, large_branches, min_leaf_rows
        ):
            path = large_branches[branch_id].path
            if split_id == LEAF or len(path) == depth:
                leaves.append((path, tree, 1, [LEAF], [mean]))
            else:
                nodes += [
                    ((*path, ~split_id), tree, count - pass_count),
                    ((*path, split_id), tree, pass_count),
                ]


def _group_into_branches(nodes: Iterable[tuple[tuple, int]]) -> list[Branch]:
    """Group (path, tree) nodes that cover the same rows into branches."""
    nodes_by_splits = defaultdict(list)
    for path, tree in sorted(nodes):
        nodes_by_splits[tuple(sorted(path))].append((path, tree))
    return [
        Branch(group[0][0], trees)
        for group in nodes_by_splits.values()
        for trees in batched((tree for _, tree in group), BRANCH_TREES)
    ]


def _splits(
    blocks: DataFrame, splits: SplitPoints, branches: list[Branch], min_leaf_rows: int
) -> list:
    """Return the best split, sample count, passing count and mean label per branch and tree."""

    def build_partial_histograms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for branch_id, hashes, labels, marks in _rows_by_branch(
            batches, splits, branches
        ):
            histograms = []
            for tree_index, tree in enumerate(branches[branch_id].trees):
                sample_counts = _bootstrap_counts(hashes, tree)
                keys, counts, sums = _build_histogram(
                    marks,
                    -NO_CUT,
                    _histogram_stride(splits),
                    _pack_weights(sample_counts, labels),
                )
                node_totals = (
                    [LEAF - NO_CUT],
                    [sample_counts.sum()],
                    [(sample_counts * labels).sum()],
                )
                histograms.append(np.hstack([node_totals, [keys, counts, sums]]))
                histograms[-1][0] += tree_index * _histogram_stride(splits)
            packed = np.hstack(histograms).tobytes()
            yield pa.record_batch(
                {"branch": [branch_id], "order": hashes[:1], "tallies": [packed]}
            )

    def select_splits(partials: pa.Table) -> pa.Table:
        branch_id = partials["branch"][0].as_py()
        packed = partials.sort_by("order")["tallies"].to_pylist()
        trees = branches[branch_id].trees
        keys, counts, sums = np.hstack(
            [np.frombuffer(part).reshape(3, -1) for part in packed]
        )
        histogram = _build_histogram(
            keys.astype(np.int64)[None],
            0,
            len(trees) * _histogram_stride(splits),
            counts + 1j * sums,
        )
        counts, sums = (
            stat[histogram[0] % _histogram_stride(splits) == LEAF - NO_CUT]
            for stat in histogram[1:]
        )
        best_splits, pass_counts = _find_best_splits(
            splits, histogram, counts, sums / counts, min_leaf_rows
        )
        columns = [
            [branch_id] * len(trees),
            list(trees),
            best_splits,
            counts,
            pass_counts,
            sums / counts,
        ]
        return pa.table(columns, ["branch", "tree", "cut", "rows", "passing", "mean"])

    partials_df = blocks.mapInArrow(
        build_partial_histograms, "branch bigint, order bigint, tallies binary"
    )
    schema = (
        "branch bigint, tree bigint, cut int, rows double, passing double, mean double"
    )
    return partials_df.groupBy("branch").applyInArrow(select_splits, schema).collect()


def _grow_branches(
    blocks: DataFrame,
    splits: SplitPoints,
    branches: list[Branch],
    depth: int,
    min_leaf_rows: int,
) -> DataFrame:
    """Shuffle each branch's rows to one task and grow its subtrees locally."""

    def pack_by_branch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for branch_id, *arrays in _rows_by_branch(batches, splits, branches):
            packed = [[array.tobytes()] for array in arrays]
            yield pa.record_batch(
                [[branch_id], *packed], ["branch", "hashes", "labels", "marks"]
            )

    def grow_branch(branch_blocks: pa.Table) -> pa.Table:
        path, trees = branches[branch_blocks["branch"][0].as_py()]
        hashes, labels, marks = _unpack(
            branch_blocks.sort_by("hashes").to_batches(), splits
        )
        levels = [[] for _ in range(len(path), depth + 1)]
        for tree in trees:
            sample_counts = _bootstrap_counts(hashes, tree)
            # With very few rows the bootstrap sample can be empty; if so, use each row once.
            sample_counts += not sample_counts.any()
            subtree = _grow_subtree(
                splits, marks, labels, sample_counts, len(levels) - 1, min_leaf_rows
            )
            for level, nodes in zip(levels, subtree):
                level.append(nodes)
        split_ids, means = map(
            np.concatenate, zip(*(nodes for level in levels for nodes in level))
        )
        columns = [
            [np.int32(path)],
            np.int32(trees[:1]),
            np.int32([len(trees)]),
            [split_ids],
            [means],
        ]
        return pa.table(columns, ["path", "first_tree", "roots", "cuts", "means"])

    # Set the partition count explicitly: growing trees costs far more per byte than Spark expects.
    num_partitions = max(
        blocks.sparkSession.sparkContext.defaultParallelism, len(branches) // 4
    )
    packed_df = blocks.mapInArrow(
        pack_by_branch, "branch bigint, hashes binary, labels binary, marks binary"
    )
    return (
        packed_df.repartition(num_partitions, "branch")
        .groupBy("branch")
        .applyInArrow(grow_branch, BRANCHES_SCHEMA)
    )


def _rows_by_branch(
    batches: Iterator[pa.RecordBatch], splits: SplitPoints, branches: list[Branch]
) -> Iterator[tuple]:
    """Yield (branch ID, hashes, labels, marks) for each branch with rows in this partition."""
    if blocks := list(batches):
        hashes, labels, marks = _unpack(blocks, splits)
        for branch_id, row_ids in enumerate(
            splits.follow(marks, (branch.path for branch in branches))
        ):
            if len(row_ids):
                yield branch_id, hashes[row_ids], labels[row_ids], marks.take(
                    row_ids, axis=1
                )


def _unpack(
    batches: list[pa.RecordBatch], splits: SplitPoints
) -> tuple[np.ndarray, ...]:
    """Deserialise row blocks into concatenated hashes, labels and marks."""
    blocks = [block for batch in batches for block in batch.to_pylist()]
    hashes = [np.frombuffer(block["hashes"], np.int64) for block in blocks]
    labels = [np.frombuffer(block["labels"]) for block in blocks]
    marks = [np.frombuffer(block["marks"], splits.mark_type) for block in blocks]
    marks = [
        flat.reshape(-1, len(block_hashes)) for flat, block_hashes in zip(marks, hashes)
    ]
    max_len = max(map(len, marks))
    padded = [
        np.pad(m, [(0, max_len - len(m)), (0, 0)], constant_values=NO_CUT)
        for m in marks
    ]
    return np.hstack(hashes), np.hstack(labels), np.hstack(padded)


def _grow_subtree(
    splits: SplitPoints,
    marks: np.ndarray,
    labels: np.ndarray,
    sample_counts: np.ndarray,
    depth: int,
    min_leaf_rows: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Grow a subtree, yielding the split IDs and mean labels of the nodes at each level.

    Rows that have reached a leaf are assigned to a sentinel node after the last real one. They
    are dropped once copying the active rows is cheaper than aggregating the inactive ones.
    """
    node_ids, num_nodes, weights = (
        (sample_counts == 0).astype(np.int64),
        1,
        _pack_weights(sample_counts, labels),
    )
    for level in range(depth + 1):
        if np.count_nonzero(node_ids == num_nodes) > MAX_IDLE_SHARE * len(node_ids):
            active_rows = np.flatnonzero(node_ids < num_nodes)
            node_ids, weights, marks = (
                array.take(active_rows, axis=-1) for array in (node_ids, weights, marks)
            )
        totals = np.zeros(num_nodes + 1, complex)
        np.add.at(totals, node_ids, weights)
        counts = totals.real[:num_nodes]
        means = totals.imag[:num_nodes] / counts
        best_splits = np.full(num_nodes, LEAF, np.int32)
        if level < depth:
            stride = _histogram_stride(splits)
            histogram = _build_histogram(
                marks, node_ids * stride - NO_CUT, (num_nodes + 1) * stride, weights
            )
            end = np.searchsorted(histogram[0], num_nodes * stride)
            best_splits, _ = _find_best_splits(
                splits,
                tuple(part[:end] for part in histogram),
                counts,
                means,
                min_leaf_rows,
            )
        yield best_splits, means
        split_ids = np.append(best_splits, LEAF)
        is_split = split_ids != LEAF
        if not (num_nodes := 2 * np.count_nonzero(is_split)):
            return
        first_child = np.where(is_split, 2 * np.cumsum(is_split) - 2, num_nodes)
        node_ids = first_child.take(node_ids) + splits.passed(
            marks, split_ids.take(node_ids)
        )


def _pack_weights(sample_counts: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Pack each row's sample count and weighted label as a complex number to sum both at once."""
    return (
        np.column_stack([sample_counts, sample_counts * labels]).view(complex).ravel()
    )


def _build_histogram(
    marks: np.ndarray, offsets: np.ndarray | int, num_keys: int, weights: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the non-empty keys `marks + offsets` with their sample counts and label sums.

    Keys are less than `num_keys`. They are computed one matrix row at a time to stay in CPU cache.
    """
    unique_keys = None
    key_rows = (np.add(row, offsets, dtype=np.int64) for row in marks)
    if num_keys > 8 * marks.size:
        unique_keys, inverse = np.unique(np.hstack(list(key_rows)), return_inverse=True)
        num_keys = len(unique_keys)
        key_rows = inverse.reshape(marks.shape)
    totals = np.zeros(num_keys, complex)
    for row in key_rows:
        np.add.at(totals, row, weights)
    non_empty = np.flatnonzero(totals.real > 0)
    totals = totals.take(non_empty)
    return (
        non_empty if unique_keys is None else unique_keys[non_empty],
        totals.real,
        totals.imag,
    )


def _find_best_splits(
    splits: SplitPoints,
    histogram: tuple,
    rows: np.ndarray,
    means: np.ndarray,
    min_leaf_rows: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's best split by squared error (`LEAF` if none) and its passing count."""
    node_ids = histogram[0] // _histogram_stride(splits)
    split_ids = histogram[0] - node_ids * _histogram_stride(splits) + NO_CUT
    valid = np.flatnonzero(split_ids >= 0)
    node_ids = node_ids[valid]
    split_ids = split_ids[valid]
    counts = histogram[1][valid]
    sums = histogram[2][valid]
    side_starts = np.flatnonzero(
        np.diff(histogram[0][valid] - splits.further_out[split_ids], prepend=-1) != 0
    )
    side_lengths = np.diff(side_starts, append=len(split_ids))
    node_counts = rows[node_ids]
    node_means = means[node_ids]

    def cumsum_by_side(values: np.ndarray) -> np.ndarray:
        cumulative = np.cumsum(values)
        return cumulative - (cumulative[side_starts] - values[side_starts]).repeat(
            side_lengths
        )

    pass_counts = cumsum_by_side(counts)
    residual_sums = cumsum_by_side(sums - counts * node_means)
    gains = residual_sums**2 / np.maximum(pass_counts * (node_counts - pass_counts), 1)
    exceeds_tolerance = abs(residual_sums) > 1e-13 * pass_counts * abs(node_means)
    gains *= exceeds_tolerance & (
        np.minimum(pass_counts, node_counts - pass_counts) >= min_leaf_rows
    )
    max_gains, best_pass_counts = np.zeros((2, len(rows)))
    np.maximum.at(max_gains, node_ids, gains)
    tied = np.flatnonzero((gains > 0) & (gains == max_gains[node_ids]))
    selected = tied[np.diff(node_ids[tied], prepend=-1) > 0]
    best_splits = np.full(len(rows), LEAF, np.int32)
    best_splits[node_ids[selected]], best_pass_counts[node_ids[selected]] = (
        split_ids[selected],
        pass_counts[selected],
    )
    return best_splits, best_pass_counts


def _find_leaves(
    splits: SplitPoints, marks: np.ndarray, num_roots: int, asked: np.ndarray
) -> np.ndarray:
    """Return leaf indices with shape (subtrees, rows). `asked` holds each node's split ID."""
    is_split = asked != LEAF
    first_child = np.where(
        is_split, num_roots + 2 * np.cumsum(is_split) - 2, np.arange(len(asked))
    )
    node_ids = np.arange(num_roots)[:, None].repeat(marks.shape[1], axis=1)
    while (split_ids := asked.take(node_ids)).max() != LEAF:
        node_ids = first_child.take(node_ids) + splits.passed(marks[:, None], split_ids)
    return node_ids


def _histogram_stride(splits: SplitPoints) -> int:
    """Return the number of histogram keys per node. Each node's first key is for `NO_CUT`."""
    return len(splits.side) - NO_CUT


def _bootstrap_counts(hashes: np.ndarray, tree: int) -> np.ndarray:
    """Derive a tree's bootstrap counts from row hashes, so they do not depend on partitioning."""
    multiplier = np.uint64(pow(0x9E3779B97F4A7C15, tree + 1, 2**64))
    buckets = (hashes.view(np.uint64) * multiplier) >> 48
    return POISSON_LOOKUP.take(buckets.view(np.int64)).astype(np.float64)


def _vector_entries() -> Column:
    """Unpack the sparse or dense `features` vector into `feature` and `value` arrays."""
    vector = unwrap_udt("features")
    indices = coalesce(vector["indices"], transform(vector["values"], lambda _, i: i))
    return struct(indices.alias("feature"), vector["values"].alias("value"))
