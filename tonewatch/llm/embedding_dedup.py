"""Exact near-duplicate detection for embeddings, using a subspace pigeonhole join.

Identical vectors are deduplicated first. Each low-dimensional block of the rotated vectors is
partitioned into balanced cells, and a vector is routed to its home cell and to every cell within
the block's distance budget. Oversized cells are split into tiles of bounded size. Each tile runs
the range join, verifies candidates by exact cosine similarity and counts a link only if no earlier
block also finds it. Tiles return link counts and a spanning forest, never the pairs themselves.
The result has no false positives or false negatives.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    size,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import FloatType

from tonewatch.functions.columns import named, require_columns
from tonewatch.llm import batches
from tonewatch.llm.batches import Batches
from tonewatch.llm.components import DisjointSetForest, label_components
from tonewatch.llm.subspaces import (
    Subspaces,
    route_to_cells,
    build_kd_tree,
    normalize_rows,
)
from tonewatch.llm.vectors import sample_matrix, is_valid_vector
from tonewatch.sources.storage import materialize

COSINE_THRESHOLD = 0.95
BLOCK_DIMS = 8
# Larger tiles reduce vector replication. This many values take 32 MB as doubles.
TILE_VALUES = 2**22
SAMPLE_ROWS = 131_072
SAMPLES_PER_CELL = 32
ROUTING_BATCH_SIZE = 2048

ROUTED_SCHEMA = (
    "tile long, host boolean, guest boolean, resident boolean, node long, copies long"
)


def find_near_duplicate_vectors(
    vectors: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    threshold: float = COSINE_THRESHOLD,
    block_dims: int = BLOCK_DIMS,
    tile_rows: int | None = None,
    sample_rows: int = SAMPLE_ROWS,
    seed: int = 42,
) -> DataFrame:
    """Return the id, `n_links`, `component_id` and `kept` for each input row.

    Rows are linked if their double-precision cosine similarity is at least `threshold`. `n_links`
    counts the other rows linked directly, `component_id` is the smallest id in the connected
    component, and the row with that id is `kept`. Cell boundaries are fitted on a sample of up to
    `sample_rows`, and `tile_rows` defaults to a value derived from the vector dimension; neither
    affects the result.

    Vectors that are null, empty or zero, or contain a null or non-finite element, have no links.
    Shorter vectors are treated as zero-padded. Duplicate rows are all returned and link to each
    other. Rows with a null id can link but do not supply a component id. Empty input returns no
    rows, and other columns are ignored.
    """
    require_columns(vectors, id_column, vector_column)
    if not -1 <= threshold <= 1 or block_dims.bit_count() != 1:
        raise ValueError(
            "The threshold must be a cosine, and block_dims a power of two"
        )
    vector = named(vector_column)
    input_df = vectors.select(named(id_column).alias("id"), vector.alias("vector"))
    distinct_df = materialize(
        input_df.filter(is_valid_vector(col("vector")))
        .groupBy("vector")
        .agg(F.min("id").alias("first_id"), count("*").alias("copies"))
        .withColumn("node", monotonically_increasing_id())
    )
    num_vectors, width = distinct_df.agg(count("*"), F.max(size("vector"))).first()
    subspaces = Subspaces(width or 1, block_dims, threshold, seed)
    tile_rows = tile_rows or max(1, TILE_VALUES // subspaces.width)
    tiling = Tiling.fit(distinct_df, num_vectors, subspaces, tile_rows, sample_rows)
    links_df = materialize(
        distinct_df.select("node", "copies", "vector", xxhash64("node").alias("lot"))
        .mapInArrow(tiling.route, f"{ROUTED_SCHEMA}, vector binary")
        .groupBy("tile")
        .applyInArrow(
            lambda tile: tiling.link(tile), "node long, parent long, links long"
        )
    )
    components_df = label_components(
        distinct_df.select("node", "first_id"),
        links_df.filter(col("node") != col("parent")),
    )

    # Use a 128-bit hash as the join key to avoid shuffling the vectors again.
    hash_columns = [
        xxhash64(lit(name), "vector").alias(name) for name in ("high", "low")
    ]
    results_df = materialize(
        distinct_df.select("node", "first_id", "copies", *hash_columns)
        .join(
            links_df.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        .join(components_df, "node", "left")
    )
    component_id = when(col("node").isNull(), col("id")).otherwise(
        coalesce("component_id", "first_id")
    )
    return (
        input_df.select(
            "id", is_valid_vector(col("vector")).alias("usable"), *hash_columns
        )
        .join(
            results_df.withColumn("usable", lit(True)),
            ["usable", "high", "low"],
            "left",
        )
        .select(
            col("id").alias(id_column),
            (zeroifnull(col("copies") - 1) + zeroifnull("links")).alias("n_links"),
            component_id.alias("component_id"),
            col("id").eqNullSafe(component_id).alias("kept"),
        )
    )


@dataclass(frozen=True)
class Tiling:
    """Partitioning of each block into cells, and of each cell into a grid of tiles.

    The left (`host`) side of a cell's join holds the vectors inside the cell (`resident`). The
    right (`guest`) side holds those plus the vectors replicated from nearby cells. The left side
    is split across grid rows and the right across grid columns. Arrays are indexed by block and
    cell.
    """

    subspaces: Subspaces
    stored_as: type
    cuts: np.ndarray
    host_parts: np.ndarray
    guest_parts: np.ndarray
    first_tiles: np.ndarray

    @classmethod
    def fit(
        cls,
        distinct_df: DataFrame,
        num_vectors: int,
        subspaces: Subspaces,
        tile_rows: int,
        sample_rows: int,
    ) -> Tiling:
        """Build cells of about half a tile each, and size their grids by routing a sample."""
        target_cells = max(1.0, 2 * num_vectors / tile_rows)
        sample_size = min(sample_rows, math.ceil(16 * SAMPLES_PER_CELL * target_cells))
        sample = sample_matrix(
            distinct_df, ["vector"], sample_size, num_vectors, subspaces.width
        )
        sample = sample if len(sample) else np.ones((1, subspaces.width))
        depth = math.ceil(
            math.log2(min(target_cells, max(1.0, len(sample) / SAMPLES_PER_CELL)))
        )

        def estimate_splits(sampled_cells: np.ndarray) -> np.ndarray:
            expected_rows = (
                np.bincount(sampled_cells, minlength=2**depth)
                * num_vectors
                / len(sample)
            )
            return np.maximum(1, np.ceil(expected_rows / tile_rows)).astype(np.int64)

        layouts = []
        for points in subspaces.coordinates(normalize_rows(sample)):
            cuts = build_kd_tree(points, depth)
            _, cells, is_home_cell = route_to_cells(points, cuts, subspaces.budget)
            layouts.append(
                (cuts, estimate_splits(cells[is_home_cell]), estimate_splits(cells))
            )
        cuts, left_splits, right_splits = map(np.array, zip(*layouts))
        first_tiles = batches.lengths_to_offsets(left_splits * right_splits)[
            :-1
        ].reshape(left_splits.shape)
        is_float32 = distinct_df.schema["vector"].dataType.elementType == FloatType()
        storage_dtype = np.float32 if is_float32 else np.float64
        return cls(
            subspaces, storage_dtype, cuts, left_splits, right_splits, first_tiles
        )

    def route(self, record_batches: Batches) -> Batches:
        """Replicate each vector to every tile that needs it on either side of the join."""
        names = [field.split()[0] for field in ROUTED_SCHEMA.split(",")] + ["vector"]
        for input_batch in record_batches:
            for start in range(0, len(input_batch), ROUTING_BATCH_SIZE):
                batch = input_batch[start : start + ROUTING_BATCH_SIZE]
                matrix = batches.padded_matrix(batch["vector"], self.subspaces.width)
                stored = matrix.astype(self.stored_as)
                packed = batches.binary_array(
                    stored, np.arange(len(batch) + 1) * stored[0].nbytes
                )
                for block, points in enumerate(
                    self.subspaces.coordinates(normalize_rows(matrix))
                ):
                    for indices, *routing in self._tiles(
                        block, points, batch["lot"].to_numpy()
                    ):
                        payload = [
                            column.take(indices)
                            for column in (*batch.columns[:2], packed)
                        ]
                        yield pa.record_batch([*routing, *payload], names)

    def link(self, tile: pa.Table) -> pa.Table:
        """Return each linked node's root (smallest connected node) and link count in this tile."""
        tile_ids, is_left, is_right, is_home_cell, nodes, copies = (
            c.to_numpy() for c in tile.columns[:-1]
        )
        block = np.searchsorted(self.first_tiles[:, 0], tile_ids[0], "right") - 1
        stored = batches.flatten_bytes(tile["vector"].combine_chunks())[0].view(
            self.stored_as
        )
        unit_vectors = normalize_rows(stored.reshape(len(tile), -1).astype(np.float64))
        subspaces = self.subspaces
        forest = DisjointSetForest()
        link_counts = np.zeros(len(tile), np.int64)
        points = subspaces.coordinates(unit_vectors)

        candidates = subspaces.range_join(
            points[block], np.flatnonzero(is_left), np.flatnonzero(is_right)
        )
        for left, right, adjacency in candidates:
            right, adjacency = _drop_unmatched_columns(right, adjacency)
            adjacency &= ~is_home_cell[right] | (nodes[right] < nodes[left, None])
            adjacency &= (
                unit_vectors[left] @ unit_vectors[right].T >= subspaces.threshold
            )
            for earlier_points in points[:block]:
                right, adjacency = _drop_unmatched_columns(right, adjacency)
                if len(right):
                    adjacency &= ~subspaces.close(
                        earlier_points[left], earlier_points[right]
                    )
            right, adjacency = _drop_unmatched_columns(right, adjacency)
            if len(right):
                link_counts[left] += adjacency @ copies[right]
                link_counts[right] += copies[left] @ adjacency
                forest.add(
                    *(
                        nodes[endpoints]
                        for endpoints in _spanning_pairs(left, right, adjacency)
                    )
                )

        linked = np.flatnonzero(link_counts)
        linked = linked[np.argsort(nodes[linked])]
        children, roots = forest.stars()
        parents = nodes[linked]
        parents[np.searchsorted(nodes[linked], children)] = roots
        return pa.table(
            {"node": nodes[linked], "parent": parents, "links": link_counts[linked]}
        )

    def _tiles(self, block: int, points: np.ndarray, split_keys: np.ndarray):
        """Yield batches of tile assignments as (row, tile, host, guest, resident).

        Right-side vectors are replicated down one grid column, left-side vectors along one row.
        """
        rows, cells, is_home_cell = route_to_cells(
            points, self.cuts[block], self.subspaces.budget
        )
        height = self.host_parts[block, cells]
        width = self.guest_parts[block, cells]
        grid_row = split_keys[rows] % height
        grid_column = split_keys[rows] % width
        first_tile = self.first_tiles[block, cells]
        for step in range(max(height.max(), width.max())):
            in_column = step < height
            is_left = is_home_cell & (step == grid_row)
            in_row = is_home_cell & (step < width) & (step != grid_column)
            assignments = [
                (
                    in_column,
                    first_tile + step * width + grid_column,
                    is_left,
                    in_column,
                ),
                (in_row, first_tile + grid_row * width + step, is_home_cell, ~in_row),
            ]
            for mask, *columns in assignments:
                if mask.any():
                    yield [column[mask] for column in (rows, *columns, is_home_cell)]


def _drop_unmatched_columns(
    right: np.ndarray, adjacency: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    matched_columns = np.flatnonzero(adjacency.any(axis=0))
    return right[matched_columns], adjacency.take(matched_columns, axis=1)


def _spanning_pairs(
    left: np.ndarray, right: np.ndarray, adjacency: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce a possibly dense adjacency matrix to a small edge list with the same connectivity."""
    matrix = adjacency.astype(np.float32)
    src, dst = np.nonzero(np.triu(matrix @ matrix.T, 1))
    return (
        np.concatenate([right, left[src]]),
        left[np.concatenate([adjacency.argmax(axis=0), dst])],
    )
