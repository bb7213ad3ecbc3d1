"""Approximate nearest neighbour search by Euclidean distance, using balanced posting lists.

Centroids are fitted on a bounded sample, and each row is assigned to the posting list of its
nearest centroid. Rows near a boundary are replicated to several lists. A query traverses a graph of
the centroids and probes the lists within a fixed ratio of the nearest centroid's distance (Chen et
al., "SPANN", NeurIPS 2021). The ratio is tuned at build time against a brute-force search of all
rows, so recall holds regardless of the size and distribution of the data.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from tonewatch.functions.columns import named, require_columns
from tonewatch.llm import batches, centroids
from tonewatch.llm.batches import Batches
from tonewatch.llm.centroids import CentroidGraph
from tonewatch.llm.drawing import hash_sample
from tonewatch.llm.vectors import sample_matrix, is_valid_vector
from tonewatch.sources.storage import materialize

DEFAULT_NEIGHBOURS = 10
MIN_LISTS = 4
SAMPLES_PER_LIST = 8
PAIRS_PER_BATCH = 16_384
MAX_BUFFERED_HITS = 500_000

HIT_DTYPE = np.dtype(
    [("query", "i8"), ("score", "f8"), ("id", "i8"), ("row", "i8"), ("query_id", "i8")]
)
HIT_SCHEMA = "query long, score double, id long, row long, query_id long"


@dataclass(frozen=True)
class IndexSettings:
    """Settings for building an index.

    `sample_rows` caps the sample size, and there is at most one centroid per eight sampled rows.
    A row is assigned to up to `max_replicas` centroids within `boundary_ratio` times the distance
    to its nearest one. A posting list larger than `max_list_rows` is split evenly, and all its parts
    are searched. `tuning_queries` rows are searched by brute force to tune for `target_recall`.
    """

    rows_per_centroid: int = 64
    sample_rows: int = 131_072
    max_replicas: int = 4
    boundary_ratio: float = 1.1
    max_list_rows: int = 1024
    target_recall: float = 0.97
    tuning_queries: int = 256


@dataclass(frozen=True)
class NeighbourIndex:
    """Materialized rows with their list ids, the centroid graph, and `recall` measured at `ratio`."""

    rows: DataFrame
    graph: Broadcast
    list_parts: DataFrame
    width: int
    ratio: float
    recall: float

    @classmethod
    def build(
        cls,
        vectors_df: DataFrame,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
        k: int = DEFAULT_NEIGHBOURS,
        settings: IndexSettings = IndexSettings(),
    ) -> NeighbourIndex:
        """Index every row with an integer id and a valid vector, tuned for top-`k` search.

        Rows are skipped if the id is null, or if the vector is null, empty, all zeros, or has a
        null or non-finite component. Shorter vectors are zero-padded. Duplicate rows are indexed
        separately, and other columns are ignored.
        """
        rows_df = _filter_valid_vectors(vectors_df, id_column, vector_column)
        row_count, dim = rows_df.agg(
            count("*"), coalesce(F.max(size("vector")), lit(1))
        ).first()
        sample = sample_matrix(
            rows_df, ["id", "vector"], settings.sample_rows, row_count, dim
        )
        sample = sample if len(sample) else np.zeros((1, dim))
        num_centroids = min(
            -(-row_count // settings.rows_per_centroid), len(sample) // SAMPLES_PER_LIST
        )
        graph = CentroidGraph.over(
            centroids.fit_balanced_centroids(sample, num_centroids)
        )
        broadcast_graph = vectors_df.sparkSession.sparkContext.broadcast(tuple(graph))

        def assign_lists(batch: pa.Array) -> pa.Array:
            matrix = batches.padded_matrix(batch, dim)
            list_ids, sq_distances = centroids.nearest_rows(
                matrix, broadcast_graph.value[0], settings.max_replicas
            )
            within_ratio = ~(
                sq_distances > settings.boundary_ratio**2 * sq_distances[:, :1]
            )
            return batches.list_array(
                list_ids[within_ratio],
                batches.lengths_to_offsets(within_ratio.sum(axis=1)),
            )

        list_ids = batches.map_arrays(col("vector"), lambda: assign_lists, "array<int>")
        rows_df = _with_row_id(rows_df.withColumn("lists", list_ids))
        list_parts_df = (
            rows_df.select(explode("lists").alias("list"))
            .groupBy("list")
            .agg(ceil(count("*") / settings.max_list_rows).alias("parts"))
        )
        ratio_and_recall = _tune_ratio(rows_df, row_count, graph, k, settings)
        return cls(
            rows_df, broadcast_graph, materialize(list_parts_df), dim, *ratio_and_recall
        )

    def search(
        self,
        queries_df: DataFrame,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
        k: int = DEFAULT_NEIGHBOURS,
    ) -> DataFrame:
        """Return up to `k` neighbours per query as `query_id`, 1-based `rank`, the id and `score`.

        The score is the exact distance in double precision, and ties go to the smaller id. A query
        never matches a row with its own id. Queries are filtered by the same rules as indexed rows,
        and are also skipped if they have more dimensions than the index. Duplicate queries each get
        their own results. An empty index or query set yields no rows. Queries are shuffled, so
        there is no limit on their number.
        """
        broadcast_graph = self.graph
        dim = self.width
        ratio = self.ratio

        def select_probe_lists(batch: pa.Array) -> pa.Array:
            find_lists = CentroidGraph(*broadcast_graph.value).lists_to_probe
            list_ids = [
                find_lists(query, ratio, MIN_LISTS)
                for query in batches.padded_matrix(batch, dim)
            ]
            return pa.array(list_ids, pa.list_(pa.int32()))

        def assign_partitions(df: DataFrame, is_query: bool) -> DataFrame:
            salt = explode(sequence(lit(0), col("parts") - 1)) if is_query else row_salt
            return (
                df.withColumn("list", explode("lists"))
                .join(broadcast(self.list_parts), "list")
                .withColumn("part", salt)
                .select(
                    partition_key.alias("slot"),
                    lit(is_query).alias("asks"),
                    "row",
                    "id",
                    "vector",
                )
            )

        row_salt = pmod(xxhash64("row"), col("parts"))
        partition_key = col("list").cast("long") * 2**32 + col("part")
        valid_queries_df = _filter_valid_vectors(
            queries_df, id_column, vector_column
        ).filter(size("vector") <= dim)
        list_ids = batches.map_arrays(
            col("vector"), lambda: select_probe_lists, "array<int>"
        )
        hits_df = (
            assign_partitions(self.rows, False)
            .unionByName(
                assign_partitions(
                    _with_row_id(valid_queries_df.withColumn("lists", list_ids)), True
                )
            )
            .repartition("slot")
            .sortWithinPartitions("slot", "asks")
            .mapInArrow(
                lambda batch_iter: _search_lists(batch_iter, dim, k), HIT_SCHEMA
            )
        )
        ranked_df = _rank_top_k(hits_df.repartition("query").distinct(), k)
        return ranked_df.select("query_id", "rank", col("id").alias(id_column), "score")


class _TopKHits:
    """Accumulates the top-k hits for each query within one task."""

    def __init__(self, dim: int, k: int):
        self._width, self._neighbours = dim, k
        self._hits = [np.empty(0, HIT_DTYPE)]
        self._new_hits = 0

    def compare(
        self, queries: pa.Table | pa.RecordBatch, rows: pa.Table | pa.RecordBatch
    ) -> None:
        """Select candidates by matrix product, with a rounding margin, then score by exact distance."""
        query_vectors, row_vectors = (
            batches.padded_matrix(table["vector"], self._width)
            for table in (queries, rows)
        )
        query_ids = queries["id"].to_numpy()
        ids = rows["id"].to_numpy()
        margins = 1e-10 * (
            np.square(query_vectors).sum(axis=1)
            + np.square(row_vectors).sum(axis=1).max()
        )
        kth = min(self._neighbours, len(row_vectors)) - 1
        chunk_size = max(1, centroids.DISTANCES_PER_BATCH // len(row_vectors))
        for start in range(0, len(query_vectors), chunk_size):
            chunk = slice(start, start + chunk_size)
            is_not_self = query_ids[chunk, None] != ids
            approx_distances = np.where(
                is_not_self,
                centroids.find_nearest_rows(query_vectors[chunk], row_vectors),
                np.inf,
            )
            thresholds = (
                np.partition(approx_distances, kth, axis=1)[:, kth] + margins[chunk]
            )
            pairs = np.argwhere(
                is_not_self & ~(approx_distances > thresholds[:, None])
            ) + [start, 0]
            for offset in range(0, len(pairs), PAIRS_PER_BATCH):
                query_idx, row_idx = pairs[offset : offset + PAIRS_PER_BATCH].T
                scores = np.sqrt(
                    np.square(query_vectors[query_idx] - row_vectors[row_idx]).sum(
                        axis=1
                    )
                )
                row_ids = (
                    queries["row"].to_numpy()[query_idx],
                    rows["row"].to_numpy()[row_idx],
                )
                fields = [
                    row_ids[0],
                    scores,
                    ids[row_idx],
                    row_ids[1],
                    query_ids[query_idx],
                ]
                self._add(np.rec.fromarrays(fields, HIT_DTYPE))

    def batch(self) -> pa.RecordBatch:
        """Return the top-k hits as a record batch matching `HIT_SCHEMA`."""
        hits = self._best()
        return pa.record_batch(
            [np.ascontiguousarray(hits[name]) for name in HIT_DTYPE.names],
            HIT_DTYPE.names,
        )

    def _add(self, hits: np.ndarray) -> None:
        self._hits.append(hits)
        self._new_hits += len(hits)
        if self._new_hits > max(MAX_BUFFERED_HITS, len(self._hits[0])):
            self._hits, self._new_hits = [self._best()], 0

    def _best(self) -> np.ndarray:
        hits = np.concatenate(self._hits)
        hits = hits[
            np.lexsort([hits[name] for name in ("row", "id", "score", "query")])
        ]
        hits = hits[batches.changes(hits["query"]) | batches.changes(hits["row"])]
        ranks = np.arange(len(hits)) - np.searchsorted(hits["query"], hits["query"])
        return hits[ranks < self._neighbours]


def _search_lists(batch_iter: Batches, dim: int, k: int) -> Batches:
    """Stream queries against each posting list part. Its rows must be sorted before its queries."""
    top_k = _TopKHits(dim, k)
    for _, group in batches.iter_sorted_groups(batch_iter, "slot"):
        postings = []
        for batch in group:
            num_postings = len(batch) - pc.sum(batch["asks"]).as_py()
            postings += [batch[:num_postings]] if num_postings else []
            if postings and num_postings < len(batch):
                top_k.compare(batch[num_postings:], pa.Table.from_batches(postings))
    yield top_k.batch()


def _tune_ratio(
    rows_df: DataFrame,
    row_count: int,
    graph: CentroidGraph,
    k: int,
    settings: IndexSettings,
) -> tuple[float, float]:
    """Return roughly the smallest probe ratio meeting the target on sampled rows, and its recall."""
    dim = graph.centroids.shape[1]
    vectors_df = rows_df.select("row", "id", "vector")
    queries = hash_sample(
        vectors_df, ["id", "vector"], settings.tuning_queries, row_count, "tune"
    ).toArrow()

    def search_brute_force(batch_iter: Batches) -> Batches:
        top_k = _TopKHits(dim, k)
        for batch in batch_iter:
            top_k.compare(queries, batch)
        yield top_k.batch()

    ground_truth_df = _rank_top_k(
        vectors_df.mapInArrow(search_brute_force, HIT_SCHEMA), k
    ).select("query", "row")
    true_neighbours = (
        rows_df.join(broadcast(ground_truth_df), "row")
        .select("query", "lists")
        .collect()
    )
    if not true_neighbours:
        return math.inf, 1.0
    query_vectors = dict(
        zip(queries["row"].to_pylist(), batches.padded_matrix(queries["vector"], dim))
    )

    def compute_recall(ratio: float) -> float:
        find_lists = graph.lists_to_probe
        probed = {
            query: set(find_lists(vector, ratio, MIN_LISTS).tolist())
            for query, vector in query_vectors.items()
        }
        return sum(
            not probed[query].isdisjoint(list_ids)
            for query, list_ids in true_neighbours
        ) / len(true_neighbours)

    distances = {
        query: np.linalg.norm(graph.centroids - vector, axis=1)
        for query, vector in query_vectors.items()
    }
    required_ratios = [
        distances[query][list_ids].min() / (distances[query].min() or math.inf)
        for query, list_ids in true_neighbours
    ]
    initial_ratio = max(
        1.0, np.quantile(required_ratios, settings.target_recall, method="higher")
    )
    for multiplier in (*(1 + 2.0**power for power in range(-10, 4)), math.inf):
        if (
            recall := compute_recall(initial_ratio * multiplier)
        ) >= settings.target_recall:
            break
    return float(initial_ratio * multiplier), recall


def _filter_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    require_columns(df, id_column, vector_column)
    vector_id = named(id_column).cast("long")
    vector = named(vector_column)
    return df.filter(vector_id.isNotNull() & is_valid_vector(vector)).select(
        vector_id.alias("id"), vector.alias("vector")
    )


def _with_row_id(df: DataFrame) -> DataFrame:
    """Add a `row` id that is unique even for duplicate rows, and materialize to keep it stable."""
    return materialize(df.withColumn("row", monotonically_increasing_id()))


def _rank_top_k(hits_df: DataFrame, k: int) -> DataFrame:
    window = Window.partitionBy("query").orderBy("score", "id", "row")
    ranked_df = hits_df.withColumn("rank", row_number().over(window))
    return ranked_df.filter(col("rank") <= k)
