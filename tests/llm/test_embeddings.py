import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size

from tests.compare import assert_same_rows
from tests.llm import plain
from tonewatch.llm import centroids, queries
from tonewatch.llm.embedding_dedup import find_near_duplicate_vectors
from tonewatch.llm.neighbours import IndexSettings, NeighbourIndex

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>"
INVALID_VECTORS = [
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [1.0, math.nan],
    [math.inf, 1.0],
    [-math.inf, 1.0],
]


def make_vectors_near_threshold(dim):
    """Generate loose clusters with cosine similarities on both sides of 0.95.

    Also includes exact duplicates and one tight cluster holding a third of the rows.
    """
    rng = np.random.default_rng(dim)
    loose = rng.normal(size=(60, dim)).repeat(8, axis=0)
    loose += 0.24 * rng.normal(size=loose.shape)
    tight = rng.normal(size=dim) + 0.02 * rng.normal(size=(250, dim))
    vectors = np.vstack(
        [loose * rng.uniform(0.1, 9, (len(loose), 1)), tight, tight[:20]]
    )
    return rng.permutation(vectors).astype(np.float32).astype(float)


def brute_force_neighbours(ids, matrix, query_index):
    distances = np.linalg.norm(matrix - matrix[query_index], axis=1)
    nearest = [i for i in np.lexsort([ids, distances]) if i != query_index][:10]
    return {ids[i]: distances[i] for i in nearest}


@pytest.mark.parametrize(("width", "tile_rows"), [(64, 100), (5, 40), (24, 16_384)])
def test_degrees_and_components_match_brute_force(frame, width, tile_rows):
    matrix = make_vectors_near_threshold(width)
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.95
    roots = plain.find_component_roots(
        range(len(matrix)), np.argwhere(adjacency).tolist()
    )
    df = frame(enumerate(matrix.tolist()), "vec_id long, embedding array<float>")
    assert_same_rows(
        find_near_duplicate_vectors(df, tile_rows=tile_rows),
        [
            (n, int(adjacency[n].sum()) - 1, root, n == root)
            for n, root in roots.items()
        ],
    )


def test_deduplication_handles_edge_case_vectors(cluttered):
    duplicates = [
        (1, [3.0, 0.0]),
        (1, [3.0, 0.0]),
        (2, [1e300, 1e298]),
        (3, [1e-300]),
        (None, [5.0]),
    ]
    rows = [*duplicates, (4, [-3.0, 0.0]), *enumerate(INVALID_VECTORS * 2, 10)]
    expected = [(vec_id, 4, 1, vec_id == 1) for vec_id, _ in duplicates]
    expected += [(vec_id, 0, vec_id, True) for vec_id, _ in rows[len(duplicates) :]]
    assert_same_rows(
        find_near_duplicate_vectors(cluttered(rows, EMBEDDING_SCHEMA)), expected
    )


def test_empty_input_returns_no_rows(frame):
    empty_df = frame([], EMBEDDING_SCHEMA)
    assert find_near_duplicate_vectors(empty_df).collect() == []
    assert (
        NeighbourIndex.build(empty_df)
        .search(frame([(1, [1.0])], EMBEDDING_SCHEMA))
        .collect()
        == []
    )


def test_embedding_duplicates(spark, tables):
    ids = [row.vec_id for row in tables.read("embeddings").collect()]
    all_unique = [(vec_id, 0, vec_id, True) for vec_id in ids]
    assert_same_rows(queries.embedding_duplicates(spark, tables.root), all_unique)


def test_recall_and_exact_distances_on_standard_table(spark, large_tables):
    table = large_tables.read("embeddings").toArrow()
    ids = table["vec_id"].to_numpy()
    matrix = np.array(table["embedding"].to_pylist())
    expected = {
        ids[n]: brute_force_neighbours(ids, matrix, n)
        for n in np.flatnonzero(ids % 100 == 0)
    }
    actual = sorted(queries.nearest_neighbours(spark, large_tables.root).collect())
    assert [row[:2] for row in actual] == [
        (q, rank) for q in sorted(expected) for rank in range(1, 11)
    ]
    assert actual == sorted(actual, key=lambda row: (row.query_id, row.score))
    hits = [row for row in actual if row.vec_id in expected[row.query_id]]
    assert len(hits) >= 0.9 * len(actual)
    exact_distances = [expected[row.query_id][row.vec_id] for row in hits]
    assert [row.score for row in hits] == pytest.approx(exact_distances, rel=1e-14)


def test_index_probes_few_lists_and_splits_large_lists_on_clustered_data(frame):
    rng = np.random.default_rng(3)
    matrix = 6 * rng.normal(size=(40, 8)).repeat(50, axis=0) + rng.normal(
        size=(2000, 8)
    )
    matrix = np.vstack([matrix, matrix[:1].repeat(1000, axis=0)])
    df = frame(enumerate(matrix.tolist()), EMBEDDING_SCHEMA)
    index = NeighbourIndex.build(df, settings=IndexSettings(24, max_list_rows=100))
    graph = centroids.CentroidGraph(*index.graph.value)
    probe_counts = [
        len(graph.lists_to_probe(query, index.ratio, 4)) for query in matrix[::50]
    ]
    assert index.recall >= 0.97 and np.mean(probe_counts) < len(graph.centroids) / 10
    assert (
        index.rows.count() == len(matrix)
        and index.rows.filter(size("lists") > 1).count() > 0
    )
    assert index.list_parts.agg(F.max("parts")).first()[0] > 10

    actual = index.search(df.filter(col("vec_id") % 50 == 0)).collect()
    expected = {
        n: brute_force_neighbours(np.arange(len(matrix)), matrix, n)
        for n in range(0, 3000, 50)
    }
    assert (
        len(actual) == 600
        and sum(row.vec_id in expected[row.query_id] for row in actual) >= 540
    )
    assert {row.vec_id for row in actual if row.query_id == 2500} == {
        0,
        *range(2000, 2009),
    }


def test_centroids_produce_balanced_clusters():
    sample = np.random.default_rng(4).lognormal(size=(4000, 6))
    assignments, _ = centroids.nearest_rows(
        sample, centroids.fit_balanced_centroids(sample, 40), 1
    )
    assert (
        30 < np.bincount(assignments[:, 0]).min()
        and np.bincount(assignments[:, 0]).max() < 200
    )


def test_search_handles_edge_case_vectors(cluttered):
    offset = 1e9
    valid = [
        (0, [offset, 0.0]),
        (3, [offset, 1.0]),
        (2, [offset, -1.0]),
        (4, [offset + 2]),
        (4, [offset + 2]),
    ]
    df = cluttered(
        [*valid, (None, [offset, 0.0]), *enumerate(INVALID_VECTORS, 10)],
        EMBEDDING_SCHEMA,
    )
    actual = NeighbourIndex.build(df).search(df.filter("vec_id = 0 OR vec_id >= 10"))
    assert_same_rows(
        actual, [(0, 1, 2, 1.0), (0, 2, 3, 1.0), (0, 3, 4, 2.0), (0, 4, 4, 2.0)]
    )
