"""Tests that per-task input and work are bounded in iterative training, using synthetic data."""

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql.functions import lit
from tonewatch.models import term_forest
from tonewatch.sources import storage


@pytest.fixture
def reviews(spark):
    text_expr = "if(id % 2 = 0, 'a bad book', 'a good book') AS review_text"
    return spark.range(0, 1000, 1, 1).selectExpr(
        "id AS review_id", "id % 2 + 1 AS sentiment", text_expr
    )


def test_dataframe_within_size_limit_is_not_repartitioned(spark):
    for df in (spark.range(100), spark.range(0)):
        assert storage.repartition_if_oversized(df, lit(8)) is df


def test_forest_pass_traverses_only_trees_in_its_node_group(spark, monkeypatch):
    rows = [
        (n, n % 3 // 2, np.flatnonzero([n >> bit & 1 for bit in range(4)]))
        for n in range(200)
    ]
    rows = [(n, y, Vectors.sparse(4, terms, [1] * len(terms))) for n, y, terms in rows]
    train_df = spark.createDataFrame(rows, ["key", "label", "features"]).coalesce(2)
    expected_nodes = term_forest.grow_forest(train_df, 4, trees=6, depth=3, seed=1)
    trees_per_pass = []
    original_splits = term_forest._splits

    def spy_splits(examples, nodes, group, *args):
        trees_per_pass.append(nodes.tree[group[:, 0]].tolist())
        return original_splits(examples, nodes, group, *args)

    monkeypatch.setattr(term_forest, "CELLS_PER_PASS", 16)
    monkeypatch.setattr(term_forest, "_splits", spy_splits)
    batched_nodes = term_forest.grow_forest(
        train_df, 4, trees=6, depth=3, seed=1, size=200
    )
    assert np.array_equal(expected_nodes, batched_nodes)
    assert (
        all(trees == sorted(trees) for trees in trees_per_pass)
        and trees_per_pass[-1][0] > 0
    )
