from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors

from tests import brute_force, made_up
from tonewatch.models import term_forest


@pytest.fixture(scope="module")
def by_hand():
    """Return reference IDF values and (TF-IDF matrix, labels) for the train and test splits."""
    valid_reviews = {
        r[0]: r for r in made_up.make_reviews() if r[2] in (1, 2) and r[4] is not None
    }
    test_ids = brute_force.held_out(valid_reviews)
    splits = [
        [valid_reviews[key] for key in keys]
        for keys in (valid_reviews.keys() - test_ids, test_ids)
    ]
    idf = brute_force.fit_idf([row[4] for row in splits[0]], 10_000)
    return idf, *(
        (
            brute_force.tfidf_matrix([r[4] for r in rows], idf),
            np.array([r[2] - 1 for r in rows]),
        )
        for rows in splits
    )


def test_forest_splits_on_rare_predictive_term_in_large_dataset(spark, monkeypatch):
    rare = Vectors.sparse(4, [3], [1.0])
    common = Vectors.sparse(4, [0], [1.0])
    rows = [(key, float(key == 0), common if key else rare) for key in range(30_000)]
    train_df = spark.createDataFrame(rows, ["key", "label", "features"])
    nodes = term_forest.grow_forest(train_df, 4, trees=20, depth=4, seed=1)
    assert set(nodes.term) - {-1} <= {0, 3} and nodes.rows.min() == 1
    predictions_df = train_df.select(
        "label", term_forest.predict_positive_probability(spark, nodes, 4)
    ).distinct()
    assert all(
        abs(label - probability) < 0.65
        for label, probability in predictions_df.collect()
    )

    monkeypatch.setattr(term_forest, "CELLS_PER_PASS", 24)
    monkeypatch.setattr(term_forest, "NODES_PER_PARCEL", 5)
    batched_nodes = term_forest.grow_forest(train_df, 4, trees=20, depth=4, seed=1)
    assert all(np.array_equal(*pair) for pair in zip(nodes, batched_nodes))


def test_forest_learns_xor(spark):
    cases = [([], 0.0), ([0], 1.0), ([1], 1.0), ([0, 1], 0.0)]
    rows = [
        (label, Vectors.sparse(4, terms, [0.5] * len(terms))) for terms, label in cases
    ]
    rows = [(key, *row) for key, row in enumerate(rows * 100)]
    train_df = spark.createDataFrame(rows, ["key", "label", "features"])
    nodes = term_forest.grow_forest(train_df, 4, trees=20, depth=8, seed=1)

    is_split = nodes.term >= 0
    for counts in (nodes.rows, nodes.positives):
        assert (
            counts[nodes.child[is_split]] + counts[nodes.child[is_split] + 1]
            == counts[is_split]
        ).all()
    assert (
        nodes.rows[:20].mean() == pytest.approx(400, rel=0.05) and nodes.rows.min() >= 1
    )
    predictions_df = train_df.select(
        "label", term_forest.predict_positive_probability(spark, nodes, 4)
    ).distinct()
    assert all(
        abs(label - probability) < 0.25
        for label, probability in predictions_df.collect()
    )
    retrained_nodes = term_forest.grow_forest(
        train_df.repartition(3), 4, trees=20, depth=8, seed=1
    )
    assert all(np.array_equal(*pair) for pair in zip(nodes, retrained_nodes))
