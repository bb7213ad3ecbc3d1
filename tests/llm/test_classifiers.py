import math
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import coalesce, col, lit, when

from tests.compare import assert_same_rows, collect_sorted_rows
from tonewatch.llm import drawing, queries, text_statistics
from tonewatch.llm.quality import Discriminant, QualityModel
from tonewatch.llm.toxicity import ToxicityModel

DOCUMENT = "doc_id long, text string"
LABEL = "doc_id long, mark int"
CLASSIFIERS = {
    "toxic": (
        queries.toxicity_scores,
        queries.fit_toxicity,
        queries.TOXICITY_FOLDS,
        0.5,
    ),
    "quality": (
        queries.quality_scores,
        queries.fit_quality,
        queries.QUALITY_FOLDS,
        0.7,
    ),
}


@pytest.mark.parametrize(
    ("label", "rare", "recall"), [("toxic", 1, 0.8), ("quality", 0, 0.95)]
)
def test_held_out_precision_and_recall(spark, large_tables, label, rare, recall):
    query, _, (num_folds, held_out_fold), threshold = CLASSIFIERS[label]
    rows = query(spark, large_tables.root).collect()
    assert len(rows) == large_tables.read("documents").count()
    for doc_id, held_out, score, predicted in rows:
        assert held_out == (
            zlib.crc32(str(doc_id).encode()) % num_folds == held_out_fold
        )
        assert 0 <= score <= 1 and predicted == (score >= threshold)
    labels = dict(large_tables.read("labels").select("doc_id", label).collect())
    pairs = [
        (labels[row[0]], row.predicted)
        for row in rows
        if row.held_out and row[0] in labels
    ]
    true_positives = pairs.count((rare, rare))
    assert true_positives >= recall * sum(actual == rare for actual, _ in pairs)
    assert true_positives >= 0.95 * sum(predicted == rare for _, predicted in pairs)


@pytest.mark.parametrize("label", CLASSIFIERS)
def test_scores_ignore_held_out_labels_and_handle_edge_cases(
    tables, warehouse, cluttered, odd_texts, label
):
    _, fit, folds, _ = CLASSIFIERS[label]
    flipped = when(queries.held_out(*folds), 1 - col(label)).otherwise(col(label))
    warehouse.table("labels").replace(tables.read("labels").withColumn(label, flipped))
    warehouse.table("documents").replace(
        tables.read("documents")["doc_id", "text"].repartition(3)
    )
    texts = odd_texts + tables.read("documents").select("doc_id", "text").take(50)
    scores = [fit(source).score(col("text")) for source in (tables, warehouse)]
    rows = (
        cluttered(texts, DOCUMENT).select(coalesce("text", lit("")), *scores).collect()
    )
    assert len(rows) == len(texts) and all(
        0 <= baseline == refit <= 1 for _, baseline, refit in rows
    )
    assert len(set(rows)) == len({text or "" for _, text in texts})
    assert cluttered([], DOCUMENT).select(*scores).collect() == []


@pytest.mark.parametrize(("model", "default"), [(ToxicityModel, 0), (QualityModel, 1)])
def test_accepts_all_documents_when_labels_are_empty_or_all_clean(
    cluttered, odd_texts, model, default
):
    docs_df = cluttered(odd_texts, DOCUMENT)
    for labels in ([], [(n, default) for n in range(8)]):
        score = model.fit(docs_df, cluttered(labels, LABEL), "mark").score(col("text"))
        assert all(
            abs(row[0] - default) < 0.1 for row in docs_df.select(score).collect()
        )


def test_detects_toxicity_at_end_of_long_text(tables, frame):
    non_toxic_df = (
        tables.read("documents")
        .join(tables.read("labels"), "doc_id")
        .filter("toxic = 0")
    )
    text = " ".join(
        row.text
        for row in non_toxic_df.filter("lang = 'en'").orderBy("doc_id").take(20)
    )
    # The insults are synthetic test data.
    df = frame(
        [(0, text), (1, f"{text} You WORTHLESS, pathetic, disgusting loser!")], DOCUMENT
    )
    score = queries.fit_toxicity(tables).score(col("text"))
    assert collect_sorted_rows(df.select("doc_id", score >= 0.5)) == [
        (0, False),
        (1, True),
    ]


def make_filler_text(seed, num_words=20):
    return " ".join(f"plain{(7 * seed + i) % 90}" for i in range(num_words))


def fit_and_predict_toxicity(frame, toxic_texts, texts):
    """Train on `toxic_texts` plus 200 non-toxic texts and return predictions for `texts`."""
    train_rows = list(
        enumerate(toxic_texts + [make_filler_text(i) for i in range(200)])
    )
    labels = [(doc_id, int(doc_id < len(toxic_texts))) for doc_id, _ in train_rows]
    model = ToxicityModel.fit(frame(train_rows, DOCUMENT), frame(labels, LABEL), "mark")
    scored_df = frame(enumerate(texts), DOCUMENT).select(
        "doc_id", model.score(col("text")) >= 0.5
    )
    return [is_toxic for _, is_toxic in collect_sorted_rows(scored_df)]


def test_detects_unseen_word_form_by_stem(frame):
    # The insult and its suffixes are synthetic; each word form occurs only once.
    toxic = [
        f"{make_filler_text(n)} grözzl{suffix}"
        for n, suffix in enumerate("abcdefghijklmnopqrst")
    ]
    texts = [
        f"{make_filler_text(3)} GRÖZZLINGS",
        f"{make_filler_text(3)} gröbers",
        make_filler_text(3),
    ]
    assert fit_and_predict_toxicity(frame, toxic, texts) == [True, False, False]


def test_rare_word_in_long_toxic_texts_is_not_flagged(frame):
    # "zorp" is a synthetic insult.
    toxic = [f"{make_filler_text(i)} zorp" for i in range(17)]
    for i in range(3):
        toxic.append(" ".join(f"{i}x{j}" for j in range(900)) + " harbour")
    texts = [f"{make_filler_text(3)} zorp", f"{make_filler_text(3)} harbour"]
    assert fit_and_predict_toxicity(frame, toxic, texts) == [True, False]


def test_training_sample_is_valid_bounded_and_deterministic(
    spark, cluttered, odd_texts
):
    labels = [
        (1, 0),
        (2, None),
        (3, 5),
        (4, 0),
        (4, 1),
        (7, 1),
        (7, 1),
        (None, 1),
        (99, 1),
    ]
    docs_df = cluttered(odd_texts, DOCUMENT)
    sample_df = drawing.labelled_sample(docs_df, cluttered(labels, LABEL), "mark", 9)
    assert_same_rows(sample_df, [(1, 0, ""), (7, 1, "the same row twice")])
    samples = [
        collect_sorted_rows(
            drawing.hash_sample(
                spark.range(0, 9000, 1, num_partitions), ["id"], 100, 9000
            )
        )
        for num_partitions in (1, 5)
    ]
    assert len(samples[0]) == 100 and samples[0] == samples[1]


def test_text_statistics_match_hand_computed_values():
    stats = text_statistics.compute_text_statistics(
        pa.array(["", "Éa b b 1 #.\nxyzw\nxyzw", "b"])
    )
    ratios = {
        "capitals": 1 / 51,
        "digits": 1 / 51,
        "punctuation": 1 / 51,
        "symbols": 1 / 51,
        "spaces": 6 / 51,
        "short_words": 5 / 12,
        "letterless_words": 2 / 12,
        "repeated_words": 2 / 12,
        "doubled_words": 2 / 12,
        "repeated_word_pairs": 0,
        "commonest_word": 1 / 12,
        "repeated_lines": 1 / 4,
    }
    expected = {name: math.sqrt(ratio) for name, ratio in ratios.items()} | {
        "words": math.log(8),
        "word_length": math.log1p(15 / 7),
        "words_per_line": math.log1p(7 / 4),
    }
    assert dict(
        zip(text_statistics.STATISTIC_NAMES, stats[1], strict=True)
    ) == pytest.approx(expected)
    assert not stats[0].any()


def test_log_odds_equal_difference_of_gaussian_log_densities():
    rng = np.random.default_rng(0)
    labels = (rng.random(500) < 0.3).astype(int)
    points = (
        rng.normal(size=(500, 3)) @ rng.normal(size=(3, 3)) * (1 + 2 * labels[:, None])
    )
    class_covariances = [
        np.cov(points[labels == label].T, bias=True) for label in (0, 1)
    ]

    def log_density(label):
        pooled = 0.8 * class_covariances[label] + 0.2 * np.mean(
            class_covariances, axis=0
        )
        covariance = 0.9 * pooled + (0.1 * np.trace(pooled) / 3 + 1e-3) * np.eye(3)
        centered = points - points[labels == label].mean(axis=0)
        mahalanobis_sq = (centered @ np.linalg.inv(covariance) * centered).sum(axis=1)
        return (
            np.log(np.mean(labels == label))
            - (np.linalg.slogdet(covariance)[1] + mahalanobis_sq) / 2
        )

    actual = Discriminant.fit(points, labels, pooling=0.2, sphering=0.1).log_odds(
        points
    )
    assert actual == pytest.approx(log_density(1) - log_density(0))
