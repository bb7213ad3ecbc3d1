import dataclasses

import pytest
from pyspark.sql.functions import col

from tests import brute_force, made_up
from tests.compare import assert_same_rows, collect_sorted_rows
from tonewatch.jobs import scores
from tonewatch.models.sentiment import SentimentModel, load_released_model
from tonewatch.operators import metrics, scoring
from tonewatch.session import session_settings

TEXTS = [
    *made_up.EDGE_CASE_TEXTS,
    *made_up.POSITIVE_PHRASES,
    *made_up.NEGATIVE_PHRASES,
    None,
    "great lamp",
]


@pytest.fixture
def texts(frame):
    return frame([(text,) for text in TEXTS], "text string")


@pytest.mark.parametrize("max_broadcast_terms", [3, 100], ids=["joined", "broadcast"])
@pytest.mark.parametrize(
    ("version", "max_ngram", "intercept"), made_up.MODEL_VERSIONS[1:]
)
def test_scores_match_brute_force(
    awkward, texts, version, max_ngram, intercept, max_broadcast_terms
):
    model = load_released_model(awkward, version)
    model = dataclasses.replace(model, max_broadcast_terms=max_broadcast_terms)
    expected = [
        (text, *brute_force.score(text, max_ngram, intercept)) for text in TEXTS
    ]
    assert_same_rows(model.score(texts, "text"), expected)


@pytest.mark.parametrize("max_broadcast_terms", [3, 100], ids=["joined", "broadcast"])
def test_explanations_match_hand_computed_values(frame, max_broadcast_terms):
    # Four terms with a TF-IDF value of 1 each give an L2 norm of 2.
    weights = [
        ("warm", 1.0, 1.0),
        ("soft", 1.0, 1.0),
        ("neat", 1.0, 3.0),
        ("dear", 1.0, -2.0),
    ]
    terms_df = frame(weights, "term string, idf double, weight double")
    model = SentimentModel(terms_df, 1, 0.0, max_broadcast_terms)
    messages = [(1, "Warm, soft, neat but dear")] * 2 + [(2, "dear"), (3, None)]
    feed_df = frame(messages, "message_id long, review_text string")
    expected = [
        (1, "positive", 1, "neat", 1.5),
        (1, "positive", 2, "soft", 0.5),
        (2, "negative", 1, "dear", -2.0),
        (3, "negative", None, None, None),
    ]
    assert_same_rows(scoring.explain_predictions(feed_df, model, terms=2), expected)


@pytest.mark.parametrize(
    "setting", [("maxRecordsPerBatch", "1"), ("useLargeVarTypes", "true")]
)
def test_scores_are_independent_of_arrow_settings(spark, model, texts, setting):
    expected = collect_sorted_rows(model.score(texts.coalesce(1), "text"))
    with session_settings(
        spark, {f"spark.sql.execution.arrow.{setting[0]}": setting[1]}
    ):
        assert collect_sorted_rows(model.score(texts, "text")) == expected


def test_long_text_is_scored_without_truncation(frame, model):
    long_text_df = frame([("unheard of " * 50_000 + "great",)], "text string")
    assert model.score(long_text_df, "text").first().prediction == "positive"


def test_save_supersedes_previous_model_and_preserves_scores(
    spark, model, texts, tmp_path
):
    intercept_only_model = SentimentModel(model.terms.limit(0), 1, 2.0)
    previous_path = intercept_only_model.save(str(tmp_path))
    model.save(str(tmp_path))
    for original, path in (
        (model, str(tmp_path)),
        (intercept_only_model, previous_path),
    ):
        reloaded = SentimentModel.load(spark, path)
        assert collect_sorted_rows(
            reloaded.score(texts, "text")
        ) == collect_sorted_rows(original.score(texts, "text"))


def test_unknown_model_version_raises(awkward):
    with pytest.raises(ValueError, match="'v9' has not been released"):
        load_released_model(awkward, "v9")


def test_f1_is_computed_for_positive_class(frame):
    pos, neg = "positive", "negative"
    pairs = [(pos, pos)] * 3 + [(neg, pos)] + [(pos, neg)] * 2 + [(neg, neg)] * 4
    df = frame(pairs, "label string, prediction string")
    assert_same_rows(metrics.classification_metrics(df), [(3, 1, 2, 4, 0.7, 2 / 3)])
    assert_same_rows(
        metrics.classification_metrics(df.limit(0)), [(0, 0, 0, 0, None, 0.0)]
    )


def test_existing_scores_are_preserved_until_upserted(awkward, model, warehouse):
    feed_df = awkward.read("new_reviews")
    table = scores.score_table(warehouse)
    message_id = col("message_id")
    previous_model = load_released_model(awkward, "v1")
    scores.add_missing_scores(
        feed_df.filter(message_id >= 100), previous_model, "v1", table
    )
    for _ in range(2):
        scores.add_missing_scores(feed_df.filter(message_id >= 10), model, "v2", table)

    def count_by_version_and_run():
        return collect_sorted_rows(
            table.read().groupBy("model_version", "run_number").count()
        )

    assert count_by_version_and_run() == [("v1", 1, 21), ("v2", 2, 90)]
    scores.upsert_scores(feed_df.filter(message_id < 500), model, "v2", table)
    assert count_by_version_and_run() == [
        ("v1", 1, 1),
        ("v2", 1, 20),
        ("v2", 2, 90),
        ("v2", 4, 10),
    ]
    after_first_upsert = collect_sorted_rows(table.read())
    scores.upsert_scores(feed_df.filter(message_id < 500), model, "v2", table)
    assert collect_sorted_rows(table.read()) == after_first_upsert
