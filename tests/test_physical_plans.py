"""Tests for physical plan properties that affect job scalability."""

import re

import pytest

from tonewatch.jobs import scores
from tonewatch.operators import drift, lookup, scoring, words
from tonewatch.operators.frames import label_reviews
from tonewatch.plans import profiling
from tonewatch.session import session_settings
from tonewatch.sources.storage import repartition_small_scan
from tonewatch.sources.tables import Table
from tonewatch.streaming import sources, tracking


@pytest.fixture
def no_automatic_broadcast(spark):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def get_plan_operators(plan):
    """Return the physical operator names in order from scan to result."""
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def shuffled_columns(plan):
    return " ".join(re.findall(r"\) Exchange\nInput.*", plan))


def test_scoring_evaluates_udf_once_without_shuffle(awkward, model, plan_of):
    operators = get_plan_operators(
        plan_of(model.score(awkward.read("new_reviews"), "review_text"))
    )
    assert operators.count("ArrowEvalPython") == 1 and "Exchange" not in operators


def test_text_is_not_shuffled_and_unused_columns_are_pruned(awkward, model, plan_of):
    reviews = awkward.read("reviews")
    feed = awkward.read("new_reviews")
    report = drift.build_drift_report(
        reviews, feed, model, "review_text", ["product_id"]
    )
    for plan in map(plan_of, (scoring.score_messages(feed, model), report)):
        assert shuffled_columns(plan) and "review_text" not in shuffled_columns(plan)
        assert "title" not in plan and "NestedLoop" not in plan


def test_top_words_applies_group_limit_before_shuffle(awkward, plan_of):
    reviews = label_reviews(awkward.read("reviews"))
    stop_words = awkward.read("stop_words")
    plan = plan_of(words.top_words_by_label(reviews, "review_text", stop_words))
    assert "WindowGroupLimit Exchange" in " ".join(get_plan_operators(plan))
    assert re.search(r"PushedFilters: .*In\(sentiment", plan)


def test_iqr_trim_pushes_filter_down_to_scan(spark, awkward_dir, plan_of):
    plan = plan_of(profiling.iqr_trim(spark, awkward_dir))
    assert not re.search("Exchange|Join|Window", plan)
    assert re.search("PushedFilters: .*GreaterThanOrEqual.*LessThanOrEqual", plan)


@pytest.mark.parametrize("limit", [lookup.MAX_BROADCAST_BYTES, 0])
def test_exploded_words_are_aggregated_before_shuffle(
    awkward, model, plan_of, no_automatic_broadcast, monkeypatch, limit
):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", limit)
    feed = awkward.read("new_reviews")
    estimates = drift.estimate_vocabulary_drift(
        feed, "review_text", model.terms, "channel"
    )
    operators = get_plan_operators(plan_of(estimates))
    after_explode = operators[operators.index("Generate") :]
    assert after_explode[after_explode.index("Exchange") - 1].endswith("HashAggregate")


def test_incremental_scoring_does_not_shuffle_text(
    awkward, model, warehouse, plan_of, no_automatic_broadcast, monkeypatch
):
    feed = awkward.read("new_reviews")
    table = scores.score_table(warehouse)
    append, plans = Table.append, []
    monkeypatch.setattr(
        Table, "append", lambda *a: (plans.append(plan_of(a[1])), append(*a))
    )
    for batch_df in (feed.filter("message_id % 2 = 0"), feed):
        scores.add_missing_scores(batch_df, model, "v2", table)
    assert "Join" not in plans[0] and "review_text" not in shuffled_columns(
        "".join(plans)
    )
    assert table.read().count() == feed.select("message_id").distinct().count()


def test_word_stream_avoids_text_shuffle_and_excludes_known_words_from_state(
    spark, awkward, model, warehouse, capsys, no_automatic_broadcast
):
    feed = sources.read_feed_stream(spark, awkward.path("new_reviews.parquet"))
    job = tracking.unknown_words(feed, model.terms, warehouse)
    unknown_count = job.result().count()
    job.query.explain()
    plan = capsys.readouterr().out
    assert "review_text" not in plan[: plan.index("BroadcastHashJoin")]
    assert job.query.lastProgress.stateOperators[0].numRowsUpdated == unknown_count


def test_repartitions_only_scans_that_leave_cores_idle(spark, awkward, plan_of):
    cores = spark.sparkContext.defaultParallelism
    assert "Exchange" not in plan_of(
        repartition_small_scan(spark.range(0, 1000, 1, cores))
    )
    with session_settings(spark, {"spark.sql.files.openCostInBytes": "1"}):
        single_row_group_df = awkward.read("reviews")
        assert single_row_group_df.rdd.getNumPartitions() >= cores
        assert ("Exchange" in plan_of(repartition_small_scan(single_row_group_df))) == (
            cores > 1
        )
