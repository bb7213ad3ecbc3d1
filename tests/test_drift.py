import pytest

from tests import brute_force, made_up
from tests.compare import assert_same_rows, collect_sorted_rows
from tonewatch.jobs import monitoring
from tonewatch.operators import drift
from tonewatch.plans import monitoring as plans


def test_prediction_drift_warns_only_on_high_positive_rate(frame):
    statuses = {
        9: "alert",
        10: "ok",
        20: "ok",
        70: "ok",
        71: "warning",
        90: "warning",
        91: "alert",
    }
    rows = [
        (n, "positive" if i < n else "negative", 1.0)
        for n in statuses
        for i in range(100)
    ]
    scored_df = frame(rows, "g int, prediction string, confidence double")
    expected = [(n, 100, float(n), 100.0 - n, status) for n, status in statuses.items()]
    assert_same_rows(drift.prediction_drift(scored_df, ["g"]), expected)


def test_confidence_status_uses_rounded_mean(frame):
    statuses = {
        0.79996: "ok",
        0.7999: "warning",
        0.7: "warning",
        0.69996: "warning",
        0.6999: "alert",
    }
    rows = [(str(value), "positive", value) for value in statuses]
    scored_df = frame(rows, "g string, prediction string, confidence double")
    assert_same_rows(
        drift.confidence_drift(scored_df, ["g"]).select(
            "g", "low_confidence_pct", "status"
        ),
        [
            (str(value), 100.0 * (value < 0.7), status)
            for value, status in statuses.items()
        ],
    )


def test_length_change_rounds_half_to_even(frame):
    expected_by_length = {
        2400: (20.0, "ok"),
        2401: (20.0, "ok"),
        2402: (20.1, "alert"),
        2403: (20.2, "alert"),
        1598: (20.1, "alert"),
        None: (None, "ok"),
    }
    current_df = frame(
        [(n, n and "😀" * n) for n in expected_by_length], "g int, text string"
    )

    def compute_drift(*baseline_texts):
        baseline_df = frame([(text,) for text in baseline_texts], "text string")
        report_df = drift.length_drift(baseline_df, current_df, "text", ["g"])
        return report_df.select("g", "length_change_pct", "status")

    assert_same_rows(
        compute_drift("x" * 2000, None),
        [(n, *rest) for n, rest in expected_by_length.items()],
    )
    for result_df in (compute_drift(""), compute_drift()):
        assert_same_rows(result_df, [(n, 0.0, "ok") for n in expected_by_length])


def test_vocabulary_drift_thresholds(frame):
    statuses = {350: "ok", 351: "warning", 500: "warning", 501: "alert"}
    counts_df = frame(
        [(0, 0), *((1000, n) for n in statuses)], "words int, unknown_words int"
    )
    assert_same_rows(
        counts_df.select(drift.vocabulary_check(drift.DEFAULT_THRESHOLDS)),
        [
            (0, 0, 0.0, "ok"),
            *((1000, n, n / 10, status) for n, status in statuses.items()),
        ],
    )


def test_findings_list_first_out_of_vocabulary_words(awkward, model):
    findings = monitoring.monitor(
        awkward.read("reviews"), awkward.read("new_reviews"), model
    )
    feed_words = {
        word for message in made_up.feed() for word in brute_force.words(message[-1])
    }
    assert findings.unknown_examples == sorted(feed_words - set(made_up.TERMS))[:10]
    assert findings.vocabulary_size == len(made_up.TERMS)


def test_approx_vocabulary_counts_are_close_to_exact_counts(spark, medium_dir):
    terms_df = spark.read.parquet(f"{medium_dir}/model_terms.parquet").filter(
        "model_version = 'v2'"
    )
    vocabulary = {row.term for row in terms_df.collect()}
    words_by_day = {}
    for row in spark.read.parquet(f"{medium_dir}/new_reviews.parquet").collect():
        words_by_day.setdefault(row.received_at.date(), set()).update(
            brute_force.words(row.review_text)
        )

    estimates = sorted(plans.approx_vocabulary_drift(spark, medium_dir).collect())
    cumulative_words = set()
    for row, day in zip(estimates, sorted(words_by_day), strict=True):
        cumulative_words |= words_by_day[day]
        exact = [
            len(words_by_day[day]),
            len(words_by_day[day] - vocabulary),
            len(cumulative_words),
            len(cumulative_words - vocabulary),
        ]
        assert row.received_day == day and list(row[1:5]) == pytest.approx(
            exact, rel=0.05, abs=3
        )
        assert row.unknown_pct == pytest.approx(100 * row.unknown_words / row.words)


def test_approx_vocabulary_counts_are_zero_for_day_without_words(spark, awkward_dir):
    *_, previous, last = sorted(
        plans.approx_vocabulary_drift(spark, awkward_dir).collect()
    )
    assert last[1:] == (
        0,
        0,
        previous.words_to_date,
        previous.unknown_to_date,
        0.0,
        "ok",
    )


def test_sampled_report_is_close_to_full_report(spark, medium_dir):
    full = plans.monitoring_report(spark, medium_dir).first()
    sampled, rerun = (
        plans.sampled_monitoring_report(spark, medium_dir).first() for _ in range(2)
    )
    assert sampled == rerun and (sampled.baseline_rows, sampled.current_rows) == (
        1000,
        1000,
    )
    assert sampled.positive_pct == pytest.approx(full.positive_pct, abs=8)
    assert sampled.mean_confidence == pytest.approx(full.mean_confidence, abs=0.04)
    assert sampled.words <= full.words and sampled.min_confidence >= full.min_confidence


def test_sample_includes_all_rows_of_small_feed(spark, awkward_dir):
    baseline_columns = (
        "baseline_rows",
        "baseline_length",
        "length_change_pct",
        "length_status",
    )
    sampled_df = plans.sampled_monitoring_report(spark, awkward_dir).drop(
        *baseline_columns
    )
    full_df = plans.monitoring_report(spark, awkward_dir).drop(*baseline_columns)
    assert_same_rows(sampled_df, full_df.collect())


def test_merge_feedback_is_idempotent(awkward, warehouse):
    feed_df = awkward.read("new_reviews")
    merged_df = monitoring.merge_feedback(awkward.read("reviews"), feed_df, warehouse)
    assert {row.origin for row in merged_df.collect()} == {
        "kept",
        "updated",
        "inserted",
    }
    assert collect_sorted_rows(
        monitoring.merge_feedback(merged_df, feed_df, warehouse)
    ) == collect_sorted_rows(merged_df)
