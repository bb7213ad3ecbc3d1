"""Small test cases with hand-computed expected results. All reviews are synthetic."""

import math
from datetime import date, datetime

import pytest

from tests import made_up
from tests.compare import assert_same_rows
from tonewatch.plans import profiling, scoring, text
from tonewatch.sources import schemas

MONDAY = date(2025, 2, 3)
TUESDAY = date(2025, 2, 4)


@pytest.fixture
def with_reviews(spark, tmp_path):
    """Run a query on (product_id, sentiment, review_text) rows, assigning review IDs from 0."""

    def run(query, rows):
        reviews = [
            (review_id, *row[:2], None, row[2]) for review_id, row in enumerate(rows)
        ]
        made_up.write_table(
            tmp_path / "reviews.parquet", reviews, made_up.REVIEW_SCHEMA
        )
        made_up.write_table(tmp_path / "stop_words.parquet", [("the",)], "word string")
        return query(spark, str(tmp_path))

    return run


@pytest.fixture(scope="module")
def feed_dir(spark, tmp_path_factory):
    """Write a small feed and model, and return their directory.

    A single-term text has that term's weight as its log-odds, giving odds of 3:1, 1:3 or 1:19.
    """
    data_dir = tmp_path_factory.mktemp("feed")
    odds = {"good": 3, "poor": 1 / 3, "awful": 1 / 19}
    terms = [("v2", term, 1.0, math.log(ratio)) for term, ratio in odds.items()]
    made_up.write_table(
        data_dir / "model_terms.parquet", terms, schemas.MODEL_TERM_SCHEMA
    )
    made_up.write_table(
        data_dir / "model_versions.parquet",
        [("v2", 1, 0.0)],
        schemas.MODEL_VERSION_SCHEMA,
    )
    messages = [
        (1, 10, datetime(2025, 2, 3, 8), 1, "poor"),
        (2, 20, datetime(2025, 2, 3, 9), 1, "awful"),
        (2, 20, datetime(2025, 2, 3, 9), 1, "awful"),
        (3, 30, datetime(2025, 2, 3, 7), None, "awful"),
        (4, 30, datetime(2025, 2, 4, 7), 2, "good"),
        (5, 40, datetime(2025, 2, 4, 8), 2, "poor"),
    ]
    rows = [
        (*ids, 7, "web", ts, ts, rating, None, review_text)
        for *ids, ts, rating, review_text in messages
    ]
    made_up.write_table(
        data_dir / "new_reviews.parquet", rows, schemas.FEED_MESSAGE_SCHEMA
    )
    return str(data_dir)


def test_complaint_queue(spark, feed_dir):
    expected = [
        (20, 2, 7, MONDAY, 1, 0.95, "awful"),
        (10, 1, 7, MONDAY, 2, 0.75, "poor"),
        (40, 5, 7, TUESDAY, 1, 0.75, "poor"),
    ]
    assert_same_rows(scoring.complaint_queue(spark, feed_dir), expected)


def test_accuracy_by_confidence(spark, feed_dir):
    expected = [(70, 3, 2, 2 / 3, 0.75), (90, 1, 1, 1.0, 0.95)]
    assert_same_rows(scoring.accuracy_by_confidence(spark, feed_dir), expected)


def test_daily_accuracy(spark, feed_dir):
    expected = [(MONDAY, 2, 1.0, 0.0), (TUESDAY, 2, 0.5, 2 / 3)]
    assert_same_rows(scoring.daily_accuracy(spark, feed_dir), expected)


def test_length_by_class(with_reviews):
    rows = [
        (1, 1, "Bad!!"),
        (1, 1, "@shop so  bad"),
        (1, 2, "123"),
        (1, 2, None),
        (1, 5, "stray"),
    ]
    expected = [("negative", 2, 4.5), ("positive", 1, 0.0)]
    assert_same_rows(with_reviews(text.length_by_class, rows), expected)


def test_text_length_outliers(with_reviews):
    # Q1 = 10 and Q3 = 14, so the 1.5 * IQR outlier bounds are 4 and 20.
    rows = [(1, 1, "é" * length) for length in (3, 4, 10, 11, 12, 13, 14, 20, 21)]
    rows.append((2, 1, "x" * 999))
    expected = [(0, 1, 3, 10.0, 14.0, "short"), (8, 1, 21, 10.0, 14.0, "long")]
    assert_same_rows(with_reviews(profiling.text_length_outliers, rows), expected)


def test_class_collocations(with_reviews):
    # Two contingency table cells have observed count n and expected count n / 2, so the
    # log-likelihood ratio score is 4 * n * ln(2), which exceeds 30 for n >= 11.
    rows = [(1, 2, "bright lamp the fair price")] * 11 + [
        (1, 1, "dim lamp the high price")
    ] * 10
    expected = [
        ("positive", bigram, 11, 44 * math.log(2))
        for bigram in ("bright lamp", "fair price")
    ]
    assert_same_rows(with_reviews(text.class_collocations, rows), expected)
