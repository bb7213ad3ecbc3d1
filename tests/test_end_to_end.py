"""End-to-end job tests through the library API and the CLI."""

import csv
from collections import Counter

import pytest

from tests import brute_force, made_up
from tests.compare import collect_sorted_rows
from tonewatch import cli
from tonewatch.jobs import chain
from tonewatch.jobs.explore import explore
from tonewatch.jobs.ingest import ingest
from tonewatch.session import session_settings
from tonewatch.sources.database import JDBC_URL_KEY, Database


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    """Write the synthetic reviews to three CSV files, each with an unexpected header row."""
    path = tmp_path_factory.mktemp("exports")
    for index in range(3):
        with open(
            path / f"{index}.csv", "w", encoding="latin-1", errors="replace"
        ) as file:
            records = [review[2:] for review in made_up.make_reviews()[index::3]]
            csv.writer(file).writerows([("sentiment", "title", "text"), *records])
    return str(path)


def test_ingest_is_idempotent(folder, warehouse, caplog):
    with caplog.at_level("INFO", "tonewatch"):
        report = ingest(folder, warehouse, sample_size=200).collect()
    first_sample = collect_sorted_rows(warehouse.read("reviews"))
    assert sum(row.records_read for row in report) == 600 and len(first_sample) == 200
    for sentiment, records_read, rows_stored in report:
        assert rows_stored == sum(row[0] == sentiment for row in first_sample)
        assert rows_stored == pytest.approx(records_read / 3, abs=20)
    assert (
        "200 rows and the columns ['sentiment', 'title', 'review_text']" in caplog.text
    )

    ingest(folder, warehouse, sample_size=200)
    assert collect_sorted_rows(warehouse.read("reviews")) == first_sample
    assert warehouse.read("rejected_records").count() == 3


def test_explore_writes_top_words(folder, awkward, warehouse):
    explore(folder, awkward.read("stop_words"), warehouse)
    expected_counts = Counter(
        ("negative" if rating == 1 else "positive", word)
        for _, _, rating, _, text in made_up.make_reviews()
        if rating in (1, 2) and text
        for word in brute_force.words(
            text.encode("latin-1", "replace").decode("latin-1")
        )
        if word not in made_up.STOP_WORDS
    )
    stored = warehouse.read("top_words").collect()
    assert {(row.label, row.word): row.occurrences for row in stored} == expected_counts


@pytest.fixture
def command(awkward, warehouse):
    def run(*arguments):
        path_args = ["--warehouse", warehouse.root, "--source", awkward.root]
        cli.main([*path_args, "--save-as", "result", *arguments])
        return warehouse.read("result")

    return run


def test_cli_trains_and_uses_model(command):
    assert (
        command("train", "--run-name", "mine", "--max-terms", "40")
        .first()
        .vocabulary_size
        == 40
    )
    assert command("runs").first().run_name == "mine"
    assert {row.model_version for row in command("score").collect()} == {"v2"}
    assert (
        sum(row.messages for row in command("rescore", "--model", "mine").collect())
        == 121
    )
    assert command("monitor", "--model", "mine").first().baseline_rows == 600


def test_database_round_trip(spark, command, awkward):
    with session_settings(spark, {JDBC_URL_KEY: Database.from_settings(spark).url}):
        command("to-database", "reviews", "exported", "--key", "review_id")
        restored_df = command("from-database", "exported", "review_id")
    assert collect_sorted_rows(restored_df) == collect_sorted_rows(
        awkward.read("reviews")
    )


def test_monitor_samples_length_threshold_is_configurable(command, folder):
    for threshold, status in (("-1", "alert"), ("1e9", "ok")):
        report = command("monitor-samples", folder, f"--length-alert-pct={threshold}")
        assert report.first().length_status == status


@pytest.mark.parametrize(
    ("arguments", "rows"),
    [
        (["ingest", "{folder}", "--sample-size", "9"], 5),
        (["explore", "{folder}"], 4),
        (["read-csv", "{folder}"], 600),
        (["groups", "reviews", "sentiment"], 5),
        (["groups", "reviews", "sentiment", "--target", "product_id"], 5),
        (["trim", "houses", "house_id", "--reach", "0"], 150),
        (
            [
                "load-table",
                "{folder}",
                "t",
                "sentiment",
                "title",
                "SELECT count(*) FROM t",
            ],
            1,
        ),
        (["superseded", "reviews"], 0),
        (["profile", "houses"], 18),
        (["audit", "houses", "--target", "sale_price", "--group", "pool_type"], 46),
        (["anomalies", "houses", "--rules", '"house_id" < -44', '"house_id" = 1'], 3),
        (
            [
                "sql",
                'SELECT DISTINCT "channel" FROM new_reviews',
                "--tables",
                "new_reviews",
            ],
            5,
        ),
        (["outliers", "houses", "house_id", "house_id", "--reach", "0"], 150),
        (["answer", "/predict"], 29),
        (["chain", "{folder}"], 121),
        (["monitor-samples", "{folder}"], 1),
        (["stream-files", "{folder}"], 600),
        (["stream-requests", "{tables}/predict_requests.parquet"], 30),
        (["stream-feed", "{tables}/new_reviews.parquet", "daily-report"], 6),
    ],
    ids=lambda value: value[0] if isinstance(value, list) else "",
)
def test_subcommands(command, folder, awkward_dir, arguments, rows):
    arguments = [
        argument.format(folder=folder, tables=awkward_dir) for argument in arguments
    ]
    assert command(*arguments).count() == rows
