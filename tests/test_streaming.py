"""Tests that streaming output is independent of batching, arrival order and restarts."""

import os
from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests import made_up
from tests.compare import assert_matches_sql, assert_same_rows
from tonewatch.models.vocabulary import MAX_BROADCAST_TERMS
from tonewatch.plans import streams
from tonewatch.sources import schemas
from tonewatch.sources.tables import Table
from tonewatch.streaming import intake, sources, tracking

ONE_FILE_PER_BATCH = 1


@pytest.fixture(
    scope="module", params=[MAX_BROADCAST_TERMS, 3], ids=["broadcast", "joined"]
)
def any_model(model, request):
    return replace(model, max_broadcast_terms=request.param)


@pytest.fixture
def interrupted(monkeypatch):
    """Rerun a job as input files arrive, failing the second run between write and commit."""

    def run(file_writers, start_job):
        write_first, write_second, *remaining_writers = file_writers
        write_first()
        start_job().result()
        write_second()
        original_append = Table.append

        def append_then_fail(*args):
            original_append(*args)
            raise ConnectionError("stopped on purpose")

        with monkeypatch.context() as patch:
            patch.setattr(Table, "append", append_then_fail)
            with pytest.raises(StreamingQueryException, match="stopped on purpose"):
                start_job().result()
        for write_file in remaining_writers:
            write_file()
        start_job().result()
        return start_job().result()

    return run


def make_parquet_writers(output_dir, rows, schema):
    return [
        lambda n=n: made_up.write_table(output_dir / f"{n}.parquet", rows[n::3], schema)
        for n in range(3)
    ]


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (tracking.hourly_sentiment, streams.HOURLY_CLASS_BALANCE_SQL),
        (tracking.sliding_confidence, streams.SLIDING_CONFIDENCE_SQL),
        (tracking.latest_scores, streams.LATEST_SCORES_SQL),
        (tracking.unknown_words, streams.UNKNOWN_WORDS_SQL),
        (tracking.daily_report, streams.DAILY_DRIFT_SQL),
    ],
    ids=["hourly", "sliding", "latest", "words", "daily"],
)
def test_feed_streams_resume_after_failure(
    spark,
    awkward,
    any_model,
    warehouse,
    tmp_path,
    monkeypatch,
    interrupted,
    job,
    statement,
):
    monkeypatch.setattr(tracking, "COMMON_TERMS", any_model.max_broadcast_terms)
    landing_dir = tmp_path / "landing"
    job_args = {
        tracking.unknown_words: [any_model.terms],
        tracking.daily_report: [awkward.read("reviews"), any_model],
    }.get(job, [any_model])

    def start_job():
        return job(
            sources.read_feed_stream(spark, str(landing_dir), ONE_FILE_PER_BATCH),
            *job_args,
            warehouse,
        )

    result_df = interrupted(
        make_parquet_writers(landing_dir, made_up.feed(), schemas.FEED_MESSAGE_SCHEMA),
        start_job,
    )
    assert_matches_sql(result_df, statement, awkward.root)


def test_requests_are_processed_exactly_once(
    spark, awkward, any_model, warehouse, tmp_path, interrupted
):
    landing_dir = tmp_path / "landing"
    request_log = sorted(made_up.requests(), key=lambda request: request[0])

    def start_job():
        requests_df = sources.read_request_stream(
            spark, str(landing_dir), ONE_FILE_PER_BATCH
        )
        return intake.serve_requests(requests_df, any_model, warehouse)

    responses_df = interrupted(
        make_parquet_writers(landing_dir, request_log, schemas.REQUEST_SCHEMA),
        start_job,
    )
    assert_matches_sql(responses_df, streams.TEXT_RESPONSES_SQL, awkward.root)
    rejected_ids = [
        row.request_id for row in warehouse.read("rejected_requests").collect()
    ]
    answered_ids = {row.request_id for row in responses_df.collect()}
    empty_batch_ids = {
        r[0] for r in request_log if r[3:] == ("/predict_batch", '{"texts": []}')
    }
    assert sorted([*rejected_ids, *answered_ids, *empty_batch_ids]) == sorted(
        {request[0] for request in request_log}
    )


def test_files_are_ingested_exactly_once_regardless_of_age(
    spark, awkward, warehouse, tmp_path, interrupted
):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def start_job():
        records = sources.read_review_file_stream(
            spark, str(landing_dir), ONE_FILE_PER_BATCH
        )
        return intake.ingest_files(records, warehouse)

    def write_file(file_id, _, content):
        (landing_dir / f"{file_id}.csv").write_bytes(content)
        os.utime(landing_dir / f"{file_id}.csv", (0, 10**9 / file_id))

    assert start_job().result().count() == 0
    ingested_df = interrupted(
        [lambda f=f: write_file(*f) for f in made_up.review_files()], start_job
    )
    assert_matches_sql(ingested_df, streams.INGESTED_RECORDS_SQL, awkward.root)
    assert warehouse.read("reviews_rejected").count() == 3


def test_stream_appends_to_table_written_by_batch_job(
    spark, frame, warehouse, tmp_path
):
    landing_dir = tmp_path / "landing"
    table = warehouse.table("reviews")
    landing_dir.mkdir()
    for _ in range(2):
        table.replace(frame([(1, "stored", "earlier")], schemas.REVIEW_RECORD_SCHEMA))
    for file_id in range(2):
        (landing_dir / f"{file_id}.csv").write_text(f"2,streamed,{file_id}")
        intake.ingest_files(
            sources.read_review_file_stream(spark, str(landing_dir)), warehouse
        ).result()
        table.append(frame([(1, "stored", "later")], schemas.REVIEW_RECORD_SCHEMA))
    texts = sorted(row.review_text for row in table.read().collect())
    assert texts == ["0", "1", "earlier", "later", "later"]


def test_two_file_streams_share_warehouse_with_plain_parquet_table(
    spark, warehouse, tmp_path
):
    Path(warehouse.root).mkdir()
    made_up.write_table(
        Path(warehouse.path("reviews.parquet")),
        made_up.make_reviews(),
        made_up.REVIEW_SCHEMA,
    )
    for name in ("reviews", "other"):
        (landing_dir := tmp_path / name).mkdir()
        (landing_dir / "0.csv").write_text(f"2,new,{name}\nbad,new,{name}\n")
        records = sources.read_review_file_stream(spark, str(landing_dir))
        intake.ingest_files(records, warehouse, name).result()
    streamed_row = (None, None, 2, "new", "reviews")
    assert_same_rows(warehouse.read("reviews"), [*made_up.make_reviews(), streamed_row])
    assert_same_rows(warehouse.read("other"), [(2, "new", "other")])
    for name in ("reviews", "other"):
        expected_rejected = [("0.csv", "bad_sentiment", f"bad,new,{name}")]
        assert_same_rows(warehouse.read(f"{name}_rejected"), expected_rejected)


def test_single_day_batch_prunes_other_date_partitions(
    spark, awkward, model, warehouse, tmp_path
):
    *earlier_messages, last_message = made_up.feed()

    def write_and_process(filename, messages):
        made_up.write_table(
            tmp_path / "landing" / filename, messages, schemas.FEED_MESSAGE_SCHEMA
        )
        feed_df = sources.read_feed_stream(spark, str(tmp_path / "landing"))
        job = tracking.daily_report(feed_df, awkward.read("reviews"), model, warehouse)
        job.query.awaitTermination()
        return job

    write_and_process("0.parquet", earlier_messages)
    files = Path(warehouse.root).glob("daily_*/*/*/*.parquet")
    last_day = str(last_message[5].date())
    other_day_files = {
        file: file.read_bytes() for file in files if last_day not in file.parent.name
    }
    for file, content in other_day_files.items():
        file.write_bytes(bytes(len(content)))
    job = write_and_process("1.parquet", [last_message])
    for file, content in other_day_files.items():
        file.write_bytes(content)
    assert len(other_day_files) == 10
    assert_matches_sql(job.result(), streams.DAILY_DRIFT_SQL, awkward.root)


def test_batch_does_not_reread_its_own_daily_words_output(
    spark, awkward, model, warehouse, tmp_path, monkeypatch
):
    landing_dir = tmp_path / "landing"
    original_append = Table.append
    commits_read_per_batch = []

    def spy_append(table, rows, *args):
        if table.path.endswith("daily_report"):
            files = [
                Path(file) for file in rows.inputFiles() if "/daily_words/" in file
            ]
            commits_read_per_batch.append(len({file.parent.parent for file in files}))
        original_append(table, rows, *args)

    monkeypatch.setattr(Table, "append", spy_append)
    for write_file in make_parquet_writers(
        landing_dir, made_up.feed(), schemas.FEED_MESSAGE_SCHEMA
    ):
        write_file()
    feed_df = sources.read_feed_stream(spark, str(landing_dir), ONE_FILE_PER_BATCH)
    result_df = tracking.daily_report(
        feed_df, awkward.read("reviews"), model, warehouse
    ).result()
    assert commits_read_per_batch == [0, 1, 2]
    assert_matches_sql(result_df, streams.DAILY_DRIFT_SQL, awkward.root)


@pytest.mark.parametrize("file_per_core", [True, False])
def test_daily_report_reads_each_message_once(
    spark, awkward, model, warehouse, tmp_path, file_per_core
):
    landing_dir = tmp_path / "landing"
    rows = made_up.feed()
    num_files = spark.sparkContext.defaultParallelism if file_per_core else 1
    for n in range(num_files):
        made_up.write_table(
            landing_dir / f"{n}.parquet",
            rows[n::num_files],
            schemas.FEED_MESSAGE_SCHEMA,
        )
    feed_df = sources.read_feed_stream(spark, str(landing_dir))
    job = tracking.daily_report(feed_df, awkward.read("reviews"), model, warehouse)
    assert_matches_sql(job.result(), streams.DAILY_DRIFT_SQL, awkward.root)
    assert sum(progress.numInputRows for progress in job.query.recentProgress) == len(
        rows
    )


def test_daily_word_counts_handle_edge_cases_and_model_update(
    spark, awkward, model, warehouse, tmp_path
):
    landing_dir = tmp_path / "landing"
    noon = datetime(2025, 2, 15, 12)

    def write_and_process(filename, messages, active_model):
        rows = [
            (1, 1, None, None, None, timestamp, None, None, text)
            for timestamp, text in messages
        ]
        made_up.write_table(landing_dir / filename, rows, schemas.FEED_MESSAGE_SCHEMA)
        feed_df = sources.read_feed_stream(spark, str(landing_dir))
        job = tracking.daily_report(
            feed_df, awkward.read("reviews"), active_model, warehouse
        )
        return job.result().select(
            "received_day", "current_rows", "words", "unknown_words"
        )

    # Synthetic messages sharing one ID, with duplicates, null or empty text and a null timestamp.
    edge_cases = [(noon, "great zzz")] * 2 + [
        (noon, None),
        (noon, ""),
        (None, "great yyy"),
    ]
    assert_same_rows(
        write_and_process("0.parquet", edge_cases, model),
        [(noon.date(), 4, 2, 1), (None, 1, 0, 0)],
    )
    updated_model = replace(model, terms=model.terms.filter("term != 'great'"))
    report_df = write_and_process(
        "1.parquet", [(noon, "Great xxx"), (noon, None)], updated_model
    )
    assert_same_rows(report_df, [(noon.date(), 6, 3, 3), (None, 1, 0, 0)])


def test_running_stream_upserts_latest_scores(spark, model, warehouse, tmp_path):
    landing_dir = tmp_path / "landing"
    original_conf = spark.conf.getAll
    landing_dir.mkdir()
    feed_df = sources.read_feed_stream(spark, str(landing_dir))
    job = tracking.latest_scores(feed_df, model, warehouse, interval="100 milliseconds")
    try:
        for message_id, text, prediction in (
            (1, "great", "positive"),
            (2, None, "negative"),
        ):
            message = (message_id, 7, *made_up.feed()[0][2:-1], text)
            made_up.write_table(
                landing_dir / ".next", [message], schemas.FEED_MESSAGE_SCHEMA
            )
            (landing_dir / ".next").rename(landing_dir / f"{message_id}.parquet")
            job.query.processAllAvailable()
            assert [row.prediction for row in job.table.read().collect()] == [
                prediction
            ]
    finally:
        job.query.stop()
    assert spark.conf.getAll == original_conf
