"""The command line: one subcommand per job, over a warehouse folder."""

from __future__ import annotations

import argparse
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession

from tonewatch.functions.columns import NUMERIC, columns_with_role, named
from tonewatch.jobs import (
    chain,
    listings,
    monitoring,
    regression,
    scores,
    serving,
    training,
)
from tonewatch.jobs.audit import audit
from tonewatch.jobs.explore import explore
from tonewatch.jobs.ingest import DEFAULT_SAMPLE_SIZE, ingest
from tonewatch.models.sentiment import (
    PRODUCTION_VERSION,
    SentimentModel,
    load_released_model,
)
from tonewatch.models.tabular import MAX_INDICATORS
from tonewatch.operators import outliers, profiling, quantiles, scoring
from tonewatch.operators.drift import DEFAULT_THRESHOLDS, Thresholds
from tonewatch.operators.sampling import DEFAULT_SEED
from tonewatch.operators.statements import find_anomalies, run_statement
from tonewatch.session import create_local_dataframe
from tonewatch.sources.csv_files import read_inferred
from tonewatch.sources.database import Database
from tonewatch.sources.run_log import read_runs
from tonewatch.sources.storage import temporary_checkpoints
from tonewatch.sources.tables import Table, Warehouse
from tonewatch.streaming import intake, sources, tracking

Command = Callable[[Namespace], DataFrame]


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, then show its result or store it."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tonewatch").setLevel(logging.INFO)
    spark = SparkSession.builder.appName("tonewatch").getOrCreate()
    args.source = Warehouse(spark, args.source or args.warehouse)
    args.warehouse = Warehouse(spark, args.warehouse)

    with temporary_checkpoints(spark):
        result = args.command(args)
        if args.save_as:
            args.warehouse.table(args.save_as).replace(result)
        else:
            result.show(args.show, truncate=60)


def build_parser() -> ArgumentParser:
    """The parser of all subcommands."""
    parser = ArgumentParser(prog="tonewatch", description=__doc__)
    parser.add_argument(
        "--warehouse", required=True, help="folder of tables, models and logs"
    )
    parser.add_argument(
        "--source", help="folder to read input tables from, if not the warehouse"
    )
    parser.add_argument(
        "--save-as", metavar="TABLE", help="store the result instead of showing it"
    )
    parser.add_argument(
        "--show", type=int, default=50, metavar="ROWS", help="rows to show"
    )
    subcommands = parser.add_subparsers(required=True, metavar="JOB")

    def add(command: Command, *positionals: str, **defaults: object) -> ArgumentParser:
        sub = subcommands.add_parser(
            command.__name__.strip("_").replace("_", "-"),
            help=command.__doc__,
            description=command.__doc__,
            formatter_class=argparse.ArgumentDefaultsHelpFormatter,
        )
        sub.set_defaults(command=command)
        for name in positionals:
            sub.add_argument(name)
        for name, default in defaults.items():
            _add_option(sub, name, default)
        return sub

    in_service, limits = {"model": PRODUCTION_VERSION}, vars(DEFAULT_THRESHOLDS)
    checks = in_service | limits
    add(
        _ingest,
        "folder",
        table="reviews",
        sample_size=DEFAULT_SAMPLE_SIZE,
        seed=DEFAULT_SEED,
    )
    add(_explore, "folder", stop_words="stop_words")
    add(_read_csv, "folder")
    cleaning = ("folder", "table", "trim_column", "group")
    columns = {"numbers": (), "dates": ()}
    add(_load_table, *cleaning, "statement", rules=(), **columns)
    add(_load_and_predict, *cleaning, "key", "target", rules=(), **columns)
    add(_to_database, "table", "database_table", key="")
    add(_from_database, "database_table", "key")
    add(_profile, "table")
    add(
        _audit,
        "table",
        target="sentiment",
        group="sentiment",
        drop_columns=("title",),
        sql="",
    )
    add(_anomalies, "table", rules=())
    add(_outliers, "table", "column", "key", reach=outliers.OUTLIER_IQR_MULTIPLIER)
    add(_trim, "table", "column", reach=outliers.TRIM_IQR_MULTIPLIER)
    add(_groups, "table", "group", target="")
    add(_superseded, "table")
    add(_sql, "statement", tables=("reviews",))
    add(_train, **vars(training.PRODUCTION))
    add(_sweep, table="reviews")
    add(_compare_classifiers, table="reviews", max_terms=training.COMPARISON.max_terms)
    add(_runs)
    add(_compare_regressors, "table", "key", "target", max_categories=MAX_INDICATORS)
    add(
        _fill_targets,
        "table",
        "key",
        "target",
        model="regressor",
        max_categories=MAX_INDICATORS,
    )
    add(_answer, requests="predict_requests", **in_service).add_argument(
        "endpoint", choices=serving.ENDPOINTS
    )
    add(
        _serve,
        requests="predict_requests",
        baseline="reviews",
        text="review_text",
        **checks,
    )
    add(_explain, feed="new_reviews", **in_service)
    add(_score, feed="new_reviews", **in_service)
    add(_rescore, feed="new_reviews", **in_service)
    add(
        _monitor,
        baseline="reviews",
        current="new_reviews",
        text="review_text",
        **checks,
    )
    add(_monitor_samples, "folder", current="new_reviews", text="review_text", **checks)
    add(_retrain, table="reviews", feed="new_reviews", **checks)
    add(
        _chain, "folder", feed="new_reviews", sample_size=DEFAULT_SAMPLE_SIZE, **limits
    ).add_argument(
        "--start-at",
        choices=chain.STAGES,
        default=chain.STAGES[0],
        help="first stage to run",
    )
    add(_stream_files, "folder", table="reviews", interval="")
    add(_stream_requests, "folder", interval="", **in_service)
    add(_stream_feed, "folder", baseline="reviews", interval="", **checks).add_argument(
        "keep",
        choices=(
            "daily-report",
            "hourly",
            "confidence",
            "unknown-words",
            "latest-scores",
        ),
    )
    return parser


def _add_option(parser: ArgumentParser, name: str, default: object) -> None:
    shape = {"nargs": "*"} if isinstance(default, tuple) else {"type": type(default)}
    flag = "--" + name.replace("_", "-")
    parser.add_argument(flag, default=default, help=name.replace("_", " "), **shape)


def _load_sentiment_model(args: Namespace) -> SentimentModel:
    """The model trained in the warehouse under that run name, or else that released version."""
    saved = Table(args.warehouse.spark, training.model_path(args.warehouse, args.model))
    if saved.state().writes:
        return SentimentModel.load(saved.spark, saved.path)
    return load_released_model(args.source, args.model)


def _build_training_config(args: Namespace) -> training.TrainingConfig:
    names = [
        field.name for field in fields(training.TrainingConfig) if field.name in args
    ]
    return training.TrainingConfig(**{name: getattr(args, name) for name in names})


def _build_regression_task(args: Namespace) -> regression.RegressionTask:
    return regression.RegressionTask.prepare(
        args.source.read(args.table),
        args.key,
        args.target,
        max_indicators=args.max_categories,
    )


def _build_cleaning_config(args: Namespace) -> listings.Cleaning:
    types = dict.fromkeys(args.numbers, "double") | dict.fromkeys(args.dates, "date")
    return listings.Cleaning(
        args.table, args.rules, args.trim_column, args.group, types
    )


def _build_thresholds(args: Namespace) -> Thresholds:
    return Thresholds(
        **{name: getattr(args, name) for name in vars(DEFAULT_THRESHOLDS)}
    )


def _ingest(args: Namespace) -> DataFrame:
    """Replace a table with a seeded sample of a folder of review files."""
    return ingest(args.folder, args.warehouse, args.table, args.sample_size, args.seed)


def _explore(args: Namespace) -> DataFrame:
    """Describe a folder of review files and store each class's commonest words."""
    return explore(args.folder, args.source.read(args.stop_words), args.warehouse)


def _read_csv(args: Namespace) -> DataFrame:
    """Read a folder of CSV files that share a header, inferring the type of each column."""
    return read_inferred(args.source.spark, args.folder)


def _load_table(args: Namespace) -> DataFrame:
    """Store the plausible records of CSV files with a header, and run a query over them."""
    return listings.load_and_report(
        args.folder, args.warehouse, _build_cleaning_config(args), args.statement
    )


def _load_and_predict(args: Namespace) -> DataFrame:
    """Go from CSV files with a header to the best regressor, and predict missing targets."""
    cleaning = _build_cleaning_config(args)
    return listings.load_and_predict(
        args.folder, args.warehouse, cleaning, args.key, args.target
    )


def _to_database(args: Namespace) -> DataFrame:
    """Replace a table of the session's database with a warehouse table, indexed by a key."""
    table = args.source.read(args.table)
    Database.from_settings(args.source.spark).replace_table(
        args.database_table, table, args.key
    )
    return profiling.shape(table)


def _from_database(args: Namespace) -> DataFrame:
    """Read a table of the session's database in slices of an integer key."""
    return Database.from_settings(args.source.spark).read_table(
        args.database_table, args.key
    )


def _profile(args: Namespace) -> DataFrame:
    """Show every column's type and missing values, and the statistics of the numeric ones."""
    table = args.source.read(args.table)
    numbers = quantiles.describe(table, columns_with_role(table, NUMERIC))
    gaps = profiling.profile_missing_values(table).drop("row_count")
    columns = (
        profiling.shape(table)
        .join(gaps, "column_name")
        .join(numbers, "column_name", "left")
    )
    return columns.orderBy("column_index")


def _audit(args: Namespace) -> DataFrame:
    """Report usable rows, missing values, group statistics and a query of your own."""
    return audit(
        args.source, args.table, args.target, args.drop_columns, args.group, args.sql
    )


def _anomalies(args: Namespace) -> DataFrame:
    """Find the rows that match any of some SQL conditions."""
    return find_anomalies(args.source.read(args.table), args.rules)


def _outliers(args: Namespace) -> DataFrame:
    """Find the rows whose value lies far outside a column's quartiles, largest first."""
    found = outliers.find_outliers(
        args.source.read(args.table), args.column, args.key, args.reach
    )
    return found.orderBy("outlier_rank")


def _trim(args: Namespace) -> DataFrame:
    """Keep the rows whose value in a column is neither missing nor extreme."""
    return outliers.trim_extremes(args.source.read(args.table), args.column, args.reach)


def _groups(args: Namespace) -> DataFrame:
    """Count the rows per group, largest first, or give a target's statistics per group."""
    table = args.source.read(args.table)
    if not args.target:
        return profiling.value_counts(table, args.group).orderBy("count_rank")
    statistics = profiling.group_statistics(table, args.group, args.target)
    return statistics.orderBy(named(args.group).asc_nulls_last())


def _superseded(args: Namespace) -> DataFrame:
    """List the subfolders of a table that are no longer read, and can be deleted."""
    folders = args.warehouse.table(args.table).superseded()
    return create_local_dataframe(args.warehouse.spark, zip(folders), "folder string")


def _sql(args: Namespace) -> DataFrame:
    """Run a query over some tables; double quotes mark column names, and nulls sort highest."""
    tables = {name: args.source.read(name) for name in args.tables}
    return run_statement(args.source.spark, args.statement, tables)


def _train(args: Namespace) -> DataFrame:
    """Train, save, evaluate and log the sentiment classifier."""
    run = training.train(args.source, args.warehouse, _build_training_config(args))
    return training.run_summary(args.warehouse, run)


def _sweep(args: Namespace) -> DataFrame:
    """Train and log the classifier under three vocabulary settings."""
    return training.sweep(args.source, args.warehouse, _build_training_config(args))


def _compare_classifiers(args: Namespace) -> DataFrame:
    """Rank four kinds of classifier by held-out accuracy."""
    corpus = training.Corpus.prepare(
        args.source.read_texts(args.table), _build_training_config(args)
    )
    return training.compare_classifiers(corpus)


def _runs(args: Namespace) -> DataFrame:
    """List the logged training runs, latest first."""
    return read_runs(args.warehouse).orderBy("logged_at", ascending=False)


def _compare_regressors(args: Namespace) -> DataFrame:
    """Rank four kinds of regressor by held-out R squared."""
    return regression.compare_regressors(_build_regression_task(args))


def _fill_targets(args: Namespace) -> DataFrame:
    """Fit and save a regressor, and predict the rows that have no target value."""
    location = training.model_path(args.warehouse, args.model)
    return regression.impute_missing_targets(_build_regression_task(args), location)


def _answer(args: Namespace) -> DataFrame:
    """Validate and answer the logged requests of one endpoint."""
    requests = args.source.read(args.requests)
    return serving.process_requests(
        requests, args.endpoint, _load_sentiment_model(args), args.warehouse
    )


def _serve(args: Namespace) -> DataFrame:
    """Answer the logged requests of both endpoints, and check each day's texts for drift."""
    tables = args.source.read(args.requests), args.source.read(args.baseline)
    settings = args.warehouse, args.text, _build_thresholds(args)
    return serving.serve_and_monitor(*tables, _load_sentiment_model(args), *settings)


def _explain(args: Namespace) -> DataFrame:
    """Show the terms that support each message's prediction most."""
    return scoring.explain_predictions(
        args.source.read_texts(args.feed), _load_sentiment_model(args)
    )


def _score(args: Namespace) -> DataFrame:
    """Add the messages that the score table lacks."""
    table = scores.score_table(args.warehouse)
    scores.add_missing_scores(
        args.source.read(args.feed), _load_sentiment_model(args), args.model, table
    )
    return table.read()


def _rescore(args: Namespace) -> DataFrame:
    """Replace the stored scores with another model's, and count the changed labels."""
    feed = args.source.read_texts(args.feed)
    table = scores.score_table(args.warehouse)
    return scores.upsert_scores(feed, _load_sentiment_model(args), args.model, table)


def _monitor(args: Namespace) -> DataFrame:
    """Compare a current table with a baseline by the four drift checks."""
    baseline = args.source.read(args.baseline)
    current = args.source.read_texts(args.current)
    return monitoring.monitor(
        baseline,
        current,
        _load_sentiment_model(args),
        args.text,
        _build_thresholds(args),
    ).report


def _monitor_samples(args: Namespace) -> DataFrame:
    """Run the drift checks on samples of a folder of review files and of a current table."""
    current = args.source.read(args.current)
    model = _load_sentiment_model(args)
    limits = _build_thresholds(args)
    return monitoring.monitor_samples(
        args.folder, current, model, args.text, limits=limits
    ).report


def _retrain(args: Namespace) -> DataFrame:
    """Retrain on stored and newly rated reviews if the vocabulary check raises an alert."""
    reviews = args.source.read(args.table)
    feed = args.source.read_texts(args.feed)
    terms = _load_sentiment_model(args).terms
    return monitoring.retrain_on_drift(
        reviews, feed, terms, args.warehouse, limits=_build_thresholds(args)
    )


def _chain(args: Namespace) -> DataFrame:
    """Go from a folder of review files to a model, a scored feed and its drift report."""
    feed = args.source.read_texts(args.feed)
    settings = {
        "sample_size": args.sample_size,
        "start_at": args.start_at,
        "limits": _build_thresholds(args),
    }
    return chain.run_pipeline(args.folder, feed, args.warehouse, **settings)


def _stream_files(args: Namespace) -> DataFrame:
    """Append review files to a table as they land in a folder."""
    records = sources.read_review_file_stream(args.source.spark, args.folder)
    return intake.ingest_files(
        records, args.warehouse, args.table, args.interval
    ).result()


def _stream_requests(args: Namespace) -> DataFrame:
    """Answer requests as their Parquet files land in a folder."""
    requests = sources.read_request_stream(args.source.spark, args.folder)
    return intake.serve_requests(
        requests, _load_sentiment_model(args), args.warehouse, args.interval
    ).result()


def _stream_feed(args: Namespace) -> DataFrame:
    """Keep a table of scores or drift figures up to date as feed files land in a folder."""
    feed = sources.read_feed_stream(args.source.spark, args.folder)
    model = _load_sentiment_model(args)
    sink = (args.warehouse, args.interval)
    limits = _build_thresholds(args)
    match args.keep:
        case "daily-report":
            job = tracking.daily_report(
                feed, args.source.read(args.baseline), model, *sink, limits
            )
        case "hourly":
            job = tracking.hourly_sentiment(feed, model, *sink, limits)
        case "confidence":
            job = tracking.sliding_confidence(feed, model, *sink, limits)
        case "unknown-words":
            job = tracking.unknown_words(feed, model.terms, *sink)
        case _:
            job = tracking.latest_scores(feed, model, *sink)
    return job.result()
