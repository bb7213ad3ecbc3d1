"""Load CSV files with a header into a cleaned table, select the best regressor and predict."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct

from tonewatch.functions.columns import named
from tonewatch.jobs import regression
from tonewatch.jobs.training import model_path
from tonewatch.models.regressors import REGRESSORS
from tonewatch.operators.outliers import trim_extremes
from tonewatch.operators.profiling import value_counts
from tonewatch.operators.sampling import with_derived_key
from tonewatch.operators.statements import run_statement, split_by_rules
from tonewatch.sources.csv_files import read_as, read_inferred
from tonewatch.sources.storage import materialize
from tonewatch.sources.tables import Warehouse

RECORD_COLUMN = "_record"


@dataclass(frozen=True)
class Cleaning:
    """Configuration for cleaning raw records and writing them to a table.

    Records matching any of the SQL `rules` are quarantined. Remaining records are dropped if
    their `trim_column` is missing or extreme. `read_as` maps columns to the type to cast them to:
    'double', 'bigint' or 'date'. One malformed value causes such a column to be inferred and
    stored as a string, but rules, statements and targets treat only that value as null.
    """

    table: str
    rules: Sequence[str]
    trim_column: str
    group_column: str
    read_as: Mapping[str, str] = field(default_factory=dict)


def load_table(folder: str, warehouse: Warehouse, config: Cleaning) -> DataFrame:
    """Overwrite the table with the folder's clean records and return it.

    Also writes flagged records to `<table>_anomalies` and per-group row counts to `<table>_counts`.
    """
    raw_df = materialize(read_inferred(warehouse.spark, folder))
    typed_df = read_as(raw_df.withColumn(RECORD_COLUMN, struct("*")), config.read_as)
    anomalies_df, valid_df = split_by_rules(typed_df, config.rules)
    warehouse.table(f"{config.table}_anomalies").replace(
        anomalies_df.select(f"{RECORD_COLUMN}.*")
    )
    trimmed_df = trim_extremes(valid_df, config.trim_column)
    warehouse.table(config.table).replace(trimmed_df.select(f"{RECORD_COLUMN}.*"))

    stored_df = warehouse.read(config.table)
    counts_df = value_counts(stored_df, config.group_column).orderBy("count_rank")
    warehouse.table(f"{config.table}_counts").replace(counts_df)
    return stored_df


def load_and_report(
    folder: str, warehouse: Warehouse, config: Cleaning, statement: str
) -> DataFrame:
    """Run `load_table`, then return the result of the SQL statement on the stored table."""
    stored_df = read_as(load_table(folder, warehouse, config), config.read_as)
    return run_statement(warehouse.spark, statement, {config.table: stored_df})


def load_and_predict(
    folder: str,
    warehouse: Warehouse,
    config: Cleaning,
    key: str,
    target: str,
    candidates: Mapping[str, regression.FitFunction] = REGRESSORS,
) -> DataFrame:
    """Run `load_table` and compare the regressors, then save, reload and apply the best one.

    Rows without an integer `key` are dropped, and duplicate rows are kept. Date and all-null
    columns are not used as features. The comparison is written to `<table>_ranking` and the
    returned rows to `<table>_predictions`: a `prediction` for each held-out row (`split_name`
    'test') and for each row without a target ('unsold').
    """
    date_casts = {
        name: data_type
        for name, data_type in config.read_as.items()
        if data_type == "date"
    }
    stored_df = load_table(folder, warehouse, config)
    df = read_as(stored_df, date_casts | {key: "bigint", target: "double"})
    non_null_counts = df.agg(*(F.count(named(name)) for name in df.columns)).first()
    all_null_columns = [
        name
        for name, count in zip(df.columns, non_null_counts)
        if not count and name != target
    ]
    df = with_derived_key(
        df.filter(named(key).isNotNull()).drop(*all_null_columns), RECORD_COLUMN
    )
    df = df.withColumn(key, struct(named(key).alias("id"), RECORD_COLUMN)).drop(
        RECORD_COLUMN
    )
    task = regression.RegressionTask.prepare(materialize(df), key, target)

    ranking_df, models = regression.fit_and_rank(task, candidates=candidates)
    warehouse.table(f"{config.table}_ranking").replace(ranking_df)
    best_model_name = (
        warehouse.read(f"{config.table}_ranking")
        .orderBy("model_rank")
        .first()
        .model_name
    )
    model_dir = model_path(warehouse, config.table)
    regression.save_model(warehouse.spark, models[best_model_name], model_dir)

    inference_df = task.split.test.unionByName(
        task.unlabelled.withColumn("split_name", lit("unsold"))
    )
    predictions_df = regression.load_model(warehouse.spark, model_dir).transform(
        inference_df
    )
    base_columns = [named(key)["id"].alias(key), "split_name", named(target)]
    predictions_table = warehouse.table(f"{config.table}_predictions")
    predictions_table.replace(
        predictions_df.select(
            *base_columns, lit(best_model_name).alias("model_name"), "prediction"
        )
    )
    return predictions_table.read()
