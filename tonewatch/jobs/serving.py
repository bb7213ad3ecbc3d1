"""Batch-process a log of scoring requests."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, explode, lit, size

from tonewatch.models.sentiment import SentimentModel
from tonewatch.operators import drift
from tonewatch.operators import requests as ops
from tonewatch.operators.feed import received_day
from tonewatch.sources.storage import repartition_small_scan
from tonewatch.sources.tables import Warehouse

CHECKED_REQUESTS = "checked_requests"
SERVED_DRIFT = "served_drift"
VALIDITY_PARTITION_EXPR = f"if(verdict = '{ops.VALID}', 'valid', 'rejected')"
# Maps each endpoint to its table name prefix and its response builder.
ENDPOINTS = {
    ops.SINGLE_ENDPOINT: ("single", ops.single_responses),
    ops.LIST_ENDPOINT: ("list", ops.list_responses),
}


def validate(requests_df: DataFrame, output: Warehouse) -> DataFrame:
    """Write requests to the 'valid' and 'rejected' partitions of `checked_requests`.

    Returns the `verdict` and `text_count` of each request.
    """
    valid_df, rejected_df = _split_by_validity(requests_df, output, CHECKED_REQUESTS)
    counts_df = valid_df.select(
        "request_id",
        lit(ops.VALID).alias("verdict"),
        size("texts").cast("bigint").alias("text_count"),
    )
    return counts_df.unionByName(
        rejected_df.select("request_id", "verdict"), allowMissingColumns=True
    )


def process_requests(
    requests_df: DataFrame, endpoint: str, model: SentimentModel, output: Warehouse
) -> DataFrame:
    """Deduplicate, validate and score the requests for one endpoint.

    Writes one JSON line per valid request to `single_responses` or `list_responses`. Invalid
    requests are quarantined in the 'rejected' partition of `single_requests` or `list_requests`.
    Returns one row per text, or one row for a request without texts, each with a `status_code`.
    """
    prefix, build_responses = ENDPOINTS[endpoint]
    endpoint_df = requests_df.filter(col("endpoint") == endpoint)
    valid_df, rejected_df = _split_by_validity(
        endpoint_df, output, f"{prefix}_requests"
    )
    responses = output.table(f"{prefix}_responses", file_format="json")
    responses.replace(
        build_responses(
            ops.score_request_texts(repartition_small_scan(valid_df), model)
        )
    )

    accepted_df = ops.flatten_responses(responses.read()).withColumn(
        "status_code", lit(ops.ACCEPTED)
    )
    errors_df = rejected_df.select(
        "request_id", lit(ops.UNPROCESSABLE).alias("status_code")
    )
    return errors_df.unionByName(accepted_df, allowMissingColumns=True)


def serve_and_monitor(
    requests_df: DataFrame,
    baseline_df: DataFrame,
    model: SentimentModel,
    output: Warehouse,
    text_col: str = "review_text",
    limits: drift.Thresholds = drift.DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Run `process_requests` for both endpoints, then write and return the `served_drift` report.

    For each day, the report counts stored responses and rejected requests, and runs the four drift
    checks on the full texts of valid requests against the baseline's `text_col` column.
    """
    group_cols = ["received_day"]
    agg_dfs = []
    text_dfs = []
    count_cols = {
        ops.SINGLE_ENDPOINT: "single_responses",
        ops.LIST_ENDPOINT: "batch_responses",
    }
    for endpoint, count_col in count_cols.items():
        process_requests(requests_df, endpoint, model, output)
        prefix, _ = ENDPOINTS[endpoint]
        stored_df = output.read(f"{prefix}_requests").withColumn(
            *group_cols, received_day()
        )
        accepted_df = stored_df.join(
            output.read(f"{prefix}_responses"), "request_id", "left_semi"
        )
        for df, name in (
            (accepted_df, count_col),
            (ops.rejected_requests(stored_df), "rejected"),
        ):
            agg_dfs.append(df.groupBy(group_cols).agg(count("*").alias(name)))
        text_dfs.append(
            ops.filter_valid_requests(stored_df).select(
                *group_cols, explode("texts").alias(text_col)
            )
        )

    served_df = repartition_small_scan(reduce(DataFrame.unionByName, text_dfs))
    agg_dfs.append(
        drift.aggregate_current(served_df, model, text_col, group_cols, limits)
    )
    agg_dfs.append(
        drift.aggregate_word_flags(
            drift.flag_known_words(served_df, text_col, model.terms, group_cols),
            group_cols,
        )
    )
    totals_df = drift.merge_aggregates(agg_dfs, group_cols).withColumns(
        drift.baseline_constants(baseline_df, text_col)
    )
    report_df = totals_df.select(
        *group_cols, *count_cols.values(), "rejected", *drift.report_columns(limits)
    )
    output.table(SERVED_DRIFT).replace(report_df)
    return output.read(SERVED_DRIFT)


def _split_by_validity(
    requests_df: DataFrame, output: Warehouse, table_name: str
) -> tuple[DataFrame, DataFrame]:
    table = output.table(table_name, partition=VALIDITY_PARTITION_EXPR)
    table.replace(ops.validate_requests(requests_df.dropDuplicates(["request_id"])))
    valid_df, rejected_df = (
        table.read([partition]) for partition in ("valid", "rejected")
    )
    return ops.filter_valid_requests(valid_df), ops.rejected_requests(rejected_df)
