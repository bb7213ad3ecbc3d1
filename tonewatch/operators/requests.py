"""Validation and scoring of prediction requests, given as rows with an endpoint and a JSON body."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    forall,
    inline_outer,
    isnotnull,
    lit,
    posexplode_outer,
    size,
    sort_array,
    struct,
    when,
)

from tonewatch.functions import json_bodies
from tonewatch.functions.text import preview
from tonewatch.models.sentiment import SentimentModel

SINGLE_ENDPOINT = "/predict"
LIST_ENDPOINT = "/predict_batch"
SINGLE_PREVIEW, LIST_PREVIEW = 100, 80
ACCEPTED, UNPROCESSABLE = 200, 422
VALID = "ok"


def validate_requests(requests_df: DataFrame) -> DataFrame:
    """Add a validation `verdict` to every request and the parsed `texts` to valid ones.

    The verdict is the first match among 'other_endpoint', 'bad_json', 'missing_field',
    'wrong_type' and 'ok'. The `body` is retained only for rejected requests.
    """
    endpoint, body = col("endpoint"), col("body")

    def choose_by_endpoint(single_expr: Column, list_expr: Column) -> Column:
        return when(endpoint == SINGLE_ENDPOINT, single_expr).when(
            endpoint == LIST_ENDPOINT, list_expr
        )

    parsed_df = requests_df.withColumn(
        "_is_json", json_bodies.is_single_json_value(body)
    )
    is_json = col("_is_json")
    fallback = col("_retried")
    required_field = choose_by_endpoint(lit("text"), lit("texts"))
    parsed_df = parsed_df.withColumn(
        "_retried", json_bodies.parse_oversized_member(body, required_field, ~is_json)
    )
    parsed_texts = choose_by_endpoint(
        array(json_bodies.get_string_member(body, "text")),
        json_bodies.get_string_list_member(body, "texts"),
    )
    fallback_texts = choose_by_endpoint(array(fallback["string"]), fallback["strings"])
    parsed_df = parsed_df.withColumn(
        "texts", when(is_json, parsed_texts).otherwise(fallback_texts)
    )
    texts = col("texts")
    has_field = choose_by_endpoint(
        *(json_bodies.has_member(body, name) for name in ("text", "texts"))
    )
    verdict = (
        when(~endpoint.isin(SINGLE_ENDPOINT, LIST_ENDPOINT), "other_endpoint")
        .when(~is_json & fallback["present"].isNull(), "bad_json")
        .when(forall(texts, isnotnull), VALID)
        .when(coalesce(fallback["present"], has_field), "wrong_type")
        .otherwise("missing_field")
    )
    is_valid = col("verdict") == VALID
    return (
        parsed_df.withColumn("verdict", verdict)
        .withColumns({"texts": when(is_valid, texts), "body": when(~is_valid, body)})
        .drop("_is_json", "_retried")
    )


def filter_valid_requests(validated_df: DataFrame) -> DataFrame:
    """Return the requests that passed validation."""
    return validated_df.filter(col("verdict") == VALID).drop("body", "verdict")


def rejected_requests(validated_df: DataFrame) -> DataFrame:
    """Return the requests that failed validation, with their raw body and verdict."""
    return validated_df.filter(col("verdict") != VALID).drop("texts")


def score_request_texts(valid_df: DataFrame, model: SentimentModel) -> DataFrame:
    """Return one row per text with the request's `total`, the `text_index`, score and preview.

    A request with an empty list yields one row with a `total` of 0 and null per-text columns.
    """
    texts_df = valid_df.select(
        "request_id",
        "endpoint",
        size("texts").cast("bigint").alias("total"),
        posexplode_outer("texts").alias("text_index", "text"),
    )
    has_text = col("text_index").isNotNull()
    preview_length = when(col("endpoint") == SINGLE_ENDPOINT, SINGLE_PREVIEW).otherwise(
        LIST_PREVIEW
    )
    return (
        model.score(texts_df, "text", rounded=True)
        .withColumns(
            {name: when(has_text, col(name)) for name in ("prediction", "confidence")}
        )
        .withColumn("preview", preview(col("text"), preview_length))
        .drop("text")
    )


def single_responses(answers: DataFrame) -> DataFrame:
    """Build one response per single-text request."""
    single_df = answers.filter(col("endpoint") == SINGLE_ENDPOINT)
    return single_df.select("request_id", "prediction", "confidence", "preview")


def list_responses(answers: DataFrame) -> DataFrame:
    """Build one response per list request, with a `results` array in input order.

    Each collected array is bounded by the number of texts in a single request body.
    """
    result = struct("text_index", "prediction", "confidence", "preview")
    results = sort_array(collect_list(when(col("text_index").isNotNull(), result)))
    list_df = answers.filter(col("endpoint") == LIST_ENDPOINT)
    return list_df.groupBy("request_id", "total").agg(results.alias("results"))


def flatten_responses(responses_df: DataFrame) -> DataFrame:
    """Flatten single or list responses to the `score_request_texts` schema, without `endpoint`."""
    if "results" in responses_df.columns:
        return responses_df.select("request_id", "total", inline_outer("results"))
    constant_cols = [lit(1).cast("bigint").alias("total"), lit(0).alias("text_index")]
    return responses_df.select(
        "request_id", *constant_cols, "prediction", "confidence", "preview"
    )
