"""The four drift checks: class balance, text length, vocabulary and confidence.

Rows are first reduced to per-group aggregates, which can be merged across inputs or batches.
The same checks therefore work on a snapshot, per day, per product and on a stream, and a hot
key shuffles at most one row per upstream task.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode_outer,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    sort_array,
    try_divide,
    when,
)

from tonewatch.functions.columns import named
from tonewatch.functions.labels import CONFIDENCE_DECIMALS, POSITIVE
from tonewatch.functions.numbers import percent, round_half_even, rounded_percent
from tonewatch.functions.text import text_length, words
from tonewatch.models.sentiment import SentimentModel
from tonewatch.operators.lookup import fits_broadcast
from tonewatch.operators.ranking import top_n_per_group
from tonewatch.operators.words import flag_listed_words, partial_word_counts
from tonewatch.sources.storage import materialize

OK, WARNING, ALERT = "ok", "warning", "alert"
MAX_UNKNOWN_EXAMPLES = 10

# Sketches of 2**14 registers estimate a distinct count with a standard error below 1 percent.
SKETCH_BITS = 14


@dataclass(frozen=True)
class Thresholds:
    """Drift thresholds. Comparisons are strict: a value equal to a threshold does not trigger it."""

    one_class_alert_pct: float = 90.0
    positive_warning_pct: float = 70.0
    length_alert_pct: float = 20.0
    unknown_alert_pct: float = 50.0
    unknown_warning_pct: float = 35.0
    confidence_alert: float = 0.70
    confidence_warning: float = 0.80
    low_confidence: float = 0.70


DEFAULT_THRESHOLDS = Thresholds()


def build_drift_report(
    baseline: DataFrame,
    current: DataFrame,
    model: SentimentModel,
    text: str,
    by: Sequence[str] = (),
    limits: Thresholds = DEFAULT_THRESHOLDS,
    current_words: DataFrame | None = None,
) -> DataFrame:
    """Run all four checks, overall or for each group of `current` against that group's baseline.

    Pass `current_words` to reuse an existing result of `flag_known_words`.
    """
    if current_words is None:
        current_words = flag_known_words(
            current, text, model.terms, by, small_groups=bool(by)
        )
    totals = merge_aggregates(
        [
            baseline.groupBy(*by).agg(*length_aggregates(text, "baseline")),
            aggregate_current(current, model, text, by, limits),
            aggregate_word_flags(current_words, by),
        ],
        by,
    )
    if by:
        totals = totals.filter(col("current_rows") > 0)
    return totals.select(*by, *report_columns(limits))


def prediction_drift(
    scored: DataFrame,
    by: Sequence[Column | str] = (),
    limits: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Return the predicted class distribution and drift status per group."""
    row_count = col("current_rows")
    totals = scored.groupBy(*by).agg(
        count("*").alias("current_rows"), *score_aggregates(limits)
    )
    positive_pct, status = prediction_check(limits)
    negative_pct = percent(row_count - col("positives"), row_count).alias(
        "negative_pct"
    )
    group_cols = totals.columns[: len(by)]
    return totals.select(
        *group_cols, row_count, positive_pct, negative_pct, status.alias("status")
    )


def confidence_drift(
    scored: DataFrame,
    by: Sequence[Column | str] = (),
    limits: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Return the mean and minimum confidence, low-confidence rate and drift status per group."""
    totals = scored.groupBy(*by).agg(
        count("*").alias("current_rows"), *score_aggregates(limits)
    )
    *metrics, status = confidence_check(limits)
    group_cols = totals.columns[: len(by)]
    return totals.select(*group_cols, "current_rows", *metrics, status.alias("status"))


def length_drift(
    baseline: DataFrame,
    current: DataFrame,
    text: str,
    by: Sequence[Column | str] = (),
    limits: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Compare each group's mean text length with the overall baseline and assign a drift status."""
    totals = current.groupBy(*by).agg(*length_aggregates(text, "current"))
    *metrics, status = length_check(limits)
    return totals.withColumns(baseline_constants(baseline, text)).select(
        *totals.columns[: len(by)],
        col("current_texts").alias("texts"),
        *metrics,
        status.alias("status"),
    )


def vocabulary_drift(
    current: DataFrame,
    text: str,
    terms: DataFrame,
    by: Sequence[str] = (),
    limits: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Return each group's percentage of distinct words not in `terms`, status and examples."""
    flagged = materialize(flag_known_words(current, text, terms, by))
    unknown = flagged.filter(col("word").isNotNull() & ~col("known"))
    examples = top_n_per_group(
        unknown, "place", by, ["word"], MAX_UNKNOWN_EXAMPLES
    ).select(*by, "word")
    combined = aggregate_word_flags(flagged, by).unionByName(
        examples, allowMissingColumns=True
    )
    totals = combined.groupBy(*by).agg(
        F.sum("words").alias("words"),
        F.sum("unknown_words").alias("unknown_words"),
        array_join(sort_array(collect_list("word")), " ").alias("examples"),
    )
    *metrics, status = vocabulary_check(limits)
    return totals.select(*by, *metrics, status.alias("status"), "examples")


def estimate_vocabulary_drift(
    current: DataFrame,
    text: str,
    terms: DataFrame,
    day: str,
    limits: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Estimate daily and cumulative counts of distinct words and out-of-vocabulary words.

    If the terms can be broadcast, only HyperLogLog sketches are shuffled. Otherwise each day's
    distinct words are shuffled, never individual occurrences. Running totals merge one row per day.
    """
    tokens = current.select(day, explode_outer(words(named(text))).alias("word"))
    if fits_broadcast(vocabulary := terms.select("term")):
        tokens = flag_listed_words(tokens, broadcast(vocabulary), "known")
    else:
        tokens = flag_listed_words(tokens.distinct(), vocabulary, "known")
    sketches = tokens.groupBy(day).agg(
        hll_sketch_agg("word", SKETCH_BITS).alias("all"),
        hll_sketch_agg(when(~col("known"), col("word")), SKETCH_BITS).alias("unknown"),
    )

    def estimate_counts(
        all_sketch: Column, unknown_sketch: Column, names: Sequence[str]
    ) -> list[Column]:
        total = hll_sketch_estimate(all_sketch)
        unknown = least(hll_sketch_estimate(unknown_sketch), total)
        return [total.alias(names[0]), unknown.alias(names[1])]

    cumulative = [
        hll_union_agg(name).over(Window.orderBy(day)) for name in ("all", "unknown")
    ]
    counts = sketches.select(
        day,
        *estimate_counts(col("all"), col("unknown"), ["words", "unknown_words"]),
        *estimate_counts(*cumulative, ["words_to_date", "unknown_to_date"]),
    )
    unknown_pct = coalesce(percent(col("unknown_words"), col("words")), lit(0.0))
    return counts.withColumns(
        {"unknown_pct": unknown_pct, "status": _vocabulary_status(unknown_pct, limits)}
    )


def length_aggregates(text: str, prefix: str) -> list[Column]:
    """Build the aggregates for the length check. `prefix` is 'baseline' or 'current'."""
    return [
        count("*").alias(f"{prefix}_rows"),
        count(named(text)).alias(f"{prefix}_texts"),
        F.sum(text_length(named(text))).alias(f"{prefix}_characters"),
    ]


def score_aggregates(limits: Thresholds) -> list[Column]:
    """Build the aggregates over scored rows for the prediction and confidence checks."""
    return [
        count_if(col("prediction") == POSITIVE).alias("positives"),
        F.sum("confidence").alias("summed_confidence"),
        F.min("confidence").alias("least_confidence"),
        count_if(col("confidence") < limits.low_confidence).alias("unsure_rows"),
    ]


def aggregate_current(
    current: DataFrame,
    model: SentimentModel,
    text: str,
    by: Sequence[str],
    limits: Thresholds,
) -> DataFrame:
    """Score the rows once and aggregate them for the prediction, length and confidence checks."""
    scored = model.score(current, text)
    return scored.groupBy(*by).agg(
        *length_aggregates(text, "current"), *score_aggregates(limits)
    )


def baseline_constants(baseline: DataFrame, text: str) -> dict[str, Column]:
    """Return the baseline aggregates shared by all groups as literal columns."""
    totals = baseline.agg(*length_aggregates(text, "baseline")).first()
    return {name: lit(value).cast("bigint") for name, value in totals.asDict().items()}


def flag_known_words(
    current: DataFrame,
    text: str,
    terms: DataFrame,
    by: Sequence[str] = (),
    small_groups: bool = False,
) -> DataFrame:
    """Return each group's distinct words with a `known` flag. A null word preserves empty groups.

    Set `small_groups` when raw tokens repeat too rarely to be worth aggregating before cleaning.
    """
    if small_groups:
        tokens = current.select(*by, explode_outer(words(named(text))).alias("word"))
    else:
        tokens = partial_word_counts(current, text, by).drop("count")
    return flag_listed_words(tokens.distinct(), terms.select("term"), "known")


def aggregate_word_flags(flagged: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate the output of `flag_known_words` for the vocabulary check."""
    unknown = when(~col("known"), col("word"))
    return flagged.groupBy(*by).agg(
        count("word").alias("words"), count(unknown).alias("unknown_words")
    )


def merge_aggregates(aggregates: Sequence[DataFrame], by: Sequence[str]) -> DataFrame:
    """Merge partial aggregates into one row per group. Missing counts and sums default to 0."""
    combined = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), aggregates
    )
    sum_cols = [
        name for name in combined.columns if name not in (*by, "least_confidence")
    ]
    return combined.groupBy(*by).agg(
        F.min("least_confidence").alias("least_confidence"),
        *(coalesce(F.sum(name), lit(0)).alias(name) for name in sum_cols),
    )


def report_columns(limits: Thresholds) -> list[Column]:
    """Build the metric and status columns of all four checks from the merged aggregates."""
    checks = (prediction_check, length_check, vocabulary_check, confidence_check)
    check_cols = [column for check in checks for column in check(limits)]
    return [col("baseline_rows"), col("current_rows"), *check_cols]


def prediction_check(limits: Thresholds) -> list[Column]:
    """Alert if either class dominates. Only the positive class has a warning threshold."""
    row_count = col("current_rows")
    positives = col("positives")
    positive_pct = percent(positives, row_count)
    negative_pct = percent(row_count - positives, row_count)
    status = _status(
        greatest(positive_pct, negative_pct) > limits.one_class_alert_pct,
        positive_pct > limits.positive_warning_pct,
    )
    return [positive_pct.alias("positive_pct"), status.alias("prediction_status")]


def length_check(limits: Thresholds) -> list[Column]:
    """Alert if the mean length deviates too far from the baseline in either direction."""
    old_sum, new_sum = (
        col(f"{s}_characters").cast("double") for s in ("baseline", "current")
    )
    old_count = col("baseline_texts")
    new_count = col("current_texts")
    # Use a common denominator for both means so that only one floating-point step is inexact.
    change_pct = rounded_percent(
        F.abs(new_sum * old_count - old_sum * new_count), old_sum * new_count
    )
    change_pct = when(old_sum > 0, change_pct).otherwise(0.0)
    return [
        try_divide(old_sum, old_count).alias("baseline_length"),
        try_divide(new_sum, new_count).alias("current_length"),
        change_pct.alias("length_change_pct"),
        _status(change_pct > limits.length_alert_pct, lit(False)).alias(
            "length_status"
        ),
    ]


def vocabulary_check(limits: Thresholds) -> list[Column]:
    """Check the out-of-vocabulary rate of distinct words against the thresholds."""
    total = col("words")
    unknown = col("unknown_words")
    unknown_pct = coalesce(rounded_percent(unknown, total), lit(0.0))
    status = _vocabulary_status(unknown_pct, limits)
    return [
        total,
        unknown,
        unknown_pct.alias("unknown_pct"),
        status.alias("vocabulary_status"),
    ]


def confidence_check(limits: Thresholds) -> list[Column]:
    """Check the mean confidence. The minimum and the low-confidence rate are informational."""
    row_count = col("current_rows")
    mean = round_half_even(
        try_divide("summed_confidence", row_count), CONFIDENCE_DECIMALS
    )
    status = _status(mean < limits.confidence_alert, mean < limits.confidence_warning)
    return [
        mean.alias("mean_confidence"),
        round_half_even(col("least_confidence"), CONFIDENCE_DECIMALS).alias(
            "min_confidence"
        ),
        rounded_percent(col("unsure_rows"), row_count).alias("low_confidence_pct"),
        status.alias("confidence_status"),
    ]


def _vocabulary_status(unknown_pct: Column, limits: Thresholds) -> Column:
    return _status(
        unknown_pct > limits.unknown_alert_pct, unknown_pct > limits.unknown_warning_pct
    )


def _status(is_alert: Column, is_warning: Column) -> Column:
    return when(is_alert, ALERT).when(is_warning, WARNING).otherwise(OK)
