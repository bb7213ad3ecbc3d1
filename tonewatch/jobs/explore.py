"""Exploratory analysis of raw review files before model training."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    explode,
    explode_outer,
    lit,
    split,
    when,
)

from tonewatch.functions.labels import rating_label
from tonewatch.functions.text import normalize_text, text_length
from tonewatch.operators.quantiles import describe_length_histogram
from tonewatch.operators.words import (
    merge_word_counts,
    top_words_from_counts,
    clean_token_counts,
)
from tonewatch.session import create_local_dataframe
from tonewatch.sources.csv_files import read_review_folder
from tonewatch.sources.storage import materialize, repartition_small_scan
from tonewatch.sources.tables import Warehouse

TOP_WORDS_TABLE = "top_words"
LENGTH_STAT_ALIASES = {
    "mean_value": "mean_length",
    "sd_value": "sd_length",
    "min_value": "min_length",
    "q1": "q1_length",
    "median_value": "median_length",
    "q3": "q3_length",
    "max_value": "max_length",
}


def explore(folder: str, stop_words_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Write the most frequent words per class to `top_words` and return the `length_profile`.

    The files are parsed once and not cached: a single aggregation counts both words and lengths.
    """
    counts_df = materialize(
        _count_tokens_and_lengths(
            repartition_small_scan(read_review_folder(warehouse.spark, folder).accepted)
        )
    )
    is_length_row = col("piece").isNull()
    word_counts_df = merge_word_counts(
        clean_token_counts(counts_df.filter(~is_length_row), ["label"]), ["label"]
    )
    warehouse.table(TOP_WORDS_TABLE).replace(
        top_words_from_counts(word_counts_df, stop_words_df)
    )
    return length_profile(
        counts_df.filter(is_length_row).withColumnRenamed("count", "frequency")
    )


def length_profile(histogram_df: DataFrame) -> DataFrame:
    """Return counts, raw length statistics and mean cleaned length per label and for 'all'.

    For each `label` and raw `length`, the histogram contains the record count (`frequency`) and
    the sum of cleaned text lengths (`cleaned`).
    """
    labels = explode(array("label", lit("all"))).alias("label")
    histogram_df = histogram_df.select(labels, "length", "frequency", "cleaned")
    default_total_df = create_local_dataframe(
        histogram_df.sparkSession, [("all", 0)], "label string, frequency int"
    )
    totals_df = (
        histogram_df.unionByName(default_total_df, allowMissingColumns=True)
        .groupBy("label")
        .agg(F.sum("frequency").alias("records"), F.sum("cleaned").alias("cleaned"))
    )
    length_stats_df = describe_length_histogram(
        histogram_df, ["label"]
    ).withColumnsRenamed(LENGTH_STAT_ALIASES)
    return totals_df.join(length_stats_df, "label", "left").select(
        "label",
        "records",
        coalesce("value_count", lit(0)).alias("texts"),
        *LENGTH_STAT_ALIASES.values(),
        (col("cleaned") / col("value_count")).alias("mean_cleaned_length"),
    )


def _count_tokens_and_lengths(reviews_df: DataFrame) -> DataFrame:
    """Count each raw token (`piece`) and text `length` per label; length rows have a null `piece`."""
    text = col("review_text")
    label = rating_label(col("sentiment"))
    tokens = coalesce(when(label.isNotNull(), split(text, " ")), array())
    tokens_df = reviews_df.select(
        coalesce(label, lit("unlabelled")).alias("label"),
        text_length(text).alias("length"),
        text_length(normalize_text(text)).alias("cleaned"),
        concat(array(lit(None).cast("string")), tokens).alias("pieces"),
    )
    length = when(col("piece").isNull(), col("length")).alias("length")
    return (
        tokens_df.withColumn("piece", explode_outer("pieces"))
        .groupBy("label", "piece", length)
        .agg(count("*").alias("count"), F.sum("cleaned").alias("cleaned"))
    )
