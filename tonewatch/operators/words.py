"""Word count and document frequency operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    desc,
    explode,
    explode_outer,
    lit,
    split,
)

from tonewatch.functions.columns import named
from tonewatch.functions.text import words
from tonewatch.operators.ranking import top_n_per_group

TOP_WORDS = 100


def word_counts(
    df: DataFrame, text_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count the `occurrences` of each cleaned `word` per group."""
    return merge_word_counts(partial_word_counts(df, text_col, group_cols), group_cols)


def partial_word_counts(
    df: DataFrame, text_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return a `count` per group, `word` and raw token. Groups without words keep a null word.

    No cleaning rule spans a space, so the raw space-delimited tokens are counted first and only
    the distinct ones are cleaned.
    """
    tokens = df.select(
        *group_cols, explode_outer(split(named(text_col), " ")).alias("piece")
    )
    return clean_token_counts(tokens.groupBy(*group_cols, "piece").count(), group_cols)


def clean_token_counts(counts: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Explode each raw token (`piece`) into cleaned words, or null if none, keeping its `count`."""
    return counts.select(
        *group_cols, explode_outer(words(col("piece"))).alias("word"), "count"
    )


def merge_word_counts(
    partial_counts: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Sum the partial counts into `occurrences` per group and non-null `word`."""
    counts = partial_counts.filter(col("word").isNotNull())
    return counts.groupBy(*group_cols, "word").agg(F.sum("count").alias("occurrences"))


def document_frequencies(df: DataFrame, text_col: str) -> DataFrame:
    """Count the rows that contain each cleaned `word`, as `review_count`."""
    document_words = df.select(
        explode(array_distinct(words(named(text_col)))).alias("word")
    )
    return document_words.groupBy("word").agg(count("*").alias("review_count"))


def flag_listed_words(
    df: DataFrame, lookup_df: DataFrame, flag_col: str, word_col: str = "word"
) -> DataFrame:
    """Flag the rows whose word is in `lookup_df`, which must be a single column of unique words.

    Apply this after aggregation, when frequent words no longer skew the join. Spark broadcasts
    the lookup table only if it is small enough.
    """
    flagged_words = lookup_df.toDF(word_col).withColumn(flag_col, lit(True))
    return df.join(flagged_words, word_col, "left").withColumn(
        flag_col, col(flag_col).isNotNull()
    )


def drop_listed_words(
    df: DataFrame, lookup_df: DataFrame, word_col: str = "word"
) -> DataFrame:
    """Drop the rows whose word is in `lookup_df`."""
    return df.join(lookup_df.toDF(word_col), word_col, "left_anti").select(
        *map(named, df.columns)
    )


def top_words_by_label(
    labelled_df: DataFrame, text_col: str, stop_words: DataFrame, top_n: int = TOP_WORDS
) -> DataFrame:
    """Return the most frequent words per `label`, excluding stop words, with a 1-based `word_rank`."""
    return top_words_from_counts(
        word_counts(labelled_df, text_col, ["label"]), stop_words, top_n
    )


def top_words_from_counts(
    counts: DataFrame, stop_words: DataFrame, top_n: int = TOP_WORDS
) -> DataFrame:
    """Compute `top_words_by_label` from pre-aggregated (label, word, occurrences) rows."""
    counts = drop_listed_words(counts, stop_words)
    return top_n_per_group(
        counts, "word_rank", ["label"], [desc("occurrences"), "word"], top_n
    )
