"""Term frequencies. Terms are n-grams of cleaned words, built after dropping single letters."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    desc,
    explode,
    inline,
    row_number,
    split,
    when,
)

from tonewatch.functions.columns import named
from tonewatch.functions.term_batches import MIN_TERM_LETTERS, count_terms
from tonewatch.functions.text import remove_noise, word_windows, words

# Estimates undercount by at most the total term occurrences divided by this value.
COUNT_ACCURACY = 1_000_000


def ngram_length(term: Column) -> Column:
    """Return the number of words in a term."""
    return F.size(split(term, " "))


def explode_terms(
    df: DataFrame, text_col: str, max_ngram: int, keep_cols: Sequence[str]
) -> DataFrame:
    """Explode each text into one row per `term` occurrence, retaining `keep_cols`."""
    word_cols = [f"w{n}" for n in range(1, max_ngram + 1)]
    ngrams = [
        when(col(last_col).isNotNull(), concat_ws(" ", *word_cols[:size]))
        for size, last_col in enumerate(word_cols, start=1)
    ]
    return (
        df.select(*keep_cols, words(named(text_col), MIN_TERM_LETTERS).alias("words"))
        .select(*keep_cols, inline(word_windows(col("words"), max_ngram)))
        .select(*keep_cols, explode(array(*ngrams)).alias("term"))
        .filter(col("term").isNotNull())
    )


def term_counts(df: DataFrame, text_col: str, max_ngram: int) -> DataFrame:
    """Compute the total `occurrences` and document frequency (`review_count`) of each `term`.

    Each batch of texts is pre-aggregated map-side, so computing document frequency does not
    require shuffling (row, term) pairs.
    """

    def count_batch_terms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield count_terms(batch.column(0), max_ngram)

    return (
        df.select(remove_noise(named(text_col)).alias("text"))
        .mapInArrow(
            count_batch_terms, "term string, occurrences bigint, review_count bigint"
        )
        .groupBy("term")
        .agg(
            F.sum("occurrences").alias("occurrences"),
            F.sum("review_count").alias("review_count"),
        )
    )


def top_terms(
    counts_df: DataFrame, count: int, frequency_col: str = "occurrences"
) -> DataFrame:
    """Return the `count` most frequent terms with a 1-based `term_rank`, ties in code point order."""
    order_by = [desc(frequency_col), "term"]
    top_df = counts_df.orderBy(*order_by).limit(count)
    return top_df.withColumn("term_rank", row_number().over(Window.orderBy(*order_by)))


def estimate_top_terms(
    df: DataFrame,
    text_col: str,
    max_ngram: int,
    count: int,
    accuracy: int = COUNT_ACCURACY,
) -> DataFrame:
    """Estimate the most frequent terms; `estimated_count` is a lower bound on the true count.

    Each task maintains a Misra-Gries summary: when it grows too large, all counts are decremented
    by the same amount and the least frequent terms are evicted. This keeps the long tail of rare
    terms out of the shuffle. Each decrement applies to more than `accuracy` terms, so the
    undercount is at most the total occurrences divided by `accuracy`.
    """
    capacity = max(accuracy, count)

    def merge_and_prune(partial_counts: list[pa.Table]) -> pa.Table:
        merged = pa.concat_tables(partial_counts).group_by("term", use_threads=False)
        merged = merged.aggregate([("occurrences", "sum")])
        terms = merged["term"]
        counts = merged["occurrences_sum"].to_numpy()
        if len(counts) > capacity:
            indices = np.argpartition(-counts, capacity)
            top_indices = indices[:capacity]
            terms = terms.take(top_indices)
            counts = counts[top_indices] - counts[indices[capacity]]
        return pa.table({"term": terms, "occurrences": counts})

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial_counts = []
        for batch in batches:
            partial_counts.append(pa.table(count_terms(batch.column(0), max_ngram)))
            partial_counts[-1] = partial_counts[-1].drop_columns("review_count")
            if sum(map(len, partial_counts)) > 2 * capacity:
                partial_counts = [merge_and_prune(partial_counts)]
        if partial_counts:
            yield from merge_and_prune(partial_counts).to_batches()

    estimates_df = (
        df.select(remove_noise(named(text_col)).alias("text"))
        .mapInArrow(summarize_partition, "term string, occurrences bigint")
        .groupBy("term")
        .agg(F.sum("occurrences").alias("estimated_count"))
    )
    return top_terms(estimates_df, count, "estimated_count")
