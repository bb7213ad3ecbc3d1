"""Collocations (bigrams that occur more often than chance) and the word clouds built on them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    inline,
    left,
    length,
    log,
    struct,
    try_divide,
    when,
)

from tonewatch.functions.columns import named
from tonewatch.functions.text import word_windows, words
from tonewatch.operators.lookup import lookup_join
from tonewatch.operators.ranking import top_n_per_group
from tonewatch.operators.words import TOP_WORDS, flag_listed_words, drop_listed_words
from tonewatch.sources.storage import materialize

# The log-likelihood ratio above which a bigram counts as a phrase.
PHRASE_THRESHOLD = 30.0


def find_collocations(
    labelled: DataFrame,
    text: str,
    stop_words: DataFrame,
    threshold: float = PHRASE_THRESHOLD,
) -> DataFrame:
    """Return each `label`'s bigrams of non-stop words whose `g_score` exceeds `threshold`."""
    phrases = _filter_significant_bigrams(
        _count_bigrams(labelled, text, stop_words), threshold
    )
    phrase = concat_ws(" ", "w1", "w2").alias("phrase")
    return phrases.select("label", phrase, "occurrences", "g_score")


def get_word_cloud_terms(
    labelled: DataFrame,
    text: str,
    stop_words: DataFrame,
    count: int = TOP_WORDS,
    threshold: float = PHRASE_THRESHOLD,
) -> DataFrame:
    """Return each `label`'s word cloud terms, with a `weight` relative to its most frequent term.

    A plural is merged into its singular if both occur for the label. A phrase becomes a separate
    term, and its occurrences are subtracted from the counts of its two words.
    """
    bigram_counts = _merge_plurals(_count_bigrams(labelled, text, stop_words))
    freq = col("occurrences")

    def term_delta(term: Column, delta: Column) -> Column:
        return struct(term.alias("term"), delta.alias("occurrences"))

    w1, w2 = col("w1"), col("w2")
    deltas = array(
        term_delta(concat_ws(" ", w1, w2), freq),
        term_delta(w1, -freq),
        term_delta(w2, -freq),
    )
    term_counts = (
        bigram_counts.select("label", w1.alias("term"), freq)
        .unionByName(
            _filter_significant_bigrams(bigram_counts, threshold).select(
                "label", inline(deltas)
            )
        )
        .groupBy("label", "term")
        .agg(F.sum(freq).alias("occurrences"))
        .filter(freq > 0)
    )
    top_terms = top_n_per_group(
        term_counts, "term_rank", ["label"], [freq.desc(), "term"], count
    )
    weight = freq / F.max(freq).over(Window.partitionBy("label"))
    return top_terms.select("label", "term", freq, weight.alias("weight"), "term_rank")


def _count_bigrams(labelled: DataFrame, text: str, stop_words: DataFrame) -> DataFrame:
    """Count how often each non-stop word `w1` is followed by `w2`.

    `w2` is null for a stop word or the end of a text, so one scan gives word and bigram counts.
    """
    counts = (
        labelled.select("label", words(named(text)).alias("words"))
        .select("label", inline(word_windows(col("words"), 2)))
        .groupBy("label", "w1", "w2")
        .agg(F.count("*").alias("occurrences"))
    )
    counts = flag_listed_words(
        drop_listed_words(counts, stop_words, "w1"), stop_words, "stops", "w2"
    )
    next_word = when(~col("stops"), col("w2")).alias("w2")
    return materialize(counts.select("label", "w1", next_word, "occurrences"))


def _filter_significant_bigrams(
    bigram_counts: DataFrame, threshold: float
) -> DataFrame:
    """Keep bigrams that are over-represented within their label by Dunning's log-likelihood test."""
    bigrams = bigram_counts.filter(col("w2").isNotNull())
    table = bigrams
    marginals = {
        "firsts": ["label", "w1"],
        "seconds": ["label", "w2"],
        "total": ["label"],
    }
    for name, keys in marginals.items():
        table = lookup_join(
            table,
            bigrams.groupBy(keys).agg(F.sum("occurrences").alias(name)),
            keys,
            name,
        )

    joint_count, w1_count, w2_count, total = (
        col(n).cast("double") for n in ("occurrences", *marginals)
    )
    contingency_cells = [
        (joint_count, w1_count, w2_count),
        (w1_count - joint_count, w1_count, total - w2_count),
        (w2_count - joint_count, total - w1_count, w2_count),
        (total - w1_count - w2_count + joint_count, total - w1_count, total - w2_count),
    ]
    g_score = 2 * sum(
        when(
            observed > 0,
            observed * log(try_divide(observed * total, row_sum * col_sum)),
        ).otherwise(0.0)
        for observed, row_sum, col_sum in contingency_cells
    )
    candidates = table.filter(joint_count * total > w1_count * w2_count).withColumn(
        "g_score", g_score
    )
    return candidates.filter(col("g_score") > threshold)


def _merge_plurals(bigram_counts: DataFrame) -> DataFrame:
    """Replace a word ending in a single 's' with its stem, if the stem also occurs for the label."""
    vocabulary = bigram_counts.groupBy("label", "w1").agg(
        F.sum("occurrences").alias("uses")
    )
    plurals = (
        vocabulary.filter(col("w1").rlike("[^s]s$"))
        .withColumn("stem", left("w1", length("w1") - 1))
        .join(vocabulary.select("label", col("w1").alias("stem")), ["label", "stem"])
    )
    merged = bigram_counts
    for word_col in ("w1", "w2"):
        stems = plurals.withColumnRenamed("w1", word_col)
        merged = lookup_join(merged, stems, ["label", word_col], "uses", "left")
        merged = merged.withColumn(word_col, coalesce("stem", word_col)).drop(
            "stem", "uses"
        )
    return materialize(
        merged.groupBy("label", "w1", "w2").agg(
            F.sum("occurrences").alias("occurrences")
        )
    )
