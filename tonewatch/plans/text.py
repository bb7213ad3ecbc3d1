"""Queries that clean review texts and count their words, phrases and terms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, inline, when

from tonewatch.functions.text import normalize_text, has_tag_sign, text_length
from tonewatch.jobs.training import PRODUCTION, Corpus, split_reviews
from tonewatch.models.vocabulary import rank_terms
from tonewatch.operators import phrases, terms, words
from tonewatch.operators.frames import label_reviews, prepare_training_rows
from tonewatch.plans import sql_parts as sql
from tonewatch.sources.tables import Warehouse

TEXT_COLUMN = "review_text"


def _read_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return Warehouse(spark, data_dir).read_texts("reviews")


def _read_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return Warehouse(spark, data_dir).read("stop_words", "word string")


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review normalized for training and scoring, with its raw and cleaned lengths."""
    return (
        _read_reviews(spark, data_dir)
        .select(
            "review_id",
            normalize_text(col(TEXT_COLUMN)).alias("cleaned"),
            text_length(col(TEXT_COLUMN)).alias("raw_length"),
        )
        .withColumn("cleaned_length", text_length(col("cleaned")))
    )


CLEANED_TEXTS_SQL = f"""
    SELECT review_id, {sql.clean_text_expr(TEXT_COLUMN)} AS cleaned, length(review_text) AS raw_length,
           length(cleaned) AS cleaned_length
    FROM reviews"""


def clean_text_keep_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean reviews, keeping hashtag and mention text, and flag differences from default cleaning."""
    text = col(TEXT_COLUMN)
    differs = when(
        has_tag_sign(text), col("cleaned") != normalize_text(text)
    ).otherwise(False)
    cleaned_df = _read_reviews(spark, data_dir).withColumn(
        "cleaned", normalize_text(text, keep_tags=True)
    )
    return cleaned_df.select("review_id", "cleaned", differs.alias("differs"))


_NON_WORD = r"[^\p{L}\p{N}_]"
TEXTS_WITH_TAGS_SQL = f"""
    SELECT review_id, {sql.clean_text_expr(TEXT_COLUMN, _NON_WORD)} AS cleaned,
           cleaned IS DISTINCT FROM {sql.clean_text_expr(TEXT_COLUMN)} AS differs
    FROM reviews"""


def prepare_labelled_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label and clean the reviews that are usable for training."""
    return prepare_training_rows(_read_reviews(spark, data_dir))


TRAINING_ROWS_SQL = f"SELECT review_id, label, {sql.clean_text_expr(TEXT_COLUMN)} AS cleaned FROM {sql.LABELLED}"


def length_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labelled review count and mean cleaned text length per class."""
    mean_length = avg(text_length(normalize_text(col(TEXT_COLUMN)))).alias(
        "mean_cleaned_length"
    )
    by_label = label_reviews(_read_reviews(spark, data_dir)).groupBy("label")
    return by_label.agg(count("*").alias("reviews"), mean_length)


LENGTH_PER_CLASS_SQL = f"""
    SELECT label, count(*) AS reviews, avg(length(cleaned)) AS mean_cleaned_length
    FROM ({TRAINING_ROWS_SQL}) GROUP BY label"""


def compute_document_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored reviews that contain each word."""
    return words.document_frequencies(_read_reviews(spark, data_dir), TEXT_COLUMN)


DOCUMENT_FREQUENCIES_SQL = f"""
    SELECT word, count(DISTINCT review_id) AS review_count
    FROM (SELECT review_id, unnest({sql.WORDS}) AS word FROM reviews) GROUP BY word"""


def top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most frequent words per class, excluding stop words."""
    labelled_df = label_reviews(_read_reviews(spark, data_dir))
    return words.top_words_by_label(
        labelled_df, TEXT_COLUMN, _read_stop_words(spark, data_dir)
    )


TOP_WORDS_SQL = f"""
    SELECT label, word, count(*) AS occurrences,
           row_number() OVER (PARTITION BY label ORDER BY count(*) DESC, word)::INT AS word_rank
    FROM (SELECT label, unnest({sql.WORDS}) AS word FROM {sql.LABELLED})
    WHERE word NOT IN (FROM stop_words) GROUP BY label, word QUALIFY word_rank <= 100"""


def class_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the bigrams in each class that occur significantly more often than expected by chance."""
    labelled_df = label_reviews(_read_reviews(spark, data_dir))
    return phrases.find_collocations(
        labelled_df, TEXT_COLUMN, _read_stop_words(spark, data_dir)
    )


COLLOCATIONS_SQL = f"""
    WITH pairs AS (
        SELECT label, w1, w2, count(*) AS n
        FROM (SELECT label, unnest(w[:-2]) AS w1, unnest(w[2:]) AS w2
              FROM (SELECT label, {sql.WORDS} AS w FROM {sql.LABELLED}) WHERE len(w) > 1)
        WHERE w1 NOT IN (FROM stop_words) AND w2 NOT IN (FROM stop_words) GROUP BY ALL),
    margins AS (
        SELECT *, sum(n) OVER (PARTITION BY label, w1)::DOUBLE AS r,
               sum(n) OVER (PARTITION BY label, w2)::DOUBLE AS c,
               sum(n) OVER (PARTITION BY label)::DOUBLE AS t
        FROM pairs),
    cells AS (
        SELECT label, w1 || ' ' || w2 AS phrase, n AS occurrences,
               unnest([n, r - n, c - n, t - r - c + n]) AS seen,
               unnest([r * c, r * (t - c), (t - r) * c, (t - r) * (t - c)]) / t AS expected
        FROM margins WHERE n * t > r * c)
    SELECT label, phrase, occurrences, 2 * sum(seen * ln(seen / expected)) AS g_score
    FROM cells WHERE seen > 0 GROUP BY ALL HAVING g_score > 30"""


def word_cloud_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 100 word-cloud terms per class, with plurals merged and collocations replacing words."""
    labelled_df = label_reviews(_read_reviews(spark, data_dir))
    return phrases.get_word_cloud_terms(
        labelled_df, TEXT_COLUMN, _read_stop_words(spark, data_dir)
    )


def count_word_ngrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact counts of all word 1- to 3-grams in the stored reviews."""
    counts = terms.term_counts(_read_reviews(spark, data_dir), TEXT_COLUMN, max_ngram=3)
    ngram_length = terms.ngram_length(col("term")).alias("term_words")
    return counts.select("term", ngram_length, "occurrences", "review_count")


TERM_COUNTS_SQL = f"""
    SELECT term, term_words, sum(uses)::BIGINT AS occurrences, count(*) AS review_count
    FROM {sql.term_counts_query("reviews", "review_id")} GROUP BY ALL"""


def approx_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 5,000 most frequent 1- to 3-grams without shuffling rare terms."""
    return terms.estimate_top_terms(
        _read_reviews(spark, data_dir), TEXT_COLUMN, max_ngram=3, count=5000
    )


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each labelled review to the train or test set using an exact 80/20 split."""
    split = split_reviews(Warehouse(spark, data_dir).read("reviews"))
    return split.rows.select("review_id", "label", "split_name")


TRAIN_TEST_SPLIT_SQL = f"""
    SELECT review_id, label, split_name FROM {sql.split(sql.LABELLED, "review_id")}"""


def fit_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10,000 most frequent training terms and their inverse document frequencies."""
    split = split_reviews(_read_reviews(spark, data_dir))
    counts = terms.term_counts(split.train, TEXT_COLUMN, PRODUCTION.max_ngram)
    return rank_terms(
        counts, split.train_rows, PRODUCTION.max_terms, PRODUCTION.max_ngram
    )


VOCABULARY_SQL = f"WITH {sql.tfidf_ctes(10_000)} SELECT * FROM vocabulary"


def compute_tfidf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute L2-normalized TF-IDF weights per labelled review using the training vocabulary."""
    corpus = Corpus.prepare(_read_reviews(spark, data_dir))
    weights = inline(corpus.vocabulary.weighted_terms(col(TEXT_COLUMN)))
    return corpus.split.rows.select("review_id", "split_name", weights)


TERM_WEIGHTS_SQL = f"""
    WITH {sql.tfidf_ctes(10_000)} SELECT review_id, split_name, term, weight FROM weights"""
