"""The production sentiment classifier: a linear model over TF-IDF features."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    sha2,
    sort_array,
    sqrt,
    struct,
    transform,
)

from tonewatch.functions import labels
from tonewatch.functions.columns import named, require_columns
from tonewatch.functions.numbers import round_half_even
from tonewatch.functions.term_batches import weigh_terms
from tonewatch.functions.text import remove_noise
from tonewatch.models.vocabulary import MAX_BROADCAST_TERMS, Vocabulary
from tonewatch.operators.lookup import lookup_join
from tonewatch.operators.terms import term_counts, explode_terms
from tonewatch.session import create_local_dataframe
from tonewatch.sources import schemas
from tonewatch.sources.storage import materialize
from tonewatch.sources.tables import Table, Warehouse

PRODUCTION_VERSION = "v2"

# A model is saved as one table: a row per term, plus this row for the intercept and `max_ngram`.
INTERCEPT = "(intercept)"
SAVED_MODEL_SCHEMA = "term string, idf double, weight double, max_ngram int"
CONTRIBUTIONS_SCHEMA = "array<struct<term: string, contribution: double>>"


@dataclass(frozen=True)
class SentimentModel:
    """A linear model with an `idf` and `weight` per term, a max n-gram size and an intercept."""

    terms: DataFrame
    max_ngram: int
    intercept: float
    max_broadcast_terms: int = MAX_BROADCAST_TERMS

    @classmethod
    def from_weights(
        cls,
        spark: SparkSession,
        vocabulary: Vocabulary,
        weights: np.ndarray,
        intercept: float,
    ) -> SentimentModel:
        """Build a model from a vocabulary and one fitted weight per feature."""
        table = vocabulary.table
        terms_df = spark.createDataFrame(
            table.append_column("weight", [weights[: table.num_rows]])
        )
        return cls(terms_df, vocabulary.max_ngram, intercept)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> SentimentModel:
        """Load the latest model at `path`, or a specific version from a path returned by `save`."""
        model_df = spark.read.schema(SAVED_MODEL_SCHEMA).parquet(
            Table(spark, path).latest_folder()
        )
        header = model_df.filter(col("term") == INTERCEPT).first()
        terms_df = model_df.filter(col("term") != INTERCEPT).drop("max_ngram")
        return cls(terms_df, header.max_ngram, header.weight)

    def save(self, path: str) -> str:
        """Save as the latest model at `path` and return this version's permanent subfolder."""
        spark = self.terms.sparkSession
        return Table(spark, path).replace(self.as_rows().hint("rebalance"))

    def as_rows(self) -> DataFrame:
        """Return the intercept row and the terms as a single DataFrame."""
        header = [(INTERCEPT, None, self.intercept, self.max_ngram)]
        header = create_local_dataframe(
            self.terms.sparkSession, header, SAVED_MODEL_SCHEMA
        )
        return header.unionByName(self.terms, allowMissingColumns=True)

    @property
    def fits_in_tasks(self) -> bool:
        """True if the terms are within the broadcast limit."""
        return self._shared is not None

    def score(self, df: DataFrame, text_col: str, rounded: bool = False) -> DataFrame:
        """Add `prediction` and `confidence` columns for raw text, treating null as empty."""
        log_odds = col("_log_odds")
        confidence = labels.confidence(log_odds)
        if rounded:
            confidence = round_half_even(confidence, labels.CONFIDENCE_DECIMALS)
        scores = {
            "prediction": labels.predicted_label(log_odds),
            "confidence": confidence,
        }
        return (
            self.with_log_odds(df, text_col, "_log_odds")
            .withColumns(scores)
            .drop("_log_odds")
        )

    def with_log_odds(self, df: DataFrame, text_col: str, output_col: str) -> DataFrame:
        """Add the log-odds of the 'positive' class.

        A vocabulary within the broadcast limit is applied row by row, which avoids a shuffle
        and supports streaming. A larger one is joined to the terms extracted from the texts.
        """
        require_columns(df, text_col)
        if self.fits_in_tasks:
            return df.withColumn(
                output_col, self.intercept + self._evidence(named(text_col))
            )
        dot_product = F.sum("product") / sqrt(F.sum("square"))
        joined_df = self._with_joined(df, text_col, dot_product.alias(output_col))
        return joined_df.withColumn(
            output_col, self.intercept + coalesce(output_col, lit(0.0))
        )

    def with_contributions(
        self, df: DataFrame, text_col: str, output_col: str
    ) -> DataFrame:
        """Add an array of each in-vocabulary `term` in the text and its log-odds `contribution`."""
        require_columns(df, text_col)
        if self.fits_in_tasks:
            return df.withColumn(output_col, self._contributions(named(text_col)))
        l2_norm = sqrt(F.sum("square"))
        entries = transform(
            sort_array(collect_list(struct("term", "product"))),
            lambda entry: struct(entry["term"], entry["product"] / l2_norm),
        )
        joined_df = self._with_joined(
            df, text_col, entries.cast(CONTRIBUTIONS_SCHEMA).alias(output_col)
        )
        return joined_df.withColumn(output_col, coalesce(output_col, array()))

    @cached_property
    def _shared(self) -> Broadcast | None:
        table = self.terms.limit(self.max_broadcast_terms + 1).toArrow()
        if table.num_rows > self.max_broadcast_terms:
            return None
        # Sorting the terms fixes the summation order, so scores are bit-for-bit reproducible.
        table = table.sort_by("term").combine_chunks()
        return self.terms.sparkSession.sparkContext.broadcast(table)

    def _evidence(self, text: Column) -> Column:
        terms_bc, max_ngram = self._shared, self.max_ngram

        @arrow_udf("double")
        def compute_dot_products(texts: pa.Array) -> pa.Array:
            row_ids, term_ids, tfidf = weigh_terms(texts, terms_bc.value, max_ngram)
            products = tfidf * terms_bc.value["weight"].to_numpy()[term_ids]
            return pa.array(np.bincount(row_ids, products, len(texts)), pa.float64())

        return compute_dot_products(remove_noise(text))

    def _contributions(self, text: Column) -> Column:
        terms_bc, max_ngram = self._shared, self.max_ngram

        @arrow_udf(CONTRIBUTIONS_SCHEMA)
        def compute_contributions(texts: pa.Array) -> pa.Array:
            row_ids, term_ids, tfidf = weigh_terms(texts, terms_bc.value, max_ngram)
            terms = terms_bc.value["term"].take(term_ids).combine_chunks()
            products = tfidf * terms_bc.value["weight"].to_numpy()[term_ids]
            entries = pa.StructArray.from_arrays(
                [terms, products], ["term", "contribution"]
            )
            offsets = np.searchsorted(row_ids, np.arange(len(texts) + 1))
            return pa.ListArray.from_arrays(offsets, entries)

        return compute_contributions(remove_noise(text))

    def _with_joined(self, df: DataFrame, text_col: str, agg_expr: Column) -> DataFrame:
        """Aggregate the model terms of each distinct text, then join the result back to `df`.

        `agg_expr` can reference `term`, `square` (the squared TF-IDF value) and `product`
        (the TF-IDF value times the term's weight).
        """
        if df.isStreaming:
            raise ValueError(
                "This model is too large to broadcast; apply it in foreachBatch"
            )
        keyed_df = df.withColumn("_digest", sha2(named(text_col), 256))
        distinct_texts_df = materialize(
            keyed_df.groupBy("_digest", named(text_col).alias("text")).agg(
                count("*").alias("_copies")
            )
        )
        matched_terms_df = term_counts(distinct_texts_df, "text", self.max_ngram).join(
            self.terms, "term"
        )
        exploded_df = explode_terms(
            distinct_texts_df, "text", self.max_ngram, ["_digest", "_copies"]
        )
        counts_df = exploded_df.groupBy("_digest", "_copies", "term").count()
        tfidf = col("count") * col("idf")
        aggregated_df = (
            lookup_join(counts_df, matched_terms_df, ["term"], "review_count")
            .withColumns({"product": tfidf * col("weight"), "square": tfidf * tfidf})
            .groupBy("_digest")
            .agg(agg_expr)
        )
        per_text_df = distinct_texts_df.drop("text").join(
            aggregated_df, "_digest", "left"
        )
        return lookup_join(keyed_df, per_text_df, ["_digest"], "_copies").drop(
            "_digest", "_copies"
        )


def load_released_terms(
    releases: Warehouse, version: str = PRODUCTION_VERSION
) -> DataFrame:
    """Load a released model's vocabulary from the `model_terms` table."""
    terms_df = releases.read("model_terms", schemas.MODEL_TERM_SCHEMA)
    return terms_df.filter(col("model_version") == version).drop("model_version")


def load_released_models(releases: Warehouse) -> dict[str, SentimentModel]:
    """Load every model in the `model_versions` table. Terms are read lazily."""
    return {
        version: SentimentModel(
            load_released_terms(releases, version), max_ngram, intercept
        )
        for version, max_ngram, intercept in sorted(
            releases.read("model_versions", schemas.MODEL_VERSION_SCHEMA).collect()
        )
    }


def load_released_model(
    releases: Warehouse, version: str = PRODUCTION_VERSION
) -> SentimentModel:
    """Load a released model by version."""
    models = load_released_models(releases)
    if version not in models:
        raise ValueError(
            f"Model {version!r} has not been released; there are {list(models)}"
        )
    return models[version]
