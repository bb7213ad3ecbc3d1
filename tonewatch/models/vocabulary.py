"""TF-IDF features: vocabulary fitting and term weighting."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, log

from tonewatch.functions.term_batches import weigh_terms
from tonewatch.functions.text import remove_noise
from tonewatch.operators.terms import ngram_length, top_terms

# Maximum vocabulary size to collect on the driver and broadcast.
MAX_BROADCAST_TERMS = 1_000_000


def rank_terms(
    counts: DataFrame, num_docs: int, max_terms: int, max_ngram: int
) -> DataFrame:
    """Return the most frequent terms from `term_counts`, with their `idf` over `num_docs` texts.

    The inverse document frequency is smoothed and then incremented by 1, so a term found in
    every text keeps a nonzero weight. Spark's `IDF` estimator would give that term zero weight.
    """
    ranked = top_terms(counts.filter(ngram_length(col("term")) <= max_ngram), max_terms)
    idf = log((1.0 + num_docs) / (1.0 + col("review_count"))) + 1.0
    return ranked.select(
        "term", "term_rank", "occurrences", "review_count", idf.alias("idf")
    )


@dataclass(frozen=True)
class Vocabulary:
    """A broadcast Arrow table of `term` and `idf`. Row numbers are the feature indices."""

    shared: Broadcast
    max_ngram: int

    @classmethod
    def fit(
        cls, counts: DataFrame, num_docs: int, max_terms: int, max_ngram: int
    ) -> Vocabulary:
        """Collect and broadcast the terms selected by `rank_terms`."""
        if not 1 <= max_terms <= MAX_BROADCAST_TERMS:
            raise ValueError(
                f"A vocabulary has 1 to {MAX_BROADCAST_TERMS} terms, not {max_terms}"
            )
        ranked = (
            rank_terms(counts, num_docs, max_terms, max_ngram)
            .toArrow()
            .sort_by("term_rank")
        )
        table = ranked.select(["term", "idf"]).combine_chunks()
        return cls(counts.sparkSession.sparkContext.broadcast(table), max_ngram)

    @property
    def table(self) -> pa.Table:
        """The terms, most frequent first."""
        return self.shared.value

    @property
    def width(self) -> int:
        """The length of a feature vector; at least 1, as MLlib cannot fit on empty vectors."""
        return max(self.table.num_rows, 1)

    def vector(self, text: Column) -> Column:
        """Return the L2-normalized TF-IDF weights of a raw text as a sparse MLlib vector."""
        vocab_bc = self.shared
        max_ngram = self.max_ngram
        width = self.width

        @arrow_udf(VectorUDT())
        def tfidf_vector(texts: pa.Array) -> pa.Array:
            row_ids, term_ids, weights = weigh_terms(texts, vocab_bc.value, max_ngram)
            offsets = np.searchsorted(row_ids, np.arange(len(texts) + 1))
            fields = {
                "type": np.zeros(len(texts), np.int8),
                "size": np.full(len(texts), width, np.int32),
                "indices": pa.ListArray.from_arrays(offsets, term_ids.astype(np.int32)),
                "values": pa.ListArray.from_arrays(offsets, weights),
            }
            return pa.StructArray.from_arrays(list(fields.values()), list(fields))

        return tfidf_vector(remove_noise(text))

    def weighted_terms(self, text: Column) -> Column:
        """Return the same weights as `vector`, as an array of (`term`, `weight`) structs."""
        vocab_bc, max_ngram = self.shared, self.max_ngram

        @arrow_udf("array<struct<term: string, weight: double>>")
        def tfidf_terms(texts: pa.Array) -> pa.Array:
            row_ids, term_ids, weights = weigh_terms(texts, vocab_bc.value, max_ngram)
            offsets = np.searchsorted(row_ids, np.arange(len(texts) + 1))
            terms = vocab_bc.value["term"].take(term_ids).combine_chunks()
            entries = pa.StructArray.from_arrays([terms, weights], ["term", "weight"])
            return pa.ListArray.from_arrays(offsets, entries)

        return tfidf_terms(remove_noise(text))
