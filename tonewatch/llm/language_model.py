"""A hashed byte-trigram model for the likelihood of a text under each known language."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lower, trim

from tonewatch.functions.columns import named, require_columns
from tonewatch.llm import batches, characters
from tonewatch.llm.batches import Batches

UNDETERMINED = "und"
BUCKET_BITS = 16
MAX_LANGUAGES = 256
# Smoothing: the fraction of each language's probability mass spread uniformly over all buckets.
BACKGROUND_WEIGHT = 0.05
# Each byte appears in three trigrams, so their joint likelihood would count it three times.
OVERLAP = 3


@dataclass(frozen=True)
class LanguageModel:
    """Trigram bucket log-probabilities for each of `languages`, the last of which is `und`.

    `und` has a uniform distribution, so it scores highest on scripts that no known language uses.
    The table takes 256 KB per language.
    """

    languages: tuple[str, ...]
    log_probabilities: Broadcast

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        text_column: str = "text",
        language_column: str = "lang",
        max_languages: int = MAX_LANGUAGES,
    ) -> LanguageModel:
        """Fit on full-text trigram counts, pre-aggregated by language and bucket in each task.

        Rows without a language or text add no counts, and duplicate rows are counted each time.
        Empty input produces a model with only `und`. Raises ValueError if there are more than
        `max_languages` languages.
        """
        require_columns(documents, text_column, language_column)
        language = lower(trim(named(language_column))).alias("language")
        training_df = documents.select(
            language, named(text_column).cast("binary").alias("text")
        )
        training_df = training_df.filter(~col("language").isin("", UNDETERMINED))
        language_rows = (
            training_df.select("language").distinct().limit(max_languages + 1).collect()
        )
        if len(language_rows) > max_languages:
            raise ValueError(
                f"Column {language_column!r} has more than {max_languages} languages"
            )
        languages = sorted(row.language for row in language_rows)

        totals = (
            training_df.filter(col("text").isNotNull())
            .mapInArrow(
                lambda partition: _count_trigrams(partition, languages),
                "cell long, uses long",
            )
            .groupBy("cell")
            .agg(F.sum("uses"))
            .toArrow()
        )
        counts = np.zeros((len(languages) + 1, 2**BUCKET_BITS))
        counts.flat[totals[0].to_numpy()] = totals[1].to_numpy()
        counts[counts.sum(axis=1) == 0] = 1
        probs = counts / counts.sum(axis=1, keepdims=True)
        log_probs = np.log(
            (1 - BACKGROUND_WEIGHT) * probs + BACKGROUND_WEIGHT / 2**BUCKET_BITS
        )
        broadcast = documents.sparkSession.sparkContext.broadcast(
            log_probs.astype(np.float32)
        )
        return cls((*languages, UNDETERMINED), broadcast)

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return a (text, language) log-likelihood matrix, with zeros for texts without letters."""
        buckets, offsets = _trigram_buckets(texts)
        nonempty = np.flatnonzero(np.diff(offsets))
        totals = np.zeros((len(texts), len(self.languages)))
        for i, log_probs in enumerate(self.log_probabilities.value):
            totals[nonempty, i] = np.add.reduceat(
                log_probs[buckets], offsets[nonempty], dtype=float
            )
        return totals / OVERLAP


def _trigram_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket of the trigram centred on each letter byte, and per-text offsets."""
    data, offsets = batches.flatten_bytes(texts)
    is_letter = characters.byte_classes(data) <= characters.CAPITAL
    letters = (
        characters.translate(data, bytes(range(256)).lower()) * is_letter
    ).astype(np.uint32)
    prev_bytes = np.roll(letters, 1)
    next_bytes = np.roll(letters, -1)
    prev_bytes[offsets[offsets < len(data)]] = next_bytes[offsets[offsets > 0] - 1] = 0
    trigrams = (prev_bytes << 16 | letters << 8 | next_bytes)[is_letter]
    buckets = (trigrams * np.uint32(0x9E3779B1) >> (32 - BUCKET_BITS)).astype(np.intp)
    return buckets, offsets - np.searchsorted(np.flatnonzero(~is_letter), offsets)


def _count_trigrams(record_batches: Batches, languages: list[str]) -> Batches:
    counts = np.zeros(len(languages) << BUCKET_BITS, np.int64)
    language_to_id = {language: i for i, language in enumerate(languages)}
    for batch in record_batches:
        for start, stop in batches.iter_chunk_bounds(batch["text"]):
            buckets, offsets = _trigram_buckets(batch["text"][start:stop])
            language_ids = np.array(
                [
                    language_to_id[name]
                    for name in batch["language"][start:stop].to_pylist()
                ]
            )
            np.add.at(
                counts,
                np.repeat(language_ids << BUCKET_BITS, np.diff(offsets)) + buckets,
                1,
            )
    nonzero_indices = np.flatnonzero(counts)
    yield pa.record_batch([nonzero_indices, counts[nonzero_indices]], ["cell", "uses"])
