"""Toxicity classification by compression distance, with one zstandard dictionary per class.

A text is split into short windows: each word and its stems (short prefixes). Each window is
compressed with both the non-toxic and the toxic dictionary. Words are counted against a grid of
thresholds on the compressed length under the toxic dictionary and on the gain, the bytes saved
relative to the non-toxic one. Logistic calibration converts these counts into a probability.
Windows are short because a toxic text consists mostly of non-toxic words, whose random variation
in compressed length would dominate the signal in longer windows. For the same reason, the toxic
dictionary is trained on the discriminative words and stems of toxic texts. Stems cover
inflections and compounds that are absent from the training data.

Scoring requires no shuffle and processes full texts of any length. A null text is treated as
empty, has no windows and gets a low score. Identical texts get identical scores.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_sort,
    avg,
    broadcast,
    ceil,
    col,
    collect_list,
    concat,
    count,
    explode,
    floor,
    greatest,
    lit,
    log,
    lower,
    octet_length,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    struct,
    transform,
    when,
    zeroifnull,
)

from tonewatch.llm import batches, characters
from tonewatch.llm.drawing import hash_sample, labelled_sample
from tonewatch.llm.logistic import fit_logistic, sigmoid
from tonewatch.sources.storage import cached

THRESHOLD = 0.5
MAX_TRAINING_ROWS = 30_000
COMPRESSION_LEVEL = 6
# Words are delimited so that a whole-word match saves clearly more bytes than a partial match.
DELIMITER = b" | "
# A stem is a prefix of this length from a longer word, plus a marker that no word contains.
STEM_LENGTHS = (4, 5, 6, 7, 8)
STEM_MARKER = "-"
# Frames of a few bytes are stored uncompressed. Zero padding ensures every window is compressed.
PADDING = bytes(24)
# Thresholds in bytes: a toxic compressed length of at most 1, 2, ... and a gain of at least 1, 2, ...
LENGTH_STEPS, GAIN_STEPS = 6, 8
CELLS = LENGTH_STEPS * GAIN_STEPS
OUTSIDE = CELLS + 1
MAX_CACHED_WINDOWS = 500_000
MAX_WORD_BYTES = 64
EXCERPT_WORDS = 32

# Without training rows, texts are assumed to be non-toxic.
PRIOR_LOG_ODDS = -3.0
CALIBRATION_REG_PARAM = 0.2


@dataclass(frozen=True)
class DictionarySettings:
    """Settings that select the dictionary training data and bound how much text is collected.

    A word is discriminative ("telling") if at least `min_toxic_texts` of the training texts that
    contain it are toxic, and they make up at least `min_toxic_share` of those texts. Stems, which
    harmless words may share, use `min_stem_share` instead. Each toxic text contributes its top
    `words_per_text` words and as many stems, so a large set of near-duplicates adds only a few.
    """

    size_bytes: int = 65_536
    ordinary_excerpts: int = 10_000
    min_toxic_texts: int = 3
    min_toxic_share: float = 0.8
    min_stem_share: float = 0.6
    max_telling_words: int = 20_000
    words_per_text: int = 8


@dataclass(frozen=True)
class ToxicityModel:
    """The two dictionaries and the calibration weights for `CompressionGainScorer` features."""

    ordinary: bytes
    toxic: bytes
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        label_column: str = "toxic",
        id_column: str = "doc_id",
        text_column: str = "text",
        max_training_rows: int = MAX_TRAINING_ROWS,
        settings: DictionarySettings = DictionarySettings(),
    ) -> ToxicityModel:
        """Fit the model on at most `max_training_rows` labelled documents; label 1 is toxic.

        `labelled_sample` selects the training rows. With no rows or no toxic rows, every score is
        low. Only bounded excerpts and a small feature vector per row are collected to the driver.
        """
        sample = labelled_sample(
            documents, labels, label_column, max_training_rows, id_column, text_column
        )
        with cached(sample):
            words = regexp_extract_all(lower("text"), lit(r"[\p{L}\p{N}]+"), 0)
            texts = sample.select("id", "label", words.alias("words"))
            non_toxic = _train_dictionary(
                _sample_non_toxic_excerpts(texts, settings), settings
            )
            toxic = _train_dictionary(
                _extract_toxic_excerpts(texts, settings), settings, keep_all=True
            )

            def make_feature_kernel() -> batches.Kernel:
                scorer = CompressionGainScorer(non_toxic, toxic)
                return lambda batch: batches.matrix_to_list_array(
                    scorer.signals(batch).astype(np.float32)
                )

            features_col = batches.map_texts(
                col("text"), make_feature_kernel, "array<float>"
            ).alias("signals")
            rows = sample.select("id", "label", features_col).toArrow().sort_by("id")
        features = batches.padded_matrix(rows["signals"], CompressionGainScorer.SIGNALS)
        prior = np.append(PRIOR_LOG_ODDS, np.zeros(CompressionGainScorer.SIGNALS - 1))
        targets = rows["label"].to_numpy()
        weights = fit_logistic(
            features, targets, np.ones(len(rows)), prior, CALIBRATION_REG_PARAM
        )
        return cls(non_toxic, toxic, weights)

    def score(self, text: Column) -> Column:
        """Return the probability that a text is toxic."""

        def make_scoring_kernel() -> batches.Kernel:
            featurize = CompressionGainScorer(self.ordinary, self.toxic).signals
            return lambda batch: pa.array(
                sigmoid((featurize(batch) * self.weights).sum(axis=1))
            )

        return batches.map_texts(text, make_scoring_kernel, "double")


class CompressionGainScorer:
    """Compresses windows with both dictionaries and caches the results.

    Every word is a window. A stem is used only if it is a prefix of an entry in the toxic
    dictionary, since no other stem can be fully matched there.
    """

    SIGNALS = 2 + 2 * CELLS

    def __init__(self, non_toxic: bytes, toxic: bytes):
        self._ordinary = _make_compressor(non_toxic).compress
        self._toxic = _make_compressor(toxic).compress
        self._overhead = len(self._toxic(b" " + PADDING)) - 1
        self._words: dict[bytes, int] = {}
        entries = toxic.decode(errors="replace").split(DELIMITER.decode())
        prefixes = {entry[:length] for entry in entries for length in STEM_LENGTHS}
        self._stems = {stem: self._cell(stem + STEM_MARKER) for stem in prefixes}

    def signals(self, texts: pa.Array) -> np.ndarray:
        """Return features per text: an intercept and log word counts, total and per threshold pair.

        Words are counted against the thresholds twice: as whole words and by their most toxic window.
        """
        data, offsets = batches.flatten_bytes(texts)
        in_word = characters.byte_classes(data) <= characters.NUMBER
        words, word_offsets = characters.extract_masked_runs(data, offsets, in_word)
        if len(self._words) > MAX_CACHED_WINDOWS:
            self._words.clear()
        vocab = words.dictionary.to_numpy(zero_copy_only=False)
        packed_cells = np.array(
            [self._words.get(word) or self._cells(word) for word in vocab], int
        )

        counts = [np.diff(word_offsets)]
        for cells in np.divmod(packed_cells, OUTSIDE + 1):
            cells = cells.astype(np.int8)[words.indices.to_numpy()]
            positions = np.flatnonzero(cells != OUTSIDE)
            text_ids = np.searchsorted(word_offsets, positions, "right") - 1
            grid = np.bincount(
                text_ids * CELLS + cells[positions] - 1, minlength=len(texts) * CELLS
            )
            cumulative = (
                grid.reshape(-1, LENGTH_STEPS, GAIN_STEPS).cumsum(axis=1).cumsum(axis=2)
            )
            counts.append(cumulative.reshape(-1, CELLS))
        return np.column_stack([np.ones(len(texts)), np.log1p(np.column_stack(counts))])

    def _cells(self, word: bytes) -> int:
        """Pack the whole word's cell and the strictest cell of all its windows into one integer."""
        letters = word.decode(errors="replace").lower()
        word_cell = strictest_cell = self._cell(letters)
        for length in STEM_LENGTHS:
            if length >= len(letters) or not (
                cell := self._stems.get(letters[:length])
            ):
                break
            strictest_cell = min(strictest_cell, cell)
        packed_cells = word_cell * (OUTSIDE + 1) + strictest_cell
        if len(word) <= MAX_WORD_BYTES:
            self._words[word] = packed_cells
        return packed_cells

    def _cell(self, letters: str) -> int:
        """Return a window's 1-based grid cell (strictest first), or `OUTSIDE` if it has none."""
        window = DELIMITER + letters.encode() + DELIMITER + PADDING
        toxic_size = len(self._toxic(window))
        length = max(1, toxic_size - self._overhead)
        if (
            length <= LENGTH_STEPS
            and (gain := len(self._ordinary(window)) - toxic_size) > 0
        ):
            return length * GAIN_STEPS + 1 - min(gain, GAIN_STEPS)
        return OUTSIDE


def _make_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    """Build a compressor with a deep search, since every dictionary delimiter is a candidate match."""
    params = zstandard.ZstdCompressionParameters.from_level(
        COMPRESSION_LEVEL,
        source_size=MAX_WORD_BYTES,
        dict_size=len(dictionary),
        min_match=4,
        search_log=9,
        write_dict_id=0,
    )
    zstd_dict = zstandard.ZstdCompressionDict(dictionary)
    zstd_dict.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=zstd_dict, compression_params=params)


def _train_dictionary(
    excerpts: DataFrame, settings: DictionarySettings, keep_all: bool = False
) -> bytes:
    """Train a compression dictionary on excerpts, each an array of `words`.

    The trainer drops rare words; `keep_all` appends the full vocabulary to retain them.
    """

    def delimit(words: list[str]) -> bytes:
        return DELIMITER.join([b"", *map(str.encode, words), b""])

    word_lists = sorted(excerpts.toArrow()["words"].to_pylist())
    vocab_bytes = (
        delimit(sorted({word for words in word_lists for word in words})) + b" " * 8
    )
    try:
        trained = zstandard.train_dictionary(
            settings.size_bytes,
            list(map(delimit, word_lists)),
            k=64,
            d=6,
            split_point=1.0,
            level=COMPRESSION_LEVEL,
        )
    except zstandard.ZstdError:
        # Not enough training data; fall back to the raw vocabulary.
        return vocab_bytes
    return trained.as_bytes() + (vocab_bytes if keep_all else b"")


def _sample_non_toxic_excerpts(
    texts: DataFrame, settings: DictionarySettings
) -> DataFrame:
    """Split non-toxic texts into chunks of words and return a hash sample of the chunks."""
    non_toxic = texts.filter(col("label") == 0)
    starts = sequence(lit(1), greatest(size("words"), lit(1)), lit(EXCERPT_WORDS))
    chunks = transform(starts, lambda start: F.slice("words", start, EXCERPT_WORDS))
    excerpts = non_toxic.select("id", posexplode(chunks).alias("place", "run"))
    total = non_toxic.agg(F.sum(ceil(size("words") / EXCERPT_WORDS))).first()[0] or 0
    sample = hash_sample(excerpts, ["id", "place"], settings.ordinary_excerpts, total)
    return sample.select(F.filter("run", _is_short).alias("words"))


def _extract_toxic_excerpts(
    texts: DataFrame, settings: DictionarySettings
) -> DataFrame:
    """Return the most discriminative words and, separately, stems of each toxic text.

    Each term is scored by a log-likelihood ratio against the toxic base rate. The score must reach
    the log of the number of texts, since more texts produce more spurious associations.
    """
    texts = texts.withColumn("words", F.filter(array_distinct("words"), _is_short))
    num_toxic_texts, num_texts, mean_words = texts.agg(
        zeroifnull(F.sum("label")), count("*"), avg(size("words"))
    ).first()
    base_rate = (num_toxic_texts + 1) / (num_texts + 2)
    # A text with k times the mean word count is k times as likely to contain a rare word.
    length_penalty = log(greatest(size("words") / (mean_words or 1), lit(1)))
    windows = explode(concat("words", *map(_stems, STEM_LENGTHS)))
    occurrences = texts.select(
        "id", "label", length_penalty.alias("by_chance"), windows.alias("word")
    )

    toxic_count = F.sum("label")
    total_count = count("*")
    is_stem = col("word").endswith(STEM_MARKER)
    toxic_share = toxic_count / total_count
    score = (
        toxic_count * log(toxic_share / base_rate)
        + (total_count - toxic_count)
        * zeroifnull(log((1 - toxic_share) / (1 - base_rate)))
        # Integer sums are order-independent, so partitioning cannot affect tie-breaking.
        - F.sum(floor(col("label") * col("by_chance") * 1000)) / 1000
    )
    min_share = when(is_stem, settings.min_stem_share).otherwise(
        settings.min_toxic_share
    )
    discriminative_terms = (
        occurrences.groupBy("word")
        .agg(
            toxic_count.alias("toxic"),
            toxic_share.alias("share"),
            (-score).alias("order"),
        )
        .filter(col("toxic") >= settings.min_toxic_texts)
        .filter(col("share") >= greatest(min_share, lit(base_rate)))
        .filter(col("order") <= -math.log(num_texts + 1))
        .orderBy("order", "word")
        .limit(settings.max_telling_words)
    )
    ranked = array_sort(collect_list(struct("order", -F.length("word"), "word")))
    return (
        occurrences.filter(col("label") == 1)
        .join(broadcast(discriminative_terms), "word")
        .groupBy("id", is_stem)
        .agg(F.slice(ranked["word"], 1, settings.words_per_text).alias("words"))
    )


def _stems(letters: int) -> Column:
    """Return the distinct stems of length `letters` from a text's `words`."""
    longer_words = F.filter("words", lambda word: F.length(word) > letters)
    stems = transform(
        longer_words, lambda word: concat(word.substr(1, letters), lit(STEM_MARKER))
    )
    return array_distinct(stems)


def _is_short(word: Column) -> Column:
    return octet_length(word) <= MAX_WORD_BYTES
