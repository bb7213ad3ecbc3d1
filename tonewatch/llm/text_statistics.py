"""Language-agnostic document statistics that distinguish prose from spam, lists and repetition."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tonewatch.llm import batches, characters
from tonewatch.llm.characters import CAPITAL, NUMBER, OTHER, SPACE, count_per_text

STATISTIC_NAMES = (
    "words",
    "word_length",
    "words_per_line",
    "capitals",
    "digits",
    "punctuation",
    "symbols",
    "spaces",
    "short_words",
    "letterless_words",
    "repeated_words",
    "doubled_words",
    "repeated_word_pairs",
    "commonest_word",
    "repeated_lines",
)

# Punctuation expected in prose; any other special character counts as a symbol.
PUNCTUATION = b".,;:?'\"()-"
IS_PUNCTUATION = bytes(byte in PUNCTUATION for byte in range(256))
SHORT_WORD_BYTES = 3

# Added to the denominators so that ratios stay near zero for very short texts.
SMOOTHING_CHARACTERS = 30
SMOOTHING_WORDS = 5


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Return a matrix with one row per text and one column per entry in `STATISTIC_NAMES`.

    Counts are log-transformed and ratios are square-root-transformed to bring them closer to a
    normal distribution. All values are finite, even for an empty text.
    """
    data, offsets = batches.flatten_bytes(texts)
    classes = characters.byte_classes(data)
    is_char_start = characters.character_starts(data)
    char_count = np.diff(offsets) - count_per_text(~is_char_start, offsets)
    capitals, digits, special_chars, spaces = (
        count_per_text((classes == char_class) & is_char_start, offsets)
        for char_class in (CAPITAL, NUMBER, OTHER, SPACE)
    )
    punctuation = count_per_text(
        characters.translate(data, IS_PUNCTUATION).view(bool), offsets
    )

    words, word_offsets = characters.extract_masked_runs(
        data, offsets, classes != SPACE
    )
    word_ids = words.indices.to_numpy().astype(np.int64)
    word_count = np.diff(word_offsets)
    text_ids = np.repeat(np.arange(len(texts)), word_count)
    is_short = pc.binary_length(words.dictionary).to_numpy() <= SHORT_WORD_BYTES
    vocab_bytes, vocab_offsets = batches.flatten_bytes(words.dictionary)
    is_letterless = (
        count_per_text(characters.byte_classes(vocab_bytes) <= CAPITAL, vocab_offsets)
        == 0
    )
    repeated_words, max_word_repeats = _count_repeats(word_ids, text_ids, len(texts))
    bigram_starts = np.flatnonzero(text_ids[1:] == text_ids[:-1])
    first = word_ids[bigram_starts]
    second = word_ids[bigram_starts + 1]
    repeated_bigrams, _ = _count_repeats(
        first * len(is_short) + second, text_ids[bigram_starts], len(texts)
    )

    lines, line_offsets = characters.extract_masked_runs(
        data, offsets, data != ord("\n")
    )
    line_count = np.diff(line_offsets)
    line_text_ids = np.repeat(np.arange(len(texts)), line_count)
    repeated_lines, _ = _count_repeats(
        lines.indices.to_numpy(), line_text_ids, len(texts)
    )

    char_stats = [
        capitals,
        digits,
        punctuation,
        np.maximum(special_chars - punctuation, 0),
        spaces,
    ]
    word_stats = [
        count_per_text(is_short[word_ids], word_offsets),
        count_per_text(is_letterless[word_ids], word_offsets),
        repeated_words,
        np.bincount(text_ids[bigram_starts[first == second]], minlength=len(texts)),
        repeated_bigrams,
        max_word_repeats,
    ]
    return np.column_stack(
        [
            *np.log1p(
                [
                    word_count,
                    (char_count - spaces) / np.maximum(word_count, 1),
                    word_count / (line_count + 1),
                ]
            ),
            *np.sqrt(np.array(char_stats) / (char_count + SMOOTHING_CHARACTERS)),
            *np.sqrt(np.array(word_stats) / (word_count + SMOOTHING_WORDS)),
            np.sqrt(repeated_lines / (line_count + 1)),
        ]
    )


def _count_repeats(
    items: np.ndarray, text_ids: np.ndarray, num_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return, per text, the total repeat count and the highest repeat count of any single item.

    An item's first occurrence in a text does not count as a repeat.
    """
    vocab_size = int(items.max(initial=0)) + 1
    keys = np.sort(text_ids * vocab_size + items)
    starts = np.flatnonzero(batches.changes(keys))
    repeats = np.diff(starts, append=len(keys)) - 1
    max_repeats = np.zeros(num_texts, np.int64)
    np.maximum.at(max_repeats, text_ids[starts], repeats)
    return np.bincount(text_ids[starts], repeats, num_texts), max_repeats
