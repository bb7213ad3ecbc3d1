"""Text normalisation shared by training, scoring and monitoring."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    size,
    substring,
    trim,
    when,
)

# Unicode whitespace and word characters, listed explicitly because Java's \s and \w are ASCII only.
SPACE_CHARACTERS = r"\t-\r\x1c-\x1f\x85\p{Z}"
WORD_CHARACTERS = r"\p{L}\p{N}_"

# Patterns removed or replaced during cleaning.
URL_PATTERN = f"http[^{SPACE_CHARACTERS}]+"
TAG_PATTERN = f"[@#][{WORD_CHARACTERS}]+"
BARE_MENTION_SIGN_PATTERN = f"@[^{WORD_CHARACTERS}]+"
BARE_HASHTAG_SIGN_PATTERN = f"#[^{WORD_CHARACTERS}]+"
NON_LETTERS_PATTERN = "[^a-z]+"


def remove_noise(text: Column, keep_tags: bool = False) -> Column:
    """Lowercase the text and remove URLs, mentions and hashtags.

    With `keep_tags`, mentions and hashtags are preserved; a bare '@' or '#' is removed instead,
    along with the punctuation and whitespace after it.
    """
    patterns = (
        (URL_PATTERN, BARE_MENTION_SIGN_PATTERN, BARE_HASHTAG_SIGN_PATTERN)
        if keep_tags
        else (URL_PATTERN, TAG_PATTERN)
    )
    lowercased = stripped = lower(text)
    for pattern in patterns:
        stripped = regexp_replace(stripped, pattern, "")
    # Few texts have anything to remove, and a substring check is much faster than the regexes.
    return when(lowercased.contains("http") | has_tag_sign(text), stripped).otherwise(
        lowercased
    )


def has_tag_sign(text: Column) -> Column:
    """Return true if the text contains '@' or '#'."""
    return text.contains("@") | text.contains("#")


def normalize_text(text: Column, keep_tags: bool = False) -> Column:
    """Normalise the text to a-z tokens separated by single spaces, preserving nulls."""
    return trim(regexp_replace(remove_noise(text, keep_tags), NON_LETTERS_PATTERN, " "))


def words(text: Column, min_letters: int = 1) -> Column:
    """Clean and tokenise raw text, preserving word order."""
    return regexp_extract_all(remove_noise(text), lit("[a-z]" * min_letters + "+"), 0)


def word_windows(tokens: Column, window_size: int) -> Column:
    """Return a sliding window starting at each token, as a null-padded struct of w1, w2, ..."""
    shifted = [
        F.slice(tokens, n, size(tokens)).alias(f"w{n}")
        for n in range(1, window_size + 1)
    ]
    return arrays_zip(*shifted)


def text_length(text: Column) -> Column:
    """Return the text length in code points."""
    return length(text).cast("bigint")


def preview(text: Column, max_length: int | Column) -> Column:
    """Truncate raw text to `max_length` code points for display next to its score."""
    return substring(text, 1, max_length)
