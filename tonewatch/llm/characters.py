"""Classify characters and extract words from UTF-8 texts concatenated in a single byte array."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tonewatch.llm.batches import binary_array, changes

LETTER, CAPITAL, NUMBER, OTHER, SPACE = range(5)

# The code points with Unicode's White_Space property.
WHITE_SPACE = (
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)


def classify_code_points(code_points: np.ndarray) -> np.ndarray:
    """Return each code point's character class. Surrogates and out-of-range values are `OTHER`."""
    is_valid = (code_points < 0xD800) | (
        (code_points > 0xDFFF) & (code_points <= 0x10FFFF)
    )
    characters = pa.array(
        map(chr, np.where(is_valid, code_points, 0).tolist()), pa.string()
    )
    is_letter, is_upper, is_numeric = (
        predicate(characters).to_numpy(zero_copy_only=False)
        for predicate in (pc.utf8_is_alpha, pc.utf8_is_upper, pc.utf8_is_numeric)
    )
    conditions = [
        is_letter & is_upper,
        is_letter,
        is_numeric,
        np.isin(code_points, WHITE_SPACE),
    ]
    return np.select(conditions, [CAPITAL, LETTER, NUMBER, SPACE], OTHER).astype(
        np.uint8
    )


SINGLE_BYTE_CLASSES = classify_code_points(np.arange(128)).tobytes() + bytes(
    [OTHER] * 128
)


def translate(values: np.ndarray, table: bytes) -> np.ndarray:
    """Map bytes through a 256-entry lookup table; several times faster than array indexing."""
    return np.frombuffer(bytearray(values).translate(table), np.uint8)


def byte_classes(data: np.ndarray) -> np.ndarray:
    """Label each byte with the class of the character it belongs to."""
    classes = translate(data, SINGLE_BYTE_CLASSES)
    lead_offsets = np.flatnonzero(data >= 0xC0)
    if len(lead_offsets) == 0:
        return classes
    continuation_counts = (
        1 + (data[lead_offsets] >= 0xE0) + (data[lead_offsets] >= 0xF0)
    )
    code_points = data[lead_offsets] & (0x3F >> continuation_counts)
    continuations = [
        (i, np.flatnonzero((continuation_counts >= i) & (lead_offsets + i < len(data))))
        for i in (1, 2, 3)
    ]
    for i, indices in continuations:
        code_points[indices] = (
            code_points[indices] << 6 | data[lead_offsets[indices] + i] & 0x3F
        )
    encoded = pa.array(code_points).dictionary_encode()
    char_classes = classify_code_points(encoded.dictionary.to_numpy())[
        encoded.indices.to_numpy()
    ]
    classes[lead_offsets] = char_classes
    for i, indices in continuations:
        classes[lead_offsets[indices] + i] = char_classes[indices]
    return classes


def character_starts(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first byte of each character."""
    return data & 0xC0 != 0x80


def extract_masked_runs(
    data: np.ndarray, offsets: np.ndarray, mask: np.ndarray
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the byte runs selected by `mask` within each text, and per-text offsets into them."""
    is_boundary = changes(mask)
    is_boundary[offsets[offsets < len(data)]] = True
    starts = np.flatnonzero(is_boundary)
    is_selected = mask[starts]
    runs = binary_array(data, np.append(starts, len(data))).filter(is_selected)
    return runs.dictionary_encode(), np.searchsorted(starts[is_selected], offsets)


def count_per_text(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the true values in `mask` between each pair of consecutive offsets."""
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))
