r"""Cutting texts into the pieces that byte-level BPE merges, without a regular expression.

The pieces are the matches of

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Each character becomes a symbol: its class, with the pattern's look-ahead folded in. A symbol
moves a machine of eight states, so it is a function from state to state. Composing functions is
associative, and so a prefix scan gives the state at every character in a few passes over arrays.
"""

from __future__ import annotations

import numpy as np

from tonewatch.llm import characters
from tonewatch.llm.characters import CAPITAL, LETTER, NUMBER, OTHER, SPACE, translate

# Extra classes: the ASCII space, and an apostrophe that starts a one- or two-letter contraction.
BLANK, BEFORE_ONE, BEFORE_TWO = 5, 6, 7
CLASS_BITS = 7
# Symbol flags: followed by non-whitespace in the same text; first character of a text.
BEFORE_INK, FIRST = 8, 16
SYMBOLS = range(32)

STATES = (
    FRESH,
    IN_LETTERS,
    IN_NUMBERS,
    IN_OTHERS,
    IN_SPACES,
    LED,
    OWES_ONE,
    OWES_TWO,
) = range(8)
RUN_STATES = {
    LETTER: IN_LETTERS,
    CAPITAL: IN_LETTERS,
    NUMBER: IN_NUMBERS,
    OTHER: IN_OTHERS,
}

# Suffixes that form a single piece with the preceding apostrophe.
CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")


def _transition(state: int, symbol: int) -> tuple[int, bool]:
    """Return the next state and whether the symbol's character starts a new piece."""
    char_class = symbol & CLASS_BITS
    state = FRESH if symbol & FIRST else state
    if state in (OWES_ONE, OWES_TWO) and char_class == LETTER:
        return (FRESH if state == OWES_ONE else OWES_ONE), False
    if char_class in (SPACE, BLANK):
        if symbol & BEFORE_INK:
            return (LED if char_class == BLANK else FRESH), True
        return IN_SPACES, state != IN_SPACES
    if char_class in (BEFORE_ONE, BEFORE_TWO) and state not in (IN_OTHERS, LED):
        return (OWES_ONE if char_class == BEFORE_ONE else OWES_TWO), True
    run_state = RUN_STATES.get(char_class, IN_OTHERS)
    return run_state, state not in (run_state, LED)


def _build_transition_tables() -> tuple[bytes, bytes, bytes]:
    """Enumerate the transition functions of all symbol sequences and tabulate their compositions.

    A constant function has the same index as its target state. There are fewer than sixteen
    functions in total, so a pair of indices fits in one byte.
    """

    def compose(first: tuple, second: tuple) -> tuple:
        return tuple(second[state] for state in first)

    transitions = [
        tuple(_transition(state, symbol)[0] for state in STATES) for symbol in SYMBOLS
    ]
    functions = list(
        dict.fromkeys([*((state,) * len(STATES) for state in STATES), *transitions])
    )
    for function in functions:
        functions.extend(
            sorted(
                {compose(function, transition) for transition in transitions}
                - set(functions)
            )
        )
    composition_table = bytearray(256)
    for i, first in enumerate(functions):
        for j, second in enumerate(functions):
            composition_table[i * 16 + j] = functions.index(compose(first, second))
    return (
        bytes(map(functions.index, transitions)).ljust(256, b"\0"),
        bytes(composition_table),
        bytes(_transition(state, symbol)[1] for state in STATES for symbol in SYMBOLS),
    )


FUNCTION_OF_SYMBOL, COMPOSED, STARTS_PIECE = _build_transition_tables()


def find_piece_offsets(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets of all pieces in the texts delimited by `offsets` in `data`."""
    is_char_start = characters.character_starts(data)
    is_char_start[offsets[offsets < len(data)]] = True
    symbols = _classify_bytes(data, offsets)[is_char_start]
    char_classes = symbols & CLASS_BITS
    is_non_space = (char_classes != SPACE) & (char_classes != BLANK) & (symbols < FIRST)
    symbols[:-1] |= is_non_space[1:] * np.uint8(BEFORE_INK)

    symbols[1:] += _scan_states(symbols)[:-1] * np.uint8(len(SYMBOLS))
    is_piece_start = np.zeros(len(data) + 1, bool)
    is_piece_start[:-1][is_char_start] = translate(symbols, STARTS_PIECE).view(bool)
    is_piece_start[-1] = True
    return np.flatnonzero(is_piece_start)


def _classify_bytes(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    symbols = characters.byte_classes(data)
    symbols += data == ord(" ")
    apostrophes = np.flatnonzero(data == ord("'"))
    text_ends = offsets[np.searchsorted(offsets, apostrophes, "right")]
    for suffix in CONTRACTIONS:
        matches = apostrophes[apostrophes + len(suffix) < text_ends]
        for i, letter in enumerate(suffix, 1):
            matches = matches[data[matches + i] == letter]
        symbols[matches] = BEFORE_ONE if len(suffix) == 1 else BEFORE_TWO
    symbols[offsets[offsets < len(data)]] |= FIRST
    return symbols


def _scan_states(symbols: np.ndarray) -> np.ndarray:
    """Compute states with a doubling prefix scan, stopping once every function is constant."""
    function_ids = translate(symbols, FUNCTION_OF_SYMBOL)
    stride = 1
    while function_ids.max(initial=0) >= len(STATES):
        function_ids[stride:] = translate(
            function_ids[:-stride] * np.uint8(16) + function_ids[stride:], COMPOSED
        )
        stride *= 2
    return function_ids
