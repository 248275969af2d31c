r"""Pre-tokenizes text into the pieces that byte-level BPE encodes separately, without a regular expression.

The pieces are the matches of the standard split pattern,

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Each character is mapped to a symbol that encodes its class and the lookahead the pattern needs. Each symbol defines a
transition function of a small finite automaton. Function composition is associative, so a parallel prefix scan over the
array gives the state before every character, and a lookup table then marks where pieces start.
"""

from __future__ import annotations

import numpy as np

from fieldtally.llm.arrays import SEPARATOR
from fieldtally.llm.characters import BLANK, LETTER, NUMBER, OTHER, byte_classes

# Symbols in addition to the four character classes. The first two are whitespace directly before non-whitespace.
_LEADING_SPACE, _LAST_BLANK, _QUOTE_AND_ONE, _QUOTE_AND_TWO, _END = range(4, 9)
# States in addition to the four that represent a run of one character class.
_BETWEEN, _AFTER_SPACE, _ONE_TO_GO, _TWO_TO_GO = range(4, 8)
_SYMBOLS, _STATES = range(9), range(8)
# Contraction suffixes, without the apostrophe.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")


def _transition(state: int, symbol: int) -> tuple[int, bool]:
    """Return the next state and whether the character starts a piece."""
    if symbol in (_QUOTE_AND_ONE, _QUOTE_AND_TWO):
        if state in (OTHER, _AFTER_SPACE):
            return OTHER, False
        return (_ONE_TO_GO if symbol == _QUOTE_AND_ONE else _TWO_TO_GO), True
    if symbol == LETTER and state in (_ONE_TO_GO, _TWO_TO_GO):
        return (_BETWEEN if state == _ONE_TO_GO else _ONE_TO_GO), False
    if symbol in (LETTER, NUMBER, OTHER):
        return symbol, state not in (symbol, _AFTER_SPACE)
    if symbol == BLANK:
        return BLANK, state != BLANK
    return (_AFTER_SPACE if symbol == _LEADING_SPACE else _BETWEEN), True


def _transition_monoid() -> tuple[np.ndarray, np.ndarray]:
    """Return the transition functions of all symbol sequences (single symbols first) and their composition table."""
    functions = [
        tuple(_transition(state, symbol)[0] for state in _STATES) for symbol in _SYMBOLS
    ]
    while True:
        products = [
            [tuple(second[state] for state in first) for second in functions]
            for first in functions
        ]
        unseen = {product for row in products for product in row}.difference(functions)
        if not unseen:
            table = [[functions.index(product) for product in row] for row in products]
            return np.array(functions, np.uint16), np.array(table, np.uint16)
        functions += sorted(unseen)


_FUNCTIONS, _COMPOSED = _transition_monoid()
_IS_CONSTANT = (_FUNCTIONS == _FUNCTIONS[:, :1]).all(axis=1)
_STARTS_PIECE_AFTER = np.array(
    [
        [_transition(function[0], symbol)[1] for symbol in _SYMBOLS]
        for function in _FUNCTIONS
    ]
)


def piece_offsets(data: np.ndarray, class_table: np.ndarray) -> np.ndarray:
    """Return the byte offsets of the pieces in separator-terminated UTF-8 texts. Each separator is its own piece."""
    starts = np.flatnonzero(data & 0xC0 != 0x80)
    symbols = _refine_symbols(data[starts], byte_classes(data, class_table)[starts])
    prefix_functions = _prefix_scan(np.append(np.uint16(_END), symbols[:-1]))
    return np.append(
        starts[_STARTS_PIECE_AFTER.take(prefix_functions * len(_SYMBOLS) + symbols)],
        len(data),
    )


def _refine_symbols(first_bytes: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """Refine character classes into automaton symbols using lookahead."""
    symbols[first_bytes == SEPARATOR[0]] = _END
    last_blanks = np.flatnonzero(
        (symbols[:-1] == BLANK) & (symbols[1:] != BLANK) & (symbols[1:] != _END)
    )
    symbols[last_blanks] = np.where(
        first_bytes[last_blanks] == ord(" "), _LEADING_SPACE, _LAST_BLANK
    )
    quotes = np.flatnonzero(first_bytes == ord("'"))
    lookahead = first_bytes.take(quotes[:, None] + [1, 2], mode="clip")
    for suffix in _CONTRACTIONS:
        matches = (lookahead[:, : len(suffix)] == list(suffix)).all(axis=1)
        symbols[quotes[matches]] = (
            _QUOTE_AND_ONE if len(suffix) == 1 else _QUOTE_AND_TWO
        )
    return symbols


def _prefix_scan(functions: np.ndarray) -> np.ndarray:
    """Compose every prefix. A constant function ignores earlier input, so a few doubling steps always suffice."""
    stride = 1
    while not _IS_CONSTANT.take(functions).all():
        functions[stride:] = _COMPOSED.take(
            functions[:-stride] * len(_FUNCTIONS) + functions[stride:]
        )
        stride *= 2
    return functions
