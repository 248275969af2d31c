"""Lookup tables for Unicode character classes."""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

LETTER, NUMBER, OTHER, BLANK = range(4)

# Code points with the Unicode White_Space property.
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
# Lead byte ranges for two-, three- and four-byte UTF-8 sequences.
_LEAD_BYTES = {2: (0xC0, 0xDF), 3: (0xE0, 0xEF), 4: (0xF0, 0xF4)}


@cache
def class_table() -> np.ndarray:
    """Build a table mapping every code point to its character class, using Arrow's Unicode version."""
    characters = pa.array(
        [
            " " if 0xD800 <= code_point < 0xE000 else chr(code_point)
            for code_point in range(0x110000)
        ]
    )
    table = np.full(len(characters), OTHER, np.uint8)
    table[pc.utf8_is_alpha(characters).to_numpy(zero_copy_only=False)] = LETTER
    table[pc.utf8_is_numeric(characters).to_numpy(zero_copy_only=False)] = NUMBER
    table[list(WHITE_SPACE)] = BLANK
    return table


def byte_classes(data: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Map each byte of valid UTF-8 to the class of its character. Separator bytes map to `OTHER`."""
    classes = np.append(table[:0x80], np.full(0x80, OTHER, np.uint8)).take(data)
    lead_positions = np.flatnonzero(data >= 0xC0)
    for width, (min_lead, max_lead) in _LEAD_BYTES.items():
        starts = lead_positions[
            (data[lead_positions] >= min_lead) & (data[lead_positions] <= max_lead)
        ]
        code_points = data[starts].astype(np.int32) - min_lead
        for offset in range(1, width):
            code_points = code_points << 6 | data[starts + offset] & 0x3F
        classes[starts[:, None] + np.arange(width)] = table[code_points, None]
    return classes
