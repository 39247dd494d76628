"""Code point lookup tables for vectorized character classification and lowercasing."""

from __future__ import annotations

import sys
import unicodedata
from functools import cache

import numpy as np

OTHER, DIGIT, MARK, LETTER, CAPITAL = range(5)

# Unicode has no cased letters or word-forming marks beyond this code point.
_SCRIPTS_END = 0x20000

_UNSPACED_BLOCKS = (
    (0x0E00, 0x0EFF),  # Thai, Lao
    (0x1000, 0x109F),  # Myanmar
    (0x1780, 0x17FF),  # Khmer
    (0x1950, 0x19DF),  # Tai Le, New Tai Lue
    (0x1A20, 0x1AAF),  # Tai Tham
    (0x1B00, 0x1B7F),  # Balinese
    (0x3000, 0x312F),  # Iteration marks, kana, Bopomofo
    (0x31A0, 0xA4CF),  # Bopomofo and kana extensions, Han, Yi
    (0xA980, 0xA9FF),  # Javanese, Myanmar extensions
    (0xAA60, 0xAADF),  # Myanmar extensions, Tai Viet
    (0xF900, 0xFAFF),  # Han compatibility forms
    (0xFF66, 0xFF9F),  # Half-width kana
    (0x1AFF0, 0x1B16F),  # Historic kana
    (0x20000, 0x3FFFF),  # Rare Han
)


def code_points(text: str) -> np.ndarray:
    """Return the Unicode code points of ``text``."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def decode_texts(texts) -> list[str]:
    """Decode an Arrow array to strings, treating nulls as empty and replacing invalid UTF-8."""
    encoded = texts.cast("large_binary").fill_null(b"").to_pylist()
    return [value.decode(errors="replace") for value in encoded]


@cache
def classes() -> np.ndarray:
    """Return each code point's character class. :data:`MARK` and above are word characters."""
    all_chars = np.arange(sys.maxunicode + 1, dtype="<u4").view("<U1")
    is_letter = np.strings.isalpha(all_chars)
    table = np.where(is_letter, LETTER, OTHER).astype(np.uint8)
    table[is_letter & np.strings.isupper(all_chars)] = CAPITAL
    table[np.strings.isdecimal(all_chars)] = DIGIT
    unclassified = np.flatnonzero(table[:_SCRIPTS_END] == OTHER).tolist()
    table[
        [
            code
            for code in unclassified
            if unicodedata.category(chr(code)).startswith("M")
        ]
    ] = MARK
    return table


@cache
def unspaced() -> np.ndarray:
    """Return a mask of the code points in scripts written without spaces between words."""
    table = np.zeros(sys.maxunicode + 1, bool)
    for first, last in _UNSPACED_BLOCKS:
        table[first : last + 1] = True
    return table


@cache
def lower_case() -> np.ndarray:
    """Return a table mapping each code point to its lowercase form."""
    table = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    uppercase = np.flatnonzero(classes() == CAPITAL)
    table[uppercase] = [ord(chr(code).lower()[0]) for code in uppercase.tolist()]
    return table
