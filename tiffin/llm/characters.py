"""Count character classes and normalize case and punctuation using arrays of code points."""

from enum import IntEnum
from functools import cache

import numpy as np

from tiffin.llm.words import WHITE_SPACE

SYMBOLS = b"#*$%&|<>"
SPACE = ord(" ")

_N_CODE_POINTS = 0x110000


class CharClass(IntEnum):
    OTHER = 0
    BLANK = 1
    SYMBOL = 2
    DIGIT = 3
    CAPITAL = 4
    SMALL_LETTER = 5


LETTERS = (CharClass.CAPITAL, CharClass.SMALL_LETTER)
LETTERS_AND_DIGITS = (*LETTERS, CharClass.DIGIT)


def code_points(text: bytes) -> np.ndarray:
    return np.frombuffer(text.decode().encode("utf-32-le"), "<u4")


def count_char_classes(text: bytes) -> list[int]:
    """Count the characters in each ``CharClass``. Caseless letters count as lowercase."""
    return np.bincount(
        _char_class_table().take(code_points(text)), minlength=len(CharClass)
    ).tolist()


def normalize_chars(text: bytes, kept: tuple[CharClass, ...]) -> np.ndarray:
    """Lowercase characters in the ``kept`` classes, collapse other runs to one space, and trim the ends."""
    normalized = _normalization_table(kept).take(code_points(text))
    is_non_space = normalized != SPACE
    keep_mask = is_non_space.copy()
    keep_mask[1:] |= is_non_space[:-1]
    normalized = normalized.compress(keep_mask)
    return (
        normalized[:-1] if len(normalized) and normalized[-1] == SPACE else normalized
    )


@cache
def _char_class_table() -> np.ndarray:
    characters = np.arange(_N_CODE_POINTS, dtype=np.uint32).view("U1")
    is_letter = np.strings.isalpha(characters)
    classes = np.full(_N_CODE_POINTS, CharClass.OTHER, np.uint8)
    classes[list(WHITE_SPACE)] = CharClass.BLANK
    classes[list(SYMBOLS)] = CharClass.SYMBOL
    classes[np.strings.isdecimal(characters)] = CharClass.DIGIT
    classes[is_letter] = CharClass.SMALL_LETTER
    classes[is_letter & np.strings.isupper(characters)] = CharClass.CAPITAL
    return classes


@cache
def _normalization_table(kept: tuple[CharClass, ...]) -> np.ndarray:
    table = np.arange(_N_CODE_POINTS, dtype=np.uint32)
    uppercase = np.flatnonzero(_char_class_table() == CharClass.CAPITAL)
    table[uppercase] = [ord(chr(code_point).lower()[0]) for code_point in uppercase]
    table[~np.isin(_char_class_table(), kept)] = SPACE
    return table
