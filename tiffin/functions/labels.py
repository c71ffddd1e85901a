"""Case- and accent-insensitive keys for text labels.

The key is a plain string rather than a collated one. Grouping on a collated column falls back to
sort-based aggregation, and accent-insensitive collations also merge different kinds of whitespace.
"""

import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Unicode's block of combining diacritical marks.
_ACCENTS = "".join(map(chr, range(0x300, 0x370)))


def _build_base_letter_map() -> dict[str, str]:
    """Map each accented lowercase Latin, Greek or Cyrillic letter to its base letter."""
    base_letters = {
        "\N{GREEK SMALL LETTER FINAL SIGMA}": "\N{GREEK SMALL LETTER SIGMA}"
    }
    for letter in filter(str.islower, map(chr, range(0x80, 0x2000))):
        base, *marks = unicodedata.normalize("NFD", letter)
        if marks and all(mark in _ACCENTS for mark in marks):
            base_letters[letter] = base
    return base_letters


_BASE_LETTER_MAP = _build_base_letter_map()


def label_key_sql(label: str) -> str:
    """Return SQL for a label's normalized key: lowercased, with accents stripped."""
    # The combining marks have no replacement character, so translate drops them.
    accented = "".join(_BASE_LETTER_MAP) + _ACCENTS
    unaccented = "".join(_BASE_LETTER_MAP.values())
    is_ascii = f"length({label}) = octet_length({label})"
    return f"IF({is_ascii}, lower({label}), translate(lower({label}), '{accented}', '{unaccented}'))"


def label_key(label: str) -> Column:
    """Return :func:`label_key_sql` as a ``Column``, given a column name or SQL expression."""
    return expr(label_key_sql(label))


def normalize_label(label: str) -> str:
    """Return the normalized key for a label passed as a Python string."""
    return label.lower().translate(
        str.maketrans(_BASE_LETTER_MAP | dict.fromkeys(_ACCENTS))
    )
