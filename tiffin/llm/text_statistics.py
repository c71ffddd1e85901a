"""Per-document counts, and the ratios that rules and classifiers use to filter out low-quality text."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, lit

from tiffin.llm.arrays import count_values, split
from tiffin.llm.characters import CharClass, count_char_classes
from tiffin.llm.corpus import expand_struct
from tiffin.llm.words import find_words
from tiffin.llm.workers import map_texts

REPEAT_WINDOW = 8


class TextCounts(NamedTuple):
    """Counts for one text. Characters are counted as code points, and blank lines are ignored.

    ``n_symbols`` counts ``#*$%&|<>``. ``n_dup_lines`` counts lines that duplicate an earlier one, and
    ``n_ended_lines`` those with terminal punctuation. ``n_repeat_words`` counts the words covered by
    8-grams that occur at least twice, and ``n_top_word`` the occurrences of the most frequent word.
    """

    n_words: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int
    n_lines: int
    n_ended_lines: int
    n_letters: int
    n_capitals: int
    n_digits: int
    n_distinct_words: int
    n_top_word: int


# Each ratio's numerator and denominator.
RATIOS = {
    "word_length": ("word_chars", "n_words"),
    "line_length": ("n_words", "n_lines"),
    "symbol_share": ("n_symbols", "word_chars"),
    "letter_share": ("n_letters", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "capital_share": ("n_capitals", "n_letters"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "ended_line_share": ("n_ended_lines", "n_lines"),
    "repeat_share": ("n_repeat_words", "n_words"),
    "distinct_share": ("n_distinct_words", "n_words"),
    "top_word_share": ("n_top_word", "n_words"),
}


def ratio(name: str) -> Column:
    """Return the named ratio of two counts, or 0 when both are 0."""
    numerator, denominator = RATIOS[name]
    return col(numerator) / greatest(denominator, lit(1))


def add_text_counts(docs: DataFrame) -> DataFrame:
    """Add the ``TextCounts`` of each text as columns. All are 0 for a null or empty text."""
    fields = ", ".join(f"{name} bigint" for name in TextCounts._fields)
    return expand_struct(docs, map_texts(docs.sparkSession, count, fields))


def count(texts: list[bytes]) -> Iterator[TextCounts]:
    words = find_words(texts)
    for text, hashes, ngrams in zip(
        texts, split(words.hashes, words.bounds), split(*words.windows(REPEAT_WINDOW))
    ):
        char_counts = count_char_classes(text)
        lines = [line for line in text.split(b"\n") if line.strip()]
        _, word_counts = count_values(hashes)
        yield TextCounts(
            n_words=len(hashes),
            word_chars=sum(char_counts) - char_counts[CharClass.BLANK],
            n_symbols=char_counts[CharClass.SYMBOL],
            n_dup_lines=len(lines) - len(set(lines)),
            n_repeat_words=_count_repeated_words(ngrams),
            n_lines=len(lines),
            n_ended_lines=sum(line.rstrip()[-1] in b'.!?"' for line in lines),
            n_letters=char_counts[CharClass.CAPITAL]
            + char_counts[CharClass.SMALL_LETTER],
            n_capitals=char_counts[CharClass.CAPITAL],
            n_digits=char_counts[CharClass.DIGIT],
            n_distinct_words=len(word_counts),
            n_top_word=int(word_counts.max(initial=0)),
        )


def _count_repeated_words(ngrams: np.ndarray) -> int:
    sorted_ngrams = np.sort(ngrams)
    repeated = sorted_ngrams[1:][sorted_ngrams[1:] == sorted_ngrams[:-1]]
    if not len(repeated):
        return 0
    starts = np.flatnonzero(
        repeated.take(np.searchsorted(repeated, ngrams), mode="clip") == ngrams
    )
    return int(np.minimum(np.diff(starts), REPEAT_WINDOW).sum()) + REPEAT_WINDOW
