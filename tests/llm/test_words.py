"""Test word hashing and character normalization against plain string operations."""

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.texts import split_words
from tiffin.llm.arrays import split
from tiffin.llm.characters import LETTERS, LETTERS_AND_DIGITS, normalize_chars
from tiffin.llm.words import find_words

TEXT_FRAGMENTS = [
    " ",
    "\n",
    "\t",
    "\x1f",
    "\xa0",
    "\x00",
    "a",
    "b",
    "é",
    "😀",
    "abcdefgh",
    "abcdefg",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join),
    min_size=1,
    max_size=6,
)


@settings(deadline=None)
@given(TEXTS, st.integers(1, 4), st.booleans())
def test_window_hashes_are_equal_iff_words_are_equal(texts, size, whole_if_shorter):
    hashes_per_text = split(
        *find_words([text.encode() for text in texts]).windows(size, whole_if_shorter)
    )
    pairs = set()
    for text, hashes in zip(texts, hashes_per_text, strict=True):
        words = split_words(text)
        windows = [tuple(words[i : i + size]) for i in range(len(words) - size + 1)]
        if whole_if_shorter and words and not windows:
            windows = [tuple(words)]
        pairs |= set(zip(windows, hashes.tolist(), strict=True))
    assert (
        len(pairs)
        == len({window for window, _ in pairs})
        == len({window_hash for _, window_hash in pairs})
    )


def test_normalization_lowercases_filters_chars_and_collapses_whitespace():
    def normalize(text, allowed_chars):
        return "".join(map(chr, normalize_chars(text.encode(), allowed_chars)))

    assert normalize(" ¡Él, ЩИ 42!\n", LETTERS) == "él щи"
    assert normalize(" ¡Él, ЩИ 42!\n", LETTERS_AND_DIGITS) == "él щи 42"
    assert normalize("", LETTERS) == normalize("\x00 ?", LETTERS) == ""
