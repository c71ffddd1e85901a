"""Split a block of UTF-8 texts into words on ASCII whitespace, and compute a 64-bit hash of each word."""

from dataclasses import dataclass

import numpy as np

from tiffin.llm.arrays import GOLDEN_RATIO_64, mix64, sizes_to_offsets, concat_ranges

WHITE_SPACE = b" \t\n\x0b\x0c\r"

_IS_WORD_BYTE = bytes(byte not in WHITE_SPACE for byte in range(256))
_BYTE_PREFIX_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)
_GOLDEN_INVERSE = np.uint64(pow(int(GOLDEN_RATIO_64), -1, 2**64))


@dataclass(frozen=True)
class Words:
    """Word hashes and positions. The words of text ``i`` are the slice ``bounds[i]:bounds[i + 1]``.

    ``starts`` and ``ends`` are byte offsets into the texts joined by single spaces.
    """

    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def windows(
        self, size: int, whole_if_shorter: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        return hash_windows(self.hashes, self.bounds, size, whole_if_shorter)


def hash_windows(
    hashes: np.ndarray, bounds: np.ndarray, size: int, whole_if_shorter: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Return a rolling hash of every ``size``-word window within a text, in order, and each text's bounds."""
    n_words = np.diff(bounds)
    counts = np.maximum(n_words - size + 1, np.minimum(n_words, int(whole_if_shorter)))
    starts = concat_ranges(bounds[:-1], counts)
    ends = starts + np.repeat(np.minimum(n_words, size), counts)

    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(
        hashes * np.full(len(hashes), GOLDEN_RATIO_64).cumprod(), out=prefix_sums[1:]
    )
    inverse_powers = np.full(len(hashes), _GOLDEN_INVERSE).cumprod()
    return mix64(
        (prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts]
    ), sizes_to_offsets(counts)


def find_words(texts: list[bytes]) -> Words:
    """Locate and hash the words of all texts at once."""
    data = b" ".join(texts) + b" " * 8
    in_word = np.frombuffer(b"\0" + data.translate(_IS_WORD_BYTE), bool)
    edges = np.flatnonzero(in_word[1:] != in_word[:-1])
    starts, ends = edges[0::2], edges[1::2]
    bounds = np.searchsorted(
        starts, sizes_to_offsets([len(text) + 1 for text in texts])
    )
    return Words(_hash_slices(data, starts, ends - starts), bounds, starts, ends)


def _hash_slices(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash slices eight bytes at a time. ``data`` must have at least seven bytes after the last slice."""
    uint64_view = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))

    def hash_chunks(offsets: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
        content = uint64_view[offsets] & _BYTE_PREFIX_MASKS[np.minimum(bytes_left, 8)]
        return mix64(mix64(content) + bytes_left.astype(np.uint64) * GOLDEN_RATIO_64)

    hashes = hash_chunks(starts, lengths)
    long_slices = np.flatnonzero(lengths > 8)
    n_tail_chunks = (lengths[long_slices] - 1) // 8
    tail_offsets = 8 * concat_ranges(np.ones_like(n_tail_chunks), n_tail_chunks)
    tail_hashes = hash_chunks(
        np.repeat(starts[long_slices], n_tail_chunks) + tail_offsets,
        np.repeat(lengths[long_slices], n_tail_chunks) - tail_offsets,
    )
    hashes[long_slices] += np.add.reduceat(
        tail_hashes, sizes_to_offsets(n_tail_chunks)[:-1]
    )
    return hashes
