"""Shingling, circulant MinHash signatures (Li and Li, 2022), and clustering by exact Jaccard similarity."""

from dataclasses import dataclass
from fractions import Fraction
from functools import cache
from math import ceil, log, log1p

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tiffin.llm.arrays import (
    GOLDEN_RATIO_64,
    distinct,
    mix64,
    sizes_to_offsets,
    concat_ranges,
    split,
)
from tiffin.llm.words import find_words

DIMENSION = 2**20

_SHINGLE_BATCH_SIZE = 1024


def build_shingle_sets(texts: list[bytes], n_words: int) -> list[np.ndarray]:
    """Return the sorted distinct 64-bit hashes of each text's shingles of ``n_words`` words, with A-Z lowercased.

    A shorter text produces a single shingle of all its words, and a text without words produces none.
    """
    hashes, bounds = find_words([text.lower() for text in texts]).windows(
        n_words, whole_if_shorter=True
    )
    return [distinct(shingles) for shingles in split(hashes, bounds)]


@dataclass(frozen=True)
class CirculantMinHash:
    """MinHash signatures computed from only two permutations of length ``DIMENSION``.

    The first permutes the set's elements. The second ranks them, circularly shifted by one more position for
    each signature coordinate. All of an element's hash values are therefore a contiguous slice of the second.
    """

    n_bands: int
    band_size: int

    @classmethod
    def for_similarity(
        cls, similarity: float, band_size: int, false_negative_rate: float
    ) -> "CirculantMinHash":
        """Choose enough LSH bands to miss pairs of this similarity with probability at most ``false_negative_rate``."""
        band_match_prob = similarity**band_size
        return cls(
            (
                1
                if band_match_prob == 1
                else ceil(log(false_negative_rate) / log1p(-band_match_prob))
            ),
            band_size,
        )

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        size = self.n_bands * self.band_size
        permuted = permutation(0).take(shingles.view(np.int64) & (DIMENSION - 1))
        ranks = _shifted_ranks(size)
        min_hashes = np.full(size, DIMENSION, np.uint32)
        for start in range(0, len(permuted), _SHINGLE_BATCH_SIZE):
            np.minimum(
                min_hashes,
                ranks[permuted[start : start + _SHINGLE_BATCH_SIZE]].min(axis=0),
                out=min_hashes,
            )
        return min_hashes

    def buckets(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Return one LSH bucket hash per signature band for each shingle set."""
        signatures = np.array(
            [self.signature(shingles) for shingles in shingle_sets], np.uint64
        )
        coordinates = mix64(
            signatures
            + np.arange(signatures.shape[1], dtype=np.uint64) * GOLDEN_RATIO_64
        )
        return (
            coordinates.reshape(len(shingle_sets), self.n_bands, self.band_size)
            .sum(axis=2)
            .view(np.int64)
        )


@cache
def permutation(number: int) -> np.ndarray:
    """Return a pseudo-random permutation seeded by ``number``, identical on every machine."""
    return np.argsort(
        mix64(
            np.arange(DIMENSION, dtype=np.uint64) * GOLDEN_RATIO_64 + np.uint64(number)
        )
    ).astype(np.uint32)


@cache
def _shifted_ranks(size: int) -> np.ndarray:
    return sliding_window_view(np.resize(permutation(1), DIMENSION + size - 1), size)


def link_similar(
    shingle_sets: list[np.ndarray],
    left: np.ndarray,
    right: np.ndarray,
    threshold: Fraction,
) -> np.ndarray:
    """Return connected component labels for non-empty sets linked by Jaccard similarity of at least ``threshold``.

    Edges run between the indices in ``left`` and ``right``, which may overlap. Pairs that are already
    connected, or whose sizes differ too much to reach the threshold, are skipped.
    """
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    bounds = sizes_to_offsets(sizes)
    shingles = np.concatenate(shingle_sets)
    shingle_ids = np.searchsorted(distinct(shingles), shingles)
    labels = np.arange(len(shingle_sets))
    visited = np.zeros(len(shingle_sets), bool)
    in_set = np.zeros(len(shingle_ids), bool)

    def is_similar(intersection: np.ndarray, union: np.ndarray) -> np.ndarray:
        return intersection * threshold.denominator >= union * threshold.numerator

    for i in left.tolist():
        visited[i] = True
        candidates = right[~visited[right] & (labels[right] != labels[i])]
        candidates = candidates[
            is_similar(
                np.minimum(sizes[candidates], sizes[i]),
                np.maximum(sizes[candidates], sizes[i]),
            )
        ]
        if len(candidates):
            current_ids = shingle_ids[bounds[i] : bounds[i + 1]]
            in_set[current_ids] = True
            is_shared = in_set.take(
                shingle_ids.take(concat_ranges(bounds[candidates], sizes[candidates]))
            )
            in_set[current_ids] = False
            intersection = np.add.reduceat(
                is_shared, sizes_to_offsets(sizes[candidates])[:-1], dtype=np.int64
            )
            matches = candidates[
                is_similar(intersection, sizes[i] + sizes[candidates] - intersection)
            ]
            labels[np.isin(labels, labels[matches])] = labels[i]
    return labels
