"""A text classifier that applies a linear softmax to averaged hashed subword embeddings (Joulin et al., 2017)."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import product

import numpy as np

from tiffin.llm.arrays import GOLDEN_RATIO_32, count_values
from tiffin.llm.characters import LETTERS, SPACE, normalize_chars

_LONGEST_SUBWORD = 4
_BUCKET_BITS = 18
_DIMENSIONS = 16
_CHARS_AT_ONCE = 2**13

_LEARNING_RATE = 0.5
_SHORTEST_STEP, _LONGEST_STEP = 16, 512
_CALIBRATION_SHARE = 5
_CALIBRATION_LENGTHS = (4, 8, 16, 64, 256, 1024)
_CALIBRATION_STRIDE = 256
_SHARPNESSES = np.geomspace(0.125, 16, 15)
_HALF_TRUST_LENGTHS = (0, 4, 8, 16, 32, 64, 128, 256)

# Probability floor for every label during calibration, which limits the influence of a mislabelled text.
_MISLABELLED = 1e-4


def hash_subwords(text: bytes) -> Iterator[np.ndarray]:
    """Yield the hash buckets of a text's subwords in order, in chunks. A text without letters has no subwords.

    A subword is a character n-gram of length one to four from a lower-case word padded with a space on each side.
    """
    letters = normalize_chars(text, LETTERS)
    padded = np.full(len(letters) + 1 + _LONGEST_SUBWORD, SPACE, np.uint32)
    padded[1 : len(letters) + 1] = letters
    for start in range(0, len(letters) + 1, _CHARS_AT_ONCE):
        n_positions = min(_CHARS_AT_ONCE, len(letters) + 1 - start)
        symbols = padded[start : start + n_positions + _LONGEST_SUBWORD]
        is_letter = symbols != SPACE
        hashes, in_word = (
            np.empty((_LONGEST_SUBWORD, n_positions), dtype)
            for dtype in (np.uint32, bool)
        )
        hashes[0], in_word[0] = (
            symbols[:n_positions] * GOLDEN_RATIO_32,
            is_letter[:n_positions],
        )
        in_word[1] = is_letter[:n_positions] | is_letter[1 : n_positions + 1]
        for offset in range(1, _LONGEST_SUBWORD):
            hashes[offset] = (
                hashes[offset - 1] + symbols[offset : offset + n_positions]
            ) * GOLDEN_RATIO_32
            if offset > 1:
                in_word[offset] = (
                    in_word[offset - 1]
                    & is_letter[offset - 1 : offset - 1 + n_positions]
                )
        yield hashes.T.compress(in_word.T.ravel()) >> (32 - _BUCKET_BITS)


@dataclass(frozen=True)
class SubwordModel:
    """One embedding per hash bucket, and the weights that map the mean embedding to label logits.

    The logits of a text with n subwords are scaled by ``sharpness * n / (n + half_trust)``, since a
    mean over few subwords is noisy. ``is_known`` marks the buckets seen in training.
    """

    labels: tuple[str, ...]
    embeddings: np.ndarray
    weights: np.ndarray
    is_known: np.ndarray
    sharpness: float = 1.0
    half_trust: float = 0.0

    def classify(self, text: bytes) -> tuple[str, float, float] | None:
        """Return the top label, its calibrated probability and the known-subword fraction, or None if no letters."""
        embedding_sum = np.zeros(_DIMENSIONS)
        n_subwords = 0
        n_known = 0
        for buckets in hash_subwords(text):
            embedding_sum += self._sum(buckets)
            n_subwords += len(buckets)
            n_known += np.count_nonzero(self.is_known.take(buckets))
        if not n_subwords:
            return None
        probs = _softmax(
            self.weights
            @ embedding_sum
            * (self.sharpness / (n_subwords + self.half_trust))
        )
        return self.labels[probs.argmax()], float(probs.max()), n_known / n_subwords

    def _sum(self, buckets: np.ndarray) -> np.ndarray:
        return np.einsum("ij->j", self.embeddings.take(buckets, axis=0))

    def calibrated(self, examples: Sequence[tuple[int, np.ndarray]]) -> "SubwordModel":
        """Return the model with the scaling that minimizes log loss on short and long spans of held-out examples.

        The targets are smoothed (Platt, 1999) so that an error-free sample can't make the model overconfident.
        """
        spans = [
            (label, buckets[start : start + length])
            for label, buckets in examples
            for length in _CALIBRATION_LENGTHS
            for start in range(0, len(buckets), max(length, _CALIBRATION_STRIDE))
        ]
        if not spans:
            return self
        logit_sums = (
            np.array([self._sum(buckets) for _, buckets in spans], np.float64)
            @ self.weights.T
        )
        sizes = np.array([[len(buckets)] for _, buckets in spans])
        epsilon = 1 / (len(spans) + 2)
        targets = np.eye(len(self.labels))[[label for label, _ in spans]] * (
            1 - epsilon
        ) + epsilon / len(self.labels)

        def log_loss(scaling: tuple[float, float]) -> float:
            probs = _softmax(logit_sums * scaling[0] / (sizes + scaling[1]))
            return -(targets * np.log(probs + _MISLABELLED)).sum()

        sharpness, half_trust = min(
            product(_SHARPNESSES.tolist(), _HALF_TRUST_LENGTHS), key=log_loss
        )
        return replace(self, sharpness=sharpness, half_trust=half_trust)


def train(
    examples: Sequence[tuple[str, np.ndarray]], n_steps: int, seed: int = 0
) -> SubwordModel:
    """Fit a model to (label, non-empty subword buckets) pairs by stochastic gradient descent.

    Each step samples a label, one of its examples and a span of that example, which balances the classes
    and also trains on short texts. Every fifth example of each label is held out for calibration.
    """
    labels = tuple(sorted({label for label, _ in examples}))
    by_label = [
        [buckets for label, buckets in examples if label == target_label]
        for target_label in labels
    ]
    holdout_slice = slice(_CALIBRATION_SHARE - 1, None, _CALIBRATION_SHARE)
    holdout = [
        (label, buckets)
        for label, samples in enumerate(by_label)
        for buckets in samples[holdout_slice]
    ]
    is_known = np.zeros(2**_BUCKET_BITS, bool)
    for samples in by_label:
        del samples[holdout_slice]
        is_known[np.concatenate(samples)] = True

    rng = np.random.default_rng(seed)
    embeddings = np.zeros((2**_BUCKET_BITS, _DIMENSIONS), np.float32)
    weights = rng.standard_normal((len(labels), _DIMENSIONS), np.float32)
    for step, (label_draw, example_draw, length_draw, start_draw) in enumerate(
        rng.random((n_steps, 4)).tolist()
    ):
        label = int(label_draw * len(labels))
        buckets = by_label[label][int(example_draw * len(by_label[label]))]
        length = min(
            int(_SHORTEST_STEP * (_LONGEST_STEP / _SHORTEST_STEP) ** length_draw),
            len(buckets),
        )
        start = int(start_draw * (len(buckets) - length + 1))
        rows, counts = count_values(buckets[start : start + length])
        frequencies = counts.astype(np.float32) / length
        vectors = embeddings.take(rows, axis=0)

        mean = frequencies @ vectors
        error = _softmax(weights @ mean)
        error[label] -= 1
        error *= _LEARNING_RATE * (1 - step / n_steps)
        embeddings[rows] = vectors - np.outer(frequencies, error @ weights)
        weights -= np.outer(error, mean)
    return SubwordModel(labels, embeddings, weights, is_known).calibrated(holdout)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
