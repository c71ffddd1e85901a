"""Approximate passage matching within a maximum edit distance, using a q-gram filter and banded alignment.

An edit changes at most q of a passage's q-grams, so a match of m characters with at most k edits shares
at least m + 1 - q(k + 1) q-grams with the passage, all on k + 1 adjacent diagonals (Jokinen and
Ukkonen, 1991). A window slides along each band that has this many hits, and is aligned wherever the
window itself reaches that count, so the filter has no false negatives.
"""

from collections.abc import Iterator, Sequence
from functools import cached_property, reduce

import numpy as np

from tiffin.llm.arrays import GOLDEN_RATIO_32, distinct, sizes_to_offsets, concat_ranges

_MAX_HITS_AT_ONCE = 2**21
_STARTS_AT_ONCE = 2**16
_BANDS_AT_ONCE = 4096
_MAX_SLOT_BITS = 24
_DIAGONAL_BITS = 36


class PassageIndex:
    """A q-gram index over passages, each an array of at least ``q`` non-zero code points.

    A passage matches if any ``window`` consecutive characters of it match. The whole passage must match if
    it is shorter than that or no window is given. Up to ``max_error`` edits per character are allowed,
    capped so that the filter always requires at least one q-gram hit.
    """

    def __init__(
        self,
        passages: Sequence[np.ndarray],
        q: int,
        max_error: float,
        window: int | None = None,
    ):
        self._q = q
        self.lengths = np.array([len(passage) for passage in passages])
        self._windows = (
            self.lengths if window is None else np.minimum(self.lengths, window)
        )
        self.budgets = np.minimum(
            (self._windows * max_error + 1e-9).astype(np.int64), self._windows // q - 1
        )
        self._min_hits = self._windows + 1 - q * (self.budgets + 1)
        self._reach = int((self.lengths + 3 * self.budgets).max()) + 1
        self._slot_bits = min(int(self.lengths.sum()).bit_length() + 4, _MAX_SLOT_BITS)
        self._passages = np.zeros((len(passages), self.lengths.max()), np.uint32)
        for row, passage in zip(self._passages, passages):
            row[: len(passage)] = passage

    def search(self, texts: Sequence[np.ndarray]) -> list[dict[int, int]]:
        """For each text, map the index of every passage that matches within its edit budget to its minimum edit distance."""
        padding = np.zeros(2 * self._reach, np.uint32)
        stream = np.concatenate(
            [padding, *(part for text in texts for part in (text, padding))]
        )
        text_starts = sizes_to_offsets(
            [len(text) + len(padding) for text in texts]
        ) + len(padding)

        bands = distinct(np.concatenate(list(self._bands(stream, 0, len(stream)))))
        results: list[dict[int, int]] = [{} for _ in texts]
        for passage_ids, diagonals, starts in self._dense_windows(stream, bands):
            distances = self._align(stream, passage_ids, diagonals, starts)
            text_ids = (
                np.searchsorted(text_starts, diagonals + self._reach, "right") - 1
            )
            matches = np.column_stack([text_ids, passage_ids, distances])[
                distances <= self.budgets[passage_ids]
            ]
            for text, passage_id, distance in matches.tolist():
                results[text][passage_id] = min(
                    distance, results[text].get(passage_id, distance)
                )
        return results

    def _bands(self, stream: np.ndarray, start: int, stop: int) -> Iterator[np.ndarray]:
        """Yield the bands with enough hits whose first hit lies between ``start`` and ``stop``.

        Each band is encoded as its passage index and first diagonal. The range is split in half recursively
        until its hits fit in memory, even for highly repetitive text.
        """
        if stop - start <= _STARTS_AT_ONCE:
            is_occupied, slot_offsets, postings = self._directory
            segment = stream[start : stop + self._reach]
            slots = self._slots(segment)
            positions = np.flatnonzero(
                is_occupied.take(slots) & (segment[: len(slots)] != 0)
            )
            slots = slots.take(positions)
            posting_starts = slot_offsets.take(slots)
            counts = slot_offsets.take(slots + 1) - posting_starts
            if counts.sum() <= _MAX_HITS_AT_ONCE or stop - start <= self._reach:
                yield self._dense_bands(
                    postings.take(concat_ranges(posting_starts, counts))
                    + np.repeat(positions + start, counts)
                )
                return
        middle = (start + stop) // 2
        yield from self._bands(stream, start, middle)
        yield from self._bands(stream, middle, stop)

    def _dense_bands(self, hits: np.ndarray) -> np.ndarray:
        """Find each passage's bands of k + 1 diagonals with enough hits, rounding their starts down to a multiple of k + 1."""
        hits.sort()
        passage_ids = hits >> _DIAGONAL_BITS
        last_required_hit = np.arange(len(hits)) + (self._min_hits - 1).take(
            passage_ids
        )
        diagonal_span = (
            np.append(hits, np.iinfo(np.int64).max).take(last_required_hit, mode="clip")
            - hits
        )
        candidates = np.flatnonzero(diagonal_span <= self.budgets.take(passage_ids))
        diagonals = hits[candidates] & (2**_DIAGONAL_BITS - 1)
        return distinct(
            hits[candidates] - diagonals % (self.budgets[passage_ids[candidates]] + 1)
        )

    def _dense_windows(
        self, stream: np.ndarray, bands: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of windows with enough hits in a band, as passage index, first diagonal and offset in the passage."""
        positions = np.arange(self._passages.shape[1])
        n_grams = len(positions) - self._q + 1
        for band_offset in range(0, len(bands), _BANDS_AT_ONCE):
            passage_ids, diagonals = np.divmod(
                bands[band_offset : band_offset + _BANDS_AT_ONCE], 2**_DIAGONAL_BITS
            )
            width = 2 * int(self.budgets[passage_ids].max()) + 1
            text_chars = stream.take(
                diagonals + np.arange(len(positions) + width)[:, None], mode="clip"
            )
            passage_chars = self._passages[passage_ids].T.copy()
            is_hit = np.zeros((n_grams + 1, len(passage_ids)), bool)
            for shift in range(width):
                is_equal = text_chars[shift : shift + len(positions)] == passage_chars
                is_hit[1:] |= reduce(
                    np.logical_and, (is_equal[n : n + n_grams] for n in range(self._q))
                )

            cumulative_hits = is_hit.cumsum(axis=0)
            window_sizes = self._windows[passage_ids]
            band_ids, starts = np.nonzero(
                positions <= (self.lengths[passage_ids] - window_sizes)[:, None]
            )
            n_hits = (
                cumulative_hits[starts + window_sizes[band_ids] - self._q + 1, band_ids]
                - cumulative_hits[starts, band_ids]
            )
            candidates = np.flatnonzero(n_hits >= self._min_hits[passage_ids[band_ids]])
            for batch_start in range(0, len(candidates), _BANDS_AT_ONCE):
                batch = candidates[batch_start : batch_start + _BANDS_AT_ONCE]
                yield passage_ids[band_ids[batch]], diagonals[band_ids[batch]], starts[
                    batch
                ]

    def _align(
        self,
        stream: np.ndarray,
        passage_ids: np.ndarray,
        diagonals: np.ndarray,
        starts: np.ndarray,
    ) -> np.ndarray:
        """Compute each window's edit distance to the text in its band, widened by k on both sides.

        The alignment is vectorized across windows and advances one character at a time. A window terminates
        early once it exceeds its edit budget.
        """
        max_edits = int(self.budgets.max())
        columns = np.arange(3 * max_edits + 1, dtype=np.int16)[:, None]
        distances, active = np.full(len(passage_ids), max_edits + 1), np.arange(
            len(passage_ids)
        )
        costs, positions = (
            np.zeros((len(columns), len(passage_ids)), np.int16),
            diagonals + starts - max_edits + columns,
        )
        for row in range(self._windows.max()):
            next_costs = costs + (
                stream.take(positions + row, mode="clip")
                != self._passages[passage_ids, starts[active] + row]
            )
            np.minimum(next_costs[:-1], costs[1:] + 1, out=next_costs[:-1])
            costs = np.minimum.accumulate(next_costs - columns, axis=0) + columns

            min_costs = costs.min(axis=0)
            is_done = (self._windows[passage_ids] == row + 1) | (
                min_costs > self.budgets[passage_ids]
            )
            if is_done.any():
                distances[active[is_done]] = min_costs[is_done]
                active, passage_ids, costs, positions = (
                    values[..., ~is_done]
                    for values in (active, passage_ids, costs, positions)
                )
                if not len(active):
                    break
        return distances

    def _slots(self, symbols: np.ndarray) -> np.ndarray:
        """Return the hash slot of the q-gram at each position along the last axis. Collisions only add false hits."""
        n_grams = max(symbols.shape[-1] - self._q + 1, 0)
        hashes = symbols[..., :n_grams] * GOLDEN_RATIO_32
        for shift in range(1, self._q):
            hashes += symbols[..., shift : shift + n_grams]
            hashes *= GOLDEN_RATIO_32
        return hashes >> (32 - self._slot_bits)

    @cached_property
    def _directory(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The inverted index: a slot occupancy mask, each slot's offset into the postings, and the postings.

        Adding a stream position to a posting gives a hit, which encodes the passage index and diagonal.
        """
        slots = self._slots(self._passages)
        passage_ids, positions = np.nonzero(
            np.arange(slots.shape[1]) <= (self.lengths - self._q)[:, None]
        )
        slots = slots[passage_ids, positions]
        slot_offsets = np.zeros(2**self._slot_bits + 1, np.int32)
        np.add.at(slot_offsets, slots + 1, 1)
        postings = ((passage_ids << _DIAGONAL_BITS) - positions)[np.argsort(slots)]
        return slot_offsets[1:] > 0, np.cumsum(slot_offsets, out=slot_offsets), postings
