"""Vectorized extension of alignments, each within its own edit budget."""

from collections.abc import Iterator, Sequence

import numpy as np

from tiffin.llm.arrays import sizes_to_offsets, concat_ranges, run_bounds, split
from tiffin.llm.chaining import Alignment

_WORD_BATCH_SIZE = 2**18
_MAX_STRIDE = 64
_UNREACHED = -(2**40)


class TextPairs:
    """(text, source) pairs of 32-bit words, concatenated into one array and followed by a reversed copy."""

    def __init__(
        self,
        packed: list[bytes],
        min_words: int,
        seed_words: int,
        words_per_edit: int,
        max_gap_edits: int,
    ):
        words = np.frombuffer(b"".join(packed), np.uint32)
        self._words = np.concatenate([words, words[::-1]])
        self._bounds = sizes_to_offsets(list(map(len, packed))) // words.itemsize
        self._min_words = min_words
        self._seed_words = seed_words
        self._words_per_edit = words_per_edit
        self._max_edits = 2 * min_words // words_per_edit
        self._max_gap_edits = max_gap_edits

    def widen(
        self, pair_indices: Sequence[int], cores: Sequence[tuple[int, ...]]
    ) -> Iterator[Alignment | None]:
        """Yield the best valid extension of each core alignment, or None if there is none.

        A valid extension spans at least ``min_words``, stays within its edit budget, and ends on matching words.
        Each side may use the edit budget of ``2 * min_words`` words. The score is the word count minus two per edit.
        """
        bounds = self._bounds[2 * np.array(pair_indices)[:, None] + np.arange(3)]
        batch_bounds = run_bounds(
            np.cumsum(bounds[:, 2] - bounds[:, 0]) // _WORD_BATCH_SIZE
        )
        for batch in split(np.column_stack([bounds, *zip(*cores)]), batch_bounds):
            for extension in self._widest(*batch.T).tolist():
                yield Alignment(*extension[1:]) if extension[0] else None

    def _widest(
        self,
        offset: np.ndarray,
        source_offset: np.ndarray,
        pair_end: np.ndarray,
        *core: np.ndarray
    ) -> np.ndarray:
        """Return one row per core: whether it has a valid extension, then the ``Alignment`` fields of the best one."""
        start, end, source_start, source_end, core_edits = core
        total = len(self._words)
        rows = np.arange(len(start))
        backwards = (
            total - offset - start,
            start,
            total - source_offset - source_start,
            source_start,
        )
        forwards = (
            offset + end,
            source_offset - offset - end,
            source_offset + source_end,
            pair_end - source_offset - source_end,
        )
        sides = np.concatenate([backwards, forwards], axis=1)
        prefix_lengths = self._reaches(
            *sides.astype(np.int32 if total < 2**30 else np.int64)
        )
        (left, right), (source_left, source_right) = (
            np.split(lengths, 2) for lengths in prefix_lengths
        )

        candidates = np.flatnonzero(
            left.max(axis=1) + end - start + right.max(axis=1) >= self._min_words
        )
        n_levels = self._max_edits + 1
        extra_edits = np.add.outer(np.arange(n_levels), np.arange(n_levels)).ravel()
        sizes = (
            (left + (end - start)[:, None])[candidates, :, None]
            + right[candidates, None, :]
        ).reshape(-1, len(extra_edits))
        is_valid = sizes >= np.maximum(
            (core_edits[candidates, None] + extra_edits) * self._words_per_edit,
            self._min_words,
        )
        has_extension = np.zeros(len(start), bool)
        best = np.zeros_like(start)
        has_extension[candidates] = is_valid.any(axis=1)
        best[candidates] = np.where(
            is_valid, (sizes - 2 * extra_edits) * 2 * n_levels - extra_edits, _UNREACHED
        ).argmax(axis=1)
        left_edits, right_edits = np.divmod(best, n_levels)
        span = start - left[rows, left_edits], end + right[rows, right_edits]
        source_span = (
            source_start - source_left[rows, left_edits],
            source_end + source_right[rows, right_edits],
        )
        return np.column_stack(
            [has_extension, *span, *source_span, left_edits + core_edits + right_edits]
        )

    def _reaches(
        self,
        offset: np.ndarray,
        size: np.ndarray,
        source_offset: np.ndarray,
        source_size: np.ndarray,
    ) -> np.ndarray:
        """For each edit count, return the lengths of the longest aligned prefixes that end on matching words.

        Tracks only the furthest-reaching point of each diagonal (Ukkonen, 1985), and stops after ``max_gap_edits``
        edits without a seed match. Rows are diagonals, and columns are the text pairs that are still ``active``.
        """
        words = self._words
        prefix_lengths = np.full((2, len(offset), self._max_edits + 1), _UNREACHED)
        active = np.arange(len(offset))
        edits_at_seed = np.zeros_like(offset)
        frontier = np.full((3, len(offset)), -1, offset.dtype)
        for n_edits in range(self._max_edits + 1):
            shifts = np.arange(-n_edits, n_edits + 1, dtype=offset.dtype)[:, None]
            prev_ends = frontier[1:-1]
            limits = np.minimum(size, source_size - shifts)
            limits[(shifts < -size) | (shifts > source_size)] = -1
            ends = np.minimum(
                np.maximum(np.maximum(prev_ends, frontier[2:]) + 1, frontier[:-2]),
                limits,
            )
            pos = (ends + offset).ravel()
            source_pos = (ends + source_offset + shifts).ravel()
            remaining = (limits - ends).ravel()
            extendable = np.flatnonzero(
                (words.take(pos, mode="clip") == words.take(source_pos, mode="clip"))
                & (remaining > 0)
            )
            run_lengths = _count_matching_words(
                words, pos[extendable], source_pos[extendable], remaining[extendable]
            )
            diagonals, columns = np.divmod(extendable, len(active))
            edits_at_seed[columns[run_lengths >= self._seed_words]] = n_edits
            frontier = np.full((len(shifts) + 4, len(active)), -1, offset.dtype)
            frontier[2:-2] = ends
            frontier[diagonals + 2, columns] = furthest = (
                ends.ravel()[extendable] + run_lengths
            )

            # Rank endpoints by a single integer key: furthest first, with ties going to the lowest diagonal.
            best = np.zeros_like(active)
            np.maximum.at(best, columns, furthest * len(shifts) - diagonals)
            n_skipped = (
                ends
                - np.maximum(
                    np.maximum(prev_ends + 1, -shifts), (best - 1) // len(shifts)
                )
            ).ravel()
            cells = np.flatnonzero(n_skipped > 0)
            cells, lookback = np.repeat(cells, n_skipped[cells]), concat_ranges(
                np.ones_like(cells), n_skipped[cells]
            )
            matches = np.flatnonzero(
                words[pos[cells] - lookback] == words[source_pos[cells] - lookback]
            )
            diagonals, columns = np.divmod(cells[matches], len(active))
            np.maximum.at(
                best,
                columns,
                (ends[diagonals, columns] + 1 - lookback[matches]) * len(shifts)
                - diagonals,
            )

            end = -(-best // len(shifts))
            shift = -best % len(shifts) - n_edits
            prefix_lengths[:, active, n_edits] = np.where(
                (end > 0) | (n_edits == 0), [end, end + shift], _UNREACHED
            )
            is_active = (end < size) & (n_edits - edits_at_seed < self._max_gap_edits)
            if not is_active.any():
                break
            if not is_active.all():
                state = (
                    active,
                    edits_at_seed,
                    frontier,
                    offset,
                    size,
                    source_offset,
                    source_size,
                )
                (
                    active,
                    edits_at_seed,
                    frontier,
                    offset,
                    size,
                    source_offset,
                    source_size,
                ) = (x.compress(is_active, -1) for x in state)
        return prefix_lengths


def _count_matching_words(
    words: np.ndarray, pos: np.ndarray, source_pos: np.ndarray, remaining: np.ndarray
) -> np.ndarray:
    """Count consecutive matching words from each position pair, up to ``remaining``. The first words must match."""
    run_lengths = np.ones(len(pos), np.int64)
    active = np.arange(len(pos))
    stride = 1
    while len(active):
        steps = run_lengths[active] + np.arange(stride)[:, None]
        is_match = words.take(pos[active] + steps, mode="clip") == words.take(
            source_pos[active] + steps, mode="clip"
        )
        run_lengths[active] = n_matched = np.where(
            is_match & (steps < remaining[active]), steps[-1] + 1, steps
        ).min(axis=0)
        active = active[n_matched > steps[-1]]
        stride = min(4 * stride, _MAX_STRIDE)
    return run_lengths
