"""Re-Pair compression of one shard of token ids (Larsson and Moffat, 2000).

Frequent pairs of adjacent symbols are iteratively replaced by new symbols. Each pass replaces many
pairs at once; where two overlap, the more frequent takes priority, as in the sequential algorithm.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from tiffin.llm.arrays import (
    GOLDEN_RATIO_64,
    GOLDEN_RATIO_32,
    sizes_to_offsets,
    concat_ranges,
    run_bounds,
)

# Storing a rule costs four symbols, two of them for its length, so less frequent pairs save no space.
_MIN_PAIR_COUNT = 5
_PAIRS_PER_PASS = 8192
_SLOT_BITS = 17


@dataclass(frozen=True)
class Grammar:
    """A grammar-compressed token sequence. Symbols below ``n_terminals`` are token ids. Symbol
    ``n_terminals + i`` represents the pair ``rules[i]`` and fully expands to ``rule_lengths[i]`` ids.
    """

    n_terminals: int
    rules: np.ndarray
    rule_lengths: np.ndarray
    symbols: np.ndarray

    def decode(self) -> np.ndarray:
        """Decode all token ids. Each rule is expanded once and then copied wherever it is used."""
        expansions = self._spell(np.arange(len(self._lengths))).astype("<u4")
        return expansions.take(
            concat_ranges(
                sizes_to_offsets(self._lengths).take(self.symbols),
                self._lengths.take(self.symbols),
            )
        )

    def extract(self, start: int, stop: int) -> np.ndarray:
        """Decode the token ids in ``[start, stop)``, using expansion lengths to skip symbols outside the range."""
        symbols = self.symbols.astype(np.int64)
        start = max(start, 0)
        while True:
            bounds = sizes_to_offsets(self._lengths[symbols])
            first = np.searchsorted(bounds, start, "right") - 1
            symbols = symbols[first : np.searchsorted(bounds, stop)]
            if not (symbols >= self.n_terminals).any():
                return symbols.astype("<u4")
            symbols = self._expand(symbols)
            start = start - bounds[first]
            stop = stop - bounds[first]

    @cached_property
    def _lengths(self) -> np.ndarray:
        return np.concatenate([np.ones(self.n_terminals, np.int64), self.rule_lengths])

    def _spell(self, symbols: np.ndarray) -> np.ndarray:
        while (symbols >= self.n_terminals).any():
            symbols = self._expand(symbols)
        return symbols

    def _expand(self, symbols: np.ndarray) -> np.ndarray:
        """Replace every nonterminal by its pair."""
        is_rule = symbols >= self.n_terminals
        expanded = np.repeat(symbols, 1 + is_rule)
        expanded[expanded >= self.n_terminals] = self.rules[
            symbols[is_rule] - self.n_terminals
        ].ravel()
        return expanded


def symbol_type(n_symbols: int) -> np.dtype:
    """Return the smallest little-endian dtype (uint16 or uint32) that can represent ``n_symbols`` symbols."""
    return np.dtype("<u2" if n_symbols <= 2**16 else "<u4")


def compress(token_ids: np.ndarray, n_terminals: int, max_rules: int) -> Grammar:
    """Replace frequent pairs until none remain or the remaining rule budget is too small to justify another pass."""
    symbols = token_ids.astype(symbol_type(n_terminals + max_rules))
    pair_to_symbol: dict[tuple[int, int], int] = {}
    lengths = [1] * n_terminals
    while (remaining_rules := max_rules - len(pair_to_symbol)) > max_rules // 16:
        pairs = _encode_adjacent_pairs(symbols)
        frequent_pairs = _find_frequent_pairs(
            pairs, min(remaining_rules, _PAIRS_PER_PASS)
        )
        if not len(frequent_pairs):
            break
        positions, ranks = _find_replacement_positions(pairs, frequent_pairs)

        replacements = np.zeros(len(frequent_pairs), symbols.dtype)
        used_ranks = np.flatnonzero(np.bincount(ranks))
        for rank, (left, right) in zip(
            used_ranks.tolist(),
            frequent_pairs[used_ranks].view(symbols.dtype).reshape(-1, 2).tolist(),
        ):
            if (left, right) not in pair_to_symbol:
                pair_to_symbol[left, right] = len(lengths)
                lengths.append(lengths[left] + lengths[right])
            replacements[rank] = pair_to_symbol[left, right]

        symbols[positions] = replacements.take(ranks)
        keep_mask = np.ones(len(symbols), bool)
        keep_mask[positions + 1] = False
        symbols = symbols.compress(keep_mask)

    dtype = symbol_type(len(lengths))
    rules = np.array(list(pair_to_symbol), dtype).reshape(-1, 2)
    return Grammar(
        n_terminals,
        rules,
        np.array(lengths[n_terminals:], "<u4"),
        symbols.astype(dtype, copy=False),
    )


def _encode_adjacent_pairs(symbols: np.ndarray) -> np.ndarray:
    """Encode each pair of adjacent symbols as one integer of twice the width."""
    n_pairs = max(len(symbols) - 1, 0)
    width = symbols.itemsize
    return np.ndarray((n_pairs,), f"<u{2 * width}", symbols, strides=(width,)).copy()


def _slots(pairs: np.ndarray) -> np.ndarray:
    return pairs * (GOLDEN_RATIO_32 if pairs.itemsize == 4 else GOLDEN_RATIO_64) >> (
        8 * pairs.itemsize - _SLOT_BITS
    )


def _find_frequent_pairs(pairs: np.ndarray, max_pairs: int) -> np.ndarray:
    """Return up to ``max_pairs`` pairs that occur at least ``_MIN_PAIR_COUNT`` times, most frequent first.

    Ties are broken by hash; otherwise few of the overlapping pairs in a repeated passage would be replaced.
    """
    sorted_pairs = np.sort(pairs)
    lag = _MIN_PAIR_COUNT - 1
    repeated_pairs = sorted_pairs[lag:].compress(
        sorted_pairs[lag:] == sorted_pairs[:-lag]
    )
    bounds = run_bounds(repeated_pairs)
    frequent_pairs = repeated_pairs[bounds[:-1]]
    return frequent_pairs[
        np.argsort(
            _slots(frequent_pairs).astype(np.int64) - (np.diff(bounds) << _SLOT_BITS)
        )[:max_pairs]
    ]


def _find_replacement_positions(
    pairs: np.ndarray, frequent_pairs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and ranks of non-overlapping occurrences of frequent pairs.

    On a hash collision, the less frequent pair is deferred to the next pass.
    """
    no_rank = np.iinfo(np.uint16).max
    pair_by_slot = np.zeros(2**_SLOT_BITS, pairs.dtype)
    rank_by_slot = np.full(2**_SLOT_BITS, no_rank, np.uint16)
    slots_rarest_first = _slots(frequent_pairs)[::-1]
    pair_by_slot[slots_rarest_first], rank_by_slot[slots_rarest_first] = (
        frequent_pairs[::-1],
        np.arange(len(frequent_pairs))[::-1],
    )

    slots = _slots(pairs).astype(np.int64)
    padded_ranks = np.full(len(pairs) + 2, no_rank, np.uint16)
    ranks = padded_ranks[1:-1]
    np.bitwise_or(
        rank_by_slot.take(slots),
        (pair_by_slot.take(slots) != pairs) * np.uint16(no_rank),
        out=ranks,
    )

    # In a run of identical symbols, every second pair overlaps the previous one.
    run_indices = np.flatnonzero(pairs[1:] == pairs[:-1]) + 1
    run_sizes = np.diff(run_bounds(run_indices - np.arange(len(run_indices))))
    ranks[run_indices[concat_ranges(np.zeros_like(run_sizes), run_sizes) % 2 == 0]] = (
        no_rank
    )

    positions = np.flatnonzero((ranks < padded_ranks[:-2]) & (ranks < padded_ranks[2:]))
    return positions, ranks.take(positions)
