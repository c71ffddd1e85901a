"""Chain seed matches between two texts and extend the chains into word-level alignments.

An anchor is a pair of word positions at which the two texts share a seed.
"""

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from itertools import groupby, pairwise, product
from typing import NamedTuple

Anchor = tuple[int, int]

_MAX_SKIP = 3
_SKIPS = sorted(
    (max(pair), *pair) for pair in product(range(_MAX_SKIP + 1), repeat=2) if any(pair)
)


class Alignment(NamedTuple):
    """Half-open word ranges in a text and its source that differ by ``n_edits`` edits."""

    start: int
    end: int
    source_start: int
    source_end: int
    n_edits: int


class FenwickMax:
    """A Fenwick tree of prefix maxima over the positions from 0 to ``size - 1``."""

    def __init__(self, size: int, min_value: tuple):
        self._least = min_value
        self._nodes = [min_value] * (size + 1)

    def raise_to(self, position: int, value: tuple) -> None:
        node = position + 1
        while node < len(self._nodes):
            if value > self._nodes[node]:
                self._nodes[node] = value
            node += node & -node

    def max_before(self, position: int) -> tuple:
        best, node = self._least, position
        while node:
            if self._nodes[node] > best:
                best = self._nodes[node]
            node &= node - 1
        return best


def chain_scores(anchors: Sequence[Anchor], reward: int) -> tuple[list[int], list[int]]:
    """Given sorted anchors, return the best chain score ending at each and its predecessor index, or -1.

    A chain is strictly increasing in both texts. Each anchor scores ``reward``, and each word advanced in
    either text costs 1. That cost is separable per anchor, so the best predecessor is a prefix maximum.
    """
    source_positions = sorted({source_pos for _, source_pos in anchors})
    ranks = [bisect_left(source_positions, source_pos) for _, source_pos in anchors]
    tree = FenwickMax(len(source_positions), (-1, -1))
    scores = [reward] * len(anchors)
    predecessors = [-1] * len(anchors)
    for _, group in groupby(range(len(anchors)), key=lambda i: anchors[i][0]):
        indices = list(group)
        for i in indices:
            best, predecessor = tree.max_before(ranks[i])
            if best > sum(anchors[i]):
                scores[i], predecessors[i] = (
                    reward + best - sum(anchors[i]),
                    predecessor,
                )
        for i in indices:
            tree.raise_to(ranks[i], (scores[i] + sum(anchors[i]), i))
    return scores, predecessors


def find_chains(anchors: Sequence[Anchor], max_gap: int) -> Iterator[list[Anchor]]:
    """Split sorted anchors into collinear chains, best first, with no gap larger than ``max_gap``."""
    if anchors and all(
        0 < x - a <= max_gap and 0 < y - b <= max_gap
        for (a, b), (x, y) in pairwise(anchors)
    ):
        yield list(anchors)
        return
    scores, predecessors = chain_scores(anchors, reward=2 * max_gap + 1)
    visited = [False] * len(anchors)
    for index in sorted(range(len(anchors)), key=scores.__getitem__, reverse=True):
        chain: list[Anchor] = []
        while index >= 0 and not visited[index]:
            if (
                chain
                and max(
                    chain[-1][0] - anchors[index][0], chain[-1][1] - anchors[index][1]
                )
                > max_gap
            ):
                break
            visited[index] = True
            chain.append(anchors[index])
            index = predecessors[index]
        if chain:
            yield chain[::-1]


def find_minimal_cover(spans: Sequence[tuple[int, int]]) -> list[int]:
    """Return the indices of the fewest spans that cover the union of all spans."""
    selected: list[int] = []
    covered_without_last = 0
    for index in sorted(range(len(spans)), key=lambda i: (spans[i][0], -spans[i][1])):
        start, end = spans[index]
        if selected and end <= spans[selected[-1]][1]:
            continue
        if selected and start <= covered_without_last:
            selected[-1] = index
        else:
            covered_without_last = (
                max(start, spans[selected[-1]][1]) if selected else start
            )
            selected.append(index)
    return selected


def align_chain(
    words: list[int],
    source: list[int],
    chain: Sequence[Anchor],
    seed_words: int,
    words_per_edit: int,
    max_gap_edits: int,
) -> Iterator[Alignment]:
    """Extend a chain's anchors into alignments with at most one edit per ``words_per_edit`` words.

    Each anchor is extended as far as the texts match. The gap to the next is aligned by edit distance,
    and ends the alignment if it exceeds ``max_gap_edits`` or the alignment's edit budget.
    """
    reversed_words = words[::-1]
    reversed_source = source[::-1]
    current = None
    for pos, source_pos in chain:
        if current and pos + seed_words <= current.end:
            continue
        overlap = (
            max(current.end - pos, current.source_end - source_pos, 0) if current else 0
        )
        if overlap >= seed_words:
            yield current
            current, overlap = None, 0
        pos = pos + overlap
        source_pos = source_pos + overlap
        end, source_end, n_edits = _extend_match(
            words, source, pos, source_pos, words_per_edit
        )
        if current:
            gap_edits = edit_distance(
                words[current.end : pos], source[current.source_end : source_pos]
            )
            total_edits = current.n_edits + gap_edits + n_edits
            if (
                gap_edits <= max_gap_edits
                and total_edits * words_per_edit <= end - current.start
            ):
                current = Alignment(
                    current.start, end, current.source_start, source_end, total_edits
                )
                continue
            yield current
        rev_end, rev_source_end, rev_edits = _extend_match(
            reversed_words,
            reversed_source,
            len(words) - pos,
            len(source) - source_pos,
            words_per_edit,
        )
        current = Alignment(
            len(words) - rev_end,
            end,
            len(source) - rev_source_end,
            source_end,
            n_edits + rev_edits,
        )
    if current:
        yield current


def edit_distance(first: Sequence[int], second: Sequence[int]) -> int:
    """Compute the Levenshtein distance using the bit-parallel algorithm of Myers (1999)."""
    if not first:
        return len(second)
    match_masks: dict[int, int] = {}
    for pos, word in enumerate(first):
        match_masks[word] = match_masks.get(word, 0) | 1 << pos
    all_bits = (1 << len(first)) - 1
    vert_plus, vert_minus = all_bits, 0
    for word in second:
        matches = match_masks.get(word, 0) | vert_minus
        diag_zero = (((matches & vert_plus) + vert_plus) ^ vert_plus) | matches
        horiz_plus = (vert_minus | ~(diag_zero | vert_plus)) << 1 | 1
        horiz_minus = (vert_plus & diag_zero) << 1
        vert_plus = (horiz_minus | ~(diag_zero | horiz_plus)) & all_bits
        vert_minus = horiz_plus & diag_zero & all_bits
    return len(second) + vert_plus.bit_count() - vert_minus.bit_count()


def _extend_match(
    words: list[int], source: list[int], pos: int, source_pos: int, words_per_edit: int
) -> tuple[int, int, int]:
    """Extend a match forward, allowing small gaps followed by ``words_per_edit`` matching words per edit."""
    n_edits = 0
    size = len(words)
    source_size = len(source)
    while True:
        while (
            pos < size and source_pos < source_size and words[pos] == source[source_pos]
        ):
            pos, source_pos = pos + 1, source_pos + 1
        for cost, skip, source_skip in _SKIPS:
            next_pos = pos + skip
            next_source_pos = source_pos + source_skip
            if (
                next_pos >= size
                or next_source_pos >= source_size
                or words[next_pos] != source[next_source_pos]
            ):
                continue
            window = words[next_pos : next_pos + cost * words_per_edit]
            if (
                len(window) == cost * words_per_edit
                and window == source[next_source_pos : next_source_pos + len(window)]
            ):
                pos = next_pos
                source_pos = next_source_pos
                n_edits = n_edits + cost
                break
        else:
            return pos, source_pos, n_edits
