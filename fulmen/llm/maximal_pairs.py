"""Find the maximal pairs of a string whose two occurrences start within a bounded distance.

A maximal pair is two equal substrings that differ in both the preceding and the following symbol. Suffixes from
different children of an LCP interval diverge right after the interval's depth, so a bottom-up traversal of the LCP
interval tree, with each interval's positions grouped by left symbol, finds every maximal pair at its full length.
See Abouelhoda, Kurtz and Ohlebusch, "Replacing Suffix Trees with Enhanced Suffix Arrays" (2004), and Brodal et
al., "Finding Maximal Pairs with Bounded Gap" (1999).
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np


class MaximalPair(NamedTuple):
    first: int
    distance: int
    length: int


def find_close_maximal_pairs(
    symbols: np.ndarray, min_length: int, min_ratio: int
) -> Iterator[MaximalPair]:
    """Yield the maximal pairs whose length is at least `min_length` and at least `min_ratio` times their distance.

    The last symbol must be a unique sentinel. Pairs with the same `first` are yielded longest first.
    """
    suffix_array, ranks = _build_suffix_array(symbols)
    lcp = _build_lcp_array(suffix_array, ranks, min_length)
    left_symbols = symbols[suffix_array - 1]

    # Skip subtrees whose suffixes all have the same left symbol, since they contain no maximal pair.
    subtree_ids = np.cumsum(np.append(0, lcp[:-1] == 0))
    is_left_diverse = np.isin(
        subtree_ids,
        subtree_ids[:-1][(lcp[:-1] > 0) & (left_symbols[:-1] != left_symbols[1:])],
        kind="table",
    )

    interval_stack: list[tuple[int, _ClassLists]] = []
    for position, left_symbol, next_depth in zip(
        *(
            column[is_left_diverse].tolist()
            for column in (suffix_array, left_symbols, lcp)
        )
    ):
        child = _ClassLists(position, left_symbol)
        while interval_stack and interval_stack[-1][0] >= next_depth:
            depth, siblings = interval_stack.pop()
            smaller, child = sorted((child, siblings), key=len)
            for pos_a, pos_b in child.absorb(smaller, reach=depth // min_ratio):
                yield MaximalPair(min(pos_a, pos_b), abs(pos_a - pos_b), depth)
        if next_depth:
            interval_stack.append((next_depth, child))


class _ClassLists:
    """The suffix positions in an LCP interval, bucketed into fixed-width cells and grouped by left symbol.

    The cell width is roughly the maximum pair distance, so each lookup scans only a few short lists, regardless of how
    many positions and left symbols the interval has. Small-to-large merging bounds the traversal at O(n log n).
    """

    def __init__(self, position: int, left_symbol: int):
        self._members = [(position, left_symbol)]
        self._cell_bits = -1
        self._cells: dict[int, dict[int, list[int]]] = {}

    def __len__(self) -> int:
        return len(self._members)

    def absorb(self, sibling: "_ClassLists", reach: int) -> list[tuple[int, int]]:
        """Merge in a sibling and return the (sibling, own) position pairs within `reach` whose left symbols differ."""
        cell_bits = reach.bit_length()
        if cell_bits != self._cell_bits:
            self._cell_bits, self._cells = cell_bits, {}
            self._file(self._members)
        pairs = [
            (position, candidate)
            for position, left_symbol in sibling._members
            for cell in range(
                (position - reach) >> cell_bits, ((position + reach) >> cell_bits) + 1
            )
            for candidate_symbol, candidates in self._cells.get(cell, {}).items()
            if candidate_symbol != left_symbol
            for candidate in candidates
            if abs(candidate - position) <= reach
        ]
        self._members += sibling._members
        self._file(sibling._members)
        return pairs

    def _file(self, members: list[tuple[int, int]]) -> None:
        for position, left_symbol in members:
            self._cells.setdefault(position >> self._cell_bits, {}).setdefault(
                left_symbol, []
            ).append(position)


def _build_suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Build the suffix array by prefix doubling, along with the suffix ranks for prefix lengths 1, 2, 4, ...

    Each iteration sorts only the suffixes that are still tied.
    """
    size = len(symbols)
    suffix_array = np.arange(size)
    tied_indices = np.arange(size)
    sort_keys = symbols
    ranks, rank = [], np.zeros(size, np.int32)
    while len(tied_indices):
        sort_order = np.argsort(sort_keys)
        suffixes = suffix_array[tied_indices][sort_order]
        sort_keys = sort_keys[sort_order]
        is_group_start = np.append(True, sort_keys[1:] != sort_keys[:-1])
        suffix_array[tied_indices], rank[suffixes] = suffixes, np.maximum.accumulate(
            tied_indices * is_group_start
        )
        is_tied = ~(is_group_start & np.append(is_group_start[1:], True))
        tied_indices = tied_indices[is_tied]
        suffixes = suffixes[is_tied]
        sort_keys = rank[suffixes] * np.int64(size) + rank[suffixes + 2 ** len(ranks)]
        ranks.append(rank.copy())
    return suffix_array, ranks


def _build_lcp_array(
    suffix_array: np.ndarray, ranks: list[np.ndarray], min_length: int
) -> np.ndarray:
    """Return the longest common prefix length of each suffix and the next in the array, or 0 if below `min_length`."""
    prefix_ranks = ranks[min(min_length.bit_length(), len(ranks)) - 1][suffix_array]
    indices = np.flatnonzero(prefix_ranks[:-1] == prefix_ranks[1:])
    suffixes = suffix_array[indices]
    next_suffixes = suffix_array[indices + 1]
    lengths = np.zeros(len(indices), np.int64)
    for level in reversed(range(len(ranks))):
        lengths += (
            ranks[level][suffixes + lengths] == ranks[level][next_suffixes + lengths]
        ) * 2**level
    lcp = np.zeros(len(suffix_array), np.int64)
    lcp[indices] = lengths * (lengths >= min_length)
    return lcp
