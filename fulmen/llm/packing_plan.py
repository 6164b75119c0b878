"""Sequence packing plans computed from a histogram of piece lengths.

Implements the linear grouping scheme of Fernandez de la Vega and Lueker, "Bin Packing Can Be Solved within 1 + epsilon
in Linear Time" (1981). Running time and plan size scale with the capacity rather than the number of pieces.
"""

import math
from collections import Counter, defaultdict, deque
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np

# The configuration LP is considered solved once it is provably within this relative gap of the optimum.
OPTIMALITY_GAP = 1e-5
# Iteration limit per distinct size. Stopping early is safe because every intermediate solution is a valid packing.
MAX_STEPS_PER_SIZE = 40


class Pattern(NamedTuple):
    """A layout shared by `count` sequences, given as ordered `runs` of (length, number of pieces)."""

    count: int
    runs: tuple[tuple[int, int], ...] = ()

    @property
    def filled(self) -> int:
        return sum(length * n_pieces for length, n_pieces in self.runs)

    def adding(self, length: int, n_pieces: int, count: int) -> "Pattern":
        return Pattern(count, (*self.runs, (length, n_pieces)))


def plan_sequences(
    histogram: Mapping[int, int], capacity: int, groups: int, small: int
) -> list[Pattern]:
    """Return patterns that pack exactly the pieces in `histogram`, which maps length to count.

    Lengths above `small` are rounded up within `groups` groups of equal cardinality. The few resulting sizes are packed
    optimally and then replaced with the actual lengths. Small pieces, full-capacity pieces, and large pieces left over
    from rounding down the configuration counts are then placed by best-fit decreasing.
    """
    size_groups = build_linear_groups(
        {length: n for length, n in histogram.items() if small < length < capacity},
        groups,
    )
    demand = {size: sum(n for _, n in lengths) for size, lengths in size_groups.items()}
    patterns = []
    for sizes, count in solve_configuration_lp(demand, capacity):
        patterns += _assign_actual_lengths(sizes, count, size_groups)

    remaining = Counter(histogram)
    for pattern in patterns:
        for length, n_pieces in pattern.runs:
            remaining[length] -= n_pieces * pattern.count
    return _best_fit_decreasing(patterns, remaining, capacity)


def build_linear_groups(
    histogram: Mapping[int, int], groups: int
) -> dict[int, deque[tuple[int, int]]]:
    """Split pieces, longest first, into groups of equal cardinality. Map each rounded size to its (length, count) pairs."""
    cardinality = math.ceil(sum(histogram.values()) / groups)
    size_groups = defaultdict(deque)
    free_slots = 0
    size = 0
    for length, count in sorted(histogram.items(), reverse=True):
        while count:
            if not free_slots:
                size, free_slots = length, cardinality
            n_assigned = min(count, free_slots)
            size_groups[size].append((length, n_assigned))
            count = count - n_assigned
            free_slots = free_slots - n_assigned
    return size_groups


def solve_configuration_lp(
    demand: Mapping[int, int], capacity: int
) -> list[tuple[list[int], int]]:
    """Minimise the number of sequences and return (configuration, count) pairs, with fractional counts rounded down.

    The linear programme is solved by the simplex method with column generation (Gilmore and Gomory, 1961).
    """
    if not demand:
        return []
    sizes, demand_counts = np.array(sorted(demand.items(), reverse=True)).T
    basis = np.diag(capacity // sizes)
    inverse = np.diag(1 / (capacity // sizes))
    # Equal cardinalities cause many degenerate pivots, so perturb the demand slightly to avoid stalling.
    counts = inverse @ (demand_counts + np.linspace(1e-4, 2e-4, len(sizes)))
    for _ in range(MAX_STEPS_PER_SIZE * len(sizes)):
        total_price, configuration = _solve_unbounded_knapsack(
            sizes, inverse.sum(axis=0), capacity
        )
        if total_price <= 1 + OPTIMALITY_GAP:
            break
        direction = inverse @ configuration
        ratios = np.divide(
            counts, direction, out=np.full(len(sizes), np.inf), where=direction > 1e-7
        )
        leaving = ratios.argmin()
        pivot_row = inverse[leaving] / direction[leaving]
        direction[leaving] -= 1
        nonzero_rows = np.flatnonzero(np.abs(direction) > 1e-12)
        inverse[nonzero_rows] -= np.outer(direction[nonzero_rows], pivot_row)
        counts = np.maximum(counts - ratios[leaving] * direction, 0)
        basis[leaving] = configuration
    return [
        (np.repeat(sizes, size_counts).tolist(), int(count))
        for size_counts, count in zip(basis, counts + 1e-2)
        if count >= 1
    ]


def _solve_unbounded_knapsack(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> tuple[float, np.ndarray]:
    """Return the maximum total price and the count of each size that achieves it. `sizes` must be in descending order."""
    # Prune dominated sizes: a size is only needed if its price exceeds that of every smaller size.
    candidates = np.flatnonzero(
        prices > np.maximum.accumulate(np.append(0, prices[:0:-1]))[::-1]
    )
    best_price = np.append(np.zeros(capacity + 1), np.full(capacity, -np.inf))
    last_item = np.zeros(capacity + 1, int)
    min_size = sizes[candidates[-1]]
    for start in range(min_size, capacity + 1, min_size):
        capacities = np.arange(start, min(start + min_size, capacity + 1))
        totals = (
            best_price[capacities[:, None] - sizes[candidates]] + prices[candidates]
        )
        best_price[capacities], last_item[capacities] = (
            totals.max(axis=1),
            candidates[totals.argmax(axis=1)],
        )

    size_counts = np.zeros(len(sizes), int)
    free_space = capacity
    while free_space >= min_size:
        size_counts[last_item[free_space]] += 1
        free_space -= sizes[last_item[free_space]]
    return best_price[capacity], size_counts


def _assign_actual_lengths(
    sizes: list[int], count: int, size_groups: dict[int, deque[tuple[int, int]]]
) -> list[Pattern]:
    """Fill `count` sequences of one configuration with actual lengths, consuming them from `size_groups` in place."""
    patterns = [Pattern(count)]
    for size in sizes:
        pending, patterns, supply = deque(patterns), [], size_groups[size]
        while pending and supply:
            pattern, (length, available) = pending.popleft(), supply.popleft()
            n_assigned = min(pattern.count, available)
            patterns.append(pattern.adding(length, 1, n_assigned))
            if pattern.count > n_assigned:
                pending.appendleft(pattern._replace(count=pattern.count - n_assigned))
            if available > n_assigned:
                supply.appendleft((length, available - n_assigned))
        patterns += pending
    return [pattern for pattern in patterns if pattern.runs]


def _best_fit_decreasing(
    patterns: list[Pattern], histogram: Mapping[int, int], capacity: int
) -> list[Pattern]:
    """Place each piece, longest first, where it leaves the least free space. Identical sequences are filled in bulk."""
    by_free_space = [[] for _ in range(capacity + 1)]

    def add_pattern(pattern: Pattern) -> None:
        if pattern.count and pattern.runs:
            by_free_space[capacity - pattern.filled].append(pattern)

    for pattern in patterns:
        add_pattern(pattern)
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            free_space = next(
                (space for space in range(length, capacity) if by_free_space[space]),
                capacity,
            )
            pattern = (
                by_free_space[free_space].pop()
                if by_free_space[free_space]
                else Pattern(remaining)
            )
            per_sequence = min(free_space // length, remaining)
            n_sequences = min(pattern.count, remaining // per_sequence)
            add_pattern(pattern.adding(length, per_sequence, n_sequences))
            add_pattern(pattern._replace(count=pattern.count - n_sequences))
            remaining -= per_sequence * n_sequences
    return [pattern for patterns in by_free_space for pattern in patterns]
