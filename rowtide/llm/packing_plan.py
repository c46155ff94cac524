"""Compute a bin packing plan from a histogram of piece lengths.

Uses linear grouping (Fernandez de la Vega and Lueker, 1981). Large pieces are sorted into groups of
equal cardinality and rounded up to the maximum length in their group. This leaves few enough sizes
for a linear program to find the optimal mix of sequence configurations. The actual lengths are then
substituted into the slots, and small pieces are packed into the remaining space by best fit.

Sequences with identical layouts are processed as one run, so runtime and plan size scale with the
capacity and the number of groups rather than the number of pieces.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np

# Relative optimality gap: the LP solution uses at most this fraction more sequences than optimal.
TOLERANCE = 1e-4


class Placement(NamedTuple):
    """The placement of pieces of one length with ranks in ``[first_rank, end_rank)``.

    Each sequence from ``first_sequence`` onward gets ``per_sequence`` pieces starting at ``offset``.
    """

    length: int
    first_rank: int
    end_rank: int
    first_sequence: int
    per_sequence: int
    offset: int


class _SequenceRun(NamedTuple):
    """Consecutive sequences with the same free space."""

    free: int
    first: int
    size: int

    def split(self, size: int) -> tuple[_SequenceRun, _SequenceRun]:
        return self._replace(size=size), _SequenceRun(
            self.free, self.first + size, self.size - size
        )


def plan_placements(
    histogram: Mapping[int, int], capacity: int, n_groups: int, small_share: float
) -> list[Placement]:
    """Place all pieces. A piece is large if ``small_share * capacity < length < capacity``."""
    if not all(0 < length <= capacity for length in histogram):
        raise ValueError(f"every piece must have 1 to {capacity} tokens")
    large_counts = {
        n: count
        for n, count in histogram.items()
        if small_share * capacity < n < capacity
    }
    groups = build_linear_groups(large_counts, n_groups)
    demand = {size: length_counts.total() for size, length_counts in groups.items()}
    layout = _SequenceLayout(capacity)
    for slots, n_sequences in solve_configuration_lp(demand, capacity):
        layout.substitute([groups[size] for size in slots], n_sequences)
    # Best-fit decreasing: the few large pieces left over from LP rounding go before the small ones.
    for length in sorted(histogram, reverse=True):
        layout.best_fit(length, histogram[length] - layout.n_placed[length])
    return layout.placements


def build_linear_groups(
    histogram: Mapping[int, int], n_groups: int
) -> dict[int, Counter]:
    """Map each rounded-up size to the counts of the original piece lengths it represents."""
    cardinality = math.ceil(sum(histogram.values()) / n_groups)
    groups = defaultdict(Counter)
    size = 0
    free_slots = 0
    for length, count in sorted(histogram.items(), reverse=True):
        while count:
            if not free_slots:
                size, free_slots = length, cardinality
            n_assigned = min(count, free_slots)
            groups[size][length] += n_assigned
            count = count - n_assigned
            free_slots = free_slots - n_assigned
    return dict(groups)


def solve_configuration_lp(
    demand: Mapping[int, int], capacity: int
) -> list[tuple[list[int], int]]:
    """Return configurations as ``(slot sizes, sequence count)`` pairs, with counts rounded down.

    Solves the configuration LP by the simplex method with column generation, using a knapsack over
    the dual prices to find new configurations (Gilmore and Gomory, 1961).
    """
    if not demand:
        return []
    sizes = np.array(list(demand))
    remaining_demand = np.array(list(demand.values()))
    basis = np.diag(capacity // sizes)
    basis_inv = np.diag(1 / (capacity // sizes))
    # Equal-sized groups cause ties at every pivot, so perturb the demand to prevent cycling.
    solution = basis_inv @ (
        remaining_demand * (1 + 1e-7 * np.random.default_rng(0).random(len(sizes)))
    )
    candidates = basis.astype(float)
    while True:
        prices = basis_inv.sum(axis=0)
        if (total_prices := candidates @ prices).max() <= 1 + TOLERANCE:
            candidates = _find_max_price_configurations(sizes, prices, capacity)
            if (total_prices := candidates @ prices).max() <= 1 + TOLERANCE:
                break
        entering = candidates[total_prices.argmax()]
        direction = basis_inv @ entering
        eligible = np.flatnonzero(direction > 1e-7)
        leaving = eligible[(solution[eligible] / direction[eligible]).argmin()]
        pivot_row = basis_inv[leaving] / direction[leaving]
        value = solution[leaving] / direction[leaving]
        nonzero_rows = np.flatnonzero(np.abs(direction) > 1e-12)
        basis_inv[nonzero_rows] -= np.outer(direction[nonzero_rows], pivot_row)
        solution -= direction * value
        basis[leaving], basis_inv[leaving], solution[leaving] = (
            entering,
            pivot_row,
            value,
        )

    configurations = []
    for counts, value in zip(basis, solution):
        n_sequences = int(
            min(value, *remaining_demand[counts > 0] // counts[counts > 0])
        )
        if n_sequences > 0:
            remaining_demand -= n_sequences * counts
            configurations.append((sizes.repeat(counts).tolist(), n_sequences))
    return configurations


def _find_max_price_configurations(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """For each size, return the highest-priced configuration containing it, as counts per size."""
    best_value = np.zeros(capacity + 1)
    last_added = np.zeros(capacity + 1, int)
    # Capacities that differ by less than the smallest size are independent subproblems.
    for start in range(sizes.min(), capacity + 1, sizes.min()):
        capacities = np.arange(start, min(start + sizes.min(), capacity + 1))
        remaining = capacities[:, None] - sizes
        values = np.where(remaining >= 0, best_value[remaining] + prices, 0)
        best_value[capacities], last_added[capacities] = values.max(axis=1).clip(
            0
        ), values.argmax(axis=1)

    configurations = np.eye(len(sizes))
    free_space = capacity - sizes
    while len(active := np.flatnonzero(best_value[free_space] > 0)):
        size_idx = last_added[free_space[active]]
        configurations[active, size_idx] += 1
        free_space[active] -= sizes[size_idx]
    return configurations


class _SequenceLayout:
    """Tracks the allocated sequences as runs sorted by free space."""

    def __init__(self, capacity: int) -> None:
        self.placements: list[Placement] = []
        self.n_placed = Counter()
        self._capacity = capacity
        self._runs: list[_SequenceRun] = []
        self._n_sequences = 0

    def substitute(self, slots: list[Counter], n_sequences: int) -> None:
        """Allocate sequences and fill each slot with the longest remaining pieces in its group."""
        runs = [self._open(n_sequences)]
        for group in slots:
            pending, runs = runs, []
            for run in pending:
                while run.size:
                    length = max(+group)
                    assigned, run = run.split(min(run.size, group[length]))
                    group[length] -= assigned.size
                    runs.append(self._put(assigned, length, 1))
        for run in runs:
            insort(self._runs, run)

    def best_fit(self, length: int, count: int) -> None:
        """Place each piece where it leaves the least free space, or in a new sequence if needed."""
        while count:
            idx = bisect_left(self._runs, (length,))
            if idx < len(self._runs):
                run = self._runs.pop(idx)
            else:
                run = self._open(math.ceil(count / (self._capacity // length)))
            # The chosen sequence remains the best fit until it has no room for another piece.
            per_sequence = min(run.free // length, count)
            assigned, remainder = run.split(min(run.size, count // per_sequence))
            count -= assigned.size * per_sequence
            insort(self._runs, self._put(assigned, length, per_sequence))
            if remainder.size:
                insort(self._runs, remainder)

    def _open(self, n_sequences: int) -> _SequenceRun:
        self._n_sequences += n_sequences
        return _SequenceRun(
            self._capacity, self._n_sequences - n_sequences, n_sequences
        )

    def _put(self, run: _SequenceRun, length: int, per_sequence: int) -> _SequenceRun:
        first_rank = self.n_placed[length]
        self.n_placed[length] = end_rank = first_rank + run.size * per_sequence
        offset = self._capacity - run.free
        self.placements.append(
            Placement(length, first_rank, end_rank, run.first, per_sequence, offset)
        )
        return run._replace(free=run.free - length * per_sequence)
