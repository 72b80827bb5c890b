"""A column generation solver for the cutting-stock problem (Gilmore and Gomory, 1961).

The input is a histogram of sizes, so the cost depends on the bin capacity rather than the number of items.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping

import numpy as np

# The sizes of the items in one bin, largest first.
Pattern = tuple[int, ...]


def solve_cutting_stock(
    demand: Mapping[int, int], capacity: int, gap: float = 1e-4
) -> Counter[Pattern]:
    """Return the number of bins per pattern that packs exactly ``demand[size]`` items of each size.

    The LP relaxation is solved to a relative optimality gap of ``gap``. Its bin counts are rounded down, and the
    remaining items (less than one bin per size) are packed with best-fit decreasing.
    """
    sizes = np.array(sorted(size for size, count in demand.items() if count), np.int64)
    if not len(sizes):
        return Counter()
    if sizes[0] < 1 or sizes[-1] > capacity:
        raise ValueError(f"Sizes must lie between 1 and {capacity}.")
    remaining_demand = np.array([demand[size] for size in sizes], np.int64)
    basis, bin_counts = _solve_relaxation(sizes, remaining_demand, capacity, gap)
    plan: Counter[Pattern] = Counter()
    for column, fractional_count in zip(basis.T, bin_counts, strict=True):
        in_pattern = column > 0
        count = min(
            int(fractional_count),
            int((remaining_demand[in_pattern] // column[in_pattern]).min()),
        )
        remaining_demand -= count * column
        plan[tuple(np.repeat(sizes, column)[::-1].tolist())] += count
    return plan + _pack_best_fit(
        np.repeat(sizes, remaining_demand)[::-1].tolist(), capacity
    )


def _solve_relaxation(
    sizes: np.ndarray, demand: np.ndarray, capacity: int, gap: float
) -> tuple[np.ndarray, ...]:
    """Solve the LP relaxation by revised simplex with knapsack pricing. Return the basis and fractional bin counts."""
    basis = np.diag(capacity // sizes)
    basis_inverse = np.diag(1 / (capacity // sizes))
    # Perturb the demand to break ties in the ratio test and prevent cycling.
    bin_counts = basis_inverse @ (
        demand + np.random.default_rng(0).uniform(1e-6, 1e-5, len(sizes))
    )
    lower_bound = sizes @ demand / capacity
    while True:
        dual_prices = basis_inverse.sum(axis=0)
        entering_column = _find_best_pattern(sizes, dual_prices, capacity)
        # Dividing the prices by the best pattern's value makes them dual feasible (Farley's bound).
        lower_bound = max(
            lower_bound, bin_counts.sum() / max(dual_prices @ entering_column, 1)
        )
        if bin_counts.sum() <= lower_bound * (1 + gap):
            return basis, bin_counts
        direction = basis_inverse @ entering_column
        ratios = np.divide(
            bin_counts,
            direction,
            out=np.full(len(sizes), np.inf),
            where=direction > 1e-9,
        )
        leaving = ratios.argmin()
        pivot_row = basis_inverse[leaving] / direction[leaving]
        basis_inverse -= np.outer(direction, pivot_row)
        bin_counts = np.maximum(bin_counts - ratios[leaving] * direction, 0)
        basis[:, leaving], basis_inverse[leaving], bin_counts[leaving] = (
            entering_column,
            pivot_row,
            ratios[leaving],
        )


def _find_best_pattern(
    sizes: np.ndarray, dual_prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Solve the unbounded knapsack problem: return the item count per size that maximises a bin's total price."""
    price_by_size = np.zeros(capacity + 1)
    price_by_size[sizes] = dual_prices.clip(0)
    best_value = np.zeros(capacity + 1)
    last_size = [0] * (capacity + 1)
    for free_space in range(1, capacity + 1):
        totals = best_value[:free_space] + price_by_size[free_space:0:-1]
        remainder = int(totals.argmax())
        best_value[free_space], last_size[free_space] = (
            totals[remainder],
            free_space - remainder,
        )
    counts = np.zeros(capacity + 1, np.int64)
    free_space = capacity
    while free_space:
        # A zero-priced size represents unused capacity.
        counts[last_size[free_space]] += price_by_size[last_size[free_space]] > 0
        free_space -= last_size[free_space]
    return counts[sizes]


def _pack_best_fit(item_sizes: list[int], capacity: int) -> Counter[Pattern]:
    bins_by_free_space: list[list[Pattern]] = [[] for _ in range(capacity + 1)]
    for size in item_sizes:
        free_space = next(
            (space for space in range(size, capacity) if bins_by_free_space[space]),
            capacity,
        )
        contents = bins_by_free_space[free_space].pop() if free_space < capacity else ()
        bins_by_free_space[free_space - size].append((*contents, size))
    return Counter(pattern for bins in bins_by_free_space for pattern in bins)
