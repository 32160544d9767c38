"""Bin packing by linear grouping (Fernandez de la Vega and Lueker, 1981), computed from a histogram of item lengths.

Identical bins are stored once with a count, so time and memory depend on the capacity, not on the number of items.
"""

from __future__ import annotations

from collections import Counter, defaultdict, deque
from collections.abc import Mapping

import numpy as np

# (ordered item lengths in a bin, number of identical bins)
BinGroup = tuple[tuple[int, ...], int]

_TOLERANCE = 1e-7


def plan_bins(
    histogram: Mapping[int, int],
    capacity: int,
    groups: int = 256,
    small_item_ratio: float = 1 / 6,
) -> list[BinGroup]:
    """Pack ``histogram[length]`` items of each length (1 to ``capacity``), approximately minimizing the bin count.

    Items longer than ``small_item_ratio`` of the capacity are sorted, split into ``groups`` groups of equal cardinality
    and rounded up to their group's maximum length. A linear program finds the optimal mix of bin configurations for
    these rounded sizes, and the actual items are then assigned to the resulting slots. Small items, and any left over
    from rounding the LP solution down to whole bins, are packed into the free space by best-fit decreasing.
    """
    if any(not 0 < length <= capacity for length in histogram):
        raise ValueError(f"every length must lie between 1 and {capacity}")
    large_items = {
        length: count
        for length, count in histogram.items()
        if small_item_ratio * capacity < length < capacity
    }
    items_by_size = _build_linear_groups(large_items, groups)
    sizes = np.array(list(items_by_size), np.int64)
    demands = np.array(
        [sum(count for _, count in group) for group in items_by_size.values()], float
    )
    bins = []
    for configuration, count in _solve_configuration_lp(sizes, demands, capacity):
        bins += _fill_bin_slots(
            np.repeat(sizes, configuration).tolist(), count, items_by_size
        )
    remaining = Counter(histogram)
    for lengths, count in bins:
        remaining.subtract(
            {length: count * per_bin for length, per_bin in Counter(lengths).items()}
        )
    return _best_fit_decreasing(bins, +remaining, capacity)


def _build_linear_groups(
    histogram: Mapping[int, int], groups: int
) -> dict[int, deque[list[int]]]:
    """Map each rounded size, in descending order, to the ``[length, count]`` entries that round up to it."""
    cardinality = -(-sum(histogram.values()) // groups)
    items_by_size = defaultdict(deque)
    size = 0
    free_slots = 0
    for length, count in sorted(histogram.items(), reverse=True):
        while count:
            if not free_slots:
                size, free_slots = length, cardinality
            num_assigned = min(count, free_slots)
            items_by_size[size].append([length, num_assigned])
            count = count - num_assigned
            free_slots = free_slots - num_assigned
    return dict(items_by_size)


def _solve_configuration_lp(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> list[tuple[np.ndarray, int]]:
    """Solve the configuration LP and return each configuration (item counts per size) with its number of whole bins.

    Uses the revised simplex method with column generation (Gilmore and Gomory, 1961). The pivot limit guards against
    cycling. Every intermediate basis is feasible, so reaching the limit never drops an item.
    """
    if not len(sizes):
        return []
    basis = np.diag(capacity // sizes)
    basis_inverse = np.diag(1 / basis.diagonal())
    # Equal demands make most pivots degenerate. Break ties with a perturbation too small to add up to a whole item.
    solution = basis_inverse @ (
        demands + np.random.default_rng(0).uniform(0, 1e-3, len(sizes))
    )
    dual_prices = basis_inverse.sum(axis=0)
    column_pool = basis.astype(float)
    for _ in range(100 * len(sizes)):
        if (values := column_pool @ dual_prices).max() <= 1 + _TOLERANCE:
            column_pool = _solve_knapsack(sizes, dual_prices, capacity)
            if (values := column_pool @ dual_prices).max() <= 1 + _TOLERANCE:
                break
        entering = column_pool[values.argmax()]
        direction = basis_inverse @ entering
        candidate_rows = np.flatnonzero(direction > _TOLERANCE)
        leaving = candidate_rows[
            np.argmin(solution[candidate_rows] / direction[candidate_rows])
        ]
        step = solution[leaving] / direction[leaving]
        pivot_row = basis_inverse[leaving] / direction[leaving]
        solution = np.maximum(solution - step * direction, 0)
        basis_inverse -= np.outer(direction, pivot_row)
        dual_prices -= (values.max() - 1) * pivot_row
        basis[leaving], solution[leaving], basis_inverse[leaving] = (
            entering,
            step,
            pivot_row,
        )
    bin_counts = (solution + 0.01).astype(np.int64).tolist()
    return [
        (configuration, count)
        for configuration, count in zip(basis, bin_counts, strict=True)
        if count
    ]


def _solve_knapsack(
    sizes: np.ndarray, dual_prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Solve the unbounded knapsack problem, returning for each size the highest-value configuration containing it."""
    best_value = np.zeros(capacity + 1)
    best_item = np.full(capacity + 1, -1)
    for free_space in range(sizes.min(), capacity + 1):
        values = np.where(
            sizes <= free_space, dual_prices + best_value[free_space - sizes], 0
        )
        if values.max() > 0:
            best_value[free_space], best_item[free_space] = (
                values.max(),
                values.argmax(),
            )
    configurations = np.eye(len(sizes))
    free_space = capacity - sizes
    while len(unfilled := np.flatnonzero(best_item[free_space] >= 0)):
        next_items = best_item[free_space[unfilled]]
        configurations[unfilled, next_items] += 1
        free_space[unfilled] -= sizes[next_items]
    return configurations


def _fill_bin_slots(
    slot_sizes: list[int], num_bins: int, items_by_size: Mapping[int, deque[list[int]]]
) -> list[BinGroup]:
    """Fill the rounded-size slots of ``num_bins`` bins with actual items, removing them from ``items_by_size``."""
    bins: list[BinGroup] = [((), num_bins)]
    for size in slot_sizes:
        next_bins, items = [], items_by_size[size]
        for lengths, remaining_bins in bins:
            while remaining_bins and items:
                num_assigned = min(remaining_bins, items[0][1])
                next_bins.append(((*lengths, items[0][0]), num_assigned))
                remaining_bins -= num_assigned
                items[0][1] -= num_assigned
                if not items[0][1]:
                    items.popleft()
            if remaining_bins:
                next_bins.append((lengths, remaining_bins))
        bins = next_bins
    return [(lengths, count) for lengths, count in bins if lengths]


def _best_fit_decreasing(
    bins: list[BinGroup], histogram: Mapping[int, int], capacity: int
) -> list[BinGroup]:
    """Add each item, longest first, to the fullest bin that fits it, opening a new bin if none does."""
    bins_by_free_space: list[list[BinGroup]] = [[] for _ in range(capacity + 1)]

    def add_bin_group(lengths: tuple[int, ...], count: int) -> None:
        if lengths and count:
            bins_by_free_space[capacity - sum(lengths)].append((lengths, count))

    for lengths, count in bins:
        add_bin_group(lengths, count)
    for length, remaining_items in sorted(histogram.items(), reverse=True):
        while remaining_items:
            free_space = next(
                (
                    space
                    for space in range(length, capacity)
                    if bins_by_free_space[space]
                ),
                capacity,
            )
            lengths, count = (
                bins_by_free_space[free_space].pop()
                if free_space < capacity
                else ((), remaining_items)
            )
            # The chosen bin remains the best fit until it runs out of space, so add items in bulk.
            items_per_bin = min(free_space // length, remaining_items)
            bins_used = min(count, remaining_items // items_per_bin)
            add_bin_group(lengths, count - bins_used)
            add_bin_group(lengths + (length,) * items_per_bin, bins_used)
            remaining_items -= bins_used * items_per_bin
    return [bin_group for bucket in bins_by_free_space for bin_group in bucket]
