"""Bin-pack items of known lengths into sequences using linear grouping (Fernandez de la Vega and Lueker, 1981).

1. Sort the large items, split them into equal-count groups, and round each item up to its group's maximum length.
2. With few distinct sizes left, solve a linear program (LP) for how often to use each *configuration*, a combination
   of sizes that fits in one sequence. Configurations are added by column generation (Gilmore and Gomory, 1961).
3. Replace the rounded sizes with actual items, which frees a few tokens in most sequences. Then swap items between
   sequences to consolidate that free space into usable gaps.
4. Use best-fit decreasing for the small items and the few large ones left over from rounding the LP solution.

A plan stores runs of identical sequences, so its size and cost depend on the capacity, not on the number of items.
"""

from collections import Counter
from itertools import pairwise
from typing import NamedTuple

import numpy as np

# Relative optimality gap at which the LP solver stops.
TOLERANCE = 1e-4
# After this many simplex pivots, the dual prices have changed enough to justify generating new columns.
STEPS_PER_OFFER = 16

Contents = tuple[tuple[int, int], ...]


class SequenceRun(NamedTuple):
    """A run of identical sequences: ``sequences`` is their count, ``contents`` the (length, count) pairs in each."""

    contents: Contents
    sequences: int


def plan_sequences(
    histogram: np.ndarray, groups: int, max_small_length: int, max_swaps: int = 0
) -> list[SequenceRun]:
    """Pack every item exactly once, returning at most ``groups + max_swaps`` runs plus four per length.

    Args:
        histogram: Item counts indexed by length, from 0 to the capacity. The count for length 0 must be zero.
        groups: Number of groups to split the large items into.
        max_small_length: Maximum length of a small item.
        max_swaps: Maximum number of item swaps between runs.
    """
    capacity = len(histogram) - 1

    # Order the large items by descending length. Skip full-capacity items, which would only waste groups.
    lengths = np.arange(capacity - 1, max_small_length, -1)
    ends = np.cumsum(histogram[lengths])
    n_large = int(histogram[lengths].sum())

    def length_at(positions: np.ndarray) -> np.ndarray:
        return lengths[ends.searchsorted(positions, "right")]

    # Merge groups that round up to the same size.
    starts = np.arange(0, n_large, max(1, -(-n_large // groups)))
    starts = starts[np.diff(length_at(starts), prepend=0) != 0]
    configurations = choose_configurations(
        length_at(starts), np.diff(starts, append=n_large), capacity
    )

    # Fill each configuration slot with the next items from its group. A run ends when any slot's length changes.
    runs = []
    remaining = histogram.copy()
    next_position = starts.copy()
    for configuration, n_sequences in configurations:
        slots = np.repeat(np.arange(len(starts)), configuration)
        offsets = next_position[slots] + n_sequences * (
            np.arange(len(slots)) - slots.searchsorted(slots)
        )
        next_position += n_sequences * configuration
        for start, end in pairwise(
            np.union1d(
                np.subtract.outer(ends, offsets).clip(0, n_sequences), [0]
            ).tolist()
        ):
            item_lengths, counts = np.unique(
                length_at(offsets + start), return_counts=True
            )
            runs.append(
                SequenceRun(
                    tuple(zip(item_lengths[::-1].tolist(), counts[::-1].tolist())),
                    end - start,
                )
            )
            remaining[item_lengths] -= counts * (end - start)
    return pack_best_fit(consolidate_free_space(runs, capacity, max_swaps), remaining)


def choose_configurations(
    sizes: np.ndarray, counts: np.ndarray, capacity: int
) -> list[tuple[np.ndarray, int]]:
    """Return (item counts per size, sequence count) pairs that cover all but a few of the items.

    Rounds the LP solution down, then adds one sequence to each of the configurations with the largest fractional
    parts, as long as enough items remain.
    """
    if not len(sizes):
        return []
    configurations, usage = solve_lp_relaxation(sizes, counts, capacity)
    n_sequences = np.zeros(len(usage), np.int64)
    remaining = counts.copy()
    for target in (np.floor(usage), np.ceil(usage - 0.01)):
        for i in np.argsort(np.floor(usage) - usage, kind="stable"):
            used = np.flatnonzero(configurations[i])
            n_added = max(
                0,
                min(
                    int(target[i]) - n_sequences[i],
                    *(remaining[used] // configurations[i, used]),
                ),
            )
            n_sequences[i] += n_added
            remaining -= n_added * configurations[i]
    return [
        (configurations[i], int(n_sequences[i])) for i in np.flatnonzero(n_sequences)
    ]


def solve_lp_relaxation(
    sizes: np.ndarray, counts: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Minimize the sequences needed for ``counts``, returning ``len(sizes)`` configurations and their fractional usage.

    Uses the revised simplex method with column generation. The current basis gives each size a dual price, and a
    configuration whose total price exceeds 1 improves the solution. Two lower bounds determine when to stop: the
    current objective divided by the highest total price, and the sequence count of a packing with no free space.
    """
    # Perturb the demand: equal counts would cause ties at almost every pivot and could make the simplex method cycle.
    demand = counts * (1 + 1e-7 * np.random.default_rng(0).random(len(sizes)))
    basis = np.diag(capacity // sizes)
    basis_inv = np.diag(1 / basis.diagonal())
    usage = basis_inv.diagonal() * demand
    prices = basis_inv.sum(axis=0)
    while usage.sum() > (1 + TOLERANCE) * (demand * sizes).sum() / capacity:
        candidates = solve_pricing_knapsack(sizes, prices, capacity)
        candidate_idx, size_idx = candidates.nonzero()
        item_counts = candidates[candidate_idx, size_idx]
        for iteration in range(STEPS_PER_OFFER):
            gains = np.bincount(candidate_idx, item_counts * prices[size_idx]) - 1
            if gains.max() <= TOLERANCE:
                break
            entering = candidates[gains.argmax()]
            direction = (basis_inv[:, entering > 0] * entering[entering > 0]).sum(
                axis=1
            )
            positive_idx = np.flatnonzero(direction > 1e-7)
            nonzero_idx = np.flatnonzero(np.abs(direction) > 1e-12)
            leaving = positive_idx[
                (usage[positive_idx] / direction[positive_idx]).argmin()
            ]
            pivot_row = basis_inv[leaving] / direction[leaving]
            step_size = usage[leaving] / direction[leaving]
            basis_inv[nonzero_idx] -= np.outer(direction[nonzero_idx], pivot_row)
            usage = np.maximum(usage - step_size * direction, 0)
            prices -= gains.max() * pivot_row
            basis[leaving], basis_inv[leaving], usage[leaving] = (
                entering,
                pivot_row,
                step_size,
            )
        if iteration == 0:
            break
    return basis, usage


def solve_pricing_knapsack(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """For each size, find the highest-value configuration containing it, using the unbounded knapsack recurrence.

    Capacities that differ by less than the smallest size are independent, so they are computed in one vectorized step.
    """
    best_value = np.zeros(capacity + 1)
    last_item = np.zeros(capacity + 1, np.int64)
    for block_start in range(sizes.min(), capacity + 1 - sizes.min(), sizes.min()):
        capacities = np.arange(block_start, block_start + sizes.min())
        feasible = np.flatnonzero(sizes <= capacities[-1])
        residuals = capacities[:, None] - sizes[feasible]
        values = np.where(residuals >= 0, best_value[residuals] + prices[feasible], 0)
        best_value[capacities], last_item[capacities] = (
            values.max(axis=1).clip(min=0),
            feasible[values.argmax(axis=1)],
        )

    configurations = np.eye(len(sizes), dtype=np.int64)
    capacities = capacity - sizes
    while len(unfilled := np.flatnonzero(best_value[capacities] > 0)):
        items = last_item[capacities[unfilled]]
        configurations[unfilled, items] += 1
        capacities[unfilled] -= sizes[items]
    return configurations


def consolidate_free_space(
    runs: list[SequenceRun], capacity: int, max_swaps: int
) -> list[SequenceRun]:
    """Swap items to concentrate free space in fewer sequences, preserving the items and the total sequence count.

    Starting from the smallest gap, fill each sequence by swapping one of its items for one that is longer by exactly
    that gap. The donor is the eligible sequence with the most free space, and its gap grows accordingly. Full
    sequences are unchanged. Each swap adds at most one run.
    """
    sequence_counts = Counter()
    by_free_space = [set() for _ in range(capacity + 1)]
    by_item_length = [set() for _ in range(capacity + 1)]

    def update_count(contents: Contents, delta: int) -> None:
        sequence_counts[contents] += delta
        if free_space := capacity - sum(length * count for length, count in contents):
            update_index = set.add if sequence_counts[contents] else set.discard
            update_index(by_free_space[free_space], contents)
            for length, _ in contents:
                update_index(by_item_length[length], (free_space, contents))

    def replace_item(
        contents: Contents, old_length: int, new_length: int, n_sequences: int
    ) -> None:
        items = Counter(dict(contents)) - Counter([old_length]) + Counter([new_length])
        update_count(contents, -n_sequences)
        update_count(tuple(sorted(items.items(), reverse=True)), n_sequences)

    for run in runs:
        update_count(*run)
    for gap in range(1, capacity):
        for target in sorted(by_free_space[gap]):
            while max_swaps and sequence_counts[target]:
                swaps = [
                    (*entry, size)
                    for size, _ in target
                    for entry in by_item_length[size + gap] - {(gap, target)}
                ]
                if not swaps:
                    break
                _, donor, size = max(swaps)
                n_sequences = min(sequence_counts[target], sequence_counts[donor])
                replace_item(target, size, size + gap, n_sequences)
                replace_item(donor, size + gap, size, n_sequences)
                max_swaps -= 1
    return [
        SequenceRun(contents, n_sequences)
        for contents, n_sequences in sequence_counts.items()
        if n_sequences
    ]


def pack_best_fit(runs: list[SequenceRun], histogram: np.ndarray) -> list[SequenceRun]:
    """Add items by best-fit decreasing: longest first, each to the fullest sequence it fits in, or to a new one."""
    capacity = len(histogram) - 1
    by_free_space = [[] for _ in histogram]
    for run in runs:
        by_free_space[
            capacity - sum(length * count for length, count in run.contents)
        ].append(run)

    for length in np.flatnonzero(histogram)[::-1].tolist():
        remaining, gap = int(histogram[length]), length
        while remaining:
            while gap < capacity and not by_free_space[gap]:
                gap += 1
            contents, n_sequences = (
                by_free_space[gap].pop()
                if gap < capacity
                else SequenceRun((), remaining)
            )
            # A sequence remains the best fit after receiving an item, so add as many as fit at once.
            count = min(gap // length, remaining)
            n_filled = min(n_sequences, remaining // count)
            by_free_space[gap - count * length].append(
                SequenceRun((*contents, (length, count)), n_filled)
            )
            if contents and n_filled < n_sequences:
                by_free_space[gap].append(SequenceRun(contents, n_sequences - n_filled))
            remaining -= count * n_filled
    return [run for bucket in by_free_space for run in bucket]
