"""Compute a bin-packing plan from a histogram of piece lengths.

Implements the linear grouping scheme of Fernandez de la Vega and Lueker (Combinatorica, 1981). The configuration LP
is solved by column generation, following Gilmore and Gomory (Operations Research, 1961). Sequences with the same
layout share one entry, so time and memory depend on the capacity but not on the corpus size.
"""

from __future__ import annotations

import collections
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

# A piece is small if at least this many pieces of its length fit into one sequence.
SMALL_PIECES_PER_SEQUENCE = 16

# Every intermediate solution is feasible, so stopping early may use a few extra sequences but never drops a piece.
_MAX_PRICING_ITERATIONS = 400
_RELATIVE_GAP = 1e-4
_EPSILON = 1e-6


class Layout(NamedTuple):
    """A count of ``sequences`` with identical ``contents``, given as (length, pieces per sequence) pairs."""

    sequences: int
    contents: tuple[tuple[int, int], ...]

    @property
    def tokens(self) -> int:
        """The number of tokens in each sequence."""
        return sum(length * repeats for length, repeats in self.contents)

    def extended(self, num_sequences: int, length: int, repeats: int) -> Layout:
        """Return a layout of ``num_sequences`` sequences, each with ``repeats`` pieces of ``length`` appended."""
        return Layout(num_sequences, (*self.contents, (length, repeats)))


class SlotRange(NamedTuple):
    """The slots for pieces of one ``length`` whose rank within that length is in ``range(first_rank, end_rank)``.

    Pieces fill consecutive sequences from ``first_sequence``, ``repeats`` per sequence, starting at ``first_offset``.
    """

    length: int
    first_rank: int
    end_rank: int
    repeats: int
    first_sequence: int
    first_offset: int


def plan_layouts(
    counts: Mapping[int, int], capacity: int, num_groups: int
) -> list[Layout]:
    """Pack ``counts[length]`` pieces of each length from 1 to ``capacity``, rounding to at most ``num_groups`` sizes.

    Rounding up leaves some sequences underfilled. Their pieces are regrouped until the improvement is negligible.
    """
    small = {
        length: count
        for length, count in counts.items()
        if length * SMALL_PIECES_PER_SEQUENCE <= capacity
    }
    large = collections.Counter(counts) - collections.Counter(small)
    full_layouts: list[Layout] = []
    plans: list[list[Layout]] = []
    while len(plans) < 2 or sequence_count(plans[-1]) < (
        1 - _RELATIVE_GAP
    ) * sequence_count(plans[-2]):
        layouts = [
            layout
            for ends, n in _plan_configurations(large, capacity, num_groups)
            for layout in _fill_slots(ends, n, large)
        ]
        plans.append(
            _pack_best_fit(
                full_layouts + layouts, large + collections.Counter(small), capacity
            )
        )
        for layout in layouts:
            if layout.tokens == capacity:
                full_layouts.append(layout)
            else:
                for length, repeats in layout.contents:
                    large[length] += repeats * layout.sequences
    return min(plans, key=sequence_count)


def sequence_count(layouts: list[Layout]) -> int:
    """Return the total number of sequences in a plan."""
    return sum(layout.sequences for layout in layouts)


def allocate_slots(layouts: list[Layout]) -> Iterator[SlotRange]:
    """Yield slot ranges that map the ranks of each length to zero-based sequence ids and offsets."""
    next_rank: dict[int, int] = collections.Counter()
    sequence_id = 0
    for layout in layouts:
        offset = 0
        for length, repeats in layout.contents:
            first_rank = next_rank[length]
            next_rank[length] += repeats * layout.sequences
            yield SlotRange(
                length, first_rank, next_rank[length], repeats, sequence_id, offset
            )
            offset += length * repeats
        sequence_id += layout.sequences


def _round_up_lengths(
    counts: Mapping[int, int], num_groups: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split the pieces, longest first, into equal-count groups and return their maximum lengths and piece counts."""
    lengths, freqs = np.array(sorted(counts.items(), reverse=True)).T
    edges = np.unique(np.arange(num_groups + 1) * freqs.sum() // num_groups)
    sizes, size_idx = np.unique(
        lengths[np.searchsorted(freqs.cumsum(), edges[:-1], side="right")],
        return_inverse=True,
    )
    return sizes, np.bincount(size_idx, np.diff(edges)).astype(np.int64)


def _plan_configurations(
    counts: collections.Counter, capacity: int, num_groups: int
) -> list[tuple[list[int], int]]:
    """Return sequence configurations for the rounded sizes as (slot end offsets, number of copies) pairs."""
    if not counts.total():
        return []
    sizes, demands = _round_up_lengths(counts, num_groups)
    patterns, solution = _solve_cutting_stock_lp(sizes, demands, capacity)
    # Round the LP solution down, then add one more copy of each pattern where the remaining demand allows.
    by_fraction = np.argsort(-(solution % 1), kind="stable")
    candidates = [
        *enumerate(solution.astype(np.int64)),
        *((index, 1) for index in by_fraction),
    ]
    configurations = []
    for index, max_copies in candidates:
        pattern = patterns[index]
        if copies := int(
            min(max_copies, np.min(demands[pattern > 0] // pattern[pattern > 0]))
        ):
            demands -= copies * pattern
            configurations.append(
                (
                    [*np.repeat(sizes, pattern)[::-1].cumsum()[:-1].tolist(), capacity],
                    copies,
                )
            )
    return sorted(configurations, reverse=True)


def _solve_cutting_stock_lp(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Solve the cutting-stock LP relaxation by revised simplex, returning patterns and their fractional counts."""
    basis = np.diag(capacity // sizes)
    inverse = np.diag(1 / (capacity // sizes))
    # Perturb the demands slightly to prevent cycling on degenerate solutions.
    solution = inverse @ (
        demands + np.random.default_rng(0).uniform(0, 1e-4, len(sizes))
    )
    lower_bound = sizes @ demands / capacity
    for _ in range(_MAX_PRICING_ITERATIONS):
        duals = inverse.sum(axis=0)
        candidates = _solve_pricing_knapsack(sizes, duals, capacity)
        # Dividing the duals by the best pattern's value makes them feasible, giving a lower bound on the sequence count.
        lower_bound = max(lower_bound, solution.sum() / (candidates @ duals).max())
        if solution.sum() - lower_bound <= max(_RELATIVE_GAP * lower_bound, 0.5):
            break
        for _ in sizes:
            entering = candidates[np.argmax(candidates @ duals)]
            if entering @ duals <= 1 + _EPSILON:
                break
            direction = inverse[:, entering > 0] @ entering[entering > 0]
            eligible = np.flatnonzero(direction > _EPSILON)
            leaving = eligible[np.argmin(solution[eligible] / direction[eligible])]
            pivot_row = inverse[leaving] / direction[leaving]
            step = solution[leaving] / direction[leaving]
            duals = duals - (direction.sum() - 1) * pivot_row
            inverse -= np.outer(direction, pivot_row)
            solution = np.maximum(solution - step * direction, 0)
            basis[leaving], inverse[leaving], solution[leaving] = (
                entering,
                pivot_row,
                step,
            )
    return basis, solution


def _solve_pricing_knapsack(
    sizes: np.ndarray, duals: np.ndarray, capacity: int
) -> np.ndarray:
    """Solve an unbounded knapsack to find, for each size, the highest-value pattern that contains it."""
    best_value = np.zeros(capacity + 1)
    best_item = np.full(capacity + 1, -1)
    for block_start in range(sizes.min(), capacity + 1, sizes.min()):
        capacities = np.arange(
            block_start, min(block_start + sizes.min(), capacity + 1)
        )
        residuals = capacities[:, None] - sizes
        values = np.where(residuals >= 0, best_value[residuals] + duals, 0)
        best_value[capacities] = np.maximum(values.max(axis=1), 0)
        best_item[capacities] = np.where(
            best_value[capacities] > 0, values.argmax(axis=1), -1
        )

    patterns = np.eye(len(sizes))
    capacities = capacity - sizes
    while (active := np.flatnonzero(best_item[capacities] >= 0)).size:
        items = best_item[capacities[active]]
        patterns[active, items] += 1
        capacities[active] -= sizes[items]
    return patterns


def _fill_slots(
    slot_ends: list[int], copies: int, counts: collections.Counter
) -> list[Layout]:
    """Fill each slot with the longest piece that fits, carrying slack forward. Decrements ``counts`` in place."""
    layouts = [Layout(copies, ())]
    for slot_end in slot_ends:
        next_layouts = []
        for layout in layouts:
            unfilled = layout.sequences
            for length in range(slot_end - layout.tokens, 0, -1):
                if assigned := min(counts[length], unfilled):
                    next_layouts.append(layout.extended(assigned, length, 1))
                    counts[length], unfilled = (
                        counts[length] - assigned,
                        unfilled - assigned,
                    )
                if not unfilled:
                    break
            else:
                next_layouts.append(Layout(unfilled, layout.contents))
        layouts = next_layouts
    return layouts


def _pack_best_fit(
    layouts: list[Layout], counts: Mapping[int, int], capacity: int
) -> list[Layout]:
    """Apply best-fit decreasing: place each piece, longest first, in the fullest sequence that can hold it."""
    by_slack: list[list[Layout]] = [[] for _ in range(capacity + 1)]

    def add_layout(layout: Layout) -> None:
        if layout.sequences and layout.contents:
            by_slack[capacity - layout.tokens].append(layout)

    for layout in layouts:
        add_layout(layout)
    for length, count in sorted(counts.items(), reverse=True):
        while count:
            slack = next(
                (slack for slack in range(length, capacity) if by_slack[slack]),
                capacity,
            )
            layout = by_slack[slack].pop() if by_slack[slack] else Layout(count, ())
            # A sequence remains the best fit as pieces are added, so fill it before moving to the next one.
            repeats = slack // length
            filled = min(layout.sequences, count // repeats)
            add_layout(layout.extended(filled, length, repeats))
            count -= filled * repeats
            if count and filled < layout.sequences:
                add_layout(layout.extended(1, length, count))
                filled, count = filled + 1, 0
            add_layout(Layout(layout.sequences - filled, layout.contents))
    return [layout for bucket in by_slack for layout in bucket]
