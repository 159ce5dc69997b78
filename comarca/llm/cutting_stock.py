"""Cutting-stock solver based on column generation (Gilmore and Gomory, 1961).

A pattern lists the piece lengths packed into one sequence. A linear program decides how often to
use each pattern, and a knapsack subproblem over its dual prices finds the next improving pattern.
The problem size depends on the number of distinct lengths, not on the number of pieces.
"""

from collections import Counter
from collections.abc import Mapping

import numpy as np

Pattern = tuple[int, ...]

# Stop once the solution is provably within this gap of the optimum, or at the pattern limit.
OPTIMALITY_GAP = 0.001
_PATTERNS_PER_LENGTH = 10

# Dual prices oscillate heavily. Smoothing them towards length / capacity, their value in a
# zero-waste solution, finds better patterns (Wentges, 1997). The last attempt is undamped.
_DAMPING_FACTORS = (0.9, 0.5, 0.0)


def solve_cutting_stock(demand: Mapping[int, int], capacity: int) -> Counter[Pattern]:
    """Return how many times to use each pattern so that demand is met exactly.

    ``demand`` maps each length to its number of pieces. The LP solution is rounded down, and the
    few remaining pieces are packed greedily, longest first.
    """
    lengths = np.array(sorted(length for length in demand if demand[length]), np.int64)
    remaining = np.array([demand[length] for length in lengths], np.int64)
    plan: Counter[Pattern] = Counter()

    def apply_pattern(counts: np.ndarray, max_uses: float) -> None:
        in_pattern = counts > 0
        if (
            uses := int(min(max_uses, *(remaining[in_pattern] // counts[in_pattern])))
        ) > 0:
            plan[tuple(np.repeat(lengths, counts).tolist())] += uses
            remaining[:] -= uses * counts

    for counts, uses in zip(*solve_lp_relaxation(lengths, remaining, capacity)):
        apply_pattern(counts, uses + 0.001)
    while remaining.any():
        apply_pattern(_greedy_pattern(lengths, remaining, capacity), np.inf)
    return plan


def solve_lp_relaxation(
    lengths: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return patterns (counts per ascending length) and their uses, via revised simplex."""
    # Perturb the demand slightly to prevent cycling on degenerate solutions.
    demand = demand + np.random.default_rng(0).uniform(0, 1e-5, len(demand))
    patterns, uses = _initial_basis(lengths, demand, capacity)
    basis_inv = np.linalg.inv(patterns.T)
    ideal_prices = lengths / capacity
    for _ in range(_PATTERNS_PER_LENGTH * len(lengths)):
        prices = basis_inv.sum(axis=0)
        damped_prices = (
            alpha * ideal_prices + (1 - alpha) * prices for alpha in _DAMPING_FACTORS
        )
        candidates = (
            solve_knapsack(lengths, values, capacity) for values in damped_prices
        )
        entering = next(
            (column for column in candidates if prices @ column > 1 + OPTIMALITY_GAP),
            None,
        )
        if entering is None or uses.sum() <= ideal_prices @ demand * (
            1 + OPTIMALITY_GAP
        ):
            break
        direction = basis_inv @ entering
        eligible_rows = np.flatnonzero(direction > 1e-7)
        leaving = eligible_rows[
            np.argmin(uses[eligible_rows] / direction[eligible_rows])
        ]
        step = uses[leaving] / direction[leaving]
        pivot_row = basis_inv[leaving] / direction[leaving]
        uses -= step * direction
        basis_inv -= np.outer(direction, pivot_row)
        patterns[leaving], uses[leaving], basis_inv[leaving] = entering, step, pivot_row
    return patterns, uses


def solve_knapsack(
    lengths: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Solve the unbounded knapsack problem by dynamic programming over capacity."""
    best_value = np.zeros(capacity + 1)
    for length, price in zip(lengths.tolist(), prices.tolist()):
        # Adding 1, 2, 4, ... copies covers every count. Stop early if other pieces are as good.
        while length <= capacity and price > best_value[length]:
            np.maximum(
                best_value[length:],
                best_value[:-length] + price,
                out=best_value[length:],
            )
            length, price = 2 * length, 2 * price
    counts = np.zeros_like(lengths)
    free_capacity = capacity
    while best_value[free_capacity] > 0:
        num_fitting = np.searchsorted(lengths, free_capacity, "right")
        selected = np.argmax(
            best_value[free_capacity - lengths[:num_fitting]] + prices[:num_fitting]
        )
        counts[selected] += 1
        free_capacity -= lengths[selected]
    return counts


def _initial_basis(
    lengths: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Build a basis from greedy patterns, using each until one more length is exhausted."""
    patterns = np.zeros((len(lengths), len(lengths)), np.int64)
    uses = np.zeros(len(lengths))
    remaining = demand.copy()
    is_active = np.ones(len(lengths), bool)
    for index in range(len(lengths)):
        counts = _greedy_pattern(
            lengths, is_active * np.ceil(remaining).clip(min=1), capacity
        )
        in_pattern = np.flatnonzero(counts)
        exhausted = in_pattern[np.argmin(remaining[in_pattern] / counts[in_pattern])]
        patterns[index], uses[index] = counts, max(
            remaining[exhausted] / counts[exhausted], 0
        )
        remaining -= uses[index] * counts
        is_active[exhausted] = False
    return patterns, uses


def _greedy_pattern(
    lengths: np.ndarray, remaining: np.ndarray, free_capacity: int
) -> np.ndarray:
    counts = np.zeros_like(lengths)
    for index in np.flatnonzero(remaining)[::-1]:
        counts[index] = min(remaining[index], free_capacity // lengths[index])
        free_capacity -= counts[index] * lengths[index]
    return counts
