"""Compute a sequence packing plan from the histogram of piece lengths.

A pattern lists the piece lengths packed into one sequence. The configuration linear program (LP) chooses how often to
use each pattern to cover the demand for every length with the fewest sequences (Gilmore and Gomory, 1961).
Time and memory depend on the sequence capacity, not on the number of pieces.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections import Counter, defaultdict

import numpy as np

Pattern = tuple[int, ...]

# Stop once a solution is provably within this relative gap of the optimum, or return the best after PASSES passes.
OPTIMALITY_GAP = 0.0002
PASSES = 16
# Demand is covered in this many increments. Each completed increment lowers that length's price by PRICE_DECAY (relative).
DEMAND_INCREMENTS = 8
PRICE_DECAY = 0.002
# Accept a pattern whose price is within this tolerance of the knapsack bound, relative to a full sequence's price.
PRICING_TOLERANCE = 0.001

_EPSILON = 1e-7


def plan_sequences(demand: np.ndarray) -> Counter[Pattern]:
    """Return the number of sequences per pattern. ``demand[n]`` counts the pieces of length ``n``, up to the capacity.

    The LP solution is rounded down, then rounded up where enough pieces remain, largest fractional part first. The few
    remaining pieces are packed with best-fit decreasing.
    """
    solution = solve_configurations(demand)
    plan: Counter[Pattern] = Counter()
    remaining = [int(count) for count in demand]
    integer_parts = [
        (pattern, int(amount + _EPSILON)) for pattern, amount in solution.items()
    ]
    fractional_parts = sorted(
        ((solution[pattern] - count, pattern) for pattern, count in integer_parts),
        reverse=True,
    )
    for pattern, target_count in integer_parts + [
        (pattern, 1) for fraction, pattern in fractional_parts if fraction > _EPSILON
    ]:
        length_counts = Counter(pattern)
        count = min(
            target_count,
            *(
                remaining[length] // multiplicity
                for length, multiplicity in length_counts.items()
            ),
        )
        plan[pattern] += count
        for length, multiplicity in length_counts.items():
            remaining[length] -= count * multiplicity
    return add_best_fit(+plan, remaining)


def solve_configurations(demand: np.ndarray) -> dict[Pattern, float]:
    """Find a near-optimal fractional solution to the configuration LP using multiplicative weights.

    The weights are the dual prices, one per length, initialized to the token count so that a full sequence is priced at
    its capacity. Each pass covers the demand at the current prices. Each length's price is then scaled by the mean
    ratio of capacity to price over its patterns, so hard-to-pack lengths get priority in the next pass. For any prices,
    the total price over the maximum pattern price is a lower bound (Farley, 1990), used as the stopping criterion.
    """
    capacity = len(demand) - 1
    prices = np.where(demand > 0, np.arange(capacity + 1.0), -np.inf)
    active_lengths = np.flatnonzero(demand)
    best_solution = {}
    best_objective = math.inf
    lower_bound = demand[capacity // 2 + 1 :].sum()
    for _ in range(PASSES if len(active_lengths) else 0):
        solution = _run_covering_pass(demand, prices)
        if sum(solution.values()) < best_objective:
            best_solution = solution
            best_objective = sum(solution.values())
        lower_bound = max(
            lower_bound,
            prices[active_lengths]
            @ demand[active_lengths]
            / solve_knapsack(prices)[-1],
        )
        if best_objective <= lower_bound * (1 + OPTIMALITY_GAP) + 1:
            break
        ratio_sums = np.zeros(capacity + 1)
        for pattern, amount in solution.items():
            np.add.at(
                ratio_sums,
                list(pattern),
                amount * capacity / prices[list(pattern)].sum(),
            )
        prices[active_lengths] *= ratio_sums[active_lengths] / demand[active_lengths]
    return best_solution


def _run_covering_pass(
    demand: np.ndarray, initial_prices: np.ndarray
) -> dict[Pattern, float]:
    """Run one fractional covering pass, following Garg and Könemann (1998).

    Each round visits the lengths whose current demand increment is not yet covered, longest first, and adds some of the
    highest-priced pattern containing each. Prices decay with every completed increment, which reserves short pieces
    that are covered early for the gaps that need them. Since prices never increase, a stale knapsack table remains an
    upper bound, and it is recomputed only when no pattern is within tolerance of it (Fleischer, 2000).
    """
    capacity = len(demand) - 1
    prices = initial_prices.copy()
    required = demand.tolist()
    covered = [0.0] * (capacity + 1)
    increment_sizes = [-(-count // DEMAND_INCREMENTS) for count in required]
    solution: dict[Pattern, float] = defaultdict(float)

    def count_covered_increments(length: int) -> int:
        return int(covered[length] / increment_sizes[length] + _EPSILON)

    def get_remaining_in_increment(length: int) -> float:
        return (
            min(
                (count_covered_increments(length) + 1) * increment_sizes[length],
                required[length],
            )
            - covered[length]
        )

    upper_bounds = solve_knapsack(prices)
    for round_index in range(DEMAND_INCREMENTS):
        for target_length in np.flatnonzero(prices > 0)[::-1].tolist():
            while (
                prices[target_length] > 0
                and count_covered_increments(target_length) <= round_index
            ):
                free_space = capacity - target_length
                fill_lengths = _backtrack_knapsack(prices, upper_bounds, free_space)
                if (
                    prices[fill_lengths].sum()
                    < upper_bounds[free_space]
                    - PRICING_TOLERANCE * upper_bounds[capacity]
                ):
                    upper_bounds = solve_knapsack(prices)
                    fill_lengths = _backtrack_knapsack(prices, upper_bounds, free_space)
                length_counts = Counter([target_length, *fill_lengths])
                amount = min(
                    get_remaining_in_increment(length) / multiplicity
                    for length, multiplicity in length_counts.items()
                )
                solution[
                    tuple(sorted(length_counts.elements(), reverse=True))
                ] += amount
                for length, multiplicity in length_counts.items():
                    covered[length] += amount * multiplicity
                    is_covered = (
                        covered[length]
                        >= required[length] - _EPSILON * increment_sizes[length]
                    )
                    prices[length] = (
                        -np.inf
                        if is_covered
                        else initial_prices[length]
                        * (1 - PRICE_DECAY) ** count_covered_increments(length)
                    )
    return solution


def solve_knapsack(prices: np.ndarray) -> np.ndarray:
    """Solve the unbounded knapsack problem, returning the maximum total price for each capacity."""
    best = np.maximum.accumulate(np.maximum(prices, 0.0))
    for capacity in range(2, len(best)):
        half = capacity // 2
        best[capacity] = max(
            best[capacity],
            (best[1 : half + 1] + best[capacity - 1 : capacity - half - 1 : -1]).max(),
        )
    return best


def add_best_fit(plan: Counter[Pattern], demand: list[int]) -> Counter[Pattern]:
    """Add pieces to the plan using best-fit decreasing. Sequences with the same pattern are filled in bulk."""
    capacity = len(demand) - 1
    bins = sorted(
        (capacity - sum(pattern), pattern, count) for pattern, count in plan.items()
    )
    for length in range(capacity, 0, -1):
        remaining = demand[length]
        while remaining:
            best_fit_index = bisect_left(bins, (length,))
            free_space, pattern, count = (
                bins.pop(best_fit_index)
                if best_fit_index < len(bins)
                else (capacity, (), remaining)
            )
            pieces_per_bin = min(free_space // length, remaining)
            n_filled = min(count, remaining // pieces_per_bin)
            insort(
                bins,
                (
                    free_space - pieces_per_bin * length,
                    pattern + (length,) * pieces_per_bin,
                    n_filled,
                ),
            )
            if pattern and n_filled < count:
                insort(bins, (free_space, pattern, count - n_filled))
            remaining -= n_filled * pieces_per_bin
    final_plan: Counter[Pattern] = Counter()
    for _, pattern, count in bins:
        final_plan[pattern] += count
    return final_plan


def _backtrack_knapsack(
    prices: np.ndarray, upper_bounds: np.ndarray, free_space: int
) -> list[int]:
    """Backtrack through the knapsack table at the current prices, breaking ties in favour of longer pieces."""
    fill_lengths = []
    while free_space:
        gains = prices[free_space:0:-1] + upper_bounds[:free_space]
        best_gain = gains.max()
        if best_gain < 0:
            break
        remaining_space = int((gains >= best_gain - _EPSILON).argmax())
        fill_lengths.append(free_space - remaining_space)
        free_space = remaining_space
    return fill_lengths
