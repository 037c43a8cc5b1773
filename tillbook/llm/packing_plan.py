"""Compute a bin packing plan from the length histogram alone, independent of corpus size.

A *configuration* is a multiset of lengths that fits in one sequence. The linear program of Gilmore
and Gomory (1961) determines how often to use each one to cover all pieces with the fewest sequences.
It is solved with multiplicative weights: prices rise for under-covered lengths, and the usage of
each configuration is scaled by its total price. A knapsack over the prices generates new
configurations (column generation).
"""

from bisect import bisect_left, insort
from collections import Counter, defaultdict

import numpy as np

# Maps each configuration (its lengths in ascending order) to the number of sequences using it.
Plan = Counter[tuple[int, ...]]

_PRICING_ROUNDS = 20
_UPDATES_PER_ROUND = 30
_PRICE_STEP = 0.1
_ROUNDING_PASSES = 4
_ROUND_UP_THRESHOLD = 0.3
# Stop refining once a plan is within this tolerance of the lower bound (total tokens / capacity).
_CONVERGENCE_TOLERANCE = 1e-4
# Fractions of the usage allowed by a configuration's scarcest length: the first sets its initial
# usage, and the second is the threshold below which it is pruned.
_FIRST_SHARE, _LAST_SHARE = 0.2, 0.002


def plan_packing(histogram: np.ndarray) -> Plan:
    """Build a plan with exactly ``histogram[n]`` slots of each length ``n`` from 1 to the capacity.

    The fractional solution is rounded and the residual problem is solved again. Remaining pieces
    are packed with best-fit decreasing. Returns the plan with the fewest sequences across all
    rounding stages.
    """
    remaining = histogram.tolist()
    partial_plan = Plan()
    best_plan = Plan()
    capacity = len(remaining) - 1
    lower_bound = -(
        -sum(length * count for length, count in enumerate(remaining)) // capacity
    )
    for _ in range(_ROUNDING_PASSES):
        if not any(remaining) or 0 < best_plan.total() <= 1 + lower_bound * (
            1 + _CONVERGENCE_TOLERANCE
        ):
            break
        usage = solve_configurations(np.array(remaining, float))
        # Full configurations with few pieces are the safest to commit to, so round them first.
        for max_pieces, min_tokens in (
            (2, capacity),
            (3, capacity),
            (capacity, capacity),
            (capacity, 0),
        ):
            for lengths in sorted(usage, key=usage.get, reverse=True):
                if len(lengths) <= max_pieces and sum(lengths) >= min_tokens:
                    _allocate_sequences(
                        partial_plan,
                        remaining,
                        lengths,
                        int(usage.pop(lengths) + 1 - _ROUND_UP_THRESHOLD),
                    )
            candidate_plan = _best_fit_decreasing(partial_plan, remaining)
            best_plan = min(candidate_plan, best_plan or candidate_plan, key=Plan.total)
    return best_plan


def solve_configurations(demand: np.ndarray) -> dict[tuple[int, ...], float]:
    """Approximately solve the linear program and return each configuration's fractional usage."""
    prices = np.arange(len(demand)) / (len(demand) - 1) * (demand > 0)
    weights, usage = prices * demand, {}
    for _ in range(_PRICING_ROUNDS):
        configs = [*usage, *sorted(best_configurations(prices, demand) - usage.keys())]
        sizes = np.array([len(lengths) for lengths in configs])
        flat_lengths = np.array([length for lengths in configs for length in lengths])
        config_ids = np.repeat(np.arange(len(configs)), sizes)
        offsets = sizes.cumsum() - sizes

        new_slot_counts = np.bincount(
            flat_lengths[config_ids >= len(usage)], minlength=len(demand)
        )
        initial_usage = _FIRST_SHARE * demand / np.maximum(new_slot_counts, 1)
        amounts = np.minimum.reduceat(initial_usage[flat_lengths], offsets)
        amounts[: len(usage)] = list(usage.values())
        for _ in range(_UPDATES_PER_ROUND):
            coverage = np.bincount(flat_lengths, amounts[config_ids], len(demand))
            demand_ratio = np.divide(
                demand, coverage, out=np.ones(len(demand)), where=coverage > 0
            )
            prices = weights * demand_ratio / np.maximum(demand, 1)
            amounts *= np.bincount(config_ids, prices[flat_lengths])
            weights *= demand_ratio.clip(0.5, 2) ** _PRICE_STEP

        is_used = amounts > _LAST_SHARE * np.minimum.reduceat(
            demand[flat_lengths], offsets
        )
        usage = {configs[i]: amounts[i] for i in is_used.nonzero()[0].tolist()}
    return usage


def best_configurations(prices: np.ndarray, demand: np.ndarray) -> set[tuple[int, ...]]:
    """Find the highest-value configuration containing each length with nonzero demand.

    All lengths share a single knapsack table.
    """
    capacity = len(prices) - 1
    best_values = np.zeros(capacity + 1)
    solutions = [()]
    for space in range(1, capacity + 1):
        # Entry k evaluates length space - k, so ties resolve to the longest length.
        candidates = prices[space:0:-1] + best_values[:space]
        remainder = int((candidates >= candidates.max() - 1e-12).argmax())
        best_values[space] = candidates[remainder]
        solutions.append(
            solutions[remainder]
            + ((space - remainder,) if demand[space - remainder] else ())
        )

    configs = set()
    available = demand.astype(np.int64).tolist()
    for length in demand.nonzero()[0].tolist():
        counts = sorted(Counter((length, *solutions[capacity - length])).items())
        configs.add(sum(((n,) * min(count, available[n]) for n, count in counts), ()))
    return configs


def _allocate_sequences(
    plan: Plan, remaining: list[int], lengths: tuple[int, ...], max_sequences: int
) -> None:
    """Add up to ``max_sequences`` of a configuration to ``plan`` and decrement ``remaining``."""
    counts = Counter(lengths).items()
    if n_allocated := min(
        max_sequences, *(remaining[length] // count for length, count in counts)
    ):
        plan[lengths] += n_allocated
        for length, count in counts:
            remaining[length] -= n_allocated * count


def _best_fit_decreasing(plan: Plan, remaining: list[int]) -> Plan:
    """Pack the ``remaining`` pieces with best-fit decreasing, batching identical sequences."""
    capacity = len(remaining) - 1
    bins_by_space = defaultdict(list, {capacity: [((), sum(remaining))]})
    for lengths, count in plan.items():
        bins_by_space[capacity - sum(lengths)].append((lengths, count))
    free_spaces = sorted(bins_by_space)

    def add_bins(space: int, lengths: tuple[int, ...], count: int) -> None:
        if not bins_by_space[space]:
            insort(free_spaces, space)
        bins_by_space[space].append((lengths, count))

    for length in range(capacity, 0, -1):
        n_pieces = remaining[length]
        while n_pieces:
            space = free_spaces[bisect_left(free_spaces, length)]
            lengths, count = bins_by_space[space].pop()
            if not bins_by_space[space]:
                del free_spaces[bisect_left(free_spaces, space)]
            pieces_per_bin = min(space // length, n_pieces)
            n_filled = min(count, n_pieces // pieces_per_bin)
            add_bins(
                space - pieces_per_bin * length,
                lengths + (length,) * pieces_per_bin,
                n_filled,
            )
            if n_filled < count:
                add_bins(space, lengths, count - n_filled)
            n_pieces -= n_filled * pieces_per_bin

    result = Plan()
    for lengths, count in (
        entry
        for space in free_spaces
        if space < capacity
        for entry in bins_by_space[space]
    ):
        result[tuple(sorted(lengths))] += count
    return result
