"""Best-fit decreasing bin packing within a single partition, and a lower bound on the number of bins."""

from __future__ import annotations

from collections import defaultdict

import numpy as np

DUAL_FEASIBLE_STEPS = range(1, 21)


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Return each item's zero-based bin id. Items are packed longest first into the fullest bin with enough space."""
    bin_ids = np.empty(len(lengths), np.int64)
    num_bins = 0
    bins_by_free_space: dict[int, list[int]] = defaultdict(list)
    free_space_mask = (
        0  # Bit r is set while some bin has a remaining capacity of exactly r.
    )
    order = np.argsort(-lengths, kind="stable")
    for item_idx, length in zip(order.tolist(), lengths[order].tolist()):
        if fit_mask := free_space_mask >> length:
            free_space = length + (fit_mask & -fit_mask).bit_length() - 1
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space = capacity
            bin_id = num_bins
            num_bins = num_bins + 1
        bin_ids[item_idx] = bin_id
        bins_by_free_space[free_space - length].append(bin_id)
        free_space_mask |= 1 << free_space - length
    return bin_ids


def bin_count_lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins required by any packing.

    A dual feasible function rescales item sizes so that any set that fit in a bin still fits, which makes the
    rescaled total a lower bound. This composes two families from Fekete and Schepers, "New classes of fast lower
    bounds for bin packing problems" (2001): each staircase function is applied after every threshold function,
    which drops small items and rounds up large ones.
    """
    counts = np.bincount(lengths, minlength=capacity + 1)
    sizes = np.arange(capacity + 1)
    dual_feasible_functions = [sizes]
    for k in DUAL_FEASIBLE_STEPS:
        steps, remainders = np.divmod(sizes * (k + 1), capacity)
        dual_feasible_functions.append(
            np.where(remainders == 0, sizes * k, steps * capacity)
        )

    bound, half_capacity = 0, (capacity + 1) // 2
    for scaled in dual_feasible_functions:
        scaled_capacity = scaled[-1]
        # Raising the threshold past size s drops items of size s and rounds up items of size capacity - s.
        gains = (counts * (scaled_capacity - scaled))[::-1][:half_capacity] - (
            counts * scaled
        )[:half_capacity]
        bound = max(
            bound,
            -(-(counts @ scaled + np.cumsum(gains).max(initial=0)) // scaled_capacity),
        )
    return int(bound)
