"""Multikey quicksort (Bentley and Sedgewick, 1997) for sorting strings within a bucket."""

from collections.abc import Sequence

import numpy as np


def sort_strings(strings: Sequence[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort strings of up to ``width`` bytes, comparing them as if zero-padded.

    Returns the sort indices and the longest common prefix (LCP) array: the number of leading
    bytes each sorted string shares with its predecessor.
    """
    padded_width = 8 * (width // 8 + 1)
    padded = (
        np.array(strings, f"S{padded_width}").view(np.uint8).reshape(-1, padded_width)
    )
    order = multikey_quicksort(padded.view(">u8").astype(np.uint64))
    padded = padded[order]
    is_mismatch = padded[1:] != padded[:-1]
    is_mismatch[:, width] = True
    lcp = np.zeros(len(order), np.int32)
    lcp[1:] = is_mismatch.argmax(axis=1)
    return order, lcp


def multikey_quicksort(keys: np.ndarray) -> np.ndarray:
    """Return the indices that sort the rows of a matrix lexicographically.

    Each partition is split three ways around a pivot in one column. Only rows equal to the pivot
    advance to the next column, so a common prefix is never compared twice. Each pass splits all
    unsorted partitions at once.
    """
    n_rows, n_columns = keys.shape
    order = np.arange(n_rows)
    rng = np.random.default_rng(0)
    starts = np.array([0])
    sizes = np.array([n_rows])
    depths = np.array([0])
    while (unsorted := (sizes > 1) & (depths < n_columns)).any():
        starts = starts[unsorted]
        sizes = sizes[unsorted]
        depths = depths[unsorted]
        partition_ids = np.repeat(np.arange(len(starts)), sizes)
        positions = (
            np.arange(len(partition_ids))
            + (starts - sizes.cumsum() + sizes)[partition_ids]
        )
        rows = order[positions]
        pivots = keys[order[starts + rng.integers(sizes)], depths][partition_ids]
        values = keys[rows, depths[partition_ids]]
        subpartition_ids = 3 * partition_ids + (values >= pivots) + (values > pivots)
        order[positions] = rows[subpartition_ids.argsort(kind="stable")]

        sizes = np.bincount(subpartition_ids, minlength=3 * len(starts)).reshape(-1, 3)
        starts = starts[:, None] + sizes.cumsum(axis=1) - sizes
        depths = depths[:, None] + [0, 1, 0]
    return order
