"""NumPy helpers for the ragged batches that tasks work on."""

from collections.abc import Iterator

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values, one to one, so that any of their bits serve as a hash."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where consecutive segments of these sizes start, followed by their total."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The ranges `start .. start + size - 1`, one after another."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def runs(ordered: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The start and the size of each run of equal values."""
    changes = np.ones(len(ordered), bool)
    np.not_equal(ordered[1:], ordered[:-1], out=changes[1:])
    starts = np.flatnonzero(changes)
    return starts, np.diff(starts, append=len(ordered))


def slice_by_budget(costs: np.ndarray, budget: int) -> Iterator[slice]:
    """Cut items into consecutive slices that cost at most `budget`, or hold a single item."""
    spent = sizes_to_offsets(costs)
    start = 0
    while start < len(costs):
        stop = max(
            start + 1, int(np.searchsorted(spent, spent[start] + budget, "right")) - 1
        )
        yield slice(start, stop)
        start = stop


def find_in_sorted(
    ordered: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The places in `keys` of those that a sorted array holds, and their places in that array."""
    places = np.searchsorted(ordered, keys)
    inside = np.flatnonzero(places < len(ordered))
    found = inside[ordered[places[inside]] == keys[inside]]
    return found, places[found]


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """The logistic function, in a form that cannot overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def connected_components(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of `size` nodes, the least node that the edges `left`-`right` connect it to."""
    roots = np.arange(size)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(jumped := roots[roots], roots):
            roots = jumped
        apart = roots[left] != roots[right]
        left = roots[left[apart]]
        right = roots[right[apart]]
    return roots
