"""Sort a bucket of suffixes and use the sorted order to detect repeated windows."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from loadledger.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    find_runs,
    sort_keys,
)


def multikey_quicksort(strings: np.ndarray) -> np.ndarray:
    """Return the indices that sort the rows of a byte matrix (Bentley and Sedgewick, 1997).

    Each range is three-way partitioned around a pivot on its next eight bytes, and only the equal
    partition advances to the following bytes. Each step is vectorized across all unsorted ranges.
    """
    padded = np.pad(strings, ((0, 0), (0, -strings.shape[1] % 8)))
    words = np.ascontiguousarray(padded).view(">u8").astype(np.uint64)
    rng = np.random.default_rng(0)
    order = np.arange(len(words))
    starts, lengths, depths = np.array([[0], [len(words)], [0]])
    while (unsorted := (lengths > 1) & (depths < words.shape[1])).any():
        starts = starts[unsorted]
        lengths = lengths[unsorted]
        depths = depths[unsorted]
        positions = concat_ranges(starts, lengths)
        range_ids = parent_indices(lengths)
        rows = order[positions]
        values = words[rows, depths[range_ids]]
        pivots = values[lengths_to_offsets(lengths)[:-1] + rng.integers(lengths)][
            range_ids
        ]
        partition_ids = 3 * range_ids + (values >= pivots) + (values > pivots)
        order[positions] = rows[sort_keys(partition_ids)[1]]
        sizes = np.bincount(partition_ids, minlength=3 * len(starts)).reshape(-1, 3)
        starts = (starts[:, None] + sizes.cumsum(axis=1) - sizes).ravel()
        lengths = sizes.ravel()
        depths = (depths[:, None] + [0, 1, 0]).ravel()
    return order


class _SortedStrings:
    """The sort ranks and longest common prefix (LCP) array of a collection of strings."""

    def __init__(self, strings: np.ndarray):
        order = multikey_quicksort(strings)
        sorted_strings = strings[order]
        mismatches = np.ones((len(strings), strings.shape[1] + 1), bool)
        np.not_equal(sorted_strings[1:], sorted_strings[:-1], out=mismatches[1:, :-1])
        self._common = mismatches.argmax(axis=1)
        self._place = np.argsort(order)

    def longest_match(self) -> np.ndarray:
        """Return the length of the longest prefix each string shares with any other."""
        return np.maximum(self._common, np.append(self._common[1:], 0))[self._place]

    def classes(self, length: int, indices: np.ndarray) -> np.ndarray:
        """Return group ids for the strings at ``indices``, grouping by ``length``-byte prefix."""
        return np.cumsum(self._common < length)[self._place[indices]]


def repeated_offsets(
    data: np.ndarray,
    anchors: np.ndarray,
    min_offsets: np.ndarray,
    max_offsets: np.ndarray,
    window: int,
    prefix_bytes: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices of suffixes with a repeated window, and their min and max repeat offsets.

    The suffix at ``anchors[i]`` in ``data`` represents the windows starting ``min_offsets[i]`` to
    ``max_offsets[i]`` bytes before it. Two windows at the same offset are equal if they match both
    forwards, from the anchor to the end of the window, and backwards, from ``prefix_bytes`` past
    the anchor to the start of the window.
    """
    windows = sliding_window_view(np.pad(data, window), window)
    forward_index = _SortedStrings(windows[window + anchors])
    min_offsets = np.maximum(min_offsets, window - forward_index.longest_match())
    candidates = np.flatnonzero(min_offsets <= max_offsets)
    min_offsets = min_offsets[candidates]
    max_offsets = max_offsets[candidates]
    backward_index = _SortedStrings(windows[anchors[candidates] + prefix_bytes, ::-1])
    min_repeat_offsets = np.full(len(candidates), window)
    max_repeat_offsets = np.full(len(candidates), -1)
    for offset in range(
        min_offsets.min(initial=window), max_offsets.max(initial=-1) + 1
    ):
        active = np.flatnonzero((min_offsets <= offset) & (offset <= max_offsets))
        forward_groups = forward_index.classes(window - offset, candidates[active])
        backward_groups = backward_index.classes(prefix_bytes + offset, active)
        keys, order = sort_keys(
            forward_groups * (len(candidates) + 1) + backward_groups
        )
        counts = find_runs(keys)[1]
        repeated = active[order[np.repeat(counts > 1, counts)]]
        min_repeat_offsets[repeated] = np.minimum(min_repeat_offsets[repeated], offset)
        max_repeat_offsets[repeated] = offset
    has_repeat = max_repeat_offsets >= 0
    return (
        candidates[has_repeat],
        min_repeat_offsets[has_repeat],
        max_repeat_offsets[has_repeat],
    )
