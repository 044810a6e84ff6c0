"""Suffix array over a single shard of words, with vectorized multi-pattern binary search."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from loadledger.llm.arrays import concat_ranges, find_runs, sort_keys


def sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Return suffix start positions in lexicographic order. The last symbol must be unique.

    Uses prefix doubling, re-sorting only the suffixes that are still tied.
    """
    size = len(symbols)
    order = np.arange(size)
    tied = np.arange(size)
    rank = symbols.astype(np.int64)
    base = max(size, int(symbols.max(initial=0)) + 1)
    prefix_length = 1
    while len(tied):
        suffixes = order[tied]
        keys, key_order = sort_keys(
            rank[suffixes] * base + rank.take(suffixes + prefix_length, mode="clip")
        )
        order[tied] = suffixes = suffixes[key_order]
        starts, lengths = find_runs(keys)
        rank[suffixes] = np.repeat(tied[starts], lengths)
        tied = tied[np.repeat(lengths > 1, lengths)]
        prefix_length *= 2
    return order


@dataclass(frozen=True)
class Matches:
    """Patterns whose first ``length`` symbols match, each with its suffix array range."""

    length: int
    patterns: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def only(self, selector: np.ndarray) -> "Matches":
        """Return the matches selected by a boolean mask or an index array."""
        return Matches(
            self.length,
            self.patterns[selector],
            self.low[selector],
            self.high[selector],
        )


class SuffixArray:
    """An index for finding all occurrences of a symbol sequence in a shard."""

    def __init__(self, symbols: np.ndarray):
        self.symbols = symbols
        self.order = sort_suffixes(symbols)

    def _first_not_below(self, matches: Matches, targets: np.ndarray) -> np.ndarray:
        low = matches.low.copy()
        high = matches.high.copy()
        active = np.arange(len(low))
        while len(active):
            mid = (low[active] + high[active]) // 2
            below_target = (
                self.symbols[self.order[mid] + matches.length] < targets[active]
            )
            low[active[below_target]] = mid[below_target] + 1
            high[active[~below_target]] = mid[~below_target]
            active = active[low[active] < high[active]]
        return low

    def search(self, query: np.ndarray) -> Iterator[Matches]:
        """Yield matches for all suffixes of ``query``, extending by one symbol until none match.

        Each pattern is identified by its start position in ``query``. Negative symbols never
        match, and ``query`` must end with one.
        """
        starts = np.flatnonzero(query >= 0)
        matches = Matches(
            0, starts, np.zeros_like(starts), np.full_like(starts, len(self.order))
        )
        while len(matches.patterns):
            targets = query[matches.patterns + matches.length]
            low, high = (
                self._first_not_below(matches, bound)
                for bound in (targets, targets + 1)
            )
            matches = Matches(matches.length + 1, matches.patterns, low, high).only(
                low < high
            )
            yield matches

    def places(self, matches: Matches) -> np.ndarray:
        """Return the start position in the shard of every occurrence, grouped by pattern."""
        return self.order[concat_ranges(matches.low, matches.high - matches.low)]
