"""Re-Pair compression of one shard of token ids (Larsson and Moffat, 1999).

The original algorithm replaces the single most frequent pair and then recounts. Here, each round
replaces every pair that is more frequent than the two pairs it overlaps. This preserves precedence
at each position, and a few vectorised rounds do the work of thousands of sequential steps.
"""

from dataclasses import dataclass

import numpy as np

from loadledger.llm.arrays import (
    mix,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
    sort_keys,
)

# A rule stores two symbols and a length, so it only saves space if used at least four times.
_MIN_PAIR_COUNT = 4
_TOMBSTONE = -1


@dataclass(frozen=True)
class Grammar:
    """A compressed ``sequence`` of symbols and the production rules that expand it.

    Symbols below ``terminals`` are token ids. Nonterminal ``terminals + i`` produces ``left[i]``
    followed by ``right[i]``, and expands to ``lengths[i]`` token ids.
    """

    terminals: int
    left: np.ndarray
    right: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray

    def expand(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Decompress the ids in ``[start, stop)``, using lengths to skip out-of-range symbols."""
        symbol_lengths = np.concatenate(
            [np.ones(self.terminals, np.int64), self.lengths]
        )
        offsets = lengths_to_offsets(symbol_lengths.take(self.sequence))
        stop = offsets[-1] if stop is None else min(stop, offsets[-1])
        if stop <= start:
            return np.empty(0, np.uint32)
        first = np.searchsorted(offsets, start, "right") - 1
        last = np.searchsorted(offsets, stop)
        symbols = self.sequence[first:last]
        positions = offsets[first:last] - offsets[first]
        ids = np.empty(offsets[last] - offsets[first], np.uint32)
        left_lengths = symbol_lengths.take(self.left)
        while len(symbols):
            ids[positions] = symbols.astype(np.uint32)
            to_expand = np.flatnonzero(symbols >= self.terminals)
            rules = symbols.take(to_expand) - self.terminals
            positions = positions.take(to_expand)
            symbols = np.concatenate([self.left.take(rules), self.right.take(rules)])
            positions = np.concatenate(
                [positions, positions + left_lengths.take(rules)]
            )
        return ids[start - offsets[first] : stop - offsets[first]]


def _sorted_pairs(
    sequence: np.ndarray, mask: np.ndarray, n_symbols: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted, integer-encoded pairs starting where ``mask`` is true, and their positions."""
    pairs = np.multiply(sequence[:-1], n_symbols, dtype=np.int64)
    pairs += sequence[1:]
    position_bits = len(pairs).bit_length()
    n_excluded = len(pairs) - np.count_nonzero(mask)
    pairs[np.flatnonzero(~mask)] = -1
    if (n_symbols**2).bit_length() + position_bits > 63:
        positions = np.argsort(pairs)[n_excluded:]
        return pairs.take(positions), positions
    # Pack pair and position into one int64 and sort in place; copies would not fit the CPU cache.
    positions = np.arange(len(pairs), dtype=np.min_scalar_type(len(pairs)))
    pairs <<= position_bits
    pairs |= positions
    pairs.sort()
    np.bitwise_and(pairs, (1 << position_bits) - 1, out=positions, casting="unsafe")
    pairs >>= position_bits
    return pairs[n_excluded:], positions[n_excluded:]


def _pair_ranks(
    sequence: np.ndarray, eligible: np.ndarray, n_symbols: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rank the pairs that are frequent enough to become a rule.

    Return the pairs in ascending rank order, the rank at each position (0 if unranked), and the
    skipped positions. Pairs in a run of one symbol overlap, so every second one is skipped.
    """
    repeats = np.flatnonzero((sequence[:-1] == sequence[1:]) & eligible[:-1])
    skipped = repeats[
        concat_ranges(0, find_runs(repeats - np.arange(len(repeats)))[1]) % 2 == 1
    ]
    mask = eligible[:-1].copy()
    mask[skipped] = False
    pairs, positions = _sorted_pairs(sequence, mask, n_symbols)
    starts, counts = find_runs(pairs)
    frequent = np.flatnonzero(counts >= _MIN_PAIR_COUNT)
    pairs = pairs.take(starts.take(frequent))
    # Break ties by hash. Ordering by id would give an ascending sequence only one local maximum.
    order = np.argsort(mix(pairs))
    order = order.take(sort_keys(counts.take(frequent).take(order))[1])
    rank_by_pair = np.zeros(len(starts), np.min_scalar_type(len(order)))
    rank_by_pair[frequent.take(order)] = np.arange(1, len(order) + 1)
    ranks = np.zeros(len(sequence), rank_by_pair.dtype)
    ranks[positions] = np.repeat(rank_by_pair, counts)
    return pairs.take(order), ranks, skipped


def _select_replacements(
    ranks: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the positions to replace, the new rule index for each, and the rank of each rule."""
    is_peak = ranks[:-1] > ranks[1:]
    is_peak[1:] &= ranks[1:-1] > ranks[:-2]
    peaks = np.flatnonzero(is_peak)
    peak_ranks = ranks.take(peaks).astype(np.intp)
    frequent = np.bincount(peak_ranks) >= _MIN_PAIR_COUNT
    selected = np.flatnonzero(frequent.take(peak_ranks))
    return (
        peaks.take(selected),
        (frequent.cumsum() - 1).take(peak_ranks.take(selected)),
        np.flatnonzero(frequent),
    )


def compress(ids: np.ndarray) -> Grammar:
    """Losslessly compress ``ids`` into a grammar, until no pair is frequent enough for a rule.

    Replacements never increase the count of an infrequent pair, so its position is permanently
    marked ineligible. A symbol between two ineligible positions is excluded from later rounds.
    """
    n_terminals = int(ids.max(initial=0)) + 1
    compressed = ids.astype(np.min_scalar_type(-n_terminals - len(ids)))
    left = right = np.empty(0, np.int64)
    lengths = np.ones(n_terminals, np.int64)
    sequence = compressed.copy()
    source_idx = np.arange(len(compressed), dtype=compressed.dtype)
    eligible = source_idx < len(compressed) - 1
    while True:
        pairs, ranks, skipped = _pair_ranks(sequence, eligible, len(lengths))
        if not len(pairs):
            sequence = compressed.take(np.flatnonzero(compressed != _TOMBSTONE)).astype(
                np.int64
            )
            return Grammar(n_terminals, left, right, lengths[n_terminals:], sequence)
        # The top-ranked pair is replaced at all its positions, so the sequence always shrinks.
        positions, rules, rule_ranks = _select_replacements(ranks)
        new_left, new_right = np.divmod(pairs[rule_ranks - 1], len(lengths))
        sequence[1:][positions] = compressed[source_idx[1:].take(positions)] = (
            len(lengths) + rules
        )
        compressed[source_idx.take(positions)] = _TOMBSTONE
        left = np.append(left, new_left)
        right = np.append(right, new_right)
        lengths = np.append(lengths, lengths[new_left] + lengths[new_right])
        eligible = ranks > 0
        eligible[skipped] = eligible[skipped - 1]
        active = eligible.copy()
        active[1:] |= eligible[:-1]
        active[positions] = False
        active_idx = np.flatnonzero(active)
        sequence = sequence.take(active_idx)
        source_idx = source_idx.take(active_idx)
        eligible = eligible.take(active_idx)
