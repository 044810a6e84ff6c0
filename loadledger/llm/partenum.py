"""Sets of word shingles and their PartEnum signatures.

The scheme is from Arasu, Ganti and Kaushik, "Efficient exact set-similarity joins" (2006). A
Jaccard threshold bounds the number of shingles in which two sets of one size band can differ. The
shingle domain is split into partitions, and each partition into parts. For every leave-one-out
subset of a partition's parts, a set gets one signature: the hash of its shingles in those parts.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from loadledger.llm.arrays import (
    change_mask,
    mix,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    row_sums,
    find_runs,
)
from loadledger.llm.words import split_words

# Maximum set size of each band; the limits grow by a factor of 1.5.
_BAND_LIMITS = np.unique(np.ceil(1.5 ** np.arange(54))).astype(np.int64)
_EXTRA_PARTITIONS = 8
_MATRIX_CELLS = 1 << 22


@dataclass(frozen=True)
class ShingleSets:
    """Sets of 64-bit shingle hashes, concatenated into one flat array."""

    hashes: np.ndarray
    sizes: np.ndarray

    def digests(self) -> np.ndarray:
        """Return a digest of two 64-bit words per set. Equal sets have equal digests."""
        return np.column_stack(
            [row_sums(h, self.sizes) for h in (self.hashes, mix(self.hashes))]
        )

    def intersections(self) -> np.ndarray:
        """Return the matrix of pairwise intersection sizes. Only off-diagonal entries are valid."""
        order = np.argsort(self.hashes)
        starts, counts = find_runs(self.hashes[order])
        starts = starts[counts > 1]
        counts = counts[counts > 1]
        rows = parent_indices(self.sizes)[order[concat_ranges(starts, counts)]]
        columns = parent_indices(counts)
        overlaps = np.zeros((len(self.sizes),) * 2, np.int64)
        width = max(1, min(len(counts), _MATRIX_CELLS // len(self.sizes)))
        for start, length in zip(*find_runs(columns // width)):
            incidence = np.zeros((len(self.sizes), width), np.float32)
            incidence[
                rows[start : start + length], columns[start : start + length] % width
            ] = 1
            overlaps += (incidence @ incidence.T).astype(np.int64)
        return overlaps


@dataclass(frozen=True)
class Signatures:
    """Signatures for a batch of sets, with one entry per set and band that could contain a match.

    Entry ``i`` belongs to set ``sets[i]`` in band ``bands[i]`` and has ``counts[i]`` of the
    ``keys``. Two similar sets share one of the first ``prefixes[i]`` keys in the band of the
    smaller set, under any ordering of the keys.
    """

    sets: np.ndarray
    bands: np.ndarray
    prefixes: np.ndarray
    counts: np.ndarray
    keys: np.ndarray


@dataclass(frozen=True)
class PartEnum:
    """Matches sets of ``shingle_words``-word shingles at a Jaccard threshold of ``percent``."""

    shingle_words: int = 5
    percent: int = 80
    parts: int = 3

    def shingle_sets(self, texts: pa.Array) -> ShingleSets:
        """Return the distinct shingles of each text.

        A text shorter than ``shingle_words`` is padded to one shingle; a blank text has none.
        """
        words = split_words(texts)
        padding = np.maximum(self.shingle_words - words.per_text, 0) * (
            words.per_text > 0
        )
        ends = np.repeat(lengths_to_offsets(words.per_text)[1:], padding)
        hashes = np.insert(words.vocabulary_hashes()[words.ids], ends, 1)
        lengths = words.per_text + padding
        counts = np.maximum(lengths - self.shingle_words + 1, 0)
        starts = concat_ranges(lengths_to_offsets(lengths)[:-1], counts)
        shingles = hashes[starts]
        for offset in range(1, self.shingle_words):
            shingles *= np.uint64(0x9E3779B97F4A7C15)
            shingles += hashes[offset:][starts]
        shingles = mix(shingles)
        for text_shingles in np.split(shingles, lengths_to_offsets(counts)[1:-1]):
            text_shingles.sort()
        distinct = change_mask(shingles, parent_indices(counts))
        return ShingleSets(shingles[distinct], row_sums(distinct, counts))

    def linked(self, overlaps: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Return a mask of the set pairs whose Jaccard similarity meets the threshold."""
        return 100 * overlaps >= self.percent * (sizes[:, None] + sizes - overlaps)

    def _max_difference(self, smaller_size: np.ndarray) -> np.ndarray:
        return smaller_size * (100 - self.percent) // self.percent

    def signatures(self, sets: ShingleSets) -> Signatures:
        """Compute signatures for each set that is large enough to match a non-identical set.

        One differing shingle changes at most ``parts - 1`` signatures, which gives the prefix
        length. Signatures of empty subsets would collide across unrelated sets, so they are dropped
        unless a set has too few others to fill its prefix.
        """
        min_bands = np.searchsorted(_BAND_LIMITS, -(-sets.sizes * self.percent // 100))
        n_bands = np.searchsorted(_BAND_LIMITS, sets.sizes) - min_bands + 1
        n_bands[self._max_difference(sets.sizes) == 0] = 0
        set_ids = parent_indices(n_bands)
        bands = concat_ranges(min_bands, n_bands)
        sizes = sets.sizes[set_ids]
        limits = _BAND_LIMITS[bands]

        n_buckets = self.parts * (self._max_difference(limits) + _EXTRA_PARTITIONS)
        hashes = sets.hashes[
            concat_ranges(lengths_to_offsets(sets.sizes)[set_ids], sizes)
        ]
        buckets = (hashes >> np.uint64(33)).view(np.int64) * np.repeat(
            n_buckets, sizes
        ) >> 31
        sums = np.zeros(n_buckets.sum(), np.uint64)
        np.add.at(
            sums, buckets + np.repeat(lengths_to_offsets(n_buckets)[:-1], sizes), hashes
        )
        partition_sums = sum(sums[part :: self.parts] for part in range(self.parts))
        subset_sums = np.repeat(partition_sums, self.parts) - sums

        prefixes = (self.parts - 1) * self._max_difference(
            np.minimum(sizes, limits)
        ) + 1
        keep_empty = row_sums(subset_sums != 0, n_buckets) < prefixes
        keep_mask = (subset_sums != 0) | np.repeat(keep_empty, n_buckets)
        keys = mix(
            (subset_sums + concat_ranges(bands << 40, n_buckets).view(np.uint64))[
                keep_mask
            ]
        )
        return Signatures(
            set_ids,
            bands,
            np.where(keep_empty, n_buckets, prefixes),
            row_sums(keep_mask, n_buckets),
            keys,
        )
