"""Minimizer-anchored suffixes covering all sliding windows of texts, and their range partitioning.

A window's anchor is the position within it whose next ``lead`` bytes have the smallest hash (a
minimizer; Roberts et al., 2004). It depends only on the window's bytes, so identical windows have
the same anchor offset. Adjacent windows usually share an anchor, so one suffix and its surrounding
context can represent them all.
"""

from bisect import bisect_left
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from loadledger.llm.arrays import change_mask
from loadledger.llm.words import to_utf8_buffer

_CHUNK_BYTES = 1 << 15


class WindowKey(NamedTuple):
    """Global sort key for a window. The location fields break ties between identical windows."""

    lead: bytes
    offset: int
    content: bytes
    doc_id: int
    text_hash: int
    anchor: int


def anchor_prefix_bytes(window: int) -> int:
    """Return the prefix length used to select an anchor: a power of two near ``window / 6``."""
    return 1 << (max(window // 6, 1).bit_length() - 1)


def _minimizers(data: np.ndarray, window: int) -> np.ndarray:
    """Return each window's minimizer, packed as its hash (high bits) and position (low bits)."""
    hashes, span = data.astype(np.uint32), 1
    while span < anchor_prefix_bytes(window):
        hashes = (
            hashes[:-span] * np.uint32(pow(0x01000193, span, 1 << 32)) + hashes[span:]
        )
        span *= 2
    hashes = (hashes ^ hashes >> np.uint32(15)) * np.uint32(0x9E3779B1)
    minima = hashes.astype(np.int64) << 31 | np.arange(len(hashes))
    num_candidates = window - anchor_prefix_bytes(window) + 1
    span = 1
    while span < num_candidates:
        step = min(span, num_candidates - span)
        minima = np.minimum(minima[:-step], minima[step:])
        span = span + step
    return minima


class AnchoredSuffixes:
    """Suffixes at ``anchors``, each covering windows that start ``least`` to ``most`` bytes earlier."""

    def __init__(self, rows: pa.RecordBatch, window: int):
        self.window = window
        self.lead = anchor_prefix_bytes(window)
        self.data, offsets = to_utf8_buffer(rows["text"])
        byte_values = np.frombuffer(self.data, np.uint8)
        starts = [np.empty(0, np.int64)]
        minimizers = [np.empty(0, np.int64)]
        for chunk_start in range(0, len(byte_values) - window + 1, _CHUNK_BYTES):
            chunk_minimizers = _minimizers(
                byte_values[chunk_start : chunk_start + _CHUNK_BYTES + window - 1],
                window,
            )
            run_starts = np.flatnonzero(change_mask(chunk_minimizers))
            starts.append(chunk_start + run_starts)
            minimizers.append(chunk_start + chunk_minimizers[run_starts])
        starts = np.concatenate(starts)
        minimizers = np.concatenate(minimizers)
        starts = starts[change_mask(minimizers)]
        minimizers = minimizers[change_mask(minimizers)]

        start_limits = np.maximum(offsets[1:] - window + 1, offsets[:-1])
        bounds = np.unique(np.concatenate([starts, offsets, start_limits]))
        doc_idx = np.searchsorted(offsets, bounds[:-1], "right") - 1
        is_valid = bounds[:-1] < start_limits[doc_idx]
        first = bounds[:-1][is_valid]
        last = bounds[1:][is_valid] - 1
        doc_idx = doc_idx[is_valid]
        minimizers = minimizers[np.searchsorted(starts, first, "right") - 1]
        self.lead_hashes, self.anchors = np.divmod(minimizers, 1 << 31)
        self.least, self.most = self.anchors - last, self.anchors - first
        self.locations = np.column_stack(
            [
                rows["doc_id"].to_numpy()[doc_idx],
                rows["text_hash"].to_numpy()[doc_idx],
                self.anchors - offsets[doc_idx],
            ]
        )

    def contexts(
        self, suffixes: np.ndarray, min_offsets: np.ndarray, max_offsets: np.ndarray
    ) -> list[bytes]:
        """Return the bytes spanned by each suffix's windows within the given offset range."""
        starts = self.anchors[suffixes] - max_offsets
        ends = self.anchors[suffixes] - min_offsets + self.window
        return [
            self.data[start:end] for start, end in zip(starts.tolist(), ends.tolist())
        ]

    def key(self, suffix: int, offset: int) -> WindowKey:
        """Return the sort key for one window."""
        anchor = self.anchors[suffix]
        content = self.data[anchor - offset : anchor - offset + self.window]
        prefix = self.data[anchor : anchor + self.lead]
        return WindowKey(prefix, int(offset), content, *self.locations[suffix].tolist())

    def _split(
        self, suffix: int, splitters: list[WindowKey]
    ) -> Iterator[tuple[int, ...]]:
        min_offset = self.least[suffix]
        while min_offset <= (max_offset := self.most[suffix]):
            bucket = bisect_left(splitters, self.key(suffix, min_offset))
            if (
                bucket < len(splitters)
                and self.key(suffix, max_offset) > splitters[bucket]
            ):
                max_offset = splitters[bucket].offset
                max_offset -= self.key(suffix, max_offset) > splitters[bucket]
            yield suffix, bucket, min_offset, max_offset
            min_offset = max_offset + 1

    def route(self, suffixes: np.ndarray, splitters: list[WindowKey]) -> np.ndarray:
        """Range-partition suffixes, returning ``(suffix, bucket, min_offset, max_offset)`` rows.

        ``splitters[i]`` is the inclusive upper bound of bucket ``i``. A suffix is split only if a
        splitter has the same prefix, which spreads frequent passages across buckets to limit skew.
        """
        if not len(suffixes):
            return np.empty((0, 4), np.int64)
        prefixes = sliding_window_view(np.frombuffer(self.data, np.uint8), self.lead)
        prefixes = prefixes[self.anchors[suffixes]].view(f"S{self.lead}").ravel()
        bounds = np.array([splitter.lead for splitter in splitters], f"S{self.lead}")
        low, high = (
            np.searchsorted(bounds, prefixes, side) for side in ("left", "right")
        )
        unsplit = np.column_stack(
            [suffixes, low, self.least[suffixes], self.most[suffixes]]
        )
        parts = [
            part
            for suffix in suffixes[low < high]
            for part in self._split(suffix, splitters)
        ]
        return np.concatenate(
            [unsplit[low == high], np.array(parts, np.int64).reshape(-1, 4)]
        )
