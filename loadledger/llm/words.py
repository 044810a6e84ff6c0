"""Vectorized tokenization of Arrow text columns, without a Python object per word."""

import ctypes
import sys
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from loadledger.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    find_runs,
    sort_keys,
)

WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())
CHUNK_BYTES = 2 << 20

_LOWER_CASE = bytes(range(256)).lower()


def release_memory() -> None:
    """Release unused memory held by the Arrow and libc allocators to the OS.

    Spark reuses Python workers across tasks, so they would otherwise stay at peak memory usage.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def chunks(
    batches: Iterable[pa.RecordBatch],
    chunk_bytes: int = CHUNK_BYTES,
    column: str = "text",
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into chunks with about ``chunk_bytes`` in ``column``.

    A task's working memory then scales with the chunk size or its longest text, not its row count.
    Unused memory is released to the OS after the last batch.
    """
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for start, length in zip(
            *find_runs(lengths_to_offsets(sizes)[:-1] // chunk_bytes)
        ):
            yield batch.slice(start, length)
    release_memory()


def even_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split rows like :func:`chunks`, but treat all input batches as a single batch."""

    def iter_chunk_slices() -> Iterator[tuple[int, pa.RecordBatch]]:
        base_offset = 0
        for batch in batches:
            offsets = base_offset + lengths_to_offsets(
                pc.binary_length(batch["text"]).fill_null(0).to_numpy()
            )
            chunk_ids = offsets[:-1] // chunk_bytes
            base_offset = offsets[-1]
            for start, length in zip(*find_runs(chunk_ids)):
                yield chunk_ids[start], batch.slice(start, length)

    for _, slices in groupby(iter_chunk_slices(), itemgetter(0)):
        yield pa.concat_batches([batch_slice for _, batch_slice in slices])
    release_memory()


def to_utf8_buffer(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of ``texts`` and their offsets, treating nulls as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset :][: len(texts) + 1]
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


@dataclass(frozen=True)
class Words:
    """Tokenized texts, dictionary-encoded as IDs into a local vocabulary."""

    ids: np.ndarray
    per_text: np.ndarray
    vocabulary: pa.Array

    @classmethod
    def between(cls, data: bytes, offsets: np.ndarray, per_text: np.ndarray) -> "Words":
        """Dictionary-encode the words in ``data`` delimited by consecutive ``offsets``."""
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
        words = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
        encoded = words.dictionary_encode()
        return cls(
            encoded.indices.to_numpy().astype(np.int64), per_text, encoded.dictionary
        )

    def vocabulary_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each vocabulary entry, stable across tasks."""
        hashes = map(
            xxhash.xxh3_64_intdigest, self.vocabulary.to_numpy(zero_copy_only=False)
        )
        return np.fromiter(hashes, np.uint64, len(self.vocabulary))

    def vocabulary_bytes(self) -> np.ndarray:
        """Return the byte length of each vocabulary entry."""
        return pc.binary_length(self.vocabulary).to_numpy()

    def counts(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return term frequencies as parallel arrays of text index, word ID and count."""
        vocab_size = max(len(self.vocabulary), 1)
        pair_keys, _ = sort_keys(parent_indices(self.per_text) * vocab_size + self.ids)
        starts, counts = find_runs(pair_keys)
        return *np.divmod(pair_keys[starts], vocab_size), counts


def split_words(texts: pa.Array, separators: bytes = WHITE_SPACE) -> Words:
    """Tokenize ``texts`` on ASCII ``separators`` and lowercase A-Z. Nulls yield no words."""
    data, offsets = to_utf8_buffer(texts)
    in_word = np.frombuffer(
        data.translate(bytes(b not in separators for b in range(256))), bool
    )
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[:-1] & in_word[1:]
    continues_word[offsets] = False
    word_starts = np.flatnonzero(in_word & ~continues_word[:-1])
    word_ends = np.flatnonzero(in_word & ~continues_word[1:])
    return Words.between(
        data.translate(_LOWER_CASE, separators),
        lengths_to_offsets(word_ends - word_starts + 1),
        np.diff(np.searchsorted(word_starts, offsets)),
    )
