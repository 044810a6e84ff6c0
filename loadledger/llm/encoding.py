"""Encode texts as token ids with a ``tokenizers`` file, caching words to avoid re-encoding."""

import codecs
import json
from collections.abc import Callable
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from loadledger.llm.arrays import mix, concat_ranges, row_sums
from loadledger.llm.words import Words, to_utf8_buffer

_MEMO_IDS = 4_000_000
_MEMO_SLOTS = 1 << 23
_PIECES_PER_CALL = 1_000
_WORDS_PER_MERGE = 50
# Latin letters with an optional leading space, which the byte-level pre-tokenizer never splits.
_PLAIN_WORD = r"\A ?[A-Za-zÀ-ÖØ-öø-ɏ]+\z"
# A byte-level vocabulary maps visible Latin-1 bytes to themselves and the rest to U+0100 onwards.
_INVISIBLE = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_SYMBOLS = "".join(
    chr(0x100 + _INVISIBLE.index(b) if b in _INVISIBLE else b) for b in range(256)
)
_NUL_SYMBOL = _SYMBOLS[0]
_WHOLE_WORD_OPTIONS = (
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)


def _safe_split_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of byte offsets where the byte-level pre-tokenizer is guaranteed to split.

    It splits between a Latin-1 letter and a non-letter ASCII character, before a space or line feed
    that follows visible ASCII, and after such a line feed if a letter comes next.
    """
    ascii_letter = ((data | 0x20) - np.uint8(ord("a"))) < 26
    accent_lead = data == 0xC3
    ends_letter = ascii_letter.copy()
    # The multiplication and division signs are the only non-letters with UTF-8 lead byte 0xC3.
    ends_letter[1:] |= accent_lead[:-1] & ((data[1:] | 0x20) != 0xB7)
    after_visible = (data[:-1] - np.uint8(0x21)) < 0x5E
    line_end = after_visible & (data[1:] == 0x0A)
    splits = np.zeros(len(data) + 1, bool)
    splits[1:-1] = ends_letter[:-1] & ~ascii_letter[1:] & (data[1:] < 0x80)
    splits[1:-1] |= after_visible & (data[1:] == 0x20) | line_end
    splits[2:-1] |= line_end[:-1] & (ascii_letter | accent_lead)[2:]
    return splits


def _hash_slots(pieces: pa.Array) -> np.ndarray:
    """Return each piece's slot in the cache's hash table, hashing eight bytes at a time."""
    data, offsets = to_utf8_buffer(pieces)
    uint64_view = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=1)
    block_counts = (np.diff(offsets) + 7) // 8
    block_idx = concat_ranges(0, block_counts)
    remaining = np.repeat(np.diff(offsets), block_counts) - 8 * block_idx
    values = uint64_view[np.repeat(offsets[1:], block_counts) - remaining]
    values <<= (8 * np.maximum(8 - remaining, 0)).view(np.uint64)
    hashes = row_sums(mix(values + block_idx.view(np.uint64)), block_counts)
    return (hashes % np.uint64(_MEMO_SLOTS)).view(np.int64)


def _write_to_buffer(buffer: np.ndarray, start: int, values: np.ndarray) -> np.ndarray:
    """Write ``values`` at ``start`` and return the buffer, reallocating only if it is too small."""
    end = start + len(values)
    if end > len(buffer):
        buffer = np.pad(buffer, (0, end + end // 4 - len(buffer)))
    buffer[start:end] = values
    return buffer


class _TokenCache:
    """Cache of token ids by text piece. Lookups compare bytes to detect hash collisions."""

    def __init__(self):
        self._slots = np.zeros(_MEMO_SLOTS, np.int32)
        self._kept = 1
        self._bytes = np.empty(0, np.uint8)
        self._byte_offsets = np.zeros(2, np.int64)
        self.ids = np.empty(0, np.uint32)
        self.offsets = np.zeros(2, np.int32)

    def numbers(self, words: Words, encode: Callable) -> np.ndarray:
        """Return the cache index of each vocabulary entry, encoding any cache misses.

        The token ids for index ``i`` are ``ids[offsets[i]:offsets[i + 1]]``. A full cache retains
        its earliest pieces, which include the frequent ones.
        """
        n_cached = self._kept
        slots = _hash_slots(words.vocabulary)
        buffers = [None, pa.py_buffer(self._byte_offsets), pa.py_buffer(self._bytes)]
        cached_pieces = pa.Array.from_buffers(pa.large_binary(), n_cached, buffers)
        indices = self._slots.take(slots).astype(np.intp)
        misses = np.flatnonzero(
            pc.not_equal(cached_pieces.take(indices), words.vocabulary)
        )
        order, ids, counts = encode(words.vocabulary.take(misses))
        misses = misses[order]
        insertable = misses[indices[misses] == 0]
        indices[misses] = n_cached + np.arange(len(misses))
        self._add(words.vocabulary.take(misses), ids, counts)
        insertable = insertable[indices[insertable] < self._kept]
        self._slots[slots[insertable]] = indices[insertable]
        return indices

    def _add(self, pieces: pa.Array, ids: np.ndarray, counts: np.ndarray) -> None:
        """Append pieces to the cache. Entries over capacity are valid only until the next call."""
        n_cached, (data, offsets) = self._kept, to_utf8_buffer(pieces)
        id_end = int(self.offsets[n_cached])
        byte_end = int(self._byte_offsets[n_cached])
        ends = id_end + counts.cumsum()
        self._bytes = _write_to_buffer(
            self._bytes, byte_end, np.frombuffer(data, np.uint8)
        )
        self._byte_offsets = _write_to_buffer(
            self._byte_offsets, n_cached, byte_end + offsets
        )
        self.ids = _write_to_buffer(self.ids, id_end, ids)
        self.offsets = _write_to_buffer(self.offsets, n_cached + 1, ends)
        self._kept += int(np.count_nonzero(ends <= _MEMO_IDS))


class Encoder:
    """Caching encoder that matches the ids of ``Tokenizer.encode(text, add_special_tokens=False)``.

    A byte-level tokenizer encodes each word independently, so texts are split at word boundaries
    and only uncached pieces are passed to the library. Texts are left unsplit for other tokenizers,
    or if they contain an added token. Truncation and padding are disabled.
    """

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json
        config = json.loads(tokenizer_json)
        pre_tokenizer = config["pre_tokenizer"] or {}
        model = config["model"]
        self._added_tokens = [token["content"] for token in config["added_tokens"]]
        self._encodes_words_alone = (
            config["normalizer"] is None
            and (pre_tokenizer.get("type"), model.get("type")) == ("ByteLevel", "BPE")
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
            and not any(model.get(option) for option in _WHOLE_WORD_OPTIONS)
            and [token for token in model["vocab"] if _NUL_SYMBOL in token]
            == [_NUL_SYMBOL]
        )

    @cached_property
    def _memo(self) -> _TokenCache:
        return _TokenCache()

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _merger(self) -> Tokenizer:
        """A BPE-only tokenizer for words already split and mapped to byte-level symbols."""
        return Tokenizer(self._tokenizer.model)

    def _pieces(self, texts: pa.Array) -> Words:
        data, offsets = to_utf8_buffer(texts)
        splits = (
            _safe_split_mask(np.frombuffer(data, np.uint8)) & self._encodes_words_alone
        )
        for token in self._added_tokens:
            if token.encode() in data:
                for row in np.flatnonzero(
                    pc.match_substring(texts, token).fill_null(False)
                ):
                    splits[offsets[row] : offsets[row + 1]] = False
        splits[offsets] = True
        splits = np.flatnonzero(splits)
        return Words.between(data, splits, np.diff(np.searchsorted(splits, offsets)))

    def _encode_any(self, pieces: np.ndarray) -> tuple[list[int], np.ndarray]:
        texts = [piece.decode() for piece in pieces]
        encoding = self._tokenizer.encode(
            texts, is_pretokenized=True, add_special_tokens=False
        )
        return encoding.ids, np.bincount(
            np.array(encoding.word_ids, int), minlength=len(pieces)
        )

    def _encode_plain_words(self, pieces: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Encode words in batches, delimited by NUL bytes, which BPE never merges."""
        starts = range(0, len(pieces), _WORDS_PER_MERGE)
        batches = (
            b"\0".join([*pieces[start : start + _WORDS_PER_MERGE], b""])
            for start in starts
        )
        ids = []
        for batch in batches:
            symbols, _ = codecs.charmap_decode(batch, "strict", _SYMBOLS)
            ids += self._merger.encode_batch_fast([symbols], add_special_tokens=False)[
                0
            ].ids
        ids = np.fromiter(ids, np.uint32, len(ids))
        is_nul = ids == self._merger.token_to_id(_NUL_SYMBOL)
        return ids[~is_nul], np.diff(np.flatnonzero(is_nul), prepend=-1) - 1

    def _encode_new(
        self, pieces: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Encode uncached pieces and return their encoding order, token ids and token counts."""
        texts = pieces.cast(pa.large_string())
        plain = (
            np.array(pc.match_substring_regex(texts, _PLAIN_WORD))
            & self._encodes_words_alone
        )
        for token in filter(lambda token: token.strip().isalpha(), self._added_tokens):
            plain &= ~np.array(pc.match_substring(texts, token))
        pieces = pieces.to_numpy(zero_copy_only=False)
        groups = (self._encode_plain_words, pieces[plain]), (
            self._encode_any,
            pieces[~plain],
        )
        ids = [np.empty(0, np.uint32)]
        counts = [np.empty(0, np.int64)]
        for encode, group in groups:
            for start in range(0, len(group), _PIECES_PER_CALL):
                batch_ids, batch_counts = encode(
                    group[start : start + _PIECES_PER_CALL]
                )
                ids.append(np.asarray(batch_ids, np.uint32))
                counts.append(batch_counts)
        return (
            np.argsort(~plain, kind="stable"),
            np.concatenate(ids),
            np.concatenate(counts),
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        words = self._pieces(texts)
        cache_indices = self._memo.numbers(words, self._encode_new)
        ids, offsets = self._memo.ids, self._memo.offsets
        starts = offsets.take(cache_indices)
        ids_per_word = (
            (offsets[1:].take(cache_indices) - starts).astype(np.int64).take(words.ids)
        )
        positions = concat_ranges(starts.take(words.ids), ids_per_word)
        return ids.take(positions), row_sums(ids_per_word, words.per_text)
