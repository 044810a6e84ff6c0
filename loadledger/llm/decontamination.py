"""Detect benchmark contamination in a training corpus using suffix arrays.

Each task splits its documents into shards, builds a word-level suffix array per shard, and
binary-searches it for every suffix of every benchmark item. No text is shuffled. The benchmark is
split into blocks by size and broadcast, and the corpus is scanned once per block.

Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased. A null text has no
words, in either table. Rows with the same ``doc_id`` and text count as one document, and a null id
is treated like any other id. An item with a null id still matches but is omitted from ``item_ids``.
A text is never split across shards, regardless of its length. Ties for the longest match go to the
earliest in the document. Other columns are ignored, and an empty corpus gives an empty result.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    array_sort,
    coalesce,
    col,
    collect_set,
    flatten,
    greatest,
    lit,
    min_by,
    octet_length,
    struct,
    when,
)

from loadledger.llm.arrays import (
    change_mask,
    merge_spans,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    to_lists,
)
from loadledger.llm.frames import (
    BroadcastValue,
    hash_bucket,
    join_doc_results,
    select_hashed_texts,
)
from loadledger.llm.suffix_array import Matches, SuffixArray
from loadledger.llm.words import (
    CHUNK_BYTES,
    NOT_ALPHANUMERIC,
    Words,
    chunks,
    split_words,
)

_BYTES_PER_ITEM = 32
_HITS_SCHEMA = (
    "doc_id long, text_hash long, n_words long, spans array<struct<start: long, end: long>>, "
    "item_ids array<string>, "
    "longest_match struct<n_words: long, doc_word: long, item_id: string, item_word: long>"
)
_LONGEST_MATCH_SCHEMA = (
    "item_id string, n_words long, item_word long, doc_id long, doc_word long"
)


@dataclass(frozen=True)
class ContaminationRule:
    """Contamination thresholds and memory limits for the search.

    A window is ``window_words`` consecutive words of an item, or all words of a shorter item. A
    document is contaminated if matching windows cover at least ``min_percent`` of its words, and at
    least one word. ``shard_bytes`` and ``block_bytes`` limit task memory and never affect results.
    """

    window_words: int = 13
    min_percent: int = 5
    shard_bytes: int = CHUNK_BYTES
    block_bytes: int = 8 << 20


class _ConcatenatedTexts:
    """Texts concatenated into one symbol array, each followed by a sentinel that ends any match."""

    def __init__(
        self, ids: np.ndarray, word_counts: np.ndarray, sentinels: np.ndarray | int
    ):
        self.per_text = word_counts
        self.symbols = np.insert(ids, lengths_to_offsets(word_counts)[1:], sentinels)
        self.text_at = parent_indices(word_counts + 1)
        self._starts = lengths_to_offsets(word_counts + 1)

    def word_at(self, positions: np.ndarray) -> np.ndarray:
        return positions - self._starts[self.text_at[positions]]


class _Shard:
    """A document batch, its suffix array, and a block of items mapped to the same vocabulary."""

    def __init__(self, rows: pa.RecordBatch, item_ids: pa.Array, item_words: Words):
        words = split_words(rows["text"], NOT_ALPHANUMERIC)
        vocab_map = (
            pc.index_in(item_words.vocabulary, words.vocabulary)
            .fill_null(-1)
            .to_numpy()
        )
        self.rows, self.item_ids = rows, item_ids
        self.docs = _ConcatenatedTexts(
            words.ids, words.per_text, len(words.vocabulary) + np.arange(len(rows))
        )
        self.items = _ConcatenatedTexts(
            vocab_map[item_words.ids], item_words.per_text, -1
        )
        self.array = SuffixArray(self.docs.symbols)

    def search(self) -> Iterator[Matches]:
        return self.array.search(self.items.symbols)

    def doc_item_pairs(self, windows: Matches) -> np.ndarray:
        """Return document-item pairs that share a window, as ``doc_idx * n_items + item_idx``."""
        n_docs = len(self.rows)
        n_items = len(self.item_ids)
        _, first_idx, ngram_idx = np.unique(
            windows.low, return_index=True, return_inverse=True
        )
        distinct = windows.only(first_idx)
        doc_idx = self.docs.text_at[self.array.places(distinct)]
        ngram_docs = np.unique(
            parent_indices(distinct.high - distinct.low) * n_docs + doc_idx
        )
        counts = np.bincount(ngram_docs // n_docs, minlength=len(first_idx))
        ngram_items = np.unique(
            ngram_idx * n_items + self.items.text_at[windows.patterns]
        )
        ngram_idx, item_idx = np.divmod(ngram_items, n_items)
        doc_idx = (
            ngram_docs[
                concat_ranges(lengths_to_offsets(counts)[ngram_idx], counts[ngram_idx])
            ]
            % n_docs
        )
        return np.unique(doc_idx * n_items + np.repeat(item_idx, counts[ngram_idx]))


def _longest_match_starts(texts: _ConcatenatedTexts, lengths: np.ndarray) -> np.ndarray:
    """Return the start position of the earliest longest match in each text that has a match."""
    positions = np.flatnonzero(lengths)
    positions = positions[np.lexsort((-lengths[positions], texts.text_at[positions]))]
    return positions[change_mask(texts.text_at[positions])]


def _document_hits(shard: _Shard, window_words: int) -> pa.RecordBatch:
    docs = shard.docs
    items = shard.items
    n_docs = len(shard.rows)
    window_sizes = np.minimum(items.per_text, window_words)[items.text_at]
    length_at, pattern_at = np.zeros((2, len(docs.symbols)), np.int64)
    pairs = [np.empty(0, np.int64)]
    for matches in shard.search():
        if matches.length <= window_words:
            windows = matches.only(window_sizes[matches.patterns] == matches.length)
            pairs.append(shard.doc_item_pairs(windows))
        hits = matches.only(window_sizes[matches.patterns] <= matches.length)
        hits = hits.only(np.unique(hits.low, return_index=True)[1])
        positions = shard.array.places(hits)
        length_at[positions] = hits.length
        pattern_at[positions] = np.repeat(hits.patterns, hits.high - hits.low)

    starts = np.flatnonzero(length_at)
    starts, ends = merge_spans(starts, starts + length_at[starts])
    spans = pa.StructArray.from_arrays(
        [docs.word_at(starts), docs.word_at(ends)], ["start", "end"]
    )
    doc_idx, item_idx = np.divmod(
        np.unique(np.concatenate(pairs)), max(len(shard.item_ids), 1)
    )
    longest_starts = _longest_match_starts(docs, length_at)
    longest = pa.record_batch(
        {
            "n_words": length_at[longest_starts],
            "doc_word": docs.word_at(longest_starts),
            "item_id": shard.item_ids.take(items.text_at[pattern_at[longest_starts]]),
            "item_word": items.word_at(pattern_at[longest_starts]),
        }
    ).to_struct_array()
    longest_idx_by_doc = pc.index_in(
        np.arange(n_docs), pa.array(docs.text_at[longest_starts])
    )
    return pa.record_batch(
        {
            "doc_id": shard.rows["doc_id"],
            "text_hash": shard.rows["text_hash"],
            "n_words": docs.per_text,
            "spans": to_lists(
                spans, np.bincount(docs.text_at[starts], minlength=n_docs)
            ),
            "item_ids": to_lists(
                shard.item_ids.take(item_idx), np.bincount(doc_idx, minlength=n_docs)
            ),
            "longest_match": longest.take(longest_idx_by_doc),
        }
    )


def _item_matches(shard: _Shard) -> pa.RecordBatch:
    length_at, doc_position_at = np.zeros((2, len(shard.items.symbols)), np.int64)
    for matches in shard.search():
        length_at[matches.patterns] = matches.length
        doc_position_at[matches.patterns] = shard.array.order[matches.low]
    starts = _longest_match_starts(shard.items, length_at)
    return pa.record_batch(
        {
            "item_id": shard.item_ids.take(shard.items.text_at[starts]),
            "n_words": length_at[starts],
            "item_word": shard.items.word_at(starts),
            "doc_id": shard.rows["doc_id"].take(
                shard.docs.text_at[doc_position_at[starts]]
            ),
            "doc_word": shard.docs.word_at(doc_position_at[starts]),
        }
    )


def _item_blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[BroadcastValue]:
    items = benchmark.select(col("item_id").cast("string"), "text").distinct()
    item_bytes = coalesce(octet_length("text"), lit(0)) + _BYTES_PER_ITEM
    n_blocks = math.ceil((items.agg(F.sum(item_bytes)).first()[0] or 1) / block_bytes)
    keyed_items = items.withColumn("item", struct("item_id", "text"))
    for block in range(n_blocks):
        rows = (
            keyed_items.filter(hash_bucket("item", n_blocks) == block)
            .drop("item")
            .toArrow()
        )
        rows = rows.sort_by([("item_id", "ascending"), ("text", "ascending")])
        words = split_words(rows["text"].combine_chunks(), NOT_ALPHANUMERIC)
        yield BroadcastValue(
            benchmark.sparkSession, (rows["item_id"].combine_chunks(), words)
        )


def _search_shards(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule,
    process_shard: Callable[[_Shard], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    def search_block(block: BroadcastValue) -> DataFrame:
        def search_suffix_arrays(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for rows in chunks(batches, rule.shard_bytes):
                yield process_shard(_Shard(rows, *block.value))

        return select_hashed_texts(docs).mapInArrow(search_suffix_arrays, schema)

    return reduce(
        DataFrame.union, map(search_block, _item_blocks(benchmark, rule.block_bytes))
    )


def _covered_length(spans: Column) -> Column:
    """Count the distinct positions covered by sorted, possibly overlapping spans."""

    def add_span(acc: Column, span: Column) -> Column:
        max_end = greatest(acc["reach"], span["end"])
        added_length = max_end - greatest(acc["reach"], span["start"])
        return struct(
            (acc["total"] + added_length).alias("total"), max_end.alias("reach")
        )

    zero = lit(0).cast("bigint")
    return aggregate(spans, struct(zero.alias("total"), zero.alias("reach")), add_span)[
        "total"
    ]


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Return one row per document with its overlap with ``benchmark`` (``item_id``, ``text``).

    ``spans`` are the word ranges that match a window from one of ``item_ids``, and cover ``n_hit``
    of the document's ``n_words``. ``longest_match`` gives the length of the longest such exact
    match and its zero-based word offsets in the document and the item. An empty benchmark produces
    no hits.
    """
    find_hits = partial(_document_hits, window_words=rule.window_words)
    longest = col("longest_match")
    longest_first = when(longest.isNotNull(), struct(-longest["n_words"], longest))
    item_ids = array_compact(flatten(collect_set("item_ids")))
    n_hit = col("n_hit")
    return (
        _search_shards(docs, benchmark, rule, find_hits, _HITS_SCHEMA)
        .groupBy("doc_id", "text_hash", "n_words")
        .agg(
            array_sort(flatten(collect_set("spans"))).alias("spans"),
            array_sort(array_distinct(item_ids)).alias("item_ids"),
            min_by(longest, longest_first).alias("longest_match"),
        )
        .withColumn("n_hit", _covered_length(col("spans")))
        .withColumn(
            "contaminated",
            (n_hit > 0) & (100 * n_hit >= rule.min_percent * col("n_words")),
        )
    )


def longest_matches(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Return each item's longest exact word match in the corpus and one location where it occurs.

    There is no minimum match length. Items that share no words with the corpus are omitted.
    """
    match = struct("n_words", "item_word", "doc_id", "doc_word")
    matches = _search_shards(
        docs, benchmark, rule, _item_matches, _LONGEST_MATCH_SCHEMA
    )
    return (
        matches.groupBy("item_id")
        .agg(F.max(match).alias("match"))
        .select("item_id", "match.*")
    )


def remove_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Return the uncontaminated rows of ``docs``, preserving all columns."""
    contaminated = find_contamination(docs, benchmark, rule).filter("contaminated")
    return join_doc_results(
        docs, contaminated.select("doc_id", "text_hash"), "left_anti"
    )
