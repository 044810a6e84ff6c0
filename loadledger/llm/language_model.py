"""Train a maximum-entropy language model on a corpus and score documents with it.

Text is tokenized on ASCII whitespace, with A-Z lowercased and one end token appended per text.
Contexts are built from the words themselves, and each word has its own output symbol. If the
vocabulary exceeds the memory limit in :class:`TrainingConfig`, the rarest words are hashed into
shared symbols by prefix and suffix, and split each symbol's probability by their exact counts.
The model therefore covers the whole vocabulary, plus one unseen word per shared symbol.

A null text is treated as empty and has only the end token. All rows are counted, including
duplicates and null ids. Words are identified by 64-bit hashes, which also break ties between equal
counts. Texts are never truncated, other columns are ignored, and empty input gives empty output.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, log10, monotonically_increasing_id

from loadledger.llm.arrays import mix, lengths_to_offsets, row_sums, to_lists
from loadledger.llm.exchange import PAYLOAD_SCHEMA, for_each_bucket
from loadledger.llm.frames import (
    BroadcastValue,
    hash_bucket,
    small_batches,
    select_hashed_texts,
    work_tables,
)
from loadledger.llm.maxent import ClassTree, Learner, MaxEnt, Scorer
from loadledger.llm.words import even_chunks, split_words, to_utf8_buffer
from loadledger.scratch import checkpoint

SMOOTHING = 0.1

_END = xxhash.xxh3_64_intdigest(b"")
_COUNTING_BYTES = 8 << 20
_WEIGHT_BLOCKS = 16
_SCORED = (
    "doc_id long, n_tokens long, n_common long, count_score double, context_score double, "
    "rare_words array<long>"
)


@dataclass(frozen=True)
class TrainingConfig:
    """Model dimensions and training hyperparameters.

    Each of the ``rounds`` uses a disjoint shard of the corpus, so every token is trained on once.
    Tasks start from the same weights and their updates are averaged. Each runs gradient descent on
    about ``tokens_per_task`` tokens, or more if needed to stay within ``max_tasks`` tasks.

    Model size grows with the vocabulary. Up to ``broadcast_words`` of the most frequent words get
    their own symbols and are broadcast with their counts; the rest are looked up with a join. Each
    context gets one weight row per distinct word, with a minimum of ``rows_per_context``. The total
    size of the weights is capped at ``max_weight_bytes``.
    """

    contexts: tuple[tuple[int, ...], ...] = ((1,), (1, 2), (2,), (3,))
    width: int = 32
    rows_per_context: int = 36_000
    rounds: int = 3
    rate: float = 0.25
    tokens_per_task: int = 2_000_000
    max_tasks: int = 2_000
    broadcast_words: int = 1 << 21
    max_weight_bytes: int = 64 << 20


class _Tokens:
    """A batch of tokenized texts, dictionary-encoded as indices into the distinct ``words``."""

    def __init__(self, texts: pa.Array):
        words = split_words(texts)
        data, offsets = to_utf8_buffer(words.vocabulary)
        # The end token is encoded as a single null byte.
        self._data = np.frombuffer(data + b"\0", np.uint8)
        self._offsets = np.append(offsets, len(self._data))
        self.words = np.append(words.vocabulary_hashes(), np.uint64(_END)).view(
            np.int64
        )
        self.ids = np.insert(
            words.ids, lengths_to_offsets(words.per_text)[1:], len(words.vocabulary)
        )
        self.per_text = words.per_text + 1

    def shapes(self, indices: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Encode the first two bytes and the last byte of each word at ``indices`` as a key."""
        first = self._offsets[:-1][indices]
        last = self._offsets[1:][indices] - 1
        shapes = (
            self._data[first].astype(np.int64) << 8
            | self._data[np.minimum(first + 1, last)]
        )
        shapes = shapes << 8 | self._data[last]
        # The high bits sort words by spelling; the low bits are a hash for uniform bucketing.
        return shapes << 24 | (mix(shapes) >> np.uint64(40)).view(np.int64)


@dataclass(frozen=True)
class _CommonWords:
    """Frequent words by descending count. Each has its own symbol; shared symbols come last."""

    words: pd.Index
    counts: np.ndarray
    shared_symbols: int

    def symbols(self, tokens: _Tokens) -> np.ndarray:
        """Return the symbol id of each distinct word."""
        symbols = self.words.get_indexer(tokens.words)
        rare_indices = np.flatnonzero(symbols < 0)
        symbols[rare_indices] = (
            len(self.words) + tokens.shapes(rare_indices) % self.shared_symbols
        )
        return symbols


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. ``vocabulary`` holds the ``count`` of each ``word`` and stays distributed."""

    vocabulary: DataFrame
    train_tokens: int
    distinct_tokens: int
    common: _CommonWords
    maxent: MaxEnt


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in even_chunks(batches, _COUNTING_BYTES):
        tokens = _Tokens(batch["text"])
        counts = np.bincount(tokens.ids)
        yield pa.record_batch(
            {"word": tokens.words, "shape": tokens.shapes(), "count": counts}
        )


def _untrained(texts: DataFrame, training: TrainingConfig) -> LanguageModel:
    partial_counts = texts.select("text").mapInArrow(
        _count_words, "word long, shape long, count long"
    )
    word_counts = partial_counts.groupBy("word", "shape").agg(
        F.sum("count").alias("count")
    )
    with small_batches(texts.sparkSession):
        vocabulary = checkpoint(word_counts)
    total_tokens = vocab_size = rare_threshold = 0
    count_histogram = vocabulary.groupBy("count").agg(F.count("*")).collect()
    for count, n_words in sorted(count_histogram, reverse=True):
        total_tokens = total_tokens + count * n_words
        vocab_size = vocab_size + n_words
        if vocab_size > training.broadcast_words:
            rare_threshold = max(rare_threshold, count)
    frequent_words = vocabulary.where(col("count") > rare_threshold).toArrow()
    frequent_words = frequent_words.sort_by(
        [("count", "descending"), ("word", "ascending")]
    )
    counts = frequent_words["count"].to_numpy()
    n_shared_symbols = training.width**2

    mass = np.append(counts, np.zeros(n_shared_symbols)) + SMOOTHING
    rare_words = vocabulary.where(col("count") <= rare_threshold)
    by_symbol = rare_words.groupBy(len(counts) + col("shape") % n_shared_symbols)
    for symbol, count, n_words in by_symbol.agg(F.sum("count"), F.count("*")).collect():
        mass[symbol] += count + SMOOTHING * n_words
    classes = ClassTree(
        mass,
        np.pad(frequent_words["shape"].to_numpy(), (0, n_shared_symbols)),
        training.width,
    )
    n_rows = len(training.contexts) * max(vocab_size, training.rows_per_context)
    n_rows = min(
        n_rows, training.max_weight_bytes // (training.width * np.float32().itemsize)
    )
    weights = np.zeros((n_rows, training.width), np.float32)
    common = _CommonWords(
        pd.Index(frequent_words["word"].to_numpy()), counts, n_shared_symbols
    )
    maxent = MaxEnt(training.contexts, mass.astype(np.float32), weights, classes)
    return LanguageModel(vocabulary, total_tokens, vocab_size, common, maxent)


def _mean_update(block: int, payloads: Iterator[bytes]) -> pa.RecordBatch:
    # A lookup table is faster than casting each float16 value.
    float16_lookup = np.arange(1 << 16, dtype=np.uint16).view(np.float16)
    float16_lookup = np.where(np.isnan(float16_lookup), np.nan, float16_lookup).astype(
        np.float64
    )
    weighted_sum, total_tokens = 0, 0
    for payload in payloads:
        n_tokens = int.from_bytes(payload[:8], "little")
        weighted_sum += (n_tokens * float16_lookup).take(
            np.frombuffer(payload, np.uint16, offset=8)
        )
        total_tokens += n_tokens
    update = (weighted_sum / total_tokens).astype(np.float16).tobytes()
    return pa.record_batch({"block": [block], "update": [update]})


def _train_round(
    texts: DataFrame,
    model_broadcast: BroadcastValue[tuple[_CommonWords, Learner]],
    weights: np.ndarray,
    learning_rate: float,
) -> None:
    """Train on each partition of ``texts`` and add the mean update to ``weights`` in place."""
    weights_broadcast = BroadcastValue(texts.sparkSession, weights)

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, base_learner = model_broadcast.value
        learner = base_learner.start_from(weights_broadcast.value)
        feature_counts = np.zeros(len(learner.weights), np.float32)
        n_tokens = 0
        for batch in even_chunks(batches):
            tokens = _Tokens(batch["text"])
            symbols = common.symbols(tokens)[tokens.ids]
            learner.learn(
                learner.features(tokens.words[tokens.ids], tokens.per_text),
                symbols,
                feature_counts,
                learning_rate,
            )
            n_tokens += len(symbols)
        if n_tokens:
            learner.weights -= weights_broadcast.value
            for block_index, block in enumerate(
                np.array_split(learner.weights, _WEIGHT_BLOCKS)
            ):
                payload = (
                    n_tokens.to_bytes(8, "little") + block.astype(np.float16).tobytes()
                )
                yield pa.record_batch(
                    {"bucket": np.array([block_index], np.int32), "parcel": [payload]}
                )

    # Workers evict broadcasts that a task does not reference, so capture them to avoid a reload.
    def average_updates(
        block: int,
        payloads: Iterator[bytes],
        _broadcasts=(model_broadcast, weights_broadcast),
    ) -> pa.RecordBatch:
        return _mean_update(block, payloads)

    partition_updates = texts.select("text").mapInArrow(train_partition, PAYLOAD_SCHEMA)
    updates = for_each_bucket(
        partition_updates, _WEIGHT_BLOCKS, average_updates, "block long, update binary"
    )
    blocks = np.array_split(weights, _WEIGHT_BLOCKS)
    with small_batches(texts.sparkSession), work_tables(texts.sparkSession) as store:
        updates = store(updates)
        weights_broadcast.release()
        # Collecting all blocks at once would keep several extra copies of the weights in memory.
        for block, update in updates.toLocalIterator():
            blocks[block] += np.frombuffer(update, np.float16).reshape(
                blocks[block].shape
            )


def train_language_model(
    docs: DataFrame, training: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Count the tokens in ``docs`` and train for one epoch. Empty input gives a uniform model."""
    texts = docs.select("doc_id", "text")
    model = _untrained(texts, training)
    n_tasks = math.ceil(
        (model.train_tokens or 1) / training.rounds / training.tokens_per_task
    )
    model_broadcast = BroadcastValue(
        docs.sparkSession, (model.common, Learner(model.maxent))
    )
    for round_index in range(training.rounds):
        shard = texts.where(hash_bucket("doc_id", training.rounds) == round_index)
        learning_rate = training.rate / (round_index + 1)
        _train_round(
            shard.coalesce(min(n_tasks, training.max_tasks)),
            model_broadcast,
            model.maxent.weights,
            learning_rate,
        )
    model_broadcast.release()
    return model


def _rare_word_scores(scored: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Score each row's known words that were not broadcast, with one lookup per such token."""
    return (
        scored.select("row", explode("rare_words").alias("word"))
        .join(vocabulary.select("word", "count"), "word")
        .groupBy("row")
        .agg(
            F.count("*").alias("n_rare"),
            F.sum(log10(col("count") + SMOOTHING)).alias("rare_score"),
        )
    )


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's ``doc_id``, ``n_tokens`` and ``score``, the log10 probability of its text.

    ``n_known`` counts the tokens that were seen in training. ``base_score`` is the log10 probability
    under the smoothed unigram model, a baseline for measuring the gain from context.
    """
    model_broadcast = BroadcastValue(
        docs.sparkSession, (model.common, model.maxent.prior, Scorer(model.maxent))
    )

    def score_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, prior, scorer = model_broadcast.value
        for batch in even_chunks(batches):
            tokens = _Tokens(batch["text"])
            word_symbols = common.symbols(tokens)
            common_indices = np.flatnonzero(word_symbols < len(common.words))
            log_counts = np.zeros(len(word_symbols))
            log_counts[common_indices] = np.log10(
                common.counts[word_symbols[common_indices]] + SMOOTHING
            )
            log_mass = np.log10(prior[word_symbols], dtype=np.float64)
            symbols = word_symbols[tokens.ids]
            lengths = tokens.per_text
            is_rare = symbols >= len(common.words)
            features = scorer.features(tokens.words[tokens.ids], lengths)
            log_probs = scorer.log10_probabilities(features, symbols)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_tokens": lengths,
                    "n_common": row_sums(~is_rare, lengths),
                    "count_score": row_sums(log_counts[tokens.ids], lengths),
                    "context_score": row_sums(
                        log_probs - log_mass[tokens.ids], lengths
                    ),
                    "rare_words": to_lists(
                        tokens.words[tokens.ids[is_rare]], row_sums(is_rare, lengths)
                    ),
                }
            )

    log_total = math.log10(model.train_tokens + SMOOTHING * (model.distinct_tokens + 1))
    with small_batches(docs.sparkSession), work_tables(docs.sparkSession) as store:
        scored = (
            select_hashed_texts(docs).drop("text_hash").mapInArrow(score_texts, _SCORED)
        )
        scored = store(scored.withColumn("row", monotonically_increasing_id()))
        model_broadcast.release()
        if len(model.common.words) < model.distinct_tokens:
            rare_scores = store(_rare_word_scores(scored, model.vocabulary))
            scored = scored.join(rare_scores, "row", "left").fillna(
                0, ["n_rare", "rare_score"]
            )
        else:
            scored = scored.withColumns({"n_rare": lit(0), "rare_score": lit(0.0)})
        n_known = col("n_common") + col("n_rare")
        unseen_score = (col("n_tokens") - n_known) * math.log10(SMOOTHING)
        log_count_sum = col("count_score") + col("rare_score") + unseen_score
        return checkpoint(
            scored.select(
                "doc_id",
                "n_tokens",
                n_known.alias("n_known"),
                (log_count_sum - col("n_tokens") * log_total).alias("base_score"),
                (log_count_sum + col("context_score")).alias("score"),
            )
        )
