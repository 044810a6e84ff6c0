import math
import os
import random
import zlib
from dataclasses import replace

import numpy as np
import pytest

from loadledger.llm import language_model, queries
from loadledger.llm import maxent as maxent_module
from loadledger.llm.language_model import (
    TrainingConfig,
    score_documents,
    train_language_model,
)
from loadledger.llm.maxent import Learner, MaxEnt, Scorer, aligned_like
from tests.helpers import create_df, collect_sql_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    assign_doc_ids,
    generate_text,
    with_conflicting_columns,
)


def generate_skip_gram_triples(rng, count, shift=0):
    """Generate word triples in which the first word determines the third.

    Only a skip-gram or trigram feature can capture this dependency.
    """
    pair_ids = rng.choices(range(8), k=count)
    return " ".join(
        f"open{n} {generate_text(rng, 1)} close{(n + shift) % 8}" for n in pair_ids
    )


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(7)
    rare_words = [f"rare{n}" for n in range(3_000)]
    return assign_doc_ids(
        [
            *EDGE_CASE_TEXTS,
            generate_text(rng, 5_000, rare_words),
            *(generate_skip_gram_triples(rng, 100) for _ in range(300)),
        ]
    )


@pytest.fixture(scope="module")
def model(spark, texts):
    config = TrainingConfig(tokens_per_task=20_000, broadcast_words=2_000)
    return train_language_model(
        with_conflicting_columns(documents(spark, texts)), config
    )


def test_conditional_probabilities_sum_to_one():
    rng = np.random.default_rng(0)
    prior = rng.random((4, 4), np.float32)
    weights = rng.standard_normal((200, 4), np.float32)
    maxent = MaxEnt(((1,), (1, 3)), prior, weights)
    symbols = np.array([[9, 2, 5, last] for last in range(16)]).ravel()

    scores = maxent.log10_probabilities(
        maxent.features(symbols, np.full(16, 4)), symbols
    )

    assert (10 ** scores[3::4]).sum() == pytest.approx(1)
    assert scores[::4] == pytest.approx(scores[0])


def test_scorer_exponentiates_each_weight_once(monkeypatch):
    rng = np.random.default_rng(0)
    prior = rng.random(4, np.float32)
    weights = rng.standard_normal((200, 4), np.float32)
    scorer = Scorer(MaxEnt(((1,), (2,)), prior, weights))
    symbols = rng.integers(4, size=5_000)
    original_exp, input_sizes = np.exp, []
    monkeypatch.setattr(
        np,
        "exp",
        lambda values: input_sizes.append(values.size) or original_exp(values),
    )

    feature_rows = scorer.features(symbols, np.array([5_000]))
    scores = [scorer.log10_probabilities(feature_rows, symbols) for _ in range(2)]

    prior_ranks = prior.argsort().argsort()
    mass = (
        prior
        * original_exp(weights[feature_rows[0]] + weights[100 + feature_rows[1]])[
            :, prior_ranks
        ]
    )
    expected = np.log10(mass[np.arange(5_000), symbols] / mass.sum(axis=1))
    assert input_sizes == [weights.size]
    assert all(np.allclose(actual, expected, atol=1e-6) for actual in scores)


def test_single_word_contexts_reuse_word_hashes(monkeypatch):
    maxent = MaxEnt(
        TrainingConfig().contexts, np.ones(4), np.zeros((4_000, 4), np.float32)
    )
    original_mix, input_sizes = maxent_module.mix, []
    monkeypatch.setattr(
        maxent_module,
        "mix",
        lambda values: input_sizes.append(values.size) or original_mix(values),
    )

    feature_rows = maxent.features(np.arange(10, 16), np.array([1, 0, 5]))

    lag1, lag2, lag3 = np.array(
        [[-1, -1, 11, 12, 13, 14], [-1, -1, -1, 11, 12, 13], [-1, -1, -1, -1, 11, 12]]
    )
    contexts = np.array([lag1, lag1 * 1_000_003 + lag2, lag2, lag3])
    assert feature_rows.tolist() == (original_mix(contexts) % 1_000).tolist()
    assert sum(input_sizes) == 2 * 6 + 1


def test_weight_rows_are_cache_line_aligned():
    tables = [
        aligned_like(np.zeros((num_rows, 32), np.float32))
        for num_rows in (1, 7, 50_000)
    ]

    assert [(len(t), t.ctypes.data % 128) for t in tables] == [
        (1, 0),
        (7, 0),
        (50_000, 0),
    ]


def test_chunked_training_matches_full_batch_weights(monkeypatch):
    symbols = np.random.default_rng(0).zipf(1.3, 5_000) % 500

    def train_weights(chunk_size):
        monkeypatch.setattr(maxent_module, "_CACHED_CHOICES", chunk_size)
        maxent = MaxEnt(((1,), (1, 2)), np.ones(500), np.zeros((20_000, 8), np.float32))
        feature_rows = maxent.features(symbols, np.array([5_000]))
        maxent.learn(feature_rows, symbols, np.zeros(20_000, np.float32), 0.25)
        return maxent.weights

    full_batch_weights = train_weights(1 << 20)
    assert full_batch_weights.any()
    assert np.array_equal(train_weights(50), full_batch_weights)


def test_learner_resets_weights_and_reuses_buffer():
    rng = np.random.default_rng(0)
    initial_weights = rng.standard_normal((2_000, 8), np.float32)
    symbols = rng.integers(50, size=500)
    learner = Learner(MaxEnt(((1,),), np.ones(50), initial_weights))
    buffers = []
    deltas = []

    for _ in range(2):
        local_model = learner.start_from(initial_weights)
        feature_rows = local_model.features(symbols, np.array([500]))
        local_model.learn(feature_rows, symbols, np.zeros(2_000, np.float32), 0.25)
        buffers.append(local_model.weights)
        deltas.append(local_model.weights - initial_weights)

    assert np.shares_memory(*buffers)
    assert deltas[0].any()
    assert np.array_equal(*deltas)


def test_training_loads_vocabulary_once_per_worker(spark, monkeypatch, tmp_path):
    log_path = str(tmp_path / "loads")
    original_untrained = language_model._untrained

    def log_load(vocabulary):
        with open(log_path, "a") as log_file:
            print(os.getpid(), file=log_file)
        return vocabulary

    class LoggedVocabulary(tuple):
        def __reduce__(self):
            return log_load, tuple(self)

    def with_logged_vocabulary(*args):
        model = original_untrained(*args)
        return replace(model, common=LoggedVocabulary([model.common]))

    monkeypatch.setattr(language_model, "_untrained", with_logged_vocabulary)
    docs_df = documents(spark, assign_doc_ids(["a b c"] * 100)).repartition(8)

    train_language_model(
        docs_df, TrainingConfig(rows_per_context=10, tokens_per_task=10)
    )

    worker_pids = (tmp_path / "loads").read_text().split()
    assert len(worker_pids) == len(set(worker_pids)) > 0


def test_weights_are_independent_of_arrow_batch_size(spark, settings, texts):
    docs_df = documents(spark, texts).coalesce(1).sortWithinPartitions("doc_id")

    def train_weights(rows_per_batch):
        settings({"spark.sql.execution.arrow.maxRecordsPerBatch": rows_per_batch})
        return train_language_model(
            docs_df, TrainingConfig(rows_per_context=10, rounds=1)
        ).maxent.weights

    full_batch_weights = train_weights(10_000)
    assert full_batch_weights.any()
    assert np.array_equal(train_weights(7), full_batch_weights)


def test_skips_vocabulary_lookup_when_all_words_are_broadcast(spark):
    texts = {1: "a b a", 2: "a new word"}
    model = train_language_model(
        documents(spark, {1: texts[1]}), TrainingConfig(rounds=1)
    )

    rows = score_documents(
        documents(spark, texts), replace(model, vocabulary=None)
    ).collect()

    expected = brute_force.compute_unigram_scores(texts, [texts[1]])
    assert len(rows) == 2
    for row in rows:
        assert (row.n_tokens, row.n_known, row.base_score) == pytest.approx(
            expected[row.doc_id]
        )


def test_counts_and_base_scores_are_exact_for_common_and_rare_words(
    spark, texts, model
):
    unseen_texts = {1: "never seen RARE7 ka1", 2: "rare8 " * 60_000}

    rows = score_documents(documents(spark, texts | unseen_texts), model).collect()

    expected = brute_force.compute_unigram_scores(texts | unseen_texts, texts.values())
    assert len(rows) == len(expected)
    for row in rows:
        assert (row.n_tokens, row.n_known, row.base_score) == pytest.approx(
            expected[row.doc_id]
        )
        assert -math.inf < row.score < 0


def test_learns_skip_gram_dependency(spark, model):
    test_texts = {
        shift: generate_skip_gram_triples(random.Random(8), 200, shift)
        for shift in (0, 1)
    }

    matched, mismatched = sorted(
        score_documents(documents(spark, test_texts), model).collect()
    )

    assert matched.score > matched.base_score + 100
    assert matched.score > mismatched.score + 50


def test_similarly_spelled_rare_words_have_distinct_ngrams(spark):
    rng = random.Random(9)
    common_words = [f"common{n}" for n in range(600)] * 2
    phrases = [*common_words, *(f"ke{n}y va{n}l" for n in range(8))]
    texts = assign_doc_ids(
        [" ".join(rng.sample(phrases, len(phrases))) for _ in range(100)]
    )
    model = train_language_model(documents(spark, texts))
    test_texts = {
        shift: " ".join(f"ke{n}y va{(n + shift) % 8}l" for n in range(8))
        for shift in (0, 1)
    }

    matched, mismatched = sorted(
        score_documents(documents(spark, test_texts), model).collect()
    )

    assert matched.base_score == pytest.approx(mismatched.base_score)
    assert matched.score > mismatched.score + 3


@pytest.mark.parametrize(
    ("max_weight_bytes", "rows"), [(1 << 20, 4 * 1_001), (1 << 17, 1_024)]
)
def test_model_size_scales_with_vocabulary_up_to_memory_limit(
    spark, max_weight_bytes, rows
):
    docs_df = documents(spark, {1: " ".join(f"word{n}" for n in range(1_000))})
    config = TrainingConfig(
        rows_per_context=10, rounds=1, max_weight_bytes=max_weight_bytes
    )

    model = train_language_model(docs_df, config)

    assert (len(model.common.words), len(model.maxent.weights)) == (1_001, rows)


def test_row_score_depends_only_on_text(spark, model):
    rows = [
        (1, "ka1 rare9"),
        (1, "ka1 rare9"),
        (None, "KA1\nrare9"),
        (2, None),
        (3, ""),
    ]

    scored_rows = score_documents(
        with_conflicting_columns(create_df(spark, rows, DOCUMENT_SCHEMA)), model
    ).collect()

    assert sorted(row.n_tokens for row in scored_rows) == [1, 1, 3, 3, 3]
    assert len({round(row.score, 4) for row in scored_rows}) == 2


def test_handles_empty_corpus(spark):
    model = train_language_model(documents(spark, {}))

    assert score_documents(documents(spark, {}), model).isEmpty()
    (row,) = score_documents(documents(spark, {1: "a"}), model).collect()
    assert tuple(row) == pytest.approx((1, 2, 0, 0, 2 * math.log10(1 / 1024)))


def test_query_outperforms_unigram_model_on_held_out_documents(spark, sample_dir):
    texts = dict(collect_sql_rows("SELECT doc_id, text FROM documents", sample_dir))
    train_texts = {
        i: text for i, text in texts.items() if zlib.crc32(str(i).encode()) % 10
    }
    expected = brute_force.compute_unigram_scores(texts, train_texts.values())

    rows = queries.language_model_scores(spark, sample_dir).collect()

    held_out = [row for row in rows if row.held_out]
    assert {row.doc_id for row in held_out} == texts.keys() - train_texts.keys()
    assert {row.train_tokens for row in rows} == {
        sum(expected[i][0] for i in train_texts)
    }
    assert [row.base_score for row in rows] == pytest.approx(
        [expected[r.doc_id][2] for r in rows]
    )
    gain = sum(row.score - row.base_score for row in held_out)
    assert gain > 0.15 * sum(row.n_tokens for row in held_out)
