import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from loadledger.llm import queries, recipes
from loadledger.llm.additive_model import Boosting, fit_additive_model
from loadledger.llm.quality import filter_by_quality, quality_score, train_quality_model
from loadledger.llm.text_features import FEATURES, text_features
from tests.helpers import collect_multiset, create_df, collect_rows, collect_sql_rows
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id bigint, quality int"


@pytest.fixture(scope="module")
def labelled(spark):
    """Return documents and labels, with clean text for odd IDs and synthetic spam for even IDs."""
    rng = random.Random(9)
    texts = {
        i: generate_text(rng, 20 + i) if i % 2 else "BUY!! $$$ " * (10 + i)
        for i in range(120)
    }
    return documents(spark, texts), create_df(
        spark, [(i, i % 2) for i in texts], LABEL_SCHEMA
    )


def score_documents(docs_df, model):
    return dict(collect_rows(docs_df.select("doc_id", quality_score(model))))


def test_extracts_features_from_short_text():
    null_features, features = text_features(
        pa.array([None, "Go go!\nx 1234 1234\nGo go!"])
    )

    by_name = dict(zip(FEATURES, features))
    assert not null_features.any()
    assert (by_name["words"], by_name["upper_case_share"], by_name["digit_share"]) == (
        7,
        2 / 25,
        8 / 25,
    )
    assert (by_name["stutter_share"], by_name["distinct_word_share"]) == (1 / 7, 4 / 7)
    assert by_name["distinct_line_share"] == 2 / 3


def test_pairwise_interaction_term_learns_xor():
    features = np.random.default_rng(0).random((4_000, 5))
    labels = (features[:, 1] > 0.5) ^ (features[:, 3] > 0.5)

    def fit_and_evaluate(num_pairs):
        model = fit_additive_model(
            features[:3_000], 1.0 * labels[:3_000], Boosting(pairs=num_pairs)
        )
        return (
            model,
            ((model.probability(features[3_000:]) > 0.5) == labels[3_000:]).mean(),
        )

    (_, baseline_accuracy), (model, accuracy) = fit_and_evaluate(0), fit_and_evaluate(1)
    assert baseline_accuracy < 0.6 and accuracy > 0.9
    assert (1, 3) in model.tables


def test_filter_drops_spam_and_preserves_other_rows(spark, labelled):
    docs_df, labels_df = labelled
    invalid_labels_df = create_df(
        spark, [(None, 1), (1, None), (0, 1), (999, 0)], LABEL_SCHEMA
    )
    model = train_quality_model(
        docs_df.union(docs_df), labels_df.union(invalid_labels_df), max_training_rows=80
    )
    clean_rows = [
        (doc_id, generate_text(random.Random(1), 70)) for doc_id in (1, 1, None)
    ]
    test_df = with_conflicting_columns(
        create_df(spark, [*clean_rows, (2, "BUY!! $$$ " * 40)], DOCUMENT_SCHEMA)
    )

    filtered_df = filter_by_quality(test_df, model)

    assert collect_multiset(filtered_df) == collect_multiset(
        with_conflicting_columns(create_df(spark, clean_rows, DOCUMENT_SCHEMA))
    )
    edge_case_scores = score_documents(
        documents(spark, dict(enumerate([*EDGE_CASE_TEXTS, "long " * 600_000]))), model
    )
    assert edge_case_scores[0] == edge_case_scores[1] and all(
        0 <= score <= 1 for score in edge_case_scores.values()
    )


def test_held_out_labels_do_not_leak_into_training(labelled):
    docs_df, labels_df = labelled
    flipped_label = when(recipes.is_held_out(), 1 - col("quality")).otherwise(
        col("quality")
    )

    models = [
        recipes.quality_model(docs_df, df)
        for df in (labels_df, labels_df.withColumn("quality", flipped_label))
    ]

    assert score_documents(docs_df, models[0]) == score_documents(docs_df, models[1])


def test_handles_empty_tables(labelled):
    docs_df, labels_df = labelled

    assert set(
        score_documents(
            docs_df, train_quality_model(docs_df, labels_df.limit(0))
        ).values()
    ) == {0.5}
    assert (
        score_documents(
            docs_df.limit(0), train_quality_model(docs_df.limit(0), labels_df)
        )
        == {}
    )


def test_query_is_accurate_on_held_out_labels(spark, sample_dir):
    labels = dict(collect_sql_rows("SELECT doc_id, quality FROM labels", sample_dir))

    rows = queries.quality_scores(spark, sample_dir).collect()

    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.7) for row in rows)
    for label in (0, 1):
        predictions = [
            row.predicted
            for row in rows
            if row.held_out and labels.get(row.doc_id) == label
        ]
        assert predictions.count(label) >= 0.9 * len(predictions) > 0
