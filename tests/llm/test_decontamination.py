import hashlib
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loadledger.llm import queries
from loadledger.llm.decontamination import (
    ContaminationRule,
    find_contamination,
    longest_matches,
    remove_contaminated,
)
from loadledger.llm.suffix_array import sort_suffixes
from tests.helpers import collect_multiset, create_df, collect_rows, collect_sql_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    assign_doc_ids,
    generate_text,
    with_conflicting_columns,
)

ITEM_SCHEMA = "item_id bigint, text string"
QUESTION = (
    "one two three four five six seven eight nine ten eleven twelve thirteen fourteen"
)


@settings(deadline=None)
@given(st.lists(st.integers(0, 2), max_size=60))
def test_suffixes_are_sorted(symbols):
    symbols = [*symbols, 3]
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert sort_suffixes(np.array(symbols)).tolist() == expected


@pytest.mark.parametrize(
    "rule", [ContaminationRule(), ContaminationRule(shard_bytes=900, block_bytes=5_000)]
)
def test_contamination_matches_brute_force(spark, rule):
    rng = random.Random(1)
    item_texts = [generate_text(rng, size) for size in (1, 2, 12, 13, 14, 30, 30, 60)]
    item_texts += [
        generate_text(rng, 20, ["a", "b"]) for _ in range(5)
    ] + EDGE_CASE_TEXTS
    items = [
        *enumerate(item_texts),
        (100, item_texts[5]),
        (5, item_texts[5]),
        (None, QUESTION),
    ]
    excerpts = [
        " ".join(rng.choice(item_texts[:8]).split()[rng.randrange(3) :])
        for _ in range(60)
    ]
    texts = [
        f"{generate_text(rng, 30)}, {excerpt.upper()}! {rng.choice(excerpts)}"
        for excerpt in excerpts
    ]
    texts = assign_doc_ids(
        [*texts, *EDGE_CASE_TEXTS, QUESTION, generate_text(rng, 40_000, ["a", "b"])]
    )

    result_df = find_contamination(
        documents(spark, texts), create_df(spark, items, ITEM_SCHEMA), rule
    )

    rows = collect_rows(result_df.select("doc_id", "n_words", "n_hit", "item_ids"))
    actual = {
        doc_id: (n_words, n_hit, list(item_ids))
        for doc_id, n_words, n_hit, item_ids in rows
    }
    assert actual == brute_force.compute_contamination(texts, items)


def test_matches_report_offsets_and_do_not_span_documents(spark):
    words = QUESTION.split()
    texts = {
        1: " ".join(words[:7]),
        2: " ".join(words[7:]),
        3: "So: " + "-".join(words[1:]),
    }
    docs_df = create_df(spark, texts.items(), DOCUMENT_SCHEMA).coalesce(1)
    items_df = create_df(
        spark, [(7, QUESTION), (8, "just one two more"), (9, "nowhere")], ITEM_SCHEMA
    )

    actual = {
        row.doc_id: row.longest_match
        for row in find_contamination(docs_df, items_df).collect()
    }

    assert actual == {1: None, 2: None, 3: (13, 1, "7", 1)}
    assert sorted(collect_rows(longest_matches(docs_df, items_df))) == [
        ("7", 13, 1, 3, 1),
        ("8", 2, 1, 1, 0),
    ]


def test_removes_documents_at_five_percent_overlap_and_preserves_other_rows(spark):
    at_threshold = QUESTION + " x" * 266
    below_threshold = QUESTION + " x" * 267
    clean_rows = [
        (2, below_threshold),
        (2, below_threshold),
        (None, "fine"),
        (1, "same id"),
        (4, None),
    ]
    rows = [
        (1, at_threshold),
        (None, QUESTION),
        (3, QUESTION),
        (3, QUESTION),
        *clean_rows,
    ]
    docs_df = with_conflicting_columns(create_df(spark, rows, DOCUMENT_SCHEMA))

    result_df = remove_contaminated(
        docs_df,
        with_conflicting_columns(create_df(spark, [(1, QUESTION)], ITEM_SCHEMA)),
    )

    assert collect_multiset(result_df) == collect_multiset(
        with_conflicting_columns(create_df(spark, clean_rows, DOCUMENT_SCHEMA))
    )


def test_handles_empty_inputs(spark):
    docs_df = documents(spark, {1: QUESTION})
    items_df = create_df(spark, [(1, QUESTION)], ITEM_SCHEMA)

    assert find_contamination(docs_df.limit(0), items_df).isEmpty()
    assert collect_rows(
        find_contamination(docs_df, items_df.limit(0)).select("n_words", "n_hit")
    ) == [(14, 0)]


def test_query_matches_brute_force_on_sample_data(spark, sample_dir):
    texts = dict(collect_sql_rows("SELECT doc_id, text FROM documents", sample_dir))
    expected = brute_force.compute_contamination(
        texts, collect_sql_rows("FROM benchmark", sample_dir)
    )

    rows = queries.benchmark_contamination(spark, sample_dir).collect()

    assert len(rows) == len(texts) and any(row.contaminated for row in rows)
    for row in rows:
        n_words, n_hit, item_ids = expected[row.doc_id]
        digest = hashlib.sha256(",".join(item_ids).encode()).hexdigest()
        assert row[1:6] == (
            n_words,
            n_hit,
            len(item_ids),
            digest,
            n_hit > 0 and 20 * n_hit >= n_words,
        )
