import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loadledger.llm import queries
from loadledger.llm.arrays import mix, lengths_to_offsets
from loadledger.llm.jaccard_join import (
    drop_near_duplicates,
    near_duplicate_groups,
    similar_pairs,
)
from loadledger.llm.partenum import PartEnum, ShingleSets
from tests.helpers import collect_multiset, create_df, collect_rows, collect_sql_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    assign_doc_ids,
    generate_text,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def texts():
    """Build near-threshold clusters, a transitive chain, boilerplate-heavy texts and duplicates."""
    rng = random.Random(2)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "A b", "a  B"]
    for num_words, num_variants in [
        (8, 8),
        (9, 8),
        (14, 10),
        (40, 20),
        (120, 150),
        (700, 8),
        (30_000, 2),
    ]:
        original = generate_text(rng, num_words)
        texts += [
            apply_random_edits(rng, original, rng.randrange(2 + num_words // 25))
            for _ in range(num_variants)
        ]
    long_text = generate_text(rng, 400).split()
    boilerplate = generate_text(rng, 50)
    texts += [" ".join(long_text[start : start + 100]) for start in range(0, 300, 9)]
    texts += [
        f"{boilerplate} {generate_text(rng, rng.randrange(4, 30))}" for _ in range(80)
    ]
    return assign_doc_ids(texts)


@settings(deadline=None, max_examples=300)
@given(
    st.integers(1, 400),
    st.floats(0, 1),
    st.sampled_from([50, 80, 95]),
    st.integers(2, 4),
)
def test_similar_sets_share_a_prefix_signature(overlap, split_ratio, percent, parts):
    difference_size = overlap * 100 // percent - overlap
    hashes = mix(np.arange(overlap + difference_size) + int(split_ratio * 1e9))
    a = hashes[: overlap + int(split_ratio * difference_size)]
    b = hashes[int(split_ratio * difference_size) :]
    shingle_sets = ShingleSets(np.append(a, b), np.array([len(a), len(b)]))

    signatures = PartEnum(percent=percent, parts=parts).signatures(shingle_sets)

    prefixes = set(), set()
    key_groups = np.split(signatures.keys, lengths_to_offsets(signatures.counts)[1:-1])
    for set_index, keys, prefix_length in zip(
        signatures.sets, key_groups, signatures.prefixes
    ):
        prefixes[set_index].update(np.sort(keys)[:prefix_length])
    assert not difference_size or prefixes[0] & prefixes[1]


@pytest.mark.parametrize(
    ("scheme", "block_sets"), [(PartEnum(), 16), (PartEnum(2, 60, 4), 500)]
)
def test_groups_match_brute_force(spark, texts, scheme, block_sets):
    groups_df = near_duplicate_groups(documents(spark, texts), scheme, block_sets)

    actual = {
        row.doc_id: (row.n_shingles, row.component_id) for row in groups_df.collect()
    }
    assert actual == brute_force.find_jaccard_clusters(
        texts, scheme.shingle_words, scheme.percent
    )


def test_pairs_and_members_cover_all_similar_pairs(spark, texts):
    result = similar_pairs(documents(spark, texts), block_sets=16)

    representatives = dict(collect_rows(result.members))
    pairs = {
        (a, b): (overlap, union_size)
        for a, b, overlap, union_size in collect_rows(result.pairs)
    }
    expected_pairs = brute_force.find_jaccard_pairs(texts)
    assert pairs.items() <= expected_pairs.items()
    assert set(expected_pairs) == {
        (a, b)
        for a, b in combinations(sorted(texts), 2)
        if representatives[a] == representatives[b]
        or tuple(sorted((representatives[a], representatives[b]))) in pairs
    }


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    four_shingles = "a b c d e f g h"
    five_shingles = "a b c d e f g h i"
    six_shingles = "z y a b c d e f g h"
    expected_rows = [
        (2, five_shingles),
        (5, six_shingles),
        (6, None),
        (7, None),
        (None, "no id"),
        (3, "same id"),
    ]
    rows = [
        *expected_rows,
        (3, four_shingles),
        (None, four_shingles),
        (2, five_shingles),
        (6, None),
    ]

    result_df = drop_near_duplicates(
        with_conflicting_columns(create_df(spark, rows, DOCUMENT_SCHEMA))
    )

    assert collect_multiset(result_df) == collect_multiset(
        with_conflicting_columns(create_df(spark, expected_rows, DOCUMENT_SCHEMA))
    )


def test_empty_corpus_returns_no_groups(spark):
    assert near_duplicate_groups(documents(spark, {})).isEmpty()


def test_query_matches_brute_force_on_sample_data(spark, sample_dir):
    texts = dict(collect_sql_rows("SELECT doc_id, text FROM documents", sample_dir))

    rows = collect_rows(queries.near_duplicate_documents(spark, sample_dir))

    assert sorted(rows) == sorted(
        (i, *row) for i, row in brute_force.find_jaccard_clusters(texts).items()
    )
