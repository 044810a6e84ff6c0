import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loadledger.llm import queries, repeated_passages
from loadledger.llm.anchored_suffixes import AnchoredSuffixes
from loadledger.llm.repeated_passages import remove_repeated_passages
from loadledger.llm.suffix_sort import multikey_quicksort
from tests.helpers import collect_multiset, create_df, collect_rows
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


def make_corpus(window):
    """Build a corpus of repeated passages, near duplicates and periodic texts.

    Passage lengths include values just below, equal to and above the window size.
    """
    rng = random.Random(window)

    def random_string(length, alphabet="abcdefghijklmnop"):
        return "".join(rng.choices(alphabet, k=length))

    texts = [
        *EDGE_CASE_TEXTS,
        random_string(70_000, "ab"),
        "xy" * (window // 2),
        "z" * (window + 1),
    ]
    for size in (window - 1, window, window + 1, 3 * window):
        passage = random_string(size)
        texts += [
            f"{random_string(50)}{n}{passage}{n}{random_string(n)}" for n in range(2)
        ]
    shared_text = random_string(2 * window)
    original = generate_text(rng, window)
    for _ in range(60):
        substring = shared_text[rng.randrange(window) :][
            : rng.randrange(window // 2, 2 * window)
        ]
        texts.append(
            random_string(rng.randrange(window))
            + substring
            + random_string(rng.randrange(window))
        )
    return assign_doc_ids(
        [*texts, *(apply_random_edits(rng, original, n) for n in (0, 0, 3, 9))]
    )


@settings(deadline=None)
@given(
    st.lists(st.lists(st.sampled_from([0, 255]), min_size=11, max_size=11), max_size=40)
)
def test_multikey_quicksort_matches_builtin_sort(strings):
    order = multikey_quicksort(np.array(strings, np.uint8).reshape(-1, 11))
    assert [strings[i] for i in order] == sorted(strings)


@pytest.mark.parametrize(
    ("window", "options"),
    [
        (400, {}),
        (400, {"bucket_bytes": 3_000}),
        (30, {"bucket_bytes": 2_000, "max_ranges": 16}),
        (5, {}),
    ],
)
def test_removal_matches_brute_force(spark, window, options):
    texts = make_corpus(window)

    rows = remove_repeated_passages(
        documents(spark, texts), window, **options
    ).collect()

    actual = {row.doc_id: (row.spans, bytes(row.kept)) for row in rows}
    assert actual == brute_force.remove_duplicate_spans(texts, window)


def test_detects_duplicate_windows_across_bucket_boundaries(spark):
    rng = random.Random(4)
    passages = ["".join(rng.choices("abcdefgh", k=400)) for _ in range(6)]
    duplicate_dfs = [
        create_df(spark, enumerate(passages, n), DOCUMENT_SCHEMA).coalesce(1)
        for n in (0, 100)
    ]

    result_df = remove_repeated_passages(
        duplicate_dfs[0].union(duplicate_dfs[1]).repartition(12), bucket_bytes=400
    )

    assert collect_multiset(result_df.select("text")) == {("",): 12}


@pytest.mark.parametrize("split_at", [[2], [1, 2]])
def test_detects_duplicate_window_when_its_copy_is_a_range_boundary(
    spark, monkeypatch, split_at
):
    passage = "".join(random.Random(4).choices("abcdefgh", k=400))
    texts = {1: passage, 2: f"{passage}xyz", 3: f"{passage}xyz", 4: passage[::-1]}

    def get_first_window_keys(docs_df, window, *_):
        keys = []
        for row in docs_df.filter(docs_df.doc_id.isin([*split_at, 4])).collect():
            suffixes = AnchoredSuffixes(
                pa.RecordBatch.from_pylist([row.asDict()]), window
            )
            keys.append(suffixes.key(0, suffixes.most[0]))
        return sorted(keys)

    monkeypatch.setattr(repeated_passages, "_splitters", get_first_window_keys)

    result_df = remove_repeated_passages(
        create_df(spark, texts.items(), DOCUMENT_SCHEMA).coalesce(1)
    )

    assert dict(collect_rows(result_df.select("doc_id", "text"))) == {
        1: "",
        2: "",
        3: "",
        4: texts[4],
    }


def test_frequent_passage_does_not_skew_range_partitions():
    rng = random.Random(5)
    passage = generate_text(rng, 78)
    texts = [
        generate_text(rng, 3) + passage + generate_text(rng, 3) for _ in range(500)
    ]
    batch = pa.record_batch(
        {"doc_id": range(500), "text_hash": range(500), "text": texts}
    )
    suffixes = AnchoredSuffixes(batch, 400)
    anchor_indices = np.arange(len(suffixes.anchors))
    keys = sorted(
        suffixes.key(i, rng.randint(suffixes.least[i], suffixes.most[i]))
        for i in anchor_indices
    )

    _, buckets, min_offsets, max_offsets = suffixes.route(
        anchor_indices, keys[:: len(keys) // 20]
    ).T

    windows_per_bucket = np.bincount(buckets, max_offsets - min_offsets + 1)
    assert windows_per_bucket.sum() == sum(
        max(len(text.encode()) - 399, 0) for text in texts
    )
    assert windows_per_bucket.max() < 0.15 * windows_per_bucket.sum()


def test_handles_duplicate_rows_null_ids_and_split_multibyte_characters(spark):
    rows = [
        (1, "twice"),
        (1, "twice"),
        (1, "other"),
        (None, "é12345"),
        (0, "©12345!"),
        (2, None),
    ]
    docs_df = with_conflicting_columns(create_df(spark, rows, DOCUMENT_SCHEMA))

    result_df = remove_repeated_passages(docs_df, window=5).select(
        "doc_id", "n_bytes", "kept", "text"
    )

    assert collect_multiset(result_df) == {
        (1, 5, b"", ""): 2,
        (1, 5, b"other", "other"): 1,
        (None, 7, b"\xc3", "�"): 1,
        (0, 8, b"\xc2!", "�!"): 1,
        (2, 0, b"", ""): 1,
    }


def test_handles_empty_corpus(spark):
    assert remove_repeated_passages(documents(spark, {})).isEmpty()


def test_query_counts_and_digests_match_brute_force(spark, tmp_path):
    texts = make_corpus(400)
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))

    rows = collect_rows(queries.repeated_passage_removal(spark, str(tmp_path)))

    sizes = {doc_id: len((text or "").encode()) for doc_id, text in texts.items()}
    assert sorted(rows) == sorted(
        (
            i,
            sizes[i],
            sizes[i] - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for i, (spans, retained_bytes) in brute_force.remove_duplicate_spans(
            texts
        ).items()
    )


def test_removal_threshold_is_measured_in_bytes_not_words(spark, tmp_path):
    short_text, long_text = (
        " ".join(f"{prefix}{n:02}" for n in range(60)) for prefix in ("ab", "abcde")
    )
    texts = {
        1: f"<{short_text}>",
        2: f"({short_text})",
        3: f"<{long_text}>",
        4: f"({long_text})",
        5: long_text[::-1],
    }
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))

    result_df = queries.repeated_passage_removal(spark, str(tmp_path))

    rows = sorted(collect_rows(result_df["doc_id", "n_bytes", "n_removed"]))
    assert rows == [(1, 301, 0), (2, 301, 0), (3, 481, 479), (4, 481, 479), (5, 479, 0)]
