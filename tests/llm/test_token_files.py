import random
import tracemalloc
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from loadledger.llm import encoding, queries
from loadledger.llm.encoding import Encoder
from loadledger.llm.grammar import _sorted_pairs, compress
from loadledger.llm.token_files import TokenFiles, default_tokenizer_file
from loadledger.llm.words import split_words
from tests.helpers import create_df, collect_rows, collect_sql_rows
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    assign_doc_ids,
    generate_text,
    with_conflicting_columns,
)

TEXT_FRAGMENTS = [
    *"ast 1'.\n\t×÷é語😀 \u0085 \x1c\x7f`{@[",
    "'ll",
    "  ",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(default_tokenizer_file())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def both_encoders(request):
    tokenizer_json = Path(default_tokenizer_file()).with_name(request.param).read_text()
    return Encoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join), max_size=4
    )
)
def test_encoder_matches_reference_tokenizer(both_encoders, texts):
    encoder, tokenizer = both_encoders

    ids, counts = encoder.encode(pa.array(texts, pa.string()))

    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert (ids.tolist(), counts.tolist()) == (
        sum(expected, []),
        list(map(len, expected)),
    )


@settings(deadline=None)
@given(st.lists(st.sampled_from([0, 1, 70_000])), st.integers(1, 30), st.data())
def test_grammar_compression_round_trips_any_range(ids, repeats, data):
    ids = ids * repeats
    start, stop = (data.draw(st.integers(0, len(ids) + 2)) for _ in range(2))

    grammar = compress(np.array(ids, np.uint32))

    assert grammar.expand().tolist() == ids
    assert grammar.expand(start, stop).tolist() == ids[start:stop]


def test_compresses_repeats_into_nested_rules():
    grammar = compress(np.tile(np.arange(64), 100))

    assert len(grammar.sequence) + 2 * len(grammar.left) < 300
    assert grammar.lengths.max() >= 64


def test_compresses_repeated_passage_in_large_shard_to_one_symbol():
    passage = np.arange(500)
    unique_chunks = np.split(np.arange(500, 100_500), 4)
    ids = np.concatenate(
        [segment for chunk in unique_chunks for segment in (passage, chunk)]
    )

    grammar = compress(ids)

    assert (len(grammar.sequence), grammar.lengths.max()) == (100_004, 500)
    assert np.array_equal(grammar.expand(), ids)


@settings(deadline=None)
@given(st.lists(st.integers(0, 3), max_size=200), st.integers(1, 6))
def test_pairs_occur_fewer_than_four_times_after_compression(ids, repeats):
    grammar = compress(np.array(ids * repeats, np.uint32))

    symbols = "".join(map(chr, grammar.sequence))
    assert all(symbols.count(symbols[i : i + 2]) < 4 for i in range(len(symbols) - 1))


def test_later_passes_skip_incompressible_symbols(monkeypatch):
    ids = np.concatenate([np.tile(np.arange(500), 4), np.arange(500, 100_500)])
    original_flatnonzero = np.flatnonzero
    input_sizes = []
    monkeypatch.setattr(
        np,
        "flatnonzero",
        lambda values: input_sizes.append(len(values)) or original_flatnonzero(values),
    )

    grammar = compress(ids)

    assert len(grammar.sequence) == 100_004
    assert sum(input_sizes) < 10 * len(ids)


def test_sorts_pairs_for_small_and_large_alphabets():
    sequence = np.array([3, 1, 2, 0, 5])
    pair_mask = np.array([True, True, False, True])

    for num_symbols in (6, 1 << 31):
        pairs, positions = _sorted_pairs(sequence, pair_mask, num_symbols)
        assert (pairs.tolist(), positions.tolist()) == (
            [5, num_symbols + 2, 3 * num_symbols + 1],
            [3, 1, 0],
        )


def test_cache_insert_does_not_copy_existing_entries():
    def fake_encode(pieces):
        return (
            np.arange(len(pieces)),
            np.ones(9 * len(pieces), np.uint32),
            np.full(len(pieces), 9),
        )

    cache = encoding._TokenCache()
    cache.numbers(
        split_words(pa.array([f"word{n}" for n in range(50_000)])), fake_encode
    )

    tracemalloc.start()
    entry_ids = cache.numbers(split_words(pa.array(["another"])), fake_encode)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()

    assert entry_ids.tolist() == [50_001]
    assert peak_bytes < cache.ids.nbytes / 10


def test_token_ids_are_correct_when_cache_is_full(monkeypatch, ids_of):
    monkeypatch.setattr(encoding, "_MEMO_IDS", 150)
    monkeypatch.setattr(encoding, "_MEMO_SLOTS", 64)
    encoder = Encoder(Path(default_tokenizer_file()).read_text())
    rng = random.Random(3)
    letters = [
        chr(code_point) for code_point in range(0x250) if chr(code_point).isalpha()
    ]

    for text in [
        *(generate_text(rng, 5 * n) for n in range(20)),
        " ".join(letters),
        "".join(letters),
    ]:
        assert [*encoder.encode(pa.array([text]))[0], 2] == ids_of(text)


def test_token_files_round_trip_documents_and_token_ranges(
    spark, tmp_path, ids_of, many_tasks
):
    rng = random.Random(6)
    texts = assign_doc_ids(
        [
            *EDGE_CASE_TEXTS,
            generate_text(rng, 50_000),
            *(generate_text(rng, n) for n in range(90)),
        ]
    )
    token_files = TokenFiles(spark, str(tmp_path / "tokens [1]"))

    token_files.write(documents(spark, texts), end_id=2, shard_bytes=1_000)

    expected = [ids_of(texts[doc_id]) for doc_id in sorted(texts)]
    offsets = accumulate(map(len, expected), initial=0)
    stream = sum(expected, [])
    assert sorted(collect_rows(token_files.documents())) == [
        (doc_id, start, len(ids), np.array(ids, "<u4").tobytes())
        for doc_id, start, ids in zip(sorted(texts), offsets, expected)
    ]
    for start, stop in [(0, 1), (777, 9_000), (len(stream) - 3, 10**9), (5, 5)]:
        chunks = sorted(collect_rows(token_files.tokens(start, stop)))
        assert [token for _, ids in chunks for token in ids] == stream[start:stop]


def test_writes_all_rows_with_null_ids_first(spark, tmp_path):
    docs_df = create_df(
        spark, [(1, "a"), (None, "a b"), (1, "a"), (0, None)], DOCUMENT_SCHEMA
    )
    token_files = TokenFiles(spark, str(tmp_path))

    token_files.write(with_conflicting_columns(docs_df), end_id=2)

    written_rows = collect_rows(token_files.documents().drop("ids").orderBy("start"))
    assert written_rows == [(None, 0, 3), (0, 3, 1), (1, 4, 2), (1, 6, 2)]


def test_handles_empty_corpus(spark, tmp_path):
    token_files = TokenFiles(spark, str(tmp_path))
    token_files.write(documents(spark, {}), end_id=2)
    assert token_files.documents().isEmpty()


def test_query_matches_reference_tokenizer_on_sample_tables(spark, data_root, ids_of):
    data_dir = str(data_root / "sf0.001")
    texts = dict(
        collect_sql_rows("SELECT doc_id, text FROM documents ORDER BY doc_id", data_dir)
    )

    rows = collect_rows(queries.token_stream(spark, data_dir).drop("path"))

    expected = list(map(ids_of, texts.values()))
    assert sorted(rows) == [
        (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        for doc_id, start, ids in zip(
            texts, accumulate(map(len, expected), initial=0), expected
        )
    ]
