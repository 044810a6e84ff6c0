import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from loadledger.llm.arrays import merge_spans, lengths_to_offsets
from loadledger.llm.words import NOT_ALPHANUMERIC, WHITE_SPACE, chunks, split_words
from tests.llm import brute_force

TEXT_LIST_STRATEGY = st.lists(
    st.none() | st.text(" \t\n\x1c\0aB_9.Éß 😀", max_size=12), max_size=6
)


@settings(deadline=None)
@given(TEXT_LIST_STRATEGY)
def test_split_words_matches_regex_reference(texts):
    column = pa.array(["cut off", *texts], pa.string()).slice(1)
    reference_tokenizers = {
        WHITE_SPACE: brute_force.words,
        NOT_ALPHANUMERIC: brute_force.alphanumeric_words,
    }
    for separators, tokenize in reference_tokenizers.items():
        words = split_words(column, separators)
        tokens, offsets = words.vocabulary.take(
            words.ids
        ).to_pylist(), lengths_to_offsets(words.per_text)
        assert [tokens[start:end] for start, end in zip(offsets, offsets[1:])] == list(
            map(tokenize, texts)
        )


@settings(deadline=None)
@given(TEXT_LIST_STRATEGY, st.integers(1, 20))
def test_chunks_preserve_rows_and_order(texts, size):
    batches = chunks([pa.record_batch({"text": pa.array(texts, pa.string())})], size)
    assert [text for batch in batches for text in batch["text"].to_pylist()] == texts


def test_merges_overlapping_and_adjacent_spans():
    starts, ends = merge_spans(np.array([7, 0, 1, 4]), np.array([8, 4, 2, 6]))
    assert (starts.tolist(), ends.tolist()) == ([0, 7], [6, 8])
