"""Small synthetic corpora for tests."""

import random

from tests.helpers import create_df

DOCUMENT_SCHEMA = "doc_id bigint, text string"
VOCABULARY = [
    a + b
    for a in "ka lo mi nu pé ra Si tö vu ZE 語".split()
    for b in map(str, range(40))
]

# Tokenizer edge cases: null, blank and very short texts, non-ASCII text and unusual whitespace.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "Ünï ÉÀ ß İ 😀 no break\x1c \0 \x7f",
    "it's  'll\n\n  done ,,, 12ab <|endoftext|> end ",
    "a" * 3_000,
    "again " * 900,
]

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = "text_hash found_doc_id Score topic n_tokens spans keep bucket entry blocked".split()


def generate_text(rng: random.Random, num_words: int, vocabulary=VOCABULARY) -> str:
    return " ".join(rng.choices(vocabulary, k=num_words))


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Return ``text`` with random word substitutions, deletions and insertions."""
    words = text.split()
    for _ in range(num_edits):
        position = rng.randrange(len(words) + 1)
        words[position : position + rng.randrange(2)] = rng.choices(
            VOCABULARY, k=rng.randrange(2)
        )
    return " ".join(words)


def assign_doc_ids(texts) -> dict:
    """Key the texts by sparse random ids, which may be negative or exceed 32 bits."""
    texts = list(texts)
    ids = random.Random(0).sample(range(-5 * 10**9, 10**12), len(texts))
    return dict(zip(ids, texts))


def documents(spark, texts: dict):
    return create_df(spark, texts.items(), DOCUMENT_SCHEMA).repartition(3)


def with_conflicting_columns(df):
    return df.selectExpr(
        "*", *(f"'mine' as {name}" for name in CONFLICTING_COLUMNS), "1 as `a.b`"
    )
