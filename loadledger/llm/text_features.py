"""Surface features that separate prose from low-quality text in any space-delimited language."""

import string

import numpy as np
import pyarrow as pa

from loadledger.llm.arrays import change_mask, parent_indices, row_sums
from loadledger.llm.words import Words, split_words, to_utf8_buffer

_PUNCTUATION = ".,;:'\"()-"
_BYTE_CLASSES = {
    "upper_case_share": string.ascii_uppercase.encode(),
    "digit_share": string.digits.encode(),
    "punctuation_share": _PUNCTUATION.encode(),
    "exclamation_share": b"!?",
    "symbol_share": string.punctuation.encode().translate(
        None, _PUNCTUATION.encode() + b"!?"
    ),
    "space_share": string.whitespace.encode(),
    "non_ascii_share": bytes(range(128, 256)),
}
_SHORT_WORD_BYTES = 3

FEATURES = (
    *_BYTE_CLASSES,
    "words",
    "word_length",
    "short_word_share",
    "distinct_word_share",
    "top_word_share",
    "stutter_share",
    "words_per_line",
    "distinct_line_share",
)


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def _byte_class_ratios(texts: pa.Array) -> dict[str, np.ndarray]:
    data, offsets = to_utf8_buffer(texts)
    sizes = np.diff(offsets)
    n_classes = len(_BYTE_CLASSES) + 1
    byte_to_class = np.full(256, n_classes - 1, np.uint8)
    for class_id, class_bytes in enumerate(_BYTE_CLASSES.values()):
        byte_to_class[list(class_bytes)] = class_id
    bin_indices = np.repeat(np.arange(len(sizes)) * n_classes, sizes)
    bin_indices += np.frombuffer(data.translate(byte_to_class.tobytes()), np.uint8)
    counts = np.bincount(bin_indices, minlength=len(sizes) * n_classes).reshape(
        -1, n_classes
    )
    return {
        name: _safe_ratio(column, sizes)
        for name, column in zip(_BYTE_CLASSES, counts.T)
    }


def _lexical_diversity(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct-word ratio and the relative frequency of its most common word."""
    text_indices, _, counts = words.counts()
    max_counts = np.zeros(len(words.per_text), np.int64)
    np.maximum.at(max_counts, text_indices, counts)
    distinct_counts = np.bincount(text_indices, minlength=len(max_counts))
    return _safe_ratio(distinct_counts, words.per_text), _safe_ratio(
        max_counts, words.per_text
    )


def text_features(texts: pa.Array) -> np.ndarray:
    """Compute one row of :data:`FEATURES` per full text. Null or empty texts produce all zeros."""
    words = split_words(texts)
    lines = split_words(texts, b"\r\n")
    word_bytes = words.vocabulary_bytes()[words.ids]

    def average_over_words(values: np.ndarray) -> np.ndarray:
        return _safe_ratio(row_sums(values, words.per_text), words.per_text)

    distinct_word_ratio, top_word_ratio = _lexical_diversity(words)
    features = _byte_class_ratios(texts) | {
        "words": words.per_text,
        "word_length": average_over_words(word_bytes),
        "short_word_share": average_over_words(word_bytes <= _SHORT_WORD_BYTES),
        "distinct_word_share": distinct_word_ratio,
        "top_word_share": top_word_ratio,
        "stutter_share": average_over_words(
            ~change_mask(words.ids, parent_indices(words.per_text))
        ),
        "words_per_line": _safe_ratio(words.per_text, lines.per_text),
        "distinct_line_share": _lexical_diversity(lines)[0],
    }
    return np.column_stack([features[name] for name in FEATURES])
