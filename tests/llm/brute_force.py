"""Brute-force reference implementations of the corpus operators over ``{doc_id: text}``."""

import math
import re
from collections import Counter, defaultdict


def words(text, pattern=rb"[^ \t-\r]+"):
    return re.findall(pattern, (text or "").encode().lower())


def alphanumeric_words(text):
    return words(text, rb"[0-9a-z\x80-\xff]+")


def ngrams(tokens, size):
    if not tokens:
        return set()
    return {tuple(tokens[i : i + size]) for i in range(max(len(tokens) - size + 1, 1))}


def compute_contamination(texts, benchmark_items, ngram_size=13):
    """Return each document's word count, matched word count and sorted matching item ids."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in benchmark_items:
        for ngram in ngrams(alphanumeric_words(text), ngram_size):
            item_ids_by_ngram[ngram].add(item_id)
    result = {}
    for doc_id, text in texts.items():
        tokens, matched_positions, matched_ids = alphanumeric_words(text), set(), set()
        for length in {len(ngram) for ngram in item_ids_by_ngram}:
            for start in range(len(tokens) - length + 1):
                if ids := item_ids_by_ngram.get(tuple(tokens[start : start + length])):
                    matched_positions.update(range(start, start + length))
                    matched_ids |= ids
        result[doc_id] = (
            len(tokens),
            len(matched_positions),
            sorted(str(i) for i in matched_ids - {None}),
        )
    return result


def find_jaccard_pairs(texts, shingle_size=5, threshold_percent=80):
    """Map each similar pair of ids (smaller first) to its intersection and union sizes."""
    shingle_sets = {
        doc_id: ngrams(words(text), shingle_size) for doc_id, text in texts.items()
    }
    inverted_index, pairs = defaultdict(list), {}
    for doc_id in sorted(shingle_sets):
        for other_id, overlap in Counter(
            i for s in shingle_sets[doc_id] for i in inverted_index[s]
        ).items():
            union_size = (
                len(shingle_sets[doc_id]) + len(shingle_sets[other_id]) - overlap
            )
            if 100 * overlap >= threshold_percent * union_size:
                pairs[other_id, doc_id] = overlap, union_size
        for shingle in shingle_sets[doc_id]:
            inverted_index[shingle].append(doc_id)
    return pairs


def find_jaccard_clusters(texts, shingle_size=5, threshold_percent=80):
    """Return each document's shingle count and the smallest id in its connected component."""
    parent = {doc_id: doc_id for doc_id in texts}

    def find_root(doc_id):
        while parent[doc_id] != doc_id:
            doc_id = parent[doc_id]
        return doc_id

    for a, b in find_jaccard_pairs(texts, shingle_size, threshold_percent):
        low, high = sorted((find_root(a), find_root(b)))
        parent[high] = low
    return {
        i: (len(ngrams(words(text), shingle_size)), find_root(i))
        for i, text in texts.items()
    }


def remove_duplicate_spans(texts, window_size=400):
    """Return each document's maximal duplicate spans and the bytes left after removing them."""
    contents = {doc_id: (text or "").encode() for doc_id, text in texts.items()}

    def iter_windows(content):
        return (
            content[i : i + window_size] for i in range(len(content) - window_size + 1)
        )

    window_counts = Counter(
        window for content in contents.values() for window in iter_windows(content)
    )
    result = {}
    for doc_id, content in contents.items():
        duplicate_mask = bytearray(len(content))
        for start, window in enumerate(iter_windows(content)):
            if window_counts[window] > 1:
                duplicate_mask[start : start + window_size] = b"\1" * window_size
        deduplicated = bytes(
            byte
            for byte, is_duplicate in zip(content, duplicate_mask)
            if not is_duplicate
        )
        result[doc_id] = [
            match.span() for match in re.finditer(b"\1+", duplicate_mask)
        ], deduplicated
    return result


def compute_unigram_scores(texts, training_texts):
    """Return each document's token count, in-vocabulary count and smoothed log10 probability."""
    counts = Counter(token for text in training_texts for token in [*words(text), None])
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    result = {}
    for doc_id, text in texts.items():
        frequencies = [counts[token] for token in [*words(text), None]]
        score = sum(math.log10((count + 0.1) / smoothed_total) for count in frequencies)
        result[doc_id] = (
            len(frequencies),
            sum(count > 0 for count in frequencies),
            score,
        )
    return result
