"""Detect licenses by hashing normalized text, based on the SPDX matching guidelines.

The canonical form of a text is its lowercased words joined by single spaces. Copyright lines, list
numbers and all punctuation are stripped, and spelling variants are normalized. A text matches a
license only if its entire canonical form does, so an altered clause never matches the original.

A null or empty text matches nothing. Rows with the same ``doc_id`` and text count as one document,
and a null id is treated like any other id. Texts are never truncated. If several licenses share a
digest, the smallest id is reported. Other columns are ignored, empty input gives empty output, and
an empty catalog gives no matches.
"""

from collections.abc import Iterable
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    length,
    lit,
    lower,
    map_from_arrays,
    posexplode,
    regexp_extract,
    replace,
    sha2,
    sort_array,
    split,
    substring,
    transform,
    trim,
    when,
)

from loadledger.llm.frames import select_hashed_texts
from loadledger.llm.license_catalog import (
    FULL_TEXT_DIGESTS,
    PHRASES,
    SPELLINGS,
    notices,
)
from loadledger.operators.joins import broadcast_if_small

_WORD_SEPARATOR = r"[^\p{L}\p{N}]+"
_COPYRIGHT_LINE = (
    r"^[^\p{L}\p{N}©(]*+(?:portions\s++)?"
    r"(?:copyright[\s:]*+(?:©|\(c\)|\d{4}|[\[<{])|©|\(c\)\s*+\d{4})"
)
_LIST_NUMBER = r"^[^\p{L}\p{N}]*+(?:\d{1,2}(?:\.\d{1,2})*+|[a-z]|[ivx]{2,4})[.)]\s"
_ALL_RIGHTS_RESERVED = "all rights reserved"


def _normalize_phrases(text: Column) -> Column:
    padded = concat(lit(" "), text, lit(" "))
    replacements = (
        (lit(f" {variant} "), lit(f" {canonical} "))
        for variant, canonical in PHRASES.items()
    )
    return trim(reduce(lambda acc, pair: replace(acc, *pair), replacements, padded))


def _canonical_line(line: Column) -> Column:
    spelling_map = map_from_arrays(lit(list(SPELLINGS)), lit(list(SPELLINGS.values())))

    def normalize_spelling(word: Column) -> Column:
        return when(word.isin(*SPELLINGS), spelling_map[word]).otherwise(word)

    stripped = substring(
        line, length(regexp_extract(line, _LIST_NUMBER + "|^", 0)) + 1, 1 << 30
    )
    words = split(replace(stripped, lit("&"), lit(" and ")), _WORD_SEPARATOR)
    is_copyright = regexp_extract(line, _COPYRIGHT_LINE + "|^", 0) != ""
    canonical = _normalize_phrases(
        array_join(transform(words, normalize_spelling), " ")
    )
    return when(is_copyright, "").otherwise(canonical)


def _canonical_lines(text: Column) -> Column:
    lines = split(replace(lower(text), lit("\r"), lit("\n")), "\n")
    return array_remove(transform(lines, _canonical_line), "")


def _join_lines(lines: Column) -> Column:
    """Join lines, dropping any "all rights reserved" line as part of the copyright notice."""
    return _normalize_phrases(
        array_join(array_remove(lines, _ALL_RIGHTS_RESERVED), " ")
    )


def canonical_text(text: Column) -> Column:
    """Return the canonical form of the full text, regardless of line wrapping."""
    return _join_lines(_canonical_lines(text))


def license_digests(licenses: DataFrame) -> DataFrame:
    """Build a catalog from rows of ``license_id`` and ``text``, such as the SPDX license list."""
    normalized = licenses.select(
        "license_id", canonical_text(col("text")).alias("form")
    )
    return normalized.filter("form != ''").select(
        "license_id", sha2("form", 256).alias("digest")
    )


def known_licenses(spark: SparkSession) -> DataFrame:
    """Return the built-in catalog of full-text and one-line notice digests for common licenses."""

    def create_df(pairs: Iterable[tuple[str, str]], value_column: str) -> DataFrame:
        return spark.createDataFrame(
            pa.table(list(zip(*pairs)), ["license_id", value_column])
        )

    line_digest = sha2(_canonical_lines(col("text"))[0], 256)
    notice_digests = create_df(notices(), "text").select("license_id", line_digest)
    return create_df(FULL_TEXT_DIGESTS, "digest").union(notice_digests)


def scan_licenses(docs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return one row per document with the ``digest`` of its canonical form and detected licenses.

    ``license_id`` is the license that matches the full text, or null. ``licenses`` also includes
    those whose notice matches a full line, sorted alphabetically. Only digests are joined to
    ``catalog``, which is broadcast if its measured size is small enough.
    """
    license_lookup = catalog.groupBy(col("digest").alias("part")).agg(
        F.min("license_id").alias("known")
    )
    segments = concat(array(_join_lines(col("lines"))), array_distinct("lines"))
    lines = _canonical_lines(coalesce("text", lit("")))
    is_full_text = col("place") == 0
    return (
        select_hashed_texts(docs)
        .select("doc_id", "text_hash", explode(array(lines)).alias("lines"))
        .select("doc_id", "text_hash", posexplode(segments).alias("place", "part"))
        .withColumn("part", sha2("part", 256))
        .join(broadcast_if_small(license_lookup), "part", "left")
        .filter(is_full_text | col("known").isNotNull())
        .groupBy("doc_id", "text_hash")
        .agg(
            F.max(when(is_full_text, col("part"))).alias("digest"),
            F.max(when(is_full_text, col("known"))).alias("license_id"),
            sort_array(collect_set("known")).alias("licenses"),
        )
        .drop("text_hash")
    )
