"""Row-level expressions: null checks, fingerprints and hashes."""

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    lit,
    octet_length,
    sha2,
    when,
    xxhash64,
)

from loadledger.functions.columns import column, columns

FINGERPRINT_SEPARATOR = "||"


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with logical AND."""
    return reduce(operator.and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with logical OR."""
    return reduce(operator.or_, conditions, lit(False))


def null_indicator(col: Column) -> Column:
    """Return 1 for null, else 0. NaN, blanks and the string ``NULL`` count as non-null."""
    return col.isNull().cast("int")


def has_null(names: Sequence[str]) -> Column:
    """Return true if any of the columns is null."""
    return any_of(col.isNull() for col in columns(names))


def is_empty(names: Sequence[str]) -> Column:
    """Return true if all of the columns are null."""
    return all_of(col.isNull() for col in columns(names))


def row_text(names: Sequence[str]) -> Column:
    """Concatenate the row's non-null values in column order, separated by ``||``."""
    return concat_ws(
        FINGERPRINT_SEPARATOR, *(col.cast("string") for col in columns(names))
    )


def fingerprint(names: Sequence[str]) -> Column:
    """Return the SHA-256 of :func:`row_text` as 64 hex digits.

    Distinct rows can collide, such as ``('a', null)`` and ``(null, 'a')``, so this is suitable
    for reporting duplicates but not for deduplication.
    """
    return sha2(row_text(names), 256)


def _value_lengths(names: Sequence[str]) -> list[Column]:
    return [
        coalesce(octet_length(col.cast("string")), lit(-1)) for col in columns(names)
    ]


def row_digest(names: Sequence[str]) -> Column:
    """Return a SHA-256 that identifies the row, including null positions and field boundaries."""
    return sha2(concat_ws(",", *_value_lengths(names), row_text(names)), 256)


def row_hash(names: Sequence[str], seed: int = 0) -> Column:
    """Return a fast 64-bit row hash that, unlike plain ``xxhash64``, includes null positions."""
    cols = columns(names)
    return xxhash64(lit(seed), *cols, *(col.isNull() for col in cols))


def value_hash(name: str) -> Column:
    """Return a fast 64-bit hash of one column, preserving nulls."""
    return when(column(name).isNotNull(), xxhash64(column(name)))
