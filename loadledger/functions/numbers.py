"""Numeric expressions. Parsing is strict: input is not trimmed and malformed values become null."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, lit, when


def parse_whole_number(text: Column, max_digits: int = 18) -> Column:
    """Parse a digits-only string as a bigint."""
    return when(text.rlike(rf"\A\d{{1,{max_digits}}}\z"), text.try_cast("bigint"))


def parse_quantity(text: Column) -> Column:
    """Parse a positive integer of up to nine digits."""
    return when(text.rlike(r"\A(?!0+\z)\d{1,9}\z"), text.try_cast("bigint"))


def price(text: Column) -> Column:
    """Parse an amount with up to nine integer and two fractional digits as an exact decimal."""
    return when(text.rlike(r"\A\d{1,9}(\.\d\d?)?\z"), text.try_cast("decimal(11,2)"))


def single_bit(index: Column) -> Column:
    """Return a bigint mask with one bit set, selected by the low six bits of ``index``."""
    return call_function(
        "shiftleft", lit(1).cast("bigint"), index.bitwiseAND(63).cast("int")
    )


def is_finite(value: Column) -> Column:
    """Return false for both infinities and for NaN, which Spark sorts above infinity."""
    return F.abs(value) < float("inf")
