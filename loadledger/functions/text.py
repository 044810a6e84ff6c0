"""Text normalization expressions."""

from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql.functions import lower, regexp_replace, translate, trim


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def normalize_text(text: Column) -> Column:
    """Lowercase, trim and collapse repeated spaces."""
    return regexp_replace(trim(lower(text)), " {2,}", " ")


def format_pattern(text: Column) -> Column:
    """Return a value's format mask: each digit becomes ``9`` and each ASCII letter ``a``."""
    return translate(
        text, digits + ascii_letters, "9" * len(digits) + "a" * len(ascii_letters)
    )


def is_placeholder(text: Column) -> Column:
    """Return true for missing-value placeholders: blank, ``null``, ``nan`` or ``n/a``."""
    return text.rlike(r"\A *+(?i:null|nan|n/a)? *+\z")


def mask_numbers(text: Column) -> Column:
    """Replace each sequence of digits with ``#``."""
    return regexp_replace(text, "[0-9]+", "#")
