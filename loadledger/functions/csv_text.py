"""Column expressions for readers and checks that need access to raw CSV lines.

Spark's CSV source pads short lines and truncates long ones, so the original field count is lost.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    concat,
    from_csv,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    replace,
    size,
    transform,
    trim,
    when,
)

# A field and its trailing comma. Inside double quotes, commas are literal and backslash escapes.
_FIELD = r'(?s)("(?:[^"\\]++|\\.)*+"|[^,]*+),'

# Spark's CSV parser fails on a line with more fields than this.
_MAX_PARSED_FIELDS = 20_480


def is_csv_file(name: Column) -> Column:
    """Return true for ``.csv`` file names that are not hidden by a leading ``_`` or dot."""
    return name.endswith(".csv") & ~name.startswith("_") & ~name.startswith(".")


def is_blank(line: Column) -> Column:
    """Return true for lines that are empty or contain only spaces."""
    return trim(line) == ""


def _raw_fields(line: Column) -> Column:
    return regexp_extract_all(concat(line, lit(",")), lit(_FIELD), 1)


def _unquote(field: Column) -> Column:
    content = field.substr(lit(2), length(field) - 2)
    is_quoted = field.startswith('"') & field.endswith('"')
    return when(is_quoted, replace(content, lit('\\"'), lit('"'))).otherwise(field)


def field_count(line: Column) -> Column:
    """Count the fields in a line, ignoring commas inside quoted fields."""
    return size(_raw_fields(line))


def split_fields(line: Column) -> Column:
    """Split a line into an array of fields, stripping enclosing quotes."""
    return transform(_raw_fields(line), _unquote)


def parse_line(line: Column, names: Sequence[str]) -> Column:
    """Parse the leading fields into a struct, null if empty or missing; see :func:`parsed_text`.

    Spark's parser fails on too many fields, drops a leading U+FEFF and treats U+FFFF as end of
    input. To work around this, long lines are truncated, an empty field is prepended, and U+FFFF
    is encoded as a carriage return, which cannot occur within a line.
    """
    truncated = array_join(F.slice(_raw_fields(line), 1, len(names)), ",")
    safe_line = when(octet_length(line) < _MAX_PARSED_FIELDS - 1, line).otherwise(
        truncated
    )
    schema = ", ".join(f"{name} string" for name in ("in_front", *names))
    return from_csv(
        concat(lit(","), replace(safe_line, lit("\uffff"), lit("\r"))), schema
    )


def parsed_text(field: Column | str) -> Column:
    """Decode a field from :func:`parse_line`, restoring any U+FFFF characters."""
    return replace(field, lit("\r"), lit("\uffff"))
