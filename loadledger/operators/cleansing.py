"""Data cleansing and derived columns for the load."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from loadledger.functions.columns import (
    column,
    columns,
    normalize_name,
    required_column,
    unique_column_name,
)
from loadledger.functions.rows import has_null, is_empty, row_hash
from loadledger.functions.times import month_key, parse_utc, utc_day
from loadledger.operators.placement import Placement


def _data_columns(df: DataFrame, lineage_column: str | None) -> list[str]:
    return [name for name in df.columns if name != lineage_column]


def deduplicate_rows(
    df: DataFrame, lineage_column: str | None = None, placement: Placement | None = None
) -> DataFrame:
    """Remove duplicate rows using null-safe comparison of values, never hashes.

    ``lineage_column`` is excluded from the comparison and its minimum value is kept.
    With a ``placement``, the same shuffle also partitions the output. Duplicates are then removed
    only after the shuffle, so avoid it for tables dominated by duplicates of a single row.
    """
    if placement:
        task_col = unique_column_name(df, "task")
        partitioned = placement.deal(
            df, row_hash(_data_columns(df, lineage_column)), task_col
        )
        return deduplicate_rows(partitioned, lineage_column).drop(task_col)
    if lineage_column is None:
        return df.distinct()
    first_source = F.min(column(lineage_column)).alias(lineage_column)
    deduplicated = df.groupBy(*columns(_data_columns(df, lineage_column))).agg(
        first_source
    )
    return deduplicated.select(*columns(df.columns))


def deduplicate_with_counts(df: DataFrame, lineage_column: str) -> DataFrame:
    """Deduplicate like :func:`deduplicate_rows`, adding ``file_count`` and ``copy_count``."""
    return (
        df.groupBy(*columns(df.columns))
        .agg(count("*").alias("copy_count"))
        .groupBy(*columns(_data_columns(df, lineage_column)))
        .agg(
            F.min(column(lineage_column)).alias(lineage_column),
            count("*").alias("file_count"),
            F.sum("copy_count").alias("copy_count"),
        )
    )


def drop_null_rows(
    df: DataFrame, how: str = "any", lineage_column: str | None = None
) -> DataFrame:
    """Drop rows where ``"any"`` or ``"all"`` of the data columns are null."""
    predicates = {"any": has_null, "all": is_empty}
    if how not in predicates:
        raise ValueError(f"how must be 'any' or 'all', not {how!r}")
    return df.filter(~predicates[how](_data_columns(df, lineage_column)))


def _with_new_column(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column, raising on a name collision where Spark would silently overwrite."""
    for existing in df.columns:
        if normalize_name(df.sparkSession, existing) == normalize_name(
            df.sparkSession, name
        ):
            raise ValueError(
                f"Cannot add {name!r} beside the input's {existing!r}; set another name"
            )
    return df.withColumn(name, value)


def with_parsed_time(
    df: DataFrame, source_col: str, pattern: str, output_col: str
) -> DataFrame:
    """Add ``source_col`` parsed as a timestamp, or null where it doesn't match ``pattern``."""
    return _with_new_column(
        df, output_col, parse_utc(required_column(df, source_col), pattern)
    )


def with_month(df: DataFrame, source_col: str, output_col: str) -> DataFrame:
    """Add the month of the timestamp in ``source_col``, formatted as ``yyyy-MM``."""
    return _with_new_column(df, output_col, month_key(required_column(df, source_col)))


def with_day(df: DataFrame, source_col: str, output_col: str) -> DataFrame:
    """Add the calendar date of the timestamp in ``source_col``."""
    return _with_new_column(df, output_col, utc_day(required_column(df, source_col)))
