"""Null-safe, row-level comparison of two tables.

The tables are unioned and aggregated instead of joined. This takes one shuffle, and map-side
aggregation combines any number of duplicate rows before it.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, col, explode, least, lit, sequence

from loadledger.functions.columns import columns, unique_column_name

_COPIES_PER_CHUNK = 10_000


def _union_with_sign(left: DataFrame, right: DataFrame, sign_col: str) -> DataFrame:
    right = right.select(*columns(left.columns))
    return left.withColumn(sign_col, lit(1)).union(right.withColumn(sign_col, lit(-1)))


def symmetric_difference(left: DataFrame, right: DataFrame, flag_col: str) -> DataFrame:
    """Return distinct rows found in only one table; ``flag_col`` is true for rows from ``left``."""
    return (
        _union_with_sign(left, right, flag_col)
        .groupBy(*columns(left.columns))
        .agg((F.min(flag_col) + F.max(flag_col)).alias(flag_col))
        .filter(col(flag_col) != 0)
        .withColumn(flag_col, col(flag_col) > 0)
    )


def except_distinct(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return distinct rows in ``left`` but not ``right``, compared on the columns of ``left``."""
    flag_col = unique_column_name(left, "is_new")
    return symmetric_difference(left, right, flag_col).filter(flag_col).drop(flag_col)


def except_all(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the multiset difference ``left`` minus ``right``, preserving duplicates.

    Equivalent to ``exceptAll``, which materializes all copies of a row in one task's memory. This
    version generates them in bounded chunks distributed across the cluster.
    """
    count_col = unique_column_name(left, "copies")
    chunk_col = unique_column_name(left, "chunk_start")
    data_cols = columns(left.columns)
    chunk_starts = sequence(lit(0), col(count_col) - 1, lit(_COPIES_PER_CHUNK))
    chunk_size = least(col(count_col) - col(chunk_col), lit(_COPIES_PER_CHUNK)).cast(
        "int"
    )
    return (
        _union_with_sign(left, right, count_col)
        .groupBy(*data_cols)
        .agg(F.sum(count_col).alias(count_col))
        .filter(col(count_col) > 0)
        .withColumn(chunk_col, explode(chunk_starts))
        .repartition(
            left.sparkSession.sparkContext.defaultParallelism, *data_cols, chunk_col
        )
        .withColumn(count_col, explode(array_repeat(lit(1), chunk_size)))
        .select(*data_cols)
    )
