"""Running totals, previous rows and exact quantiles that scale to skewed groups.

A window function processes each group in a single task. Here the rows are first range partitioned
into partitions of similar size. Each partition is windowed independently, starting from one seed
row per group that aggregates the preceding partitions, so a large group spans many tasks.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    spark_partition_id,
    struct,
    when,
)

from loadledger.operators.joins import broadcast_if_small, join_null_safe
from loadledger.scratch import checkpoint

_SLICE = "_slice"
_IS_ROW = "_is_row"


def _preceding_rows_window(keys: Sequence[str], order_by: Sequence[str]):
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _with_preceding_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[[str], Column],
    values: Mapping[str, Column],
) -> DataFrame:
    """Add ``agg_func`` of each value over the group's preceding rows; null for the first row.

    ``agg_func`` must give the same result on partial aggregates, as ``sum`` and ``max`` do.
    """
    # Range boundaries are sampled, so checkpoint to give both branches the same partitioning.
    ranged_df = df.withColumns(dict(values)).repartitionByRange(*keys, *order_by)
    partitioned_df = checkpoint(ranged_df.withColumn(_SLICE, spark_partition_id()))
    seeds_df = (
        partitioned_df.groupBy(_SLICE, *keys)
        .agg(*(agg_func(name).alias(name) for name in values))
        .withColumns(
            {
                name: agg_func(name).over(_preceding_rows_window(keys, [_SLICE]))
                for name in values
            }
        )
    )
    partition_window = _preceding_rows_window([_SLICE, *keys], [_IS_ROW, *order_by])
    return (
        partitioned_df.withColumn(_IS_ROW, lit(True))
        .unionByName(seeds_df.withColumn(_IS_ROW, lit(False)), allowMissingColumns=True)
        .withColumns({name: agg_func(name).over(partition_window) for name in values})
        .filter(_IS_ROW)
        .drop(_SLICE, _IS_ROW)
    )


def with_preceding_sums(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    values: Mapping[str, Column],
) -> DataFrame:
    """Add a column per entry in ``values`` with its sum over the group's preceding rows.

    ``keys`` and ``order_by`` together must uniquely identify a row, so aggregate ties first.
    """
    sums_df = _with_preceding_aggregates(df, keys, order_by, F.sum, values)
    return sums_df.withColumns({name: coalesce(name, lit(0)) for name in values})


def with_preceding_max(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    values: Mapping[str, Column],
) -> DataFrame:
    """Add a column per entry in ``values`` with its maximum over the group's preceding rows.

    Rows that tie on ``keys`` and ``order_by`` are ordered arbitrarily and always share a partition.
    """
    return _with_preceding_aggregates(df, keys, order_by, F.max, values)


def with_previous_row(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add the previous row in the group as the struct ``previous``; null for the first row.

    ``keys`` and ``order_by`` together must uniquely identify a row.
    """
    other_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    return with_preceding_max(
        df, keys, order_by, {"previous": struct(*order_by, *other_cols)}
    )


def with_rank(
    df: DataFrame, keys: Sequence[str], order_by: str, rank_col: str
) -> DataFrame:
    """Add each row's 1-based rank by ``order_by`` in its group; ties share a rank and leave gaps."""
    tie_counts_df = df.groupBy(*keys, order_by).agg(count("*").alias(rank_col))
    ranks_df = with_preceding_sums(
        tie_counts_df, keys, [order_by], {rank_col: col(rank_col)}
    )
    return join_null_safe(
        df, ranks_df.withColumn(rank_col, col(rank_col) + 1), [*keys, order_by]
    )


def exact_percentiles(
    histogram_df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percents: Mapping[str, int],
) -> DataFrame:
    """Return nearest-rank percentiles: the value at rank ``ceil(percent * n / 100)`` per group.

    ``histogram_df`` has one row per group and non-null value, with its ``count``. It is processed
    in range partitions, whereas Spark's ``percentile`` holds a group's values in one task's memory.
    """
    counts_df = histogram_df.select(*keys, value_col, "count")
    cumulative_df = with_preceding_sums(
        counts_df, keys, [value_col], {"_smaller": col("count")}
    )
    sizes_df = broadcast_if_small(
        cumulative_df.groupBy(*keys).agg(F.sum("count").alias("_size"))
    )

    def percentile(percent: int) -> Column:
        return F.max(
            when(100 * col("_smaller") < percent * col("_size"), col(value_col))
        )

    grouped = join_null_safe(cumulative_df, sizes_df, keys).groupBy(*keys)
    return grouped.agg(
        *(percentile(percent).alias(name) for name, percent in percents.items())
    )
