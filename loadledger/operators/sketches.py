"""Single-scan approximate aggregates. Only bounded-size sketches are shuffled, never the rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    count,
    explode,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    struct,
)

from loadledger.functions.columns import column

# 2^14 registers give a standard error of 0.8%.
_HLL_PRECISION = 14

# Tracking this many items uses a 2^15-slot table, which overcounts by under 0.011% of the rows.
_MAX_TRACKED_ITEMS = 24_000
_MIN_SUPPORT = 0.001
_TASKS_PER_MERGE = 1024


def estimate_distinct_counts(
    df: DataFrame, key: str, total_label: str, hashes: Mapping[str, Column]
) -> DataFrame:
    """Return ``row_count`` and approximate distinct counts per ``key`` and for the whole table.

    ``hashes`` are 64-bit hashes of the values to count, null for missing values. The grand total
    row is labelled ``total_label`` and merges the groups' sketches to avoid a second scan.
    """
    sketches_df = df.groupBy(key).agg(
        count("*").alias("row_count"),
        *(
            hll_sketch_agg(value, _HLL_PRECISION).alias(name)
            for name, value in hashes.items()
        ),
    )
    fallback_df = df.sparkSession.range(1, numPartitions=1).select(
        lit(total_label).alias(key)
    )
    return (
        sketches_df.withColumn(key, explode(array(key, lit(total_label))))
        .unionByName(fallback_df, allowMissingColumns=True)
        .groupBy(key)
        .agg(
            coalesce(F.sum("row_count"), lit(0)).alias("row_count"),
            *(hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in hashes),
        )
    )


def estimate_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
    rank_error: float = 0.001,
) -> DataFrame:
    """Return ``record_count`` and quantiles per group, within a relative ``rank_error``."""
    estimates = percentile_approx(
        value_col, list(probabilities.values()), int(1 / rank_error)
    )
    return df.groupBy(*keys).agg(
        count("*").alias("record_count"),
        *(estimates[index].alias(name) for index, name in enumerate(probabilities)),
    )


def estimate_frequent_values(
    df: DataFrame, min_share: float = _MIN_SUPPORT
) -> DataFrame:
    """Return each column's non-null values that occur in at least ``min_share`` of the rows.

    There are no false negatives, and ``approx_count`` overcounts by less than 0.011% of the rows.
    Per-task sketches are merged in two stages, so no single task has to read them all.
    """
    if min_share < _MIN_SUPPORT:
        raise ValueError(f"min_share must be at least {_MIN_SUPPORT}")
    max_items = lit(_MAX_TRACKED_ITEMS)

    def build_sketch(name: str) -> Column:
        counts = call_function(
            "approx_top_k_accumulate", column(name).cast("string"), max_items
        )
        return struct(lit(name).alias("column_name"), counts.alias("sketch"))

    merged_sketch = call_function("approx_top_k_combine", col("sketch"), max_items)
    top_k = call_function(
        "approx_top_k_estimate", merged_sketch, lit(int(2 / min_share))
    )
    return (
        df.groupBy(floor(spark_partition_id() / _TASKS_PER_MERGE))
        .agg(
            count("*").alias("rows"),
            array(*map(build_sketch, df.columns)).alias("sketches"),
        )
        .select("rows", inline("sketches"))
        .groupBy("column_name")
        .agg(F.sum("rows").alias("rows"), top_k.alias("commonest"))
        .select("column_name", "rows", inline("commonest"))
        .filter(col("item").isNotNull() & (col("count") / col("rows") >= min_share))
        .selectExpr("column_name", "item as frequent_value", "count as approx_count")
    )
