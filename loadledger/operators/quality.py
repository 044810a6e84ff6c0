"""Data quality checks for the load: missing columns, nulls and duplicate rows."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    create_map,
    explode,
    get,
    inline,
    lit,
    map_from_entries,
    size,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.types import StringType

from loadledger import steps
from loadledger.functions.columns import columns
from loadledger.functions.rows import (
    fingerprint,
    null_indicator,
    row_digest,
    row_hash,
    row_text,
)
from loadledger.operators.joins import (
    broadcast_if_small,
    filter_groups,
    has_multiple_values,
)
from loadledger.scratch import checkpoint

# With 128 bits, the probability of any hash collision among a trillion rows is below 1e-14.
_KEY_BYTES = 16


def _sum_or_zero(value: Column | str) -> Column:
    return coalesce(F.sum(value), lit(0))


def _rename_by_position(df: DataFrame) -> DataFrame:
    """Rename the columns by position to avoid name collisions with helper columns."""
    return df.toDF(*(f"value_{index}" for index in range(len(df.columns))))


def _explode_null_counts(names: Sequence[str], null_counts: Column) -> Column:
    return inline(
        array(
            *(
                struct(
                    lit(name).alias("column_name"),
                    lit(index + 1).alias("position"),
                    null_counts[index].alias("null_count"),
                )
                for index, name in enumerate(names)
            )
        )
    )


def missing_columns(df: DataFrame, expected: Iterable[str]) -> list[str]:
    """Return the expected columns missing from ``df``, in order. Case and whitespace matter."""
    present = frozenset(df.columns)
    return [name for name in expected if name not in present]


def format_missing_columns_message(
    df: DataFrame, expected: Iterable[str]
) -> str | None:
    """Return a message listing the :func:`missing_columns`, or None if there are none."""
    missing = missing_columns(df, expected)
    return (
        steps.MISSING_COLUMNS_PREFIX + steps.NAME_SEPARATOR.join(missing)
        if missing
        else None
    )


def format_null_columns_message(null_counts: Mapping[str, int]) -> str | None:
    """Return a message listing the columns that contain nulls, or None if there are none."""
    names = [name for name, count in null_counts.items() if count]
    return (
        steps.NULL_COLUMNS_PREFIX + steps.NAME_SEPARATOR.join(names) if names else None
    )


def get_table_shape(df: DataFrame) -> DataFrame:
    """Return one row with ``row_count`` and ``column_count``."""
    return df.agg(
        F.count("*").alias("row_count"), lit(len(df.columns)).alias("column_count")
    )


def count_distinct_rows(df: DataFrame) -> int:
    """Count distinct rows. Only digests are shuffled, regardless of row width."""
    return df.select(unhex(row_digest(df.columns))).distinct().count()


def null_profile(df: DataFrame) -> DataFrame:
    """Return each column's ``null_count`` with the table's ``row_count``, using a single scan."""
    null_counts = array(
        *(_sum_or_zero(null_indicator(value)) for value in columns(df.columns))
    )
    totals_df = df.agg(
        null_counts.alias("null_counts"), F.count("*").alias("row_count")
    )
    return totals_df.select(
        _explode_null_counts(df.columns, col("null_counts")), "row_count"
    )


def with_fingerprint(df: DataFrame) -> DataFrame:
    """Add each row's concatenated text as ``row_concat`` and its fingerprint as ``row_sha256``."""
    return df.withColumns(
        {"row_concat": row_text(df.columns), "row_sha256": fingerprint(df.columns)}
    )


def find_duplicate_fingerprints(df: DataFrame) -> DataFrame:
    """Return the fingerprints shared by multiple rows, with their row counts."""
    return (
        df.groupBy(fingerprint(df.columns).alias("row_sha256"))
        .agg(F.count("*").alias("row_count"))
        .filter("row_count > 1")
    )


def _aggregate_partition_profiles(
    profiles_df: DataFrame, num_columns: int
) -> DataFrame:
    null_counts = (
        _sum_or_zero(get("null_counts", index)) for index in range(num_columns)
    )
    partition_sizes = sort_array(collect_list(struct("part", "row_count")))
    return profiles_df.agg(
        _sum_or_zero("row_count").alias("row_count"),
        array(*null_counts).alias("null_counts"),
        _sum_or_zero("duplicate_groups").alias("duplicate_groups"),
        _sum_or_zero("surplus_rows").alias("surplus_rows"),
        F.max("most_copies").alias("most_copies"),
        map_from_entries(partition_sizes).alias("part_sizes"),
    )


def profile_table(
    df: DataFrame, *, exact: bool = False, part: Column | None = None
) -> DataFrame:
    """Compute all metrics for the load's checks as one row, using one scan and one shuffle.

    Rows are grouped by fingerprint, which keeps the shuffle small regardless of row width, or by
    value if ``exact``. In exact mode, all-string rows are grouped by their :func:`row_digest`
    instead. Only the first 128 bits of either hash are shuffled.

    The result has ``row_count``, ``null_counts`` (one per column),
    ``duplicate_groups`` (a row present five times adds 1), ``surplus_rows`` (that row adds 4),
    and the messages ``null_finding`` and ``duplicate_finding``, each null if its check passes.

    ``part`` is a non-null, low-cardinality integer partition expression. It adds ``part_sizes``, a
    map of row counts per partition value in which each group counts toward its maximum value, and
    ``most_copies``, the size of the largest group.
    """
    names = _rename_by_position(df).columns
    renamed_df = df.select("*", lit(0) if part is None else part).toDF(*names, "part")
    group_aggs = F.count("*").alias("copies"), F.max("part").alias("part")
    if exact and any(field.dataType != StringType() for field in df.schema):
        groups_df = renamed_df.groupBy(*names).agg(*group_aggs)
        null_counts = [null_indicator(col(name)) * col("copies") for name in names]
    else:
        digest = unhex(row_digest(names) if exact else fingerprint(names))
        groups_df = renamed_df.groupBy(
            digest.substr(1, _KEY_BYTES).alias("digest")
        ).agg(
            *group_aggs,
            *(F.sum(null_indicator(col(name))).alias(name) for name in names),
        )
        null_counts = names
    metrics = (
        _sum_or_zero("copies").alias("row_count"),
        array(*map(_sum_or_zero, null_counts)).alias("null_counts"),
        count_if(col("copies") > 1).alias("duplicate_groups"),
        _sum_or_zero(col("copies") - 1).alias("surplus_rows"),
    )
    if part is None:
        totals_df = groups_df.agg(*metrics)
    else:
        profiles_df = groups_df.groupBy("part").agg(
            *metrics, F.max("copies").alias("most_copies")
        )
        totals_df = _aggregate_partition_profiles(profiles_df, len(names))
    null_columns = F.filter(
        lit(df.columns), lambda _, index: get("null_counts", index) > 0
    )
    null_names = array_join(null_columns, steps.NAME_SEPARATOR)
    duplicates = col("duplicate_groups")
    return totals_df.withColumns(
        {
            "null_finding": when(
                size(null_columns) > 0,
                concat(lit(steps.NULL_COLUMNS_PREFIX), null_names),
            ),
            "duplicate_finding": when(
                duplicates > 0,
                concat(lit(steps.DUPLICATES_PREFIX), duplicates.cast("string")),
            ),
        }
    )


def findings(df: DataFrame, *, exact: bool = False) -> DataFrame:
    """Return the warnings loading ``df`` would log: ``sub_process_name`` and ``error_message``."""
    messages = create_map(
        lit(steps.CHECK_NULLS),
        "null_finding",
        lit(steps.CHECK_DUPLICATES),
        "duplicate_finding",
    )
    return (
        profile_table(df, exact=exact)
        .select(explode(messages).alias("sub_process_name", "error_message"))
        .filter("error_message is not null")
    )


def compute_quality_metrics(df: DataFrame) -> DataFrame:
    """Return each column's null count, with the table's row count and exact duplicate counts."""
    return profile_table(df, exact=True).select(
        _explode_null_counts(df.columns, col("null_counts")),
        "row_count",
        "duplicate_groups",
        "surplus_rows",
    )


def duplicate_summary(df: DataFrame) -> DataFrame:
    """Return one row counting duplicate fingerprints, exact duplicate groups and surplus rows."""
    renamed_df = _rename_by_position(df)
    fingerprint_counts_df = (
        renamed_df.groupBy(*renamed_df.columns)
        .agg(F.count("*").alias("copies"))
        .groupBy(unhex(fingerprint(renamed_df.columns)))
        .agg(
            F.sum("copies").alias("rows"),
            F.count("*").alias("variants"),
            count_if(col("copies") > 1).alias("repeated_variants"),
        )
    )
    return fingerprint_counts_df.agg(
        _sum_or_zero("rows").alias("row_count"),
        lit(len(df.columns)).alias("column_count"),
        _sum_or_zero("variants").alias("distinct_rows"),
        _sum_or_zero(col("rows") - col("variants")).alias("surplus_rows"),
        _sum_or_zero("repeated_variants").alias("exact_groups"),
        count_if(col("rows") > 1).alias("fingerprint_groups"),
    )


def find_fingerprint_collisions(df: DataFrame) -> DataFrame:
    """Return the distinct rows that share a fingerprint with a different row.

    ``copy_count`` is how often the row itself occurs, and ``variant_count`` is how many distinct
    rows share its ``row_sha256``.
    """
    candidates_df = filter_groups(
        df, xxhash64(row_text(df.columns)), has_multiple_values(row_hash(df.columns))
    )
    variants_df = checkpoint(
        candidates_df.groupBy(*columns(df.columns))
        .agg(F.count("*").alias("copy_count"))
        .withColumn("row_sha256", fingerprint(df.columns))
    )
    variant_counts_df = variants_df.groupBy("row_sha256").agg(
        F.count("*").alias("variant_count")
    )
    collisions_df = broadcast_if_small(variant_counts_df.filter("variant_count > 1"))
    return variants_df.join(collisions_df, "row_sha256").select(
        *columns(df.columns), "row_sha256", "copy_count", "variant_count"
    )
