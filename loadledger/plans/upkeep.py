"""Published dataset maintenance: withdrawal of bad source files, compaction and reconciliation."""

from collections.abc import Iterator, Mapping, Sequence
from decimal import Decimal
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    conv,
    count_if,
    element_at,
    expr,
    least,
    lit,
    pmod,
    sort_array,
    struct,
    substring,
    when,
)

from loadledger import steps
from loadledger.functions.columns import column, columns, unique_column_name
from loadledger.functions.rows import fingerprint, has_null
from loadledger.operators.comparison import except_distinct
from loadledger.operators.joins import (
    broadcast_if_small,
    compare_counts_by_key,
    join_null_safe,
    split_by_keys,
)
from loadledger.orders import (
    MONTH_COLUMN,
    ORDER_COLUMNS,
    deduplicate_orders,
    order_month,
)
from loadledger.plans.trail import AuditTrail, StepRecord
from loadledger.scratch import checkpoint
from loadledger.sources.audit_log import AuditLog
from loadledger.sources.dataset import (
    FILE_SIZE_COLUMN,
    FILE_NUMBER_COLUMN,
    FILE_PATH_COLUMN,
    ROW_INDEX_COLUMN,
    Partition,
    PartitionedDataset,
)

WITHDRAW_STEP = "withdraw files"
RECONCILE_STEP = "reconcile months"
WITHDRAWN_FILE_PREFIX = "Withdrawn file: "
UNRECONCILED_MONTHS_PREFIX = "Months that do not balance: "


def find_mostly_incomplete_files(feed: DataFrame) -> DataFrame:
    """Return each ``source_file`` in which more than half of the rows contain a null."""
    mostly_null = 2 * count_if(has_null(ORDER_COLUMNS)) > F.count("*")
    return (
        feed.groupBy("source_file")
        .agg(mostly_null.alias("bad"))
        .filter("bad")
        .drop("bad")
    )


def _find_rows_exclusive_to_files(files: DataFrame, feed: DataFrame) -> DataFrame:
    file_rows = checkpoint(
        deduplicate_orders(feed.join(files, "source_file", "left_semi"))
    )
    candidates, _ = split_by_keys(feed, file_rows, ORDER_COLUMNS, file_rows.count())
    return except_distinct(
        file_rows, candidates.join(files, "source_file", "left_anti")
    )


def withdraw_files(
    dataset: PartitionedDataset,
    feed: DataFrame,
    files: DataFrame,
    log: AuditLog,
    process_name: str = "file withdrawal",
) -> None:
    """Delete the rows that were loaded from the given source ``files`` of ``feed``.

    Rows that also appear in another file are retained. Only partitions with rows to delete are
    rewritten, so a rerun leaves the dataset unchanged. Each file is recorded in the error log
    before its rows are deleted.
    """
    trail = AuditTrail(log, process_name)
    with trail, trail.step(WITHDRAW_STEP, steps.ON_STORAGE) as step:
        dataset.recover()
        files = broadcast_if_small(files.select("source_file").distinct())
        message = concat(lit(WITHDRAWN_FILE_PREFIX), "source_file").alias(
            "error_message"
        )
        trail.report_each(WITHDRAW_STEP, steps.ON_STORAGE, files.select(message))

        deletes = checkpoint(_find_rows_exclusive_to_files(files, feed))
        months = dataset.partitions_of(deletes.withColumn(MONTH_COLUMN, order_month()))
        delete_count = sum(months.values())
        existing, _ = split_by_keys(
            dataset.read(months), deletes, ORDER_COLUMNS, delete_count
        )
        matched = join_null_safe(existing, deletes, ORDER_COLUMNS, "left_semi")
        deletes_per_month = dataset.partitions_of(matched)
        affected = dataset.read(deletes_per_month, all_columns=True)
        candidates, unmatched = split_by_keys(
            affected, deletes, ORDER_COLUMNS, delete_count
        )
        retained = join_null_safe(candidates, deletes, ORDER_COLUMNS, "left_anti")
        dataset.rewrite(
            unmatched.unionByName(dataset.arranged(retained)), deletes_per_month
        )
        step.rows, step.width = sum(deletes_per_month.values()), len(affected.columns)


def get_partition_sizes(dataset: PartitionedDataset) -> DataFrame:
    """Return the number of ``rows``, non-empty ``files`` and their ``bytes`` for each partition."""
    partition = column(dataset.partition_column)
    files = (
        dataset.read(with_origin=True)
        .groupBy(partition, FILE_PATH_COLUMN, FILE_SIZE_COLUMN)
        .count()
    )
    return files.groupBy(partition).agg(
        F.sum("count").alias("rows"),
        F.count("*").alias("files"),
        F.sum(FILE_SIZE_COLUMN).alias("bytes"),
    )


def assign_file_number(
    group: Column, files_per_group: Mapping[str | None, int], row_id: Column
) -> Column:
    """Assign each row a zero-based output file number from a range reserved for its group.

    Rows are hashed by ``row_id`` rather than by value, so even heavy duplicates spread evenly.
    """
    group_names = [name or "" for name in files_per_group]
    file_counts = list(files_per_group.values())
    group_index = array_position(lit(group_names), coalesce(group, lit(""))).cast("int")
    offset = element_at(lit([0, *accumulate(file_counts)]), group_index)
    return offset + pmod(F.hash(row_id), element_at(lit(file_counts), group_index))


def _batch_partitions(
    sizes: Mapping[Partition, int], max_bytes: int
) -> Iterator[list[Partition]]:
    """Yield batches of partitions up to ``max_bytes``. A larger partition gets its own batch."""
    batch, batch_bytes = [], 0
    for partition, size in sizes.items():
        if batch and batch_bytes + size > max_bytes:
            yield batch
            batch, batch_bytes = [], 0
        batch.append(partition)
        batch_bytes += size
    if batch:
        yield batch


def compact(
    dataset: PartitionedDataset,
    bytes_per_file: int = 384 << 20,
    min_rows_per_file: int = 500_000,
) -> DataFrame:
    """Compact partitions with too many files for their size, and return the pre-compaction sizes.

    Partitions are committed individually, or in batches if small, so an interruption repeats at
    most one partition or one file's worth of data. Each new file is written by a separate task.
    """
    dataset.recover()
    partition = column(dataset.partition_column)
    sizes_before = checkpoint(get_partition_sizes(dataset))
    target_file_count = ceil(
        least(col("bytes") / bytes_per_file, col("rows") / min_rows_per_file)
    )
    fragmented = sizes_before.filter(col("files") > target_file_count).select(
        partition, target_file_count, "bytes"
    )
    fragmented = fragmented.orderBy(partition).collect()
    file_counts = {name: count for name, count, _ in fragmented}
    for batch in _batch_partitions(
        {name: size for name, _, size in fragmented}, bytes_per_file
    ):
        rows = dataset.read(batch, all_columns=True, with_origin=True)
        metadata_columns = FILE_PATH_COLUMN, FILE_SIZE_COLUMN, ROW_INDEX_COLUMN
        file_number = assign_file_number(
            partition,
            {name: file_counts[name] for name in batch},
            struct(*metadata_columns),
        )
        dataset.rewrite(
            rows.withColumn(FILE_NUMBER_COLUMN, file_number).drop(*metadata_columns),
            batch,
        )
    return sizes_before


def reconcile_months(
    dataset: PartitionedDataset,
    raw_rows: DataFrame,
    column_names: Sequence[str],
    step: StepRecord,
) -> DataFrame:
    """Verify that each month in the dataset matches the deduplicated ``raw_rows``.

    Rows are compared on ``column_names``. Returns the ``raw_rows``, ``surplus_rows`` and
    ``published_rows`` counts per month, with a ``checksum`` of the published data. Months with a
    count or checksum mismatch are reported in ``step.finding``.

    The checksum is the sum of the first 32 bits of each fingerprint. For a month with over four
    billion rows it wraps around at 2^63, identically on both sides.
    """
    hash_prefix = conv(substring(fingerprint(column_names), 1, 8), 16, 10).cast(
        "bigint"
    )
    checksum = (F.sum(hash_prefix.cast("decimal(18,0)")) % lit(Decimal(2**63))).cast(
        "bigint"
    )
    month = column(dataset.partition_column)
    count_column = unique_column_name(raw_rows, "copies")
    distinct_rows = raw_rows.groupBy(month, *columns(column_names)).agg(
        F.count("*").alias(count_column)
    )
    raw_stats = distinct_rows.groupBy(month).agg(
        F.sum(count_column).alias("raw_rows"),
        F.sum(col(count_column) - 1).alias("surplus_rows"),
        checksum.alias("raw_checksum"),
    )
    published = dataset.read().unionByName(raw_rows.limit(0), allowMissingColumns=True)
    published_stats = published.groupBy(month).agg(
        F.count("*").alias("published_rows"), checksum.alias("checksum")
    )
    comparison = checkpoint(
        compare_counts_by_key(raw_stats, published_stats, dataset.partition_column)
    )
    is_mismatch = expr(
        "raw_rows != surplus_rows + published_rows or raw_checksum != checksum"
    )
    mismatches = collect_list(when(is_mismatch, coalesce(month, lit("undated"))))
    step.rows, unreconciled_months = comparison.agg(
        F.sum("published_rows"), sort_array(mismatches)
    ).first()
    step.width = len(published.columns)
    if unreconciled_months:
        step.finding = UNRECONCILED_MONTHS_PREFIX + steps.NAME_SEPARATOR.join(
            unreconciled_months
        )
    return comparison.drop("raw_checksum")


def reconcile(
    dataset: PartitionedDataset,
    feed: DataFrame,
    log: AuditLog,
    process_name: str = "load reconciliation",
) -> DataFrame:
    """Run :func:`reconcile_months` on published orders and their ``feed``, with audit logging."""
    raw_rows = feed.select(*ORDER_COLUMNS, order_month().alias(MONTH_COLUMN))
    trail = AuditTrail(log, process_name)
    with trail, trail.step(RECONCILE_STEP, steps.ON_STORAGE) as step:
        return reconcile_months(dataset, raw_rows, ORDER_COLUMNS, step)
