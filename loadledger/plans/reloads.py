"""Incremental loads into published orders: partition overwrite, append and order line upsert."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    struct,
    substring,
    when,
)

from loadledger import steps
from loadledger.functions.columns import column, columns
from loadledger.functions.rows import any_of
from loadledger.operators.cleansing import deduplicate_rows
from loadledger.operators.comparison import symmetric_difference
from loadledger.operators.joins import (
    broadcast_if_small,
    join_null_safe,
    split_by_keys,
    split_duplicate_candidates,
)
from loadledger.orders import (
    MONTH_COLUMN,
    ORDER_COLUMNS,
    cleanse,
    has_order_id,
    order_month,
    with_time_and_month,
)
from loadledger.plans.trail import AuditTrail
from loadledger.scratch import checkpoint
from loadledger.sources.audit_log import AuditLog
from loadledger.sources.dataset import PartitionedDataset

APPEND_STEP = "append new rows"
MERGE_STEP = "merge order lines"

LINE_KEY = ["order_id", "product"]
_LINE_VALUES = [name for name in ORDER_COLUMNS if name not in LINE_KEY]

_MAX_FILTER_RANGES = 48
_MAX_PREFIX_LENGTH = 16


def preview_reload(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Return the distinct rows that reloading the months in ``batch`` would add or remove."""
    old, new = (
        df.select(*ORDER_COLUMNS, order_month().alias(MONTH_COLUMN))
        for df in (current, batch)
    )
    # Safe to broadcast: two-digit years allow at most 1,200 months, plus null.
    batch_months = broadcast(new.select(col(MONTH_COLUMN).alias("reloaded")).distinct())
    replaced = old.join(
        batch_months, col(MONTH_COLUMN).eqNullSafe(col("reloaded")), "left_semi"
    )
    change = when(col("is_new"), "added").otherwise("removed").alias("change")
    return symmetric_difference(new, replaced, "is_new").select(
        *ORDER_COLUMNS, MONTH_COLUMN, change
    )


def reload_months(
    dataset: PartitionedDataset, batch: DataFrame, batch_name: str
) -> int:
    """Overwrite only the month partitions present in ``batch``, including the null partition.

    Partitions can then come from different batches, so ``loaded_from`` records each row's source.
    """
    rows = cleanse(batch).withColumn("loaded_from", lit(batch_name))
    return dataset.replace_partitions(rows)


def _build_range_filter(rows: DataFrame, column_name: str) -> Column:
    """Build a predicate of a few ranges covering every value of a string column in ``rows``.

    Values are grouped by the longest prefix that yields at most ``_MAX_FILTER_RANGES`` groups, as
    estimated by HyperLogLog sketches, which are nearly exact at such low cardinality. The Parquet
    reader checks the ranges against each page's min/max statistics.
    """
    value = column(column_name)
    values = rows.select(value).filter(value.isNotNull())
    prefixes = [
        substring(value, 1, length) for length in range(1, _MAX_PREFIX_LENGTH + 1)
    ]
    cardinalities = values.agg(
        *(hll_sketch_estimate(hll_sketch_agg(p)) for p in prefixes)
    ).first()
    prefix_length = sum(count <= _MAX_FILTER_RANGES for count in cardinalities)
    ranges = (
        values.groupBy(substring(value, 1, prefix_length))
        .agg(F.min(value), F.max(value))
        .collect()
    )
    return any_of(
        [value.isNull(), *(value.between(low, high) for _, low, high in ranges)]
    )


def find_unpublished_rows(
    dataset: PartitionedDataset,
    rows: DataFrame,
    transform: Callable[[DataFrame], DataFrame] = with_time_and_month,
    lineage_column: str | None = None,
) -> DataFrame:
    """Return the distinct ``rows`` not yet in the dataset, with the columns added by ``transform``.

    ``rows`` is evaluated once. An existing duplicate has the same month and date, so only those
    month partitions are listed and only the Parquet pages around those dates are read. On both
    sides, only candidate matches are shuffled for comparison.
    """
    dataset.recover()
    rows = deduplicate_rows(rows, lineage_column)
    if not dataset.partitions():
        return transform(rows)
    join_keys = [name for name in rows.columns if name != lineage_column]
    rows = checkpoint(transform(rows))
    months = dataset.partitions_of(rows)
    existing = dataset.read(months).unionByName(rows.limit(0), allowMissingColumns=True)
    if dataset.sort_column in join_keys:
        existing = existing.filter(_build_range_filter(rows, dataset.sort_column))
    candidates, _ = split_by_keys(
        existing.select(columns(join_keys)), rows, join_keys, sum(months.values())
    )
    candidates = checkpoint(candidates)
    possible_duplicates, new_rows = split_by_keys(
        rows, candidates, join_keys, candidates.count()
    )
    return new_rows.union(
        join_null_safe(possible_duplicates, candidates, join_keys, "left_anti")
    )


def append_new_rows(
    dataset: PartitionedDataset,
    batch: DataFrame,
    log: AuditLog,
    process_name: str = "incremental order load",
) -> DataFrame:
    """Append the rows that are not yet in the dataset, and return them.

    New rows are identified by comparing against the stored data, so a retry after an interruption
    appends only the rows that are still missing.
    """
    with AuditTrail(log, process_name) as trail, trail.step(
        APPEND_STEP, steps.ON_STORAGE
    ) as step:
        new_rows = checkpoint(
            find_unpublished_rows(dataset, batch.select(*ORDER_COLUMNS))
        )
        step.rows, step.width = dataset.append(new_rows), len(new_rows.columns)
    return new_rows


def _filter_valid_keys(feed: DataFrame) -> DataFrame:
    return feed.filter(has_order_id() & col("product").isNotNull())


def latest_lines(feed: DataFrame) -> DataFrame:
    """Return the entire latest record for each order line, including its ``arrived_at``.

    Ties on arrival time are broken by the value columns, so the result is independent of row
    order. Header rows and rows with an incomplete key are excluded.
    """
    return (
        _filter_valid_keys(feed)
        .groupBy(*LINE_KEY)
        .agg(F.max(struct("arrived_at", *_LINE_VALUES)).alias("newest"))
        .select(
            *LINE_KEY, *(f"newest.{name}" for name in (*_LINE_VALUES, "arrived_at"))
        )
    )


def _detect_changes(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    values = struct(*_LINE_VALUES)
    old = existing.select(
        *LINE_KEY, values.alias("old_values"), col(MONTH_COLUMN).alias("old_month")
    )
    action = when(col("old_values").isNull(), "inserted").otherwise("updated")
    return (
        incoming.join(old, LINE_KEY, "left")
        .filter(~col("old_values").eqNullSafe(values))
        .select(*ORDER_COLUMNS, "old_month", action.alias("action"))
    )


def publish_latest_lines(target: PartitionedDataset, feed: DataFrame) -> int:
    """Initialize a current-state table with the latest version of each order line in ``feed``."""
    possible_duplicates, unique_lines = split_duplicate_candidates(
        _filter_valid_keys(feed), LINE_KEY
    )
    lines = (
        latest_lines(possible_duplicates)
        .drop("arrived_at")
        .unionByName(unique_lines.select(*ORDER_COLUMNS))
    )
    return target.replace(with_time_and_month(lines))


def upsert_lines(
    target: PartitionedDataset,
    batch: DataFrame,
    log: AuditLog,
    process_name: str = "order line merge",
) -> DataFrame:
    """Upsert the latest version of each order line in ``batch`` into the current-state table.

    Incoming versions always take precedence. Only month partitions with changes are rewritten.
    Returns the changed keys, each with its ``action``: ``inserted`` or ``updated``.
    """
    with AuditTrail(log, process_name) as trail, trail.step(
        MERGE_STEP, steps.ON_STORAGE
    ) as step:
        target.recover()
        existing, _ = split_by_keys(target.read(), batch, LINE_KEY, batch.count())
        changes = checkpoint(_detect_changes(existing, latest_lines(batch)))
        actions = broadcast_if_small(changes.select(*LINE_KEY, "action"))
        incoming = with_time_and_month(changes.select(*ORDER_COLUMNS))
        old_months = changes.filter("action = 'updated'").select("old_month")
        months = target.partitions_of(incoming.select(MONTH_COLUMN).union(old_months))
        affected = target.read(months, all_columns=True)
        change_count = actions.count()
        candidates, unmatched = split_by_keys(affected, changes, LINE_KEY, change_count)
        unchanged = candidates.join(actions, LINE_KEY, "left_anti")
        merged = target.arranged(
            unchanged.unionByName(incoming, allowMissingColumns=True)
        )
        target.rewrite(unmatched.unionByName(merged, allowMissingColumns=True), months)
        step.rows, step.width = change_count, len(incoming.columns)
    return actions


def with_merge_actions(lines: DataFrame, actions: DataFrame) -> DataFrame:
    """Add the ``action`` taken by :func:`upsert_lines` to each line, or ``unchanged`` if none."""
    candidates, unmatched = split_by_keys(lines, actions, LINE_KEY, actions.count())
    joined = candidates.join(actions, LINE_KEY, "left").unionByName(
        unmatched, allowMissingColumns=True
    )
    return joined.fillna({"action": "unchanged"})
