"""Queries that publish, update and read order datasets partitioned by month."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import ceil, col, count, struct, trunc

from loadledger.operators.joins import compare_counts_by_key
from loadledger.orders import (
    COLUMN_TO_HEADER,
    MONTH_COLUMN,
    ORDER_COLUMNS,
    has_bad_date,
    order_month,
)
from loadledger.plans import publishing, reloads, upkeep
from loadledger.queries import sql_parts as sql
from loadledger.queries.sandbox import Sandbox
from loadledger.scratch import checkpoint
from loadledger.sources.tables import read_orders, read_table

_ROWS_PER_LOAD_TASK = 1_000_000

_FEED = sql.cleansed("order_feed")
_RESENDS = sql.cleansed("order_resends")
_MONTH_IS_RESENT = f"""EXISTS (
    FROM {_RESENDS} AS resent WHERE resent.report_month IS NOT DISTINCT FROM feed.report_month)"""


def month_pruned_read(
    spark: SparkSession,
    data_dir: str,
    months: Sequence[str] = ("2024-01", "2024-02", "2024-03"),
) -> DataFrame:
    """Publish the full feed, then read the given months using partition pruning."""
    return (
        Sandbox(spark)
        .published(read_orders(spark, data_dir, "order_feed"))
        .read(months)
    )


MONTH_PRUNED_READ_SQL = f"""
    SELECT * FROM {_FEED} WHERE report_month IN ('2024-01', '2024-02', '2024-03')"""


def reload_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that reloading the resent months would add or remove."""
    feed_df = read_orders(spark, data_dir, "order_feed")
    return reloads.preview_reload(
        feed_df, read_orders(spark, data_dir, "order_resends")
    )


RELOAD_DIFF_SQL = f"""
    SELECT {sql.SIX}, report_month, 'added' AS change FROM (FROM {_RESENDS} EXCEPT FROM {_FEED})
    UNION ALL
    SELECT {sql.SIX}, report_month, 'removed' FROM (FROM {_FEED} EXCEPT FROM {_RESENDS}) AS feed
    WHERE {_MONTH_IS_RESENT}"""


def month_overwrite_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the feed, overwrite the resent month partitions, and return the final dataset."""
    dataset = Sandbox(spark).orders("loaded_from string")
    for name in ("order_feed", "order_resends"):
        reloads.reload_months(dataset, read_orders(spark, data_dir, name), name)
    return dataset.read().select(*ORDER_COLUMNS, MONTH_COLUMN, "loaded_from")


MONTH_OVERWRITE_LOAD_SQL = f"""
    SELECT {sql.SIX}, report_month, 'order_resends' AS loaded_from FROM {_RESENDS}
    UNION ALL
    SELECT {sql.SIX}, report_month, 'order_feed' FROM {_FEED} AS feed
    WHERE NOT {_MONTH_IS_RESENT}"""


def incremental_append_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the feed, append new rows from the resends, and return the appended rows."""
    sandbox = Sandbox(spark)
    dataset = sandbox.published(read_orders(spark, data_dir, "order_feed"))
    resends_df = read_orders(spark, data_dir, "order_resends")
    return reloads.append_new_rows(dataset, resends_df, sandbox.audit_log())


INCREMENTAL_APPEND_LOAD_SQL = f"SELECT * FROM {_RESENDS} EXCEPT SELECT * FROM {_FEED}"


def order_line_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the resends into the feed's order lines and return each line with its merge action."""
    sandbox = Sandbox(spark)
    target = sandbox.orders()
    reloads.publish_latest_lines(target, read_orders(spark, data_dir, "order_feed"))
    resends_df = read_orders(spark, data_dir, "order_resends")
    actions_df = reloads.upsert_lines(target, resends_df, sandbox.audit_log())
    return reloads.with_merge_actions(target.read(), actions_df).select(
        *ORDER_COLUMNS, MONTH_COLUMN, "action"
    )


ORDER_LINE_UPSERT_SQL = f"""
    WITH versions AS (
        SELECT {sql.SIX}, false AS resent FROM {sql.latest_lines("order_feed")}
        UNION ALL
        SELECT {sql.SIX}, true FROM {sql.latest_lines("order_resends")})
    SELECT {sql.SIX}, {sql.ORDER_MONTH} AS report_month,
           CASE WHEN bool_and(resent) OVER line THEN 'inserted'
                WHEN count(DISTINCT [{sql.SIX}]) OVER line > 1 THEN 'updated'
                ELSE 'unchanged' END AS action
    FROM versions WINDOW line AS (PARTITION BY order_id, product)
    QUALIFY resent = max(resent) OVER line"""


def quarantine_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the feed's valid rows and return the quarantined rows with rejection reasons."""
    sandbox = Sandbox(spark)
    feed_df = read_orders(spark, data_dir, "order_feed")
    return publishing.publish_with_quarantine(
        sandbox.orders(), feed_df, sandbox.path("quarantine"), sandbox.audit_log()
    ).read()


QUARANTINE_LOAD_SQL = f"""
    SELECT {sql.SIX},
           CASE WHEN {sql.NULL_COUNT} = 6 THEN 'empty_row'
                WHEN {sql.IS_HEADER_ROW} THEN 'header_row'
                ELSE concat_ws('|',
                    CASE WHEN {sql.NULL_COUNT} > 0 THEN 'null_value' END,
                    CASE WHEN NOT {sql.IS_QUANTITY} THEN 'bad_quantity' END,
                    CASE WHEN NOT {sql.IS_PRICE} THEN 'bad_price' END,
                    CASE WHEN order_date IS NOT NULL AND report_month IS NULL THEN 'bad_date' END)
           END AS reasons
    FROM {_FEED} WHERE reasons <> ''"""


def date_repair_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the feed, repairing malformed dates if possible; return rows that needed repair."""
    dataset = Sandbox(spark).orders()
    publishing.publish_with_date_repair(
        dataset, read_orders(spark, data_dir, "order_feed")
    )
    return dataset.read().filter(has_bad_date())


_SLASH_DATE_REGEX = r"^(\d\d?)/(\d\d?)/(\d\d|\d{4})(?: (\d\d?):(\d\d)(?::(\d\d))?)?$"
DATE_REPAIR_LOAD_SQL = f"""
    WITH near_misses AS (
        SELECT {sql.SIX}, trim(order_date, ' ') AS text,
               regexp_extract(text, '{_SLASH_DATE_REGEX}', ['mo', 'd', 'y', 'h', 'mi', 's']) AS p
        FROM {_FEED} WHERE order_date IS NOT NULL AND report_month IS NULL),
    reworded AS (
        SELECT *, if(p.y = '', text, printf('%s-%s-%s %s:%s:%s',
                     lpad(p.y, 4, '20'), lpad(p.mo, 2, '0'), lpad(p.d, 2, '0'),
                     lpad(p.h, 2, '0'), lpad(p.mi, 2, '0'), lpad(p.s, 2, '0'))) AS iso
        FROM near_misses)
    SELECT {sql.SIX},
           if(iso LIKE '20%' AND length(iso) = 19, {sql.parse_log_time("iso")}, NULL) AS order_date_new,
           strftime(order_date_new, '%Y-%m') AS report_month
    FROM reworded"""


def gold_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the feed, build the monthly sales table from it, and return that table."""
    sandbox = Sandbox(spark)
    dataset = sandbox.published(read_orders(spark, data_dir, "order_feed"))
    sales_df = publishing.publish_monthly_sales(
        dataset, sandbox.path("monthly_sales")
    ).read()
    return sales_df.select(
        MONTH_COLUMN, "product", "line_count", "order_count", "units", "revenue"
    )


GOLD_MONTHLY_SALES_SQL = f"""
    SELECT report_month, product, count(*) AS line_count, count(DISTINCT order_id) AS order_count,
           sum(quantity_ordered::BIGINT)::BIGINT AS units,
           sum(quantity_ordered::BIGINT * price_each::DECIMAL(19, 2))::DECIMAL(38, 2) AS revenue
    FROM {_FEED}
    WHERE product IS NOT NULL AND report_month IS NOT NULL AND {sql.IS_QUANTITY} AND {sql.IS_PRICE}
    GROUP BY report_month, product"""


def withdraw_bad_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the feed, roll back mostly incomplete files, and count the rows removed per month."""
    sandbox = Sandbox(spark)
    feed_df = read_orders(spark, data_dir, "order_feed")
    dataset = sandbox.published(feed_df)
    before_df = checkpoint(dataset.row_counts("rows_before"))
    upkeep.withdraw_files(
        dataset,
        feed_df,
        upkeep.find_mostly_incomplete_files(feed_df),
        sandbox.audit_log(),
    )
    counts_df = compare_counts_by_key(
        before_df, dataset.row_counts("rows_left"), MONTH_COLUMN
    )
    return counts_df.selectExpr(
        MONTH_COLUMN, "rows_before - rows_left as rows_removed", "rows_left"
    )


WITHDRAW_BAD_FILES_SQL = f"""
    SELECT {sql.ORDER_MONTH} AS report_month, count(*) FILTER (only_bad) AS rows_removed,
           count(*) FILTER (NOT only_bad) AS rows_left
    FROM (SELECT {sql.SIX}, bool_and(bad) AS only_bad
          FROM (SELECT *, avg(sign({sql.NULL_COUNT})) OVER (PARTITION BY source_file) > 0.5 AS bad
                FROM order_feed)
          GROUP BY {sql.SIX})
    GROUP BY 1"""


def _write_by_arrival_month(feed_df: DataFrame, path: str) -> None:
    """Simulate the file layout of monthly appends with separate write tasks per arrival month."""
    arrival_month = trunc(col("arrived_at").cast("date"), "month").cast("string")
    tasks_per_month = dict(
        feed_df.groupBy(arrival_month)
        .agg(ceil(count("*") / _ROWS_PER_LOAD_TASK))
        .collect()
    )
    if not tasks_per_month:
        return
    row_id = struct("_metadata.file_path", "_metadata.row_index")
    task_id = upkeep.assign_file_number(arrival_month, tasks_per_month, row_id).alias(
        "task"
    )
    orders_df = feed_df.select(
        *ORDER_COLUMNS, order_month().alias(MONTH_COLUMN), task_id
    )
    repartitioned_df = orders_df.repartitionById(
        sum(tasks_per_month.values()), "task"
    ).drop("task")
    repartitioned_df.withColumnsRenamed(COLUMN_TO_HEADER).write.partitionBy(
        MONTH_COLUMN
    ).parquet(path)


def compact_month_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate incremental loads and return row and file counts before and after compaction."""
    dataset = Sandbox(spark).orders()
    _write_by_arrival_month(read_table(spark, data_dir, "order_feed"), dataset.path)
    before_df = (
        upkeep.compact(dataset)
        .drop("bytes")
        .toDF(MONTH_COLUMN, "rows_before", "files_before")
    )
    after_df = (
        upkeep.get_partition_sizes(dataset)
        .drop("bytes")
        .toDF(MONTH_COLUMN, "rows_after", "files_after")
    )
    return compare_counts_by_key(before_df, after_df, MONTH_COLUMN).select(
        MONTH_COLUMN, "rows_before", "rows_after", "files_before", "files_after"
    )


# Covers row counts only, because the file count depends on the writer.
RAW_ROWS_PER_MONTH_SQL = f"""
    SELECT {sql.ORDER_MONTH} AS report_month, count(*) AS rows_before, count(*) AS rows_after
    FROM order_feed GROUP BY 1"""


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the feed and reconcile each month's published rows against the raw rows."""
    sandbox = Sandbox(spark)
    feed_df = read_orders(spark, data_dir, "order_feed")
    return upkeep.reconcile(sandbox.published(feed_df), feed_df, sandbox.audit_log())


LOAD_RECONCILIATION_SQL = f"""
    SELECT {sql.ORDER_MONTH} AS report_month, sum(copies)::BIGINT AS raw_rows,
           sum(copies - 1)::BIGINT AS surplus_rows, count(*) AS published_rows,
           sum(('0x' || {sql.FINGERPRINT}[1:8])::BIGINT)::BIGINT AS checksum
    FROM (SELECT {sql.SIX}, count(*) AS copies FROM order_feed GROUP BY {sql.SIX})
    GROUP BY 1"""
