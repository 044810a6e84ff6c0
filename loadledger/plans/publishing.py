"""Alternative ways to publish orders: header mapping, date repair, quarantine and aggregation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, count, count_distinct, when

from loadledger import steps
from loadledger.functions import numbers
from loadledger.functions.rows import has_null, is_empty
from loadledger.functions.times import month_key, parse_near_miss
from loadledger.orders import (
    MONTH_COLUMN,
    ORDER_COLUMNS,
    ORDER_TIME_COLUMN,
    STANDARD_HEADER,
    cleanse,
    deduplicate_orders,
    has_bad_date,
    is_header_row,
    parse_order_time,
)
from loadledger.plans.trail import AuditTrail
from loadledger.sources.audit_log import AuditLog
from loadledger.sources.csv_folder import CsvFolder
from loadledger.sources.dataset import PartitionedDataset

QUARANTINE_STEP = "write quarantine"


def publish_by_header_name(dataset: PartitionedDataset, files: CsvFolder) -> int:
    """Publish files with reordered, missing or extra columns, mapping each file by its header."""
    return dataset.replace(
        cleanse(files.read_by_name(STANDARD_HEADER).toDF(*ORDER_COLUMNS))
    )


def publish_with_date_repair(dataset: PartitionedDataset, feed: DataFrame) -> int:
    """Publish distinct rows, routing repairable dates to their month instead of the null partition.

    The original date string is preserved so repairs can be verified. Appends and withdrawals look
    up rows by their unrepaired month, so do not run them against this output.
    """
    repaired_time = coalesce(parse_order_time(), parse_near_miss(col("order_date")))
    orders = deduplicate_orders(feed).withColumn(ORDER_TIME_COLUMN, repaired_time)
    return dataset.replace(
        orders.withColumn(MONTH_COLUMN, month_key(col(ORDER_TIME_COLUMN)))
    )


def rejection_reasons() -> Column:
    """Return an order line's validation errors joined by ``|``, or an empty string if valid."""
    quantity = col("quantity_ordered")
    price = col("price_each")
    field_errors = concat_ws(
        steps.NAME_SEPARATOR,
        when(has_null(ORDER_COLUMNS), "null_value"),
        when(
            quantity.isNotNull() & numbers.parse_quantity(quantity).isNull(),
            "bad_quantity",
        ),
        when(price.isNotNull() & numbers.price(price).isNull(), "bad_price"),
        when(has_bad_date(), "bad_date"),
    )
    row_error = when(is_empty(ORDER_COLUMNS), "empty_row").when(
        is_header_row(), "header_row"
    )
    return coalesce(row_error, field_errors)


def publish_with_quarantine(
    dataset: PartitionedDataset,
    feed: DataFrame,
    quarantine_path: str,
    log: AuditLog,
    process_name: str = "screened order load",
) -> PartitionedDataset:
    """Publish valid order lines, quarantine the rest, and return the quarantine table.

    The quarantine is partitioned by ``reasons`` so each error type can be handled separately. Rows
    are split before deduplication, so no row is shuffled for both outputs.
    """
    validated = feed.select(*ORDER_COLUMNS, rejection_reasons().alias("reasons"))
    rejected_rows = validated.filter("reasons != ''").distinct()
    valid_rows = cleanse(validated.filter("reasons = ''"))
    quarantine = PartitionedDataset(
        dataset.spark, quarantine_path, "reasons", rejected_rows.schema
    )
    with AuditTrail(log, process_name) as trail:
        with trail.step(QUARANTINE_STEP, steps.ON_STORAGE) as step:
            step.rows, step.width = quarantine.replace(rejected_rows), len(
                rejected_rows.columns
            )
        with trail.step(steps.WRITE, steps.ON_STORAGE) as step:
            step.rows, step.width = dataset.replace(valid_rows), len(valid_rows.columns)
    return quarantine


def monthly_sales(orders: DataFrame) -> DataFrame:
    """Aggregate lines, orders, units and exact revenue by month and product for parseable lines."""
    lines = orders.select(
        MONTH_COLUMN,
        "product",
        "order_id",
        numbers.parse_quantity(col("quantity_ordered")).alias("units"),
        numbers.price(col("price_each")).alias("price"),
    ).dropna(subset=[MONTH_COLUMN, "product", "units", "price"])
    amount = col("units").cast("decimal(9,0)") * col("price")
    return lines.groupBy(MONTH_COLUMN, "product").agg(
        count("*").alias("line_count"),
        count_distinct("order_id").alias("order_count"),
        F.sum("units").alias("units"),
        F.sum(amount.cast("decimal(28,2)")).alias("revenue"),
    )


def publish_monthly_sales(dataset: PartitionedDataset, path: str) -> PartitionedDataset:
    """Build and return the typed sales table from the published orders, partitioned by month."""
    sales = monthly_sales(dataset.read())
    table = PartitionedDataset(dataset.spark, path, MONTH_COLUMN, sales.schema)
    table.replace(sales)
    return table
