"""Column names, header, date format and shared transformations for the order feed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from loadledger.functions.rows import all_of
from loadledger.functions.times import month_key, parse_utc

ORDER_COLUMNS = (
    "order_id",
    "product",
    "quantity_ordered",
    "price_each",
    "order_date",
    "purchase_address",
)
ORDER_TIME_COLUMN = "order_date_new"
MONTH_COLUMN = "report_month"

# Column names and date format used in the shops' exports and in the published files.
STANDARD_HEADER = (
    "Order ID",
    "Product",
    "Quantity Ordered",
    "Price Each",
    "Order Date",
    "Purchase Address",
)
DATE_HEADER = "Order Date"
TIME_HEADER = "Order Date New"
DATE_PATTERN = "MM/dd/yy HH:mm"

COLUMN_TO_HEADER = dict(zip(ORDER_COLUMNS, STANDARD_HEADER)) | {
    ORDER_TIME_COLUMN: TIME_HEADER
}


def parse_order_time() -> Column:
    """Parse ``order_date`` as a timestamp; null if invalid or not exactly in ``DATE_PATTERN``."""
    return parse_utc(col("order_date"), DATE_PATTERN)


def order_month() -> Column:
    """Return the row's partition month; null if the date is missing or unparseable."""
    return month_key(parse_order_time())


def has_bad_date() -> Column:
    """Return true where ``order_date`` is non-null but cannot be parsed."""
    return col("order_date").isNotNull() & parse_order_time().isNull()


def is_header_row() -> Column:
    """Return true for a header row that was read as data."""
    return all_of(
        col(name).eqNullSafe(COLUMN_TO_HEADER[name]) for name in ORDER_COLUMNS
    )


def has_order_id() -> Column:
    """Return true where ``order_id`` is neither null nor the header label."""
    return col("order_id") != COLUMN_TO_HEADER["order_id"]


def deduplicate_orders(feed_df: DataFrame) -> DataFrame:
    """Select the six order columns and drop duplicate rows."""
    return feed_df.select(*ORDER_COLUMNS).distinct()


def deduplicate_by_first_arrival(feed_df: DataFrame) -> DataFrame:
    """Deduplicate on the order columns, keeping the earliest ``arrived_at``."""
    return feed_df.groupBy(*ORDER_COLUMNS).agg(F.min("arrived_at").alias("arrived_at"))


def with_time_and_month(orders: DataFrame) -> DataFrame:
    """Add the parsed timestamp and month columns that every published row has."""
    parsed_df = orders.withColumn(ORDER_TIME_COLUMN, parse_order_time())
    return parsed_df.withColumn(MONTH_COLUMN, month_key(col(ORDER_TIME_COLUMN)))


def cleanse(feed_df: DataFrame) -> DataFrame:
    """Deduplicate the feed and add the parsed timestamp and month for publishing."""
    return with_time_and_month(deduplicate_orders(feed_df))
