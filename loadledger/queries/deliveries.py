"""File-level and daily reports on the stored order feed."""

from pyspark.sql import DataFrame, SparkSession

from loadledger.queries import sql_parts as sql
from loadledger.reports import deliveries
from loadledger.sources.tables import read_orders


def file_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute data quality metrics for each source file."""
    return deliveries.file_scorecard(read_orders(spark, data_dir, "order_feed"))


FILE_SCORECARD_SQL = f"""
    SELECT source_file, count(*) AS row_count,
           count(*) FILTER ({sql.NULL_COUNT} = 6) AS empty_rows,
           count(*) FILTER ({sql.IS_HEADER_ROW}) AS header_rows,
           count(*) FILTER ({sql.NULL_COUNT} > 0) AS rows_with_null,
           count(order_date) - count({sql.ORDER_TIME}) AS bad_dates,
           count(*) - count(DISTINCT [{sql.SIX}]) AS surplus_rows,
           count(DISTINCT [{sql.SIX}]) FILTER (source_file <> first_file) AS seen_earlier
    FROM (SELECT *, first_value(source_file) OVER (
                        PARTITION BY {sql.SIX} ORDER BY file_arrival, source_file) AS first_file
          FROM (SELECT *, min(arrived_at) OVER (PARTITION BY source_file) AS file_arrival
                FROM order_feed))
    GROUP BY source_file"""


def redelivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files that were redelivered under a different name."""
    return deliveries.redelivered_files(read_orders(spark, data_dir, "order_feed"))


REDELIVERED_FILES_SQL = f"""
    SELECT source_file,
           first_value(source_file) OVER (PARTITION BY content ORDER BY arrival, source_file)
               AS original_file,
           len(content) AS row_count
    FROM (SELECT source_file, min(arrived_at) AS arrival, list_sort(list([{sql.SIX}])) AS content
          FROM order_feed GROUP BY source_file)
    QUALIFY source_file <> original_file"""


def overlapping_file_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group files that share order lines and should be reloaded or rolled back together."""
    return deliveries.overlapping_file_groups(
        read_orders(spark, data_dir, "order_feed")
    )


OVERLAPPING_FILE_GROUPS_SQL = f"""
    WITH RECURSIVE
    stars AS (SELECT DISTINCT source_file AS a, min(source_file) OVER (PARTITION BY {sql.SIX}) AS b
              FROM order_feed WHERE order_id <> 'Order ID'),
    links AS (SELECT a, b FROM stars UNION SELECT b, a FROM stars),
    reached(source_file, other) AS (
        SELECT DISTINCT source_file, source_file FROM order_feed
        UNION
        SELECT b, other FROM reached JOIN links ON a = source_file WHERE other < b)
    SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size
    FROM (SELECT source_file, min(other) AS group_id FROM reached GROUP BY source_file)"""


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize row arrival delays for each order month."""
    return deliveries.late_arrivals(read_orders(spark, data_dir, "order_feed"))


LATE_ARRIVALS_SQL = f"""
    SELECT strftime(ordered, '%Y-%m') AS report_month,
           (12 * (year(arrived) - year(ordered)) + month(arrived) - month(ordered))::INTEGER
               AS months_late,
           count(*) AS row_count, max(arrived::DATE - ordered::DATE)::INTEGER AS max_delay_days
    FROM (SELECT {sql.ORDER_TIME} AS ordered, min(arrived_at) AS arrived
          FROM order_feed GROUP BY {sql.SIX})
    WHERE ordered IS NOT NULL GROUP BY 1, 2"""


def order_id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of order IDs that are missing from the feed."""
    return deliveries.order_id_gaps(read_orders(spark, data_dir, "order_feed"))


ORDER_ID_GAPS_SQL = """
    SELECT lag(id) OVER (ORDER BY id) + 1 AS first_missing, id - 1 AS last_missing,
           id - first_missing AS missing_count
    FROM (SELECT DISTINCT order_id::BIGINT AS id
          FROM order_feed WHERE regexp_full_match(order_id, '[0-9]{1,18}'))
    QUALIFY missing_count > 0"""


def rows_per_order_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cleansed rows for each order day."""
    return deliveries.rows_per_order_day(read_orders(spark, data_dir, "order_feed"))


ROWS_PER_ORDER_DAY_SQL = f"""
    SELECT order_date_new::DATE AS order_date_only, report_month, count(*) AS row_count
    FROM {sql.cleansed("order_feed")} GROUP BY 1, 2"""


def daily_volume_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag order days whose row count is far below or above the trailing 28-day average."""
    return deliveries.daily_volume_alerts(read_orders(spark, data_dir, "order_feed"))


DAILY_VOLUME_ALERTS_SQL = f"""
    WITH counted AS (
        SELECT {sql.ORDER_TIME}::DATE AS order_day, count(DISTINCT [{sql.SIX}]) AS n
        FROM order_feed WHERE {sql.ORDER_TIME} <= arrived_at GROUP BY 1),
    calendar AS (
        SELECT order_day, coalesce(n, 0) AS row_count
        FROM (SELECT unnest(generate_series(min(order_day), max(order_day), INTERVAL 1 DAY))::DATE
                  AS order_day FROM counted)
        LEFT JOIN counted USING (order_day))
    SELECT *, CASE WHEN row_count < baseline / 2 THEN 'low'
                   WHEN row_count > baseline * 2 THEN 'high' END AS alert
    FROM (SELECT *, sum(row_count) OVER weeks / 28 AS baseline FROM calendar
          WINDOW weeks AS (ORDER BY order_day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
          QUALIFY count(*) OVER weeks = 28)
    WHERE alert IS NOT NULL"""
