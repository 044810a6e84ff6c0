"""Queries that run the audited load on stored order deliveries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from loadledger.operators.joins import compare_counts_by_key
from loadledger.orders import MONTH_COLUMN
from loadledger.queries import sql_parts as sql
from loadledger.queries.sandbox import Sandbox
from loadledger.reports.lookup import summarize_loads, get_audit_trail
from loadledger.scratch import checkpoint
from loadledger.session import map_concurrently
from loadledger.sources.tables import read_table

_DELIVERIES = ("order_feed", "order_resends")


def build_load_metrics_sql(table: str) -> str:
    """Build a one-row subquery with the row counts and quality findings for a load of ``table``."""
    null_columns_sql = ", ".join(
        f"CASE WHEN count({name}) < count(*) THEN {sql.HEADER}[{position}] END"
        for position, name in enumerate(sql.SIX.split(", "), start=1)
    )
    return f"""(
        WITH delivered AS {sql.csv_round_trip(table)}
        SELECT *, (null_columns IS NOT NULL)::BIGINT + (repeats IS NOT NULL)::BIGINT AS findings
        FROM (SELECT count(*) AS rows_read,
                     nullif(concat_ws('|', {null_columns_sql}), '') AS null_columns FROM delivered),
             (SELECT count(*) AS rows_written FROM {sql.distinct_rows("delivered")}),
             (SELECT nullif(count(*), 0) AS repeats
              FROM (SELECT 1 FROM delivered GROUP BY {sql.FINGERPRINT} HAVING count(*) > 1)))"""


def cleanse_orders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the order feed from CSV files and return the published dataset."""
    sandbox = Sandbox(spark)
    with sandbox.delivery(read_table(spark, data_dir, "order_feed")) as config:
        sandbox.load(config)
    return sandbox.orders().read()


CLEANSE_ORDERS_JOB_SQL = (
    f"SELECT * FROM {sql.cleansed(sql.csv_round_trip('order_feed'))}"
)


def cleanse_orders_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the order feed and return the audit record for each step."""
    sandbox = Sandbox(spark)
    with sandbox.delivery(read_table(spark, data_dir, "order_feed")) as config:
        run = sandbox.load(config)
    return get_audit_trail(sandbox.audit_log(), [run.run_id]).select(
        "step_no",
        "uuid",
        "log_name",
        "sub_process_name",
        "table_destination",
        "record_insert",
        "column_length",
        "error_message",
    )


# Excludes the run ID, which changes on every run.
AUDIT_TRAIL_SQL = f"""
    SELECT step_no::INTEGER AS step_no,
           if(error_message IS NULL, 'process', 'error') AS log_name,
           if(step_no = 4 AND repeats IS NOT NULL, 'check duplicates', {sql.STEP_LABELS}[step_no])
               AS sub_process_name,
           if(step_no = 7, 'spark parquet', 'spark dataframe') AS table_destination,
           if(error_message IS NULL, if(step_no <= 4, rows_read, rows_written), NULL)
               AS record_insert,
           if(error_message IS NULL, [6, 6, 6, 6, 7, 8, 8][step_no], NULL) AS column_length,
           error_message
    FROM (SELECT *, CASE WHEN step_no = 3 AND rows_read = 0 THEN 'No rows read'
                         WHEN step_no = 3 THEN 'Null columns: ' || null_columns
                         WHEN step_no = 4 THEN 'Duplicate rows found: ' || repeats
                    END AS error_message
          FROM (SELECT *, unnest(range(1, if(rows_read = 0, 4, 8))) AS step_no
                FROM {build_load_metrics_sql("order_feed")}))"""


def complete_orders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed with exact duplicate checks and a day column, dropping rows with any null."""
    sandbox = Sandbox(spark)
    options = {
        "drop_nulls": "any",
        "exact_duplicates": True,
        "day_column": "order_date_only",
    }
    with sandbox.delivery(
        read_table(spark, data_dir, "order_feed"), **options
    ) as config:
        sandbox.load(config)
    return sandbox.orders("order_date_only date").read()


COMPLETE_ORDERS_JOB_SQL = f"""
    SELECT {sql.SIX}, order_date_new, order_date_new::DATE AS order_date_only, report_month
    FROM {sql.cleansed(sql.csv_round_trip("order_feed"))} WHERE {sql.NULL_COUNT} = 0"""


def full_reload_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed, overwrite it with the resends, and count rows per month after each run."""
    sandbox = Sandbox(spark)
    with sandbox.delivery(read_table(spark, data_dir, "order_feed")) as config:
        sandbox.load(config)
    before_df = checkpoint(sandbox.orders().row_counts("rows_before"))
    with sandbox.delivery(read_table(spark, data_dir, "order_resends")) as config:
        sandbox.load(config)
    return compare_counts_by_key(
        before_df, sandbox.orders().row_counts("rows_after"), MONTH_COLUMN
    )


FULL_RELOAD_JOB_SQL = f"""
    SELECT report_month, count(*) FILTER (run = 1) AS rows_before,
           count(*) FILTER (run = 2) AS rows_after
    FROM (SELECT report_month, 1 AS run FROM {sql.cleansed(sql.csv_round_trip("order_feed"))}
          UNION ALL
          SELECT report_month, 2 FROM {sql.cleansed(sql.csv_round_trip("order_resends"))}
          UNION ALL
          SELECT report_month, 2 FROM {sql.cleansed(sql.csv_round_trip("order_feed"))}
          WHERE NOT EXISTS (FROM order_resends))
    GROUP BY report_month"""


def concurrent_loads_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed and the resends concurrently and summarize both from the shared audit log."""
    sandbox = Sandbox(spark)
    feed_delivery, resends_delivery = (
        sandbox.delivery(
            read_table(spark, data_dir, name), output=name, process_name=name
        )
        for name in _DELIVERIES
    )
    with feed_delivery as feed_config, resends_delivery as resends_config:
        map_concurrently(spark, sandbox.load, [feed_config, resends_config])
    return summarize_loads(sandbox.audit_log()).select(
        col("process_name").alias("input_name"),
        "uuid",
        "step_records",
        "error_records",
        "rows_read",
        "rows_written",
    )


# Excludes the run IDs, which change on every run.
RECORDS_PER_LOAD_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS input_name, 7 - findings AS step_records, findings AS error_records,
               rows_read, rows_written
        FROM {build_load_metrics_sql(name)}"""
    for name in _DELIVERIES
)
