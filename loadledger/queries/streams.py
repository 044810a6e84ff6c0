"""Queries that run the streaming jobs to completion on stored tables replayed in micro-batches."""

import math

from pyspark.sql import DataFrame, SparkSession

from loadledger.plans.feed import Feed
from loadledger.queries import sql_parts as sql
from loadledger.queries.sandbox import Sandbox
from loadledger.sources.files import Storage
from loadledger.sources.tables import read_table, table_path
from loadledger.streaming.alerts import FailureAlerts
from loadledger.streaming.batches import StreamSettings
from loadledger.streaming.orders import (
    LatestOrderLines,
    QualityCounts,
    start_streaming_load,
)
from loadledger.streaming.progress import RunStatusTracker

_NUM_BATCHES = 3


def _rows_per_file(df: DataFrame) -> int:
    return math.ceil(df.count() / (2 * _NUM_BATCHES))


def _files_per_batch(spark: SparkSession, source_dir: str) -> int:
    return max(1, math.ceil(len(Storage(spark).part_files(source_dir)) / _NUM_BATCHES))


def _replay_as_stream(sandbox: Sandbox, data_dir: str, table_name: str) -> DataFrame:
    """Read a table as a file stream, first splitting it into more files if it has too few."""
    spark = sandbox.spark
    source_dir = table_path(data_dir, table_name)
    df = read_table(spark, data_dir, table_name)
    if len(Storage(spark).part_files(source_dir)) < _NUM_BATCHES:
        source_dir = sandbox.path(f"landing/{table_name}")
        df.write.option("maxRecordsPerFile", _rows_per_file(df)).parquet(source_dir)
    reader = spark.readStream.option(
        "maxFilesPerTrigger", _files_per_batch(spark, source_dir)
    )
    return reader.schema(df.schema).parquet(source_dir)


def _settings(sandbox: Sandbox) -> StreamSettings:
    return StreamSettings(sandbox.path("progress"))


def stream_cleanse_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed from CSV files in micro-batches and return the published dataset."""
    sandbox = Sandbox(spark)
    feed = read_table(spark, data_dir, "order_feed")
    with sandbox.delivery(feed, rows_per_file=_rows_per_file(feed)) as config:
        files_per_batch = _files_per_batch(spark, config.raw_data_path)
        start_streaming_load(
            Feed(spark, config), _settings(sandbox), files_per_batch
        ).awaitTermination()
    return sandbox.orders().read()


STREAM_CLEANSE_ORDERS_SQL = (
    f"SELECT * FROM {sql.cleansed(sql.csv_round_trip('order_feed'))}"
)


def stream_quality_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed and count nulls, invalid dates and late rows per arrival day."""
    sandbox = Sandbox(spark)
    counts = QualityCounts(
        _replay_as_stream(sandbox, data_dir, "order_feed"), sandbox.path("counts")
    )
    counts.start(_settings(sandbox)).awaitTermination()
    return counts.read()


STREAM_QUALITY_COUNTS_SQL = f"""
    SELECT arrived_at::DATE AS arrival_day, count(*) AS row_count,
           count(*) FILTER ({sql.NULL_COUNT} = 6) AS empty_rows,
           count(*) FILTER ({sql.NULL_COUNT} > 0) AS rows_with_null,
           count(*) FILTER (order_date IS NOT NULL AND ordered IS NULL) AS bad_dates,
           count(*) FILTER (arrived_at > ordered + INTERVAL 336 HOUR) AS late_rows,
           count(*) FILTER (arrived_at < ordered) AS future_rows
    FROM (SELECT *, {sql.ORDER_TIME} AS ordered FROM order_feed) GROUP BY 1"""


def stream_order_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed and resends as one stream and return each order line's latest version."""
    sandbox = Sandbox(spark)
    feed, resends = (
        _replay_as_stream(sandbox, data_dir, name)
        for name in ("order_feed", "order_resends")
    )
    latest_lines = LatestOrderLines(
        feed.unionByName(resends), sandbox.path("order_lines")
    )
    latest_lines.start(_settings(sandbox)).awaitTermination()
    return latest_lines.read()


STREAM_ORDER_UPSERT_SQL = f"""
    SELECT * FROM {sql.latest_lines("(FROM order_feed UNION ALL FROM order_resends)")}"""


def stream_run_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both audit logs and return the final status of each run."""
    sandbox = Sandbox(spark)
    logs = [
        _replay_as_stream(sandbox, data_dir, name)
        for name in ("process_logs", "error_logs")
    ]
    tracker = RunStatusTracker(*logs, sandbox.path("board"))
    tracker.start(_settings(sandbox)).awaitTermination()
    return tracker.read()


STREAM_RUN_PROGRESS_SQL = f"""
    SELECT uuid, max(step_no) AS last_step, count(DISTINCT step_no)::INTEGER AS steps_seen,
           CASE WHEN bool_or(NOT is_error AND step_no = 7) THEN 'written'
                WHEN bool_or(is_error AND step_no IN (1, 2, 5, 6, 7)) THEN 'failed'
                ELSE 'open' END AS status,
           bool_or(is_error AND step_no IN (3, 4)) AS warned
    FROM (SELECT uuid, {sql.STEP_NO} AS step_no, false AS is_error FROM process_logs
          UNION ALL
          SELECT uuid, {sql.STEP_NO}, true FROM error_logs)
    WHERE step_no IS NOT NULL GROUP BY uuid"""


def stream_failure_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the error log and return the final alert table."""
    sandbox = Sandbox(spark)
    errors = _replay_as_stream(sandbox, data_dir, "error_logs")
    alerts = FailureAlerts(errors, sandbox.path("alerts"), sandbox.path("fatal_errors"))
    alerts.start(_settings(sandbox)).awaitTermination()
    return alerts.read()


STREAM_FAILURE_ALERTS_SQL = f"""
    WITH errors AS (
        SELECT DISTINCT *, {sql.parse_log_time("log_timestamp", "T")} AS logged
        FROM error_logs WHERE {sql.IS_FATAL} AND logged IS NOT NULL),
    marked AS (
        SELECT *, logged > lag(logged) OVER (PARTITION BY process_name ORDER BY logged)
                           + INTERVAL 30 MINUTE AS opens
        FROM errors)
    SELECT process_name, min(logged) AS first_error_at, max(logged) AS last_error_at,
           count(*) AS error_count, count(DISTINCT uuid) AS run_count
    FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY process_name ORDER BY logged)
                        AS incident
          FROM marked)
    GROUP BY process_name, incident"""
