"""Run history reports built from the stored audit logs."""

from pyspark.sql import DataFrame, SparkSession

from loadledger.queries import sql_parts as sql
from loadledger.reports import runs, timings
from loadledger.sources.tables import read_table

_PARSED_STEPS = f"""(
    SELECT DISTINCT *, {sql.parse_log_time("ts_start")} AS started, {sql.parse_log_time("ts_end")} AS ended
    FROM process_logs WHERE started IS NOT NULL AND ended IS NOT NULL)"""


def _read_logs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "process_logs"), read_table(
        spark, data_dir, "error_logs"
    )


def run_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome of each run."""
    return runs.get_run_outcomes(*_read_logs(spark, data_dir))


RUN_OUTCOMES_SQL = f"""
    SELECT uuid, least(steps.process_name, errors.process_name) AS process_name,
           coalesce(steps.records, 0) AS step_records, coalesce(mild, 0) AS warnings,
           coalesce(fatal, 0) AS fatal_errors,
           CASE WHEN wrote AND fatal > 0 THEN 'written_despite_error'
                WHEN wrote AND mild > 0 THEN 'warned' WHEN wrote THEN 'clean'
                WHEN fatal > 0 THEN 'failed' ELSE 'unfinished' END AS outcome,
           failed_step
    FROM (SELECT uuid, min(process_name) AS process_name, count(*) AS records,
                 bool_or(sub_process_name = 'write parquet') AS wrote
          FROM (SELECT DISTINCT * FROM process_logs) GROUP BY uuid) AS steps
    FULL JOIN (SELECT uuid, min(process_name) AS process_name,
                      count(*) FILTER ({sql.IS_FATAL}) AS fatal, count(*) - fatal AS mild,
                      first(sub_process_name ORDER BY log_timestamp, sub_process_name)
                          FILTER ({sql.IS_FATAL}) AS failed_step
               FROM (SELECT DISTINCT * FROM error_logs) GROUP BY uuid) AS errors USING (uuid)"""


def run_row_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows read and written per run, and whether duplicates explain the difference."""
    return runs.row_loss(*_read_logs(spark, data_dir))


RUN_ROW_LOSS_SQL = """
    SELECT uuid, rows_read, rows_written, rows_read - rows_written AS rows_lost, reported_groups,
           rows_lost = 0 OR (rows_lost > 0 AND coalesce(reported_groups, 0) > 0) AS explained
    FROM (SELECT uuid,
                 max(record_insert::BIGINT) FILTER (sub_process_name = 'load csv from source')
                     AS rows_read,
                 max(record_insert::BIGINT) FILTER (sub_process_name = 'write parquet')
                     AS rows_written
          FROM process_logs GROUP BY uuid)
    LEFT JOIN (SELECT uuid, max(split_part(error_message, ': ', 2)::BIGINT) AS reported_groups
               FROM error_logs
               WHERE regexp_full_match(error_message, 'Duplicate rows found: [0-9]{1,18}')
               GROUP BY uuid) USING (uuid)
    WHERE rows_lost IS NOT NULL"""


def finding_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the runs that reported each column as missing or null, per scheduled load."""
    return runs.finding_columns(read_table(spark, data_dir, "error_logs"))


FINDING_COLUMNS_SQL = """
    SELECT process_name, kind, column_name, count(DISTINCT uuid) AS run_count,
           min(log_timestamp) AS first_seen, max(log_timestamp) AS last_seen
    FROM (SELECT *, if(error_message LIKE 'M%', 'missing_column', 'null_column') AS kind,
                 unnest(string_split(error_message[strpos(error_message, ': ') + 2:], '|'))
                     AS column_name
          FROM error_logs WHERE regexp_matches(error_message, '^(Missing|Null) columns: '))
    WHERE column_name <> '' GROUP BY 1, 2, 3"""


def error_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the error log by step and normalized message signature."""
    return runs.error_signatures(read_table(spark, data_dir, "error_logs"))


ERROR_SIGNATURES_SQL = """
    SELECT sub_process_name,
           regexp_replace(split_part(error_message, chr(10), 1), '[0-9]+', '#', 'g') AS signature,
           count(*) AS record_count, count(DISTINCT uuid) AS run_count,
           count(DISTINCT process_name) AS process_count,
           min(log_timestamp) AS first_seen, max(log_timestamp) AS last_seen
    FROM (SELECT DISTINCT * FROM error_logs) GROUP BY 1, 2"""


def failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stretch of runs that published nothing, and how long recovery took."""
    return runs.failure_streaks(*_read_logs(spark, data_dir))


FAILURE_STREAKS_SQL = f"""
    WITH runs AS (
        SELECT process_name, uuid, min(started) AS started, bool_or(wrote) AS wrote
        FROM (SELECT process_name, uuid, started, sub_process_name = 'write parquet' AS wrote
              FROM {_PARSED_STEPS}
              UNION ALL
              SELECT process_name, uuid, {sql.parse_log_time("log_timestamp", "T")}, false
              FROM error_logs)
        WHERE started IS NOT NULL GROUP BY 1, 2),
    placed AS (
        SELECT *, row_number() OVER in_order AS place, lead(started) OVER in_order AS next_start,
               place - row_number() OVER (PARTITION BY process_name, wrote ORDER BY started, uuid)
                   AS stretch
        FROM runs WINDOW in_order AS (PARTITION BY process_name ORDER BY started, uuid))
    SELECT process_name, arg_min(uuid, place) AS first_uuid, min(started) AS started_at,
           count(*) AS run_count, last(next_start ORDER BY place) AS recovered_at,
           (epoch_us(recovered_at) - epoch_us(started_at)) / 1e6 AS outage_seconds
    FROM placed WHERE NOT wrote GROUP BY process_name, stretch"""


def audit_trail_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the steps each run reached that don't have exactly one audit log record."""
    return runs.trail_faults(*_read_logs(spark, data_dir))


AUDIT_TRAIL_FAULTS_SQL = f"""
    WITH records AS (
        SELECT uuid, {sql.STEP_NO} AS step_no, copies
        FROM (SELECT *, count(*) AS copies FROM process_logs GROUP BY ALL
              UNION ALL BY NAME
              SELECT *, count(*) AS copies FROM error_logs GROUP BY ALL))
    SELECT uuid, step_no::INTEGER AS step_no, coalesce(sum(copies), 0)::BIGINT AS record_count,
           CASE count(copies) WHEN 0 THEN 'missing' WHEN 1 THEN 'repeated' ELSE 'rerun' END AS fault
    FROM (SELECT uuid, unnest(generate_series(1, max(step_no))) AS step_no
          FROM records GROUP BY uuid)
    LEFT JOIN records USING (uuid, step_no)
    GROUP BY 1, 2 HAVING record_count <> 1"""


def load_shape_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return runs whose input differs from the previous run's in column count, or sharply in rows."""
    return runs.shape_changes(read_table(spark, data_dir, "process_logs"))


LOAD_SHAPE_CHANGES_SQL = """
    SELECT *, columns_read <> previous_columns AS width_changed,
           rows_read > 2 * previous_rows OR previous_rows > 2 * rows_read AS volume_changed
    FROM (SELECT process_name, uuid, lag(uuid) OVER in_order AS previous_uuid,
                 record_insert::BIGINT AS rows_read,
                 lag(record_insert::BIGINT) OVER in_order AS previous_rows,
                 column_length AS columns_read, lag(column_length) OVER in_order AS previous_columns
          FROM (SELECT DISTINCT ON (process_name, uuid) * FROM process_logs
                WHERE sub_process_name = 'load csv from source'
                  AND record_insert IS NOT NULL AND column_length IS NOT NULL
                ORDER BY ts_start, record_insert, column_length)
          WINDOW in_order AS (PARTITION BY process_name ORDER BY ts_start, uuid))
    WHERE width_changed OR volume_changed"""


def step_duration_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly duration and throughput statistics for each step."""
    return timings.step_duration_stats(read_table(spark, data_dir, "process_logs"))


STEP_DURATION_STATS_SQL = """
    SELECT sub_process_name, ts_start[1:7] AS log_month, count(*) AS record_count,
           avg(seconds) AS mean_seconds,
           list(seconds ORDER BY seconds)[(50 * count(*) + 99) // 100] AS p50_seconds,
           list(seconds ORDER BY seconds)[(95 * count(*) + 99) // 100] AS p95_seconds,
           max(seconds) AS max_seconds,
           sum(record_insert) FILTER (seconds > 0)
               / sum(seconds) FILTER (seconds > 0 AND record_insert IS NOT NULL) AS rows_per_second
    FROM (SELECT DISTINCT *, duration_seconds AS seconds FROM process_logs)
    WHERE isfinite(seconds) GROUP BY 1, 2"""


def slowest_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five slowest runs of each scheduled load."""
    return timings.slowest_runs(read_table(spark, data_dir, "process_logs"))


SLOWEST_RUNS_SQL = f"""
    SELECT process_name,
           (row_number() OVER (PARTITION BY process_name ORDER BY elapsed DESC, uuid))::INTEGER
               AS position,
           uuid, elapsed / 1e6 AS elapsed_seconds, timed / 1e6 AS timed_seconds,
           (elapsed - timed) / 1e6 AS untimed_seconds, slowest_step
    FROM (SELECT process_name, uuid, epoch_us(max(ended)) - epoch_us(min(started)) AS elapsed,
                 sum(micros) AS timed,
                 first(sub_process_name ORDER BY micros DESC, sub_process_name) AS slowest_step
          FROM (SELECT *, epoch_us(ended) - epoch_us(started) AS micros FROM {_PARSED_STEPS})
          GROUP BY 1, 2)
    QUALIFY position <= 5"""


def overlapping_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the writes that ran while another run was overwriting the same output."""
    return timings.overlapping_writes(read_table(spark, data_dir, "process_logs"))


OVERLAPPING_WRITES_SQL = f"""
    WITH writes AS (
        SELECT DISTINCT process_name, uuid, started AS write_start, ended AS write_end
        FROM {_PARSED_STEPS} WHERE sub_process_name = 'write parquet' AND started < ended)
    SELECT own.*, count(*) AS overlap_count
    FROM writes AS own JOIN writes AS other
      ON own.process_name = other.process_name AND own.uuid <> other.uuid
     AND own.write_start < other.write_end AND other.write_start < own.write_end
    GROUP BY ALL"""
