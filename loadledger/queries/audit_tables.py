"""Looking up, migrating, resetting and archiving the stored audit logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, lit, substring

from loadledger.operators.joins import compare_counts_by_key
from loadledger.plans import log_upkeep
from loadledger.queries import sql_parts as sql
from loadledger.queries.sandbox import Sandbox
from loadledger.reports import lookup
from loadledger.scratch import checkpoint
from loadledger.sources.audit_log import TEXT_PROCESS_LOG_SCHEMA, AuditLog
from loadledger.sources.tables import read_table, table_path


def run_lookup_job(
    spark: SparkSession, data_dir: str, run_id: str | None = None
) -> DataFrame:
    """Return a run's steps and errors, defaulting to the run with the most recent error."""
    sandbox = Sandbox(spark)
    log = sandbox.audit_log()
    log.process_log.attach(table_path(data_dir, "process_logs"))
    log.error_log.attach(table_path(data_dir, "error_logs"))
    if run_id is None:
        run_id = lookup.find_latest_run_with_errors(log.steps(), log.errors())
    return lookup.look_up_run(spark, sandbox.audit, run_id)


RUN_LOOKUP_JOB_SQL = """
    SELECT log_name, rank() OVER (PARTITION BY log_name ORDER BY logged_at) AS position, uuid,
           logged_at, ts_end, duration_seconds, process_name, sub_process_name, table_destination,
           record_insert, column_length, error_message
    FROM (SELECT 'process' AS log_name, ts_start AS logged_at, * FROM process_logs
          UNION ALL BY NAME
          SELECT 'error' AS log_name, log_timestamp AS logged_at, * FROM error_logs)
    WHERE uuid = (SELECT uuid FROM error_logs WHERE uuid IN (SELECT uuid FROM process_logs)
                  ORDER BY log_timestamp DESC, uuid DESC LIMIT 1)"""


def all_errors_in_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the errors from all runs, ranked by timestamp from oldest to newest."""
    return lookup.rank_errors(read_table(spark, data_dir, "error_logs"))


ALL_ERRORS_IN_ORDER_SQL = """
    SELECT rank() OVER (ORDER BY log_timestamp) AS position, * FROM error_logs"""


def process_log_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the stored step records to a typed process log and return that table."""
    log = Sandbox(spark).audit_log()
    log_upkeep.migrate_steps(read_table(spark, data_dir, "process_logs"), log)
    return log.process_log.read()


PROCESS_LOG_MIGRATION_SQL = f"""
    SELECT * REPLACE ((epoch_us(ts_end) - epoch_us(ts_start)) / 1e6 AS duration_seconds,
                      record_insert::BIGINT AS record_insert)
    FROM (SELECT * REPLACE ({sql.parse_log_time("ts_start")} AS ts_start,
                            {sql.parse_log_time("ts_end")} AS ts_end)
          FROM process_logs)"""


def error_log_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the stored error records to the live error log and return that table."""
    log = Sandbox(spark).audit_log()
    log_upkeep.migrate_errors(read_table(spark, data_dir, "error_logs"), log)
    return log.errors()


ERROR_LOG_MIGRATION_SQL = "SELECT * FROM error_logs"


def _create_populated_log(sandbox: Sandbox, data_dir: str) -> AuditLog:
    """Create live audit tables populated with all the stored records, unmodified."""
    log = AuditLog(sandbox.spark, sandbox.audit, TEXT_PROCESS_LOG_SCHEMA).ensure()
    log.process_log.append(read_table(sandbox.spark, data_dir, "process_logs"))
    log_upkeep.migrate_errors(read_table(sandbox.spark, data_dir, "error_logs"), log)
    return log


def process_log_reset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate a populated process log and return both logs' record counts before and after."""
    log = _create_populated_log(Sandbox(spark), data_dir)

    def count_records(count_column: str) -> DataFrame:
        records = lookup.union_logs(log.steps(), log.errors())
        return records.groupBy("log_name").agg(count("*").alias(count_column))

    counts_before = checkpoint(count_records("records_before"))
    log.process_log.clear()
    return compare_counts_by_key(
        counts_before, count_records("records_after"), "log_name"
    )


PROCESS_LOG_RESET_SQL = """
    SELECT log_name, count(*) AS records_before,
           count(*) FILTER (log_name = 'error') AS records_after
    FROM (SELECT 'process' AS log_name FROM process_logs UNION ALL SELECT 'error' FROM error_logs)
    GROUP BY log_name"""


def audit_log_archive(
    spark: SparkSession, data_dir: str, cutoff: str = "2024-01-01"
) -> DataFrame:
    """Archive runs that ended before ``cutoff`` and count live and archived records by month."""
    sandbox = Sandbox(spark)
    live = _create_populated_log(sandbox, data_dir)
    archive = AuditLog(spark, sandbox.audit.for_archive(), TEXT_PROCESS_LOG_SCHEMA)
    log_upkeep.archive_old_runs(live, archive, cutoff)

    live_records, archived_records = (
        lookup.union_logs(log.steps(), log.errors()).withColumn("place", lit(location))
        for location, log in (("live", live), ("archive", archive))
    )
    return (
        live_records.union(archived_records)
        .groupBy("log_name", "place", substring("logged_at", 1, 7).alias("log_month"))
        .agg(
            count("*").alias("record_count"), count_distinct("uuid").alias("run_count")
        )
    )


AUDIT_LOG_ARCHIVE_SQL = """
    SELECT log_name, place, logged_at[1:7] AS log_month, count(*) AS record_count,
           count(DISTINCT uuid) AS run_count
    FROM (SELECT *, if(max(logged_at) OVER (PARTITION BY uuid) < '2024-01-01', 'archive', 'live')
                        AS place
          FROM (SELECT 'process' AS log_name, uuid, ts_start AS logged_at FROM process_logs
                UNION ALL
                SELECT 'error', uuid, log_timestamp FROM error_logs))
    GROUP BY 1, 2, 3"""
