"""Audit table maintenance: migrating historical records and archiving old runs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_and, col

from loadledger.functions.times import elapsed_seconds, parse_log_time
from loadledger.operators.joins import broadcast_if_small
from loadledger.reports.lookup import union_logs
from loadledger.sources.audit_log import AuditLog


def migrate_steps(history: DataFrame, log: AuditLog) -> None:
    """Append step records with string timestamps to the typed process log.

    Unparseable timestamps become null, and durations are recomputed. Records already migrated by
    an earlier attempt are skipped.
    """
    typed = history.withColumns(
        {c: parse_log_time(col(c)) for c in ("ts_start", "ts_end")}
    )
    duration = elapsed_seconds(col("ts_start"), col("ts_end"))
    log.process_log.ensure().append_missing(
        typed.withColumn("duration_seconds", duration)
    )


def migrate_errors(history: DataFrame, log: AuditLog) -> None:
    """Append exported error records to the error log, skipping any that already exist."""
    log.error_log.ensure().append_missing(
        history.withColumnRenamed("log_timestamp", "timestamp")
    )


def archive_old_runs(live: AuditLog, archive: AuditLog, cutoff: str) -> None:
    """Move entire runs to the archive if all their records predate ``cutoff`` (``YYYY-MM-DD``).

    Both archive tables are written before any live record is deleted, and only missing records
    are appended, so retrying after an interruption neither loses nor duplicates records. Do not
    run this concurrently with a load.
    """
    archive.ensure()
    table_pairs = [
        (live.process_log, archive.process_log),
        (live.error_log, archive.error_log),
    ]
    for source, _ in table_pairs:
        source.recover()
    records_by_run = union_logs(live.steps(), live.errors()).groupBy("uuid")
    old_runs = records_by_run.agg(
        bool_and(col("logged_at") < cutoff).alias("old")
    ).filter("old")
    old_run_ids = broadcast_if_small(old_runs.select("uuid"))
    if old_run_ids.isEmpty():
        return
    for source, target in table_pairs:
        target.append_missing(source.read().join(old_run_ids, "uuid", "left_semi"))
    for source, _ in table_pairs:
        source.retain(lambda records: records.join(old_run_ids, "uuid", "left_anti"))
