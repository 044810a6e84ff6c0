"""Run lookups against the audit logs."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, desc, lit, when

from loadledger import steps
from loadledger.config import AuditSettings
from loadledger.operators.ordering import with_rank
from loadledger.scratch import checkpoint
from loadledger.sources.audit_log import AuditLog


def union_logs(step_log: DataFrame, error_log: DataFrame) -> DataFrame:
    """Union both logs, adding ``log_name`` and the timestamp string ``logged_at``."""
    step_records = step_log.selectExpr(
        "*", "'process' as log_name", "ts_start as logged_at"
    )
    error_records = error_log.selectExpr(
        "*", "'error' as log_name", "log_timestamp as logged_at"
    )
    return step_records.unionByName(error_records, allowMissingColumns=True)


def _sort_oldest_first(
    records: DataFrame, time_column: str, run_id: str | None, limit: int | None
) -> DataFrame:
    if run_id is not None:
        records = records.filter(col("uuid") == run_id)
    sorted_records = records.orderBy(time_column, "uuid")
    return sorted_records if limit is None else sorted_records.limit(limit)


def step_history(log: AuditLog, run_id: str, limit: int | None = None) -> DataFrame:
    """Return a run's step records, oldest first, up to an optional ``limit``."""
    return _sort_oldest_first(log.process_log.read(), "ts_start", run_id, limit)


def error_history(
    log: AuditLog, run_id: str | None = None, limit: int | None = None
) -> DataFrame:
    """Return error records for one run or all runs, oldest first, up to an optional ``limit``."""
    return _sort_oldest_first(log.errors(), "log_timestamp", run_id, limit)


def rank_errors(error_log: DataFrame) -> DataFrame:
    """Rank error records by timestamp, oldest first. Ties share the same ``position``."""
    ranked = with_rank(error_log, [], "log_timestamp", "position")
    return ranked.select("position", *error_log.columns).orderBy("position")


def look_up_run(
    spark: SparkSession, settings: AuditSettings, run_id: str | None
) -> DataFrame:
    """Return a run's records from both logs, with their chronological ``position`` in each log.

    The run ID is only compared as a literal, so it is safe from SQL injection.
    """
    log = AuditLog(spark, settings)
    records = union_logs(log.steps(), log.errors()).filter(col("uuid") == lit(run_id))
    return (
        with_rank(checkpoint(records), ["log_name"], "logged_at", "position")
        .select(
            "log_name",
            "position",
            "uuid",
            "logged_at",
            "ts_end",
            "duration_seconds",
            "process_name",
            "sub_process_name",
            "table_destination",
            "record_insert",
            "column_length",
            "error_message",
        )
        .orderBy(desc("log_name"), "position")
    )


def find_latest_run_with_errors(
    step_log: DataFrame, error_log: DataFrame
) -> str | None:
    """Return the ID of the run with the latest error among runs with a step record, or None."""
    last_errors = error_log.groupBy("uuid").agg(
        F.max("log_timestamp").alias("last_error")
    )
    runs_with_steps = last_errors.join(
        step_log.select("uuid").distinct(), "uuid", "left_semi"
    )
    latest_run = runs_with_steps.orderBy(desc("last_error"), desc("uuid")).first()
    return latest_run.uuid if latest_run else None


def get_audit_trail(log: AuditLog, run_ids: Collection[str]) -> DataFrame:
    """Return the given runs' records from both logs, each with its ``step_no``."""
    records = union_logs(log.steps(), log.errors()).filter(col("uuid").isin(*run_ids))
    return records.withColumn("step_no", steps.step_number())


def summarize_loads(log: AuditLog) -> DataFrame:
    """Summarize each run: start time, outcome, log record counts, and rows read and written."""
    is_step = col("log_name") == "process"
    has_write_step = bool_or(is_step & steps.labelled(steps.WRITE))
    return (
        union_logs(log.steps(), log.errors())
        .groupBy("process_name", "uuid")
        .agg(
            F.min("ts_start").alias("started_at"),
            when(has_write_step, "written").otherwise("failed").alias("outcome"),
            count_if(is_step).alias("step_records"),
            count_if(~is_step).alias("error_records"),
            steps.rows_after(steps.READ).alias("rows_read"),
            steps.rows_after(steps.WRITE).alias("rows_written"),
        )
    )


def get_stored_progress(log: AuditLog, run_id: str, step_no: int) -> DataFrame:
    """Return one row with a run's persisted record counts and one step's log name and timings."""
    step_records = log.process_log.read().withColumn("log_name", lit("process"))
    records = step_records.unionByName(
        log.errors().withColumn("log_name", lit("error")), True
    )

    def get_step_value(column: str) -> Column:
        return F.max(when(steps.step_number() == step_no, col(column)))

    return records.filter(col("uuid") == run_id).agg(
        lit(step_no).alias("step_no"),
        get_step_value("log_name").alias("log_name"),
        count_if(col("log_name") == "process").alias("step_records"),
        count_if(col("log_name") == "error").alias("error_records"),
        *(
            get_step_value(name).alias(name)
            for name in ("ts_start", "ts_end", "duration_seconds")
        ),
    )
