"""Reports on past runs, built from the two audit logs.

``step_log`` and ``error_log`` have the schemas returned by ``AuditLog.steps()`` and
``AuditLog.errors()``. Logs can contain duplicate records, so each report states how it handles them.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    inline,
    lit,
    sha2,
    split,
    struct,
    substr,
    substring_index,
    when,
)

from loadledger import steps
from loadledger.functions.numbers import parse_whole_number
from loadledger.functions.text import mask_numbers
from loadledger.functions.times import elapsed_seconds, parse_log_time
from loadledger.operators.ordering import with_previous_row, with_preceding_sums
from loadledger.reports.lookup import union_logs


def _is_step_record() -> Column:
    return col("log_name") == "process"


def _extract_message_suffix(prefix: str) -> Column:
    """Return the error message text after ``prefix``, or null if it doesn't start with it."""
    message = col("error_message")
    return when(message.startswith(prefix), substr(message, lit(len(prefix) + 1)))


def _first_and_last_seen() -> list[Column]:
    return [
        F.min("log_timestamp").alias("first_seen"),
        F.max("log_timestamp").alias("last_seen"),
    ]


def with_hashed_messages(error_log: DataFrame) -> DataFrame:
    """Replace each message with its SHA-256 hash to avoid shuffling stack traces."""
    return error_log.withColumn("error_message", sha2("error_message", 256))


def with_parsed_timestamps(step_log: DataFrame) -> DataFrame:
    """Add ``started`` and ``ended`` timestamps, dropping records where either fails to parse."""
    timestamps = {
        "started": parse_log_time(col("ts_start")),
        "ended": parse_log_time(col("ts_end")),
    }
    return step_log.withColumns(timestamps).dropna(subset=list(timestamps))


def get_run_outcomes(step_log: DataFrame, error_log: DataFrame) -> DataFrame:
    """Return each run's outcome and the step of its first fatal error. Duplicates count once."""
    is_fatal = ~_is_step_record() & steps.is_fatal()
    is_warning = ~_is_step_record() & ~steps.is_fatal()
    has_write = bool_or(_is_step_record() & steps.labelled(steps.WRITE))
    outcome = (
        when(has_write & bool_or(is_fatal), "written_despite_error")
        .when(has_write & bool_or(is_warning), "warned")
        .when(has_write, "clean")
        .when(bool_or(is_fatal), "failed")
        .otherwise("unfinished")
    )
    first_fatal = F.min(when(is_fatal, struct("logged_at", "sub_process_name")))
    return (
        union_logs(step_log.distinct(), with_hashed_messages(error_log).distinct())
        .groupBy("uuid")
        .agg(
            F.min("process_name").alias("process_name"),
            count_if(_is_step_record()).alias("step_records"),
            count_if(is_warning).alias("warnings"),
            count_if(is_fatal).alias("fatal_errors"),
            outcome.alias("outcome"),
            first_fatal["sub_process_name"].alias("failed_step"),
        )
    )


def row_loss(step_log: DataFrame, error_log: DataFrame) -> DataFrame:
    """Count rows each run read but did not write, and flag if reported duplicates explain it."""
    read_write_steps = step_log.filter(
        col("sub_process_name").isin(steps.READ, steps.WRITE)
    )
    duplicate_findings = error_log.filter(
        col("error_message").startswith(steps.DUPLICATES_PREFIX)
    )
    rows_lost = steps.rows_after(steps.READ) - steps.rows_after(steps.WRITE)
    duplicate_groups = F.max(
        parse_whole_number(_extract_message_suffix(steps.DUPLICATES_PREFIX))
    )
    return (
        union_logs(read_write_steps, duplicate_findings)
        .groupBy("uuid")
        .agg(
            steps.rows_after(steps.READ).alias("rows_read"),
            steps.rows_after(steps.WRITE).alias("rows_written"),
            rows_lost.alias("rows_lost"),
            duplicate_groups.alias("reported_groups"),
            (
                (rows_lost == 0)
                | ((rows_lost > 0) & (coalesce(duplicate_groups, lit(0)) > 0))
            ).alias("explained"),
        )
        .filter("rows_lost is not null")
    )


def finding_columns(error_log: DataFrame) -> DataFrame:
    """Count the runs of each load that reported a column as missing or containing nulls."""
    missing_cols = _extract_message_suffix(steps.MISSING_COLUMNS_PREFIX)
    null_cols = _extract_message_suffix(steps.NULL_COLUMNS_PREFIX)
    kind = when(missing_cols.isNotNull(), "missing_column").otherwise("null_column")
    column_names = split(coalesce(missing_cols, null_cols), f"[{steps.NAME_SEPARATOR}]")
    return (
        error_log.withColumn("kind", kind)
        .withColumn("column_name", explode(array_remove(column_names, "")))
        .groupBy("process_name", "kind", "column_name")
        .agg(count_distinct("uuid").alias("run_count"), *_first_and_last_seen())
    )


def error_signatures(error_log: DataFrame) -> DataFrame:
    """Count deduplicated errors by step and signature (the first line with numbers masked)."""
    signature = mask_numbers(substring_index("error_message", "\n", 1))
    return (
        with_hashed_messages(error_log.withColumn("signature", signature))
        .distinct()
        .groupBy("sub_process_name", "signature")
        .agg(
            count("*").alias("record_count"),
            count_distinct("uuid").alias("run_count"),
            count_distinct("process_name").alias("process_count"),
            *_first_and_last_seen(),
        )
    )


def failure_streaks(step_log: DataFrame, error_log: DataFrame) -> DataFrame:
    """Each load's unbroken stretches of runs that published nothing, and when it recovered.

    The runs of one stretch, and the good run that ends it, have the same number of good runs
    before them. Records with an unreadable time are skipped.
    """
    run_keys = ["process_name", "uuid"]
    step_events = with_parsed_timestamps(step_log).select(
        *run_keys, "started", steps.labelled(steps.WRITE).alias("wrote")
    )
    error_events = error_log.select(
        *run_keys, parse_log_time(col("log_timestamp"), "T"), lit(False)
    )
    runs = (
        step_events.union(error_events)
        .groupBy(*run_keys)
        .agg(F.min("started").alias("started"), bool_or("wrote").alias("wrote"))
        .filter("started is not null")
    )
    has_write = col("wrote")
    first_failure = F.min(when(~has_write, struct("started", "uuid")))
    recovered_at = F.min(when(has_write, col("started")))
    return (
        with_preceding_sums(
            runs, ["process_name"], ["started", "uuid"], {"good": has_write.cast("int")}
        )
        .groupBy("process_name", "good")
        .agg(
            first_failure["uuid"].alias("first_uuid"),
            first_failure["started"].alias("started_at"),
            count_if(~has_write).alias("run_count"),
            recovered_at.alias("recovered_at"),
            elapsed_seconds(first_failure["started"], recovered_at).alias(
                "outage_seconds"
            ),
        )
        .filter("run_count > 0")
        .drop("good")
    )


def trail_faults(step_log: DataFrame, error_log: DataFrame) -> DataFrame:
    """Find steps a run reached whose audit records are missing, duplicated or conflicting."""
    step_numbers = range(1, steps.LAST_STEP + 1)

    def count_step_records(step_no: int) -> Column:
        matches_step = col("step_no") == step_no
        return struct(
            lit(step_no).alias("step_no"),
            F.sum(when(matches_step, col("count")).otherwise(0)).alias("record_count"),
            count_if(matches_step).alias("different"),
        )

    def count_occurrences(log: DataFrame) -> DataFrame:
        record_counts = log.groupBy(*log.columns).count()
        return record_counts.select(
            "uuid", steps.step_number().alias("step_no"), "count"
        )

    distinct_count = col("different")
    fault = (
        when(distinct_count == 0, "missing")
        .when(distinct_count == 1, "repeated")
        .otherwise("rerun")
    )
    return (
        count_occurrences(step_log)
        .union(count_occurrences(with_hashed_messages(error_log)))
        .groupBy("uuid")
        .agg(
            F.slice(
                array(*map(count_step_records, step_numbers)), 1, F.max("step_no")
            ).alias("reached")
        )
        .select("uuid", inline("reached"))
        .filter("record_count != 1")
        .select("uuid", "step_no", "record_count", fault.alias("fault"))
    )


def shape_changes(step_log: DataFrame) -> DataFrame:
    """Find runs whose input shape changed since the load's previous run.

    A change is a different column count, or a row count over twice or under half the previous one.
    """
    reads = step_log.filter(steps.labelled(steps.READ))
    shapes = (
        reads.dropna(subset=["record_insert", "column_length"])
        .groupBy("process_name", "uuid")
        .agg(F.min(struct("ts_start", "record_insert", "column_length")).alias("first"))
        .select("process_name", "uuid", "first.*")
    )
    row_count = col("record_insert").cast("bigint")
    prev_row_count = col("previous.record_insert").cast("bigint")
    return (
        with_previous_row(shapes, ["process_name"], ["ts_start", "uuid"])
        .select(
            "process_name",
            "uuid",
            col("previous.uuid").alias("previous_uuid"),
            row_count.alias("rows_read"),
            prev_row_count.alias("previous_rows"),
            col("column_length").alias("columns_read"),
            col("previous.column_length").alias("previous_columns"),
            expr("column_length != previous.column_length").alias("width_changed"),
            ((row_count > 2 * prev_row_count) | (prev_row_count > 2 * row_count)).alias(
                "volume_changed"
            ),
        )
        .filter("width_changed or volume_changed")
    )
