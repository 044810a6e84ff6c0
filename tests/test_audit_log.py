from collections import Counter
from dataclasses import replace

import pytest

from loadledger import AuditLog, AuditTrail
from loadledger.plans import log_upkeep
from loadledger.reports import lookup, runs
from loadledger.session import map_concurrently
from loadledger.sources.audit_log import TEXT_PROCESS_LOG_SCHEMA, LogTable
from loadledger.sources.tables import read_table
from tests.helpers import collect_multiset, physical_plan, collect_rows


def record_run(log, run_id, labels=("c", "a", "b")):
    with AuditTrail(log, "job", run_id) as trail:
        for label in labels:
            with trail.step(label) as step:
                step.rows = 2**40
            with trail.step(label) as step:
                step.finding = f"found in {label}"


def test_concurrent_runs_do_not_lose_records(spark, audit, log):
    run_ids = [f"run {n}" for n in range(8)]

    map_concurrently(
        spark, lambda run_id: record_run(AuditLog(spark, audit), run_id), run_ids
    )

    expected = {(run_id,): 3 for run_id in run_ids}
    assert (
        collect_multiset(log.steps().select("uuid"))
        == collect_multiset(log.errors().select("uuid"))
        == expected
    )
    assert collect_multiset(log.steps().select("record_insert", "column_length")) == {
        (2**40, None): 24
    }


@pytest.mark.parametrize(
    "change", [{"table_format": "orc"}, {"warehouse_location": None}]
)
def test_supports_orc_and_managed_tables(spark, audit, change):
    log = AuditLog(spark, replace(audit, **change))
    record_run(log, "first")
    log.process_log.clear()
    record_run(log, "second")

    assert collect_multiset(log.steps().select("uuid")) == {("second",): 3}
    assert log.errors().count() == 6


def test_lookups_sort_oldest_first_and_accept_any_run_id(spark, audit, log):
    # Synthetic run ID that mimics a SQL injection attempt.
    injection_run_id = "x' OR '1'='1"
    record_run(log, injection_run_id)
    record_run(log, "other", ["z"])

    def concat_labels(df):
        return "".join(
            label for (label,) in collect_rows(df.select("sub_process_name"))
        )

    assert concat_labels(lookup.step_history(log, injection_run_id)) == "cab"
    assert concat_labels(lookup.step_history(log, injection_run_id, limit=2)) == "ca"
    assert concat_labels(lookup.error_history(log, injection_run_id)) == "cab"
    assert concat_labels(lookup.error_history(log)) == "cabz"
    assert concat_labels(lookup.look_up_run(spark, audit, injection_run_id)) == "cabcab"
    assert "EqualTo(uuid,other)" in physical_plan(lookup.step_history(log, "other"))


def test_lookup_finds_tables_dropped_from_catalog(spark, audit, log):
    record_run(log, "run")
    for table in (log.process_log, log.error_log):
        spark.sql(f"DROP TABLE {table.name}")

    assert lookup.look_up_run(spark, audit, "run").count() == 6


def test_reports_accept_live_log_tables(log):
    record_run(log, "run", ["check null_columns", "write parquet"])

    assert (
        runs.get_run_outcomes(log.steps(), log.errors()).first().outcome
        == "written_despite_error"
    )
    assert runs.with_parsed_timestamps(log.steps()).count() == 2


def test_migration_is_idempotent_and_new_runs_append(spark, log, awkward_dir):
    history_df = read_table(spark, awkward_dir, "process_logs")

    log_upkeep.migrate_steps(history_df.limit(100), log)
    log_upkeep.migrate_steps(history_df, log)
    record_run(log, "new")

    assert collect_multiset(log.steps().select("uuid")) == collect_multiset(
        history_df.select("uuid")
    ) + Counter({("new",): 3})


@pytest.mark.parametrize(
    ("method", "call"), [("append", 1), ("_overwrite", 1), ("_overwrite", 2)]
)
def test_interrupted_archive_completes_on_retry(
    spark, audit, awkward_dir, monkeypatch, method, call
):
    step_log_df = read_table(spark, awkward_dir, "process_logs")
    error_log_df = read_table(spark, awkward_dir, "error_logs")
    live_log = AuditLog(spark, audit, TEXT_PROCESS_LOG_SCHEMA).ensure()
    archive_log = AuditLog(spark, audit.for_archive(), TEXT_PROCESS_LOG_SCHEMA)
    live_log.process_log.append(step_log_df)
    log_upkeep.migrate_errors(error_log_df, live_log)
    original_write = getattr(LogTable, method)
    calls = []

    def interrupt_after_partial_write(table, df):
        calls.append(table)
        original_write(table, df.limit(5) if len(calls) == call else df)
        if len(calls) == call:
            raise InterruptedError

    monkeypatch.setattr(LogTable, method, interrupt_after_partial_write)
    with pytest.raises(InterruptedError):
        log_upkeep.archive_old_runs(live_log, archive_log, "2024-01-01")
    log_upkeep.archive_old_runs(live_log, archive_log, "2024-01-01")

    def collect_records(steps_df, errors_df):
        return collect_multiset(
            lookup.union_logs(steps_df, errors_df).drop("duration_seconds")
        )

    retained, archived = (
        collect_records(log.steps(), log.errors()) for log in (live_log, archive_log)
    )
    assert retained + archived == collect_records(step_log_df, error_log_df)
    assert archived
    assert not {record[0] for record in retained} & {record[0] for record in archived}
