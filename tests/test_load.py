"""Tests for the audited load, using small directories of synthetic orders."""

from collections import Counter
from dataclasses import replace
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pytest
from pyspark.sql.functions import col, date_format, lit, make_dt_interval

from loadledger import LoadConfig, PartitionedDataset, StepFailed, order_dataset, steps
from loadledger.orders import STANDARD_HEADER
from loadledger.plans.load import attempt_load, run_load, run_loads, undo_load
from loadledger.queries import loads
from loadledger.reports.lookup import get_audit_trail
from loadledger.sources.csv_export import export_csv
from loadledger.sources.files import Storage
from tests.helpers import (
    HEADER_LINE,
    assert_matches_sql,
    collect_multiset,
    bytes_read,
    list_data_files,
    collect_rows,
    write_files,
)

LAMP_LINE = '1001,Desk Lamp,2,11.95,04/19/19 08:46,"1 Oak St, Springfield"'
TOASTER_LINE = '1004,Toaster,1,30.00,01/01/20 00:00,"4 Fir St, Ogdenville"'
CLEAN_FEED = {"a.csv": [HEADER_LINE, LAMP_LINE, TOASTER_LINE]}
DIRTY_FEED = {
    "a.csv": [
        HEADER_LINE,
        LAMP_LINE,
        LAMP_LINE,
        '1001,Bulb,4,2.50,04/19/19 08:46,"1 Oak St, Springfield"',
        ",,,,,",
        HEADER_LINE,
        '1002,,1,600,05/01/19 00:05,"2 Elm St, Shelbyville"',
    ],
    "b.csv": [
        HEADER_LINE,
        LAMP_LINE,
        ",,,,,",
        "1003,Kettle,1,24.00,02/30/19 10:00,3 Ash St",
        TOASTER_LINE,
    ],
}
FEED_WITHOUT_ADDRESS = {
    "a.csv": [",".join(STANDARD_HEADER[:5]), "1,Fan,1,5,04/19/19 08:46"]
}
FEED_WITHOUT_DATE = {"a.csv": [",".join(STANDARD_HEADER[:4]), "1,Fan,1,5"]}


@pytest.fixture
def load_of(tmp_path_factory, dataset, audit):
    def make_config(files, **options):
        raw_dir = write_files(tmp_path_factory.mktemp("raw"), files)
        return LoadConfig(raw_dir, dataset.path, audit=audit, **options)

    return make_config


def get_step_shapes(log, run_id):
    records = get_audit_trail(log, [run_id]).filter("log_name = 'process'")
    return {
        row.step_no: (row.record_insert, row.column_length) for row in records.collect()
    }


def errors(log, run_id, field="error_message"):
    records = get_audit_trail(log, [run_id]).filter("log_name = 'error'")
    return {row.step_no: row[field] for row in records.collect()}


def count_rows_by_month(dataset):
    return dict(collect_rows(dataset.row_counts("rows")))


def test_dirty_feed_is_audited_cleansed_and_published(spark, load_of, dataset, log):
    result = run_load(spark, load_of(DIRTY_FEED))

    assert (result.rows_read, result.rows_written) == (10, 7)
    assert count_rows_by_month(dataset) == {
        "2019-04": 2,
        "2019-05": 1,
        "2020-01": 1,
        None: 3,
    }
    assert len(list_data_files(dataset.path)) == 4
    output_df = spark.read.parquet(dataset.path)
    assert output_df.columns == [*STANDARD_HEADER, "Order Date New", "report_month"]
    expected_shapes = {1: (10, 6), 2: (10, 6), 5: (7, 7), 6: (7, 8), 7: (7, 8)}
    assert get_step_shapes(log, result.run_id) == expected_shapes
    labels = errors(log, result.run_id, "sub_process_name")
    assert labels == {3: "check null_columns", 4: "check duplicates"}
    assert errors(log, result.run_id) == {
        3: "Null columns: " + "|".join(STANDARD_HEADER),
        4: "Duplicate rows found: 2",
    }


def test_audit_timestamps_are_utc(spark, load_of, log):
    run_load(spark, load_of(DIRTY_FEED))
    now = datetime.now(timezone.utc).replace(tzinfo=None)

    timings_df = log.process_log.read().select("ts_start", "ts_end", "duration_seconds")
    for start, end, seconds in collect_rows(timings_df):
        assert now - timedelta(minutes=10) < start <= end <= now
        assert seconds == (end - start).total_seconds()
    for (timestamp,) in collect_rows(log.error_log.read().select("timestamp")):
        assert "T" in timestamp
        assert now - timedelta(minutes=10) < datetime.fromisoformat(timestamp) <= now


def test_clean_feed_logs_all_seven_steps(spark, load_of, log):
    result = run_load(spark, load_of(CLEAN_FEED), run_id="chosen id")

    assert (result.run_id, result.findings) == ("chosen id", ())
    assert sorted(get_step_shapes(log, "chosen id")) == [1, 2, 3, 4, 5, 6, 7]
    assert log.errors().isEmpty()


@pytest.mark.parametrize(
    ("files", "step_no", "message"),
    [
        (FEED_WITHOUT_ADDRESS, 2, "Missing columns: Purchase Address"),
        (
            {"a.csv": [HEADER_LINE.replace("ID", "id"), LAMP_LINE]},
            2,
            "Missing columns: Order ID",
        ),
        ({"a.csv": [HEADER_LINE]}, 3, "No rows read"),
    ],
)
def test_failed_run_preserves_existing_output(
    spark, load_of, dataset, log, files, step_no, message
):
    run_load(spark, load_of(CLEAN_FEED))
    files_before = list_data_files(dataset.path)

    with pytest.raises(StepFailed) as exc_info:
        run_load(spark, load_of(files))

    assert list_data_files(dataset.path) == files_before
    assert sorted(get_step_shapes(log, exc_info.value.run_id)) == list(
        range(1, step_no)
    )
    assert errors(log, exc_info.value.run_id) == {step_no: message}


@pytest.mark.parametrize("go_on", [False, True])
def test_failed_read_logs_input_path_and_always_aborts(spark, load_of, log, go_on):
    config = load_of({"notes.txt": ["no CSV here"]}, continue_on_error=go_on)

    result = attempt_load(spark, config)

    assert not result.published
    assert get_step_shapes(log, result.run_id) == {}
    assert errors(log, result.run_id, "table_destination") == {1: config.raw_data_path}


def test_restart_after_failed_write(spark, load_of, dataset, log, tmp_path):
    config = load_of(DIRTY_FEED)
    (tmp_path / "a file").write_text("")
    failed = attempt_load(
        spark, replace(config, cleansed_data_path=str(tmp_path / "a file/out"))
    )
    write_files(
        dataset.path,
        {"report_month=1999-01/left.parquet": ["torn"], "_temporary/x": []},
    )

    restarted = run_load(spark, config)

    assert [failure.label for failure in failed.failures] == [steps.WRITE]
    assert get_step_shapes(log, failed.run_id) == {
        1: (10, 6),
        2: (10, 6),
        5: (7, 7),
        6: (7, 8),
    }
    assert errors(log, failed.run_id, "table_destination")[7] == "spark parquet"
    assert restarted.run_id != failed.run_id
    assert dataset.read().count() == 7
    assert not Path(dataset.path, "report_month=1999-01").exists()


def test_rejects_output_path_containing_input(spark, load_of):
    config = load_of(CLEAN_FEED)

    with pytest.raises(StepFailed, match="would remove"):
        run_load(spark, replace(config, cleansed_data_path=config.raw_data_path + "/"))

    assert Path(config.raw_data_path, "a.csv").exists()


def test_continue_on_error_publishes_feed_with_missing_column(
    spark, load_of, dataset, log
):
    result = run_load(spark, load_of(FEED_WITHOUT_ADDRESS, continue_on_error=True))

    assert list(errors(log, result.run_id)) == [2]
    assert get_step_shapes(log, result.run_id)[7] == (1, 7)
    assert count_rows_by_month(dataset) == {"2019-04": 1}


def test_continue_on_error_without_date_column_fails_last_three_steps(
    spark, load_of, dataset, log
):
    run_load(spark, load_of(CLEAN_FEED))

    result = run_load(spark, load_of(FEED_WITHOUT_DATE, continue_on_error=True))

    assert sorted(errors(log, result.run_id)) == [2, 5, 6, 7]
    assert dataset.read().count() == 2


@pytest.mark.parametrize(
    ("keep", "expected"),
    [
        (False, {"2019-04": 1}),
        (True, {"2019-04": 1, "2019-05": 1, "2020-01": 1, None: 3}),
    ],
)
def test_rerun_overwrites_all_or_matching_partitions(
    spark, load_of, dataset, log, settings, keep, expected
):
    settings(
        {"spark.sql.sources.partitionOverwriteMode": "static" if keep else "dynamic"}
    )
    run_load(spark, load_of(DIRTY_FEED))
    run_load(
        spark, load_of({"a.csv": [HEADER_LINE, LAMP_LINE]}, keep_other_months=keep)
    )

    assert count_rows_by_month(dataset) == expected
    assert log.steps().select("uuid").distinct().count() == 2


def test_lineage_day_and_null_options(spark, load_of, dataset):
    options = {
        "lineage_column": "source_file",
        "day_column": "day",
        "drop_nulls": "all",
    }

    result = run_load(spark, load_of(DIRTY_FEED, **options))

    assert result.findings[1] == "Duplicate rows found: 2"
    assert collect_multiset(
        dataset.read().select("product", "source_file", "day")
    ) == Counter(
        [
            ("Desk Lamp", "a.csv", date(2019, 4, 19)),
            ("Bulb", "a.csv", date(2019, 4, 19)),
            (None, "a.csv", date(2019, 5, 1)),
            ("Product", "a.csv", None),
            ("Kettle", "b.csv", None),
            ("Toaster", "b.csv", date(2020, 1, 1)),
        ]
    )


def test_dropping_all_rows_preserves_existing_output(spark, load_of, dataset):
    run_load(spark, load_of(CLEAN_FEED))

    with pytest.raises(StepFailed, match=steps.NO_ROWS_LEFT_MESSAGE):
        run_load(spark, load_of({"a.csv": [HEADER_LINE, "1,Fan"]}, drop_nulls="any"))

    assert dataset.read().count() == 2


def test_glob_characters_in_paths_are_treated_literally(spark, audit, tmp_path):
    raw_dir = write_files(tmp_path / "in [a]", CLEAN_FEED)
    output_dir = str(tmp_path / "out {b}")
    write_files(tmp_path / "in a", DIRTY_FEED)

    run_load(spark, LoadConfig(raw_dir, output_dir, audit=audit))

    assert order_dataset(spark, output_dir).read().count() == 2


def test_supports_custom_feed_schema_and_format(spark, load_of, dataset):
    config = load_of(
        {"a.csv": ["Meter;Read at.", "7;2024-03-31T23:59:59"]},
        expected_columns=("Meter",),
        date_column="Read at.",
        date_pattern="yyyy-MM-dd'T'HH:mm:ss",
        time_column="read_at",
        month_column="month",
        csv_options={"sep": ";"},
    )

    run_load(spark, config)

    assert collect_rows(spark.read.parquet(dataset.path).drop("Read at.")) == [
        ("7", datetime(2024, 3, 31, 23, 59, 59), "2024-03")
    ]


def test_reset_truncates_process_log_once_and_keeps_errors(
    spark, load_of, log, tmp_path
):
    previous_run = run_load(spark, load_of(DIRTY_FEED))
    configs = [
        load_of(CLEAN_FEED),
        replace(load_of(CLEAN_FEED), cleansed_data_path=str(tmp_path / "other")),
    ]

    results = run_loads(spark, configs, reset_process_logs=True)

    assert collect_multiset(log.steps().select("uuid")) == {
        (result.run_id,): 7 for result in results
    }
    assert collect_multiset(log.errors().select("uuid")) == {(previous_run.run_id,): 2}


def test_full_year_load_scans_twice_and_counts_duplicate_groups(
    spark, dataset, audit, tmp_path
):
    order_ts = lit(datetime(2019, 1, 1, 12)) + make_dt_interval(
        (col("id") % 365).cast("int")
    )
    columns = [col("id").cast("string"), lit("Cable"), lit("1"), lit("9.99")]
    columns += [date_format(order_ts, "MM/dd/yy HH:mm"), lit("1 Oak St")]
    sales_df = (
        spark.range(185_686)
        .union(spark.range(264))
        .select(*columns)
        .toDF(*STANDARD_HEADER)
    )
    null_rows_df = spark.range(545).select(*[lit(None)] * 6)
    header_rows_df = spark.range(355).select(*map(lit, STANDARD_HEADER))
    raw_dir = tmp_path / "raw"
    export_csv(sales_df.union(null_rows_df).union(header_rows_df), str(raw_dir))
    bytes_before = bytes_read(spark)

    result = run_load(spark, LoadConfig(str(raw_dir), dataset.path, audit=audit))

    input_bytes = sum(path.stat().st_size for path in raw_dir.glob("*.csv"))
    assert 2 <= (bytes_read(spark) - bytes_before) / input_bytes < 2.5
    assert (result.rows_read, result.rows_written) == (186_850, 185_688)
    assert result.findings[1] == "Duplicate rows found: 266"


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
@pytest.mark.parametrize(
    ("query", "statement"),
    [
        pytest.param(loads.cleanse_orders_audit, loads.AUDIT_TRAIL_SQL, id="one load"),
        pytest.param(
            loads.concurrent_loads_job, loads.RECORDS_PER_LOAD_SQL, id="two at once"
        ),
    ],
)
def test_audit_records_match_reference_sql(spark, request, tables, query, statement):
    data_dir = request.getfixturevalue(tables)
    assert_matches_sql(query(spark, data_dir).drop("uuid"), statement, data_dir)


def test_audit_records_match_reference_sql_for_empty_input(spark, empty_dir):
    audit_trail_df = loads.cleanse_orders_audit(spark, empty_dir)
    assert_matches_sql(audit_trail_df.drop("uuid"), loads.AUDIT_TRAIL_SQL, empty_dir)


def test_tab_only_line_is_parsed_as_row_with_nulls(spark, load_of):
    result = run_load(spark, load_of({"a.csv": [HEADER_LINE, LAMP_LINE, "\t", "  "]}))

    assert (result.rows_read, result.rows_written) == (2, 2)
    assert result.findings == ("Null columns: " + "|".join(STANDARD_HEADER[1:]),)


@pytest.mark.parametrize(
    ("name", "failing"), [("order date new", [5, 6, 7]), ("Report_Month", [6, 7])]
)
def test_derived_column_never_overwrites_input_column(
    spark, load_of, dataset, log, name, failing
):
    files = {
        "a.csv": [f"{HEADER_LINE},{name}", f"{LAMP_LINE},mine", f"{LAMP_LINE},yours"]
    }

    rejected = run_load(spark, load_of(files, continue_on_error=True))
    renamed = run_load(spark, load_of(files, time_column="at", month_column="month"))

    assert (
        sorted(errors(log, rejected.run_id)) == failing
        and name in rejected.failures[0].message
    )
    assert get_step_shapes(log, renamed.run_id)[7] == (2, 9)
    assert sorted(collect_rows(spark.read.parquet(dataset.path).select(name))) == [
        ("mine",),
        ("yours",),
    ]


class FailingWriteDataset(PartitionedDataset):
    def arranged(self, df):
        return (
            super()
            .arranged(df)
            .filter("assert_true(monotonically_increasing_id() < 3) is null")
        )


def test_partial_write_failure_preserves_existing_dataset(spark, load_of, dataset, log):
    run_load(spark, load_of(CLEAN_FEED))
    files_before = list_data_files(dataset.path)

    failing_dataset = FailingWriteDataset(spark, dataset.path, "report_month")
    result = attempt_load(spark, load_of(DIRTY_FEED), output=failing_dataset)

    assert 7 in errors(log, result.run_id)
    assert (list_data_files(dataset.path), dataset.read().count()) == (files_before, 2)


def test_undo_requires_latest_load_and_is_idempotent(spark, load_of, dataset, log):
    config = replace(load_of(CLEAN_FEED), raw_data_path="/no/files/here")
    first_run = run_load(spark, load_of(CLEAN_FEED), run_id="first/run")
    files_before = list_data_files(dataset.path)
    second_run = run_load(spark, load_of(DIRTY_FEED))

    with pytest.raises(StepFailed, match="not the latest"):
        undo_load(spark, config, first_run.run_id)
    for _ in range(2):
        undo_load(spark, config, second_run.run_id)
        assert list_data_files(dataset.path) == files_before
    undo_load(spark, config, first_run.run_id)

    undo_steps_df = (
        log.steps().filter("sub_process_name = 'undo load'").orderBy("ts_start")
    )
    assert collect_rows(undo_steps_df.select("record_insert")) == [(2,), (2,), (0,)]
    assert len(get_step_shapes(log, second_run.run_id)) == 5


@pytest.mark.parametrize("moves_before_the_stop", [0, 1])
def test_interrupted_undo_completes_on_retry(
    spark, load_of, dataset, monkeypatch, moves_before_the_stop
):
    run_load(spark, load_of(CLEAN_FEED))
    run_id = run_load(spark, load_of(DIRTY_FEED)).run_id
    remaining_moves = [Storage.move] * moves_before_the_stop
    with monkeypatch.context() as patch, pytest.raises(IndexError):
        patch.setattr(Storage, "move", lambda *args: remaining_moves.pop()(*args))
        dataset.undo(run_id)

    dataset.undo(run_id)

    assert count_rows_by_month(dataset) == {"2019-04": 1, "2020-01": 1}


def test_writing_parent_path_preserves_nested_dataset(spark, load_of, dataset):
    nested_config = replace(
        load_of(CLEAN_FEED), cleansed_data_path=f"{dataset.path}/shops/a"
    )

    results = run_loads(spark, [nested_config, load_of(DIRTY_FEED)])

    assert [result.rows_written for result in results] == [2, 7]
    assert order_dataset(spark, nested_config.cleansed_data_path).read().count() == 2
    assert dataset.read().count() == 7


def test_stepwise_audit_persists_six_records_before_write(spark, load_of, log):
    snapshots = {}

    def snapshot_logs(label):
        snapshots[label] = get_step_shapes(log, "run"), sorted(errors(log, "run"))

    attempt_load(
        spark, load_of(DIRTY_FEED, stepwise_audit=True), "run", after_step=snapshot_logs
    )

    assert snapshots[steps.READ] == ({1: (10, 6)}, [])
    assert snapshots[steps.DERIVE_MONTH] == (
        {1: (10, 6), 2: (10, 6), 5: (7, 7), 6: (7, 8)},
        [3, 4],
    )
