"""Tests for checkpoint recovery and micro-batch replay in the streaming jobs."""

from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from loadledger import Feed, LoadConfig, attempt_load
from loadledger.sources.audit_log import TEXT_PROCESS_LOG_SCHEMA
from loadledger.streaming.alerts import FailureAlerts
from loadledger.streaming.batches import MergedTable, StreamSettings
from loadledger.streaming.orders import (
    LatestOrderLines,
    QualityCounts,
    start_streaming_load,
)
from loadledger.streaming.progress import RunStatusTracker
from tests.helpers import (
    ERROR_SCHEMA,
    FEED_SCHEMA,
    HEADER_LINE,
    list_data_files,
    create_df,
    line,
    collect_rows,
    write_files,
)


class StopBeforeCommit(StreamSettings):
    """Fail after a micro-batch is processed but before Spark commits it, forcing a replay."""

    def start(self, stream, handle_batch, output_mode="append"):
        def handle_and_fail(batch_df, batch_id):
            handle_batch(batch_df, batch_id)
            raise InterruptedError("stopped on purpose")

        return super().start(stream, handle_and_fail, output_mode)


class LandingDirectory:
    """A directory of Parquet files used as a streaming source."""

    def __init__(self, spark, folder, schema):
        folder.mkdir()
        self._spark = spark
        self._folder = str(folder)
        self._schema = schema
        self.stream = spark.readStream.schema(schema).parquet(self._folder)

    def add(self, *rows):
        create_df(self._spark, rows, self._schema).write.mode("append").parquet(
            self._folder
        )


@pytest.fixture
def catch_up(tmp_path):
    """Return a job runner that processes all available data, by default forcing one replay."""

    def run(start_query, stop_once=True):
        checkpoint_dir = str(tmp_path / "progress")
        if stop_once:
            with pytest.raises(StreamingQueryException, match="stopped on purpose"):
                start_query(StopBeforeCommit(checkpoint_dir)).awaitTermination()
        start_query(StreamSettings(checkpoint_dir)).awaitTermination()

    return run


def test_streaming_load_is_idempotent_on_replay(
    spark, tmp_path, dataset, audit, log, catch_up
):
    fan_line = "1,Fan,1,5,04/19/24 08:46,x"
    mug_line = "2,Mug,1,5,never,"
    files = {"a.csv": [HEADER_LINE, fan_line, fan_line], "old/b.csv": ["h", "9"]}
    folder = write_files(tmp_path / "raw", files)

    def start_query(settings):
        return start_streaming_load(
            Feed(spark, LoadConfig(folder, dataset.path, audit=audit)), settings, 10
        )

    catch_up(start_query)
    write_files(
        folder,
        {"b.csv": [HEADER_LINE, fan_line, mug_line], "c.csv.tmp": [HEADER_LINE, "3"]},
    )
    catch_up(start_query)

    published = collect_rows(dataset.read().select("order_id", "report_month"))
    assert sorted(published) == [("1", "2024-04"), ("2", None)]
    assert collect_rows(log.steps().select("record_insert")) == [(1,), (1,)]


def test_quality_counts_include_each_row_exactly_once(spark, tmp_path, catch_up):
    landing = LandingDirectory(spark, tmp_path / "feed", FEED_SCHEMA)
    counts = QualityCounts(landing.stream, str(tmp_path / "counts"))

    landing.add(line(date="05/18/24 00:00"), line(date="05/17/24 23:59"))
    catch_up(counts.start)
    landing.add(line(date="06/01/24 00:01"), line(None, "?"))
    catch_up(counts.start)

    assert collect_rows(counts.read().drop("arrival_day")) == [(4, 0, 1, 1, 1, 1)]


def test_upsert_ignores_stale_versions(spark, tmp_path, catch_up):
    landing = LandingDirectory(spark, tmp_path / "feed", FEED_SCHEMA)
    latest_lines = LatestOrderLines(landing.stream, str(tmp_path / "lines"))

    landing.add(
        line("1", price_each="new"), line("2", price_each="old"), line("7000000")
    )
    catch_up(latest_lines.start, stop_once=False)
    landing.add(
        line("1", price_each="old", arrived_at=datetime(2020, 1, 1)),
        line("2", price_each=None, arrived_at=datetime(2030, 1, 1)),
    )
    catch_up(latest_lines.start)

    prices = collect_rows(latest_lines.read().select("order_id", "price_each"))
    assert sorted(prices) == [("1", "new"), ("2", None), ("7000000", "11.95")]


def highest_versions(rows):
    return rows.groupBy("id").agg(F.max("version").alias("version"))


def versions(spark, start, stop, version):
    return spark.range(start, stop, numPartitions=1).withColumn("version", lit(version))


def test_merge_writes_only_batch_rows_and_preserves_existing_files(spark, tmp_path):
    table = MergedTable(
        str(tmp_path), versions(spark, 0, 0, 0), ["id"], highest_versions
    )
    table.merge(versions(spark, 0, 200_000, 0), 0)
    files_before = list_data_files(tmp_path)

    for _ in ("first time", "replay"):
        table.merge(versions(spark, 199_975, 200_025, 1), 1)

    new_files = [
        str(tmp_path / name) for name in list_data_files(tmp_path) - files_before
    ]
    assert (
        files_before < list_data_files(tmp_path)
        and spark.read.parquet(*new_files).count() == 50
    )
    assert dict(collect_rows(table.read().groupBy("version").count())) == {
        0: 199_975,
        1: 50,
    }


def test_compaction_merges_only_similarly_sized_layers(spark, tmp_path):
    table = MergedTable(
        str(tmp_path), versions(spark, 0, 0, 0), ["id"], highest_versions
    )

    def merge_and_get_layer_sizes(batch_id, rows):
        table.merge(versions(spark, 0, rows, batch_id), batch_id)
        return dict(
            collect_rows(spark.read.parquet(str(tmp_path)).groupBy("layer").count())
        )

    assert merge_and_get_layer_sizes(0, 1_000) == {"batch-0": 1_000}
    assert merge_and_get_layer_sizes(16, 10) == {"level-00": 1_000, "batch-0": 10}
    assert merge_and_get_layer_sizes(32, 300) == {
        "level-00": 1_000,
        "level-01": 10,
        "batch-0": 300,
    }
    assert merge_and_get_layer_sizes(48, 1) == {"level-00": 1_000, "batch-0": 1}
    assert dict(collect_rows(table.read().groupBy("version").count())) == {
        0: 700,
        32: 299,
        48: 1,
    }


def test_status_tracker_consumes_process_and_error_logs(spark, tmp_path, catch_up):
    step_log = LandingDirectory(spark, tmp_path / "steps", TEXT_PROCESS_LOG_SCHEMA)
    error_log = LandingDirectory(spark, tmp_path / "errors", ERROR_SCHEMA)
    tracker = RunStatusTracker(
        step_log.stream, error_log.stream, str(tmp_path / "board")
    )

    error_log.add(("", "run", "job", "check duplicates", "", ""))
    catch_up(tracker.start, stop_once=False)
    assert collect_rows(tracker.read()) == [("run", 4, 1, "open", True)]

    step_log.add(("run", "", "", 0.0, "job", "write parquet", "", 1, 8))
    catch_up(tracker.start)
    assert collect_rows(tracker.read()) == [("run", 7, 2, "written", True)]


def test_status_tracker_and_alerts_consume_live_audit_tables(
    spark, tmp_path, dataset, audit, log
):
    tracker = RunStatusTracker(
        log.steps(live=True), log.errors(live=True), str(tmp_path / "board")
    )
    alerts = FailureAlerts(
        log.errors(live=True), str(tmp_path / "alerts"), str(tmp_path / "past")
    )
    raw_dir = write_files(
        tmp_path / "raw", {"a.csv": [HEADER_LINE, "1,Fan,1,5,04/19/24 08:46,x"]}
    )
    query = tracker.start(
        StreamSettings(str(tmp_path / "board progress"), every="1 second")
    )
    try:
        successful_run = attempt_load(
            spark, LoadConfig(raw_dir, dataset.path, audit=audit)
        )
        failed_run = attempt_load(
            spark, LoadConfig(raw_dir, dataset.path, ("Coupon",), audit)
        )
        query.processAllAvailable()
    finally:
        query.stop()
    alerts.start(StreamSettings(str(tmp_path / "alert progress"))).awaitTermination()

    statuses = dict(collect_rows(tracker.read().select("uuid", "status")))
    assert statuses == {successful_run.run_id: "written", failed_run.run_id: "failed"}
    assert collect_rows(alerts.read().select("process_name", "error_count")) == [
        ("order load", 1)
    ]


def test_late_error_merges_incidents_across_year_boundary(spark, tmp_path, catch_up):
    error_log = LandingDirectory(spark, tmp_path / "errors", ERROR_SCHEMA)
    alerts = FailureAlerts(
        error_log.stream, str(tmp_path / "alerts"), str(tmp_path / "history")
    )

    def make_error(timestamp, run_id="run 1", job="job"):
        return timestamp, run_id, job, "write parquet", "", "failed"

    error_log.add(
        make_error("2023-12-31T22:59:59.9"),
        make_error("2023-12-31T23:30:00"),
        make_error("2024-01-01T00:30:00"),
        make_error("2024-01-01T00:10:00", job="other"),
    )
    catch_up(alerts.start, stop_once=False)
    assert alerts.read().count() == 4
    error_log.add(make_error("2024-01-01T00:00:00", "run 2"))
    catch_up(alerts.start)

    isolated_error_ts = datetime(2023, 12, 31, 22, 59, 59, 900_000)
    assert sorted(collect_rows(alerts.read())) == [
        ("job", isolated_error_ts, isolated_error_ts, 1, 1),
        ("job", datetime(2023, 12, 31, 23, 30), datetime(2024, 1, 1, 0, 30), 3, 2),
        ("other", datetime(2024, 1, 1, 0, 10), datetime(2024, 1, 1, 0, 10), 1, 1),
    ]
