"""Tests for how jobs modify dataset files, including interrupted and retried runs."""

from collections import Counter
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import col, count_distinct, lit, substring

from loadledger import PartitionedDataset, StepFailed
from loadledger.operators.joins import split_by_keys
from loadledger.orders import MONTH_COLUMN, ORDER_COLUMNS, cleanse, with_time_and_month
from loadledger.plans import publishing, reloads, upkeep
from loadledger.queries import datasets
from tests.helpers import (
    assert_matches_sql,
    collect_multiset,
    bytes_read,
    list_data_files,
    feed,
    line,
    physical_plan,
    collect_rows,
)

JANUARY = "01/15/24 10:00"
FEBRUARY = "02/15/24 10:00"
MARCH = "03/15/24 10:00"


@pytest.fixture
def published(spark, dataset):
    dataset.replace(
        cleanse(feed(spark, line("1", JANUARY), line("2", FEBRUARY), line("3", "?")))
    )
    return dataset


@pytest.fixture
def stop_during_rewrite(monkeypatch):
    """Interrupt the next rewrite after old rows are deleted but before new rows are written."""
    original_overwrite = PartitionedDataset._overwrite

    def interrupt_overwrite(self, df, partitions):
        monkeypatch.setattr(PartitionedDataset, "_overwrite", original_overwrite)
        original_overwrite(self, df.limit(0), partitions)
        raise InterruptedError("stopped")

    monkeypatch.setattr(PartitionedDataset, "_overwrite", interrupt_overwrite)


def read_order_ids_with_month(dataset):
    return sorted(collect_rows(dataset.read().select("order_id", MONTH_COLUMN)))


def list_partition_files(dataset, month):
    return {name for name in list_data_files(dataset.path) if f"={month}/" in name}


def test_read_prunes_unrequested_partitions(published):
    (january_file,) = list_partition_files(published, "2024-01")
    Path(published.path, january_file).write_text("not Parquet any more")

    df = published.read(["2024-02", "2030-01", None])

    assert sorted(collect_rows(df.select("order_id", MONTH_COLUMN))) == [
        ("2", "2024-02"),
        ("3", None),
    ]
    assert "PartitionFilters: []" not in physical_plan(df)
    assert (
        published.read(["2030-01"]).dtypes == published.read([None]).dtypes == df.dtypes
    )


def test_skewed_partition_is_written_by_multiple_tasks(spark, dataset, settings):
    settings({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k"})
    df = spark.range(0, 100_000, 1, 8).selectExpr(
        "id", f"if(id % 50 = 0, 'a', 'hot') as {MONTH_COLUMN}"
    )

    assert dataset.replace(df) == 100_000
    assert len(list_partition_files(dataset, "hot")) >= 4


def test_reload_months_preserves_other_partitions(spark, published):
    january_files = list_partition_files(published, "2024-01")

    for _ in range(2):
        reloads.reload_months(
            published, feed(spark, line("4", FEBRUARY), line("5", None)), "again"
        )

    assert read_order_ids_with_month(published) == [
        ("1", "2024-01"),
        ("4", "2024-02"),
        ("5", None),
    ]
    assert list_partition_files(published, "2024-01") == january_files


def test_append_new_rows_is_idempotent(spark, published, log):
    files_before = list_data_files(published.path)
    batch_df = feed(
        spark, line("1", JANUARY), line("3", "?"), *[line(None, JANUARY)] * 2
    )

    appended_counts = [
        reloads.append_new_rows(published, batch_df, log).count() for _ in range(2)
    ]

    assert appended_counts == [1, 0]
    assert published.read().count() == 4
    assert files_before < list_data_files(published.path)
    assert collect_rows(log.steps().orderBy("ts_start").select("record_insert")) == [
        (1,),
        (0,),
    ]


def test_small_batch_avoids_shuffling_unmatched_rows(spark):
    existing_df = spark.range(1000)
    batch_df = spark.range(995, 1005)

    matched_df, unmatched_df = split_by_keys(
        existing_df, batch_df, ["id"], batch_rows=10
    )
    unsplit_df, empty_df = split_by_keys(
        existing_df, batch_df, ["id"], batch_rows=10**9
    )

    assert [df.count() for df in (matched_df, unmatched_df, unsplit_df, empty_df)] == [
        5,
        995,
        1000,
        0,
    ]
    assert "Exchange hashpartitioning" not in physical_plan(unmatched_df)
    assert "Broadcast" not in physical_plan(unsplit_df)


def test_append_does_not_commit_stale_files_from_killed_run(spark, published, log):
    (committed_file,) = list_partition_files(published, "2024-01")
    stale_dir = Path(
        published.path, "_temporary/0/task_20240101_0001_m_000000/report_month=2024-01"
    )
    stale_dir.mkdir(parents=True)
    (stale_dir / "part-00000-stale.parquet").write_bytes(
        Path(published.path, committed_file).read_bytes()
    )

    reloads.append_new_rows(published, feed(spark, line("4", MARCH)), log)

    assert [order_id for order_id, _ in read_order_ids_with_month(published)] == [
        "1",
        "2",
        "3",
        "4",
    ]


def test_upsert_moves_updated_rows_to_new_partition(spark, published, log):
    february_files = list_partition_files(published, "2024-02")
    january_files = list_partition_files(published, "2024-01")
    batch_df = feed(
        spark, line("2", FEBRUARY), *(line(order_id, MARCH) for order_id in "134")
    )

    first_actions_df, second_actions_df = (
        reloads.upsert_lines(published, batch_df, log) for _ in range(2)
    )

    assert dict(collect_rows(first_actions_df.drop("product"))) == {
        "1": "updated",
        "3": "updated",
        "4": "inserted",
    }
    assert second_actions_df.isEmpty()
    assert dict(collect_rows(published.row_counts("rows"))) == {
        "2024-02": 1,
        "2024-03": 3,
    }
    assert list_partition_files(published, "2024-02") == february_files
    assert not january_files & list_data_files(published.path)


def test_interrupted_upsert_completes_on_retry(
    spark, published, log, stop_during_rewrite
):
    batch_df = feed(spark, line("4", JANUARY))
    with pytest.raises(StepFailed, match="stopped"):
        reloads.upsert_lines(published, batch_df, log)

    reloads.upsert_lines(published, batch_df, log)

    assert [order_id for order_id, _ in read_order_ids_with_month(published)] == [
        "1",
        "2",
        "3",
        "4",
    ]


def test_each_row_is_published_or_quarantined(
    spark, dataset, log, awkward_dir, tmp_path
):
    feed_df = spark.read.parquet(f"{awkward_dir}/order_feed.parquet")

    quarantine = publishing.publish_with_quarantine(
        dataset, feed_df, str(tmp_path / "held"), log
    )

    quarantined_rows, valid_rows = (
        collect_multiset(table.read().select(*ORDER_COLUMNS))
        for table in (quarantine, dataset)
    )
    assert quarantined_rows + valid_rows == collect_multiset(
        feed_df.select(*ORDER_COLUMNS).distinct()
    )
    assert dict(
        collect_rows(log.steps().select("sub_process_name", "record_insert"))
    ) == {
        "write quarantine": len(quarantined_rows),
        "write parquet": len(valid_rows),
    }


def test_rows_are_partitioned_by_repaired_date(spark, dataset):
    feed_df = feed(
        spark, line("1", JANUARY), line("2", "2/3/2024"), line("3", "31/1/24")
    )

    publishing.publish_with_date_repair(dataset, feed_df)

    assert read_order_ids_with_month(dataset) == [
        ("1", "2024-01"),
        ("2", "2024-02"),
        ("3", None),
    ]


def test_withdraw_files_keeps_rows_from_valid_files(spark, dataset, log):
    shared_fields = {"order_id": "2", "date": FEBRUARY, "product": None}
    feed_df = feed(
        spark,
        line("1", JANUARY),
        line(**shared_fields),
        line(**shared_fields, source_file="bad.csv"),
        line("3", FEBRUARY, source_file="bad.csv"),
        line("4", MARCH, product=None, source_file="bad.csv"),
    )
    dataset.replace(cleanse(feed_df))
    january_files = list_partition_files(dataset, "2024-01")
    march_files = list_partition_files(dataset, "2024-03")

    upkeep.withdraw_files(
        dataset, feed_df, upkeep.find_mostly_incomplete_files(feed_df), log
    )
    files_after_first_run = list_data_files(dataset.path)
    upkeep.withdraw_files(
        dataset, feed_df, upkeep.find_mostly_incomplete_files(feed_df), log
    )

    assert read_order_ids_with_month(dataset) == [("1", "2024-01"), ("2", "2024-02")]
    assert january_files <= files_after_first_run == list_data_files(dataset.path)
    assert not march_files & files_after_first_run
    assert collect_multiset(log.errors().select("error_message")) == {
        ("Withdrawn file: bad.csv",): 2
    }


@pytest.fixture
def fragmented(spark, published):
    batch_df = feed(spark, *[line("9", JANUARY)] * 20, line("3", "?"))
    duplicates_df = with_time_and_month(batch_df.select(*ORDER_COLUMNS))
    for _ in range(4):
        published.append(duplicates_df)
    published.append(duplicates_df.withColumn("Coupon No.", lit("X1")))
    return published


def collect_all_rows(dataset):
    return collect_multiset(
        dataset.read(all_columns=True).select(
            *ORDER_COLUMNS, "`Coupon No.`", MONTH_COLUMN
        )
    )


def test_compaction_preserves_all_rows_and_columns(fragmented, many_tasks):
    rows_before = collect_all_rows(fragmented)
    february_files = list_partition_files(fragmented, "2024-02")

    upkeep.compact(fragmented, bytes_per_file=1, min_rows_per_file=40)
    compacted_files = list_data_files(fragmented.path)
    upkeep.compact(fragmented, bytes_per_file=1, min_rows_per_file=40)

    assert collect_all_rows(fragmented) == rows_before
    assert len(list_partition_files(fragmented, "2024-01")) == 3
    assert len(list_partition_files(fragmented, "__HIVE_DEFAULT_PARTITION__")) == 1
    assert february_files <= compacted_files == list_data_files(fragmented.path)
    assert not list(Path(fragmented.path, "_journal").iterdir())


def test_interrupted_compaction_does_not_lose_data(
    spark, fragmented, log, stop_during_rewrite
):
    rows_before = collect_all_rows(fragmented)
    with pytest.raises(InterruptedError):
        upkeep.compact(fragmented)

    reloads.append_new_rows(
        fragmented, feed(spark, line("1", JANUARY), line("8", JANUARY)), log
    )
    upkeep.compact(fragmented)

    assert collect_all_rows(fragmented) == rows_before + Counter(
        [(*line("8", JANUARY)[:6], None, "2024-01")]
    )
    assert len(list_data_files(fragmented.path)) == 3


def generate_orders(spark, count, months=1):
    """Generate orders with incompressible addresses and timestamps spread over early 2024."""
    fields = f"id % {months} + 1, id % 27 + 1, id % 23, id % 59"
    date_expr = f"format_string('%02d/%02d/24 %02d:%02d', {fields})"
    column_exprs = (
        "string(id)",
        "'Fan'",
        "'1'",
        "'5'",
        date_expr,
        "sha2(string(id), 256)",
    )
    return spark.range(count).selectExpr(*column_exprs).toDF(*ORDER_COLUMNS)


def test_compaction_targets_file_size_and_commits_per_partition(
    spark, dataset, settings, monkeypatch
):
    settings({"spark.sql.files.maxRecordsPerFile": "1000"})
    dataset.replace(with_time_and_month(generate_orders(spark, 40_000, months=2)))
    original_rewrite, commits = dataset.rewrite, []
    monkeypatch.setattr(
        dataset,
        "rewrite",
        lambda *args: commits.append(args[1]) or original_rewrite(*args),
    )

    upkeep.compact(dataset, bytes_per_file=500_000, min_rows_per_file=1)

    file_sizes = [
        Path(dataset.path, name).stat().st_size
        for name in list_data_files(dataset.path)
    ]
    assert commits == [["2024-01"], ["2024-02"]]
    assert 250_000 < min(file_sizes) <= max(file_sizes) < 550_000
    assert dataset.read().count() == 40_000


def test_small_batch_avoids_full_partition_scan(spark, dataset, settings):
    # Disable vectored reads because Hadoop's I/O statistics do not count them.
    settings({"parquet.hadoop.vectored.io.enabled": "false"})
    orders_df = generate_orders(spark, 600_000)
    dataset.replace(with_time_and_month(orders_df))
    batch_df = generate_orders(spark, 1).union(
        feed(spark, line("new", JANUARY)).select(orders_df.columns)
    )
    bytes_read_before = bytes_read(spark)

    new_rows = collect_rows(
        reloads.find_unpublished_rows(dataset, batch_df).select("order_id")
    )

    dataset_bytes = sum(
        Path(dataset.path, name).stat().st_size
        for name in list_data_files(dataset.path)
    )
    assert new_rows == [("new",)]
    assert (
        dataset_bytes / 100 < bytes_read(spark) - bytes_read_before < dataset_bytes / 4
    )


@pytest.mark.parametrize(
    "dates",
    [
        [None],
        [None, "", "1", JANUARY, FEBRUARY],
        [f"01/{day:02d}/24 {hour:02d}:00" for day in range(1, 29) for hour in range(3)],
        [chr(0x4E00 + n) for n in range(60)],
    ],
    ids=["null", "few", "many in a month", "no common prefix"],
)
def test_existing_rows_are_detected_for_any_date_distribution(spark, dataset, dates):
    existing_df, new_df = (
        feed(spark, *(line(order_id, date) for date in dates)).select(*ORDER_COLUMNS)
        for order_id in ("old", "new")
    )
    dataset.replace(with_time_and_month(existing_df))

    assert collect_multiset(
        reloads.find_unpublished_rows(dataset, existing_df.union(new_df))
    ) == collect_multiset(with_time_and_month(new_df))


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
def test_compaction_query_reports_row_and_file_counts(spark, request, tables):
    data_dir = request.getfixturevalue(tables)

    report_df = datasets.compact_month_folders(spark, data_dir)

    row_counts_df = report_df.drop("files_before", "files_after")
    assert_matches_sql(row_counts_df, datasets.RAW_ROWS_PER_MONTH_SQL, data_dir)
    feed_by_month = with_time_and_month(
        spark.read.parquet(f"{data_dir}/order_feed.parquet")
    ).groupBy(MONTH_COLUMN)
    arrival_month_count = count_distinct(
        substring(col("arrived_at").cast("string"), 1, 7)
    )
    expected_df = feed_by_month.agg(arrival_month_count, lit(1))
    assert collect_multiset(
        report_df.select(MONTH_COLUMN, "files_before", "files_after")
    ) == collect_multiset(expected_df)


def test_reconciliation_reports_mismatched_months(spark, published, log):
    duplicate_rows = [
        line("1", JANUARY),
        line("1", JANUARY, arrived_at=datetime(2024, 7, 1)),
    ]
    upkeep.reconcile(
        published,
        feed(spark, *duplicate_rows, line("2", FEBRUARY), line("3", "?")),
        log,
    )
    assert log.errors().isEmpty()

    upkeep.reconcile(
        published,
        feed(spark, *duplicate_rows, line("other", FEBRUARY), line("4", MARCH)),
        log,
    )

    assert collect_rows(log.errors().select("error_message")) == [
        ("Months that do not balance: 2024-02|2024-03|undated",)
    ]
