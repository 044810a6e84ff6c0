"""Shuffle and partitioning tests on synthetic feeds too large for a broadcast or a single task."""

import time
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress
from dataclasses import replace
from pathlib import Path
from threading import Event

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    explode,
    format_string,
    lit,
    nullif,
    sha2,
    spark_partition_id,
)

from loadledger import attempt_load, steps
from loadledger.operators import quality
from loadledger.operators.cleansing import deduplicate_rows
from loadledger.operators.joins import BROADCAST_LIMIT_SETTING, split_by_keys
from loadledger.operators.placement import Placement
from loadledger.orders import ORDER_COLUMNS, cleanse
from loadledger.plans import reloads, upkeep
from loadledger.plans.feed import Feed
from loadledger.queries import datasets, deliveries, loads
from loadledger.queries.sandbox import Sandbox
from loadledger.reports.deliveries import file_scorecard
from loadledger.reports.lookup import get_audit_trail
from loadledger.session import with_scaled_shuffle_partitions
from loadledger.sources.files import Storage
from tests.helpers import (
    collect_multiset,
    feed,
    create_df,
    line,
    physical_plan,
    collect_rows,
)

ROW_COUNT = 20_000
ADDRESS_BYTES = 512
FEED_BYTES = ROW_COUNT * ADDRESS_BYTES


def orders(spark, start, stop, **overrides):
    """Generate sequential order lines across two months, with long, incompressible addresses."""
    order_id = col("id").cast("string")
    digests = (
        sha2(concat(order_id, lit(f"/{n}")), 256) for n in range(ADDRESS_BYTES // 64)
    )
    column_exprs = {
        "order_id": order_id,
        "order_date": format_string("0%d/15/24 10:00", col("id") % 2 + 1),
        "purchase_address": concat(*digests),
    }
    base_df = spark.range(start, stop, 1, 2).crossJoin(
        broadcast(feed(spark, line(**overrides)))
    )
    return base_df.withColumns(column_exprs).drop("id")


@contextmanager
def shuffles(spark):
    """Record the bytes written per task for each shuffle run inside the context.

    Spark may delete a finished shuffle's files on any garbage collection, so poll while jobs run.
    """
    disk_manager = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()
    local_dirs = [Path(local_dir.getPath()) for local_dir in disk_manager.localDirs()]

    def get_file_sizes():
        file_sizes = {}
        for path in (
            path
            for local_dir in local_dirs
            for path in local_dir.glob("*/shuffle_*.data")
        ):
            with suppress(FileNotFoundError):
                file_sizes[path.name] = path.stat().st_size
        return file_sizes

    def poll_file_sizes():
        observed_sizes = {}
        while not stop_event.wait(0.05):
            observed_sizes |= get_file_sizes()
        return observed_sizes | get_file_sizes()

    existing_files = get_file_sizes()
    bytes_by_shuffle = defaultdict(list)
    stop_event = Event()
    with ThreadPoolExecutor(1) as pool:
        poll_future = pool.submit(poll_file_sizes)
        try:
            yield bytes_by_shuffle.values()
        finally:
            stop_event.set()
    for name, size in poll_future.result().items():
        if name not in existing_files:
            bytes_by_shuffle[name.split("_")[1]].append(size)


@pytest.fixture
def small_broadcasts(settings):
    """Limit broadcasts to 300 row hashes and disable automatic broadcast joins."""
    settings(
        {BROADCAST_LIMIT_SETTING: "19200", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    )


def test_split_by_keys_splits_when_hashes_exceed_broadcast_limit(
    spark, small_broadcasts
):
    df = spark.range(ROW_COUNT).select(nullif("id", lit(0)).alias("id"))
    batch_df = df.filter("id is null or id < 2000")

    candidates_df, unmatched_df = split_by_keys(df, batch_df, ["id"], 2_000)

    assert collect_multiset(batch_df) <= collect_multiset(candidates_df)
    assert candidates_df.count() < 2_200
    assert collect_multiset(candidates_df) + collect_multiset(
        unmatched_df
    ) == collect_multiset(df)


def test_large_withdrawal_does_not_shuffle_full_dataset(
    spark, dataset, log, small_broadcasts
):
    valid_df = orders(spark, 0, ROW_COUNT)
    feed_df = valid_df.union(
        orders(spark, ROW_COUNT - 100, ROW_COUNT + 500, source_file="bad.csv")
    )
    dataset.replace(cleanse(feed_df))

    with shuffles(spark) as shuffle_bytes:
        upkeep.withdraw_files(
            dataset, feed_df, feed(spark, line(source_file="bad.csv")), log
        )

    assert sum(map(sum, shuffle_bytes)) < FEED_BYTES / 2
    assert collect_multiset(dataset.read()) == collect_multiset(cleanse(valid_df))


def test_large_upsert_shuffles_unchanged_rows_once(
    spark, dataset, log, small_broadcasts
):
    feed_df = orders(spark, 0, ROW_COUNT).union(
        orders(spark, 0, 400, quantity_ordered="2")
    )
    updates_df = orders(spark, ROW_COUNT - 300, ROW_COUNT + 100, quantity_ordered="3")

    with shuffles(spark) as shuffle_bytes:
        reloads.publish_latest_lines(dataset, feed_df)
        actions_df = reloads.upsert_lines(dataset, updates_df, log)
        merged_df = reloads.with_merge_actions(dataset.read(), actions_df).checkpoint()

    assert sum(map(sum, shuffle_bytes)) < 1.6 * FEED_BYTES
    assert collect_multiset(merged_df["action", "quantity_ordered"]) == {
        ("unchanged", "1"): ROW_COUNT - 700,
        ("unchanged", "2"): 400,
        ("updated", "3"): 300,
        ("inserted", "3"): 100,
    }


def test_large_batch_is_compared_only_with_candidate_matches(
    spark, dataset, small_broadcasts
):
    dataset.replace(cleanse(orders(spark, 0, ROW_COUNT)))
    batch_df = orders(spark, ROW_COUNT - 400, ROW_COUNT + 4_000).select(*ORDER_COLUMNS)

    with shuffles(spark) as shuffle_bytes:
        new_rows = collect_multiset(reloads.find_unpublished_rows(dataset, batch_df))

    assert sum(map(sum, shuffle_bytes)) < FEED_BYTES / 2
    assert new_rows == collect_multiset(
        cleanse(orders(spark, ROW_COUNT, ROW_COUNT + 4_000))
    )


def test_sandbox_replays_delivery_from_compressed_files(spark):
    feed_df = orders(spark, 0, 100)

    with Sandbox(spark).delivery(feed_df, rows_per_file=25) as config:
        source = Feed(spark, config)
        file_names = Storage(spark).part_files(config.raw_data_path)

        assert [name.endswith(".csv.gz") for name in file_names] == [True] * 4
        assert collect_multiset(source.rows_in(source.files())) == collect_multiset(
            feed_df.select(*ORDER_COLUMNS)
        )


@pytest.fixture
def repeating(spark):
    return orders(spark, 0, ROW_COUNT).union(orders(spark, 0, 500))


def test_load_shuffles_rows_once(spark, repeating):
    sandbox = Sandbox(spark)

    with sandbox.delivery(repeating) as config, shuffles(spark) as shuffle_bytes:
        sandbox.load(config)

    assert sum(map(sum, shuffle_bytes)) < 1.5 * FEED_BYTES
    assert collect_multiset(sandbox.orders().read()) == collect_multiset(
        cleanse(repeating)
    )
    assert len(sandbox.orders().read().inputFiles()) == 2


def test_placement_splits_large_partitions_and_keeps_unknown_keys(spark):
    df = spark.range(1_000).selectExpr(
        "id", "int(id div 900) + int(id div 990) as part"
    )
    duplicates_df = df.withColumn("file", explode(lit(["b", "a"])))
    placement = Placement(col("part"), {0: 1_800, 1: 180}, rows_per_task=600)

    deduplicated_df = deduplicate_rows(duplicates_df, "file", placement).checkpoint()

    assert collect_multiset(deduplicated_df) == collect_multiset(
        df.withColumn("file", lit("a"))
    )
    partition_ids_df = deduplicated_df.select("part", spark_partition_id()).filter(
        "part < 2"
    )
    assert set(collect_rows(partition_ids_df)) == {(0, 0), (0, 1), (0, 2), (1, 3)}


def test_row_count_after_failed_write_avoids_full_shuffle(spark, repeating):
    sandbox = Sandbox(spark)
    concat_collision_rows = line("x", product=None), line(None, product="x")
    Storage(spark).write_text(sandbox.path("file"), "")

    with sandbox.delivery(
        repeating.union(feed(spark, *concat_collision_rows))
    ) as config:
        with shuffles(spark) as shuffle_bytes:
            run = attempt_load(
                spark, replace(config, cleansed_data_path=sandbox.path("file/out"))
            )

    audit_trail_df = get_audit_trail(sandbox.audit_log(), [run.run_id])[
        "sub_process_name", "record_insert"
    ]
    assert not run.published
    assert dict(collect_rows(audit_trail_df))[steps.PARSE_DATE] == ROW_COUNT + 2
    assert sum(map(sum, shuffle_bytes)) < FEED_BYTES / 2


def test_scorecard_avoids_full_shuffle_with_many_duplicates(spark, small_broadcasts):
    feed_df = orders(spark, 0, ROW_COUNT).union(orders(spark, 0, 50))
    feed_df = feed_df.union(orders(spark, 0, 400, source_file="b.csv"))

    with shuffles(spark) as shuffle_bytes:
        scorecard_rows = collect_rows(
            file_scorecard(feed_df)["source_file", "surplus_rows", "seen_earlier"]
        )

    assert sum(map(sum, shuffle_bytes)) < FEED_BYTES / 2
    assert sorted(scorecard_rows) == [("a.csv", 50, 0), ("b.csv", 0, 400)]


@pytest.fixture
def stored_dir(spark, repeating, tmp_path):
    repeating.repartition(12).write.parquet(str(tmp_path / "order_feed.parquet"))
    orders(spark, 0, 10).write.parquet(str(tmp_path / "order_resends.parquet"))
    return str(tmp_path)


def test_concurrent_loads_shuffle_rows_once(spark, stored_dir):
    with shuffles(spark) as shuffle_bytes:
        runs_df = loads.concurrent_loads_job(spark, stored_dir)[
            "input_name", "rows_written"
        ]

    assert sum(map(sum, shuffle_bytes)) < 1.5 * FEED_BYTES
    assert dict(collect_rows(runs_df)) == {"order_feed": ROW_COUNT, "order_resends": 10}


@pytest.mark.parametrize(
    "query",
    [
        datasets.date_repair_load,
        datasets.month_overwrite_load,
        datasets.month_pruned_read,
        datasets.quarantine_load,
        deliveries.daily_volume_alerts,
    ],
)
def test_feed_aggregation_is_distributed_across_tasks(
    spark, stored_dir, settings, query
):
    settings({"spark.sql.files.minPartitionNum": "1"})

    with shuffles(spark) as shuffle_bytes:
        query(spark, stored_dir).collect()

    assert any(
        max(task_bytes) < FEED_BYTES / 2 < sum(task_bytes)
        for task_bytes in shuffle_bytes
    )


def test_shuffle_tracking_survives_garbage_collection(spark, stored_dir):
    with shuffles(spark) as shuffle_bytes:
        datasets.month_pruned_read(spark, stored_dir).collect()
        spark._jvm.System.gc()
        time.sleep(1)

    assert sum(map(sum, shuffle_bytes)) > FEED_BYTES / 2


def test_full_reload_shuffles_rows_once(spark, stored_dir):
    with shuffles(spark) as shuffle_bytes:
        monthly_counts_df = loads.full_reload_job(spark, stored_dir)

    assert sum(map(sum, shuffle_bytes)) < 1.5 * FEED_BYTES
    assert sorted(collect_rows(monthly_counts_df)) == [
        ("2024-01", ROW_COUNT // 2, 5),
        ("2024-02", ROW_COUNT // 2, 5),
    ]


def test_counting_duplicates_by_value_adds_only_one_shuffle(spark, stored_dir):
    with shuffles(spark) as shuffle_bytes:
        published_df = loads.complete_orders_job(spark, stored_dir)

    assert sum(map(sum, shuffle_bytes)) < 2.5 * FEED_BYTES
    assert published_df.count() == ROW_COUNT


def test_profiling_shuffles_less_than_full_fingerprint_per_row(repeating, spark):
    with shuffles(spark) as shuffle_bytes:
        profile = quality.profile_table(repeating).first()

    assert sum(map(sum, shuffle_bytes)) < 28 * ROW_COUNT
    assert (profile.row_count, profile.duplicate_groups) == (ROW_COUNT + 500, 500)


@pytest.mark.parametrize(("tasks", "partitions"), [(2, 8), (40, 40)])
def test_profiling_scales_shuffle_partitions_with_input_partitions(
    spark, tasks, partitions
):
    profile_df = quality.profile_table(
        with_scaled_shuffle_partitions(spark.range(0, 100, 1, tasks))
    )

    assert f", {partitions}), ENSURE_REQUIREMENTS" in physical_plan(profile_df)
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


@pytest.mark.parametrize(("named", "codec"), [(None, "ZSTD"), ("snappy", "SNAPPY")])
def test_compression_defaults_to_zstd_unless_codec_is_configured(
    spark, dataset, settings, named, codec
):
    settings({"spark.sql.parquet.compression.codec": named} if named else {})
    df = cleanse(orders(spark, 0, 100))

    dataset.replace(df)

    file_metadata = map(pq.read_metadata, Path(dataset.path).glob("*=*/*.parquet"))
    assert {
        metadata.row_group(0).column(0).compression for metadata in file_metadata
    } == {codec}
    assert collect_multiset(dataset.read()) == collect_multiset(df)


def test_exact_duplicate_count_does_not_shuffle_string_values(spark, repeating):
    concat_collision_df = feed(spark, line("x", product=None), line(None, product="x"))
    strings_df = repeating.union(concat_collision_df).select(*ORDER_COLUMNS)

    with shuffles(spark) as shuffle_bytes:
        profile = quality.profile_table(strings_df, exact=True).first()

    assert sum(map(sum, shuffle_bytes)) < 28 * ROW_COUNT
    assert (profile.row_count, profile.duplicate_groups) == (ROW_COUNT + 502, 500)


def test_positive_and_negative_zero_count_as_duplicates(spark):
    zeros_df = create_df(spark, [("a", 0.0), ("a", -0.0)], "name string, amount double")

    assert quality.profile_table(zeros_df, exact=True).first().duplicate_groups == 1
