"""Streaming jobs on the order feed. None has a watermark, so no row is ever dropped as late."""

import itertools
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, timestamp_add
from pyspark.sql.streaming import StreamingQuery

from loadledger.functions.rows import has_null, is_empty
from loadledger.functions.times import to_utc_ntz
from loadledger.orders import ORDER_COLUMNS, parse_order_time
from loadledger.plans.feed import Feed
from loadledger.plans.reloads import LINE_KEY, latest_lines
from loadledger.plans.trail import AuditTrail
from loadledger.session import temporary_setting
from loadledger.sources.dataset import PartitionedDataset
from loadledger.streaming.batches import MergedTable, StreamSettings


def start_streaming_load(
    feed: Feed, settings: StreamSettings, files_per_batch: int = 1000
) -> StreamingQuery:
    """Start a stream that ingests the feed's CSV files and appends new rows to its dataset.

    Rows are deduplicated against their target month partition. This catches duplicates however
    far apart they arrive, including rows written by a batch load, and makes replays idempotent.
    Each micro-batch logs one step record under a run id that is stable across replays. A file
    missing an expected column logs an error record and fails the stream.
    """
    files = feed.files()
    batch_counter = itertools.count()

    def load_batch(new_files_df: DataFrame, batch_id: int) -> None:
        run_id = uuid.uuid5(
            uuid.NAMESPACE_URL, f"{settings.checkpoint_location}#{batch_id}"
        )
        is_first_batch = next(batch_counter) == 0
        trail = AuditTrail(
            feed.log,
            feed.config.process_name,
            str(run_id),
            may_be_replay=is_first_batch,
        )
        if file_names := [name for (name,) in new_files_df.collect()]:
            feed.append_new_rows(files.only(file_names), trail)

    return settings.start(files.landing_files(files_per_batch), load_batch)


def compute_daily_quality(feed_df: DataFrame, late_after_hours: int = 336) -> DataFrame:
    """Count total, empty, incomplete, invalid-date, late and future-dated rows per arrival day."""
    ordered_at = col("ordered")
    arrived_at = col("arrived_at")
    deadline = timestamp_add("HOUR", lit(late_after_hours), ordered_at)
    return (
        feed_df.withColumn("ordered", to_utc_ntz(parse_order_time()))
        .groupBy(arrived_at.cast("date").alias("arrival_day"))
        .agg(
            count("*").alias("row_count"),
            count_if(is_empty(ORDER_COLUMNS)).alias("empty_rows"),
            count_if(has_null(ORDER_COLUMNS)).alias("rows_with_null"),
            (count("order_date") - count(ordered_at)).alias("bad_dates"),
            count_if(arrived_at > deadline).alias("late_rows"),
            count_if(arrived_at < ordered_at).alias("future_rows"),
        )
    )


class QualityCounts:
    """Maintains :func:`compute_daily_quality` metrics for a streaming feed in a table at ``path``.

    The counts are held in Spark's state store, one row per day. Each micro-batch writes totals
    rather than increments, so replays never double-count.
    """

    _YEAR = "arrival_year"

    def __init__(self, feed_df: DataFrame, path: str):
        year = F.year("arrival_day").cast("string")
        self._counts = compute_daily_quality(feed_df).withColumn(self._YEAR, year)
        self._table = PartitionedDataset(
            feed_df.sparkSession, path, self._YEAR, self._counts.schema
        )

    def start(self, settings: StreamSettings) -> StreamingQuery:
        """Start or resume the streaming aggregation.

        Uses few shuffle partitions because the state is small and each state partition costs a
        commit per micro-batch. The query retains the settings it was started with.
        """
        with temporary_setting(
            self._counts.sparkSession, "spark.sql.shuffle.partitions", "4"
        ):
            return settings.start(self._counts, self._store, output_mode="complete")

    def read(self) -> DataFrame:
        """Return the current daily quality counts."""
        return self._table.read().drop(self._YEAR)

    def _store(self, totals_df: DataFrame, _: int) -> None:
        self._table.replace_partitions(totals_df)


class LatestOrderLines:
    """Upserts the latest version of each streamed order line into a table at ``path``."""

    def __init__(self, feed_df: DataFrame, path: str):
        self._feed = feed_df.select(*ORDER_COLUMNS, "arrived_at")
        self._table = MergedTable(path, self._feed, LINE_KEY, latest_lines)

    def start(self, settings: StreamSettings) -> StreamingQuery:
        """Start or resume the upsert stream. Out-of-order records never overwrite newer ones."""
        return settings.start(self._feed, self._table.merge)

    def read(self) -> DataFrame:
        """Return the latest version of each order line."""
        return self._table.read()
