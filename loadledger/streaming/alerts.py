"""Sessionize each load's fatal errors into incidents and record one alert per incident."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    expr,
    lag,
    timestamp_micros,
    unhex,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from loadledger import steps
from loadledger.functions.rows import row_digest
from loadledger.functions.times import MICROS_PER_SECOND, parse_log_time, utc_day
from loadledger.operators.joins import broadcast_if_small
from loadledger.sources.dataset import PartitionedDataset
from loadledger.streaming.batches import StreamSettings

_YEAR = "year"
_ALERTS_SCHEMA = f"""
    process_name string, first_error_at timestamp_ltz, last_error_at timestamp_ltz,
    error_count bigint, run_count bigint, {_YEAR} string"""


def _year(timestamp: Column) -> Column:
    return F.year(utc_day(timestamp)).cast("string").alias(_YEAR)


def fatal_errors(error_log_df: DataFrame) -> DataFrame:
    """Return fatal errors with a valid timestamp, keeping the columns needed for sessionization."""
    event_time = parse_log_time(col("log_timestamp"), "T")
    return error_log_df.filter(steps.is_fatal() & event_time.isNotNull()).select(
        "process_name",
        "uuid",
        unix_micros(event_time).alias("micros"),
        unhex(row_digest(error_log_df.columns)).alias("record"),
        _year(event_time),
    )


def sessionize_errors(errors_df: DataFrame, max_gap_micros: int) -> DataFrame:
    """Split each load's :func:`fatal_errors` into incidents at gaps longer than ``max_gap_micros``.

    Errors in the same time bucket of that width always share an incident, so only the buckets need
    sorting. The bucket count is bounded by the time range, regardless of error volume.
    """
    bucket_keys = ["process_name", "slot"]
    bucketed_df = errors_df.withColumn(
        "slot", expr(f"micros - pmod(micros, {max_gap_micros}L)")
    )
    window = Window.partitionBy("process_name").orderBy("slot")
    is_new_incident = (
        F.min("micros") - lag(F.max("micros")).over(window) > max_gap_micros
    )
    incident_ids_df = (
        bucketed_df.groupBy(*bucket_keys)
        .agg(is_new_incident.alias("opens"))
        .select(*bucket_keys, count_if("opens").over(window).alias("incident"))
    )
    return (
        bucketed_df.join(incident_ids_df, bucket_keys)
        .groupBy("process_name", "incident")
        .agg(
            timestamp_micros(F.min("micros")).alias("first_error_at"),
            timestamp_micros(F.max("micros")).alias("last_error_at"),
            count_distinct("record").alias("error_count"),
            count_distinct("uuid").alias("run_count"),
        )
        .drop("incident")
    )


class FailureAlerts:
    """Maintains an alert table of incidents from a streaming error log. Sends no notifications.

    Fatal errors are retained at ``history_path`` because a late-arriving error can extend an old
    incident or merge two. Each micro-batch recomputes only the incidents its errors could affect.
    """

    def __init__(
        self,
        error_log_df: DataFrame,
        alerts_path: str,
        history_path: str,
        max_gap_minutes: int = 30,
    ):
        spark = error_log_df.sparkSession
        self._errors = fatal_errors(error_log_df)
        self._gap = max_gap_minutes * 60 * MICROS_PER_SECOND
        self._history = PartitionedDataset(
            spark, history_path, _YEAR, self._errors.schema
        )
        self._alerts = PartitionedDataset(spark, alerts_path, _YEAR, _ALERTS_SCHEMA)

    def start(self, settings: StreamSettings) -> StreamingQuery:
        """Start or resume the streaming query on the error log."""
        return settings.start(self._errors, self._take)

    def read(self) -> DataFrame:
        """Return all incidents recorded so far, including those that are still open."""
        return self._alerts.read().drop(_YEAR)

    def _take(self, batch_df: DataFrame, _: int) -> None:
        # A replayed batch is appended twice. This is safe because only distinct records are counted.
        if not self._history.append(batch_df):
            return
        self._alerts.recover()
        alerts_df = self._alerts.read()
        cutoffs_df = broadcast_if_small(self._reopen_from(batch_df, alerts_df))
        min_cutoff = F.min("since")
        cutoff_micros, first_year = cutoffs_df.agg(
            min_cutoff, _year(timestamp_micros(min_cutoff))
        ).first()
        years = [
            year for year in self._history.partitions() if int(year) >= int(first_year)
        ]

        # A literal lower bound enables predicate pushdown, which skips files from earlier batches.
        history_df = self._history.read(years).filter(col("micros") >= cutoff_micros)
        recent_errors_df = history_df.join(cutoffs_df, "process_name").filter(
            "micros >= since"
        )
        recomputed_df = sessionize_errors(recent_errors_df, self._gap).select(
            "*", _year(col("first_error_at"))
        )
        unchanged_df = (
            alerts_df.filter(self._alerts.is_in(years))
            .join(cutoffs_df, "process_name", "left")
            .filter("since is null or unix_micros(last_error_at) < since")
        )
        self._alerts.rewrite(
            recomputed_df.unionByName(unchanged_df.drop("since")), years
        )

    def _reopen_from(self, batch_df: DataFrame, alerts_df: DataFrame) -> DataFrame:
        """Return, per load in the batch, the cutoff ``since`` from which to recompute incidents."""
        earliest_df = batch_df.groupBy("process_name").agg(
            F.min("micros").alias("since")
        )
        affected_df = (
            alerts_df.join(earliest_df, "process_name")
            .filter(unix_micros("last_error_at") + self._gap >= col("since"))
            .select("process_name", unix_micros("first_error_at").alias("since"))
        )
        candidates_df = affected_df.union(earliest_df)
        return candidates_df.groupBy("process_name").agg(F.min("since").alias("since"))
