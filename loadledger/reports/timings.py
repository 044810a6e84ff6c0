"""Run and step timing reports, built from the process log."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    lit,
    row_number,
    struct,
    substring,
    try_divide,
    unix_micros,
    when,
)

from loadledger import steps
from loadledger.functions.numbers import is_finite
from loadledger.functions.times import MICROS_PER_SECOND
from loadledger.operators import sketches
from loadledger.operators.ordering import exact_percentiles, with_preceding_sums
from loadledger.reports.runs import with_parsed_timestamps
from loadledger.scratch import checkpoint


def _filter_finite_durations(step_log: DataFrame) -> DataFrame:
    return step_log.filter(is_finite(col("duration_seconds")))


def step_duration_stats(step_log: DataFrame) -> DataFrame:
    """Compute exact duration statistics and throughput per step and month. Duplicates count once."""
    keys = ["sub_process_name", "log_month"]
    records = (
        _filter_finite_durations(step_log)
        .distinct()
        .withColumn("log_month", substring("ts_start", 1, 7))
    )
    seconds = col("duration_seconds")
    count = col("count")
    rows_processed = when(seconds > 0, col("record_insert"))
    histogram = checkpoint(
        records.groupBy(*keys, seconds).agg(
            F.count("*").alias("count"),
            F.sum(rows_processed).alias("rows"),
            F.count(rows_processed).alias("measured"),
        )
    )
    totals = histogram.groupBy(*keys).agg(
        F.sum(count).alias("record_count"),
        (F.sum(seconds * count) / F.sum(count)).alias("mean_seconds"),
        F.max(seconds).alias("max_seconds"),
        try_divide(F.sum("rows"), F.sum(seconds * col("measured"))).alias(
            "rows_per_second"
        ),
    )
    percentile_levels = {"p50_seconds": 50, "p95_seconds": 95}
    percentiles = exact_percentiles(
        histogram, keys, "duration_seconds", percentile_levels
    )
    return totals.join(percentiles, keys).select(
        *keys,
        "record_count",
        "mean_seconds",
        *percentile_levels,
        "max_seconds",
        "rows_per_second"
    )


def estimate_duration_quantiles(step_log: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 durations per load and step in a single scan."""
    quantiles = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}
    keys = ["process_name", "sub_process_name"]
    return sketches.estimate_quantiles(
        _filter_finite_durations(step_log), keys, "duration_seconds", quantiles
    )


def slowest_runs(step_log: DataFrame, runs_per_load: int = 5) -> DataFrame:
    """Return each load's longest runs, with the time spent inside and outside timed steps.

    Duplicate records count once, and records with unparseable timestamps are skipped.
    """
    start_micros = unix_micros("started")
    end_micros = unix_micros("ended")
    elapsed_micros = F.max(end_micros) - F.min(start_micros)
    timed_micros = F.sum(end_micros - start_micros)
    slowest_step = F.min(struct(start_micros - end_micros, "sub_process_name"))[
        "sub_process_name"
    ]
    runs = (
        with_parsed_timestamps(step_log.distinct())
        .groupBy("process_name", "uuid")
        .agg(
            (elapsed_micros / MICROS_PER_SECOND).alias("elapsed_seconds"),
            (timed_micros / MICROS_PER_SECOND).alias("timed_seconds"),
            ((elapsed_micros - timed_micros) / MICROS_PER_SECOND).alias(
                "untimed_seconds"
            ),
            slowest_step.alias("slowest_step"),
        )
    )
    # Spark applies the limit in each task before the shuffle, so a load with many runs causes no skew.
    rank_window = Window.partitionBy("process_name").orderBy(
        desc("elapsed_seconds"), "uuid"
    )
    position = row_number().over(rank_window).alias("position")
    ranked = runs.select("process_name", position, *runs.columns[1:])
    return ranked.filter(col("position") <= runs_per_load)


def overlapping_writes(step_log: DataFrame) -> DataFrame:
    """Find writes that overlap writes from other runs of the same load, with the overlap count.

    A sweep line counts overlaps without materializing pairs: the writes that start before a given
    write ends, minus those that have ended when it starts. This is computed per load and per run,
    and the run's own count is subtracted from the load's.
    """
    write_keys = ["process_name", "uuid", "write_start", "write_end"]
    writes = (
        with_parsed_timestamps(step_log.filter(steps.labelled(steps.WRITE)))
        .filter("started < ended")
        .select("process_name", "uuid", "started", "ended")
        .toDF(*write_keys)
        .distinct()
    )
    is_start, is_end = col("opens"), ~col("opens")
    events = (
        writes.withColumn("own_run", explode(array(lit(None), "uuid")))
        .withColumn("opens", explode(lit([True, False])))
        .withColumn(
            "time", when(is_start, col("write_start")).otherwise(col("write_end"))
        )
    )
    # End events sort first on timestamp ties, so back-to-back writes do not overlap.
    running_counts = with_preceding_sums(
        events,
        ["process_name", "own_run"],
        ["time", "opens", *write_keys[1:]],
        {"begun": is_start.cast("int"), "over": is_end.cast("int")},
    )
    contribution = when(is_end, col("begun")).otherwise(-col("over"))
    overlap_count = F.sum(
        when(col("own_run").isNull(), contribution).otherwise(-contribution)
    )
    return (
        running_counts.groupBy(*write_keys)
        .agg(overlap_count.alias("overlap_count"))
        .filter("overlap_count > 0")
    )
