"""Helpers for creating and configuring Spark sessions and running concurrent jobs."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import lit

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_SPLIT_BYTES = 16 << 20

_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def start_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session for the CLI. The library itself works with any session."""
    builder = SparkSession.builder.appName("loadledger")
    return builder.config(map=_DEFAULTS | dict(settings or {})).getOrCreate()


def clone_session(spark: SparkSession) -> SparkSession:
    """Clone the session so that its settings can be changed without affecting ``spark``."""
    return SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())


def bind_to_session(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Rebind ``df`` to ``spark``. Its file scans keep the settings they were created with."""
    empty_df = spark.range(0).select(*(lit(None).alias(name) for name in df.columns))
    return empty_df.filter(lit(False)).union(df)


def read_in_splits(
    spark: SparkSession, read_fn: Callable[[DataFrameReader], DataFrame]
) -> DataFrame:
    """Read with ``read_fn``, limiting each scan task to ``MAX_SPLIT_BYTES`` of input.

    Short strings take over ten times as much space in memory as in Parquet. A task that groups or
    sorts a split of Spark's default size would hold gigabytes.
    """
    session = clone_session(spark)
    configured_bytes = (
        session._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    session.conf.set(
        "spark.sql.files.maxPartitionBytes", min(configured_bytes, MAX_SPLIT_BYTES)
    )
    return bind_to_session(spark, read_fn(session.read))


def with_scaled_shuffle_partitions(df: DataFrame) -> DataFrame:
    """Rebind ``df`` to a session with at least one shuffle partition per input partition.

    This keeps each aggregation task's data near the size of one input split, to avoid spilling.
    """
    session = clone_session(df.sparkSession)
    conf_key = "spark.sql.shuffle.partitions"
    session.conf.set(
        conf_key, max(int(session.conf.get(conf_key)), df.rdd.getNumPartitions())
    )
    return bind_to_session(session, df)


@contextmanager
def temporary_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Override a session setting for the duration of the ``with`` block."""
    original_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, original_value)


def map_concurrently(
    spark: SparkSession,
    job: Callable[[Item], Result],
    items: Iterable[Item],
    max_parallel: int = 8,
) -> list[Result]:
    """Run ``job`` on each item in a thread pool, so that their stages share the cluster."""
    with ThreadPoolExecutor(max_parallel) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]
