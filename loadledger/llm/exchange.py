"""Shuffle records that are too small and numerous to store as individual Spark rows.

Each task serializes its records into one binary payload per bucket. Each bucket maps to one shuffle
partition, so callers choose the number of buckets from the measured size of their input.
"""

import math
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from loadledger.llm.arrays import find_runs, sort_keys
from loadledger.llm.words import release_memory

PAYLOAD_SCHEMA = "bucket int, parcel binary"


def bucket_count(spark: SparkSession, total_size: int | None, bucket_size: int) -> int:
    """Return the bucket count for ``total_size``, at least ``spark.sql.shuffle.partitions``."""
    min_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(min_buckets, math.ceil((total_size or 0) / bucket_size))


def pack_buckets(
    buckets: np.ndarray, serialize: Callable[[np.ndarray], bytes]
) -> pa.RecordBatch:
    """Build one payload row per distinct bucket by calling ``serialize`` on its record indices."""
    buckets, order = sort_keys(buckets)
    starts, lengths = find_runs(buckets)
    payloads = [
        serialize(order[start : start + length])
        for start, length in zip(starts, lengths)
    ]
    return pa.record_batch(
        {
            "bucket": buckets[starts].astype(np.int32),
            "parcel": pa.array(payloads, pa.binary()),
        }
    )


def for_each_bucket(
    payload_df: DataFrame,
    n_buckets: int,
    process_bucket: Callable[[int, Iterator[bytes]], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Repartition by bucket and call ``process_bucket`` with each bucket's id and payloads."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if first_batch := next(batches, None):
            columns = (batch["parcel"] for batch in chain([first_batch], batches))
            payloads = (payload.as_py() for column in columns for payload in column)
            yield process_bucket(first_batch["bucket"][0].as_py(), payloads)
            release_memory()

    return payload_df.repartitionById(n_buckets, "bucket").mapInArrow(
        process_partition, schema
    )
