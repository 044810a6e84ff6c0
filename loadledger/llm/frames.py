"""Shared Spark helpers for the corpus operators: document keys, temporary tables and broadcasts."""

import itertools
import pickle
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Generic, TypeVar

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, lit, pmod, xxhash64

from loadledger.functions.columns import unique_column_name
from loadledger.operators.joins import broadcast_if_small
from loadledger.scratch import get_scratch_root
from loadledger.session import temporary_setting
from loadledger.sources.files import Storage, join_path, literal_path

Value = TypeVar("Value")
Store = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def select_hashed_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``text`` and a ``text_hash`` that distinguishes texts with the same id."""
    return docs.select(
        col("doc_id").cast("bigint"), "text", xxhash64("text").alias("text_hash")
    )


def join_doc_results(docs: DataFrame, results: DataFrame, how: str) -> DataFrame:
    """Join ``docs`` to ``results`` keyed by ``doc_id`` and ``text_hash``.

    The results are computed eagerly. If they are small enough to broadcast, no text is shuffled.
    """
    aliases = {
        name: unique_column_name(docs, f"found_{name}")
        for name in ("doc_id", "text_hash")
    }
    result_id, result_hash = map(col, aliases.values())
    join_condition = col("doc_id").eqNullSafe(result_id) & (
        xxhash64("text") == result_hash
    )
    right_df = broadcast_if_small(results.withColumnsRenamed(aliases))
    return docs.join(right_df, join_condition, how).drop(*aliases.values())


def in_fold(n_folds: int, fold: int) -> Column:
    """Check if the CRC-32 of ``doc_id`` as a string maps to ``fold``; false for a null id."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def hash_bucket(key: str, n_buckets: Column | int) -> Column:
    """Hash ``key`` to a deterministic, uniformly distributed bucket id in ``[0, n_buckets)``."""
    return pmod(xxhash64(key), lit(n_buckets))


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up the shuffle files of each action in this context as soon as it finishes."""
    with temporary_setting(spark, _SHUFFLE_CLEANUP_SETTING, "true"):
        yield


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Limit Arrow batches sent to Python to 1 MB for actions in this context.

    Both the JVM and Python can then reuse their buffers; large ones are reallocated for each task.
    """
    with temporary_setting(spark, _ARROW_BATCH_BYTES, "1m"):
        yield


@contextmanager
def work_tables(spark: SparkSession) -> Iterator[Store]:
    """Yield a function that writes a DataFrame to shared scratch storage and reads it back.

    The tables survive executor loss. They are deleted when the context exits, so any result used
    outside it must be checkpointed first.
    """
    table_ids = itertools.count()
    with Storage(spark).staging_folder(get_scratch_root(spark)) as staging_dir:

        def materialize(df: DataFrame) -> DataFrame:
            path = join_path(staging_dir, f"table-{next(table_ids)}")
            with freeing_shuffles(spark):
                df.write.option("parquet.block.size", 16 << 20).parquet(path)
            return spark.read.schema(df.schema).parquet(literal_path(path))

        yield materialize


class BroadcastValue(Generic[Value]):
    """Broadcast wrapper for a value of bounded size, including instances of this package's classes.

    Each worker deserializes the value once and caches it across tasks. Arrays are pickled as
    out-of-band buffers, so deserializing them does not make a copy.
    """

    def __init__(self, spark: SparkSession, value: Value):
        buffers: list[pickle.PickleBuffer] = []
        pickled = cloudpickle.dumps(value, buffer_callback=buffers.append)
        self._broadcast = spark.sparkContext.broadcast(
            {"packed": pickled, "buffers": buffers}
        )

    @property
    def value(self) -> Value:
        """The worker-local copy, deserialized on first access."""
        state = self._broadcast.value
        if "packed" in state:
            state["value"] = pickle.loads(
                state.pop("packed"), buffers=state.pop("buffers")
            )
        return state["value"]

    def release(self) -> None:
        """Destroy all copies of the broadcast; plans that use it can no longer run."""
        self._broadcast.destroy()
