"""Join helpers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    lit,
    octet_length,
    pmod,
    shiftright,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from loadledger.functions.columns import column, unique_column_name
from loadledger.functions.numbers import single_bit
from loadledger.functions.rows import all_of, row_hash
from loadledger.scratch import checkpoint, observe_metric

BROADCAST_LIMIT_SETTING = "spark.loadledger.maxBroadcastBytes"

_DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024
_BYTES_PER_ROW = 48
_BYTES_PER_FIELD = 16
_BYTES_PER_HASH = _BYTES_PER_ROW + _BYTES_PER_FIELD
_WORDS_PER_BLOCK = 8
_BYTES_PER_BLOCK = _BYTES_PER_ROW + 8 * _WORDS_PER_BLOCK
# The Bloom filter's false positive rate is 0.1% at the target load and about 50% at the maximum.
_KEYS_PER_BLOCK, _MAX_KEYS_PER_BLOCK = 32, 160
_VARIABLE_WIDTH = (StringType, BinaryType, ArrayType, MapType, StructType)


def _broadcast_limit(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, str(_DEFAULT_BROADCAST_LIMIT))
    )


def _row_bytes(schema: StructType) -> Column:
    size = lit(_BYTES_PER_ROW + _BYTES_PER_FIELD * len(schema)).cast("bigint")
    for field in schema:
        if isinstance(field.dataType, _VARIABLE_WIDTH):
            size += coalesce(octet_length(column(field.name).cast("string")), lit(0))
    return size


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize the smaller side of a join and add a broadcast hint if its measured size fits.

    Adaptive query execution (AQE) only learns this size after also shuffling the large side. A
    DataFrame over the limit gets a sort-merge hint instead. Both shuffles then feed directly into
    the join, which is the plan shape AQE needs to split skewed partitions.
    """
    return _with_join_hint(*_materialize_and_check_size(df))


def _materialize_and_check_size(df: DataFrame) -> tuple[DataFrame, bool]:
    """Return the checkpointed ``df`` and whether it is within the broadcast limit."""
    observed, observation = observe_metric(df, F.sum(_row_bytes(df.schema)))
    materialized = checkpoint(observed)
    return materialized, (observation.get["value"] or 0) <= _broadcast_limit(df)


def _with_join_hint(df: DataFrame, can_broadcast: bool) -> DataFrame:
    return df.hint("broadcast" if can_broadcast else "merge")


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, keeping only the key columns from ``left``.

    Also use this before grouping by a potentially skewed key. The aggregation would reuse a plain
    join's partitioning, and Spark won't split skewed partitions if that partitioning is required.
    """
    aliases = {
        key: unique_column_name(left, f"right_key_{i}") for i, key in enumerate(keys)
    }
    condition = all_of(
        column(key).eqNullSafe(col(alias)) for key, alias in aliases.items()
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def _bloom_filter(
    hashes: DataFrame, num_blocks: int, probe: Column
) -> tuple[DataFrame, Column]:
    """Build a split-block Bloom filter (one row per block) and a join condition to test ``probe``.

    Each hash selects one block and sets one bit in each of its words.
    """
    (key_col,) = hashes.columns
    words = [f"{key_col}_word_{i}" for i in range(_WORDS_PER_BLOCK)]

    def bit_masks(key_hash: Column) -> dict[str, Column]:
        positions = xxhash64(key_hash)
        return {
            word: single_bit(shiftright(positions, 6 * i))
            for i, word in enumerate(words)
        }

    bloom = checkpoint(
        hashes.groupBy(pmod(key_col, lit(num_blocks)).alias(key_col)).agg(
            *(
                bit_or(mask).alias(word)
                for word, mask in bit_masks(col(key_col)).items()
            )
        )
    )
    all_set = all_of(
        bloom[word].bitwiseAND(mask) != 0 for word, mask in bit_masks(probe).items()
    )
    return bloom, (pmod(probe, lit(num_blocks)) == col(key_col)) & all_set


def split_by_keys(
    df: DataFrame, batch: DataFrame, keys: Sequence[str], batch_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that may match ``batch`` on ``keys`` and rows that cannot.

    This avoids shuffling a whole target table when merging a batch into it. If the hashes of
    ``batch_rows`` rows exceed the broadcast limit, a Bloom filter of them is broadcast instead.
    If that filter would be saturated, all of ``df`` is returned as potential matches.
    """
    return _split_by_hashes(
        df, row_hash(keys), batch.select(row_hash(keys)), batch_rows
    )


def split_duplicate_candidates(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into potential duplicates on ``keys`` and rows known to be unique.

    Only the key hashes are shuffled.
    """
    hash_counts = df.groupBy(row_hash(keys).alias("hash")).count()
    hashes = checkpoint(hash_counts.filter("count > 1").select("hash"))
    return _split_by_hashes(df, row_hash(keys), hashes, hashes.count())


def _split_by_hashes(
    df: DataFrame, key_hash: Column, hashes: DataFrame, num_hashes: int
) -> tuple[DataFrame, DataFrame]:
    max_bytes = _broadcast_limit(df)
    key_col = unique_column_name(df, "batch_key")
    num_blocks = min(num_hashes // _KEYS_PER_BLOCK + 1, max_bytes // _BYTES_PER_BLOCK)
    if num_hashes * _BYTES_PER_HASH <= max_bytes:
        lookup = hashes.toDF(key_col)
        condition = key_hash == col(key_col)
    elif num_hashes <= num_blocks * _MAX_KEYS_PER_BLOCK:
        lookup, condition = _bloom_filter(hashes.toDF(key_col), num_blocks, key_hash)
    else:
        return df, df.limit(0)
    lookup = broadcast(lookup)
    return df.join(lookup, condition, "left_semi"), df.join(
        lookup, condition, "left_anti"
    )


def filter_groups(df: DataFrame, key: Column, having: Column) -> DataFrame:
    """Return the rows whose ``key`` group satisfies the aggregate condition ``having``.

    Only keys and partial aggregates are shuffled to find the groups, making this a cheap prefilter
    for exact processing that few rows need.
    """
    key_col = unique_column_name(df, "group_key")
    keyed = df.withColumn(key_col, key)
    matches = (
        keyed.groupBy(key_col)
        .agg(having.alias("chosen"))
        .filter("chosen")
        .select(key_col)
    )
    matches, can_broadcast = _materialize_and_check_size(matches)
    if not can_broadcast:
        keyed, _ = split_by_keys(keyed, matches, [key_col], matches.count())
    return keyed.join(
        _with_join_hint(matches, can_broadcast), key_col, "left_semi"
    ).drop(key_col)


def has_multiple_values(value: Column) -> Column:
    """Return an aggregate that is true if a group has more than one distinct non-null value."""
    return F.min(value) < F.max(value)


def compare_counts_by_key(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Sum the count columns of both tables by ``key``, using 0 where a table lacks the key."""
    combined = left.unionByName(right, allowMissingColumns=True)
    return combined.groupBy(column(key)).agg(
        *(
            coalesce(F.sum(column(n)), lit(0)).alias(n)
            for n in combined.columns
            if n != key
        )
    )
