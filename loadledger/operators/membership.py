"""A Bloom filter stored as a table so that it can scale beyond a single machine's memory.

Each row sets a few bits within one 64-bit word. The filter is built by aggregating on the word
index and probed by joining on it.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, bitwise_not, coalesce, lit, pmod, shiftright

from loadledger.functions.columns import columns, unique_column_name
from loadledger.functions.numbers import single_bit
from loadledger.functions.rows import row_hash

# Four rows per word and six bits per row give a false positive rate of about 0.4%.
_ROWS_PER_WORD = 4
_BITS_PER_ROW = 6


def _word_index(col_names: list[str], word_count: int) -> Column:
    return pmod(row_hash(col_names, seed=1), lit(word_count))


def _bit_mask(col_names: list[str]) -> Column:
    """Build a row's bit mask. Each position needs six bits, so one hash supplies them all."""
    positions = (
        shiftright(row_hash(col_names, seed=2), 6 * i) for i in range(_BITS_PER_ROW)
    )
    return reduce(
        lambda mask, position: mask.bitwiseOR(single_bit(position)), positions, lit(0)
    )


def write_bloom_filter(df: DataFrame, path: str) -> None:
    """Write a Bloom filter of ``df``, using a few bytes per row, to the new directory ``path``."""
    word_count = df.count() // _ROWS_PER_WORD + 1
    (
        df.select(_word_index(df.columns, word_count), _bit_mask(df.columns))
        .toDF("word", "bits")
        .groupBy("word")
        .agg(
            bit_or("bits").alias("bits"),
            lit(word_count).cast("bigint").alias("word_count"),
        )
        .sortWithinPartitions("word")
        # Parquet v2 delta-encodes the sorted word indices.
        .write.option("parquet.writer.version", "v2")
        .parquet(path)
    )


def probe_bloom_filter(df: DataFrame, path: str, flag_col: str) -> DataFrame:
    """Add ``flag_col``, which is false if the row is definitely not in the filter at ``path``.

    ``df`` must have the columns used to build the filter, in the same order.
    """
    bloom = df.sparkSession.read.schema(
        "word long, bits long, word_count long"
    ).parquet(path)
    first_row = bloom.select("word_count").first()
    word_col = unique_column_name(df, "word")
    bits_col = unique_column_name(df, "stored_bits")
    missing_bits = _bit_mask(df.columns).bitwiseAND(
        bitwise_not(coalesce(bits_col, lit(0)))
    )
    return (
        df.withColumn(
            word_col, _word_index(df.columns, first_row.word_count if first_row else 1)
        )
        .join(bloom.select("word", "bits").toDF(word_col, bits_col), word_col, "left")
        .select(*columns(df.columns), (missing_bits == 0).alias(flag_col))
    )
