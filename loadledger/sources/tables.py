"""Read tables stored as ``<name>.parquet`` in a shared data directory."""

from pyspark.sql import DataFrame, SparkSession

from loadledger.session import read_in_splits
from loadledger.sources.files import join_path


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name``, which may be a single file or a folder."""
    return join_path(str(data_dir), f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all rows of table ``name``."""
    return spark.read.parquet(table_path(data_dir, name))


def read_orders(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the order lines table ``name`` in splits small enough for a task to group in memory."""
    return read_in_splits(
        spark, lambda reader: reader.parquet(table_path(data_dir, name))
    )
