"""A Parquet dataset with Hive-style partitioning on a single column."""

import copy
import secrets
from collections.abc import Collection, Mapping, Sequence
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pyspark.sql.types import StructType

from loadledger import orders
from loadledger.functions.columns import column
from loadledger.scratch import observe_metric
from loadledger.sources.files import Storage, join_path, literal_path
from loadledger.sources.journal import Journal
from loadledger.sources.versions import VersionHistory

Partition = str | None

FILE_PATH_COLUMN = "_file_path"
ROW_INDEX_COLUMN = "_row_in_file"
FILE_SIZE_COLUMN = "_file_bytes"
FILE_NUMBER_COLUMN = "_file_number"

_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_ATTEMPT_SETTING = "mapreduce.job.application.attempt.id"
_CODEC_SETTING = "spark.sql.parquet.compression.codec"


class PartitionedDataset:
    """Reader and writer for a partitioned dataset. Concurrent writers are not supported.

    Partition values are strings or null and must have low cardinality, like months or hash buckets.
    Files are compressed with Zstandard unless the session configures a Parquet codec.

    Args:
        schema: Fallback schema used while the dataset has no files.
        stored_names: Mapping from DataFrame column names to their names in the files.
        sort_column: Column to sort files by, so that filters on it can skip most Parquet pages.
        spared: Paths of nested datasets that :meth:`replace` preserves.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_column: str,
        schema: StructType | str | None = None,
        stored_names: Mapping[str, str] | None = None,
        sort_column: str | None = None,
        spared: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.partition_column = partition_column
        self.sort_column = sort_column
        self._schema = schema or StructType().add(partition_column, "string")
        self._stored_names = dict(stored_names or {})
        self._storage = Storage(spark)
        self._journal = Journal(spark, join_path(path, "_journal"))
        self._versions = VersionHistory(spark, path, spared)
        self._gets_placed_rows = False

    def read(
        self,
        partitions: Collection[Partition] | None = None,
        *,
        all_columns: bool = False,
        with_origin: bool = False,
    ) -> DataFrame:
        """Read the given partitions (default: all) without listing files in any others.

        Args:
            all_columns: Merge the schemas of all files instead of using just one. Required for
                rewrites, which would otherwise drop columns present in only some loads.
            with_origin: Add ``FILE_PATH_COLUMN``, ``FILE_SIZE_COLUMN`` and ``ROW_INDEX_COLUMN``.
        """
        rows = self._scan(partitions, all_columns)
        if rows is None:
            rows = self.spark.createDataFrame([], self._schema).limit(0)
            zero = lit(0).cast("bigint")
            metadata_columns = {
                FILE_PATH_COLUMN: lit(""),
                FILE_SIZE_COLUMN: zero,
                ROW_INDEX_COLUMN: zero,
            }
        else:
            metadata_columns = {
                FILE_PATH_COLUMN: col("_metadata.file_path"),
                FILE_SIZE_COLUMN: col("_metadata.file_size"),
                ROW_INDEX_COLUMN: col("_metadata.row_index"),
            }
        partition_cast = {
            self.partition_column: column(self.partition_column).cast("string")
        }
        rows = rows.withColumns(
            partition_cast | metadata_columns if with_origin else partition_cast
        )
        if partitions is not None:
            rows = rows.filter(self.is_in(partitions))
        return rows.withColumnsRenamed({v: k for k, v in self._stored_names.items()})

    def is_in(self, partitions: Collection[Partition]) -> Column:
        """Return a predicate matching the given partitions, which may include null."""
        value = column(self.partition_column)
        predicate = value.isin([name for name in partitions if name is not None])
        return predicate | value.isNull() if None in partitions else predicate

    def partitions(self) -> list[Partition]:
        """List the partitions that have a folder in storage."""
        return list(self._folders())

    def partitions_of(self, rows: DataFrame) -> dict[Partition, int]:
        """Return the row count for each partition value in ``rows``."""
        return dict(rows.groupBy(column(self.partition_column)).count().collect())

    def row_counts(self, count_column: str) -> DataFrame:
        """Return each stored partition with its row count in ``count_column``."""
        return (
            self.read()
            .groupBy(column(self.partition_column))
            .agg(count("*").alias(count_column))
        )

    def arranged(self, rows: DataFrame) -> DataFrame:
        """Rebalance ``rows`` by the partition column so that each task writes few files.

        Adaptive query execution splits large partitions and coalesces small ones, so a skewed month
        is still written by many tasks.
        """
        if not self._gets_placed_rows:
            rows = rows.hint("rebalance", column(self.partition_column))
        return self._sorted(rows)

    def for_placed_rows(self) -> "PartitionedDataset":
        """Return a copy that skips the shuffle, for input already clustered by partition."""
        dataset = copy.copy(self)
        dataset._gets_placed_rows = True
        return dataset

    def replace(self, rows: DataFrame, run_id: str = "") -> int:
        """Overwrite the entire dataset with ``rows`` and return the row count.

        The old files stay in place until all new files are written, and are then archived for
        :meth:`undo`.
        """
        with self._versions.replacement(run_id) as staging_path:
            return self._write(self.arranged(rows), "error", staging_path)

    def undo(self, run_id: str) -> None:
        """Roll back the latest :meth:`replace`, which must belong to ``run_id``."""
        self._versions.undo(run_id)

    def replace_partitions(self, rows: DataFrame) -> int:
        """Overwrite the partitions present in ``rows``, leaving all others unchanged."""
        self.recover()
        return self._write(
            self.arranged(rows), "overwrite", partitionOverwriteMode="dynamic"
        )

    def append(self, rows: DataFrame) -> int:
        """Append ``rows`` as new files and return the row count."""
        self.recover()
        # Hadoop commits every completed task it finds under a write's attempt ID. With the default
        # ID, that would include leftover task output from a killed append.
        attempt_options = {_ATTEMPT_SETTING: str(secrets.randbits(31))}
        return self._write(self.arranged(rows), "append", **attempt_options)

    def rewrite(self, rows: DataFrame, partitions: Collection[Partition]) -> None:
        """Overwrite ``partitions`` with ``rows``, which may be derived from this dataset.

        The rewrite is crash-safe: :meth:`recover` completes it after an interruption, so call that
        before reading the data to rewrite.

        Rows are not shuffled, as those read directly from the dataset are already clustered by
        partition. Pass any others through :meth:`arranged`. If ``rows`` has ``FILE_NUMBER_COLUMN``,
        it is instead repartitioned into one task, and therefore one file, per file number.
        """
        if self._folders().keys() & set(partitions):
            self._journal.apply(self._overwrite, rows, list(partitions))
        elif partitions:
            self._swap_in(rows)

    def recover(self) -> None:
        """Complete any rewrite, replacement or rollback left unfinished by a previous run."""
        self._versions.recover()
        self._journal.recover(self._overwrite)

    def _sorted(self, rows: DataFrame) -> DataFrame:
        if self.sort_column not in rows.columns:
            return rows
        return rows.sortWithinPartitions(
            column(self.partition_column), column(self.sort_column)
        )

    def _folders(self) -> dict[Partition, str]:
        folders = {}
        for name in self._storage.names_in(self.path):
            key, _, value = name.partition("=")
            if unquote(key) == self.partition_column:
                partition = None if value == _HIVE_DEFAULT_PARTITION else unquote(value)
                folders[partition] = join_path(self.path, name)
        return folders

    def _scan(
        self, partitions: Collection[Partition] | None, merge_schema: bool
    ) -> DataFrame | None:
        folders = self._folders()
        paths = [
            path
            for key, path in folders.items()
            if partitions is None or key in partitions
        ]
        if not paths:
            return None
        reader = self.spark.read.options(basePath=self.path, mergeSchema=merge_schema)
        try:
            return reader.parquet(*map(literal_path, paths))
        except AnalysisException as error:
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
            return None

    def _overwrite(self, rows: DataFrame, partitions: list[Partition]) -> None:
        partitions_to_clear = set(partitions) - set(self.partitions_of(rows))
        self._swap_in(rows)
        empty_df = self._as_stored(rows).drop(self.partition_column).limit(0)
        for partition, folder in self._folders().items():
            if partition in partitions_to_clear:
                empty_df.write.mode("overwrite").parquet(folder)

    def _swap_in(self, rows: DataFrame) -> None:
        options = {"partitionOverwriteMode": "dynamic"}
        if FILE_NUMBER_COLUMN in rows.columns:
            max_file_number = rows.agg(F.max(FILE_NUMBER_COLUMN)).first()[0] or 0
            rows = self._sorted(
                rows.repartitionById(max_file_number + 1, FILE_NUMBER_COLUMN)
            )
            options["maxRecordsPerFile"] = "0"
        self._write(rows, "overwrite", **options)

    def _write(
        self, rows: DataFrame, mode: str, path: str | None = None, **options: str
    ) -> int:
        observed_df, observation = observe_metric(self._as_stored(rows), count("*"))
        codec = self.spark.conf.get(_CODEC_SETTING, "zstd")
        writer = observed_df.write.mode(mode).options(compression=codec, **options)
        writer.partitionBy(self.partition_column).parquet(path or self.path)
        return observation.get["value"]

    def _as_stored(self, rows: DataFrame) -> DataFrame:
        return rows.drop(FILE_NUMBER_COLUMN).withColumnsRenamed(self._stored_names)


def order_dataset(
    spark: SparkSession, path: str, *extra_columns: str
) -> PartitionedDataset:
    """Return the published orders dataset, partitioned by month.

    Columns are stored under their CSV header names and exposed in snake case. ``extra_columns``,
    such as ``"day date"``, extend the fallback schema used while the dataset has no files.
    """
    string_fields = [f"{name} string" for name in orders.ORDER_COLUMNS]
    derived_fields = [
        f"{orders.ORDER_TIME_COLUMN} timestamp_ltz",
        *extra_columns,
        f"{orders.MONTH_COLUMN} string",
    ]
    schema = ", ".join(string_fields + derived_fields)
    return PartitionedDataset(
        spark, path, orders.MONTH_COLUMN, schema, orders.COLUMN_TO_HEADER, "order_date"
    )
