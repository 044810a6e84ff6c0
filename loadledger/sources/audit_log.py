"""The two audit tables: a process log of completed steps, and an error log."""

from collections.abc import Callable, Mapping, Sequence
from functools import cached_property
from typing import Any

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loadledger.config import AuditSettings
from loadledger.functions.columns import columns, quote
from loadledger.functions.times import time_text
from loadledger.operators.comparison import except_all
from loadledger.session import map_concurrently
from loadledger.sources.files import Storage, join_path
from loadledger.sources.journal import Journal

# Audit table schemas. Legacy process logs store timestamps as strings and row counts as 32-bit ints.
PROCESS_LOG_SCHEMA = """
    uuid string, ts_start timestamp_ltz, ts_end timestamp_ltz, duration_seconds double,
    process_name string, sub_process_name string, table_destination string,
    record_insert bigint, column_length int"""
TEXT_PROCESS_LOG_SCHEMA = PROCESS_LOG_SCHEMA.replace("timestamp_ltz", "string").replace(
    "bigint", "int"
)
ERROR_LOG_SCHEMA = """
    timestamp string, uuid string,
    process_name string, sub_process_name string, table_destination string, error_message string"""


def _create_if_not_exists(
    spark: SparkSession, statement: str, location: str | None
) -> None:
    """Run a ``CREATE ... IF NOT EXISTS``, ignoring the error raised if another run wins the race."""
    if location:
        escaped = location.replace("\\", "\\\\").replace("'", "\\'")
        statement += f" LOCATION '{escaped}'"
    try:
        spark.sql(statement)
    except AnalysisException as error:
        if error.getCondition() not in (
            "SCHEMA_ALREADY_EXISTS",
            "TABLE_OR_VIEW_ALREADY_EXISTS",
        ):
            raise


class LogTable:
    """An audit table in the catalog, in the database configured by ``settings``."""

    def __init__(
        self, spark: SparkSession, settings: AuditSettings, table: str, schema: str
    ):
        self._spark = spark
        self._storage = Storage(spark)
        self._format = settings.table_format
        self._schema = schema
        self._database = (
            f"{quote(settings.catalog_name)}.{quote(settings.database_name)}"
        )
        self.name = f"{self._database}.{quote(table)}"
        self._database_home = self._home = None
        if settings.warehouse_location:
            warehouse = self._storage.qualified(settings.warehouse_location)
            self._database_home = join_path(warehouse, settings.database_name)
            self._home = join_path(self._database_home, table)

    def ensure(self) -> "LogTable":
        """Create the table if it does not exist, preserving any records already at its location."""
        if not self._spark.catalog.tableExists(self.name):
            if self._home:
                self._storage.make_folder(self._home)
            self._register(f"({self._schema})", self._home)
        return self

    def attach(self, path: str) -> "LogTable":
        """Register this table as an external table over ``path``, without copying the data."""
        self._register("", self._storage.qualified(path))
        return self

    def read(self) -> DataFrame:
        """Return all records, including those appended by other runs since the last read.

        A table that an earlier session left in the warehouse directory is re-registered if it is
        missing from the catalog.
        """
        if self._home and self._storage.exists(self._home):
            self.ensure()
        self._spark.catalog.refreshTable(self.name)
        return self._spark.table(self.name)

    def follow(self) -> DataFrame:
        """Read the table as a stream. Records retained after archiving are emitted again."""
        return self._spark.readStream.table(self.ensure().name)

    def append(self, records: DataFrame) -> None:
        """Append ``records``, matching the table's columns by name.

        Concurrent appends are safe for Parquet tables and transactional formats. Spark's built-in
        file append shares one temporary directory between all writers, and the first to finish
        clears it, so Parquet files are written to a staging directory and then moved into place.
        """
        records = self._fitted(records)
        if self._folder is None:
            records.write.insertInto(self.name)
            return
        with self._storage.staging_folder(self._folder) as staging_dir:
            records.write.parquet(staging_dir)
            map_concurrently(
                self._spark, self._move_in, self._storage.part_files(staging_dir)
            )
        self._spark.catalog.refreshTable(self.name)

    def has_run(self, run_id: str) -> bool:
        """Return whether the table has any records for ``run_id``."""
        return not self.read().where(col("uuid") == run_id).isEmpty()

    def append_missing(self, records: DataFrame) -> None:
        """Append records not yet in the table, using ``EXCEPT ALL`` semantics for duplicates."""
        existing = self.read().join(
            records.select("uuid").distinct(), "uuid", "left_semi"
        )
        self.append(records if existing.isEmpty() else except_all(records, existing))

    def clear(self) -> None:
        """Truncate the table."""
        self._overwrite(self._spark.createDataFrame([], self.read().schema).limit(0))

    def retain(self, filter_fn: Callable[[DataFrame], DataFrame]) -> None:
        """Keep only the records that ``filter_fn`` returns. Not safe during concurrent appends."""
        retained_df = filter_fn(self.read())
        if self._folder is None:
            self._overwrite(retained_df)
        else:
            self._journal().apply(
                lambda journaled_df, _: self._overwrite(journaled_df), retained_df
            )

    def recover(self) -> None:
        """Restore the records that an interrupted :meth:`retain` was about to write."""
        if self._folder is not None:
            self._journal().recover(
                lambda journaled_df, _: self.append_missing(journaled_df)
            )

    @cached_property
    def _folder(self) -> str | None:
        """The location of an unpartitioned Parquet table; None if Spark must commit writes itself."""
        describe_rows = self._spark.sql(f"DESCRIBE EXTENDED {self.name}").collect()
        details = {row.col_name: row.data_type for row in describe_rows}
        is_plain_parquet = (
            details.get("Provider") == "parquet"
            and "# Partition Information" not in details
        )
        return details["Location"] if is_plain_parquet else None

    def _move_in(self, part_file: str) -> None:
        self._storage.move(
            part_file, join_path(self._folder, part_file.rpartition("/")[2])
        )

    def _journal(self) -> Journal:
        return Journal(self._spark, f"{self._folder}.journal")

    def _register(self, column_list: str, location: str | None) -> None:
        database_ddl = f"CREATE DATABASE IF NOT EXISTS {self._database}"
        table_ddl = f"CREATE TABLE IF NOT EXISTS {self.name} {column_list}"
        _create_if_not_exists(self._spark, database_ddl, self._database_home)
        _create_if_not_exists(
            self._spark, f"{table_ddl} USING {quote(self._format)}", location
        )

    def _fitted(self, records: DataFrame) -> DataFrame:
        schema = self._spark.table(self.name).schema
        return records.select(*columns(schema.names)).to(schema)

    def _overwrite(self, records: DataFrame) -> None:
        self._fitted(records).write.insertInto(self.name, overwrite=True)


class AuditLog:
    """The process log and error log tables configured by ``settings``."""

    def __init__(
        self,
        spark: SparkSession,
        settings: AuditSettings,
        schema: str = PROCESS_LOG_SCHEMA,
    ):
        self.spark = spark
        self.process_log = LogTable(spark, settings, settings.logs_table, schema)
        self.error_log = LogTable(
            spark, settings, settings.error_table, ERROR_LOG_SCHEMA
        )

    def ensure(self) -> "AuditLog":
        """Create both tables if they do not exist, preserving records from earlier runs."""
        self.process_log.ensure()
        self.error_log.ensure()
        return self

    def steps(self, *, live: bool = False) -> DataFrame:
        """Read the process log for reporting, with string timestamps; as a stream if ``live``."""
        log = self.process_log.follow() if live else self.process_log.read()
        return log.withColumns(
            {name: time_text(log, name) for name in ("ts_start", "ts_end")}
        )

    def errors(self, *, live: bool = False) -> DataFrame:
        """Read the error log for reporting, with ``log_timestamp``; as a stream if ``live``."""
        log = self.error_log.follow() if live else self.error_log.read()
        return log.withColumnRenamed("timestamp", "log_timestamp")

    def add_steps(self, records: Sequence[Mapping[str, Any]]) -> None:
        """Append one run's step records as a single file."""
        if records:
            self.process_log.append(self._as_table(records, PROCESS_LOG_SCHEMA))

    def add_errors(self, records: Sequence[Mapping[str, Any]]) -> None:
        """Append one run's error records as a single file."""
        if records:
            self.error_log.append(self._as_table(records, ERROR_LOG_SCHEMA))

    def _as_table(self, records: Sequence[Mapping[str, Any]], schema: str) -> DataFrame:
        arrow_table = pa.Table.from_pylist(
            list(records), to_arrow_schema(StructType.fromDDL(schema))
        )
        return self.spark.createDataFrame(arrow_table).coalesce(1)
