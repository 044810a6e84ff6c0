"""Sandbox for running write jobs on stored tables, isolated from production outputs and logs."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from loadledger import scratch, steps
from loadledger.config import AuditSettings, LoadConfig
from loadledger.orders import ORDER_COLUMNS, STANDARD_HEADER, cleanse
from loadledger.plans.load import LoadResult, attempt_load
from loadledger.sources.audit_log import AuditLog
from loadledger.sources.csv_export import export_csv
from loadledger.sources.dataset import PartitionedDataset, order_dataset
from loadledger.sources.files import Storage, join_path, safe_join_path

OUTPUT_FOLDER = "cleansed"

_MIN_ROWS_PER_FILE = 50_000
_MAX_ROWS_PER_FILE = 500_000


class Sandbox:
    """An isolated directory in the cluster's shared scratch space, with unique database names.

    Job output is not cleaned up, because the DataFrame that a query returns reads it lazily.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.root = scratch.new_scratch_path(spark)
        self._suffix = uuid.uuid4().hex[:12]
        self.audit = self._confined_audit(AuditSettings())

    def path(self, relative_path: str) -> str:
        """Resolve ``relative_path`` against the sandbox root."""
        return safe_join_path(self.root, relative_path)

    def audit_log(self) -> AuditLog:
        """Return the sandbox's audit log."""
        return AuditLog(self.spark, self.audit)

    def orders(self, *extra_columns: str) -> PartitionedDataset:
        """Return the sandbox's orders dataset, partitioned by month."""
        return order_dataset(self.spark, self.path(OUTPUT_FOLDER), *extra_columns)

    def published(self, feed: DataFrame) -> PartitionedDataset:
        """Overwrite the orders dataset with the cleansed rows of ``feed`` and return it."""
        dataset = self.orders()
        dataset.replace(cleanse(feed))
        return dataset

    def confine(self, config: LoadConfig) -> LoadConfig:
        """Return a copy of ``config`` with paths under the sandbox and a suffixed database name."""
        return replace(
            config,
            raw_data_path=self.path(config.raw_data_path),
            cleansed_data_path=self.path(config.cleansed_data_path),
            audit=self._confined_audit(config.audit),
        )

    @contextmanager
    def delivery(
        self,
        feed: DataFrame,
        output: str = OUTPUT_FOLDER,
        rows_per_file: int = 0,
        **options: Any,
    ) -> Iterator[LoadConfig]:
        """Stage the order columns of ``feed`` as CSV files that are deleted when the context exits.

        Yields a ``LoadConfig``, including any extra ``options``, that loads them into ``output``.
        Gzip files are not splittable, so each must be small enough for a single task to read.
        """
        rows_per_core = feed.count() // self.spark.sparkContext.defaultParallelism + 1
        rows_per_file = min(
            rows_per_file or _MAX_ROWS_PER_FILE,
            max(rows_per_core, _MIN_ROWS_PER_FILE),
            _MAX_ROWS_PER_FILE,
        )
        export_df = feed.select(*ORDER_COLUMNS).toDF(*STANDARD_HEADER)
        with Storage(self.spark).staging_folder(self.root) as staging_dir:
            raw_dir = join_path(staging_dir, "raw")
            export_csv(export_df, raw_dir, rows_per_file, gzip=True)
            yield LoadConfig(
                raw_dir,
                self.path(output),
                audit=self.audit,
                file_suffix=".csv.gz",
                **options,
            )

    def load(self, config: LoadConfig) -> LoadResult:
        """Run a load and raise any failure not caused by having no files or rows to load."""
        result = attempt_load(self.spark, config)
        for failure in result.failures:
            no_files = isinstance(failure.__cause__, FileNotFoundError)
            if not no_files and failure.message not in (
                steps.NO_ROWS_MESSAGE,
                steps.NO_ROWS_LEFT_MESSAGE,
            ):
                raise failure
        return result

    def _confined_audit(self, audit: AuditSettings) -> AuditSettings:
        database = f"{audit.database_name}_{self._suffix}"
        return replace(
            audit, database_name=database, warehouse_location=self.path("warehouse")
        )
