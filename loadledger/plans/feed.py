"""A feed's source files and output dataset, for jobs that append to or validate a load's output.

These jobs use the same column validation and settings as the load. Files arrive at different
times, so each is validated and has its columns mapped using its own header.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_contains, coalesce, lit

from loadledger import steps
from loadledger.config import LoadConfig
from loadledger.operators import cleansing
from loadledger.plans.reloads import APPEND_STEP, find_unpublished_rows
from loadledger.plans.trail import AuditTrail
from loadledger.plans.upkeep import RECONCILE_STEP, reconcile_months
from loadledger.sources.audit_log import AuditLog
from loadledger.sources.csv_folder import FILE_NAME_COLUMN, CsvFolder
from loadledger.sources.dataset import PartitionedDataset


def get_source_files(spark: SparkSession, config: LoadConfig) -> CsvFolder:
    """Return the source files for ``config``."""
    return CsvFolder(
        spark, config.raw_data_path, config.csv_options, suffix=config.file_suffix
    )


def get_output_dataset(
    spark: SparkSession, config: LoadConfig, preserved: Sequence[str] = ()
) -> PartitionedDataset:
    """Return the output dataset for ``config``."""
    path = config.cleansed_data_path
    month_col = config.month_column
    date_col = config.date_column
    return PartitionedDataset(
        spark, path, month_col, sort_column=date_col, spared=preserved
    )


def find_missing_columns_per_file(
    files: CsvFolder, expected: Iterable[str]
) -> DataFrame:
    """Return each file's ``file_name``, ``header`` and ``missing`` expected columns."""
    header = coalesce("header", array())
    expected_names = lit(list(expected)).cast("array<string>")
    missing = F.filter(expected_names, lambda name: ~array_contains(header, name))
    headers_df = files.file_names().join(files.file_headers, FILE_NAME_COLUMN, "left")
    return headers_df.select(
        FILE_NAME_COLUMN, header.alias("header"), missing.alias("missing")
    )


def check_headers(files: CsvFolder, expected: Iterable[str]) -> None:
    """Raise the load's missing-columns error for the first non-empty but incomplete header."""
    invalid_df = find_missing_columns_per_file(files, expected).filter(
        "size(header) > 0 and size(missing) > 0"
    )
    if row := invalid_df.orderBy(FILE_NAME_COLUMN).first():
        raise ValueError(
            steps.MISSING_COLUMNS_PREFIX + steps.NAME_SEPARATOR.join(row.missing)
        )


class Feed:
    """The raw ``files``, published ``dataset`` and audit ``log`` defined by ``config``."""

    def __init__(self, spark: SparkSession, config: LoadConfig):
        self.config = config
        self.dataset = get_output_dataset(spark, config)
        self.log = AuditLog(spark, config.audit)

    def files(self) -> CsvFolder:
        """Return the current source files."""
        return get_source_files(self.log.spark, self.config)

    def rows_in(
        self, files: CsvFolder, names: Sequence[str] | None = None
    ) -> DataFrame:
        """Read ``files`` and apply the configured null filter, without deduplicating."""
        config = self.config
        df = files.read_by_name(
            names or files.header(), config.lineage_column, exact=True
        )
        if config.drop_nulls:
            return cleansing.drop_null_rows(
                df, config.drop_nulls, config.lineage_column
            )
        return df

    def as_published(self, df: DataFrame) -> DataFrame:
        """Add the load's derived columns: timestamp, month and, if configured, day."""
        config = self.config
        time_col = self.config.time_column
        df = cleansing.with_parsed_time(
            df, config.date_column, config.date_pattern, time_col
        )
        if config.day_column:
            df = cleansing.with_day(df, time_col, config.day_column)
        return cleansing.with_month(df, time_col, config.month_column)

    def unpublished(self, df: DataFrame) -> DataFrame:
        """Return the distinct rows of ``df`` not yet in the dataset, ready to append."""
        return find_unpublished_rows(
            self.dataset, df, self.as_published, self.config.lineage_column
        )

    def append_new_rows(
        self, files: CsvFolder | None = None, trail: AuditTrail | None = None
    ) -> int:
        """Append the unpublished rows of ``files`` (default: all files) and return their count.

        A file missing an expected column fails the run with an error record, before any write.
        """
        with trail or AuditTrail(self.log, self.config.process_name) as trail:
            source_df = self._checked_rows(files or self.files(), trail)
            with trail.step(APPEND_STEP, steps.ON_STORAGE) as step:
                new_df = self.unpublished(source_df)
                step.rows, step.width = self.dataset.append(new_df), len(new_df.columns)
        return step.rows

    def reconcile(self) -> DataFrame:
        """Reconcile each published month with the source files using :func:`reconcile_months`."""
        with AuditTrail(self.log, self.config.process_name) as trail:
            source_df = self._checked_rows(self.files(), trail)
            data_cols = [
                name for name in source_df.columns if name != self.config.lineage_column
            ]
            with trail.step(RECONCILE_STEP, steps.ON_STORAGE) as step:
                return reconcile_months(
                    self.dataset, self.as_published(source_df), data_cols, step
                )

    def _checked_rows(self, files: CsvFolder, trail: AuditTrail) -> DataFrame:
        with trail.gate(steps.CHECK_COLUMNS):
            check_headers(files, self.config.expected_columns)
            no_header = files.file_headers.isEmpty()
            return self.rows_in(files, [self.config.date_column] if no_header else None)
