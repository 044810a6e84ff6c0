"""Load job: read a directory of CSV files, validate, deduplicate and write it partitioned by month.

The input is scanned twice and never cached. The first scan computes all the metrics the checks
need, so validation finishes before the existing output is modified. The second scan is the write,
which counts its own rows. With ``stepwise_audit``, each check runs its own scan instead.

The first scan also computes partition sizes, so one shuffle can both deduplicate the rows and
repartition them by month.
"""

import logging
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager, suppress
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import coalesce, lit

from loadledger import steps
from loadledger.config import LoadConfig
from loadledger.functions.columns import column
from loadledger.functions.times import is_positional, extract_year_month
from loadledger.operators import cleansing, quality
from loadledger.operators.placement import Placement
from loadledger.plans.feed import get_source_files, get_output_dataset
from loadledger.plans.trail import AuditTrail, StepRecord, StepFailed
from loadledger.session import map_concurrently, with_scaled_shuffle_partitions
from loadledger.sources.audit_log import AuditLog
from loadledger.sources.dataset import PartitionedDataset
from loadledger.sources.files import Storage

logger = logging.getLogger(__name__)

ROLLBACK_STEP = "undo load"

_UNDATED_PARTITION = -1
_ROW_SKEW_THRESHOLD = 0.01


@dataclass(frozen=True)
class LoadResult:
    """Outcome of a load run. A row count is None if the run stopped before computing it."""

    process_name: str
    run_id: str
    rows_read: int | None
    rows_written: int | None
    findings: tuple[str, ...]
    failures: tuple[StepFailed, ...]

    @property
    def published(self) -> bool:
        """Whether the output was written."""
        return self.rows_written is not None


def run_load(
    spark: SparkSession, config: LoadConfig, run_id: str | None = None
) -> LoadResult:
    """Run one load. A failed step raises :class:`StepFailed` unless ``continue_on_error`` is on."""
    result = attempt_load(spark, config, run_id)
    if result.failures and not config.continue_on_error:
        raise result.failures[0]
    return result


def attempt_load(
    spark: SparkSession,
    config: LoadConfig,
    run_id: str | None = None,
    *,
    output: PartitionedDataset | None = None,
    after_step: Callable[[str], None] = lambda label: None,
) -> LoadResult:
    """Run one load and report step failures in the result. Only audit table errors are raised.

    Args:
        output: Dataset to write to. Defaults to the dataset at the configured path.
        after_step: Callback invoked with each step's label after it ends, before the next starts.
    """
    with AuditTrail(
        AuditLog(spark, config.audit), config.process_name, run_id
    ) as trail:
        run = _LoadRun(
            config, trail, output or get_output_dataset(spark, config), after_step
        )
        with suppress(StepFailed):
            run.execute()
    return LoadResult(
        config.process_name,
        trail.run_id,
        run.rows_read,
        run.rows_written,
        tuple(trail.findings),
        tuple(trail.failures),
    )


def run_loads(
    spark: SparkSession,
    configs: Iterable[LoadConfig],
    *,
    reset_process_logs: bool = False,
    max_parallel: int = 8,
    after_run: Callable[[LoadConfig, LoadResult], None] = lambda config, result: None,
) -> list[LoadResult]:
    """Run loads concurrently. They may share audit tables, and a failed load does not stop others.

    Loads with identical or nested output paths run sequentially, and writing a parent path
    preserves the nested outputs. ``after_run`` is called before the next load can overwrite the
    output. ``reset_process_logs`` truncates the process logs once, before any load starts. Error
    logs are always retained.
    """
    configs, storage = list(configs), Storage(spark)
    paths = [storage.qualified(config.cleansed_data_path) + "/" for config in configs]
    root_paths = [min(filter(path.startswith, paths), key=len) for path in paths]
    results = {}

    def run_sequentially(root_path: str) -> None:
        for index, (config, path) in enumerate(zip(configs, paths)):
            if root_paths[index] == root_path:
                subpaths = [
                    other for other in paths if other.startswith(path) and other != path
                ]
                results[index] = attempt_load(
                    spark, config, output=get_output_dataset(spark, config, subpaths)
                )
                after_run(config, results[index])

    if reset_process_logs:
        for audit_config in {config.audit for config in configs}:
            AuditLog(spark, audit_config).process_log.ensure().clear()
    map_concurrently(spark, run_sequentially, dict.fromkeys(root_paths), max_parallel)
    return [results[index] for index in range(len(configs))]


def undo_load(spark: SparkSession, config: LoadConfig, run_id: str) -> None:
    """Roll back the latest full load. ``run_id`` must identify that load.

    The rollback is idempotent and reads no raw files. It is logged as a separate run in the audit
    tables, with the rolled-back run's ID in its destination.
    """
    output = get_output_dataset(spark, config)
    with AuditTrail(AuditLog(spark, config.audit), config.process_name) as trail:
        with trail.step(
            ROLLBACK_STEP, f"{steps.ON_STORAGE} before run {run_id}"
        ) as step:
            output.undo(run_id)
            step.rows, step.width = quality.get_table_shape(output.read()).first()


class _LoadRun:
    """Executes the seven steps of a single load."""

    def __init__(
        self,
        config: LoadConfig,
        trail: AuditTrail,
        output: PartitionedDataset,
        after_step: Callable[[str], None],
    ):
        self.rows_read: int | None = None
        self.rows_written: int | None = None
        self._spark = output.spark
        self._config = config
        self._trail = trail
        self._output = output
        self._after_step = after_step
        self._profile: Row | None = None
        self._placement: Placement | None = None
        self._with_repeats: DataFrame | None = None
        self._skippable_step = partial(
            self._step, tolerate_failure=config.continue_on_error
        )

    def execute(self) -> None:
        rows, schema_error = self._read()
        self._check_columns(rows, schema_error)
        rows = self._check_repeats(self._check_nulls(rows), checked=rows)
        # The write can take hours. Flush now so it cannot delay or lose the checks' audit records.
        self._trail.flush()
        self._publish(rows)

    @contextmanager
    def _step(self, label: str, *destination: str, **options) -> Iterator[StepRecord]:
        try:
            with self._trail.step(label, *destination, **options) as step:
                yield step
        finally:
            if self._config.stepwise_audit:
                self._trail.flush()
            self._after_step(label)

    def _data(self, rows: DataFrame) -> DataFrame:
        return (
            rows.drop(self._config.lineage_column)
            if self._config.lineage_column
            else rows
        )

    def _month(self, rows: DataFrame) -> Column | None:
        """Return a numeric month column, or None if it could fail (a later step reports that)."""
        date_column = self._config.date_column
        pattern = self._config.date_pattern
        if date_column not in self._data(rows).columns or not is_positional(pattern):
            return None
        return coalesce(
            extract_year_month(column(date_column), pattern), lit(_UNDATED_PARTITION)
        )

    def _profiled(self, rows: DataFrame) -> Row:
        if self._profile is None:
            exact = self._config.exact_duplicates
            month = self._month(rows)
            data = with_scaled_shuffle_partitions(self._data(rows))
            self._profile = quality.profile_table(data, exact=exact, part=month).first()
        return self._profile

    def _by_month(self, rows: DataFrame) -> Placement | None:
        """Plan partitioning by month, or return None if duplicate skew requires pre-aggregation."""
        month = self._month(rows)
        profile = self._profiled(rows)
        if (
            month is None
            or profile.most_copies > _ROW_SKEW_THRESHOLD * profile.row_count
        ):
            return None
        return Placement(month, profile.part_sizes)

    def _read(self) -> tuple[DataFrame, str | None]:
        config = self._config
        with self._step(steps.READ, failure_destination=config.raw_data_path) as step:
            rows = get_source_files(self._spark, config).read(
                lineage_column=config.lineage_column
            )
            schema_error = quality.format_missing_columns_message(
                self._data(rows), config.expected_columns
            )
            # Skip profiling if the checks run their own scans or the next step will abort the run.
            count_only = (
                config.stepwise_audit or schema_error and not config.continue_on_error
            )
            self.rows_read = (
                rows.count() if count_only else self._profiled(rows).row_count
            )
            step.rows, step.width = self.rows_read, len(rows.columns)
        return rows, schema_error

    def _check_columns(self, rows: DataFrame, schema_error: str | None) -> None:
        with self._skippable_step(steps.CHECK_COLUMNS) as step:
            step.rows, step.width = self.rows_read, len(rows.columns)
            if schema_error:
                raise ValueError(schema_error)

    def _check_nulls(self, rows: DataFrame) -> DataFrame:
        """Check for nulls and drop the affected rows if configured.

        Empty data aborts the run even with ``continue_on_error``, as it would wipe the output.
        """
        config, data = self._config, self._data(rows)
        with self._step(steps.CHECK_NULLS) as step:
            step.rows, step.width = self.rows_read, len(rows.columns)
            if not self.rows_read:
                raise ValueError(steps.NO_ROWS_MESSAGE)
            if config.stepwise_audit:
                null_profile = quality.null_profile(data)
                null_counts = dict(
                    null_profile.select("column_name", "null_count").collect()
                )
            else:
                null_counts = dict(zip(data.columns, self._profiled(rows).null_counts))
            step.finding = quality.format_null_columns_message(null_counts)
            if step.finding:
                logger.info("Nulls per column: %s", null_counts)
            if step.finding and config.drop_nulls:
                rows = cleansing.drop_null_rows(
                    rows, config.drop_nulls, config.lineage_column
                )
                if rows.isEmpty():
                    raise ValueError(steps.NO_ROWS_LEFT_MESSAGE)
        return rows

    def _check_repeats(self, rows: DataFrame, checked: DataFrame) -> DataFrame:
        """Deduplicate ``rows`` if profiling found duplicates.

        Identical rows share a fingerprint, so it is safe to skip the shuffle if none were found.
        """
        with self._step(steps.REMOVE_DUPLICATES) as step:
            step.rows, step.width = self.rows_read, len(rows.columns)
            step.finding = self._profiled(checked).duplicate_finding
            if step.finding:
                step.label = steps.CHECK_DUPLICATES
                self._with_repeats, self._placement = rows, self._by_month(checked)
                rows = cleansing.deduplicate_rows(
                    rows, self._config.lineage_column, self._placement
                )
        return rows

    def _publish(self, rows: DataFrame) -> None:
        config = self._config
        with self._skippable_step(steps.PARSE_DATE) as parse_step:
            rows = cleansing.with_parsed_time(
                rows, config.date_column, config.date_pattern, config.time_column
            )
            parse_step.rows = rows.count() if config.stepwise_audit else None
            parse_step.width = len(rows.columns)
        with self._skippable_step(steps.DERIVE_MONTH) as month_step:
            if not parse_step.ended:
                raise ValueError(f"No parsed date in {config.time_column!r}")
            if config.day_column:
                rows = cleansing.with_day(rows, config.time_column, config.day_column)
            rows = cleansing.with_month(rows, config.time_column, config.month_column)
            month_step.rows, month_step.width = parse_step.rows, len(rows.columns)
        with self._step(
            steps.WRITE, steps.ON_STORAGE, tolerate_failure=True
        ) as write_step:
            if not month_step.ended:
                raise ValueError(f"No month in {config.month_column!r} to publish by")
            write_step.rows = self.rows_written = self._write(rows)
            write_step.width = len(rows.columns)
        if parse_step.ended and parse_step.rows is None:
            parse_step.rows = month_step.rows = self._final_count(rows)

    def _write(self, rows: DataFrame) -> int:
        config = self._config
        storage = Storage(self._spark)
        for protected_path in filter(
            None, (config.raw_data_path, config.audit.warehouse_location)
        ):
            if storage.contains(config.cleansed_data_path, protected_path):
                raise ValueError(
                    f"Replacing {config.cleansed_data_path} would remove {protected_path}"
                )
        # Fail fast on an unwritable path. Spark would only detect it after the full shuffle.
        storage.make_folder(config.cleansed_data_path)
        output = self._output.for_placed_rows() if self._placement else self._output
        if config.keep_other_months:
            return output.replace_partitions(rows)
        return output.replace(rows, self._trail.run_id)

    def _final_count(self, rows: DataFrame) -> int | None:
        """Return the written row count, or a best-effort recount if the write failed."""
        if self.rows_written is None:
            with suppress(Exception):
                if self._with_repeats is None:
                    return rows.count()
                return quality.count_distinct_rows(self._data(self._with_repeats))
        return self.rows_written
