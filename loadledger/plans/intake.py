"""Incremental ingestion of a feed's new files, with a ledger that tracks each file's status."""

from collections.abc import Iterator, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    col,
    concat,
    count,
    lit,
    size,
    when,
)

from loadledger import steps
from loadledger.config import LoadConfig
from loadledger.orders import STANDARD_HEADER
from loadledger.plans.feed import Feed, find_missing_columns_per_file
from loadledger.plans.trail import AuditTrail
from loadledger.scratch import checkpoint
from loadledger.sources.csv_folder import FILE_NAME_COLUMN, CsvFolder
from loadledger.sources.dataset import PartitionedDataset
from loadledger.sources.files import Storage, join_path
from loadledger.sources.journal import Journal

INGEST_STEP = "take in files"
REJECTED_FILE_PREFIX = "Rejected file: "

_LEDGER_SCHEMA = (
    "file_name string, status string, missing_names string, rows_read bigint, rows_added bigint, "
    "run_no int, run_group string"
)
_RUNS_PER_FOLDER = 1_000
_SOURCE_FILE_COLUMN = "_intake_file"


class FileIntake:
    """Appends new rows from unprocessed files to a feed's dataset, recording each file in a ledger.

    A file is rejected if its header lacks an expected column or the date column. From the other
    files, the columns in ``names`` are read by exact match. Files are processed in name order, in
    batches of ``files_per_batch``.
    """

    def __init__(
        self,
        spark: SparkSession,
        config: LoadConfig,
        ledger_path: str,
        names: Sequence[str] = STANDARD_HEADER,
        files_per_batch: int = 10_000,
    ):
        self._storage = Storage(spark)
        self._config = config
        self._feed = Feed(
            spark,
            replace(
                config, lineage_column=config.lineage_column or _SOURCE_FILE_COLUMN
            ),
        )
        self._names = names
        self._files_per_batch = files_per_batch
        self._ledger = PartitionedDataset(
            spark, ledger_path, "run_group", _LEDGER_SCHEMA
        )
        self._journal = Journal(spark, join_path(ledger_path, "_pending"))

    def ledger(self) -> DataFrame:
        """Return each processed file with its run number, status, and rows read and added."""
        entries_df = self._ledger.read()
        return entries_df.select(
            FILE_NAME_COLUMN,
            "run_no",
            "status",
            "missing_names",
            "rows_read",
            "rows_added",
        )

    def run(self, run_no: int | None = None) -> int:
        """Ingest the files not yet in the ledger and return the number of rows added.

        ``run_no`` defaults to the ledger's latest plus one. A batch's entries are journaled before
        its rows are written, so a rerun after an interruption completes both without duplicates.
        """
        trail = AuditTrail(self._feed.log, self._config.process_name)
        with trail, trail.step(INGEST_STEP, steps.ON_STORAGE) as step:
            step.rows, step.width = 0, len(self._names) + 2

            def commit(entries_df: DataFrame, new_df: DataFrame | None) -> None:
                if new_df is not None:
                    step.rows += self._feed.dataset.append(
                        new_df.drop(_SOURCE_FILE_COLUMN)
                    )
                entries_df = checkpoint(
                    entries_df.join(self.ledger(), FILE_NAME_COLUMN, "left_anti")
                )
                message = concat(lit(REJECTED_FILE_PREFIX), FILE_NAME_COLUMN).alias(
                    "error_message"
                )
                rejected_df = entries_df.filter("status = 'rejected'").select(message)
                trail.report_each(INGEST_STEP, steps.ON_STORAGE, rejected_df)
                self._ledger.append(entries_df)

            self._journal.recover(
                lambda saved_df, _: commit(saved_df, self._new_rows(saved_df))
            )
            run_no = run_no or (self.ledger().agg(F.max("run_no")).first()[0] or 0) + 1
            for batch in self._unseen_batches():
                status_df = checkpoint(self._verdicts(batch))
                new_df = self._new_rows(status_df)
                entries_df = self._entries(batch, status_df, new_df, run_no)
                self._journal.apply(
                    lambda saved_df, _: commit(saved_df, new_df), entries_df
                )
        return step.rows

    def _unseen_batches(self) -> Iterator[CsvFolder]:
        if not self._storage.exists(self._config.raw_data_path):
            return
        files, cursor = self._feed.files(), ""
        unprocessed_df = checkpoint(
            files.file_names().join(self.ledger(), FILE_NAME_COLUMN, "left_anti")
        )
        sorted_df = unprocessed_df.orderBy(FILE_NAME_COLUMN)
        while rows := sorted_df.filter(col(FILE_NAME_COLUMN) > cursor).take(
            self._files_per_batch
        ):
            yield files.only([name for (name,) in rows])
            (cursor,) = rows[-1]

    def _verdicts(self, batch: CsvFolder) -> DataFrame:
        is_valid = (size("missing") == 0) & array_contains(
            "header", self._config.date_column
        )
        return find_missing_columns_per_file(
            batch, self._config.expected_columns
        ).select(
            FILE_NAME_COLUMN,
            when(is_valid, "loaded").otherwise("rejected").alias("status"),
            array_join("missing", steps.NAME_SEPARATOR).alias("missing_names"),
        )

    def _new_rows(self, status_df: DataFrame) -> DataFrame | None:
        valid_files = [
            row[FILE_NAME_COLUMN]
            for row in status_df.filter("status = 'loaded'").collect()
        ]
        if not valid_files:
            return None
        source_df = self._feed.rows_in(
            self._feed.files().only(valid_files), self._names
        )
        return checkpoint(self._feed.unpublished(source_df))

    def _entries(
        self,
        batch: CsvFolder,
        status_df: DataFrame,
        new_df: DataFrame | None,
        run_no: int,
    ) -> DataFrame:
        read_df = batch.read(["first_field"], FILE_NAME_COLUMN).select(FILE_NAME_COLUMN)
        lineage_col = self._feed.config.lineage_column
        added_df = read_df.limit(0) if new_df is None else new_df.select(lineage_col)
        for name, df in {
            "rows_read": read_df,
            "rows_added": added_df.toDF(FILE_NAME_COLUMN),
        }.items():
            counts_df = df.groupBy(FILE_NAME_COLUMN).agg(count("*").alias(name))
            status_df = status_df.join(counts_df, FILE_NAME_COLUMN, "left").fillna(
                0, name
            )
        run_cols = {
            "run_no": lit(run_no),
            "run_group": lit(str(run_no // _RUNS_PER_FOLDER)),
        }
        return status_df.withColumns(run_cols)
