"""Write-ahead journal for safely overwriting stored rows with rows derived from them.

Spark's overwrite deletes old files before the new ones are in place, so a crash in between would
lose data permanently. The journal keeps a complete copy of the new rows until the overwrite
succeeds, so that a later run can replay it from that copy.
"""

import json
from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from loadledger.session import MAX_SPLIT_BYTES, read_in_splits
from loadledger.sources.files import Storage, join_path, literal_path

Change = Callable[[DataFrame, Any], None]

_ROWS_FOLDER = "rows"
_DRAFT_FILE = "draft.json"
_PENDING_FILE = "pending.json"
_DONE_FILE = "done.json"
_PARQUET_OPTIONS = {"compression": "zstd", "parquet.block.size": MAX_SPLIT_BYTES}


class Journal:
    """A folder-backed journal of in-progress changes. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._storage = Storage(spark)
        self._folder = folder

    def apply(self, apply_change: Change, df: DataFrame, metadata: Any = None) -> None:
        """Stage ``df`` with small JSON ``metadata``, then call ``apply_change`` on the copy."""
        with self._storage.staging_folder(self._folder) as entry_path:
            df.write.options(**_PARQUET_OPTIONS).parquet(
                join_path(entry_path, _ROWS_FOLDER)
            )
            self._storage.write_text(
                join_path(entry_path, _DRAFT_FILE), json.dumps(metadata)
            )
            self._advance(entry_path, _DRAFT_FILE, _PENDING_FILE)
            apply_change(self._saved_rows(entry_path), metadata)
            self._advance(entry_path, _PENDING_FILE, _DONE_FILE)

    def recover(self, apply_change: Change) -> None:
        """Replay pending entries from previous runs through ``apply_change``.

        Replayed entries are marked as done and left in place for manual cleanup.
        """
        for name in self._storage.names_in(self._folder):
            entry_path = join_path(self._folder, name)
            if self._storage.exists(join_path(entry_path, _PENDING_FILE)):
                metadata = json.loads(
                    self._storage.read_text(join_path(entry_path, _PENDING_FILE))
                )
                apply_change(self._saved_rows(entry_path), metadata)
                self._advance(entry_path, _PENDING_FILE, _DONE_FILE)

    def _saved_rows(self, entry_path: str) -> DataFrame:
        path = literal_path(join_path(entry_path, _ROWS_FOLDER))
        return read_in_splits(self._spark, lambda reader: reader.parquet(path))

    def _advance(self, entry_path: str, state: str, next_state: str) -> None:
        self._storage.move(
            join_path(entry_path, state), join_path(entry_path, next_state)
        )
