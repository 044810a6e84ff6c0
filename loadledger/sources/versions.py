"""Versioned folder replacement: failed writes have no effect and completed ones can be rolled back.

New data is staged next to the folder and swapped in with two renames. Previous versions are kept
in a hidden sibling folder, with one entry per replacement. Nothing is deleted, so configure a
retention policy for that folder.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from urllib.parse import quote

from pyspark.sql import SparkSession

from loadledger.sources.files import Storage, join_path

_NEW = "new"
_REPLACED = "replaced"
_UNDONE = "undone"
_IS_COMPLETE = "complete"
_IS_WITHDRAWN = "withdrawn"


class VersionHistory:
    """Version history of the folder at ``path``. Concurrent writers are not supported.

    ``spared`` lists subfolders that belong to other datasets and are preserved across swaps.
    """

    def __init__(self, spark: SparkSession, path: str, spared: Sequence[str] = ()):
        self._storage = Storage(spark)
        self._path = self._storage.qualified(path)
        parent, _, name = self._path.rpartition("/")
        self._folder = join_path(parent, f"_{name}.versions")
        self._spared = [
            self._storage.qualified(subfolder).removeprefix(self._path)
            for subfolder in spared
        ]

    @contextmanager
    def replacement(self, label: str) -> Iterator[str]:
        """Yield a staging path whose contents replace the folder if the block succeeds."""
        self.recover()
        self._storage.make_folder(self._path)
        entry_names = self._storage.names_in(self._folder)
        next_version = int(entry_names[-1].partition("-")[0]) + 1 if entry_names else 0
        entry_path = join_path(
            self._folder, f"{next_version:08d}-{quote(label, safe='')}"
        )
        yield join_path(entry_path, _NEW)
        self._storage.write_text(join_path(entry_path, _IS_COMPLETE), "")
        self.recover()

    def undo(self, label: str) -> None:
        """Roll back the replacement identified by ``label``. This operation is idempotent.

        Only the latest active replacement can be rolled back.
        """
        self.recover()
        for entry_path in self._complete_entries():
            is_active = not self._has(entry_path, _IS_WITHDRAWN)
            if entry_path.rpartition("/")[2].partition("-")[2] == quote(label, safe=""):
                if is_active and not self._has(entry_path, _REPLACED):
                    raise FileNotFoundError(
                        f"What {label} replaced is no longer in {self._folder}"
                    )
                if is_active:
                    self._storage.write_text(join_path(entry_path, _IS_WITHDRAWN), "")
                return self.recover()
            if is_active:
                break
        raise ValueError(f"{label} is not the latest full load of {self._path}")

    def recover(self) -> None:
        """Complete any swap that a previous run committed but did not finish."""
        for entry_path in self._complete_entries():
            if not self._has(entry_path, _IS_WITHDRAWN):
                return self._swap(entry_path, _NEW, _REPLACED)
            self._swap(entry_path, _REPLACED, _UNDONE)

    def _complete_entries(self) -> Iterator[str]:
        """Return the paths of committed entries, newest first."""
        entry_names = self._storage.names_in(self._folder)
        entry_paths = (join_path(self._folder, name) for name in reversed(entry_names))
        return (
            entry_path
            for entry_path in entry_paths
            if self._has(entry_path, _IS_COMPLETE)
        )

    def _has(self, folder: str, name: str) -> bool:
        return self._storage.exists(join_path(folder, name))

    def _swap(self, entry_path: str, incoming: str, outgoing: str) -> None:
        if not self._has(entry_path, incoming):
            return
        if not self._has(entry_path, outgoing) and self._storage.exists(self._path):
            for subfolder in sorted(self._spared):
                if self._has(self._path, subfolder):
                    self._storage.move(
                        join_path(self._path, subfolder),
                        join_path(entry_path, incoming, subfolder),
                    )
            self._storage.move(self._path, join_path(entry_path, outgoing))
        self._storage.move(join_path(entry_path, incoming), self._path)
