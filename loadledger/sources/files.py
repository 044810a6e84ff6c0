"""File system operations that Spark's readers and writers don't provide.

They use the Hadoop FileSystem API, so they work on any storage the session can read and write.
"""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def join_path(base: str, *parts: str) -> str:
    """Join path segments with single slashes, preserving any scheme in ``base``."""
    return "/".join(
        [base.rstrip("/"), *(part.strip("/") for part in parts if part.strip("/"))]
    )


def safe_join_path(base: str, relative_path: str) -> str:
    """Join an untrusted path with :func:`join_path`, rejecting traversal outside ``base``."""
    if ".." in relative_path.split("/"):
        raise ValueError(f"{relative_path!r} leads out of its folder")
    return join_path(base, relative_path)


def literal_path(path: str) -> str:
    """Escape glob characters so that Spark's readers treat ``path`` literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class Storage:
    """File system client that uses the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()

    def _locate(self, path: str):
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._settings), hadoop_path

    def qualified(self, path: str) -> str:
        """Return the fully qualified ``path``, including its scheme."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def uri(self, path: str) -> str:
        """Return ``path`` as a percent-encoded URI, the form Spark reports for input files."""
        return self._path(self.qualified(path)).toUri().toString()

    def contains(self, parent: str, child: str) -> bool:
        """Return whether ``child`` equals ``parent`` or is nested under it."""
        return (self.qualified(child) + "/").startswith(
            self.qualified(parent).rstrip("/") + "/"
        )

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists at ``path``."""
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def names_in(self, folder: str) -> list[str]:
        """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
        fs, hadoop_path = self._locate(folder)
        if not fs.exists(hadoop_path):
            return []
        return sorted(
            status.getPath().getName() for status in fs.listStatus(hadoop_path)
        )

    def part_files(self, folder: str) -> list[str]:
        """Return the paths of the data files that Spark wrote to ``folder``."""
        return [
            join_path(folder, name)
            for name in self.names_in(folder)
            if name[0] not in "_."
        ]

    def make_folder(self, folder: str) -> None:
        """Create ``folder`` and its parents if they do not exist."""
        fs, hadoop_path = self._locate(folder)
        if not fs.mkdirs(hadoop_path):
            raise OSError(f"Could not create {folder}")

    def move(self, source: str, target: str) -> None:
        """Move ``source`` to ``target``, which must not already exist."""
        fs, hadoop_path = self._locate(target)
        if fs.exists(hadoop_path):
            raise FileExistsError(target)
        fs.mkdirs(hadoop_path.getParent())
        if not fs.rename(self._path(source), hadoop_path):
            raise OSError(f"Could not move {source} to {target}")

    def write_text(self, path: str, text: str) -> None:
        """Write a small text file, which must not already exist."""
        fs, hadoop_path = self._locate(path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def read_text(self, path: str) -> str:
        """Return the contents of a small text file."""
        fs, hadoop_path = self._locate(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    @contextmanager
    def staging_folder(self, parent: str) -> Iterator[str]:
        """Yield a new staging path in ``parent``, ignored by Spark readers and deleted on success.

        It is kept on failure because it may hold the only copy of rows that were being moved.
        """
        folder = join_path(parent, f"_staging-{uuid.uuid4().hex}")
        yield folder
        fs, hadoop_path = self._locate(folder)
        fs.delete(hadoop_path, True)
