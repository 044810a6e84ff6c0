"""Export stored deliveries back to files so that they can be reloaded."""

from collections.abc import Iterator
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, lit

from loadledger.session import map_concurrently
from loadledger.sources.files import Storage, join_path, safe_join_path

_FAST_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}


def export_csv(
    df: DataFrame, output_dir: str, rows_per_file: int = 0, *, gzip: bool = False
) -> None:
    """Write ``df`` to a new directory as CSV files with headers, without trimming whitespace.

    ``rows_per_file`` caps the rows in each file; 0 writes one file per task. With ``gzip``, files
    are compressed and end in ``.csv.gz``.
    """
    df.write.options(
        header=True,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        maxRecordsPerFile=rows_per_file,
        **(_FAST_GZIP_OPTIONS if gzip else {}),
    ).csv(output_dir)


def restore_files(lines: DataFrame, root: str) -> None:
    """Rebuild files under ``root`` from their lines, preserving file names and line order.

    ``lines`` has the columns ``folder``, ``file_name``, ``line_no`` and ``line_text``. Executors
    write each file as a single stream; the driver then only renames the part files.
    """
    storage = Storage(lines.sparkSession)

    def rename_part_file(entry: tuple[str, str]) -> None:
        target_path, partition_dir = entry
        (part_file,) = storage.part_files(partition_dir)
        storage.move(part_file, safe_join_path(root, target_path))

    with storage.staging_folder(root) as staging_dir:
        (
            lines.withColumn("folder", concat(lit("/"), "folder"))
            .repartition("folder", "file_name")
            .sortWithinPartitions("folder", "file_name", "line_no")
            .select("folder", "file_name", "line_text")
            .write.option("maxRecordsPerFile", 0)
            .partitionBy("folder", "file_name")
            .text(staging_dir)
        )
        staged_files = [
            (folder + file_name, file_partition)
            for folder, folder_partition in _list_partitions(storage, staging_dir)
            for file_name, file_partition in _list_partitions(storage, folder_partition)
        ]
        map_concurrently(lines.sparkSession, rename_part_file, staged_files)


def _list_partitions(storage: Storage, parent: str) -> Iterator[tuple[str, str]]:
    for name in storage.names_in(parent):
        if "=" in name:
            yield unquote(name.partition("=")[2]), join_path(parent, name)
