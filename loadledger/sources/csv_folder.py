"""Read a folder of CSV files as string columns.

Only top-level files that end in ``.csv`` and do not start with ``_`` or a dot are read. Empty and
space-only lines are skipped, and the first remaining line of each file is its header. Empty fields
become null, short rows are padded, long rows are truncated, and values are never trimmed or cast.

Spark's CSV source would also skip tab-only lines and fail on very wide lines. Files are therefore
scanned as text, with large files split across tasks, and each line is parsed independently.
"""

from collections.abc import Mapping, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    concat,
    get,
    inline,
    lit,
    monotonically_increasing_id,
    octet_length,
    replace,
    substring_index,
    transform,
    trim,
    url_decode,
)
from pyspark.sql.types import StringType, StructField, StructType

from loadledger.functions.columns import column, normalize_name
from loadledger.functions.csv_text import (
    is_blank,
    parse_line,
    parsed_text,
    split_fields,
)
from loadledger.functions.text import ascii_lower
from loadledger.functions.times import to_utc_ntz
from loadledger.operators.joins import broadcast_if_small
from loadledger.orders import ORDER_COLUMNS, STANDARD_HEADER
from loadledger.session import bind_to_session, clone_session
from loadledger.sources.files import Storage, join_path, literal_path

FILE_NAME_COLUMN = "file_name"

# Recursive lookup disables partition discovery, which would treat a subfolder like ``year=2023`` as
# a partition and ignore the top-level files. Nested files are pruned before they are read.
_LISTING_OPTIONS = {"recursiveFileLookup": "true"}
_MIN_SPLIT_BYTES = 4 << 20
_FILE_STATUS_SCHEMA = (
    "path string, modificationTime timestamp_ltz, length long, content binary"
)


def _build_string_schema(column_names: Sequence[str]) -> StructType:
    return StructType([StructField(name, StringType()) for name in column_names])


def _decode_file_name(encoded_name: Column | str) -> Column:
    """Decode a URI-encoded file name, treating ``+`` as a literal character."""
    return url_decode(replace(encoded_name, lit("+"), lit("%2B")))


class CsvFolder:
    """Reader for the CSV files in a folder, or only ``file_names``, as listed on the first read.

    ``options`` define a custom CSV dialect, which is read with Spark's CSV source and its parsing
    rules. ``suffix`` selects a different file extension. Compressed files such as ``.csv.gz`` are
    decompressed on read, each by a single task.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        options: Mapping[str, str] | None = None,
        file_names: Sequence[str] | None = None,
        suffix: str = ".csv",
    ):
        self._spark = spark
        self._path = path
        self._options = dict(options or {})
        self._suffix = suffix
        self._choice = _LISTING_OPTIONS | {
            "pathGlobFilter": f"[!_.]*{literal_path(suffix)}"
        }
        self._storage = Storage(spark)
        self._uri = self._storage.uri(path).rstrip("/")
        self._roots = (
            [path] if file_names is None else [join_path(path, n) for n in file_names]
        )

    def only(self, file_names: Sequence[str]) -> "CsvFolder":
        """Return a reader that lists and opens only ``file_names``, which must not be empty."""
        return CsvFolder(
            self._spark, self._path, self._options, file_names, self._suffix
        )

    def file_names(self) -> DataFrame:
        """Return each ``file_name`` without opening files or collecting the listing."""
        return self._listing.select(FILE_NAME_COLUMN)

    def landing_files(self, files_per_batch: int) -> DataFrame:
        """Return a streaming DataFrame with the ``file_name`` of each newly arrived file."""
        reader = self._spark.readStream.format("binaryFile").schema(_FILE_STATUS_SCHEMA)
        (folder,) = self._existing_roots()
        files_df = reader.options(
            **self._choice, maxFilesPerTrigger=files_per_batch
        ).load(folder)
        return self._own_files(files_df).select(
            _decode_file_name("_metadata.file_name").alias(FILE_NAME_COLUMN)
        )

    def header(self) -> list[str]:
        """Return the column names from the first file, in name order, that has a header."""
        sorted_files_df = self.file_names().orderBy(FILE_NAME_COLUMN)
        file_name = ""
        while next_row := sorted_files_df.filter(
            col(FILE_NAME_COLUMN) > file_name
        ).first():
            (file_name,) = next_row
            if column_names := self._header_of(
                literal_path(join_path(self._path, file_name))
            ):
                return column_names
        raise FileNotFoundError(f"No CSV file with a header in {self._path}")

    @cached_property
    def file_headers(self) -> DataFrame:
        """The ``file_name`` and ``header`` array of each file that has a header.

        With a custom dialect, all files are assumed to share the first header, validated on read.
        """
        if self._options:
            return broadcast_if_small(
                self._listing.withColumn("header", lit(self.header()))
            )
        header_lines_df = self._lines().filter("is_header")
        headers_df = header_lines_df.select(
            "file", split_fields(col("line")).alias("header")
        )
        return broadcast_if_small(
            headers_df.withColumn(FILE_NAME_COLUMN, _decode_file_name("file"))
        )

    def read(
        self,
        column_names: Sequence[str] | None = None,
        lineage_column: str | None = None,
    ) -> DataFrame:
        """Read all files, mapping fields by position to ``column_names`` (default: :meth:`header`).

        If ``lineage_column`` is set, it holds the source file name of each row.
        """
        column_names = column_names or self.header()
        values = [col("fields")[i] for i in range(len(column_names))]
        return _as_table(
            self._fields(column_names), column_names, values, lineage_column
        )

    def read_by_name(
        self,
        column_names: Sequence[str],
        lineage_column: str | None = None,
        *,
        arrival_column: str | None = None,
        exact: bool = False,
    ) -> DataFrame:
        """Read ``column_names``, resolving them against each file's header.

        Unless ``exact`` is set, matching ignores ASCII case and surrounding spaces. The first match
        is used, and missing columns are null. Rows are parsed in a single scan regardless of the
        number of header layouts. ``arrival_column`` holds the source file's modification time.
        """

        def normalize_names(names: Column) -> Column:
            return (
                names
                if exact
                else transform(names, lambda name: ascii_lower(trim(name)))
            )

        header = normalize_names(col("header"))
        positions = transform(
            normalize_names(lit(list(column_names))),
            lambda n: array_position(header, n),
        )
        layouts_df = self.file_headers.select(
            "file", positions.cast("array<int>").alias("places")
        )
        if self._options:
            df = self._fields(self.header(), enforceSchema="false")
        else:
            num_fields = layouts_df.agg(F.max(array_max("places"))).first()[0] or 1
            df = self._fields([f"field_{i}" for i in range(num_fields)])
        values = [get("fields", col("places")[i] - 1) for i in range(len(column_names))]
        return _as_table(
            df.join(layouts_df, "file"),
            column_names,
            values,
            lineage_column,
            arrival_column,
        )

    def _header_of(self, file_path: str) -> list[str]:
        """Return a file's column names, suffixing empty or duplicate names with their index."""
        if self._options:
            return (
                self._spark.read.options(**{"header": "true"} | self._options)
                .csv(file_path)
                .columns
            )
        lines_df = self._spark.read.text(file_path).filter(~is_blank(col("value")))
        (column_names,) = lines_df.select(split_fields(col("value"))).first() or ([],)
        normalized_names = [normalize_name(self._spark, name) for name in column_names]
        return [
            (
                name
                if name and normalized_names.index(normalized) == i
                else f"{name or '_c'}{i}"
            )
            for i, (name, normalized) in enumerate(zip(column_names, normalized_names))
        ]

    def _existing_roots(self) -> list[str]:
        if not self._storage.exists(self._path):
            raise FileNotFoundError(f"No folder at {self._path}")
        return list(map(literal_path, self._roots))

    @cached_property
    def _scan(self) -> DataFrame:
        """The text scan of the files, reused so that they are listed only once.

        Files are split as Spark would split them, but the open cost is set to the split size so
        that no task reads two splits. Spark reads these settings only when it plans the scan.
        """
        session = clone_session(self._spark)
        scan_df = session.read.options(**self._choice).text(self._existing_roots())
        sql_conf = session._jsparkSession.sessionState().conf()
        total_bytes = int(
            scan_df._jdf.queryExecution().analyzed().stats().sizeInBytes()
        )
        bytes_per_core = total_bytes // self._spark.sparkContext.defaultParallelism
        split_bytes = min(
            sql_conf.filesMaxPartitionBytes(), max(bytes_per_core, _MIN_SPLIT_BYTES)
        )
        for setting in ("maxPartitionBytes", "openCostInBytes"):
            session.conf.set(f"spark.sql.files.{setting}", split_bytes)
        session.conf.set("spark.sql.files.maxPartitionNum", 2**31 - 1)
        return scan_df

    @cached_property
    def _listing(self) -> DataFrame:
        jvm = self._spark.sparkContext._jvm
        uris = self._spark._jsparkSession.createDataset(
            jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
                self._scan._jdf.inputFiles()
            ),
            jvm.org.apache.spark.sql.Encoders.STRING(),
        )
        uri = replace("value", lit(":///"), lit(":/"))
        return (
            DataFrame(uris.toDF(), self._spark)
            .withColumn("file", substring_index("value", "/", -1))
            .filter(uri == concat(lit(f"{self._uri}/"), "file"))
            .select("file", _decode_file_name("file").alias(FILE_NAME_COLUMN))
        )

    def _own_files(self, scan_df: DataFrame) -> DataFrame:
        """Filter out files in subfolders. The predicate runs per row, so it is kept cheap."""
        prefix_length = octet_length("_metadata.file_path") - octet_length(
            "_metadata.file_name"
        )
        return scan_df.filter(prefix_length == len(f"{self._uri}/".encode()))

    def _lines(self) -> DataFrame:
        """Return non-blank lines, flagging the first in each file's first split as the header."""
        is_first = monotonically_increasing_id() % (1 << 33) == 0
        lines_df = self._own_files(self._scan).filter(~is_blank(col("value")))
        flagged_df = lines_df.select(
            *_file_metadata_columns(),
            col("value").alias("line"),
            (is_first & (col("_metadata.file_block_start") == 0)).alias("is_header"),
        )
        return bind_to_session(self._spark, flagged_df)

    def _fields(self, column_names: Sequence[str], **default_options: str) -> DataFrame:
        """Return each data line's file metadata and a ``fields`` array with one item per column."""
        if self._options:
            options = (
                {"header": "true"} | default_options | self._options | self._choice
            )
            reader = self._spark.read.schema(
                _build_string_schema(column_names)
            ).options(**options)
            df = self._own_files(reader.csv(self._existing_roots()))
            return df.select(
                *_file_metadata_columns(),
                array(*map(column, column_names)).alias("fields"),
            )
        field_names = [f"field_{i}" for i in range(len(column_names))]
        parsed = parse_line(col("line"), field_names)
        # Use a generator so that filters on individual columns do not each re-parse the line.
        df = self._lines().filter("not is_header").select("*", inline(array(parsed)))
        return df.select(
            "file", "changed_at", array(*map(parsed_text, field_names)).alias("fields")
        )


def _file_metadata_columns() -> list[Column]:
    return [
        col("_metadata.file_name").alias("file"),
        col("_metadata.file_modification_time").alias("changed_at"),
    ]


def _as_table(
    df: DataFrame,
    column_names: Sequence[str],
    values: Sequence[Column],
    lineage_column: str | None,
    arrival_column: str | None = None,
) -> DataFrame:
    metadata_columns = [
        (lineage_column, _decode_file_name("file")),
        (arrival_column, to_utc_ntz(col("changed_at"))),
    ]
    output_columns = [
        *zip(column_names, values),
        *((name, value) for name, value in metadata_columns if name),
    ]
    if lineage_column in column_names:
        raise ValueError(f"The files have a column {lineage_column!r} of their own")
    return df.select(*(value.alias(name) for name, value in output_columns))


def order_feed(csv_folder: CsvFolder) -> DataFrame:
    """Read order files into the schema expected by reports and reloads.

    The result has the six order columns, resolved against each file's header, plus ``source_file``
    and that file's modification time as ``arrived_at``.
    """
    df = csv_folder.read_by_name(
        STANDARD_HEADER, "source_file", arrival_column="arrived_at", exact=True
    )
    return df.toDF(*ORDER_COLUMNS, "source_file", "arrived_at")
