"""Queries that read and validate the stored CSV files from the other sales channels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from loadledger.config import LoadConfig
from loadledger.orders import MONTH_COLUMN, ORDER_COLUMNS, ORDER_TIME_COLUMN
from loadledger.plans.publishing import publish_by_header_name
from loadledger.queries import sql_parts as sql
from loadledger.queries.sandbox import OUTPUT_FOLDER, Sandbox
from loadledger.reports import raw_files
from loadledger.sources.csv_export import restore_files
from loadledger.sources.csv_folder import CsvFolder
from loadledger.sources.files import Storage
from loadledger.sources.tables import read_table


def _restore_csv_folder(sandbox: Sandbox, data_dir: str, folder: str) -> CsvFolder:
    """Restore ``folder`` into the sandbox, including unrelated files and subfolders."""
    lines_df = read_table(sandbox.spark, data_dir, "csv_lines")
    Storage(sandbox.spark).make_folder(sandbox.path(folder))
    restore_files(lines_df.filter(col("folder").startswith(folder)), sandbox.root)
    return CsvFolder(sandbox.spark, sandbox.path(folder))


def csv_folder_scan(
    spark: SparkSession, data_dir: str, folder: str = "raw/webshop/"
) -> DataFrame:
    """Read the data rows of a folder's CSV files as strings, with their source file names."""
    csv_folder = _restore_csv_folder(Sandbox(spark), data_dir, folder)
    return csv_folder.read(ORDER_COLUMNS, "source_file").select(
        "source_file", *ORDER_COLUMNS
    )


CSV_FOLDER_SCAN_SQL = f"""
    SELECT file_name AS source_file,
           nullif(fields[1], '') AS order_id, nullif(fields[2], '') AS product,
           nullif(fields[3], '') AS quantity_ordered, nullif(fields[4], '') AS price_each,
           nullif(fields[5], '') AS order_date, nullif(fields[6], '') AS purchase_address
    FROM {sql.CSV_LINES} WHERE folder = 'raw/webshop/' AND NOT is_header"""


def traced_orders_job(
    spark: SparkSession, data_dir: str, folder: str = "raw/webshop/"
) -> DataFrame:
    """Load a folder with lineage enabled, tagging each published row with its first source file."""
    sandbox = Sandbox(spark)
    _restore_csv_folder(sandbox, data_dir, folder)
    sandbox.load(
        sandbox.confine(LoadConfig(folder, OUTPUT_FOLDER, lineage_column="source_file"))
    )
    published_df = sandbox.orders("source_file string").read()
    return published_df.select(*ORDER_COLUMNS, "source_file", MONTH_COLUMN)


TRACED_ORDERS_JOB_SQL = f"""
    SELECT {sql.SIX}, min(source_file) AS source_file, {sql.ORDER_MONTH} AS report_month
    FROM ({CSV_FOLDER_SCAN_SQL}) GROUP BY {sql.SIX}"""


def load_by_header_name(
    spark: SparkSession, data_dir: str, folder: str = "raw/reseller/"
) -> DataFrame:
    """Publish CSV files with differing headers, mapping columns by name, and return the rows."""
    sandbox = Sandbox(spark)
    publish_by_header_name(
        sandbox.orders(), _restore_csv_folder(sandbox, data_dir, folder)
    )
    return sandbox.orders().read().drop(ORDER_TIME_COLUMN)


LOAD_BY_HEADER_NAME_SQL = f"""
    SELECT *, {sql.ORDER_MONTH} AS report_month
    FROM (SELECT DISTINCT cells[1] AS order_id, cells[2] AS product, cells[3] AS quantity_ordered,
                 cells[4] AS price_each, cells[5] AS order_date, cells[6] AS purchase_address
          FROM (SELECT list_transform({sql.HEADER}, lambda wanted:
                           nullif(fields[list_position(names, lower(wanted))], '')) AS cells
                FROM (SELECT fields, list_transform(header, lambda n: lower(trim(n, ' '))) AS names
                      FROM {sql.CSV_LINES} WHERE folder = 'raw/reseller/' AND NOT is_header)))"""


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each stored CSV file's header with the expected header."""
    return raw_files.header_drift(read_table(spark, data_dir, "csv_lines"))


HEADER_DRIFT_SQL = f"""
    SELECT folder, file_name, len(header)::INTEGER AS column_count,
           coalesce(array_to_string(
               list_filter({sql.HEADER}, lambda n: NOT list_contains(header, n)), '|'), '')
               AS missing_names,
           coalesce(array_to_string(
               list_filter(header, lambda n: NOT list_contains({sql.HEADER}, n)), '|'), '')
               AS extra_names,
           len(list_filter({sql.HEADER}, lambda n, i: list_position(header, n) <> i))::INTEGER
               AS misplaced_count
    FROM {sql.CSV_LINES} WHERE is_header"""


def malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored CSV lines that a load would silently pad, truncate or misread as data."""
    return raw_files.malformed_lines(read_table(spark, data_dir, "csv_lines"))


MALFORMED_LINES_SQL = f"""
    SELECT folder, file_name, line_no,
           CASE WHEN len(fields) < len(header) THEN 'short'
                WHEN len(fields) > len(header) THEN 'long'
                WHEN fields = header THEN 'repeated_header' END AS fault,
           len(fields)::INTEGER AS field_count, len(header)::INTEGER AS header_count
    FROM {sql.CSV_LINES} WHERE NOT is_header AND fault IS NOT NULL"""
