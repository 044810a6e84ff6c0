"""Helpers for building test inputs and comparing results."""

import math
from collections import Counter
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loadledger.operators.joins import BROADCAST_LIMIT_SETTING
from loadledger.orders import ORDER_COLUMNS, STANDARD_HEADER
from loadledger.sources.audit_log import ERROR_LOG_SCHEMA

HEADER_LINE = ",".join(STANDARD_HEADER)
ERROR_SCHEMA = ERROR_LOG_SCHEMA.replace("timestamp", "log_timestamp")
FEED_SCHEMA = (
    "".join(f"{name} string, " for name in ORDER_COLUMNS)
    + "source_file string, arrived_at timestamp_ntz"
)

# Disable partition coalescing and broadcast joins so small tables run like large ones.
MULTI_PARTITION_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    BROADCAST_LIMIT_SETTING: "-1",
}


def create_df(spark, rows, schema):
    """Create a DataFrame from tuples and a DDL schema string."""
    schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(schema)
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema), schema)


def line(order_id="1", date="01/15/24 10:00", **changes):
    """Build an order feed row from valid defaults, overridden by ``changes``."""
    defaults = {
        "order_id": order_id,
        "product": "Desk Lamp",
        "quantity_ordered": "1",
        "price_each": "11.95",
        "order_date": date,
        "purchase_address": "1 Oak St, Springfield",
        "source_file": "a.csv",
        "arrived_at": datetime(2024, 6, 1),
    }
    assert changes.keys() <= defaults.keys()
    return tuple((defaults | changes).values())


def feed(spark, *rows):
    """Create an order feed DataFrame from :func:`line` rows."""
    return create_df(spark, rows, FEED_SCHEMA)


def write_files(directory, files):
    """Write the ``{name: lines}`` mapping as text files and return the directory path."""
    Path(directory).mkdir(parents=True, exist_ok=True)
    for name, lines in files.items():
        path = Path(directory, name)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text("".join(f"{text}\n" for text in lines), encoding="utf-8")
    return str(directory)


def list_data_files(dataset_dir):
    """Return the Parquet file paths in a dataset's partitions, relative to ``dataset_dir``."""
    return {
        str(path.relative_to(dataset_dir))
        for path in Path(dataset_dir).glob("*=*/*.parquet")
    }


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _to_hashable(value):
    if isinstance(value, datetime):
        return value.replace(tzinfo=None)
    return tuple(value) if isinstance(value, list) else value


def _to_tuples(table):
    return [
        tuple(map(_to_hashable, row))
        for row in zip(*(c.to_pylist() for c in table.columns))
    ]


def collect_rows(df):
    """Collect rows as tuples, preserving order and converting timestamps to naive UTC."""
    return _to_tuples(df.toArrow())


def collect_multiset(df):
    return Counter(collect_rows(df))


def _sort_key(row):
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        f"{value:.6e}" for value in row if isinstance(value, float)
    ]


def _values_equal(left, right):
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def _get_schema_fields(table):
    def format_type(data_type):
        if pa.types.is_list(data_type):
            return f"list of {data_type.value_type}"
        return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)

    return [(field.name, format_type(field.type)) for field in table.schema]


def run_sql(query, data_dir):
    """Run a DuckDB query against the Parquet tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return connection.sql(query).to_arrow_table()


def collect_sql_rows(query, data_dir):
    return _to_tuples(run_sql(query, data_dir))


def assert_matches_sql(df, query, data_dir):
    """Assert that ``df`` has the query's column names, types and rows, ignoring row order."""
    actual = df.toArrow()
    expected = run_sql(query, data_dir)
    assert _get_schema_fields(actual) == _get_schema_fields(expected), (
        _get_schema_fields(actual),
        _get_schema_fields(expected),
    )
    actual_rows = Counter(_to_tuples(actual))
    expected_rows = Counter(_to_tuples(expected))
    unexpected = sorted((actual_rows - expected_rows).elements(), key=_sort_key)
    missing = sorted((expected_rows - actual_rows).elements(), key=_sort_key)
    assert len(unexpected) == len(
        missing
    ), f"surplus: {unexpected[:3]}, missing: {missing[:3]}"
    for left, right in zip(unexpected, missing):
        assert all(map(_values_equal, left, right)), f"got {left}, expected {right}"


def bytes_read(spark):
    """Return the cumulative number of bytes the session has read from local files."""
    file_system = spark.sparkContext._jvm.org.apache.hadoop.fs.FileSystem
    return file_system.getGlobalStorageStatistics().get("file").getLong("bytesRead")
