"""Data quality checks and cleansing steps from the load, run standalone on stored tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from loadledger.operators import cleansing, quality
from loadledger.orders import ORDER_COLUMNS
from loadledger.queries import sql_parts as sql
from loadledger.sources.tables import read_orders, read_table

_TYPED_TABLES = ("lineitem", "orders", "events", "process_logs")


def _read_order_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_orders(spark, data_dir, "order_feed").select(*ORDER_COLUMNS)


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each order column of the feed."""
    return quality.null_profile(_read_order_rows(spark, data_dir))


NULL_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, {position} AS position,
               count(*) - count({name}) AS null_count, count(*) AS row_count
        FROM order_feed""" for position, name in enumerate(ORDER_COLUMNS, start=1)
)


def quality_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the warnings from the null and duplicate checks without writing anything."""
    return quality.findings(_read_order_rows(spark, data_dir))


QUALITY_FINDINGS_SQL = f"""
    SELECT 'check null_columns' AS sub_process_name,
           'Null columns: ' || string_agg(column_name, '|' ORDER BY position) AS error_message
    FROM ({NULL_PROFILE_SQL}) WHERE null_count > 0 HAVING count(*) > 0
    UNION ALL
    SELECT 'check duplicates', 'Duplicate rows found: ' || count(*)
    FROM (SELECT 1 FROM order_feed GROUP BY {sql.FINGERPRINT} HAVING count(*) > 1)
    HAVING count(*) > 0"""


def row_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a fingerprint to each feed row so reported fingerprints can be traced to their rows."""
    return quality.with_fingerprint(_read_order_rows(spark, data_dir))


ROW_FINGERPRINTS_SQL = f"""
    SELECT {sql.SIX}, concat_ws('||', {sql.SIX}) AS row_concat, {sql.FINGERPRINT} AS row_sha256
    FROM order_feed"""


def duplicate_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fingerprints that occur more than once in the feed."""
    return quality.find_duplicate_fingerprints(_read_order_rows(spark, data_dir))


DUPLICATE_FINGERPRINTS_SQL = f"""
    SELECT {sql.FINGERPRINT} AS row_sha256, count(*) AS row_count
    FROM order_feed GROUP BY 1 HAVING count(*) > 1"""


def duplicate_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count feed rows, columns, exact and fingerprint duplicate groups, and redundant rows."""
    return quality.duplicate_summary(_read_order_rows(spark, data_dir))


DUPLICATE_SUMMARY_SQL = f"""
    SELECT (SELECT count(*) FROM order_feed) AS row_count, 6 AS column_count,
           count(*) AS distinct_rows, coalesce(sum(copies - 1), 0)::BIGINT AS surplus_rows,
           count(*) FILTER (copies > 1) AS exact_groups,
           (SELECT count(*) FROM ({DUPLICATE_FINGERPRINTS_SQL})) AS fingerprint_groups
    FROM (SELECT count(*) AS copies FROM order_feed GROUP BY {sql.SIX})"""


def fingerprint_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find distinct feed rows that share a fingerprint and cause false-positive duplicates."""
    return quality.find_fingerprint_collisions(_read_order_rows(spark, data_dir))


FINGERPRINT_COLLISIONS_SQL = f"""
    SELECT *, count(*) OVER (PARTITION BY row_sha256) AS variant_count
    FROM (SELECT {sql.SIX}, {sql.FINGERPRINT} AS row_sha256, count(*) AS copy_count
          FROM order_feed GROUP BY {sql.SIX})
    QUALIFY variant_count > 1"""


def source_file_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the feed, adding each row's first source file, file count and copy count."""
    feed_df = read_orders(spark, data_dir, "order_feed").select(
        *ORDER_COLUMNS, "source_file"
    )
    return cleansing.deduplicate_with_counts(feed_df, "source_file")


SOURCE_FILE_LINEAGE_SQL = f"""
    SELECT {sql.SIX}, min(source_file) AS source_file,
           count(DISTINCT order_feed.source_file) AS file_count, count(*) AS copy_count
    FROM order_feed GROUP BY {sql.SIX}"""


def drop_null_rows(spark: SparkSession, data_dir: str, how: str = "any") -> DataFrame:
    """Drop feed rows where ``"any"`` or ``"all"`` order columns are null, as set by ``how``."""
    return cleansing.drop_null_rows(_read_order_rows(spark, data_dir), how)


DROP_NULL_ROWS_SQL = f"SELECT {sql.SIX} FROM order_feed WHERE {sql.NULL_COUNT} = 0"


def typed_table_checks(
    spark: SparkSession, data_dir: str, tables: tuple[str, ...] = _TYPED_TABLES
) -> DataFrame:
    """Run the shape, null and duplicate checks on tables of any schema."""
    metrics_dfs = (
        quality.compute_quality_metrics(read_table(spark, data_dir, name)).select(
            lit(name).alias("table_name"), "*"
        )
        for name in tables
    )
    return reduce(DataFrame.union, metrics_dfs)


TYPED_TABLE_CHECKS_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, column_name, column_index::INTEGER AS position,
               row_count - filled AS null_count, row_count, duplicate_groups, surplus_rows
        FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM {name})
              ON * INTO NAME column_name VALUE filled)
        JOIN (SELECT * FROM duckdb_columns() WHERE table_name = '{name}') USING (column_name),
             (SELECT coalesce(sum(n), 0)::BIGINT AS row_count,
                     count(*) FILTER (n > 1) AS duplicate_groups,
                     coalesce(sum(n - 1), 0)::BIGINT AS surplus_rows
              FROM (SELECT count(*) AS n FROM {name} AS whole_row GROUP BY whole_row))"""
    for name in _TYPED_TABLES
)
