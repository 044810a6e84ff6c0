"""Data profiling and quality reports on the stored order feed."""

from pyspark.sql import DataFrame, SparkSession

from loadledger.operators.spelling import suggest_spellings
from loadledger.orders import ORDER_COLUMNS
from loadledger.queries import sql_parts as sql
from loadledger.reports import values
from loadledger.sources.tables import read_orders


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each order column: cardinality, null placeholders, padding, lengths and mode."""
    return values.column_profile(
        read_orders(spark, data_dir, "order_feed").select(*ORDER_COLUMNS)
    )


COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count(*) AS value_count,
               count(DISTINCT v) AS distinct_count,
               count(*) FILTER (lower(trim(v, ' ')) IN ('', 'null', 'nan', 'n/a'))
                   AS placeholder_count,
               count(*) FILTER (v LIKE ' %' OR v LIKE '% ') AS padded_count,
               min(length(v))::INTEGER AS min_length, max(length(v))::INTEGER AS max_length,
               first(v ORDER BY n DESC, v) AS top_value, coalesce(max(n), 0) AS top_count
        FROM (SELECT {name} AS v, count(*) OVER (PARTITION BY {name}) AS n
              FROM order_feed WHERE {name} IS NOT NULL)""" for name in ORDER_COLUMNS
)


def null_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows for each combination of null order columns."""
    return values.null_patterns(read_orders(spark, data_dir, "order_feed"))


NULL_PATTERNS_SQL = f"""
    SELECT coalesce(array_to_string(
               list_filter({sql.ORDER_COLUMN_NAMES}, lambda name, i: [{sql.SIX}][i] IS NULL), '|'), '')
               AS null_columns,
           count(*) AS row_count, count(*) / (SELECT count(*) FROM order_feed) AS row_share,
           count(DISTINCT source_file) AS file_count
    FROM order_feed GROUP BY 1"""


def bad_date_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize unparseable order dates by format pattern."""
    return values.bad_date_shapes(read_orders(spark, data_dir, "order_feed"))


BAD_DATE_SHAPES_SQL = f"""
    SELECT regexp_replace(regexp_replace(order_date, '[0-9]', '9', 'g'), '[A-Za-z]', 'a', 'g')
               AS date_shape,
           count(*) AS row_count, count(DISTINCT order_date) AS value_count,
           count(DISTINCT source_file) AS file_count, min(order_date) AS example
    FROM order_feed WHERE order_date IS NOT NULL AND {sql.ORDER_TIME} IS NULL GROUP BY 1"""


def conflicting_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose distinct lines disagree on date or address, or repeat a product."""
    return values.conflicting_orders(read_orders(spark, data_dir, "order_feed"))


CONFLICTING_ORDERS_SQL = f"""
    SELECT order_id, count(*) AS line_count, count(DISTINCT order_date) AS date_count,
           count(DISTINCT purchase_address) AS address_count,
           count(DISTINCT product) FILTER (lines_of_product > 1) AS repeated_products
    FROM (SELECT *, count(*) OVER (PARTITION BY order_id, product) AS lines_of_product
          FROM {sql.distinct_rows("order_feed")} WHERE order_id IS NOT NULL)
    GROUP BY order_id HAVING date_count > 1 OR address_count > 1 OR repeated_products > 0"""


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows priced above five times, or below one fifth of, their product's median."""
    return values.price_outliers(read_orders(spark, data_dir, "order_feed"))


PRICE_OUTLIERS_SQL = f"""
    WITH priced AS (
        SELECT *, try_cast(price_each AS DECIMAL(11, 2)) AS price
        FROM {sql.distinct_rows("order_feed")} WHERE {sql.IS_PRICE})
    SELECT {sql.SIX}, median_price, if(price > median_price, 'high', 'low') AS direction
    FROM priced
    JOIN (SELECT product, list(price ORDER BY price)[(count(*) + 1) // 2] AS median_price
          FROM priced GROUP BY product) USING (product)
    WHERE price > 5 * median_price OR 5 * price < median_price"""


def product_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest product name corrections using the most frequent spelling within edit distance 2."""
    suggestions = suggest_spellings(
        read_orders(spark, data_dir, "order_feed"), "product"
    )
    return suggestions.toDF("product", "row_count", "suggested_product", "edit_count")


# DuckDB's levenshtein counts bytes, so map each pair's non-ASCII characters to single bytes.
PRODUCT_SPELLINGS_SQL = r"""
    WITH spellings AS (
        SELECT product, count(*) AS row_count,
               regexp_replace(trim(lower(product), ' '), ' +', ' ', 'g') AS form
        FROM order_feed WHERE product IS NOT NULL GROUP BY product),
    pairs AS (
        SELECT own.*, other.product AS suggested_product, other.row_count AS other_count,
               other.form AS other_form,
               coalesce(array_to_string(list_distinct(
                   regexp_extract_all(own.form || other.form, '[^ -~]')), ''), '') AS wide,
               array_to_string(list_transform(range(1, 32), lambda n: chr(n::INT)), '') AS narrow
        FROM spellings AS own JOIN spellings AS other
          ON other.row_count >= own.row_count AND abs(length(own.form) - length(other.form)) <= 2)
    SELECT product, row_count, suggested_product,
           levenshtein(translate(form, wide, narrow), translate(other_form, wide, narrow))::INTEGER
               AS edit_count
    FROM pairs WHERE edit_count <= 2
    QUALIFY rank() OVER (PARTITION BY product ORDER BY other_count DESC, suggested_product) = 1
        AND suggested_product <> product"""


def near_duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate rows that are amended versions of the same order line."""
    return values.near_duplicate_clusters(read_orders(spark, data_dir, "order_feed"))


NEAR_DUPLICATE_CLUSTERS_SQL = f"""
    WITH RECURSIVE
    complete AS MATERIALIZED (
        SELECT *, {sql.FINGERPRINT} AS row_sha256,
               row_number() OVER (ORDER BY {sql.FINGERPRINT}) AS id
        FROM {sql.distinct_rows("order_feed")} WHERE {sql.NULL_COUNT} = 0),
    stars AS (
        SELECT id AS a,
               min(id) OVER (PARTITION BY changed, cells[:changed - 1], cells[changed + 1:]) AS b
        FROM (SELECT id, [{sql.SIX}] AS cells, unnest([1, 3, 4, 5, 6]) AS changed FROM complete)
        QUALIFY a <> b),
    links AS (SELECT a, b FROM stars UNION SELECT b, a FROM stars),
    reached(id, other) AS (
        SELECT a, a FROM links
        UNION
        SELECT b, other FROM reached JOIN links ON a = id WHERE other < b)
    SELECT {sql.SIX}, min(row_sha256) OVER cluster AS cluster_id,
           count(*) OVER cluster AS cluster_size
    FROM (SELECT id, min(other) AS root FROM reached GROUP BY id) JOIN complete USING (id)
    WINDOW cluster AS (PARTITION BY root)"""


def month_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of 100 cleansed rows per month for manual review."""
    return values.sample_by_month(read_orders(spark, data_dir, "order_feed"))


MONTH_REVIEW_SAMPLE_SQL = f"""
    SELECT {sql.SIX}, report_month, {sql.FINGERPRINT} AS row_sha256
    FROM {sql.cleansed("order_feed")}
    QUALIFY rank() OVER (PARTITION BY report_month ORDER BY row_sha256) <= 100"""
