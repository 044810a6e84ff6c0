"""Product tables built from the stored order feed."""

from pyspark.sql import DataFrame, SparkSession

from loadledger.queries import sql_parts as sql
from loadledger.queries.sandbox import Sandbox
from loadledger.reports.products import find_co_purchased_products, price_history
from loadledger.scratch import write_table
from loadledger.sources.tables import read_orders


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return an SCD Type 2 history of each product's most common daily price."""
    history_df = price_history(read_orders(spark, data_dir, "order_feed"))
    return write_table(history_df, Sandbox(spark).path("price_history"))[0]


PRODUCT_PRICE_HISTORY_SQL = rf"""
    WITH prices AS (
        SELECT product, {sql.ORDER_TIME}::DATE AS day,
               TRY_CAST(price_each AS DECIMAL(11, 2)) AS price, count(*) AS lines
        FROM {sql.distinct_rows("order_feed")}
        WHERE product IS NOT NULL AND day IS NOT NULL
          AND regexp_full_match(price_each, '[0-9]{{1,9}}(\.[0-9]{{1,2}})?')
        GROUP BY ALL),
    days AS (
        SELECT product, day, first(price ORDER BY lines DESC, price DESC) AS usual_price,
               sum(lines) AS lines
        FROM prices GROUP BY ALL),
    stretches AS (
        SELECT product, usual_price, min(day) AS valid_from, sum(lines)::BIGINT AS line_count
        FROM (SELECT *, row_number() OVER (PARTITION BY product ORDER BY day)
                        - row_number() OVER (PARTITION BY product, usual_price ORDER BY day) AS run
              FROM days)
        GROUP BY product, usual_price, run)
    SELECT product, valid_from,
           lead(valid_from) OVER (PARTITION BY product ORDER BY valid_from) AS valid_to,
           usual_price, line_count
    FROM stretches"""


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return co-purchased product pairs with their order counts and lift."""
    return find_co_purchased_products(read_orders(spark, data_dir, "order_feed"))


PRODUCTS_BOUGHT_TOGETHER_SQL = """
    WITH items AS (
        SELECT *, count(*) OVER (PARTITION BY product) AS orders
        FROM (SELECT DISTINCT order_id, product FROM order_feed
              WHERE order_id <> 'Order ID' AND product IS NOT NULL))
    SELECT *, pair_orders::DOUBLE * (SELECT count(DISTINCT order_id) FROM items)
              / (a_orders::DOUBLE * b_orders) AS lift
    FROM (SELECT a.product AS product_a, b.product AS product_b, count(*) AS pair_orders,
                 a.orders AS a_orders, b.orders AS b_orders
          FROM items a JOIN items b ON a.order_id = b.order_id AND a.product < b.product
          GROUP BY ALL HAVING count(*) > 1)"""
