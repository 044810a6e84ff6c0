"""Approximate queries for feeds and logs that are too large to count exactly on every run."""

from pyspark.sql import DataFrame, SparkSession

from loadledger.operators import membership, sketches
from loadledger.orders import ORDER_COLUMNS, deduplicate_orders
from loadledger.queries.sandbox import Sandbox
from loadledger.reports.timings import estimate_duration_quantiles
from loadledger.reports.values import estimate_monthly_cardinality
from loadledger.sources.tables import read_orders, read_table


def approx_month_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the feed's distinct row, order and address counts, per month and overall."""
    return estimate_monthly_cardinality(read_orders(spark, data_dir, "order_feed"))


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate duration quantiles for each step of each scheduled load."""
    return estimate_duration_quantiles(read_table(spark, data_dir, "process_logs"))


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return values with a frequency of at least 0.1% in an order column, with estimated counts."""
    feed_df = read_orders(spark, data_dir, "order_feed")
    return sketches.estimate_frequent_values(feed_df.select(*ORDER_COLUMNS))


def approx_already_loaded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a Bloom filter of the feed and probe it to find resent rows that are definitely new."""
    bloom_filter_path = Sandbox(spark).path("loaded_rows")
    feed_df = read_orders(spark, data_dir, "order_feed")
    membership.write_bloom_filter(feed_df.select(*ORDER_COLUMNS), bloom_filter_path)
    resends_df = deduplicate_orders(read_orders(spark, data_dir, "order_resends"))
    return membership.probe_bloom_filter(resends_df, bloom_filter_path, "maybe_loaded")
