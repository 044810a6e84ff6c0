"""Queries that train and apply models on the stored feeds and logs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from loadledger.models.error_causes import cluster_failures
from loadledger.models.missing_product import suggest_products
from loadledger.models.run_failure import predict_later_runs
from loadledger.models.unusual_files import detect_anomalous_files
from loadledger.models.write_duration import predict_later_writes
from loadledger.sources.tables import read_orders, read_table


def write_duration_model(
    spark: SparkSession, data_dir: str, train_before: str = "2024-07-01"
) -> DataFrame:
    """Return the predicted and actual duration of each write in the holdout period."""
    return predict_later_writes(
        read_table(spark, data_dir, "process_logs"), train_before
    )


def run_failure_model(
    spark: SparkSession, data_dir: str, train_before: str = "2024-07-01"
) -> DataFrame:
    """Return each holdout run's failure risk, predicted from its first step, and actual outcome."""
    process_logs_df = read_table(spark, data_dir, "process_logs")
    return predict_later_runs(
        process_logs_df, read_table(spark, data_dir, "error_logs"), train_before
    )


def missing_product_model(
    spark: SparkSession, data_dir: str, train_before: str = "2024-10-01"
) -> DataFrame:
    """Predict the product for order lines missing one, and for holdout lines for evaluation."""
    feed_df = read_orders(spark, data_dir, "order_feed")
    return suggest_products(feed_df, date.fromisoformat(train_before))


def unusual_files_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and explain each source file's anomalies in size, nulls, duplicates and product mix."""
    return detect_anomalous_files(read_table(spark, data_dir, "order_feed"))


def error_cause_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the failures in the error log by likely root cause."""
    return cluster_failures(read_table(spark, data_dir, "error_logs"))


def partner_failure_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster failed partner load attempts by likely root cause."""
    return cluster_failures(read_table(spark, data_dir, "failure_logs"))


def partner_unusual_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an anomaly score and explanation for each daily partner file."""
    return detect_anomalous_files(read_table(spark, data_dir, "partner_feed"))
