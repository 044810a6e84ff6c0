"""Data profiling and anomaly reports for a raw feed, beyond null and exact-duplicate checks."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    explode,
    get,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    struct,
    substring,
    when,
    xxhash64,
)

from loadledger.functions import numbers
from loadledger.functions.columns import column, columns
from loadledger.functions.rows import fingerprint, row_hash, value_hash
from loadledger.functions.text import is_placeholder, format_pattern
from loadledger.operators import sketches
from loadledger.operators.cleansing import drop_null_rows
from loadledger.operators.components import connected_components
from loadledger.operators.joins import (
    broadcast_if_small,
    join_null_safe,
    filter_groups,
    has_multiple_values,
)
from loadledger.operators.ordering import exact_percentiles
from loadledger.orders import (
    MONTH_COLUMN,
    ORDER_COLUMNS,
    deduplicate_orders,
    has_bad_date,
    order_month,
)
from loadledger.scratch import checkpoint
from loadledger.steps import NAME_SEPARATOR


def column_profile(df: DataFrame) -> DataFrame:
    """Profile each string column of ``df``: cardinality, placeholders, padding, lengths and mode."""
    value = col("value")

    def count_rows_where(condition: Column) -> Column:
        return coalesce(F.sum(when(condition, col("count"))), lit(0))

    unpivoted = df.select(
        posexplode(array(*columns(df.columns))).alias("place", "value")
    )
    value_counts = unpivoted.dropna().groupBy("place", "value").count()
    column_positions = df.sparkSession.range(len(df.columns), numPartitions=1).toDF(
        "place"
    )
    most_frequent = F.min(when(value.isNotNull(), struct(-col("count"), value)))
    return (
        value_counts.unionByName(column_positions, allowMissingColumns=True)
        .groupBy("place")
        .agg(
            get(lit(df.columns), col("place").cast("int")).alias("column_name"),
            count_rows_where(value.isNotNull()).alias("value_count"),
            count(value).alias("distinct_count"),
            count_rows_where(is_placeholder(value)).alias("placeholder_count"),
            count_rows_where(value.startswith(" ") | value.endswith(" ")).alias(
                "padded_count"
            ),
            F.min(length(value)).alias("min_length"),
            F.max(length(value)).alias("max_length"),
            most_frequent["value"].alias("top_value"),
            coalesce(F.max("count"), lit(0)).alias("top_count"),
        )
        .drop("place")
    )


def null_patterns(feed: DataFrame) -> DataFrame:
    """Count the rows and files for each combination of null order columns."""
    null_column_names = (when(column(name).isNull(), name) for name in ORDER_COLUMNS)
    patterns = feed.groupBy(
        concat_ws(NAME_SEPARATOR, *null_column_names).alias("null_columns")
    ).agg(
        count("*").alias("row_count"), count_distinct("source_file").alias("file_count")
    )
    # An unpartitioned window is safe here: six columns yield at most 64 patterns.
    row_share = col("row_count") / F.sum("row_count").over(Window.partitionBy())
    return patterns.select(
        "null_columns", "row_count", row_share.alias("row_share"), "file_count"
    )


def bad_date_shapes(feed: DataFrame) -> DataFrame:
    """Summarize unparseable order dates by format pattern."""
    return (
        feed.filter(has_bad_date())
        .groupBy(format_pattern(col("order_date")).alias("date_shape"))
        .agg(
            count("*").alias("row_count"),
            count_distinct("order_date").alias("value_count"),
            count_distinct("source_file").alias("file_count"),
            F.min("order_date").alias("example"),
        )
    )


def conflicting_orders(feed: DataFrame) -> DataFrame:
    """Find orders whose distinct lines disagree on date or address, or repeat a product."""
    checked_cols = ["product", "order_date", "purchase_address"]

    def is_value_of(name: str) -> Column:
        return (col("aspect") == checked_cols.index(name)) & col("value").isNotNull()

    # Each product hashes to one of 64 bits, so an order with one set bit per line repeats no product.
    product_bitmask = bit_or(numbers.single_bit(value_hash("product")))
    may_repeat_product = bit_count(product_bitmask) < count("product")
    has_conflict = has_multiple_values(value_hash("order_date")) | has_multiple_values(
        value_hash("purchase_address")
    )
    order_lines = feed.filter("order_id is not null").select(*ORDER_COLUMNS)
    return (
        filter_groups(
            order_lines, xxhash64("order_id"), has_conflict | may_repeat_product
        )
        .distinct()
        .select("order_id", posexplode(array(*checked_cols)).alias("aspect", "value"))
        .groupBy("order_id", "aspect", "value")
        .agg(count("*").alias("lines"))
        .groupBy("order_id")
        .agg(
            F.sum(when(col("aspect") == 0, col("lines"))).alias("line_count"),
            count_if(is_value_of("order_date")).alias("date_count"),
            count_if(is_value_of("purchase_address")).alias("address_count"),
            count_if(is_value_of("product") & (col("lines") > 1)).alias(
                "repeated_products"
            ),
        )
        .filter("date_count > 1 or address_count > 1 or repeated_products > 0")
    )


def price_outliers(feed: DataFrame, factor: int = 5) -> DataFrame:
    """Find distinct rows priced more than ``factor`` times above or below their product's median."""
    price = numbers.price(col("price_each"))
    median = col("median_price")
    price_counts = (
        deduplicate_orders(feed).groupBy("product", price.alias("price")).count()
    )
    valid_prices = price_counts.filter("product is not null and price is not null")
    medians = exact_percentiles(
        valid_prices, ["product"], "price", {"median_price": 50}
    )
    direction = when(price > median, "high").otherwise("low").alias("direction")
    return (
        join_null_safe(feed, broadcast_if_small(medians), ["product"])
        .filter((price > factor * median) | (factor * price < median))
        .select(*ORDER_COLUMNS, median, direction)
        .distinct()
    )


def _find_near_duplicate_candidates(df: DataFrame) -> DataFrame:
    """Return distinct rows that may differ from another row of the same product in one column only.

    Such a pair matches either on the order id or on every other column. Shuffling two hashed
    blocking keys per row finds them, so the exact comparison runs on a small part of the feed.
    """
    blocking_keys = explode(
        array(xxhash64("product", "order_id"), xxhash64(*ORDER_COLUMNS[1:]))
    )
    return filter_groups(
        df, blocking_keys, has_multiple_values(xxhash64(*ORDER_COLUMNS))
    ).distinct()


def near_duplicate_clusters(feed: DataFrame) -> DataFrame:
    """Cluster complete rows of the same product that are connected by single-column differences.

    Rows that match on all but one column are linked to the group's lowest node id, not pairwise.
    ``cluster_id`` is the cluster's smallest fingerprint.
    """
    complete_rows = drop_null_rows(feed.select(*ORDER_COLUMNS))
    candidates = _find_near_duplicate_candidates(complete_rows).withColumn(
        "node", monotonically_increasing_id()
    )
    # The generated ids depend on row order within each task, so checkpoint to keep them stable.
    nodes = checkpoint(candidates)
    match_keys = [
        array(
            *(lit(None) if name == masked_col else col(name) for name in ORDER_COLUMNS)
        )
        for masked_col in ORDER_COLUMNS
        if masked_col != "product"
    ]
    keyed_nodes = nodes.select("node", explode(array(*match_keys)).alias("rest"))
    hubs = keyed_nodes.groupBy("rest").agg(
        F.min("node").alias("hub"), count("*").alias("rows")
    )
    edges = keyed_nodes.join(
        broadcast_if_small(hubs.filter("rows > 1")), "rest"
    ).select("node", "hub")
    members = nodes.join(connected_components(edges), "node")
    clusters = members.groupBy("component").agg(
        F.min(fingerprint(ORDER_COLUMNS)).alias("cluster_id"),
        count("*").alias("cluster_size"),
    )
    return members.join(broadcast_if_small(clusters), "component").drop(
        "component", "node"
    )


def sample_by_month(feed: DataFrame, rows_per_month: int = 100) -> DataFrame:
    """Sample the distinct rows with the smallest fingerprints in each month, including ties.

    The sample is deterministic because it depends only on the month's rows. Fingerprints fall into
    4,096 buckets by their first three hex digits, and the sample must lie in the month's first
    ``rows_per_month`` non-empty buckets. Only rows in those buckets are shuffled.
    """

    def top_n_per_month(df: DataFrame, sort_col: str) -> DataFrame:
        rank = F.rank().over(Window.partitionBy(MONTH_COLUMN).orderBy(sort_col))
        return (
            df.withColumn("place", rank)
            .filter(col("place") <= rows_per_month)
            .drop("place")
        )

    hashed_rows = feed.select(
        *ORDER_COLUMNS,
        order_month().alias(MONTH_COLUMN),
        fingerprint(ORDER_COLUMNS).alias("row_sha256")
    ).withColumn("range", substring("row_sha256", 1, 3))
    buckets = broadcast_if_small(
        top_n_per_month(hashed_rows.select(MONTH_COLUMN, "range").distinct(), "range")
    )
    candidates = join_null_safe(hashed_rows, buckets, [MONTH_COLUMN, "range"]).drop(
        "range"
    )
    return top_n_per_month(candidates.distinct(), "row_sha256")


def estimate_monthly_cardinality(feed: DataFrame) -> DataFrame:
    """Estimate distinct rows, orders and addresses for each month, plus ``undated`` and ``all``."""
    hashes = {
        "approx_rows": row_hash(ORDER_COLUMNS),
        "approx_orders": value_hash("order_id"),
        "approx_addresses": value_hash("purchase_address"),
    }
    feed_with_period = feed.withColumn(
        "period", coalesce(order_month(), lit("undated"))
    )
    return sketches.estimate_distinct_counts(feed_with_period, "period", "all", hashes)
