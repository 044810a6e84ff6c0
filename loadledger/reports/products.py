"""Product reports built from order lines: price history and co-purchase analysis."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    lag,
    lead,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from loadledger.functions import numbers
from loadledger.functions.times import utc_day
from loadledger.operators.joins import broadcast_if_small
from loadledger.orders import deduplicate_orders, has_order_id, parse_order_time
from loadledger.scratch import checkpoint

_PRODUCTS_PER_BLOCK = 200


def price_history(feed: DataFrame) -> DataFrame:
    """Return one row per product and interval of order days with the same ``usual_price``.

    A day's ``usual_price`` is the mode of its distinct rows, with ties broken by highest price.
    Each interval runs from ``valid_from`` until ``valid_to``, the start of the next one. Rows
    without a product, a parseable date or a valid price are excluded. The windows operate on one
    row per product and day, so each partition holds at most a century of daily rows.
    """
    price = numbers.price(col("price_each"))
    priced_rows = feed.filter(col("product").isNotNull() & price.isNotNull())
    daily_prices = (
        deduplicate_orders(priced_rows)
        .groupBy(
            "product", utc_day(parse_order_time()).alias("day"), price.alias("price")
        )
        .count()
        .filter("day is not null")
        .groupBy("product", "day")
        .agg(
            F.max(struct("count", "price"))["price"].alias("usual_price"),
            F.sum("count").alias("lines"),
        )
    )
    window = Window.partitionBy("product").orderBy("day")
    preceding_lines = F.sum("lines").over(window) - col("lines")
    remaining_lines = (
        F.sum("lines").over(Window.partitionBy("product")) - preceding_lines
    )
    line_count = col("lines_left") - lead("lines_left", default=0).over(window)
    return (
        daily_prices.withColumn("lines_left", remaining_lines)
        .withColumn(
            "goes_on", lag("usual_price").over(window).eqNullSafe(col("usual_price"))
        )
        .filter("not goes_on")
        .select(
            "product",
            col("day").alias("valid_from"),
            lead("day").over(window).alias("valid_to"),
            "usual_price",
            line_count.alias("line_count"),
        )
    )


def _count_product_pairs(items: DataFrame, large_orders: DataFrame) -> DataFrame:
    """Count orders per product pair, salting the self-join to spread large orders across tasks."""
    num_blocks = coalesce(ceil(col("size") / _PRODUCTS_PER_BLOCK), lit(1))
    items_with_size = items.join(large_orders, "order_id", "left")
    left = items_with_size.select(
        "order_id", pmod(xxhash64("product"), num_blocks) + 1, "product"
    )
    right = items_with_size.select(
        "order_id", explode(sequence(lit(1), num_blocks)), "product"
    )
    return (
        left.toDF("order_id", "block", "product_a")
        .join(right.toDF("order_id", "block", "product_b"), ["order_id", "block"])
        .filter("product_a < product_b")
        .groupBy("product_a", "product_b")
        .count()
    )


def find_co_purchased_products(feed: DataFrame) -> DataFrame:
    """Return product pairs that appear together in at least two orders, with their ``lift``.

    A qualifying pair cannot include a product ordered only once, and must appear in an order other
    than the largest. Pair generation therefore skips those products and the largest order, which
    may be a catch-all order ID. That order's contribution is added back to the counts afterwards.
    """
    valid_rows = feed.filter(has_order_id() & col("product").isNotNull())
    items = checkpoint(valid_rows.select("order_id", "product").distinct())
    order_sizes = checkpoint(items.groupBy("order_id").agg(count("*").alias("size")))
    total_orders, largest_order_id = order_sizes.agg(
        count("*"), max_by("order_id", "size")
    ).first()
    is_largest_order = col("order_id") == largest_order_id
    frequent_products = broadcast_if_small(
        items.groupBy("product")
        .agg(count("*").alias("orders"), bool_or(is_largest_order).alias("in_largest"))
        .filter("orders > 1")
    )
    pair_counts = _count_product_pairs(
        items.filter(~is_largest_order).join(frequent_products, "product", "left_semi"),
        broadcast_if_small(order_sizes.filter(col("size") > _PRODUCTS_PER_BLOCK)),
    )
    lift_denominator = col("a_orders").cast("double") * col("b_orders")
    return (
        pair_counts.join(
            frequent_products.toDF("product_a", "a_orders", "a_in_largest"), "product_a"
        )
        .join(
            frequent_products.toDF("product_b", "b_orders", "b_in_largest"), "product_b"
        )
        .withColumn("pair_orders", expr("count + int(a_in_largest and b_in_largest)"))
        .filter("pair_orders > 1")
        .withColumn("lift", col("pair_orders") * float(total_orders) / lift_denominator)
        .select("product_a", "product_b", "pair_orders", "a_orders", "b_orders", "lift")
    )
