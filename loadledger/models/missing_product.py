"""Suggest the product for an order line from its price and arrival time.

Prices change, so the product currently sold at a price is often not the historically most common.
The model predicts the most common product in the most specific context seen in training, backing
off in this order: price and quarter, price alone, normalized amount, and finally all lines.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    floor,
    least,
    lit,
    min_by,
    posexplode,
    regexp_extract,
    replace,
    struct,
    when,
)

from loadledger.functions.times import month_number
from loadledger.operators.joins import broadcast_if_small
from loadledger.orders import ORDER_COLUMNS, deduplicate_by_first_arrival
from loadledger.scratch import checkpoint

_CONTEXT_COLUMNS = ["price_each", "quarter"]

# Minimum support for a quarter-level prediction to override the price's full history.
_MIN_LINES_IN_QUARTER = 2


def _quarter(day: Column) -> Column:
    return floor(month_number(day) / 3)


def _contexts() -> Column:
    """Explode a row into its backoff contexts, where ``level`` 0 is the most specific."""
    price = col("price_each")
    amount_text = regexp_extract(replace(price, lit(","), lit(".")), r"\d+(\.\d+)?", 0)
    amount = amount_text.try_cast("decimal(18,2)").cast("string")
    contexts = array(concat_ws(" ", "quarter", price), price, amount, lit("any line"))
    return posexplode(contexts).alias("level", "context")


def _most_common_products(counts: DataFrame) -> DataFrame:
    """Build the model's lookup table of ``suggested_product`` by ``level`` and ``context``."""
    most_common = F.min(struct(-col("lines"), "product"))["product"]
    return (
        counts.select(_contexts(), "product", "count")
        .groupBy("level", "context", "product")
        .agg(F.sum("count").alias("lines"))
        .filter((col("level") > 0) | (col("lines") >= _MIN_LINES_IN_QUARTER))
        .groupBy("level", "context")
        .agg(most_common.alias("suggested_product"))
    )


def suggest_products(feed: DataFrame, train_before: date) -> DataFrame:
    """Suggest a product for each distinct priced row that has none or is past the training cutoff.

    Holdout rows keep their actual product so that the suggestions can be evaluated.
    """
    arrival_date = col("arrived_at").cast("date")
    last_training_day = lit((train_before - timedelta(days=1)).isoformat()).cast("date")
    is_training = col("product").isNotNull() & (arrival_date <= last_training_day)
    order_lines = deduplicate_by_first_arrival(
        feed.filter("price_each is not null")
    ).withColumn("quarter", _quarter(least(arrival_date, last_training_day)))
    # A single aggregation reduces training rows to counts and preserves the rows to be scored.
    label = when(is_training, col("product")).alias("product")
    scoring_record = when(~is_training, struct(*ORDER_COLUMNS)).alias("asked")
    counts = checkpoint(
        order_lines.groupBy(*_CONTEXT_COLUMNS, label, scoring_record).count()
    )
    scoring_df = counts.filter("asked is not null")
    suggestions = (
        scoring_df.select(*_CONTEXT_COLUMNS)
        .distinct()
        .select(*_CONTEXT_COLUMNS, _contexts())
        .join(
            _most_common_products(counts.filter("asked is null")), ["level", "context"]
        )
        .groupBy(*_CONTEXT_COLUMNS)
        .agg(min_by("suggested_product", "level").alias("suggested_product"))
    )
    predictions = scoring_df.join(
        broadcast_if_small(suggestions), _CONTEXT_COLUMNS, "left"
    )
    return predictions.select("asked.*", "suggested_product")
