"""Compare the skew-resistant ordering operators with plain window functions on a skewed table."""

import math

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lag,
    lit,
    rank,
    repeat,
    spark_partition_id,
)

from loadledger.operators import ordering
from loadledger.operators.joins import BROADCAST_LIMIT_SETTING, broadcast_if_small
from tests.helpers import collect_multiset, physical_plan, collect_rows


@pytest.fixture
def table(spark, many_tasks):
    return spark.range(6000).selectExpr(
        "case when id % 10 < 8 then 'hot' when id % 20 = 9 then null else string(id % 70) end as k",
        "id",
        "pmod(hash(id), 900) - 100 as v",
    )


def test_preceding_sums_match_window_sum(table):
    window = (
        Window.partitionBy("k")
        .orderBy("v", "id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected = table.withColumn("total", coalesce(F.sum("v").over(window), lit(0)))

    actual = ordering.with_preceding_sums(
        table, ["k"], ["v", "id"], {"total": col("v")}
    )

    assert collect_multiset(actual) == collect_multiset(expected)


def test_skewed_key_is_split_across_partitions(table):
    sums_df = ordering.with_preceding_sums(table, ["k"], ["id"], {"total": col("v")})
    hot_key_df = sums_df.withColumn("task", spark_partition_id()).filter("k = 'hot'")

    partition_stats = (
        hot_key_df.groupBy("task")
        .agg(count("*").alias("rows"), F.max("total"))
        .collect()
    )

    assert max(row.rows for row in partition_stats) < 4800 * 0.6


def test_previous_row_matches_lag(table):
    expected = table.select("id", lag("v").over(Window.partitionBy("k").orderBy("id")))

    actual = ordering.with_previous_row(table, ["k"], ["id"]).select("id", "previous.v")

    assert collect_multiset(actual) == collect_multiset(expected)


@pytest.mark.parametrize("keys", [[], ["k"]])
def test_rank_with_ties(table, keys):
    expected = table.withColumn(
        "rank", rank().over(Window.partitionBy(*keys).orderBy("v"))
    )

    assert collect_multiset(
        ordering.with_rank(table, keys, "v", "rank")
    ) == collect_multiset(expected)


def test_exact_percentiles(table):
    percentiles = {"least": 1, "median": 50, "tail": 95, "greatest": 100}
    values_by_key = {}
    for key, _, value in collect_rows(table):
        values_by_key.setdefault(key, []).append(value)
    expected = {
        (
            key,
            *(
                sorted(values)[math.ceil(p * len(values) / 100) - 1]
                for p in percentiles.values()
            ),
        )
        for key, values in values_by_key.items()
    }

    actual = ordering.exact_percentiles(
        table.groupBy("k", "v").count(), ["k"], "v", percentiles
    )

    assert set(collect_rows(actual)) == expected


@pytest.mark.parametrize(("length", "is_broadcast"), [(10, True), (10_000, False)])
def test_broadcast_join_depends_on_measured_size(
    spark, table, settings, length, is_broadcast
):
    settings({BROADCAST_LIMIT_SETTING: "50000"})
    lookup_df = spark.range(10).withColumn("text", repeat(lit("x"), length))

    plan = physical_plan(table.join(broadcast_if_small(lookup_df), "id"))

    assert ("BroadcastHashJoin" in plan) == is_broadcast
