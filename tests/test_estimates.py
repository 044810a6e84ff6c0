"""Tests that approximate queries match exact results within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from loadledger.operators import membership
from loadledger.orders import ORDER_COLUMNS
from loadledger.queries import estimates
from loadledger.queries import sql_parts as sql
from tests.helpers import collect_rows, collect_sql_rows


@pytest.fixture(params=["sf0.1", "awkward_dir", "empty_dir"])
def data_dir(request, data_root):
    name = request.param
    return (
        request.getfixturevalue(name)
        if name.endswith("_dir")
        else str(data_root / name)
    )


def test_distinct_counts(spark, data_dir):
    exact = collect_sql_rows(
        f"""SELECT coalesce(period, 'all'), count(*), count(DISTINCT [{sql.SIX}]),
                   count(DISTINCT order_id), count(DISTINCT purchase_address)
            FROM (SELECT *, coalesce({sql.ORDER_MONTH}, 'undated') AS period FROM order_feed)
            GROUP BY ROLLUP (period)""",
        data_dir,
    )

    estimated = collect_rows(estimates.approx_month_cardinality(spark, data_dir))

    for actual, expected in zip(sorted(estimated), sorted(exact), strict=True):
        assert actual[:2] == expected[:2]
        assert actual[2:] == pytest.approx(expected[2:], rel=0.03, abs=1)


def test_duration_quantiles(spark, data_dir):
    exact = collect_sql_rows(
        """SELECT process_name, sub_process_name, count(*), list_sort(list(duration_seconds))
           FROM process_logs WHERE isfinite(duration_seconds) GROUP BY ALL""",
        data_dir,
    )

    estimated = collect_rows(estimates.approx_duration_quantiles(spark, data_dir))

    for actual, (*group_key, count, values) in zip(
        sorted(estimated), sorted(exact), strict=True
    ):
        assert actual[:3] == (*group_key, count)
        rank_tolerance = 0.002 * count + 1
        for quantile, value in zip((0.5, 0.9, 0.99), actual[3:]):
            min_rank = bisect_left(values, value) + 1
            max_rank = bisect_right(values, value)
            assert min_rank <= max_rank
            assert (
                min_rank - rank_tolerance
                <= quantile * count
                <= max_rank + rank_tolerance
            )


def test_frequent_values(spark, data_dir):
    rows = collect_sql_rows(f"SELECT {sql.SIX} FROM order_feed", data_dir)
    exact = Counter(
        cell for row in rows for cell in zip(ORDER_COLUMNS, row) if cell[1] is not None
    )

    estimated = collect_rows(estimates.approx_frequent_values(spark, data_dir))

    heavy_hitters = {cell for cell, count in exact.items() if 1000 * count >= len(rows)}
    assert heavy_hitters <= {(name, value) for name, value, _ in estimated}
    for name, value, count in estimated:
        assert 0 <= count - exact[name, value] <= 0.00011 * len(rows)
        assert exact[name, value] >= 0.00089 * len(rows)


def test_bloom_filter_has_no_false_negatives(spark, data_dir):
    loaded_rows, resent_rows = (
        set(collect_sql_rows(f"SELECT {sql.SIX} FROM {name}", data_dir))
        for name in ("order_feed", "order_resends")
    )

    result_rows = collect_rows(estimates.approx_already_loaded(spark, data_dir))

    assert Counter(row[:6] for row in result_rows) == Counter(resent_rows)
    assert all(row[6] is not None for row in result_rows)
    flagged_rows = {row[:6] for row in result_rows if row[6]}
    assert resent_rows & loaded_rows <= flagged_rows
    assert len(flagged_rows - loaded_rows) <= 0.01 * len(resent_rows - loaded_rows) + 2


def test_bloom_filter_uses_under_three_bytes_per_row(spark, tmp_path):
    df = spark.range(200_000).selectExpr("md5(string(id))")
    membership.write_bloom_filter(df, str(tmp_path / "s"))

    assert (
        sum(path.stat().st_size for path in tmp_path.glob("s/*.parquet")) < 3 * 200_000
    )
