"""Edge-case tests for reports, using small synthetic datasets and hand-computed results."""

import hashlib
from collections import Counter
from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from loadledger import steps
from loadledger.cli import available_queries
from loadledger.orders import ORDER_COLUMNS, STANDARD_HEADER
from loadledger.sources.audit_log import TEXT_PROCESS_LOG_SCHEMA
from tests.helpers import (
    ERROR_SCHEMA,
    FEED_SCHEMA,
    HEADER_LINE,
    create_df,
    line,
    collect_rows,
)

SCHEMAS = {
    "order_feed": FEED_SCHEMA,
    "order_resends": FEED_SCHEMA,
    "process_logs": TEXT_PROCESS_LOG_SCHEMA,
    "error_logs": ERROR_SCHEMA,
    "csv_lines": "folder string, file_name string, line_no bigint, line_text string",
    "feed_configs": "feed_name string, raw_data_path string, expected_columns array<string>",
    "readings": "value double, unit string",
}
JUNE = datetime(2024, 6, 1)
JULY = datetime(2024, 7, 1)
EMPTY = (*[None] * 6, "a.csv", JUNE)
HEADER = (*STANDARD_HEADER, "a.csv", JUNE)


@pytest.fixture
def run(spark, tmp_path, many_tasks):
    def run_query(name, *args, **tables):
        for table, rows in tables.items():
            arrow_table = create_df(spark, rows, SCHEMAS[table]).toArrow()
            pq.write_table(arrow_table, tmp_path / f"{table}.parquet")
        return collect_rows(available_queries()[name](spark, str(tmp_path), *args))

    return run_query


def assert_rows_equal(result, *expected):
    assert Counter(result) == Counter(expected)


def make_feed_row(row, file_name, arrived_at=JUNE):
    return *row[:6], file_name, arrived_at


def sha256(row):
    return hashlib.sha256(
        "||".join(v for v in row[:6] if v is not None).encode()
    ).hexdigest()


def at(offset_seconds):
    return JUNE + timedelta(seconds=offset_seconds)


def step(run_id, label, start=0, seconds=1, rows=10, column_count=6, process="job"):
    timing = str(at(start)), str(at(start + seconds)), float(seconds)
    return run_id, *timing, process, label, "", rows, column_count


def error(run_id, message, offset_seconds=0, label=steps.WRITE, process="job"):
    return at(offset_seconds).isoformat(), run_id, process, label, "", message


def make_line_rows(folder, file_name, *lines):
    return [
        (folder, file_name, line_no, text)
        for line_no, text in enumerate(lines, start=1)
    ]


def test_file_scorecard(run):
    earlier_rows = [
        make_feed_row(row, "z.csv", datetime(2024, 5, 1)) for row in (line(), EMPTY)
    ]
    rows = [
        line(),
        line(),
        EMPTY,
        HEADER,
        line(date="1/15/24 10:00", product=None),
        *earlier_rows,
    ]

    result = run("file_scorecard", order_feed=rows)

    assert_rows_equal(
        result, ("a.csv", 5, 1, 1, 2, 2, 1, 2), ("z.csv", 2, 1, 0, 1, 0, 0, 0)
    )


def test_redelivered_files_require_identical_row_multisets(run):
    files = {"a": "112", "b": "211", "c": "122", "d": "12", "e": "121"}
    rows = [
        make_feed_row(line(i), name, JULY if name == "a" else JUNE)
        for name in files
        for i in files[name]
    ]

    assert_rows_equal(
        run("redelivered_files", order_feed=rows), ("a", "b", 3), ("e", "b", 3)
    )


def test_overlapping_file_groups_are_transitive_and_ignore_headers(run):
    rows = [make_feed_row(line(i), name) for name, i in ("b1", "c1", "c2", "d2")]
    rows += [make_feed_row(row, name) for row in (EMPTY, HEADER) for name in "ab"]

    result = run("overlapping_file_groups", order_feed=rows)

    assert_rows_equal(
        result, ("a", "a", 1), ("b", "b", 3), ("c", "b", 3), ("d", "b", 3)
    )


def test_late_arrivals_measure_calendar_month_lag_at_first_arrival(run):
    month_end_row = line(date="05/31/24 23:59")
    rows = [
        month_end_row,
        make_feed_row(month_end_row, "b", JULY),
        line(date="05/02/24 00:00"),
        HEADER,
    ]

    result = run("late_arrivals", order_feed=[*rows, line(date="07/01/24 00:00")])

    assert_rows_equal(result, ("2024-05", 1, 2, 30), ("2024-07", -1, 1, -30))


def test_order_id_gaps_span_id_buckets(run):
    ids = ["62", "63", "064", "66", "66", "9" * 18, "9" * 19, "-5", " 65", None]

    result = run("order_id_gaps", order_feed=map(line, ids))

    assert_rows_equal(result, (65, 65, 1), (67, 10**18 - 2, 10**18 - 68))


def test_rows_per_order_day(run):
    dates = [
        "02/29/24 00:00",
        "02/29/24 23:59",
        "02/29/23 10:00",
        "02/28/24 24:00",
        None,
    ] * 2

    result = run("rows_per_order_day", order_feed=[line(date=text) for text in dates])

    assert_rows_equal(result, (date(2024, 2, 29), "2024-02", 2), (None, None, 3))


def test_daily_volume_alerts_allow_exactly_twice_baseline_and_flag_empty_days(run):
    counts = dict.fromkeys(range(1, 29), 2) | {29: 4, 31: 5}
    rows = [
        line(str(n), f"01/{day:02}/24 10:00")
        for day in counts
        for n in range(counts[day])
    ]

    result = run("daily_volume_alerts", order_feed=[*rows, line(date="01/01/70 10:00")])

    assert_rows_equal(
        result,
        (date(2024, 1, 30), 0, 58 / 28, "low"),
        (date(2024, 1, 31), 5, 2.0, "high"),
    )


def test_reload_diff_compares_only_resent_months(run):
    old = line("2")
    amended = line("2", price_each=None)
    undated = line("4", None)
    current = [line("1"), old, line("3", "02/01/24 10:00")]

    result = run(
        "reload_diff",
        order_feed=current,
        order_resends=[line("1"), amended, undated] * 2,
    )

    changes = [
        (old, "2024-01", "removed"),
        (amended, "2024-01", "added"),
        (undated, None, "added"),
    ]
    assert_rows_equal(
        result, *((*row[:6], month, change) for row, month, change in changes)
    )


def test_gold_monthly_sales_are_exact(run):
    rows = [line(), line(), line(quantity_ordered="003", price_each="0.1"), line(None)]
    rows += [
        line(quantity_ordered="0"),
        line(price_each="1.999"),
        line(price_each=" 2"),
    ]

    result = run("gold_monthly_sales", order_feed=rows)

    assert_rows_equal(result, ("2024-01", "Desk Lamp", 3, 1, 5, Decimal("24.20")))


def test_column_profile(run):
    products = ["b", "b", "B", "B", " N/a ", "", "😀😀😀😀😀😀", None]

    result = run(
        "column_profile", order_feed=[line(None, product=name) for name in products]
    )

    assert ("product", 7, 5, 2, 1, 0, 6, "B", 2) in result
    assert ("order_id", 0, 0, 0, 0, None, None, None, 0) in result


def test_null_patterns(run):
    rows = [
        line(product="NULL"),
        line(None, None),
        make_feed_row(line(None, None), "b"),
        EMPTY,
    ]

    assert_rows_equal(
        run("null_patterns", order_feed=rows),
        ("", 1, 0.25, 1),
        ("order_id|order_date", 2, 0.5, 2),
        ("|".join(ORDER_COLUMNS), 1, 0.25, 1),
    )


def test_bad_date_shapes(run):
    dates = [
        "13/01/24 10:00",
        "02/30/24 10:00",
        "02/30/24 10:00",
        "3 Mär",
        "01/01/24 10:00",
        None,
    ]

    result = run("bad_date_shapes", order_feed=[line(date=text) for text in dates])

    assert_rows_equal(
        result,
        ("99/99/99 99:99", 3, 2, 1, "02/30/24 10:00"),
        ("9 aäa", 1, 1, 1, "3 Mär"),
    )


def test_conflicting_orders(run):
    rows = [
        line("1"),
        line("1"),
        line("1", None, product="Fan"),
        line("2"),
        line("2", price_each="1"),
    ]
    rows += [
        line("3", product=None),
        line("3", "later", product=None, purchase_address="x"),
    ]

    assert_rows_equal(
        run("conflicting_orders", order_feed=rows), ("2", 2, 1, 1, 1), ("3", 2, 2, 2, 0)
    )


def test_price_outliers_exclude_exactly_five_times_lower_median(run):
    rows = [
        line(price_each=price)
        for price in ("1.99", "2", "10", "11", "50", "50.01", "9e9")
    ]

    result = run("price_outliers", order_feed=rows)

    assert_rows_equal(
        result, (*rows[0][:6], Decimal(10), "low"), (*rows[5][:6], Decimal(10), "high")
    )


def test_near_duplicates_cluster_transitively_on_single_column_changes_per_product(run):
    cluster_rows = [line("1"), line("2"), line("2", price_each="1")]
    unmatched_rows = [line("1", product="Fan"), line("9", "other"), line("1", None)]

    result = run(
        "near_duplicate_clusters",
        order_feed=[*cluster_rows, *cluster_rows, *unmatched_rows],
    )

    assert_rows_equal(
        result, *((*row[:6], min(map(sha256, cluster_rows)), 3) for row in cluster_rows)
    )


def test_month_review_sample_includes_ties_at_rank_100(run):
    rows = sorted((line(str(n), None) for n in range(150)), key=sha256)
    tied_row = (None, *rows[99][:4], *rows[99][5:])

    result = run("month_review_sample", order_feed=[*rows, tied_row, line()])

    undated = [(*row[:6], None, sha256(row)) for row in [*rows[:100], tied_row]]
    assert_rows_equal(result, *undated, (*line()[:6], "2024-01", sha256(line())))


def test_run_row_loss(run):
    rows_written = {
        "same": 10,
        "repeats": 7,
        "lost": 7,
        "gained": 11,
        "uncounted": None,
    }
    records = [step(run_id, steps.READ) for run_id in rows_written]
    records += [
        step(run_id, steps.WRITE, rows=count) for run_id, count in rows_written.items()
    ]
    findings = [("repeats", "2"), ("gained", "2"), ("lost", "2 or so")]
    errors = [
        error(run_id, f"Duplicate rows found: {count}") for run_id, count in findings
    ]

    assert_rows_equal(
        run("run_row_loss", process_logs=records, error_logs=errors),
        ("same", 10, 10, 0, None, True),
        ("repeats", 10, 7, 3, 2, True),
        ("lost", 10, 7, 3, None, False),
        ("gained", 10, 11, -1, 2, False),
    )


def test_finding_columns(run):
    errors = [error("1", "Null columns: A||A| B"), error("2", "Null columns: A", 5)]
    errors += [error("3", "Missing columns: A"), error("4", "null columns: A")]
    first_seen = at(0).isoformat()
    last_seen = at(5).isoformat()

    assert_rows_equal(
        run("finding_columns", error_logs=errors),
        ("job", "null_column", "A", 2, first_seen, last_seen),
        ("job", "null_column", " B", 1, first_seen, first_seen),
        ("job", "missing_column", "A", 1, first_seen, first_seen),
    )


def test_error_signatures(run):
    errors = [error("1", "Task 12.0 lost\n\tat x")] * 2
    errors += [error("1", "Task 7.33 lost", 9, process="b")]

    result = run("error_signatures", error_logs=errors)

    assert_rows_equal(
        result,
        (steps.WRITE, "Task #.# lost", 2, 1, 2, at(0).isoformat(), at(9).isoformat()),
    )


def test_failure_streaks(run):
    records = [
        step("a", steps.WRITE, 0),
        step("c", steps.READ, 20),
        step("d", steps.WRITE, 45),
    ]
    errors = [error("b", "x", 10), error("d", "x", 40), error("e", "x", 50)]

    result = run("failure_streaks", process_logs=records, error_logs=errors)

    assert_rows_equal(
        result,
        ("job", "b", at(10), 2, at(40), 30.0),
        ("job", "e", at(50), 1, None, None),
    )


def test_audit_trail_faults(run):
    labels = [
        steps.READ,
        steps.READ,
        steps.CHECK_NULLS,
        steps.REMOVE_DUPLICATES,
        "other",
    ]
    errors = [error("r", "x", label=steps.CHECK_DUPLICATES)]

    result = run(
        "audit_trail_faults",
        process_logs=[step("r", x) for x in labels],
        error_logs=errors,
    )

    assert_rows_equal(
        result, ("r", 1, 2, "repeated"), ("r", 2, 0, "missing"), ("r", 4, 2, "rerun")
    )


def test_load_shape_changes_ignore_exactly_doubled_row_count(run):
    shapes = [(10**9, 6), (2 * 10**9, 6), (None, 5), (10**9 - 1, 6), (10**9, 7)]
    records = [step(str(n), steps.READ, n, 1, *shape) for n, shape in enumerate(shapes)]

    assert_rows_equal(
        run("load_shape_changes", process_logs=records),
        ("job", "3", "1", 10**9 - 1, 2 * 10**9, 6, 6, False, True),
        ("job", "4", "3", 10**9, 10**9 - 1, 7, 6, True, False),
    )


def test_step_duration_stats(run):
    timings = [(0, 99), (2, 10), (2, 10), (3, 40), (11, None)]
    records = [step("r", steps.READ, 0, *timing) for timing in timings]
    nan_duration_record = (*records[0][:3], float("nan"), *records[0][4:])

    result = run("step_duration_stats", process_logs=[*records, nan_duration_record])

    assert_rows_equal(result, (steps.READ, "2024-06", 4, 4.0, 2.0, 11.0, 11.0, 10.0))


def test_slowest_runs(run):
    records = [step(run_id, "only") for run_id in "fedcb"]
    records += [step("z", "y", 0, 2), step("z", "x", 8, 2)] * 2

    result = run("slowest_runs", process_logs=records)

    ties = [
        ("job", rank, run_id, 1.0, 1.0, 0.0, "only")
        for rank, run_id in enumerate("bcde", 2)
    ]
    assert_rows_equal(result, ("job", 1, "z", 10.0, 4.0, 6.0, "x"), *ties)


def test_adjacent_write_intervals_do_not_overlap(run):
    writes = [
        ("a", 0, 10),
        ("a", 1, 1),
        ("b", 10, 5),
        ("c", 9, 2),
        ("c", 9, 2),
        ("d", 5, 0),
    ]
    records = [step(run_id, steps.WRITE, *timing) for run_id, *timing in writes]

    assert_rows_equal(
        run(
            "overlapping_writes",
            process_logs=[*records, step("e", steps.WRITE, process="other")],
        ),
        ("job", "a", at(0), at(10), 1),
        ("job", "b", at(10), at(15), 1),
        ("job", "c", at(9), at(11), 2),
    )


def test_all_errors_are_sorted_chronologically_across_partitions(run):
    errors = [error("r", "x", second * 7 % 40) for second in range(40)] + [
        error("r", "x", 0)
    ]

    result = run("all_errors_in_order", error_logs=errors)

    ranked_offsets = zip([1, 1, *range(3, 42)], [0, *range(40)])
    assert result == [
        (rank, *error("r", "x", offset)) for rank, offset in ranked_offsets
    ]


def test_header_drift(run):
    drifted_header = 'Product,"Order ID",Quantity Ordered,price each,Order Date,Purchase Address,"a,b"'
    lines = make_line_rows("x/", "a.csv", " ", drifted_header) + make_line_rows(
        "x/y/", "b.csv", HEADER_LINE
    )
    lines += make_line_rows("x/", "blank.csv", "") + make_line_rows(
        "x/", "_hidden.csv", "h"
    )

    assert_rows_equal(
        run("header_drift", csv_lines=lines),
        ("x/", "a.csv", 7, "Price Each", "price each|a,b", 2),
        ("x/y/", "b.csv", 6, "", "", 0),
    )


def test_malformed_lines_and_csv_folder_scan_identify_same_data_lines(run):
    lines = make_line_rows(
        "raw/webshop/", "a.csv", "a,b", '"1,2",3', "\t", " ", "1,2,", '"a",b'
    )

    malformed = run("malformed_lines", csv_lines=lines)
    scanned = run("csv_folder_scan")

    expected = (3, "short", 1, 2), (5, "long", 3, 2), (6, "repeated_header", 2, 2)
    assert_rows_equal([row[2:] for row in malformed], *expected)
    assert_rows_equal(
        [row[1:3] for row in scanned],
        ("1,2", "3"),
        ("\t", None),
        ("1", "2"),
        ("a", "b"),
    )


def test_typed_table_checks(run):
    rows = [(0.0, ""), (-0.0, ""), *[(float("nan"), None)] * 3, (None, "")]

    result = run("typed_table_checks", ("readings",), readings=rows)

    assert_rows_equal(
        result,
        ("readings", "value", 1, 1, 6, 2, 3),
        ("readings", "unit", 2, 3, 6, 2, 3),
    )


def test_counts_duplicates_by_file_fingerprint_and_value(run):
    left = ("x", *EMPTY[1:])
    right = (None, "x", *EMPTY[2:])
    rows = [line(), line(), make_feed_row(line(), "B.csv"), left, right]

    lineage = run("source_file_lineage", order_feed=rows)

    unique_rows = [(*row[:6], "a.csv", 1, 1) for row in (left, right)]
    assert_rows_equal(lineage, (*line()[:6], "B.csv", 2, 3), *unique_rows)
    assert_rows_equal(
        run("duplicate_fingerprints"), (sha256(line()), 3), (sha256(left), 2)
    )
    assert_rows_equal(run("duplicate_summary"), (5, 6, 3, 2, 1, 2))


def test_product_price_history(run):
    prices = {1: ["5", "5.00", "9"], 2: ["5.0"], 9: ["5", "6"], 10: ["5"], 11: ["free"]}
    rows = [
        line(date=f"01/{day:02}/24 10:00", price_each=p)
        for day in prices
        for p in prices[day]
    ]

    assert_rows_equal(
        run("product_price_history", order_feed=rows * 2),
        ("Desk Lamp", date(2024, 1, 1), date(2024, 1, 9), Decimal(5), 4),
        ("Desk Lamp", date(2024, 1, 9), date(2024, 1, 10), Decimal(6), 2),
        ("Desk Lamp", date(2024, 1, 10), None, Decimal(5), 1),
    )


def test_products_bought_together(run):
    orders = {
        "1": "abcd",
        "2": "abb",
        "3": "ac",
        "4": "d",
        "5": "bA",
        "Order ID": "bc",
        None: "bc",
    }
    rows = [
        line(order_id, product=name) for order_id in orders for name in orders[order_id]
    ]

    result = run("products_bought_together", order_feed=rows)

    assert_rows_equal(result, ("a", "b", 2, 3, 3, 10 / 9), ("a", "c", 2, 3, 2, 10 / 6))


def test_product_pairs_in_large_orders_are_counted_once_per_order(run):
    rows = [line(order_id, product=str(n)) for order_id in "12" for n in range(450)]

    result = run("products_bought_together", order_feed=rows)

    assert Counter(row[2:] for row in result) == {(2, 2, 2, 1.0): 450 * 449 // 2}
