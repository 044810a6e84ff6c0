"""Evaluate the models on held-out rows against simple baselines. Error messages are synthetic."""

import random
from collections import Counter
from datetime import date, datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import collect_set

from loadledger.models.error_causes import cluster_failures
from loadledger.models.missing_product import suggest_products
from loadledger.models.run_failure import fit_failure_risk
from loadledger.models.unusual_files import detect_anomalous_files
from loadledger.models.write_duration import fit_duration_model
from loadledger.queries import predictions
from loadledger.queries import sql_parts as sql
from tests.helpers import (
    ERROR_SCHEMA,
    feed,
    create_df,
    line,
    collect_rows,
    collect_sql_rows,
)


def area_under_curve(scores, labels):
    ranks = pd.Series(scores).rank().to_numpy()
    labels = np.array(labels)
    positives = labels.sum()
    negatives = (~labels).sum()
    return (ranks[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_write_duration_mae_is_comparable_to_least_squares(spark, data_root, scale):
    data_dir = str(data_root / scale)
    ((slope, intercept),) = collect_sql_rows(
        """SELECT regr_slope(duration_seconds, record_insert),
                  regr_intercept(duration_seconds, record_insert)
           FROM (SELECT DISTINCT * FROM process_logs)
           WHERE sub_process_name = 'write parquet' AND ts_start < '2024-07-01'""",
        data_dir,
    )

    holdout = predictions.write_duration_model(spark, data_dir).toArrow().to_pandas()

    baseline_mae = (
        (intercept + slope * holdout.record_insert - holdout.duration_seconds)
        .abs()
        .mean()
    )
    assert holdout.ts_start.min() >= "2024-07-01"
    assert (
        holdout.predicted_seconds - holdout.duration_seconds
    ).abs().mean() <= 1.05 * baseline_mae


def test_duration_model_is_robust_to_outliers(spark):
    writes = [
        (row_count, 5 + row_count / 1000) for row_count in range(0, 100_000, 1000)
    ] + [(99_000, 5000.0)]

    model = fit_duration_model(
        create_df(spark, writes, "record_insert int, duration_seconds double")
    )

    assert (model.startup_seconds, model.seconds_per_row) == pytest.approx(
        (5, 0.001), rel=0.02
    )


def test_failure_risk_auc_meets_heuristic_baseline(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    expected = collect_sql_rows(
        f"""SELECT uuid, uuid IN (SELECT uuid FROM error_logs WHERE {sql.IS_FATAL}),
                   if(min(column_length) < 6, 1e6, 0) + max(duration_seconds)
            FROM process_logs WHERE sub_process_name = 'load csv from source'
            GROUP BY uuid HAVING min(ts_start) >= '2024-07-01' ORDER BY uuid""",
        data_dir,
    )

    predicted = sorted(collect_rows(predictions.run_failure_model(spark, data_dir)))

    assert [row[:2] for row in predicted] == [row[:2] for row in expected]
    (_, failed, risks), (_, _, baseline_scores) = zip(*predicted), zip(*expected)
    assert area_under_curve(risks, failed) >= area_under_curve(baseline_scores, failed)
    assert np.mean(risks) == pytest.approx(np.mean(failed), abs=0.03)


def test_failure_risk_handles_long_read_durations(spark):
    rng = np.random.default_rng(0)
    seconds = rng.uniform(4_000, 40_000, 2_000)
    failed = rng.random(2_000) < (seconds - 4_000) / 36_000
    seconds[:3] = np.nan, np.inf, 1e300
    rows = [(6, 1_000, *run) for run in zip(seconds.tolist(), failed.tolist())]
    runs_df = create_df(
        spark, rows, "width int, rows int, seconds double, failed boolean"
    )

    risks = [
        risk for (risk,) in collect_rows(runs_df.select(fit_failure_risk(runs_df)))
    ]

    assert all(0 <= risk <= 1 for risk in risks)
    baseline_auc = area_under_curve(seconds[3:], failed[3:])
    assert area_under_curve(risks[3:], failed[3:]) > baseline_auc - 0.01


@pytest.mark.parametrize(("scale", "margin"), [("sf0.001", -0.02), ("sf0.01", 0.03)])
def test_product_suggestions_against_mode_per_price_baseline(
    spark, data_root, scale, margin
):
    data_dir = str(data_root / scale)
    baseline = collect_sql_rows(
        f"""WITH priced AS (
                SELECT {sql.SIX}, product IS NOT NULL AND min(arrived_at) < '2024-10-01' AS trains
                FROM order_feed WHERE price_each IS NOT NULL GROUP BY {sql.SIX})
            SELECT {sql.SIX}, guess FROM priced
            LEFT JOIN (SELECT DISTINCT ON (price_each) price_each, product AS guess
                       FROM priced WHERE trains GROUP BY 1, 2 ORDER BY count(*) DESC, product)
            USING (price_each) WHERE NOT trains""",
        data_dir,
    )

    suggestions = collect_rows(predictions.missing_product_model(spark, data_dir))

    def accuracy(rows):
        return np.mean([row[1] == row[6] for row in rows if row[1] is not None])

    assert Counter(row[:6] for row in suggestions) == Counter(
        row[:6] for row in baseline
    )
    assert all(row[6] is not None for row in suggestions)
    assert accuracy(suggestions) >= accuracy(baseline) + margin


def test_product_suggestions_do_not_leak_holdout_labels(spark):
    holdout_fields = {"arrived_at": datetime(2024, 12, 1), "product": "Secret"}
    rows = [line("1", product="Fan", price_each="5"), line("2"), line("3")]
    rows += [
        line("4", price_each="$5.00", **holdout_fields),
        line("5", price_each="free", **holdout_fields),
    ]
    rows += [line("6", price_each="5", product=None)]

    suggestions_df = suggest_products(feed(spark, *rows), date(2024, 10, 1))

    product_by_order = dict(
        collect_rows(suggestions_df.select("order_id", "suggested_product"))
    )
    assert product_by_order == {"4": "Fan", "5": "Desk Lamp", "6": "Fan"}


def test_injected_anomalies_are_flagged_with_correct_reason(spark):
    rng = random.Random(6)

    def make_file_rows(name, rows=None, products=30, nulls=0.02):
        return [
            line(
                f"{name} {number}",
                product=f"item {rng.randrange(products)}",
                price_each=None if rng.random() < nulls else "5",
                source_file=name,
            )
            for number in range(rows or rng.randrange(170, 230))
        ]

    rows = [row for number in range(40) for row in make_file_rows(f"normal {number}")]
    rows += [(*row[:6], "resent_share", row[7]) for row in rows if row[6] == "normal 0"]
    rows += make_file_rows("size", rows=4) + make_file_rows("null_share", nulls=0.6)
    rows += (
        make_file_rows("product_mix", products=2)
        + make_file_rows("repeat_share", rows=100) * 2
    )

    anomalies_df = detect_anomalous_files(feed(spark, *rows)).where("is_unusual")

    injected = ["size", "null_share", "repeat_share", "resent_share", "product_mix"]
    assert dict(collect_rows(anomalies_df.select("source_file", "main_reason"))) == {
        n: n for n in injected
    }


def test_failures_cluster_by_message_and_stack_trace(spark):
    trace = "".join(
        f"\n\tat a.Lease.{name}(Lease.java:{{n}})" for name in ("get", "renew", "run")
    )
    messages_by_cause = {
        "disk": [
            "Task {n} failed on node-{n}.example: disk is full",
            "Task {n} aborted: disk full",
        ],
        "column": [
            "No column named 'c{n}' among {n} columns",
            "No column named `x y` among columns",
        ],
        "lease": ["Lock {n} expired" + trace, "Somebody else holds s3://b/{n}" + trace],
        "names": ["Missing columns: A|B", "Missing columns: Price Each"],
        "empty": [""],
    }
    records = [
        (str(n), cause, "job", step, "", message.format(n=n))
        for cause, messages in messages_by_cause.items()
        for message, step in zip(messages, ["write parquet", "cast order date"])
        for n in range(3)
    ]
    warning = ("0", "warning", "job", "check duplicates", "", "Duplicate rows found: 1")
    errors_df = create_df(spark, [*records, *records, warning], ERROR_SCHEMA)

    clustered_df = cluster_failures(errors_df)
    members_df = clustered_df.groupBy("cluster_id", "cluster_size").agg(
        collect_set("uuid")
    )

    actual = sorted((members, size) for _, size, members in collect_rows(members_df))
    assert actual == sorted(
        ((cause,), 3 * len(texts)) for cause, texts in messages_by_cause.items()
    )


@pytest.mark.parametrize("tables", ["awkward_dir", "empty_dir"])
@pytest.mark.parametrize(
    ("query", "is_sound"),
    [
        (predictions.write_duration_model, "predicted_seconds between 0 and 1e12"),
        (predictions.run_failure_model, "failure_risk between 0 and 1"),
        (predictions.missing_product_model, "suggested_product is not null"),
        (predictions.unusual_files_model, "anomaly_score between 0 and 1e12"),
        (predictions.error_cause_clusters, "cause is not null and cluster_size > 0"),
    ],
)
def test_models_handle_edge_case_and_empty_tables(
    spark, request, tables, query, is_sound
):
    validity_flags = collect_rows(
        query(spark, request.getfixturevalue(tables)).selectExpr(is_sound)
    )

    assert set(validity_flags) == (set() if tables == "empty_dir" else {(True,)})


def test_partner_failures_cluster_by_originating_frame(spark, data_root):
    """Use each record's innermost non-retry stack frame as its ground-truth cause."""
    data_dir = str(data_root / "sf0.1")
    origin_expr = r"regexp_extract(replace(error_message, 'at loader.retry', ''), 'at loader\.\w+')"
    statement = (
        f"SELECT uuid || log_timestamp, nullif({origin_expr}, '') FROM failure_logs"
    )
    cause_by_record = dict(collect_sql_rows(statement, data_dir))

    actual = predictions.partner_failure_causes(spark, data_dir).toPandas()

    crosstab = pd.crosstab(
        actual.cluster_id, (actual.uuid + actual.log_timestamp).map(cause_by_record)
    )
    assert (
        min(crosstab.max(axis=0).sum(), crosstab.max(axis=1).sum())
        > 0.99 * crosstab.sum().sum()
    )
    assert actual.cluster_id.isin(crosstab.index).mean() > 0.99
