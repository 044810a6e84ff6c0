"""Predict the probability that a run hits a fatal error, using only its first step."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    cbrt,
    coalesce,
    col,
    exp,
    greatest,
    lit,
    log1p,
    when,
)

from loadledger import steps
from loadledger.functions.numbers import is_finite
from loadledger.orders import ORDER_COLUMNS
from loadledger.reports.lookup import union_logs
from loadledger.scratch import checkpoint


def first_steps(step_log: DataFrame, error_log: DataFrame) -> DataFrame:
    """Return the read step's metrics and a ``failed`` label for each run that read its input."""
    return (
        union_logs(
            step_log.filter(steps.labelled(steps.READ)),
            error_log.filter(steps.is_fatal()),
        )
        .groupBy("uuid")
        .agg(
            F.min("ts_start").alias("ts_start"),
            F.min("column_length").alias("width"),
            F.max("record_insert").alias("rows"),
            F.max("duration_seconds").alias("seconds"),
            bool_or(col("log_name") == "error").alias("failed"),
        )
        .filter("ts_start is not null")
    )


def _features() -> list[Column]:
    """Build the model's feature expressions.

    Missing columns fail the column check; slow reads and large inputs correlate with lost tasks.
    The double log transform preserves the order of durations while dampening extreme outliers.
    """
    has_missing_columns = coalesce(col("width") < len(ORDER_COLUMNS), lit(False))
    seconds = greatest("seconds", lit(0.0))
    return [
        has_missing_columns.cast("double"),
        when(is_finite(seconds), log1p(log1p(seconds))).otherwise(0.0),
        (~is_finite(seconds)).cast("double"),
        cbrt(greatest("rows", lit(0))),
    ]


def fit_failure_risk(train_df: DataFrame) -> Column:
    """Fit a logistic regression on :func:`first_steps` rows and return its scoring expression."""
    features = array_to_vector(array(*_features()))
    examples = train_df.select(features, col("failed").cast("double")).toDF(
        "features", "label"
    )
    failure_rate = examples.agg(avg("label")).first()[0] or 0.0
    if failure_rate in (0.0, 1.0):
        return lit(failure_rate)
    model = LogisticRegression(regParam=0.001, maxIter=25, tol=1e-4).fit(examples)
    terms = (
        float(weight) * feature
        for weight, feature in zip(model.coefficients, _features())
    )
    return 1 / (1 + exp(-sum(terms, model.intercept)))


def predict_later_runs(
    step_log: DataFrame, error_log: DataFrame, train_before: str
) -> DataFrame:
    """Train on runs that started before ``train_before`` and predict failure risk for the rest."""
    runs = checkpoint(first_steps(step_log, error_log))
    is_training = col("ts_start") < train_before
    risk = fit_failure_risk(runs.filter(is_training))
    return runs.filter(~is_training).select(
        "uuid", "failed", risk.alias("failure_risk")
    )
