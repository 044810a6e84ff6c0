"""Model write duration as a fixed startup time plus a per-row cost."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, try_divide

from loadledger import steps
from loadledger.functions.numbers import is_finite
from loadledger.scratch import checkpoint

_IRLS_ITERATIONS = 5
_EPSILON_SECONDS = 0.01


@dataclass(frozen=True)
class LinearDurationModel:
    """A fitted linear model of write duration by row count."""

    startup_seconds: float
    seconds_per_row: float

    def predict(self, row_count: Column) -> Column:
        """Predict the seconds needed to write ``row_count`` rows, clamped at zero."""
        return greatest(
            self.startup_seconds + self.seconds_per_row * row_count, lit(0.0)
        )


def timed_writes(step_log: DataFrame) -> DataFrame:
    """Return the distinct write records that have a row count and a finite duration."""
    is_valid = col("record_insert").isNotNull() & is_finite(col("duration_seconds"))
    return step_log.filter(steps.labelled(steps.WRITE) & is_valid).distinct()


def _least_squares(points: DataFrame, weight: Column) -> LinearDurationModel:
    x, y = col("rows"), col("seconds")
    means = (
        try_divide(F.sum(weight * term), F.sum(weight)) for term in (x, y, x * x, x * y)
    )
    mean_x, mean_y, mean_xx, mean_xy = (
        mean or 0.0 for mean in points.agg(*means).first()
    )
    variance = mean_xx - mean_x**2
    slope = (
        (mean_xy - mean_x * mean_y) / variance if variance > 1e-12 * mean_xx else 0.0
    )
    return LinearDurationModel(mean_y - slope * mean_x, slope)


def fit_duration_model(writes: DataFrame) -> LinearDurationModel:
    """Fit an approximate least absolute deviations model, which is robust to a few stalled writes.

    Uses iteratively reweighted least squares (IRLS): start from ordinary least squares, then weight
    each write by its inverse absolute residual. Each iteration is one aggregation to four values.
    """
    columns = col("record_insert").cast("double"), col("duration_seconds")
    points = checkpoint(writes.select(*columns).toDF("rows", "seconds"))
    model = _least_squares(points, lit(1.0))
    for _ in range(_IRLS_ITERATIONS):
        abs_residual = F.abs(col("seconds") - model.predict(col("rows")))
        model = _least_squares(
            points, 1 / greatest(abs_residual, lit(_EPSILON_SECONDS))
        )
    return model


def predict_later_writes(step_log: DataFrame, train_before: str) -> DataFrame:
    """Train on writes that started before ``train_before`` and predict durations for the rest."""
    writes = timed_writes(step_log)
    is_training = col("ts_start") < train_before
    prediction = fit_duration_model(writes.filter(is_training)).predict(
        col("record_insert")
    )
    output_columns = ["uuid", "ts_start", "record_insert", "duration_seconds"]
    return writes.filter(~is_training).select(
        *output_columns, prediction.alias("predicted_seconds")
    )
