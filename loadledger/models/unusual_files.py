"""Detect anomalous file deliveries using robust z-scores.

Each feature is centred on its median across all files and scaled by its interquartile range (IQR),
so outliers cannot distort the baseline they are scored against.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exp,
    greatest,
    lit,
    log,
    percentile_approx,
    sqrt,
    struct,
    try_divide,
)

from loadledger.operators.joins import broadcast_if_small
from loadledger.reports.deliveries import file_scorecard
from loadledger.scratch import checkpoint

# Lower bound on each feature's scale, for feeds with almost no variation between files.
_MIN_SCALE = {
    "size": 0.1,
    "null_share": 0.01,
    "bad_date_share": 0.01,
    "repeat_share": 0.01,
    "resent_share": 0.02,
    "product_mix": 0.002,
}
_IQR_PER_STDDEV = 1.349


@dataclass(frozen=True)
class FeatureBaseline:
    """Robust estimates of a feature's location and scale."""

    centre: float
    spread: float


def _product_mix_distance(feed: DataFrame) -> DataFrame:
    """Compute each file's squared distance from the feed's product distribution, minus a constant.

    A file's squared shares are estimated from pairs of distinct lines. This avoids the bias that
    would make a small file look anomalous just because it contains few products.
    """
    counts = (
        feed.filter("product is not null").groupBy("source_file", "product").count()
    )
    totals = broadcast_if_small(
        counts.groupBy("product").agg(F.sum("count").alias("overall"))
    )
    total_lines = totals.agg(F.sum("overall")).first()[0] or 1
    count = col("count").cast("double")
    squared_term = try_divide(
        F.sum(count * (count - 1)), F.sum(count) * (F.sum(count) - 1)
    )
    cross_term = F.sum(count * col("overall") / total_lines) / F.sum(count)
    by_file = counts.join(totals, "product").groupBy("source_file")
    return by_file.agg((squared_term - 2 * cross_term).alias("product_mix"))


def extract_file_features(feed: DataFrame) -> DataFrame:
    """Return one row per file with its ``row_count`` and anomaly detection features."""
    row_count = col("row_count")
    features = file_scorecard(feed).select(
        "source_file",
        row_count,
        log(row_count).alias("size"),
        (col("rows_with_null") / row_count).alias("null_share"),
        (col("bad_dates") / row_count).alias("bad_date_share"),
        (col("surplus_rows") / row_count).alias("repeat_share"),
        (col("seen_earlier") / row_count).alias("resent_share"),
    )
    return features.join(_product_mix_distance(feed), "source_file", "left")


def fit_baselines(features: DataFrame) -> dict[str, FeatureBaseline]:
    """Estimate the median and IQR-based scale of each feature."""
    stats = features.agg(
        *(percentile_approx(name, [0.25, 0.5, 0.75]) for name in _MIN_SCALE)
    )
    baselines = {}
    for (name, min_scale), quartiles in zip(_MIN_SCALE.items(), stats.first()):
        q1, median, q3 = quartiles or (0.0, 0.0, 0.0)
        baselines[name] = FeatureBaseline(
            median, max((q3 - q1) / _IQR_PER_STDDEV, min_scale)
        )
    return baselines


def score_files(
    features: DataFrame, baselines: dict[str, FeatureBaseline], threshold: float = 5.0
) -> DataFrame:
    """Compute each file's ``anomaly_score``, ``main_reason`` and ``is_unusual`` flag."""
    # Shares are noisier in smaller-than-median files, by a factor of sqrt(median rows / rows).
    noise_factor = exp(greatest(baselines["size"].centre - col("size"), lit(0.0)) / 2)

    def z_score(name: str) -> Column:
        deviation = F.abs(col(name) - baselines[name].centre) / baselines[name].spread
        return coalesce(
            deviation if name == "size" else deviation / noise_factor, lit(0.0)
        )

    score = sqrt(sum(z_score(name) ** 2 for name in baselines))
    top_feature = greatest(
        *(
            struct(z_score(name).alias("distance"), lit(name).alias("trait"))
            for name in baselines
        )
    )
    return features.select(
        "source_file",
        "row_count",
        "null_share",
        "bad_date_share",
        "repeat_share",
        "resent_share",
        z_score("product_mix").alias("product_mix_score"),
        score.alias("anomaly_score"),
        top_feature["trait"].alias("main_reason"),
        (score > threshold).alias("is_unusual"),
    )


def detect_anomalous_files(feed: DataFrame) -> DataFrame:
    """Fit baselines on the feed's files and score those same files."""
    features = checkpoint(extract_file_features(feed))
    return score_files(features, fit_baselines(features))
