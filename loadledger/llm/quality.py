"""An interpretable text quality classifier built from a few lookup tables.

A score depends only on the text. Null text is scored as empty text, equal texts get equal scores,
and other columns are neither read nor changed. Texts are never truncated, duplicate rows are
preserved, and empty input produces empty output.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, xxhash64

from loadledger.llm.additive_model import AdditiveModel, Boosting, fit_additive_model
from loadledger.llm.arrays import from_lists, to_lists
from loadledger.llm.text_features import FEATURES, text_features
from loadledger.llm.words import chunks


def _map_text_features(
    convert: Callable[[np.ndarray], pa.Array], result_type: str
) -> Column:
    @arrow_udf(result_type)
    def extract_features(texts: pa.Array) -> pa.Array:
        batches = chunks([pa.record_batch({"text": texts})])
        return pa.concat_arrays(
            [convert(text_features(batch["text"])) for batch in batches]
        )

    return extract_features("text")


def _as_lists(features: np.ndarray) -> pa.Array:
    return to_lists(features.ravel(), np.full(len(features), len(FEATURES)))


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = 50_000,
    boosting: Boosting = Boosting(),
) -> AdditiveModel:
    """Train a model to predict ``labels.quality`` (0 or 1) from text, joined on ``doc_id``.

    The model is fitted to at most ``max_training_rows`` labelled documents, sampled by a hash of
    their id. Their features are collected to the driver, but not their text. Null ids and labels
    are ignored, and duplicate ids are deduplicated, keeping the lowest label. With no labels, every
    text scores 0.5.
    """
    sample = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").cast("double").alias("quality"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_training_rows)
    )
    examples = (
        docs.select("doc_id", "text")
        .join(broadcast(sample), "doc_id")
        .select(
            "doc_id",
            "quality",
            _map_text_features(_as_lists, "array<double>").alias("features"),
        )
        .groupBy("doc_id", "quality")
        .agg(F.min("features").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    features = from_lists(examples["features"])[0].reshape(-1, len(FEATURES))
    return fit_additive_model(features, examples["quality"].to_numpy(), boosting)


def quality_score(model: AdditiveModel) -> Column:
    """Return the predicted probability that the ``text`` column is high quality."""
    return _map_text_features(
        lambda features: pa.array(model.probability(features)), "double"
    )


def filter_by_quality(
    docs: DataFrame, model: AdditiveModel, threshold: float = 0.7
) -> DataFrame:
    """Filter ``docs`` to the rows that score at least ``threshold``, without a shuffle."""
    return docs.filter(quality_score(model) >= threshold)
