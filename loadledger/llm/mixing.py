"""Sample a corpus so that its tokens meet target shares of source, language and topic at once.

Iterative proportional fitting, or raking (Deming and Stephan, 1940), finds one factor per value of
each column. A document's sampling probability is the product of its factors, capped at 1, so
sampling is without replacement. The corpus is aggregated and then joined to the factors, which
shuffles it only for a column with too many values to broadcast.

Duplicate rows are counted, and rows with the same ``doc_id`` share one random draw. Null is treated
as a regular value, null token counts are 0, and empty input produces empty output. Other columns
are neither read nor changed.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    exp,
    least,
    lit,
    log,
    shiftrightunsigned,
    when,
    xxhash64,
)

from loadledger.functions.columns import column, unique_column_name
from loadledger.llm.frames import work_tables
from loadledger.llm.words import chunks, split_words
from loadledger.operators.joins import broadcast_if_small, join_null_safe
from loadledger.scratch import checkpoint

_KEYWORD_BYTES = 5
_MAX_SWEEPS = 1_000
_TOLERANCE = 1e-9
_EPSILON = 1e-300


@dataclass(frozen=True)
class Marginal:
    """The target distribution of tokens over the values of ``column``.

    With ``shares``, the listed values get those shares and all others together get the remainder.
    Otherwise each value's share is proportional to its token count raised to ``exponent``: 1 keeps
    the current distribution, and 0 makes it uniform.
    """

    column: str
    shares: Mapping[str, float] | None = None
    exponent: float = 1.0

    def level(self) -> Column:
        """Return the value a row is weighted by. With ``shares``, unlisted values map to null."""
        value = column(self.column).cast("string")
        return (
            value if self.shares is None else when(value.isin(list(self.shares)), value)
        )


def _with_probability(
    df: DataFrame, keys: Sequence[Column], levels: Sequence[DataFrame], output_col: str
) -> DataFrame:
    df = df.withColumn(output_col, lit(0.0))
    value_col = unique_column_name(df, "level_value")
    log_col = unique_column_name(df, "level_log_factor")
    for key, level in zip(keys, levels):
        factors = level.select(
            col("value").alias(value_col), col("log_factor").alias(log_col)
        )
        df = df.join(factors, key.eqNullSafe(col(value_col)), "left")
        df = df.withColumn(
            output_col, col(output_col) + coalesce(log_col, lit(0.0))
        ).drop(value_col, log_col)
    return df.withColumn(output_col, exp(least(output_col, lit(0.0))))


@dataclass(frozen=True)
class Mixture:
    """Calibrated sampling probabilities.

    ``levels`` has a table for each marginal, with the ``log_factor``, ``target_tokens`` and
    ``expected_tokens`` of every ``value``. If the targets are infeasible, the last two columns show
    the gap.
    """

    marginals: list[Marginal]
    levels: list[DataFrame]
    probability_column: str

    def weigh(self, docs: DataFrame) -> DataFrame:
        """Add ``probability_column`` to ``docs``. Values unseen in the fit get a factor of 1."""
        keys = [marginal.level() for marginal in self.marginals]
        return _with_probability(docs, keys, self.levels, self.probability_column)

    def probability(self) -> Column:
        """Return the sampling probability column added by :meth:`weigh`."""
        return col(self.probability_column)

    def sampled(self, seed: int = 0) -> Column:
        """Return whether a weighted row is sampled. Hashes ``doc_id`` for deterministic retries."""
        draw = shiftrightunsigned(xxhash64(lit(seed), "doc_id"), 11) / float(1 << 53)
        return draw < self.probability()


def _compute_target_tokens(
    marginal: Marginal, cells: DataFrame, level_col: str, budget: float
) -> DataFrame:
    """Allocate tokens per level, capping each at its supply and redistributing the shortfall."""
    value, supply = col("value"), col("supply")
    levels = cells.groupBy(col(level_col).alias("value")).agg(
        F.sum("tokens").alias("supply")
    )
    if marginal.shares is None:
        weight = when(supply > 0, supply**marginal.exponent).otherwise(0.0)
    else:
        cases = (
            when(value == level, float(share))
            for level, share in marginal.shares.items()
        )
        weight = coalesce(*cases, lit(max(1.0 - sum(marginal.shares.values()), 0.0)))
    scale = 0.0
    while True:
        is_capped = supply <= weight * scale
        sums = F.sum(when(is_capped, supply).otherwise(0.0)), F.sum(
            when(~is_capped, weight)
        )
        capped_tokens, uncapped_weight = levels.agg(*sums).first()
        if not uncapped_weight or (budget - capped_tokens) / uncapped_weight <= scale:
            return levels.select(
                value, least(supply, weight * scale).alias("target_tokens")
            )
        scale = (budget - capped_tokens) / uncapped_weight


def _rake_in_memory(
    cells: DataFrame, names: list[str], targets: list[DataFrame], tolerance: float
) -> list[DataFrame]:
    """Rake on the driver and return ``targets`` with ``log_factor`` and ``expected_tokens``."""
    table = cells.toArrow().sort_by([(name, "ascending") for name in names])
    levels = [target.toArrow().sort_by("value") for target in targets]
    indices = [
        pc.index_in(table[name], level["value"]).to_numpy()
        for name, level in zip(names, levels)
    ]
    tokens = table["tokens"].to_numpy()
    log_factors = [np.zeros(len(level)) for level in levels]

    def compute_expected(axis: int) -> np.ndarray:
        probs = np.exp(
            np.minimum(sum(logs[idx] for logs, idx in zip(log_factors, indices)), 0)
        )
        return np.bincount(indices[axis], tokens * probs, len(levels[axis])).astype(
            np.float64
        )

    def build_level_df(axis: int) -> DataFrame:
        level = levels[axis].append_column("log_factor", pa.array(log_factors[axis]))
        level = level.append_column("expected_tokens", pa.array(compute_expected(axis)))
        return broadcast_if_small(cells.sparkSession.createDataFrame(level))

    for _ in range(_MAX_SWEEPS):
        total_error = 0.0
        for axis, level_table in enumerate(levels):
            expected, target = (
                compute_expected(axis),
                level_table["target_tokens"].to_numpy(),
            )
            total_error += np.abs(expected - target).sum()
            log_factors[axis] += np.log(target + _EPSILON) - np.log(expected + _EPSILON)
        if total_error <= tolerance:
            break
    return [build_level_df(axis) for axis in range(len(names))]


def _rake_in_spark(
    cells: DataFrame, names: list[str], targets: list[DataFrame], tolerance: float
) -> list[DataFrame]:
    """Rake like :func:`_rake_in_memory`, without collecting cells or levels to the driver."""
    keys = list(map(col, names))
    expected = col("expected_tokens")
    target = col("target_tokens")
    levels = [
        broadcast_if_small(df.withColumn("log_factor", lit(0.0))) for df in targets
    ]
    step = log(target + _EPSILON) - log(expected + _EPSILON)

    def compute_expected(axis: int) -> DataFrame:
        weighted = _with_probability(cells, keys, levels, "chance")
        tokens = F.sum(col("tokens") * col("chance")).alias("expected_tokens")
        sums = weighted.groupBy(keys[axis].alias("value")).agg(tokens)
        return join_null_safe(sums, levels[axis].drop("expected_tokens"), ["value"])

    # Materialise for accurate size statistics; estimates for chained joins grow without bound.
    with work_tables(cells.sparkSession) as materialise:
        for _ in range(_MAX_SWEEPS):
            total_error = 0.0
            for axis in range(len(names)):
                updated = materialise(
                    compute_expected(axis).withColumn(
                        "log_factor", col("log_factor") + step
                    )
                )
                total_error += updated.agg(F.sum(F.abs(expected - target))).first()[0]
                levels[axis] = broadcast_if_small(updated)
            if total_error <= tolerance:
                break
        return [
            broadcast_if_small(compute_expected(axis)) for axis in range(len(names))
        ]


def fit_mixture(
    docs: DataFrame,
    marginals: Sequence[Marginal],
    tokens_col: str,
    keep_share: float,
    max_driver_cells: int = 1_000_000,
) -> Mixture:
    """Fit probabilities that sample ``keep_share`` of all tokens and match the marginals.

    The fit needs only the sum of ``tokens_col`` per cell (combination of values). Up to
    ``max_driver_cells`` cells are collected to the driver, which saves several jobs per iteration.
    Larger inputs are raked in Spark, with the same result.
    """
    names = [f"value_{axis}" for axis in range(len(marginals))]
    group_keys = (
        marginal.level().alias(name) for marginal, name in zip(marginals, names)
    )
    total = coalesce(F.sum(column(tokens_col)), lit(0)).cast("double")
    cells = checkpoint(docs.groupBy(*group_keys).agg(total.alias("tokens")))
    n_cells, supply = cells.agg(count("*"), coalesce(F.sum("tokens"), lit(0.0))).first()
    targets = [
        _compute_target_tokens(m, cells, name, keep_share * supply)
        for m, name in zip(marginals, names)
    ]
    rake = _rake_in_memory if n_cells <= max_driver_cells else _rake_in_spark
    levels = rake(cells, names, targets, _TOLERANCE * supply)
    return Mixture(list(marginals), levels, unique_column_name(docs, "probability"))


def text_profile(n_topics: int = 8) -> Column:
    """Derive ``n_tokens`` and ``topic`` from the ``text`` column, for a corpus that has neither.

    Tokens are whitespace-separated words. Words of five bytes or more are hashed into ``n_topics``
    buckets, and a text's topic is the bucket with the most distinct words, so texts with similar
    vocabulary tend to share a topic. A null text has no tokens and topic 0.
    """

    def profile_batch(texts: pa.Array) -> pa.Array:
        words = split_words(texts)
        text_ids, word_ids, _ = words.counts()
        buckets = (words.vocabulary_hashes() % np.uint64(n_topics)).view(np.int64)
        is_keyword = words.vocabulary_bytes() >= _KEYWORD_BYTES
        votes = np.bincount(
            text_ids * n_topics + buckets[word_ids],
            is_keyword[word_ids],
            len(texts) * n_topics,
        )
        topic = votes.reshape(-1, n_topics).argmax(axis=1).astype(np.int32)
        return pa.StructArray.from_arrays(
            [words.per_text, topic], ["n_tokens", "topic"]
        )

    @arrow_udf("struct<n_tokens: long, topic: int>")
    def profile_texts(texts: pa.Array) -> pa.Array:
        batches = chunks([pa.record_batch({"text": texts})])
        return pa.concat_arrays([profile_batch(batch["text"]) for batch in batches])

    return profile_texts("text")
