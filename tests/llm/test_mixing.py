from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from loadledger.llm import queries, recipes
from loadledger.llm.mixing import Marginal, fit_mixture
from loadledger.operators.joins import BROADCAST_LIMIT_SETTING
from tests.helpers import create_df, collect_rows
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS, with_conflicting_columns

DOC_TOKENS_SCHEMA = "doc_id bigint, source string, lang string, tokens bigint"


def shares(df, group_col, weight_col):
    totals = dict(collect_rows(df.groupBy(group_col).agg(F.sum(weight_col))))
    return {value: total / sum(totals.values()) for value, total in totals.items()}


def test_fits_three_correlated_marginals_simultaneously(spark):
    docs_df = spark.range(60_000).selectExpr(
        "id as doc_id",
        "case when id % 10 < 6 then 'web' when id % 10 < 8 then 'books' end as source",
        "if(id % 10 < 3 or id % 7 < 3, 'en', 'de') as lang",
        "id % 11 % 3 as topic",
        "10 + id % 13 as tokens",
    )
    targets = {
        "source": {"web": 0.4, "books": 0.35, None: 0.25},
        "lang": {"en": 0.5, "de": 0.5},
        "topic": dict.fromkeys(range(3), 1 / 3),
    }
    marginals = [
        Marginal("source", {"web": 0.4, "books": 0.35}),
        Marginal("lang", targets["lang"]),
        Marginal("topic", exponent=0),
    ]

    mixture = fit_mixture(docs_df, marginals, "tokens", keep_share=0.3)

    docs_df = mixture.weigh(docs_df)
    sample_df = docs_df.where(mixture.sampled())
    for column, target_shares in targets.items():
        assert shares(
            docs_df, column, mixture.probability() * col("tokens")
        ) == pytest.approx(target_shares)
        assert shares(sample_df, column, "tokens") == pytest.approx(
            target_shares, abs=0.015
        )
    assert sample_df.count() == pytest.approx(18_000, rel=0.03)
    assert (
        docs_df.repartition(5).where(mixture.sampled()).exceptAll(sample_df).isEmpty()
    )
    assert not docs_df.where(mixture.sampled(seed=1)).exceptAll(sample_df).isEmpty()


def test_fully_samples_scarce_source_and_redistributes_shortfall(spark):
    rows = [
        (1, "a", "", 10),
        (2, "b", "", 500),
        (3, "c", "", 490),
        (4, "unwanted", "", 1_000),
    ]
    docs_df = create_df(spark, rows, DOC_TOKENS_SCHEMA)

    mixture = fit_mixture(
        docs_df, [Marginal("source", {"a": 0.5, "b": 0.25, "c": 0.25})], "tokens", 0.25
    )

    probabilities = dict(
        collect_rows(mixture.weigh(docs_df).select("source", mixture.probability()))
    )
    assert probabilities == pytest.approx({"a": 1, "b": 0.49, "c": 0.5, "unwanted": 0})


def test_reports_unmet_targets_when_marginals_conflict(spark):
    docs_df = create_df(
        spark,
        [(1, "a", "en", 100), (2, "b", "de", 100), (3, "b", "de", None)],
        DOC_TOKENS_SCHEMA,
    )
    marginals = [
        Marginal("source", {"a": 0.9, "b": 0.1}),
        Marginal("lang", {"en": 0.5, "de": 0.5}),
    ]

    source_levels_df, _ = fit_mixture(docs_df, marginals, "tokens", 0.5).levels

    token_counts = source_levels_df.toPandas().set_index("value")
    assert token_counts.target_tokens.to_dict() == pytest.approx({"a": 90, "b": 10})
    assert token_counts.expected_tokens.to_dict() == pytest.approx({"a": 50, "b": 50})


def test_samples_many_equal_sized_sources_at_half_rate(spark):
    docs_df = spark.range(300).selectExpr(
        "id as doc_id",
        "'two words' as text",
        "concat('s', id) as source",
        "'en' as lang",
    )

    profiled_df, mixture = recipes.balanced_mixture(docs_df)

    probabilities = [
        probability
        for (probability,) in collect_rows(profiled_df.select(mixture.probability()))
    ]
    assert probabilities == pytest.approx([0.5] * 300)


@pytest.mark.parametrize("cells_in_memory", [1_000, 0])
def test_meets_per_value_token_targets(spark, settings, cells_in_memory):
    settings({BROADCAST_LIMIT_SETTING: "1000"})
    rows = [
        (n, f"s{n}" if n else None, lang, 100 + n + lang_index * (n % 3))
        for n in range(250)
        for lang_index, lang in enumerate(["en", None])
    ]
    docs_df = create_df(spark, rows, DOC_TOKENS_SCHEMA)
    marginals = [Marginal("source", exponent=0.5), Marginal("lang", exponent=0)]

    mixture = fit_mixture(docs_df, marginals, "tokens", 0.3, cells_in_memory)

    result_pdf = mixture.weigh(docs_df).toPandas()
    result_pdf["expected"] = result_pdf.tokens * result_pdf.probability
    assert len(result_pdf) == len(rows)
    for marginal in marginals:
        totals = result_pdf.groupby(marginal.column, dropna=False)[
            ["tokens", "expected"]
        ].sum()
        weights = totals.tokens**marginal.exponent
        target_tokens = 0.3 * result_pdf.tokens.sum() * weights / weights.sum()
        assert totals.expected.tolist() == pytest.approx(target_tokens.tolist())


def test_handles_edge_case_rows_and_empty_input(spark):
    texts = [*EDGE_CASE_TEXTS, "long " * 600_000]
    rows = [(n or None, text, None, None) for n, text in enumerate(texts)] * 2
    docs_df = create_df(
        spark, rows, "doc_id bigint, text string, source string, lang string"
    )

    profiled_df, mixture = recipes.balanced_mixture(with_conflicting_columns(docs_df))

    decisions = collect_rows(
        profiled_df.select("doc_id", "n_tokens_", "topic", mixture.sampled())
    )
    assert set(Counter(decisions).values()) == {2}
    assert {row[:3] for row in decisions} == {
        (r[0], len(brute_force.words(r[1])), "mine") for r in rows
    }
    profiled_df, mixture = recipes.balanced_mixture(docs_df.limit(0))
    assert profiled_df.where(mixture.sampled()).isEmpty()


def test_query_meets_temperature_scaled_targets(spark, data_root):
    result_pdf = queries.source_mixture(spark, str(data_root / "sf0.1")).toPandas()

    result_pdf["expected"] = result_pdf.n_tokens * result_pdf.probability
    assert result_pdf.expected.sum() == pytest.approx(result_pdf.n_tokens.sum() / 2)
    for column, exponent in {"source": 0.5, "lang": 0.7, "topic": 0.7}.items():
        totals = result_pdf.groupby(column)[["n_tokens", "expected"]].sum()
        ratios = totals.expected / totals.n_tokens**exponent
        assert ratios.max() == pytest.approx(ratios.min())
