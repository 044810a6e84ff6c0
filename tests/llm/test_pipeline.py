import random

import pytest

import corpus_pipeline
from tests.helpers import create_df, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    generate_text,
    with_conflicting_columns,
)

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"
GOOD = range(200)
JUNK = range(200, 260)
COPIES = range(260, 280)
LEAKED = range(280, 290)


@pytest.fixture(scope="module")
def tables(spark):
    """Build inputs with clean text, spam, exact and near duplicates, benchmark leaks and edge cases."""
    rng = random.Random(11)
    benchmark_items = [(n, generate_text(rng, 30)) for n in LEAKED]
    texts = [generate_text(rng, rng.randrange(150, 250)) for _ in GOOD]
    texts += [f"{generate_text(rng, 1)}!! $$$ " * 80 for _ in JUNK]
    texts += [apply_random_edits(rng, texts[n % 5], n % 2) for n in COPIES]
    texts += [f"{generate_text(rng, 170)} {item}" for _, item in benchmark_items]
    rows = [
        (
            n,
            text,
            rng.choice(["en", "de", None]),
            rng.choice(["web"] * 5 + ["books", None]),
        )
        for n, text in enumerate([*texts, *EDGE_CASE_TEXTS])
    ]
    labels = [(n, int(n in GOOD)) for n in (*GOOD, *JUNK)]
    return {
        "documents": with_conflicting_columns(
            create_df(spark, [*rows, rows[7]], DOCUMENT_SCHEMA)
        ),
        "labels": create_df(spark, labels, "doc_id bigint, quality int"),
        "benchmark": create_df(spark, benchmark_items, "item_id bigint, text string"),
    }


def test_each_stage_removes_expected_documents(spark, tables, tmp_path):
    for name, df in tables.items():
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    docs_df, ids_by_stage = tables["documents"], {}

    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == tables["documents"].dtypes
        stage(spark, docs_df, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        ids_by_stage[name] = sorted(
            i for (i,) in collect_rows(docs_df.select("doc_id")) if i < LEAKED.stop
        )

    assert ids_by_stage["quality"] == sorted([*GOOD, 7, *COPIES, *LEAKED])
    assert ids_by_stage["near_duplicates"] == [*GOOD, *LEAKED]
    assert ids_by_stage["decontamination"] == [*GOOD]
    assert 70 < len(ids_by_stage["mixing"]) < 130
    assert ids_by_stage["token_output"] == ids_by_stage["mixing"]


def test_run_on_empty_tables(spark, tables, tmp_path):
    for name, df in tables.items():
        df.limit(0).write.parquet(str(tmp_path / f"{name}.parquet"))

    result_df = corpus_pipeline.run(spark, str(tmp_path))

    assert result_df.columns[:4] == ["doc_id", "start", "n_tokens", "ids_crc32"]
    assert result_df.isEmpty()
