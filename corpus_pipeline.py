"""Corpus pipeline: quality filtering, deduplication, decontamination, mixing and tokenization.

Every stage takes ``(spark, docs, data_dir)``, where ``data_dir`` contains the ``documents``,
``labels`` and ``benchmark`` tables. All stages but the last return a subset of ``docs`` with the
same columns. Every stage treats null text as empty and returns no rows for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from loadledger.functions.columns import columns
from loadledger.llm import recipes
from loadledger.llm.decontamination import remove_contaminated
from loadledger.llm.jaccard_join import drop_near_duplicates
from loadledger.llm.quality import filter_by_quality
from loadledger.scratch import new_scratch_path, write_table
from loadledger.sources.files import join_path
from loadledger.sources.tables import read_table


def filter_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Filter documents with the quality classifier. Returns no rows if there are no labels."""
    model = recipes.quality_model(docs, read_table(spark, data_dir, "labels"))
    return filter_by_quality(docs, model, recipes.MIN_QUALITY)


def deduplicate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping a single row with the smallest id per group."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps the benchmark."""
    return remove_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sample a rebalanced half of the tokens. A null source or language is its own group."""
    profiled_df, mixture = recipes.balanced_mixture(docs)
    return profiled_df.filter(mixture.sampled()).select(columns(docs.columns))


def write_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write every row to the compressed token stream and return its position and checksum."""
    return recipes.write_and_summarize_tokens(docs)


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each result to shared scratch storage."""
    docs = read_table(spark, data_dir, "documents")
    scratch_dir = new_scratch_path(spark)
    for name, stage in STAGES:
        docs, _ = write_table(
            stage(spark, docs, data_dir), join_path(scratch_dir, name)
        )
    return docs
