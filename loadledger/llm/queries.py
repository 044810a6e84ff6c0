"""Queries that run the corpus operators with default settings on a directory of Parquet tables.

The tables are ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality),
``benchmark`` (item_id, text) and ``embeddings`` (vec_id, embedding).
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, lit, octet_length, sha2, size

from loadledger.llm import recipes
from loadledger.llm.decontamination import find_contamination
from loadledger.llm.frames import in_fold
from loadledger.llm.jaccard_join import near_duplicate_groups
from loadledger.llm.language_model import score_documents, train_language_model
from loadledger.llm.licenses import known_licenses, scan_licenses
from loadledger.llm.neighbours import PartitionIndex
from loadledger.llm.quality import quality_score
from loadledger.llm.repeated_passages import remove_repeated_passages
from loadledger.sources.tables import read_table


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every row whose id is divisible by 20."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return PartitionIndex.build(embeddings).search(
        embeddings.filter("vec_id % 20 = 0"), k=20
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document's benchmark overlap, matched items and longest match."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        col("longest_match.n_words").alias("longest_match_words"),
        col("longest_match.doc_word").alias("longest_match_start"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the smallest id in its connected component of near-duplicates."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", "n_shingles", "component_id")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampling probability and sampled flag for a rebalanced mixture."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "source", "lang"
    )
    profiled, mixture = recipes.balanced_mixture(docs)
    sampling_cols = {"probability": mixture.probability(), "sampled": mixture.sampled()}
    return profiled.withColumns(sampling_cols).drop("text")


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated 400-byte substrings.

    Return each document's removal counts and a digest of its remaining text.
    """
    return remove_repeated_passages(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's full-text licence match and all detected licences, comma-separated."""
    matches = scan_licenses(
        read_table(spark, data_dir, "documents"), known_licenses(spark)
    )
    return matches.withColumn("licenses", array_join("licenses", ","))


def token_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as compressed token ids, then read them back and summarise each."""
    return recipes.write_and_summarize_tokens(read_table(spark, data_dir, "documents"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained on 90% of the documents."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(10, 0)
    model = train_language_model(docs.filter(~held_out))
    return score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.train_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score from a model trained on 75% of the labels."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    score = quality_score(recipes.quality_model(docs, labels))
    scored = docs.select(
        "doc_id", recipes.is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= recipes.MIN_QUALITY).cast("int")
    )
