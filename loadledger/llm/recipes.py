"""Shared settings for the predefined queries and the corpus pipeline."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import crc32, lit

from loadledger.functions.columns import unique_column_name
from loadledger.llm.additive_model import AdditiveModel
from loadledger.llm.frames import in_fold
from loadledger.llm.mixing import Marginal, Mixture, fit_mixture, text_profile
from loadledger.llm.quality import train_quality_model
from loadledger.llm.token_files import TokenFiles
from loadledger.scratch import new_scratch_path

MIN_QUALITY = 0.7
KEEP_SHARE = 0.5
END_OF_DOCUMENT = 2


def is_held_out() -> Column:
    """Return a predicate for the 25% of documents whose labels are held out for evaluation."""
    return in_fold(4, 2)


def quality_model(docs: DataFrame, labels: DataFrame) -> AdditiveModel:
    """Train a quality model, excluding the held-out labels."""
    return train_quality_model(docs, labels.filter(~is_held_out()))


def balanced_mixture(docs: DataFrame) -> tuple[DataFrame, Mixture]:
    """Fit a balanced mixture that samples half of the tokens.

    Returns ``docs`` with token count, topic and sampling probability columns, and the mixture.
    Sources are weighted by the square root of their size. Languages and topics are rebalanced less
    aggressively.
    """
    tokens_col = unique_column_name(docs, "n_tokens")
    topic_col = unique_column_name(docs, "topic")
    profile = text_profile()
    profiled_df = docs.withColumns(
        {tokens_col: profile["n_tokens"], topic_col: profile["topic"]}
    )
    marginals = [
        Marginal("source", exponent=0.5),
        Marginal("lang", exponent=0.7),
        Marginal(topic_col, exponent=0.7),
    ]
    mixture = fit_mixture(profiled_df, marginals, tokens_col, KEEP_SHARE)
    return mixture.weigh(profiled_df), mixture


def write_and_summarize_tokens(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Write the token stream, then read it back and return each document's position and checksum.

    Files are written to ``path``, which defaults to a new directory under the shared scratch
    directory. Every returned row includes the output path.
    """
    files = TokenFiles(docs.sparkSession, path or new_scratch_path(docs.sparkSession))
    files.write(docs, END_OF_DOCUMENT)
    checksum = crc32("ids").alias("ids_crc32")
    output_path = lit(files.path).alias("path")
    return files.documents().select(
        "doc_id", "start", "n_tokens", checksum, output_path
    )
