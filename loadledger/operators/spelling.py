"""Exact search for each string's most frequent match within two edits, without a cross join."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_position,
    col,
    count_if,
    explode,
    expr,
    least,
    levenshtein,
    lit,
    overlay,
    reverse,
    sequence,
    split,
    struct,
    when,
    xxhash64,
    zip_with,
)

from loadledger.functions.text import normalize_text
from loadledger.operators.joins import broadcast_if_small
from loadledger.scratch import checkpoint

MAX_EDIT_DISTANCE = 2

# Deletion variants grow quadratically with length, so longer strings are shortened first.
_SHORT_TEXT_LENGTH = 40
_NUM_SEGMENTS = MAX_EDIT_DISTANCE + 1
# A bucket is compared pairwise if either join side has at most this many strings.
_SMALL_BUCKET_SIZE = 16


def _remove_substring(
    text_col: str, position: Column, length: Column | int = 1
) -> Column:
    return overlay(col(text_col), lit(""), position, lit(length))


def _split_join_sides(entries_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    return entries_df.filter("not is_candidate"), entries_df.filter("is_candidate")


def _match_by_deletions(entries_df: DataFrame) -> DataFrame:
    """Match probes to candidates whose ``rest`` shares a variant with at most two deletions.

    The deletion positions determine whether two strings with a common variant are close enough
    (Bocek, Hunt and Stiller, "Fast similarity search in large dictionaries", 2007), so only the
    best candidate is needed for each combination of variant and positions.
    """
    variant = xxhash64("bucket", _remove_substring("shorter", col("second"))).alias(
        "variant"
    )
    # Repartition first: each string explodes into hundreds of rows, which AQE cannot anticipate.
    repartitioned_df = entries_df.repartition(
        entries_df.sparkSession.sparkContext.defaultParallelism
    )
    # Deleting at the position just past the end is a no-op.
    probes_df, candidates_df = _split_join_sides(
        repartitioned_df.withColumn(
            "first", explode(sequence(lit(1), F.length("rest") + 1))
        )
        .withColumn("shorter", _remove_substring("rest", col("first")))
        .withColumn("second", explode(sequence(col("first"), F.length("shorter") + 1)))
    )
    best_df = candidates_df.groupBy(variant, "first", "second").agg(
        F.min("own").alias("candidate")
    )
    return (
        probes_df.select("own", variant)
        .join(best_df, "variant")
        .select("own", "candidate")
    )


def _split_buckets_by_segment(entries_df: DataFrame) -> DataFrame:
    """Split each bucket by segment, removing that segment from ``rest`` on both join sides.

    Two edits leave one of a candidate's three segments unchanged and at most slightly shifted.
    """

    def explode_range(name: str, low: int, high: int) -> Column:
        return explode(sequence(lit(low), lit(high))).alias(name)

    length = F.length("rest") + col("growth")
    shift = col("shift")
    width = (length / _NUM_SEGMENTS).cast("int")
    start = col("segment") * width + shift + 1
    bucket = xxhash64("bucket", length, "segment", col("rest").substr(start, width))
    max_edits = when(col("is_candidate"), 0).otherwise(MAX_EDIT_DISTANCE)
    return (
        entries_df.select("*", explode_range("segment", 0, _NUM_SEGMENTS - 1))
        .select("*", explode_range("growth", -MAX_EDIT_DISTANCE, MAX_EDIT_DISTANCE))
        .select("*", explode_range("shift", -MAX_EDIT_DISTANCE, MAX_EDIT_DISTANCE))
        .filter(
            (F.abs(shift) + F.abs(col("growth") + shift) <= max_edits) & (start > 0)
        )
        .select(
            bucket.alias("bucket"),
            _remove_substring("rest", start, width).alias("rest"),
            "is_candidate",
            "own",
        )
    )


def _common_prefix_length(text: Column) -> Column:
    """Aggregate strings to their common prefix length. Comparing the min and max is sufficient."""
    min_chars = split(F.min(text), "")
    max_chars = split(F.max(text), "")
    char_matches = zip_with(min_chars, max_chars, lambda a, b: a.eqNullSafe(b))
    return (array_position(array_append(char_matches, False), False) - 1).cast("int")


def generate_candidate_pairs(forms_df: DataFrame) -> DataFrame:
    """Return (``own``, ``candidate``) pairs that include each form's best match within two edits.

    Strings in a bucket are identical outside ``rest``. Large buckets have their common prefix and
    suffix stripped, which preserves edit distances. Short remainders are matched by deletion
    variants; otherwise the bucket is split again. Large buckets are never compared pairwise.
    """
    entries_df = forms_df.select(
        lit(0).cast("bigint").alias("bucket"),
        col("form").alias("rest"),
        explode(array(lit(True), lit(False))).alias("is_candidate"),
        "own",
    )
    short_dfs = [
        entries_df.filter(F.length("rest") <= _SHORT_TEXT_LENGTH + MAX_EDIT_DISTANCE)
    ]
    pair_dfs = []
    long_df = entries_df.filter(F.length("rest") > _SHORT_TEXT_LENGTH)
    while not long_df.isEmpty():
        split_df = checkpoint(_split_buckets_by_segment(long_df).distinct())
        smaller_side_count = least(
            count_if("is_candidate"), count_if(~col("is_candidate"))
        )
        prefix_len = _common_prefix_length(col("rest"))
        suffix_len = least(
            _common_prefix_length(reverse("rest")), F.min(F.length("rest")) - prefix_len
        )
        bucket_stats_df = split_df.groupBy("bucket").agg(
            smaller_side_count.alias("texts"),
            prefix_len.alias("head"),
            suffix_len.alias("tail"),
            (
                F.max(F.length("rest")) - prefix_len - suffix_len <= _SHORT_TEXT_LENGTH
            ).alias("is_short"),
        )
        matched_df = split_df.join(
            broadcast_if_small(bucket_stats_df.filter("texts > 0")), "bucket"
        )
        probes_df, candidates_df = _split_join_sides(
            matched_df.filter(col("texts") <= _SMALL_BUCKET_SIZE)
        )
        candidates_df = candidates_df.select("bucket", col("own").alias("candidate"))
        pair_dfs.append(
            probes_df.join(candidates_df, "bucket").select("own", "candidate")
        )
        stripped = expr("substr(rest, head + 1, length(rest) - head - tail)")
        large_buckets_df = matched_df.filter(
            col("texts") > _SMALL_BUCKET_SIZE
        ).withColumn("rest", stripped)
        short_dfs.append(large_buckets_df.filter("is_short").select(entries_df.columns))
        long_df = large_buckets_df.filter("not is_short").select(entries_df.columns)
    return reduce(
        DataFrame.union,
        pair_dfs,
        _match_by_deletions(reduce(DataFrame.union, short_dfs)),
    )


def suggest_spellings(df: DataFrame, text_col: str) -> DataFrame:
    """Return the values of ``text_col`` that have a more frequent spelling.

    Values are compared in normalized form, ignoring case and extra spaces. The ``suggestion`` is
    the most frequent value within two edits, with ties going to the smallest, and is not resolved
    transitively. Also returns ``spelling``, ``row_count`` and ``edit_count``.
    """
    counts_df = (
        df.select(col(text_col).alias("spelling")).dropna().groupBy("spelling").count()
    )
    # The smallest ``own`` is the best suggestion.
    sort_key = struct((-col("count")).alias("rarity"), "spelling", "form")
    normalized_df = counts_df.withColumn("form", normalize_text(col("spelling")))
    spellings_df = checkpoint(normalized_df.withColumn("own", sort_key))
    forms_df = spellings_df.groupBy("form").agg(F.min("own").alias("own"))
    edit_distance = levenshtein("own.form", "candidate.form", MAX_EDIT_DISTANCE)
    best_df = (
        generate_candidate_pairs(forms_df)
        .filter((col("candidate") < col("own")) & (edit_distance >= 0))
        .union(forms_df.select("own", "own"))
        .groupBy("own.form")
        .agg(F.min("candidate").alias("candidate"))
    )
    return (
        spellings_df.join(broadcast_if_small(best_df), "form")
        .filter(col("candidate") < col("own"))
        .select(
            "spelling",
            col("count").alias("row_count"),
            col("candidate.spelling").alias("suggestion"),
            edit_distance.alias("edit_count"),
        )
    )
