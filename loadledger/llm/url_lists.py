"""Evaluate crawled URLs against blocklists and allowlists as of each page's fetch time.

List changes are rows of ``list_name``, ``effect`` (``block`` or ``allow``), ``pattern``, ``action``
(``add`` or ``remove``) and ``effective_at``. A pattern is a domain with an optional path. It
matches the domain and its subdomains, and everything at or below the path, compared by whole
segments. Scheme, user info, port, query, fragment and host case are ignored.

Only built-in Spark functions are used. Skewed hosts (many captures) and entries (many changes) are
partitioned by time range, and a capture is never joined to all intervals of an entry. Other columns
are ignored, empty input produces empty output, and an empty change history blocks nothing.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    bool_or,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    flatten,
    least,
    lit,
    lower,
    regexp_extract,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
)

from loadledger.operators.joins import broadcast_if_small, join_null_safe
from loadledger.operators.ordering import with_preceding_max, with_preceding_sums
from loadledger.scratch import checkpoint

_URL = (
    r"^\s*+(?:(?:[A-Za-z][A-Za-z0-9+.-]*+:)?//)?(?:[^/?#]*@)?"
    r"(\[[^\]/]*+\]|[^/?#:\s]*+)(?::\d*+)?([^?#\s]*+)"
)
_ENTRY_COLUMNS = ["entry", "list_name", "effect"]
_CAPTURE_COLUMNS = ["url", "fetched_at"]


def _host_labels(url_col: str) -> Column:
    return array_remove(split(lower(regexp_extract(url_col, _URL, 1)), r"\."), "")


def _path_segments(url_col: str) -> Column:
    return array_remove(split(regexp_extract(url_col, _URL, 2), "/"), "")


def _format_entry(labels: Column, segments: Column) -> Column:
    return concat_ws("/", array_join(labels, "."), segments)


def validity_intervals(changes: DataFrame) -> DataFrame:
    """Compute the validity intervals of each ``entry`` on each list.

    ``valid_from`` is inclusive. ``valid_to`` is exclusive, and null while the entry is active.
    Adding an existing entry or removing a missing one is a no-op, and a removal takes precedence
    over an addition with the same timestamp. Changes with a missing host or timestamp, or an
    unknown effect or action, are ignored.
    """
    labels = _host_labels("pattern")
    segments = _path_segments("pattern")
    is_recognized = col("effect").isin("block", "allow") & col("action").isin(
        "add", "remove"
    )
    events = (
        changes.filter(
            is_recognized & col("effective_at").isNotNull() & (size(labels) > 0)
        )
        .groupBy(
            _format_entry(labels, segments).alias("entry"),
            "list_name",
            "effect",
            size(labels).alias("n_labels"),
            size(segments).alias("n_segments"),
            "effective_at",
        )
        .agg(bool_or(col("action") == "remove").alias("removed"))
    )
    removals = {"earlier_removals": col("removed").cast("bigint")}
    return (
        with_preceding_sums(events, _ENTRY_COLUMNS, ["effective_at"], removals)
        .groupBy(*_ENTRY_COLUMNS, "n_labels", "n_segments", "earlier_removals")
        .agg(
            F.min(when(~col("removed"), col("effective_at"))).alias("valid_from"),
            F.min(when(col("removed"), col("effective_at"))).alias("valid_to"),
        )
        .filter(col("valid_from").isNotNull())
        .drop("earlier_removals")
    )


def _join_matching_entries(captures: DataFrame, intervals: DataFrame) -> DataFrame:
    """Join each capture to every list entry that matches its URL, regardless of validity period."""
    max_depths = intervals.agg(F.max("n_labels"), F.max("n_segments")).first()
    max_labels = max_depths[0] or 1
    max_segments = max_depths[1] or 0
    labels = col("labels")
    segments = col("segments")
    domain_sizes = sequence(lit(1), least(size(labels), lit(max_labels)))
    path_sizes = sequence(lit(0), least(size(segments), lit(max_segments)))

    def build_candidate_entries(n_labels: Column) -> Column:
        domain = F.slice(labels, -n_labels, n_labels)
        return transform(
            path_sizes, lambda depth: _format_entry(domain, F.slice(segments, 1, depth))
        )

    entries = explode(flatten(transform(domain_sizes, build_candidate_entries)))
    return (
        captures.withColumns(
            {"labels": _host_labels("url"), "segments": _path_segments("url")}
        )
        .filter(col("fetched_at").isNotNull() & (size(labels) > 0))
        .select(*_CAPTURE_COLUMNS, entries.alias("entry"))
        .join(broadcast_if_small(intervals.select(*_ENTRY_COLUMNS).distinct()), "entry")
        .distinct()
    )


def _verdicts(captures: DataFrame, intervals: DataFrame) -> DataFrame:
    """Find each capture's highest-precedence active entry using an as-of join.

    For each entry, only the latest interval starting at or before the fetch time is considered.
    """
    interval = struct("valid_from", "valid_to", "n_labels", "n_segments")
    interval_starts = intervals.select(
        *_ENTRY_COLUMNS, col("valid_from").alias("time"), interval.alias("own")
    )
    lookups = _join_matching_entries(captures.select(*_CAPTURE_COLUMNS), intervals)
    timeline = lookups.withColumn("time", col("fetched_at")).unionByName(
        interval_starts, True
    )
    # Interval starts have a null URL, so they sort before captures with the same timestamp.
    as_of_df = with_preceding_max(
        timeline, _ENTRY_COLUMNS, ["time", "url"], {"latest": col("own")}
    )
    precedence = "n_labels", "n_segments", (col("effect") == "allow").alias("allows")
    best_match = F.max(
        struct(*precedence, "list_name", "entry", "valid_from", "valid_to")
    )
    return (
        as_of_df.select(*_CAPTURE_COLUMNS, *_ENTRY_COLUMNS, "latest.*")
        .filter(col("url").isNotNull() & col("valid_from").isNotNull())
        .filter(col("valid_to").isNull() | (col("fetched_at") < col("valid_to")))
        .groupBy(*_CAPTURE_COLUMNS)
        .agg(count("*").alias("n_active"), best_match.alias("deciding"))
    )


def evaluate_captures(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """Flag whether each (``page_id``, ``url``, ``fetched_at``) row was ``blocked`` at fetch time.

    Among the ``n_active`` matching entries, precedence goes to the longest domain, then the longest
    path, then allow over block. The selected entry's ``list_name``, ``entry`` and validity interval
    are returned. Captures with no host or timestamp match nothing. Duplicate rows are preserved.
    """
    verdicts = checkpoint(_verdicts(captures, checkpoint(validity_intervals(changes))))
    joined_df = captures.select("page_id", *_CAPTURE_COLUMNS).join(
        verdicts, _CAPTURE_COLUMNS, "left"
    )
    return joined_df.select(
        "page_id",
        *_CAPTURE_COLUMNS,
        coalesce(~col("deciding.allows"), lit(False)).alias("blocked"),
        coalesce("n_active", lit(0)).alias("n_active"),
        *(
            f"deciding.{name}"
            for name in ("list_name", "entry", "valid_from", "valid_to")
        ),
    )


def drop_blocked(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """Filter out captures that were blocked at fetch time, leaving the other rows unchanged."""
    verdicts = _verdicts(captures, checkpoint(validity_intervals(changes)))
    blocked_df = broadcast_if_small(
        verdicts.filter(~col("deciding.allows")).select(*_CAPTURE_COLUMNS)
    )
    return join_null_safe(captures, blocked_df, _CAPTURE_COLUMNS, "left_anti")
