"""Cluster failures by likely root cause.

Each message is first normalized to a template by masking its variable parts. Two templates share
a cause if both are usually raised in the same package (the failure site) or, when stack traces are
inconclusive, if most of their words overlap. A generic template raised from many sites carries no
signal, so its records are assigned by their own stack trace or by the other failures in their run.
The pipeline step is not used for clustering.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_intersect,
    array_min,
    array_remove,
    array_union,
    avg,
    coalesce,
    col,
    count,
    explode,
    expr,
    get,
    lit,
    lower,
    max_by,
    regexp_extract_all,
    regexp_replace,
    sequence,
    sha2,
    size,
    struct,
    substring,
    transform,
    trim,
    when,
    xxhash64,
)

from loadledger import steps
from loadledger.operators.components import with_component
from loadledger.operators.joins import broadcast_if_small
from loadledger.reports.runs import with_hashed_messages
from loadledger.scratch import checkpoint

# Matches a Java or Python stack frame, or the "... N more" marker for omitted frames.
_FRAME = r'(?m)^[ \t]+(?:at |File "|\.\.\. \d+ more).*$'
_FRAME_NAME = r"(?m)^[ \t]+at ([\w.$]+)"
_CLASS_AND_METHOD = r"(\.[^.]*){1,2}\z"

# (pattern, replacement) pairs that mask the variable parts of a message, applied in order.
_MASKING_RULES = (
    (rf"(?<=\A{steps.MISSING_COLUMNS_PREFIX}).*", "<names>"),
    (r"\b[a-z][a-z0-9]*+:/\S+|(?<!\S)/\S+", "<path>"),
    (r"(?<!\w)('[^'\n]*'|\"[^\"\n]*\"|`[^`\n]*`)", "<value>"),
    (r"\b\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}\b", "<id>"),
    (r"\b[a-z]++-\d++\.[\w.-]*\w", "<host>"),
    (r"\b\p{XDigit}{8,}\b|(?<![Ss]tatus |\d)\d+", "#"),
    (r"\s+", " "),
)

# Words ignored when comparing templates because they do not indicate a cause.
_STOP_WORDS = [
    "and",
    "are",
    "caused",
    "could",
    "for",
    "from",
    "has",
    "the",
    "was",
    "were",
    "with",
]

_MIN_OVERLAP = 0.5
_BANDS = 24
# A package is a failure site if it is innermost in at least this share of the traces containing it.
_MIN_INNERMOST_SHARE = 0.9
_MIN_SITES_FOR_GENERIC_TEMPLATE = 3


def message_template(message: Column) -> Column:
    """Strip stack frames from the message and mask its paths, values and numbers."""
    text = regexp_replace(message, _FRAME, "")
    for pattern, replacement in _MASKING_RULES:
        text = regexp_replace(text, pattern, replacement)
    return trim(text)


def _with_packages(failures: DataFrame) -> DataFrame:
    """Replace ``frames`` with ``packages`` and the innermost ``site`` outside a retry loop."""
    frames = col("frames")
    distinct = array_distinct(frames)
    num_others = size(frames) - 1
    non_repeated = F.filter(
        distinct, lambda x: size(array_remove(frames, x)) == num_others
    )
    packages = transform(distinct, lambda x: regexp_replace(x, _CLASS_AND_METHOD, ""))
    site = regexp_replace(get(non_repeated, 0), _CLASS_AND_METHOD, "")
    enriched = failures.withColumns(
        {"packages": array_distinct(packages), "site": site}
    )
    return enriched.drop("frames")


def _count_templates_by_site(failures: DataFrame) -> DataFrame:
    """Count failures by template and site, excluding packages that mostly appear as callers."""
    share = avg(col("package").eqNullSafe(col("site")).cast("int")).alias("share")
    exploded = failures.select("site", explode("packages").alias("package"))
    sites = (
        exploded.groupBy("package")
        .agg(share)
        .filter(col("share") >= _MIN_INNERMOST_SHARE)
    )
    counts = failures.groupBy("wording", "site").count()
    return counts.join(
        broadcast_if_small(sites.toDF("site", "share")), "site", "left_semi"
    )


def _most_common_template() -> Column:
    return F.min(struct(-col("count"), "wording"))["wording"]


def _link_similar_templates(templates: DataFrame) -> DataFrame:
    """Link templates by MinHash LSH, comparing each only with the most common in its bucket."""
    text = lower(regexp_replace("wording", "<[a-z]+>", " "))
    words = array_except(
        regexp_extract_all(text, lit(r"\p{L}{3,}"), 0), lit(_STOP_WORDS)
    )

    def min_hash(seed: int) -> Column:
        return array_min(
            transform("words", lambda word: xxhash64("band", lit(seed), word))
        )

    bucketed = (
        templates.withColumn("words", words)
        .filter(size("words") > 0)
        .withColumn("band", explode(sequence(lit(1), lit(_BANDS))))
        .withColumn("bucket", xxhash64(min_hash(1), min_hash(2)))
    )
    anchor = F.min(struct(-col("count"), "wording", "words", "site")).alias("anchor")
    overlap = size(array_intersect("words", "anchor.words"))
    union_size = size(array_union("words", "anchor.words"))
    return (
        bucketed.join(
            broadcast_if_small(bucketed.groupBy("bucket").agg(anchor)), "bucket"
        )
        .filter(
            (overlap >= _MIN_OVERLAP * union_size)
            & expr("site is null or anchor.site is null")
        )
        .select("wording", "anchor.wording")
    )


def _summarize_templates(failures: DataFrame) -> DataFrame:
    """Return each template's ``count``, majority ``site`` and ``is_vague`` (generic) flag."""
    has_majority = 2 * F.max("count") > F.sum("count")
    by_template = _count_templates_by_site(failures).groupBy("wording")
    sites = by_template.agg(
        when(has_majority, max_by("site", "count")).alias("site"),
        (~has_majority & (count("*") >= _MIN_SITES_FOR_GENERIC_TEMPLATE)).alias(
            "is_vague"
        ),
    )
    return (
        failures.groupBy("wording").count().join(sites, "wording", "left").fillna(False)
    )


def _with_representative_template(
    failures: DataFrame, templates: DataFrame, anchors: DataFrame
) -> DataFrame:
    """Add ``telling``, the representative template used to cluster each record.

    Prefer the anchor template of the record's site, then the record's own template. If its own is
    generic, use the most common template in its run where one is available.
    """
    generic = broadcast_if_small(
        templates.filter("is_vague").select("wording", "is_vague")
    )
    template = coalesce("anchor", when(col("is_vague").isNull(), col("wording")))
    joined = failures.join(generic, "wording", "left").join(anchors, "site", "left")
    run_counts = (
        joined.groupBy("uuid", template.alias("wording"))
        .count()
        .dropna(subset="wording")
    )
    run_modes = run_counts.groupBy("uuid").agg(_most_common_template().alias("of_run"))
    resolved = coalesce(template, "of_run", "wording")
    return joined.join(broadcast_if_small(run_modes), "uuid", "left").withColumn(
        "telling", resolved
    )


def cluster_failures(error_log: DataFrame) -> DataFrame:
    """Return one row per distinct fatal record, labelled with its cluster.

    ``cause`` is the cluster's most common template, ``cluster_id`` is a short hash of it, and
    ``cluster_size`` is the number of records in the cluster.
    """
    message = col("error_message")
    frames = regexp_extract_all(message, lit(_FRAME_NAME))
    fatal_errors = error_log.filter(steps.is_fatal())
    parsed = _with_packages(
        fatal_errors.withColumns(
            {"wording": message_template(message), "frames": frames}
        )
    )
    failures = checkpoint(with_hashed_messages(parsed).distinct().drop("error_message"))
    templates = checkpoint(_summarize_templates(failures))
    by_site = templates.dropna(subset="site").groupBy("site")
    anchors = broadcast_if_small(by_site.agg(_most_common_template().alias("anchor")))
    site_edges = templates.join(anchors, "site").select("wording", "anchor")
    edges = _link_similar_templates(templates.filter("not is_vague")).union(site_edges)
    failures = _with_representative_template(failures, templates, anchors)
    counts = failures.groupBy(col("telling").alias("wording")).count()
    members = checkpoint(with_component(counts, "wording", edges))
    clusters = members.groupBy("component").agg(
        _most_common_template().alias("cause"), F.sum("count").alias("cluster_size")
    )
    labelled = members.join(broadcast_if_small(clusters), "component")
    causes = labelled.select(col("wording").alias("telling"), "cause", "cluster_size")
    return failures.join(broadcast_if_small(causes), "telling").select(
        "log_timestamp",
        "uuid",
        "process_name",
        "sub_process_name",
        "wording",
        substring(sha2("cause", 256), 1, 16).alias("cluster_id"),
        "cause",
        "cluster_size",
    )
