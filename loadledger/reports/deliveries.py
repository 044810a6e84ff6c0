"""Data quality reports on delivered files: volume, duplicates, late arrivals and missing data.

``feed`` has the six order columns plus each row's ``source_file`` and ``arrived_at`` timestamp.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    coalesce,
    col,
    collect_set,
    concat_ws,
    conv,
    count,
    count_if,
    date_sub,
    datediff,
    explode,
    expr,
    inline,
    lead,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from loadledger.functions.numbers import parse_whole_number
from loadledger.functions.rows import has_null, is_empty, row_digest, row_hash
from loadledger.functions.times import month_number, to_utc_ntz, utc_day
from loadledger.operators.components import with_component
from loadledger.operators.joins import (
    broadcast_if_small,
    compare_counts_by_key,
    join_null_safe,
    filter_groups,
    has_multiple_values,
)
from loadledger.operators.ordering import with_previous_row
from loadledger.orders import (
    MONTH_COLUMN,
    ORDER_COLUMNS,
    ORDER_TIME_COLUMN,
    cleanse,
    deduplicate_orders,
    deduplicate_by_first_arrival,
    has_bad_date,
    is_header_row,
    has_order_id,
    parse_order_time,
    with_time_and_month,
)
from loadledger.scratch import checkpoint

_IDS_PER_BLOCK = 65_536


def file_scorecard(feed: DataFrame) -> DataFrame:
    """Count the empty, header, incomplete, invalid-date and duplicate rows in each file.

    ``surplus_rows`` counts duplicates within the file. ``seen_earlier`` counts its distinct rows
    that also appear in a file that arrived earlier. Only rows that occur more than once affect
    either metric, so only those are compared by value.
    """
    file_stats = checkpoint(
        feed.groupBy("source_file").agg(
            F.min("arrived_at").alias("file_arrival"),
            count("*").alias("row_count"),
            count_if(is_empty(ORDER_COLUMNS)).alias("empty_rows"),
            count_if(is_header_row()).alias("header_rows"),
            count_if(has_null(ORDER_COLUMNS)).alias("rows_with_null"),
            count_if(has_bad_date()).alias("bad_dates"),
        )
    )
    duplicate_candidates = filter_groups(feed, row_hash(ORDER_COLUMNS), count("*") > 1)
    occurrences = checkpoint(
        duplicate_candidates.groupBy(*ORDER_COLUMNS, "source_file").count()
    )
    base_counts = occurrences.select("source_file", col("count") - 1, lit(1))
    adjustments = (
        occurrences.join(
            broadcast_if_small(file_stats["source_file", "file_arrival"]), "source_file"
        )
        .groupBy(*ORDER_COLUMNS)
        .agg(F.min(struct("file_arrival", "source_file")).alias("first"))
        .select("first.source_file", lit(0), lit(-1))
    )
    # A row adds 1 to seen_earlier for every file containing it; the -1 exempts the earliest file.
    duplicate_counts = base_counts.union(adjustments).toDF(
        "source_file", "surplus_rows", "seen_earlier"
    )
    return compare_counts_by_key(
        file_stats.drop("file_arrival"), duplicate_counts, "source_file"
    )


def redelivered_files(feed: DataFrame) -> DataFrame:
    """Return files with exactly the same rows as an earlier ``original_file``, in any order.

    Each file is fingerprinted by summing 180 bits of its rows' SHA-256 digests. The sum is
    order-independent but sensitive to duplicates, and partial aggregation avoids shuffling rows.
    It is only computed for files that match another file on a much cheaper checksum.
    """
    hash_sum = F.sum(row_hash(ORDER_COLUMNS) % 2**20)
    checksums = feed.groupBy("source_file").agg(
        xxhash64(count("*"), hash_sum).alias("rough")
    )
    candidates = filter_groups(checkpoint(checksums), col("rough"), count("*") > 1)
    digests = join_null_safe(
        feed, broadcast_if_small(candidates), ["source_file"], "left_semi"
    ).select("source_file", "arrived_at", row_digest(ORDER_COLUMNS).alias("digest"))
    digest_chunks = [
        conv(substring("digest", start, 15), 16, 10) for start in (1, 16, 31)
    ]
    chunk_sums = [
        F.sum(chunk.cast("bigint").cast("decimal(20,0)")) for chunk in digest_chunks
    ]
    fingerprints = checkpoint(
        digests.groupBy("source_file").agg(
            count("*").alias("row_count"),
            concat_ws(",", *chunk_sums).alias("content"),
            F.min("arrived_at").alias("arrived_at"),
        )
    )
    earliest_file = F.min(struct("arrived_at", "source_file"))["source_file"].alias(
        "original_file"
    )
    original_files = broadcast_if_small(
        fingerprints.groupBy("content", "row_count").agg(earliest_file)
    )
    return (
        fingerprints.join(original_files, ["content", "row_count"])
        .filter("source_file != original_file")
        .select("source_file", "original_file", "row_count")
    )


def overlapping_file_groups(feed: DataFrame) -> DataFrame:
    """Group files into connected components by the order lines they share.

    Each file containing a shared line gets one edge, to the first such file by name, which yields
    the same components as linking all pairs. Empty rows and header rows create no edges.
    """
    lines = feed.filter(has_order_id()).select(*ORDER_COLUMNS, "source_file")
    candidates = filter_groups(
        lines, row_hash(ORDER_COLUMNS), has_multiple_values(xxhash64("source_file"))
    )
    shared_lines = checkpoint(candidates.distinct())
    first_files = shared_lines.groupBy(*ORDER_COLUMNS).agg(
        F.min("source_file").alias("first_file")
    )
    edges = join_null_safe(shared_lines, broadcast_if_small(first_files), ORDER_COLUMNS)
    file_components = with_component(
        feed.select("source_file").distinct(),
        "source_file",
        edges["source_file", "first_file"],
    )
    groups = file_components.groupBy("component").agg(
        F.min("source_file").alias("group_id"), count("*").alias("group_size")
    )
    return file_components.join(broadcast_if_small(groups), "component").drop(
        "component"
    )


def late_arrivals(feed: DataFrame) -> DataFrame:
    """Count distinct rows by order month and by calendar months from order to first arrival."""
    order_day = utc_day(col(ORDER_TIME_COLUMN))
    arrival_day = col("arrived_at").cast("date")
    return (
        with_time_and_month(deduplicate_by_first_arrival(feed))
        .groupBy(
            MONTH_COLUMN,
            (month_number(arrival_day) - month_number(order_day)).alias("months_late"),
        )
        .agg(
            count("*").alias("row_count"),
            F.max(datediff(arrival_day, order_day)).alias("max_delay_days"),
        )
        # Filter out rows without a valid date after aggregating to avoid parsing every date twice.
        .filter("max_delay_days is not null")
    )


def order_id_gaps(feed: DataFrame) -> DataFrame:
    """Return the ranges of missing IDs between the minimum and maximum numeric order ID.

    IDs are bucketed into fixed-width blocks. Gaps within a block are found locally, so only the
    block bounds need a global sort to find the gaps between blocks.
    """
    ids = feed.select(parse_whole_number(col("order_id")).alias("id")).dropna()
    blocks = ids.groupBy(expr(f"id div {_IDS_PER_BLOCK}").alias("block"))
    adjacent_ids = arrays_zip(col("ids"), F.slice("ids", 2, size("ids")))
    within_block_pairs = blocks.agg(sort_array(collect_set("id")).alias("ids")).select(
        inline(adjacent_ids).alias("below", "above")
    )
    bounds = blocks.agg(F.min("id").alias("lowest"), F.max("id").alias("highest"))
    cross_block_pairs = with_previous_row(bounds, [], ["block"]).select(
        "previous.highest", "lowest"
    )
    return (
        within_block_pairs.union(cross_block_pairs)
        .filter("above - below > 1")
        .selectExpr(
            "below + 1 as first_missing",
            "above - 1 as last_missing",
            "above - below - 1 as missing_count",
        )
    )


def rows_per_order_day(feed: DataFrame) -> DataFrame:
    """Count distinct rows per order day, grouping rows without a valid date under null."""
    order_day = utc_day(col(ORDER_TIME_COLUMN)).alias("order_date_only")
    return (
        cleanse(feed)
        .groupBy(order_day, MONTH_COLUMN)
        .agg(count("*").alias("row_count"))
    )


def daily_volume_alerts(feed: DataFrame, baseline_days: int = 28) -> DataFrame:
    """Return days with under half or over twice the trailing average row count, including empty days.

    Rows dated after their arrival are excluded, since a single typo would extend the date range.
    """
    valid_rows = feed.filter(to_utc_ntz(parse_order_time()) <= col("arrived_at"))
    daily_counts = (
        deduplicate_orders(valid_rows)
        .groupBy(utc_day(parse_order_time()).alias("day"))
        .count()
    )
    # Unpartitioned windows are safe here: one row per day, at most 36,525 with two-digit years.
    next_day = lead("day").over(Window.orderBy("day"))
    date_spine = daily_counts.withColumn(
        "until", coalesce(date_sub(next_day, 1), "day")
    ).select("day", "count", explode(sequence("day", "until")).alias("order_day"))
    row_count = when(col("order_day") == col("day"), col("count")).otherwise(0)
    baseline_window = Window.orderBy("order_day").rowsBetween(-baseline_days, -1)
    has_full_baseline = count("*").over(baseline_window) == baseline_days
    return (
        date_spine.select("order_day", row_count.alias("row_count"))
        .withColumn(
            "baseline", when(has_full_baseline, avg("row_count").over(baseline_window))
        )
        .filter("2 * row_count < baseline or row_count > 2 * baseline")
        .withColumn("alert", expr("if(row_count < baseline, 'low', 'high')"))
    )
