"""Exact deduplication of long byte substrings using a distributed suffix sort.

1. Every window in the corpus is anchored to one suffix within it; see :mod:`anchored_suffixes`.
2. Sampled splitters range-partition the suffixes by their leading bytes.
3. Each bucket is sorted with multikey quicksort, which groups equal windows.
4. Each bucket also includes its neighbouring splitters, so runs of equal windows are detected
   across both bucket boundaries.

Windows are compared byte by byte; hashes are only used to select suffixes. Null text is treated as
empty. Every row counts as a document, so duplicate rows count as repeats, and null ids are allowed.
All occurrences are removed, including the first. Texts are searched in full regardless of length,
other columns are ignored, and empty input produces empty output.
"""

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    count_if,
    lit,
    make_valid_utf8,
    octet_length,
    sort_array,
    struct,
    zip_with,
)

from loadledger.llm.anchored_suffixes import (
    AnchoredSuffixes,
    WindowKey,
    anchor_prefix_bytes,
)
from loadledger.llm.arrays import lengths_to_offsets
from loadledger.llm.exchange import (
    PAYLOAD_SCHEMA,
    bucket_count,
    for_each_bucket,
    pack_buckets,
)
from loadledger.llm.frames import (
    BroadcastValue,
    join_doc_results,
    select_hashed_texts,
    work_tables,
)
from loadledger.llm.suffix_sort import repeated_offsets
from loadledger.llm.words import chunks

MAX_RANGES = 4096

_SAMPLE_BYTES_PER_RANGE = 64 << 10
_SAMPLES_PER_RANGE = 32
_REMEMBERED_CONTEXTS = 20_000
_CHUNK_BYTES = 4 << 20
# Each payload record holds a location (id, text hash, anchor) and the min and max offsets.
_FIELDS = 5
_SPANS = "doc_id long, text_hash long, start long, end long"
_KEYS = (
    "lead binary, offset long, content binary, doc_id long, text_hash long, anchor long"
)


def _splitters(
    texts: DataFrame, window: int, total_bytes: int, n_ranges: int
) -> list[WindowKey]:
    """Sample window keys that split the suffixes into up to ``n_ranges`` similarly sized ranges."""
    sample_bytes = min(total_bytes, n_ranges * _SAMPLE_BYTES_PER_RANGE)
    samples_per_byte = n_ranges * _SAMPLES_PER_RANGE / sample_bytes

    def sample_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng(0)
        for suffixes, distinct, _ in _deduplicate_local_suffixes(batches, window):
            sampled = rng.permutation(distinct)[
                : math.ceil(samples_per_byte * len(suffixes.data))
            ]
            offsets = rng.integers(suffixes.least[sampled], suffixes.most[sampled] + 1)
            if keys := [
                suffixes.key(*pair)._asdict() for pair in zip(sampled, offsets)
            ]:
                yield pa.RecordBatch.from_pylist(keys)

    sample_df = texts.sample(sample_bytes / total_bytes, seed=0).mapInArrow(
        sample_windows, _KEYS
    )
    keys = sorted({WindowKey(*row) for row in sample_df.collect()})
    return [
        keys[index]
        for index in sorted({len(keys) * i // n_ranges for i in range(n_ranges)} - {0})
    ]


def _deduplicate_local_suffixes(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[tuple[AnchoredSuffixes, np.ndarray, np.ndarray]]:
    """Yield each chunk's suffixes, the indices to sort, and the indices of task-local repeats.

    Only one suffix per distinct context needs sorting, so the bytes of a heavily duplicated text
    are shuffled about once per task.
    """
    known_repeats: set[bytes] = set()
    for chunk in chunks(batches, _CHUNK_BYTES):
        suffixes = AnchoredSuffixes(chunk, window)
        all_indices = np.arange(len(suffixes.anchors))
        contexts = suffixes.contexts(all_indices, suffixes.least, suffixes.most)
        distinct = {
            context: i
            for i, context in enumerate(contexts)
            if context not in known_repeats
        }
        known_repeats.update(
            context for context, count in Counter(contexts).items() if count > 1
        )
        repeated = np.flatnonzero([context in known_repeats for context in contexts])
        yield suffixes, np.array(list(distinct.values()), np.int64), repeated
        if len(known_repeats) > _REMEMBERED_CONTEXTS:
            known_repeats.clear()


def _pack(
    known_repeats: np.ndarray, records: np.ndarray, contexts: list[bytes]
) -> bytes:
    counts = np.array([len(known_repeats), len(records)], np.int64)
    fields = np.concatenate([known_repeats, records]).T
    return zstandard.compress(
        b"".join([counts.tobytes(), fields.tobytes(), *contexts]), 1
    )


def _unpack(parcel: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Deserialize a payload into known repeats, records to sort, and the latter's context bytes."""
    raw = zstandard.decompress(parcel)
    n_repeats, n_records = np.frombuffer(raw, np.int64, 2)
    fields = np.frombuffer(raw, np.int64, _FIELDS * (n_repeats + n_records), 16)
    known_repeats, records = np.split(fields.reshape(_FIELDS, -1).T, [n_repeats])
    return (
        known_repeats,
        records,
        np.frombuffer(raw, np.uint8, offset=16 + fields.nbytes),
    )


def _partition_suffixes(
    suffixes: AnchoredSuffixes,
    distinct: np.ndarray,
    repeated: np.ndarray,
    splitters: list[WindowKey],
    buckets_per_range: int,
) -> pa.RecordBatch:
    """Pack suffixes into bucket payloads. Known repeats need no sorting and can use any bucket."""
    routed, range_ids, min_offsets, max_offsets = suffixes.route(distinct, splitters).T
    repeat_buckets = suffixes.locations[repeated].sum(axis=1) % (
        buckets_per_range * (len(splitters) + 1)
    )
    buckets = np.append(
        range_ids * buckets_per_range
        + suffixes.lead_hashes[routed] % buckets_per_range,
        repeat_buckets,
    )
    contexts = suffixes.contexts(routed, min_offsets, max_offsets)
    records = np.column_stack(
        [
            suffixes.locations[np.append(routed, repeated)],
            np.append(min_offsets, suffixes.least[repeated]),
            np.append(max_offsets, suffixes.most[repeated]),
        ]
    )

    def pack_payload(indices: np.ndarray) -> bytes:
        to_sort, known_repeats = np.split(
            indices, [np.searchsorted(indices, len(routed))]
        )
        return _pack(
            records[known_repeats],
            records[to_sort],
            [contexts[i] for i in to_sort.tolist()],
        )

    return pack_buckets(buckets, pack_payload)


def _splitters_around(splitters: list[WindowKey], range_id: int) -> list[WindowKey]:
    """Return the splitters at a range's lower and upper bounds, plus the following splitter.

    A task may emit a duplicate instead of the splitter's own window, and that duplicate can fall
    into any later range. The next range may then be empty, so its splitter is also compared here.
    """
    return splitters[max(range_id - 1, 0) : range_id + 2]


def _spans_in_bucket(
    payloads: Iterator[bytes], boundary_keys: list[WindowKey], window: int
) -> pa.RecordBatch:
    known_repeats, records, data = map(np.concatenate, zip(*map(_unpack, payloads)))
    for _, offset, content, *location in boundary_keys:
        existing = records[(records[:, :3] == location).all(axis=1)]
        # Skip windows already in this bucket so they are not flagged as duplicates of themselves.
        if not ((existing[:, 3] <= offset) & (offset <= existing[:, 4])).any():
            records = np.vstack([records, [*location, offset, offset]])
            data = np.append(data, np.frombuffer(content, np.uint8))
    min_offsets = records[:, 3]
    max_offsets = records[:, 4]
    anchors = lengths_to_offsets(max_offsets - min_offsets + window)[:-1] + max_offsets
    matched, *offsets = repeated_offsets(
        data, anchors, min_offsets, max_offsets, window, anchor_prefix_bytes(window)
    )
    repeated = np.concatenate(
        [known_repeats, np.column_stack([records[matched, :3], *offsets])]
    )
    doc_id, text_hash, anchor, min_offsets, max_offsets = repeated.T.copy()
    spans = {"start": anchor - max_offsets, "end": anchor - min_offsets + window}
    return pa.record_batch({"doc_id": doc_id, "text_hash": text_hash} | spans)


def _repeated_spans(
    texts: DataFrame, window: int, bucket_bytes: int, max_ranges: int
) -> DataFrame:
    spark = texts.sparkSession
    texts = texts.filter(octet_length("text") >= window)
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 1
    n_buckets = bucket_count(spark, total_bytes, bucket_bytes)
    buckets_per_range = math.ceil(n_buckets / max_ranges)
    splitters = _splitters(
        texts, window, total_bytes, math.ceil(n_buckets / buckets_per_range)
    )
    broadcast_splitters = BroadcastValue(spark, splitters)

    def partition_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in _deduplicate_local_suffixes(batches, window):
            yield _partition_suffixes(
                *chunk, broadcast_splitters.value, buckets_per_range
            )

    def sort_bucket(bucket: int, payloads: Iterator[bytes]) -> pa.RecordBatch:
        boundary_keys = _splitters_around(
            broadcast_splitters.value, bucket // buckets_per_range
        )
        return _spans_in_bucket(payloads, boundary_keys, window)

    # Task output depends on row order, so sort each partition to make retries deterministic.
    payloads_df = texts.sortWithinPartitions("text_hash", "doc_id").mapInArrow(
        partition_batches, PAYLOAD_SCHEMA
    )
    return for_each_bucket(
        payloads_df, buckets_per_range * (len(splitters) + 1), sort_bucket, _SPANS
    )


def _merge_overlapping_spans(spans: DataFrame) -> DataFrame:
    window_spec = Window.partitionBy("doc_id", "text_hash").orderBy("start", "end")
    max_preceding_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.distinct()
        .withColumn("opens", col("start") > coalesce(max_preceding_end, lit(-1)))
        .withColumn("run", count_if("opens").over(window_spec))
        .groupBy("doc_id", "text_hash", "run")
        .agg(
            struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            )
        )
        .groupBy("doc_id", "text_hash")
        .agg(sort_array(collect_list("span")).alias("spans"))
    )


def _remove_spans(content: Column, spans: Column) -> Column:
    starts = array_prepend(spans["end"], 0)
    ends = array_append(spans["start"], octet_length(content).cast("bigint"))

    def extract_segment(start: Column, end: Column) -> Column:
        return content.substr((start + 1).cast("int"), (end - start).cast("int")).cast(
            "string"
        )

    return array_join(zip_with(starts, ends, extract_segment), "").cast("binary")


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 400,
    bucket_bytes: int = 4 << 20,
    max_ranges: int = MAX_RANGES,
) -> DataFrame:
    """Remove every ``window``-byte substring that occurs at more than one position in the corpus.

    For each row of ``docs``, returns its ``doc_id``, its UTF-8 size ``n_bytes``, the maximal
    removed ``spans`` and the remaining bytes as ``kept``. ``text`` is ``kept`` decoded as UTF-8,
    with U+FFFD replacing any character split by a removal.

    Each bucket sorts the suffixes of about ``bucket_bytes`` of text. Fewer than ``max_ranges``
    splitters are used; if the corpus needs more buckets, each range is hash-partitioned by the
    leading bytes.
    """
    texts = (
        select_hashed_texts(docs)
        .withColumn("given_id", col("doc_id"))
        .fillna({"doc_id": 0})
    )
    with work_tables(docs.sparkSession) as materialize:
        spans = _repeated_spans(
            texts.drop("given_id"), window, bucket_bytes, max_ranges
        )
        joined_df = join_doc_results(
            texts, materialize(_merge_overlapping_spans(spans)), "left"
        )
    return (
        joined_df.select(
            col("given_id").alias("doc_id"),
            coalesce("text", lit("")).cast("binary").alias("content"),
            coalesce("spans", array()).alias("spans"),
        )
        .withColumn("n_bytes", octet_length("content").cast("bigint"))
        .withColumn("kept", _remove_spans(col("content"), col("spans")))
        .withColumn("text", make_valid_utf8(col("kept").cast("string")))
        .drop("content")
    )
