"""Prefilter near-duplicate candidates by counting the signatures unique to each shingle set.

Most documents have no near-duplicate, and this count rules them out before any signatures are
expanded into Spark rows. Signatures are truncated and packed for the shuffle. A hash collision can
only lower a count, so the filter never drops a set that has a match. Equal signatures are combined
map-side, which prevents bucket skew from signatures shared by many documents.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from loadledger.llm.arrays import mix, find_runs, sort_keys
from loadledger.llm.exchange import (
    PAYLOAD_SCHEMA,
    bucket_count,
    for_each_bucket,
    pack_buckets,
)
from loadledger.llm.partenum import PartEnum, ShingleSets, Signatures
from loadledger.llm.words import chunks

_SHINGLES_PER_BUCKET = 1_500_000
_KEY_OWNER_DTYPE = np.dtype([("key", "<u4"), ("holder", "<u8")])
_OWNER_COUNT_DTYPE = np.dtype([("holder", "<u8"), ("count", "<u4")])
_MULTIPLE_OWNERS = 0


def signature_owner_ids(sets: ShingleSets, signatures: Signatures) -> np.ndarray:
    """Return an owner id for each (shingle set, band) pair. Identical texts get the same ids."""
    return mix(sets.digests()[signatures.sets, 0] + signatures.bands.view(np.uint64))


def _resolve_key_owners(
    keys: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys and each key's sole owner, or ``_MULTIPLE_OWNERS`` if shared."""
    keys, order = sort_keys(keys)
    owners = owners[order]
    shared_indices = np.flatnonzero(
        (keys[1:] == keys[:-1]) & (owners[1:] != owners[:-1])
    )
    owners[np.searchsorted(keys, keys[shared_indices])] = _MULTIPLE_OWNERS
    starts, _ = find_runs(keys)
    return keys[starts], owners[starts]


def _partition_records(
    buckets: np.ndarray, dtype: np.dtype, *fields: np.ndarray
) -> pa.RecordBatch:
    records = np.rec.fromarrays(fields, dtype=dtype).view(
        f"V{dtype.itemsize}", np.ndarray
    )
    return pack_buckets(buckets, lambda indices: records[indices].tobytes())


def count_unshared_signatures(
    texts: DataFrame, scheme: PartEnum, n_shingles: int | None
) -> DataFrame:
    """Count the ``unshared`` signatures of each owner (``holder``), omitting zero counts."""
    n_buckets = bucket_count(texts.sparkSession, n_shingles, _SHINGLES_PER_BUCKET)

    def partition_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            sets = scheme.shingle_sets(chunk["text"])
            signatures = scheme.signatures(sets)
            keys, owners = _resolve_key_owners(
                (signatures.keys % np.uint64(n_buckets << 32)).view(np.int64),
                np.repeat(signature_owner_ids(sets, signatures), signatures.counts),
            )
            yield _partition_records(
                keys >> 32, _KEY_OWNER_DTYPE, keys.astype(np.uint32), owners
            )

    def count_in_bucket(_: int, payloads: Iterator[bytes]) -> pa.RecordBatch:
        records = np.frombuffer(b"".join(payloads), _KEY_OWNER_DTYPE)
        owners = _resolve_key_owners(records["key"], records["holder"])[1]
        owners = np.sort(owners[owners != _MULTIPLE_OWNERS])
        starts, counts = find_runs(owners)
        return _partition_records(
            owners[starts] % np.uint64(n_buckets),
            _OWNER_COUNT_DTYPE,
            owners[starts],
            counts,
        )

    def sum_partial_counts(_: int, payloads: Iterator[bytes]) -> pa.RecordBatch:
        partial_counts = np.frombuffer(b"".join(payloads), _OWNER_COUNT_DTYPE)
        owners = pa.array(partial_counts["holder"].astype(np.int64)).dictionary_encode()
        totals = np.bincount(owners.indices, partial_counts["count"]).astype(np.int64)
        return pa.record_batch({"holder": owners.dictionary, "unshared": totals})

    payloads_df = texts.select("text").mapInArrow(partition_signatures, PAYLOAD_SCHEMA)
    partial_counts_df = for_each_bucket(
        payloads_df, n_buckets, count_in_bucket, PAYLOAD_SCHEMA
    )
    return for_each_bucket(
        partial_counts_df, n_buckets, sum_partial_counts, "holder long, unshared long"
    )
