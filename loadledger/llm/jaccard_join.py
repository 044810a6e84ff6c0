"""Exact Jaccard similarity self-join on word shingles, using PartEnum signatures.

1. Deduplicate documents with identical shingles into a single set.
2. Filter out sets that have too many unshared signatures to match any other set.
3. Keep only each set's rarest signatures (prefix filtering), so that boilerplate does not generate
   spurious candidates.
4. Compare sets that share a signature exactly, in tiles of bounded size. Document pairs are never
   materialized as rows, and a large cluster of near-duplicates is spread over many tiles.

No pair at or above the threshold is missed, barring a 64-bit hash collision. Text is tokenized on
ASCII whitespace, with A-Z lowercased. A null or blank text has no shingles and matches nothing.
Rows with the same ``doc_id`` and text count as one document, and null ids sort last.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    desc,
    explode,
    greatest,
    inline,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    row_number,
    struct,
    when,
)

from loadledger.llm.arrays import lengths_to_offsets, to_lists
from loadledger.llm.frames import (
    Store,
    hash_bucket,
    join_doc_results,
    select_hashed_texts,
    work_tables,
)
from loadledger.llm.partenum import PartEnum, ShingleSets
from loadledger.llm.signature_sieve import (
    signature_owner_ids,
    count_unshared_signatures,
)
from loadledger.llm.words import chunks
from loadledger.operators.components import connected_components
from loadledger.operators.joins import broadcast_if_small, has_multiple_values
from loadledger.scratch import checkpoint

# Target number of sets per block. Blocks hold fewer when sets exceed the typical shingle count.
BLOCK_SETS = 100

_TYPICAL_SHINGLE_COUNT = 2_500
_SET_METADATA_SCHEMA = (
    "doc_id long, text_hash long, n_shingles long, digest binary, "
    "signings array<struct<holder: long, prefix: long>>"
)
_EdgeSelector = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class SimilarPairs:
    """Similar ``pairs`` of set representatives; ``members`` maps documents to representatives."""

    pairs: DataFrame
    members: DataFrame


def _digests(sets: ShingleSets) -> pa.Array:
    return pa.array([digest.tobytes() for digest in sets.digests()], pa.binary())


def _deserialize_sets(shingles: pa.Array | pa.ChunkedArray) -> ShingleSets:
    serialized = shingles.to_pylist()
    sizes = np.array([len(hashes) // 8 for hashes in serialized], np.int64)
    return ShingleSets(np.frombuffer(b"".join(serialized), np.uint64), sizes)


def _all_edges(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.nonzero(np.triu(linked, 1))


def _spanning_edges(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a spanning forest that links each set to the lowest-indexed set in its component."""
    nodes = labels = np.arange(len(linked))
    while True:
        min_labels = np.minimum(
            labels, np.where(linked, labels, len(linked)).min(axis=1)
        )
        if np.array_equal(min_labels, labels):
            return labels[labels != nodes], nodes[labels != nodes]
        labels = min_labels[min_labels]


class _JaccardJoin:
    """Intermediate tables for one join. Each set that passes the prefilter gets a ``set_id``."""

    def __init__(
        self, docs: DataFrame, scheme: PartEnum, block_sets: int, store: Store
    ):
        self._scheme = scheme
        self._block_sets = block_sets
        self._store = store
        self._texts = select_hashed_texts(docs)
        self.documents = store(self._described())
        self.sets = store(self._possibly_linked())
        self._prefixes = store(self._rarest_signatures())
        self.families = store(self._with_leaders())

    def _described(self) -> DataFrame:
        scheme = self._scheme

        def compute_set_metadata(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in chunks(batches):
                sets = scheme.shingle_sets(batch["text"])
                signatures = scheme.signatures(sets)
                signature_metadata = pa.StructArray.from_arrays(
                    [
                        signature_owner_ids(sets, signatures).view(np.int64),
                        signatures.prefixes,
                    ],
                    ["holder", "prefix"],
                )
                bands_per_set = np.bincount(signatures.sets, minlength=len(batch))
                yield pa.record_batch(
                    {name: batch[name] for name in ("doc_id", "text_hash")}
                    | {"n_shingles": sets.sizes, "digest": _digests(sets)}
                    | {"signings": to_lists(signature_metadata, bands_per_set)}
                )

        return self._texts.mapInArrow(compute_set_metadata, _SET_METADATA_SCHEMA)

    def _possibly_linked(self) -> DataFrame:
        scheme = self._scheme

        def serialize_sets(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in chunks(batches):
                sets = scheme.shingle_sets(batch["text"])
                hashes_per_set = np.split(
                    sets.hashes, lengths_to_offsets(sets.sizes)[1:-1]
                )
                shingles = [hashes.tobytes() for hashes in hashes_per_set]
                yield pa.record_batch({"digest": _digests(sets), "shingles": shingles})

        total_shingles = self.documents.agg(F.sum("n_shingles")).first()[0]
        representatives = (
            self.documents.groupBy("digest", "signings")
            .agg(F.min(struct("doc_id", "text_hash")).alias("example"))
            .select("example.*", inline("signings"))
            .join(
                count_unshared_signatures(self._texts, scheme, total_shingles),
                "holder",
                "left",
            )
            .filter(coalesce("unshared", lit(0)) < col("prefix"))
            .select("doc_id", "text_hash")
        )
        return (
            join_doc_results(self._texts, self._store(representatives), "left_semi")
            .mapInArrow(serialize_sets, "digest binary, shingles binary")
            .dropDuplicates(["digest"])
            .withColumn("set_id", monotonically_increasing_id())
        )

    def _rarest_signatures(self) -> DataFrame:
        """Return each set's shared prefix signatures and its frequency score, ``typical``."""
        scheme = self._scheme

        def compute_signatures(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in chunks(batches, column="shingles"):
                sets = _deserialize_sets(batch["shingles"])
                batch_signatures = scheme.signatures(sets)
                band_columns = {
                    "set_id": batch["set_id"].to_numpy()[batch_signatures.sets],
                    "size": sets.sizes[batch_signatures.sets],
                    "band": batch_signatures.bands,
                    "spare": batch_signatures.counts - batch_signatures.prefixes,
                }
                yield pa.record_batch(
                    {
                        name: np.repeat(values, batch_signatures.counts)
                        for name, values in band_columns.items()
                    }
                    | {"key": batch_signatures.keys.view(np.int64)}
                )

        signatures = self.sets.mapInArrow(
            compute_signatures,
            "set_id long, size long, band long, spare long, key long",
        )
        shared_keys = self._store(signatures.groupBy("key").count().filter("count > 1"))
        rank_window = Window.partitionBy("set_id", "band").orderBy(
            desc("count"), desc("key")
        )
        full_window = rank_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        tie_break = hash_bucket("set_id", 1 << 20) / (1 << 20)
        return (
            signatures.join(shared_keys, "key")
            .withColumn("typical", F.sum("count").over(full_window) + tie_break)
            .withColumn("place", row_number().over(rank_window))
            .filter("place > spare")
            .select("key", "set_id", "size", "typical")
        )

    def _with_leaders(self) -> DataFrame:
        """Assign each candidate set a ``leader``: the top-scoring set sharing a prefix signature."""
        key_leaders = self._prefixes.groupBy("key").agg(
            max_by("set_id", "typical").alias("leader"),
            F.max("typical").alias("best"),
            has_multiple_values(col("set_id")).alias("shared"),
        )
        candidates = self._prefixes.join(
            self._store(key_leaders.filter("shared")), "key"
        )
        return candidates.groupBy("set_id", "size").agg(
            max_by("leader", "best").alias("leader")
        )

    def in_blocks(self, sets: DataFrame, *keys: str) -> DataFrame:
        """Add a ``block`` struct column that splits sets with equal ``keys`` into small buckets."""
        weight = greatest(col("size") / _TYPICAL_SHINGLE_COUNT, lit(1))
        block_counts = sets.groupBy(*keys).agg(
            ceil(F.sum(weight) / self._block_sets).alias("blocks")
        )
        joined = sets.join(
            broadcast_if_small(block_counts.filter("blocks > 1")), list(keys), "left"
        )
        bucket = hash_bucket("set_id", coalesce("blocks", lit(1)))
        return joined.withColumn("block", struct(*keys, bucket.alias("number"))).drop(
            "blocks"
        )

    def leader_tiles(self) -> DataFrame:
        """Build one tile per block of sets assigned to a leader, including the leader itself."""
        followers = self.in_blocks(self.families.filter("set_id != leader"), "leader")
        members = explode(array("set_id", "leader")).alias("set_id")
        return followers.select(col("block").alias("tile"), members).distinct()

    def meeting_tiles(self, sets: DataFrame) -> DataFrame:
        """Build one tile per pair of blocks that share a prefix signature, including self-pairs.

        ``sets`` must have ``block`` and ``component`` columns. Signatures confined to one component
        are skipped, as are pairs of blocks that are both ``settled`` in the same component.
        """
        sets = sets.withColumn("home", when(col("settled"), col("component")))
        prefixes = self._prefixes.select("key", "set_id").join(sets, "set_id")
        key_flags = prefixes.groupBy("key").agg(
            has_multiple_values(col("component")).alias("open")
        )
        prefixes = prefixes.join(self._store(key_flags.filter("open")), "key")
        prefixes = self._store(prefixes.select("key", "set_id", "block", "home"))
        blocks = prefixes.select("key", "block", "home").distinct()
        tile_blocks = (
            blocks.join(blocks.toDF("key", "other", "other_home"), "key")
            .filter("block <= other and not coalesce(home = other_home, false)")
            .select(struct("block", "other").alias("tile"))
            .distinct()
            .withColumn(
                "block", explode(array_distinct(array("tile.block", "tile.other")))
            )
        )
        members = prefixes.select("block", "set_id").distinct()
        return tile_blocks.join(members, "block").select("tile", "set_id")

    def compare(self, tiles: DataFrame, select_edges: _EdgeSelector) -> DataFrame:
        """Intersect the sets in each tile and return the pairs chosen by ``select_edges``."""
        scheme = self._scheme

        def compare_tile(tile: pa.Table) -> pa.Table:
            tile = tile.sort_by("set_id")
            ids = tile["set_id"].to_numpy()
            sets = _deserialize_sets(tile["shingles"])
            overlaps = sets.intersections()
            a, b = select_edges(scheme.linked(overlaps, sets.sizes))
            union_sizes = sets.sizes[a] + sets.sizes[b] - overlaps[a, b]
            return pa.table(
                {
                    "a": ids[a],
                    "b": ids[b],
                    "n_common": overlaps[a, b],
                    "n_union": union_sizes,
                }
            )

        tile_sets = tiles.join(self.sets.select("set_id", "shingles"), "set_id")
        schema = "a long, b long, n_common long, n_union long"
        return self._store(tile_sets.groupBy("tile").applyInArrow(compare_tile, schema))


def _merge_components(sets: DataFrame, edges: DataFrame) -> DataFrame:
    """Relabel ``sets`` so that components connected by ``edges`` share one ``component`` id."""
    component_mapping = connected_components(edges).toDF("component", "merged")
    joined = sets.join(component_mapping, "component", "left")
    return joined.withColumn("component", coalesce("merged", "component")).drop(
        "merged"
    )


def _set_components(join: _JaccardJoin, store: Store) -> DataFrame:
    """Return the connected ``component`` of each set that has a candidate match.

    Comparing each set with its leader resolves nearly all of a cluster. Only the unresolved sets
    are then compared with every set they share a signature with.
    """
    edges = join.compare(join.leader_tiles(), _spanning_edges).select("a", "b")
    sets = store(
        _merge_components(join.families.withColumn("component", col("set_id")), edges)
    )
    components = sets.select("set_id", "component")
    clustered = sets.join(components.toDF("leader", "family"), "leader", "left")
    clustered = clustered.withColumn("family", coalesce("family", "leader"))
    clustered = store(
        clustered.withColumn("settled", col("component") == col("family"))
    )
    tiles = join.meeting_tiles(join.in_blocks(clustered, "family", "settled"))
    edges = (
        join.compare(tiles, _spanning_edges)
        .join(components.toDF("a", "of_a"), "a")
        .join(components.toDF("b", "of_b"), "b")
    )
    return _merge_components(components, edges.select("of_a", "of_b"))


def near_duplicate_groups(
    docs: DataFrame, scheme: PartEnum = PartEnum(), block_sets: int = BLOCK_SETS
) -> DataFrame:
    """Return one row per document with its ``n_shingles`` and its near-duplicate group.

    ``component_id`` is the smallest ``doc_id`` in the group, and ``keep`` flags that document.
    ``n_rows`` is the number of times the document occurs in ``docs``.
    """
    with work_tables(docs.sparkSession) as store:
        join = _JaccardJoin(docs, scheme, block_sets, store)
        digests = join.sets.select("set_id", "digest")
        components = digests.join(_set_components(join, store), "set_id")
        singleton_key = concat_ws(" ", lit("alone"), "doc_id", "text_hash").cast(
            "binary"
        )
        group_key = when(col("n_shingles") == 0, singleton_key).otherwise(
            coalesce(concat(lit("linked "), "component").cast("binary"), "digest")
        )
        grouped = store(
            join.documents.join(store(components), "digest", "left")
            .groupBy("doc_id", "text_hash", "n_shingles", group_key.alias("group"))
            .agg(count("*").alias("n_rows"))
        )
        sort_key = struct(col("doc_id").isNull().alias("last"), "doc_id", "text_hash")
        representatives = store(
            grouped.groupBy("group").agg(F.min(sort_key).alias("first"))
        )
        return checkpoint(
            grouped.join(representatives, "group")
            .withColumns(
                {"component_id": col("first.doc_id"), "keep": sort_key == col("first")}
            )
            .drop("group", "first")
        )


def similar_pairs(
    docs: DataFrame, scheme: PartEnum = PartEnum(), block_sets: int = BLOCK_SETS
) -> SimilarPairs:
    """Return all similar pairs of distinct shingle sets, with ``n_common`` and ``n_union``.

    Each set is represented by its smallest ``doc_id``. The number of pairs is quadratic in the size
    of a near-duplicate cluster; :func:`near_duplicate_groups` avoids that cost.
    """
    with work_tables(docs.sparkSession) as store:
        join = _JaccardJoin(docs, scheme, block_sets, store)
        singletons = join.families.withColumns(
            {"component": col("set_id"), "settled": lit(False)}
        )
        edges = join.compare(
            join.meeting_tiles(join.in_blocks(singletons, "leader")), _all_edges
        )
        non_empty_docs = join.documents.filter("n_shingles > 0")
        representatives = store(
            non_empty_docs.groupBy("digest").agg(F.min("doc_id").alias("first"))
        )
        set_representatives = store(
            join.sets.join(representatives, "digest").select("set_id", "first")
        )
        pairs = (
            edges.distinct()
            .join(set_representatives.toDF("a", "x"), "a")
            .join(set_representatives.toDF("b", "y"), "b")
            .select(least("x", "y"), greatest("x", "y"), "n_common", "n_union")
            .toDF("doc_a", "doc_b", "n_common", "n_union")
        )
        members = join.documents.join(representatives, "digest", "left").select(
            "doc_id", coalesce("first", "doc_id").alias("representative")
        )
        return SimilarPairs(checkpoint(pairs), checkpoint(members.distinct()))


def drop_near_duplicates(docs: DataFrame, scheme: PartEnum = PartEnum()) -> DataFrame:
    """Deduplicate ``docs``, keeping each group's row with the smallest ``doc_id`` unchanged."""
    groups = near_duplicate_groups(docs, scheme)
    duplicate_keys = groups.filter("not keep or n_rows > 1").select(
        "doc_id", "text_hash"
    )
    repeated_keys = groups.filter("keep and n_rows > 1").select("doc_id", "text_hash")
    deduplicated = join_doc_results(docs, repeated_keys, "left_semi").dropDuplicates(
        ["doc_id", "text"]
    )
    return join_doc_results(docs, duplicate_keys, "left_anti").union(deduplicated)
