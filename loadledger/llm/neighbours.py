"""Approximate nearest neighbour search by inner product, using learned partitions.

Every row is indexed in its most probable partition. A query probes its top few partitions, and the
candidates are ranked by exact inner product. The probe count is calibrated against a brute-force
search, so the recall holds on any data; unclustered data just needs more probes. Oversized regions
are split again, so the number of partitions grows with the table.

Tables have a ``vec_id`` and an ``embedding``. A row is dropped if its id is null, or its vector is
null, all zeros, or contains a null or non-finite value. Duplicate ids are deduplicated, keeping the
smallest vector. Shorter vectors are zero-padded. Other columns are ignored, and an empty index or
query set produces empty output.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    row_number,
    sequence,
    size,
    split,
    xxhash64,
)

from loadledger.llm.arrays import (
    from_lists,
    parent_indices,
    concat_ranges,
    find_runs,
    to_lists,
)
from loadledger.llm.frames import BroadcastValue, hash_bucket
from loadledger.llm.routing import Router, RouterTree, learn_router
from loadledger.scratch import checkpoint

_QUERY_BATCH_SIZE = 256
_ROUNDING_TOLERANCE = 1e-12
_MATCHES_SCHEMA = "query_id long, vec_id long, partition long, score double"


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    non_zero = exists("embedding", lambda value: value != 0)
    return (
        vectors.filter(col("vec_id").isNotNull() & finite & non_zero)
        .groupBy(col("vec_id").cast("bigint").alias("vec_id"))
        .agg(F.min("embedding").alias("embedding"))
    )


def _to_matrix(embeddings: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    values, lengths = from_lists(embeddings)
    matrix = np.zeros((len(lengths), max(dimensions, lengths.max(initial=0))))
    matrix[parent_indices(lengths), concat_ranges(0, lengths)] = values
    return matrix[:, :dimensions]


def _sample(vectors: DataFrame, n_rows: int, seed: int) -> pa.Table:
    return (
        vectors.orderBy(xxhash64(lit(seed), "vec_id"), "vec_id").limit(n_rows).toArrow()
    )


def _first_n_per_run_mask(values: np.ndarray, count: int) -> np.ndarray:
    return concat_ranges(0, find_runs(values)[1]) < count


def _best_matches(
    queries: pa.Table, rows: pa.Table, dimensions: int, k: int
) -> pa.Table:
    """Return the top ``k`` rows for each query, excluding self-matches.

    A matrix product shortlists candidates. Their scores are then summed in component order, so that
    equal vectors tie exactly regardless of position. Only the first ``k + 1`` duplicates of a
    vector can reach the top ``k``, so the rest are skipped.
    """
    rows = rows.sort_by("vec_id")
    vectors = _to_matrix(rows["embedding"], dimensions)
    duplicate_groups = np.unique(
        vectors.view(f"V{8 * dimensions}").ravel(), return_inverse=True
    )[1]
    order = np.argsort(duplicate_groups, kind="stable")
    order = order[_first_n_per_run_mask(duplicate_groups[order], k + 1)]
    rows, vectors = rows.take(order), vectors[order]
    ids = rows["vec_id"].to_numpy()
    max_abs = np.abs(vectors).max()
    results = []
    for batch in queries.to_batches(_QUERY_BATCH_SIZE):
        query_ids = batch["vec_id"].to_numpy()
        query_vectors = _to_matrix(batch["embedding"], dimensions)
        approx_scores = np.where(
            query_ids[:, None] == ids, -np.inf, query_vectors @ vectors.T
        )
        cutoff = np.partition(approx_scores, -min(k, len(ids)))[:, -min(k, len(ids))]
        cutoff -= _ROUNDING_TOLERANCE * max_abs * np.abs(query_vectors).sum(axis=1)
        query_idx, row_idx = np.nonzero(
            (approx_scores >= cutoff[:, None]) & (approx_scores > -np.inf)
        )
        scores = np.cumsum(query_vectors[query_idx] * vectors[row_idx], axis=1)[:, -1]
        top_k = np.lexsort((ids[row_idx], -scores, query_idx))
        top_k = top_k[_first_n_per_run_mask(query_idx[top_k], k)]
        matches = {
            "query_id": query_ids[query_idx[top_k]],
            "vec_id": ids[row_idx[top_k]],
        }
        matches |= {
            "partition": rows["partition"].take(row_idx[top_k]),
            "score": scores[top_k],
        }
        results.append(pa.table(matches))
    return pa.concat_tables(results)


def _rank_top_k(matches: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return matches.withColumn("rank", row_number().over(rank_window)).filter(
        col("rank") <= k
    )


def _rows_per_partition(df: DataFrame, partitions: int) -> np.ndarray:
    counts = dict(df.groupBy("partition").count().collect())
    return np.array([counts.get(partition, 0) for partition in range(partitions)])


def _lookup_by_partition(values: np.ndarray) -> Column:
    """Index ``values`` by each row's ``partition``, embedding them in the plan as one literal."""
    lookup = split(lit(",".join(map(str, values))), ",").cast("array<bigint>")
    return lookup[col("partition").cast("int")]


def _assign_partitions(vectors: DataFrame, router: RouterTree) -> DataFrame:
    @arrow_udf("long")
    def predict_partition(embeddings: pa.Array) -> pa.Array:
        return pa.array(
            router.home_partitions(_to_matrix(embeddings, router.dimensions))
        )

    return vectors.withColumn("partition", predict_partition("embedding"))


def _train_oversized_region_routers(
    vectors: DataFrame, regions: RouterTree, sample_rows: int, partition_rows: int
) -> dict[int, Router]:
    """Train a router for each region over ``partition_rows``, on its own sample, in a task."""
    assigned = _assign_partitions(vectors, regions)
    dimensions = regions.dimensions
    sizes = _rows_per_partition(assigned, regions.partitions)
    oversized = np.flatnonzero(sizes > partition_rows).tolist()
    if not oversized:
        return {}

    def train_router(rows: pa.Table) -> pa.Table:
        region = rows["partition"][0].as_py()
        sample = _to_matrix(
            rows.sort_by("vec_id")["embedding"][:sample_rows], dimensions
        )
        router = learn_router(sample, int(2 * sizes[region] // partition_rows))
        return pa.table(
            {
                "region": [region],
                "weights": [router.weights.ravel()],
                "bias": [router.bias],
            }
        )

    router_params = (
        assigned.filter(col("partition").isin(oversized))
        .filter(
            hash_bucket("vec_id", _lookup_by_partition(sizes // sample_rows + 1)) == 0
        )
        .groupBy("partition")
        .applyInArrow(
            train_router, "region long, weights array<double>, bias array<double>"
        )
        .toArrow()
    )
    return {
        region.as_py(): Router(
            np.array(weights.values).reshape(dimensions, -1), np.array(b.values)
        )
        for region, weights, b in zip(*router_params.columns)
    }


@dataclass(frozen=True)
class PartitionIndex:
    """An index of all valid ``rows`` with their ``partition``, and the router that assigned it."""

    rows: DataFrame
    router: RouterTree
    sizes: np.ndarray

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        partitions: int = 64,
        sample_rows: int = 10_000,
        partition_rows: int = 8192,
    ) -> "PartitionIndex":
        """Learn up to ``partitions`` regions, split the oversized ones, and index every row.

        Each split is trained on at most ``sample_rows`` rows and has at most one partition per 32
        of them, which bounds the router size. Within that bound, a region is split into partitions
        that average at most ``partition_rows`` rows. The defaults allow 16,384 partitions.
        """
        valid_vectors = checkpoint(_clean_vectors(vectors))
        dimensions = valid_vectors.agg(F.max(size("embedding"))).first()[0] or 1
        sample = _to_matrix(
            _sample(valid_vectors, sample_rows, seed=0)["embedding"], dimensions
        )
        root = learn_router(sample, partitions)
        children = _train_oversized_region_routers(
            valid_vectors, RouterTree(root, {}), sample_rows, partition_rows
        )
        router = RouterTree(root, children)
        rows = checkpoint(_assign_partitions(valid_vectors, router))
        return cls(rows, router, _rows_per_partition(rows, router.partitions))

    def recall_by_probes(
        self, queries: DataFrame, k: int, sample_rows: int = 256
    ) -> np.ndarray:
        """Estimate recall@k when probing each query's top 1, 2, ... partitions.

        The ground truth is a brute-force search of all rows for up to ``sample_rows`` queries.
        """
        sample = _sample(_clean_vectors(queries), sample_rows, seed=1)
        dimensions = self.router.dimensions
        if not len(sample):
            return np.ones(len(self.sizes))
        broadcast_sample = BroadcastValue(queries.sparkSession, sample)

        def search_all_rows(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from _best_matches(
                    broadcast_sample.value, pa.table(batch), dimensions, k
                ).to_batches()

        ground_truth = _rank_top_k(
            self.rows.mapInArrow(search_all_rows, _MATCHES_SCHEMA), k
        ).collect()
        broadcast_sample.release()
        probe_ranks = np.argsort(
            self.router.ranked_partitions(_to_matrix(sample["embedding"], dimensions))
        )
        ranks_by_query = dict(zip(sample["vec_id"].to_pylist(), probe_ranks))
        hit_ranks = [
            ranks_by_query[row.query_id][row.partition] for row in ground_truth
        ] or [0]
        return np.bincount(hit_ranks, minlength=len(self.sizes)).cumsum() / len(
            hit_ranks
        )

    def _routed(self, queries: DataFrame, k: int, n_probes: int) -> DataFrame:
        """Return one row per query and ``partition`` to probe.

        Each query probes ``n_probes`` partitions, or more if needed to find ``k`` candidates.
        """
        router, sizes = self.router, self.sizes

        def route(embeddings: pa.Array) -> pa.Array:
            ranked = router.ranked_partitions(_to_matrix(embeddings, router.dimensions))
            probe_mask = sizes[ranked].cumsum(axis=1) - sizes[ranked] <= k
            probe_mask[:, :n_probes] = True
            probe_mask &= sizes[ranked] > 0
            return to_lists(ranked[probe_mask], probe_mask.sum(axis=1))

        @arrow_udf("array<long>")
        def select_partitions(embeddings: pa.Array) -> pa.Array:
            starts = range(0, len(embeddings), _QUERY_BATCH_SIZE)
            return pa.concat_arrays(
                [route(embeddings.slice(i, _QUERY_BATCH_SIZE)) for i in starts]
            )

        routed = checkpoint(
            _clean_vectors(queries).withColumn("visit", select_partitions("embedding"))
        )
        return routed.select("vec_id", "embedding", explode("visit").alias("partition"))

    def search(
        self,
        queries: DataFrame,
        k: int,
        target_recall: float = 0.96,
        block_rows: int = 8192,
    ) -> DataFrame:
        """Return each query's approximate top ``k``: ``query_id``, ``rank``, ``vec_id``, ``score``.

        Ties go to the smaller id, and self-matches are excluded by id. A task compares at most
        about ``block_rows`` queries with as many rows, regardless of partition skew.
        """
        n_probes = 1 + int(
            np.argmax(self.recall_by_probes(queries, k) >= target_recall)
        )
        routed = self._routed(queries, k, n_probes)
        dimensions = self.router.dimensions
        row_blocks, query_blocks = (
            _lookup_by_partition(-(-counts // block_rows))
            for counts in (self.sizes, _rows_per_partition(routed, len(self.sizes)))
        )

        def group_by_tile(
            df: DataFrame,
            salt_col: str,
            n_salts: Column,
            replica_col: str,
            n_replicas: Column,
        ):
            replica_ids = explode(sequence(lit(0).cast("bigint"), n_replicas - 1))
            salted = df.filter(n_replicas > 0).withColumn(
                salt_col, hash_bucket("vec_id", n_salts)
            )
            return salted.withColumn(replica_col, replica_ids).groupBy(
                "partition", "row_block", "query_block"
            )

        def rerank_tile(tile_queries: pa.Table, tile_rows: pa.Table) -> pa.Table:
            if len(tile_queries) and len(tile_rows):
                return _best_matches(tile_queries, tile_rows, dimensions, k)
            return pa.table({})

        query_tiles = group_by_tile(
            routed, "query_block", query_blocks, "row_block", row_blocks
        )
        row_tiles = group_by_tile(
            self.rows, "row_block", row_blocks, "query_block", query_blocks
        )
        matches = query_tiles.cogroup(row_tiles).applyInArrow(
            rerank_tile, _MATCHES_SCHEMA
        )
        return _rank_top_k(matches, k).select("query_id", "rank", "vec_id", "score")
