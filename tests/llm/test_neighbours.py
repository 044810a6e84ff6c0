from collections import defaultdict

import numpy as np
import pytest

from loadledger.llm import queries
from loadledger.llm.neighbours import PartitionIndex
from loadledger.llm.routing import neighbour_graph, partition_graph
from tests.helpers import create_df, collect_rows, collect_sql_rows

VECTOR_SCHEMA = "vec_id bigint, embedding array<float>"


def make_clustered_vectors(count, clusters=16):
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(clusters, 24))
    return (
        centroids[np.arange(count) % clusters] + 0.3 * rng.normal(size=(count, 24))
    ).astype("f4")


def verify_and_compute_recall(result_df, vectors, k):
    """Verify ranking and scores against brute force, and return recall@k."""
    vectors = np.array(vectors, np.float64)
    matches_by_query = defaultdict(list)
    for query_id, rank, neighbour_id, score in sorted(collect_rows(result_df)):
        matches_by_query[query_id].append((-score, neighbour_id))
        assert rank == len(matches_by_query[query_id])
        assert score == pytest.approx(
            vectors[query_id] @ vectors[neighbour_id], rel=1e-12
        )
    assert list(matches_by_query) == list(range(0, len(vectors), 20))
    hits = 0
    for query_id, matches in matches_by_query.items():
        assert len(matches) == k and matches == sorted(set(matches))
        nearest_ids = np.argsort(
            -(vectors * vectors[query_id]).sum(axis=1), kind="stable"
        )
        hits += len(
            set(nearest_ids[nearest_ids != query_id][:k])
            & {neighbour_id for _, neighbour_id in matches}
        )
    return hits / k / len(matches_by_query)


def test_graph_partitions_are_balanced_with_low_edge_cut():
    src, dst = neighbour_graph(make_clustered_vectors(1_600))

    partition_ids = partition_graph(src, dst, 1_600, levels=3)

    assert np.bincount(partition_ids).max() <= 1.1 * 200
    assert (partition_ids[src] != partition_ids[dst]).mean() < 0.05


def test_clustered_vectors_need_few_probes(spark):
    vectors = make_clustered_vectors(3_000)
    vectors_df = create_df(spark, enumerate(vectors.tolist()), VECTOR_SCHEMA)
    query_df = vectors_df.filter("vec_id % 20 = 0")

    index = PartitionIndex.build(vectors_df, partitions=16, sample_rows=1_000)

    assert index.sizes.sum() == 3_000
    assert index.recall_by_probes(query_df, 10)[3] >= 0.96
    assert verify_and_compute_recall(index.search(query_df, 10), vectors, 10) >= 0.9


def test_splits_oversized_partitions_to_reduce_rows_scanned(spark):
    vectors = make_clustered_vectors(8_000, clusters=64)
    vectors_df = create_df(spark, enumerate(vectors.tolist()), VECTOR_SCHEMA)
    query_df = vectors_df.filter("vec_id % 20 = 0")

    index = PartitionIndex.build(
        vectors_df, partitions=4, sample_rows=1_000, partition_rows=200
    )

    assert index.sizes.sum() == 8_000
    assert index.sizes.mean() <= 200 and index.sizes.max() <= 600
    assert index.recall_by_probes(query_df, 10)[len(index.sizes) // 10] >= 0.96
    assert verify_and_compute_recall(index.search(query_df, 10), vectors, 10) >= 0.9


def test_unsplittable_partition_of_duplicate_vectors_is_searchable(spark):
    vectors = make_clustered_vectors(1_500)
    vectors[::3] = vectors[0]
    vectors_df = create_df(spark, enumerate(vectors.tolist()), VECTOR_SCHEMA)

    index = PartitionIndex.build(vectors_df, partitions=4, partition_rows=100)

    assert index.sizes.sum() == 1_500 and index.sizes.max() >= 500
    assert (
        verify_and_compute_recall(
            index.search(vectors_df.filter("vec_id % 20 = 0"), 20), vectors, 20
        )
        >= 0.9
    )


def test_small_block_search_handles_duplicate_vectors_and_varying_norms(spark):
    rng = np.random.default_rng(1)
    vectors = (rng.normal(size=(1_500, 16)) * rng.uniform(0.2, 3, (1_500, 1))).astype(
        "f4"
    )
    vectors[::3] = 4 * vectors[0]
    vectors_df = create_df(spark, enumerate(vectors.tolist()), VECTOR_SCHEMA)

    result_df = PartitionIndex.build(vectors_df).search(
        vectors_df.filter("vec_id % 20 = 0"), 20, block_rows=40
    )

    assert verify_and_compute_recall(result_df, vectors, 20) >= 0.9
    neighbours = collect_rows(
        result_df.filter("query_id = 0").orderBy("rank").select("vec_id")
    )
    assert neighbours == [(vec_id,) for vec_id in range(3, 63, 3)]


def test_ignores_invalid_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
    ]
    rows = [
        (0, [1.0, 2.0]),
        (1, [3.0]),
        (1, [3.0]),
        (2, [-1.0, 0.0]),
        (None, [9.0, 9.0]),
    ]
    vectors_df = create_df(
        spark, [*rows, *enumerate(invalid_vectors, 3)], VECTOR_SCHEMA
    )
    vectors_df = vectors_df.selectExpr("*", "1 as partition", "2 as score", "3 as rank")

    result_df = PartitionIndex.build(vectors_df).search(
        vectors_df.filter("vec_id not in (1, 2)"), 20
    )

    assert sorted(collect_rows(result_df)) == [(0, 1, 1, 3.0), (0, 2, 2, -1.0)]


@pytest.mark.parametrize(("rows", "asking"), [(0, 0), (0, 1), (1, 0), (1, 1)])
def test_search_returns_empty_without_queries_or_candidates(spark, rows, asking):
    vectors_df = create_df(spark, [(0, [1.0])], VECTOR_SCHEMA)
    assert (
        PartitionIndex.build(vectors_df.limit(rows))
        .search(vectors_df.limit(asking), 20)
        .isEmpty()
    )


def test_query_meets_recall_target_on_sample_tables(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    vectors = [
        row[0]
        for row in collect_sql_rows(
            "SELECT embedding FROM embeddings ORDER BY vec_id", data_dir
        )
    ]

    result_df = queries.nearest_embeddings(spark, data_dir)

    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "double",
    ]
    assert verify_and_compute_recall(result_df, vectors, 20) >= 0.9
