"""Connected components for grouping transitively linked records."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from loadledger.scratch import checkpoint, get_scratch_root, write_table
from loadledger.sources.files import Storage, join_path


def _select_leaders(edges: DataFrame, iteration: int) -> DataFrame:
    """Select the lowest-ranked of each node and its neighbours. Ranks change every iteration."""
    rank_a, rank_b = (
        xxhash64(lit(iteration), name) if iteration else col(name)
        for name in ("a", "b")
    )
    candidates = edges.select(
        when(rank_a < rank_b, col("a")).otherwise(col("b")).alias("first"),
        least(rank_a, rank_b).alias("rank"),
        explode(array("a", "b")).alias("node"),
    )
    return candidates.groupBy("node").agg(min_by("first", "rank").alias("leader"))


def _distinct_edges(edges: DataFrame) -> DataFrame:
    endpoints = least("a", "b").alias("a"), greatest("a", "b").alias("b")
    return edges.filter("a != b").select(*endpoints).distinct()


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        joined = edges.join(leaders.toDF(endpoint, "leader"), endpoint)
        edges = joined.drop(endpoint).withColumnRenamed("leader", endpoint)
    return _distinct_edges(edges)


def _propagate_leaders(leaders: DataFrame, later_leaders: DataFrame) -> DataFrame:
    joined = leaders.join(
        later_leaders.toDF("leader", "later_leader"), "leader", "left"
    )
    return joined.select("node", coalesce("later_leader", "leader").alias("leader"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` in ``edges`` with its ``component``, identified by a member node.

    ``edges`` has two columns of the same type. Uses randomised contraction (Bögeholz, Brand and
    Todor, "In-database connected component analysis", 2020): every iteration merges each node into
    a neighbour, shrinking the graph by a constant factor, so even a path graph takes O(log n)
    iterations. High-degree nodes are not a bottleneck because adjacency lists are never collected.

    The first iteration uses the nodes' natural order, so a component whose nodes all link to its
    smallest member contracts immediately.
    """
    spark = edges.sparkSession
    with Storage(spark).staging_folder(get_scratch_root(spark)) as folder:
        remaining, num_edges = write_table(
            _distinct_edges(edges.toDF("a", "b")), f"{folder}/links"
        )
        mappings = []
        while num_edges:
            path = join_path(folder, f"pass-{len(mappings)}")
            leaders, _ = write_table(
                _select_leaders(remaining, len(mappings)), f"{path}/leaders"
            )
            remaining, num_edges = write_table(
                _contract_edges(remaining, leaders), f"{path}/links"
            )
            mappings.append(leaders)
        components = mappings.pop() if mappings else remaining
        for leaders in reversed(mappings):
            components = _propagate_leaders(leaders, components)
        return checkpoint(components.toDF("node", "component"))


def with_component(nodes: DataFrame, node_col: str, edges: DataFrame) -> DataFrame:
    """Add the ``component`` of each node in ``node_col``. Isolated nodes form their own."""
    components = connected_components(edges).withColumnRenamed("node", node_col)
    joined = nodes.join(components, node_col, "left")
    return joined.withColumn("component", coalesce("component", node_col))
