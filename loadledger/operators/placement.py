"""Skew-aware repartitioning that splits each partition value, such as a month, across tasks."""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, get, lit, pmod


@dataclass(frozen=True)
class Placement:
    """Assigns each partition value dedicated shuffle partitions in proportion to its row count.

    Attributes:
        part: The partition value, a non-null, low-cardinality integer expression.
        sizes: Approximate row count per value. Rows with other values may go to any partition.
    """

    part: Column
    sizes: Mapping[int, int]
    rows_per_task: int = 500_000

    def deal(self, df: DataFrame, key: Column, id_col: str) -> DataFrame:
        """Repartition ``df``, adding the partition ID as ``id_col``.

        Rows with the same ``part`` and ``key`` are colocated.
        """
        counts = [math.ceil(size / self.rows_per_task) for size in self.sizes.values()]
        index = array_position(lit(list(self.sizes)), self.part).cast("int")
        offset = get(lit([0, 0, *accumulate(counts)]), index)
        partition_id = offset + pmod(key, get(lit([sum(counts), *counts]), index))
        return df.withColumn(id_col, partition_id.cast("int")).repartitionById(
            sum(counts), id_col
        )
