"""Scratch storage for intermediate results that must survive executor loss.

Everything is written to the shared directory configured in ``spark.checkpoint.dir``.
"""

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from loadledger.sources.files import Storage, join_path, literal_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_scratch_root(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary one in local mode only."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="loadledger-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the shared scratch directory."""
    path = join_path(get_scratch_root(spark), f"loadledger-{uuid.uuid4().hex}")
    return Storage(spark).qualified(path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly materialize ``df`` once and truncate its lineage."""
    get_scratch_root(df.sparkSession)
    return df.checkpoint()


def observe_metric(df: DataFrame, metric: Column) -> tuple[DataFrame, Observation]:
    """Observe ``metric`` as ``"value"`` during the next action on the returned DataFrame.

    Call this after the last shuffle: only there does Spark count a retried task once.
    """
    observation = Observation()
    return df.observe(observation, metric.alias("value")), observation


def write_table(df: DataFrame, path: str) -> tuple[DataFrame, int]:
    """Write ``df`` to a new Parquet directory; return the written table and its row count.

    Unlike a checkpoint, the table has accurate size statistics, which iterative algorithms need
    for join planning.
    """
    observed_df, observation = observe_metric(df, count("*"))
    observed_df.write.parquet(path)
    written_df = df.sparkSession.read.schema(df.schema).parquet(literal_path(path))
    return written_df, observation.get["value"]
