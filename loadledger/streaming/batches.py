"""Shared streaming utilities: query settings and a merge-on-read table for micro-batches."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from loadledger.operators.joins import split_by_keys
from loadledger.sources.dataset import PartitionedDataset

LAYER_COLUMN = "layer"

_BATCH_ID_COLUMN = "_batch_id"
_BATCH_LAYERS = 16
_MAX_GROWTH = 4


@dataclass(frozen=True)
class StreamSettings:
    """Checkpoint and trigger settings for a streaming query.

    Attributes:
        checkpoint_location: Folder on shared storage where the query records its progress.
        every: Trigger interval, such as ``"1 minute"``. If unset, the query processes all available
            data and then stops, which suits scheduled runs.
    """

    checkpoint_location: str
    every: str | None = None

    def start(
        self,
        stream_df: DataFrame,
        handle_batch: Callable[[DataFrame, int], None],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that calls ``handle_batch`` per batch. Restarts may replay the last one."""
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(
            handle_batch
        )
        return writer.trigger(**trigger).start(
            checkpointLocation=self.checkpoint_location
        )


class MergedTable:
    """A merge-on-read table with one row per key, updated by micro-batches.

    The table holds all of the stream's state. Keys can recur at any time, so a state store would
    have to retain a second copy of them indefinitely.

    Each batch writes only its own rows, as a layer that is merged with the others on read. Every
    sixteen batches, the batch layers are compacted into one, along with any older layer at most
    four times as large. This keeps both the layer count and write amplification logarithmic.

    Args:
        template_df: Any DataFrame with the same schema as a batch.
        key_columns: The columns that make up the merge key.
        combine: Reduces rows to one per key and preserves their columns. It must be insensitive to
            input order and duplicates, which makes batch replays idempotent.
    """

    def __init__(
        self,
        path: str,
        template_df: DataFrame,
        key_columns: Sequence[str],
        combine: Callable[[DataFrame], DataFrame],
    ):
        self._keys = key_columns
        self._combine = combine
        schema = _with_layer_columns(template_df, "", 0).schema
        self._layers = PartitionedDataset(
            template_df.sparkSession, path, LAYER_COLUMN, schema
        )

    def read(self) -> DataFrame:
        """Return the current row per key. Unchanged rows in the largest layer are not shuffled."""
        row_counts = self._sizes()
        *smaller_layers, largest_layer = sorted(row_counts, key=row_counts.get) or [
            None
        ]
        changes_df = self._rows_of(smaller_layers)
        change_count = sum(row_counts[name] for name in smaller_layers)
        matched_df, unmatched_df = split_by_keys(
            self._rows_of([largest_layer]), changes_df, self._keys, change_count
        )
        return unmatched_df.unionByName(
            self._combine(matched_df.unionByName(changes_df))
        )

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write ``batch_df`` as a layer. A replay overwrites that layer with the same rows."""
        self._layers.recover()
        layer = f"batch-{batch_id % _BATCH_LAYERS}"
        if (
            not self._layers.read([layer])
            .filter(col(_BATCH_ID_COLUMN) != batch_id)
            .isEmpty()
        ):
            self._fold(batch_id)
        self._layers.replace_partitions(
            _with_layer_columns(self._combine(batch_df), layer, batch_id)
        )

    def _sizes(self) -> dict[str, int]:
        return self._layers.partitions_of(self._layers.read())

    def _rows_of(self, layers: Sequence[str]) -> DataFrame:
        return self._layers.read(layers).drop(LAYER_COLUMN, _BATCH_ID_COLUMN)

    def _fold(self, batch_id: int) -> None:
        row_counts = self._sizes()
        layers_to_compact = [name for name in row_counts if name.startswith("batch-")]
        older_layers = sorted(row_counts.keys() - layers_to_compact)
        while older_layers and row_counts[older_layers[-1]] <= _MAX_GROWTH * sum(
            row_counts[name] for name in layers_to_compact
        ):
            layers_to_compact.append(older_layers.pop())
        target_layer = f"level-{len(older_layers):02d}"
        compacted_df = _with_layer_columns(
            self._combine(self._rows_of(layers_to_compact)), target_layer, batch_id
        )
        self._layers.rewrite(compacted_df, {target_layer, *layers_to_compact})


def _with_layer_columns(df: DataFrame, layer: str, batch_id: int) -> DataFrame:
    return df.withColumns(
        {_BATCH_ID_COLUMN: lit(batch_id).cast("bigint"), LAYER_COLUMN: lit(layer)}
    )
