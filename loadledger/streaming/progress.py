"""Streaming run status tracking, based on the step and error audit logs."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, bit_or, col, length, lit, when
from pyspark.sql.streaming import StreamingQuery

from loadledger import steps
from loadledger.functions.numbers import single_bit
from loadledger.streaming.batches import MergedTable, StreamSettings


def _to_step_bitmasks(log_df: DataFrame, is_error_log: bool) -> DataFrame:
    """Encode each record as ``done`` and ``faulted`` bitmasks, where bit n represents step n."""
    step_bit = single_bit(steps.step_number())
    done_mask, faulted_mask = (lit(0), step_bit) if is_error_log else (step_bit, lit(0))
    return log_df.filter(step_bit.isNotNull()).select(
        "uuid", done_mask.alias("done"), faulted_mask.alias("faulted")
    )


def _has_any_step(mask_column: str, labels: Iterable[str]) -> Column:
    bits = {1 << steps.STEP_NUMBERS[label] for label in labels}
    return col(mask_column).bitwiseAND(sum(bits)) != 0


def _with_status(progress: DataFrame) -> DataFrame:
    seen_mask = col("done").bitwiseOR(col("faulted"))
    fatal_labels = steps.STEP_NUMBERS.keys() - {
        *steps.WARNING_LABELS,
        steps.REMOVE_DUPLICATES,
    }
    status = (
        when(_has_any_step("done", [steps.WRITE]), "written")
        .when(_has_any_step("faulted", fatal_labels), "failed")
        .otherwise("open")
    )
    return progress.withColumns(
        {
            "last_step": length(F.bin(seen_mask)) - 1,
            "steps_seen": bit_count(seen_mask),
            "status": status,
            "warned": _has_any_step("faulted", steps.WARNING_LABELS),
        }
    )


def _merge_progress(progress: DataFrame) -> DataFrame:
    merged_masks = (bit_or(name).alias(name) for name in ("done", "faulted"))
    return _with_status(progress.groupBy("uuid").agg(*merged_masks))


class RunStatusTracker:
    """Maintains each run's ``last_step``, ``steps_seen``, ``status`` and ``warned`` at ``path``.

    A run's progress is the set of steps recorded in either log. Sets are merged by union, so
    duplicate, late and replayed records need no special handling.
    """

    def __init__(self, step_log: DataFrame, error_log: DataFrame, path: str):
        bitmasks_df = _to_step_bitmasks(step_log, False).union(
            _to_step_bitmasks(error_log, True)
        )
        self._records = _with_status(bitmasks_df)
        self._table = MergedTable(path, self._records, ["uuid"], _merge_progress)

    def start(self, settings: StreamSettings) -> StreamingQuery:
        """Start or resume streaming the audit logs into the status table."""
        return settings.start(self._records, self._table.merge)

    def read(self) -> DataFrame:
        """Return the current status of each run."""
        return self._table.read().drop("done", "faulted")
