"""Audit trail for a run: each executed step writes one record to the process log or error log."""

import logging
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime, timezone
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from loadledger import steps
from loadledger.sources.audit_log import AuditLog

logger = logging.getLogger(__name__)


class StepFailed(RuntimeError):
    """A step of an audited run failed. The error log has the same message under ``run_id``."""

    def __init__(self, run_id: str, label: str, message: str):
        super().__init__(f"Run {run_id} failed at '{label}': {message}")
        self.run_id = run_id
        self.label = label
        self.message = message


@dataclass
class StepRecord:
    """Audit record for one step. Its counts can be updated until the trail is flushed."""

    label: str
    destination: str
    started: datetime
    ended: datetime | None = None
    rows: int | None = None
    width: int | None = None
    finding: str | None = None


def _utc_now() -> datetime:
    return datetime.now(timezone.utc)


class AuditTrail:
    """Buffers a run's audit records and appends them in batches, flushing on context exit.

    For a run that may be replayed, such as the first batch of a restarted stream, pass a stable
    ``run_id`` and ``may_be_replay``. Step records are skipped if the log has any for that ID.
    """

    def __init__(
        self,
        log: AuditLog,
        process_name: str,
        run_id: str | None = None,
        may_be_replay: bool = False,
    ):
        self.run_id = run_id or str(uuid.uuid4())
        self.findings: list[str] = []
        self.failures: list[StepFailed] = []
        self._log = log
        self._process_name = process_name
        self._may_be_replay = may_be_replay
        self._steps: list[StepRecord] = []
        self._errors: list[dict[str, str]] = []

    def __enter__(self) -> "AuditTrail":
        self._log.ensure()
        return self

    def __exit__(self, *_) -> None:
        self.flush()

    @contextmanager
    def step(
        self,
        label: str,
        destination: str = steps.IN_MEMORY,
        *,
        failure_destination: str | None = None,
        tolerate_failure: bool = False,
    ) -> Iterator[StepRecord]:
        """Time the enclosed block and record its outcome.

        Adds an error record if the block raises or sets ``finding``, otherwise a step record.
        Exceptions are re-raised as :class:`StepFailed` unless ``tolerate_failure`` is set.
        """
        step = StepRecord(label, destination, _utc_now())
        try:
            yield step
        except Exception as error:
            failure = StepFailed(self.run_id, label, str(error) or repr(error))
            failure.__cause__ = error
            self.failures.append(failure)
            self._add_error(label, failure_destination or destination, failure.message)
            if not tolerate_failure:
                raise failure from error
            return
        step.ended = _utc_now()
        if step.finding is None:
            logger.info("%s, run %s, %s: done", self._process_name, self.run_id, label)
            self._steps.append(step)
        else:
            self.findings.append(step.finding)
            self._add_error(step.label, destination, step.finding)

    @contextmanager
    def gate(self, label: str) -> Iterator[None]:
        """Run a check like :meth:`step`, but record it only if it fails and aborts the run."""
        with self.step(label) as step:
            yield
        self._steps.remove(step)

    def report_each(self, label: str, destination: str, messages: DataFrame) -> None:
        """Append one error record per row of ``messages``, using its ``error_message`` column."""
        fields = self._error_fields(label, destination)
        records = messages.withColumns(
            {name: lit(value) for name, value in fields.items()}
        )
        self._log.error_log.append(records)

    def flush(self) -> None:
        """Write the buffered records, starting with errors because they are the most important."""
        self._log.add_errors(self._errors)
        self._errors = []
        if not (self._may_be_replay and self._log.process_log.has_run(self.run_id)):
            self._log.add_steps([self._step_record(step) for step in self._steps])
        self._steps = []

    def _fields(self, label: str, destination: str) -> dict[str, str]:
        return {
            "uuid": self.run_id,
            "process_name": self._process_name,
            "sub_process_name": label,
            "table_destination": destination,
        }

    def _error_fields(self, label: str, destination: str) -> dict[str, str]:
        timestamp = _utc_now().replace(tzinfo=None).isoformat(timespec="microseconds")
        return self._fields(label, destination) | {"timestamp": timestamp}

    def _add_error(self, label: str, destination: str, message: str) -> None:
        logger.warning(
            "%s, run %s, %s: %s", self._process_name, self.run_id, label, message
        )
        self._errors.append(
            self._error_fields(label, destination) | {"error_message": message}
        )

    def _step_record(self, step: StepRecord) -> dict[str, Any]:
        return self._fields(step.label, step.destination) | {
            "ts_start": step.started,
            "ts_end": step.ended,
            "duration_seconds": (step.ended - step.started).total_seconds(),
            "record_insert": step.rows,
            "column_length": step.width,
        }
