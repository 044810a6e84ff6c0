"""Audited, quality-checked loading of CSV feeds with Spark."""

from loadledger.config import AuditSettings, LoadConfig
from loadledger.plans.feed import Feed
from loadledger.plans.intake import FileIntake
from loadledger.plans.load import (
    LoadResult,
    attempt_load,
    run_load,
    run_loads,
    undo_load,
)
from loadledger.plans.trail import AuditTrail, StepFailed
from loadledger.sources.audit_log import AuditLog
from loadledger.sources.csv_folder import CsvFolder, order_feed
from loadledger.sources.dataset import PartitionedDataset, order_dataset

__all__ = [
    "AuditLog",
    "AuditSettings",
    "AuditTrail",
    "CsvFolder",
    "Feed",
    "FileIntake",
    "LoadConfig",
    "LoadResult",
    "PartitionedDataset",
    "StepFailed",
    "attempt_load",
    "order_dataset",
    "order_feed",
    "run_load",
    "run_loads",
    "undo_load",
]
