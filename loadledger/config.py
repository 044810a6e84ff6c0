"""Load configuration, defined in code, as a mapping, or in a YAML or JSON file."""

import json
from collections.abc import Mapping
from dataclasses import dataclass, field, fields, replace
from pathlib import Path
from typing import Any

from loadledger import orders

# Keys that may appear in a load's config file but are applied by the Spark launcher.
_DEPLOYMENT_KEYS = {"jar"}


@dataclass(frozen=True)
class AuditSettings:
    """Settings for the audit tables that store step and error records.

    ``warehouse_location`` is the directory for newly created tables. Set it when the catalog
    doesn't persist across sessions, so later sessions can still find the records.
    """

    catalog_name: str = "spark_catalog"
    database_name: str = "db"
    logs_table: str = "process_logs"
    error_table: str = "error_logs"
    warehouse_location: str | None = None
    table_format: str = "parquet"

    def for_archive(self) -> "AuditSettings":
        """Return settings for the corresponding archive tables, which store old runs."""
        return replace(
            self,
            logs_table=f"{self.logs_table}_archive",
            error_table=f"{self.error_table}_archive",
        )


@dataclass(frozen=True)
class LoadConfig:
    """Configuration for loading a single feed.

    Attributes:
        raw_data_path: Input directory containing the CSV files.
        cleansed_data_path: Output directory for the published data.
        expected_columns: Header names that must be present.
        audit: Audit table settings.
        process_name: Name of this load in the audit tables.
        date_column: Column containing the date string.
        date_pattern: Format of ``date_column``, without a time zone.
        time_column: Name of the parsed timestamp column.
        month_column: Name of the month column that partitions the output.
        day_column: If set, add a column with this name for the calendar date.
        lineage_column: If set, add a column with each row's first source file, in name order.
        drop_nulls: Drop rows with ``"any"`` or ``"all"`` values null. They are kept by default.
        exact_duplicates: Count duplicates by comparing full rows instead of fingerprints.
        keep_other_months: Overwrite only the month partitions in the input, not the whole output.
        continue_on_error: Log a failed step and continue, unless that could wipe the output.
        stepwise_audit: Time each check in a separate scan and write each step's record before
            the next step starts. Costs up to three extra scans.
        csv_options: Spark CSV reader options, for files in another dialect.
        file_suffix: Input file suffix, such as ``.csv.gz`` for compressed files.
    """

    raw_data_path: str
    cleansed_data_path: str
    expected_columns: tuple[str, ...] = orders.STANDARD_HEADER
    audit: AuditSettings = AuditSettings()
    process_name: str = "order load"
    date_column: str = orders.DATE_HEADER
    date_pattern: str = orders.DATE_PATTERN
    time_column: str = orders.TIME_HEADER
    month_column: str = orders.MONTH_COLUMN
    day_column: str | None = None
    lineage_column: str | None = None
    drop_nulls: str | None = None
    exact_duplicates: bool = False
    keep_other_months: bool = False
    continue_on_error: bool = False
    stepwise_audit: bool = False
    csv_options: Mapping[str, str] = field(default_factory=dict)
    file_suffix: str = ".csv"

    def __post_init__(self):
        if self.drop_nulls not in (None, "any", "all"):
            raise ValueError(
                f"drop_nulls must be 'any' or 'all', not {self.drop_nulls!r}"
            )

    @classmethod
    def from_mapping(cls, settings: Mapping[str, Any]) -> "LoadConfig":
        """Build a config from load and audit settings, flat or nested in sections of any name."""
        values = _flatten_sections(settings)
        audit_kwargs = {
            f.name: values.pop(f.name)
            for f in fields(AuditSettings)
            if f.name in values
        }
        unknown_keys = values.keys() - {f.name for f in fields(cls)}
        if unknown_keys:
            raise ValueError(f"Unknown settings: {', '.join(sorted(unknown_keys))}")
        if "expected_columns" in values:
            names = values["expected_columns"]
            values["expected_columns"] = tuple(
                str(name) for name in names if name is not None
            )
        return cls(**values, audit=AuditSettings(**audit_kwargs))

    @classmethod
    def from_file(cls, path: str) -> "LoadConfig":
        """Read a ``.json`` file, or a YAML file if PyYAML is installed."""
        text = Path(path).read_text(encoding="utf-8")
        if Path(path).suffix == ".json":
            return cls.from_mapping(json.loads(text))
        try:
            import yaml
        except ImportError as error:
            raise RuntimeError("Install PyYAML or give the settings as JSON") from error
        return cls.from_mapping(yaml.safe_load(text))


def _flatten_sections(settings: Mapping[str, Any]) -> dict[str, Any]:
    flattened = {}
    for key, value in settings.items():
        if isinstance(value, Mapping) and key != "csv_options":
            flattened |= _flatten_sections(value)
        elif key not in _DEPLOYMENT_KEYS:
            flattened[key] = value
    return flattened
