import json
from pathlib import Path

import pytest

from loadledger import AuditSettings, LoadConfig
from loadledger.orders import STANDARD_HEADER

PATHS = {"raw_data_path": "in/", "cleansed_data_path": "out/"}


def test_flat_and_nested_configs_are_equivalent():
    options = {"csv_options": {"sep": ";"}}
    flat = PATHS | {"logs_table": "steps"} | options
    nested = {"a": PATHS, "b": {"logs_table": "steps", "jar": "x.jar"}} | options
    expected = LoadConfig(**PATHS, audit=AuditSettings(logs_table="steps"), **options)

    assert LoadConfig.from_mapping(flat) == LoadConfig.from_mapping(nested) == expected


@pytest.mark.parametrize("wrong", [{"expected_colums": []}, {"drop_nulls": "some"}])
def test_rejects_unknown_keys_and_invalid_values(wrong):
    with pytest.raises(ValueError, match=next(iter(wrong))):
        LoadConfig.from_mapping(PATHS | wrong)


def test_loads_json_file(tmp_path):
    path = tmp_path / "load.json"
    path.write_text(json.dumps(PATHS | {"expected_columns": ["A", None, 2024]}))

    assert LoadConfig.from_file(str(path)).expected_columns == ("A", "2024")


def test_example_config_is_valid():
    config = LoadConfig.from_file(
        str(Path(__file__).parent.parent / "examples/orders.yaml")
    )

    assert config.expected_columns == STANDARD_HEADER
    assert config.audit.logs_table == "load_steps"
