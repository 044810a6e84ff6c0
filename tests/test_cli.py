import json
import subprocess
import sys
from dataclasses import asdict
from pathlib import Path

import pytest

from loadledger import AuditLog
from loadledger.cli import main
from tests.helpers import HEADER_LINE, list_data_files, write_files

FAN = "1,Fan,1,5,04/19/24 08:46,"
MUG = "2,Mug,1,5,04/20/24 08:46,x"


@pytest.fixture
def config(tmp_path, dataset, audit):
    raw_path = write_files(tmp_path / "raw", {"a.csv": [HEADER_LINE, FAN, FAN]})
    values = {
        "raw_data_path": raw_path,
        "cleansed_data_path": dataset.path,
        "audit": asdict(audit),
    }
    (tmp_path / "load.json").write_text(json.dumps(values))
    return str(tmp_path / "load.json")


def test_lookup_finds_run_from_previous_session(spark, config, capsys):
    assert main(["load", config], spark) == 0
    summary = capsys.readouterr().out
    run_id = summary.split("run ")[1].split()[0]

    lookup_result = subprocess.run(
        [sys.executable, "-m", "loadledger", "lookup", config, run_id],
        cwd=Path(__file__).parent.parent,
        capture_output=True,
        text=True,
        timeout=300,
        check=True,
    )

    assert "published 1 of 2 rows" in summary
    assert lookup_result.stdout.index(
        "load csv from source"
    ) < lookup_result.stdout.index("write parquet")
    assert "Duplicate rows found: 1" in lookup_result.stdout


def test_invalid_config_fails_fast(tmp_path, capsys):
    (tmp_path / "load.json").write_text('{"raw_path": "in"}')

    with pytest.raises(SystemExit):
        main(["load", str(tmp_path / "load.json")])

    assert "Unknown settings: raw_path" in capsys.readouterr().err


def test_check_is_a_dry_run(spark, config, dataset, log, capsys):
    assert main(["check", config], spark) == 1

    output_lines = capsys.readouterr().out.splitlines()
    assert output_lines == [
        "2 rows",
        "Null columns: Purchase Address",
        "Duplicate rows found: 1",
    ]
    assert not Path(dataset.path).exists()
    assert not spark.catalog.tableExists(log.error_log.name)


def test_reports_run_after_load(spark, config, capsys):
    main(["load", config], spark)
    expected = {
        "file-scorecard": "a.csv",
        "late-arrivals": "2024-04",
        "column-profile": "Fan",
        "outcomes": "warned",
        "row-loss": "true",
        "finding-columns": "Purchase Address",
        "error-signatures": "Duplicate rows found: #",
        "step-durations": "cast order date",
        "slowest-runs": "order load",
    }

    for name, text in expected.items():
        capsys.readouterr()
        assert main(["report", config, name], spark) == 0
        assert text in capsys.readouterr().out


def test_failed_load_returns_nonzero_exit_code(spark, config, tmp_path, capsys):
    write_files(
        tmp_path / "raw", {"a.csv": ["Product,Order Date", "Fan,04/19/24 08:46"]}
    )

    assert main(["load", config], spark) == 1
    assert "published nothing" in capsys.readouterr().out
    assert (
        main(["load", config, "--continue-on-error", "--reset-process-log"], spark) == 1
    )
    assert "published 1 of 1 rows" in capsys.readouterr().out
    assert main(["errors", config], spark) == 0
    assert capsys.readouterr().out.count("Missing columns: Order ID|") == 2


def test_all_commands_share_one_config_file(
    spark, config, tmp_path, dataset, audit, log
):
    main(["load", config], spark)
    write_files(tmp_path / "raw", {"b.csv": [HEADER_LINE, MUG]})
    main(["stream", config, "--checkpoint", str(tmp_path / "progress")], spark)
    assert len(list_data_files(dataset.path)) == 2

    main(["compact", config], spark)
    main(["archive", config, "--before", "9999"], spark)

    assert (len(list_data_files(dataset.path)), dataset.read().count()) == (1, 2)
    assert log.steps().isEmpty()
    assert AuditLog(spark, audit.for_archive()).steps().count() == 6


def test_append_resolves_reconciliation_mismatch(spark, config, tmp_path, log, capsys):
    def reconcile_and_count_errors():
        assert main(["reconcile", config], spark) == 0
        return log.errors().filter("sub_process_name = 'reconcile months'").count()

    main(["load", config], spark)
    write_files(tmp_path / "raw", {"b.csv": [HEADER_LINE, FAN, MUG]})
    assert reconcile_and_count_errors() == 1

    main(["append", config], spark)

    assert "appended 1 rows" in capsys.readouterr().out
    assert reconcile_and_count_errors() == 1


def test_query_writes_result(spark, sample_dir, tmp_path):
    main(
        ["query", "null_profile", sample_dir, "--output", str(tmp_path / "result")],
        spark,
    )

    assert spark.read.parquet(str(tmp_path / "result")).count() == 6


def update_config_file(config, **overrides):
    Path(config).write_text(
        json.dumps(json.loads(Path(config).read_text()) | overrides)
    )


@pytest.mark.parametrize(
    ("lines", "settings"),
    [
        (
            ["Product,Order Date,Order ID", "Lamp,04/19/24 08:46,1"],
            {"expected_columns": ["Order ID"]},
        ),
        (
            [HEADER_LINE, FAN, MUG],
            {"drop_nulls": "any", "lineage_column": "file", "day_column": "day"},
        ),
        (
            ["Meter;Day", "7;2024-03-31"],
            {
                "expected_columns": ["Meter"],
                "date_column": "Day",
                "date_pattern": "yyyy-MM-dd",
                "month_column": "month",
                "csv_options": {"sep": ";"},
            },
        ),
    ],
)
def test_append_and_reconcile_respect_config(
    spark, config, tmp_path, log, capsys, lines, settings
):
    write_files(tmp_path / "raw", {"a.csv": lines})
    update_config_file(config, **settings)

    for command in ("load", "append", "reconcile"):
        assert main([command, config], spark) == 0

    assert "appended 0 rows" in capsys.readouterr().out
    assert log.errors().filter("sub_process_name = 'reconcile months'").isEmpty()


def test_new_files_are_mapped_and_validated_by_their_own_headers(
    spark, config, tmp_path, dataset, log
):
    main(["load", config], spark)
    reordered_lines = [
        ",".join(text.split(",")[::-1]) for text in (HEADER_LINE, FAN, MUG)
    ]
    write_files(tmp_path / "raw", {"b.csv": reordered_lines})
    main(["append", config], spark)
    write_files(
        tmp_path / "raw", {"c.csv": [HEADER_LINE.replace("Product", "Item"), "3,Pan"]}
    )

    assert main(["append", config], spark) == main(["reconcile", config], spark) == 1
    for arguments in (
        ["report", "bad-dates"],
        ["stream", "--checkpoint", str(tmp_path / "progress")],
    ):
        with pytest.raises(Exception, match="Missing columns: Product"):
            main([arguments[0], config, *arguments[1:]], spark)

    assert sorted(dataset.read().select("order_id", "product").collect()) == [
        ("1", "Fan"),
        ("2", "Mug"),
    ]
    assert (
        log.errors().filter("error_message = 'Missing columns: Product'").count() == 3
    )
