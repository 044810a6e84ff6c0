"""Tests for reading and writing CSV files. The malformed values are synthetic."""

import random
from collections import Counter
from pathlib import Path

import pytest

from loadledger import CsvFolder
from loadledger.sources.csv_export import export_csv, restore_files
from tests.helpers import collect_multiset, create_df, write_files

LINE_SCHEMA = "folder string, file_name string, line_no bigint, line_text string"


def test_single_line_text_round_trips_through_csv(spark, tmp_path):
    rng = random.Random(3)
    characters = [
        "a",
        " ",
        '"',
        "\\",
        ",",
        "#",
        "\t",
        "\0",
        "\ufeff",
        "é",
        "'",
        "\u2028",
        "😀",
    ]
    characters.append("\uffff")

    def generate_value():
        return "".join(rng.choices(characters, k=rng.randrange(6))) or None

    rows = [
        (generate_value(), generate_value(), generate_value()) for _ in range(5000)
    ] + [("x" * 50_000, None, None)]
    export_csv(
        create_df(spark, rows, "a string, b string, c string"), str(tmp_path / "out")
    )

    assert collect_multiset(CsvFolder(spark, str(tmp_path / "out")).read()) == Counter(
        rows
    )


def test_read_keeps_all_data_rows_and_drops_extra_fields(spark, tmp_path):
    wide_line = '"a,\\"b",,c' + ",x" * 25_000
    files = {
        "a.csv": [" ", "x,y,z", "\t", "   ", "\x01 ", wide_line, "x,y,z"],
        "b.csv": ["x,y,z", ","],
    }

    df = CsvFolder(spark, write_files(tmp_path, files)).read()

    expected = [
        ("\t", None, None),
        ("\x01 ", None, None),
        ('a,"b', None, "c"),
        ("x", "y", "z"),
    ]
    assert collect_multiset(df) == Counter([*expected, (None, None, None)])


def test_skips_every_header_when_files_share_a_partition(spark, tmp_path, settings):
    settings({"spark.sql.files.maxPartitionNum": "1"})
    folder = write_files(tmp_path, {f"{n}.csv": ["x", "1"] for n in range(20)})

    assert collect_multiset(CsvFolder(spark, folder).read().coalesce(1)) == {("1",): 20}


def test_schema_comes_from_first_file_by_name(spark, tmp_path):
    files = {
        "0.csv": [],
        "a [1].csv": ["", "x,y", "1,2"],
        "b.csv": ["y,x,z", *["3,4,5"] * 99],
    }
    files |= {
        "A/deep.csv": ["p", "6"],
        "k=v/deep.csv": ["p", "7"],
        "_a.csv": ["p", "8"],
    }

    df = CsvFolder(spark, write_files(tmp_path, files)).read(lineage_column="file")

    assert df.columns == ["x", "y", "file"]
    assert collect_multiset(df) == {("1", "2", "a [1].csv"): 1, ("3", "4", "b.csv"): 99}


@pytest.mark.parametrize(
    "spelling", ["{}", "{}/", "file:{}", "file://{}", "{}/../é 100%+"]
)
def test_accepts_equivalent_path_formats(spark, tmp_path, spelling):
    folder = write_files(
        tmp_path / "é 100%+", {"ü 1.csv": ["x", "1"], "a/b.csv": ["x", "2"]}
    )

    df = CsvFolder(spark, spelling.format(folder)).read(lineage_column="file")

    assert collect_multiset(df) == {("1", "ü 1.csv"): 1}


def test_schema_drift_raises_when_enforce_schema_is_false(spark, tmp_path):
    folder = write_files(tmp_path, {"a.csv": ["x,y", "1,2"], "b.csv": ["y,x", "3,4"]})

    with pytest.raises(Exception, match="does not conform"):
        CsvFolder(spark, folder, {"enforceSchema": "false"}).read().collect()


def test_read_by_name_handles_files_split_across_partitions(spark, tmp_path, settings):
    settings({"spark.sql.files.maxPartitionBytes": "700"})
    files = {
        "a.csv": ["", "x,y", *(f"{n},a" for n in range(500)), "x,y"],
        "b.csv": [" Y ,other,X", *(f"b,-,{n}" for n in range(500))],
    }

    df = CsvFolder(spark, write_files(tmp_path, files)).read_by_name(
        ["x", "y", "absent"]
    )

    expected = [(str(n), y, None) for n in range(500) for y in "ab"] + [
        ("x", "y", None)
    ]
    assert collect_multiset(df) == Counter(expected)


def test_restore_files_preserves_names_and_line_order(spark, tmp_path):
    names = [("", "top.csv"), ("a b/", "_x=1.csv"), ("a b/c/", ".y%20.CSV")]
    texts = ["", *(f"line {n}" for n in range(300))]
    lines = [
        (*name, n, text) for name in names for n, text in enumerate(texts, start=1)
    ]
    random.Random(5).shuffle(lines)

    restore_files(create_df(spark, lines, LINE_SCHEMA), str(tmp_path))

    for name in names:
        assert Path(tmp_path, *name).read_text().splitlines() == texts
    assert not list(tmp_path.glob("_staging*"))


def test_restore_files_rejects_path_traversal(spark, tmp_path):
    with pytest.raises(ValueError, match="leads out"):
        restore_files(
            create_df(spark, [("../", "x.csv", 1, "x")], LINE_SCHEMA),
            str(tmp_path / "root"),
        )
