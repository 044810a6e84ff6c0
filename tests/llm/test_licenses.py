from pathlib import Path

import pytest

from loadledger.llm import queries
from loadledger.llm.licenses import known_licenses, license_digests, scan_licenses
from tests.helpers import collect_multiset, create_df, collect_rows, collect_sql_rows
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    with_conflicting_columns,
)

SYSTEM_LICENSES = Path("/usr/share/common-licenses")

# A fictional test license, followed by the same license formatted as a source file header.
KETTLE_LICENSE_TEXT = """The Kettle License
Copyright (c) <year> <owner>
1. You may use & sublicense this work for noncommercial brewing.
2. The copyright holder keeps the
copyright notice at http://kettle.test."""
REFORMATTED_LICENSE = """/* THE KETTLE LICENCE\r
 * © 2031 Somebody Else\r
 * All rights reserved.\r
 * (a) You may use and sub-licence this work for non-\r
 *     commercial “brewing”;\r
 * (b) the Copyright Owner keeps the copyright notice at <https://kettle.test> */"""


@pytest.fixture
def catalogue(spark):
    rows = [
        ("Kettle", KETTLE_LICENSE_TEXT),
        ("Kettle-again", KETTLE_LICENSE_TEXT),
        ("Blank", "..."),
        ("Null", None),
    ]
    return license_digests(create_df(spark, rows, "license_id string, text string"))


def test_matching_ignores_formatting_but_rejects_wording_changes(spark, catalogue):
    altered_texts = [
        KETTLE_LICENSE_TEXT.replace("may", "may not"),
        KETTLE_LICENSE_TEXT + " Except on Sundays.",
        KETTLE_LICENSE_TEXT[:-45],
    ]
    altered_texts += [
        KETTLE_LICENSE_TEXT.replace("copyright notice at", "copyright lapses at")
    ]
    texts = dict(
        enumerate(
            [
                KETTLE_LICENSE_TEXT,
                REFORMATTED_LICENSE,
                *altered_texts,
                *EDGE_CASE_TEXTS,
                "long, " * 200_000,
            ]
        )
    )

    rows_by_id = {
        row.doc_id: row
        for row in scan_licenses(documents(spark, texts), catalogue).collect()
    }

    assert rows_by_id[0].digest == rows_by_id[1].digest
    assert [rows_by_id[i].license_id for i in texts] == ["Kettle"] * 2 + [None] * (
        len(texts) - 2
    )


def test_notices_match_only_full_lines(spark):
    notices = (
        "Intro\n// SPDX-License-Identifier: MPL-2.0\nreleased under the MIT licence"
    )
    rows = [
        (1, notices),
        (1, notices),
        (None, "Licensed under CC BY-NC 4.0."),
        (1, "same id"),
    ]
    rows += [(2, "Not released under the MIT License."), (3, "All rights reserved.")]
    docs_df = with_conflicting_columns(create_df(spark, rows, DOCUMENT_SCHEMA))

    result_df = scan_licenses(docs_df, known_licenses(spark)).drop("digest")

    assert set(collect_multiset(result_df).items()) == {
        ((1, None, ("MIT", "MPL-2.0")), 1),
        ((None, "CC-BY-NC-4.0", ("CC-BY-NC-4.0",)), 1),
        ((1, None, ()), 1),
        ((2, None, ()), 1),
        ((3, None, ("LicenseRef-All-Rights-Reserved",)), 1),
    }


@pytest.mark.skipif(
    not SYSTEM_LICENSES.is_dir(), reason="the system ships no licence texts"
)
def test_built_in_digests_match_published_license_texts(spark):
    license_files = {
        "Apache-2.0": "Apache-2.0",
        "GPL-3.0": "GPL-3",
        "BSD-3-Clause": "BSD",
    }
    texts = [
        (SYSTEM_LICENSES / name).read_text().upper() for name in license_files.values()
    ]

    result_df = scan_licenses(
        documents(spark, dict(enumerate(texts))), known_licenses(spark)
    )

    assert sorted(collect_rows(result_df.select("doc_id", "license_id"))) == list(
        enumerate(license_files)
    )


def test_handles_empty_tables(spark, catalogue):
    assert scan_licenses(documents(spark, {}), catalogue).isEmpty()
    result_df = scan_licenses(
        documents(spark, {1: KETTLE_LICENSE_TEXT}), catalogue.limit(0)
    )
    assert collect_rows(result_df.drop("digest")) == [(1, None, ())]


def test_query_detects_notices_in_sample_tables(spark, sample_dir):
    notices = {
        "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
        "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
        "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
        "LicenseRef-All-Rights-Reserved": "All rights reserved.",
        "MIT": "Released under the MIT License.",
    }

    actual = dict(
        collect_rows(
            queries.document_licenses(spark, sample_dir).select("doc_id", "licenses")
        )
    )

    assert any(actual.values())
    assert actual == {
        doc_id: ",".join(
            license_id
            for license_id, notice in notices.items()
            if notice in text.split("\n")
        )
        for doc_id, text in collect_sql_rows(
            "SELECT doc_id, text FROM documents", sample_dir
        )
    }
