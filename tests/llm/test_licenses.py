"""Tests for license detection. The copyright holders and the in-house license are fictional."""

import textwrap
from collections import Counter

from tests.compare import run_duckdb_query, collect_row_counts
from tests.llm.made_up import EDGE_CASE_TEXTS, create_test_df, generate_text
from tillhouse.llm.license_texts import LicenseText, common_license_texts
from tillhouse.llm.licenses import Canonicalizer, document_licenses, scan_licenses

NOTICES = {
    "Released under the MIT License.": "MIT",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "All rights reserved.": "LicenseRef-All-Rights-Reserved",
}


def get_license_text(license_id):
    texts = (
        entry.text for entry in common_license_texts() if entry.license == license_id
    )
    return next(text for text in texts if text.startswith("\n")).strip()


def test_canonicalizer_normalizes_text_and_strips_copyright_notices():
    text = (
        "# Copyright (C) 2031 Nobody\r\n# All rights reserved.\r\n"
        " * (a) The Sub-Licence, ＆ “Ünïcode” — HTTPS://x_y\ncopyright owner\n© Someone"
    )
    expected = ["", "", "thesublicenseandünïcodehttpxy", "copyrightholder", ""]
    assert Canonicalizer().lines(text) == expected


def test_detects_licenses_in_sample_documents(spark, sample_dir):
    expected = Counter()
    for doc_id, text in run_duckdb_query(
        sample_dir, "SELECT doc_id, text FROM documents"
    )[1]:
        license_ids = {NOTICES[line] for line in text.split("\n") if line in NOTICES}
        expected[doc_id, ",".join(sorted(license_ids)) or None] += 1
    assert (
        collect_row_counts(
            document_licenses(spark, sample_dir).select("doc_id", "licenses")
        )
        == expected
    )


def test_matches_reformatted_but_not_modified_license_texts(spark):
    mit = get_license_text("MIT")
    bsd = get_license_text("BSD-3-Clause")
    commented = textwrap.indent(
        textwrap.fill(mit.replace("sublicense", "sub-licence"), 40), "// "
    )
    texts = [
        f"MIT Licence\n\nCopyright (c) 2031 Nobody\n\n{mit.upper()}\n",
        f"code()\n{commented}\ncode()",
        "Copyright 2031 Nobody\nAll rights reserved.\n"
        + bsd.replace("HOLDER", "OWNER"),
        mit.replace("free of charge", "for a fee"),
        f"{mit} Use it for good only.",
        "It was never released under the MIT License.",
        f"{generate_text(1, 200_000)}\n  SPDX-License-Identifier: CC-BY-SA-4.0",
    ]
    rows = sorted(scan_licenses(create_test_df(spark, enumerate(texts))).collect())
    assert [
        (row.is_license_text, [match.license for match in row.matches]) for row in rows
    ] == [
        (True, ["MIT"]),
        (False, ["MIT"]),
        (True, ["BSD-3-Clause"]),
        *[(False, [])] * 3,
        (False, ["CC-BY-SA-4.0"]),
    ]
    assert rows[1].matches == [(2, commented.count("\n") + 2, "MIT", "permissive")]


def test_edge_cases_with_custom_catalog(spark):
    catalog = [LicenseText(name, "house", "Ours!") for name in ("A", "B", "B")]
    catalog.append(LicenseText("blank", "house", "..."))
    docs = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(None, "ours")] * 2,
        *[(20, "x\nOURS\ny")] * 3,
        (20, "other"),
    ]
    result = scan_licenses(create_test_df(spark, docs), catalog)
    actual = collect_row_counts(
        result.selectExpr(
            "doc_id", "is_license_text", "array_join(matches.license, '')"
        )
    )
    unmatched = {
        (doc_id, False, ""): 1 for doc_id in (*range(len(EDGE_CASE_TEXTS)), 20)
    }
    assert actual == {(None, True, "AB"): 2, (20, False, "AB"): 3} | unmatched


def test_empty_input(spark):
    assert scan_licenses(create_test_df(spark, []), []).collect() == []
    assert scan_licenses(create_test_df(spark, [(1, "x")]), []).first().matches == []
