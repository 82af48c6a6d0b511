"""Tests for license detection. The notices are synthetic, based on public license wording."""

import re
from collections import Counter

import pytest

from galewatch.llm import queries
from galewatch.llm.licenses import scan_licenses, train_classifier
from tests.llm.corpus import documents, edge_case_rows, generate_text

HELD_OUT_LICENSE_CASES = {
    "# This library is free software; you may redistribute it under the\n# terms of the GNU Lesser "
    "General Public License as published by the\n# Free Software Foundation.": ["LGPL"],
    'LICENSED UNDER THE APACHE LICENSE, VERSION 2.0 (the "License");': ["Apache"],
    "The server is licensed under the GNU Affero General Public License v3.": ["AGPL"],
    "Art is licensed under CC BY-SA 4.0.\nReleased under the MIT license.": [
        "CC-BY-SA",
        "MIT",
    ],
    "This page is licensed under CC BY 4.0.": ["CC-BY"],
    "// SPDX-License-Identifier: BSD-3-Clause": ["BSD"],
    "© 2020 Exemple. Tous droits réservés.": ["Proprietary"],
    "They studied at MIT and got a license to fish.": [],
    "Licensed under the Imaginary Shared Source License.": [],
    "The general public has rights.": [],
}

SPDX_LICENSE_FAMILIES = ["AGPL", "Apache", "BSD", "ISC", "MIT"]

SINGLE_PARAGRAPH_CASES = {
    "\n".join(
        f"// SPDX-License-Identifier: {family}" for family in SPDX_LICENSE_FAMILIES
    ): SPDX_LICENSE_FAMILIES,
    "SPDX-License-Identifier: (MIT OR Apache-2.0) AND GPL-2.0-or-later": [
        "Apache",
        "GPL",
        "MIT",
    ],
    "All rights reserved. Licensed under the Apache License, Version 2.0.": [
        "Apache",
        "Proprietary",
    ],
    "Licensed under the Apache License, Version 2.0 or the MIT license.": [
        "Apache",
        "MIT",
    ],
    "Licensed under the MIT License or the Apache License, Version 2.0.": [
        "Apache",
        "MIT",
    ],
    "Licensed under the GNU General Public License or the GNU Lesser General Public License.": [
        "GPL",
        "LGPL",
    ],
    "Licensed under the GNU Lesser General Public License.": ["LGPL"],
    "Licensed under the Apache License, Version 2.0 by a team at MIT.": ["Apache"],
    "SPDX-License-Identifier: MIT\nRuns on Linux and Apache Spark": ["MIT"],
    "Licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International "
    "License.": ["CC-BY-NC"],
}


@pytest.fixture(scope="module")
def classifier(spark):
    return train_classifier(
        documents(spark, [f"The {generate_text(n, 30)} of it." for n in range(50)])
    )


def test_classifies_held_out_notices_without_false_positives(spark, classifier):
    results = scan_licenses(
        documents(spark, list(HELD_OUT_LICENSE_CASES)), classifier
    ).collect()
    assert [row.licenses for row in sorted(results)] == list(
        HELD_OUT_LICENSE_CASES.values()
    )


def test_paragraph_yields_one_finding_per_declared_license(spark, classifier):
    results = sorted(
        scan_licenses(
            documents(spark, list(SINGLE_PARAGRAPH_CASES)), classifier
        ).collect()
    )
    assert [row.licenses for row in results] == list(SINGLE_PARAGRAPH_CASES.values())
    assert all(
        row.n_paragraphs == 1 and len(row.findings) == len(row.licenses)
        for row in results
    )


def test_findings_report_character_spans_in_long_text(spark, classifier):
    notices = ["Tous droits réservés.", "Released under the MIT License."]
    text = f"É🙂.\r\n{notices[0]}\n{generate_text(0, 50_000)}\n \n{notices[1]}"
    [row] = scan_licenses(documents(spark, [text]), classifier).collect()
    assert [text[finding.start : finding.end] for finding in row.findings] == notices
    assert row.n_paragraphs == 4


def test_edge_case_rows_have_no_licenses_and_empty_input_returns_no_rows(spark):
    texts, ids = edge_case_rows()
    classifier = train_classifier(documents(spark, []))
    results = scan_licenses(documents(spark, texts, ids), classifier).collect()
    unlicensed_ids = Counter(
        row.doc_id for row in results if row.findings == row.licenses == []
    )
    assert unlicensed_ids == Counter(ids)
    assert scan_licenses(documents(spark, [None]), classifier).first().n_paragraphs == 0
    assert scan_licenses(documents(spark, []), classifier).collect() == []


def test_classifier_learns_custom_families_and_labelled_paragraphs(spark):
    notices = {"House": ["Shared under the house rules"]}
    labelled_df = spark.sql(
        "SELECT 'Shared with the house cat' AS text, string(NULL) AS family"
    )
    docs_df = documents(
        spark, ["It is shared under the house rules.", "Shared with the house cat"]
    )
    results = scan_licenses(
        docs_df, train_classifier(docs_df, labelled_df, notices)
    ).collect()
    assert [row.licenses for row in sorted(results)] == [["House"], []]


def test_sample_corpus_licenses_match_regex_search(spark, sample_dir):
    patterns = {
        "Apache": "Apache",
        "CC-BY-NC": "BY-NC",
        "GPL": "GNU",
        "MIT": "MIT License",
        "Proprietary": "rights",
    }
    texts = dict(
        queries.read_table(spark, sample_dir, "documents")["doc_id", "text"].collect()
    )
    actual = dict(
        queries.license_findings(spark, sample_dir)["doc_id", "licenses"].collect()
    )
    assert any(actual.values())
    assert actual == {
        doc_id: [
            family for family, pattern in patterns.items() if re.search(pattern, text)
        ]
        for doc_id, text in texts.items()
    }
