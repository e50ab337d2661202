"""Test license detection on real-world notices and similar non-license texts. Copyright holders are fictitious."""

from __future__ import annotations

import pytest

from cabpulse.llm.license_rules import LICENSE_RULES, SENTENCE_PATTERNS
from cabpulse.llm.licenses import scan_licenses
from cabpulse.llm.queries import document_licenses
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    uses_python_workers,
)
from tests.support import get_physical_plan

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"
BSD_GRANT = """ * Copyright (c) 2020 Example Ltd. All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
"""
BSD_SOURCE_CLAUSE = " * 1. Redistributions of source code must retain the above copyright\n *    notice and this list.\n"
BSD_BINARY_CLAUSE = " * 2. Redistributions in binary form must reproduce the above copyright\n *    notice and this list.\n"
BSD_ENDORSEMENT_CLAUSE = """ * 3. The name of the author may not be used to endorse or promote products derived from this
 * software."""
MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software to use it.\n\n"""
MIT_CONDITION = """The above copyright notice and this permission notice shall be included in all
copies of the Software."""
GPL_HEADER = """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU {}General Public License as published by
# the Free Software Foundation, either version {} of the License, or
# (at your option) any later version."""
ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose
with or without fee is granted"""

LICENSES_BY_NOTICE = {
    BSD_GRANT + BSD_SOURCE_CLAUSE + BSD_BINARY_CLAUSE: ["BSD-2-Clause"],
    BSD_GRANT
    + BSD_SOURCE_CLAUSE
    + BSD_BINARY_CLAUSE
    + BSD_ENDORSEMENT_CLAUSE: ["BSD-3-Clause"],
    BSD_GRANT + BSD_BINARY_CLAUSE + BSD_SOURCE_CLAUSE: [ALL_RIGHTS_RESERVED],
    MIT_GRANT + MIT_CONDITION: ["MIT"],
    MIT_GRANT + "One sentence. " + MIT_CONDITION: ["MIT"],
    MIT_GRANT + "One sentence. And another. " + MIT_CONDITION: [],
    MIT_CONDITION + "\n" + MIT_GRANT: [],
    GPL_HEADER.format("", 3): ["GPL-3.0-or-later"],
    GPL_HEADER.format("Lesser ", 2.1): ["LGPL-2.1-or-later"],
    GPL_HEADER.format("Affero ", 3): ["AGPL-3.0-or-later"],
    ISC_GRANT + ".": ["0BSD"],
    ISC_GRANT
    + ", provided that the above copyright notice and this permission notice appear in all copies.": [
        "ISC"
    ],
    "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy": [
        "MPL-2.0"
    ],
    'Licensed under the Apache License, Version 2.0 (the "License");\nyou may not use this file': [
        "Apache-2.0"
    ],
    "Copyright 2020 Example. All Rights Reserved.\n\nLicensed under the Apache License, Version 2.0": [
        "Apache-2.0"
    ],
    "// SPDX-License-Identifier: MIT OR Apache-2.0": ["Apache-2.0", "MIT"],
    "// SPDX-License-Identifier: MIT\npragma once": ["MIT"],
    "SPDX-License-Identifier: GPL-2.0-or-later": ["GPL-2.0-or-later"],
    "Distributed under GPLv2.": ["GPL-2.0-only"],
    "Released under the GNU GPL.": ["GPL"],
    "no full stop before\nRELEASED UNDER THE MIT LICENCE": ["MIT"],
    "Text is available under the Creative Commons Attribution-ShareAlike License 4.0.": [
        "CC-BY-SA-4.0"
    ],
    "Licensed under a Creative Commons Attribution-NonCommercial-NoDerivs 3.0 Unported License.": [
        "CC-BY-NC-ND-3.0"
    ],
    "License: CC BY 2.5": ["CC-BY-2.5"],
    "Shared under CC-BY-NC-SA.": ["CC-BY-NC-SA"],
    "Published under CC0.": ["CC0-1.0"],
    "This is free and unencumbered software released into the public domain.": [
        "Unlicense"
    ],
    "Released under the MIT License. Some prose. More prose. Photos: all rights reserved.": [
        ALL_RIGHTS_RESERVED,
        "MIT",
    ],
    "This is not licensed under the MIT License. It is not in the public domain.": [],
    "We compare the GNU General Public License, version 3, with the Apache License, Version 2.0.": [],
    "The book was published by MIT Press. Er fährt mit. A driving license is needed.": [],
}


@pytest.fixture(scope="module")
def scanned(spark):
    return dict(
        zip(
            LICENSES_BY_NOTICE,
            scan_licenses(documents(spark, LICENSES_BY_NOTICE)).collect(),
        )
    )


@pytest.mark.parametrize("text", LICENSES_BY_NOTICE, ids=range(len(LICENSES_BY_NOTICE)))
def test_detects_expected_licenses(scanned, text):
    assert scanned[text].licenses == LICENSES_BY_NOTICE[text]


def test_reports_most_restrictive_license_and_unmatched_sentences(scanned):
    multi_license_row = next(
        row for row in scanned.values() if row.licenses == [ALL_RIGHTS_RESERVED, "MIT"]
    )
    assert multi_license_row[1:] == (
        ALL_RIGHTS_RESERVED,
        "proprietary",
        [ALL_RIGHTS_RESERVED, "MIT"],
        ["grants_mit", "rights_reserved"],
        [],
    )
    assert scanned[MIT_CONDITION + "\n" + MIT_GRANT].unmatched_ids == [
        "mit_condition",
        "mit_grant",
    ]


def test_rules_reference_exactly_the_defined_sentence_patterns():
    assert {
        name.rstrip("?") for rule in LICENSE_RULES for name in rule.sentences.split()
    } == SENTENCE_PATTERNS.keys()


def test_scans_sample_corpus_without_shuffle_or_python_workers(
    spark, corpus_dir, corpus
):
    license_by_line = {
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
        "All rights reserved.": ALL_RIGHTS_RESERVED,
        "Released under the MIT License.": "MIT",
    }
    result_df = document_licenses(spark, corpus_dir)
    assert not uses_python_workers(
        lambda: result_df
    ) and "Exchange" not in get_physical_plan(result_df)
    expected = {
        doc["doc_id"]: [
            name for line, name in license_by_line.items() if line in doc["text"]
        ]
        for doc in corpus
    }
    assert any(expected.values())
    assert {
        doc_id: row.licenses for doc_id, row in collect_by_id(result_df).items()
    } == expected


def test_handles_edge_case_rows_and_empty_input(spark):
    long_texts = [
        filler * 50_000 + "Published under CC0."
        for filler in ("Some prose. ", "\n ", "word ", "*", ".")
    ]
    rows = scan_licenses(
        documents(
            spark,
            [*EDGE_CASE_TEXTS, *long_texts],
            [None] * len(EDGE_CASE_TEXTS) + [1] * len(long_texts),
        )
    ).collect()
    assert rows[: len(EDGE_CASE_TEXTS)] == [(None, "none", "none", [], [], [])] * len(
        EDGE_CASE_TEXTS
    )
    assert [row.license for row in rows[len(EDGE_CASE_TEXTS) :]] == ["CC0-1.0"] * len(
        long_texts
    )
    assert scan_licenses(documents(spark, [])).collect() == []
