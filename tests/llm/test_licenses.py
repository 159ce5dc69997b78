"""Test sentence-based license detection. The copyright holders are made up for the tests."""

import random
from collections import Counter

import pytest
import regex

from comarca.llm import queries
from comarca.llm.license_rules import (
    LEGAL_WORDS,
    CAVEAT_PATTERN,
    LICENSE_RULES,
    SENTENCE_PATTERNS,
    SHORT_GRANT_PREFIXES,
)
from comarca.llm.licenses import normalised_sentences, scan_licenses
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, with_edge_case_ids
from tests.support.frames import evaluate_column_function, read_input_records
from tests.support.plans import physical_plan

BSD_START = """/*
 * Copyright (c) 2001 Ana Sol. All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright notice.
"""
BSD_BINARY = " * 2. Redistributions in binary form must reproduce the above\n * copyright notice.\n"
BSD_ADVERTISING = (
    " * 3. All advertising materials mentioning features or use of this software.\n"
)
BSD_ENDORSEMENT = """ * 3. The name of Sol Inc. may not be used to endorse or promote products
 *    derived from this software without specific prior written permission.
"""
MIT_GRANT = "Permission is hereby granted, free of charge, to any person obtaining a\ncopy of it.\n"
MIT_NOTICE = (
    "The above copyright notice and this permission notice shall be included.\n"
)
MIT_WARRANTY = 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.'
GNU_HEADER = """# This program is free software; you can redistribute it and/or modify it under
# the terms of the GNU Lesser General Public License as published by the Free Software
# Foundation; either version 2.1 of the License, or (at your option) any later version."""
GNU_OPENING = """

 Copyright (C) 2007 Free Software Foundation, Inc.
 Everyone is permitted to copy and distribute verbatim copies
 of this license document, but changing it is not allowed."""

CASES = {
    BSD_START + BSD_BINARY: ["BSD-2-Clause"],
    BSD_START + BSD_BINARY + BSD_ENDORSEMENT: ["BSD-3-Clause"],
    BSD_START + BSD_BINARY + BSD_ADVERTISING + BSD_ENDORSEMENT: ["BSD-4-Clause"],
    BSD_BINARY + BSD_START: ["LicenseRef-All-Rights-Reserved"],
    MIT_GRANT + MIT_NOTICE + MIT_WARRANTY: ["MIT"],
    MIT_GRANT + MIT_WARRANTY: ["MIT-0"],
    MIT_GRANT + "Do not sell it. " + MIT_NOTICE: [],
    MIT_NOTICE + MIT_GRANT: [],
    GNU_HEADER: ["LGPL-2.1-or-later"],
    "This work is licensed under the GNU General Public License, version 3.": [
        "GPL-3.0-only"
    ],
    "no stop before\nReleased under the MIT Licence.": ["MIT"],
    "Licensed under the Apache License, Version 2.0.": ["Apache-2.0"],
    "Licensed under CC BY-NC 4.0.": ["CC-BY-NC-4.0"],
    "Licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported": [
        "CC-BY-SA-3.0"
    ],
    "Available under CC BY-NC-ND": ["CC-BY-NC-ND"],
    "Released under GPLv2.": ["GPL-2.0-only"],
    "// SPDX-License-Identifier: GPL-2.0+\nint main;": ["GPL-2.0-or-later"],
    "// SPDX-License-Identifier: MIT\nint main;": ["MIT"],
    "Name: sol\nLicense: ISC\nVersion: 2": ["ISC"],
    "SPDX-License-Identifier: MIT OR Apache-2.0": ["Apache-2.0", "MIT"],
    "It is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If not": [
        "MPL-2.0"
    ],
    "This is free and unencumbered software released into the public domain.": [
        "Unlicense"
    ],
    "This work is not licensed under the MIT License.": [],
    "It isn't released under the GPL.": [],
    "We compared the MIT License with the Apache License.": [],
    "Licensed under MITRE terms.": [],
    "Licensed under a Creative Commons Attribution-No Derivative Works 3.0 License.": [
        "CC-BY-ND-3.0"
    ],
    "Licensed under the Creative Commons Attribution-NoDerivs-NonCommercial 1.0 License.": [
        "CC-BY-NC-ND-1.0"
    ],
    "MOZILLA PUBLIC LICENSE\n Version 1.1\n\n---\n\n1. Definitions.\n\nAll Rights Reserved.": [
        "MPL-1.1"
    ],
    f"GNU LESSER GENERAL PUBLIC LICENSE\n Version 3, 29 June 2007{GNU_OPENING}": [
        "LGPL-3.0-only"
    ],
    f"GNU Free Documentation License\n Version 1.3, 3 November 2008{GNU_OPENING}": [
        "GFDL-1.3-only"
    ],
    'The "Artistic License"\n\nPreamble\n\nThe intent of': ["Artistic"],
    'The "Artistic License"\n\nA short history of it.': [],
}
QUALIFIED_STATEMENTS = (
    "This file is not, and never was, licensed under the MIT License.",
    "Released under the MIT License for non-commercial use.",
    "Available under CC BY 4.0 (NoDerivatives).",
    "None of it is released into the public domain.",
)
CASES |= dict.fromkeys(QUALIFIED_STATEMENTS, [])


@pytest.fixture(scope="module")
def scanned(spark):
    results = sorted(scan_licenses(documents(spark, enumerate(CASES))).collect())
    return dict(zip(CASES, results))


@pytest.mark.parametrize("text", CASES, ids=range(len(CASES)))
def test_detects_expected_licenses(scanned, text):
    assert scanned[text].licenses == CASES[text]


def test_findings_have_sentence_spans_and_strictest_grant_sets_category(spark):
    text = (
        "Hello there. All rights reserved. Released under the MIT License. Ask us for a licence."
        f" Licensed under CC BY-NC 4.0.\n{MIT_GRANT}{MIT_NOTICE}"
    )
    (row,) = scan_licenses(documents(spark, [(1, text)])).collect()
    assert row.findings == [
        ("LicenseRef-All-Rights-Reserved", "proprietary", 1, 1),
        ("MIT", "permissive", 2, 2),
        ("CC-BY-NC-4.0", "non-commercial", 4, 4),
        ("MIT", "permissive", 5, 6),
    ]
    assert (row.licenses, row.category) == (["CC-BY-NC-4.0", "MIT"], "non-commercial")
    assert row.unknown_sentences == 1


def test_handles_edge_case_rows_and_license_at_end_of_long_text(spark):
    rng = random.Random(23)
    long_text = (
        ". ".join(prose(rng, 9) for _ in range(20_000)) + "\n" * 9999 + GNU_HEADER
    )
    rows = with_edge_case_ids([*EDGE_CASE_TEXTS, long_text])
    result_df = scan_licenses(documents(spark, rows))
    assert "Python" not in physical_plan(result_df)
    assert Counter(result_df.select("doc_id", "category").collect()) == Counter(
        (doc_id, "copyleft" if text == long_text else None) for doc_id, text in rows
    )


def test_rules_reference_exactly_the_defined_sentence_patterns():
    referenced = {
        name.removesuffix("?")
        for rule in LICENSE_RULES
        for name in rule.sentences.split()
    }
    assert referenced - {"other", "unknown"} == SENTENCE_PATTERNS.keys()


@pytest.mark.parametrize(
    "text", QUALIFIED_STATEMENTS, ids=range(len(QUALIFIED_STATEMENTS))
)
def test_negated_or_restricted_grant_is_flagged_for_review(scanned, text):
    assert (scanned[text].category, scanned[text].unknown_sentences) == (None, 1)


LICENSE_SENTENCE_PATTERN = regex.compile(
    rf"\b(?:{'|'.join(f'({pattern})' for pattern in SENTENCE_PATTERNS.values())})\b"
)


def extract_license_ids(sentence):
    matched_ids = [
        list(SENTENCE_PATTERNS)[match.lastindex - 1]
        for match in LICENSE_SENTENCE_PATTERN.finditer(sentence)
    ]
    if any(name.startswith(SHORT_GRANT_PREFIXES) for name in matched_ids):
        is_qualified = regex.search(
            rf"\b(?:{CAVEAT_PATTERN})\b", LICENSE_SENTENCE_PATTERN.sub("", sentence)
        )
        return ["unknown"] if is_qualified else matched_ids
    return matched_ids or [
        "unknown" if any(word in sentence for word in LEGAL_WORDS) else "other"
    ]


def plain_scan(sentences):
    """Return findings and the unknown sentence count by trying every rule at every identifier."""
    remaining = [
        (name, n)
        for n, sentence in enumerate(sentences)
        for name in extract_license_ids(sentence)
    ]
    findings = []
    num_unknown = sum(name == "unknown" for name, _ in remaining)
    while remaining:
        for rule in LICENSE_RULES:
            num_matched = 0
            for expected_id in rule.sentences.split():
                if num_matched < len(remaining) and remaining[num_matched][
                    0
                ] == expected_id.removesuffix("?"):
                    num_matched += 1
                elif not expected_id.endswith("?"):
                    break
            else:
                findings.append(
                    (
                        rule.license,
                        rule.category,
                        remaining[0][1],
                        remaining[num_matched - 1][1],
                    )
                )
                remaining = remaining[num_matched - 1 :]
                break
        remaining = remaining[1:]
    return findings, num_unknown


def assert_matches_reference_scan(spark, scan_df, texts):
    sentences = evaluate_column_function(
        spark, normalised_sentences, [text.lower() for text in texts]
    )
    actual = [
        (row.findings, row.unknown_sentences) for row in sorted(scan_df.collect())
    ]
    assert actual == list(map(plain_scan, sentences))
    assert any(findings for findings, _ in actual)


def test_mixed_notices_match_reference_scan(spark):
    rng = random.Random(24)
    fragments = [
        *CASES,
        BSD_START,
        BSD_BINARY,
        BSD_ENDORSEMENT,
        MIT_GRANT,
        MIT_NOTICE,
        "Hello",
    ]
    texts = [
        ".\n".join(rng.choices(fragments, k=rng.randint(1, 6))) for _ in range(300)
    ]
    assert_matches_reference_scan(
        spark, scan_licenses(documents(spark, enumerate(texts))), texts
    )


def test_sample_documents_match_reference_scan(spark, sample_dir):
    docs = sorted(
        (row["doc_id"], row["text"])
        for row in read_input_records(sample_dir, "documents")
    )
    assert_matches_reference_scan(
        spark, queries.license_scan(spark, sample_dir), dict(docs).values()
    )
