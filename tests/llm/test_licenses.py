"""Test license detection on handcrafted notices and against a substring search of sample data."""

from daybook.llm.licenses import scan_licenses
from daybook.llm.queries import document_licenses
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    read_sample_rows,
)

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"
# The copyright holders in these notices are fictional.
BSD_HEADER = """/* Copyright (c) 2020 Example Org. All rights reserved.
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
"""
SOURCE_CLAUSE = (
    " * 1. Redistributions of source code must retain the above\n * copyright notice.\n"
)
BINARY_CLAUSE = (
    " * 2. Redistributions in binary form must reproduce the above copyright notice.\n"
)
ENDORSEMENT_CLAUSE = " * 3. Its name may not be used to endorse or promote products derived from this software.\n"
AS_IS = ' * THIS SOFTWARE IS PROVIDED BY THE HOLDERS "AS IS". */'
CASES = {
    BSD_HEADER
    + SOURCE_CLAUSE
    + BINARY_CLAUSE
    + ENDORSEMENT_CLAUSE
    + AS_IS: ["BSD-3-Clause"],
    BSD_HEADER + SOURCE_CLAUSE + BINARY_CLAUSE + AS_IS: ["BSD-2-Clause"],
    BSD_HEADER + BINARY_CLAUSE + SOURCE_CLAUSE + AS_IS: [ALL_RIGHTS_RESERVED],
    "Permission is hereby granted, free of charge, to any person obtaining a copy, subject to the"
    " following conditions: The above copyright notice and this permission notice shall be"
    " included in all copies.": ["MIT"],
    "# You can redistribute it and/or modify\n# it under the terms of the GNU General Public"
    " License as published by\n# the Free Software Foundation, either version 2 of the License,"
    " or\n# (at your option) any later version.": ["GPL-2.0-or-later"],
    "Distributed under the GNU Lesser General Public Licence v2.1.": ["LGPL-2.1-only"],
    "released under GPLv3+": ["GPL-3.0-or-later"],
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": [
        "MPL-2.0"
    ],
    "// SPDX-License-Identifier: MIT OR Apache-2.0": ["MIT OR Apache-2.0"],
    "Licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 License.": [
        "CC-BY-NC-SA-4.0"
    ],
    "All rights reserved.\n"
    + "filler. " * 100_000
    + "Licensed under CC BY-NC 4.0.": [
        "CC-BY-NC-4.0",
        ALL_RIGHTS_RESERVED,
    ],
    "This is not licensed under the MIT License.": [],
    "We compared the MIT License with others.": [],
}


def test_detects_licenses_in_handcrafted_notices(spark):
    result_df = scan_licenses(documents(spark, enumerate(CASES)))
    actual = collect_by_id(result_df)
    assert [actual[i].licenses for i in range(len(CASES))] == list(CASES.values())
    assert actual[1].sentence_ids == [
        "COPYRIGHT",
        "RIGHTS_RESERVED",
        "BSD_PERMISSION",
        "BSD_SOURCE",
        "BSD_BINARY",
        "AS_IS",
    ]
    assert (actual[10].license, actual[12].n_unknown) == ("CC-BY-NC-4.0", 1)


def test_edge_case_rows_and_empty_table(spark):
    rows = [(doc_id, text) for doc_id in (None, 1, 1) for text in EDGE_CASE_TEXTS]
    actual = scan_licenses(documents(spark, rows)).collect()
    assert actual == [(doc_id, None, [], [], 0) for doc_id, _ in rows]
    assert scan_licenses(documents(spark, [])).collect() == []


def test_query_detects_sample_licenses_without_python_udf_or_shuffle(spark, cohort):
    license_by_notice = {
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Released under the MIT License.": "MIT",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "All rights reserved.": ALL_RIGHTS_RESERVED,
    }
    result_df = document_licenses(spark, cohort)
    actual = collect_by_id(result_df)
    for row in read_sample_rows(cohort, "documents"):
        expected = [
            name
            for notice, name in license_by_notice.items()
            if notice in " ".join(row["text"].split())
        ]
        assert actual[row["doc_id"]].licenses == ",".join(expected)
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Exchange" not in plan
