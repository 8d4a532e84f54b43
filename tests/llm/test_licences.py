"""Test licence detection on synthetic documents containing common licence notices."""

import pyarrow.parquet as pq
import pytest

from offerrank.llm.__main__ import main
from offerrank.llm.jobs import document_licences
from offerrank.llm.licence_rules import (
    CATEGORIES,
    LICENCE_RULES,
    SENTENCE_PATTERNS,
    LicenceRule,
)
from offerrank.llm.licences import scan_licences
from tests.llm.corpus import make_documents, add_conflicting_columns, write_corpus
from tests.support import get_executed_plan, collect_records, collect_tuples

BSD = """/* Copyright (c) 2020 A. Nobody
 * All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright
 *    notice, this list of conditions and the following disclaimer.
 * {}
 * 2. Redistributions in binary form must reproduce the above copyright notice.
"""
BSD_ENDORSEMENT_CLAUSE = """ * 3. Neither the name of the holder nor the names of its contributors may be used to
 *    endorse or promote products derived from this software without prior written permission."""
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies."""
GPL = """# This program is free software; you can redistribute it and/or modify it under the terms of the GNU General
# Public License as published by the Free Software Foundation; either version 2 of the License, or (at your
# option) any later version."""

CASES = {
    BSD.format(""): (["BSD-2-Clause"], "permissive", 0),
    BSD.format("") + BSD_ENDORSEMENT_CLAUSE: (["BSD-3-Clause"], "permissive", 0),
    BSD.format("Redistribution on Tuesdays is forbidden."): (
        ["All-Rights-Reserved"],
        "proprietary",
        1,
    ),
    MIT: (["MIT"], "permissive", 0),
    "\n\n".join(reversed(MIT.split("\n\n"))): ([], None, 0),
    GPL: (["GPL-2.0-or-later"], "copyleft", 0),
    "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0.": (
        ["MPL-2.0"],
        "weak_copyleft",
        0,
    ),
    "// SPDX-License-Identifier: LGPL-2.1-or-later\nint x;": (
        ["LGPL-2.1-or-later"],
        "weak_copyleft",
        0,
    ),
    "kato nima###\nRELEASED  under the MIT licence. Licensed under CC BY-NC-SA 4.0.": (
        ["CC-BY-NC-SA", "MIT"],
        "restricted",
        0,
    ),
    "Released under the MIT License.\nReleased under the MIT License.": (
        ["MIT"],
        "permissive",
        0,
    ),
    "Available under a Creative Commons Attribution-ShareAlike 3.0 licence": (
        ["CC-BY-SA"],
        "copyleft",
        0,
    ),
    "This file is not licensed under the MIT License.": ([], None, 0),
    "Turn right at the mill. I lost my fishing licence.": ([], None, 1),
    "word " * 300_000
    + "\nLicensed under the Apache License, Version 2.0.": (
        ["Apache-2.0"],
        "permissive",
        0,
    ),
    "": ([], None, 0),
    None: ([], None, 0),
}


@pytest.fixture(scope="module")
def scanned(spark):
    docs_df = add_conflicting_columns(make_documents(spark, enumerate(CASES)))
    return {row["doc_id"]: row for row in collect_records(scan_licences(docs_df))}


@pytest.mark.parametrize("number", range(len(CASES)))
def test_classifies_licence_notice(scanned, number):
    row = scanned[number]
    assert (row["licences"], row["category"], row["n_unknown"]) == list(CASES.values())[
        number
    ]


def test_sentence_ids_preserve_document_order(scanned):
    assert (
        scanned[2]["sentence_ids"]
        == "copyright rights_reserved bsd_grant bsd_source unknown bsd_binary".split()
    )


def test_recognises_all_grant_wordings(spark):
    verbs = "Licensed,Released,Distributed,Available,Published,Provided,Modify it,Modified,Used".split(
        ","
    )
    licence_ids = {
        "Apache 2.0": "Apache-2.0",
        "MIT": "MIT",
        "Expat": "MIT",
        "ISC": "ISC",
        "zlib": "Zlib",
        "BSL-1.0": "BSL-1.0",
        "new BSD": "BSD-3-Clause",
        "BSD-2-Clause": "BSD-2-Clause",
        "MPL-2.0": "MPL-2.0",
        "EPL v1": "EPL-1.0",
        "EPL-2.0": "EPL-2.0",
        "GPLv3": "GPL-3.0-only",
        "CC BY": "CC-BY",
        "CC0": "CC0-1.0",
    }
    connectors = " under ", " under the terms of the ", "\n * under ", "_under_"
    grants = {
        f"{verb}{connector}{name}.": [licence_ids[name]]
        for verb in verbs
        for connector in connectors
        for name in licence_ids
    }
    result_df = scan_licences(make_documents(spark, enumerate(grants))).select(
        "doc_id", "licences"
    )
    assert sorted(collect_tuples(result_df)) == list(enumerate(grants.values()))


def test_labels_sentences_without_common_legal_keywords(spark):
    expected_ids = {
        'THE SOFTWARE IS PROVIDED "AS IS".': ["as_is"],
        "Altered source versions must be plainly marked as such.": ["zlib_altered"],
        "Subject to the terms of the MPL 2.0.": ["mpl_2"],
        "You may not sublicense it.": ["unknown"],
        "The cat hid under the table.": [],
    }
    result_df = scan_licences(make_documents(spark, enumerate(expected_ids))).select(
        "doc_id", "sentence_ids"
    )
    assert sorted(collect_tuples(result_df)) == list(enumerate(expected_ids.values()))


def test_custom_patterns_apply_to_every_sentence(spark):
    docs_df = make_documents(spark, [(1, "Hello. Buy me a beer.")])
    rule = LicenceRule("Beerware", "permissive", "beer")
    assert collect_tuples(
        scan_licences(docs_df, {"beer": "buy me a beer"}, [rule]).select("licences")
    ) == [(["Beerware"],)]


def test_returns_one_row_per_input_row(spark):
    assert scan_licences(make_documents(spark, [])).isEmpty()
    duplicates_df = make_documents(spark, [(None, "All rights reserved.")] * 2)
    assert (
        collect_tuples(scan_licences(duplicates_df).select("doc_id", "category"))
        == [(None, "proprietary")] * 2
    )


def test_cli_writes_job_output(spark, tmp_path):
    data_dir = write_corpus(tmp_path, documents=[(1, MIT)])
    main(["document_licences", "--data", data_dir, "--output", data_dir])
    assert pq.read_table(tmp_path / "results" / "document_licences")[
        "licences"
    ].to_pylist() == [["MIT"]]


def test_rules_reference_known_sentences_and_categories():
    assert all(
        set(rule.sentences.split()) <= SENTENCE_PATTERNS.keys()
        and rule.category in CATEGORIES
        for rule in LICENCE_RULES
    )


def test_sample_corpus_matches_substring_search_without_shuffle(spark, sample_dir):
    notices = {
        "GPL-3.0-only": "This work is licensed under the GNU General Public License, version 3",
        "CC-BY-NC": "Licensed under CC BY-NC ",
        "Apache-2.0": "Licensed under the Apache License, Version 2.0",
        "MIT": "Released under the MIT ",
    }
    texts = dict(
        collect_tuples(
            pq.read_table(f"{sample_dir}/documents.parquet", columns=["doc_id", "text"])
        )
    )
    result_df = document_licences(spark, sample_dir)
    for doc_id, licences in collect_tuples(result_df.select("doc_id", "licences")):
        fallback = ["All-Rights-Reserved"] * ("All rights reserved" in texts[doc_id])
        assert licences == (
            [name for name, notice in notices.items() if notice in texts[doc_id]]
            or fallback
        )
    assert not any(
        node in get_executed_plan(result_df) for node in ("Exchange", "Python", "Arrow")
    )
