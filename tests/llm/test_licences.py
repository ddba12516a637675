"""Tests for licence detection on synthetic documents containing typical licence notices."""

import random

import pytest

from spinney.llm import queries
from spinney.llm.licence_catalogue import LICENCE_KINDS, RULES, LicenceRule
from spinney.llm.licences import scan_licences
from tests.helpers import sql_rows
from tests.llm.corpus import (
    collect_multiset,
    make_docs_df,
    edge_case_docs,
    generate_prose,
    uses_python_udf,
    with_colliding_columns,
)

BSD_2 = """ * Copyright (c) 2020 Example Org.
 * All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright notice.
 * 2. Redistributions in binary form must reproduce the above copyright notice.
"""
NO_ENDORSEMENT_CLAUSE = " * 3. Neither name may be used to endorse or promote products\n *    derived from this software.\n"
MIT_SHORT_NOTICE = "Released under the MIT License."
MIT_GRANT_CLAUSE = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software. "
MIT_NOTICE_CLAUSE = "The above copyright notice and this permission notice shall be included in all copies. "
AS_IS = 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND. '
APACHE = """# Licensed under the Apache License, Version 2.0 (the "License");
# you may not use this file except in compliance with the License.
"""
GPL_2 = """This program is free software; you can redistribute it and/or modify it under the terms of the GNU
General Public License as published by the Free Software Foundation, either version 2 of the License."""
ADVERTISING_CLAUSE = " * 3. All advertising materials mentioning features or use of this software must say so.\n"
ZLIB = """Copyright (c) 2020 Example Org.

This software is provided 'as-is', without any express or implied warranty. In no event will the authors be
held liable for any damages arising from the use of this software.

Permission is granted to anyone to use this software for any purpose, subject to the following restrictions:

1. The origin of this software must not be misrepresented; you must not claim that you wrote it."""
LGPL = GPL_2.replace("GNU", "GNU Lesser")
MPL_EXCERPT = """Mozilla Public License Version 2.0

"Secondary License" means either the GNU General Public License, Version 2.0, or the GNU Affero General Public
License, Version 3.0."""
GPL_3_EXCERPT = """GNU GENERAL PUBLIC LICENSE
Version 3, 29 June 2007

13. Use with the GNU Affero General Public License. You have permission to link or combine any covered work with a
work licensed under version 3 of the GNU Affero General Public License."""

CASES = [
    (BSD_2, ["BSD-2-Clause"], "permissive"),
    (BSD_2 + NO_ENDORSEMENT_CLAUSE, ["BSD-3-Clause"], "permissive"),
    (
        BSD_2 + ADVERTISING_CLAUSE + NO_ENDORSEMENT_CLAUSE,
        ["BSD-4-Clause"],
        "permissive",
    ),
    (ZLIB, ["Zlib"], "permissive"),
    (LGPL, ["LGPL-2.0"], "copyleft"),
    (LGPL.replace("version 2", "version 2.1"), ["LGPL-2.1"], "copyleft"),
    ("SPDX-License-Identifier: LGPL-3.0-or-later", ["LGPL-3.0"], "copyleft"),
    ("It is under the LGPL.", ["LGPL"], "copyleft"),
    ("Licensed under the AGPLv3.", ["AGPL-3.0"], "copyleft"),
    (
        "Text is available under the GNU Free Documentation License.",
        ["GFDL"],
        "copyleft",
    ),
    (
        "Made available under the terms of the Eclipse Public License 2.0.",
        ["EPL-2.0"],
        "copyleft",
    ),
    (
        "The map is made available under the Open Database License.",
        ["ODbL-1.0"],
        "copyleft",
    ),
    (
        "Distributed under the Boost Software License, Version 1.0.",
        ["BSL-1.0"],
        "permissive",
    ),
    ("SPDX-License-Identifier: ISC", ["ISC"], "permissive"),
    (
        "This is free and unencumbered software released into the public domain.",
        ["Unlicense"],
        "public_domain",
    ),
    (MIT_GRANT_CLAUSE + MIT_NOTICE_CLAUSE + AS_IS, ["MIT"], "permissive"),
    (MIT_GRANT_CLAUSE + AS_IS, ["MIT-0"], "permissive"),
    (MIT_NOTICE_CLAUSE + MIT_GRANT_CLAUSE, [], "unrecognised"),
    (MIT_GRANT_CLAUSE + "Then came the rain. " + MIT_NOTICE_CLAUSE, [], "unrecognised"),
    (APACHE, ["Apache-2.0"], "permissive"),
    (GPL_2, ["GPL-2.0"], "copyleft"),
    (
        "This work is licensed under the GNU General Public License, version 3.",
        ["GPL-3.0"],
        "copyleft",
    ),
    (
        "Subject to the terms of the Mozilla Public License, v. 2.0.",
        ["MPL-2.0"],
        "copyleft",
    ),
    ("// SPDX-License-Identifier: Apache-2.0", ["Apache-2.0"], "permissive"),
    ("RELEASED  under the\nMIT Licence", ["MIT"], "permissive"),
    ("Licensed under CC BY-NC 4.0.", ["CC-BY-NC"], "non_commercial"),
    ("Creative Commons Attribution-ShareAlike 4.0", ["CC-BY-SA"], "copyleft"),
    ("It was placed in the public domain.", ["Public-Domain"], "public_domain"),
    ("All rights reserved.", ["All-Rights-Reserved"], "proprietary"),
    (
        f"{MIT_SHORT_NOTICE} Rain. All rights reserved. {APACHE} CC BY. CC BY.",
        ["MIT", "Apache-2.0", "CC-BY"],
        "permissive",
    ),
    (
        f"{MIT_SHORT_NOTICE} {generate_prose(1, 30_000)}. All rights reserved.",
        ["MIT", "All-Rights-Reserved"],
        "proprietary",
    ),
    ("This is not licensed under the MIT License.", [], "unrecognised"),
    ("She lost her driving licence at MIT.", [], "unrecognised"),
    ("Er ging mit dem Hund.", [], "none"),
    (
        "Photos are CC BY 4.0, all other content is proprietary and confidential.",
        ["CC-BY", "Proprietary"],
        LICENCE_KINDS[0],
    ),
    (
        "The text is licensed under CC BY 4.0 and the code under the GNU General Public License version 3.",
        ["CC-BY", "GPL-3.0"],
        "copyleft",
    ),
    (
        "Copyright 2020 Acme Inc. All rights reserved. Icons are CC BY 4.0.",
        ["All-Rights-Reserved", "CC-BY"],
        LICENCE_KINDS[0],
    ),
    (
        "© 2020 Acme, all rights reserved, fonts under the MIT License.",
        ["All-Rights-Reserved", "MIT"],
        LICENCE_KINDS[0],
    ),
    ("This work has not been released into the public domain.", [], "unrecognised"),
    ("This is not under the MIT License.", [], "unrecognised"),
    ("We don't plan to offer it under the MIT or ISC licenses.", [], "unrecognised"),
    ("It is not under the MIT License but under the GPL.", ["GPL"], "copyleft"),
    (
        "If not stated otherwise, content is licensed under CC BY-NC.",
        ["CC-BY-NC"],
        "non_commercial",
    ),
    ("I was put in cc by my manager.", [], "unrecognised"),
    ("This library contains no LGPL code.", [], "unrecognised"),
    ("SPDX-License-Identifier: MIT AND GPL-3.0-only", ["MIT", "GPL-3.0"], "copyleft"),
    (
        "The parser is MIT licensed and the rest is GPLv3.",
        ["MIT", "GPL-3.0"],
        "copyleft",
    ),
    (MPL_EXCERPT, ["MPL-2.0"], "copyleft"),
    (GPL_3_EXCERPT, ["GPL-3.0"], "copyleft"),
]

# Maps sample text to its expected sentence identifiers. A dash marks unrelated text that interrupts a notice.
SENTENCE_BANK = {
    "Copyright 2021 Example Org.": "COPYRIGHT",
    "All rights reserved.": "RESERVED",
    "© 2021 Example Org, all rights reserved.": "COPYRIGHT RESERVED",
    MIT_SHORT_NOTICE: "MIT_NAMED",
    MIT_GRANT_CLAUSE: "MIT_GRANT",
    MIT_NOTICE_CLAUSE: "MIT_NOTICE",
    AS_IS: "AS_IS",
    APACHE: "APACHE_2 APACHE_COMPLY",
    BSD_2: "COPYRIGHT RESERVED BSD_GRANT BSD_SOURCE BSD_BINARY",
    NO_ENDORSEMENT_CLAUSE: "BSD_ENDORSE",
    GPL_2: "GPL_2",
    "Maps are CC BY-SA, tools under the LGPL.": "- CC_BY_SA - LGPL",
    "It was never released under the GPL.": "DENIAL",
    "He read about the AGPL.": "UNKNOWN",
    "Then came the rain.": "-",
}


def reference_licences(identifiers):
    """Apply the rules in order, with each rule consuming the consecutive sentence identifiers it matches."""
    items = list(identifiers)
    for rule in RULES:
        for start in range(len(items)):
            pos = start
            for name in rule.sentences:
                if items[pos : pos + 1] == [name.rstrip("?")]:
                    pos += 1
                elif not name.endswith("?"):
                    break
            else:
                items[start:pos] = [rule]
    matched = [item for item in items if isinstance(item, LicenceRule)]
    fallback = "unrecognised" if set(identifiers) - {"-"} else "none"
    strictest = min(
        (rule.kind for rule in matched), key=LICENCE_KINDS.index, default=fallback
    )
    return (
        [name for name in identifiers if name != "-"],
        [*dict.fromkeys(rule.licence for rule in matched)],
        strictest,
    )


def test_scan_matches_reference_on_generated_documents(spark):
    rng = random.Random(1)
    documents = [
        rng.choices(list(SENTENCE_BANK), k=rng.randrange(8)) for _ in range(500)
    ]
    scanned_df = scan_licences(
        make_docs_df(
            spark, [(n, " ".join(sentences)) for n, sentences in enumerate(documents)]
        )
    )
    for row in scanned_df.collect():
        assert row[2:] == reference_licences(
            " ".join(map(SENTENCE_BANK.get, documents[row.doc_id])).split()
        ), row.text


def test_detects_licences_by_sentence_sequence(spark, capsys):
    scanned_df = scan_licences(
        make_docs_df(spark, [(doc_id, case[0]) for doc_id, case in enumerate(CASES)])
    )
    rows = scanned_df.orderBy("doc_id").collect()
    assert [(row.licences, row.licence_kind) for row in rows] == [
        case[1:] for case in CASES
    ]
    assert rows[0].licence_sentences == [
        "COPYRIGHT",
        "RESERVED",
        "BSD_GRANT",
        "BSD_SOURCE",
        "BSD_BINARY",
    ]
    assert not uses_python_udf(scanned_df, capsys)


def test_report_detects_licence_notices_in_corpus(spark, small_dir):
    markers = {
        "MIT": "MIT License",
        "Apache-2.0": "Apache License",
        "GPL-3.0": "GNU General",
        "CC-BY-NC": "CC BY-NC",
    }
    actual = {
        row.doc_id: set(row.licences)
        for row in queries.licence_scan(spark, small_dir).collect()
    }
    for doc_id, text in sql_rows("SELECT doc_id, text FROM documents", small_dir):
        assert actual[doc_id] - {"All-Rights-Reserved"} == {
            name for name, marker in markers.items() if marker in text
        }
    assert any(actual.values())


def test_handles_edge_cases_and_empty_input(spark):
    scanned_df = scan_licences(
        with_colliding_columns(make_docs_df(spark, edge_case_docs()))
    )
    assert collect_multiset(
        scanned_df, "licence_sentences", "licences", "licence_kind"
    ) == {((), (), "none"): len(edge_case_docs())}
    assert scan_licences(make_docs_df(spark, [])).count() == 0


def test_rejects_rule_with_unknown_sentence(spark):
    with pytest.raises(ValueError, match="known sentences"):
        scan_licences(
            make_docs_df(spark, []),
            rules=[LicenceRule("Mine", "permissive", ("NO_SUCH_SENTENCE",))],
        )
