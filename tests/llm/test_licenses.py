"""Licence notices in made-up documents."""

from __future__ import annotations

from channelmix.llm.licenses import NOTICES, scan

WRAPPED = NOTICES["MIT"][1].replace("documentation ", "documentation\n").replace("rights ", "rights\n# ").replace("sell ", "sell\n")
DOCS = [
    (1, "First line.\nLicensed under the Apache License, Version 1.1.\nLast line.", [("Apache", "Licensed under the Apache License, Version 1.1")]),
    (2, "Text\nReleased under the MIT License.", [("MIT", "Released under the MIT License")]),
    (3, f"Title of the tool\n\n{WRAPPED}\n\nMore text follows here.", [("MIT", WRAPPED.rstrip(":"))]),
    (4, "Licensed under CC BY-NC 3.0.\nThis work is licensed under the GNU General Public License, version 2.", [
        ("CC-BY-NC", "Licensed under CC BY-NC 3.0"), ("GPL", "This work is licensed under the GNU General Public License, version 2")]),
    (5, "The license of the driver was taken under the law.\nA copy of the public work.", []),
    (6, None, []), (7, "", []), (8, "the License " * 50_000, []), (9, "word", []),
    (9, "é ü\nReleased under the MIT License.", [("MIT", "Released under the MIT License")]),
]


def test_notices_and_their_places(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in DOCS], "doc_id long, text string, license string").coalesce(1)
    rows = scan(docs).collect()
    texts = {(i, n): t for i, t, want in DOCS for n, _ in want}
    got = [(r.doc_id, r.license, texts[r.doc_id, r.license].encode()[r.start:r.end].decode()) for r in rows]
    assert got == [(i, n, text) for i, _, want in DOCS for n, text in want]


def test_empty_table(spark):
    assert scan(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_notices_that_share_a_line_with_other_text(spark):
    texts = [
        "Copyright 2020 Foo Inc. Licensed under the Apache License, Version 2.0. See the LICENSE file for details.",
        "The tool is free. Released under the MIT License. See the manual for more.",
        f"All on one line. {NOTICES['BSD'][0]} And so on. Licensed under CC BY 4.0. The end.",
        "the license x " * 20_000,
    ]
    rows = scan(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").coalesce(1)).collect()
    assert [(r.doc_id, r.license) for r in rows] == [(0, "Apache"), (1, "MIT"), (2, "BSD"), (2, "CC-BY")]
    assert texts[1][rows[1].start:rows[1].end] == "Released under the MIT License"


def test_related_licences_are_told_apart_and_full_texts_are_one_notice(spark):
    gnu = "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public License " \
        "as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."
    cases = [
        (gnu.format("General"), "GPL"), (gnu.format("Lesser General"), "LGPL"), (gnu.format("Affero General"), "AGPL"),
        ("Licensed under CC BY-NC-SA 4.0.", "CC-BY-NC-SA"), ("Released under the ISC License.", "ISC"),
        ("This is free and unencumbered software released into the public domain.", "Unlicense"),
        ("Licensed under the Eclipse Public License, version 1.0.", "EPL"),
        *((text, name) for name, texts in NOTICES.items() for text in texts if len(text) > 600),
    ]
    docs = spark.createDataFrame([(i, f"Read this. {text} Then go on.") for i, (text, _) in enumerate(cases)], "doc_id int, text string")
    assert [(r.doc_id, r.license) for r in scan(docs.coalesce(1)).collect()] == [(i, name) for i, (_, name) in enumerate(cases)]


def test_short_notices_and_identifiers(spark):
    cases = [
        ("SPDX-License-Identifier: MIT", "MIT"), ("SPDX-License-Identifier: Apache-2.0", "Apache"), ("SPDX-License-Identifier: GPL-2.0-or-later", "GPL"),
        ("SPDX-License-Identifier: LGPL-2.1-only", "LGPL"), ("SPDX-License-Identifier: CC-BY-NC-SA-4.0", "CC-BY-NC-SA"), ("SPDX-License-Identifier: Zlib", None),
        ("Licensed under the Apache-2.0 license.", "Apache"), ("Licensed under the BSD 3-Clause License.", "BSD"),
        ("Distributed under the terms of the GNU GPL v3.", "GPL"), ("Distributed under the terms of the GNU LGPL v3.", "LGPL"),
        ("Distributed under the terms of the GNU contract.", None), ("License: CC BY-SA 4.0", "CC-BY-SA"), ("License: CC BY 4.0", "CC-BY"),
    ]
    docs = spark.createDataFrame([(i, f"Read this. {text} Then go on.") for i, (text, _) in enumerate(cases)], "doc_id int, text string")
    assert [(r.doc_id, r.license) for r in scan(docs.coalesce(1)).collect()] == [(i, name) for i, (_, name) in enumerate(cases) if name]
