"""Known licences in changed spellings and layouts."""

from __future__ import annotations

import textwrap

from saleslake.llm.licence_texts import LICENCE_TEXTS, whole_licences
from saleslake.llm.licences import scan_licences

SCHEMA = "doc_id long, text string, licence string, digest int"


def test_changed_texts_are_found(spark):
    rows, expected = [], {}
    for name, text in LICENCE_TEXTS:
        changed = [text, text.upper(), textwrap.fill(text, 61), text.replace('"', "“").replace("License", "Licence").replace(",", " ,")]
        changed.append("Copyright (c) 2019-2024 Someone\nAll rights reserved.\n\n" + text)
        for x in changed:
            expected[len(rows)] = name
            rows.append((len(rows), x, "x", 1))
    rows += [(900, "Some prose.\n  * Released under the MIT Licence! *\nLicensed under CC BY 4.0.\nreleased under the MIT license", "x", 1)]
    rows += [(901, None, "x", 1), (902, "", "x", 1), (903, "a " * 60_000, "x", 1), (904, "Released under the MIT License. Not.", "x", 1), rows[0]]
    found = scan_licences(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == len(rows)
    by_id = {r.doc_id: r for r in found}
    for i, name in expected.items():
        assert by_id[i].licence == name, rows[i]
    assert by_id[900].licence is None and by_id[900].line_licences == ["MIT", "CC-BY-4.0"]
    assert by_id[901].text_digest is None
    assert all(by_id[i].licence is None and by_id[i].line_licences == [] for i in (901, 902, 903, 904))


def test_whole_licences_are_found(spark):
    texts = whole_licences()
    assert {"Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "MPL-2.0", "CC0-1.0"} <= {name for name, _ in texts}
    rows = [(i, "\n".join(f" * {line}" for line in text.splitlines()), "x", 1) for i, (_, text) in enumerate(texts)]
    found = {r.doc_id: r.licence for r in scan_licences(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {i: name for i, (name, _) in enumerate(texts)}


def test_copyright_lines_without_a_year(spark):
    holders = ["Copyright The Kubernetes Authors.", "Copyright Joyent, Inc. and other Node contributors.", "# COPYRIGHT: Someone", "Copyright 2020 Someone"]
    texts = [(name, f"{holder}\n{text}") for name, text in LICENCE_TEXTS for holder in holders]
    texts += [(name, textwrap.fill(text, width, break_long_words=False)) for name, text in LICENCE_TEXTS for width in range(20, 120, 3)]
    rows = [(i, text, "x", 1) for i, (_, text) in enumerate(texts)]
    found = {r.doc_id: r.licence for r in scan_licences(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {i: name for i, (name, _) in enumerate(texts)}


def test_empty_table(spark):
    assert scan_licences(spark.createDataFrame([], SCHEMA)).collect() == []
