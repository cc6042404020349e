import textwrap

import pytest

from tessera.llm.licenses import LOOK_ALIKES, NOTICES, NoticeFinder, classifier, scan_licenses


@pytest.fixture(scope="module")
def finder():
    return NoticeFinder(classifier(), 0.5, 0.6)


def test_notices_are_named_and_look_alikes_are_not(make_docs):
    rows = [
        (1, "Some prose.\nReleased under the MIT License.\nMore."), (2, "licensed under the apache licence, version 2.0"),
        (3, "He lost his driving license near MIT."), (4, None), (5, ""), (6, "word " * 20000 + "\nAll rights reserved."),
    ]
    got = {r.doc_id: [(n.line, n.family) for n in r.notices] for r in scan_licenses(make_docs(rows)).collect()}
    assert got == {1: [(1, "mit")], 2: [(0, "apache")], 3: [], 4: [], 5: [], 6: [(1, "proprietary")]}
    assert scan_licenses(make_docs([])).count() == 0


@pytest.mark.parametrize("width", [None, 40])
@pytest.mark.parametrize("mark", ["", "# ", " * "])
def test_every_notice_is_named_wrapped_or_not(finder, width, mark):
    for family, notices in NOTICES.items():
        for notice in notices:
            lines = textwrap.wrap(notice, width) if width else [notice]
            text = "\n".join(["Some prose before it went on."] + [mark + line for line in lines] + ["Nothing else matters here, she said."])
            assert [f for _, f, *_ in finder.scan(text)] == [family], notice


def test_notices_in_other_words(finder):
    written = {
        "gpl": "foo is free software: you can redistribute it and/or modify\nit under the terms of the GNU General Public License as published by\nthe Free Software Foundation, either version 2 of the License, or\n(at your option) any later version.",
        "mit": "// SPDX-License-Identifier: MIT", "cc-by-sa": "Text is available under the Creative Commons Attribution-ShareAlike License 4.0; additional terms may apply.",
        "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted.",
    }
    assert {k: [f for _, f, *_ in finder.scan(t)] for k, t in written.items()} == {k: [k] for k in written}


def test_look_alikes_stay_unknown(finder):
    assert [t for t in LOOK_ALIKES + ["SPDX-License-Identifier: Zlib", "The general license of the public was released under the bridge."] if finder.scan(t)] == []


def test_neighbouring_notices_of_two_families(finder):
    assert [(n, f) for n, f, *_ in finder.scan("Licensed under CC BY-NC 4.0.\nReleased under the MIT License.")] == [(0, "cc-by-nc"), (1, "mit")]
