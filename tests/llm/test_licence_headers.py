"""Whose copyright it is doesn't matter to the licence scan, however the holders are written.

All holders are made up.
"""

import textwrap

import pytest

from encore.llm import licences

HEADERS = [
    "Copyright Some Foundation and other contributors",
    "Copyright Some Foundation and other contributors, https://some.example/",
    "Portions Copyright (c) 2011 Some Body",
    "Copyright (c) 1999, 2004 The Trustees of the Very Long Name of a\nUniversity and of its Friends.\nAll rights reserved.",
    "(c) 2020 Some Body\nCopyright The Other Authors",
    "",
]


@pytest.fixture(scope="module")
def mit():
    return max((text for text, name in licences.known_licences().items() if name == "MIT"), key=len)


def whole_texts(spark, rows):
    found = licences.licence_scan(spark.createDataFrame(list(enumerate(rows)), "doc_id INT, text STRING")).where("whole_text")
    return {r.doc_id: r.licence for r in found.collect()}


def test_usual_copyright_headers(spark, mit):
    assert whole_texts(spark, [f"{header}\n\n{mit}" for header in HEADERS]) == dict.fromkeys(range(len(HEADERS)), "MIT")


def test_sentences_about_copyright_stay(spark):
    """At every width some line begins with "copyright notice" or "copyright holders", which is part of the licence."""
    known = {name: text for text, name in licences.known_licences().items() if name in ("MIT", "ISC", "BSD-3-Clause") and len(text) > 500}
    rows, names = [], []
    for name, text in known.items():
        for width in range(30, 90):
            paragraphs = [textwrap.fill(" ".join(part.split()), width) for part in text.split("\n\n")]
            rows.append("\n\n".join(paragraphs))
            names.append(name)
    assert any("\ncopyright notice" in row for row in rows)
    assert whole_texts(spark, rows) == dict(enumerate(names))


def test_text_without_its_conditions_is_no_licence(spark, mit):
    assert whole_texts(spark, ["Copyright Some Body\n" + mit[: len(mit) // 2], "Copyright Some Body", "copyright\n\n"]) == {}
