"""License names and notices, compared with a word-by-word search."""

import re

import pytest

from netfold.llm.licenses import NAMES, Template, license_passages, scan_licenses

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
PERMISSION = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
              "and associated documentation files")


def lowered(text):
    return re.sub("[A-Z]", lambda c: c.group().lower(), text or "")


def places(text):
    words = WORD.findall(lowered(text))
    found = []
    for template in NAMES:
        phrase = template.text.split()
        found += [(i, template.label) for i in range(len(words)) if words[i:i + len(phrase)] == phrase]
    return len(words), sorted(found)


def expected(doc_id, text):
    n, found = places(text)
    at = [i for i, _ in found] or [None]
    return doc_id, n, len(found), at[0], at[-1], sorted({label for _, label in found})


TEXTS = [
    None, "", " \t", "license", "MIT License", "mit\nlicense, MIT-License; apache licenses", "CC BY CC BY cc by",
    "GNU General Public License and gnu general public", "ÀMIT License MITÉ License", "apache  LICENSE " * 3000,
    "mit", "license mit", "gnu gnu general public license license",
]


def test_names_are_found_as_by_a_plain_search(spark):
    rows = list(enumerate(TEXTS)) + [(4, "MIT License"), (4, "apache license"), (None, "cc by")]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, row string, template int").repartition(3)
    found = scan_licenses(docs).select("doc_id", "n_words", "n_named", "first_word", "last_word", "named").collect()
    assert sorted(map(str, map(tuple, found))) == sorted(str(expected(i, t)) for i, t in rows)


def test_notices_count_when_almost_complete(spark):
    changed = PERMISSION.replace("obtaining", "who is obtaining").lower()
    docs = spark.createDataFrame([(1, "x " * 50 + PERMISSION), (2, changed), (3, PERMISSION[:60]), (4, "of this software and")], "doc_id long, text string")
    found = {r.doc_id: r for r in license_passages(docs).collect()}
    assert set(found) == {1, 2}
    assert (found[1].label, found[1].start, found[1].similarity) == ("mit", 50, 1.0)
    assert found[2].start == 0 and 0.6 <= found[2].similarity < 1
    scanned = {r.doc_id: r for r in scan_licenses(docs).collect()}
    assert [scanned[i].labels for i in (1, 2, 3, 4)] == [["mit"], ["mit"], [], []]
    assert all(r.named == [] for r in scanned.values())


def test_other_templates_and_an_empty_table(spark):
    docs = spark.createDataFrame([("a", "under the beer ware licence")], "key string, body string")
    own = (Template("beer", "beer ware", True),)
    assert [tuple(r)[:2] for r in license_passages(docs, "key", "body", own).collect()] == [("a", "beer")]
    assert scan_licenses(docs.limit(0), "key", "body").count() == 0


@pytest.mark.parametrize("size", ["sf0.001"])
def test_documents_agree_with_a_plain_search(spark, data_dir, size):
    docs = spark.read.parquet(f"{data_dir}/{size}/documents.parquet")
    found = scan_licenses(docs).select("doc_id", "n_words", "n_named", "first_word", "last_word", "named").collect()
    assert sorted(map(tuple, found)) == sorted(expected(r.doc_id, r.text) for r in docs.collect())
