"""Overlaps of filters, compared with applying them one after the other."""

import random
import re
from collections import Counter
from itertools import permutations

from netfold.llm.filter_audit import audit, count_regions, failures

COLUMNS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def one_by_one(rows, filters):
    """rows: (part, failed filters, good, toxic)."""
    out = {}
    for part in {r[0] for r in rows}:
        docs = [r[1:] for r in rows if r[0] == part]
        total, found = Counter(), {}
        for order in map("".join, permutations(filters)):
            left = docs
            for step, f in enumerate(order, 1):
                gone = [d for d in left if f in d[0]]
                left = [d for d in left if f not in d[0]]
                fails = sum(f in d[0] for d in docs)
                found[order, step] = (len(left), len(gone), fails - len(gone), sum(d[0] == {f} for d in docs), sum(d[1] for d in gone), sum(d[2] for d in gone))
                total[f] += len(gone)
        out |= {(part, order, step): (*counts, total[order[step - 1]]) for (order, step), counts in found.items()}
    return out


def failed(doc_id, text, every):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {name for name, fails in {
        "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
        "D": bool(re.search("[#$%&*|]", text)), "E": any((t or "") == text and i < doc_id for i, t in every)}.items() if fails}


def test_steps_agree_with_filters_applied_in_turn(spark):
    rng = random.Random(3)
    rows = [(rng.choice(["a", "b", ""]), {f for f in "XYZ" if rng.random() < 0.4}, rng.random() < 0.3, rng.random() < 0.1) for _ in range(500)]
    docs = spark.createDataFrame([(rng.randrange(400), p, "X" in f, "Y" in f or None, "Z" in f, g, t or None, 0) for p, f, g, t in rows],
                                 "doc_id long, part string, X boolean, Y boolean, Z boolean, good boolean, toxic boolean, region int")
    found = {(r.part, r.filter_order, r.step): tuple(r[c] for c in COLUMNS) for r in audit(docs.repartition(5), "XYZ").collect()}
    assert found == one_by_one(rows, "XYZ")
    assert audit(docs.limit(0), "XYZ").count() == 0


def test_conditions_agree_with_plain_python(spark):
    long = " ".join(f"w{i}" for i in range(250))
    texts = [None, "", " ", "short", "short", "SHOUT", long, long, long + " #", "same " * 300, long.upper(), "a b c\x0bd", "wörter " * 99 + long, None]
    every = list(enumerate(texts, 10))
    docs = spark.createDataFrame([(i, t, "en", "x") for i, t in every], "doc_id long, text string, lang string, first string").repartition(3)
    found = {r.doc_id: {f for f in "ABCDE" if r[f]} for r in failures(docs, "doc_id", "text", "lang").collect()}
    assert found == {i: failed(i, t, every) for i, t in every}


def test_documents_agree_with_filters_applied_in_turn(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    every = [(r.doc_id, r.text) for r in docs.collect()]
    marked = failures(docs, "doc_id", "text", "lang").selectExpr("*", "lang as part", "doc_id % 3 = 0 as good", "doc_id % 7 = 0 as toxic")
    rows = [(r.lang, failed(r.doc_id, r.text, every), r.doc_id % 3 == 0, r.doc_id % 7 == 0) for r in docs.collect()]
    found = {(r.part, r.filter_order, r.step): tuple(r[c] for c in COLUMNS) for r in audit(marked, "ABCDE").collect()}
    assert found == one_by_one(rows, "ABCDE")


def test_regions_of_sorted_lists():
    rng = random.Random(1)
    lists = [sorted(rng.sample(range(300), n)) for n in (0, 5, 120, 299, 60)] + [list(range(400, 900))]
    expected = Counter(sum(1 << i for i, ids in enumerate(lists) if x in ids) for x in range(900))
    del expected[0]
    assert count_regions(lists) == expected
