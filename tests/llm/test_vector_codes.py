"""Vector codes, compared with a plain search over every entry."""

import math
import random

import numpy as np
import pytest

from netfold.llm import vector_codes
from netfold.llm.vector_codes import compress, nearest


def plain(rows, parts, entries, rounds):
    """(id, code, error) by comparing each part with every entry; rows are (id, vector, label)."""
    rows = sorted((i, [math.floor(256 * x) for x in v]) for i, v, _ in rows)
    width = len(rows[0][1]) // parts

    def cut(v, p):
        return v[p * width:(p + 1) * width]

    books = [[cut(v, p) for _, v in rows[:entries]] for p in range(parts)]

    def pick(v, p):
        return min((sum((a - b) ** 2 for a, b in zip(cut(v, p), e)), k) for k, e in enumerate(books[p]))

    for _ in range(rounds):
        fresh = []
        for p in range(parts):
            near = [(pick(v, p)[1], cut(v, p)) for _, v in rows]
            fresh.append([[sum(c) // len(own) for c in zip(*own)] if (own := [v for k, v in near if k == e]) else old
                          for e, old in enumerate(books[p])])
        books = fresh
    best = [(i, [pick(v, p) for p in range(parts)]) for i, v in rows]
    return [(i, "".join(f"{k:02x}" for _, k in b), sum(d for d, _ in b)) for i, b in best]


@pytest.mark.parametrize("block", [2, 4096])
def test_codes_agree_with_a_plain_search(spark, monkeypatch, block):
    monkeypatch.setattr(vector_codes, "BLOCK", block)
    rng = random.Random(5)
    good = [(i, [rng.choice([-0.5, -0.01, 0.0, 0.3, rng.uniform(-2, 2)]) for _ in range(8)], rng.choice([None, 1, 2])) for i in range(300)]
    good += [(1000 + i, good[7][1], 3) for i in range(100)]  # copies of one vector
    bad = [(-5, None, 1), (-4, [0.1] * 7 + [None], 1), (-3, [0.1] * 7 + [math.nan], 1), (-2, [math.inf] * 8, None), (900, [], 1), (901, [0.5] * 9, 1)]
    rows = [(i, v, label, "x") for i, v, label in good + bad]
    rng.shuffle(rows)
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, code string").repartition(3)
    found = compress(vectors, parts=4, entries=16).collect()
    expected = plain(good, 4, 16, 2)
    assert sorted((r.vec_id, r.code, r.error) for r in found) == expected
    labels = {i: label for i, _, label in good}
    totals = {}
    for i, _, error in expected:
        totals[labels[i]] = totals.get(labels[i], 0) + error
    assert all(r.label_error == totals[labels[r.vec_id]] for r in found)
    assert len({r.codebooks_sha256 for r in found}) == 1


def test_uneven_parts_repeated_rows_and_huge_components(spark):
    rows = [(1, [1e30, -1e30, 0.5], 1), (1, [1e30, -1e30, 0.5], 1), (2, [0.0, 0.0, 0.0], None)]
    found = compress(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"), parts=2).collect()
    assert sorted((r.vec_id, r.code, r.error) for r in found) == [(1, "0000", 0), (1, "0000", 0), (2, "0202", 0)]


def test_an_empty_table_gives_no_codes(spark):
    assert compress(spark.createDataFrame([(1, None, 1)], "vec_id long, embedding array<float>, label int")).count() == 0


def test_nearest_entry_takes_the_lower_index_of_equal_ones():
    pick, best = nearest(np.array([[0, 0], [0, 4]]), np.array([[0, 2], [0, 2], [9, 9]]))
    assert pick.tolist() == [0, 0] and best.tolist() == [4, 4]
