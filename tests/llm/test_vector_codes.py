import math
import random

import numpy as np
import pytest

from salesmart.llm import vector_codes as vc


def test_balls_and_rings_find_the_nearest_entry():
    rng = np.random.default_rng(2)
    for spread in (2, 5, 200):
        for _ in range(60):
            entries = rng.integers(-spread, spread, (rng.integers(1, 17), 3))
            parts = rng.integers(-spread, spread, (80, 3))
            best, distance = vc.nearest_entries(parts, entries, rng.integers(0, len(entries), 80))
            every = ((parts[:, None] - entries[None]) ** 2).sum(axis=2)
            assert (best == every.argmin(axis=1)).all() and (distance == every.min(axis=1)).all()


def plain(rows, parts, entries, rounds):
    """K-means by comparing everything with everything, in whole numbers."""
    sound = [(i, v) for i, v in rows if v is not None and v and all(x is not None and math.isfinite(x) for x in v)]
    cells = sorted(((i is None, i), [math.floor(4096 * x) for x in v]) for i, v in sound)
    step = len(cells[0][1]) // parts
    cut = [(i[1], [c[k : k + step] for k in range(0, len(c), step)]) for i, c in cells]
    books = [[c[k] for _, c in cut[:entries]] for k in range(parts)]

    def nearest(part, book):
        return min((sum((x - y) ** 2 for x, y in zip(part, e, strict=True)), j) for j, e in enumerate(book))

    for _ in range(rounds):
        for k, book in enumerate(books):
            members = [[] for _ in book]
            for _, c in cut:
                members[nearest(c[k], book)[1]].append(c[k])
            books[k] = [[sum(x) // len(m) for x in zip(*m, strict=True)] if m else e for m, e in zip(members, book, strict=True)]
    found = [[nearest(c[k], books[k]) for k in range(parts)] for _, c in cut]
    return sorted((i, bytes(j for _, j in f), sum(d for d, _ in f)) for (i, _), f in zip(cut, found, strict=True)), books


@pytest.mark.parametrize("count", [3, 300])
def test_codes_match_plain_k_means(spark, count):
    rng = random.Random(count)
    rows = [(i, [rng.choice([0.0, rng.gauss(0, 0.3)]) for _ in range(8)]) for i in rng.sample(range(1000), count)]
    rows += [rows[0], (rows[0][0], rows[1][1]), (5000, None), (5001, [None] * 8), (5002, [math.nan] * 8), (5003, [-math.inf] * 8), (5004, [])]
    table = spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, embedding array<float>, code string").repartition(3)
    rows = [(r.vec_id, r.embedding) for r in table.collect()]
    codes, books = vc.compress(table, parts=4, entries=5, rounds=6)
    want, want_books = plain(rows, 4, 5, 6)
    assert sorted((r.vec_id, bytes(r.code), r.error) for r in codes.collect()) == want
    assert books.tolist() == want_books
    assert codes.columns == ["vec_id", "code", "error"]


def test_odd_tables(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<double>")
    codes, books = vc.compress(empty)
    assert codes.count() == 0 and books.size == 0
    nameless = spark.createDataFrame([(None, [1.0] * 8), (None, [1.0] * 8)], empty.schema)
    assert [bytes(r.code) for r in vc.compress(nameless)[0].collect()] == [bytes(8)] * 2
    with pytest.raises(ValueError, match="equal parts"):
        vc.compress(spark.createDataFrame([(1, [1.0] * 7)], empty.schema))
    with pytest.raises(Exception, match="does not lie within"):
        vc.compress(spark.createDataFrame([(1, [1e9] * 8)], empty.schema))
