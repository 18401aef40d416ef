import random

import numpy as np
import pytest

from salesmart.llm import exact_dedup, simhash


def test_bit_planes_find_what_pairwise_counting_finds():
    rng = random.Random(5)
    base = [rng.getrandbits(64) for _ in range(20)]
    prints = [b ^ sum(1 << rng.randrange(64) for _ in range(rng.randrange(4))) for b in base for _ in range(15)]
    prints = np.array([p & (2**64 - 1) for p in prints], dtype=np.uint64)
    ends = np.repeat([70, 71, 300], [70, 1, 229])
    for radius in (0, 2, 3, 5):
        got = {(i, int(j)) for i, near in simhash.close_pairs(prints, ends, radius) for j in near}
        want = {
            (i, j)
            for i in range(300)
            for j in range(i + 1, ends[i])
            if (int(prints[i]) ^ int(prints[j])).bit_count() <= radius
        }
        assert got == want


def brute(rows, radius):
    prints = [simhash.fingerprint(t or "") for _, t in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= radius and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    return sorted(
        (rows[i][0], f"{prints[i]:016x}", min(rows[k][0] for k in range(len(rows)) if group[k] == group[i]))
        for i in range(len(rows))
    )


@pytest.mark.parametrize("radius", [2, 9])
def test_near_duplicates_match_brute_force(spark, radius, monkeypatch):
    monkeypatch.setattr(simhash, "CHUNK", 8)
    rng = random.Random(1)
    words = [f"w{i}" for i in range(400)]
    rows = [(1000, None), (1001, ""), (1002, " \t\n"), (1003, "One"), (1004, "one"), (1005, "É é")]
    for d in range(20):
        text = rng.choices(words, k=300)
        for c in range(6):
            text[rng.randrange(300)] = rng.choice(words)
            rows.append((d * 10 + c, " ".join(text)))
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, component_id string")
    got = simhash.near_duplicates(docs, radius=radius)
    assert sorted(map(tuple, got.collect())) == brute(rows, radius)


def test_near_duplicates_of_nothing(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicates(empty).count() == 0


def test_equal_texts_keep_the_largest_id(spark):
    rows = [(1, "Ab É"), (2, "aB É"), (3, "ab é"), (4, None), (5, ""), (6, "solo"), (7, "twice"), (7, "twice")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, keep_id string")
    got = {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_dedup.equal_texts(docs).collect()}
    assert got == {
        (1, 2, 2, False), (2, 2, 2, True), (3, 3, 1, True), (4, 5, 2, False),
        (5, 5, 2, True), (6, 6, 1, True), (7, 7, 2, True),
    }
    assert exact_dedup.equal_texts(docs).count() == len(rows)
    assert exact_dedup.equal_texts(docs.limit(0)).count() == 0


def test_a_crowded_filter_changes_no_group(spark):
    docs = spark.range(3000).selectExpr("id as doc_id", "concat('t', id % 2500) as text")
    small = exact_dedup.equal_texts(docs, most_bits=64)
    assert sorted(small.collect()) == sorted(exact_dedup.equal_texts(docs).collect())
    assert small.where("kept").count() == 2500
