import random

import numpy as np
import pytest

from salesmart.llm import minhash


def test_sketches_agree_as_often_as_sets_do():
    rng = np.random.default_rng(3)
    for union, shared in ((1, 1), (5, 4), (40, 32), (1000, 800), (3000, 900)):
        agree = []
        for _ in range(30):
            items = rng.integers(0, 2**63, union).astype(np.uint64)
            a, b = minhash.sketches([items[: (union + shared) // 2], items[(union - shared) // 2 :]])
            assert (a != minhash.EMPTY).all() and (b != minhash.EMPTY).all()
            agree.append((a == b).mean())
        assert abs(np.mean(agree) - shared / union) < 0.03
    assert minhash.sketches([np.zeros(0, np.uint64)]).tolist() == [[int(minhash.EMPTY)] * minhash.SIZE]


def grams(text, k):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    return {tuple(words[i : i + k]) for i in range(max(1, len(words) - k + 1))} if words else set()


def brute(rows, k, similar):
    sets = [grams(t, k) for _, t in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= similar * len(a | b) and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    least = {g: min((rows[i][0] for i in range(len(rows)) if group[i] == g and rows[i][0] is not None), default=None) for g in group}
    return sorted(((rows[i][0], len(sets[i]), least[group[i]], rows[i][0] == least[group[i]]) for i in range(len(rows))), key=str)


@pytest.mark.parametrize("k, similar, crowd", [(2, 80, 64), (5, 80, 64), (2, 80, 3), (3, 60, 3)])
def test_groups_match_brute_force(spark, k, similar, crowd, monkeypatch):
    monkeypatch.setattr(minhash, "CROWD", crowd)
    monkeypatch.setattr(minhash, "CHUNK", 4 * crowd)
    rng = random.Random(k)
    words = [f"W{i}" for i in range(60)]
    rows = [(1000, None), (1001, ""), (1002, " \t\n"), (1003, "One"), (1004, "one"), (1005, "É é"), (None, "one"), (None, None), (None, "left alone here")]
    for d in range(15):
        base = rng.choices(words, k=rng.choice([4, 12, 60, 200]))
        for c in range(12):
            text = list(base)
            for _ in range(rng.randrange(1 + len(base) // 12)):
                text[rng.randrange(len(text))] = rng.choice(words)
            rows.append((d * 20 + c, " ".join(text)))
    rows += [rows[20], (rows[20][0], "another text of a repeated id")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, component_id string").repartition(4)
    got = minhash.near_duplicates(docs, shingle=k, similar=similar)
    assert sorted(map(tuple, got.collect()), key=str) == brute(rows, k, similar)


def test_groups_of_nothing(spark):
    assert minhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
