import random
from collections import Counter

import pytest

from salesmart.llm import substring_dedup as sd


def test_covers_hold_every_difference():
    for period, cover in sd.COVERS.items():
        assert {(a - b) % period for a in cover for b in cover} == set(range(period))


def brute(texts, window):
    words = {i: (t or "").split() for i, t in texts}
    seen = Counter(tuple(w[p : p + window]) for w in words.values() for p in range(len(w) - window + 1))
    out = {}
    for i, w in words.items():
        gone = {q for p in range(len(w) - window + 1) if seen[tuple(w[p : p + window])] > 1 for q in range(p, p + window)}
        out[i] = (len(w), len(gone), " ".join(x for q, x in enumerate(w) if q not in gone))
    return out


@pytest.mark.parametrize("window", [2, 10, 35])
def test_removed_words_match_brute_force(spark, window):
    rng = random.Random(window)
    vocabulary = [f"w{i}" for i in range(3000)] + ["é"]
    passages = [rng.choices(vocabulary, k=n) for n in (window - 1, window, window + 1, 3 * window, 90)]
    texts = [(0, None), (1, ""), (2, "one"), (3, "a " * 200)]
    for i in range(4, 120):
        parts = [rng.choices(vocabulary, k=rng.randrange(60)) for _ in range(2)]
        texts.append((i, " ".join([*parts[0], *rng.choice(passages), *parts[1]])))
    texts += [(200, texts[9][1]), (201, texts[9][1])]
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts], "doc_id long, text string, kept string").repartition(7)
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in sd.remove_repeats(docs, window).collect()}
    assert got == brute(texts, window)


def test_rows_without_id_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a b c a b c"), (1, "a b c")], "doc_id long, text string")
    assert {r.doc_id: r.n_removed for r in sd.remove_repeats(docs, 3).collect()} == {None: 0, 1: 0}
    assert sd.remove_repeats(docs.limit(0)).count() == 0
