import random
import re

import numpy as np
import pyarrow as pa

from salesmart.llm import periodic_runs as pr


def brute(words, least=1):
    """Every (start, end, period), tried period by period."""
    found = {}
    for p in range(1, len(words) // 4 + 1):
        a = 0
        while a + p < len(words):
            b = a
            while b + p < len(words) and words[b] == words[b + p]:
                b += 1
            if b - a >= 3 * p and b + p - a >= least:
                found.setdefault((a, b + p), p)
            a = b + 1
    return sorted((a, b, p) for (a, b), p in found.items())


def samples():
    rng = random.Random(4)
    for size in (2, 3, 50):
        for _ in range(250):
            words = []
            while len(words) < rng.randrange(1, 400):
                turn = [rng.randrange(size) for _ in range(rng.choice([1, 2, 3, 4, 5, 7, 8, 9, 16, 31]))]
                if rng.random() < 0.4:  # a turn that repeats within itself
                    turn = turn * rng.randrange(2, 7) + [99]
                words += (turn * rng.randrange(1, 9))[rng.randrange(3) :]
                if rng.random() < 0.3:
                    words[rng.randrange(len(words)) if words else 0 :][:1] = [7]
            yield words
    yield from ([], [1], [1] * 1000, [1, 2] * 500, [*range(64)] * 5, [*range(65)] * 4, [*range(66)] * 3)


def test_runs_match_brute_force():
    for words in samples():
        assert sorted(map(tuple, pr.runs_of(np.array(words, np.int64)).tolist())) == brute(words), words


def test_selection_is_sparse_and_the_same_for_equal_contexts():
    rng = np.random.default_rng(1)
    words = rng.integers(0, 1000, 20_000)
    words[12_000:13_000] = words[3000:4000]
    hashes = pr.joined_hashes(words.astype(np.uint64), np.uint64(0))
    for scale in (1, 2, 4, 8):
        longer = pr.joined_hashes(hashes[:-scale], hashes[scale:])
        hashes = longer
    at = pr.selected(hashes, 16, np.zeros((0, 3), np.int64))
    assert len(at) < 4 * len(words) / 16 and np.diff(at).max() <= 16
    inner = at[(at >= 3000) & (at < 4000 - 32)]
    assert (inner + 9000 == at[(at >= 12_000) & (at < 13_000 - 32)]).all()


def collapsed(words, runs):
    gone = {i for a, b, p in runs for i in range(a + p, b)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def test_searching_texts_together_changes_nothing(monkeypatch):
    texts = ["a a a a a a", "a a a", "a b " * 9, "", "b a " * 9, "a"] * 20
    batch = pa.RecordBatch.from_arrays([pa.array(range(len(texts))), pa.array(texts)], names=["_id", "_text"])
    together = next(pr._found(iter([batch]), 6))
    monkeypatch.setattr(pr, "TOGETHER", 5)
    assert next(pr._found(iter([batch]), 6)) == together


def test_documents_match_brute_force(spark):
    rng = random.Random(8)
    texts = [None, "", " \t\n", "One", "a a a a a", "a a a a a a", "É é É é É é É é", "x y x y", "go " * 3000]
    for _ in range(60):
        texts.append(" ".join(" ".join(rng.choices("abcd", k=rng.randrange(1, 7))) + " " + "b c " * rng.randrange(9) for _ in range(4)))
    rows = [*enumerate(texts), (None, "z z z z z z z"), (3, "One")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, runs string")
    want = []
    for i, text in rows:
        words = [w for w in re.split("[ \t-\r]+", text or "") if w]
        runs = brute(words, 6)
        want.append((i, len(words), [(a, b - a, p) for a, b, p in sorted(runs, key=lambda r: (r[0], r[2]))], collapsed(words, runs)))
    got = [(r.doc_id, r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in pr.periodic_runs(docs).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert pr.periodic_runs(docs.limit(0)).count() == 0
