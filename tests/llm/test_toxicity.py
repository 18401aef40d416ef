import itertools
import random

import numpy as np

from salesmart.llm import toxicity


def maximal(scores):
    """Maximal segments by their definition: split around the best segment again and again."""
    best = max(
        ((sum(scores[a:b]), a - b, a, b) for a, b in itertools.combinations(range(len(scores) + 1), 2)), default=(0, 0, 0, 0)
    )
    if best[0] <= 0:
        return []
    _, _, a, b = best
    left, right = maximal(scores[:a]), maximal(scores[b:])
    return [*left, (a, b, best[0]), *[(x + b, y + b, s) for x, y, s in right]]


def test_segments_are_those_of_the_definition():
    rng = random.Random(2)
    for _ in range(300):
        scores = [rng.uniform(-1, 0.8) for _ in range(rng.randrange(14))]
        got = toxicity.segments(np.array(scores))
        want = maximal(scores)
        assert [g[:2] for g in got] == [w[:2] for w in want]
        assert np.allclose([g[2] for g in got], [w[2] for w in want])


def test_scattered_segments_take_linear_time():
    # Walking back over all earlier segments would take hours here.
    scores = np.tile([1.0, -1.5], 200_000)
    assert len(toxicity.segments(scores)) == 200_000


def test_held_out_texts_are_told_apart(spark):
    # The insults are made up for this test.
    rng = random.Random(4)
    plain = [f"{a}{b}" for a in ("ka", "lo", "mi", "ne", "pu") for b in ("ral", "tes", "vin", "dor", "ganu")]
    rude = [f"grubno{x}" for x in ("k", "rt", "sil", "va", "wem", "zo")]
    rows = []
    for i in range(400):
        words = rng.choices(plain, k=rng.randrange(20, 200))
        if i % 4 == 0:
            for w in rng.choices(rude[:3] if i < 300 else rude[3:], k=4):
                words.insert(rng.randrange(len(words)), w)
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    rows += [(500, None, None), (501, "", 5)]
    docs = spark.createDataFrame([(i, t, 1.0) for i, t, _ in rows], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows if i < 300 or i >= 500], "doc_id long, toxic int")
    model = toxicity.fit(docs, labels)
    out = {r.doc_id: r for r in toxicity.score(docs, model).collect()}
    assert len(out) == len(rows)
    assert all((out[i].score >= 0.7) == bool(y) for i, _, y in rows if 300 <= i < 400)
    assert all(out[i].passages for i in range(300, 400, 4)) and out[500].score < 0.2 and not out[501].passages


def test_without_labels_nothing_is_toxic(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    model = toxicity.fit(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert toxicity.score(docs, model).first().score < 0.5
    assert toxicity.score(docs.limit(0), model).count() == 0


def test_words_that_only_toxic_texts_have_are_learned(spark):
    # The insults are made up for this test.
    rude = ["grubnok", "wemzil", "tarvosh"]
    texts = [f"quiet words about number{i % 50} and more of them" + f" {rude[i % 3]}" * (i < 30) for i in range(600)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = toxicity.fit(docs, docs.selectExpr("doc_id", "int(doc_id < 30) as toxic"), prior=10.0)
    assert all(model.word_score(w) >= toxicity.STRONG for w in rude)
    assert model.word_score("quiet") < 0 and model.word_score("number7") < 0


def test_insults_count_again_in_a_later_passage():
    # The insults are made up for this test.
    rude = ["grubnok", "wemzil", "tarvosh"]
    model = toxicity.Model({w: (4.0, 5.0) for w in rude})
    gap = ["calm"] * 300
    words = [w for r in rude for w in (r, *gap)] + rude
    found = model.passages(" ".join(words))[1]
    assert found[-1][:2] == (len(words) - 3, len(words)) and found[-1][2] > 11
    assert max(s for _, _, s in model.passages("grubnok " * 50 + "calm grubnok " * 50)[1]) <= 4.0 + 1e-9
