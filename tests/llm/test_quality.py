import random

from salesmart.llm import quality


def test_paths_become_rules():
    printed = """Tree 0 (weight 1.0):
    If (feature 0 <= 2.0)
     If (feature 1 <= 5.0)
      Predict: 1.0
     Else (feature 1 > 5.0)
      Predict: 2.0
    Else (feature 0 > 2.0)
     If (feature 0 <= 9.0)
      Predict: 1.0"""
    assert quality.tree_rules(printed, ["a", "b"]) == [
        (("a", "<=", 2.0),),
        (("a", "<=", 2.0), ("b", "<=", 5.0)),
        (("a", "<=", 2.0), ("b", ">", 5.0)),
        (("a", ">", 2.0),),
        (("a", "<=", 9.0), ("a", ">", 2.0)),
    ]


def test_held_out_texts_are_told_apart(spark):
    # Texts made up for this test: prose, and the same words as table cells or shouted.
    rng = random.Random(8)
    rows = []
    for i in range(400):
        words = rng.choices(["tree", "river", "walks", "by", "the", "old", "mill", "and", "Sings"], k=rng.randrange(20, 80))
        text = " ".join(words) + "."
        rows.append((i, text if i % 4 else text.upper() if i % 8 else " | ".join(words), int(i % 4 > 0)))
    rows += [(900, None, None), (901, "", None)]
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows], "doc_id long, text string, capitals string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows if i < 300], "doc_id long, quality int")
    model = quality.fit(docs, labels)
    assert 0 < len(model.rules) < 40
    out = {r.doc_id: r.score for r in quality.score(docs, model).collect()}
    assert len(out) == len(rows) and all(0 <= s <= 1 for s in out.values())
    assert all((out[i] >= 0.5) == bool(y) for i, _, y in rows if 300 <= i < 400)


def test_too_few_labels(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, "c")], "doc_id long, text string")
    none = quality.fit(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert [r.score for r in quality.score(docs, none).collect()] == [0.5, 0.5]
    one_kind = quality.fit(docs, spark.createDataFrame([(1, 1)], "doc_id long, quality int"))
    assert quality.score(docs, one_kind).first().score > 0.9
    assert quality.score(docs.limit(0), none).count() == 0
