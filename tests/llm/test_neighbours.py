import numpy as np
import pytest
from pyspark.sql import functions as F

from salesmart.llm import neighbours


def exact(rows, k):
    out = {}
    for q, x in rows.items():
        if q % 20 == 0:
            scores = sorted((-float(np.einsum("ij,j->i", np.array([y]), x)[0]), i) for i, y in rows.items() if i != q)
            out[q] = [(i, -s) for s, i in scores[:k]]
    return out


@pytest.mark.parametrize("scaled", [False, True])
def test_neighbours_match_brute_force(spark, scaled, monkeypatch):
    monkeypatch.setattr(neighbours, "CHUNK", 50)
    rng = np.random.default_rng(2)
    x = rng.normal(size=(1200, 16))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    x[700:900] = x[700]
    if scaled:
        x *= rng.uniform(0.2, 3, size=(1200, 1))
    rows = dict(enumerate(x))
    odd = [(2000, None), (2020, [0.0] * 16), (2040, [float("nan")] * 16), (2060, [None] * 16), (2080, [1.0]), (None, [1.0] * 16)]
    table = [(i, v.tolist(), 1) for i, v in rows.items()] + [(i, v, 1) for i, v in odd] + [(7, x[7].tolist(), 1)]
    frame = spark.createDataFrame(table, "vec_id long, embedding array<double>, rank int")
    found = {}
    for r in neighbours.nearest(frame, F.col("vec_id") % 20 == 0, k=20).collect():
        found.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    want = exact(rows, 20)
    assert found.keys() == want.keys() and all(sorted(f) == list(range(1, 21)) for f in found.values())
    hits = [len({i for i, _ in found[q].values()} & {i for i, _ in want[q]}) / 20 for q in want]
    assert np.mean(hits) >= 0.9
    assert all(abs(s - rows[q] @ rows[i]) < 1e-9 for q, f in found.items() for i, s in f.values())
    assert neighbours.nearest(frame.limit(0), F.lit(True)).count() == 0


def test_queries_of_a_full_bucket_are_cut_too(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "CHUNK", 50)
    placed = spark.range(1000).selectExpr("id", "array(1D) as vector", "id >= 500 as asks", "id < 500 as home", "7L as bucket")
    chunked = neighbours._chunked(placed)
    assert max(r["count"] for r in chunked.groupBy("bucket", "part", "asked").count().collect()) < 200
    pairs = chunked.where("home").alias("a").join(chunked.where("not home").alias("b"), ["bucket", "part", "asked"])
    assert pairs.count() == pairs.select("a.id", "b.id").distinct().count() == 500 * 500


def test_small_tables_give_all_their_vectors(spark):
    x = np.random.default_rng(5).normal(size=(30, 16))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    for n in (1, 12, 30):
        found = neighbours.nearest(table.where(F.col("vec_id") < n), F.lit(True), k=20).collect()
        assert len({(r.query_id, r.vec_id) for r in found}) == len(found) == n * min(20, n - 1)
