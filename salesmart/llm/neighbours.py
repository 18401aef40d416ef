"""Nearest neighbours by inner product, through cross-polytope hashing.

Vectors are scaled into the unit ball and completed to unit length, so that the
largest inner product is the smallest angle. A table turns them by random sign
flips and Hadamard transforms; a vector's bucket is the signed axis nearest to
it. A query looks into the buckets of its nearest axes in every table, and
everything found there is ranked by exact inner product.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.common import stored

TABLES = 8
CHUNK = 4096
SAMPLE = 20_000


def turned(vectors: np.ndarray, table: int, seed: int) -> np.ndarray:
    """Three rounds of random signs and a Hadamard transform, padded to a power of two."""
    n, d = vectors.shape
    size = 1 << max(d - 1, 1).bit_length()
    out = np.zeros((n, size))
    out[:, :d] = vectors
    rng = np.random.default_rng([seed, table])
    for _ in range(3):
        out *= rng.choice([-1.0, 1.0], size)
        step = 1
        while step < size:
            pairs = out.reshape(n, -1, 2, step)
            out = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(n, size)
            step *= 2
        out /= np.sqrt(size)
    return out


def axes(vectors: np.ndarray, table: int, seed: int, probes: int) -> np.ndarray:
    """The `probes` signed axes nearest to each vector, nearest first; axis i is i, its opposite i + size."""
    out = turned(vectors, table, seed)
    both = np.concatenate([out, -out], axis=1)
    return np.argsort(-both, axis=1, kind="stable")[:, :probes]


def unit(vectors: np.ndarray, longest: float, query: bool) -> np.ndarray:
    """Queries at unit length; others scaled by the longest and, unless all are as long, completed by one more component."""
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    if longest < 0:  # all vectors are equally long
        return vectors / norms
    if query:
        return np.concatenate([vectors / norms, np.zeros_like(norms)], axis=1)
    return np.concatenate([vectors / longest, np.sqrt(np.maximum(0, 1 - (norms / longest) ** 2))], axis=1)


def probes_needed(sample: np.ndarray, longest: float, k: int, recall: float, seed: int) -> int:
    """Fewest buckets a table at which the sample's own neighbours are found often enough."""
    queries = sample[:: max(1, len(sample) // 100)]
    scores = queries @ sample.T
    best = np.argsort(-scores, axis=1, kind="stable")[:, : k + 1]
    homes = [axes(unit(sample, longest, False), t, seed, 1)[:, 0] for t in range(TABLES)]
    order = [axes(unit(queries, longest, True), t, seed, 1 << 30) for t in range(TABLES)]
    place = np.stack([np.argsort(o, axis=1)[np.arange(len(o))[:, None], h[best]] for o, h in zip(order, homes, strict=True)])
    return int(np.quantile(place.min(axis=0), recall, method="higher")) + 1


def _vectors(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)


def _buckets(batches, longest: float, probes: int, seed: int):
    names = ["id", "vector", "asks", "home", "bucket"]
    for batch in batches:
        if not len(batch):
            continue
        vectors, ids = _vectors(batch.column("vector")), batch.column("id")
        asks = batch.column("asks").to_numpy(zero_copy_only=False)
        for home in (True, False):
            rows = np.arange(len(ids)) if home else np.flatnonzero(asks)
            if not len(rows):
                continue
            count = 1 if home else probes
            for t in range(TABLES):
                found = axes(unit(vectors[rows], longest, not home), t, seed, count)
                take = pa.array(np.repeat(rows, found.shape[1]))
                n, bucket = len(take), pa.array((found + (t << 32)).ravel())
                yield pa.RecordBatch.from_arrays(
                    [ids.take(take), batch.column("vector").take(take), pa.array(np.full(n, not home)), pa.array(np.full(n, home)), bucket], names=names
                )


def _best(table: pa.Table, k: int) -> pa.Table:
    """For each query of a bucket's chunk, its k best vectors there."""
    asks = table.column("asks").to_numpy()
    ids, vectors = table.column("id").to_numpy(), _vectors(table.column("vector"))
    order = np.flatnonzero(~asks)
    order = order[np.argsort(ids[order], kind="stable")]
    found = []
    for q in np.flatnonzero(asks) if len(order) else []:
        # Summed row by row, so that equal vectors have equal scores.
        scores = np.where(ids[order] == ids[q], -np.inf, np.einsum("ij,j->i", vectors[order], vectors[q]))
        best = np.argsort(-scores, kind="stable")[:k]
        best = best[scores[best] > -np.inf]
        found.append((np.full(len(best), ids[q]), ids[order][best], scores[best]))
    columns = [np.concatenate(c) for c in zip(*found, strict=True)] or [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
    return pa.table(dict(zip(("query_id", "vec_id", "score"), columns, strict=True)))


def _chunked(placed: DataFrame) -> DataFrame:
    """Cut the vectors and the queries of full buckets into chunks; each `part` of one meets each part `asked` of the other."""
    # There are 2 * size buckets a table however many vectors.
    sizes = {(r["bucket"], r["home"]): r["count"] for r in placed.groupBy("bucket", "home").count().collect()}

    def parts(home: bool) -> Column:
        counts = [x for (b, h), n in sizes.items() if h == home for x in (F.lit(b), F.lit(-(-n // CHUNK)))]
        return F.coalesce(F.create_map(*counts or [F.lit(0).cast("long"), F.lit(1)])[F.col("bucket")], F.lit(1))

    def dealt(home: bool) -> Column:
        own = F.array(F.pmod(F.xxhash64("id"), parts(home)).cast("int"))
        return F.explode(F.when(F.col("home") == home, own).otherwise(F.sequence(F.lit(0), parts(home) - 1)))

    return placed.withColumn("part", dealt(True)).withColumn("asked", dealt(False))


def _ranked(placed: DataFrame, k: int) -> DataFrame:
    """The k best vectors that each query meets in any bucket."""
    groups = _chunked(placed).groupBy("bucket", "part", "asked")
    found = groups.applyInArrow(lambda part: _best(part, k), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = found.dropDuplicates(["query_id", "vec_id"]).withColumn("rank", F.row_number().over(order))
    return found.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest(
    vectors: DataFrame, asks: Column, k: int = 20, recall: float = 0.95, id_col: str = "vec_id", vector_col: str = "embedding", seed: int = 11
) -> DataFrame:
    """The k nearest other vectors, by largest inner product, of every row for which `asks` holds.

    Returns query_id, rank (from 1), vec_id and score; ties go to the smaller
    id. How many buckets a query looks into is set on a sample of at most 20,000
    vectors so that it finds `recall` of the sample's true neighbours, which lie
    further away than those among all rows. Every vector is indexed. Null, zero
    and non-finite vectors and those with a null id take no part, nor do vectors
    of another length than most. Rows repeated with one id count once. Only
    a table of fewer than k other vectors gives fewer rows.
    """
    vector = F.col(vector_col).cast("array<double>")
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
    rows = vectors.where(F.col(id_col).isNotNull() & sound).select(
        F.col(id_col).cast("long").alias("id"), vector.alias("vector"), F.coalesce(asks, F.lit(False)).alias("asks")
    )
    common = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    rows = rows.where(F.size("vector") == (common["n"] if common else 0)).dropDuplicates(["id"])
    rows = stored(rows, "vectors")
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x))
    count, shortest, longest = rows.agg(F.count("*"), F.min(norm), F.max(norm)).first()
    if count:
        longest = -1.0 if shortest > 0.999 * longest else longest
        picked = rows.orderBy(F.xxhash64("id")).limit(SAMPLE).select("vector").toArrow()
        probes = probes_needed(_vectors(picked.column("vector")), longest, k, recall, seed)
    else:
        longest, probes = -1.0, 1
    schema = "id long, vector array<double>, asks boolean, home boolean, bucket long"
    placed = rows.mapInArrow(partial(_buckets, longest=longest, probes=probes, seed=seed), schema)
    found = stored(_ranked(placed, k), "neighbours")

    # Queries whose buckets held too few vectors are compared with all.
    held = found.groupBy(F.col("query_id").alias("id")).count()
    few = rows.where("asks").join(held, "id", "left").where(F.coalesce("count", F.lit(0)) < min(k, count - 1))
    few = stored(few.select("id", "vector"), "short-of-neighbours")
    if few.isEmpty():
        return found
    every = rows.select("id", "vector", F.lit(False).alias("asks"), F.lit(True).alias("home"), F.lit(0).cast("long").alias("bucket"))
    again = few.select("id", "vector", F.lit(True).alias("asks"), F.lit(False).alias("home"), F.lit(0).cast("long").alias("bucket"))
    again = _ranked(every.union(again), k)
    return found.join(few.select(F.col("id").alias("query_id")), "query_id", "left_anti").union(again)
