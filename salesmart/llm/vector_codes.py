"""Compress vectors to short codes with codebooks fitted by ball k-means.

Vectors are cut into parts; each part is written as the number of its nearest
codebook entry. The parts that start from one entry form a ball around it. An
entry further from the centre than twice the ball's radius can be nearest to
none of them, a part closer to the centre than half the way to the next entry is
in the stable core and keeps its entry, and a part in the ring behind it is
compared only with the entries whose half-way points it has passed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.common import stored

#: Components scaled to integers stay below this, so that squared distances are exact in 64 bits.
MOST = 1 << 26


def squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    gap = a - b
    return np.einsum("...i,...i->...", gap, gap)


def nearest_entries(parts: np.ndarray, entries: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each part and the squared distance to it; ties go to the lower number.

    `start` names any entry for each part: the nearer it is, the less is compared.
    """
    best, distance = start.copy(), squared(parts, entries[start])
    between = squared(entries[:, None], entries[None])
    for centre in np.unique(start):
        ball = np.flatnonzero(start == centre)
        reach = 4 * distance[ball]  # twice as far, squared
        others = np.argsort(between[centre], kind="stable")
        others = others[(others != centre) & (between[centre][others] <= reach.max())]
        passed = np.searchsorted(between[centre][others], reach, side="right")
        for nth, entry in enumerate(others):
            ring = ball[passed > nth]
            found = squared(parts[ring], entries[entry])
            nearer = (found < distance[ring]) | ((found == distance[ring]) & (entry < best[ring]))
            best[ring[nearer]], distance[ring[nearer]] = entry, found[nearer]
    return best, distance


def _coded(batch: pa.RecordBatch, books: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Parts, nearest entries and squared distances of a batch: one row for each vector, one column for each part."""
    parts = batch.column("cells").flatten().to_numpy().astype(np.int64).reshape(len(batch), len(books), -1)
    start = np.frombuffer(b"".join(batch.column("code").to_pylist()), np.uint8).reshape(len(batch), -1).astype(np.int64)
    found = [nearest_entries(parts[:, i], book, start[:, i]) for i, book in enumerate(books)]
    return parts, *(np.stack(x, axis=1) for x in zip(*found, strict=True))


def _sums(batches: Iterator[pa.RecordBatch], books: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Number and componentwise total of the parts nearest to each entry, added up over all batches of a task."""
    count, total = np.zeros(books.shape[:2], np.int64), np.zeros(books.shape, np.int64)
    for batch in batches:
        if len(batch):
            parts, best, _ = _coded(batch, books)
            for i in range(len(books)):
                count[i] += np.bincount(best[:, i], minlength=books.shape[1])
                np.add.at(total[i], best[:, i], parts[:, i])
    book, entry, at = (x.ravel() for x in np.indices(books.shape))
    columns = [book * books.shape[1] + entry, at, count[book, entry], total.ravel()]
    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["entry", "at", "count", "total"])


def _with_codes(batches: Iterator[pa.RecordBatch], books: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if len(batch):
            _, best, distance = _coded(batch, books)
            code = pa.array([row.tobytes() for row in best.astype(np.uint8)], pa.binary())
            columns = {**dict(zip(batch.schema.names, batch.columns, strict=True)), "code": code, "error": pa.array(distance.sum(axis=1))}
            yield pa.RecordBatch.from_pydict(columns)


def fitted(cells: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks after one round: every entry moves to the rounded-down mean of its parts, if it has any."""
    sums = cells.select("cells", "code").mapInArrow(partial(_sums, books=books), "entry long, at long, count long, total long")
    sums = sums.groupBy("entry", "at").agg(F.sum("count").alias("count"), F.sum("total").alias("total")).where("count > 0")
    moved = books.copy().reshape(-1, books.shape[2])
    for r in sums.collect():  # one row for each number in the codebooks
        moved[r["entry"], r["at"]] = r["total"] // r["count"]
    return moved.reshape(books.shape)


def compress(
    vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096,
    id_col: str = "vec_id", vector_col: str = "embedding",
) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks (part, entry, component).

    Components are multiplied by `scale` and rounded down. Each part's codebook
    starts from that part of the vectors with the smallest ids (ties: smaller
    vector) and is fitted on all vectors in `rounds` rounds. The codes are the
    table's columns with, in place of the vector, code (one byte for each part)
    and error, the sum of squared distances to the entries; existing columns of
    those names are replaced. Vectors that are null or hold null or non-finite components are
    left out, as are those of another length than most. Repeated rows count
    each; null ids come after all others. A table of fewer vectors than entries
    gets that many entries, an empty one none. Components of 2**26 or more after
    scaling and lengths that `parts` does not divide raise an error.
    """
    if not 0 < entries <= 256:
        raise ValueError("a code has one byte for each part, so there can be 1 to 256 entries")
    vector = F.col(vector_col).cast("array<double>")
    sound = vector.isNotNull() & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    too_large = F.raise_error(F.lit(f"a component times {scale} does not lie within {MOST}")).cast("int")
    cells = F.transform(vector, lambda x: F.when(F.abs(x * scale) < MOST, F.floor(x * scale).cast("int")).otherwise(too_large))
    others = [c for c in vectors.columns if c not in (vector_col, "code", "error")]
    rest = [F.col(c).alias(f"_c{i}") for i, c in enumerate(others)]
    rows = vectors.where(sound & (F.size(vector) > 0)).select(*rest, cells.alias("cells"))
    common = rows.groupBy(F.size("cells").alias("n")).count().orderBy(F.desc("count"), "n").first()
    size = common["n"] if common else parts
    if size % parts:
        raise ValueError(f"vectors of {size} components can't be cut into {parts} equal parts")
    rows = rows.where(F.size("cells") == size)
    key = f"_c{others.index(id_col)}"
    first = rows.orderBy(F.asc_nulls_last(key), "cells").limit(entries).select("cells").collect()
    books = np.array([r["cells"] for r in first], np.int64).reshape(len(first), parts, size // parts).transpose(1, 0, 2)

    # Entries move little after the first assignment, so it stays a near start for every round and is written once.
    rows = rows.withColumn("code", F.lit(bytes(parts))).withColumn("error", F.lit(0).cast("long"))
    coded = stored(rows.mapInArrow(partial(_with_codes, books=books), rows.schema), "first-codes")
    for _ in range(rounds if len(first) else 0):
        books = fitted(coded, books)
    coded = coded.mapInArrow(partial(_with_codes, books=books), coded.schema)
    return coded.select(*[F.col(f"_c{i}").alias(c) for i, c in enumerate(others)], "code", "error"), books
