"""Remove passages that repeat word for word, found from difference-cover anchors.

Two equal windows may start anywhere in their documents. Positions whose
remainder by the period lies in a difference cover still line up: some shift
below the period brings both starts onto cover positions. So a fraction of all
positions, hashed over a shorter anchor, finds every candidate; only windows
around repeated anchors are then hashed at full length.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.common import bit_table, by_filter, filter_bits, slot_of, stored, text_of

#: Perfect difference sets: every remainder is a difference of two members.
COVERS = {3: (0, 1), 7: (0, 1, 3), 13: (0, 1, 3, 9), 21: (0, 1, 4, 14, 16), 31: (0, 1, 3, 8, 12, 18)}
BASE = 0x9E3779B97F4A7C15
ROWS = "key long, doc long, pos long"


def words_of(text: str) -> list[bytes]:
    """Runs of characters other than ASCII white space."""
    return text.encode("utf-8", "surrogatepass").split()


def window_hashes(words: list[bytes], length: int) -> np.ndarray:
    """A 64-bit hash of every run of `length` consecutive words, rolling over word hashes."""
    n = len(words)
    if n < length:
        return np.zeros(0, np.uint64)
    powers, back = (np.full(n + 1, b, np.uint64) for b in (BASE, pow(BASE, -1, 1 << 64)))
    powers[0] = back[0] = 1
    powers, back = np.cumprod(powers), np.cumprod(back)
    each = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, n)
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(each * powers[:n], dtype=np.uint64)])
    mixed = (total[length:] - total[:-length]) * back[: n - length + 1]
    return (mixed ^ mixed >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)


def period_for(window: int) -> int:
    """The longest period that leaves anchors of at least a third of the window."""
    return max((p for p in COVERS if window - p + 1 >= max(1, window / 3)), default=1)


def cover_positions(n: int, period: int) -> np.ndarray:
    return np.flatnonzero(np.isin(np.arange(n) % period, COVERS.get(period, (0,))))


def _anchors(row: dict, window: int) -> tuple[np.ndarray, np.ndarray]:
    period = period_for(window)
    hashes = window_hashes(words_of(row["_text"]), window - period + 1)
    at = cover_positions(len(hashes), period)
    return hashes[at], at


def _candidates(row: dict, window: int) -> tuple[np.ndarray, np.ndarray]:
    hashes = window_hashes(words_of(row["_text"]), window)
    near = np.zeros(len(hashes) + 1, np.int64)
    anchors = np.array(row["at"], dtype=np.int64)
    np.add.at(near, np.minimum(np.maximum(anchors - period_for(window) + 1, 0), len(hashes)), 1)
    np.add.at(near, np.minimum(anchors + 1, len(hashes)), -1)
    at = np.flatnonzero(np.cumsum(near)[:-1] > 0)
    return hashes[at], at


def _questions(batches: Iterator[pa.RecordBatch], find: Callable, window: int) -> Iterator[pa.RecordBatch]:
    """Hashes with their places. What repeats within a batch is known already.

    Such places travel under a key of their own, with the position written as
    -1 - pos, and a single row without a place tells other tasks of the hash.
    So even a passage that most documents share reaches no task more than once
    for each batch.
    """
    for batch in (b.slice(i, 1000) for b in batches for i in range(0, len(b), 1000)):
        found = [(row["_id"], *find(row, window)) for row in batch.to_pylist()]
        keys = np.concatenate([k for _, k, _ in found] or [np.zeros(0, np.uint64)]).view(np.int64)
        docs = np.repeat(np.array([d for d, _, _ in found], np.int64), [len(k) for _, k, _ in found])
        at = np.concatenate([a for _, _, a in found] or [np.zeros(0, np.int64)]).astype(np.int64)
        unique, which, counts = np.unique(keys, return_inverse=True, return_counts=True)
        sure = counts[which] > 1
        spread = np.where(sure, docs * 1_000_003 + at, keys)
        witness = unique[counts > 1]
        none = pa.nulls(len(witness), pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(spread), pa.array(docs), pa.array(np.where(sure, -1 - at, at))], names=["key", "doc", "pos"])
        yield pa.RecordBatch.from_arrays([pa.array(witness), none, none], names=["key", "doc", "pos"])


def _answers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc, pos) of hashes that came more than once, from rows sorted by key; the last row waits for the next batch."""
    held: list[pa.RecordBatch] = []
    last_key, last_open = None, None
    for batch in batches:
        key = batch.column(0).to_numpy()
        place = batch.column(1).is_valid().to_numpy(zero_copy_only=False)
        doc = batch.column(1).fill_null(0).to_numpy()
        pos = batch.column(2).fill_null(0).to_numpy()
        sure = place & (pos < 0)
        asked = np.flatnonzero(~sure)
        k = key[asked]
        same = k[1:] == k[:-1]
        again = np.concatenate([[False], same]) | np.concatenate([same, [False]]) if len(k) else np.zeros(0, bool)
        if len(k) and last_key == k[0]:
            again[0] = True
            if last_open:
                held.append(pa.RecordBatch.from_arrays([pa.array([x], pa.int64()) for x in last_open], names=["doc", "pos"]))
        take = np.zeros(len(key), bool)
        take[asked[again]] = True
        take = (take & place) | sure
        if len(k):
            end = asked[-1]
            last_key, last_open = k[-1], (doc[end], pos[end]) if place[end] and not again[-1] else None
        yield from held
        held.clear()
        yield pa.RecordBatch.from_arrays([pa.array(doc[take]), pa.array(np.where(pos < 0, -1 - pos, pos)[take])], names=["doc", "pos"])


def _repeated(docs: DataFrame, find: Callable, window: int, purpose: str) -> DataFrame:
    """(_id, at): the places in each document whose hash also occurs elsewhere."""
    rows = docs.mapInArrow(partial(_questions, find=find, window=window), ROWS)
    rows = rows.repartition("key").sortWithinPartitions("key").mapInArrow(_answers, "doc long, pos long")
    return stored(rows.groupBy(F.col("doc").alias("_id")).agg(F.collect_list(F.col("pos").cast("int")).alias("at")), purpose)


def _with_places(docs: DataFrame, places: DataFrame, how: str) -> DataFrame:
    """Documents joined to their places; only those that may have some are shuffled."""
    slot = slot_of(F.xxhash64("_id"), filter_bits(places.count()))
    table = bit_table(places.select(slot.alias("slot")))
    found = by_filter(docs, table, slot).join(places, "_id", how)
    if how == "inner":
        return found
    return found.unionByName(by_filter(docs, table, slot, keep=False).withColumn("at", F.lit(None).cast("array<int>")))


def _cut(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        total, removed, kept = [], [], []
        for text, at in zip(batch.column("_text"), batch.column("at"), strict=True):
            words = words_of(text.as_py())
            edge = np.zeros(len(words) + window + 1, np.int64)
            starts = np.array(at.as_py() or [], dtype=np.int64)
            np.add.at(edge, starts, 1)
            np.add.at(edge, starts + window, -1)
            stay = np.cumsum(edge)[: len(words)] == 0
            total.append(len(words))
            removed.append(int(len(words) - stay.sum()))
            kept.append(b" ".join(w for w, s in zip(words, stay, strict=True) if s))
        columns = [pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())]
        yield pa.RecordBatch.from_arrays([batch.column("_id"), *columns], names=["_id", "n_words", "n_removed", "kept"])


def remove_repeats(docs: DataFrame, window: int = 35, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Drop every word covered by a run of `window` words that also starts anywhere else.

    All copies of a passage go, the first one too. Returns one row per input
    row: the id, n_words, n_removed and kept, the remaining words joined by a
    space. Null and empty texts have no words. Ids should be unique; rows with
    equal ids are taken as copies of one another. Rows with a null id keep all
    their words. Other columns are ignored.
    """
    source = docs.select(F.col(id_col).cast("long").alias("_id"), text_of(text_col).alias("_text"))
    named = source.where("_id is not null")
    anchors = _repeated(named, _anchors, window, "repeated-anchors")
    windows = _repeated(_with_places(named, anchors, "inner"), _candidates, window, "repeated-windows")
    cut = _with_places(source, windows, "left").select("_id", "_text", "at")
    return cut.mapInArrow(partial(_cut, window=window), "_id long, n_words long, n_removed long, kept string").withColumnRenamed("_id", id_col)
