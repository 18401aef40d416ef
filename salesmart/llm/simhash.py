"""Near-duplicate texts by SimHash fingerprints, compared as vertical bit planes.

Equal fingerprints are merged first. Two different fingerprints within the
radius r agree on at least two of r + 2 blocks of bits, so only fingerprints
that share the values of two blocks meet. Their distances are counted for 64
partners at a time: bit plane by bit plane, with carry-save counters.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.common import stored, text_of, without
from salesmart.llm.links import components

SEED = 42
CHUNK = 4096
ONES = np.uint64(0xFFFFFFFFFFFFFFFF)


def fingerprint(text: str, shingle: int = 3) -> int:
    """64-bit SimHash: a bit is set if it is set in over half of the shingle hashes.

    Words are runs of characters other than ASCII white space, after
    lower-casing A-Z. A text with fewer words than a shingle has one shingle,
    all its words; a text without words has fingerprint 0.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    count = max(1, len(words) - shingle + 1)
    totals = np.zeros(64, np.int64)
    for at in range(0, count, 1 << 16):
        part = words[at : at + (1 << 16) + shingle - 1]
        grams = zip(*(part[i:] for i in range(shingle)), strict=False) if len(words) >= shingle else [words]
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(g), SEED) for g in grams], dtype=">u8")
        totals += np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int("".join("1" if x else "0" for x in totals * 2 > count), 2)


def _fingerprints(batches: Iterator[pa.RecordBatch], shingle: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = np.array([fingerprint(x.as_py(), shingle) for x in batch.column(1)], dtype=np.uint64)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], names=["_id", "print"])


def close_pairs(prints: np.ndarray, ends: np.ndarray, radius: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each row, the later rows of its group within `radius` differing bits.

    `prints` are unsigned 64-bit fingerprints sorted by group; ends[i] is where
    the group of row i ends. 64 rows at a time meet all lanes up to the end of
    the last row's group; lanes whose counters have all overflowed are left out
    after every few planes.
    """
    n = len(prints)
    lanes = np.zeros(-(-n // 64) * 64, np.uint64)
    lanes[:n] = prints
    bits = np.unpackbits(lanes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    planes = np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view("<u8")
    digits = (radius + 1).bit_length()
    start = (1 << digits) - radius - 1
    for low in range(0, n, 64):
        rows = np.arange(low, min(low + 64, n))
        rows = rows[ends[rows] > rows + 1]
        if not len(rows):
            continue
        words = np.arange(low // 64, -(-int(ends[rows[-1]]) // 64))
        lane = np.arange(words[0] * 64, (words[-1] + 1) * 64)
        there = (lane > rows[:, None]) & (lane < ends[rows][:, None])
        out = ~np.packbits(there, axis=1, bitorder="little").view("<u8")
        counters = [np.full_like(out, ONES if start >> d & 1 else 0) for d in range(digits)]
        for k in range(64):
            carry = planes[k, words] ^ np.where(prints[rows] >> np.uint64(k) & np.uint64(1), ONES, np.uint64(0))[:, None]
            for d in range(digits):
                counters[d], carry = counters[d] ^ carry, counters[d] & carry
            out |= carry
            if k % 8 == 7:
                alive = (out != ONES).any(axis=0)
                if not alive.all():
                    words, out = words[alive], out[:, alive]
                    counters = [c[:, alive] for c in counters]
                    if not len(words):
                        break
        if len(words):
            near = np.unpackbits(np.ascontiguousarray(~out).view(np.uint8), axis=1, bitorder="little").astype(bool)
            lane = (words[:, None] * 64 + np.arange(64)).ravel()
            for i in np.flatnonzero(near.any(axis=1)):
                yield int(rows[i]), lane[near[i]]


def forest(prints: np.ndarray, ends: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links that join every group's close rows into the same components as all close pairs would."""
    label = np.arange(len(prints))
    links = []
    for i, near in close_pairs(prints, ends, radius):
        for other in np.unique(label[near]):
            if other != label[i]:
                links.append((i, int(other)))
                part = label[: ends[i]]
                part[part == other] = label[i]
    return links


def _links(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Links within groups that arrive sorted; a group may run over several batches."""

    def found(groups: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        edge = np.flatnonzero((groups[1:] != groups[:-1]).any(axis=1)) + 1
        bounds = np.concatenate([[0], edge, [len(groups)]])
        pairs = forest(prints, np.repeat(bounds[1:], np.diff(bounds)), radius)
        ends = np.array(pairs, dtype=np.int64).reshape(-1, 2)
        prints = prints.view(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(prints[ends[:, k]]) for k in (0, 1)], names=["a", "b"])

    groups, prints = np.zeros((0, 4), np.int64), np.zeros(0, np.uint64)
    for batch in batches:
        columns = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
        groups = np.concatenate([groups, np.stack(columns[:4], axis=1).astype(np.int64)])
        prints = np.concatenate([prints, columns[4].astype(np.int64).view(np.uint64)])
        full = len(groups) - int((groups == groups[-1:]).all(axis=1)[::-1].cumprod().sum()) if len(groups) else 0
        if full:
            yield found(groups[:full], prints[:full])
            groups, prints = groups[full:], prints[full:]
    if len(groups):
        yield found(groups, prints)


def close_prints(prints: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) that connect all fingerprints of column `print` (each value once) within the radius.

    A group of fingerprints that share two blocks is cut into chunks of about
    CHUNK, and every pair of chunks is compared in a group of its own, so a
    crowded group spreads over many tasks and still loses no link.
    """
    blocks = radius + 2
    edges = [64 * i // blocks for i in range(blocks + 1)]
    masks = [((1 << edges[i + 1]) - 1) ^ ((1 << edges[i]) - 1) for i in range(blocks)]
    tables = [np.uint64(masks[i] | masks[j]).astype(np.int64) for i, j in combinations(range(blocks), 2)]
    keys = F.array(*[
        F.struct(F.lit(t).alias("table"), F.col("print").bitwiseAND(F.lit(int(m)).cast("long")).alias("key"))
        for t, m in enumerate(tables)
    ])
    rows = prints.select("print", F.explode(keys).alias("k")).select("k.table", "k.key", "print")
    crowds = rows.groupBy("table", "key").count().where("count > 1")
    rows = rows.join(crowds, ["table", "key"]).withColumn("chunks", F.ceil(F.col("count") / CHUNK).cast("int"))
    rows = rows.withColumn("chunk", F.pmod(F.xxhash64("print"), F.col("chunks")).cast("int"))
    pairs = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
    group = ["table", "key", "low", "high"]
    pairs = pairs.select(
        "table", "key", F.least("chunk", "other").alias("low"), F.greatest("chunk", "other").alias("high"), "print"
    )
    pairs = pairs.repartition(*group).sortWithinPartitions(*group)
    return pairs.mapInArrow(partial(_links, radius=radius), "a long, b long")


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, radius: int = 2
) -> DataFrame:
    """Group texts whose fingerprints are linked by steps of at most `radius` differing bits.

    Returns one row per input row: the id, fingerprint (16 lowercase hex
    digits) and component_id, the smallest id in the group, itself included.
    Null and empty texts have fingerprint 0 and link like any other. Repeated
    rows come back as often as they came. Rows with a null id get the component
    of their fingerprint. Other columns are ignored.
    """
    source = docs.select(F.col(id_col).cast("long").alias("_id"), text_of(text_col).alias("_text"))
    prints = stored(source.mapInArrow(partial(_fingerprints, shingle=shingle), "_id long, print long"), "fingerprints")
    unique = stored(prints.groupBy("print").agg(F.min("_id").alias("least")), "distinct-fingerprints")
    linked = components(close_prints(unique, radius), "a", "b").withColumnRenamed("node", "print")
    named = unique.join(linked, "print", "left").select(
        "print", "least", F.coalesce("component", "print").alias("component")
    )
    smallest = named.groupBy("component").agg(F.min("least").alias("component_id"))
    named = named.join(smallest, "component").select("print", "component_id")
    return prints.join(named, "print").select(
        F.col("_id").alias(id_col), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def one_of_each(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """Documents without near duplicates: of each group the row with the smallest doc_id stays.

    Rows repeated with that id stay together, as do rows without an id.
    """
    groups = near_duplicates(docs, shingle=shingle, radius=radius)
    return without(docs, groups.where("doc_id <> component_id").select("doc_id"))
