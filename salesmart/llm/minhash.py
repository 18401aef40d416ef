"""Near-duplicate texts by the similarity of their sets of shingles.

A set's sketch has a fixed number of coordinates. In each round every shingle
falls into one coordinate, chosen by hash, and a coordinate keeps the least value
of the first round that reached it; late rounds send all shingles to one
coordinate each, so that none stays empty. Two sketches agree in a share of
coordinates close to the sets' similarity. Sets that agree in a whole band of
coordinates meet, and the full sets decide.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.common import bit_table, by_filter, filter_bits, slot_of, stored, text_of
from salesmart.llm.links import components

SIZE = 256
BANDS = 32
ROWS = 4
#: Bands with more sets than this are compared as crowds, in chunks of so many sets or shingles at most.
CROWD = 64
CHUNK = 1024
CHUNK_SHINGLES = 2_000_000
TOGETHER = 200_000
EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


def shingles(text: str, shingle: int) -> np.ndarray:
    """Sorted hashes of the distinct runs of `shingle` words, or of all words if there are fewer.

    Words are runs of characters other than ASCII white space, after lower-casing A-Z.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split()
    each = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(shingle, len(words))
    if not size:
        return each
    grams = np.full(len(each) - size + 1, size, np.uint64)
    for i in range(size):
        grams = mixed(grams + each[i : len(each) - size + 1 + i]) + np.uint64(i)
    return np.unique(grams)


def sketches(sets: list[np.ndarray]) -> np.ndarray:
    """One row of SIZE coordinates for each set, none of them empty unless the set is."""
    sizes = np.array([len(s) for s in sets])
    items = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
    owner = np.repeat(np.arange(len(sets)), sizes)
    out = np.full((len(sets), SIZE), EMPTY)
    flat = out.reshape(-1)
    for turn in range(2 * SIZE):
        if not len(items):
            break
        hashes = mixed(items + np.uint64(turn * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF))
        place = (hashes & np.uint64(SIZE - 1)).astype(np.int64) if turn < SIZE else turn - SIZE
        np.minimum.at(flat, owner * SIZE + place, np.uint64(turn << 54) | hashes >> np.uint64(10))
        open_ = (out == EMPTY).any(axis=1)
        if not open_[owner].all():
            items, owner = items[open_[owner]], owner[open_[owner]]
    return out


def _grouped(texts: list[str], shingle: int) -> Iterator[list[np.ndarray]]:
    """The sets of the texts, so many at a time that their sketches fit well in memory."""
    held, total = [], 0
    for text in texts:
        held.append(shingles(text, shingle))
        total += len(held[-1]) + SIZE
        if total > TOGETHER:
            yield held
            held, total = [], 0
    if held:
        yield held


def _sketched(batches: Iterator[pa.RecordBatch], shingle: int) -> Iterator[pa.RecordBatch]:
    """Size and digest of each text's set, one bit of every coordinate, and the hash of every band."""
    for batch in batches:
        start = 0
        for sets in _grouped(batch.column("_text").to_pylist(), shingle):
            found = sketches(sets)
            bits = np.packbits((mixed(found) & np.uint64(1)).astype(np.uint8), axis=1).view("<i8")
            bands = np.zeros((len(sets), BANDS), np.uint64)
            for i in range(ROWS):
                bands = mixed(bands + found[:, i : BANDS * ROWS : ROWS]) + np.arange(BANDS, dtype=np.uint64)
            columns = [
                batch.column("_id").slice(start, len(sets)),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                pa.array(list(bits), pa.list_(pa.int64())),
                pa.array(list(bands.view(np.int64)), pa.list_(pa.int64())),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["_id", "n_shingles", "set", "bits", "bands"])
            start += len(sets)


def _sets(batches: Iterator[pa.RecordBatch], shingle: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        start = 0
        for sets in _grouped(batch.column("_text").to_pylist(), shingle):
            keys = pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary())
            hashes = pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch.column("_id").slice(start, len(sets)), keys, hashes], names=["_id", "set", "hashes"])
            start += len(sets)


def furthest(similar: float) -> int:
    """Most differing bits for which sketches may still be of similar sets; one such pair in 10**8 differs in more.

    A bit of two sets of similarity s differs with probability (1 - s) / 2.
    """
    differ = (1 - similar) / 2
    bits, chance, least = 0, (1 - differ) ** SIZE, 1.0
    while bits < SIZE and least > 1e-8:
        least -= chance
        chance *= (SIZE - bits) / (bits + 1) * differ / (1 - differ)
        bits += 1
    return bits


def full_sets(source: DataFrame, sets: DataFrame, wanted: DataFrame, shingle: int) -> DataFrame:
    """(node, hashes) of the wanted set numbers, read again from the texts; only rows that may hold one are shuffled."""
    wanted = stored(sets.select("node", "set", "least").join(wanted.distinct(), "node"), "compared-sets")
    slot = slot_of(F.xxhash64("_id"), filter_bits(wanted.count()))
    table = bit_table(wanted.select(F.col("least").alias("_id")).select(slot.alias("slot")))
    texts = by_filter(source, table, slot).mapInArrow(partial(_sets, shingle=shingle), "_id long, set binary, hashes array<long>")
    texts = texts.join(wanted, "set").where(F.col("_id").eqNullSafe(F.col("least")))
    return stored(texts.dropDuplicates(["node"]).select("node", "hashes"), "full-sets")


def confirmed(pairs: DataFrame, full: DataFrame, similar: int) -> DataFrame:
    """Those of the pairs (a, b) of set numbers whose full sets are similar."""
    both = pairs.join(full.select(F.col("node").alias("a"), F.col("hashes").alias("x")), "a")
    both = both.join(full.select(F.col("node").alias("b"), F.col("hashes").alias("y")), "b")
    shared = F.size(F.array_intersect("x", "y"))
    return both.where(100 * shared >= similar * (F.size("x") + F.size("y") - shared)).select("a", "b")


def alike(similar: int) -> Column:
    """Whether the sketches and sizes of two sets, in columns a and b, allow them to be similar."""
    differ = sum(F.bit_count(F.col("a.bits")[i].bitwiseXOR(F.col("b.bits")[i])) for i in range(SIZE // 64))
    sizes = 100 * F.least("a.n_shingles", "b.n_shingles") >= similar * F.greatest("a.n_shingles", "b.n_shingles")
    return sizes & (differ <= furthest(similar / 100))


def star_pairs(members: DataFrame, sets: DataFrame, similar: int) -> DataFrame:
    """For each set the most central one that it shares a band with and may be similar to.

    A text that many others were copied from shares its bands with the most sets,
    so most copies link to it at once and need not be compared with each other.
    """
    central = members.groupBy("node").agg(F.sum("count").alias("central"))
    leaders = members.join(central, "node").groupBy("band").agg(F.max(F.struct("central", "node")).alias("leader"))
    pairs = members.join(stored(leaders, "band-leaders"), "band").where("node <> leader.node").select("node", "leader").distinct()
    sketch = F.struct("n_shingles", "bits")
    pairs = pairs.join(sets.select("node", sketch.alias("a")), "node")
    pairs = pairs.join(sets.select(F.col("node").alias("_leader"), sketch.alias("b")), F.col("leader.node") == F.col("_leader"))
    best = pairs.where(alike(similar)).groupBy("node").agg(F.max("leader").alias("leader"))
    return best.select(F.col("node").alias("a"), F.col("leader.node").alias("b"))


def unlinked(members: DataFrame, linked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Sets that share a band with one of another component: (band, node, component) of small bands, (top, node, component) of crowds.

    Crowded bands mostly come from the copies of one text and then share a
    largest component, `top`; they are taken together, as one crowd.
    """
    named = members.join(linked, "node", "left").select("band", "node", F.coalesce("component", "node").alias("component"))
    counts = named.groupBy("band", "component").count().groupBy("band")
    counts = counts.agg(F.sum("count").alias("all"), F.max(F.struct("count", "component")).alias("top")).where("all > top.count")
    rows = stored(named.join(stored(counts, "mixed-bands"), "band"), "unlinked-sets")
    crowds = rows.where(F.col("all") > CROWD).select("top.component", "node", F.col("component").alias("own")).distinct()
    crowds = stored(crowds.toDF("top", "node", "component"), "crowds")
    return rows.where(F.col("all") <= CROWD).select("band", "node", "component"), crowds


def small_band_pairs(rows: DataFrame, crowds: DataFrame, sets: DataFrame, similar: int) -> DataFrame:
    """Pairs of sets of different components that share a small band and may be similar, but for those that meet in a crowd."""
    seen = crowds.groupBy("node").agg(F.collect_set("top").alias("crowds"))
    rows = rows.join(sets.select("node", "n_shingles", "bits"), "node").join(seen, "node", "left")
    entry = F.struct("node", "component", "n_shingles", "bits", F.coalesce("crowds", F.array().cast("array<long>")).alias("crowds"))
    rows = stored(rows.select("band", entry.alias("a")), "small-bands")
    apart = F.expr("a.node < b.node and a.component <> b.component and not arrays_overlap(a.crowds, b.crowds)")
    pairs = rows.join(rows.withColumnRenamed("a", "b"), "band").where(apart & alike(similar))
    return pairs.select(F.col("a.node").alias("a"), F.col("b.node").alias("b")).distinct()


def joining_links(table: pa.Table, similar: int) -> pa.Table:
    """Links that join the components of a crowd's chunks as all pairs of similar sets would, found without listing the pairs."""
    asks = table.column("asks").to_numpy()
    node = table.column("node").to_numpy()
    _, label = np.unique(table.column("component").to_numpy(), return_inverse=True)
    hashes = [np.asarray(h) for h in table.column("hashes").to_pandas()]
    sizes = np.array([len(h) for h in hashes])
    asking, links = np.flatnonzero(asks), []
    known, numbers = np.unique(np.concatenate([hashes[i] for i in asking] or [np.zeros(0, np.int64)]), return_inverse=True)
    numbers = np.split(numbers, np.cumsum(sizes[asking])[:-1])
    for i in np.flatnonzero(~asks) if len(known) else []:
        fits = 100 * np.minimum(sizes[i], sizes[asking]) >= similar * np.maximum(sizes[i], sizes[asking])
        others = np.flatnonzero(fits & (label[asking] != label[i]))
        if not len(others):
            continue
        place = np.minimum(np.searchsorted(known, hashes[i]), len(known) - 1)
        held = np.zeros(len(known), np.int64)
        held[place[known[place] == hashes[i]]] = 1
        starts = np.cumsum([0, *sizes[asking[others[:-1]]]])
        shared = np.add.reduceat(held[np.concatenate([numbers[j] for j in others])], starts)
        near = asking[others[100 * shared >= similar * (sizes[i] + sizes[asking[others]] - shared)]]
        for j in near:
            if label[j] != label[i]:
                links.append((node[i], node[j]))
                label[label == label[j]] = label[i]
    a, b = np.array(links, np.int64).reshape(-1, 2).T
    return pa.table({"a": a, "b": b})


def crowd_links(crowds: DataFrame, full: DataFrame, similar: int) -> DataFrame:
    """Links within crowds: sets outside a crowd's largest component meet all others, a chunk of one with a chunk of the other."""
    rows = stored(crowds.join(full, "node"), "crowd-sets")
    outside = F.col("component") != F.col("top")

    def chunks(which: Column) -> Column:
        size = F.size("hashes")
        most = F.greatest(F.count_if(which) / CHUNK, F.sum(F.when(which, size).otherwise(0)) / CHUNK_SHINGLES)
        return F.greatest(F.ceil(most), F.lit(1)).cast("int")

    counts = stored(rows.groupBy("top").agg(chunks(F.lit(True)).alias("parts"), chunks(outside).alias("turns")), "crowd-chunks")
    rows = rows.join(counts, "top")

    def own(n: str) -> Column:
        return F.pmod(F.xxhash64("node"), F.col(n)).cast("int")

    def every(n: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(n) - 1))

    columns = ["top", "part", "turn", "node", "component", "hashes", "asks"]
    home = rows.withColumn("part", own("parts")).withColumn("turn", every("turns")).withColumn("asks", F.lit(False))
    asks = rows.where(outside).withColumn("turn", own("turns")).withColumn("part", every("parts")).withColumn("asks", F.lit(True))
    groups = home.select(columns).union(asks.select(columns)).groupBy("top", "part", "turn")
    return groups.applyInArrow(lambda table: joining_links(table, similar), "a long, b long")


def near_duplicates(
    docs: DataFrame, shingle: int = 5, similar: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Group texts linked by steps between sets of shingles that share at least `similar` per cent of their union.

    Returns one row per input row: the id, n_shingles (distinct ones),
    component_id (smallest id in the group, itself included) and kept, whether
    the row has that id. A text of fewer words than a shingle has one shingle,
    all its words. Null and empty texts and those without words have none and
    stay alone. Texts with equal sets, repeated rows among them, are compared as
    one. Rows with a null id get the component of their group, or null if no
    member has an id. Other columns are ignored.
    """
    source = docs.select(F.col(id_col).cast("long").alias("_id"), text_of(text_col).alias("_text"))
    schema = "_id long, n_shingles long, set binary, bits array<long>, bands array<long>"
    prints = stored(source.mapInArrow(partial(_sketched, shingle=shingle), schema), "sketches")
    same = [F.first(c).alias(c) for c in ("n_shingles", "bits", "bands")]
    sets = prints.where("n_shingles > 0").groupBy("set").agg(F.min("_id").alias("least"), *same)
    sets = stored(sets.withColumn("node", F.monotonically_increasing_id()), "distinct-sets")

    bands = sets.select("node", F.explode("bands").alias("band"))
    crowds = stored(bands.groupBy("band").count().where("count > 1"), "crowded-bands")
    members = stored(bands.join(crowds, "band"), "shared-bands")
    pairs = stored(star_pairs(members, sets, similar), "star-pairs")
    full = full_sets(source, sets, pairs.select(F.explode(F.array("a", "b")).alias("node")), shingle)
    links = stored(confirmed(pairs, full, similar), "star-links")

    rows, crowds = unlinked(members, components(links, "a", "b"))
    pairs = stored(small_band_pairs(rows, crowds, sets, similar), "other-pairs")
    full = full_sets(source, sets, pairs.select(F.explode(F.array("a", "b")).alias("node")).union(crowds.select("node")), shingle)
    more = confirmed(pairs, full, similar).union(crowd_links(crowds, full, similar))
    linked = components(links.union(more), "a", "b")

    named = sets.select("set", "least", "node").join(linked, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = named.groupBy("component").agg(F.min("least").alias("component_id"))
    named = stored(named.join(smallest, "component").select("set", "component_id"), "set-components")
    alone = prints.where("n_shingles = 0").select("_id", "n_shingles", F.col("_id").alias("component_id"))
    found = prints.where("n_shingles > 0").join(named, "set").select("_id", "n_shingles", "component_id").unionByName(alone)
    return found.select(F.col("_id").alias(id_col), "n_shingles", "component_id", F.col("_id").eqNullSafe(F.col("component_id")).alias("kept"))
