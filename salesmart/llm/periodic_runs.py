"""Find stretches of words that repeat with a fixed period, and collapse them to one turn.

Positions are selected by the hashes of the words after them, so equal contexts
are selected alike wherever they stand (a string synchronising set). At scale t
about one position in t/2 is selected, and a run whose period lies in [t, 2t)
shows as two selected positions with equal contexts, one period apart. Places
inside runs of far shorter periods are left out of the selection: those runs are
known from smaller scales, and the shortest periods are compared directly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.common import text_of

#: A run holds its period at least so many times; the selection below relies on it.
TIMES = 4
FIRST_SCALE = 4
TOGETHER = 100_000
NEVER = np.uint64(0xFFFFFFFFFFFFFFFF)


def stretches(same: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal stretches of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], same.astype(np.int8), [0]])))
    return edges[::2], edges[1::2]


def joined_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = (left ^ left >> np.uint64(31)) * np.uint64(0x9E3779B97F4A7C15) + right
    return (mixed ^ mixed >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)


def window_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least value of every `width` consecutive ones, in linear time."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, NEVER)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])


def selected(hashes: np.ndarray, scale: int, runs: np.ndarray) -> np.ndarray:
    """The synchronising set of a scale, from hashes of all `scale` consecutive words and the (start, end, period) known.

    A position is selected if, of the windows starting in [i, i + scale], the
    first or the last has the least hash. Windows of a quarter of the scale's
    period or less don't count.
    """
    keys = hashes >> np.uint64(1)
    inner = runs[(runs[:, 2] * TIMES <= scale) & (runs[:, 1] - runs[:, 0] >= scale)]
    if len(inner):
        cover = np.zeros(len(keys) + 1, np.int64)
        np.add.at(cover, inner[:, 0], 1)
        np.add.at(cover, inner[:, 1] - scale + 1, -1)
        keys[np.cumsum(cover)[:-1] > 0] = NEVER
    least = window_least(keys, scale + 1)
    return np.flatnonzero((least != NEVER) & ((least == keys[: len(least)]) | (least == keys[scale:])))


def agreement(words: np.ndarray, a: int, b: int, step: int) -> int:
    """How many words agree from places a < b onwards (step 1) or backwards (step -1), read in growing pieces."""
    total, size = 0, 16
    while True:
        room = min(size, len(words) - b if step > 0 else a + 1)
        if room <= 0:
            return total
        x = words[a : a + room] if step > 0 else words[a - room + 1 : a + 1][::-1]
        y = words[b : b + room] if step > 0 else words[b - room + 1 : b + 1][::-1]
        differ = np.flatnonzero(x != y)
        if len(differ):
            return total + int(differ[0])
        total, a, b, size = total + room, a + step * room, b + step * room, size * 2


def runs_of(words: np.ndarray) -> np.ndarray:
    """All runs (start, end, smallest period) that hold their period four times or more, by start, then period.

    `words` are numbers, equal where the words are. No neighbouring word extends
    a run. Takes time in proportion to n log n.
    """
    n, found = len(words), {}
    for period in range(1, min(FIRST_SCALE - 1, n // TIMES) + 1):
        starts, ends = stretches(words[period:] == words[:-period])
        long = ends - starts >= (TIMES - 1) * period
        for a, b in zip(starts[long].tolist(), ends[long].tolist(), strict=True):
            found.setdefault((a, b + period), period)
    scale, hashes = 1, joined_hashes(words.astype(np.uint64), np.uint64(0))
    while scale * TIMES <= n:
        contexts = joined_hashes(hashes[:-scale], hashes[scale:])
        if scale >= FIRST_SCALE:
            known = np.array([(a, b, p) for (a, b), p in found.items()], np.int64).reshape(-1, 3)
            at = selected(hashes, scale, known)
            order = at[np.argsort(contexts[at], kind="stable")]
            gap = np.diff(order)
            pair = (contexts[order[1:]] == contexts[order[:-1]]) & (gap >= scale) & (gap < 2 * scale)
            reached: dict[int, int] = {}
            for a, period in sorted(zip(order[:-1][pair].tolist(), gap[pair].tolist(), strict=True)):
                if reached.get(period, -1) > a:
                    continue
                end = a + period + agreement(words, a, a + period, 1)
                start = a - agreement(words, a - 1, a + period - 1, -1)
                reached[period] = end - period
                if end - start >= TIMES * period:
                    found.setdefault((start, end), period)
        scale, hashes = 2 * scale, contexts
    return np.array(sorted((a, p, b) for (a, b), p in found.items()), np.int64).reshape(-1, 3)[:, [0, 2, 1]]


def _groups(texts: list[str]) -> Iterator[list[list[bytes]]]:
    """The words of the texts, some texts at a time."""
    held, total = [], 0
    for text in texts:
        held.append(text.encode("utf-8", "surrogatepass").split())
        total += len(held[-1])
        if total > TOGETHER:
            yield held
            held, total = [], 0
    yield held


def _found(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """Several texts are searched as one, parted by marks that occur once and so end every run."""
    kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
    for batch in batches:
        counts, runs, kept = [], [], []
        for texts in _groups(batch.column("_text").to_pylist()):
            number: dict[bytes, int] = {}
            parts = []
            for i, words in enumerate(texts):
                parts += [np.fromiter((number.setdefault(w, len(number)) for w in words), np.int64, len(words)), [-1 - i]]
            starts = np.cumsum([0, *(len(w) + 1 for w in texts)])
            every = runs_of(np.concatenate(parts).astype(np.int64)) if texts else np.zeros((0, 3), np.int64)
            every = every[every[:, 1] - every[:, 0] >= least]
            cuts = np.searchsorted(every[:, 0], starts)
            for i, words in enumerate(texts):
                mine = every[cuts[i] : cuts[i + 1]] - [starts[i], starts[i], 0]
                stay = np.ones(len(words), bool)
                for a, b, p in mine.tolist():
                    stay[a + p : b] = False
                counts.append(len(words))
                runs.append([{"start": a, "length": b - a, "period": p} for a, b, p in mine.tolist()])
                kept.append(b" ".join(w for w, s in zip(words, stay, strict=True) if s) if len(mine) else b" ".join(words))
        columns = [pa.array(counts, pa.int64()), pa.array(runs, kind), pa.array(kept, pa.binary()).cast(pa.string())]
        yield pa.RecordBatch.from_arrays([batch.column("_id"), *columns], names=["_id", "n_words", "runs", "collapsed"])


def periodic_runs(docs: DataFrame, least: int = 6, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find every stretch of at least `least` words that repeats its period four times or more.

    A run is as long as its smallest period allows; runs may overlap. Returns one
    row per input row: the id, n_words, runs (start, length and period in words,
    by start, then period) and collapsed, the words joined by one space without
    those after the first period of a run. Words are runs of characters other
    than ASCII white space and are compared as they are. Null and empty texts
    have no words. Repeated rows and null ids come back as they came; other
    columns are ignored.
    """
    source = docs.select(F.col(id_col).alias("_id"), text_of(text_col).alias("_text"))
    kind = source.schema["_id"].dataType.simpleString()
    schema = f"_id {kind}, n_words long, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"
    return source.mapInArrow(partial(_found, least=least), schema).withColumnRenamed("_id", id_col)
