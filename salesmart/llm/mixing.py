"""Interleave sources to target weights with a Pfair schedule.

Every source is cut into blocks of equally many rows. While all sources last,
block j of a source with share w of the mix is released at slot j/w and due at
slot (j+1)/w; each slot goes to the released block that is due first. So every
source is always less than one block away from its target share. The schedule
covers the whole mix with the exact weights: nothing is rounded to a cycle.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.common import numbered, numbered_in_tasks, stored

#: A mix has at most about so many blocks; they grow with the table.
BLOCKS = 1_000_000


def schedule(blocks: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The source of every slot, by earliest deadline first.

    Time runs on a clock that all sources share: block j of a source is due at
    (j+1)/weight on it, and a slot takes 1 / (weights of the sources left). When
    a source runs out the clock goes faster, and the others share its slots.
    """
    active = float(weights[blocks > 0].sum())
    waiting = [(0.0, i) for i in np.flatnonzero(blocks).tolist()]  # release, source
    ready: list[tuple[float, int]] = []  # deadline, source
    done, left, rate = [0] * len(blocks), blocks.tolist(), weights.tolist()
    clock, out = 0.0, np.zeros(int(blocks.sum()), np.int64)
    for slot in range(len(out)):
        # A block may start in the slot within which it is released.
        end = clock + 1 / active * (1 - 1e-9)
        while waiting and (waiting[0][0] < end or not ready):
            _, i = heapq.heappop(waiting)
            heapq.heappush(ready, ((done[i] + 1) / rate[i], i))
        _, i = heapq.heappop(ready)
        out[slot] = i
        clock += 1 / active
        done[i] += 1
        if done[i] < left[i]:
            heapq.heappush(waiting, (done[i] / rate[i], i))
        else:
            active = max(active - rate[i], min(rate))
    return out


def block_starts(rows: np.ndarray, weights: np.ndarray, block: int) -> tuple[np.ndarray, np.ndarray]:
    """Where each block starts in the mix, source after source, and each source's first place in that list."""
    blocks = -(-rows // block)
    first = np.concatenate([[0], np.cumsum(blocks)])
    order = schedule(blocks, weights)
    turn = np.argsort(order, kind="stable")  # slots of each source in order
    sizes = np.full(len(order), block, np.int64)
    ends = first[1:][rows > 0] - 1
    sizes[turn[ends]] = (rows[rows > 0] - 1) % block + 1
    return (np.cumsum(sizes) - sizes)[turn], first[:-1]


def _positions(batches: Iterator[pa.RecordBatch], starts: np.ndarray, first: np.ndarray, block: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        group, rank = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("_group", "_rank"))
        position = starts[first[group] + rank // block] + rank % block
        yield pa.RecordBatch.from_arrays([*batch.columns[:-2], pa.array(position)], names=[*batch.schema.names[:-2], "_position"])


def tempered_weights(docs: DataFrame, source_col: str = "source", power: float = 0.5) -> dict:
    """A weight for every source that grows with a power of its rows, so that large sources don't drown small ones."""
    counts = docs.groupBy(F.col(source_col).cast("string").alias("source")).count()
    return {r["source"]: r["count"] ** power for r in counts.collect()}  # one row for each source


def mix(
    docs: DataFrame, weights: Mapping[str | None, float], rest: float = 1.0, block: int = 16, source_col: str = "source"
) -> DataFrame:
    """Give every row its `position`, dense from 0, in a mix that follows the target weights.

    Every row is placed exactly once. At any point before a source runs out,
    each source has its target share to within one block; after that the
    remaining sources keep their weights among themselves. A block has `block`
    rows, more in tables of over a million such blocks: the schedule is made on
    the driver and holds one number for each block, as it does for each source.
    Sources without a positive weight, null included unless it has one, are
    pooled and take the weight `rest`. Rows of a source keep the order in which
    they are read. All columns are kept; an existing column `position` is
    replaced. Repeated rows are placed one by one. An empty table gives an empty
    result.
    """
    known = [s for s, w in weights.items() if w > 0]
    names = docs.drop("position").columns
    groups = docs.sparkSession.createDataFrame([*zip(known, range(1, len(known) + 1), strict=True)], "_source string, _known int")
    columns = [F.col(c).alias(f"_c{i}") for i, c in enumerate(names)]
    rows = docs.select(*columns, F.col(source_col).cast("string").alias("_name"))
    rows = rows.join(F.broadcast(groups), F.col("_name").eqNullSafe(F.col("_source")), "left")  # one row for each source
    rows = rows.select(*[f"_c{i}" for i in range(len(names))], F.coalesce("_known", F.lit(0)).alias("_group"))
    rows = stored(numbered_in_tasks(rows, "_group"), "mixed-rows")
    counts = np.zeros(len(known) + 1, np.int64)
    for r in rows.groupBy("_group").count().collect():
        counts[r["_group"]] = r["count"]
    block = max(block, -(-int(counts.sum()) // BLOCKS))
    starts, first = block_starts(counts, np.array([rest, *(weights[s] for s in known)], float), block)
    ranked = numbered(rows, "_group", "block", "nth", "_rank").drop("block", "nth")
    ranked = ranked.select(*[f"_c{i}" for i in range(len(names))], "_group", "_rank")
    schema = ranked.drop("_group", "_rank").withColumn("_position", F.lit(0).cast("long")).schema
    placed = ranked.mapInArrow(partial(_positions, starts=starts, first=first, block=block), schema)
    return placed.select(*[F.col(f"_c{i}").alias(c) for i, c in enumerate(names)], F.col("_position").alias("position"))
