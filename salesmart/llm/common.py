"""Building blocks shared by the text operators: stored intermediates, bounded membership filters, numbering."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.sources.tables import fresh_location

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def stored(df: DataFrame, purpose: str, folder: str | None = None) -> DataFrame:
    """Write a frame once to the cluster's shared work folder, or below `folder`, and read it back.

    Later steps then start from files that outlive lost executors, and nothing
    before them is computed twice.
    """
    path = f"{folder}/{purpose}" if folder else fresh_location(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_of(column: str) -> Column:
    """The text column as a string, with null read as empty."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z and leave every other character as it is."""
    return F.translate(text, UPPER, UPPER.lower())


def filter_bits(rows: int, most: int = 1 << 27) -> int:
    """Length of a membership filter: a power of two near 16 bits a row, never above `most`.

    `most` bounds the broadcast (2**27 bits are 16 MB of bits, about 60 MB as a
    join table). Past it more rows pass by chance, which costs time and changes
    no result, because whatever passes is checked exactly.
    """
    return max(1 << 12, min(most, 1 << (16 * max(rows, 1) - 1).bit_length()))


def bit_table(slots: DataFrame) -> DataFrame:
    """Pack a column `slot` of bit numbers into 64-bit words: (word, bits)."""
    return slots.groupBy(F.shiftright("slot", 6).alias("word")).agg(
        F.expr("bit_or(shiftleft(1L, cast(slot & 63 as int)))").alias("bits")
    )


def slot_of(key: Column, bits: int) -> Column:
    """The bit of a filter that a hashed 64-bit key falls on."""
    return key.bitwiseAND(F.lit(bits - 1).cast("long"))


def by_filter(df: DataFrame, table: DataFrame, slot: Column, keep: bool = True) -> DataFrame:
    """Rows whose slot is set in the filter (or, with keep=False, the others).

    The table comes from bit_table, so filter_bits bounds what is broadcast.
    """
    t = F.broadcast(table.select(F.col("word").alias("_word"), F.col("bits").alias("_bits")))
    df = df.withColumn("_slot", slot)
    hit = (F.shiftright("_slot", 6) == F.col("_word")) & F.expr("getbit(_bits, cast(_slot & 63 as int)) = 1")
    return df.join(t, hit, "left_semi" if keep else "left_anti").drop("_slot")


def without(docs: DataFrame, ids: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Rows whose id is not in the one-column frame `ids`; only rows that may be are shuffled.

    Rows with a null id stay.
    """
    ids = stored(ids.select(F.col(id_col).alias("_gone")), "dropped-ids")
    bits = filter_bits(ids.count())
    table = bit_table(ids.select(slot_of(F.xxhash64("_gone"), bits).alias("slot")))
    slot = slot_of(F.xxhash64(id_col), bits)
    maybe = by_filter(docs, table, slot)
    return by_filter(docs, table, slot, keep=False).unionByName(maybe.join(ids, maybe[id_col] == ids["_gone"], "left_anti"))


def numbered(df: DataFrame, key: str, block: str, nth: str, to: str) -> DataFrame:
    """Number the rows of each key from 0 without bringing a key's rows together.

    The rows of a key already carry a dense number `nth` from 0 within their
    `block`. Only one count for each key and block is summed up, so a key that
    holds most rows costs no more than any other. `df` must be stored, so that
    both of its reads see the same blocks.
    """
    counts = df.groupBy(key, block).agg((F.max(nth) + 1).alias("_n"))
    earlier = Window.partitionBy(key).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(key, block, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start"))
    return df.join(starts, [key, block]).withColumn(to, F.col("_start") + F.col(nth)).drop("_start")


def numbered_in_tasks(df: DataFrame, key: str) -> DataFrame:
    """Add `block`, the number of the task that read a row, and `nth`, its place from 0 among the task's rows of that key."""
    schema = df.withColumn("block", F.lit(0)).withColumn("nth", F.lit(0).cast("long")).schema
    return df.mapInArrow(partial(_number_batches, key=key), schema)


def _number_batches(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.RecordBatch]:
    block, seen = TaskContext.get().partitionId(), {}
    for batch in batches:
        keys = batch.column(key).to_pandas()
        groups = keys.groupby(keys, dropna=False, sort=False)
        nth = groups.cumcount().to_numpy() + keys.map(seen).fillna(0).to_numpy(dtype="int64")
        for k, n in groups.size().items():
            seen[k] = seen.get(k, 0) + n
        added = [pa.array([block] * len(batch), pa.int32()), pa.array(nth, pa.int64())]
        yield pa.RecordBatch.from_arrays([*batch.columns, *added], names=[*batch.schema.names, "block", "nth"])
