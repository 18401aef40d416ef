"""Exact de-duplication of texts with a two-pass Bloom filter.

The first pass marks the filter slots that two or more rows hit. The second
pass lets every row with an unmarked slot straight through, because no other
row can equal it; only the rest are shuffled and grouped by their full digest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.common import bit_table, by_filter, filter_bits, lower_ascii, slot_of, stored, text_of

PROBES = 2


def equal_texts(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", most_bits: int = 1 << 27
) -> DataFrame:
    """Say for every row which row of its group of equal texts stays.

    Texts are equal when they are identical after lower-casing A-Z. Returns one
    row per input row: the id, keep_id (largest id of the group), group_size,
    kept, and text_sha256 of the lower-cased text. A null text counts as empty,
    empty texts form a group like any other, repeated rows count each and are
    all kept if their id is the largest; a null id never wins over another.
    Other columns are ignored. An empty table gives an empty result.
    """
    text = lower_ascii(text_of(text_col))
    keys = stored(docs.select(F.col(id_col).alias("_id"), F.sha2(text, 256).alias("text_sha256")), "text-digests")

    # Each digest gives two independent 32-bit slots, so a single row rarely shares both with others.
    bits = filter_bits(keys.count(), most_bits)
    slots = [
        slot_of(F.conv(F.substring("text_sha256", 1 + 8 * i, 8), 16, 10).cast("long"), bits) for i in range(PROBES)
    ]
    hits = keys.select(F.explode(F.array(*slots)).alias("slot")).groupBy("slot").count()
    twice = stored(bit_table(hits.where("count > 1").select("slot")), "repeated-slots")

    keys = keys.withColumn("_first", slots[0]).withColumn("_second", slots[1])
    # With equal slots one row alone hits its slot twice; it is then looked at like a repeated one.
    alone = by_filter(keys, twice, F.col("_first"), keep=False)
    rest = by_filter(keys, twice, F.col("_first"))
    alone_too = by_filter(rest, twice, F.col("_second"), keep=False)
    maybe = by_filter(rest, twice, F.col("_second"))

    single = alone.unionByName(alone_too).select(
        "_id", F.col("_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), "text_sha256"
    )
    # Read from a table, the groups are a side of their own, so Spark can split the rows of a very large group.
    groups = maybe.groupBy("text_sha256").agg(F.max("_id").alias("keep_id"), F.count("*").alias("group_size"))
    groups = stored(groups, "text-groups")
    grouped = maybe.join(groups, "text_sha256").select("_id", "keep_id", "group_size", "text_sha256")
    return single.unionByName(grouped).select(
        F.col("_id").alias(id_col),
        "keep_id",
        "group_size",
        F.col("_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256",
    )
