"""Label extraction and dense surrogate keys for channels and campaigns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.sources.tables import shared_folder


def number_rows(df: DataFrame, order: list[Column], name: str = "_n", start: Column | int = 1) -> DataFrame:
    """Add a dense 1-based position (plus start - 1) in a total order, without one-task windows.

    The rows are range-partitioned and sorted by Spark and checkpointed
    with their partition and position; each partition's size is counted,
    turned into offsets (one row per partition) and joined back, so
    numbering stays distributed however many rows there are. The order must
    be total for the numbering to be reproducible.
    """
    shared_folder(df.sparkSession)
    s = df.sort(*order).withColumn("_pid", F.spark_partition_id()).withColumn("_mid", F.monotonically_increasing_id())
    # Partition ids and positions are fixed once, in a reliable checkpoint, so
    # the counting branch and the numbering branch see the same rows.
    s = s.withColumn("_idx", F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)).checkpoint()
    offsets = (
        s.groupBy("_pid")
        .agg(F.count(F.lit(1)).alias("_cnt"))
        .withColumn(
            "_off",
            F.coalesce(
                F.sum("_cnt").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
            ),
        )
        .select("_pid", "_off")
    )
    start_col = start if isinstance(start, Column) else F.lit(start)
    return (
        s.join(F.broadcast(offsets), "_pid")
        .withColumn(name, F.col("_off") + F.col("_idx") + start_col)
        .drop("_pid", "_mid", "_idx", "_off")
    )


def first_seen_labels(batch: DataFrame, label: str, order: Column) -> DataFrame:
    """Distinct non-null labels with the order key of each label's first line.

    A plain group-by with a min aggregate: Spark combines map-side, so a
    label held by a third of all lines costs no more than any other.
    """
    return batch.filter(F.col(label).isNotNull()).groupBy(F.col(label).alias("label")).agg(F.min(order).alias("_first"))


def ranked_labels(labels: DataFrame) -> DataFrame:
    """Number labels 1, 2, ... by first appearance."""
    return number_rows(labels, [F.col("_first"), F.col("label")], "first_rank").select(
        "label", F.col("first_rank").cast("int").alias("first_rank")
    )


def lookup_existing(labels: DataFrame, dim: DataFrame, id_col: str, name_col: str) -> DataFrame:
    """Each label with the stored id of the exactly equal name, NULL if new."""
    stored = dim.filter(F.col(name_col).isNotNull()).groupBy(F.col(name_col).alias("label")).agg(F.min(id_col).alias(id_col))
    return labels.join(stored, "label", "left")


def assign_keys(labels: DataFrame, dim: DataFrame, id_col: str, name_col: str) -> DataFrame:
    """Stored rows unchanged plus one row per new label with ids after the highest stored id.

    New labels are numbered by first appearance from max(stored id) + 1, or
    from 1 when nothing is stored; ids are never reused or renumbered. The
    stored maximum is a one-row aggregate joined to the new labels.
    """
    found = lookup_existing(labels, dim, id_col, name_col)
    new = found.filter(F.col(id_col).isNull()).drop(id_col)
    top = dim.agg(F.coalesce(F.max(id_col), F.lit(0)).cast("long").alias("_top"))
    numbered = number_rows(new.crossJoin(F.broadcast(top)), [F.col("_first"), F.col("label")], "_n", F.col("_top") + 1)
    added = numbered.select(F.col("_n").cast("long").alias(id_col), F.col("label").alias(name_col))
    return dim.select(id_col, name_col).unionByName(added)


def attach_ids(df: DataFrame, dim: DataFrame, label: str, id_col: str, name_col: str) -> DataFrame:
    """Add the id whose name equals `label` exactly; a NULL label gets a NULL id.

    The label table is small in practice; Spark's size check (and AQE at
    run time) decides whether it is broadcast.
    """
    names = dim.filter(F.col(name_col).isNotNull()).groupBy(F.col(name_col).alias("_lbl")).agg(F.min(id_col).alias(id_col))
    return df.join(names, df[label] == names["_lbl"], "left").drop("_lbl")
