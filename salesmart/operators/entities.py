"""Splitting cleaned lines into entity rows and picking the winning versions.

Order-sensitive choices ("first line", "latest version") are made with
min/max aggregates over an explicit order key instead of row order, so they
are exact under any partitioning and combine map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.model import FILE_ORDER, LINE_COLUMNS
from salesmart.sources.tables import shared_folder


def file_order() -> Column:
    """Order of a line in the landed files: arrival time, file, row."""
    return F.struct(*[F.col(c) for c in FILE_ORDER])


def batch_lines(clean: DataFrame, unit: Column | None = None) -> DataFrame:
    """Cleaned lines with a parsed sale_date, with their file order and load unit.

    The unit orders whole load batches (a day, a file); by default each sale
    day is its own unit.
    """
    b = clean.filter(F.col("sale_date").isNotNull())
    return b.withColumn("_ord", file_order()).withColumn("_unit", unit if unit is not None else F.col("sale_date"))


def numbered_order(batch: DataFrame) -> DataFrame:
    """Batch lines whose file order `_ord` is one number: the file's place among all files, then the row.

    It sorts lines as file_order does. A number can be aggregated by hash, while
    an order that holds text makes Spark sort all lines first.
    """
    files = batch.select("_ord.arrived_at", "_ord.source_file").distinct()
    place = F.row_number().over(Window.orderBy("arrived_at", "source_file"))  # one row for each file
    files = files.select(F.struct("arrived_at", "source_file").alias("_file"), place.cast("long").alias("_place"))
    # Numbered once: otherwise every plan made from the lines would hold the way to them twice.
    shared_folder(batch.sparkSession)
    files = files.checkpoint()
    same = F.struct("_ord.arrived_at", "_ord.source_file").eqNullSafe(F.col("_file"))
    number = F.shiftleft("_place", 40) + F.coalesce("_ord.file_row", F.lit(-1))
    return batch.join(F.broadcast(files), same).withColumn("_ord", number).drop("_file", "_place")


def line_order() -> Column:
    """Position of a line in load order: unit, sale day, then file order."""
    return F.struct(F.col("_unit"), F.col("sale_date"), F.col("_ord"))


def versions(batch: DataFrame, cols: list[str], extra: list[str] | None = None) -> DataFrame:
    """Distinct tuples per unit and sale day, with the first line carrying each.

    Nulls compare equal in the grouping. Output: the tuple, _unit,
    sale_date, _first (file order of its first line that day) and _lines.
    """
    keys = [c for c in cols if c != "sale_date"] + ["_unit", "sale_date"] + (extra or [])
    return batch.groupBy(*keys).agg(F.min("_ord").alias("_first"), F.count(F.lit(1)).alias("_lines"))


def latest_versions(vers: DataFrame, key: str, cols: list[str]) -> DataFrame:
    """Winner per key: the latest unit and day, then the version whose first line comes last.

    A max over a struct that leads with the order fields is a single
    partial aggregate, so a key with very many versions is still combined
    map-side.
    """
    payload = [c for c in cols if c not in (key, "sale_date")]
    w = F.max(F.struct(F.col("_unit"), F.col("sale_date"), F.col("_first"), *[F.col(c) for c in payload])).alias("_w")
    out = vers.groupBy(key).agg(w)
    return out.select(key, *[F.col(f"_w.{c}").alias(c) for c in cols if c != key], F.col("_w._unit").alias("_unit"))


def periods(vers: DataFrame, key: str, cols: list[str]) -> DataFrame:
    """The dates between which each version of a key held: cols, valid_from, valid_to and is_current.

    A day's version is the one whose first line comes last that day. Equal
    versions on successive days form one period. The last period is open.
    """
    payload = [c for c in cols if c != key]
    last = F.max(F.struct("_first", F.struct(*payload).alias("v"))).alias("_w")
    days = vers.groupBy(key, "sale_date").agg(last).select(key, F.col("sale_date").alias("valid_from"), F.col("_w.v").alias("v"))
    by_day = Window.partitionBy(key).orderBy("valid_from")
    starts = days.withColumn("_before", F.lag("v").over(by_day)).where(~F.col("v").eqNullSafe(F.col("_before")))
    ends = F.date_sub(F.lead("valid_from").over(by_day), 1)
    out = starts.withColumn("valid_to", ends)
    return out.select(key, *[F.col(f"v.{c}").alias(c) for c in payload], "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"))


def first_lines(batch: DataFrame) -> DataFrame:
    """The first line per (unit, sale day, sale_id, product_id); later lines drop, not summed."""
    first = F.min(F.struct(F.col("_ord"), *[F.col(c) for c in LINE_COLUMNS])).alias("_f")
    out = batch.groupBy("_unit", "sale_date", "sale_id", "product_id").agg(first, F.count(F.lit(1)).alias("_lines"))
    return out.select("_unit", "sale_date", "sale_id", "product_id", *[F.col(f"_f.{c}").alias(c) for c in LINE_COLUMNS], F.col("_f._ord").alias("_first"))


def latest_lines(lines: DataFrame) -> DataFrame:
    """Per (sale_id, product_id), the first line of the latest unit and day."""
    w = F.max(F.struct(F.col("_unit"), F.col("sale_date"), *[F.col(c) for c in LINE_COLUMNS])).alias("_w")
    out = lines.groupBy("sale_id", "product_id").agg(w)
    return out.select(
        F.col("_w.item_id").alias("item_id"),
        "sale_id",
        "product_id",
        *[F.col(f"_w.{c}").alias(c) for c in LINE_COLUMNS if c != "item_id"],
        F.col("_w._unit").alias("_unit"),
    )
