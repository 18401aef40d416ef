"""What differs between two states of the same tables."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.model import TABLE_ORDER, primary_key


def table_changes(before: DataFrame, after: DataFrame, table: str) -> DataFrame:
    """Rows added, removed or changed, matched by the table's id.

    Values compare exactly and two nulls are equal. Ids must be unique in both
    states, as check_primary_key verifies.
    """
    key = primary_key(table)
    a, b = (df.withColumn("_in", F.lit(True)).alias(side) for df, side in ((before, "a"), (after, "b")))
    both = a.join(b, F.col(f"a.{key}").eqNullSafe(F.col(f"b.{key}")), "full_outer")
    others = [c for c in before.columns if c != key]
    differing = reduce(add, [(~F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}"))).cast("int") for c in others])
    change = F.when(F.col("a._in").isNull(), "added").when(F.col("b._in").isNull(), "removed").when(differing > 0, "changed")
    found = both.select(
        F.lit(table).alias("table_name"),
        F.coalesce(f"a.{key}", f"b.{key}").cast("long").alias("row_key"),
        change.alias("change"),
        F.when(change == "changed", differing).cast("int").alias("n_columns"),
    )
    return found.where("change IS NOT NULL")


def warehouse_changes(before: dict[str, DataFrame], after: dict[str, DataFrame]) -> DataFrame:
    """The changes of all six tables, one row per id whose rows differ."""
    return reduce(DataFrame.unionByName, [table_changes(before[t], after[t], t) for t in TABLE_ORDER])
