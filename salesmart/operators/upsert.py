"""Keyed merges of a batch into a stored table, as anti joins plus unions.

Parquet tables cannot be updated in place, so a merge returns the new
table; the caller writes it to a fresh location.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def upsert_replace(target: DataFrame, winners: DataFrame, keys: list[str]) -> DataFrame:
    """Insert new keys; a matching key's stored rows are replaced whole, NULLs included.

    Nothing is deleted besides the replaced rows; an empty batch changes
    nothing. `winners` must hold one row per key.
    """
    kept = target.join(winners.select(*keys), keys, "left_anti").select(*target.columns)
    return kept.unionByName(winners.select(*target.columns))


def upsert_ignore(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Insert-only merge where every column is a key: add rows not yet stored, once.

    Rows compare column by column with NULLs equal.
    """
    cols = target.columns
    new = batch.select(*cols).distinct()
    stored = target.select(*[F.col(c).alias(f"_t_{c}") for c in cols])
    cond = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_t_{c}")) for c in cols])
    return target.unionByName(new.join(stored, cond, "left_anti"))


def delete_keys(target: DataFrame, doomed: DataFrame, key: str) -> DataFrame:
    """Rows of target whose key is not among the doomed keys."""
    return target.join(doomed.select(key).distinct(), key, "left_anti")
