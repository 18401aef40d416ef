"""A warehouse in parts, of which a load writes only those that it changes.

Every table is split by its key. A list of parts, written last, says which files
hold the current rows; a load writes new files for the parts it touches and a new
list that points to the old files for all others. So a load shows in all tables
at once or not at all, its cost follows the rows it brings, and earlier versions
stay readable as long as their files are kept.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.model import TABLE_ORDER, WAREHOUSE_SCHEMAS
from salesmart.operators.upsert import upsert_replace

#: What a merge matches rows on. Tables are split by the first column, so the lines of a sale lie in the part of its header.
MERGE_KEYS = {
    "customers": ["customer_id"], "products": ["product_id"], "channels": ["channel_id"],
    "campaigns": ["campaign_id"], "sales": ["sale_id"], "sale_items": ["sale_id", "product_id"],
}
LIST_SCHEMA = "version long, parts int, table_name string, part int, folder string, n_rows long"


def part_of(key: str, parts: int, run: int = 1000) -> Column:
    """The part that holds a key. `run` consecutive ids share one, so that new sales meet in few parts."""
    return F.pmod(F.xxhash64(F.floor(F.col(key) / run).cast("long")), F.lit(parts)).cast("int")


def part_list(spark: SparkSession, location: str, version: int | None = None) -> list:
    """The entries of a version, by default the latest: one for each part that has rows."""
    lists = spark.read.schema(LIST_SCHEMA).json(f"{location}/versions/*")
    chosen = F.lit(version) if version is not None else lists.agg(F.max("version")).first()[0]
    found = lists.where(F.col("version") == chosen).collect()
    if not found:
        raise ValueError(f"{location} has no version {version}")
    return found


def _commit(spark: SparkSession, location: str, version: int, parts: int, entries: list[tuple]) -> None:
    """Write the list of a version; fails if another load has written it meanwhile."""
    rows = [(version, parts, *e) for e in entries] or [(version, parts, None, None, None, 0)]
    spark.createDataFrame(rows, LIST_SCHEMA).coalesce(1).write.json(f"{location}/versions/{version:08d}")


def _write_parts(df: DataFrame, location: str, table: str, parts: int) -> list[tuple]:
    """Write rows as new files, a folder for each part, and return the entries (table, part, folder, rows)."""
    spark, folder = df.sparkSession, f"{table}/{uuid.uuid4().hex}"
    keyed = df.withColumn("_part", part_of(MERGE_KEYS[table][0], parts))
    keyed.hint("rebalance", F.col("_part")).write.partitionBy("_part").parquet(f"{location}/{folder}")
    new = spark.read.schema(keyed.schema).parquet(f"{location}/{folder}")
    return [(table, r["_part"], f"{folder}/_part={r['_part']}", r["count"]) for r in new.groupBy("_part").count().collect()]


def create_split_warehouse(tables: dict[str, DataFrame], location: str, parts: int = 64) -> None:
    """Store the six tables in a new folder as version 0.

    `parts` is fixed from then on. A part should hold a few files' worth of rows:
    choose thousands for tables of many terabytes.
    """
    entries = [e for t in TABLE_ORDER for e in _write_parts(tables[t], location, t, parts)]
    _commit(tables["sales"].sparkSession, location, 0, parts, entries)


def _read(spark: SparkSession, location: str, table: str, entries: list) -> DataFrame:
    paths = [f"{location}/{e['folder']}" for e in entries if e["table_name"] == table]
    schema = WAREHOUSE_SCHEMAS[table]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def read_split_warehouse(spark: SparkSession, location: str, version: int | None = None) -> dict[str, DataFrame]:
    """The six tables as of a version, by default the latest."""
    entries = part_list(spark, location, version)
    return {t: _read(spark, location, t, entries) for t in TABLE_ORDER}


def merge_into_parts(spark: SparkSession, location: str, rows: dict[str, DataFrame], base: int | None = None) -> int:
    """Merge rows (one for each key) into the tables and return the new version.

    Rows with a stored key replace the stored ones whole, the others are added.
    Only parts that hold a key of the batch are read and written again. `base` is
    the version that the rows were made for; if another load has committed since,
    this one fails and changes nothing. An empty batch makes no version.
    """
    entries = part_list(spark, location, base)
    version, parts = entries[0]["version"], entries[0]["parts"]
    kept = [e for e in entries if e["table_name"]]
    new: list[tuple] = []
    for table, batch in rows.items():
        touched = {r[0] for r in batch.select(part_of(MERGE_KEYS[table][0], parts)).distinct().collect()}
        if not touched:
            continue
        old = [e for e in kept if e["table_name"] == table and e["part"] in touched]
        merged = upsert_replace(_read(spark, location, table, old), batch, MERGE_KEYS[table])
        new += _write_parts(merged, location, table, parts)
        kept = [e for e in kept if e not in old]
    if not new:
        return version
    _commit(spark, location, version + 1, parts, [tuple(e)[2:] for e in kept] + new)
    return version + 1


def changed_parts(spark: SparkSession, location: str, before: int, after: int, tables: list[str]) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """The tables as of two versions, without parts in which none of them differ."""
    lists = [part_list(spark, location, v) for v in (before, after)]
    folders = [{(e["table_name"], e["part"], e["folder"]) for e in found if e["table_name"] in tables} for found in lists]
    differing = {part for _, part, _ in folders[0] ^ folders[1]}
    first, second = ([e for e in found if e["part"] in differing] for found in lists)
    return {t: _read(spark, location, t, first) for t in tables}, {t: _read(spark, location, t, second) for t in tables}
