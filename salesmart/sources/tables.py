"""Parquet-backed tables in a folder, one `<name>.parquet` per table."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.model import EXTRACT_SCHEMA, STORED_PREFIX, TABLE_ORDER, WAREHOUSE_SCHEMAS


def table_path(location: str, name: str) -> str:
    return f"{location.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, location: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read a stored table, optionally only some of its columns (pruned at the scan)."""
    df = spark.read.parquet(table_path(location, name))
    return df.select(*columns) if columns else df


def read_extract(spark: SparkSession, location: str, name: str = "sales_extract") -> DataFrame:
    """Read the landed extract, binding columns by name to the declared schema."""
    df = read_table(spark, location, name)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in EXTRACT_SCHEMA.fields])


def read_warehouse(spark: SparkSession, location: str, prefix: str = STORED_PREFIX) -> dict[str, DataFrame]:
    """The six normalized tables, each cast to its declared schema."""
    out = {}
    for t in TABLE_ORDER:
        df = read_table(spark, location, prefix + t)
        out[t] = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in WAREHOUSE_SCHEMAS[t].fields])
    return out


def empty_warehouse(spark: SparkSession) -> dict[str, DataFrame]:
    return {t: spark.createDataFrame([], WAREHOUSE_SCHEMAS[t]) for t in TABLE_ORDER}


def write_table(df: DataFrame, location: str, name: str, partition_by: list[str] | None = None, compression: str = "snappy") -> str:
    """Write a table by column name; errors propagate. Returns its path."""
    path = table_path(location, name)
    w = df.write.mode("overwrite").option("compression", compression)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return path


def write_warehouse(tables: dict[str, DataFrame], location: str, prefix: str = STORED_PREFIX) -> None:
    """Write all six tables, parents first, to a location the caller owns."""
    for t in TABLE_ORDER:
        write_table(tables[t], location, prefix + t)


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared work folder: the session's spark.checkpoint.dir.

    A local session without one gets a private folder. On a cluster a missing
    setting is an error, since executors do not see each other's disks.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="salesmart-"))
        folder = sc.getCheckpointDir()
    return folder


def fresh_location(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the shared work folder, named for its purpose."""
    base = shared_folder(spark)
    return f"{base.rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"

