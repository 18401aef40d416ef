"""Export of the star schema and the normalized tables to a relational database."""

from __future__ import annotations

from pyspark.sql import DataFrame


def export_tables(tables: dict[str, DataFrame], url: str, properties: dict[str, str], mode: str = "overwrite", partitions: int | None = None) -> None:
    """Write each DataFrame to the database table of its name, columns matched by name.

    Spark writes each partition over its own connection; `partitions`
    bounds the number of concurrent connections (and insert batches) the
    database sees. Errors propagate.
    """
    for name, df in tables.items():
        out = df.coalesce(partitions) if partitions else df
        out.write.jdbc(url, name, mode=mode, properties=properties)
