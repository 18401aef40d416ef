"""The warehouse in Spark's catalog: stored tables and lasting star schema views that any query finds by name."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.model import TABLE_ORDER, WAREHOUSE_SCHEMAS

#: The star schema as view definitions; {db} is the database. They give what salesmart.operators.star gives.
VIEWS = {
    "fact_sales_star": """
        SELECT i.item_id, i.sale_id, s.customer_id, i.product_id, s.channel_id, s.campaign_id, s.sale_date,
               i.quantity, i.unit_price, i.discount_percent,
               CAST(i.quantity * i.unit_price * (1 - coalesce(i.discount_percent, 0) * 0.01BD) AS DECIMAL(24,6)) AS net_amount,
               coalesce(i.discount_percent, 0) > 0 AS has_discount
        FROM {db}.sale_items i JOIN {db}.sales s ON i.sale_id = s.sale_id""",
    "dim_customer_star": "SELECT customer_id, email, gender, age_range, country FROM {db}.customers",
    "dim_product_star": "SELECT product_id, product_name, category, brand, color, size FROM {db}.products",
    "dim_channel_star": "SELECT channel_id, channel_name FROM {db}.channels",
    "dim_campaign_star": "SELECT campaign_id, campaign_name FROM {db}.campaigns",
    "dim_date_star": """
        SELECT sale_date AS date_value, year(sale_date) AS year, month(sale_date) AS month, day(sale_date) AS day,
               dayofweek(sale_date) - 1 AS day_of_week, rpad(date_format(sale_date, 'MMMM'), 9, ' ') AS month_name,
               rpad(date_format(sale_date, 'EEEE'), 9, ' ') AS day_name, quarter(sale_date) AS quarter,
               dayofweek(sale_date) IN (1, 7) AS is_weekend
        FROM {db}.sales""",
}


def create_warehouse(spark: SparkSession, database: str, tables: dict[str, DataFrame] | None = None, location: str | None = None) -> list[str]:
    """Create a database with the six tables and six views, and return their names.

    Tables start with the given rows, or empty. What exists already is kept with
    its rows, so creating again changes nothing, and an interrupted call can be
    repeated. Rows added to a table later show in the views. `location` is the
    folder for a new database, by default one under the session's warehouse.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}" + (f" LOCATION '{location}'" if location else ""))
    for name in TABLE_ORDER:
        schema = WAREHOUSE_SCHEMAS[name]
        rows = tables[name].select(*schema.fieldNames()) if tables else spark.createDataFrame([], schema)
        rows.write.mode("ignore").format("parquet").saveAsTable(f"{database}.{name}")
    for name, query in VIEWS.items():
        spark.sql(f"CREATE VIEW IF NOT EXISTS {database}.{name} AS {query.format(db=database)}")
    return [*TABLE_ORDER, *VIEWS]


def described(spark: SparkSession, database: str, names: list[str]) -> DataFrame:
    """One row per column of the named tables and views as the catalog holds them, with its number of values."""
    found = []
    for name in names:
        table = spark.table(f"{database}.{name}")
        counts = table.agg(*[F.count(c).alias(c) for c in table.columns])
        columns = [
            F.struct(
                F.lit(name).alias("object_name"), F.lit("view" if name in VIEWS else "table").alias("object_type"),
                F.lit(f.name).alias("column_name"), F.lit(i).alias("position"),
                F.lit(f.dataType.simpleString()).alias("data_type"), F.col(f.name).alias("n_values"),
            )
            for i, f in enumerate(table.schema.fields, start=1)
        ]
        found.append(counts.select(F.inline(F.array(*columns))))
    return reduce(DataFrame.unionByName, found)
