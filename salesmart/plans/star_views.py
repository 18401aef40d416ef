"""The star schema and the stored tables as SQL views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesmart.operators.star import star_schema
from salesmart.sources.tables import read_warehouse

SALES_BY_CALENDAR = """
SELECT d.year, d.month, d.is_weekend, p.category, c.channel_name, g.campaign_name,
       count(*) AS n_lines, sum(f.quantity) AS units, CAST(sum(f.net_amount) AS DECIMAL(38,6)) AS revenue
FROM fact_sales_star f
LEFT JOIN (SELECT DISTINCT date_value, year, month, is_weekend FROM dim_date_star) d ON d.date_value = f.sale_date
LEFT JOIN dim_product_star p ON p.product_id = f.product_id
LEFT JOIN dim_channel_star c ON c.channel_id = f.channel_id
LEFT JOIN dim_campaign_star g ON g.campaign_id = f.campaign_id
GROUP BY d.year, d.month, d.is_weekend, p.category, c.channel_name, g.campaign_name
"""


def register_views(spark: SparkSession, location: str) -> list[str]:
    """Make the tables of a folder known to the session's SQL and return their names.

    The fact and the dimensions are called fact_sales_star, dim_customer_star
    and so on; the six stored tables have their own names. Temporary views of
    the same names are replaced.
    """
    stored = read_warehouse(spark, location)
    views = stored | {f"{name}_star": df for name, df in star_schema(stored).items()}
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)


def star_sql(spark: SparkSession, location: str, query: str = SALES_BY_CALENDAR) -> DataFrame:
    """Answer a SQL query over the views; by default sales by calendar, category, channel and campaign."""
    register_views(spark, location)
    return spark.sql(query)
