"""Star schema over the normalized tables: one fact and five dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.functions.dates import padded_name
from salesmart.functions.numbers import line_total, net_amount_or_full

FACT_COLUMNS = [
    "item_id",
    "sale_id",
    "customer_id",
    "product_id",
    "channel_id",
    "campaign_id",
    "sale_date",
    "quantity",
    "unit_price",
    "discount_percent",
    "net_amount",
    "has_discount",
]


def fact_sales(sale_items: DataFrame, sales: DataFrame) -> DataFrame:
    """Each line joined to its sale header, with net amount after discount.

    Inner join on sale_id: lines of unknown sales drop out. Both sides are
    large, so Spark shuffles both on sale_id (or broadcasts the headers when
    its size check allows).
    """
    hdr = sales.select("sale_id", "customer_id", "channel_id", "campaign_id", "sale_date")
    j = sale_items.join(hdr, "sale_id", "inner")
    d = F.coalesce(F.col("discount_percent"), F.lit(0).cast(T.DecimalType(5, 2)))
    return j.select(
        "item_id",
        "sale_id",
        "customer_id",
        "product_id",
        "channel_id",
        "campaign_id",
        "sale_date",
        "quantity",
        "unit_price",
        "discount_percent",
        net_amount_or_full(F.col("quantity"), F.col("unit_price"), F.col("discount_percent")).alias("net_amount"),
        (d > 0).alias("has_discount"),
    )


def dim_customer(customers: DataFrame) -> DataFrame:
    return customers.select("customer_id", "email", "gender", "age_range", "country")


def dim_product(products: DataFrame) -> DataFrame:
    return products.select("product_id", "product_name", "category", "brand", "color", "size")


def dim_channel(channels: DataFrame) -> DataFrame:
    return channels.select("channel_id", "channel_name")


def dim_campaign(campaigns: DataFrame) -> DataFrame:
    """Campaigns as stored; there is no member for "no campaign", so join it with a left join."""
    return campaigns.select("campaign_id", "campaign_name")


def dim_date(sales: DataFrame, distinct: bool = False) -> DataFrame:
    """Calendar parts of each sale's date, one row per sale unless distinct=True.

    Sunday is day 0. Month and day names are English, blank-padded to nine
    characters. Pass distinct=True before joining it to the fact, or each
    date multiplies the revenue.
    """
    d = F.col("sale_date")
    base = sales.select(d.alias("date_value"))
    if distinct:
        base = base.distinct()
    d = F.col("date_value")
    dow = (F.dayofweek(d) - 1).cast("int")
    return base.select(
        "date_value",
        F.year(d).cast("int").alias("year"),
        F.month(d).cast("int").alias("month"),
        F.dayofmonth(d).cast("int").alias("day"),
        dow.alias("day_of_week"),
        padded_name(d, "MMMM").alias("month_name"),
        padded_name(d, "EEEE").alias("day_name"),
        F.quarter(d).cast("int").alias("quarter"),
        dow.isin(0, 6).alias("is_weekend"),
    )


def derived_line_amounts(sale_items: DataFrame, products: DataFrame) -> DataFrame:
    """Line total, original (catalog) price and per-unit discount the warehouse does not store."""
    p = products.select("product_id", "catalog_price")
    j = sale_items.join(p, "product_id", "left")
    return j.select(
        "item_id",
        "sale_id",
        "product_id",
        line_total(F.col("quantity"), F.col("unit_price")).alias("item_total"),
        F.col("catalog_price").cast(T.DecimalType(10, 2)).alias("original_price"),
        (F.col("catalog_price") - F.col("unit_price")).cast(T.DecimalType(11, 2)).alias("discount_applied"),
    )


def derived_sale_totals(sale_items: DataFrame) -> DataFrame:
    """Each sale's total as the sum of quantity x unit_price over all its lines."""
    return sale_items.groupBy("sale_id").agg(
        F.sum(line_total(F.col("quantity"), F.col("unit_price"))).cast(T.DecimalType(31, 2)).alias("total_amount")
    )


def star_schema(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The fact and five dimensions, keyed by object name."""
    return {
        "fact_sales": fact_sales(tables["sale_items"], tables["sales"]),
        "dim_customer": dim_customer(tables["customers"]),
        "dim_product": dim_product(tables["products"]),
        "dim_channel": dim_channel(tables["channels"]),
        "dim_campaign": dim_campaign(tables["campaigns"]),
        "dim_date": dim_date(tables["sales"]),
    }
