"""Lines and net revenue by sale date, kept current from what a load changed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.star import fact_sales

REVENUE = "decimal(38,6)"


def daily_figures(sale_items: DataFrame, sales: DataFrame) -> DataFrame:
    """sale_date, n_lines and revenue over all lines with a sale header."""
    days = fact_sales(sale_items, sales).groupBy("sale_date")
    return days.agg(F.count(F.lit(1)).alias("n_lines"), F.sum("net_amount").cast(REVENUE).alias("revenue"))


def _differing(before: DataFrame, after: DataFrame, columns: list[str]) -> DataFrame:
    """sale_id of rows that one state has more often than the other."""
    signed = before.select(*columns, F.lit(-1).alias("_n")).union(after.select(*columns, F.lit(1)))
    return signed.groupBy(*columns).agg(F.sum("_n").alias("_n")).where("_n <> 0").select("sale_id")


def changed_sales(before: dict[str, DataFrame], after: dict[str, DataFrame]) -> DataFrame:
    """Ids of the sales whose date or lines differ in what the daily figures count."""
    headers = _differing(before["sales"], after["sales"], ["sale_id", "sale_date"])
    lines = _differing(before["sale_items"], after["sale_items"], ["sale_id", "quantity", "unit_price", "discount_percent"])
    return headers.union(lines).distinct()


def refreshed_figures(figures: DataFrame, before: dict[str, DataFrame], after: dict[str, DataFrame]) -> DataFrame:
    """Stored daily figures brought up to date with a load, next to what they were.

    `figures` hold for `before`. What changed sales gave to their old days is
    taken off and what they give now is added, so other days are not counted
    anew. `before` and `after` need the tables sales and sale_items, and of these
    only parts that may differ, as long as a sale comes with all its lines. A day
    whose lines are all gone stays with zeros, but a day without lines in both
    states is left out.
    """
    ids = changed_sales(before, after)
    old, new = (
        daily_figures(state["sale_items"].join(ids, "sale_id", "left_semi"), state["sales"].join(ids, "sale_id", "left_semi"))
        for state in (before, after)
    )
    zero = F.lit(0).cast(REVENUE)
    parts = [
        figures.select("sale_date", "n_lines", "revenue", F.col("n_lines").alias("n_before"), F.col("revenue").alias("r_before")),
        old.select("sale_date", -F.col("n_lines"), (-F.col("revenue")).cast(REVENUE), F.lit(0).cast("long"), zero),
        new.select("sale_date", "n_lines", "revenue", F.lit(0).cast("long"), zero),
    ]
    days = parts[0].union(parts[1]).union(parts[2]).groupBy("sale_date")
    days = days.agg(
        F.sum("n_lines").alias("n_lines"),
        F.coalesce(F.sum("revenue"), zero).cast(REVENUE).alias("revenue"),
        F.sum("n_before").alias("n_lines_before"),
        F.coalesce(F.sum("r_before"), zero).cast(REVENUE).alias("revenue_before"),
    )
    changed = (F.col("n_lines") != F.col("n_lines_before")) | (F.col("revenue") != F.col("revenue_before"))
    return days.where("n_lines > 0 or n_lines_before > 0").withColumn("changed", changed)


def current_figures(refreshed: DataFrame) -> DataFrame:
    """The figures to store for the next load."""
    return refreshed.where("n_lines > 0").select("sale_date", "n_lines", "revenue")
