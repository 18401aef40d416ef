"""Report queries over the star schema and the raw extract."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.functions.numbers import net_amount_or_full, parse_money


def table_counts(tables: dict[str, DataFrame], names=("sales", "customers", "products")) -> DataFrame:
    """Row counts of the named tables, repeats included."""
    frames = [tables[n].agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(n).alias("table_name"), "n_rows") for n in names]
    return reduce(lambda a, b: a.unionByName(b), frames)


def latest_sales(sales: DataFrame, k: int = 5) -> DataFrame:
    """The k most recent sales, ties broken by the higher sale_id, ranked 1..k.

    Spark plans the sort plus limit as a top-k (TakeOrderedAndProject): each
    task keeps only k rows, so nothing but k rows per task is shuffled.
    """
    top = sales.select("sale_id", "sale_date", "customer_id").orderBy(F.desc("sale_date"), F.desc("sale_id")).limit(k)
    w = Window.orderBy(F.desc("sale_date"), F.desc("sale_id"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "sale_id", "sale_date", "customer_id")


def sales_per_day(sales: DataFrame, k: int = 10) -> DataFrame:
    """Number of sales on each of the k latest sale dates."""
    return (
        sales.groupBy("sale_date")
        .agg(F.count(F.lit(1)).alias("n_sales"))
        .orderBy(F.desc("sale_date"))
        .limit(k)
    )


def daily_revenue(fact: DataFrame, k: int = 10) -> DataFrame:
    """Lines and exact net revenue on each of the k latest sale dates.

    The per-day aggregate is partial on the map side; the top-k keeps k rows
    per task.
    """
    return (
        fact.groupBy("sale_date")
        .agg(F.count(F.lit(1)).alias("n_lines"), F.sum("net_amount").cast(T.DecimalType(38, 6)).alias("revenue"))
        .orderBy(F.desc("sale_date"))
        .limit(k)
    )


def daily_revenue_by_channel(fact: DataFrame, channels: DataFrame) -> DataFrame:
    """Lines and exact net revenue per sale date and channel id; sums are made before names are joined."""
    sums = fact.groupBy("sale_date", "channel_id").agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum("net_amount").cast(T.DecimalType(38, 6)).alias("revenue")
    )
    return sums.join(channels, "channel_id", "left").select("sale_date", "channel_id", "channel_name", "n_lines", "revenue")


def product_margin(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Units, revenue, cost and margin per product, stored or sold.

    A product without sales has zeros; one that is sold but not stored has no
    cost and so no margin.
    """
    sums = fact.groupBy("product_id").agg(F.sum("quantity").alias("units"), F.sum("net_amount").alias("revenue"))
    stored = products.select("product_id", "product_name", "category", "cost_price", F.lit(True).alias("known"))
    out = stored.join(sums, "product_id", "full").withColumns(
        {
            "units": F.coalesce("units", F.lit(0)).cast("bigint"),
            "revenue": F.coalesce("revenue", F.lit(0)).cast(T.DecimalType(38, 6)),
        }
    )
    out = out.withColumn("cost", F.when(F.col("known"), F.col("units") * F.col("cost_price")).cast(T.DecimalType(38, 2)))
    out = out.withColumn("margin", (F.col("revenue") - F.col("cost")).cast(T.DecimalType(38, 6)))
    pct = F.when(F.col("revenue") != 0, 100 * F.col("margin").cast("double") / F.col("revenue").cast("double"))
    return out.select("product_id", "product_name", "category", "units", "revenue", "cost", "margin", pct.alias("margin_pct"))


def customer_retention(sales: DataFrame, fact: DataFrame) -> DataFrame:
    """Returning customers and their net revenue in each month after the month of their first sale.

    Sales and revenue are summed per customer and month before customers are
    looked at one by one, so a customer with very many sales is a few rows.
    """
    month = F.trunc("sale_date", "month").alias("month")
    visits = sales.select("customer_id", month, F.lit(0).cast("decimal(38,6)").alias("net"))
    spent = fact.select("customer_id", month, F.col("net_amount").cast("decimal(38,6)").alias("net"))
    months = visits.unionByName(spent).where("month is not null").groupBy("customer_id", "month").agg(F.sum("net").alias("net"))
    first = F.min("month").over(Window.partitionBy("customer_id"))
    since = 12 * (F.year("month") - F.year("cohort_month")) + F.month("month") - F.month("cohort_month")
    cohorts = months.withColumn("cohort_month", first).groupBy("cohort_month", since.cast("int").alias("months_since"))
    found = cohorts.agg(F.count(F.lit(1)).alias("n_customers"), F.sum("net").cast("decimal(38,6)").alias("revenue"))
    # Everyone in a cohort has a sale in its first month.
    size = F.max(F.when(F.col("months_since") == 0, F.col("n_customers"))).over(Window.partitionBy("cohort_month"))
    return found.withColumn("cohort_size", size).select(
        "cohort_month", "months_since", "n_customers", "cohort_size", (100 * F.col("n_customers") / F.col("cohort_size")).alias("retention_pct"), "revenue"
    )


def products_bought_together(sale_items: DataFrame) -> DataFrame:
    """Pairs of products found in one sale: how many sales, as shares of either product's sales, and the lift over chance.

    Lines are shuffled once, on their sale; both sides of the pairing and the
    counts start from there.
    """
    held = sale_items.select("sale_id", "product_id").dropna().repartition("sale_id").distinct()
    a, b = (held.select("sale_id", F.col("product_id").alias(f"product_{x}")) for x in "ab")
    pairs = a.join(b, "sale_id").where("product_a < product_b").groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("n_sales"))
    sales = held.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    for x in "ab":
        pairs = pairs.join(sales.select(F.col("product_id").alias(f"product_{x}"), F.col("n").alias(f"n_{x}")), f"product_{x}")
    total = sale_items.agg(F.count_distinct("sale_id")).scalar()
    return pairs.select(
        "product_a",
        "product_b",
        "n_sales",
        (F.col("n_sales") / F.col("n_a")).alias("share_a"),
        (F.col("n_sales") / F.col("n_b")).alias("share_b"),
        ((F.col("n_sales") * total) / (F.col("n_a") * F.col("n_b"))).alias("lift"),
    )


def revenue_by_campaign(raw: DataFrame) -> DataFrame:
    """Sum of the raw reported line totals per exact campaign label, largest first; NULL campaign left out."""
    total = parse_money(F.col("item_total"), T.DecimalType(14, 2))
    return (
        raw.filter(F.col("channel_campaigns").isNotNull())
        .groupBy(F.col("channel_campaigns").alias("campaign"))
        .agg(F.coalesce(F.sum(total), F.lit(0)).cast(T.DecimalType(38, 2)).alias("revenue"))
        .orderBy(F.desc("revenue"), "campaign")
    )


def sales_distribution(fact: DataFrame, products: DataFrame, channels: DataFrame, customers: DataFrame) -> DataFrame:
    """Lines and net revenue by product category, by channel and by customer country, in one pass.

    The fact is summed per product, channel and customer id first, as grouping
    sets. Only those sums meet the names, so a customer with very many lines is
    a single row in the join.
    """
    ids = ["product_id", "channel_id", "customer_id"]
    sums = fact.groupingSets([[i] for i in ids], *ids).agg(
        F.grouping_id().alias("_set"), F.count(F.lit(1)).alias("n_lines"), F.sum("net_amount").alias("revenue")
    )
    dimension = F.when(F.col("_set") == 0b011, "category").when(F.col("_set") == 0b101, "channel").otherwise("country")
    sums = sums.select(dimension.alias("dimension"), F.coalesce(*ids).alias("id"), "n_lines", "revenue")
    names = [(products, "product_id", "category", "category"), (channels, "channel_id", "channel_name", "channel"), (customers, "customer_id", "country", "country")]
    values = [
        df.dropDuplicates([i]).select(F.lit(name).alias("dimension"), F.col(i).alias("id"), F.col(value).alias("value")) for df, i, value, name in names
    ]
    named = sums.join(reduce(DataFrame.unionByName, values), ["dimension", "id"], "left")
    return named.groupBy("dimension", "value").agg(
        F.sum("n_lines").alias("n_lines"), F.sum("revenue").cast(T.DecimalType(38, 6)).alias("revenue")
    )


def campaign_acquisition(sales: DataFrame, sale_items: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Customers that each campaign won with their first sale, and what they spent then and later.

    The first sale is the earliest, among equals the one with the smallest id.
    Lines are summed by sale, and sales by customer, before anything is joined
    or compared, so a customer with very many sales is no special case.
    """
    lines = sale_items.select("sale_id", net_amount_or_full(F.col("quantity"), F.col("unit_price"), F.col("discount_percent")).alias("net"))
    paid = lines.groupBy("sale_id").agg(F.sum("net").cast("decimal(38,6)").alias("paid"))
    zero = F.lit(0).cast("decimal(38,6)")
    visits = sales.join(paid, "sale_id", "left").select("customer_id", "sale_date", "sale_id", "campaign_id", F.coalesce("paid", zero).alias("paid"))
    customers = visits.groupBy("customer_id").agg(
        F.min_by(F.struct("campaign_id", "paid"), F.struct("sale_date", "sale_id")).alias("first"),
        F.count(F.lit(1)).alias("n_sales"),
        F.sum("paid").alias("paid"),
    )
    won = customers.groupBy(F.col("first.campaign_id").alias("campaign_id")).agg(
        F.count("customer_id").alias("n_customers"),
        F.count_if(F.col("n_sales") > 1).alias("n_returning"),
        F.sum("first.paid").cast("decimal(38,6)").alias("first_revenue"),
        F.sum(F.col("paid") - F.col("first.paid")).cast("decimal(38,6)").alias("later_revenue"),
    )
    names = campaigns.select("campaign_id", "campaign_name")
    return won.join(names, "campaign_id", "left").select("campaign_id", "campaign_name", "n_customers", "n_returning", "first_revenue", "later_revenue")
