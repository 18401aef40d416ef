"""Plain SQL statements of what several jobs compute, for cross-checking in another engine.

Each statement reads the tables as views named like the files in a table
folder (sales_extract, wh_sales, ...) and is written in the common subset of
Spark SQL and DuckDB used by the tests. They restate the job semantics
independently of the DataFrame code; they are not used by the jobs.
"""

from __future__ import annotations

# Text that means "no value".
_MARKERS = "('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', 'None')"


def _nn(c: str) -> str:
    return f"(CASE WHEN {c} IN {_MARKERS} THEN NULL ELSE {c} END)"


def _day(c: str) -> str:
    pat = r"'^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,9})?)?$'"
    return f"(CASE WHEN regexp_matches({_nn(c)}, {pat}) THEN TRY_CAST(substr({c}, 1, 10) AS DATE) END)"


def _money(c: str, t: str = "DECIMAL(10,2)") -> str:
    return f"TRY_CAST({_nn(c)} AS {t})"


LINE_AMOUNT_MISMATCHES = f"""
SELECT source_file, file_row, quantity, unit_price, item_total, correct_total,
       CAST(item_total - correct_total AS DECIMAL(22,2)) AS difference
FROM (SELECT source_file, file_row, quantity,
             {_money('unit_price')} AS unit_price,
             {_money('item_total', 'DECIMAL(14,2)')} AS item_total,
             CAST(quantity * {_money('unit_price')} AS DECIMAL(21,2)) AS correct_total
      FROM sales_extract) t
WHERE item_total - correct_total IS NULL OR abs(item_total - correct_total) > 0
"""

SALE_TOTAL_MISMATCHES = f"""
WITH l AS (
  SELECT sale_id, arrived_at, source_file, file_row,
         {_money('item_total', 'DECIMAL(14,2)')} AS item_total,
         {_money('total_amount', 'DECIMAL(14,2)')} AS total_amount
  FROM sales_extract),
calc AS (SELECT sale_id, CAST(coalesce(sum(item_total), 0) AS DECIMAL(38,2)) AS calculated_total FROM l GROUP BY sale_id),
rep AS (
  SELECT sale_id, total_amount AS reported_total FROM (
    SELECT sale_id, total_amount,
           row_number() OVER (PARTITION BY sale_id ORDER BY arrived_at, source_file, file_row) AS rn
    FROM l WHERE total_amount IS NOT NULL) x WHERE rn = 1)
SELECT c.sale_id, c.calculated_total, r.reported_total,
       CAST(r.reported_total - c.calculated_total AS DECIMAL(38,2)) AS difference
FROM calc c LEFT JOIN rep r ON c.sale_id = r.sale_id
WHERE r.reported_total IS NULL OR abs(r.reported_total - c.calculated_total) > 0
"""

PRICE_ABOVE_CATALOG = f"""
SELECT source_file, file_row, sale_id, item_id, product_id,
       {_money('unit_price')} AS unit_price, {_money('catalog_price')} AS catalog_price
FROM sales_extract
WHERE {_money('unit_price')} > {_money('catalog_price')}
"""

SALE_BEFORE_SIGNUP = f"""
SELECT source_file, file_row, sale_id, customer_id, {_day('sale_date')} AS sale_date,
       {_day('signup_date')} AS signup_date,
       CAST(datediff('day', {_day('signup_date')}, {_day('sale_date')}) AS INT) AS gap_days
FROM sales_extract
WHERE {_day('sale_date')} < {_day('signup_date')}
"""

COERCE_DATES = f"""
SELECT source_file, file_row, sale_date AS sale_date_text, {_day('sale_date')} AS sale_date FROM sales_extract
"""

FILTER_BY_DAY = f"""
SELECT source_file, file_row, sale_id, item_id FROM sales_extract WHERE {_day('sale_date')} = DATE '2024-03-15'
"""

NORMALIZE_AGE_RANGE = r"""
SELECT source_file, file_row, age_range AS age_range_raw,
       CASE WHEN substr(t, 1, 2) IN ('56', '65', '66') THEN '56+' ELSE t END AS age_range
FROM (SELECT *, regexp_replace(age_range, '^\s+|\s+$', '', 'g') AS t FROM sales_extract) x
"""

PARSE_PERCENT = f"""
SELECT source_file, file_row, discount_percent AS discount_percent_text,
       TRY_CAST(replace({_nn('discount_percent')}, '%', '') AS DECIMAL(5,2)) AS discount_percent
FROM sales_extract
"""

CONFORM_TYPES = f"""
SELECT source_file, file_row,
       {_money('total_amount', 'DECIMAL(14,2)')} AS total_amount, {_money('unit_price')} AS unit_price,
       {_money('item_total', 'DECIMAL(14,2)')} AS item_total, {_money('discount_applied')} AS discount_applied,
       {_money('original_price')} AS original_price, {_money('catalog_price')} AS catalog_price,
       {_money('cost_price')} AS cost_price
FROM sales_extract
"""

AMOUNT_QUALITY_SHARE = f"""
WITH m AS (SELECT count(*) AS bad FROM ({LINE_AMOUNT_MISMATCHES}) x),
a AS (SELECT count(*) AS n FROM sales_extract)
SELECT 'consistent' AS status, a.n - m.bad AS n, CAST(round(CAST(a.n - m.bad AS DECIMAL(38,0)) * 100 / a.n, 1) AS DOUBLE) AS pct FROM a, m
UNION ALL
SELECT 'inconsistent', m.bad, CAST(round(CAST(m.bad AS DECIMAL(38,0)) * 100 / a.n, 1) AS DOUBLE) FROM a, m
"""

CHECK_NOT_NULL = """
SELECT 'customers' AS table_name, 'not_null:' || c AS rule, k AS row_key FROM (
  SELECT customer_id AS k, 'customer_id' AS c FROM wh_customers WHERE customer_id IS NULL
  UNION ALL SELECT customer_id, 'gender' FROM wh_customers WHERE gender IS NULL
  UNION ALL SELECT customer_id, 'age_range' FROM wh_customers WHERE age_range IS NULL
  UNION ALL SELECT customer_id, 'country' FROM wh_customers WHERE country IS NULL
  UNION ALL SELECT customer_id, 'signup_date' FROM wh_customers WHERE signup_date IS NULL) a
UNION ALL
SELECT 'products', 'not_null:' || c, k FROM (
  SELECT product_id AS k, 'product_id' AS c FROM wh_products WHERE product_id IS NULL
  UNION ALL SELECT product_id, 'product_name' FROM wh_products WHERE product_name IS NULL
  UNION ALL SELECT product_id, 'category' FROM wh_products WHERE category IS NULL
  UNION ALL SELECT product_id, 'brand' FROM wh_products WHERE brand IS NULL
  UNION ALL SELECT product_id, 'color' FROM wh_products WHERE color IS NULL
  UNION ALL SELECT product_id, 'size' FROM wh_products WHERE size IS NULL
  UNION ALL SELECT product_id, 'catalog_price' FROM wh_products WHERE catalog_price IS NULL
  UNION ALL SELECT product_id, 'cost_price' FROM wh_products WHERE cost_price IS NULL) b
UNION ALL
SELECT 'channels', 'not_null:' || c, k FROM (
  SELECT channel_id AS k, 'channel_id' AS c FROM wh_channels WHERE channel_id IS NULL
  UNION ALL SELECT channel_id, 'channel_name' FROM wh_channels WHERE channel_name IS NULL) c
UNION ALL
SELECT 'campaigns', 'not_null:campaign_id', campaign_id FROM wh_campaigns WHERE campaign_id IS NULL
UNION ALL
SELECT 'sales', 'not_null:' || c, k FROM (
  SELECT sale_id AS k, 'sale_id' AS c FROM wh_sales WHERE sale_id IS NULL
  UNION ALL SELECT sale_id, 'sale_date' FROM wh_sales WHERE sale_date IS NULL
  UNION ALL SELECT sale_id, 'customer_id' FROM wh_sales WHERE customer_id IS NULL
  UNION ALL SELECT sale_id, 'channel_id' FROM wh_sales WHERE channel_id IS NULL) d
UNION ALL
SELECT 'sale_items', 'not_null:' || c, k FROM (
  SELECT item_id AS k, 'item_id' AS c FROM wh_sale_items WHERE item_id IS NULL
  UNION ALL SELECT item_id, 'sale_id' FROM wh_sale_items WHERE sale_id IS NULL
  UNION ALL SELECT item_id, 'product_id' FROM wh_sale_items WHERE product_id IS NULL
  UNION ALL SELECT item_id, 'quantity' FROM wh_sale_items WHERE quantity IS NULL
  UNION ALL SELECT item_id, 'unit_price' FROM wh_sale_items WHERE unit_price IS NULL) e
"""


def _pk(table: str, key: str) -> str:
    return (
        f"SELECT '{table}' AS table_name, 'primary_key' AS rule, {key} AS row_key, count(*) AS n_rows "
        f"FROM wh_{table} GROUP BY {key} HAVING {key} IS NULL OR count(*) > 1"
    )


CHECK_PRIMARY_KEY = "\nUNION ALL\n".join(
    _pk(t, k)
    for t, k in [
        ("customers", "customer_id"),
        ("products", "product_id"),
        ("channels", "channel_id"),
        ("campaigns", "campaign_id"),
        ("sales", "sale_id"),
        ("sale_items", "item_id"),
    ]
)

CHECK_UNIQUE = """
SELECT 'channels' AS table_name, 'unique:channel_name' AS rule, channel_id AS row_key FROM wh_channels
WHERE channel_name IN (SELECT channel_name FROM wh_channels WHERE channel_name IS NOT NULL GROUP BY channel_name HAVING count(*) > 1)
UNION ALL
SELECT 'sale_items', 'unique:sale_id,product_id', i.item_id FROM wh_sale_items i
JOIN (SELECT sale_id, product_id FROM wh_sale_items WHERE sale_id IS NOT NULL AND product_id IS NOT NULL
      GROUP BY sale_id, product_id HAVING count(*) > 1) d ON i.sale_id = d.sale_id AND i.product_id = d.product_id
"""

CHECK_FOREIGN_KEYS = """
SELECT 'sales' AS table_name, 'fk:sales.customer_id' AS rule, sale_id AS row_key FROM wh_sales s
WHERE customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM wh_customers c WHERE c.customer_id = s.customer_id)
UNION ALL
SELECT 'sales', 'fk:sales.channel_id', sale_id FROM wh_sales s
WHERE channel_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM wh_channels c WHERE c.channel_id = s.channel_id)
UNION ALL
SELECT 'sales', 'fk:sales.campaign_id', sale_id FROM wh_sales s
WHERE campaign_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM wh_campaigns c WHERE c.campaign_id = s.campaign_id)
UNION ALL
SELECT 'sale_items', 'fk:sale_items.sale_id', item_id FROM wh_sale_items i
WHERE sale_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM wh_sales s WHERE s.sale_id = i.sale_id)
UNION ALL
SELECT 'sale_items', 'fk:sale_items.product_id', item_id FROM wh_sale_items i
WHERE product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM wh_products p WHERE p.product_id = i.product_id)
"""

CHECK_ALLOWED_VALUES = """
SELECT 'customers' AS table_name, 'domain:gender' AS rule, customer_id AS row_key FROM wh_customers
WHERE gender IS NOT NULL AND gender NOT IN ('Male', 'Female', 'Other')
UNION ALL
SELECT 'customers', 'domain:age_range', customer_id FROM wh_customers
WHERE age_range IS NOT NULL AND age_range NOT IN ('16-25', '26-35', '36-45', '46-55', '56+')
"""

CHECK_RANGES = """
SELECT 'products' AS table_name, 'range:catalog_price' AS rule, product_id AS row_key FROM wh_products WHERE catalog_price <= 0
UNION ALL SELECT 'products', 'range:cost_price', product_id FROM wh_products WHERE cost_price < 0
UNION ALL SELECT 'sale_items', 'range:quantity', item_id FROM wh_sale_items WHERE quantity <= 0
UNION ALL SELECT 'sale_items', 'range:unit_price', item_id FROM wh_sale_items WHERE unit_price <= 0
UNION ALL SELECT 'sale_items', 'range:discount_percent', item_id FROM wh_sale_items WHERE discount_percent < 0 OR discount_percent > 100
"""

CHECK_NOT_FUTURE = """
SELECT 'customers' AS table_name, 'not_future:signup_date' AS rule, customer_id AS row_key FROM wh_customers WHERE signup_date > DATE '2026-01-01'
UNION ALL
SELECT 'sales', 'not_future:sale_date', sale_id FROM wh_sales WHERE sale_date > DATE '2026-01-01'
"""

CHECK_NET_AMOUNT = """
SELECT 'sale_items' AS table_name, 'net_amount' AS rule, item_id AS row_key FROM wh_sale_items
WHERE quantity * unit_price * (1 - discount_percent * 0.01) < 0
"""

CHECK_CARDINALITY = """
SELECT 'sales' AS table_name, 'sale_without_line' AS rule, sale_id AS row_key FROM wh_sales s
WHERE NOT EXISTS (SELECT 1 FROM wh_sale_items i WHERE i.sale_id = s.sale_id)
UNION ALL
SELECT 'channels', 'channel_without_sale', channel_id FROM wh_channels c
WHERE NOT EXISTS (SELECT 1 FROM wh_sales s WHERE s.channel_id = c.channel_id)
"""

TABLE_COUNTS = """
SELECT 'sales' AS table_name, count(*) AS n_rows FROM wh_sales
UNION ALL SELECT 'customers', count(*) FROM wh_customers
UNION ALL SELECT 'products', count(*) FROM wh_products
"""

LATEST_SALES = """
SELECT CAST(row_number() OVER (ORDER BY sale_date DESC, sale_id DESC) AS INT) AS rank, sale_id, sale_date, customer_id
FROM wh_sales ORDER BY sale_date DESC, sale_id DESC LIMIT 5
"""

SALES_PER_DAY = """
SELECT sale_date, count(*) AS n_sales FROM wh_sales GROUP BY sale_date ORDER BY sale_date DESC LIMIT 10
"""

FACT_SALES = """
SELECT i.item_id, i.sale_id, s.customer_id, i.product_id, s.channel_id, s.campaign_id, s.sale_date,
       i.quantity, i.unit_price, i.discount_percent,
       CAST(i.quantity * i.unit_price * (1 - coalesce(i.discount_percent, 0) * 0.01) AS DECIMAL(24,6)) AS net_amount,
       coalesce(i.discount_percent, 0) > 0 AS has_discount
FROM wh_sale_items i JOIN wh_sales s ON i.sale_id = s.sale_id
"""

DAILY_REVENUE = f"""
SELECT sale_date, count(*) AS n_lines, CAST(sum(net_amount) AS DECIMAL(38,6)) AS revenue
FROM ({FACT_SALES}) f GROUP BY sale_date ORDER BY sale_date DESC LIMIT 10
"""

REVENUE_BY_CAMPAIGN = f"""
SELECT channel_campaigns AS campaign, CAST(coalesce(sum({_money('item_total', 'DECIMAL(14,2)')}), 0) AS DECIMAL(38,2)) AS revenue
FROM sales_extract WHERE channel_campaigns IS NOT NULL GROUP BY channel_campaigns
"""

DIM_CUSTOMER = "SELECT customer_id, email, gender, age_range, country FROM wh_customers"
DIM_PRODUCT = "SELECT product_id, product_name, category, brand, color, size FROM wh_products"
DIM_CAMPAIGN = "SELECT campaign_id, campaign_name FROM wh_campaigns"

DIM_DATE = """
SELECT sale_date AS date_value, CAST(year(sale_date) AS INT) AS year, CAST(month(sale_date) AS INT) AS month,
       CAST(day(sale_date) AS INT) AS day, CAST(dayofweek(sale_date) AS INT) AS day_of_week,
       rpad(monthname(sale_date), 9, ' ') AS month_name, rpad(dayname(sale_date), 9, ' ') AS day_name,
       CAST(quarter(sale_date) AS INT) AS quarter, dayofweek(sale_date) IN (0, 6) AS is_weekend
FROM wh_sales
"""

DERIVED_LINE_AMOUNTS = """
SELECT i.item_id, i.sale_id, i.product_id, CAST(i.quantity * i.unit_price AS DECIMAL(21,2)) AS item_total,
       p.catalog_price AS original_price, CAST(p.catalog_price - i.unit_price AS DECIMAL(11,2)) AS discount_applied
FROM wh_sale_items i LEFT JOIN wh_products p ON i.product_id = p.product_id
"""

DERIVED_SALE_TOTALS = """
SELECT sale_id, CAST(sum(quantity * unit_price) AS DECIMAL(31,2)) AS total_amount FROM wh_sale_items GROUP BY sale_id
"""

SHAPE = "SELECT count(*) AS n_rows, 32 AS n_columns FROM sales_extract"

DUPLICATE_COUNT = """
SELECT (SELECT count(*) FROM sales_extract) - (SELECT count(*) FROM (SELECT DISTINCT sale_id, item_id FROM sales_extract) d) AS n
"""

DISTINCT_COUNTS = "SELECT count(DISTINCT sale_id) AS n_sale_id, count(DISTINCT item_id) AS n_item_id FROM sales_extract"

VALUE_COUNTS = "SELECT channel AS value, count(*) AS n FROM sales_extract WHERE channel IS NOT NULL GROUP BY channel"

VALUE_COUNTS_WITH_NULL = "SELECT channel_campaigns AS value, count(*) AS n FROM sales_extract GROUP BY channel_campaigns"

DEPENDENCY_PRODUCT = """
SELECT 'product_name' AS column_name, coalesce(max(a), 0) AS max_distinct, coalesce(max(a), 0) <= 1 AS holds FROM (SELECT count(DISTINCT product_name) a FROM sales_extract GROUP BY product_id) x
UNION ALL SELECT 'category', coalesce(max(a), 0), coalesce(max(a), 0) <= 1 FROM (SELECT count(DISTINCT category) a FROM sales_extract GROUP BY product_id) y
UNION ALL SELECT 'brand', coalesce(max(a), 0), coalesce(max(a), 0) <= 1 FROM (SELECT count(DISTINCT brand) a FROM sales_extract GROUP BY product_id) z
"""

DEPENDENCY_CUSTOMER = """
SELECT 'email' AS column_name, coalesce(max(a), 0) AS max_distinct, coalesce(max(a), 0) <= 1 AS holds
FROM (SELECT count(DISTINCT email) a FROM sales_extract GROUP BY customer_id) x
"""

LATE_ARRIVALS_BY_DAY = f"""
SELECT d AS sale_date, count(*) AS n_lines,
       count(*) FILTER (WHERE datediff('day', d, CAST(timezone('UTC', arrived_at) AS DATE)) > 1) AS n_late,
       CAST(max(datediff('day', d, CAST(timezone('UTC', arrived_at) AS DATE))) AS INT) AS max_delay_days,
       max(arrived_at) AS last_arrival
FROM (SELECT {_day('sale_date')} AS d, arrived_at FROM sales_extract) x WHERE d IS NOT NULL GROUP BY d
"""

_CLEAN_BATCH = f"""
SELECT *, {_day('sale_date')} AS d FROM sales_extract WHERE {_day('sale_date')} IS NOT NULL
"""

EXTRACT_SALE_ITEMS = f"""
SELECT d AS sale_date, item_id, sale_id, product_id, quantity, unit_price, discount_percent FROM (
  SELECT d, item_id, sale_id, product_id, quantity, {_money('unit_price')} AS unit_price,
         TRY_CAST(replace({_nn('discount_percent')}, '%', '') AS DECIMAL(5,2)) AS discount_percent,
         row_number() OVER (PARTITION BY d, sale_id, product_id ORDER BY arrived_at, source_file, file_row) AS rn
  FROM ({_CLEAN_BATCH}) b) x WHERE rn = 1
"""

DAILY_REVENUE_FROM_EXTRACT = f"""
SELECT sale_date, count(*) AS n_lines,
       CAST(sum(CAST(quantity * unit_price * (1 - coalesce(discount_percent, 0) * 0.01) AS DECIMAL(24,6))) AS DECIMAL(38,6)) AS revenue
FROM ({EXTRACT_SALE_ITEMS}) f GROUP BY sale_date ORDER BY sale_date DESC LIMIT 10
"""

DISTINCT_LABELS = f"""
SELECT label, CAST(row_number() OVER (ORDER BY f_d, f_a, f_s, f_r, label) AS INT) AS first_rank FROM (
  SELECT label, f_d, f_a, f_s, f_r FROM (
    SELECT label, d AS f_d, arrived_at AS f_a, source_file AS f_s, file_row AS f_r,
           row_number() OVER (PARTITION BY label ORDER BY d, arrived_at, source_file, file_row) AS rn
    FROM (SELECT regexp_replace({_nn('channel')}, '[^\\x00-\\x7F]', '', 'g') AS label, d, arrived_at, source_file, file_row
          FROM ({_CLEAN_BATCH}) b) y WHERE label IS NOT NULL) z WHERE rn = 1) w
"""

SALES_DISTRIBUTION = f"""
WITH f AS ({FACT_SALES}),
j AS (SELECT f.net_amount, p.category, c.channel_name, u.country FROM f
      LEFT JOIN wh_products p ON f.product_id = p.product_id
      LEFT JOIN wh_channels c ON f.channel_id = c.channel_id
      LEFT JOIN wh_customers u ON f.customer_id = u.customer_id)
SELECT 'category' AS dimension, category AS value, count(*) AS n_lines, CAST(sum(net_amount) AS DECIMAL(38,6)) AS revenue FROM j GROUP BY category
UNION ALL SELECT 'channel', channel_name, count(*), CAST(sum(net_amount) AS DECIMAL(38,6)) FROM j GROUP BY channel_name
UNION ALL SELECT 'country', country, count(*), CAST(sum(net_amount) AS DECIMAL(38,6)) FROM j GROUP BY country
"""


def _summary(values_sql: str) -> str:
    return f"""
SELECT count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM (SELECT CAST(v AS DOUBLE) AS v FROM ({values_sql}) s) t WHERE v IS NOT NULL
"""


SIGNUP_GAP_SUMMARY = _summary(f"SELECT gap_days AS v FROM ({SALE_BEFORE_SIGNUP}) x")
SALE_GAP_SUMMARY = _summary(f"SELECT abs(difference) AS v FROM ({SALE_TOTAL_MISMATCHES}) x")
ITEMS_PER_SALE = _summary("SELECT count(item_id) AS v FROM sales_extract GROUP BY sale_id")
DATES_PER_SALE = _summary(f"SELECT count(DISTINCT {_day('sale_date')}) AS v FROM sales_extract GROUP BY sale_id")

# Job name -> statement.
_FACT = """(SELECT i.*, s.sale_date, s.channel_id,
       i.quantity * i.unit_price * (100 - COALESCE(i.discount_percent, 0)) / 100 AS net
FROM wh_sale_items i JOIN wh_sales s ON i.sale_id = s.sale_id)"""

DIM_CHANNEL = "SELECT channel_id, channel_name FROM wh_channels"

DAILY_REVENUE_BY_CHANNEL = f"""
SELECT f.sale_date, f.channel_id, MAX(c.channel_name) AS channel_name, COUNT(*) AS n_lines, SUM(f.net) AS revenue
FROM {_FACT} f LEFT JOIN wh_channels c ON f.channel_id = c.channel_id
GROUP BY f.sale_date, f.channel_id
"""

PRODUCT_MARGIN = f"""
WITH f AS (SELECT product_id, SUM(quantity) AS units, SUM(net) AS revenue FROM {_FACT} x GROUP BY product_id),
     b AS (SELECT COALESCE(p.product_id, f.product_id) AS product_id, p.product_name, p.category,
                  COALESCE(f.units, 0) AS units, COALESCE(f.revenue, 0) AS revenue,
                  CASE WHEN p.product_id IS NOT NULL THEN COALESCE(f.units, 0) * p.cost_price END AS cost
           FROM wh_products p FULL JOIN f ON p.product_id = f.product_id)
SELECT *, revenue - cost AS margin,
       CASE WHEN revenue <> 0 THEN 100 * CAST(revenue - cost AS DOUBLE) / CAST(revenue AS DOUBLE) END AS margin_pct
FROM b
"""

CUSTOMER_RETENTION = f"""
WITH f AS ({FACT_SALES}),
firsts AS (SELECT customer_id, date_trunc('month', min(sale_date)) AS m0 FROM wh_sales GROUP BY customer_id),
sizes AS (SELECT m0, count(*) AS cohort_size FROM firsts GROUP BY m0),
v AS (SELECT s.sale_id, s.customer_id, m0, date_diff('month', m0, date_trunc('month', s.sale_date)) AS since
      FROM wh_sales s JOIN firsts USING (customer_id)),
r AS (SELECT sale_id, sum(net_amount) AS net FROM f GROUP BY sale_id)
SELECT CAST(v.m0 AS DATE) AS cohort_month, CAST(since AS INTEGER) AS months_since,
       count(DISTINCT customer_id) AS n_customers, any_value(cohort_size) AS cohort_size,
       100.0 * count(DISTINCT customer_id) / any_value(cohort_size) AS retention_pct,
       coalesce(sum(net), 0) AS revenue
FROM v JOIN sizes ON sizes.m0 = v.m0 LEFT JOIN r ON r.sale_id = v.sale_id
GROUP BY v.m0, since
"""

PRODUCTS_BOUGHT_TOGETHER = """
WITH h AS (SELECT DISTINCT sale_id, product_id FROM wh_sale_items),
n AS (SELECT product_id, count(*) AS n FROM h GROUP BY product_id),
p AS (SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS n_sales
      FROM h a JOIN h b ON a.sale_id = b.sale_id AND a.product_id < b.product_id GROUP BY 1, 2)
SELECT product_a, product_b, n_sales, n_sales / x.n AS share_a, n_sales / y.n AS share_b,
       n_sales * (SELECT count(DISTINCT sale_id) FROM h) / (x.n * y.n) AS lift
FROM p JOIN n x ON x.product_id = product_a JOIN n y ON y.product_id = product_b
"""


def _ascii(c: str) -> str:
    return f"regexp_replace({_nn(c)}, '[^\\x00-\\x7F]', '', 'g')"


def _rule(table: str, rule: str, broken: str) -> str:
    return f"SELECT source_file, file_row, '{table}' AS table_name, '{rule}' AS rule FROM l WHERE {broken}"


_LINES = f"""
WITH t AS (
  SELECT source_file, file_row, item_id, sale_id, product_id, customer_id, quantity,
         {_day('sale_date')} AS sale_date, {_day('signup_date')} AS signup_date,
         {', '.join(f'{_ascii(c)} AS {c}' for c in ['channel', 'channel_campaigns', 'product_name', 'category', 'brand', 'color', 'size', 'gender', 'country', 'first_name', 'last_name', 'email'])},
         regexp_replace({_ascii('age_range')}, '^\\s+|\\s+$', '', 'g') AS age,
         {', '.join(f'{_nn(c)} AS {c}_text, {_money(c)} AS {c}' for c in ['catalog_price', 'cost_price', 'unit_price'])},
         {_nn('discount_percent')} AS discount_percent_text,
         TRY_CAST(replace({_nn('discount_percent')}, '%', '') AS DECIMAL(5,2)) AS discount_percent
  FROM sales_extract),
l AS (SELECT *, CASE WHEN substr(age, 1, 2) IN ('56', '65', '66') THEN '56+' ELSE age END AS age_range FROM t),
held AS (SELECT item_id, sale_id, product_id FROM sales_extract UNION SELECT item_id, sale_id, product_id FROM wh_sale_items)
"""

LOAD_WITH_QUARANTINE = _LINES + "SELECT DISTINCT * FROM (" + "\nUNION ALL ".join(
    [_rule("customers", f"not_null:{c}", f"{c} IS NULL") for c in ["customer_id", "gender", "age_range", "country", "signup_date"]]
    + [_rule("products", f"not_null:{c}", f"{c} IS NULL") for c in ["product_id", "product_name", "category", "brand", "color", "size"]]
    + [_rule("products", f"not_null:{c}", f"{c}_text IS NULL") for c in ["catalog_price", "cost_price"]]
    + [_rule("sales", f"not_null:{c}", f"{c} IS NULL") for c in ["sale_id", "sale_date", "customer_id"]]
    + [_rule("sales", "not_null:channel_id", "channel IS NULL")]
    + [_rule("sale_items", f"not_null:{c}", f"{c} IS NULL") for c in ["item_id", "sale_id", "product_id", "quantity"]]
    + [_rule("sale_items", "not_null:unit_price", "unit_price_text IS NULL")]
    + [_rule("products", f"numeric:{c}", f"{c}_text IS NOT NULL AND {c} IS NULL") for c in ["catalog_price", "cost_price"]]
    + [_rule("sale_items", f"numeric:{c}", f"{c}_text IS NOT NULL AND {c} IS NULL") for c in ["unit_price", "discount_percent"]]
    + [
        _rule("customers", "domain:gender", "gender NOT IN ('Male', 'Female', 'Other')"),
        _rule("customers", "domain:age_range", "age_range NOT IN ('16-25', '26-35', '36-45', '46-55', '56+')"),
        _rule("customers", "not_future:signup_date", "signup_date > DATE '2026-01-01'"),
        _rule("sales", "not_future:sale_date", "sale_date > DATE '2026-01-01'"),
        _rule("products", "range:catalog_price", "catalog_price <= 0"),
        _rule("products", "range:cost_price", "cost_price < 0"),
        _rule("sale_items", "range:quantity", "quantity <= 0"),
        _rule("sale_items", "range:unit_price", "unit_price <= 0"),
        _rule("sale_items", "range:discount_percent", "discount_percent NOT BETWEEN 0 AND 100"),
        _rule("sale_items", "net_amount", "quantity * unit_price * (100 - discount_percent) < 0"),
        _rule("sale_items", "primary_key", "item_id IN (SELECT item_id FROM held GROUP BY item_id HAVING count(*) > 1)"),
    ]
    + [
        _rule(table, f"length:{name}", f"length(rtrim({column}, ' ')) > {most}")
        for table, name, column, most in [
            ("customers", "email", "email", 255),
            ("customers", "first_name", "first_name", 50),
            ("customers", "last_name", "last_name", 50),
            ("customers", "gender", "gender", 10),
            ("customers", "age_range", "age_range", 20),
            ("customers", "country", "country", 50),
            ("products", "product_name", "product_name", 255),
            ("products", "category", "category", 100),
            ("products", "brand", "brand", 100),
            ("products", "color", "color", 50),
            ("products", "size", "size", 20),
            ("channels", "channel_name", "channel", 100),
            ("campaigns", "campaign_name", "channel_campaigns", 100),
        ]
    ]
) + ") x"

CAMPAIGN_ACQUISITION = """
WITH paid AS (
  SELECT sale_id, sum(CAST(quantity * unit_price * (1 - coalesce(discount_percent, 0) / 100.0) AS DECIMAL(38,6))) AS paid
  FROM wh_sale_items GROUP BY sale_id
), visits AS (
  SELECT s.*, coalesce(p.paid, 0) AS paid, row_number() OVER w AS nth, count(*) OVER (PARTITION BY customer_id) AS n
  FROM wh_sales s LEFT JOIN paid p USING (sale_id) WINDOW w AS (PARTITION BY customer_id ORDER BY sale_date, sale_id)
), won AS (
  SELECT v.*, f.campaign_id AS won_by FROM visits v JOIN visits f ON v.customer_id = f.customer_id AND f.nth = 1
)
SELECT won_by AS campaign_id, c.campaign_name, count(DISTINCT customer_id) AS n_customers,
       count(DISTINCT CASE WHEN n > 1 THEN customer_id END) AS n_returning,
       coalesce(sum(CASE WHEN nth = 1 THEN paid END), 0) AS first_revenue, coalesce(sum(CASE WHEN nth > 1 THEN paid END), 0) AS later_revenue
FROM won LEFT JOIN wh_campaigns c ON c.campaign_id = won_by GROUP BY ALL
"""

REFERENCE_SQL = {
    "campaign_acquisition": CAMPAIGN_ACQUISITION,
    "load_with_quarantine": LOAD_WITH_QUARANTINE,
    "customer_retention": CUSTOMER_RETENTION,
    "products_bought_together": PRODUCTS_BOUGHT_TOGETHER,
    "dim_channel": DIM_CHANNEL,
    "daily_revenue_by_channel": DAILY_REVENUE_BY_CHANNEL,
    "product_margin": PRODUCT_MARGIN,
    "line_amount_mismatches": LINE_AMOUNT_MISMATCHES,
    "sale_total_mismatches": SALE_TOTAL_MISMATCHES,
    "price_above_catalog": PRICE_ABOVE_CATALOG,
    "sale_before_signup": SALE_BEFORE_SIGNUP,
    "coerce_dates": COERCE_DATES,
    "filter_by_day": FILTER_BY_DAY,
    "normalize_age_range": NORMALIZE_AGE_RANGE,
    "parse_percent": PARSE_PERCENT,
    "conform_types": CONFORM_TYPES,
    "amount_quality_share": AMOUNT_QUALITY_SHARE,
    "check_not_null": CHECK_NOT_NULL,
    "check_primary_key": CHECK_PRIMARY_KEY,
    "check_unique": CHECK_UNIQUE,
    "check_foreign_keys": CHECK_FOREIGN_KEYS,
    "check_allowed_values": CHECK_ALLOWED_VALUES,
    "check_ranges": CHECK_RANGES,
    "check_not_future": CHECK_NOT_FUTURE,
    "check_net_amount": CHECK_NET_AMOUNT,
    "check_cardinality": CHECK_CARDINALITY,
    "table_counts": TABLE_COUNTS,
    "latest_sales": LATEST_SALES,
    "sales_per_day": SALES_PER_DAY,
    "fact_sales": FACT_SALES,
    "daily_revenue": DAILY_REVENUE,
    "revenue_by_campaign": REVENUE_BY_CAMPAIGN,
    "dim_customer": DIM_CUSTOMER,
    "dim_product": DIM_PRODUCT,
    "dim_campaign": DIM_CAMPAIGN,
    "dim_date": DIM_DATE,
    "derived_line_amounts": DERIVED_LINE_AMOUNTS,
    "derived_sale_totals": DERIVED_SALE_TOTALS,
    "shape": SHAPE,
    "duplicate_count": DUPLICATE_COUNT,
    "distinct_counts": DISTINCT_COUNTS,
    "value_counts": VALUE_COUNTS,
    "value_counts_with_null": VALUE_COUNTS_WITH_NULL,
    "dependency_product": DEPENDENCY_PRODUCT,
    "dependency_customer": DEPENDENCY_CUSTOMER,
    "late_arrivals_by_day": LATE_ARRIVALS_BY_DAY,
    "extract_sale_items": EXTRACT_SALE_ITEMS,
    "daily_revenue_from_extract": DAILY_REVENUE_FROM_EXTRACT,
    "distinct_labels": DISTINCT_LABELS,
    "sales_distribution": SALES_DISTRIBUTION,
    "signup_gap_summary": SIGNUP_GAP_SUMMARY,
    "sale_gap_summary": SALE_GAP_SUMMARY,
    "items_per_sale": ITEMS_PER_SALE,
    "dates_per_sale": DATES_PER_SALE,
}
