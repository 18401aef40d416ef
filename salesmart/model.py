"""Declarative model of the sales data: schemas, entities, keys and rules.

Everything else in the package is generic over column names; this module is
the one place that says what the retail sales model looks like.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Text values that mean "no value" in a delivered extract.
NULL_MARKERS = ["", "NA", "N/A", "NULL", "null", "NaN", "nan", "None"]

# Columns that record where a row came from and in which order it arrived.
FILE_ORDER = ["arrived_at", "source_file", "file_row"]

# The raw line extract as it lands: money and dates are still text.
EXTRACT_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("file_row", T.LongType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("sale_id", T.LongType()),
        T.StructField("sale_date", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("channel_campaigns", T.StringType()),
        T.StructField("total_amount", T.StringType()),
        T.StructField("item_id", T.LongType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("unit_price", T.StringType()),
        T.StructField("item_total", T.StringType()),
        T.StructField("discounted", T.IntegerType()),
        T.StructField("discount_applied", T.StringType()),
        T.StructField("discount_percent", T.StringType()),
        T.StructField("original_price", T.StringType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("brand", T.StringType()),
        T.StructField("color", T.StringType()),
        T.StructField("size", T.StringType()),
        T.StructField("catalog_price", T.StringType()),
        T.StructField("cost_price", T.StringType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("gender", T.StringType()),
        T.StructField("age_range", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("signup_date", T.StringType()),
    ]
)

# Text date columns of the extract, parsed to dates when cleaning.
DATE_COLUMNS = ["sale_date", "signup_date"]

# Money text columns and the decimal type each is read into.
MONEY_TYPES = {
    "total_amount": T.DecimalType(14, 2),
    "unit_price": T.DecimalType(10, 2),
    "item_total": T.DecimalType(14, 2),
    "discount_applied": T.DecimalType(10, 2),
    "original_price": T.DecimalType(10, 2),
    "catalog_price": T.DecimalType(10, 2),
    "cost_price": T.DecimalType(10, 2),
}

PERCENT_TYPE = T.DecimalType(5, 2)

# Text columns whose non-ASCII characters are deleted when cleaning.
TEXT_COLUMNS = [
    "channel",
    "channel_campaigns",
    "product_name",
    "category",
    "brand",
    "color",
    "size",
    "gender",
    "age_range",
    "country",
    "first_name",
    "last_name",
    "email",
]

# Allowed age labels; raw labels starting with these prefixes fold into "56+".
AGE_FOLD_PREFIXES = ["56", "65", "66"]
AGE_FOLD_TARGET = "56+"


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


# The six normalized warehouse tables; the first column is the primary key.
WAREHOUSE_SCHEMAS = {
    "customers": _schema(
        ("customer_id", T.LongType()),
        ("email", T.StringType()),
        ("first_name", T.StringType()),
        ("last_name", T.StringType()),
        ("gender", T.StringType()),
        ("age_range", T.StringType()),
        ("country", T.StringType()),
        ("signup_date", T.DateType()),
    ),
    "products": _schema(
        ("product_id", T.LongType()),
        ("product_name", T.StringType()),
        ("category", T.StringType()),
        ("brand", T.StringType()),
        ("color", T.StringType()),
        ("size", T.StringType()),
        ("catalog_price", T.DecimalType(10, 2)),
        ("cost_price", T.DecimalType(10, 2)),
    ),
    "channels": _schema(("channel_id", T.LongType()), ("channel_name", T.StringType())),
    "campaigns": _schema(("campaign_id", T.LongType()), ("campaign_name", T.StringType())),
    "sales": _schema(
        ("sale_id", T.LongType()),
        ("sale_date", T.DateType()),
        ("customer_id", T.LongType()),
        ("channel_id", T.LongType()),
        ("campaign_id", T.LongType()),
    ),
    "sale_items": _schema(
        ("item_id", T.LongType()),
        ("sale_id", T.LongType()),
        ("product_id", T.LongType()),
        ("quantity", T.IntegerType()),
        ("unit_price", T.DecimalType(10, 2)),
        ("discount_percent", T.DecimalType(5, 2)),
    ),
}

# Load order: parents before children.
TABLE_ORDER = ["customers", "products", "channels", "campaigns", "sales", "sale_items"]

# Stored table names in a warehouse folder.
STORED_PREFIX = "wh_"


def primary_key(table: str) -> str:
    return WAREHOUSE_SCHEMAS[table].fieldNames()[0]


def columns(table: str) -> list[str]:
    return WAREHOUSE_SCHEMAS[table].fieldNames()


# Columns of the entity tuples split out of each extract line.
CUSTOMER_COLUMNS = columns("customers")
PRODUCT_COLUMNS = columns("products")
SALE_COLUMNS = columns("sales")
LINE_COLUMNS = ["item_id", "quantity", "unit_price", "discount_percent"]

# Required (NOT NULL) columns per table.
REQUIRED = {
    "customers": ["customer_id", "gender", "age_range", "country", "signup_date"],
    "products": columns("products"),
    "channels": ["channel_id", "channel_name"],
    "campaigns": ["campaign_id"],
    "sales": ["sale_id", "sale_date", "customer_id", "channel_id"],
    "sale_items": ["item_id", "sale_id", "product_id", "quantity", "unit_price"],
}

# Allowed values (case-sensitive) per (table, column).
ALLOWED_VALUES = {
    ("customers", "gender"): ["Male", "Female", "Other"],
    ("customers", "age_range"): ["16-25", "26-35", "36-45", "46-55", "56+"],
}

# Range rules per (table, column): (lower, lower_inclusive, upper, upper_inclusive).
RANGES = {
    ("products", "catalog_price"): (0, False, None, False),
    ("products", "cost_price"): (0, True, None, False),
    ("sale_items", "quantity"): (0, False, None, False),
    ("sale_items", "unit_price"): (0, False, None, False),
    ("sale_items", "discount_percent"): (0, True, 100, True),
}

# Dates that may not lie after the reference day.
NOT_FUTURE = {("customers", "signup_date"), ("sales", "sale_date")}

# Declared text lengths, counted without trailing spaces.
TEXT_LENGTHS = {
    ("customers", "email"): 255,
    ("customers", "first_name"): 50,
    ("customers", "last_name"): 50,
    ("customers", "gender"): 10,
    ("customers", "age_range"): 20,
    ("customers", "country"): 50,
    ("products", "product_name"): 255,
    ("products", "category"): 100,
    ("products", "brand"): 100,
    ("products", "color"): 50,
    ("products", "size"): 20,
    ("channels", "channel_name"): 100,
    ("campaigns", "campaign_name"): 100,
}

# Declared numeric precision and scale.
NUMERIC_BOUNDS = {
    ("products", "catalog_price"): (10, 2),
    ("products", "cost_price"): (10, 2),
    ("sale_items", "unit_price"): (10, 2),
    ("sale_items", "discount_percent"): (5, 2),
}

# References: (child table, column) -> parent table; the parent key is its first column.
FOREIGN_KEYS = [
    ("sales", "customer_id", "customers"),
    ("sales", "channel_id", "channels"),
    ("sales", "campaign_id", "campaigns"),
    ("sale_items", "sale_id", "sales"),
    ("sale_items", "product_id", "products"),
]

# Uniqueness rules besides the primary keys.
UNIQUE = [("channels", ["channel_name"]), ("sale_items", ["sale_id", "product_id"])]

# Cardinality rules, reported but never blocking: (parent, key, child, rule name).
CARDINALITY = [
    ("sales", "sale_id", "sale_items", "sale_without_line"),
    ("channels", "channel_id", "sales", "channel_without_sale"),
]

VIOLATION_SCHEMA = _schema(
    ("table_name", T.StringType()), ("rule", T.StringType()), ("row_key", T.LongType())
)
