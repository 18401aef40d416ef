"""Cleaning the raw extract into typed lines.

All steps are narrow column expressions in one projection, so cleaning is a
single pipelined stage that Spark fuses with the scan and the next operator.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.functions.dates import parse_day
from salesmart.functions.numbers import parse_money, parse_percent
from salesmart.functions.text import normalize_age_range, null_markers, strip_non_ascii
from salesmart.model import DATE_COLUMNS, MONEY_TYPES, TEXT_COLUMNS

CLEAN_TYPES = {
    **{c: T.DateType() for c in DATE_COLUMNS},
    **MONEY_TYPES,
    "discount_percent": T.DecimalType(5, 2),
}


def clean_extract(df: DataFrame, strip_text: bool = True) -> DataFrame:
    """Typed, cleaned lines, one per extract row (repeats stay).

    Markers become NULL; dates parse from ISO text (a time part is dropped,
    anything else is NULL); non-ASCII characters are deleted from the label
    and attribute text; age ranges are trimmed and folded; the percent sign
    is removed from discounts; money is read as two-decimal values rounded
    half-up. Other columns are copied unchanged.
    """
    out = []
    for name in df.columns:
        c = F.col(name)
        if name in DATE_COLUMNS:
            e = parse_day(null_markers(c))
        elif name in MONEY_TYPES:
            e = parse_money(c, MONEY_TYPES[name])
        elif name == "discount_percent":
            e = parse_percent(c)
        elif name in TEXT_COLUMNS:
            e = null_markers(c)
            if strip_text:
                e = strip_non_ascii(e)
            if name == "age_range":
                e = normalize_age_range(e)
        else:
            e = c
        out.append(e.alias(name))
    return df.select(*out)


def coerce_dates(df: DataFrame, column: str = "sale_date") -> DataFrame:
    """The raw text date next to its parsed value."""
    return df.select(
        "source_file",
        "file_row",
        F.col(column).alias(f"{column}_text"),
        parse_day(null_markers(F.col(column))).alias(column),
    )


def dated_between(df: DataFrame, first: _dt.date, last: _dt.date, column: str = "sale_date") -> DataFrame:
    """Raw lines whose text date can lie in a span of days.

    Every date that parses starts with its ISO day, so plain text bounds lose
    none of them, and unlike the parsed date they reach the scan.
    """
    return df.filter((F.col(column) >= first.isoformat()) & (F.col(column) <= last.isoformat() + "~"))


def filter_by_day(df: DataFrame, day: _dt.date, column: str = "sale_date") -> DataFrame:
    """Lines whose parsed date equals `day`; unparsable dates drop silently."""
    return dated_between(df, day, day, column).filter(parse_day(null_markers(F.col(column))) == F.lit(day))


def strip_non_ascii_columns(df: DataFrame, columns: list[str] = TEXT_COLUMNS) -> DataFrame:
    """Delete non-ASCII characters from the given text columns, in one projection."""
    return df.select(*[strip_non_ascii(F.col(c)).alias(c) if c in columns else F.col(c) for c in df.columns])


def normalize_nulls_counts(df: DataFrame) -> DataFrame:
    """Per string column: NULLs before and after turning markers into NULL.

    One aggregation pass computes every column's two counts; the result is
    unpivoted into one row per column.
    """
    cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    aggs = []
    for c in cols:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"b_{c}"))
        aggs.append(F.count_if(null_markers(F.col(c)).isNull()).alias(f"a_{c}"))
    wide = df.agg(*aggs)
    pairs = [F.struct(F.lit(c).alias("column_name"), F.col(f"b_{c}").alias("n_null_before"), F.col(f"a_{c}").alias("n_null_after")) for c in cols]
    return wide.select(F.explode(F.array(*pairs)).alias("r")).select("r.*")
