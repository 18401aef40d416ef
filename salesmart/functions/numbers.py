"""Money, percent and amount expressions, all in exact decimal arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.functions.text import null_markers
from salesmart.model import PERCENT_TYPE


def parse_money(c: Column, dtype: T.DecimalType) -> Column:
    """Read money text as a decimal rounded half-up to the type's scale.

    Markers and unreadable text give NULL; float noise such as
    59.970000000000002 rounds away.
    """
    return null_markers(c).try_cast(dtype)


def parse_percent(c: Column, dtype: T.DecimalType = PERCENT_TYPE) -> Column:
    """Remove every % and read the rest as a number: 10% is 10, not 0.10."""
    return F.regexp_replace(null_markers(c), "%", "").try_cast(dtype)


def net_amount(quantity: Column, unit_price: Column, discount: Column) -> Column:
    """quantity x unit_price x (1 - discount/100), exact; decimal(24,6).

    The discount is used as given, so a NULL discount gives NULL.
    """
    q = quantity.cast(T.DecimalType(10, 0))
    factor = F.lit(1).cast(T.DecimalType(3, 0)) - discount * F.lit("0.01").cast(T.DecimalType(2, 2))
    return (q * unit_price * factor).cast(T.DecimalType(24, 6))


def net_amount_or_full(quantity: Column, unit_price: Column, discount: Column) -> Column:
    """net_amount with a missing discount read as no discount."""
    return net_amount(quantity, unit_price, F.coalesce(discount, F.lit(0).cast(PERCENT_TYPE)))


def line_total(quantity: Column, unit_price: Column) -> Column:
    """quantity x unit_price as decimal(21,2)."""
    return (quantity.cast(T.DecimalType(10, 0)) * unit_price).cast(T.DecimalType(21, 2))
