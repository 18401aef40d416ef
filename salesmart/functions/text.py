"""Text cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesmart.model import AGE_FOLD_PREFIXES, AGE_FOLD_TARGET, NULL_MARKERS


def is_marker(c: Column, markers: list[str] = NULL_MARKERS) -> Column:
    """True when a text value is one of the missing-value markers."""
    return c.isin(markers)


def null_markers(c: Column, markers: list[str] = NULL_MARKERS) -> Column:
    """Turn missing-value markers into NULL; other text, spaces included, stays.

    The markers, none of which may hold a comma, are looked up in one list. An
    array function around the look-up keeps it out of the code that Spark generates
    for a whole stage: for every column of a wide table that code would grow too long
    for the JVM to compile.
    """
    listed = F.lit(",".join(markers))
    return F.when(F.exists(F.array(c), lambda text: F.find_in_set(text, listed) == 0), c)


def is_missing(c: Column, markers: list[str] = NULL_MARKERS) -> Column:
    """NULL or a missing-value marker."""
    return c.isNull() | c.isin(markers)


def strip_non_ascii(c: Column) -> Column:
    """Delete every character with a code point of 128 or above; NULL stays NULL."""
    return F.regexp_replace(c, r"[^\x00-\x7F]", "")


def trim_whitespace(c: Column) -> Column:
    """Remove leading and trailing whitespace, tabs and line breaks included."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def normalize_age_range(c: Column) -> Column:
    """Trim, then fold labels starting with 56, 65 or 66 into 56+."""
    t = trim_whitespace(c)
    return F.when(F.substring(t, 1, 2).isin(AGE_FOLD_PREFIXES), F.lit(AGE_FOLD_TARGET)).otherwise(t)
