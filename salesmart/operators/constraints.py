"""Key and domain rules of the warehouse as data-quality queries.

Every check returns one row per violation: (table_name, rule, row_key),
row_key being the row's id. Row rules of one table share a single scan: each
row yields an array of the rules it breaks, which is exploded. NULL passes
every rule except not_null, as a SQL CHECK does.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.numbers import net_amount
from salesmart.model import (
    ALLOWED_VALUES,
    CARDINALITY,
    FOREIGN_KEYS,
    NOT_FUTURE,
    NUMERIC_BOUNDS,
    RANGES,
    REQUIRED,
    TABLE_ORDER,
    TEXT_LENGTHS,
    UNIQUE,
    VIOLATION_SCHEMA,
    primary_key,
)

ROW_RULE_KINDS = ("not_null", "domain", "range", "not_future", "net_amount", "length", "numeric")


def _bad(e: Column) -> Column:
    return F.coalesce(e, F.lit(False))


def row_rules(table: str, columns: list[str], as_of, kinds=ROW_RULE_KINDS) -> list[tuple[str, Column]]:
    """(rule name, violation predicate) for every row rule of a table."""
    rules: list[tuple[str, Column]] = []
    has = set(columns)
    if "not_null" in kinds:
        rules += [(f"not_null:{c}", F.col(c).isNull()) for c in REQUIRED[table] if c in has]
    if "domain" in kinds:
        rules += [(f"domain:{c}", _bad(~F.col(c).isin(v))) for (t, c), v in ALLOWED_VALUES.items() if t == table and c in has]
    if "range" in kinds:
        for (t, c), (lo, lo_inc, hi, hi_inc) in RANGES.items():
            if t != table or c not in has:
                continue
            bad = F.lit(False)
            if lo is not None:
                bad = bad | _bad(F.col(c) < lo if lo_inc else F.col(c) <= lo)
            if hi is not None:
                bad = bad | _bad(F.col(c) > hi if hi_inc else F.col(c) >= hi)
            rules.append((f"range:{c}", bad))
    if "not_future" in kinds:
        day = F.current_date() if as_of is None else F.lit(as_of).cast("date")
        rules += [(f"not_future:{c}", _bad(F.col(c) > day)) for t, c in sorted(NOT_FUTURE) if t == table and c in has]
    if "net_amount" in kinds and table == "sale_items" and {"quantity", "unit_price", "discount_percent"} <= has:
        rules.append(("net_amount", _bad(net_amount(F.col("quantity"), F.col("unit_price"), F.col("discount_percent")) < 0)))
    if "length" in kinds:
        rules += [
            (f"length:{c}", _bad(F.length(F.rtrim(F.col(c))) > n)) for (t, c), n in TEXT_LENGTHS.items() if t == table and c in has
        ]
    if "numeric" in kinds:
        for (t, c), (p, s) in NUMERIC_BOUNDS.items():
            if t == table and c in has:
                v = F.col(c).cast("decimal(38,10)")
                rules.append((f"numeric:{c}", _bad((F.abs(v) >= F.lit(10 ** (p - s))) | (v != F.round(v, s)))))
    return rules


def row_violations(df: DataFrame, table: str, as_of=None, kinds=ROW_RULE_KINDS, key: str | None = None, keep: list[str] | None = None) -> DataFrame:
    """All row-rule violations of one table in a single pass over it."""
    rules = row_rules(table, df.columns, as_of, kinds)
    key = key or primary_key(table)
    keep = keep or []
    if not rules:
        return df.sparkSession.createDataFrame([], VIOLATION_SCHEMA).select(*VIOLATION_SCHEMA.fieldNames(), *[F.lit(None).alias(k) for k in keep])
    broken = F.array_compact(F.array(*[F.when(bad, F.lit(name)) for name, bad in rules]))
    return df.select(
        F.lit(table).alias("table_name"),
        F.explode(broken).alias("rule"),
        F.col(key).cast("long").alias("row_key"),
        *keep,
    )


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def check_rows(tables: dict[str, DataFrame], kinds, as_of=None) -> DataFrame:
    return _union([row_violations(tables[t], t, as_of, kinds) for t in TABLE_ORDER])


def check_not_null(tables: dict[str, DataFrame]) -> DataFrame:
    return check_rows(tables, ("not_null",))


def check_allowed_values(tables: dict[str, DataFrame]) -> DataFrame:
    return row_violations(tables["customers"], "customers", kinds=("domain",))


def check_ranges(tables: dict[str, DataFrame]) -> DataFrame:
    return row_violations(tables["products"], "products", kinds=("range",)).unionByName(
        row_violations(tables["sale_items"], "sale_items", kinds=("range",))
    )


def check_not_future(tables: dict[str, DataFrame], as_of: _dt.date | None = None) -> DataFrame:
    """Dates after as_of (default: today)."""
    return row_violations(tables["customers"], "customers", as_of, ("not_future",)).unionByName(
        row_violations(tables["sales"], "sales", as_of, ("not_future",))
    )


def check_net_amount(tables: dict[str, DataFrame]) -> DataFrame:
    return row_violations(tables["sale_items"], "sale_items", kinds=("net_amount",))


def check_type_bounds(tables: dict[str, DataFrame]) -> DataFrame:
    return check_rows(tables, ("length", "numeric"))


def primary_key_violations(df: DataFrame, table: str) -> DataFrame:
    """Id values that are NULL or held by several rows, with the number of rows holding them."""
    pk = primary_key(table)
    counts = df.groupBy(pk).agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.filter(F.col(pk).isNull() | (F.col("n_rows") > 1)).select(
        F.lit(table).alias("table_name"), F.lit("primary_key").alias("rule"), F.col(pk).cast("long").alias("row_key"), "n_rows"
    )


def check_primary_key(tables: dict[str, DataFrame]) -> DataFrame:
    return _union([primary_key_violations(tables[t], t) for t in TABLE_ORDER])


def shared_line_ids(*lines: DataFrame) -> DataFrame:
    """Each item_id that more than one (sale_id, product_id) holds among all the given lines."""
    pair = F.struct("sale_id", "product_id")
    held = [df.select("item_id", pair.alias("pair")).where("item_id IS NOT NULL") for df in lines]
    every = held[0]
    for df in held[1:]:
        every = every.unionByName(df)
    ends = every.groupBy("item_id").agg(F.min("pair").alias("low"), F.max("pair").alias("high"))
    return ends.where(~F.col("low").eqNullSafe(F.col("high"))).select("item_id")


def unique_violations(df: DataFrame, table: str, keys: list[str]) -> DataFrame:
    """Every row of a group of more than one row with equal non-null keys."""
    pk = primary_key(table)
    live = df.dropna(subset=keys)
    dup = live.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1).select(*keys)
    return live.join(dup, keys, "left_semi").select(
        F.lit(table).alias("table_name"), F.lit("unique:" + ",".join(keys)).alias("rule"), F.col(pk).cast("long").alias("row_key")
    )


def check_unique(tables: dict[str, DataFrame]) -> DataFrame:
    return _union([unique_violations(tables[t], t, keys) for t, keys in UNIQUE])


def foreign_key_violations(child: DataFrame, table: str, column: str, parent: DataFrame, parent_table: str) -> DataFrame:
    """Child rows whose non-null reference matches no parent id."""
    ppk = primary_key(parent_table)
    ids = parent.select(F.col(ppk).alias("_pid")).filter(F.col("_pid").isNotNull())
    live = child.filter(F.col(column).isNotNull())
    return live.join(ids, live[column] == ids["_pid"], "left_anti").select(
        F.lit(table).alias("table_name"), F.lit(f"fk:{table}.{column}").alias("rule"), F.col(primary_key(table)).cast("long").alias("row_key")
    )


def check_foreign_keys(tables: dict[str, DataFrame]) -> DataFrame:
    return _union([foreign_key_violations(tables[c], c, col, tables[p], p) for c, col, p in FOREIGN_KEYS])


def check_cardinality(tables: dict[str, DataFrame]) -> DataFrame:
    """Sales without a line and channels without a sale; reported, never blocking."""
    out = []
    for parent, key, child, rule in CARDINALITY:
        kids = tables[child].select(F.col(key).alias("_k")).filter(F.col("_k").isNotNull())
        p = tables[parent]
        out.append(
            p.join(kids, p[key] == kids["_k"], "left_anti").select(
                F.lit(parent).alias("table_name"), F.lit(rule).alias("rule"), F.col(primary_key(parent)).cast("long").alias("row_key")
            )
        )
    return _union(out)


def constraint_report(tables: dict[str, DataFrame], as_of=None) -> DataFrame:
    """Violation counts per (table, rule) over every rule; only cardinality is non-blocking."""
    rows = _union(
        [
            check_rows(tables, ROW_RULE_KINDS, as_of),
            check_primary_key(tables).select("table_name", "rule", "row_key"),
            check_unique(tables),
            check_foreign_keys(tables),
        ]
    ).withColumn("blocking", F.lit(True))
    rows = rows.unionByName(check_cardinality(tables).withColumn("blocking", F.lit(False)))
    return rows.groupBy("table_name", "rule").agg(F.count(F.lit(1)).alias("n_violations"), F.first("blocking").alias("blocking"))
