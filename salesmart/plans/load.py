"""Loading cleaned extract lines into the six warehouse tables.

One engine serves every load: a batch of cleaned lines is cut into load
units (one sale day for daily loads and backfills, one landed file for
incremental loads). Units apply in order, each accepted or rejected as a
whole by the validation rules, and each accepted unit upserts onto the
tables the previous ones left.

Instead of looping over units with one write per unit, the engine states
the sequential result as set operations:

* a key's winning version is the one of the latest accepted unit and day
  (then the version whose first line comes last in file order), so the
  final tables are one merge of all accepted units;
* a new label's id is max(stored id) + its rank by first appearance over
  accepted units;
* rows before and after each unit follow from the first accepted unit in
  which each key appears, summed over units with a small window (one row
  per unit).

Row rules do not depend on the tables, so they decide acceptance in one
pass. The only key rule that can fail on rows built this way is a line id
(item_id) held by another line in the merged table; it depends on which
earlier units were accepted, so it is resolved by rejecting the earliest
offending unit and re-checking only the lines whose id several order lines
hold, which ends after at most as many rounds as there are units rejected this
way (normally zero).
"""

from __future__ import annotations

import datetime as _dt
import logging
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.model import CUSTOMER_COLUMNS, LINE_COLUMNS, PRODUCT_COLUMNS, TABLE_ORDER, primary_key
from salesmart.operators import constraints as C
from salesmart.operators.clean import clean_extract, dated_between
from salesmart.operators.entities import batch_lines, first_lines, latest_lines, latest_versions, line_order, numbered_order, versions
from salesmart.operators.keys import assign_keys, attach_ids
from salesmart.operators.upsert import upsert_replace

log = logging.getLogger(__name__)

LABELS = {"channels": ("channel", "channel_id", "channel_name"), "campaigns": ("channel_campaigns", "campaign_id", "campaign_name")}
SALE_LABEL_COLUMNS = ["sale_id", "sale_date", "customer_id", "channel", "channel_campaigns"]
PAIR = ["sale_id", "product_id"]
STORED_COLUMNS = list(dict.fromkeys([*CUSTOMER_COLUMNS, *PRODUCT_COLUMNS, *SALE_LABEL_COLUMNS, *LINE_COLUMNS]))

METRIC_SCHEMA = "table_name string, rows_before bigint, rows_sent bigint, rows_after bigint, status string"


_held: ContextVar[list[DataFrame] | None] = ContextVar("held", default=None)


@contextmanager
def caching() -> Iterator[None]:
    """Let loads cache what they use repeatedly, and free all of it at the end of the block.

    Outside such a block nothing is cached. Results must be written, not just
    planned, before the block ends.
    """
    token = _held.set([])
    try:
        yield
    finally:
        for df in _held.get():
            df.unpersist()
        _held.reset(token)


def cached(df: DataFrame) -> DataFrame:
    held = _held.get()
    if held is not None:
        held.append(df.persist())
    return df


@dataclass
class Batch:
    """Entity rows a batch sends, split by load unit (column _unit)."""

    lines: DataFrame
    labels: dict[str, DataFrame]
    customers: DataFrame
    products: DataFrame
    sales: DataFrame
    items: DataFrame


def split_batch(lines: DataFrame) -> Batch:
    """Entity rows per unit: label first appearances, distinct versions and first lines."""
    lines, read = numbered_order(lines), lines
    labels = {}
    for t, (lbl, _, _) in LABELS.items():
        seen = lines.filter(F.col(lbl).isNotNull()).groupBy("_unit", F.col(lbl).alias("label"))
        labels[t] = cached(seen.agg(F.min(line_order()).alias("_first")))
    return Batch(
        lines=read,
        labels=labels,
        customers=cached(versions(lines, CUSTOMER_COLUMNS)),
        products=cached(versions(lines, PRODUCT_COLUMNS)),
        sales=cached(versions(lines, SALE_LABEL_COLUMNS)),
        # Few lines share a pair, so they are brought together once, for this and all later groupings by pair.
        items=cached(first_lines(lines.repartition(*PAIR))),
    )


def entity_rows(lines: DataFrame) -> Batch:
    """The entities of each unit for counting only: no order is kept, so nothing has to be sorted."""
    labels = {t: lines.where(F.col(lbl).isNotNull()).select("_unit", F.col(lbl).alias("label")).distinct() for t, (lbl, _, _) in LABELS.items()}
    return Batch(lines, labels, customers=lines, products=lines, sales=lines.select("_unit", *SALE_LABEL_COLUMNS).distinct(), items=lines.select("_unit", "sale_date", *PAIR).distinct())


def _in_units(df: DataFrame, units: DataFrame | None) -> DataFrame:
    return df if units is None else df.join(units, "_unit", "left_semi")


def assigned_labels(batch: Batch, stored: dict[str, DataFrame], units: DataFrame | None = None) -> dict[str, DataFrame]:
    """channels and campaigns after assigning ids to the labels of the given units."""
    out = {}
    for t, (_, id_col, name_col) in LABELS.items():
        lab = _in_units(batch.labels[t], units).groupBy("label").agg(F.min("_first").alias("_first"))
        out[t] = assign_keys(lab, stored[t], id_col, name_col)
    return out


def sale_versions_with_ids(sales: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Sale versions with label text replaced by the ids of the (assigned) dimension rows."""
    s = attach_ids(sales, dims["channels"], "channel", "channel_id", "channel_name")
    s = attach_ids(s, dims["campaigns"], "channel_campaigns", "campaign_id", "campaign_name")
    return s.drop("channel", "channel_campaigns")


def merged_tables(
    batch: Batch, stored: dict[str, DataFrame], units: DataFrame | None = None
) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """(merged tables, rows written) after applying the given units in order.

    Label tables and written rows are small next to the warehouse and may be
    cached; the merged tables never are.
    """
    dims = {k: cached(v) for k, v in assigned_labels(batch, stored, units).items()}
    cust = latest_versions(_in_units(batch.customers, units), "customer_id", CUSTOMER_COLUMNS).drop("_unit")
    prod = latest_versions(_in_units(batch.products, units), "product_id", PRODUCT_COLUMNS).drop("_unit")
    sales_v = sale_versions_with_ids(_in_units(batch.sales, units), dims)
    sales = latest_versions(sales_v, "sale_id", ["sale_id", "sale_date", "customer_id", "channel_id", "campaign_id"]).drop("_unit")
    items = latest_lines(_in_units(batch.items, units)).drop("_unit")
    written = {"customers": cust, "products": prod, "sales": sales, "sale_items": items}
    for t in ("channels", "campaigns"):
        _, id_col, _ = LABELS[t]
        written[t] = dims[t].join(stored[t].select(id_col), id_col, "left_anti")
    written = {k: cached(v) for k, v in written.items()}
    merged = {
        "customers": upsert_replace(stored["customers"], written["customers"], ["customer_id"]),
        "products": upsert_replace(stored["products"], written["products"], ["product_id"]),
        "channels": dims["channels"],
        "campaigns": dims["campaigns"],
        "sales": upsert_replace(stored["sales"], written["sales"], ["sale_id"]),
        "sale_items": upsert_replace(stored["sale_items"], written["sale_items"], PAIR),
    }
    return merged, written


def sent_rows(batch: Batch, dims: dict[str, DataFrame] | None = None) -> dict[str, DataFrame]:
    """Entity rows the batch sends, in table shape, for the row rules.

    Labels carry the id they have or would get; sales carry those ids. Without
    the assigned labels every id is 0, which tells as well whether there is one.
    """
    sent = {"customers": batch.customers, "products": batch.products, "sale_items": batch.items}
    if dims is None:
        for t, (_, id_col, name_col) in LABELS.items():
            sent[t] = batch.labels[t].select("_unit", F.lit(0).alias(id_col), F.col("label").alias(name_col))
        ids = {id_col: F.when(F.col(label).isNotNull(), 0) for label, id_col, _ in LABELS.values()}
        sent["sales"] = batch.sales.withColumns(ids)
        return sent
    for t, (_, id_col, name_col) in LABELS.items():
        labels = batch.labels[t].select("_unit", F.col("label").alias(name_col)).distinct()
        sent[t] = attach_ids(labels, dims[t], name_col, id_col, name_col)
    sent["sales"] = sale_versions_with_ids(batch.sales, dims)
    return sent


def row_rule_violations(sent: dict[str, DataFrame], as_of) -> DataFrame:
    """Row-rule violations of every entity row sent, tagged with its unit."""
    frames = [C.row_violations(sent[t], t, as_of, keep=["_unit"]) for t in TABLE_ORDER]
    return reduce(lambda a, b: a.unionByName(b), frames)


def key_rule_violations(stored: dict[str, DataFrame], written: dict[str, DataFrame]) -> DataFrame:
    """Primary-key, unique and foreign-key violations of the written rows in the merged tables.

    The merged tables are never built for this. A merge leaves one row for each
    written value of the column it matches on, and new labels get new ids and
    names. So ids and unique columns can only clash where a table merges on
    something else than its id: order lines merge on sale and product. They
    are compared with the stored lines that have the same item_id and stay.
    """
    frames = []
    for t in TABLE_ORDER:
        pk = F.col(primary_key(t))
        frames.append(written[t].where(pk.isNull()).select(F.lit(t).alias("table_name"), F.lit("primary_key").alias("rule"), pk.cast("long").alias("row_key")))
    lines = written["sale_items"]
    staying = stored["sale_items"].join(lines.select("item_id"), "item_id", "left_semi").join(lines.select(*PAIR), PAIR, "left_anti")
    frames.append(C.primary_key_violations(staying.unionByName(lines.select(*staying.columns)), "sale_items"))
    for child, col, parent in C.FOREIGN_KEYS:
        pk = primary_key(parent)
        ids = stored[parent].select(pk).unionByName(written[parent].select(pk))
        frames.append(C.foreign_key_violations(written[child], child, col, ids, parent))
    return reduce(lambda a, b: a.unionByName(b), [f.select("table_name", "rule", "row_key") for f in frames])


def validate(batch: Batch, stored: dict[str, DataFrame], as_of=None, merge=None) -> DataFrame:
    """Every violation of a batch taken as one unit: (table_name, rule, row_key), repeats collapsed.

    `merge` is a (merged, written) pair from merged_tables for the same
    batch, to share it with a following write.
    """
    merged, written = merge or merged_tables(batch, stored)
    rows = row_rule_violations(sent_rows(batch, {t: merged[t] for t in LABELS}), as_of).drop("_unit")
    return rows.unionByName(key_rule_violations(stored, written)).distinct()


def counts_per_unit(batch: Batch) -> DataFrame:
    """Rows read and entity rows sent per unit: one row per unit."""
    parts = [batch.lines.groupBy("_unit").agg(F.count(F.lit(1)).alias("rows_read"))]
    for t in ("channels", "campaigns"):
        parts.append(batch.labels[t].groupBy("_unit").agg(F.count(F.lit(1)).alias(f"{t}_sent")))
    for t, frame, cols in (
        ("customers", batch.customers, CUSTOMER_COLUMNS),
        ("products", batch.products, PRODUCT_COLUMNS),
    ):
        d = frame.select("_unit", *cols).distinct()
        parts.append(d.groupBy("_unit").agg(F.count(F.lit(1)).alias(f"{t}_sent")))
    # Sales and order lines come once for each unit and day, and the day is part of both.
    for t, frame in (("sales", batch.sales), ("sale_items", batch.items)):
        parts.append(frame.groupBy("_unit").agg(F.count(F.lit(1)).alias(f"{t}_sent")))
    out = reduce(lambda a, b: a.join(b, "_unit", "left"), parts)
    return out.fillna(0)


def _contested_lines(batch: Batch, stored_items: DataFrame, units: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(written, stored) lines of each pair that ever holds a line id which another pair holds too.

    Written lines: per unit, the latest first line of each pair. All other
    lines can never clash, whichever units are accepted.
    """
    latest = F.max(F.struct("sale_date", "item_id")).alias("_w")
    written = batch.items.join(units, "_unit", "left_semi").groupBy("_unit", *PAIR).agg(latest).select("_unit", *PAIR, "_w.item_id")
    held = written.select(*PAIR, "item_id").unionByName(stored_items.select(*PAIR, "item_id"))
    pairs = cached(held.join(C.shared_line_ids(held), "item_id", "left_semi").select(*PAIR).distinct())
    return cached(written.join(pairs, PAIR, "left_semi")), cached(stored_items.select(*PAIR, "item_id").join(pairs, PAIR, "left_semi"))


def _line_id_conflicts(written: DataFrame, stored_items: DataFrame) -> DataFrame:
    """Units whose written line ids are held by another line of the merged table at that point.

    That other line is a stored one not yet replaced, or the version that an
    earlier unit, or the same one, wrote last.
    """
    by_unit = Window.partitionBy(*PAIR).orderBy("_unit")
    versions = written.withColumn("_next", F.lead("_unit").over(by_unit)).withColumnRenamed("_unit", "_from")
    replaced = written.groupBy(*PAIR).agg(F.min("_unit").alias("_next"))
    kept = stored_items.join(replaced, PAIR, "left").withColumn("_from", F.lit(None))
    others = versions.unionByName(kept).select("item_id", F.struct(*PAIR).alias("_other"), "_from", "_next")
    there = (F.col("_from").isNull() | (F.col("_from") <= F.col("_unit"))) & (F.col("_next").isNull() | (F.col("_next") > F.col("_unit")))
    return written.join(others, "item_id").where((F.struct(*PAIR) != F.col("_other")) & there).select("_unit")


def resolve_acceptance(batch: Batch, stored: dict[str, DataFrame], as_of) -> tuple[DataFrame, DataFrame]:
    """(units, accepted units) for a sequence of units.

    Row rules decide in one pass; line-id conflicts are then settled earliest
    unit first, among the few lines that can have one.
    """
    units = batch.lines.select("_unit").distinct()
    bad_rows = row_rule_violations(sent_rows(batch), as_of).select("_unit").distinct()
    accepted = cached(units.join(bad_rows, "_unit", "left_anti"))
    written, held = _contested_lines(batch, stored["sale_items"], accepted)
    rejected: list = []
    live = written
    while (first := _line_id_conflicts(live, held).agg(F.min("_unit").alias("u")).first()["u"]) is not None:
        log.warning("unit %s rejected: a written line id is already held by another line", first)
        rejected.append((first,))
        gone = units.sparkSession.createDataFrame(rejected, units.schema)
        live = written.join(gone, "_unit", "left_anti")
    return units, accepted.join(gone, "_unit", "left_anti") if rejected else accepted


def sequential_metrics(batch: Batch, stored: dict[str, DataFrame], units: DataFrame, accepted: DataFrame) -> DataFrame:
    """Per unit and table: rows_before, rows_sent, rows_after and status, as if applied one by one.

    Each key grows its table at the first accepted unit that carries it
    (unless already stored); a line pair replaces all its stored rows by one
    row there. Counts per unit are summed in unit order over the small
    per-unit frame.
    """
    acc = accepted.withColumn("_ok", F.lit(True))
    sent = counts_per_unit(batch)
    deltas = []
    for t, frame, key in (
        ("customers", batch.customers, ["customer_id"]),
        ("products", batch.products, ["product_id"]),
        ("sales", batch.sales, ["sale_id"]),
    ):
        first = frame.join(accepted, "_unit", "left_semi").groupBy(*key).agg(F.min("_unit").alias("_unit"))
        new = first.join(stored[t].select(*key), key, "left_anti")
        deltas.append(new.groupBy("_unit").agg(F.count(F.lit(1)).alias("_d")).withColumn("table_name", F.lit(t)))
    for t, (_, id_col, name_col) in LABELS.items():
        first = batch.labels[t].join(accepted, "_unit", "left_semi").groupBy("label").agg(F.min("_unit").alias("_unit"))
        known = stored[t].filter(F.col(name_col).isNotNull()).select(F.col(name_col).alias("label"))
        new = first.join(known, "label", "left_anti")
        deltas.append(new.groupBy("_unit").agg(F.count(F.lit(1)).alias("_d")).withColumn("table_name", F.lit(t)))
    first = batch.items.join(accepted, "_unit", "left_semi").groupBy(*PAIR).agg(F.min("_unit").alias("_unit"))
    held = stored["sale_items"].groupBy(*PAIR).agg(F.count(F.lit(1)).alias("_h"))
    d = first.join(held, PAIR, "left").select("_unit", (F.lit(1) - F.coalesce(F.col("_h"), F.lit(0))).alias("_d"))
    deltas.append(d.groupBy("_unit").agg(F.sum("_d").alias("_d")).withColumn("table_name", F.lit("sale_items")))
    delta = reduce(lambda a, b: a.unionByName(b), deltas)

    spark = batch.lines.sparkSession
    base = reduce(
        lambda a, b: a.unionByName(b),
        [stored[t].agg(F.count(F.lit(1)).alias("_base")).withColumn("table_name", F.lit(t)) for t in TABLE_ORDER],
    )
    names = spark.createDataFrame([(t,) for t in TABLE_ORDER], "table_name string")
    grid = units.crossJoin(names).join(delta, ["_unit", "table_name"], "left").join(F.broadcast(base), "table_name")
    grid = grid.join(acc, "_unit", "left").withColumn("_d", F.when(F.col("_ok"), F.coalesce(F.col("_d"), F.lit(0))).otherwise(F.lit(0)))
    w = Window.partitionBy("table_name").orderBy("_unit").rowsBetween(Window.unboundedPreceding, -1)
    grid = grid.withColumn("rows_before", (F.col("_base") + F.coalesce(F.sum("_d").over(w), F.lit(0))).cast("long"))
    sent_long = sent.select(
        "_unit",
        F.explode(
            F.array(*[F.struct(F.lit(t).alias("table_name"), F.col(f"{t}_sent").cast("long").alias("rows_sent")) for t in TABLE_ORDER])
        ).alias("r"),
    ).select("_unit", "r.*")
    grid = grid.join(sent_long, ["_unit", "table_name"], "left")
    return grid.select(
        "_unit",
        "table_name",
        "rows_before",
        F.coalesce(F.col("rows_sent"), F.lit(0)).cast("long").alias("rows_sent"),
        (F.col("rows_before") + F.col("_d")).cast("long").alias("rows_after"),
        F.when(F.col("_ok"), F.lit("loaded")).otherwise(F.lit("rejected")).alias("status"),
    )


def load_units(lines: DataFrame, stored: dict[str, DataFrame], as_of=None, validate_rules: bool = True):
    """Apply the units of a batch in order. Returns (final tables, per-unit metrics)."""
    batch = split_batch(lines)
    if validate_rules:
        units, accepted = resolve_acceptance(batch, stored, as_of)
    else:
        units = batch.lines.select("_unit").distinct()
        accepted = units
    accepted = cached(accepted)
    merged, _ = merged_tables(batch, stored, accepted)
    return merged, sequential_metrics(batch, stored, units, accepted)


def range_lines(raw: DataFrame, start: _dt.date, end: _dt.date) -> DataFrame:
    """Cleaned lines of a span of sale days, with only the columns that the tables store."""
    clean = clean_extract(dated_between(raw, start, end))
    return stored_columns(batch_lines(clean.filter(F.col("sale_date").between(F.lit(start), F.lit(end)))))


def stored_columns(lines: DataFrame) -> DataFrame:
    """Batch lines with only the columns that the tables store, and their place in load order."""
    return lines.select(*STORED_COLUMNS, "_ord", "_unit")
