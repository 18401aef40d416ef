"""Ready-to-run jobs over a folder of tables.

Each job takes a SparkSession and the folder that holds the landed extract
(`sales_extract.parquet`) and the stored warehouse tables
(`wh_<table>.parquet`), and returns a DataFrame. Jobs that write tables put
them in a fresh folder under the session's shared work folder
(spark.checkpoint.dir) and return what they wrote, read back from there.
"""

from __future__ import annotations

import datetime as _dt
import logging
import zlib

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.dates import check_day
from salesmart.functions.numbers import net_amount_or_full, parse_money
from salesmart.functions.numbers import parse_percent as percent_value
from salesmart.functions.stats import histogram, summary
from salesmart.functions.text import normalize_age_range as age_label
from salesmart.model import CUSTOMER_COLUMNS, EXTRACT_SCHEMA, FILE_ORDER, MONEY_TYPES, PRODUCT_COLUMNS, STORED_PREFIX, TABLE_ORDER, TEXT_COLUMNS, WAREHOUSE_SCHEMAS
from salesmart.operators import audit, clean, constraints, profile, reports, star
from salesmart.operators.changes import warehouse_changes
from salesmart.operators.daily_figures import current_figures, daily_figures, refreshed_figures
from salesmart.operators.entities import batch_lines, first_lines, latest_lines, latest_versions, periods, versions
from salesmart.operators.keys import assign_keys, attach_ids, first_seen_labels, lookup_existing, ranked_labels
from salesmart.operators.quarantine import judge_line_ids, judge_lines
from salesmart.operators.upsert import delete_keys, upsert_ignore, upsert_replace
from salesmart.plans import load
from salesmart.sources import catalog
from salesmart.sources.split_tables import changed_parts, create_split_warehouse, merge_into_parts, part_list, read_split_warehouse
from salesmart.sources.tables import fresh_location, read_extract, read_table, read_warehouse, write_table, write_warehouse

log = logging.getLogger(__name__)

DEFAULT_DAY = _dt.date(2024, 3, 15)
DEFAULT_RANGE = (_dt.date(2024, 1, 1), _dt.date(2025, 6, 30))
RULES_AS_OF = _dt.date(2026, 1, 1)


def _raw(spark: SparkSession, location: str) -> DataFrame:
    return read_extract(spark, location)


def _clean(spark: SparkSession, location: str) -> DataFrame:
    return clean.clean_extract(_raw(spark, location))


def _batch(spark: SparkSession, location: str) -> DataFrame:
    """Cleaned lines with a parsed sale day, in load order."""
    return batch_lines(_clean(spark, location))


def _stored(spark: SparkSession, location: str) -> dict[str, DataFrame]:
    return read_warehouse(spark, location)


def _row_counts(tables: dict[str, DataFrame]) -> dict[str, int]:
    """Row counts of all tables in one job."""
    parts = [tables[t].agg(F.count(F.lit(1)).alias("n")).select(F.lit(t).alias("t"), "n") for t in TABLE_ORDER]
    u = parts[0]
    for p in parts[1:]:
        u = u.unionByName(p)
    return {r["t"]: int(r["n"]) for r in u.collect()}


def _written(spark: SparkSession, df: DataFrame, purpose: str, name: str, out: str | None = None) -> DataFrame:
    """Write a table to the folder `out`, or else to a fresh one in a more compact form, and read it back."""
    path = write_table(df, out, name) if out else write_table(df, fresh_location(spark, purpose), name, compression="zstd")
    log.info("wrote %s", path)
    return spark.read.parquet(path)


# ---- raw-extract audits -------------------------------------------------


def line_amount_mismatches(spark, location):
    return audit.line_amount_mismatches(_raw(spark, location))


def line_gap_histogram(spark, location):
    return histogram(audit.line_amount_mismatches(_raw(spark, location)), "difference", 30)


def sale_total_mismatches(spark, location):
    return audit.sale_total_mismatches(_raw(spark, location))


def sale_gap_summary(spark, location):
    return summary(audit.sale_total_mismatches(_raw(spark, location)), F.abs(F.col("difference")))


def approx_sale_gap_summary(spark, location):
    return summary(audit.sale_total_mismatches(_raw(spark, location)), F.abs(F.col("difference")), approx=True)


def sale_gap_histogram(spark, location):
    return histogram(audit.sale_total_mismatches(_raw(spark, location)), "difference", 20)


def price_above_catalog(spark, location):
    return audit.price_above_catalog(_raw(spark, location))


def sale_before_signup(spark, location):
    return audit.sale_before_signup(_raw(spark, location))


def signup_gap_summary(spark, location):
    return summary(audit.sale_before_signup(_raw(spark, location)), "gap_days")


def signup_gap_histogram(spark, location):
    return histogram(audit.sale_before_signup(_raw(spark, location)), "gap_days", 20)


def amount_quality_share(spark, location):
    return audit.amount_quality_share(_raw(spark, location))


def extract_quality_report(spark, location):
    return audit.extract_quality_report(_raw(spark, location))


def late_arrivals_by_day(spark, location):
    return audit.late_arrivals_by_day(_raw(spark, location))


# ---- warehouse rules ----------------------------------------------------


def check_not_null(spark, location):
    return constraints.check_not_null(_stored(spark, location))


def check_primary_key(spark, location):
    return constraints.check_primary_key(_stored(spark, location))


def check_unique(spark, location):
    return constraints.check_unique(_stored(spark, location))


def check_foreign_keys(spark, location):
    return constraints.check_foreign_keys(_stored(spark, location))


def check_allowed_values(spark, location):
    return constraints.check_allowed_values(_stored(spark, location))


def check_ranges(spark, location):
    return constraints.check_ranges(_stored(spark, location))


def check_not_future(spark, location, as_of: _dt.date = RULES_AS_OF):
    return constraints.check_not_future(_stored(spark, location), as_of)


def check_net_amount(spark, location):
    return constraints.check_net_amount(_stored(spark, location))


def _as_given(spark: SparkSession, location: str) -> dict[str, DataFrame]:
    """The stored tables in the types they were written in, so that values too large for the declared ones show."""
    return {t: read_table(spark, location, STORED_PREFIX + t) for t in TABLE_ORDER}


def check_type_bounds(spark, location):
    return constraints.check_type_bounds(_as_given(spark, location))


def check_cardinality(spark, location):
    return constraints.check_cardinality(_stored(spark, location))


def constraint_report(spark, location, as_of: _dt.date = RULES_AS_OF):
    return constraints.constraint_report(_as_given(spark, location), as_of)


# ---- cleaning -----------------------------------------------------------


def coerce_dates(spark, location):
    return clean.coerce_dates(_raw(spark, location))


def filter_by_day(spark, location, day=DEFAULT_DAY):
    d = check_day(day)
    return clean.filter_by_day(_raw(spark, location), d).select("source_file", "file_row", "sale_id", "item_id")


def strip_non_ascii(spark, location):
    raw = _raw(spark, location)
    return clean.strip_non_ascii_columns(raw.select("source_file", "file_row", *TEXT_COLUMNS))


def normalize_age_range(spark, location):
    raw = _raw(spark, location)
    return raw.select("source_file", "file_row", F.col("age_range").alias("age_range_raw"), age_label(F.col("age_range")).alias("age_range"))


def parse_percent(spark, location):
    raw = _raw(spark, location)
    return raw.select(
        "source_file", "file_row", F.col("discount_percent").alias("discount_percent_text"), percent_value(F.col("discount_percent")).alias("discount_percent")
    )


def normalize_nulls(spark, location):
    return clean.normalize_nulls_counts(_raw(spark, location))


def conform_types(spark, location):
    raw = _raw(spark, location)
    return raw.select("source_file", "file_row", *[parse_money(F.col(c), t).alias(c) for c, t in MONEY_TYPES.items()])


def clean_extract(spark, location):
    """Cleaned lines written as a table, read back."""
    return _written(spark, _clean(spark, location), "clean-extract", "clean_lines")


def distinct_labels(spark, location):
    b = _batch(spark, location)
    return ranked_labels(first_seen_labels(b, "channel", F.struct("sale_date", "_ord")))


# ---- keys, versions and merges -----------------------------------------


def _labels(spark, location, label):
    return first_seen_labels(_batch(spark, location), label, F.struct("sale_date", "_ord"))


def assign_channel_keys(spark, location):
    return assign_keys(_labels(spark, location, "channel"), read_table(spark, location, "wh_channels"), "channel_id", "channel_name")


def assign_campaign_keys(spark, location):
    return assign_keys(_labels(spark, location, "channel_campaigns"), read_table(spark, location, "wh_campaigns"), "campaign_id", "campaign_name")


def lookup_existing_keys(spark, location):
    return lookup_existing(_labels(spark, location, "channel"), read_table(spark, location, "wh_channels"), "channel_id", "channel_name").select(
        "label", "channel_id"
    )


def attach_keys(spark, location):
    b = _batch(spark, location)
    ch = assign_channel_keys(spark, location)
    ca = assign_campaign_keys(spark, location)
    out = attach_ids(b, ch, "channel", "channel_id", "channel_name")
    out = attach_ids(out, ca, "channel_campaigns", "campaign_id", "campaign_name")
    return out.select("source_file", "file_row", "sale_id", "channel_id", "campaign_id")


def customer_versions(spark, location):
    v = versions(_batch(spark, location), WAREHOUSE_SCHEMAS["customers"].fieldNames())
    cols = WAREHOUSE_SCHEMAS["customers"].fieldNames()
    return v.groupBy(*cols).agg(F.sum("_lines").alias("n_lines"), F.count(F.lit(1)).alias("n_days"))


def product_versions(spark, location):
    cols = WAREHOUSE_SCHEMAS["products"].fieldNames()
    v = versions(_batch(spark, location), cols)
    return v.groupBy(*cols).agg(F.sum("_lines").alias("n_lines"), F.count(F.lit(1)).alias("n_days"))


def product_history(spark, location):
    """When each version of a product held, written as a table."""
    history = periods(versions(_batch(spark, location), PRODUCT_COLUMNS), "product_id", PRODUCT_COLUMNS)
    return _written(spark, history, "history", "product_history")


def sale_versions(spark, location):
    """Each distinct sale header with label ids; label text is counted up before ids are joined."""
    ids = {"channels": assign_channel_keys(spark, location), "campaigns": assign_campaign_keys(spark, location)}
    v = load.sale_versions_with_ids(versions(_batch(spark, location), load.SALE_LABEL_COLUMNS), ids)
    return v.groupBy("sale_id", "sale_date", "customer_id", "channel_id", "campaign_id").agg(F.sum("_lines").alias("n_lines"))


def extract_sale_items(spark, location):
    f = first_lines(_batch(spark, location))
    return f.select("sale_date", "item_id", "sale_id", "product_id", "quantity", "unit_price", "discount_percent")


def _merged(spark, location, table: str, rows: DataFrame, keys: list[str]) -> DataFrame:
    """One stored table with the extract's rows merged in, written and read back."""
    return _written(spark, upsert_replace(_stored(spark, location)[table], rows, keys), "upsert", table)


def upsert_customers(spark, location):
    rows = latest_versions(versions(_batch(spark, location), CUSTOMER_COLUMNS), "customer_id", CUSTOMER_COLUMNS)
    return _merged(spark, location, "customers", rows.drop("_unit"), ["customer_id"])


def upsert_products(spark, location):
    rows = latest_versions(versions(_batch(spark, location), PRODUCT_COLUMNS), "product_id", PRODUCT_COLUMNS)
    return _merged(spark, location, "products", rows.drop("_unit"), ["product_id"])


def upsert_sales(spark, location):
    with load.caching():
        merged, _ = load.merged_tables(load.split_batch(_batch(spark, location)), _stored(spark, location))
        return _written(spark, merged["sales"], "upsert", "sales")


def upsert_sale_items(spark, location):
    rows = latest_lines(first_lines(_batch(spark, location)))
    return _merged(spark, location, "sale_items", rows.drop("_unit"), load.PAIR)


def upsert_ignore_channels(spark, location):
    stored = read_table(spark, location, "wh_channels")
    return upsert_ignore(stored, assign_channel_keys(spark, location))


# ---- loads --------------------------------------------------------------


def validate_batch(spark, location, as_of: _dt.date = RULES_AS_OF):
    with load.caching():
        batch = load.split_batch(load.cached(load.stored_columns(_batch(spark, location))))
        return _written(spark, load.validate(batch, _stored(spark, location), as_of), "validation", "violations")


def load_metrics(spark, location):
    with load.caching():
        batch = load.entity_rows(load.cached(load.stored_columns(_batch(spark, location))))
        c = _written(spark, load.counts_per_unit(batch), "load-report", "load_metrics")
    return c.select(
        F.col("_unit").alias("sale_date"),
        *[F.col(x).cast("long").alias(x) for x in ["rows_read", "channels_sent", "campaigns_sent", "customers_sent", "products_sent", "sales_sent", "sale_items_sent"]],
    )


def ingest_day(spark, location, day=DEFAULT_DAY, as_of: _dt.date | None = RULES_AS_OF, out: str | None = None):
    """Daily all-or-nothing load of one sale day; returns one row per table.

    The new tables go to the folder `out`, under the names they were read by,
    so that the next day can load from there. Without one they go to a fresh
    folder, which is logged. An empty or rejected day writes nothing.
    """
    d = check_day(day)
    with load.caching():
        return _ingest_day(spark, location, d, as_of, out or fresh_location(spark, "warehouse"))


def _judged_day(stored, lines, d, as_of):
    """What the lines of a day send, the merge that loads them, and whether it may: (rows sent by table, merge, status)."""
    if lines.isEmpty():
        log.info("day %s: no rows, nothing to load", d)
        return dict.fromkeys(TABLE_ORDER, 0), None, "empty"
    batch = load.split_batch(load.cached(lines))
    counts = load.counts_per_unit(batch).collect()[0]
    sent = {t: int(counts[f"{t}_sent"]) for t in TABLE_ORDER}
    log.info("day %s: %s rows read; sent %s", d, counts["rows_read"], sent)
    merge = load.merged_tables(batch, stored)
    report = load.validate(batch, stored, as_of, merge).groupBy("table_name", "rule").count().collect()
    if report:
        log.warning("day %s rejected: %s", d, sorted((r["table_name"], r["rule"], r["count"]) for r in report))
        return sent, None, "rejected"
    return sent, merge, "loaded"


def _ingest_day(spark, location, d, as_of, out):
    stored = _stored(spark, location)
    before = _row_counts(stored)
    sent, merge, status = _judged_day(stored, load.range_lines(_raw(spark, location), d, d), d, as_of)
    after = before
    if merge:
        write_warehouse(merge[0], out)
        log.info("day %s: tables written to %s", d, out)
        after = _row_counts(read_warehouse(spark, out))
    return spark.createDataFrame([(t, before[t], sent[t], after[t], status) for t in TABLE_ORDER], load.METRIC_SCHEMA)


def ingest_day_in_parts(spark: SparkSession, raw: DataFrame, warehouse: str, day, as_of: _dt.date | None = RULES_AS_OF) -> DataFrame:
    """ingest_day for a warehouse in parts: only the parts that the day's rows belong to are written.

    `warehouse` is a folder made by create_split_warehouse. A loaded day becomes
    its next version, and the daily figures stored with it (see
    store_daily_figures) follow; an empty or rejected day changes nothing. Row
    counts come from the list of parts. Returns one row per table with the parts
    it has and how many of them were written.
    """
    d = check_day(day)
    listed = part_list(spark, warehouse)
    base = listed[0]["version"]
    with load.caching():
        stored = read_split_warehouse(spark, warehouse, base)
        sent, merge, status = _judged_day(stored, load.range_lines(raw, d, d), d, as_of)
        version = merge_into_parts(spark, warehouse, merge[1], base) if merge else base
    now = part_list(spark, warehouse, version)
    if version != base:
        log.info("day %s: version %s of %s", d, version, warehouse)
        refresh_stored_figures(spark, warehouse, base, version)
    known = {e["folder"] for e in listed}

    def row(t: str) -> tuple:
        old, new = ([e for e in entries if e["table_name"] == t] for entries in (listed, now))
        written = sum(e["folder"] not in known for e in new)
        return t, sum(e["n_rows"] for e in old), sent[t], sum(e["n_rows"] for e in new), status, len(new), written

    return spark.createDataFrame([row(t) for t in TABLE_ORDER], load.METRIC_SCHEMA + ", n_parts int, n_written int")


def _figures_name(version: int) -> str:
    return f"daily_figures_{version:08d}"


def store_daily_figures(spark: SparkSession, warehouse: str) -> DataFrame:
    """Count the daily figures of a warehouse in parts once; later loads keep them current."""
    version = part_list(spark, warehouse)[0]["version"]
    tables = read_split_warehouse(spark, warehouse, version)
    return _written(spark, daily_figures(tables["sale_items"], tables["sales"]), "figures", _figures_name(version), warehouse)


def refresh_stored_figures(spark: SparkSession, warehouse: str, before: int, after: int) -> DataFrame | None:
    """Bring stored daily figures from one version to another, reading only the parts that differ; None if there are none."""
    try:
        figures = read_table(spark, warehouse, _figures_name(before))
    except AnalysisException:
        log.info("no daily figures stored for version %s", before)
        return None
    states = changed_parts(spark, warehouse, before, after, ["sales", "sale_items"])
    return _written(spark, current_figures(refreshed_figures(figures, *states)), "figures", _figures_name(after), warehouse)


def _judged_lines(spark, raw, stored, as_of):
    """Extract lines with the rules they break.

    The line ids that several order lines share are written first. They are few,
    and once Spark knows that, it finds their lines without a shuffle of the extract.
    """
    shared = _written(spark, constraints.shared_line_ids(raw, stored["sale_items"]), "judged", "shared_line_ids")
    return judge_line_ids(judge_lines(raw, as_of), shared)


def load_day_in_parts(spark, location, day=DEFAULT_DAY, parts: int = 64):
    """Split the stored tables into parts and load the sound lines of one sale day into them."""
    warehouse, d = fresh_location(spark, "parts"), check_day(day)
    stored = _stored(spark, location)
    create_split_warehouse(stored, warehouse, parts)
    store_daily_figures(spark, warehouse)
    raw = clean.dated_between(_raw(spark, location), d, d)
    judged = _judged_lines(spark, raw, stored, RULES_AS_OF)
    bad = judged.where(F.size("broken") > 0).select("source_file", "file_row")
    sound = _written(spark, raw.join(bad, ["source_file", "file_row"], "left_anti"), "judged", "sound_lines")
    return ingest_day_in_parts(spark, sound, warehouse, d)


def refresh_daily_revenue(spark, location, out: str | None = None):
    """Daily figures before and after a load of the whole extract that sets bad lines aside.

    The figures of the stored tables are counted and written once; the load's
    changes are then applied to them. The new figures are written next to the
    loaded tables as `daily_revenue`, for the next load to start from.
    """
    out = out or fresh_location(spark, "warehouse")
    before = _stored(spark, location)
    figures = _written(spark, daily_figures(before["sale_items"], before["sales"]), "figures", "daily_revenue")
    load_with_quarantine(spark, location, out=out)
    days = _written(spark, refreshed_figures(figures, before, _stored(spark, out)), "figures", "changed_days")
    write_table(current_figures(days), out, "daily_revenue")
    return days


def ingest_range(
    spark, location, start=DEFAULT_RANGE[0], end=DEFAULT_RANGE[1], as_of: _dt.date | None = RULES_AS_OF, out: str | None = None
):
    """Backfill: every day from start to end applied in order, in one scan; final tables written once, to `out` as in ingest_day."""
    s, e = check_day(start), check_day(end)
    stored = _stored(spark, location)
    out = out or fresh_location(spark, "warehouse")
    with load.caching():
        lines = load.cached(load.range_lines(_raw(spark, location), s, e))
        merged, metrics = load.load_units(lines, stored, as_of)
        metrics = _written(spark, metrics.withColumnRenamed("_unit", "sale_date"), "load-report", "ingest_range")
        write_warehouse(merged, out)
    log.info("days %s to %s: tables written to %s", s, e, out)
    return metrics.select("sale_date", "table_name", "rows_before", "rows_sent", "rows_after", "status")


def initial_load(spark, location):
    """Whole extract into an empty warehouse as one batch, without validation."""
    empty = {t: spark.createDataFrame([], WAREHOUSE_SCHEMAS[t]) for t in TABLE_ORDER}
    out = fresh_location(spark, "warehouse")
    with load.caching():
        lines = load.cached(load.stored_columns(batch_lines(_clean(spark, location), F.lit(0))))
        merged, metrics = load.load_units(lines, empty, validate_rules=False)
        metrics = _written(spark, metrics, "load-report", "initial_load")
        write_warehouse(merged, out)
    after = read_warehouse(spark, out)
    counts = [after[t].agg(F.count(F.lit(1)).alias("rows_after")).withColumn("table_name", F.lit(t)) for t in TABLE_ORDER]
    ca = counts[0]
    for c in counts[1:]:
        ca = ca.unionByName(c)
    return metrics.drop("rows_after", "_unit").join(ca, "table_name").select(
        "table_name", "rows_before", "rows_sent", F.col("rows_after").cast("long"), "status"
    )


def load_available(spark: SparkSession, raw: DataFrame, location: str, out: str | None = None) -> DataFrame:
    """Merge an extract that lacks some columns into the stored tables, unvalidated.

    A table with an absent column is skipped and stays as stored; the other
    tables load. All six go to the folder `out`, as in ingest_day. The sale
    date, the age range and both labels are needed by every load: without them
    nothing is written and a ValueError names what is absent. Returns one row
    per table.
    """
    given = {*raw.columns, "channel_id", "channel_name", "campaign_id", "campaign_name"}
    if lost := [c for c in ("sale_date", "age_range", "channel", "channel_campaigns") if c not in given]:
        raise ValueError(f"the extract lacks {', '.join(lost)}")
    missing = {t: [c for c in WAREHOUSE_SCHEMAS[t].fieldNames() if c not in given] for t in TABLE_ORDER}
    full = raw.select(*[(F.col(f.name) if f.name in given else F.lit(None)).cast(f.dataType).alias(f.name) for f in EXTRACT_SCHEMA])
    stored = _stored(spark, location)
    out = out or fresh_location(spark, "warehouse")
    with load.caching():
        batch = load.split_batch(batch_lines(clean.clean_extract(full), F.lit(0)))
        sent = load.counts_per_unit(batch).first()
        merged, _ = load.merged_tables(batch, stored)
        write_warehouse({t: stored[t] if missing[t] else merged[t] for t in TABLE_ORDER}, out)
    log.info("tables written to %s", out)
    before, after = _row_counts(stored), _row_counts(read_warehouse(spark, out))
    rows = []
    for t in TABLE_ORDER:
        if missing[t]:
            log.warning("table %s skipped: the extract lacks %s", t, ", ".join(missing[t]))
        n = 0 if missing[t] or not sent else int(sent[f"{t}_sent"])
        rows.append((t, before[t], n, after[t], "skipped" if missing[t] else "loaded", ",".join(missing[t])))
    return spark.createDataFrame(rows, load.METRIC_SCHEMA + ", missing_columns string")


def load_with_quarantine(spark: SparkSession, location: str, as_of: _dt.date | None = RULES_AS_OF, out: str | None = None) -> DataFrame:
    """Load the whole extract, setting aside only the lines that break a rule.

    The lines set aside are written with the rules they break as table
    `set_aside` in the folder `out`, next to the six merged tables, from which a
    later load can start. Returns one row per line set aside and rule.
    """
    stored = _stored(spark, location)
    raw = _raw(spark, location)
    out = out or fresh_location(spark, "warehouse")
    judged = _judged_lines(spark, raw, stored, as_of)
    # Only lines set aside need the columns that no table stores.
    other = [c for c in raw.columns if c not in {*load.STORED_COLUMNS, *FILE_ORDER}]
    judged = judged.withColumns({c: F.when(F.size("broken") > 0, F.col(c)) for c in other})
    judged = _written(spark, judged, "judged", "lines")
    set_aside = _written(spark, judged.where(F.size("broken") > 0), "quarantine", "set_aside", out)
    with load.caching():
        batch = load.split_batch(load.stored_columns(batch_lines(judged.where(F.size("broken") == 0), F.lit(0))))
        sent = load.counts_per_unit(batch).first()
        merged, _ = load.merged_tables(batch, stored)
        write_warehouse(merged, out)
    log.info(
        "%s rows read, %s set aside; sent %s; tables written to %s",
        judged.count(), set_aside.count(), {t: int(sent[f"{t}_sent"]) if sent else 0 for t in TABLE_ORDER}, out,
    )
    return set_aside.select("source_file", "file_row", F.explode("broken").alias("b")).select("source_file", "file_row", "b.*").distinct()


def changes_between(spark: SparkSession, before: str, after: str) -> DataFrame:
    """Every stored row that differs between the warehouses of two folders."""
    return warehouse_changes(_stored(spark, before), _stored(spark, after))


def changes_of_load(spark: SparkSession, location: str) -> DataFrame:
    """What loading the extract with load_with_quarantine adds, changes or removes in the stored tables."""
    out = fresh_location(spark, "warehouse")
    load_with_quarantine(spark, location, out=out)
    return changes_between(spark, location, out)


def cascade_delete_sales(spark, location, month_start=_dt.date(2022, 3, 1), month_end=_dt.date(2022, 3, 31)):
    """Delete the sales of a date span and their lines; write both tables; list removed rows."""
    stored = _stored(spark, location)
    doomed = stored["sales"].filter(F.col("sale_date").between(F.lit(month_start), F.lit(month_end))).select("sale_id")
    out = fresh_location(spark, "warehouse")
    write_table(delete_keys(stored["sales"], doomed, "sale_id"), out, "wh_sales")
    write_table(delete_keys(stored["sale_items"], doomed, "sale_id"), out, "wh_sale_items")
    gone_sales = stored["sales"].join(doomed, "sale_id", "left_semi").select(F.lit("sales").alias("table_name"), F.col("sale_id").alias("row_key"))
    gone_items = stored["sale_items"].join(doomed, "sale_id", "left_semi").select(F.lit("sale_items").alias("table_name"), F.col("item_id").alias("row_key"))
    return _written(spark, gone_sales.unionByName(gone_items), "deleted", "removed_rows")


# ---- star schema and reports -------------------------------------------


def _fact(spark, location):
    return star.fact_sales(read_table(spark, location, "wh_sale_items"), read_table(spark, location, "wh_sales"))


def fact_sales(spark, location):
    return _fact(spark, location)


def dim_customer(spark, location):
    return star.dim_customer(read_table(spark, location, "wh_customers"))


def dim_product(spark, location):
    return star.dim_product(read_table(spark, location, "wh_products"))


def dim_channel(spark, location):
    return star.dim_channel(read_table(spark, location, "wh_channels"))


def dim_campaign(spark, location):
    return star.dim_campaign(read_table(spark, location, "wh_campaigns"))


def dim_date(spark, location):
    return star.dim_date(read_table(spark, location, "wh_sales"))


def derived_line_amounts(spark, location):
    return star.derived_line_amounts(read_table(spark, location, "wh_sale_items"), read_table(spark, location, "wh_products"))


def derived_sale_totals(spark, location):
    return star.derived_sale_totals(read_table(spark, location, "wh_sale_items"))


def build_star_schema(spark, location):
    """Write the fact and five dimensions as tables and report their row counts."""
    objs = star.star_schema(_stored(spark, location))
    out = fresh_location(spark, "star")
    frames = []
    for name, df in objs.items():
        write_table(df, out, name)
        frames.append(read_table(spark, out, name).agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("object_name"), "n_rows"))
    res = frames[0]
    for f in frames[1:]:
        res = res.unionByName(f)
    return res


def create_warehouse(spark, location, database: str | None = None):
    """Put the stored tables and the star schema into the catalog and describe what it holds.

    Without a name, each folder gets a database of its own.
    """
    database = database or f"sales_{zlib.crc32(location.encode()):08x}"
    known = spark.catalog.databaseExists(database)
    names = catalog.create_warehouse(spark, database, _stored(spark, location), None if known else fresh_location(spark, database))
    return catalog.described(spark, database, names)


def table_counts(spark, location):
    return reports.table_counts(_stored(spark, location))


def latest_sales(spark, location):
    return reports.latest_sales(read_table(spark, location, "wh_sales"))


def sales_per_day(spark, location):
    return reports.sales_per_day(read_table(spark, location, "wh_sales"))


def daily_revenue(spark, location):
    return reports.daily_revenue(_fact(spark, location))


def daily_revenue_by_channel(spark, location):
    """Lines and net revenue of every sale date and channel."""
    return reports.daily_revenue_by_channel(_fact(spark, location), dim_channel(spark, location))


def product_margin(spark, location):
    """What each product earned after its cost, products without sales included."""
    return reports.product_margin(_fact(spark, location), read_table(spark, location, "wh_products"))


def customer_retention(spark, location):
    """Who comes back, and what they spend, in each month after their first sale."""
    return reports.customer_retention(read_table(spark, location, "wh_sales"), _fact(spark, location))


def campaign_acquisition(spark, location):
    tables = (read_table(spark, location, t) for t in ("wh_sales", "wh_sale_items", "wh_campaigns"))
    return reports.campaign_acquisition(*tables)


def products_bought_together(spark, location):
    """Pairs of products sold together, and how much more often than chance."""
    return reports.products_bought_together(read_table(spark, location, "wh_sale_items"))


def daily_revenue_from_extract(spark, location, k: int = 10):
    f = first_lines(_batch(spark, location))
    f = f.withColumn("net_amount", net_amount_or_full(F.col("quantity"), F.col("unit_price"), F.col("discount_percent")))
    return reports.daily_revenue(f, k)


def revenue_by_campaign(spark, location):
    return reports.revenue_by_campaign(_raw(spark, location))


def sales_distribution(spark, location):
    return reports.sales_distribution(
        _fact(spark, location),
        read_table(spark, location, "wh_products"),
        read_table(spark, location, "wh_channels"),
        read_table(spark, location, "wh_customers"),
    )


# ---- profiling ----------------------------------------------------------


def preview(spark, location):
    return profile.preview(_raw(spark, location))


def shape(spark, location):
    return profile.shape(_raw(spark, location))


def schema_profile(spark, location):
    return profile.schema_profile(_raw(spark, location))


def missing_values(spark, location):
    return profile.missing_values(_raw(spark, location))


def duplicate_count(spark, location):
    return profile.duplicate_count(_raw(spark, location), ["sale_id", "item_id"])


def dates_per_sale(spark, location):
    return profile.dates_per_sale(_raw(spark, location))


def distinct_counts(spark, location):
    return profile.distinct_counts(_raw(spark, location), ["sale_id", "item_id"])


def approx_distinct_counts(spark, location):
    return profile.approx_distinct_counts(_raw(spark, location), ["sale_id", "item_id", "customer_id", "product_id"])


def items_per_sale(spark, location):
    return profile.items_per_sale(_raw(spark, location))


def dependency_product(spark, location):
    return profile.functional_dependency(_raw(spark, location), "product_id", ["product_name", "category", "brand"])


def dependency_customer(spark, location):
    return profile.functional_dependency(_raw(spark, location), "customer_id", ["email"])


def value_counts(spark, location):
    return profile.value_counts(_raw(spark, location), "channel")


def value_counts_with_null(spark, location):
    return profile.value_counts(_raw(spark, location), "channel_campaigns", keep_null=True)


