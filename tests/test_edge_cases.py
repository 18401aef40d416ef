"""Hand-built rows for the cases where the obvious Spark call gives another answer."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from salesmart.functions.dates import check_day, parse_day
from salesmart.functions.numbers import net_amount_or_full, parse_money, parse_percent
from salesmart.functions.stats import histogram, summary
from salesmart.functions.text import normalize_age_range, null_markers, strip_non_ascii
from salesmart.model import EXTRACT_SCHEMA, TABLE_ORDER, WAREHOUSE_SCHEMAS
from salesmart.operators.keys import assign_keys, first_seen_labels
from salesmart.operators.star import dim_date, fact_sales
from salesmart.operators.upsert import upsert_ignore


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_dates_parse_iso_day_and_drop_time(spark):
    vals = ["2025-04-14 10:00:00", "2025-04-14 10:00:00.000000", "2025-02-30", "31/12/2024", "junk", "NA", "", None, "2091-01-01"]
    got = [r[0] for r in one_col(spark, vals).select(parse_day(null_markers(F.col("v")))).collect()]
    assert got == [dt.date(2025, 4, 14), dt.date(2025, 4, 14), None, None, None, None, None, None, dt.date(2091, 1, 1)]


def test_non_ascii_is_deleted_not_transliterated(spark):
    got = [r[0] for r in one_col(spark, ["Zoé Müller", "é", None, "plain ASCII"]).select(strip_non_ascii(F.col("v"))).collect()]
    assert got == ["Zo Mller", "", None, "plain ASCII"]


def test_age_range_folds_prefixes_after_trimming_tabs(spark):
    vals = ["\t56-65", "560", "60-64", "18-25", "26-35", "56+", "65-70", "66+", " 36-45 ", None]
    got = [r[0] for r in one_col(spark, vals).select(normalize_age_range(F.col("v"))).collect()]
    assert got == ["56+", "56+", "60-64", "18-25", "26-35", "56+", "56+", "56+", "36-45", None]


def test_percent_is_a_number_of_percent(spark):
    got = [r[0] for r in one_col(spark, ["10%", "12.5%", "10", "120%", "NA", None]).select(parse_percent(F.col("v"))).collect()]
    assert got == [Decimal("10.00"), Decimal("12.50"), Decimal("10.00"), Decimal("120.00"), None, None]


def test_money_rounds_half_up_and_drops_float_noise(spark):
    got = [r[0] for r in one_col(spark, ["2.675", "59.970000000000002", "NA", "abc"]).select(parse_money(F.col("v"), WAREHOUSE_SCHEMAS["products"]["catalog_price"].dataType)).collect()]
    assert got == [Decimal("2.68"), Decimal("59.97"), None, None]


def test_net_amount_is_exact(spark):
    df = spark.createDataFrame([(3, Decimal("19.99"), Decimal("12.35")), (3, Decimal("19.99"), None)], "q int, p decimal(10,2), d decimal(5,2)")
    got = [r[0] for r in df.select(net_amount_or_full(F.col("q"), F.col("p"), F.col("d"))).collect()]
    assert got == [Decimal("52.563705"), Decimal("59.970000")]


def test_summary_interpolates_quartiles(spark):
    r = summary(one_col(spark, [1, 2, 3, 10], "int"), "v").collect()[0]
    assert (r["count"], r["mean"], r["q25"], r["q50"], r["q75"], r["min"], r["max"]) == (4, 4.0, 1.75, 2.5, 4.75, 1.0, 10.0)
    assert r["std"] == pytest.approx(4.082483, abs=1e-6)
    single = summary(one_col(spark, [5], "int"), "v").collect()[0]
    assert single["std"] is None


def test_histogram_last_bin_holds_max_and_empty_bins_show(spark):
    rows = histogram(one_col(spark, [0.0, 1.0, 10.0], "double"), "v", 5).orderBy("bin").collect()
    assert [r["n"] for r in rows] == [2, 0, 0, 0, 1]
    flat = histogram(one_col(spark, [3.0, 3.0], "double"), "v", 2).orderBy("bin").collect()
    assert [(r["lo"], r["hi"], r["n"]) for r in flat] == [(2.5, 3.0, 0), (3.0, 3.5, 2)]
    assert histogram(one_col(spark, [None], "double"), "v", 3).count() == 0


def test_new_labels_get_ids_after_the_stored_maximum(spark):
    # Stored channels web=1, app=5; the batch brings store, web, kiosk and a missing label.
    dim = spark.createDataFrame([(1, "web"), (5, "app")], "channel_id long, channel_name string")
    batch = spark.createDataFrame([("store", 1), ("web", 2), ("kiosk", 3), (None, 4)], "channel string, o int")
    labels = first_seen_labels(batch, "channel", F.col("o"))
    got = sorted(tuple(r) for r in assign_keys(labels, dim, "channel_id", "channel_name").collect())
    assert got == [(1, "web"), (5, "app"), (6, "store"), (7, "kiosk")]


def test_insert_only_merge_adds_missing_rows_once(spark):
    dim = spark.createDataFrame([(1, "web")], "channel_id long, channel_name string")
    batch = spark.createDataFrame([(1, "web"), (2, "app"), (2, "app")], "channel_id long, channel_name string")
    assert sorted(tuple(r) for r in upsert_ignore(dim, batch).collect()) == [(1, "web"), (2, "app")]


def test_date_dimension_counts_sunday_as_zero_and_pads_names(spark):
    sales = spark.createDataFrame([(1, dt.date(2025, 4, 13)), (2, dt.date(2025, 4, 13))], "sale_id long, sale_date date")
    rows = dim_date(sales).collect()
    assert len(rows) == 2
    r = rows[0]
    assert (r["day_of_week"], r["is_weekend"], r["month_name"], r["day_name"], r["quarter"]) == (0, True, "April    ", "Sunday   ", 2)


def test_fact_keeps_only_lines_of_known_sales(spark):
    items = spark.createDataFrame([(1, 10, 7, 3, Decimal("19.99"), Decimal("12.35")), (2, 99, 7, 1, Decimal("1.00"), None)], WAREHOUSE_SCHEMAS["sale_items"])
    sales = spark.createDataFrame([(10, dt.date(2024, 1, 1), 5, 1, None)], WAREHOUSE_SCHEMAS["sales"])
    rows = fact_sales(items, sales).collect()
    assert [(r["item_id"], r["net_amount"], r["has_discount"]) for r in rows] == [(1, Decimal("52.563705"), True)]


def _extract_row(**kw):
    base = {f.name: None for f in EXTRACT_SCHEMA.fields}
    base.update(kw)
    return tuple(base[f.name] for f in EXTRACT_SCHEMA.fields)


@pytest.mark.parametrize("day", ["2025414", "invalid_date", "2025-4-14"])
def test_malformed_day_fails_before_reading(day):
    with pytest.raises(ValueError):
        check_day(day)


def test_valid_days():
    assert check_day("20250414") == dt.date(2025, 4, 14)
    assert check_day(dt.date(2025, 4, 14)) == dt.date(2025, 4, 14)


def test_numbers_too_large_for_their_declared_type_are_reported(spark, tmp_path):
    from salesmart.plans import jobs
    from salesmart.sources.tables import write_table

    for t in TABLE_ORDER:
        write_table(spark.createDataFrame([], WAREHOUSE_SCHEMAS[t]), str(tmp_path), f"wh_{t}")
    lines = spark.sql(
        "SELECT * FROM VALUES (1L, 1L, 1L, 1, 123456789.00BD, 5.00BD), (2L, 1L, 2L, 1, 1.255BD, 1000BD), (3L, 1L, 3L, 1, 2.50BD, NULL) "
        "AS t(item_id, sale_id, product_id, quantity, unit_price, discount_percent)"
    )
    write_table(lines, str(tmp_path), "wh_sale_items")
    found = {(r.rule, r.row_key) for r in jobs.check_type_bounds(spark, str(tmp_path)).collect()}
    assert found == {("numeric:unit_price", 1), ("numeric:unit_price", 2), ("numeric:discount_percent", 2)}
    assert jobs.constraint_report(spark, str(tmp_path)).where("rule like 'numeric%'").count() == 2
