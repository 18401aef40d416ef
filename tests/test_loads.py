"""Properties of the sequential set-based load on small hand-built batches."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from salesmart.model import EXTRACT_SCHEMA, TABLE_ORDER, WAREHOUSE_SCHEMAS
from salesmart.operators.clean import clean_extract
from salesmart.operators.entities import batch_lines
from salesmart.plans import load

T0 = dt.datetime(2024, 1, 2, 2, 7)


@pytest.fixture(autouse=True)
def caching():
    with load.caching():
        yield


def line(file_row, day, sale_id, item_id, product_id, customer_id=7, email="a@x.test", gender="Female", qty=1, channel="web", campaign=None, arrived=T0):
    # Made-up customer and product rows for the test.
    v = {
        "source_file": f"landing/{day}.csv", "file_row": file_row, "arrived_at": arrived, "sale_id": sale_id, "sale_date": day,
        "channel": channel, "channel_campaigns": campaign, "total_amount": None, "item_id": item_id, "quantity": qty,
        "unit_price": "10.00", "item_total": "10.00", "discounted": 0, "discount_applied": "0", "discount_percent": "0%",
        "original_price": "10.00", "product_id": product_id, "product_name": "Cup", "category": "Home", "brand": "B",
        "color": "Red", "size": "M", "catalog_price": "10.00", "cost_price": "5.00", "customer_id": customer_id,
        "gender": gender, "age_range": "26-35", "country": "France", "first_name": "Ann", "last_name": "Lee",
        "email": email, "signup_date": "2020-01-01",
    }
    return tuple(v[f.name] for f in EXTRACT_SCHEMA.fields)


def empty(spark):
    return {t: spark.createDataFrame([], WAREHOUSE_SCHEMAS[t]) for t in TABLE_ORDER}


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def run(spark, raw_rows, stored=None, as_of=dt.date(2026, 1, 1)):
    lines = batch_lines(clean_extract(spark.createDataFrame(raw_rows, EXTRACT_SCHEMA)))
    merged, metrics = load.load_units(lines, stored or empty(spark), as_of)
    return {t: spark.createDataFrame(rows(merged[t]), WAREHOUSE_SCHEMAS[t]) for t in TABLE_ORDER}, metrics


def test_last_distinct_version_wins_within_a_day(spark):
    raw = [line(1, "2024-01-01", 1, 11, 100, email="A"), line(2, "2024-01-01", 1, 12, 101, email="B"), line(3, "2024-01-01", 1, 13, 102, email="A")]
    tables, _ = run(spark, raw)
    assert [r["email"] for r in tables["customers"].collect()] == ["B"]


def test_first_line_per_pair_wins_and_is_not_summed(spark):
    raw = [line(1, "2024-01-01", 1, 11, 100, qty=2), line(2, "2024-01-01", 1, 12, 100, qty=9)]
    tables, _ = run(spark, raw)
    assert [(r["item_id"], r["quantity"]) for r in tables["sale_items"].collect()] == [(11, 2)]


def test_rejected_day_changes_nothing_and_later_days_go_on(spark):
    raw = [
        line(1, "2024-01-01", 1, 11, 100, customer_id=1),
        line(1, "2024-01-02", 2, 21, 100, customer_id=2, gender="X"),
        line(1, "2024-01-03", 3, 31, 100, customer_id=3, channel="app"),
    ]
    tables, metrics = run(spark, raw)
    status = {(r["_unit"], r["table_name"]): (r["rows_before"], r["rows_after"], r["status"]) for r in metrics.collect()}
    assert status[(dt.date(2024, 1, 2), "customers")] == (1, 1, "rejected")
    assert status[(dt.date(2024, 1, 3), "customers")] == (1, 2, "loaded")
    assert status[(dt.date(2024, 1, 3), "channels")] == (1, 2, "loaded")
    assert sorted(r["customer_id"] for r in tables["customers"].collect()) == [1, 3]
    assert rows(tables["channels"]) == [(1, "web"), (2, "app")]


def test_loading_twice_equals_loading_once(spark):
    raw = [line(1, "2024-01-01", 1, 11, 100), line(2, "2024-01-01", 1, 12, 101, channel="app", campaign="Mail")]
    once, _ = run(spark, raw)
    twice, _ = run(spark, raw, once)
    for t in TABLE_ORDER:
        assert rows(once[t]) == rows(twice[t]), t


def test_range_equals_days_applied_in_turn(spark):
    raw = [
        line(1, "2024-01-01", 1, 11, 100, email="A", channel="web"),
        line(2, "2024-01-01", 2, 21, 101, email="A", channel="kiosk"),
        line(1, "2024-01-02", 3, 31, 100, email="B", channel="app", campaign="Mail"),
        line(2, "2024-01-02", 1, 12, 100, email="B", qty=4),
        line(1, "2024-01-03", 4, 41, 102, email="C", channel="kiosk", campaign="mail"),
    ]
    together, _ = run(spark, raw)
    state = None
    for day in ["2024-01-01", "2024-01-02", "2024-01-03"]:
        state, _ = run(spark, [r for r in raw if r[4] == day], state)
    for t in TABLE_ORDER:
        assert rows(together[t]) == rows(state[t]), t


def test_repartitioning_changes_no_result(spark):
    raw = [line(i, "2024-01-0%d" % (1 + i % 3), i, 100 + i, 200 + i % 4, customer_id=i % 5, channel=["web", "app", "kiosk"][i % 3]) for i in range(1, 40)]
    base, _ = run(spark, raw)
    lines = batch_lines(clean_extract(spark.createDataFrame(raw, EXTRACT_SCHEMA).repartition(7, F.col("file_row"))))
    merged, _ = load.load_units(lines, empty(spark), dt.date(2026, 1, 1))
    for t in TABLE_ORDER:
        assert rows(merged[t]) == rows(base[t]), t


def test_line_ids_held_by_other_lines_reject_a_day(spark):
    """Against a plain loop over days, for made-up lines whose ids clash often."""
    rng = random.Random(5)
    days = [f"2024-01-{d:02d}" for d in range(1, 13)]
    raw = [line(i, day, rng.randint(1, 4), rng.randint(1, 30), rng.randint(100, 102)) for day in days for i in range(1, rng.randint(2, 4))]
    table, rejected = {(9, 900): 3, (1, 100): 4}, set()
    for day in days:
        first = {}
        for r in (r for r in raw if r[4] == day):
            values = dict(zip(EXTRACT_SCHEMA.fieldNames(), r))
            first.setdefault((values["sale_id"], values["product_id"]), values["item_id"])
        after = table | first
        if any(v == item and k != pair for pair, item in first.items() for k, v in after.items()):
            rejected.add(dt.date.fromisoformat(day))
        else:
            table = after
    stored = empty(spark)
    stored["sale_items"] = spark.createDataFrame([(3, 9, 900, 1, None, None), (4, 1, 100, 1, None, None)], WAREHOUSE_SCHEMAS["sale_items"])
    tables, metrics = run(spark, raw, stored)
    assert 1 < len(rejected) < len(days) - 1
    assert {r["_unit"] for r in metrics.where("status = 'rejected'").collect()} == rejected
    assert {(r["sale_id"], r["product_id"]): r["item_id"] for r in tables["sale_items"].collect()} == table
