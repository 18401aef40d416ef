"""Loads that set bad lines aside, and the comparison of two warehouses."""

from __future__ import annotations

import pytest

from salesmart.model import EXTRACT_SCHEMA, WAREHOUSE_SCHEMAS
from salesmart.plans import jobs
from salesmart.sources.tables import read_table, read_warehouse, write_table, write_warehouse
from test_loads import empty, line


def changed(row, **values):
    return tuple(values.get(f.name, v) for f, v in zip(EXTRACT_SCHEMA.fields, row))


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    """A made-up extract next to a warehouse with one line, and the folder loaded from both."""
    start, out = (str(tmp_path_factory.mktemp(n)) for n in ("start", "out"))
    good = [line(i, "2024-01-01", 1, 10 + i, 100 + i) for i in range(1, 8)]
    rows = [
        good[0],
        changed(good[1], unit_price="12 euros", quantity=0),
        changed(good[2], unit_price="123456789.00", catalog_price="NA"),
        changed(good[3], channel=None, signup_date="soon"),
        changed(good[4], item_id=99),
        changed(good[5], discount_percent="%", channel_campaigns="x" * 101),
        changed(good[6], email="new@x.test"),
    ]
    tables = empty(spark)
    tables["sale_items"] = spark.createDataFrame([(99, 9, 9, 1, None, None), (50, 8, 8, 1, None, None)], WAREHOUSE_SCHEMAS["sale_items"])
    write_warehouse(tables, start)
    write_table(spark.createDataFrame(rows, EXTRACT_SCHEMA), start, "sales_extract")
    found = jobs.load_with_quarantine(spark, start, out=out)
    return start, out, sorted(tuple(r)[1:] for r in found.collect())


def test_only_bad_lines_are_set_aside(spark, folders):
    _, out, found = folders
    assert found == [
        (2, "sale_items", "numeric:unit_price"),
        (2, "sale_items", "range:quantity"),
        (3, "products", "not_null:catalog_price"),
        (3, "sale_items", "numeric:unit_price"),
        (4, "customers", "not_null:signup_date"),
        (4, "sales", "not_null:channel_id"),
        (5, "sale_items", "primary_key"),
        (6, "campaigns", "length:campaign_name"),
        (6, "sale_items", "numeric:discount_percent"),
    ]
    assert sorted(r["file_row"] for r in read_table(spark, out, "set_aside").collect()) == [2, 3, 4, 5, 6]
    tables = read_warehouse(spark, out)
    assert sorted(r["item_id"] for r in tables["sale_items"].collect()) == [11, 17, 50, 99]
    assert [r["email"] for r in tables["customers"].collect()] == ["new@x.test"]


def test_changes_list_what_the_load_did(spark, folders):
    start, out, _ = folders
    there = {tuple(r) for r in jobs.changes_between(spark, start, out).collect()}
    assert {r for r in there if r[0] == "sale_items"} == {("sale_items", 11, "added", None), ("sale_items", 17, "added", None)}
    back = {tuple(r) for r in jobs.changes_between(spark, out, start).collect()}
    swapped = {"added": "removed", "removed": "added"}
    assert back == {(t, k, swapped.get(c, c), n) for t, k, c, n in there}
    assert jobs.changes_between(spark, out, out).isEmpty()


def test_changed_rows_count_their_differing_columns(spark, folders, tmp_path):
    _, out, _ = folders
    tables = read_warehouse(spark, out)
    tables["customers"] = tables["customers"].selectExpr(
        "customer_id", "upper(email) email", "first_name", "last_name", "gender", "age_range", "'' country", "signup_date"
    )
    write_warehouse(tables, str(tmp_path))
    assert [tuple(r) for r in jobs.changes_between(spark, out, str(tmp_path)).collect()] == [("customers", 7, "changed", 2)]


def test_loading_the_same_extract_again_changes_nothing(spark, folders, tmp_path):
    start, out, _ = folders
    write_table(read_table(spark, start, "sales_extract"), out, "sales_extract")
    jobs.load_with_quarantine(spark, out, out=str(tmp_path))
    assert jobs.changes_between(spark, out, str(tmp_path)).isEmpty()
