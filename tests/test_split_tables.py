"""Loads into a warehouse in parts, and daily figures kept current by them."""

from __future__ import annotations

import datetime as dt

import pytest

from salesmart.model import EXTRACT_SCHEMA, TABLE_ORDER
from salesmart.operators.daily_figures import current_figures, daily_figures, refreshed_figures
from salesmart.plans import jobs
from salesmart.sources.split_tables import create_split_warehouse, merge_into_parts, part_list, read_split_warehouse
from salesmart.sources.tables import read_warehouse, write_table, write_warehouse
from test_loads import empty, line, rows


def extract(spark, lines):
    return spark.createDataFrame(lines, EXTRACT_SCHEMA)


def figures(tables):
    return rows(daily_figures(tables["sale_items"], tables["sales"]))


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    """Two made-up days loaded one after the other, into plain tables and into parts."""
    plain, parts = str(tmp_path_factory.mktemp("plain")), str(tmp_path_factory.mktemp("parts"))
    first = [line(i, "2024-01-01", 1000 * i, 10 + i, 100 + 1000 * i, customer_id=5000 * i) for i in range(1, 30)]
    second = [
        line(1, "2024-01-02", 2000, 12, 2100, customer_id=10000, qty=5, email="new@x.test"),  # moves a stored sale and changes its line
        line(2, "2024-01-02", 900_000, 70, 2100, customer_id=10000, email="new@x.test"),
    ]
    raw = extract(spark, first + second)
    write_table(raw, plain, "sales_extract")
    write_warehouse(empty(spark), plain)
    create_split_warehouse(empty(spark), parts, parts=16)
    jobs.store_daily_figures(spark, parts)
    reports = []
    for n, day in enumerate(("20240101", "20240102")):
        out = str(tmp_path_factory.mktemp("next"))
        expected = rows(jobs.ingest_day(spark, plain, day, out=out))
        write_table(raw, out, "sales_extract")
        plain = out
        reports.append((expected, rows(jobs.ingest_day_in_parts(spark, raw, parts, day))))
        assert part_list(spark, parts)[0]["version"] == n + 1
    return raw, plain, parts, reports


def test_parts_hold_what_plain_tables_hold(spark, loaded):
    _, plain, parts, reports = loaded
    want, got = read_warehouse(spark, plain), read_split_warehouse(spark, parts)
    for t in TABLE_ORDER:
        assert rows(got[t]) == rows(want[t]) and got[t].schema == want[t].schema
    for expected, found in reports:
        assert [r[:5] for r in found] == expected


def test_a_day_writes_only_the_parts_it_touches(spark, loaded):
    _, _, parts, reports = loaded
    written = {r[0]: (r[5], r[6]) for r in reports[1][1]}
    assert written["sales"][1] == written["sale_items"][1] == 2 < written["sales"][0]
    assert written["customers"][1] == written["products"][1] == 1 and written["channels"][1] == 0
    old, new = ({e["folder"] for e in part_list(spark, parts, v)} for v in (1, 2))
    assert len(new - old) == 6 and len(old & new) > 20
    assert read_split_warehouse(spark, parts, 1)["sales"].count() == 29


def test_stored_figures_equal_a_recount(spark, loaded):
    _, _, parts, _ = loaded
    for version in (0, 1, 2):
        stored = spark.read.parquet(f"{parts}/daily_figures_{version:08d}.parquet")
        assert rows(stored) == figures(read_split_warehouse(spark, parts, version))


def test_empty_rejected_and_late_loads_change_nothing(spark, loaded):
    raw, _, parts, _ = loaded
    bad = extract(spark, [line(1, "2024-01-03", 5, 90, 1, qty=0)])
    assert {r.status for r in jobs.ingest_day_in_parts(spark, bad, parts, "20240103").collect()} == {"rejected"}
    assert {r.status for r in jobs.ingest_day_in_parts(spark, raw, parts, "20240104").collect()} == {"empty"}
    assert part_list(spark, parts)[0]["version"] == 2
    sales = read_split_warehouse(spark, parts, 1)["sales"].limit(1)
    with pytest.raises(Exception, match="(?i)already exists"):
        merge_into_parts(spark, parts, {"sales": sales}, base=1)
    assert merge_into_parts(spark, parts, {"sales": sales.limit(0)}) == 2


def test_figures_follow_inserts_changes_moves_and_deletes(spark):
    sale, item = "sale_id long, sale_date date", "item_id long, sale_id long, product_id long, quantity int, unit_price decimal(10,2), discount_percent decimal(5,2)"
    days = [dt.date(2024, 1, d) for d in range(1, 8)]

    def state(sales, items):
        headers = spark.createDataFrame(sales, sale).selectExpr("*", "1L customer_id", "1L channel_id", "1L campaign_id")
        return {"sales": headers, "sale_items": spark.createDataFrame([(i, s, 1, q, 10, None) for i, s, q in items], item.replace("decimal(10,2)", "int").replace("decimal(5,2)", "int"))}

    def typed(tables):
        return tables | {"sale_items": tables["sale_items"].selectExpr("item_id", "sale_id", "product_id", "quantity", "cast(unit_price as decimal(10,2)) unit_price", "cast(discount_percent as decimal(5,2)) discount_percent")}

    before = typed(state([(1, days[0]), (2, days[1]), (3, days[2]), (4, days[3]), (9, days[6])], [(1, 1, 1), (2, 1, 1), (3, 2, 2), (4, 3, 3), (5, 4, 4), (6, 77, 1)]))
    after = typed(state([(1, days[0]), (2, days[4]), (3, days[2]), (5, days[3]), (9, days[6])], [(1, 1, 1), (2, 1, 5), (3, 2, 2), (4, 3, 3), (7, 5, 4), (6, 77, 1)]))
    stored = daily_figures(before["sale_items"], before["sales"])
    found = refreshed_figures(stored, before, after)
    assert rows(current_figures(found)) == figures(after)
    got = {r.sale_date: (r.n_lines_before, r.n_lines, r.changed) for r in found.collect()}
    assert got == {days[0]: (2, 2, True), days[1]: (1, 0, True), days[2]: (1, 1, False), days[3]: (1, 1, False), days[4]: (0, 1, True)}
    assert not refreshed_figures(stored, before, before).where("changed").count()
