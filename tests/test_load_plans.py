"""How loads run on large extracts: code that the JVM compiles, and no sorting of all lines."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import functions as F

from salesmart.functions.dates import parse_day
from salesmart.functions.text import null_markers
from salesmart.model import CUSTOMER_COLUMNS, EXTRACT_SCHEMA, WAREHOUSE_SCHEMAS
from salesmart.operators.clean import clean_extract
from salesmart.operators.entities import batch_lines, latest_lines, numbered_order, versions
from salesmart.plans import jobs, load
from salesmart.sources.tables import write_table


def extract(spark):
    """Lines made up for the test, in files whose names sort against their arrival."""
    rows = [
        {"source_file": file, "file_row": row, "arrived_at": dt.datetime(2025, 1, day), "sale_id": i, "item_id": i, "product_id": 1,
         "customer_id": 1, "sale_date": "2025-01-01", "channel": "Store", "first_name": "Ann"}
        for i, (file, row, day) in enumerate([("b", 2, 1), ("b", 10, 1), ("a", 1, 2), ("a", 3, 2), ("c", 1, 2)])
    ]
    return spark.createDataFrame([tuple(r.get(f.name) for f in EXTRACT_SCHEMA.fields) for r in rows], EXTRACT_SCHEMA)


def plan(df, capsys, mode="simple"):
    capsys.readouterr()
    df.explain(mode=mode)
    return capsys.readouterr().out


def test_cleaning_all_columns_stays_small_enough_to_be_compiled(spark, capsys):
    # The JVM leaves methods of over 8000 bytes uncompiled.
    sizes = re.findall(r"maxMethodCodeSize:(\d+)", plan(clean_extract(extract(spark)), capsys, "codegen"))
    assert all(int(s) <= 8000 for s in sizes)


def test_entities_are_counted_without_sorting(spark, capsys):
    assert "SortAggregate" not in plan(load.counts_per_unit(load.entity_rows(batch_lines(clean_extract(extract(spark))))), capsys)


def test_versions_are_found_without_sorting_and_keep_file_order(spark, capsys):
    lines = batch_lines(clean_extract(extract(spark)))
    assert "SortAggregate" not in plan(load.split_batch(lines).customers, capsys)
    assert versions(numbered_order(lines), CUSTOMER_COLUMNS).count() == 1
    by_number = [r[0] for r in numbered_order(lines).orderBy(F.desc("_ord")).select("item_id").collect()]
    assert by_number == [4, 3, 2, 1, 0]


def test_order_lines_are_shuffled_once(spark, capsys):
    with load.caching():
        items = load.split_batch(batch_lines(clean_extract(extract(spark)))).items
        assert items.count() == 5
        latest = latest_lines(items)
        assert "Exchange" not in plan(latest, capsys).split("InMemoryRelation")[0]
        assert sorted(r["item_id"] for r in latest.collect()) == [0, 1, 2, 3, 4]


def test_lines_with_shared_ids_are_found_without_a_shuffle_of_the_extract(spark, capsys):
    stored = {"sale_items": spark.createDataFrame([(4, 9, 9, 1, None, None)], WAREHOUSE_SCHEMAS["sale_items"])}
    judged = jobs._judged_lines(spark, extract(spark), stored, None)
    assert "Exchange hashpartitioning" not in plan(judged, capsys)
    clashing = judged.where(F.exists("broken", lambda b: b["rule"] == "primary_key"))
    assert [r["item_id"] for r in clashing.collect()] == [4]


def test_first_load_cleans_the_extract_once(spark, tmp_path, monkeypatch):
    write_table(extract(spark), str(tmp_path), "sales_extract")
    kept, load_units = [], load.load_units
    monkeypatch.setattr(load, "load_units", lambda lines, *a, **k: kept.append(lines.is_cached) or load_units(lines, *a, **k))
    sent = {r["table_name"]: r["rows_sent"] for r in jobs.initial_load(spark, str(tmp_path)).collect()}
    assert kept == [True]
    assert (sent["sale_items"], sent["channels"], sent["campaigns"]) == (5, 1, 0)


def test_markers_and_days_are_read_exactly(spark):
    texts = spark.createDataFrame([(t,) for t in ["", "NA", "NA,N/A", " NA", "nan", "x", None]], "t string")
    assert [r[0] for r in texts.select(null_markers(F.col("t"))).collect()] == [None, None, "NA,N/A", " NA", None, "x", None]
    days = spark.createDataFrame([(t,) for t in ["2024-02-29", "2024-02-30", "0000-01-01", "0001-01-01 10:00:00", "2024-1-1"]], "t string")
    assert [str(r[0]) for r in days.select(parse_day(F.col("t"))).collect()] == ["2024-02-29", "None", "None", "0001-01-01", "None"]
