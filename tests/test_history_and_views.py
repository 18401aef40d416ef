"""Version periods, SQL views, sale headers and loads of incomplete extracts."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from salesmart.operators.entities import periods
from salesmart.plans import jobs, star_views
from salesmart.sources.tables import read_table, read_warehouse


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


def day(n):
    return dt.date(2024, 1, n)


def test_periods_follow_each_days_last_version(spark):
    seen = [(1, "A", 1, 1), (1, "B", 2, 2), (1, "A", 2, 1), (1, "B", 4, 1), (1, "A", 7, 1), (2, None, 3, 1), (2, None, 5, 1)]
    rows = [(p, v, day(d), n) for p, v, d, n in seen]
    found = periods(spark.createDataFrame(rows, "id long, name string, sale_date date, _first int"), "id", ["id", "name"])
    assert sorted(map(tuple, found.collect()), key=lambda r: (r[0], r[2])) == [
        (1, "A", day(1), day(1), False),
        (1, "B", day(2), day(6), False),
        (1, "A", day(7), None, True),
        (2, None, day(3), None, True),
    ]


def test_open_periods_hold_the_merged_products(spark, folder):
    merged = jobs.upsert_products(spark, folder)
    current = jobs.product_history(spark, folder).where("is_current").select(*merged.columns)
    assert current.count() and current.exceptAll(merged).isEmpty()


def test_every_line_belongs_to_one_sale_version(spark, folder):
    found = jobs.sale_versions(spark, folder)
    assert found.agg(F.sum("n_lines")).first()[0] == jobs.attach_keys(spark, folder).count()
    assert found.drop("n_lines").distinct().count() == found.count()


def test_views_answer_sql_and_count_each_line_once(spark, folder):
    total = jobs.fact_sales(spark, folder).count()
    assert star_views.star_sql(spark, folder).agg(F.sum("n_lines")).first()[0] == total
    assert len(star_views.register_views(spark, folder)) == 12
    latest = spark.sql("SELECT sale_date, sum(net_amount) FROM fact_sales_star GROUP BY sale_date ORDER BY sale_date DESC LIMIT 10")
    assert latest.count() == 10
    assert spark.sql("SELECT count(*) FROM sales").first()[0] == read_table(spark, folder, "wh_sales").count()


def test_tables_with_absent_columns_are_skipped(spark, folder, tmp_path):
    raw = read_table(spark, folder, "sales_extract")
    found = {r["table_name"]: r for r in jobs.load_available(spark, raw.drop("email", "cost_price"), folder, str(tmp_path)).collect()}
    assert {t for t, r in found.items() if r["status"] == "skipped"} == {"customers", "products"}
    assert found["customers"]["missing_columns"] == "email" and found["customers"]["rows_sent"] == 0
    after, stored = read_warehouse(spark, str(tmp_path)), read_warehouse(spark, folder)
    assert after["customers"].exceptAll(stored["customers"]).isEmpty()
    assert after["sales"].exceptAll(jobs.upsert_sales(spark, folder)).isEmpty()
    with pytest.raises(ValueError, match="channel"):
        jobs.load_available(spark, raw.drop("channel"), folder, str(tmp_path / "none"))
    assert not (tmp_path / "none").exists()


def test_day_filter_reaches_the_scan(spark, folder, capsys):
    jobs.filter_by_day(spark, folder).explain()
    assert "GreaterThanOrEqual(sale_date,2024-03-15)" in capsys.readouterr().out
