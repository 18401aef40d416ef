"""Physical plans stay on built-in operators: top-k for reports, pruned scans, no Python evaluation."""

from __future__ import annotations

import contextlib
import io
import os

import pytest

from salesmart.plans import jobs


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.mark.parametrize("name", ["daily_revenue", "latest_sales", "sales_per_day", "preview"])
def test_reports_use_top_k(spark, folder, name):
    assert "TakeOrderedAndProject" in plan(getattr(jobs, name)(spark, folder))


@pytest.mark.parametrize(
    "name",
    ["daily_revenue", "sales_distribution", "constraint_report", "extract_quality_report", "load_metrics", "customer_versions", "sale_total_mismatches"],
)
def test_no_python_evaluation(spark, folder, name):
    p = plan(getattr(jobs, name)(spark, folder))
    assert "PythonUDF" not in p and "BatchEvalPython" not in p and "ArrowEvalPython" not in p


def test_audit_scan_reads_only_needed_columns(spark, folder):
    p = plan(jobs.price_above_catalog(spark, folder))
    schema = p[p.index("ReadSchema"):].split("\n")[0]
    assert "product_name" not in schema and "email" not in schema and "unit_price" in schema
