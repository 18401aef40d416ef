"""The warehouse in the catalog, and CSV files with malformed lines or differing headers."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import types as T

from compare import rows_of
from salesmart.operators.star import star_schema
from salesmart.sources import catalog
from salesmart.sources.tables import read_warehouse


def test_catalog_gives_the_star_schema_and_creating_again_is_harmless(spark, data_dir, tmp_path):
    stored = read_warehouse(spark, os.path.join(data_dir, "sf0.01"))
    names = catalog.create_warehouse(spark, "made_for_test", stored, str(tmp_path / "db"))
    for name, want in star_schema(stored).items():
        got = spark.table(f"made_for_test.{name}_star")
        assert got.dtypes == want.dtypes
        assert rows_of(got.collect()) == rows_of(want.collect())
    described = rows_of(catalog.described(spark, "made_for_test", names).collect())
    assert catalog.create_warehouse(spark, "made_for_test") == names
    assert rows_of(catalog.described(spark, "made_for_test", names).collect()) == described
    lines = spark.table("made_for_test.fact_sales_star").count()
    stored["sale_items"].limit(1).write.insertInto("made_for_test.sale_items")
    assert spark.table("made_for_test.fact_sales_star").count() == lines + 1
    spark.sql("DROP DATABASE made_for_test CASCADE")


SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType()), T.StructField("file_row", T.LongType()), T.StructField("arrived_at", T.TimestampType()),
    T.StructField("id", T.LongType()), T.StructField("name", T.StringType()), T.StructField("n", T.IntegerType()),
])


@pytest.fixture
def landing(tmp_path):
    (tmp_path / "in/a").mkdir(parents=True)
    (tmp_path / "in/a/1.csv").write_text('id,name,n\n1,"x, ""y"" é",2\n2,short\n\n3,long,4,5\n4,word,two\n5,,\n', encoding="utf-8")
    (tmp_path / "in/a/2.csv").write_text('n,id,"name"\r\n7,6,six\r\n,"8",""\r\nx,9\r\n', encoding="utf-8")
    (tmp_path / "in/a/3.csv").write_text("name,n,id\n", encoding="utf-8")
    return str(tmp_path / "in"), str(tmp_path / "out")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
