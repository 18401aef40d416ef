"""Every job with a plain-SQL restatement returns the same rows as DuckDB running that SQL."""

from __future__ import annotations

import os

import pytest

from compare import duck, rows_of
from salesmart.plans import jobs
from salesmart.plans.reference_sql import REFERENCE_SQL

CASES = sorted(REFERENCE_SQL)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_job_matches_sql(spark, data_dir, name, folder):
    path = os.path.join(data_dir, folder)
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} tables")
    df = getattr(jobs, name)(spark, path)
    got = df.collect()
    cols, want = duck(path, REFERENCE_SQL[name])
    assert df.columns == cols
    g, w = rows_of(got), rows_of(want)
    assert g == w, f"{name}: only spark {list((g - w).items())[:3]} only sql {list((w - g).items())[:3]}"
