"""Every plan with a reference statement returns the same rows as DuckDB does at sf0.01."""

from __future__ import annotations

import pytest

from dropledger import jobs
from dropledger.plans import reference_sql, reference_sql_names
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("name", reference_sql_names())
def test_matches_reference_sql(spark, data_dir, name):
    folder = f"{data_dir}/sf0.01"
    assert_same_rows(getattr(jobs, name)(spark, folder), folder, reference_sql(name))


@pytest.mark.parametrize("name", reference_sql_names())
def test_matches_reference_sql_on_odd_rows(spark, data_dir, name):
    """The small table copy with NULLs, repeated rows and repeated keys."""
    folder = f"{data_dir}/odd"
    assert_same_rows(getattr(jobs, name)(spark, folder), folder, reference_sql(name))
