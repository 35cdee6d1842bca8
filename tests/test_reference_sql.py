"""Every job that has reference SQL must agree with DuckDB on the small and odd folders."""

import os

import pytest

from fundlake import jobs
from fundlake.plans.reference_sql import SQL
from frames import compare, duckdb_frame


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, data_root, folder, name):
    data_dir = os.path.join(data_root, folder)
    got = getattr(jobs, name)(spark, data_dir).toPandas()
    expected = duckdb_frame(data_dir, SQL[name])
    assert compare(got, expected) is None, compare(got, expected)
