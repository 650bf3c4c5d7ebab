"""Each query with a reference statement returns the same rows as DuckDB running it."""

import os

import pytest

from compare import diff_rows, duck_views
from parcelpoint import jobs
from parcelpoint.sqlfiles import reference_sqls

SQLS = reference_sqls()


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(SQLS))
def test_matches_reference_sql(spark, data_root, table_set, name):
    path = f"{data_root}/{table_set}"
    if not os.path.isdir(path):
        pytest.skip(f"no {table_set} table set")
    got = [tuple(r) for r in getattr(jobs, name)(spark, path).collect()]
    want = duck_views(path).execute(SQLS[name]).fetchall()
    assert diff_rows(got, want) is None
