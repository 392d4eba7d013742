"""Every query with a reference SQL statement returns the same rows as DuckDB running that
statement over the same tables, on a regular folder and on the folder of odd rows."""

import os

import pytest

from starsight import blocks, jobs
from starsight.reference_sql import REFERENCE_SQL
from tests.compare import diff, duck_rows, duckdb_for, normalized, spark_rows

FOLDERS = ("sf0.01", "odd")


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_matches_reference_sql(spark, data_dir, folder, name):
    path = os.path.join(data_dir, folder)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_dir), folder)
    got = getattr(jobs, name, None) or getattr(blocks, name)
    got = got(spark, path)
    want_con = duckdb_for(path)
    a = normalized(spark_rows(got))
    b = normalized(duck_rows(want_con, REFERENCE_SQL[name]))
    only_spark, only_sql = diff(a, b)
    assert not only_spark and not only_sql, (
        f"{name}: {len(a)} vs {len(b)} rows; only in Spark {only_spark}; only in SQL {only_sql}")
    cols = [d[0] for d in want_con.execute(REFERENCE_SQL[name]).description]
    assert got.columns == cols
