"""Each job with expected-result SQL returns the same rows as DuckDB over the same tables."""

import os

import duckdb
import pytest

from svmframe.plans import sql as oracles
from svmframe.plans import jobs
from tests.compare import assert_same_rows

SCALE = "sf0.01"


@pytest.fixture(scope="module")
def duck(data_root):
    base = os.path.join(data_root, SCALE)
    con = duckdb.connect()
    for fn in os.listdir(base):
        if fn.endswith(".parquet"):
            con.execute(f"CREATE VIEW {fn[:-8]} AS SELECT * FROM read_parquet('{os.path.join(base, fn)}')")
    return con


@pytest.mark.parametrize("name", sorted(oracles.all_sql()))
def test_job_matches_sql(spark, data_root, duck, name):
    df = getattr(jobs, name)(spark, os.path.join(data_root, SCALE))
    got = [tuple(r) for r in df.collect()]
    rel = duck.sql(oracles.sql(name))
    assert list(rel.columns) == df.columns
    want = rel.fetchall()
    assert_same_rows(got, want)
