"""Every job with reference SQL returns exactly what the SQL states, at sf0.01 and on odd rows."""

import importlib
import os

import duckdb
import pytest

from colcensus.comparing import diff_rows
from colcensus.oracles import reference_sql

JOBS = sorted(reference_sql().items())


def _duckdb_over(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{folder}/{f}')")
    return con


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_root.rstrip("/")), request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.fixture(scope="module")
def con(folder):
    return _duckdb_over(folder)


@pytest.mark.parametrize("name,module_sql", JOBS, ids=[n for n, _ in JOBS])
def test_job_matches_reference_sql(spark, folder, con, name, module_sql):
    module, sql = module_sql
    job = getattr(importlib.import_module(module), name)
    expected = con.execute(sql).fetchall()
    df = job(spark, folder)
    got = df.collect()
    assert [c.lower() for c in df.columns] == [d[0].lower() for d in con.execute(sql).description]
    assert diff_rows(got, expected) == ""
