"""Jobs agree with independent DuckDB statements over the landed tables."""

import os

import duckdb
import pytest

from ledgerlens import oracles
from ledgerlens.plans import jobs

TABLES = ["ticker_directory", "ticker_requests", "submission_docs", "fact_docs", "filing_docs"]


def _duck(data_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _key(row):
    return tuple((v is None, v if v is not None else 0) for v in row)


def _norm(v):
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(oracles.all_sql()))
def test_job_matches_sql(spark, data_root, scale, name):
    data_dir = os.path.join(data_root, scale)
    df = getattr(jobs, name)(spark, data_dir)
    got = sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)
    con = _duck(data_dir)
    res = con.execute(oracles.all_sql()[name])
    assert [d[0] for d in res.description] == df.columns
    want = sorted((tuple(_norm(v) for v in r) for r in res.fetchall()), key=_key)
    assert got == want
