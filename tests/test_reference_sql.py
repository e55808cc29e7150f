"""Jobs against the reference SQL, run in DuckDB over the same Parquet tables."""

import math
from decimal import Decimal

import duckdb
import pytest

from cellarlens import jobs
from cellarlens.plans.reference_sql import REFERENCE_SQL
from cellarlens.sources.schemas import RAW_TABLES


def _norm(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return None
    if isinstance(v, Decimal):
        return float(v)
    if hasattr(v, "isoformat"):
        return v.isoformat()[:10]
    return v


def _key(row):
    return tuple((0, "") if x is None else (1, x if isinstance(x, str) else f"{float(x):.6e}") for x in row)


def _same(x, y):
    if x == y:
        return True
    if isinstance(x, (int, float)) and isinstance(y, (int, float)):
        return abs(x - y) <= 1e-9 * max(1.0, abs(x), abs(y))
    return False


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_dir):
    folder = data_dir / request.param
    con = duckdb.connect()
    for t in (*RAW_TABLES, "csv_landing"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return str(folder), con


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_matches_reference_sql(spark, tables, name):
    folder, con = tables
    df = getattr(jobs, name)(spark, folder)
    mine = sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=_key)
    result = con.execute(REFERENCE_SQL[name])
    assert [c[0] for c in result.description] == df.columns
    theirs = sorted((tuple(_norm(x) for x in r) for r in result.fetchall()), key=_key)
    assert len(mine) == len(theirs)
    for a, b in zip(mine, theirs):
        assert all(_same(x, y) for x, y in zip(a, b)), (a, b)
