"""Named jobs against their DuckDB reference SQL on the smallest landing data."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pytest

from postwise.plans import oracles, queries

NAMES = sorted(oracles.all_sql())


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def _rows(rows):
    out = [tuple(_norm(x) for x in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.fixture(scope="module")
def duck(data_root):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for feed in ("feed_raw", "feed_clean", "feed_curated"):
        con.execute(f"CREATE VIEW {feed} AS SELECT * FROM read_parquet('{data_root}/sf0.001/{feed}.parquet')")
    return con


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, duck, data_root, name):
    df = getattr(queries, name)(spark, f"{data_root}/sf0.001")
    res = duck.execute(oracles.all_sql()[name])
    assert df.columns == [c[0] for c in res.description]
    assert _rows(df.collect()) == _rows(res.fetchall())
