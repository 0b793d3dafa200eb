"""Spark results against the DuckDB statements of the same rules, on generated and odd data."""

import datetime
import math
import os

import duckdb
import pytest

from plumbline import jobs
from plumbline.sql import oracle_queries

QUERIES = sorted(oracle_queries())


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def _duck(folder):
    con = duckdb.connect()
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{folder}/{f}')")
    return con


def _compare(spark, folder, name):
    cur = _duck(folder).execute(oracle_queries()[name])
    cols = [c[0] for c in cur.description]
    expected = sorted((tuple(_norm(v) for v in r) for r in cur.fetchall()), key=_key)
    got = sorted((tuple(_norm(v) for v in r) for r in getattr(jobs, name)(spark, folder).select(*cols).collect()),
                 key=_key)
    assert got == expected


@pytest.mark.parametrize("name", QUERIES)
def test_matches_oracle(spark, sf001, name):
    _compare(spark, sf001, name)
