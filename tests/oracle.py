"""Compare a Spark result with DuckDB SQL run over the same delivered tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os
from collections import Counter

import duckdb

PACKAGE_DIR = os.path.join(os.path.dirname(os.path.dirname(os.path.abspath(__file__))), "turfstat")


def sql_text(name: str) -> str:
    for sub in ("plans", "streaming"):
        path = os.path.join(PACKAGE_DIR, sub, f"{name}.sql")
        if os.path.exists(path):
            with open(path) as fh:
                return fh.read()
    raise FileNotFoundError(name)


def duck_rows(base: str, sql: str):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(base, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return ("num", round(float(v), 6))
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("num", round(v, 6))
    if isinstance(v, int):
        return ("num", float(v))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    return v


def as_bag(rows):
    return Counter(tuple(norm(x) for x in r) for r in rows)


def assert_matches(df, base: str, sql: str):
    cols, expected = duck_rows(base, sql)
    assert df.columns == list(cols), f"columns differ: {df.columns} vs {cols}"
    got = as_bag(tuple(r) for r in df.collect())
    want = as_bag(expected)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} expected rows missing, {sum(extra.values())} unexpected; "
        f"missing e.g. {list(missing)[:3]}; unexpected e.g. {list(extra)[:3]}")
