"""Compare a Spark result with SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime
import decimal
import glob
import math
import os

import duckdb


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(base_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits) + 0.0
    if isinstance(v, decimal.Decimal):
        return round(float(v), digits) + 0.0
    if isinstance(v, bool):
        return v
    if hasattr(v, "asDict"):
        return _norm(v.asDict(), digits)
    if isinstance(v, dict):
        return tuple(sorted(((_norm(k, digits), _norm(x, digits)) for k, x in v.items()),
                            key=repr))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def rows_of_spark(df, digits=6):
    return sorted((tuple(_norm(v, digits) for v in r) for r in df.collect()), key=_key)


def rows_of_sql(con, sql, digits=6):
    return sorted((tuple(_norm(v, digits) for v in r) for r in con.execute(sql).fetchall()),
                  key=_key)


def assert_matches(df, base_dir, sql, digits=6):
    con = duck(base_dir)
    names = [d[0] for d in con.execute(sql).description]
    assert df.columns == names, f"columns {df.columns} != {names}"
    got = rows_of_spark(df, digits)
    want = rows_of_sql(con, sql, digits)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"row {g} != expected {w}"
